import pytest

from locusloom import runtime
from locusloom.session import build_session
from tests import studies


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "locusloom tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "8g",
            # By default, every sort and aggregation would allocate and zero a 64 MB page, even for a few rows.
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a large UTC offset to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark configuration for the duration of one test."""
    original_conf = {}

    def set_conf(options: dict[str, str]) -> None:
        for key, value in options.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(settings, monkeypatch):
    """Simulate large inputs by disabling broadcast joins and lowering the salting threshold to 1 KB per key."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(runtime, "BYTES_PER_SALT", 1000)


@pytest.fixture(scope="session")
def odd_study(tmp_path_factory) -> str:
    return studies.write_edge_case_study(tmp_path_factory.mktemp("odd_study"))


@pytest.fixture(scope="session")
def simulated_study(tmp_path_factory) -> str:
    return studies.write_simulated_study(tmp_path_factory.mktemp("simulated_study"))
