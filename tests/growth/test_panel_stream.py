"""Test that panel counts are maintained without a Python UDF call per subject."""

from datetime import datetime

from pyspark.sql import GroupedData

from locusloom.queries.study import SCHEMAS
from locusloom.streaming import monitoring
from locusloom.streaming.arrivals import run_available_now, read_parquet_stream
from tests.helpers import collect_sorted


def test_corrections_and_late_calls_are_resolved_in_jvm(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(GroupedData, "applyInPandasWithState", None)
    input_dir, output_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("inbox", "panel", "progress")
    )
    for batch in [(1, "A", 0, 2), (2, "B", 1, 2)], [
        (3, "A", 2, 3),
        (4, "B", 0, 1),
        (2, "B", 1, 2),
    ]:
        calls = [
            (call_id, ptid, "rs1", dosage, datetime(2024, 1, day))
            for call_id, ptid, dosage, day in batch
        ]
        spark.createDataFrame(calls, SCHEMAS["panel_calls"]).write.parquet(
            input_dir, "append"
        )
        stream_df = read_parquet_stream(spark, input_dir, SCHEMAS["panel_calls"])
        run_available_now(
            monitoring.track_panel_frequencies(stream_df, output_dir), checkpoint_dir
        )
    assert collect_sorted(
        monitoring.read_panel_frequencies(spark, output_dir),
        "n_subjects",
        "n_0",
        "n_1",
        "n_2",
    ) == [(2, 0, 1, 1)]
