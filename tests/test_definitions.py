"""Compare every query that has a SQL definition against that reference SQL on the edge-case study."""

import pytest

from locusloom.cli import QUERIES
from locusloom.queries.definitions import SQL_FOLDER, build_query_sql
from tests.helpers import assert_same_table, get_physical_plan, run_sql

QUERIES_WITH_SQL = sorted(
    name for name in QUERIES if (SQL_FOLDER / f"{name}.sql").exists()
)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, odd_study, name):
    expected = run_sql(build_query_sql(name), odd_study)
    assert len(expected)
    assert_same_table(QUERIES[name](spark, odd_study).toArrow(), expected)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_with_shuffle_and_salted_joins(
    spark, as_if_large, odd_study, name
):
    result_df = QUERIES[name](spark, odd_study)
    assert_same_table(result_df.toArrow(), run_sql(build_query_sql(name), odd_study))
    assert "Broadcast" not in get_physical_plan(result_df)
