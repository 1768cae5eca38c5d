import math
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from locusloom.functions import distributions, sql, text, variants
from locusloom.functions.batches import map_small_groups, iter_padded_groups
from tests import brute_force


def evaluate(spark, expression: str, values) -> list:
    rows = (
        spark.createDataFrame([(value,) for value in values], "cell string")
        .selectExpr(expression)
        .collect()
    )
    return [row[0] for row in rows]


def test_number_parsers_accept_only_finite_decimals(spark):
    valid = {
        "27": 27,
        " 1": 1,
        "2.0 ": 2,
        "7e-04": 0.0007,
        "+.5": 0.5,
        "-3.": -3,
        "0": 0,
    }
    invalid = [
        "NA",
        "NaN",
        "Inf",
        "Infinity",
        ".",
        "73,4",
        ">90",
        "1e999",
        "1d",
        "0x1p0",
        "\t1",
        "1\n",
        "",
        None,
    ]
    for parser in text.number, text.dosage_number:
        assert evaluate(spark, parser("cell"), [*valid, *invalid]) == [
            *valid.values(),
            *[None] * len(invalid),
        ]


def test_invalid_alleles_parse_as_missing(spark):
    cases = {
        "0/1": [0, 1],
        "./1": [-1, 1],
        "/": [-1, -1],
        "2|10/x1": [2, 10, -1],
        "1234567890": [-1],
        None: [-1],
    }
    assert evaluate(spark, variants.parse_allele_calls("cell"), cases) == list(
        cases.values()
    )


def test_sql_literals_round_trip(spark):
    special_strings = ["it's", "back\\slash", "${env:HOME}", "é\n%_"]
    assert (
        list(spark.range(1).selectExpr(*map(sql.literal, special_strings)).first())
        == special_strings
    )


def test_make_unique_names_is_case_insensitive():
    assert sql.make_unique_names(["Name", "name", "start"], taken=["Start"]) == [
        "Name",
        "name_",
        "start_",
    ]


@given(st.floats(0, 12), st.floats(2, 5000))
def test_student_t_p_value_matches_numerical_integration(t, dof):
    actual = distributions.student_t_p_value(np.array([t, -t]), np.array([dof, dof]))
    assert actual == pytest.approx(brute_force.student_p(t, dof), rel=1e-7, abs=0)


def test_student_t_p_value_matches_cauchy_and_normal_limits():
    t = np.array([0.1, 1.7, 1.8, 6.0])
    assert distributions.student_t_p_value(t, np.ones(4)) == pytest.approx(
        1 - 2 * np.arctan(t) / np.pi
    )
    assert distributions.student_t_p_value(t, np.full(4, 1e8)) == pytest.approx(
        distributions.normal_p_value(t), rel=1e-5, abs=0
    )


@given(st.integers(0, 40), st.integers(0, 40), st.integers(1, 40))
def test_hardy_weinberg_p_value_matches_exact_enumeration(n_0, n_1, n_2):
    def compute_weight(shift: int) -> Fraction:
        counts = n_0 - shift, n_1 + 2 * shift, n_2 - shift
        return Fraction(2 ** counts[1], math.prod(map(math.factorial, counts)))

    weights = list(map(compute_weight, range(-(n_1 // 2), min(n_0, n_2) + 1)))
    expected = sum(w for w in weights if w <= compute_weight(0)) / sum(weights)
    assert distributions.hardy_weinberg_p_value(n_0, n_1, n_2) == pytest.approx(
        float(expected), rel=1e-9, abs=0
    )


def test_hardy_weinberg_p_value_for_one_billion_subjects():
    deviation = 15_000
    p_value = distributions.hardy_weinberg_p_value(
        250_000_000 + deviation, 500_000_000 - 2 * deviation, 250_000_000 + deviation
    )
    assert p_value == pytest.approx(math.erfc(4 * deviation / math.sqrt(2e9)), rel=1e-3)
    assert distributions.hardy_weinberg_p_value(500_000_000, 0, 500_000_000) == 0


def test_map_small_groups_preserves_groups_across_arrow_batches(spark, settings):
    def emit_group_sizes(batch, sizes):
        yield {"key": batch["key"].to_numpy()[np.cumsum(sizes) - 1], "size": sizes}

    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    df = spark.range(400).selectExpr("bigint(sqrt(id)) AS key")
    result_df = map_small_groups(
        df, ["key"], emit_group_sizes, "key bigint, size bigint"
    )
    assert sorted(result_df.collect()) == [(key, 2 * key + 1) for key in range(20)]


@given(st.lists(st.integers(1, 9), min_size=1, max_size=12))
def test_iter_padded_groups_yields_each_group_once(lengths):
    rows = np.repeat(np.arange(1.0, len(lengths) + 1), lengths)[:, None]
    batches = iter_padded_groups(rows, np.array(lengths), budget=12)
    totals = sorted(
        pair
        for group_ids, padded in batches
        for pair in zip(group_ids, padded.sum(axis=(1, 2)))
    )
    assert totals == [
        (group_id, (group_id + 1) * length) for group_id, length in enumerate(lengths)
    ]
