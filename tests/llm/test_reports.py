"""End-to-end tests for the reports and the pipeline on the sample corpus."""

import zlib
from collections import Counter

import pytest

import corpus_pipeline
from locusloom.llm import queries
from locusloom.queries.definitions import build_query_sql
from tests.helpers import assert_same_table, data_dir, run_sql
from tests.llm.corpus import split_words


@pytest.mark.parametrize("report", [queries.similar_documents, queries.archived_pages])
def test_report_matches_reference_sql(spark, report):
    folder = data_dir("sf0.01")
    assert_same_table(
        report(spark, folder).toArrow(),
        run_sql(build_query_sql(report.__name__, queries.SQL_FOLDER), folder),
    )


def test_shards_contain_all_documents(spark):
    texts = run_sql(
        "SELECT doc_id, encode(text) AS text FROM documents", data_dir("sf0.001")
    ).to_pylist()
    actual = queries.shuffled_shards(spark, data_dir("sf0.001")).collect()
    expected = [
        (row["doc_id"], len(row["text"]) + 16, zlib.crc32(row["text"])) for row in texts
    ]
    assert sorted(row[:3] for row in actual) == sorted(expected)
    assert sorted(row.slot * 40 + row.shard for row in actual) == list(
        range(len(texts))
    )


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(spark):
    held_out = (
        queries.language_model_scores(spark, data_dir("sf0.01"))
        .where("held_out")
        .collect()
    )
    assert all(zlib.crc32(str(row.doc_id).encode()) % 10 == 0 for row in held_out)
    assert (
        sum(row.score - row.base_score for row in held_out)
        > 0.1 * sum(row.n_tokens for row in held_out)
        > 0
    )


def test_pipeline_applies_every_stage(spark, monkeypatch):
    results = []
    original_stage = corpus_pipeline.stage
    monkeypatch.setattr(
        corpus_pipeline,
        "stage",
        lambda df: results.append(original_stage(df)) or results[-1],
    )
    chunks = corpus_pipeline.run(spark, data_dir("sf0.001")).collect()
    docs = queries.read_corpus_table(spark, data_dir("sf0.001"), "documents")
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    raw, filtered, deduped, mixed = (df.collect() for df in [docs, *results[:-1]])
    assert (
        set(raw) > set(filtered) > set(deduped)
        and len({row.text for row in deduped}) == len(deduped) > len(raw) / 2
    )
    texts = {row.doc_id: row.text for row in deduped}
    assert all(
        row.text in texts[row.doc_id] and row.n_chars == len(row.text) for row in mixed
    )
    n_words_before, n_words_after = (
        sum(len(split_words(row.text)) for row in rows) for rows in (deduped, mixed)
    )
    assert (
        abs(n_words_after - n_words_before) <= 10
        and {row.doc_id for row in mixed} < texts.keys()
    )
    assert Counter(row.doc_id for row in chunks if row.start == 0) == Counter(
        row.doc_id for row in mixed
    )
