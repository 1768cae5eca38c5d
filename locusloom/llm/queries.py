"""Report queries that run each operator with its production settings on a full table in a corpus directory."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from locusloom.llm import (
    embedding_dedup,
    jaccard,
    language_model,
    mixing,
    packing,
    quality,
    sharding,
    url_filter,
    warc,
)
from locusloom.llm.url_filter import Rule
from locusloom.runtime import scratch_path, stage

# DuckDB implementations of some of the reports, used as an independent check.
SQL_FOLDER = Path(__file__).parent / "sql"

N_SHARDS = 40
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE, END_ID = "byte_bpe_50k.json", 1
PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "crc32(ids) AS ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)
HOLDOUT_CONDITION = "nvl(crc32(string(doc_id)) % 10 = 0, false)"
URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def get_default_tokenizer_path() -> Path:
    """Return the tokenizer's path in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.9 on three-word shingles."""
    return jaccard.jaccard_join(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shuffled shards with balanced row counts, and return a manifest of the written rows."""
    sharded = sharding.assign_shards(
        read_corpus_table(spark, data_dir, "documents"), N_SHARDS
    )
    return sharding.write_shards(sharded, scratch_path(spark, "shards")).selectExpr(
        "doc_id",
        "nvl(octet_length(text), 0) + 16L AS size",
        "crc32(nvl(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a weighted source mix the same size as the corpus."""
    return mixing.mix_sources(
        read_corpus_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    ).usage()


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack tokenized documents into 2,048-token sequences and return the position of each document piece."""
    pieces = packing.pack_documents(
        read_corpus_table(spark, data_dir, "documents"),
        get_default_tokenizer_path(),
        END_ID,
    )
    return pieces.selectExpr(*PIECE_COLUMNS)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the rules and a model trained on the labels."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.train_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    statistic_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    return quality.score_quality(docs, model).select(
        "doc_id", *statistic_columns, "kept", "probability", "tier"
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and duplicate group at cosine similarity >= 0.9, and whether it is retained."""
    return embedding_dedup.find_embedding_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine=0.9
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using explicit rules, falling back to templates learned from page content."""
    pages = url_filter.label_by_content(read_corpus_table(spark, data_dir, "pages"))
    urls = stage(pages.select("page_id", "url", "is_bad"))
    classified = url_filter.classify_urls(
        urls, url_filter.fit_templates(urls), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, deduplicating large payloads, and return an index of the archived pages."""
    archive_dir = scratch_path(spark, "archives")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return warc.build_page_index(warc.read_archives(spark, archive_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a language model trained on a 90% split of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = language_model.train_language_model(docs.where(f"NOT {HOLDOUT_CONDITION}"))
    return language_model.score_documents(docs, model).selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.n_tokens}L AS train_tokens",
        "base_score",
        "score",
        "perplexity",
    )
