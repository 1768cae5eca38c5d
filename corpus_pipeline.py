"""Pipeline that turns raw documents into packed training sequences: filter, deduplicate, mix and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory. Every stage except the last
preserves the columns of ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from locusloom.llm import jaccard, mixing, packing, quality
from locusloom.llm.queries import (
    END_ID,
    PIECE_COLUMNS,
    SOURCE_WEIGHTS,
    get_default_tokenizer_path,
    read_corpus_table,
)
from locusloom.runtime import stage


def _use_small_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size to limit off-heap memory.

    Executors retain each stage's largest Arrow buffers off-heap, and batches of full documents would reach 64 MB.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality rules or by a model trained on the corpus labels."""
    _use_small_batches(spark)
    model = quality.train_quality_model(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return quality.drop_low_quality(docs, model)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of exact and near duplicates."""
    _use_small_batches(spark)
    return jaccard.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Documents may be dropped, excerpted or repeated with the same ID."""
    _use_small_batches(spark)
    excerpts = mixing.mix_sources(docs, SOURCE_WEIGHTS).excerpts()
    return (
        excerpts.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else excerpts
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning each piece's position, token IDs and checksum."""
    _use_small_batches(spark)
    return packing.pack_documents(
        docs, get_default_tokenizer_path(), END_ID
    ).selectExpr(*PIECE_COLUMNS, "ids")


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, step in STAGES:
        docs = stage(step(spark, docs, sf_dir))
    return docs
