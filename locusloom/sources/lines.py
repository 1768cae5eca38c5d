"""Read and write text files as DataFrames of lines, the common input of all format readers.

A path may point to text files (plain or ``.gz``) or to a Parquet archive that already has one row per line.
"""

from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from locusloom.functions.sql import exprs, evaluate_once
from locusloom.functions.text import percent_decode
from locusloom.runtime import checkpoint, broadcast_if_small
from locusloom.sources import folders
from locusloom.sources.tables import is_parquet

LINES_SCHEMA = "file_name string, line_no bigint, line_text string"

# Derives an output folder name from ``file_name``. A path becomes its basename plus a hash to avoid collisions.
FOLDER_NAME_SQL = """if(contains(file_name, '/'),
    concat(substring_index(file_name, '/', -1), '-', hex(xxhash64(file_name))), file_name) AS file_name"""

# Splittable input of at most this many files and bytes per core may have too few splits to keep every core busy.
_SMALL_INPUT_MAX_FILES = 8
_SMALL_INPUT_MAX_BYTES_PER_CORE = 16 << 20

# Compressed size that decompresses to roughly one task's worth of text.
_PACKED_BYTES_PER_TASK = 16 << 20

_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"


def _is_small_input(spark: SparkSession, paths: Iterable[str]) -> bool:
    n_bytes = sum(folders.total_bytes(spark, path) for path in paths)
    return (
        n_bytes
        <= spark.sparkContext.defaultParallelism * _SMALL_INPUT_MAX_BYTES_PER_CORE
    )


def _has_gzip_files(files: Iterable[str]) -> bool:
    return any(name.endswith(".gz") for name in files)


def spread(lines: DataFrame, in_runs: bool = False) -> DataFrame:
    """Repartition the lines of unsplittable files, or of a few small files, before an expensive parse.

    ``in_runs`` range-partitions to keep adjacent lines together, which helps a later aggregation but needs a sampling pass.
    """
    spark = lines.sparkSession
    files = [] if lines.isStreaming else list(map(unquote, lines.inputFiles()))
    n_tasks = spark.sparkContext.defaultParallelism
    if _has_gzip_files(files):
        (n_bytes,) = (
            spark.read.load(files, "binaryFile")
            .selectExpr("nvl(sum(length), 0)")
            .first()
        )
        n_tasks = max(n_tasks, n_bytes // _PACKED_BYTES_PER_TASK)
    elif not (
        0 < len(files) <= _SMALL_INPUT_MAX_FILES and _is_small_input(spark, files)
    ):
        return lines
    return (lines.repartitionByRange if in_runs else lines.repartition)(
        n_tasks, "file_name", "line_no"
    )


def read_lines(spark: SparkSession, path: str, numbered: bool = True) -> DataFrame:
    """Read files as one row per line: ``file_name``, ``line_no`` (1-based) and ``line_text``.

    Large files stay split across tasks: each split numbers its own lines, then adds an offset for the preceding
    splits, computed in one counting pass. Only ``.gz`` input is checkpointed for this, so it is decompressed once.
    With ``numbered=False`` the pass is skipped, and ``line_no`` is only monotonically increasing within each split.
    """
    if is_parquet(spark, path):
        return spark.read.schema(LINES_SCHEMA).parquet(path)
    text = spark.read.text(path, recursiveFileLookup=True)
    files = text.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if any(name.endswith(".bgz") for name in files):
        raise ValueError(
            "Spark would read .bgz files as raw bytes; rename them to .gz."
        )
    lines = text.selectExpr(
        "_metadata.file_path AS file_name",
        "monotonically_increasing_id() AS line_no",
        "value AS line_text",
        "_metadata.file_block_start AS split_start",
    )
    if not numbered:
        needs_repartition = (
            len(files) > _SMALL_INPUT_MAX_FILES
            and not _has_gzip_files(files)
            and _is_small_input(spark, [path])
        )
        return (
            lines.repartition(cores, "file_name", "line_no")
            if needs_repartition
            else lines
        ).drop("split_start")
    if _has_gzip_files(files):
        lines = checkpoint(spread(lines))
    # Every pass must use the same file splits, which by default depend on the number of live executors.
    spark.conf.set(
        _MIN_PARTITIONS_CONF, spark.conf.get(_MIN_PARTITIONS_CONF, None) or cores
    )
    split_offsets = (
        lines.groupBy("file_name", "split_start")
        .agg(
            *exprs(
                "count(*) AS n_lines",
                "min(line_no) AS first_no",
                "max(line_no) AS last_no",
            )
        )
        .selectExpr(
            "*",
            "sum(n_lines) OVER (PARTITION BY file_name ORDER BY split_start) - last_no AS shift",
        )
    )
    input_changed_error = "raise_error(concat(file_name, ' or its splits changed while it was being read.'))"
    return lines.join(
        broadcast_if_small(split_offsets), ["file_name", "split_start"], "left"
    ).selectExpr(
        "file_name",
        f"if(line_no BETWEEN first_no AND last_no, line_no + shift, {input_changed_error}) AS line_no",
        "line_text",
    )


def write_lines(lines: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one text file per ``file_name``, each in a subfolder named after it."""
    repartitioned_df = lines.selectExpr(
        FOLDER_NAME_SQL, "line_no", "line_text"
    ).repartition("file_name")
    writer = (
        repartitioned_df.sortWithinPartitions("file_name", "line_no")
        .drop("line_no")
        .write.partitionBy("file_name")
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "static").text(path)


def read_named_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines like ``read_lines``, restoring ``file_name`` from the partition folders of ``write_lines`` output."""
    folder = "nullif(regexp_extract(file_name, '/file_name(?:=|%3D)([^/]+)/part-[^/]+$'), '')"
    name = f"nvl({percent_decode(percent_decode('folder'))}, file_name) AS file_name"
    return (
        read_lines(spark, path)
        .selectExpr("*", evaluate_once(folder, "folder"))
        .selectExpr(name, "line_no", "line_text")
    )


def with_tab_fields(lines: DataFrame, limit: int = -1) -> DataFrame:
    """Add a ``field`` array by splitting each line on tabs into at most ``limit`` elements."""
    return spread(lines).selectExpr(
        "*", evaluate_once(rf"split(line_text, '\t', {limit})", "field")
    )
