"""Write web pages to deduplicated Zstandard WARC archives and read those archives into a DataFrame of records."""

import io
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from locusloom.functions.batches import Columns, map_batches, get_task_count
from locusloom.functions.sql import exprs, literal
from locusloom.llm.rows import add_unique_key
from locusloom.llm.warc_format import (
    compress_archive,
    read_records,
    build_skippable_frame,
)
from locusloom.runtime import checkpoint, salted_join
from locusloom.sources import folders

SUFFIX = ".warc.zst"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Spark loads each file fully into memory, so files above this size are streamed within the task instead.
WHOLE_FILE_BYTES = 64 << 20
BATCH_BYTES = 8 << 20

_FIELDS = {
    "archive": "string",
    "offset": "long",
    "length": "long",
    "headers": "map<string, string>",
    "http_head": "binary",
    "payload": "binary",
    "error": "string",
}


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    date: str = "1970-01-01T00:00:00Z",
    archive_bytes: int = 32 << 20,
    level: int = 3,
) -> None:
    """Write one WARC record per page (page_id, url, html) to archives in the new directory ``path``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID is written as a response
    and its duplicates as revisits that reference it. Each archive holds about ``archive_bytes`` before compression.
    Spark commits the files, so executor loss leaves no partial or duplicate output.

    Null ``html`` becomes an empty payload, a null or empty URL becomes ``about:blank``, and control characters and
    spaces in a URL are percent-encoded. Every row produces a record, even with a null or duplicate ID; each group
    of duplicates has exactly one response. Other columns are ignored. Empty input produces an archive with no records.
    """

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (record.as_py() for batch in batches for record in batch["record"])
        for chunk in _batch_by_size(records, len, archive_bytes):
            yield pa.record_batch({"archive": [compress_archive(chunk, level)]})

    archives = _serialize_records(pages, min_revisit_bytes, date).mapInArrow(
        compress_partition, "archive binary"
    )
    # The text sink writes string bytes unchanged. An empty skippable frame as line separator keeps the output valid.
    writer = archives.selectExpr("string(archive)").write.option("maxRecordsPerFile", 1)
    writer.text(path, compression="none", lineSep=build_skippable_frame().decode())
    for part_file in folders.glob_paths(pages.sparkSession, f"{path}/part-*.txt"):
        folders.rename(
            pages.sparkSession, part_file, part_file.removesuffix(".txt") + SUFFIX
        )


def _batch_by_size(
    items: Iterator, size_fn: Callable, target_size: int
) -> Iterator[list]:
    """Group consecutive items into batches, flushing each once its total size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        if (batch_size := batch_size + size_fn(item)) >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def _record_id(key: str) -> str:
    """Return SQL for a name-based UUID, so a revisit can derive its response's ID without a lookup."""
    hash_sql = f"md5(concat_ws(' ', {key}, digest, date))"
    return f"regexp_replace({hash_sql}, '(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})(.+)', '<urn:uuid:$1-$2-3$3-8$4-$5>')"


def _serialize_records(
    pages: DataFrame, min_revisit_bytes: int, date: str
) -> DataFrame:
    """Serialize each page to a binary ``record`` column. Only digests are shuffled to find duplicate payloads."""
    hashed_pages = (
        add_unique_key(pages, "page_id")
        .selectExpr(
            "key", "row.page_id", "string(row.url) AS url", "nvl(row.html, '') AS html"
        )
        .selectExpr(
            "*",
            f"if(octet_length(html) >= {min_revisit_bytes}, unhex(sha2(html, 256)), NULL) AS content",
        )
    )
    responses = (
        hashed_pages.where("content IS NOT NULL")
        .groupBy("content")
        .agg(*exprs("max(struct(page_id, key)).key AS response", "count(*) AS copies"))
        .where("copies > 1")
    )
    encoded_url = r"""array_join(transform(
        split(url, ''), c -> if(c <= ' ', concat('%', lpad(hex(c), 2, '0')), c)), '')"""
    headers = {
        "WARC-Type": "if(is_revisit, 'revisit', 'response')",
        "WARC-Record-ID": _record_id("key"),
        "WARC-Date": "date",
        "WARC-Target-URI": rf"if(rlike(url, r'[\x00-\x20]'), {encoded_url}, nvl(nullif(url, ''), 'about:blank'))",
        "WARC-Payload-Digest": "concat('sha1:', digest)",
        "WARC-Refers-To": f"if(is_revisit, {_record_id('response')}, NULL)",
        "WARC-Profile": f"if(is_revisit, '{REVISIT_PROFILE}', NULL)",
        "Page-ID": "page_id",
        "Content-Type": "'application/http; msgtype=response'",
        "Content-Length": "octet_length(block)",
    }
    header_lines = ", ".join(
        f"concat('{name}: ', {value})" for name, value in headers.items()
    )
    http_head = r"'HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: ', octet_length(html)"
    return (
        salted_join(hashed_pages, responses, ["content"], "left", spread_by="key")
        .selectExpr(
            "*", "nvl(response != key, false) AS is_revisit", "sha1(html) AS digest"
        )
        .selectExpr("*", f"{literal(date)} AS date")
        .selectExpr(
            "*", rf"concat({http_head}, '\r\n\r\n', if(is_revisit, '', html)) AS block"
        )
        .selectExpr(
            rf"binary(concat_ws('\r\n', 'WARC/1.1', {header_lines}, '', block, '', '')) AS record"
        )
    )


def read_archives(
    spark: SparkSession, path: str, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Read the ``.warc.zst`` files at or under ``path`` in parallel, returning one row per record.

    The columns are ``archive``, the frame's ``offset`` and ``length``, ``record_type``, ``record_id``, ``url``,
    ``refers_to``, all ``headers``, ``http_head``, ``payload`` and ``error``. Validation covers the frame checksum,
    version line, mandatory headers, content length and payload digest.

    Corrupt records never fail the job: they are reported in ``error`` and reading continues. Only ``bad_magic``
    and ``truncated_frame`` abort a file, since subsequent frames cannot be located. An empty file or directory
    produces no rows. Files larger than ``whole_file_bytes`` must be on a file system that PyArrow can open.
    """

    def decode_archives(batch: pa.RecordBatch) -> Iterator[Columns]:
        for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
            with (
                io.BytesIO(content.as_py()) if content.is_valid else _open(file_path)
            ) as stream:
                records = (
                    {"archive": file_path, **record} for record in read_records(stream)
                )
                for chunk in _batch_by_size(
                    records,
                    lambda record: 1000 + len(record.get("payload", b"")),
                    BATCH_BYTES,
                ):
                    yield {
                        field: [record.get(field) for record in chunk]
                        for field in _FIELDS
                    }

    files = spark.read.load(
        path, "binaryFile", pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    )
    large_files = files.where(f"length > {whole_file_bytes}").selectExpr(
        "path", "binary(NULL) AS content"
    )
    sources = files.where(f"length <= {whole_file_bytes}").select("path", "content")
    if n_large := large_files.count():
        sources = sources.union(
            large_files.repartition(max(n_large, get_task_count(large_files)), "path")
        )
    return map_batches(
        sources, decode_archives, ", ".join(map(" ".join, _FIELDS.items()))
    ).selectExpr(
        "*",
        "headers['warc-type'] AS record_type",
        "headers['warc-record-id'] AS record_id",
        "headers['warc-target-uri'] AS url",
        "headers['warc-refers-to'] AS refers_to",
    )


def _open(path: str) -> io.BufferedReader:
    file_system, file_path = fs.FileSystem.from_uri(quote(path, safe=":/@"))
    return io.BufferedReader(file_system.open_input_file(file_path), 1 << 20)


def build_page_index(records: DataFrame) -> DataFrame:
    """Index the pages written by ``write_archives``, resolving each revisit to its response's payload.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (hex SHA-1), ``record_type``, ``refers_to`` (the page
    ID a revisit references) and ``error``, which is ``missing_response`` for a revisit with no matching response.
    """
    index = checkpoint(
        records.selectExpr(
            "try_cast(headers['page-id'] AS long) AS page_id",
            "bigint(octet_length(payload)) AS n_bytes",
            "sha1(payload) AS digest",
            *("record_type", "record_id", "refers_to", "error"),
        )
    )
    responses = (
        index.selectExpr(
            "record_id AS refers_to", "struct(page_id, n_bytes, digest) AS response"
        )
        .join(index.select("refers_to").distinct(), "refers_to")
        .distinct()
    )
    return salted_join(index, responses, ["refers_to"], "left").selectExpr(
        "page_id",
        "if(record_type = 'revisit', response.n_bytes, n_bytes) AS payload_bytes",
        "if(record_type = 'revisit', response.digest, digest) AS payload_digest",
        "record_type",
        "response.page_id AS refers_to",
        "nvl(error, if(record_type = 'revisit' AND response IS NULL, 'missing_response', NULL)) AS error",
    )
