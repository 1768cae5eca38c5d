"""WARC read/write tests using synthetic pages and records, some intentionally corrupted."""

import hashlib
import io
import random

import pytest
import zstandard

from locusloom.llm.warc import build_page_index, read_archives, write_archives
from locusloom.llm.warc_format import (
    DICTIONARY_MAGIC,
    compress_archive,
    read_records,
    build_skippable_frame,
)
from tests.llm.corpus import sort_rows, random_text, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:test:1>\r\nWARC-Date: 2020-01-01T00:00:00Z\r\n"
    b"Note: folded\r\n  value\r\nWARC-Payload-Digest: sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
)


def read_record_errors(archive: bytes) -> list:
    return [record["error"] for record in read_records(io.BytesIO(archive))]


def test_edge_case_pages_round_trip(spark, tmp_path, as_if_large):
    rng = random.Random(17)
    rows = [
        (page_id, f"http://a.test/{page_id}", f"<p>{random_text(rng, 200)}</p>")
        for page_id in range(150)
    ]
    rows += [
        (page_id, "http://a.test/copy", "é" * 500)
        for page_id in (None, *range(200, 260))
    ]
    rows += [(page_id, "http://a.test/small", "x" * 999) for page_id in (300, 301, 301)]
    rows += [
        (400, None, None),
        (401, "", ""),
        (402, "http://a.test/a b\r\nWARC-Type: é", "\r\n\r\nWARC/1.1\r\n\r\n"),
    ]
    rows += [(403, "http://a.test/long", "y" * 400_000 + random_text(rng, 100_000))]
    folder = tmp_path / "with space"
    write_archives(
        with_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA)),
        str(folder),
        archive_bytes=60_000,
    )

    def build_index_row(page_id, html):
        payload = (html or "").encode()
        is_revisit = html == "é" * 500 and page_id != 259
        type_fields = ("revisit", 259) if is_revisit else ("response", None)
        return (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_fields,
            None,
        )

    records_df = read_archives(spark, str(folder))
    assert sort_rows(build_page_index(records_df).collect()) == sort_rows(
        build_index_row(page_id, html) for page_id, _, html in rows
    )
    assert {"about:blank", "http://a.test/a%20b%0D%0AWARC-Type:%20é"} < {
        row.url for row in records_df.collect()
    }
    streamed_df = read_archives(spark, str(folder), whole_file_bytes=0)
    assert sort_rows(streamed_df.drop("headers").collect()) == sort_rows(
        records_df.drop("headers").collect()
    )

    # Any Zstandard decoder must be able to recover the same records using the embedded dictionary.
    decompressed, n_dictionaries = b"", 0
    for path in folder.glob("*.warc.zst"):
        data, dictionary = path.read_bytes(), None
        if data.startswith(b"\x5d\x2a\x4d\x18"):
            dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(data[8:]))
            n_dictionaries += 1
        decompressed += (
            zstandard.ZstdDecompressor(dictionary)
            .stream_reader(data, read_across_frames=True)
            .readall()
        )
    assert n_dictionaries > 1 and decompressed.count(b"WARC/1.1\r\nWARC-Type: ") == len(
        rows
    )
    assert decompressed.count("é".encode() * 500) == 1


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path / "none"))
    assert (
        build_page_index(read_archives(spark, str(tmp_path / "none"))).collect() == []
    )


def test_reads_uncompressed_dictionary_and_frames_without_content_size():
    compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(RECORD), write_content_size=False
    )
    frames = build_skippable_frame(b"an extension") + compressor.compress(RECORD)
    (record,) = read_records(
        io.BytesIO(build_skippable_frame(RECORD, DICTIONARY_MAGIC) + frames)
    )
    assert (record["payload"], record["headers"]["note"], record["error"]) == (
        b"hello",
        "folded value",
        None,
    )
    assert read_record_errors(frames) == ["corrupt_frame"]


@pytest.mark.parametrize(
    "old, new, error",
    [
        (b"WARC/1.0", b"WARC/9", "bad_version"),
        (b"Note: ", b"Note ", "bad_header"),
        (b"WARC-Date", b"Date", "missing_header"),
        (b"Length: 5", b"Length: 4", "bad_length"),
        (b"Length: 5", b"Length: five", "bad_length"),
        (b"hello\r\n\r\n", b"hello", "bad_length"),
        (b"hello", b"jello", "bad_digest"),
    ],
)
def test_reports_malformed_record_and_continues_reading(old, new, error):
    assert read_record_errors(
        compress_archive([RECORD, RECORD.replace(old, new), RECORD], 3)
    ) == [None, error, None]


def test_reports_corrupt_frames():
    frame = compress_archive([RECORD], 3)
    assert read_record_errors(
        frame[:40] + bytes([frame[40] ^ 1]) + frame[41:] + frame
    ) == ["corrupt_frame", None]
    assert read_record_errors(frame + frame[:-3]) == [None, "truncated_frame"]
    assert read_record_errors(frame + b"junk" + frame) == [None, "bad_magic"]
    assert read_record_errors(b"") == []
