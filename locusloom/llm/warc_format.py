"""Zstandard WARC binary format: an optional dictionary in a leading skippable frame, then one frame per record."""

import base64
import hashlib
import re
from collections.abc import Iterator, Sequence
from typing import BinaryIO

import zstandard

# Magic numbers from RFC 8878. The Zstandard WARC specification reserves one skippable frame type for the dictionary.
FRAME_MAGIC = 0xFD2FB528
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D

MANDATORY_HEADERS = ("warc-record-id", "content-length", "warc-date", "warc-type")
BLANK_LINE = b"\r\n\r\n"

DICTIONARY_BYTES = 64 << 10
TRAINING_BYTES = 1 << 20

# Arrow cannot pass a value of 2 GiB or more to Spark.
MAX_RECORD_BYTES = 1 << 30


class MalformedWarcError(Exception):
    """Raised for a malformed archive or record. The message is a short error code."""


def build_skippable_frame(
    content: bytes = b"", magic: int = SKIPPABLE_MAGICS[0]
) -> bytes:
    return magic.to_bytes(4, "little") + len(content).to_bytes(4, "little") + content


def compress_archive(records: Sequence[bytes], level: int) -> bytes:
    """Compress records with a dictionary trained on evenly spaced samples, or without one if there are too few."""
    samples = records[:: sum(map(len, records)) // TRAINING_BYTES + 1]
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, list(samples), k=256, d=8, level=level
        )
        dictionary_frame = build_skippable_frame(
            zstandard.compress(dictionary.as_bytes()), DICTIONARY_MAGIC
        )
    except zstandard.ZstdError:
        dictionary, dictionary_frame = None, b""
    compressor = zstandard.ZstdCompressor(
        level, dict_data=dictionary, write_checksum=True
    )
    return b"".join([dictionary_frame, *map(compressor.compress, records)])


def _read(stream: BinaryIO, n_bytes: int) -> bytes:
    data = stream.read(n_bytes)
    if len(data) < n_bytes:
        raise MalformedWarcError("truncated_frame")
    return data


def _read_frame(stream: BinaryIO, prefix: bytes) -> bytes:
    """Finish reading a frame using only its headers to find the end, so corrupt content doesn't affect later frames."""
    magic = int.from_bytes(prefix, "little")
    if magic in SKIPPABLE_MAGICS:
        size = _read(stream, 4)
        return prefix + size + _read(stream, int.from_bytes(size, "little"))
    if magic != FRAME_MAGIC:
        raise MalformedWarcError("bad_magic")
    descriptor = _read(stream, 1)
    parts = [
        prefix,
        descriptor,
        _read(stream, zstandard.frame_header_size(prefix + descriptor) - 5),
    ]
    is_last = False
    while not is_last:
        header = int.from_bytes(header_bytes := _read(stream, 3), "little")
        is_last = header & 1
        is_rle_block = (header >> 1) & 3 == 1
        parts += header_bytes, _read(stream, 1 if is_rle_block else header >> 3)
    return b"".join([*parts, _read(stream, descriptor[0] & 4)])


def _decompress(decompressor: zstandard.ZstdDecompressor, frame: bytes) -> bytes:
    try:
        if zstandard.frame_content_size(frame) > MAX_RECORD_BYTES:
            raise MalformedWarcError("record_too_large")
        return decompressor.decompress(frame, max_output_size=MAX_RECORD_BYTES)
    except zstandard.ZstdError as error:
        raise MalformedWarcError("corrupt_frame") from error


def _has_digest_mismatch(digest_header: str, payload: bytes) -> bool:
    algorithm, _, expected = digest_header.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    digest = hashlib.new(algorithm, payload).digest()
    return expected.rstrip("=") not in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )


def parse_record(record: bytes) -> dict:
    """Parse a record into ``headers`` (lowercase keys), optional ``http_head``, ``payload`` and the first ``error``."""
    head, separator, body = record.partition(BLANK_LINE)
    version, *lines = re.split(r"\r\n(?![ \t])", head.decode(errors="replace"))
    if version not in ("WARC/1.0", "WARC/1.1"):
        return {"error": "bad_version"}
    fields = [line.partition(":") for line in lines]
    if not separator or not all(name and colon for name, colon, _ in fields):
        return {"error": "bad_header"}
    headers = {name.lower(): " ".join(value.split()) for name, _, value in fields}
    if not all(map(headers.get, MANDATORY_HEADERS)):
        return {"headers": headers, "error": "missing_header"}
    block = body.removesuffix(BLANK_LINE)
    if len(block) == len(body) or headers["content-length"].lstrip("0") != str(
        len(block)
    ).lstrip("0"):
        return {"headers": headers, "error": "bad_length"}
    http_head, payload = None, block
    if headers.get("content-type", "").startswith("application/http"):
        http_head, _, payload = block.partition(BLANK_LINE)
    is_complete = (
        headers["warc-type"] != "revisit"
        and not {"warc-truncated", "warc-segment-number"} & headers.keys()
    )
    error = (
        "bad_digest"
        if is_complete
        and _has_digest_mismatch(headers.get("warc-payload-digest", ""), payload)
        else None
    )
    return {
        "headers": headers,
        "http_head": http_head,
        "payload": payload,
        "error": error,
    }


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield the ``parse_record`` result for each record, with the ``offset`` and ``length`` of its frame.

    A frame that cannot be decoded yields an error row with no record data. Reading stops if its end cannot be found.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while prefix := stream.read(4):
        frame = None
        magic = int.from_bytes(prefix, "little")
        try:
            frame = _read_frame(stream, prefix)
            if magic == FRAME_MAGIC:
                yield {
                    "offset": offset,
                    "length": len(frame),
                    **parse_record(_decompress(decompressor, frame)),
                }
            elif magic == DICTIONARY_MAGIC:
                content = frame[8:]
                if int.from_bytes(content[:4], "little") == FRAME_MAGIC:
                    content = _decompress(zstandard.ZstdDecompressor(), content)
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(content)
                )
        except MalformedWarcError as error:
            yield {
                "offset": offset,
                "length": frame and len(frame),
                "error": str(error),
            }
            if frame is None:
                return
        offset += len(frame)
