"""Streaming parser for WARC files of any size.

Spark's text source breaks a file into chunks at each line that looks like a record start, and
splits uncompressed files across tasks at those boundaries. A payload can contain such a line too,
so only a record's Content-Length determines where it ends. If every split of a file ends on a
record boundary, every split also starts on one. Otherwise, the parser falls back to sorting that
file's chunks and streaming them through a single task.
"""

import base64
import hashlib
import io
import re
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rowmark.plans.joins import skew_aware_lookup
from rowmark.plans.lineage import materialize_to_parquet

# Record delimiters defined by the WARC standard.
RECORD_END = b"\r\n\r\n"
_RECORD_START = b"WARC/"

_SEPARATOR = b"\n" + _RECORD_START
_PARSED_ARROW_SCHEMA = pa.schema(
    [("file", pa.string()), ("header", pa.binary()), ("payload", pa.binary())]
)
_PARSED_SCHEMA = "file string, header binary, payload binary"
_BATCH_BYTES = 16_000_000


def parse_files(spark: SparkSession, path: str) -> DataFrame:
    """Parse and eagerly materialize the ``header`` and ``payload`` of each record in ``path``."""
    chunks = spark.read.text(path, lineSep=_SEPARATOR.decode()).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS place",
        "binary(value) AS chunk",
    )
    parsed_splits = chunks.mapInArrow(
        partial(_parse_splits, whole_files=False), _PARSED_SCHEMA
    )
    records = materialize_to_parquet(parsed_splits, "warc-records")
    failed_files = materialize_to_parquet(
        records.filter("header IS NULL").select("file").distinct(), "warc-doubtful"
    )
    if not failed_files.isEmpty():
        retry_chunks = skew_aware_lookup(chunks, failed_files, "file", "semi")
        ordered = retry_chunks.repartition("file").sortWithinPartitions(
            "file", "split", "place"
        )
        reparsed = ordered.mapInArrow(
            partial(_parse_splits, whole_files=True), _PARSED_SCHEMA
        )
        valid_records = skew_aware_lookup(records, failed_files, "file", "anti")
        records = valid_records.union(materialize_to_parquet(reparsed, "warc-records"))
    return records.select("header", "payload")


class _ChunkReader(io.RawIOBase):
    """File-like reader over an iterator of byte chunks that keeps only one chunk in memory."""

    def __init__(self, parts: Iterator[bytes]):
        self._parts = filter(None, parts)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        self._rest = self._rest or memoryview(next(self._parts, b""))
        n_bytes = min(len(buffer), len(self._rest))
        buffer[:n_bytes], self._rest = self._rest[:n_bytes], self._rest[n_bytes:]
        return n_bytes


def _parse_splits(
    batches: Iterator[pa.RecordBatch], whole_files: bool
) -> Iterator[pa.RecordBatch]:
    """Parse records per file or per split. A failed split emits a row with a null header."""
    rows = (row for batch in batches for row in batch.to_pylist())
    group_key = (
        (lambda row: (row["file"], 0)) if whole_files else itemgetter("file", "split")
    )
    for (file, split), group in groupby(rows, group_key):
        parts = _restore_separators(
            map(itemgetter("chunk"), group), opens_file=split == 0
        )
        try:
            yield from _parse_stream(file, io.BufferedReader(_ChunkReader(parts)))
        except ValueError as error:
            if whole_files:
                raise ValueError(f"{file}: {error}") from error
            yield pa.RecordBatch.from_pylist([{"file": file}], _PARSED_ARROW_SCHEMA)


def _restore_separators(chunks: Iterator[bytes], opens_file: bool) -> Iterator[bytes]:
    """Reinsert the separators. At a split boundary, the newline belongs to the earlier split."""
    prefix = b"" if opens_file else _RECORD_START
    chunk = b""
    for chunk in chunks:
        yield from (prefix, chunk)
        prefix = _SEPARATOR
    if chunk.endswith(b"\r"):
        yield b"\n"


def _parse_stream(file: str, stream: BinaryIO) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    while version_line := stream.readline():
        header, payload = _parse_record(version_line, stream)
        rows.append({"file": file, "header": header, "payload": payload})
        n_bytes += len(header) + len(payload)
        if n_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _PARSED_ARROW_SCHEMA)
            rows, n_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _PARSED_ARROW_SCHEMA)


def _parse_record(version_line: bytes, stream: BinaryIO) -> tuple[bytes, bytes]:
    """Parse one record into its header bytes (including any HTTP header) and its payload."""
    lines = [version_line]
    while lines[-1].strip():
        lines.append(stream.readline())
    pairs = (line.partition(b":") for line in lines[1:])
    fields = {name.lower(): value.strip() for name, _, value in pairs}
    if (
        not version_line.startswith(_RECORD_START)
        or not fields.get(b"content-length", b"").isdigit()
    ):
        raise ValueError("a record has no WARC header with a length")
    block = _read_up_to(stream, int(fields[b"content-length"]))
    if stream.read(len(RECORD_END)) != RECORD_END:
        raise ValueError("a record does not end where its length says")

    is_http = fields.get(b"content-type", b"").lower().startswith(b"application/http")
    blank_line = re.search(rb"\r?\n\r?\n", block) if is_http else None
    payload_start = blank_line.end() if blank_line else 0
    declared_digest = re.fullmatch(
        rb"sha1:([A-Z2-7]{32})", fields.get(b"warc-payload-digest", b"")
    )
    if (
        declared_digest
        and fields.get(b"warc-type") == b"response"
        and b"warc-truncated" not in fields
    ):
        if declared_digest[1] != base64.b32encode(
            hashlib.sha1(block[payload_start:]).digest()
        ):
            raise ValueError(
                f"a payload does not have its digest {declared_digest[0].decode()}"
            )
    return b"".join(lines) + block[:payload_start], block[payload_start:]


def _read_up_to(stream: BinaryIO, n_bytes: int) -> bytes:
    """Read up to ``n_bytes`` in chunks, so a corrupt record length can't force a huge allocation."""
    parts = []
    while part := stream.read(min(n_bytes, _BATCH_BYTES)):
        parts.append(part)
        n_bytes -= len(part)
    return b"".join(parts)
