"""Byte-exact round-trip tests for the content-addressed archive. Pages and records are synthetic."""

import base64
import gzip
import hashlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.errors import PythonException, SparkRuntimeException

from rowmark import llm
from rowmark.llm.queries import ARCHIVED_PAGES_SQL, archived_pages
from rowmark.llm.warc_files import parse_files
from tests.llm.support import with_conflicting_columns
from tests.support import (
    assert_matches_sql,
    assert_rows,
    collect_rows,
    sample_folder,
    settings,
)

SCHEMA = "page_id bigint, url string, html string"
PAGES = [
    (
        -4,
        "http://example.org/a b\r\nWARC-Refers-To: <urn:page:crawl:1>",
        "<p>é🎁\0</p>",
    ),
    (2, None, None),
    (1, "http://example.org/", ""),
    (3, "http://example.org/inner", "WARC/1.1\r\nWARC-Type: revisit\r\n\r\n\r\n\r\n"),
    (5, "http://example.org/long", "long " * 400_000),
    *((n, f"http://example.org/{n}", "<p>the same</p>") for n in range(40, 9, -1)),
]


def sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_external_record(fields: str, block: bytes) -> bytes:
    return (
        f"WARC/1.0\r\n{fields}content-length:  {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def write_and_read_archive(spark, records, path):
    llm.write_archive(records, str(path))
    return llm.read_archive(spark, str(path))


def test_sample_pages_match_reference_sql(spark):
    folder = sample_folder("sf0.01")
    assert_matches_sql(archived_pages(spark, folder), ARCHIVED_PAGES_SQL, folder)


@pytest.mark.parametrize(
    "rows", [[*PAGES, PAGES[0], PAGES[-1]], []], ids=["odd", "empty"]
)
def test_edge_case_pages_match_reference_sql(spark, table, tiny_blocks, tmp_path, rows):
    pages = with_conflicting_columns(
        table(SCHEMA, *rows).coalesce(2), "address", "header"
    )
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    assert_matches_sql(
        archived_pages(spark, str(tmp_path)), ARCHIVED_PAGES_SQL, str(tmp_path)
    )


def test_payloads_are_deduplicated_and_records_round_trip(spark, table, tmp_path):
    original_df = write_and_read_archive(
        spark, llm.page_records(table(SCHEMA, *PAGES).coalesce(2)), tmp_path / "first"
    )
    assert pq.read_table(tmp_path / "first" / "payloads").num_rows == 5
    llm.write_warc_files(original_df, str(tmp_path / "files"))
    reimported_df = write_and_read_archive(
        spark, llm.read_warc_files(spark, str(tmp_path / "files")), tmp_path / "second"
    )
    records = Counter(collect_rows(original_df.select("record")))
    assert (
        len(records) == len(PAGES)
        and Counter(collect_rows(reimported_df.select("record"))) == records
    )


def test_revisit_records_skip_small_payloads_and_order_null_ids_last(
    spark, table, tmp_path
):
    pages = table(
        SCHEMA, (1, "u", "ab"), (2, "u", "ab"), (None, "u", "abc"), (4, "u", "abc")
    )
    records = llm.page_records(pages.coalesce(1), collection="c", min_revisit_bytes=3)
    expected = [
        ("<urn:page:c:1>", "response", "u", None, 2, sha1(b"ab")),
        ("<urn:page:c:2>", "response", "u", None, 2, sha1(b"ab")),
        ("<urn:page:c:>", "revisit", "u", "<urn:page:c:4>", 3, sha1(b"abc")),
        ("<urn:page:c:4>", "response", "u", None, 3, sha1(b"abc")),
    ]
    assert_rows(
        llm.describe_records(write_and_read_archive(spark, records, tmp_path / "a")),
        expected,
    )


def test_external_records_round_trip_byte_for_byte(spark, tmp_path):
    body = bytes(range(256))
    http_fields = "WARC-Type: response\r\nContent-Type: application/http\r\n"
    records = [
        make_external_record(
            "warc-type:warcinfo\r\nX-Folded: a\r\n  b\r\n", b"software: none"
        ),
        make_external_record(http_fields, b"HTTP/1.0 200 OK\nServer: \xff\n\n" + body),
        make_external_record(
            f"{http_fields}WARC-Payload-Digest: sha1:{sha1(body)}\r\n",
            b"HTTP/1.1 200\r\n\r\n" + body,
        ),
        make_external_record("WARC-Type: resource\r\n", b""),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "in" / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    result = write_and_read_archive(
        spark, llm.read_warc_files(spark, str(tmp_path / "in")), tmp_path / "out"
    )
    assert_rows(result.select("record"), zip(records * 2))
    assert pq.read_table(tmp_path / "out" / "payloads").num_rows == 3


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (make_external_record("", b"cut short")[:-7], "does not end"),
        (b"no record\r\n\r\n", "no WARC header"),
        (
            make_external_record(
                f"WARC-Type: response\r\nWARC-Payload-Digest: sha1:{sha1(b'a')}\r\n",
                b"b",
            ),
            "does not have its digest",
        ),
    ],
    ids=["cut", "foreign", "altered"],
)
def test_corrupt_file_error_includes_filename(spark, tmp_path, content, complaint):
    # The file is intentionally corrupt.
    (tmp_path / "bad.warc").write_bytes(content)
    with pytest.raises(PythonException, match=f"bad.warc: .*{complaint}"):
        llm.read_warc_files(spark, str(tmp_path))


@pytest.mark.parametrize("stored", [[b"altered"], []], ids=["altered", "absent"])
def test_read_archive_fails_on_corrupt_or_missing_payload(spark, tmp_path, stored):
    # Build an intentionally corrupt archive manually.
    address = hashlib.sha256(b"original").digest()
    headers = {"header": [b"h"], "address": [address], "holds_payload": [True]}
    payloads = {
        "address": [address] * len(stored),
        "compressed": [*map(zstandard.compress, stored)],
    }
    pq.write_table(pa.table(headers), tmp_path / "headers")
    pq.write_table(
        pa.table(payloads, pa.schema({name: pa.binary() for name in payloads})),
        tmp_path / "payloads",
    )
    with pytest.raises(SparkRuntimeException, match="absent or damaged"):
        llm.read_archive(spark, str(tmp_path)).collect()


def make_resource_record(block: bytes) -> bytes:
    header = f"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize("split_bytes", [173, 600, 1 << 20])
def test_parsed_records_are_independent_of_split_size(spark, tmp_path, split_bytes):
    # Synthetic payloads cover empty content, invalid UTF-8, and WARC files nested in a record.
    plain = [
        make_resource_record(bytes(range(120, 120 + n % 4 * n))) for n in range(20)
    ]
    nested = [
        plain[1],
        make_resource_record(b"".join(plain[:9])),
        make_resource_record(b"\nWARC/\nWARC/\r"),
        plain[0],
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(plain))
    (tmp_path / "nested.warc").write_bytes(b"".join(nested))
    (tmp_path / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, nested)))
    (tmp_path / "empty.warc").write_bytes(b"")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        parsed = parse_files(spark, str(tmp_path)).collect()
    actual = [bytes(header + payload) + b"\r\n\r\n" for header, payload in parsed]
    assert sorted(actual) == sorted(plain + 2 * nested)


def test_uncompressed_file_is_parsed_by_multiple_tasks(spark, tmp_path):
    (tmp_path / "large.warc").write_bytes(
        b"".join(make_resource_record(b"%d" % n) for n in range(1000))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 10_000}):
        parsed = parse_files(spark, str(tmp_path))
    assert parsed.distinct().count() == parsed.count() == 1000
    assert len(parsed.inputFiles()) == 6
