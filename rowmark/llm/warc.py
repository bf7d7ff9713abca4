"""Store WARC records in a content-addressed archive.

An archive consists of two Parquet tables. ``payloads`` stores deduplicated, compressed payloads
keyed by their SHA-256 content *address*. ``headers`` stores the exact bytes preceding each record's
payload, along with that payload's address. Joining the two reconstructs every record byte for byte.
"""

import posixpath
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmark.llm.frames import let
from rowmark.llm.text import text_or_empty
from rowmark.llm.warc_files import RECORD_END, parse_files
from rowmark.plans.joins import skew_aware_lookup
from rowmark.plans.lineage import materialize_to_parquet
from rowmark.schema import col

# Profile URI for digest-based revisit records, as defined by the WARC 1.1 standard.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Base32 alphabets used by Spark's ``conv`` and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_HEADERS_SCHEMA = "header binary, address binary, holds_payload boolean"
_PAYLOADS_SCHEMA = "address binary, compressed binary"


class Records(NamedTuple):
    """WARC records ready to be written to an archive.

    ``headers`` has ``header``, ``address`` and ``holds_payload``, which is false for a record that
    only references its payload. ``payloads`` has a ``payload`` for each address and may contain
    duplicates.
    """

    headers: DataFrame
    payloads: DataFrame


def page_records(
    pages: DataFrame,
    *,
    collection: str = "crawl",
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> Records:
    """Build one WARC record per page, with its UTF-8 HTML as the payload. Hashes pages eagerly.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest ID becomes the response record, and the others become revisit records that refer to
    it. Record IDs have the form ``urn:page:<collection>:<page id>``.

    Null HTML becomes an empty payload and a null URL becomes 'about:blank'; whitespace in URLs is
    percent-encoded. A null page ID is omitted from the record ID and sorts last. Rows tied on the
    smallest ID all become responses, so duplicate rows produce duplicate records. Other columns
    are ignored, and empty input produces an empty archive.
    """
    payload = text_or_empty(html_column).cast("binary")
    digests = pages.select(
        col(id_column).alias("id"),
        _target_uri(col(url_column)).alias("uri"),
        _compute_content_address(payload).alias("address"),
        _sha1_base32(payload).alias("digest"),
        F.octet_length(payload).alias("n_bytes"),
    )
    digests = materialize_to_parquet(digests, "page-digests")
    first_page = F.min(F.struct(F.isnull("id").alias("lacks_id"), "id", "uri"))
    canonical_pages = digests.groupBy("address").agg(first_page.alias("first"))
    joined = skew_aware_lookup(
        digests, canonical_pages, "address", measure=False
    ).withColumn(
        "holds_payload",
        F.expr("id <=> first.id") | (F.col("n_bytes") < min_revisit_bytes),
    )
    header = _build_page_header(collection, captured_at).cast("binary")
    headers = joined.select(header.alias("header"), "address", "holds_payload")
    return Records(headers, pages.select(payload.alias("payload")))


def read_warc_files(spark: SparkSession, path: str) -> Records:
    """Eagerly parse WARC files into records.

    No task loads a whole file into memory. Uncompressed files are split across tasks, while each
    '.gz' file is streamed through a single task. A malformed record, or a response whose payload
    does not match its declared SHA-1 digest, fails the job with an error naming the file. Empty
    files yield no records.
    """
    parsed = parse_files(spark, path)
    address = _compute_content_address(F.col("payload")).alias("address")
    headers = parsed.select("header", address, F.lit(True).alias("holds_payload"))
    return Records(headers, parsed.select("payload"))


def write_archive(records: Records, path: str) -> None:
    """Write records to a new archive, payloads first so no header references a missing payload."""
    payload = F.col("payload")
    compressed_payloads = records.payloads.select(
        _compute_content_address(payload).alias("address"),
        F.arrow_udf(_compress, "binary")(payload).alias("compressed"),
    )
    compressed_payloads.dropDuplicates(["address"]).write.parquet(
        posixpath.join(path, "payloads"), compression="none"
    )
    records.headers.write.parquet(posixpath.join(path, "headers"), compression="zstd")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``record`` as its original bytes, with the ``payload`` it contains or references.

    The job fails if a payload is missing or its hash does not match its content address.
    """
    headers = spark.read.schema(_HEADERS_SCHEMA).parquet(
        posixpath.join(path, "headers")
    )
    payloads = spark.read.schema(_PAYLOADS_SCHEMA).parquet(
        posixpath.join(path, "payloads")
    )
    joined = skew_aware_lookup(headers, payloads, "address", measure=False)
    decompressed = joined.withColumn(
        "payload", F.arrow_udf(_decompress, "binary")("compressed")
    )
    message = F.concat(
        F.lit("the archive's payload is absent or damaged: "), F.hex("address")
    )
    hash_matches = _compute_content_address(F.col("payload")) == F.col("address")
    verified = decompressed.withColumn(
        "payload",
        F.when(hash_matches, F.col("payload")).otherwise(F.raise_error(message)),
    )
    body = F.when(F.col("holds_payload"), F.col("payload")).otherwise(F.lit(b""))
    return verified.select(
        F.concat("header", body, F.lit(RECORD_END)).alias("record"), "payload"
    )


def write_warc_files(
    archive_df: DataFrame, path: str, compression: str = "gzip"
) -> None:
    """Export the result of ``read_archive`` as standard WARC files, one per task."""
    trimmed = F.expr(f"substring(record, 1, length(record) - {len(RECORD_END)})").cast(
        "string"
    )
    archive_df.select(trimmed).write.text(
        path, compression, lineSep=RECORD_END.decode()
    )


def describe_records(archive_df: DataFrame) -> DataFrame:
    """Return the main header fields, payload size and payload SHA-1 of ``read_archive`` rows."""
    header = F.substring_index(F.col("record").cast("string"), RECORD_END.decode(), 1)

    def extract_field(name: str) -> Column:
        return F.get(
            F.regexp_extract_all("header", F.lit(rf"(?i)\n{name}:[ \t]*([^\r\n]*)")), 0
        )

    return archive_df.withColumn("header", header).select(
        extract_field("WARC-Record-ID").alias("record_id"),
        extract_field("WARC-Type").alias("record_type"),
        extract_field("WARC-Target-URI").alias("target_uri"),
        extract_field("WARC-Refers-To").alias("refers_to"),
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        _sha1_base32(F.col("payload")).alias("payload_digest"),
    )


def extract_page_id(record_id: Column) -> Column:
    """Extract the integer page ID from a ``page_records`` record ID, or null if there is none."""
    return F.regexp_extract(record_id, r"^<urn:page:.*:(-?\d+)>$", 1).try_cast("bigint")


def _build_page_header(collection: str, captured_at: str) -> Column:
    """Build the WARC and HTTP headers for a page, omitting null fields."""

    def build_record_id(id_column: str) -> Column:
        page_id = F.coalesce(F.col(id_column).cast("string"), F.lit(""))
        return F.concat(F.lit(f"<urn:page:{collection}:"), page_id, F.lit(">"))

    is_revisit = ~F.col("holds_payload")
    http_header = F.concat(
        F.lit(
            "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
        ),
        F.col("n_bytes").cast("string"),
        F.lit("\r\n\r\n"),
    )
    block_bytes = F.octet_length(http_header) + F.when(is_revisit, 0).otherwise(
        F.col("n_bytes")
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("id"),
        "WARC-Date": F.lit(captured_at),
        "WARC-Target-URI": F.col("uri"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, build_record_id("first.id")),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("first.uri")),
        "WARC-Refers-To-Date": F.when(is_revisit, captured_at),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": block_bytes.cast("string"),
    }
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), http_header)


def _target_uri(url: Column) -> Column:
    for character in " \t\r\n":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return F.coalesce(url, F.lit("about:blank"))


def _compute_content_address(payload: Column) -> Column:
    return F.unhex(F.sha2(payload, 256))


def _sha1_base32(payload: Column) -> Column:
    def hex_to_base32(digest: Column) -> Column:
        # Every 10 hex digits map to 8 base32 digits.
        parts = [
            F.conv(F.substring(digest, start, 10), 16, 32) for start in (1, 11, 21, 31)
        ]
        return F.concat(*(F.lpad(part, 8, "0") for part in parts))

    return F.translate(
        let(F.sha1(payload), hex_to_base32), _CONV_DIGITS, _BASE32_DIGITS
    )


def _compress(payloads: pa.Array) -> pa.Array:
    compress = zstandard.ZstdCompressor().compress
    return pa.array([compress(payload.as_py()) for payload in payloads], pa.binary())


def _decompress(frames: pa.Array) -> pa.Array:
    decompress = zstandard.ZstdDecompressor().decompress
    return pa.array(
        [frame and decompress(frame) for frame in frames.to_pylist()], pa.binary()
    )
