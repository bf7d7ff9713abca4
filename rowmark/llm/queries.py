"""Queries that run each corpus operator on a directory of tables with its production settings.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding), each stored as
``<name>.parquet``.
"""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmark import llm
from rowmark.llm.warc import extract_page_id
from rowmark.plans.lineage import new_scratch_path

# Data mixture weights: three sources are upweighted and all others are weighted equally.
SOURCE_WEIGHTS = {"src0": 3.0, "src1": 2.0, "src2": 2.0}
OTHER_SOURCE_WEIGHT = 1.0

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(data_dir, f"{table}.parquet"))


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether a document is in ``fold``, by the CRC-32 of its id. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 512 to 8,192 tokens."""
    return llm.pack_documents(read(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses, their terms and the matching sentences."""
    scanned = llm.scan_licenses(read(spark, data_dir, "documents"))
    return scanned.select("doc_id", "licenses", "license_terms", "license_sentences")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC records, read them back and return each record's metadata."""
    path = new_scratch_path(spark, "archive")
    llm.write_archive(llm.page_records(read(spark, data_dir, "pages")), path)
    return llm.describe_records(llm.read_archive(spark, path)).select(
        extract_page_id(F.col("record_id")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        extract_page_id(F.col("refers_to")).alias("refers_to"),
    )


ARCHIVED_PAGES_SQL = """
    WITH hashed AS (
        SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
               min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
        FROM pages
    )
    SELECT page_id, strlen(payload) AS payload_bytes,
           array_to_string([
               substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', ('0b' || substr(bits, i, 5))::INT + 1, 1)
               FOR i IN range(1, 160, 5)
           ], '') AS payload_digest,
           CASE WHEN page_id = first_id THEN 'response' ELSE 'revisit' END AS record_type,
           nullif(first_id, page_id) AS refers_to
    FROM hashed
"""


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth embedding."""
    embeddings = read(spark, data_dir, "embeddings")
    return llm.nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 20 = 0"), k=20
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id in its group of near duplicates."""
    docs = read(spark, data_dir, "documents")
    return llm.near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, pass/fail flags and line removal statistics."""
    evaluated = llm.apply_quality_rules(read(spark, data_dir, "documents"))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    removal_cols = [
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
        "lost_share",
    ]
    return evaluated.select(
        "doc_id", *metric_cols, "base_failed", "kept", *removal_cols
    )


TEXT_MEASURES_SQL = r"""
    WITH texts AS (
        SELECT doc_id, coalesce(text, '') AS body,
               regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
               [line FOR line IN string_split(body, chr(10))
                IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM documents
    ), placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
    ), runs AS (
        SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS run
        FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    ), repeated AS (
        SELECT doc_id, place FROM runs QUALIFY count(run) OVER (PARTITION BY doc_id, run) > 1
    ), covered AS (
        SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) t(step) GROUP BY 1
    )
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM texts LEFT JOIN covered USING (doc_id)
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on 90% of the corpus."""
    return llm.score_texts(
        read(spark, data_dir, "documents"), training=~in_fold(0, 10), order=3
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample documents by source weight and shuffle them, preserving the total amount of text."""
    return llm.mix_sources(
        read(spark, data_dir, "documents"), SOURCE_WEIGHTS, OTHER_SOURCE_WEIGHT
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag whether it was held out from training."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = llm.identify_languages(
        docs, llm.fit_languages(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality using two co-trained classifiers."""
    return llm.classify_quality(
        read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    )
