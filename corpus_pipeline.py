"""Build training sequences from raw documents: ``spark-submit corpus_pipeline.py TABLES OUTPUT``.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Every stage except the last preserves its input columns, including any extra ones. All stages
accept an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmark import llm
from rowmark.llm import queries
from rowmark.llm.frames import restore_columns, stash_columns
from rowmark.llm.language import UNDETERMINED
from rowmark.plans.lineage import materialize_to_parquet

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents with a language score of at least ``MIN_LANGUAGE_SCORE`` and set ``lang``.

    The model is fitted on all labelled documents; if there are none, every document is dropped.
    Documents whose text is null or contains no letters are also dropped. A null or incorrect
    ``lang`` is replaced with the predicted language.
    """
    predictions_df = llm.identify_languages(
        stash_columns(docs, "text"), llm.fit_languages(docs)
    )
    is_known_language = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return restore_columns(
        predictions_df.filter(is_known_language),
        docs.columns,
        {"lang": F.col("lang_pred")},
    )


def keep_clean_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out lines and documents that fail the quality rules.

    Null and empty texts are dropped as too short. ``n_chars`` is recomputed from the cleaned text.
    """
    valid_df = llm.apply_quality_rules(stash_columns(docs, "text")).filter("kept")
    cleaned_columns = {
        "text": F.col("clean_text"),
        "n_chars": F.length("clean_text").cast("bigint"),
    }
    return restore_columns(valid_df, docs.columns, cleaned_columns)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row of each group of near duplicates or repeated rows: that with the smallest id."""
    return llm.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Upsampled documents appear as duplicate rows.

    A null source gets the same default weight as any source not listed in the mixture.
    """
    weights = queries.SOURCE_WEIGHTS, queries.OTHER_SOURCE_WEIGHT
    return llm.mix_sources(docs, *weights, copy_column=None)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into sequences of token ids."""
    return llm.pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_clean_text),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each stage's output to Parquet."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs
