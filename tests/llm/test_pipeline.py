"""End-to-end tests for the corpus pipeline. Documents, including low-quality ones, are synthetic."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from rowmark.plans.lineage import materialize_to_parquet
from tests.llm.support import by_id, generate_text, with_conflicting_columns
from tests.support import sample_folder

SCHEMA = "doc_id bigint, text string, lang string, source string"


def get_stage_outputs(spark, docs) -> list:
    outputs = [docs]
    for name, stage in corpus_pipeline.STAGES:
        outputs.append(
            materialize_to_parquet(stage(spark, outputs[-1], "unused"), name)
        )
    assert all(output.dtypes == docs.dtypes for output in outputs[:-1])
    return outputs[1:]


def test_each_stage_processes_previous_stage_output(spark, table):
    clean_rows = [
        (n, generate_text(n, 80 if n else 30_000), "aa", ["src0", "src5", None][n % 3])
        for n in range(30)
    ]
    edge_case_rows = [
        (30, generate_text(30, 80), None, "src0"),
        (31, f"Home | News | Shop\n{generate_text(31, 80)}", "aa", "src0"),
        (32, generate_text(31, 80).upper(), "aa", "src0"),
        (33, generate_text(33, 80).replace(" ", "### "), "aa", "src0"),
        (34, "Too short.", "aa", "src0"),
        (35, "1234 " * 80, "aa", "src0"),
        (36, None, None, None),
        (None, generate_text(1, 80), "aa", "src0"),
    ]
    docs = table(SCHEMA, *clean_rows, *edge_case_rows, clean_rows[2]).coalesce(2)
    docs = docs.withColumn("n_chars", F.length("text").cast("bigint"))
    *filtered_dfs, mixed_df, packed_df = get_stage_outputs(
        spark, with_conflicting_columns(docs, "score", "kept", "copy")
    )

    identified, cleaned, deduplicated = map(by_id, filtered_dfs)
    assert [row["doc_id"] for row in identified] == [*sorted([*range(35), 2]), None]
    assert {row["lang"] for row in identified} == {"aa"}
    assert [row["doc_id"] for row in cleaned] == [*sorted([*range(33), 2]), None]
    expected = [text for _, text, _, _ in clean_rows] + [
        generate_text(30, 80),
        generate_text(31, 80),
    ]
    assert [(row["text"], row["n_chars"]) for row in deduplicated] == [
        (t, len(t)) for t in expected
    ]
    assert all(row in deduplicated for row in by_id(mixed_df))
    first_chunk_counts = Counter(
        doc_id
        for row in packed_df.collect()
        for doc_id, start in zip(row.doc_ids, row.starts)
        if start == 0
    )
    assert first_chunk_counts == Counter(row["doc_id"] for row in by_id(mixed_df))


def test_single_document_language_is_learned_regardless_of_doc_id(spark, table):
    scripts = [" ".join(chr(0x4E00 + 5 * n + i) for i in range(5)) for n in range(12)]
    rows = [
        (n, generate_text(n, 60, script), f"l{n}", "src0")
        for n, script in enumerate(scripts)
    ]
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, table(SCHEMA, *rows).coalesce(1), "unused"
    )
    assert [tuple(row.values()) for row in by_id(filtered_df)] == rows


def test_language_filter_returns_empty_without_labels(spark, table):
    docs = table(SCHEMA, (1, generate_text(1, 60), None, "src0")).coalesce(1)
    assert corpus_pipeline.keep_known_languages(spark, docs, "unused").isEmpty()


def test_all_stages_handle_empty_input(spark, table):
    outputs = get_stage_outputs(spark, table(SCHEMA + ", n_chars bigint").coalesce(1))
    assert [output.count() for output in outputs] == [0] * 5


def test_sample_corpus_packs_sequences_near_capacity(spark):
    sequences = corpus_pipeline.run(spark, sample_folder("sf0.001"))
    n_tokens, capacity = sequences.agg(F.sum("n_tokens"), F.sum("capacity")).first()
    assert n_tokens > 0.97 * capacity > 50_000
