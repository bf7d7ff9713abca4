"""Tests for text quality rules. Navigation, boilerplate and low-quality lines are synthetic."""

import random
import re
from collections import Counter

from rowmark.llm import QualityRules, apply_quality_rules
from rowmark.llm.queries import TEXT_MEASURES_SQL, quality_verdicts
from tests.llm.support import (
    by_id,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_matches_sql, sample_folder

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def measures(text: str | None) -> list:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return [
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    ]


def test_metrics_match_reference_for_edge_cases_and_random_text(texts):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "A",
        "🎁",
        "#|",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\x0b",
        " ",
        " ",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(300)
    ]
    half_repeated = " ".join(
        [generate_text(1, 20), generate_text(2, 40), generate_text(1, 20)]
    )
    edge_cases = [
        None,
        "",
        "\n\n",
        "a a a",
        "a a a a",
        "ab c d a bc d",
        half_repeated,
        half_repeated,
    ]
    inputs = [
        *edge_cases,
        generate_text(3, 100_000),
        "same line\n" * 50_000,
        "-" * 300_000,
        *random_texts,
    ]
    rows = by_id(
        apply_quality_rules(with_conflicting_columns(texts(*inputs), "kept", "N_WORDS"))
    )
    assert [[row[name] for name in METRIC_COLUMNS] for row in rows] == list(
        map(measures, inputs)
    )
    assert [row["kept"] for row in rows[:11]] == [False] * 6 + [True] * 3 + [False] * 2
    assert rows[0]["clean_text"] == "" and rows[0]["a.b"] == "extra"


def test_removed_lines_are_counted_under_matching_rule(texts):
    rule_by_line = {
        "Home | News | About us | Contact.": "navigation",
        "Shop » Garden » Tools": "navigation",
        "[ Back to top ]": "navigation",
        "This site uses Cookies.": "boilerplate",
        "a heading without an end": "punctuation",
        "BUY!! NOW!! CHEAP!!": "punctuation",
        "so### very*** odd.": "punctuation",
        "She said, “It costs $5, which is 20% more than it did a year ago.” ": None,
        "Either a | b or c | d may be written there, as the manual explains at length.": None,
        "A whole sentence stands here. And then": None,
        "今日は晴れです。": None,
        generate_text(1, 40) + " That is our privacy policy.\r": None,
        " ": None,
    }
    for row, (line, rule) in zip(
        by_id(apply_quality_rules(texts(*rule_by_line))), rule_by_line.items()
    ):
        violated_rules = [
            name
            for name in ("navigation", "boilerplate", "punctuation")
            if row[f"n_{name}_lines"]
        ]
        assert (violated_rules, row["clean_text"]) == (
            ([rule], "") if rule else ([], line)
        ), line


def test_document_is_rejected_above_max_lost_share(texts):
    body = f"{generate_text(1, 30)}\n\n{generate_text(2, 30)}"
    docs = texts(*(f"{generate_text(3, n).replace('.', '')}\n{body}" for n in (20, 21)))
    rows = by_id(apply_quality_rules(docs, QualityRules(max_lost_share=0.25)))
    assert [(row["kept"], row["clean_text"]) for row in rows] == [
        (True, body),
        (False, body),
    ]
    assert apply_quality_rules(texts()).count() == 0


def test_sample_corpus_is_evaluated_in_single_native_pass(spark, sample):
    folder = sample_folder("sf0.01")
    quality_df = quality_verdicts(spark, folder)
    plan = get_executed_plan(quality_df.filter("kept"))
    assert (
        not re.search("Python|Arrow|Exchange", plan)
        and plan.count("regexp_extract(") == 1
    )
    assert_matches_sql(
        quality_df.select("doc_id", *METRIC_COLUMNS), TEXT_MEASURES_SQL, folder
    )
    labeled_rows = (
        quality_df.filter("NOT base_failed").join(sample("labels"), "doc_id").collect()
    )
    assert sum(row.kept == bool(row.quality) for row in labeled_rows) >= 0.99 * len(
        labeled_rows
    )
