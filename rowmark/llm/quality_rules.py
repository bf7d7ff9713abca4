"""Rule-based quality filtering: remove low-quality lines, then flag documents that lose too much.

Implemented entirely as row-level Spark expressions, with no shuffles or Python UDFs. Processing a
text of n words takes O(n log n) time.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmark.llm.frames import let, with_struct_fields
from rowmark.llm.text import WORD_PATTERN, text_or_empty, extract_words

SYMBOL = r"[#*$%&|<>]"
LINE_RULES = ("navigation", "boilerplate", "punctuation")

# Matches through the last sentence terminator, including any closing quotes and brackets.
_COMPLETE_SENTENCES = r"""(?s)^.*(?:[.!?…؟।]["'”’»)\]]*(?=\s|$)|[。！？][」』”）]*)"""
_NOISE = rf"{SYMBOL}+|[!?]{{2,}}"

# Menu and breadcrumb separators, and lines that consist of a single common navigation link.
_MENU_SEPARATOR = r"[|•·›]|\s[»>/]\s"
_MENU_LINK = (
    r"(?i)^\W*+(?:home|menu|search|next|previous|back to top|skip to (?:main )?content|read more"
    r"|share|print|log ?(?:in|out)|sign (?:in|up|out)|register|contact us|about us)\W*+$"
)

# Phrases from site-wide notices that appear on every page.
_BOILERPLATE = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "javascript is disabled",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

_WINDOW_WORDS = 3
_POSITION_BITS = 32


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds. A removed line is attributed to the first rule it violates.

    - *navigation*: the line is a standalone link such as 'Back to top', or has at least two
      separators and at most ``max_menu_item_words`` words per item.
    - *boilerplate*: the line has at most ``max_notice_words`` words and contains one of the
      ``boilerplate`` phrases (case-insensitive).
    - *punctuation*: less than ``min_sentence_share`` of its characters are in complete sentences,
      or it has more than ``max_noise_per_word`` runs of symbols, or of '!' and '?', per word.

    A document is rejected if the removed lines contain more than ``max_lost_share`` of its words.
    Regardless of the line rules, it is also rejected if it has fewer than ``min_words`` words, or
    if more than ``max_repeat_percent`` percent of them are in repeated trigrams.
    """

    max_menu_item_words: float = 3
    max_notice_words: int = 30
    boilerplate: tuple[str, ...] = _BOILERPLATE
    min_sentence_share: float = 0.3
    max_noise_per_word: float = 0.3
    max_lost_share: float = 0.3
    min_words: int = 50
    max_repeat_percent: int = 50


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), *, text_column: str = "text"
) -> DataFrame:
    """Add quality metrics, cleaned text and a pass/fail flag to each document.

    Columns describing the original text: ``n_words``; ``word_chars`` (code points in words);
    ``n_symbols``; ``n_dup_lines`` (non-blank lines that duplicate an earlier line);
    ``n_repeat_words`` (words in repeated trigrams); and ``base_failed`` (too short or repetitive).
    Columns describing the cleanup: ``n_navigation_lines``, ``n_boilerplate_lines``,
    ``n_punctuation_lines``, ``lost_share`` and ``clean_text`` (the remaining lines unchanged,
    including blank ones). The final column, ``kept``, is the pass/fail flag.

    Null text is treated as empty: all metrics are zero and it fails the minimum word count. Values
    exactly at a threshold pass. Rows are evaluated independently, so duplicate rows get identical
    results and empty input produces empty output.
    """
    text = text_or_empty(text_column)
    lines = F.transform(F.split(text, "\n"), lambda line: _evaluate_line(line, rules))
    analysis = F.struct(
        _compute_text_metrics(text).alias("measures"), lines.alias("lines")
    )
    return with_struct_fields(
        docs,
        let(
            analysis,
            lambda doc: _evaluate_document(doc["measures"], doc["lines"], rules),
        ),
    )


def _compute_text_metrics(text: Column) -> Column:
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )

    def build_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_dup_lines": let(
                F.sort_array(non_blank_lines), _count_adjacent_duplicates
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    return let(extract_words(text), build_metrics)


def _count_adjacent_duplicates(values: Column) -> Column:
    return F.size(F.filter(values, lambda value, i: value == F.get(values, i - 1)))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorts by hash to find a small candidate set, then by n-gram text to rule out hash collisions.
    """

    def get_ngram(pos: Column) -> Column:
        return F.slice(words, pos + 1, _WINDOW_WORDS)

    def pack_hash_and_position(pos: Column) -> Column:
        return F.shiftleft(F.xxhash64(get_ngram(pos)), _POSITION_BITS).bitwiseOR(
            pos.cast("bigint")
        )

    def resolve_ngram(packed: Column) -> Column:
        pos = packed.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return F.struct(
            F.array_join(get_ngram(pos), " ").alias("words"), pos.alias("place")
        )

    def count_covered_words(positions: Column) -> Column:
        # Count only words that the next n-gram does not cover; ``least`` skips the final null.
        increments = F.transform(
            positions,
            lambda pos, i: F.least(F.get(positions, i + 1) - pos, F.lit(_WINDOW_WORDS)),
        )
        return _sum_array(increments)

    hashed = F.transform(
        F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS), pack_hash_and_position
    )
    candidates = _filter_to_duplicate_keys(
        hashed, lambda packed: F.shiftright(packed, _POSITION_BITS)
    )
    duplicates = _filter_to_duplicate_keys(
        F.transform(candidates, resolve_ngram), lambda entry: entry["words"]
    )
    n_covered = let(F.sort_array(duplicates["place"]), count_covered_words)
    return F.when(F.size(words) > _WINDOW_WORDS, n_covered).otherwise(0)


def _filter_to_duplicate_keys(entries: Column, key) -> Column:
    """Return the entries whose ``key`` is not unique. Entries must sort primarily by that key."""

    def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (key(entry) == key(F.get(sorted_entries, i - 1)))
            | (key(entry) == key(F.get(sorted_entries, i + 1))),
        )

    return let(F.sort_array(entries), keep_adjacent_duplicates)


def _evaluate_line(line: Column, rules: QualityRules) -> Column:
    """Return a struct of ``text``, ``n_words`` and ``breaks`` (first violated rule, or null)."""

    def build_result(n_words: Column) -> Column:
        violated_rule = (
            F.when(n_words == 0, None)
            .when(_is_navigation(line, rules), "navigation")
            .when(_is_boilerplate(line, n_words, rules), "boilerplate")
            .when(_is_badly_punctuated(line, n_words, rules), "punctuation")
        )
        return F.struct(
            line.alias("text"), n_words.alias("n_words"), violated_rule.alias("breaks")
        )

    return let(F.regexp_count(line, F.lit(WORD_PATTERN)), build_result)


def _is_navigation(line: Column, rules: QualityRules) -> Column:
    def is_menu(items: Column) -> Column:
        n_words = F.regexp_count(F.array_join(items, " "), F.lit(WORD_PATTERN))
        return (F.size(items) > 2) & (
            n_words <= F.size(items) * rules.max_menu_item_words
        )

    return line.rlike(_MENU_LINK) | let(F.split(line, _MENU_SEPARATOR), is_menu)


def _is_boilerplate(line: Column, n_words: Column, rules: QualityRules) -> Column:
    phrases = F.lit([phrase.lower() for phrase in rules.boilerplate]).cast(
        "array<string>"
    )
    has_phrase = let(
        F.lower(line), lambda lower: F.exists(phrases, lambda p: lower.contains(p))
    )
    return (n_words <= rules.max_notice_words) & has_phrase


def _is_badly_punctuated(line: Column, n_words: Column, rules: QualityRules) -> Column:
    sentence_chars = F.length(F.regexp_extract(line, _COMPLETE_SENTENCES, 0))
    is_fragment = sentence_chars < F.length(F.rtrim(line)) * rules.min_sentence_share
    return is_fragment | (
        F.regexp_count(line, F.lit(_NOISE)) > n_words * rules.max_noise_per_word
    )


def _evaluate_document(metrics: Column, lines: Column, rules: QualityRules) -> Column:
    def count_violations(rule: str) -> Column:
        return F.size(
            F.filter(lines["breaks"], lambda violation: violation == rule)
        ).cast("bigint")

    n_words = metrics["n_words"]
    is_repetitive = 100 * metrics["n_repeat_words"] > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    removed_lines = F.filter(lines, lambda line: line["breaks"].isNotNull())
    remaining_lines = F.filter(lines, lambda line: line["breaks"].isNull())
    lost_share = _sum_array(removed_lines["n_words"]) / F.greatest(n_words, F.lit(1))
    fields = {
        "base_failed": base_failed,
        **{f"n_{rule}_lines": count_violations(rule) for rule in LINE_RULES},
        "lost_share": lost_share,
        "clean_text": F.array_join(remaining_lines["text"], "\n"),
        "kept": ~base_failed & (lost_share <= rules.max_lost_share),
    }
    for name, value in fields.items():
        metrics = metrics.withField(name, value)
    return metrics


def _sum_array(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda acc, x: acc + x)
