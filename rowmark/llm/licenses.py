"""License detection by sentence matching.

Implements German, Manabe and Inoue, "A sentence-matching method for automatic license
identification of source code files" (2010), using Spark expressions that require no shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmark.llm.frames import let, with_struct_fields
from rowmark.llm.license_rules import (
    KEYWORDS,
    PREAMBLE,
    RULES,
    SENTENCE_PATTERNS,
    TERMS,
    LicenseRule,
)
from rowmark.llm.text import text_or_empty

# Fallback IDs for unmatched sentences: UNKNOWN if license-related, PROSE otherwise.
UNKNOWN, PROSE = "unknown", "prose"

# Sentences end at terminal punctuation (except after an abbreviation) or a blank line. Notices are
# line-wrapped, so a single newline only ends a sentence when it follows a license tag line.
_TAG_LINE = r"(?im)^[ \t#*/;-]{0,20}((?:SPDX-License-Identifier|licen[sc]e):.*)$"
_SENTENCE_END = r"[.!?](?<!\b(?i:v|ver|inc|ltd|co)\.)\s+|\n[ \t\r#*/]*\n"


def scan_licenses(
    docs: DataFrame,
    *,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    keywords: Sequence[str] = KEYWORDS,
    text_column: str = "text",
) -> DataFrame:
    """Scan the full text of each document and add columns describing the detected licenses.

    Each text is split into sentences, which are normalised and mapped to the IDs of the matching
    patterns in ``sentences``. Every pattern must contain one of the ``keywords``. The ``rules`` are
    then applied in order: a rule matches when its sentences appear consecutively, and consumes
    those sentences. Adds the following columns:

    - ``licenses``: the distinct licenses, in order of appearance.
    - ``license_terms``: the most restrictive terms among them. If no license matches, this is
      'unknown' when any sentence mentions licensing, and 'none' otherwise.
    - ``license_sentences``: the matched sentence IDs, in order, as evidence; 'unknown' marks a
      licensing or copyright sentence that matches no pattern.

    Null or empty text yields no licenses. Rows are scanned independently, so duplicate rows get
    identical results and empty input produces empty output.
    """
    text = text_or_empty(text_column)
    # Strip non-ASCII characters: no keyword contains them, and they slow down lowercasing.
    has_keyword = let(
        F.lower(F.regexp_replace(text, r"[^\x00-\x7F]", "")),
        _make_keyword_predicate(keywords),
    )
    matched_ids = F.flatten(
        F.transform(
            _extract_normalised_sentences(text),
            lambda s: _match_sentence_ids(s, sentences, keywords),
        )
    )
    sentence_ids = F.when(has_keyword, matched_ids).otherwise(
        F.array().cast("array<string>")
    )
    return with_struct_fields(
        docs, let(sentence_ids, lambda ids: _match_rules(ids, rules))
    )


def _make_keyword_predicate(keywords: Sequence[str]):
    return lambda text: F.exists(
        F.lit(list(keywords)), lambda keyword: text.contains(keyword)
    )


def _extract_normalised_sentences(text: Column) -> Column:
    """Split text into normalised sentences, dropping those with no words, such as list markers."""

    def normalise(sentence: Column) -> Column:
        cleaned = F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " ")
        return F.replace(F.trim(cleaned), F.lit("licenc"), F.lit("licens"))

    raw_sentences = F.split(
        F.regexp_replace(text, _TAG_LINE, "\n\n$1\n\n"), _SENTENCE_END
    )
    return F.filter(
        F.transform(raw_sentences, normalise),
        lambda sentence: sentence.rlike(r"\p{L}{2}"),
    )


def _match_sentence_ids(
    sentence: Column, sentences: Mapping[str, str], keywords: Sequence[str]
) -> Column:
    """Return the IDs for a sentence. Several can match if missing punctuation merged sentences."""
    match_positions = [
        F.struct(
            F.regexp_instr(sentence, F.lit(rf"\b(?:{pattern})\b")).alias("place"),
            F.lit(name).alias("name"),
        )
        for name, pattern in sentences.items()
    ]
    matched_ids = F.sort_array(
        F.filter(F.array(*match_positions), lambda match: match["place"] > 0)
    )["name"]
    fallback_id = F.when(sentence.rlike("licens|copyright"), UNKNOWN).otherwise(PROSE)
    sentence_ids = let(
        matched_ids,
        lambda ids: F.when(F.size(ids) > 0, ids).otherwise(F.array(fallback_id)),
    )
    return F.when(_make_keyword_predicate(keywords)(sentence), sentence_ids).otherwise(
        F.lit([PROSE])
    )


def _match_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Match rules by encoding the IDs as '<a><b>' and replacing each match with '[rule index]'."""
    rule_patterns = ["".join(f"<{name}>" for name in rule.sentences) for rule in rules]

    def apply_rule(acc: Column, rule_index: Column) -> Column:
        pattern = F.get(F.lit(rule_patterns), rule_index)
        marker = F.format_string("[%d]", rule_index)
        return F.replace(
            F.replace(acc, F.concat(F.lit(f"<{PREAMBLE}>"), pattern), marker),
            pattern,
            marker,
        )

    def summarise_matches(rule_indices: Column) -> Column:
        def select_matched(values: list) -> Column:
            return F.transform(
                rule_indices, lambda index: F.get(F.lit(values), index.cast("int"))
            )

        strictest_index = F.array_max(
            select_matched([TERMS.index(rule.terms) for rule in rules])
        )
        evidence = F.array_remove(sentence_ids, PROSE)
        fallback_terms = F.when(F.size(evidence) > 0, "unknown").otherwise("none")
        return F.struct(
            F.array_distinct(select_matched([rule.license for rule in rules])).alias(
                "licenses"
            ),
            F.coalesce(
                F.get(F.lit(list(TERMS)), strictest_index), fallback_terms
            ).alias("license_terms"),
            evidence.alias("license_sentences"),
        )

    encoded_ids = F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">"))
    with_markers = F.aggregate(
        F.sequence(F.lit(0), F.lit(len(rules) - 1)), encoded_ids, apply_rule
    )
    return let(
        F.regexp_extract_all(with_markers, F.lit(r"\[(\d+)\]")), summarise_matches
    )
