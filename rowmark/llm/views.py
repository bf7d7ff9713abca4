"""Content and metadata feature views for the document quality classifier.

Each view is a short, fixed-length vector, and the two views share no features.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from rowmark.llm.frames import let
from rowmark.llm.text import Words, slice_by_size, split_words

_WORD_BUCKETS = 64
_FIELD_BUCKETS = 16
_SLICE_BYTES = 4_000_000

# Word shapes as RE2 patterns: lowercase, capitalised, consecutive capitals, contains a digit,
# contains a symbol, has no letters, ends a sentence, and ends a clause.
_WORD_SHAPES = (
    r"^\p{Ll}+$",
    r"^\p{Lu}\p{Ll}",
    r"\p{Lu}\p{Lu}",
    r"\p{N}",
    r"[\p{S}#*%&@]",
    r"^\PL+$",
    r"\pL[.!?]$",
    r"\pL[,;:]$",
)


def content_features(text: Column) -> Column:
    """Compute hashed word frequency, word shape and repetition features for a non-null text."""

    @F.arrow_udf("array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        slices = slice_by_size(texts, _SLICE_BYTES)
        return pa.concat_arrays(
            [_compute_content_features(texts[row_slice]) for row_slice in slices]
        )

    return extract_features(text)


def metadata_features(text: Column, fields: Sequence[Column]) -> Column:
    """Compute features from hashed metadata ``fields``, size and layout, ignoring word content."""

    def one_hot_encode(field: Column) -> Column:
        buckets = F.sequence(F.lit(0), F.lit(_FIELD_BUCKETS - 1))
        hashed = F.pmod(F.xxhash64(field), F.lit(_FIELD_BUCKETS))
        return let(
            hashed,
            lambda bucket: F.transform(buckets, lambda i: (i == bucket).cast("float")),
        )

    def compute_layout_features(lines: Column) -> Column:
        def per_line(count: Column) -> Column:
            return count / F.size(lines)

        def fraction_of_lines(predicate) -> Column:
            return per_line(F.size(F.filter(lines, predicate)))

        size = F.length(text) + 1
        n_spaces = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))
        features = [
            F.log(size),
            F.log(F.size(lines)),
            F.log1p(F.array_max(F.transform(lines, lambda line: F.length(line)))),
            F.octet_length(text) / size,
            (n_spaces + F.size(lines)) / size,
            per_line(F.size(F.array_distinct(lines))),
            fraction_of_lines(lambda line: F.length(line) < 40),
            fraction_of_lines(lambda line: line.endswith(".")),
        ]
        return F.array(*features).cast("array<float>")

    return F.concat(
        let(F.split(text, "\n"), compute_layout_features), *map(one_hot_encode, fields)
    )


def _compute_content_features(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    n_texts = len(texts)

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.bincount(words.owners[mask], minlength=n_texts)

    def has_shape(pattern: str) -> np.ndarray:
        matches = pc.match_substring_regex(words.distinct, pattern)
        return matches.to_numpy(zero_copy_only=False)[words.codes]

    hashes = words.hashes().astype(np.uint32)[words.codes]
    flat_indices = words.owners * _WORD_BUCKETS + hashes % _WORD_BUCKETS
    counts = np.column_stack(
        [
            np.bincount(flat_indices, minlength=n_texts * _WORD_BUCKETS).reshape(
                -1, _WORD_BUCKETS
            ),
            *(count_per_text(has_shape(pattern)) for pattern in _WORD_SHAPES),
            *(
                _count_repeated_ngrams(words, hashes, ngram_size, n_texts)
                for ngram_size in (1, 3)
            ),
        ]
    )
    n_words = np.maximum(np.bincount(words.owners, minlength=n_texts), 1)
    features = np.sqrt(counts / n_words[:, None]).astype(np.float32)
    return pa.ListArray.from_arrays(
        np.arange(n_texts + 1) * features.shape[1], features.ravel()
    )


def _count_repeated_ngrams(
    words: Words, hashes: np.ndarray, ngram_size: int, n_texts: int
) -> np.ndarray:
    """Count the n-grams in each text whose hash matches an earlier n-gram in the same text."""
    n_ngrams = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = np.zeros(n_ngrams, np.uint32)
    for offset in range(ngram_size):
        ngram_hashes = ngram_hashes * 31 + hashes[offset : offset + n_ngrams]
    row_indices = words.owners[:n_ngrams]
    keys = (row_indices << 32 | ngram_hashes)[
        row_indices == words.owners[ngram_size - 1 :]
    ]
    keys.sort()
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=n_texts)
