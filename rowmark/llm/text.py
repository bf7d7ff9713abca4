"""Text utilities with consistent word splitting across Spark expressions and Arrow batches."""

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from rowmark.schema import col

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Per-row overhead added to each text's byte length when sizing slices.
_ROW_BYTES = 16


class Words(NamedTuple):
    """Dictionary-encoded words in input order: ``distinct[codes[i]]`` is in text ``owners[i]``."""

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return the XXH64 hash of each distinct word."""
        as_bytes = self.distinct.cast(pa.large_binary()).to_pylist()
        return np.fromiter(
            map(xxhash.xxh64_intdigest, as_bytes), np.uint64, len(as_bytes)
        )


def text_or_empty(column_name: str) -> Column:
    return F.coalesce(col(column_name), F.lit(""))


def extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def slice_by_size(texts: pa.Array, max_bytes: int) -> list[slice]:
    """Split a batch of non-null texts into evenly sized slices of up to roughly ``max_bytes``.

    Intermediate arrays are many times larger than the text, so batches are processed in slices.
    """
    if not len(texts):
        return []
    ends = np.cumsum(pc.binary_length(texts).to_numpy() + _ROW_BYTES)
    slice_bytes = ends[-1] // math.ceil(ends[-1] / max_bytes) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise(find_run_bounds(ends // slice_bytes))
    ]


def find_run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal, non-negative values, then ``len(values)``."""
    return np.append(np.flatnonzero(np.diff(values, prepend=-1)), len(values))


def split_words(texts: pa.Array) -> Words:
    """Split a batch of texts on ASCII whitespace. Null texts produce no words."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    row_indices = pc.list_parent_indices(word_lists)
    non_empty = pc.not_equal(words, "")
    encoded = words.filter(non_empty).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        row_indices.filter(non_empty).to_numpy(),
    )


def concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and the offsets that delimit each text."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
