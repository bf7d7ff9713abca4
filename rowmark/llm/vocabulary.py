"""Load public byte-level vocabularies in the tiktoken rank format and tokenize text with them."""

import base64
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from rowmark.llm.text import slice_by_size, concat_text_bytes

# Pre-tokenization pattern that these vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SPACE, _DELETE = 0x20, 0x7F
_SLICE_BYTES = 3_000_000
# This delimiter cannot occur inside a chunk, because chunking would split it at its space.
_CHUNK_END = "< >"


def default_path(file_name: str) -> Path:
    """Return the path to a file in the directory set by the TOKENIZER_DIR environment variable."""
    return Path(os.environ["TOKENIZER_DIR"]) / file_name


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a vocabulary as a mapping from piece to token id. Only the driver needs the file."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(piece): int(rank) for piece, rank in lines}


def token_ids(text: Column, ranks: dict[bytes, int]) -> Column:
    """Encode a non-null text as token ids and append the end-of-text id (maximum rank + 1)."""
    end_of_text = max(ranks.values()) + 1

    @F.arrow_udf("array<int>")
    def tokenize(texts: pa.Array) -> pa.Array:
        chunks, chunk_offsets = _split_into_chunks(texts)
        encoded_dictionary = _encode_chunks(chunks.dictionary, ranks)
        results = []
        for row_slice in slice_by_size(texts, _SLICE_BYTES):
            slice_offsets = chunk_offsets[row_slice.start : row_slice.stop + 1]
            encoded = encoded_dictionary.take(
                chunks.indices[slice_offsets[0] : slice_offsets[-1]]
            )
            token_offsets = encoded.offsets.to_numpy()[slice_offsets - slice_offsets[0]]
            ids = np.insert(encoded.values.to_numpy(), token_offsets[1:], end_of_text)
            results.append(
                pa.ListArray.from_arrays(
                    token_offsets + np.arange(len(token_offsets)), ids
                )
            )
        return pa.concat_arrays(results)

    return tokenize(text)


def _encode_chunks(chunks: pa.Array, ranks: dict[bytes, int]) -> pa.Array:
    """Return the token ids for each chunk, using a single tokenizer call."""
    # Cap whitespace matches: a run of a million spaces would overflow the regex engine's stack.
    pattern = SPLIT_PATTERN.replace(r"\s+(?!\S)", r"\s{1,65536}(?!\S)")
    special_tokens = {_CHUNK_END: max(ranks.values()) + 1}
    encoding = tiktoken.Encoding(
        "", pat_str=pattern, mergeable_ranks=ranks, special_tokens=special_tokens
    )
    delimited, _ = concat_text_bytes(
        pc.binary_join_element_wise(chunks.cast(pa.string()), "", _CHUNK_END)
    )
    ids = encoding.encode_to_numpy(str(delimited, "utf-8"), allowed_special="all").view(
        np.int32
    )
    ends = np.flatnonzero(ids == special_tokens[_CHUNK_END])
    return pa.ListArray.from_arrays(
        np.append(0, ends - np.arange(len(ends))), np.delete(ids, ends)
    )


def _split_into_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return independently tokenizable chunks and the chunk offsets that delimit each text.

    ``SPLIT_PATTERN`` always starts a match at a space followed by a visible ASCII character.
    Splitting there allows each distinct word to be encoded only once per batch.
    """
    data, offsets = concat_text_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (
        (data[:-1] == _SPACE) & (data[1:] > _SPACE) & (data[1:] < _DELETE)
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return chunks.dictionary_encode(), np.searchsorted(boundaries, offsets)
