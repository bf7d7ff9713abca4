"""Language identification with one unigram model of subword pieces per language.

All languages share a fixed public vocabulary. A text's probability in a language is summed over all
its segmentations, and piece probabilities are learned by expectation maximisation, as in Kudo,
"Subword regularization" (2018). No piece crosses a word boundary, so the sum factorises over words
and each distinct word only needs to be scored once.
"""

from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmark.llm.frames import with_struct_fields
from rowmark.llm.segmentation import PieceTrie, iter_lattices
from rowmark.llm.text import Words, slice_by_size, split_words, text_or_empty
from rowmark.llm.vocabulary import default_path, read_ranks
from rowmark.plans.lineage import checkpoint
from rowmark.schema import col

UNDETERMINED = "und"

# ISO 639-3 has fewer codes than this, so a column with more distinct labels is not a language
# column. This limit also bounds the model size.
_MAX_LANGUAGES = 8_000

# Bytes of text and number of languages that a task processes at a time. Neither affects results.
_SLICE_BYTES = 4_000_000
_LANGUAGE_BATCH_SIZE = 16


class LanguageModels(NamedTuple):
    """Unigram models. ``log_probabilities`` has shape (pieces, languages) for any corpus size."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    trie: PieceTrie


def fit_languages(
    docs: DataFrame,
    *,
    vocabulary: str | Path | None = None,
    iterations: int = 3,
    smoothing: float = 1e-3,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModels:
    """Eagerly fit the models on all rows with a language label and text containing a letter.

    Word counts per language are computed once. Each iteration scans that table and collects only
    the expected piece counts. ``smoothing`` is the probability mass spread uniformly over the
    vocabulary. Duplicate rows are counted each time. Raises ``ValueError`` if the language column
    has more distinct labels than there are languages, as an id column might.
    """
    trie = PieceTrie(
        read_ranks(vocabulary or default_path("byte_bpe_multi_50k.tiktoken"))
    )
    labelled = docs.select(
        col(language_column).cast("string").alias("label"),
        col(text_column).alias("text"),
    ).filter(F.isnotnull("label") & _has_letter(F.col("text")))
    doc_counts = dict(
        labelled.groupBy("label").count().orderBy("label").head(_MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > _MAX_LANGUAGES:
        raise ValueError(
            f"{language_column!r} has more labels than there are languages"
        )
    log_priors = np.log(
        np.array(list(doc_counts.values())) / max(sum(doc_counts.values()), 1)
    )
    uniform = np.full(
        (trie.n_pieces, len(doc_counts)), -np.log(trie.n_pieces), np.float32
    )
    models = LanguageModels(list(doc_counts), log_priors, uniform, trie)
    if not doc_counts:
        return models

    language_index = F.array_position(F.lit(models.languages), F.col("label")) - 1
    texts = labelled.select(
        language_index.alias("language"),
        _replace_non_letters(F.col("text")).alias("text"),
    )
    partial_counts = texts.mapInArrow(
        _count_words, "language bigint, word string, count bigint"
    )
    word_counts = checkpoint(
        partial_counts.groupBy("language", "word").agg(F.sum("count").alias("count"))
    )
    for _ in range(iterations):
        counts = _compute_expected_counts(word_counts, models)
        smoothed = (1 - smoothing) * counts / counts.sum(
            axis=0
        ) + smoothing / trie.n_pieces
        models = models._replace(log_probabilities=np.log(smoothed).astype(np.float32))
    return models


def identify_languages(
    docs: DataFrame, models: LanguageModels, *, text_column: str = "text"
) -> DataFrame:
    """Add each document's most likely language as ``lang_pred`` and its posterior as ``score``.

    Only the lowercased letters of the text are used. Text that is null or has no letters gets 'und'
    with score 0, as does all text if no languages were fitted. Ties go to the language that sorts
    first. Rows are scored independently, so duplicates get identical results and empty input
    produces empty output.
    """

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        chunks = slice_by_size(texts, _SLICE_BYTES)
        return pa.concat_arrays([_predict(texts[chunk], models) for chunk in chunks])

    text = text_or_empty(text_column)
    return with_struct_fields(
        docs,
        predict(F.when(_has_letter(text), _replace_non_letters(text)).otherwise("")),
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _replace_non_letters(text: Column) -> Column:
    return F.regexp_replace(text, r"[^a-z \p{L}\p{M}]+", " ")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sliced_batches = (
        batch[chunk]
        for batch in batches
        for chunk in slice_by_size(batch["text"], _SLICE_BYTES)
    )
    for language, rows in _split_by_language(sliced_batches):
        words = split_words(pc.utf8_lower(rows["text"]))
        counts = np.bincount(words.codes)
        columns = [np.full(len(counts), language), words.distinct, counts]
        yield pa.record_batch(columns, ["language", "word", "count"])


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            yield language, batch.filter(pc.equal(batch["language"], language))


def _compute_expected_counts(
    word_counts: DataFrame, models: LanguageModels
) -> np.ndarray:
    """Compute the expected count of each piece per language under the current models (E-step)."""

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(models.log_probabilities.shape)
        for language, rows in _split_by_language(batches):
            model = np.ascontiguousarray(models.log_probabilities[:, language])
            for chunk, lattice in iter_lattices(rows["word"], models.trie):
                counts[:, language] += lattice.expected_counts(
                    model, rows["count"][chunk].to_numpy()
                )
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            [flat_indices, counts.flat[flat_indices]], ["cell", "uses"]
        )

    partial_counts = word_counts.mapInArrow(
        compute_partial_counts, "cell bigint, uses double"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(models.log_probabilities.shape)
    counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    return counts


def _predict(texts: pa.Array, models: LanguageModels) -> pa.Array:
    words = split_words(pc.utf8_lower(texts))
    predictions = np.full(len(texts), len(models.languages))
    scores = np.zeros(len(texts))
    if models.languages:
        log_joint = np.tile(models.log_priors, (len(texts), 1))
        for language, log_probs in enumerate(_iter_word_log_likelihoods(words, models)):
            log_joint[:, language] += np.bincount(
                words.owners, log_probs[words.codes], len(texts)
            )
        has_words = np.bincount(words.owners, minlength=len(texts)) > 0
        odds = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))[has_words]
        predictions[has_words], scores[has_words] = odds.argmax(axis=1), 1 / odds.sum(
            axis=1
        )
    labels = pa.array([*models.languages, UNDETERMINED]).take(predictions)
    return pa.StructArray.from_arrays(
        [labels, pa.array(scores)], ["lang_pred", "score"]
    )


def _iter_word_log_likelihoods(
    words: Words, models: LanguageModels
) -> Iterator[np.ndarray]:
    """Yield the log-likelihoods of the distinct words, one array per language."""
    for start in range(0, len(models.languages), _LANGUAGE_BATCH_SIZE):
        log_probs = np.ascontiguousarray(
            models.log_probabilities[:, start : start + _LANGUAGE_BATCH_SIZE]
        )
        log_likelihoods = np.empty((log_probs.shape[1], len(words.distinct)))
        for chunk, lattice in iter_lattices(words.distinct, models.trie):
            log_likelihoods[:, chunk] = lattice.log_likelihoods(log_probs).T
        yield from log_likelihoods
