"""Synthetic text, reference implementations and helpers shared by the corpus operator tests."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column names that the operators use for intermediate results.
INTERNAL_COLUMN_NAMES = [
    "id",
    "row",
    "times",
    "draw",
    "block",
    "root",
    "identity",
    "label",
    "a.b",
    "rate",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ne tu ra so vi pe da"
) -> str:
    """Generate a single line of synthetic text, with up to ten words per sentence."""
    rng = random.Random(seed)
    parts = syllables.split()
    words = ["".join(rng.choices(parts, k=rng.randint(2, 4))) for _ in range(n_words)]
    return " ".join(
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, n_words, 10)
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in [*INTERNAL_COLUMN_NAMES, *names]}
    )


def by_id(df: DataFrame, id_column: str = "doc_id") -> list[dict]:
    return df.toArrow().sort_by(id_column).to_pylist()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
