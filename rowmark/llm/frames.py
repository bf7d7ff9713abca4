"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmark.plans.sampling import shuffle_partitions
from rowmark.schema import col

# Maximum number of copies of a row that a task generates in a single explode.
_COPIES_PER_CHUNK = 1_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Append the fields of a struct as columns, replacing any columns with the same names.

    The struct passes through a generator, so a later filter on a field does not recompute it.
    """
    temp_name = "_" * max(map(len, df.columns)) + "result"
    extended = df.withColumn(temp_name, F.explode(F.array(struct_col)))
    fields = extended.schema[temp_name].dataType.names
    return extended.drop(*fields).select("*", f"{temp_name}.*").drop(temp_name)


def stash_columns(df: DataFrame, *working_cols: Column | str) -> DataFrame:
    """Select ``working_cols``, plus all input columns aliased by position to avoid collisions."""
    stashed = (col(name).alias(f"column_{i}") for i, name in enumerate(df.columns))
    return df.select(*working_cols, *stashed)


def restore_columns(
    df: DataFrame, names: list[str], overrides: Mapping[str, Column]
) -> DataFrame:
    """Restore ``names`` after ``stash_columns``, replacing or adding columns from ``overrides``."""
    columns = {
        name.lower(): F.col(f"column_{i}").alias(name) for i, name in enumerate(names)
    }
    columns |= {name.lower(): value.alias(name) for name, value in overrides.items()}
    return df.select(*columns.values())


def hash_to_uniform(hash_col: Column) -> Column:
    """Map a 64-bit hash to a uniform value in [0, 1)."""
    return F.shiftrightunsigned(hash_col, 11) / float(2**53)


def deduplicate_with_counts(df: DataFrame, key: Column) -> tuple[DataFrame, int]:
    """Return the distinct rows with their counts in ``times``, and an upper bound on those counts.

    Counts rows per ``key`` eagerly. If the key is unique, so are the rows, and the full-row shuffle
    is skipped.
    """
    (max_count,) = df.groupBy(key.alias("key")).count().agg(F.max("count")).first()
    if not max_count or max_count == 1:
        return df.withColumn("times", F.lit(1).cast("bigint")), 1
    return df.groupBy(df.columns).agg(F.count("*").alias("times")), max_count


def replicate_rows(df: DataFrame, expected_max_copies: float) -> DataFrame:
    """Replicate each row by its ``times`` count, adding a zero-based ``copy`` index.

    If some rows are expected to have many copies, chunks of copies are first repartitioned by the
    row's ``draw`` hash and the chunk offset to avoid skew.
    """
    output_cols = [name for name in df.columns if name != "times"]
    chunk_starts = f"IF(times > 0, sequence(0L, times - 1, {_COPIES_PER_CHUNK}L), NULL)"
    chunks = df.selectExpr("*", f"explode({chunk_starts}) AS first_copy")
    if expected_max_copies > _COPIES_PER_CHUNK:
        chunks = chunks.repartition(
            shuffle_partitions(df.sparkSession), "draw", "first_copy"
        )
    copy_indices = (
        f"sequence(first_copy, least(first_copy + {_COPIES_PER_CHUNK}, times) - 1)"
    )
    return chunks.selectExpr(*output_cols, f"explode({copy_indices}) AS copy")
