"""Count, list and encode distinct values, and flag or drop duplicates.

Each operator starts by grouping on the value, with partial aggregation before the shuffle. A hot
key therefore shuffles one row per task instead of creating a skewed window partition.

Ordering columns, such as the row index, must not contain missing values.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowmark.errors import LabelError, require_choice
from rowmark.functions.missing import isna, notna
from rowmark.operators.missing import nulls_for_missing
from rowmark.plans.joins import skew_aware_lookup
from rowmark.plans.lineage import checkpoint
from rowmark.plans.numbering import sort_and_number
from rowmark.schema import (
    VARIABLE_LENGTH_FAMILIES,
    Names,
    quote_identifiers,
    col,
    other_columns,
    quote_identifier,
    require_distinct_names,
    type_family,
    get_column_type,
)


class FactorizeResult(NamedTuple):
    """The encoded table (``codes``) and its code-to-value mapping (``dictionary``)."""

    codes: DataFrame
    dictionary: DataFrame


def build_order_key(order_by: Names) -> Column:
    """Build a single sort key for use in aggregates. ``order_by`` must have no missing values."""
    names = quote_identifiers(order_by)
    if not names:
        raise ValueError("order_by must name at least one column")
    return F.expr(names[0] if len(names) == 1 else f"struct({', '.join(names)})")


def value_counts(df: DataFrame, column: str, dropna: bool = True) -> DataFrame:
    """Return each value's count ``n_rows`` and rank ``pos``, by descending count and then value."""
    require_distinct_names([column, "n_rows", "pos"])
    cleaned_df = (
        df.filter(notna(df, column)) if dropna else nulls_for_missing(df, column)
    )
    counts_df = cleaned_df.groupBy(quote_identifier(column)).agg(
        F.count("*").alias("n_rows")
    )
    sort_keys = [F.desc("n_rows"), F.asc_nulls_last(quote_identifier(column))]
    if type_family(get_column_type(df, column)) == "boolean":
        # A boolean column has at most three groups, so an unpartitioned window is safe.
        rank = F.row_number().over(Window.orderBy(*sort_keys)).cast("bigint")
        return counts_df.withColumn("pos", rank - 1)
    return sort_and_number(counts_df, sort_keys, "pos").select(
        quote_identifier(column), "n_rows", "pos"
    )


def unique(
    df: DataFrame, column: str, order_by: Names, first_name: str = "first"
) -> DataFrame:
    """Return distinct values, numbered as ``pos`` by first occurrence. Missing values count as one."""
    first_occurrences_df = _find_first_occurrences(
        nulls_for_missing(df, column), column, order_by, first_name
    )
    return sort_and_number(first_occurrences_df, [quote_identifier(first_name)], "pos")


def factorize(
    df: DataFrame,
    column: str,
    order_by: Names = (),
    sort: bool = False,
    na_sentinel: int | None = -1,
    name: str = "code",
) -> FactorizeResult:
    """Encode a column as dense zero-based codes, by first occurrence or, with ``sort``, by value.

    Missing values are encoded as ``na_sentinel``. The dictionary is built eagerly and remains a
    distributed DataFrame regardless of its size.
    """
    require_distinct_names([name, *df.columns])
    valid_df = df.filter(notna(df, column))
    if sort:
        distinct_df = valid_df.select(quote_identifier(column)).distinct()
        sort_key = quote_identifier(column)
    else:
        distinct_df = _find_first_occurrences(valid_df, column, order_by, "__first")
        sort_key = "__first"
    dictionary_df = sort_and_number(distinct_df, [sort_key], name).drop("__first")
    # Missing values are often the most frequent key, and those rows can skip the join.
    missing_df = df.filter(isna(df, column)).withColumn(
        name, F.lit(na_sentinel).cast("bigint")
    )
    encoded_df = skew_aware_lookup(valid_df, dictionary_df, column)
    return FactorizeResult(encoded_df.unionByName(missing_df), dictionary_df)


def with_occurrences(df: DataFrame, columns: Names, order_by: Names) -> DataFrame:
    """Add ``after_first`` and ``before_last`` flags for rows with an earlier or later duplicate.

    Rows are compared on ``columns``, treating all missing values as equal. Duplicate keys are
    computed eagerly, and only those keys are joined back.
    """
    require_distinct_names([*df.columns, "after_first", "before_last"])
    keyed_df = df.withColumns(
        {f"__alike_{i}": F.expr(c) for i, c in enumerate(quote_identifiers(columns))}
    )
    keys = other_columns(keyed_df, df.columns)
    keyed_df = nulls_for_missing(keyed_df, keys).withColumn(
        "__place", build_order_key(order_by)
    )
    duplicate_keys_df = (
        keyed_df.groupBy(keys)
        .agg(F.min("__place").alias("__first"), F.max("__place").alias("__last"))
        .filter("__first < __last")
    )
    return skew_aware_lookup(keyed_df, checkpoint(duplicate_keys_df), keys).selectExpr(
        *quote_identifiers(df.columns),
        "coalesce(__place > __first, false) AS after_first",
        "coalesce(__place < __last, false) AS before_last",
    )


def duplicated(
    df: DataFrame,
    columns: Names,
    order_by: Names,
    keep: str | bool = "first",
    name: str = "duplicated",
) -> DataFrame:
    """Flag duplicates on ``columns`` except the 'first' or 'last'. ``keep=False`` flags them all."""
    conditions = {
        "first": "after_first",
        "last": "before_last",
        False: "after_first OR before_last",
    }
    require_choice("keep", keep, conditions)
    require_distinct_names([name, *df.columns])
    flagged_df = with_occurrences(df, columns, order_by)
    return flagged_df.selectExpr(
        *quote_identifiers(df.columns),
        f"{conditions[keep]} AS {quote_identifier(name)}",
    )


def drop_duplicates(
    df: DataFrame, columns: Names, order_by: Names, keep: str = "first"
) -> DataFrame:
    """Deduplicate on ``columns``, keeping the entire 'first' or 'last' row for each key."""
    agg_funcs = {"first": F.min_by, "last": F.max_by}
    require_choice("keep", keep, agg_funcs)
    normalized_df = nulls_for_missing(df, columns)
    value_columns = other_columns(df, columns)
    order_key = build_order_key(order_by)
    if not value_columns:
        return normalized_df.distinct()
    grouped = normalized_df.groupBy(quote_identifiers(columns))
    if any(
        type_family(get_column_type(df, name)) in VARIABLE_LENGTH_FAMILIES
        for name in value_columns
    ):
        deduped_df = grouped.agg(
            agg_funcs[keep](
                F.struct(*quote_identifiers(value_columns)), order_key
            ).alias("__row")
        )
        deduped_df = deduped_df.select(*quote_identifiers(columns), "__row.*")
    else:
        # Separate fixed-width columns allow hash aggregation, whereas a struct forces a sort.
        deduped_df = grouped.agg(
            *(
                agg_funcs[keep](quote_identifier(name), order_key).alias(name)
                for name in value_columns
            )
        )
    return deduped_df.select(quote_identifiers(df.columns))


def repeated_keys(df: DataFrame, columns: Names) -> DataFrame:
    """Return the value combinations of ``columns`` that occur more than once."""
    grouped = nulls_for_missing(df, columns).groupBy(quote_identifiers(columns))
    return grouped.agg(F.count("*").alias("__n")).filter("__n > 1").drop("__n")


def require_unique(
    df: DataFrame, columns: Names, description: str, error_class=LabelError
) -> None:
    """Eagerly validate key uniqueness, raising ``error_class`` with an example duplicate key."""
    duplicate_key = repeated_keys(df, columns).first()
    if duplicate_key is not None:
        raise error_class(
            f"{description} must be unique, but {duplicate_key.asDict()} repeats"
        )


def _find_first_occurrences(
    df: DataFrame, column: str, order_by: Names, name: str
) -> DataFrame:
    return df.groupBy(col(column)).agg(F.min(build_order_key(order_by)).alias(name))
