"""Replace row labels and select rows by label or position.

Requested labels and positions are passed as DataFrames and may be as large as the source table.
They are joined, never collected to the driver, and are sampled eagerly to detect hot keys.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmark.errors import LabelError
from rowmark.functions.clock import literal
from rowmark.functions.masks import compare, compare_levels
from rowmark.functions.missing import valid
from rowmark.operators.distinct import require_unique
from rowmark.operators.missing import dropna, nulls_for_missing, coerce_with_fill_value
from rowmark.operators.selection import drop, filter_rows
from rowmark.plans.joins import skew_aware_lookup, lookup
from rowmark.plans.numbering import number_and_count, number_rows, sort_and_number
from rowmark.schema import (
    Names,
    quote_identifiers,
    as_list,
    col,
    other_columns,
    require_distinct_names,
)


class LookupResult(NamedTuple):
    """The matched ``rows`` and the unmatched requests (``unanswered``) of a lookup."""

    rows: DataFrame
    unanswered: DataFrame


def reset_index(df: DataFrame, order_by: Names, name: str = "index") -> DataFrame:
    """Add an index from 0 to n - 1 in row order, keeping the old labels as data columns."""
    return number_rows(df, order_by, name)


def set_axis(
    df: DataFrame,
    order_by: Names,
    labels: DataFrame,
    index: Names,
    labels_order_by: Names,
    position: str = "pos",
) -> DataFrame:
    """Assign row labels by position from the ``index`` columns of ``labels``.

    Both DataFrames are numbered and then joined on ``position``. Their row counts must match.
    """
    require_distinct_names([position, *as_list(index), *df.columns])
    numbered_df, n_rows = number_and_count(df, order_by, position)
    labels, n_labels = number_and_count(labels, labels_order_by, position)
    if n_rows != n_labels:
        raise LabelError(f"{n_labels} labels do not fit a table of {n_rows} rows")
    return lookup(
        labels.select(quote_identifiers([position, *as_list(index)])),
        numbered_df,
        position,
        "inner",
    )


def set_columns(df: DataFrame, names: Sequence[str], index: Names = ()) -> DataFrame:
    """Rename the non-index columns by position."""
    old_names = other_columns(df, index)
    if len(names) != len(old_names):
        raise LabelError(
            f"{len(names)} names do not fit a table of {len(old_names)} columns"
        )
    require_distinct_names([*as_list(index), *names])
    rename_map = dict(zip(old_names, names))
    return df.toDF(*(rename_map.get(name, name) for name in df.columns))


def value_at(
    df: DataFrame, column: str, index: str, label: object, default: object = None
) -> Column:
    """Return an aggregate for the value at ``label``, or ``default`` if the label is not found."""
    is_match = compare(df, index, "==", label)
    value = F.first(F.when(is_match, valid(df, column)), ignorenulls=True)
    return F.when(F.bool_or(is_match), value).otherwise(literal(default))


def get_labels(
    df: DataFrame,
    index: Names,
    requests: DataFrame,
    default: object = None,
    found: str = "found",
) -> DataFrame:
    """Look up each requested label, adding a ``found`` flag and using ``default`` when unmatched.

    The labels of ``df`` are eagerly checked for duplicates. A null or NaN label never matches, and
    missing values in matched rows are not filled.
    """
    labelled_df = dropna(df, subset=index)
    require_unique(labelled_df, index, "the labels of a table that is looked up")
    return _lookup_labels(labelled_df, index, requests, default, found)


def _lookup_labels(
    df: DataFrame, index: Names, requests: DataFrame, default: object, found: str
) -> DataFrame:
    coerced_columns = {
        name: coerce_with_fill_value(df, name, default)
        for name in other_columns(df, index)
    }
    require_distinct_names([*requests.columns, found, *coerced_columns])
    joined_df = skew_aware_lookup(
        requests, df.withColumn(found, F.lit(True)), index, measure=False
    )
    is_found = col(found)
    filled_columns = (
        F.when(is_found, value).otherwise(fill_value)
        for value, fill_value in coerced_columns.values()
    )
    return joined_df.select(
        *quote_identifiers(requests.columns), is_found.isNotNull(), *filled_columns
    ).toDF(*requests.columns, found, *coerced_columns)


def reindex(
    df: DataFrame,
    index: Names,
    labels: DataFrame,
    fill_value: object = None,
    added: str | None = None,
) -> DataFrame:
    """Align ``df`` to the index of ``labels``, filling new rows with ``fill_value``.

    The labels of ``df`` are eagerly checked for duplicates. Null and NaN labels match each other.
    ``added`` names an optional column that flags new rows.
    """
    require_unique(df, index, "the labels of a table that is reindexed")
    target_index_df = nulls_for_missing(labels.select(quote_identifiers(index)), index)
    reindexed_df = _lookup_labels(
        nulls_for_missing(df, index),
        index,
        target_index_df,
        fill_value,
        found="__found",
    )
    return (
        reindexed_df.withColumn(added, ~col("__found")) if added else reindexed_df
    ).drop("__found")


def take_labels(
    df: DataFrame,
    index: Names,
    requests: DataFrame,
    order_by: Names = (),
    position: str = "pos",
) -> LookupResult:
    """Join each request to the rows matching its label. Duplicate labels produce multiple rows.

    With ``order_by``, matches are eagerly sorted in request order and numbered as ``position``.
    """
    require_distinct_names([*requests.columns, *other_columns(df, index)])
    labelled_df = dropna(df, subset=index)
    matched_df = skew_aware_lookup(
        dropna(requests, subset=index), labelled_df, index, "inner", measure=False
    )
    if order_by:
        matched_df = sort_and_number(
            matched_df,
            list(map(F.asc_nulls_last, quote_identifiers(order_by))),
            position,
        )
    return LookupResult(matched_df, lookup(requests, labelled_df, index, "anti"))


def take_positions(
    df: DataFrame, order_by: Names, requests: DataFrame, position: str
) -> LookupResult:
    """Join each request to the row at its zero-based ``position``, from the end if negative."""
    require_distinct_names([*requests.columns, *df.columns])
    numbered_df, n_rows = number_and_count(df, order_by, "__position")
    requested_position = col(position).cast("bigint")
    in_range = requested_position.isNotNull() & requested_position.between(
        -n_rows, n_rows - 1
    )
    normalized_position = F.when(
        requested_position < 0, requested_position + n_rows
    ).otherwise(requested_position)
    valid_requests_df = requests.filter(in_range).withColumn(
        "__position", normalized_position
    )
    matched_df = skew_aware_lookup(
        valid_requests_df, numbered_df, "__position", "inner", measure=False
    )
    return LookupResult(matched_df.drop("__position"), requests.filter(~in_range))


def slice_labels(
    df: DataFrame, index: Names, start: object = None, stop: object = None
) -> DataFrame:
    """Return the rows with labels between ``start`` and ``stop``, inclusive.

    Each bound is a label, a tuple for the leading levels of a hierarchical index, or None for
    unbounded. The bounds do not need to exist in the index.
    """
    levels = as_list(index)
    for op, bound in ((">=", start), ("<=", stop)):
        if bound is not None:
            key = bound if isinstance(bound, tuple) else (bound,)
            if not 0 < len(key) <= len(levels):
                raise LabelError(f"{key} does not fit the label levels {levels}")
            df = df.filter(compare_levels(df, levels, op, key))
    return df


def cross_section(df: DataFrame, level: str, key: object) -> DataFrame:
    """Select rows where one level of a hierarchical index equals ``key``, and drop that level."""
    return drop(filter_rows(df, level, "==", key), level)
