"""Labelled table and time series operations for Spark, as plain functions on DataFrames."""

from rowmark.errors import LabelError, MergeError, RowmarkError, SchemaError
from rowmark.functions.arithmetic import add, divide, multiply, subtract
from rowmark.functions.masks import compare, compare_columns, isin
from rowmark.functions.missing import finite, is_finite, isna, notna, valid
from rowmark.operators.alignment import align, combine, combine_columns
from rowmark.operators.apply import Resumable, group_apply
from rowmark.operators.binning import cut
from rowmark.operators.concat import concat, concat_columns
from rowmark.operators.conversion import astype, to_datetime, to_numeric, to_timedelta
from rowmark.operators.describe import (
    approx_cardinality,
    hasnans,
    is_unique,
    profile,
    shape,
    uniqueness,
)
from rowmark.operators.distinct import (
    drop_duplicates,
    duplicated,
    factorize,
    repeated_keys,
    unique,
    value_counts,
    with_occurrences,
)
from rowmark.operators.expressions import eval_assign
from rowmark.operators.grouping import Quantile, group_aggregate, group_transform
from rowmark.operators.labels import (
    cross_section,
    get_labels,
    reindex,
    reset_index,
    set_axis,
    set_columns,
    slice_labels,
    take_labels,
    take_positions,
    value_at,
)
from rowmark.operators.membership import isin_column
from rowmark.operators.merge import merge, merge_cardinality
from rowmark.operators.missing import count_present, dropna, fillna, nulls_for_missing
from rowmark.operators.outliers import trim_outliers
from rowmark.operators.ragged import explode_list, spread_entries, spread_list
from rowmark.operators.regression import estimate_from_lines, fit_lines
from rowmark.operators.resampling import asfreq, integrate, resample, shift_dates
from rowmark.operators.reshape import (
    melt,
    pivot,
    pivot_map,
    pivot_table,
    stack,
    unstack,
)
from rowmark.operators.selection import (
    assign,
    drop,
    filter_rows,
    head,
    insert,
    select_columns,
    select_dtypes,
)
from rowmark.operators.time_windows import rolling_time
from rowmark.operators.windows import (
    Fill,
    Moving,
    Shift,
    along_series,
    fill,
    rolling,
    shift,
)
from rowmark.plans.joins import lookup
from rowmark.plans.numbering import sort_and_number
from rowmark.session import get_session
from rowmark.sources.literal import from_columns, series
from rowmark.sources.ranges import date_range

__all__ = [
    "Fill",
    "LabelError",
    "MergeError",
    "Moving",
    "Quantile",
    "Resumable",
    "RowmarkError",
    "SchemaError",
    "Shift",
    "add",
    "align",
    "along_series",
    "approx_cardinality",
    "asfreq",
    "assign",
    "astype",
    "combine",
    "combine_columns",
    "compare",
    "compare_columns",
    "concat",
    "concat_columns",
    "count_present",
    "cross_section",
    "cut",
    "date_range",
    "divide",
    "drop",
    "drop_duplicates",
    "dropna",
    "duplicated",
    "estimate_from_lines",
    "eval_assign",
    "explode_list",
    "factorize",
    "fill",
    "fillna",
    "filter_rows",
    "finite",
    "fit_lines",
    "from_columns",
    "get_labels",
    "get_session",
    "group_aggregate",
    "group_apply",
    "group_transform",
    "hasnans",
    "head",
    "insert",
    "integrate",
    "is_finite",
    "is_unique",
    "isin",
    "isin_column",
    "isna",
    "lookup",
    "melt",
    "merge",
    "merge_cardinality",
    "multiply",
    "notna",
    "nulls_for_missing",
    "pivot",
    "pivot_map",
    "pivot_table",
    "profile",
    "reindex",
    "repeated_keys",
    "resample",
    "reset_index",
    "rolling",
    "rolling_time",
    "select_columns",
    "select_dtypes",
    "series",
    "set_axis",
    "set_columns",
    "shape",
    "shift",
    "shift_dates",
    "slice_labels",
    "sort_and_number",
    "spread_entries",
    "spread_list",
    "stack",
    "subtract",
    "take_labels",
    "take_positions",
    "to_datetime",
    "to_numeric",
    "to_timedelta",
    "trim_outliers",
    "unique",
    "uniqueness",
    "unstack",
    "valid",
    "value_at",
    "value_counts",
    "with_occurrences",
]
