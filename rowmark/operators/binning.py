"""Bin numeric values into discrete intervals."""

from collections.abc import Sequence
from itertools import pairwise
from numbers import Integral
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmark.errors import require_choice
from rowmark.functions.missing import is_finite
from rowmark.schema import col

# Extend equal-width bins past the data range by this fraction so no value falls on an open edge.
_EDGE_PADDING_RATIO = 0.001


class Bins(NamedTuple):
    """Per-row bin expressions (all null for values outside every bin) and the bin edges."""

    code: Column
    left: Column
    right: Column
    label: Column
    edges: list[float]


def cut(
    df: DataFrame,
    column: str,
    bins: int | Sequence[float],
    right: bool = True,
    labels: Sequence[str] | bool | None = None,
    precision: int = 3,
    include_lowest: bool = False,
    duplicates: str = "raise",
    ordered: bool = True,
) -> Bins:
    """Bin a column using ascending edges, or a number of equal-width bins over its finite range.

    Bins are right-closed if ``right`` is true and left-closed otherwise; ``include_lowest`` also
    includes the first edge. Duplicate edges raise an error unless ``duplicates`` is 'drop'.
    ``labels`` names the bins and must be unique unless ``ordered`` is false. Default labels show
    the edges rounded to ``precision`` decimals; ``labels=False`` uses the integer bin code.

    Equal-width binning eagerly scans the column once. If it has no finite values, there are no
    edges.
    """
    require_choice("duplicates", duplicates, ["raise", "drop"])
    value = col(column).cast("double")
    if isinstance(bins, Integral):
        edges = _compute_equal_width_edges(df, value, bins, right)
        in_range = is_finite(value)
        if not edges:
            types = ["int", "double", "double", "int" if labels is False else "string"]
            return Bins(*(F.lit(None).cast(dtype) for dtype in types), edges)
    else:
        edges = _validate_edges(bins, duplicates)
        above_min = (
            value > edges[0] if right and not include_lowest else value >= edges[0]
        )
        in_range = above_min & (value <= edges[-1] if right else value < edges[-1])

    code = F.when(in_range, _search(value, edges, 0, len(edges) - 2, right))
    if labels is None:
        labels = _format_interval_labels(edges, right, include_lowest, precision)
    elif labels is not False:
        _validate_labels(labels, len(edges) - 1, ordered)
    label = code if labels is False else F.get(F.lit(list(labels)), code)
    bounds = F.lit(edges)
    return Bins(code, F.get(bounds, code), F.get(bounds, code + 1), label, edges)


def _search(
    value: Column, edges: list[float], low: int, high: int, right: bool
) -> Column:
    """Binary search bins ``low`` to ``high``. ``width_bucket`` only supports left-closed bins."""
    if low == high:
        return F.lit(low)
    mid = (low + high + 1) // 2
    in_lower_half = value <= edges[mid] if right else value < edges[mid]
    lower_code = _search(value, edges, low, mid - 1, right)
    return F.when(in_lower_half, lower_code).otherwise(
        _search(value, edges, mid, high, right)
    )


def _compute_equal_width_edges(
    df: DataFrame, value: Column, bins: int, right: bool
) -> list[float]:
    if bins < 1:
        raise ValueError("bins must be at least 1")
    low, high = df.filter(is_finite(value)).agg(F.min(value), F.max(value)).first()
    if low is None:
        return []
    padding = (high - low) * _EDGE_PADDING_RATIO
    if low == high:
        half_range = abs(low) * _EDGE_PADDING_RATIO or _EDGE_PADDING_RATIO
        low, high = low - half_range, high + half_range
    width = (high - low) / bins
    inner_edges = [low + i * width for i in range(1, bins)]
    return (
        [low - padding, *inner_edges, high]
        if right
        else [low, *inner_edges, high + padding]
    )


def _validate_edges(raw_edges: Sequence[float], duplicates: str) -> list[float]:
    edges = [float(edge) for edge in raw_edges]
    if not all(low <= high for low, high in pairwise(edges)):
        raise ValueError(f"bin edges must ascend: {edges}")
    unique_edges = sorted(set(edges))
    if len(unique_edges) < len(edges) and duplicates == "raise":
        raise ValueError(
            f"bin edges repeat: {edges}; pass duplicates='drop' to merge them"
        )
    if len(unique_edges) < 2:
        raise ValueError("at least two different bin edges are needed")
    return unique_edges


def _validate_labels(labels: Sequence[str], n_bins: int, ordered: bool) -> None:
    if len(labels) != n_bins:
        raise ValueError(f"{n_bins} bins need as many labels, not {len(labels)}")
    if ordered and len(set(labels)) < n_bins:
        raise ValueError(
            "labels of ordered bins must differ; pass ordered=False to repeat them"
        )


def _format_interval_labels(
    edges: list[float], right: bool, include_lowest: bool, precision: int
) -> list[str]:
    """Format labels such as '(1.0, 2.5]', increasing precision until all edges are distinct."""
    candidates = (
        [round(edge, digits) for edge in edges] for digits in range(precision, 20)
    )
    display_edges = next(
        (rounded for rounded in candidates if len(set(rounded)) == len(edges)), edges
    )
    labels = [
        f"({low}, {high}]" if right else f"[{low}, {high})"
        for low, high in pairwise(display_edges)
    ]
    return ["[" + labels[0][1:], *labels[1:]] if include_lowest else labels
