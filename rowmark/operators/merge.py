"""Join two DataFrames on key columns or row labels."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmark.errors import MergeError, require_choice
from rowmark.functions.missing import valid_sql
from rowmark.operators.distinct import require_unique
from rowmark.plans.joins import skew_aware_join, scatter
from rowmark.plans.lineage import checkpoint
from rowmark.schema import (
    Names,
    quote_identifiers,
    as_list,
    cast_sql,
    common_type,
    quote_identifier,
    require_distinct_names,
    type_family,
    get_column_type,
)

# The sides that must have unique join keys for each join cardinality.
UNIQUE_SIDES_BY_CARDINALITY = {
    "1:1": ("left", "right"),
    "1:m": ("left",),
    "m:1": ("right",),
    "m:m": (),
}
_CARDINALITY_ALIASES = {
    "one_to_one": "1:1",
    "one_to_many": "1:m",
    "many_to_one": "m:1",
    "many_to_many": "m:m",
}

_INDICATOR_SQL = """
    CASE WHEN __in_right IS NULL THEN 'left_only' WHEN __in_left IS NULL THEN 'right_only'
         ELSE 'both' END
"""


class _JoinSide(NamedTuple):
    """The 'left' or 'right' join input, with SQL that coerces its keys to the common key types."""

    name: str
    table: DataFrame
    keys: list[str]
    key_sql: list[str]

    def own(self, column: str) -> str:
        """Prefix a column name with this side's name to avoid collisions during the join."""
        return f"{self.name}.{column}"

    def prepared(self) -> tuple[DataFrame, list[str]]:
        """Return the join input, with a flag for detecting outer join matches, and its key names."""
        columns = {
            self.own(column): quote_identifier(column) for column in self.table.columns
        }
        keys = [
            self.own(key) if sql == quote_identifier(key) else f"__{self.name}_key_{i}"
            for i, (key, sql) in enumerate(zip(self.keys, self.key_sql))
        ]
        columns |= {**dict(zip(keys, self.key_sql)), f"__in_{self.name}": "true"}
        return self.table.selectExpr(*columns.values()).toDF(*columns), keys


def merge(
    left: DataFrame,
    right: DataFrame,
    how: str = "inner",
    on: Names | None = None,
    left_on: Names | None = None,
    right_on: Names | None = None,
    left_index: Names | None = None,
    right_index: Names | None = None,
    sort: bool = False,
    suffixes: tuple[str, str] = ("_x", "_y"),
    indicator: bool | str = False,
    validate: str | None = None,
    match_missing: bool = True,
) -> DataFrame:
    """Perform an 'inner', 'left', 'right' or 'outer' equi-join, by default on all shared columns.

    ``left_on`` and ``right_on`` specify separate join keys for each side. ``left_index`` and
    ``right_index`` specify index columns to use as a side's join key; the labels then appear only
    once, in the key columns they are matched with. Keys with the same name also appear once, and
    other overlapping column names get ``suffixes``.

    Missing keys match each other unless ``match_missing`` is False. ``sort`` runs the join eagerly
    and orders the result by key, nulls last. ``indicator`` adds ``_merge``, or a column with the
    given name, containing 'both', 'left_only' or 'right_only'. ``validate`` is a cardinality from
    ``UNIQUE_SIDES_BY_CARDINALITY`` and is checked eagerly. Hot keys are split across tasks; see
    ``rowmark.plans.joins``.
    """
    require_choice("how", how, ["inner", "left", "right", "outer"])
    if (left_on and left_index) or (right_on and right_index):
        raise MergeError("a side is merged on columns or on labels, not on both")
    sides = _resolve_join_sides(
        left, right, on, left_on or left_index, right_on or right_index
    )
    if validate is not None:
        _validate_cardinality(sides, _CARDINALITY_ALIASES.get(validate, validate))

    index_sides = [
        name for name, index in (("left", left_index), ("right", right_index)) if index
    ]
    columns = _resolve_output_columns(sides, index_sides, suffixes, how)
    if indicator:
        columns.append(("_merge" if indicator is True else indicator, _INDICATOR_SQL))
    require_distinct_names(name for name, _ in columns)

    (left, left_keys), (right, right_keys) = (side.prepared() for side in sides)
    joined_df = skew_aware_join(left, right, left_keys, right_keys, how, match_missing)
    if sort:
        sort_keys = map(
            F.coalesce, quote_identifiers(left_keys), quote_identifiers(right_keys)
        )
        # Rows with equal sort keys land in one partition, so hot keys need a tiebreaker.
        tiebreaker = scatter(joined_df, left_keys + right_keys)
        # Checkpoint to avoid recomputing the join when the sort samples its input.
        joined_df = checkpoint(joined_df).orderBy(
            *map(F.asc_nulls_last, sort_keys), tiebreaker
        )
    return joined_df.selectExpr(
        *(f"{sql} AS {quote_identifier(name)}" for name, sql in columns)
    )


def merge_cardinality(
    left: DataFrame,
    right: DataFrame,
    on: Names | None = None,
    left_on: Names | None = None,
    right_on: Names | None = None,
) -> DataFrame:
    """Return one row of cardinality statistics for an inner join, without running the join.

    ``left_repeats`` and ``right_repeats`` count the keys that occur more than once on each side.
    ``n_pairs`` is the number of rows the join would produce. Missing keys match each other.
    """
    left_sql, right_sql = (
        side.key_sql for side in _resolve_join_sides(left, right, on, left_on, right_on)
    )
    keys = [f"key_{i}" for i in range(len(left_sql))]
    return (
        left.selectExpr(*left_sql, "1", "0")
        .union(right.selectExpr(*right_sql, "0", "1"))
        .toDF(*keys, "n_left", "n_right")
        .groupBy(keys)
        .agg(F.expr("sum(n_left) AS n_left"), F.expr("sum(n_right) AS n_right"))
        .selectExpr(
            "count_if(n_left > 1) AS left_repeats",
            "count_if(n_right > 1) AS right_repeats",
            "coalesce(sum(n_left * n_right), 0) AS n_pairs",
        )
    )


def _resolve_join_sides(
    left: DataFrame,
    right: DataFrame,
    on: Names | None,
    left_on: Names | None,
    right_on: Names | None,
) -> tuple[_JoinSide, _JoinSide]:
    if left_on or right_on:
        left_keys, right_keys = as_list(left_on), as_list(right_on)
        if on:
            raise MergeError("give either on or a key for each side, not both")
        if len(left_keys) != len(right_keys):
            raise MergeError("both sides need the same number of key columns")
    else:
        left_keys = right_keys = as_list(on) or [
            c for c in left.columns if c in right.columns
        ]
        if not left_keys:
            raise MergeError("the tables share no column to merge on")
    key_sql_pairs = [
        _coerce_join_keys(left, left_key, right, right_key)
        for left_key, right_key in zip(left_keys, right_keys)
    ]
    left_sql, right_sql = map(list, zip(*key_sql_pairs))
    return _JoinSide("left", left, left_keys, left_sql), _JoinSide(
        "right", right, right_keys, right_sql
    )


def _coerce_join_keys(
    left: DataFrame, left_key: str, right: DataFrame, right_key: str
) -> list[str]:
    """Return SQL that casts both join keys to their common type, with missing values as null."""
    types = [get_column_type(left, left_key), get_column_type(right, right_key)]
    values = [valid_sql(left, left_key), valid_sql(right, right_key)]
    if types[0] == types[1]:
        return values
    target_type = common_type(types)
    if type_family(target_type) == "string" and set(map(type_family, types)) != {
        "string"
    }:
        type_names = " and ".join(dtype.simpleString() for dtype in types)
        raise MergeError(
            f"the keys {left_key!r} and {right_key!r} cannot be compared: they hold {type_names}"
        )
    return [cast_sql(value, dtype, target_type) for value, dtype in zip(values, types)]


def _validate_cardinality(sides: tuple[_JoinSide, _JoinSide], cardinality: str) -> None:
    require_choice("validate", cardinality, UNIQUE_SIDES_BY_CARDINALITY)
    for side in sides:
        if side.name in UNIQUE_SIDES_BY_CARDINALITY[cardinality]:
            description = f"the {side.name} keys of a {cardinality} merge"
            require_unique(side.table, side.keys, description, MergeError)


def _resolve_output_columns(
    sides: tuple[_JoinSide, _JoinSide],
    index_sides: list[str],
    suffixes: tuple[str, str],
    how: str,
) -> list[tuple[str, str]]:
    """Return the name and SQL expression of each output column."""
    left_columns, right_columns = (
        {name: quote_identifier(side.own(name)) for name in side.table.columns}
        for side in sides
    )
    for left_key, right_key in zip(sides[0].keys, sides[1].keys):
        if left_key == right_key or index_sides:
            left_sql = quote_identifier(sides[0].own(left_key))
            right_sql = quote_identifier(sides[1].own(right_key))
            sql_by_join_type = {
                "right": right_sql,
                "outer": f"coalesce({left_sql}, {right_sql})",
            }
            if index_sides == ["left"]:
                right_columns[right_key] = sql_by_join_type.get(how, left_sql)
                left_columns.pop(left_key, None)
            else:
                left_columns[left_key] = sql_by_join_type.get(how, left_sql)
                right_columns.pop(right_key, None)
    overlapping_names = left_columns.keys() & right_columns.keys()
    return [
        (name + suffix if name in overlapping_names else name, sql)
        for columns, suffix in zip((left_columns, right_columns), suffixes)
        for name, sql in columns.items()
    ]
