"""Derive columns from assignment strings, such as formulas stored in a configuration file."""

import math
import re
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmark.errors import SchemaError
from rowmark.functions.clock import literal
from rowmark.functions.formulas import parse_formula
from rowmark.functions.missing import valid_sql
from rowmark.schema import (
    quote_identifiers,
    other_columns,
    quote_identifier,
    require_distinct_names,
    type_family,
    get_column_type,
)

_ASSIGNMENT = re.compile(r"\s*(\w+)\s*=(?!=)(.+)", re.DOTALL)


def eval_assign(
    df: DataFrame,
    assignments: str | Sequence[str],
    variables: Mapping[str, object] | None = None,
) -> DataFrame:
    """Apply ``name = expression`` assignments in order, given as a list or one per line.

    Expressions run as Spark SQL and must come from a trusted source. They can reference columns
    (also as ``df.name``), earlier results and ``variables``. Any other name is rejected. Variables
    are bound as literals, never interpolated into the SQL, so they may hold untrusted input.

    Within an expression, integers are 64-bit and NaN is treated as null. Every comparison with a
    missing value is false, including ``!=``, and negating it with NOT gives true. ``/`` behaves
    like ``divide``. NaN results become null, and null boolean results become false. Unassigned
    columns are returned unchanged.
    """
    lines = assignments.splitlines() if isinstance(assignments, str) else assignments
    parsed_assignments = [_parse_assignment(line) for line in lines if line.strip()]
    variables = variables or {}
    assigned_names = [name for name, _ in parsed_assignments]
    result_names = list(dict.fromkeys([*df.columns, *assigned_names]))
    require_distinct_names([*result_names, *variables])

    scope_df = df.selectExpr(
        f"struct({', '.join(quote_identifiers(df.columns))}) AS __row",
        *(
            f"{_operand_sql(df, name)} AS {quote_identifier(name)}"
            for name in df.columns
        ),
    ).withColumns(
        {name: _variable_to_literal(name, value) for name, value in variables.items()}
    )
    for name, expression in parsed_assignments:
        allowed_names = other_columns(scope_df, "__row")
        try:
            value = parse_formula(
                df.sparkSession, expression, allowed_names, table="df"
            )
            scope_df = scope_df.alias("df").withColumn(name, value)
        except AnalysisException as error:
            raise SchemaError(
                f"cannot evaluate {name} = {expression}: {error.getMessage()}"
            ) from None
        is_boolean = type_family(get_column_type(scope_df, name)) == "boolean"
        normalized_sql = (
            f"coalesce({quote_identifier(name)}, false)"
            if is_boolean
            else _operand_sql(scope_df, name)
        )
        scope_df = scope_df.withColumn(name, F.expr(normalized_sql))
    return scope_df.select(
        [
            (
                quote_identifier(name)
                if name in assigned_names
                else f"__row.{quote_identifier(name)}"
            )
            for name in result_names
        ]
    )


def _parse_assignment(line: str) -> tuple[str, str]:
    match = _ASSIGNMENT.fullmatch(line)
    if match is None:
        raise ValueError(f"expected 'name = expression', got {line!r}")
    return match[1], match[2].strip()


def _operand_sql(df: DataFrame, name: str) -> str:
    is_integer = type_family(get_column_type(df, name)) == "integer"
    return f"bigint({quote_identifier(name)})" if is_integer else valid_sql(df, name)


def _variable_to_literal(name: str, value: object) -> Column:
    if isinstance(value, Column):
        raise TypeError(f"variable {name!r} must be a plain value, not an expression")
    if isinstance(value, float) and math.isnan(value):
        return F.lit(None).cast("double")
    return F.lit(value).cast("bigint") if type(value) is int else literal(value)
