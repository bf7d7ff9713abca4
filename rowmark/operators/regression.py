"""Per-group least-squares linear regression, with predictions for imputing missing values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmark.functions.arithmetic import add, multiply
from rowmark.functions.missing import is_finite
from rowmark.operators.missing import nulls_for_missing
from rowmark.plans.joins import broadcast_if_small, lookup
from rowmark.plans.lineage import checkpoint
from rowmark.schema import (
    Names,
    quote_identifiers,
    col,
    quote_identifier,
    require_distinct_names,
)


def fit_lines(df: DataFrame, by: Names, x: str, y: str) -> DataFrame:
    """Regress ``y`` on ``x`` per group and over all rows, flagging the latter with ``is_overall``.

    Each fit has a ``slope``, an ``intercept`` and ``n_rows``, the number of training rows with
    finite values. A fit requires at least two distinct values of ``x``. Rows with a missing key
    contribute only to the overall fit. All fits are computed eagerly in a single aggregation.
    """
    keys = quote_identifiers(by)
    regr_args = f"{quote_identifier(y)}, {quote_identifier(x)}"
    training_df = nulls_for_missing(df, by).filter(
        is_finite(col(x)) & is_finite(col(y))
    )
    lines = training_df.groupingSets([keys, []], *keys).agg(
        F.expr("grouping_id() > 0 AS is_overall"),
        F.expr(f"regr_slope({regr_args}) AS slope"),
        F.expr(f"regr_intercept({regr_args}) AS intercept"),
        F.expr("count(*) AS n_rows"),
        F.expr(f"min({quote_identifier(x)}) < max({quote_identifier(x)}) AS __varies"),
    )
    has_key = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    return checkpoint(
        lines.filter(f"__varies AND (is_overall OR {has_key})").drop("__varies")
    )


def estimate_from_lines(
    df: DataFrame,
    lines: DataFrame,
    by: Names,
    x: str,
    name: str = "estimate",
    scope: str = "scope",
) -> DataFrame:
    """Add a prediction at ``x`` from the group's ``fit_lines`` fit, falling back to the overall fit.

    The ``scope`` column records which fit was used: 'group', 'overall' or 'none'.
    """
    require_distinct_names([*df.columns, scope, name])
    coefficients_sql = "struct(slope, intercept)"
    group_fits_df = lines.filter("NOT is_overall").selectExpr(
        *quote_identifiers(by), f"{coefficients_sql} AS __own"
    )
    overall_fit_df = lines.filter("is_overall").selectExpr(
        f"{coefficients_sql} AS __overall"
    )
    coefficients = F.coalesce("__own", "__overall")
    scope_sql = "CASE WHEN __own IS NOT NULL THEN 'group' WHEN __overall IS NOT NULL THEN 'overall'"
    return lookup(
        lookup(df, broadcast_if_small(group_fits_df), by), overall_fit_df, []
    ).select(
        *quote_identifiers(df.columns),
        F.expr(f"{scope_sql} ELSE 'none' END").alias(scope),
        add(coefficients["intercept"], multiply(coefficients["slope"], x)).alias(name),
    )
