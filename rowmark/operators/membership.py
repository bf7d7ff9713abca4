"""Test values for membership in a column of another DataFrame of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmark.functions.missing import valid
from rowmark.plans.joins import skew_aware_lookup
from rowmark.plans.lineage import checkpoint
from rowmark.schema import col, require_distinct_names


def isin_column(
    df: DataFrame, column: str, lookup_df: DataFrame, lookup_column: str, name: str
) -> DataFrame:
    """Add a boolean column ``name`` flagging values found in ``lookup_column`` of ``lookup_df``.

    Missing values match each other, and the flag is never null. The distinct lookup values are
    computed eagerly and joined, using a broadcast only if the result is small.
    """
    require_distinct_names([*df.columns, name])
    distinct_df = lookup_df.select(
        valid(lookup_df, lookup_column).alias("__member")
    ).distinct()
    members_df = checkpoint(distinct_df).withColumn(name, F.lit(True))
    joined_df = skew_aware_lookup(
        df.withColumn("__member", valid(df, column)), members_df, "__member"
    )
    return joined_df.withColumn(name, col(name).isNotNull()).drop("__member")
