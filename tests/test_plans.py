"""Execution plan tests: predicate pushdown, column pruning, shuffles and partition skew."""

import re
import time
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import rowmark as rm
from rowmark.plans.blocks import Blocks, NextValue
from rowmark.plans.joins import broadcast_if_small
from rowmark.plans.lineage import checkpoint, new_scratch_path, get_shared_dir
from rowmark.plans.sampling import MIN_BLOCK_ROWS_SETTING
from rowmark.restaurant.catalog import get_queries
from tests.support import sample_folder, settings

N_ROWS = 60_000


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def planned(spark):
    """Yield a function that returns a named query's untruncated plan on the sample tables."""
    with settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        yield lambda name: get_executed_plan(
            get_queries()[name](spark, sample_folder("sf0.001"))
        )


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with half its rows on key 0, with AQE coalescing and auto-broadcast off."""
    conf_overrides = {
        MIN_BLOCK_ROWS_SETTING: 100,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    timestamp_expr = "timestampadd(MILLISECOND, id, TIMESTAMP_NTZ '2024-01-01') AS at"
    with settings(spark, conf_overrides):
        yield spark.range(0, N_ROWS, 1, 8).selectExpr(
            "id", "id % 2 * id AS key", timestamp_expr, "double(id) AS value"
        )


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("tips_dinner_mask_head", "EqualTo(time,Dinner)"),
        ("filter_compare", "GreaterThan(value,3.0)"),
        ("slice_labels", "LessThanOrEqual(business_day,2024-09-30)"),
        ("align", "EqualTo(channel,card)"),
        ("pivot_totals", "In(time, [Breakfast,Dinner,Lunch])"),
    ],
)
def test_filters_are_pushed_down(planned, name, pushed):
    assert pushed in planned(name)


@pytest.mark.parametrize(
    "name",
    [
        "merge_outer",
        "duplicated",
        "group_transform",
        "year_over_year",
        "concat_keys",
        "melt",
    ],
)
def test_unused_columns_are_pruned(planned, any_blocks, name):
    assert "remark" not in planned(name)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("concat_outer", 0),
        ("cut_equal_width", 0),
        ("from_ragged_wide", 0),
        ("group_transform", 0),
        ("stack_level", 0),
        ("to_timedelta", 0),
        ("concat_columns", 1),
        ("reset_index", 1),
        ("unstack_level", 1),
        ("asfreq", 3),
        ("rolling_rows", 2),
        ("rolling_time", 2),
        ("venue_daily_trend", 5),
    ],
)
def test_plan_has_expected_shuffles_and_no_python_udfs_or_cross_joins(
    planned, name, shuffles
):
    plan = planned(name)
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_only_rolling_median_uses_collect_list(planned):
    assert "collect_list" not in planned("rolling_time")
    row_window_plan = planned("rolling_rows")
    assert (
        row_window_plan.count("collect_list") == 1 and "lambda" not in row_window_plan
    )


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: rm.group_aggregate(
            df,
            "key",
            {stat: ("value", stat) for stat in ("median", "std", "last")},
            "id",
        ),
        lambda df: rm.pivot_table(df, "id", "part", {"sum": ("value", "sum")}),
        lambda df: rm.trim_outliers(df, "part", "value"),
    ],
    ids=["group_aggregate", "pivot_table", "trim_outliers"],
)
def test_input_is_scanned_once(spark, skewed, operator):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    input_df = skewed.selectExpr("id", "key", "value", "id % 3 AS part")
    operator(input_df.mapInArrow(count_rows, input_df.schema)).toArrow()
    assert rows_read.value == N_ROWS


def test_sorted_merge_does_not_recompute_join(planned):
    assert "Join" not in planned("merge_sorted")


@pytest.mark.parametrize("how", ["inner", "outer"])
def test_filter_is_pushed_down_through_salted_merge(
    spark, planned, skewed, tmp_path, how
):
    skewed.write.parquet(str(tmp_path / "rows"))
    merged_df = rm.merge(spark.read.parquet(str(tmp_path / "rows")), keys(skewed), how)
    plan = get_executed_plan(merged_df.filter("value > 400"))
    assert "__left_salt" in plan and "GreaterThan(value,400.0)" in plan


def test_weekly_and_monthly_resampling_share_one_scan(spark):
    totals_df = get_queries()["resample_calendar"](spark, sample_folder("sf0.001"))
    totals_df.collect()
    assert get_executed_plan(totals_df).split("Initial Plan")[0].count("FileScan") == 1


def keys(df: DataFrame) -> DataFrame:
    return df.sparkSession.range(N_ROWS).toDF("key")


def make_matching_rows(df: DataFrame) -> DataFrame:
    """Build a join input with 20 rows for the hot key and one row each for 80 other keys."""
    return df.sparkSession.range(100).selectExpr(
        "id AS partner", "IF(id < 20, 0, id) AS key"
    )


def make_self_join_skew(df: DataFrame) -> DataFrame:
    """Assign 1% of the rows to one key, which then dominates the output of a self-join."""
    return df.selectExpr("id", "IF(id % 100 = 0, 0, id) AS key")


def make_sparse_time_series(df: DataFrame) -> DataFrame:
    timestamp_expr = "timestampadd(YEAR, 54 * id, TIMESTAMP_NTZ '1970-01-01') AS at"
    return df.filter("id < 2").selectExpr("0 AS key", timestamp_expr, "value")


SKEW_RESISTANT_OPERATIONS = {
    "inner merge": lambda df: rm.merge(df, make_matching_rows(df)),
    "kept side of a merge": lambda df: rm.merge(make_matching_rows(df), df, "right"),
    "few rows with many pairs": lambda df: rm.merge(
        *[make_self_join_skew(df)] * 2, on="key"
    ),
    "requests for one label": lambda df: rm.get_labels(keys(df), "key", df),
    "requests for one position": lambda df: rm.take_positions(
        keys(df).toDF("label"), "label", df, "key"
    ).rows,
    "codes": lambda df: rm.factorize(df, "key", "id").codes,
    "repeats": lambda df: rm.duplicated(df, "key", "id"),
    "lag beyond a block": lambda df: rm.shift(df, "value", N_ROWS // 2, "id"),
    "grid over a gap": lambda df: rm.asfreq(
        make_sparse_time_series(df), "h", {"value": ("value", "ffill")}, "at", "key"
    ),
    "periods in a gap": lambda df: rm.resample(
        make_sparse_time_series(df), "h", {"sum": ("value", "sum")}, "at", "key"
    ),
    "outer merge": lambda df: rm.merge(df, keys(df), "outer"),
    "padded side of a merge": lambda df: rm.merge(keys(df), df, "left"),
    "merge of copies": lambda df: rm.merge(df.select("key"), keys(df), "outer"),
    "sorted merge": lambda df: rm.merge(df, keys(df), sort=True),
    "row numbers": lambda df: rm.reset_index(df, ["key", "id"]),
    "lag": lambda df: rm.shift(df, "value", 1, "id", by="key"),
    "fill without a key": lambda df: rm.fill(df, "value", "ffill", "id"),
    "one crowded hour": lambda df: rm.rolling_time(
        df, "1h", {"sum": ("value", "sum")}, "at", "key"
    ),
    "grid": lambda df: rm.asfreq(df, "ms", {"value": ("value", "ffill")}, "at", "key"),
}


def test_native_window_produces_skewed_partitions(skewed):
    assert (
        max_partition_fraction(
            skewed.selectExpr("lag(value) OVER (PARTITION BY key ORDER BY id)")
        )
        > 0.5
    )


@pytest.mark.parametrize("case", SKEW_RESISTANT_OPERATIONS)
def test_operators_balance_partitions_under_skew(skewed, case):
    assert max_partition_fraction(SKEW_RESISTANT_OPERATIONS[case](skewed)) < 0.3


@pytest.mark.parametrize("case", ["outer merge", "row numbers", "lag"])
def test_results_are_consistent_after_shuffle_output_loss(spark, skewed, case):
    def build_result() -> DataFrame:
        return SKEW_RESISTANT_OPERATIONS[case](
            skewed.drop("at").repartition(8, "value")
        )

    sc, rdd = spark.sparkContext, build_result().rdd
    partition_ids = list(range(rdd.getNumPartitions()))
    before = sc.runJob(rdd, list, partition_ids[::2])
    spark_env = sc._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    after = sc.runJob(rdd, list, partition_ids[1::2])
    assert (
        before
        and after
        and Counter(before + after) == Counter(build_result().collect())
    )


def test_aqe_splits_skewed_partition_in_aggregate_lookup(spark, skewed):
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, low_skew_thresholds):
        assert (
            max_partition_fraction(
                rm.lookup(skewed, skewed.groupBy("key").count(), "key")
            )
            < 0.3
        )


def test_dropped_duplicates_do_not_create_block_boundaries(skewed):
    duplicates_df = skewed.selectExpr("key", "key AS at")
    assert Blocks.sample(duplicates_df, "key", "at").has_heavy_ties
    assert not Blocks.sample(duplicates_df, "key", "at", drop_copies=True).cuts


def test_planning_scales_to_thousands_of_blocks(spark):
    with settings(
        spark, {MIN_BLOCK_ROWS_SETTING: 1, "spark.sql.shuffle.partitions": 1000}
    ):
        df = spark.range(20_000).selectExpr("id", "double(id) AS value")
        result = rm.along_series(
            df, {"filled": rm.Fill("value"), "lag": rm.Shift("value")}, "id"
        )
        start = time.monotonic()
        get_executed_plan(result)
    assert time.monotonic() - start < 30


def test_broadcasts_only_when_measured_size_is_below_threshold(spark):
    def is_broadcast(text_length: int) -> bool:
        df = checkpoint(
            spark.range(100).selectExpr("id", f"repeat('x', {text_length}) AS text")
        )
        return broadcast_if_small(df) is not df

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert is_broadcast(10) and not is_broadcast(1000)


def test_scratch_paths_are_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "test")


def test_cluster_without_checkpoint_dir_raises():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=stub_context, conf={}))


def test_asfreq_on_split_series_adds_only_one_scan(skewed):
    grid_df = rm.asfreq(skewed, "ms", {"value": ("value", "bfill")}, "at", "key")
    assert get_executed_plan(grid_df).count("Range (") == 2


def test_next_value_respects_nulls_across_block_boundaries(skewed):
    series_df = skewed.filter("key = 0").withColumn(
        "value", F.expr("IF(id % 6 = 0, value, NULL)")
    )
    blocks = Blocks.sample(series_df, "key", "id")
    # Filtering out this ID range leaves some blocks empty.
    df = series_df.filter("id NOT BETWEEN 10000 AND 20000")
    result = (
        blocks.evaluate(df, {"next": NextValue(F.col("value"))}).toArrow().sort_by("id")
    )
    assert len(blocks.cuts) > 20
    assert result["next"].to_pylist() == [*result["value"].to_pylist()[1:], None]
