"""Tests for the output and restart behavior of jobs that write tables."""

import posixpath

import pytest

import rowmark as rm
from rowmark.restaurant import streams
from rowmark.restaurant.tables import read
from tests import awkward_tables
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    ("job", "name", "sql"),
    [
        (streams.follow_dinner_tip_rates, "tips", streams.STREAM_DINNER_TIP_RATES_SQL),
        (streams.follow_readings, "readings", streams.STREAM_DROP_DUPLICATES_SQL),
        (streams.follow_daily_totals, "tips", streams.STREAM_RESAMPLE_SQL),
    ],
    ids=["dinners", "readings", "totals"],
)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, tmp_path, job, name, sql
):
    tables = awkward_tables.build()
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    awkward_tables.write_file(input_dir / "venues.parquet", "venues", tables["venues"])
    original_conf = spark.conf.getAll
    for batch_id in range(2):
        awkward_tables.write_file(
            input_dir / f"{name}.parquet/{batch_id}.parquet",
            name,
            tables[name][batch_id::2],
        )
        result = job(spark, str(input_dir), str(output_dir))
        assert_matches_sql(result, sql, str(input_dir))
        # Simulate a failure after the batch is written but before the checkpoint commit.
        for commit_file in (output_dir / "progress" / "commits").glob(f"*{batch_id}*"):
            commit_file.unlink()
    assert spark.conf.getAll == original_conf
