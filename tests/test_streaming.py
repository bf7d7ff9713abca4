"""Tests for the streaming source, sinks and state. See ``test_jobs`` for jobs that use them."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

import rowmark as rm
from rowmark.streaming.files import append_to, read_parquet_stream
from rowmark.streaming.stateful import deduplicate_stream, resample_stream
from tests.support import assert_rows

SCHEMA = "id bigint, value double"


@pytest.fixture
def arrive(tmp_path):
    """Return a function that atomically adds a Parquet file to the ``in`` directory."""
    (tmp_path / "in").mkdir()

    def write_input_file(filename: str, *rows: tuple) -> None:
        ids, values = zip(*rows)
        pq.write_table(pa.table({"id": ids, "value": values}), tmp_path / filename)
        (tmp_path / filename).rename(tmp_path / "in" / filename)

    return write_input_file


def test_stream_deduplicates_across_micro_batches(spark, tmp_path, arrive):
    stream = deduplicate_stream(
        read_parquet_stream(spark, str(tmp_path / "in"), SCHEMA), "id"
    )
    with append_to(
        stream, str(tmp_path / "out"), str(tmp_path / "progress"), "0 seconds"
    ) as query:
        for filename, ids in (("a", [1] * 1000 + [2]), ("b", [2, 3])):
            arrive(filename, *((n, n / 2) for n in ids))
            query.processAllAvailable()
        state_operator = next(
            p for p in query.recentProgress if p.numInputRows
        ).stateOperators[0]
    assert_rows(
        spark.read.parquet(str(tmp_path / "out")), [(1, 0.5), (2, 1.0), (3, 1.5)]
    )
    # State is stored on disk in RocksDB. The 1,000 identical rows are deduplicated
    # within the micro-batch, before they reach the state store.
    assert "rocksdbPutCount" in state_operator.customMetrics
    assert state_operator.customMetrics["numDroppedDuplicateRows"] == 0
    assert not re.search(
        "Python|Arrow|Pandas", stream._jdf.queryExecution().analyzed().toString()
    )


def test_stream_restarts_after_interrupted_first_offset_write(spark, tmp_path, arrive):
    def run_query():
        stream = deduplicate_stream(
            read_parquet_stream(spark, str(tmp_path / "in"), SCHEMA), "id"
        )
        with append_to(
            stream, str(tmp_path / "out"), str(tmp_path / "progress")
        ) as query:
            query.awaitTermination()

    arrive("a", (1, 0.5))
    offsets_dir = tmp_path / "progress" / "offsets"
    offsets_dir.mkdir(parents=True)
    (offsets_dir / ".0.draft.tmp").touch()
    run_query()
    assert_rows(spark.read.parquet(str(tmp_path / "out")), [(1, 0.5)])
    # A checkpoint with state but no matching offset log entry is still rejected.
    (offsets_dir / "0").unlink()
    with pytest.raises(StreamingQueryException, match="should be empty"):
        run_query()


def test_resample_stream_rejects_aggregation_with_unbounded_state(spark, tmp_path):
    stream = read_parquet_stream(spark, str(tmp_path), "at date, value double")
    with pytest.raises(ValueError, match="stat of a stream"):
        resample_stream(stream, "D", {"median": ("value", "median")}, "at")
