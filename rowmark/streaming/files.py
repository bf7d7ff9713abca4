"""Streaming file source and exactly-once table sinks.

Each sink is a context manager that stops its query on exit::

    with append_to(stream_df, path, checkpoint_path) as query:
        query.awaitTermination()
"""

import posixpath
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rowmark.schema import Names
from rowmark.sources.folders import Folder
from rowmark.sources.tables import KeyedTable

# State is never evicted, so keep it off-heap and avoid a full snapshot on every micro-batch.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count metric costs an extra lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_batch_bytes: int = 64 * 2**30,
) -> DataFrame:
    """Read existing and new Parquet files at ``path`` as a stream.

    A backlog is processed in micro-batches of about ``max_batch_bytes`` to limit the work lost if
    the query is interrupted.
    """
    # The file source treats a plain path as a directory, while a glob can also match a single file.
    parent, name = posixpath.split(str(path).rstrip("/"))
    glob_pattern = posixpath.join(parent, "{" + name + "}")
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.parquet(glob_pattern)


def append_to(
    stream_df: DataFrame, path: str, progress: str, every: str | None = None
) -> AbstractContextManager[StreamingQuery]:
    """Append a stream to the Parquet table at ``path``, readable with ``spark.read.parquet``.

    The query processes all available data and stops, unless ``every`` sets a trigger interval such
    as '1 minute'. Restarting from the same ``progress`` checkpoint directory neither loses nor
    duplicates rows.
    """
    writer = (
        stream_df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
    )
    return _run_query(stream_df.sparkSession, writer, progress, every)


def upsert_into(
    aggregated_df: DataFrame,
    path: str,
    key: Names,
    progress: str,
    every: str | None = None,
    bucket: str | None = None,
) -> AbstractContextManager[StreamingQuery]:
    """Upsert a streaming aggregation into the ``KeyedTable`` at ``path`` by ``key``.

    Each micro-batch writes aggregates only for the keys it updates. These overwrite the stored
    values rather than increment them, so replaying a batch after a restart is idempotent.
    """

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        KeyedTable(batch_df.sparkSession, path, key, bucket=bucket).upsert(batch_df)

    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return _run_query(aggregated_df.sparkSession, writer, progress, every)


@contextmanager
def _run_query(
    spark: SparkSession, writer: DataStreamWriter, progress: str, every: str | None
) -> Iterator[StreamingQuery]:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    settings = dict(_STATE_STORE_SETTINGS)
    checkpoint_dir = Folder(spark, progress)
    if not checkpoint_dir.names("state") and not checkpoint_dir.names("commits"):
        # To guard against stale state, Spark rejects a first batch if it finds any file here, even
        # a temp file from an interrupted first batch. There is no state yet, so skip the check.
        settings["spark.sql.streaming.verifyCheckpointDirectoryEmptyOnStart"] = "false"
    with _apply_default_settings(spark, settings):
        query = writer.option("checkpointLocation", progress).trigger(**trigger).start()
        try:
            yield query
        finally:
            query.stop()


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply any ``settings`` not already set on the session, and unset them on exit."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
