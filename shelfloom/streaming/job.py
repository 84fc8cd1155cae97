"""Apply a stream to stored tables, processing each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfloom.plans.staging import scratch_scope, stage
from shelfloom.schema import Table
from shelfloom.session import is_local
from shelfloom.sources.store import Draft, TableStore

# Feed rows can arrive arbitrarily late, so state cannot expire by watermark and is kept on disk.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def stream_feed(
    spark: SparkSession, path: str, feed: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files of ``feed`` recursively from ``path``, regardless of file age."""
    reader = spark.readStream.schema(feed.schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.options(recursiveFileLookup=True, maxFileAge="36500d").parquet(path)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate on ``feed_seq``, no matter how late or how often a row is redelivered."""
    return stream.dropDuplicates(["feed_seq"])


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that writes each micro-batch of ``rows`` to a draft using ``apply``.

    Commits are idempotent: each published version records its batch ID, so a batch that Spark
    replays after a restart is detected and skipped.
    """

    name: str
    rows: DataFrame
    apply: Callable[[Draft, DataFrame], None]
    output_mode: str = "append"
    materialize: Callable[[DataFrame, SparkSession], DataFrame] = stage

    def start(self, store: TableStore, **trigger) -> StreamingQuery:
        """Start, or resume from the checkpoint in ``store``, with Spark's ``trigger`` options."""
        writer = (
            self.rows.writeStream.outputMode(self.output_mode)
            .foreachBatch(partial(self.commit_batch, store))
            .option("checkpointLocation", f"{store.root}/streams/{self.name}")
        )
        spark = self.rows.sparkSession
        with _default_settings(spark, _state_settings(spark)):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, store: TableStore) -> None:
        """Process all available data, then stop."""
        self.start(store, availableNow=True).awaitTermination()

    def commit_batch(
        self, store: TableStore, batch_df: DataFrame, batch_id: int
    ) -> None:
        draft = store.draft()
        if batch_id <= draft.progress.get(self.name, -1):
            # Stateful operators only advance when their output is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope():
            # Materialize the batch once and read it back in the store's session, because the
            # stream's own session runs without adaptive execution and cannot split skewed keys.
            self.apply(draft, self.materialize(batch_df, store.spark))
            draft.progress[self.name] = batch_id
            draft.publish()


def _state_settings(spark: SparkSession) -> dict[str, str]:
    """Return state store settings. Local mode uses one partition per core, because each partition
    has its own state store and Spark's default of 200 overloads a single machine.
    """
    if not is_local(spark):
        return _STATE_SETTINGS
    cores = spark.sparkContext.defaultParallelism
    return {**_STATE_SETTINGS, "spark.sql.shuffle.partitions": str(cores)}


@contextmanager
def _default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` the user has not set. A stream copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
