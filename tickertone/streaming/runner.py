"""Shared streaming helpers for reading an inbox, deduplicating rows and processing all available files."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tickertone.session import (
    apply_defaults,
    create_empty_df,
    is_single_process,
    materialize,
)
from tickertone.sources.table import Table

BatchHandler = Callable[[DataFrame, str], None]

# Maximum number of files per micro-batch. If unset, a batch includes all available files.
BATCH_FILES_SETTING = "spark.tickertone.stream.maxFilesPerTrigger"

# State never expires, so use RocksDB to keep it off the JVM heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader for files of any age. By default, Spark skips files a week older than the newest."""
    reader = apply_defaults(spark).readStream.option("maxFileAge", "365000d")
    max_files = spark.conf.get(BATCH_FILES_SETTING, None)
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


def read_inbox(spark: SparkSession, inbox: str, schema: StructType) -> DataFrame:
    """Read the Parquet files arriving in a directory as a stream."""
    return (
        create_file_stream_reader(spark)
        .schema(schema)
        .option("recursiveFileLookup", "true")
        .parquet(inbox)
    )


def deduplicate_stream(
    stream_df: DataFrame, keys: list[str] | None = None
) -> DataFrame:
    """Deduplicate rows across all batches. If ``keys`` are given, they identify a row and only they are kept in state.

    Spark's streaming deduplication shuffles all duplicates of a row to one task, so deduplicate locally first.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrow_table = pa.Table.from_batches([batch])
            yield from arrow_table.group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(
        deduplicate_batches, stream_df.schema.toNullable()
    ).dropDuplicates(keys or stream_df.columns)


def process_available(
    stream_df: DataFrame,
    target: Table,
    handler: BatchHandler,
    mode: str = "append",
    source: str = "",
) -> Table:
    """Pass all available data to ``handler(batch_df, batch_id)``, which writes to ``target``, and return that table.

    The checkpoint is stored in the table's directory so that the two stay together. After a failure, the last batch
    is replayed with the same ID, so ``handler`` must be idempotent. When several streams write to one table, each
    must set its own ``source``, which prefixes its checkpoint name and batch IDs.
    """
    spark = stream_df.sparkSession
    checkpoint_path = f"{target.path}/{source}checkpoint"
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, epoch_id: handler(batch_df, f"{source}stream-{epoch_id}")
    )
    with _temporary_conf_defaults(spark, _state_settings(spark)):
        query = writer.trigger(availableNow=True).start(
            outputMode=mode, checkpointLocation=checkpoint_path
        )
    query.awaitTermination()
    if not target.exists():
        handler(create_empty_df(spark, stream_df.schema), f"{source}nothing-landed")
    return target


def process_available_updates(
    stream_df: DataFrame, target: Table, handler: BatchHandler
) -> Table:
    """Run :func:`process_available` on a stateful stream, passing each batch's new or updated rows to ``handler``.

    Each batch is materialized first, because every additional action would otherwise rerun the stateful operators.
    """
    return process_available(
        stream_df,
        target,
        lambda batch_df, batch_id: handler(materialize(batch_df), batch_id),
        mode="update",
    )


def _state_settings(spark: SparkSession) -> dict[str, str]:
    """Return the Spark settings for stateful streams.

    State partitions are never coalesced, so a single process uses one per core instead of Spark's default of 200.
    """
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    return _STATE_DEFAULTS | (shuffle_settings if is_single_process(spark) else {})


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply unset ``settings``. A stream copies the session config at startup and needs them only then."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
