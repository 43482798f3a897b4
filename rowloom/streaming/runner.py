"""Write a stream to a target table with exactly-once semantics for each micro-batch."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rowloom.session import is_local, get_shuffle_partitions, using_settings
from rowloom.sources.targets import LoadId, Target

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Each partition commits a state store in every batch, so use few partitions for small state.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "2"}


def large_state_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for unbounded state: on-disk RocksDB with changelog checkpointing."""
    num_partitions = get_shuffle_partitions(spark)
    if is_local(spark):
        num_partitions = min(num_partitions, spark.sparkContext.defaultParallelism)
    return {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }


def deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row of a stream for each key, no matter how late duplicates arrive.

    Streaming deduplication has no map-side step, so all duplicates of a hot key would go to one
    task. To limit skew, duplicates within each Arrow batch are dropped before the shuffle.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "_row", pa.arange(0, len(batch))
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(keys)


def start_stream(
    df: DataFrame,
    target: Target,
    write_batch: Callable[[DataFrame, LoadId], None],
    *,
    mode: str = "append",
    settings: Mapping[str, str] | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to ``write_batch``.

    ``write_batch`` must commit the load to ``target`` as its last step. The query stops after
    processing all available data, unless ``every`` sets a trigger interval such as ``"1 minute"``.
    Offsets and state are checkpointed under the target path, so restarting with the same target
    resumes the query. ``settings`` apply to this query only.
    """
    spark = target.spark

    def write_idempotently(batch: DataFrame, batch_id: int) -> None:
        load_id = LoadId(
            spark.sparkContext.getLocalProperty("sql.streaming.queryId"), batch_id
        )
        if target.has(load_id):
            # A replayed batch must still be evaluated so that Spark can commit its state.
            batch.write.format("noop").mode("append").save()
        else:
            write_batch(batch, load_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    with using_settings(spark, settings or {}):
        return (
            df.writeStream.outputMode(mode)
            .foreachBatch(write_idempotently)
            .option("checkpointLocation", f"{target.path}/_stream")
            .trigger(**trigger)
            .start()
        )
