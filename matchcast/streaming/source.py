"""How streams read arriving files and keep their state, whatever their number and size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

#: Unless the session sets them: state on the executors' disks instead of in their heaps, in bounded
#: memory, of which a batch saves only what it changed.
STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
PARTITIONS = "spark.sql.shuffle.partitions"


def file_stream(spark: SparkSession, landing: str, schema: T.StructType, batch_bytes: int) -> DataFrame:
    """Parquet files arriving in `landing`, oldest first, in batches of about `batch_bytes`.

    Batches are bounded by size, as each one has a cost of its own: many small files make one batch."""
    return (spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
            .option("recursiveFileLookup", "true").parquet(landing))


def start(writer: DataStreamWriter, spark: SparkSession, available_now: bool) -> StreamingQuery:
    """Start a query, which keeps the settings that the session has at that moment."""
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    before = {key: spark.conf.get(key, None) for key in STATE}
    own = {key: value for key, value in STATE.items() if before[key] is None}
    # Every batch opens and saves a state for each partition, however few rows it has.
    partitions = int(spark.conf.get(PARTITIONS))
    own[PARTITIONS], before[PARTITIONS] = str(min(partitions, 2 * spark.sparkContext.defaultParallelism)), str(partitions)
    try:
        for key, value in own.items():
            spark.conf.set(key, value)
        return writer.start()
    finally:
        for key in own:
            if before[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, before[key])
