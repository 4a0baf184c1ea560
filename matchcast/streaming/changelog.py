"""A keyed table kept current by streaming micro-batches, exactly once.

Each micro-batch writes the rows it changed under its own batch id
(`_batch=<id>`), replacing that folder if the batch is replayed after a
failure; the engine replays a batch with the same input, so the table never
double counts. The current table is the latest version of every key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


class ChangelogTable:
    def __init__(self, path: str, key: Sequence[str], schema: T.StructType):
        self.path = path
        self.key = list(key)
        self.schema = schema

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        (df.select(*self.schema.fieldNames()).withColumn("_batch", F.lit(batch_id).cast("long"))
           .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy("_batch").parquet(self.path))

    def current(self, spark: SparkSession) -> DataFrame:
        full = T.StructType(self.schema.fields + [T.StructField("_batch", T.LongType())])
        log = spark.read.schema(full).parquet(self.path)
        w = Window.partitionBy(*self.key).orderBy(F.col("_batch").desc())
        latest = log.withColumn("_n", F.row_number().over(w)).filter("_n = 1")
        return latest.select(*self.schema.fieldNames())
