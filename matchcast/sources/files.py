"""File sources and sinks: per-layout reads, headed CSV export and import."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchcast.sources.sinks import check_replaceable

# Marker for NULL in exported CSV, distinct from an empty string ("").
CSV_NULL = "\\N"


# Options under which headed CSV files keep every text as it is: NULL is an
# empty field, empty text a quoted one, and quotes are doubled.
_EXACT_CSV = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
EXACT_CSV_WRITE = _EXACT_CSV | {"compression": "gzip", "emptyValue": '""', "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
EXACT_CSV_READ = _EXACT_CSV | {"multiLine": True, "nullValue": "\0", "emptyValue": "", "mode": "FAILFAST"}


def read_layouts(spark: SparkSession, paths: Sequence[str], fmt: str = "parquet",
                 schema: T.StructType | None = None, **options) -> DataFrame:
    """Read files that share a table but not a column layout (for example one
    file per season whose columns were added, dropped or reordered over the
    years). Each path is read on its own, so values never shift between
    columns, and the parts are appended by column name; a column absent from
    a part is NULL there. With `schema`, the result is cast to it.
    """
    parts = [spark.read.format(fmt).options(**options).load(p) for p in paths]
    out = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    if schema is not None:
        out = out.select(*[(F.col(f.name) if f.name in out.columns else F.lit(None))
                           .cast(f.dataType).alias(f.name) for f in schema.fields])
    return out


def write_csv(df: DataFrame, path: str) -> None:
    """Write headed CSV files to a folder (replacing it). NULL is written as
    CSV_NULL so it stays distinct from an empty string; doubles are written
    in their shortest exact form and dates as yyyy-MM-dd."""
    check_replaceable(df.sparkSession, path)
    (df.write.mode("overwrite").option("header", True).option("nullValue", CSV_NULL)
       .option("emptyValue", '""').option("dateFormat", "yyyy-MM-dd").csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV files with a declared schema (no inference)."""
    return (spark.read.schema(schema).option("header", True).option("nullValue", CSV_NULL)
            .option("emptyValue", "").option("dateFormat", "yyyy-MM-dd").option("mode", "FAILFAST")
            .option("enforceSchema", False).csv(path))
