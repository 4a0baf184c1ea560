"""Writing result tables: whole-table replacement and partition replacement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from matchcast.workspace import checkpoint_root


def replace_table(df: DataFrame, path: str, sort_by: Sequence[str] | None = None,
                  partition_by: Sequence[str] | None = None) -> DataFrame:
    """Write `df` as Parquet at `path`, replacing what was there, and return
    the written table read back (a plan with no lineage to the inputs).

    With `partition_by`, only the partitions present in `df` are replaced.
    The input must not be read from `path` itself; checkpoint it first.
    """
    spark = df.sparkSession
    check_replaceable(spark, path)
    if sort_by:
        # a sorted write samples its input before writing; checkpoint first so
        # the sampling and the write read the materialised rows instead of
        # running the whole plan twice
        checkpoint_root(spark)
        df = df.checkpoint(eager=True)
    out = df.orderBy(*sort_by) if sort_by else df
    w = out.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    w.parquet(path)
    _mark_table(spark, path)
    # the declared schema also reads an empty result back
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


# File left in every table folder these jobs write (readers skip "_" files).
_MARKER = "_matchcast_table"


class NotATableError(RuntimeError):
    """A write would replace a folder that is not a table written before."""


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Replace only what a job wrote: the location must be absent, empty, or
    a committed table (Spark's `_SUCCESS` marker), never another folder."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath) or not fs.getFileStatus(hpath).isDirectory():
        if fs.exists(hpath):
            raise NotATableError(f"{path} is a file, not a table folder")
        return
    if len(fs.listStatus(hpath)) == 0:
        return
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    if fs.exists(jpath(hpath, "_SUCCESS")) or fs.exists(jpath(hpath, _MARKER)):
        return
    # otherwise accept only a Parquet table layout: data files, partition
    # folders and metadata files
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith(("_", ".")) or (status.isDirectory() and "=" in name) \
                or (not status.isDirectory() and name.endswith((".parquet", ".csv"))):
            continue
        raise NotATableError(f"refusing to replace {path}: {name} is not part of a written table")


def _mark_table(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs_path(spark, path)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(hpath, _MARKER)
    if not fs.exists(marker):
        fs.create(marker, True).close()


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at `path`, or None when nothing was written there.
    With a schema, a folder without files is an empty table."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return None
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def overwrite_parquet(df: DataFrame, path: str) -> None:
    """Write `df` to `path` as Parquet, replacing only a table written there
    before (see `check_replaceable`)."""
    check_replaceable(df.sparkSession, path)
    df.write.mode("overwrite").parquet(path)
    _mark_table(df.sparkSession, path)


def _versions(spark: SparkSession, path: str) -> dict[int, bool]:
    """The versions of a table (folders `v=<n>`), and whether each is complete."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return {}
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    folders = [s.getPath() for s in fs.listStatus(hpath) if s.getPath().getName().startswith("v=")]
    return {int(f.getName()[2:]): fs.exists(jpath(f, _MARKER)) for f in folders}


def read_latest(spark: SparkSession, path: str) -> DataFrame | None:
    """The last complete version that `write_next` wrote, or None."""
    complete = [v for v, whole in _versions(spark, path).items() if whole]
    return spark.read.parquet(f"{path}/v={max(complete)}") if complete else None


def write_next(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as the next version of the table at `path` and read it back.

    Readers see it once it is complete; a write that stops midway leaves the
    version before in force. Earlier versions stay, so `df` may read them.
    """
    spark = df.sparkSession
    version = f"{path}/v={max(_versions(spark, path), default=0) + 1}"
    df.write.parquet(version)
    _mark_table(spark, version)
    return spark.read.schema(df.schema).parquet(version)
