"""Readers and writers for layers and history tables.

Spark's overwrite clears its target before writing, so jobs never overwrite a
published layer in place: each run writes a new folder and the catalog table
is then pointed at it (``register_table``).  A failed write leaves the
previous folder, and the table on it, untouched.  Tables that grow run by run
are in ``runs``; only a retried micro-batch replaces its own partition in place.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SUFFIX_FORMATS = {".csv": "csv", ".json": "json", ".jsonl": "json", ".parquet": "parquet",
                   ".txt": "text", ".orc": "orc"}


class SourceMissing(FileNotFoundError):
    """The input of a job does not exist."""


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system (local, HDFS or object store)."""
    jvm = getattr(spark, "_jvm", None)
    if jvm is None:
        return os.path.exists(path)
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def format_for(path: str, default: str = "parquet") -> str:
    return _SUFFIX_FORMATS.get(os.path.splitext(path.rstrip("/"))[1].lower(), default)


def read_source(spark: SparkSession, path: str, schema: T.StructType | None = None,
                fmt: str | None = None, infer: bool = True) -> DataFrame:
    """Read a file or folder, choosing the reader by suffix; a missing path raises.

    CSV is read with a header; with no schema given its types are inferred, or all text.
    """
    if not path_exists(spark, path):
        raise SourceMissing(path)
    fmt = fmt or format_for(path)
    reader = spark.read
    if schema is not None and fmt != "text":
        reader = reader.schema(schema)
    if fmt == "csv":
        return reader.option("header", True).option("inferSchema", infer and schema is None).csv(path)
    return reader.format(fmt).load(path)


def write_layer(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
    """Full overwrite of the folder at ``path``; give it a new folder per run to keep the old one safe."""
    writer = df.write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def register_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet", schema: T.StructType | None = None,
                   partition_by: list[str] | None = None) -> str:
    """Create the database if needed and point the table at the layer's files.

    Files tell columns and partitions by themselves; a table that may hold no file yet needs both named.
    """
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name.split('.')[0]}`")
    quoted = ".".join(f"`{p}`" for p in name.split("."))
    spark.sql(f"DROP TABLE IF EXISTS {quoted}")
    columns = "" if schema is None else "(" + ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields) + ")"
    partitions = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {quoted} {columns} USING {fmt} {partitions} LOCATION '{path}'")
    if any(c.isPartition for c in spark.catalog.listColumns(name)):
        spark.catalog.recoverPartitions(name)  # else the table is empty until its partitions are known
    return name


def replace_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> str:
    """Overwrite only the partitions present in ``df``: a retried batch replaces its own output."""
    (df.write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).save(path))
    return path


def stamp_audit(df: DataFrame, as_of, mode: str, passed: bool) -> DataFrame:
    """Audit columns of a live lookup: when, how and whether validation passed."""
    return df.withColumns({
        "lookup_timestamp": F.lit(as_of).cast("timestamp"),
        "lookup_mode": F.lit(mode),
        "silver_validation_passed": F.lit(bool(passed)),
    })
