"""Tables that outlive a session and are written run by run.

Each write gets a folder of its own, and only then a short list of the valid
folders is replaced: lists are numbered, and the latest complete one counts.  So
a run that fails half-way changes nothing, a repeated run replaces its own rows
without touching their files, and results read earlier can still be read.
"""

from __future__ import annotations

import json
import uuid
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delaycast.sources.files import path_exists

#: Runs that a task writes at the same time.  Only rows of further runs are sorted, which spills if they are many.
OPEN_RUNS = 8
SWITCHING = Lock()  # a list that another thread is still writing would look cut off


def _file_system(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def _latest_list(spark: SparkSession, path: str) -> tuple[int, dict[str, str | None]]:
    """The number of the latest list and what it holds: the folder of each run, null if that has no rows."""
    if not path_exists(spark, f"{path}/lists"):
        return 0, {}
    system, place = _file_system(spark, f"{path}/lists")
    names = sorted((f.getPath().getName() for f in system.listStatus(place) if f.getPath().getName().endswith(".json")), reverse=True)
    for name in names:
        stream = system.open(_file_system(spark, f"{path}/lists/{name}")[1])
        try:
            text = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        try:
            return int(names[0].removesuffix(".json")), json.loads(text)
        except json.JSONDecodeError:  # its writer was cut off, so the list before it still counts
            continue
    return (int(names[0].removesuffix(".json")) if names else 0), {}


def valid_runs(spark: SparkSession, path: str) -> dict[str, str | None]:
    """The folder below ``path``/data that holds each run's rows."""
    return _latest_list(spark, path)[1]


def _switch(spark: SparkSession, path: str, changes: dict[str, str | None]) -> None:
    """Make the changes valid, also if another session writes a list at the same time."""
    with SWITCHING:
        while True:
            number, runs = _latest_list(spark, path)
            system, place = _file_system(spark, f"{path}/lists/{number + 1:08d}.json")
            try:
                stream = system.create(place, False)  # fails if the list exists
            except Exception:
                if not path_exists(spark, f"{path}/lists/{number + 1:08d}.json"):
                    raise
                continue
            stream.write(bytearray(json.dumps(runs | changes, indent=0).encode()))
            stream.close()
            return


def append_run(df: DataFrame, path: str, run: str, without: list[str] = ()) -> DataFrame:
    """Add one run's rows to the table at ``path`` and return them as stored.

    A repeated run replaces its own rows, also when it has none.  Those of other
    runs stay, but for the runs in ``without``, which lose theirs at the same moment.
    """
    spark, folder = df.sparkSession, f"run={run}/version={uuid.uuid4().hex[:12]}"
    df.write.parquet(f"{path}/data/{folder}")
    _switch(spark, path, dict.fromkeys(without) | {run: folder})
    return spark.read.schema(df.schema).parquet(f"{path}/data/{folder}")


def replace_runs(df: DataFrame, path: str, column: str, runs: list) -> None:
    """Replace the rows of all given runs at once; ``column`` tells which row is whose.

    A run without rows loses those it had.
    """
    spark, version = df.sparkSession, uuid.uuid4().hex[:12]
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(OPEN_RUNS))
    try:
        df.withColumn("version", F.lit(version)).write.mode("append").partitionBy(column, "version").parquet(f"{path}/data")
    finally:
        spark.conf.set(setting, before)
    folders = {str(run): f"{column}={run}/version={version}" for run in runs}
    _switch(spark, path, {run: folder if path_exists(spark, f"{path}/data/{folder}") else None for run, folder in folders.items()})


def read_runs(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """All valid rows of the table at ``path``, with the column that tells their run.

    A table without rows is read by its ``schema``.
    """
    folders = [f"{path}/data/{folder}" for folder in valid_runs(spark, path).values() if folder]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.option("basePath", f"{path}/data").parquet(*folders).drop("version")


def register_runs(spark: SparkSession, name: str, path: str, schema: T.StructType, column: str) -> None:
    """Point the catalog table ``name`` at the valid rows of the table at ``path``."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    spark.sql(f"CREATE TABLE `{name}` ({columns}) USING parquet PARTITIONED BY ({column}) LOCATION '{path}/data'")
    parts = [f"PARTITION ({column} = '{run}') LOCATION '{path}/data/{folder}'" for run, folder in valid_runs(spark, path).items() if folder]
    if parts:
        spark.sql(f"ALTER TABLE `{name}` ADD {' '.join(parts)}")
