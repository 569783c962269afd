"""Steps kept as tables in the shared folder, so that a lost executor costs no earlier step."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.session import work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write the rows once to a new table in the shared folder and read them from there."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def apart(df: DataFrame) -> DataFrame:
    """The same rows, spread evenly by a hash of all columns.

    A join right after a grouping by the same key reuses its partitions, and
    Spark can't split a hot key there.  With this step between them it can.
    """
    return df.repartition(F.xxhash64(*df.columns))


def shared_folder(folder: str):
    """The file system of a folder on any storage that Arrow reaches, and the path there, for use inside tasks."""
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(re.sub("^file:/+", "/", folder))
