"""Session helpers: a UTC session and a shared working folder.

All jobs read and write instants in UTC, so the session time zone is pinned
to UTC.  Jobs that persist state (layers, model bundles, stream checkpoints)
write under the folder the cluster names in ``spark.checkpoint.dir``; a local
folder is created only for local sessions that have none configured.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app: str = "delaycast", shuffle_partitions: int = 8,
                  extra: dict | None = None, driver_memory: str = "8g") -> SparkSession:
    """A session configured the way the jobs expect (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC: dates and hours of instants are UTC ones."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and the session runs in local mode, a fresh
    folder is created and registered as the checkpoint folder; on a cluster an
    absent setting is an error, since a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        current = tempfile.mkdtemp(prefix="delaycast-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else current
    return current.rstrip("/")


def work_path(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A path under the shared folder for a job's output; a new one per run when ``fresh``."""
    root = checkpoint_root(spark)
    leaf = f"{name}-{uuid.uuid4().hex[:12]}" if fresh else name
    return f"{root}/delaycast/{leaf}"


def lasting_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """The path of a table that outlives the session; each folder of source tables has its own.

    Spark gives every session its own folder below ``spark.checkpoint.dir``, so
    lasting tables lie beside those.
    """
    shared = spark.sparkContext.getConf().get("spark.checkpoint.dir") or checkpoint_root(spark)
    source = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared.rstrip('/')}/delaycast/tables-{source}/{name}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of one Parquet table inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")
