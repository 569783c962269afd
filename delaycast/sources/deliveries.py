"""Flights and training matrices that arrive as text.

A folder of deliveries has a subfolder for each (``delivery=2021-03``) with
comma-separated files that begin with column names, or with a JSON object per
line.  A record that does not fit the schema is set aside with its text and
stops nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delaycast.sources import files, runs

BROKEN = "broken_record"
#: An empty field is null and a quoted empty one is empty text; quotes are doubled, and fields may hold line breaks.
CSV = {"header": True, "multiLine": True, "escape": '"', "nullValue": "\x01", "emptyValue": "", "maxCharsPerColumn": -1}


def read_deliveries(spark: SparkSession, folder: str, fmt: str, schema: T.StructType) -> DataFrame:
    """Records of all deliveries in a folder (csv or json), with ``delivery`` and the text of broken ones."""
    if not files.path_exists(spark, folder):
        raise files.SourceMissing(folder)
    wanted = T.StructType([*schema.fields, T.StructField(BROKEN, T.StringType()), T.StructField("delivery", T.StringType())])
    options = CSV if fmt == "csv" else {}
    return spark.read.schema(wanted).options(mode="PERMISSIVE", columnNameOfCorruptRecord=BROKEN, **options).format(fmt).load(folder)


def load_deliveries(records: DataFrame, path: str, quarantine: str) -> None:
    """Put deliveries (``read_deliveries``) into the lasting table at ``path``, and broken records at ``quarantine``.

    A delivery that comes again replaces itself in both tables, and nothing else.
    Records are written where they are read, as no file holds two deliveries.
    Broken records come with the number of their fields that could be read.
    """
    delivered = [r.delivery for r in records.groupBy("delivery").agg(F.count("*")).collect()]  # one a month
    broken = F.col(BROKEN).isNotNull()
    read = sum((F.col(c).isNotNull().cast("int") for c in records.columns if c not in (BROKEN, "delivery")), F.lit(0))
    runs.replace_runs(records.where(broken).select(F.col(BROKEN).alias("record"), read.alias("fields_read"), "delivery"), quarantine, "delivery", delivered)
    runs.replace_runs(records.where(~broken).drop(BROKEN), path, "delivery", delivered)


def read_training_matrix(spark: SparkSession, path: str) -> DataFrame:
    """A numeric matrix from comma-separated text with column names: features (array) and label, the last column.

    The file tells the number of columns.  Empty fields are NaN.
    """
    rows = files.read_source(spark, path, fmt="csv", infer=False)
    numbers = [F.coalesce(F.col(f"`{c}`").cast("double"), F.lit(float("nan"))) for c in rows.columns]
    return rows.select(F.array(*numbers[:-1]).cast("array<double>").alias("features"), numbers[-1].alias("label"))


def matrix_report(matrices: DataFrame) -> DataFrame:
    """Rows, width and missing values of each matrix (split, features, label)."""
    missing = F.size(F.filter("features", F.isnan)) + F.isnan("label").cast("int")
    return matrices.groupBy("split").agg(F.count("*").alias("n_rows"), F.max(F.size("features") + 1).alias("width"), F.sum(missing).alias("missing"))
