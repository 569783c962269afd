"""Publishing jobs: written, registered and read back whole."""

import os

import pytest
from pyspark.sql import functions as F

from delaycast.plans import jobs
from delaycast.schemas import GOLD_COLUMNS, RAW_FLIGHT_COLUMNS, SILVER_COLUMNS
from delaycast.sources.files import SourceMissing


def test_bronze_keeps_every_row_and_registers(spark, tables):
    folder = os.path.join(tables, "sf0.001")
    raw = jobs.raw_flights(spark, folder)
    bronze = jobs.bronze_ingest(spark, folder)
    assert bronze.columns == RAW_FLIGHT_COLUMNS + ["bronze_ingestion_timestamp"]
    assert bronze.count() == raw.count()
    assert bronze.exceptAll(jobs.layers.bronze_ingest(raw, jobs.DEFAULT_AS_OF)).count() == 0
    assert spark.catalog.tableExists("bronze_flights")
    assert spark.table("bronze_flights").count() == raw.count()


def test_missing_source_fails(spark, tmp_path):
    with pytest.raises(SourceMissing):
        jobs.bronze_ingest(spark, str(tmp_path))


def test_silver_and_gold_shapes(spark, tables):
    folder = os.path.join(tables, "sf0.001")
    raw = jobs.raw_flights(spark, folder)
    silver = jobs.silver_build(spark, folder)
    assert silver.columns == SILVER_COLUMNS
    expected = raw.where(F.col("FL_DATE").isNotNull() & (F.year("FL_DATE") != 2020)).count()
    assert silver.count() == expected
    assert silver.where(F.col("is_holiday").isNull() | F.col("is_near_holiday").isNull()).count() == 0
    gold = jobs.gold_training_rows(spark, folder)
    assert gold.columns == GOLD_COLUMNS
    labelled = silver.where(F.col("arrival_delay").isNotNull()).count()
    assert gold.count() == 2 * labelled
    assert gold.where((F.col("phase") == "pre_departure") & F.col("dep_delay").isNotNull()).count() == 0
    assert gold.where((F.col("phase") == "in_flight") & F.col("dep_delay").isNull()).count() == 0
