"""Training rows, feature sets, delay minutes and yearly tests (rows written out below are made up for the tests)."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from delaycast.operators import layers
from delaycast.plans import jobs


@pytest.fixture(scope="module")
def folder(tables):
    return os.path.join(tables, "sf0.001")


@pytest.fixture(scope="module")
def gold(spark, folder):
    """Labelled in-flight rows with their arrival delay."""
    rows = layers.gold_rows(jobs.silver_frame(spark, folder), keep=("arrival_delay",)).where("phase = 'in_flight'").persist()
    yield rows
    rows.unpersist()


def test_split_is_by_row_and_repeatable(spark, folder):
    rows = jobs.train_test_split(spark, folder)
    n, test = rows.count(), rows.where("split = 'test'").count()
    assert 0.15 < test / n < 0.25
    sides = rows.groupBy(*[c for c in rows.columns if c != "split"]).agg(F.countDistinct("split").alias("sides"))
    assert sides.where("sides > 1").count() == 0
    assert rows.exceptAll(jobs.train_test_split(spark, folder).repartition(7)).count() == 0


def test_stored_vectors_are_standardised(spark, folder):
    rows = np.array([r.features for r in jobs.gold_feature_vectors(spark, folder).select("features").collect()])
    np.testing.assert_allclose(rows.mean(axis=0), 0, atol=1e-6)
    spread = rows.std(axis=0, ddof=1)
    assert np.all((np.abs(spread - 1) < 1e-6) | (spread < 1e-6))
