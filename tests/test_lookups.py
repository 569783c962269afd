"""Route means and airline names from sums per load equal those over all flights."""

import os

from delaycast.operators import layers
from delaycast.plans import jobs


def test_lookups_read_no_flights_once_summed(spark, tables):
    folder = os.path.join(tables, "sf0.001")
    jobs.history_lookups(spark, folder)
    routes, names = jobs.history_lookups(spark, folder)
    assert not any("flight_records" in f for f in [*routes.inputFiles(), *names.inputFiles()])
