"""Heatmap and matrix ranking rules on small aggregated inputs, with ties and nulls."""

from __future__ import annotations

import datetime as dt
import math
from ridelake.operators import demand

CELLS = [(1, 0, 3), (1, 1, 1), (2, 1, 4), (3, 0, 1), (3, None, 4), (4, 2, 1), (None, 0, 9)]


def trips_from_cells(spark, cells):
    """Expand (location, hour, count) cells into trip rows."""
    rows = []
    for location, hour, n in cells:
        ts = None if hour is None else dt.datetime(2024, 1, 1, hour, 15)
        rows += [(location, ts)] * n
    return spark.createDataFrame(rows, "PULocationID bigint, tpep_pickup_datetime timestamp_ntz")


def test_top_locations_cut_ties_by_smaller_id(spark):
    totals = spark.createDataFrame([(5, 10), (3, 10), (9, 7), (1, 10)], "location bigint, total_trips bigint")
    out = demand.top_locations(totals, k=2).orderBy("rank").collect()
    assert [(r.rank, r.location) for r in out] == [(1, 1), (2, 3)]
