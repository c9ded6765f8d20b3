"""Reports on the model behind recorded runs, and film frames, by hand on made-up events."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tracelens.functions import ordered
from tracelens.operators import grid

EVENTS = "run_id string, line_no long, time_us long, port string, value array<double>"
RUNS = "run_id string, agents int, mean_gap_s double, mean_service_s double"


def events_of(spark, rows):
    """Events from (seconds, port, id, flag) in line order."""
    data = [("r", i, round(t * 1e6), port, [float(x) for x in value]) for i, (t, port, *value) in enumerate(rows)]
    return spark.createDataFrame(data, EVENTS)


def test_buckets_follow_the_rows(spark):
    rows = [("a", i) for i in range(20_000)] + [("a", 10**15), ("b", 5)]
    df = spark.createDataFrame(rows, "run_id string, time_us long")
    got = ordered.with_buckets(df, ["run_id"], "time_us", rows_per_bucket=50)
    sizes = got.groupBy("run_id", "_bucket").agg(F.count("*").alias("n"), F.min("time_us").alias("lo"), F.max("time_us").alias("hi")).orderBy("run_id", "_bucket").collect()
    a = [r for r in sizes if r.run_id == "a"]
    assert len(a) > 200 and max(r.n for r in a) < 200
    assert all(x.hi < y.lo for x, y in zip(a, a[1:]))
    assert [r.n for r in sizes if r.run_id == "b"] == [1]


def test_long_ranges_are_expanded_in_blocks(spark):
    df = spark.createDataFrame([("a", 0, 10_000), ("b", 5, 5), ("c", 1, 0)], "run_id string, lo long, hi long")
    got = ordered.counted(df, "lo", "hi", "k").groupBy("run_id").agg(F.count_distinct("k").alias("n"), F.min("k").alias("lo"), F.max("k").alias("hi"), F.count("*").alias("rows"))
    assert {tuple(r) for r in got.collect()} == {("a", 10_001, 0, 10_000, 10_001), ("b", 1, 5, 5, 1)}


def test_frames_at_an_interval(spark):
    cells = [("r", 0, 0, 0, 1.0), ("r", 0, 2, 0, 3.0), ("r", 1, 1, 1, 5.0), ("still", 0, 0, 0, 7.0)]
    initial = spark.createDataFrame(cells, "run_id string, row int, col int, layer int, value double")
    # (time, line, row, col, layer, value): ties go to the later line; one cell is not in the grid.
    changes = [(0, 1, 0, 0, 0, 2.0), (5, 2, 0, 2, 0, 8.0), (5, 3, 0, 2, 0, 9.0), (11, 4, 0, 1, 0, 4.0)]
    updates = spark.createDataFrame([("r", "p", n, t, r, c, z, v) for t, n, r, c, z, v in changes], "run_id string, path string, line_no long, time_us long, row int, col int, layer int, value double")
    got = {(r.run_id, r.frame_no, r.layer, r.row): (r.frame_us, r["values"]) for r in grid.interval_frames(initial, updates, 5).collect()}
    upper = {0: [1.0, None, 3.0], 1: [2.0, None, 9.0], 2: [2.0, None, 9.0], 3: [2.0, None, 9.0]}
    assert got == (
        {("r", f, 0, 0): (5 * f, v) for f, v in upper.items()} | {("r", f, 1, 1): (5 * f, [None, 5.0, None]) for f in upper} | {("still", 0, 0, 0): (0, [7.0])}
    )


def test_which_rule_the_detector_followed(spark):
    half = math.log(2)
    cells = [("r", row, 0, 0, 8.0) for row in range(4)] + [("r", row, c, 1, half) for row in range(4) for c in (0, 1, 2)] + [("r", 4, 0, 1, 0.1)]
    cells = spark.createDataFrame(cells, "run_id string, row int, col int, layer int, value double")
    logged = [(0, 1, 9.0), (0, 2, 2.0), (1, 3, 4.0001), (2, 4, 3.0), (4, 5, 0.0)]
    updates = spark.createDataFrame([("r", "p", n, n, row, 2, 0, v) for row, n, v in logged], "run_id string, path string, line_no long, time_us long, row int, col int, layer int, value double")
    got = {r.row: (round(r.attenuated_reading, 9), round(r.copied_reading, 9), r.verdict) for r in grid.compare_logged_readings(cells, updates).collect()}
    assert got == {0: (2.0, 4.0, "attenuated"), 1: (2.0, 4.0, "copied"), 2: (2.0, 4.0, "neither"), 3: (2.0, 4.0, "missing"), 4: (0.0, 0.0, "both")}
