"""Tables that grow with the cells or groups of a run are never sent whole to every task."""

from __future__ import annotations

import re

from tracelens.operators import grid
from tracelens.session import checkpoint_table


def broadcast_keys(df) -> list[str]:
    """The left keys of each broadcast join in the plan of ``df``."""
    return re.findall(r"BroadcastHashJoin \[([^\]]*)\]", df._jdf.queryExecution().executedPlan().toString())


def test_grid_cells_are_not_broadcast(spark):
    initial = spark.createDataFrame([("a", 0, c, 0, 1.0) for c in range(3)], "run_id string, row int, col int, layer int, value double")
    updates = spark.createDataFrame([("a", 1, 5, 0, 1, 0, 2.0)], "run_id string, line_no long, time_us long, row int, col int, layer int, value double")
    # Stored, since only then does Spark know how small the tables are.
    initial, updates = (checkpoint_table(spark, table, "cells") for table in (initial, updates))
    ticks = spark.createDataFrame([("a", 1, 7)], "run_id string, tick_no int, time_us long")
    shown = grid.interval_frames(initial, updates, 10)
    assert not any("row#" in keys for keys in broadcast_keys(shown))
    assert sorted((r.frame_no, r["values"]) for r in shown.collect()) == [(0, [1.0, 1.0, 1.0]), (1, [1.0, 2.0, 1.0])]
    replayed = grid.grid_frames(initial, updates, ticks)
    assert not any("row#" in keys for keys in broadcast_keys(replayed))
    assert replayed.where("frame_no = 1 and col = 1").first().value == 2.0


def test_replay_is_divided_by_cells(spark, monkeypatch):
    monkeypatch.setattr(grid, "CELLS_PER_TASK", 10)
    initial = spark.createDataFrame([("a", 0, c, 0, 1.0) for c in range(370)], "run_id string, row int, col int, layer int, value double")
    updates = spark.createDataFrame([("a", 1, 5, 0, 1, 0, 2.0)], "run_id string, line_no long, time_us long, row int, col int, layer int, value double")
    replayed = grid.grid_frames(initial, updates, spark.createDataFrame([("a", 1, 7)], "run_id string, tick_no int, time_us long"))
    assert "37), REPARTITION_BY_NUM" in replayed._jdf.queryExecution().executedPlan().toString()
    assert replayed.count() == 740 and replayed.where("value = 2").count() == 1


def test_replay_shuffles_cells_once(spark):
    # Made-up run of three frames. Cell 0 changes at time 0, twice at once and after the last tick; cell 1 is there twice; cell 9 is unknown.
    initial = spark.createDataFrame([("a", 0, c, 0, 1.0) for c in (0, 1, 1, 2)] + [("b", 0, 0, 0, 5.0)], "run_id string, row int, col int, layer int, value double")
    changes = [(1, 0, 0, 2.0), (2, 10, 0, 3.0), (3, 10, 0, 4.0), (4, 99, 0, 6.0), (5, 15, 1, 7.0), (6, 3, 9, 8.0), (7, 12, 2, None)]
    updates = spark.createDataFrame([("a", n, t, 0, c, 0, v) for n, t, c, v in changes], "run_id string, line_no long, time_us long, row int, col int, layer int, value double")
    ticks = spark.createDataFrame([("a", 1, 10), ("a", 2, 20)], "run_id string, tick_no int, time_us long")
    replayed = grid.grid_frames(initial, updates, ticks)
    plan = replayed._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(run_id#\d+, row#", plan)) == 1
    shown = {}
    for r in replayed.collect():
        shown.setdefault((r.run_id, r.frame_no, r.frame_us, r.col), []).append(r.value)
    assert shown == {
        ("a", 0, 0, 0): [2.0], ("a", 1, 10, 0): [4.0], ("a", 2, 20, 0): [4.0],
        ("a", 0, 0, 1): [1.0, 1.0], ("a", 1, 10, 1): [1.0, 1.0], ("a", 2, 20, 1): [7.0],
        ("a", 0, 0, 2): [1.0], ("a", 1, 10, 2): [1.0], ("a", 2, 20, 2): [None],
        ("b", 0, 0, 0): [5.0],
    }
