"""Jobs over a folder of small made-up tables, with results worked out by hand."""

from __future__ import annotations

import math
import tempfile

import pytest
from tracelens.plans import callcentre, grids, logs
from tracelens.sources.tables import SCHEMAS

S = 1_000_000

# Made-up traces: a repeated, a late, a blank and a broken line, a call that leaves by the wrong port.
CENTRE = """00:00:01:000 entrante [1, 1]
00:00:01:000 entrante [1, 1]
00:00:02:000 entrante [2, 0]
00:00:02:000 entrada [1, 1]
00:00:03:000 entrada [2, 0]
00:00:04:000 salida [2, 0]
00:00:05:000 salida [1, 1]
00:00:05:000 clientes [1, 1]
00:00:05:000 clientes [2, 0]
00:00:05:500 clientes [-1, 1]
00:00:06:000 noClientes [3]
00:00:06:000 atendida [1, 1]
00:00:09:000 finalizada [1, 1]
00:00:08:000 atendida [2, 0]

broken
00:00:07:000 pedido 4
00:00:05:000 pedido 3"""
LINK = "00:00:01:000 sent 7\n00:00:02:000 received 7"

# A made-up log index, in which a later entry replaces an earlier one, and logs with two broken lines.
INDEX = "component files\npanel : panel.log\ntop : gone.log\npanel : /data/sims/g/logs/other.log\nnonsense"
PANEL = """0 / L / I / 00:00:00:000:0 / top(00) / panel(01)
0 / L / Y / 00:00:01:000:0 / panel(0,1,0)(02) / out / 2.5 / top(00)
0 / L / Y / 00:00:01:000:0 / panel(0,1,0)(02) / out / 3.5 / top(00)
0 / L / @ / 00:00:00:000:0 / top(00) / panel(01)
0 / L / @ / 00:00:01:000:0 / top(00) / panel(01)
0 / L / D / 00:00:01:000:0 / panel(01) / 00:00:02:000:0 / top(00)
0 / L / D / 00:00:01:000:0 / panel(01) / ... / top(00)
0 / L / Q / 00:00:01:000:0 / panel(01)

0 / L / X / 00:00:02:000:0 / top(00) / in / abc / panel(01)
0 / L / Y / 00:00:03:000:0 / panel(9,9,0)(03) / out / 1 / top(00)"""
STATE = "(0,0,0) = 1\n(0,0,0)=2.5 \n( 0 , 1 , 1 ) = 0.1\noops\n"


@pytest.fixture(scope="module")
def folder(spark):
    def lines(files):
        return [(path, i, line) for path, text in files.items() for i, line in enumerate(text.split("\n"), 1)]

    run = lambda name, kind, grid=None, agents=None, trace=None, index=None: (name, kind, "m", trace, index, grid, agents, None, 3.0, None, None, None)
    tables = {
        "trace_lines": lines({"/data/sims/c/out/centre.out": CENTRE, "/data/sims/n/out/link.out": LINK}),
        "log_index": lines({"/data/sims/g/logs/index.log": INDEX}),
        "log_lines": lines({"/data/sims/g/logs/other.log": PANEL, "/data/sims/g/logs/panel.log": "x"}),
        "val_lines": lines({"/data/grids/v/state.val": STATE}),
        "grid_specs": [("a", 1, 2, 0.5, 4.0)],
        "obstacles": [("a", 0, 5, None, 1.0), ("a", 0, 1, "mist", None), ("a", 0, 1, "mist", None)],
        "materials": [("lead", 2.0)],
        "sim_runs": [
            run("c", "callcentre", agents=2, trace="/data/sims/c/out/centre.out"),
            run("n", "network"),
            run("g", "grid", grid="a", index="/data/sims/g/logs/index.log"),
        ],
    }
    out = tempfile.mkdtemp(prefix="tracelens-tables-")
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{out}/{name}.parquet")
    return out


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_calls(spark, folder):
    job = lambda fn, *columns, **how: rows(fn(spark, folder, **how), *columns)
    assert job(callcentre.lifecycle_latency, "entity_id", "stage", "time_us", "flag", "latency_s") == [
        (1, "finished", 9 * S, 1.0, 8.0), (1, "served", 6 * S, 1.0, 5.0), (2, "served", 8 * S, 0.0, 6.0)
    ]
    measures = ["n_served", "avg_wait_s", "max_wait_s", "n_finished", "avg_total_s", "max_total_s"]
    assert job(callcentre.latency_by_customer, "cut_us", "customer", *measures) == [
        (30 * S, False, 1, 6.0, 6.0, 0, 0.0, 0.0), (30 * S, True, 1, 5.0, 5.0, 1, 8.0, 8.0)
    ]
    assert job(callcentre.scenario_comparison, "agents", "mean_gap_s", "n_runs", *measures) == [(2, None, 1, 2, 5.5, 6.0, 1, 8.0, 8.0)]
    assert job(callcentre.latency_percentiles, "n_wait", "wait_p50_s", "wait_p99_s", "n_total", "total_p90_s") == [(2, 5.0, 6.0, 1, 8.0)]
    assert job(callcentre.queue_length_series, "from_us", "to_us", "queue_length") == [
        (2 * S, 3 * S, 1), (3 * S, 4 * S, 2), (4 * S, 5 * S, 1), (5 * S, None, 0)
    ]
    assert job(callcentre.audit_routing, "line_no", "port", "expected_port", "verdict") == [
        (10, "clientes", "clientes", "bad_id"), (11, "noclientes", None, "no_flag"), (8, "clientes", "clientes", "ok"), (9, "clientes", "noclientes", "misrouted")
    ]
    assert job(callcentre.audit_fifo, "entity_id", "enqueue_rank", "dequeue_rank", "status") == [(1, 1, 2, "out_of_order"), (2, 2, 1, "out_of_order")]
    assert job(callcentre.pair_requests, "n", "agent", "request_us", "entity_id", "wait_s") == [(1, 3, 5 * S, 1, 1.0), (2, 4, 7 * S, 2, 1.0)]


def test_logs(spark, folder):
    job = lambda fn, *columns, **how: rows(fn(spark, folder, **how), *columns)
    files = "/data/sims/g/logs"
    assert job(logs.log_index_read, "component", "log_path", "line_no") == [("panel", f"{files}/other.log", 4), ("top", f"{files}/gone.log", 3)]
    assert job(logs.log_index_audit, "line_no", "component", "log_path", "problem") == sorted([
        (2, "panel", f"{files}/panel.log", "overridden"), (3, "top", f"{files}/gone.log", "missing_file"),
        (5, None, None, "bad_line"), (None, None, f"{files}/panel.log", "unlisted_file"),
    ], key=repr)
    raw = job(logs.log_raw_fields, "line_no", "n_fields", "f3", "f7", "f8")
    assert len(raw) == 10 and (8, 5, "Q", None, None) in raw and (2, 8, "Y", "2.5", "top(00)") in raw
    ingested = {n: r for n, *r in job(logs.log_ingest, "line_no", "component", "message_type", "error", "value")}
    assert len(ingested) == 10 and {n for n, r in ingested.items() if r[2]} == {8, 10}
    assert ingested[10][3] is None and ingested[2] == ["panel", "Y", None, [2.5]]
    assert {n for n, in job(logs.log_folder_ingest, "line_no")} == {1, 2, 3, 4, 5, 6, 7, 8, 10, 11}
    assert job(logs.typed_io_messages, "line_no", "port", "model_dest") == [(11, "out", "top(00)"), (2, "out", "top(00)"), (3, "out", "top(00)")]
    assert job(logs.typed_done_messages, "line_no", "time2", "time2_us") == [(6, "00:00:02:000:0", 2 * S), (7, "...", None)]
    assert job(logs.typed_control_messages, "line_no", "time_us", "model_dest") == [(1, 0, "panel(01)"), (4, 0, "panel(01)"), (5, S, "panel(01)")]
    kept = {"components": ["panel"], "types": ["Y", "D"]}
    assert [n for n, in job(logs.filter_messages, "line_no", **kept)] == [11, 2, 3, 6, 7]
    assert [n for n, in job(logs.filter_messages, "line_no", **kept, origins=["panel(01)"])] == [6, 7]
    assert job(logs.filter_messages, "line_no", components=[]) == []
    assert job(logs.pivot_count, "component", "message_type", "n") == [("panel", "@", 2), ("panel", "D", 2), ("panel", "I", 1), ("panel", "Y", 3)]
    assert job(logs.pivot_unique, "message_type", "ports", "n_distinct") == [("Y", "out", 1)]
    assert ("Y", S, 2) in job(logs.message_counts_by_time, "message_type", "time_us", "n")
    assert job(logs.next_event_delays, "n_done", "n_passive", "avg_next_s", "max_next_s") == [(2, 1, 2.0, 2.0)]
    assert ("panel(0,1,0)(02)", "panel", [0, 1, 0], 2) in job(logs.decode_addresses, "address", "name", "coords", "instance")


def test_grids(spark, folder):
    job = lambda fn, *columns, **how: rows(fn(spark, folder, **how), *columns)
    assert job(grids.write_grid, "line_no", "line") == [(1, "(0,0,0) = 4.0"), (2, "(0,0,1) = 0.5"), (3, "(0,1,0) = 0.0"), (4, "(0,1,1) = 0.5")]
    assert job(grids.read_grid, "grid_id", "row", "col", "layer", "value", "line_no") == [("v", 0, 0, 0, 2.5, 2), ("v", 0, 1, 1, 0.1, 3)]
    assert job(grids.obstacle_audit, "col", "problem", "n") == [
        (1, "no_coefficient", 2), (1, "repeated", 2), (1, "unknown_material", 2), (5, "outside_grid", 1)
    ]
    profile = job(grids.attenuation_profile, "col", "depth", "intensity")
    assert profile[0] == (0, 0.0, 4.0) and profile[1][1] == 0.5 and math.isclose(profile[1][2], 4 * math.exp(-0.5))
    assert job(grids.cell_updates, "line_no", "time_us", "row", "col", "layer", "value") == [(11, 3 * S, 9, 9, 0, 1.0), (2, S, 0, 1, 0, 2.5), (3, S, 0, 1, 0, 3.5)]
    assert job(grids.ticks, "tick_no", "time_us") == [(1, S)]
    assert job(grids.final_frame, "line_no") == [(2,), (3,)]
    assert job(grids.cell_change_counts, "row", "n_updates", "first_us", "last_value") == [(0, 2, S, 3.5), (9, 1, 3 * S, 1.0)]
    start = [(0, 0, 0, 4.0), (0, 0, 1, 0.5), (0, 1, 0, 0.0), (0, 1, 1, 0.5)]
    later = [c[:3] + (3.5,) if c[1:3] == (1, 0) else c for c in start]
    assert job(grids.grid_log_replay, "frame_no", "row", "col", "layer", "value") == [(f, *c) for f, cells in enumerate((start, later)) for c in cells]
    verdicts = dict(job(grids.grid_log_rule_check, "line_no", "verdict"))
    assert verdicts == {2: "wrong_value", 3: "wrong_value", 11: "outside_grid"}
    detector = job(grids.simulated_last_column, "row", "last_col", "logged_reading")
    assert detector == [(0, 1, 3.5)]
