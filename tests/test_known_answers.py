"""Hand-derived cases: decoding, the meter's report, histograms, Poisson masses, grids."""

from __future__ import annotations

import math

from tracelens.functions import decode
from tracelens.operators import grid, throughput
from tracelens.sources.traces import decode_trace_lines

LINES = "path string, line_no long, line string"


def _lines(spark, rows, path="/data/sims/r1/out/centre.out"):
    return spark.createDataFrame([(path, i + 1, line) for i, line in enumerate(rows)], LINES)


def test_decoding(spark):
    # Made-up time, value and address texts in the simulator's formats.
    df = spark.createDataFrame(
        [("00:01:00:00:0",), ("01:02:03:004:0.5",), ("00:00:01:000",), ("1:2",)], "t string"
    )
    got = [r[0] for r in df.select(decode.decode_time("t")).collect()]
    assert got == [60_000_000, 3_723_004_500, 1_000_000, None]

    values = spark.createDataFrame([("2.5",), ("[1, 2]",), ("[3,4]",), ("[]",), ("abc",), ("[4;1]",)], "v string")
    got = [tuple(r[0]) if r[0] else None for r in values.select(decode.decode_value("v")).collect()]
    assert got == [([2.5], False), ([1.0, 2.0], True), ([3.0, 4.0], True), None, None, None]

    addresses = spark.createDataFrame([("plate(3,4,0)(12)",), ("desk(01)",), ("bad",)], "a string")
    got = [r[0] for r in addresses.select(decode.decode_address("a")).collect()]
    assert (got[0].name, got[0].coords, got[0].instance) == ("plate", [3, 4, 0], 12)
    assert (got[1].name, got[1].coords, got[1].instance) == ("desk", None, 1)
    assert got[2] is None


def test_trace_lines_with_blanks_tabs_and_bad_values(spark):
    # Made-up lines in the trace grammar, including malformed ones.
    rows = ["00:01:00:00:0 in [1] ", "", "00:00:02:000\tout\t[7, 1]", "00:00:03:000 out abc",
            "00:00:04:000 out 1 2", "xx out 1"]
    got = {r.line_no: r for r in decode_trace_lines(_lines(spark, rows)).collect()}
    assert set(got) == {1, 3, 4, 5, 6}
    assert (got[1].time_us, got[1].port, got[1].value, got[1].is_tuple, got[1].error) == (
        60_000_000, "in", [1.0], True, None)
    assert (got[3].value, got[3].is_tuple) == ([7.0, 1.0], True)
    assert got[4].error and got[4].value is None and got[4].time_us == 3_000_000
    assert got[5].error and got[6].error and got[6].time_us is None
    assert got[1].run_id == "r1" and got[1].file_kind == "out"


def _meter_events(spark, n=20, extra=()):
    # Call k arrives at k+1 s, is served at 5(k+1) s and finishes at 10(k+1) s.
    rows = []
    for k in range(n):
        rows += [((k + 1) * 1_000_000, "entrante", k), (5 * (k + 1) * 1_000_000, "atendida", k),
                 (10 * (k + 1) * 1_000_000, "finalizada", k)]
    rows += list(extra)
    data = [("r1", i, t, port, [float(v), 1.0]) for i, (t, port, v) in enumerate(rows)]
    return spark.createDataFrame(data, "run_id string, line_no long, time_us long, port string, value array<double>")


def test_throughput_counts_repeated_lines_once(spark):
    # Made-up events: 3 calls in the first 20 s, one line of them repeated; 2 solved in the third period.
    rows = [(1, "entrante", 7), (1, "entrante", 7), (2, "entrante", 8), (19, "entrante", 9), (40, "finalizada", 7), (59, "finalizada", 8), (61, "atendida", 9)]
    data = [("r", i, t * 1_000_000, p, [float(v), 1.0]) for i, (t, p, v) in enumerate(rows)]
    events = spark.createDataFrame(data, "run_id string, line_no long, time_us long, port string, value array<double>")
    periods = spark.createDataFrame([("r", 20_000_000)], "run_id string, period_us long")
    got = {r.cut_us // 1_000_000: tuple(r)[2:] for r in throughput.throughput_report(events, periods).collect()}
    assert got == {20: (3, 0, 0.0, 0.0), 40: (0, 0, 0.0, 0.0), 60: (0, 2, 0.1, 2 / 60), 80: (0, 0, 0.0, 2 / 80)}


def test_grid_readings_by_hand(spark):
    specs = spark.createDataFrame([("g", 3, 5, 0.25, None)], "grid_id string, n_rows int, n_cols int, default_mu double, intensity double")
    # Made-up obstacles: one in the source column, two in one cell, one by its material, one outside.
    rows = [(0, 0, None, 9.0), (1, 2, None, 1.0), (1, 2, None, 2.0), (2, 4, " Lead ", None), (3, 1, None, 5.0), (0, 1, None, -1.0)]
    obstacles = spark.createDataFrame([("g", *r) for r in rows], "grid_id string, row int, col int, material string, mu double")
    cells = grid.dense_cells(specs, obstacles, spark.createDataFrame([("lead", 0.5)], "material string, mu double"))
    depths = {0: 1.0, 1: 2.75, 2: 1.25}
    for r in grid.radiography_scan(cells).collect():
        assert math.isclose(r.depth, depths[r.row]) and math.isclose(r.reading, math.exp(-depths[r.row]))
    inner = {(r.row, r.col): r.depth for r in grid.attenuation_profile(cells).collect()}
    assert inner[1, 0] == 0.0 and inner[1, 1] == 0.25 and inner[1, 2] == 2.25


def test_cell_changes_that_the_ray_allows(spark):
    # One row of three cells: source 8, then two that halve the ray.
    half = math.log(2)
    cells = spark.createDataFrame([("r", 0, c, half, 8.0) for c in range(3)], "run_id string, row int, col int, mu double, i0 double")
    cases = [
        (0, 0, 8.0, "advance"), (0, 0, 0.0, "reset"), (1, 0, 4.0, "advance"), (1, 0, 0.0, "reset"), (2, 0, 2.0, "advance"),
        (2, 0, 0.0, "wrong_value"), (1, 0, 2.0, "wrong_value"), (1, 1, half, "advance"), (1, 1, 1.0, "changed_coefficient"), (3, 0, 0.0, "outside_grid"),
        (1, 2, 0.0, "outside_grid"),
    ]
    rows = [("r", "p", i, i, 0, col, layer, value) for i, (col, layer, value, _) in enumerate(cases)]
    updates = spark.createDataFrame(rows, "run_id string, path string, line_no long, time_us long, row int, col int, layer int, value double")
    got = {r.line_no: (r.verdict, r.ok) for r in grid.check_cell_rules(updates, cells).collect()}
    assert got == {i: (c[3], c[3] in ("advance", "reset")) for i, c in enumerate(cases)}


def test_stack_slices_rotates(spark):
    scans = spark.createDataFrame([(g, r, 0.0, float(10 * i + r)) for i, g in enumerate(["side", "centre"]) for r in range(10)],
                                  "grid_id string, row int, depth double, reading double")
    specs = spark.createDataFrame([("side", 10, 10, None, None), ("centre", 10, 10, None, None)],
                                  "grid_id string, n_rows int, n_cols int, default_mu double, intensity double")
    layout = spark.createDataFrame([(0, "side"), (1, "centre"), (2, "centre"), (3, "side")], "slice int, grid_id string")
    img = {(r.out_row, r.out_col): r.value for r in grid.stack_slices(scans, specs, layout).collect()}
    assert len(img) == 40
    assert img[(0, 0)] == 9.0 and img[(0, 1)] == 19.0 and img[(9, 3)] == 0.0
