"""Call journeys, agents' work and detector rules against answers derived by hand."""

from __future__ import annotations

from tracelens.operators import grid

S = 1_000_000


def events(spark, rows):
    rows = [("r", i, int(t * S), port, [float(v) for v in value]) for i, (t, port, *value) in enumerate(rows)]
    return spark.createDataFrame(rows, "run_id string, line_no long, time_us long, port string, value array<double>")


def test_last_column_attenuates_or_copies(spark):
    cells = [("g", 0, 0, 5.0, 2.0), ("g", 0, 1, 0.0, 2.0), ("g", 0, 2, 700.0, 2.0), ("one", 0, 0, 3.0, 4.0)]
    df = spark.createDataFrame(cells, "grid_id string, row int, col int, mu double, i0 double")
    got = {r.grid_id: r[2:] for r in grid.detector_rule_comparison(df).collect()}
    assert got["one"] == (3.0, 4.0, 4.0)
    assert got["g"][0] == 700 and got["g"][1] < 1e-300 and got["g"][2] == 2.0
