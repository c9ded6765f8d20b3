"""Rules of text decoding, on made-up lines with answers derived by hand."""

from __future__ import annotations

from tracelens.functions.decode import ADDRESS_PATTERN, decode_time
from tracelens.sources.logs import read_log_index


def test_address_has_no_or_several_coordinates(spark):
    rows = [("desk(01)", True), ("panel(0,1,0)(12)", True), ("panel(3,4)(1)", True), ("desk(3)(01)", False), ("desk", False)]
    df = spark.createDataFrame(rows, "a string, ok boolean")
    assert df.selectExpr("a", "ok", f"a rlike r'{ADDRESS_PATTERN}' as got").where("ok <> got").count() == 0


def test_only_line_one_of_an_index_is_its_header(spark):
    path = "/data/sims/r1/logs/index.log"
    lines = spark.createDataFrame([(path, 2, "desk : desk.log"), (path, 3, "queue : q.log")], "path string, line_no long, line string")
    assert {r.component for r in read_log_index(lines).collect()} == {"desk", "queue"}


def test_whole_number_times_need_no_pattern_for_each_field(spark):
    want = {"00:42:12:908:0": 2532908000, "1:0:0:1": 3600001000, "0:0:0.5:0:2": 502000, "0:0:0": None, "0:0:0:1:": None, "9" * 20 + ":0:0:0": None}
    times = spark.createDataFrame([(t,) for t in want], "t string").select("t", decode_time("t").alias("us"))
    assert {r.t: r.us for r in times.collect()} == want
    # Those left are for fields with a fraction.
    assert times._jdf.queryExecution().analyzed().toString().count("regexp_extract(") == 5
