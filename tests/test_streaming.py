"""Streaming jobs against their batch counterparts, across restarts.

Each line table is split into files by a hash of ``(path, line_no)``, so
every file holds lines from all over the runs: files read later carry lines
whose time lies before lines already read, and log lines often arrive
before the index entry naming their file.  The stream first sees part of
the files, stops, then resumes from its checkpoint after the remaining
files appear; the final table must equal the batch job's.
"""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from tracelens.plans import callcentre, logs as log_jobs
from tracelens.sources.tables import read_table
from tracelens.streaming import reports

N_FILES = 4


def _split(spark, data_dir: str, table: str, out_root: str) -> list[str]:
    """Write ``table`` as N_FILES single-file parts; returns the file paths."""
    df = read_table(spark, data_dir, table)
    files = []
    for i in range(N_FILES):
        part_dir = f"{out_root}/{table}-staging-{i}"
        df.where(F.pmod(F.xxhash64("path", "line_no"), F.lit(N_FILES)) == i).coalesce(1).write.parquet(part_dir)
        files += glob.glob(f"{part_dir}/part-*.parquet")
    return files


def _publish(files: list[str], source_dir: str) -> None:
    os.makedirs(source_dir, exist_ok=True)
    for f in files:
        os.rename(f, f"{source_dir}/{os.path.basename(os.path.dirname(f))}-{os.path.basename(f)}")


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def _assert_same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).isEmpty()
    assert b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("kind", ["latency", "throughput"])
def test_report_stream_equals_batch_across_restart(spark, data_dir, kind):
    root = tempfile.mkdtemp(prefix="tracelens-stream-")
    files = _split(spark, data_dir, "trace_lines", root)
    source = f"{root}/source"
    work = f"{root}/work"
    runs = read_table(spark, data_dir, "sim_runs")
    start = reports.latency_report_stream if kind == "latency" else reports.throughput_report_stream
    read = reports.read_latency_report if kind == "latency" else reports.read_throughput_report

    _publish(files[: N_FILES // 2], source)
    start(reports.line_stream(spark, source, max_files_per_trigger=1), runs, work, block_cuts=8).awaitTermination()
    partial = read(spark, work).count()
    assert partial > 0

    _publish(files[N_FILES // 2:], source)
    start(reports.line_stream(spark, source, max_files_per_trigger=1), runs, work, block_cuts=8).awaitTermination()

    batch = (
        callcentre.centre_latency_report(spark, data_dir)
        if kind == "latency"
        else callcentre.centre_throughput_report(spark, data_dir)
    )
    _assert_same(read(spark, work), batch)


def test_log_stream_waits_for_index_entries(spark, data_dir):
    root = tempfile.mkdtemp(prefix="tracelens-stream-")
    log_files = _split(spark, data_dir, "log_lines", root)
    index_files = _split(spark, data_dir, "log_index", root)
    index_source, log_source = f"{root}/index", f"{root}/logs"
    work = f"{root}/work"

    # Most log lines arrive first; their index entries come later.
    _publish(log_files[:3], log_source)
    _publish(index_files[:1], index_source)
    reports.log_ingest_stream(
        reports.line_stream(spark, index_source), reports.line_stream(spark, log_source), work
    ).awaitTermination()
    _publish(index_files[1:], index_source)
    _publish(log_files[3:], log_source)
    reports.log_ingest_stream(
        reports.line_stream(spark, index_source, max_files_per_trigger=1),
        reports.line_stream(spark, log_source, max_files_per_trigger=1),
        work,
    ).awaitTermination()

    _assert_same(reports.read_ingested_logs(spark, work), log_jobs.log_ingest(spark, data_dir))


def test_later_index_moves_a_log_without_rewriting_it(spark, tmp_path):
    # Made-up index and log: the second index line renames the only component's file, which empties the run.
    lines = "path string, line_no long, line string"
    folder, log = "/data/sims/r/logs", "/data/sims/r/logs/a.log"

    def add(table, rows):
        spark.createDataFrame(rows, lines).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{table}")
        streams = [reports.line_stream(spark, f"{tmp_path}/{t}") for t in ("index", "logs")]
        reports.log_ingest_stream(*streams, f"{tmp_path}/work").awaitTermination()
        return [(r.run_id, r.component, r.message_type, r.time_us) for r in reports.read_ingested_logs(spark, f"{tmp_path}/work").collect()]

    os.makedirs(tmp_path / "index")
    assert add("logs", [(log, 1, "0 / L / I / 00:00:01:000:0 / top(00) / desk(01)")]) == []
    assert add("index", [(f"{folder}/index.log", 1, "files"), (f"{folder}/index.log", 2, "desk : a.log")]) == [("r", "desk", "I", 1_000_000)]
    assert add("index", [(f"{folder}/index.log", 3, "desk : b.log")]) == []


# Made-up trace of one call of run a: other ports, a blank and a broken line, then a repeated arrival in a later file.
CALL_FILES = [
    ["00:00:01:000:0 entrante [1, 0]", "00:00:02:000:0 atendida [1, 0]", "00:00:02:500:0 salida [1, 0]", " ", "soon entrante [1, 0]"],
    ["00:00:01:000:0 entrante [1, 0]", "00:00:40:000:0 finalizada [1, 0]"],
]


@pytest.mark.parametrize("kind, expected", [
    ("latency", [("a", 30_000_000, 1, 1.0, 1.0, 0, 0.0, 0.0), ("a", 60_000_000, 0, 0.0, 0.0, 1, 39.0, 39.0)]),
    ("throughput", [("a", 30_000_000, 1, 0, 0.0, 0.0), ("a", 60_000_000, 0, 1, 1 / 30, 1 / 60)]),
])
def test_report_stream_over_repeated_and_broken_lines(spark, tmp_path, kind, expected):
    runs = spark.createDataFrame([("a", "callcentre", None), ("n", "network", None)], "run_id string, kind string, report_period_s double")
    start, read = getattr(reports, f"{kind}_report_stream"), getattr(reports, f"read_{kind}_report")
    for i, lines in enumerate(CALL_FILES):
        rows = [(f"/data/sims/{run}/trace.out", 10 * i + n, line) for run in ("a", "n") for n, line in enumerate(lines)]
        spark.createDataFrame(rows, "path string, line_no long, line string").coalesce(1).write.mode("append").parquet(f"{tmp_path}/lines")
        start(reports.line_stream(spark, f"{tmp_path}/lines"), runs, f"{tmp_path}/work").awaitTermination()
    assert sorted(map(tuple, read(spark, f"{tmp_path}/work").collect())) == expected


def test_lines_on_other_ports_are_not_decoded(spark):
    lines = spark.createDataFrame([("/data/sims/a/trace.out", 1, CALL_FILES[0][0])], "path string, line_no long, line string")
    plan = reports._stage_events(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert "Contains(line" in plan.partition("split(")[2]
