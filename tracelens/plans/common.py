"""Shared building blocks of the jobs: decoded tables read from a data folder.

Each function takes a ``SparkSession`` and the folder that holds the stored
tables and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.session import checkpoint_table, work_dir
from tracelens.sinks import stored_by_run
from tracelens.sources.tables import read_table
from tracelens.sources.traces import decode_trace_lines, valid_events


def runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sim_runs")


def trace_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-blank trace line decoded, with ``error`` set where it failed."""
    return decode_trace_lines(read_table(spark, data_dir, "trace_lines"))


def run_output_events(
    spark: SparkSession, data_dir: str, kind: str, ports: Sequence[str], read_once: bool = False
) -> DataFrame:
    """Valid events on some ports of the ``.out`` files of runs of one kind.

    Ports are selected whatever their case.  Jobs that read the events in
    several branches get them from a table in the shared checkpoint folder,
    which holds these ports only, so the text is decoded a single time and a
    lost executor costs no re-decoding.  With ``read_once`` nothing is written.
    """
    kind_runs = runs(spark, data_dir).where(F.col("kind") == kind).select("run_id")
    events = valid_events(trace_events(spark, data_dir)).where(F.col("file_kind") == "out")
    events = events.where(F.lower("port").isin([p.lower() for p in ports]))
    events = events.select("run_id", "line_no", "time_us", "port", "value").join(kind_runs, "run_id", "left_semi")
    return events if read_once else checkpoint_table(spark, events, f"{kind}-events")


def stored(spark: SparkSession, rows: DataFrame, name: str, **how) -> DataFrame:
    """Store a job's result by run in the shared work folder and return the stored table; see :func:`sinks.store_runs`.

    A deployment that keeps one table for all its loads calls
    :func:`sinks.store_runs` with a fixed folder, where a rerun replaces its runs.
    """
    return stored_by_run(spark, rows, work_dir(spark, name), **how)
