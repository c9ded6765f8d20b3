"""Streaming jobs over the stored line tables, run to completion and read back.

Each function starts its streaming query over the line tables of
``data_dir`` with ``availableNow``, so the query consumes everything there
is, commits its progress under a fresh folder below the session's
``spark.checkpoint.dir`` and stops; the result table it wrote is returned.
Long-running deployments call the functions of
:mod:`tracelens.streaming.reports` directly with a fixed folder and a
processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracelens.session import work_dir
from tracelens.sources.tables import read_table, table_path
from tracelens.streaming import reports


def trace_ingest_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace lines decoded into the event table by an exactly-once streaming query."""
    folder = work_dir(spark, "trace-ingest")
    lines = reports.line_stream(spark, table_path(data_dir, "trace_lines"))
    reports.ingest_traces(lines, f"{folder}/events", f"{folder}/checkpoint").awaitTermination()
    return reports.read_ingested_traces(spark, f"{folder}/events")


def stream_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The call-centre latency report maintained from a stream of trace lines."""
    folder = work_dir(spark, "latency-stream")
    lines = reports.line_stream(spark, table_path(data_dir, "trace_lines"))
    runs = read_table(spark, data_dir, "sim_runs")
    reports.latency_report_stream(lines, runs, folder).awaitTermination()
    return reports.read_latency_report(spark, folder)


def stream_throughput_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls arrived and solved per period, maintained from a stream of trace lines."""
    folder = work_dir(spark, "throughput-stream")
    lines = reports.line_stream(spark, table_path(data_dir, "trace_lines"))
    runs = read_table(spark, data_dir, "sim_runs")
    reports.throughput_report_stream(lines, runs, folder).awaitTermination()
    return reports.read_throughput_report(spark, folder)


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component log lines typed as they and their index entries arrive."""
    folder = work_dir(spark, "log-stream")
    index_lines = reports.line_stream(spark, table_path(data_dir, "log_index"))
    log_lines = reports.line_stream(spark, table_path(data_dir, "log_lines"))
    reports.log_ingest_stream(index_lines, log_lines, folder).awaitTermination()
    return reports.read_ingested_logs(spark, folder)
