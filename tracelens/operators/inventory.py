"""Cross-checks between catalogs, indexes and the files they point to.

All of these reduce the big line tables to one row per file with a partial
aggregate first, then join the small per-file summaries to the catalogs, so
the joins never touch individual lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.functions import paths

AUDIT_COLUMNS = ["run_id", "index_path", "line_no", "component", "log_path", "problem"]


def file_line_counts(lines: DataFrame) -> DataFrame:
    """``path, n_rows``: rows per file of a line table."""
    return lines.groupBy("path").agg(F.count(F.lit(1)).alias("n_rows"))


def log_index_audit(parsed_index: DataFrame, winners: DataFrame, log_files: DataFrame) -> DataFrame:
    """Every problem between log indexes and log files, one row per problem.

    ``parsed_index`` holds every index line after the header, ``winners`` the
    winning entry per component and ``log_files`` one row per log file path.
    Problems: ``missing_file``, ``unlisted_file``, ``overridden``, ``bad_line``.
    """
    files = log_files.select(F.col("path").alias("log_path"))
    missing = winners.join(files, "log_path", "left_anti").select(
        "run_id", "index_path", "line_no", "component", "log_path", F.lit("missing_file").alias("problem")
    )
    listed = winners.select("run_id", "log_path").distinct()
    in_logs = log_files.select(
        paths.run_id("path").alias("run_id"), F.col("path").alias("log_path")
    ).where(F.col("log_path").rlike(r"/sims/[^/]+/logs/"))
    unlisted = in_logs.join(listed, ["run_id", "log_path"], "left_anti").select(
        "run_id",
        F.lit(None).cast("string").alias("index_path"),
        F.lit(None).cast("long").alias("line_no"),
        F.lit(None).cast("string").alias("component"),
        "log_path",
        F.lit("unlisted_file").alias("problem"),
    )
    win_lines = winners.select("index_path", "component", F.col("line_no").alias("_win"))
    overridden = (
        parsed_index.where("ok")
        .join(win_lines, ["index_path", "component"])
        .where(F.col("line_no") < F.col("_win"))
        .select("run_id", "index_path", "line_no", "component", "log_path", F.lit("overridden").alias("problem"))
    )
    bad = parsed_index.where(~F.col("ok")).select(
        "run_id", "index_path", "line_no",
        F.lit(None).cast("string").alias("component"), F.lit(None).cast("string").alias("log_path"),
        F.lit("bad_line").alias("problem"),
    )
    return missing.unionByName(unlisted).unionByName(overridden).unionByName(bad)


def run_inventory(
    runs: DataFrame,
    trace_lines: DataFrame,
    trace_events: DataFrame,
    winners: DataFrame,
    log_files: DataFrame,
) -> DataFrame:
    """One overview row per run: trace lines, valid events, time span, log files and lines.

    ``log_files`` is :func:`file_line_counts` of the log line table.
    """
    trace_totals = file_line_counts(trace_lines).withColumnRenamed("n_rows", "_n_lines")
    valid = trace_events.where(F.col("error").isNull()).groupBy("path").agg(
        F.count(F.lit(1)).alias("_n_valid"), F.min("time_us").alias("first_us"), F.max("time_us").alias("last_us")
    )
    trace_stats = trace_totals.join(valid, "path", "left").withColumnRenamed("path", "trace_path")
    logs = (
        winners.join(log_files.withColumnRenamed("path", "log_path"), "log_path")
        .groupBy(F.col("index_path").alias("log_index_path"))
        .agg(F.count(F.lit(1)).alias("_n_files"), F.sum("n_rows").alias("_n_log_lines"))
    )
    return (
        runs.select("run_id", "kind", "trace_path", "log_index_path")
        .join(trace_stats, "trace_path", "left")
        .join(logs, "log_index_path", "left")
        .select(
            "run_id",
            "kind",
            F.coalesce("_n_lines", F.lit(0)).cast("long").alias("n_trace_lines"),
            F.coalesce("_n_valid", F.lit(0)).cast("long").alias("n_valid_events"),
            "first_us",
            "last_us",
            F.coalesce("_n_files", F.lit(0)).cast("long").alias("n_log_files"),
            F.coalesce("_n_log_lines", F.lit(0)).cast("long").alias("n_log_lines"),
        )
    )
