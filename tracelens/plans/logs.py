"""Log jobs: index resolution, field splitting, typed messages and their summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.operators import inventory, messages
from tracelens.plans.common import runs, stored, trace_events
from tracelens.sources import logs
from tracelens.sources.tables import read_table


def log_index_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per index file and component with the log path that counts."""
    return logs.read_log_index(read_table(spark, data_dir, "log_index"))


def log_raw_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-blank line of an indexed log as eight null-padded text fields."""
    return logs.split_log_lines(read_table(spark, data_dir, "log_lines"), log_index_read(spark, data_dir))


def log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message table: every indexed log line as a typed message, ``error`` set where it does not decode.

    It is stored by run and component, with the lines that do not decode in
    partitions of their own.  ``log_index_audit`` tells which files no index lists.
    """
    return stored(spark, logs.type_messages(log_raw_fields(spark, data_dir)), "messages", by=["component"])


def log_folder_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log line found as a typed message, whether or not an index lists its file."""
    typed = logs.type_messages(logs.split_all_log_lines(read_table(spark, data_dir, "log_lines")))
    return typed.withColumnRenamed("component", "file_name")


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.valid_messages(logs.type_messages(log_raw_fields(spark, data_dir)))


def typed_io_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid input and output (X, Y) messages with the columns of their layout."""
    return _valid(spark, data_dir).where(F.col("message_type").isin("X", "Y")).select(
        "run_id", "component", "path", "line_no", "message_type", "time_us", "model_origin", "port",
        "value", "is_tuple", "model_dest",
    )


def typed_done_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid done (D) messages with the delay to the sender's next event decoded."""
    return _valid(spark, data_dir).where(F.col("message_type") == "D").select(
        "run_id", "component", "path", "line_no", "time_us", "model_origin", "time2", "time2_us", "model_dest",
    )


def typed_control_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid control (I, *, @) messages with time, origin and destination."""
    return _valid(spark, data_dir).where(F.col("message_type").isin("I", "*", "@")).select(
        "run_id", "component", "path", "line_no", "message_type", "time_us", "model_origin", "model_dest",
    )


def filter_messages(
    spark: SparkSession,
    data_dir: str,
    components: Sequence[str] | None = ("router", "area1"),
    types: Sequence[str] | None = ("Y",),
    ports: Sequence[str] | None = None,
    origins: Sequence[str] | None = None,
) -> DataFrame:
    """Valid messages selected by optional component, type, port and origin lists."""
    return messages.filter_messages(_valid(spark, data_dir), components, types, ports, origins)


def pivot_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of valid messages by run and component (rows) and message type (columns)."""
    return messages.pivot_count(_valid(spark, data_dir), ["run_id", "component"], ["message_type"])


def pivot_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct ports each component used per message type."""
    return messages.pivot_unique(_valid(spark, data_dir), ["run_id", "component"], ["message_type"], "port")


def message_counts_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of valid messages per component, message type and exact time (long form)."""
    return messages.pivot_count(_valid(spark, data_dir), ["run_id", "component", "message_type"], ["time_us"])


def next_event_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per component: how long senders schedule until their next event."""
    return messages.next_event_delays(typed_done_messages(spark, data_dir))


def decode_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct address of valid messages as name, coordinates and instance."""
    return messages.decode_addresses(_valid(spark, data_dir))


def log_index_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, unlisted and overridden log files, and malformed index lines."""
    parsed = logs.parse_index_lines(read_table(spark, data_dir, "log_index"))
    winners = logs.resolve_index(parsed)
    files = read_table(spark, data_dir, "log_lines").select("path").distinct()
    return inventory.log_index_audit(parsed, winners, files)


def run_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One overview row per run: trace lines, valid events, span, log files and lines."""
    log_files = inventory.file_line_counts(read_table(spark, data_dir, "log_lines"))
    return inventory.run_inventory(
        runs(spark, data_dir),
        read_table(spark, data_dir, "trace_lines"),
        trace_events(spark, data_dir),
        log_index_read(spark, data_dir),
        log_files,
    )
