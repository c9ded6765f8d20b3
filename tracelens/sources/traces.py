"""Event traces: ``TIME PORT VALUE`` lines of ``.out`` and ``.ev`` files.

``decode_trace_lines`` turns a line table into the typed event table.  It is
a single narrow projection (no shuffle), so it runs at scan speed and can be
shared by batch jobs and streaming queries alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.functions import decode, paths

# Split on runs of whitespace that do not follow a comma, so "[1, 2]" stays whole.
FIELD_SPLIT = r"(?<!,)\s+"

EVENT_COLUMNS = [
    "run_id",
    "path",
    "line_no",
    "file_kind",
    "time_us",
    "port",
    "value",
    "is_tuple",
    "error",
]


def decode_trace_lines(lines: DataFrame, text_key: str | None = None) -> DataFrame:
    """Decode trace lines (``path, line_no, line``) into typed events.

    Blank lines are dropped.  A line that does not split into exactly three
    fields, or whose time or value does not decode, keeps a non-null
    ``error``; the fields that failed are null and the others are kept.
    ``text_key`` names a further column with a 64-bit hash of the whole line,
    for jobs that compare lines.

    The steps are separate projections (trim, split, fields, typed values),
    so each line is trimmed and split once however often later expressions,
    including conditional ones, refer to the pieces.
    """
    kept = [text_key] if text_key else []
    hashed = [F.xxhash64("line").alias(name) for name in kept]
    stripped = lines.select("path", "line_no", decode.strip("line").alias("_text"), *hashed).where(
        F.col("_text") != ""
    )
    split = stripped.select("path", "line_no", decode.split_on("_text", FIELD_SPLIT).alias("_fields"), *kept)
    fields = split.select(
        "path",
        "line_no",
        F.get("_fields", 0).alias("_time_text"),
        F.get("_fields", 1).alias("port"),
        F.get("_fields", 2).alias("_value_text"),
        F.size("_fields").alias("_n_fields"),
        *kept,
    )
    decoded = fields.select(
        paths.run_id("path").alias("run_id"),
        "path",
        "line_no",
        paths.extension("path").alias("file_kind"),
        "_time_text",
        "port",
        "_value_text",
        "_n_fields",
        decode.decode_time("_time_text").alias("time_us"),
        decode.decode_value("_value_text").alias("_value"),
        *kept,
    )
    error = (
        F.when(F.col("_n_fields") != 3, F.format_string("expected 3 fields, found %d", "_n_fields"))
        .when(F.col("time_us").isNull(), F.concat(F.lit("bad time: "), F.col("_time_text")))
        .when(F.col("_value").isNull(), F.concat(F.lit("bad value: "), F.col("_value_text")))
    )
    return decode.computed_once(
        decoded,
        [
            F.col("run_id"),
            F.col("path"),
            F.col("line_no"),
            F.col("file_kind"),
            F.col("time_us"),
            F.col("port"),
            F.col("_value.value").alias("value"),
            F.col("_value.is_tuple").alias("is_tuple"),
            error.alias("error"),
            *map(F.col, kept),
        ],
    )


def valid_events(events: DataFrame) -> DataFrame:
    """Events that decoded, without the ``error`` column."""
    return events.where(F.col("error").isNull()).drop("error")
