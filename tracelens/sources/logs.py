"""Component message logs and the index files that list them.

A run's ``logs/index.log`` names one log file per component.  Logs are read
as one line table for all runs and joined to the resolved index on the file
path - one equi-join, never one read per file.  Log lines are ``/``-separated
fields whose third field, the message type, decides the layout:

=========== ==== ============ ====== ======= ==========
type        f4   f5           f6     f7      f8
=========== ==== ============ ====== ======= ==========
X, Y        time model_origin port   value   model_dest
D           time model_origin time2  model_dest
I, ``*``, @ time model_origin model_dest
=========== ==== ============ ====== ======= ==========
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.functions import decode, paths

INDEX_SEPARATOR = " : "
FIELD_SPLIT = r"\s*/\s*"
NEVER = "..."

# Message types and the number of fields each layout has.
LAYOUT_FIELDS = {"X": 8, "Y": 8, "D": 7, "I": 6, "*": 6, "@": 6}


def parse_index_lines(index_lines: DataFrame) -> DataFrame:
    """Split every index line after the header into component and resolved path.

    Returns ``run_id, index_path, line_no, line, component, log_path, ok``
    where ``ok`` is false for lines without ``" : "`` or with an empty side.
    The header is each file's first line.  A relative path is replaced by the
    index file's folder and the path's last segment.
    """
    text = F.col("line")
    pos = F.instr(text, INDEX_SEPARATOR)
    component = F.trim(F.when(pos > 0, F.substring(text, F.lit(1), pos - 1)))
    given = F.trim(F.when(pos > 0, F.expr(f"substring(line, instr(line, '{INDEX_SEPARATOR}') + {len(INDEX_SEPARATOR)})")))
    resolved = F.when(given.startswith("/"), given).otherwise(
        F.concat(paths.folder("path"), F.lit("/"), paths.basename(given))
    )
    ok = (pos > 0) & (component != "") & (given != "")
    return (
        index_lines.where(F.col("line_no") > 1)
        .select(
            paths.run_id("path").alias("run_id"),
            F.col("path").alias("index_path"),
            "line_no",
            "line",
            F.when(ok, component).alias("component"),
            F.when(ok, resolved).alias("log_path"),
            F.coalesce(ok, F.lit(False)).alias("ok"),
        )
    )


def resolve_index(parsed: DataFrame) -> DataFrame:
    """The winning entry per ``(index_path, component)``: its latest line."""
    win = F.max_by(F.struct("log_path", "line_no"), "line_no")
    return (
        parsed.where("ok")
        .groupBy("run_id", "index_path", "component")
        .agg(win.alias("_w"))
        .select("run_id", "index_path", "component", F.col("_w.log_path").alias("log_path"),
                F.col("_w.line_no").alias("line_no"))
    )


def read_log_index(index_lines: DataFrame) -> DataFrame:
    """``run_id, index_path, component, log_path, line_no``: one row per component."""
    return resolve_index(parse_index_lines(index_lines))


def split_log_lines(log_lines: DataFrame, index: DataFrame) -> DataFrame:
    """Indexed log lines as eight null-padded text fields tagged by run and component.

    Only files some index resolves to are kept; blank lines are dropped.
    ``n_fields`` counts all fields, and may exceed eight.
    """
    entries = index.select("run_id", "component", F.col("log_path").alias("path"))
    return _split_fields(log_lines.where(decode.strip("line") != "").join(entries, "path"))


def split_all_log_lines(log_lines: DataFrame) -> DataFrame:
    """Like :func:`split_log_lines` for every log file, without an index.

    The run comes from the path, and the file's name stands for the component.
    """
    tagged = log_lines.withColumns({"run_id": paths.run_id("path"), "component": paths.basename("path")})
    return _split_fields(tagged.where(decode.strip("line") != ""))


def _split_fields(tagged: DataFrame) -> DataFrame:
    fields = decode.split_on(decode.strip("line"), FIELD_SPLIT)
    return tagged.select(
        "run_id",
        "component",
        "path",
        "line_no",
        F.size(fields).cast("int").alias("n_fields"),
        *[F.trim(F.get(fields, i)).alias(f"f{i + 1}") for i in range(8)],
    )


def type_messages(raw: DataFrame) -> DataFrame:
    """Decode split log lines into the tagged union of message layouts.

    Unknown types, a wrong field count for the type, or a time or value that
    does not decode set ``error`` and null every typed column except
    ``message_type``.
    """
    mtype = F.col("f3")
    is_io = mtype.isin("X", "Y")
    is_done = mtype == "D"
    is_control = mtype.isin("I", "*", "@")
    expected = F.coalesce(*[F.when(mtype == t, F.lit(n)) for t, n in LAYOUT_FIELDS.items()])
    time_us = decode.decode_time("f4")
    value = F.when(is_io, decode.decode_value("f7"))
    time2 = F.when(is_done, F.col("f6"))
    time2_us = F.when(is_done & (F.col("f6") != NEVER), decode.decode_time("f6"))
    dest = F.when(is_io, F.col("f8")).when(is_done, F.col("f7")).when(is_control, F.col("f6"))
    # Decode once, then derive the error from the decoded columns; the two
    # projections keep each decoder evaluated a single time per row.
    decoded = raw.select(
        "run_id", "component", "path", "line_no", "n_fields", "f4", "f6", "f7",
        mtype.alias("message_type"),
        expected.alias("_expected"),
        time_us.alias("time_us"),
        F.col("f5").alias("model_origin"),
        F.when(is_io, F.col("f6")).alias("port"),
        value.alias("_value"),
        time2.alias("time2"),
        time2_us.alias("time2_us"),
        dest.alias("model_dest"),
    )
    m = F.col("message_type")
    io = m.isin("X", "Y")
    done = m == "D"
    error = (
        F.when(F.col("_expected").isNull(), F.concat(F.lit("unknown message type: "), F.coalesce(m, F.lit(""))))
        .when(F.col("n_fields") != F.col("_expected"),
              F.format_string("expected %d fields, found %d", F.col("_expected"), F.col("n_fields")))
        .when(F.col("time_us").isNull(), F.concat(F.lit("bad time: "), F.coalesce(F.col("f4"), F.lit(""))))
        .when(io & F.col("_value").isNull(), F.concat(F.lit("bad value: "), F.coalesce(F.col("f7"), F.lit(""))))
        .when(done & (F.col("f6") != NEVER) & F.col("time2_us").isNull(), F.concat(F.lit("bad time2: "), F.col("f6")))
    )
    typed = decode.computed_once(
        decoded,
        [F.col(c) for c in ("run_id", "component", "path", "line_no", "message_type", "time_us",
                            "model_origin", "port", "time2", "time2_us", "model_dest")]
        + [F.col("_value.value").alias("value"), F.col("_value.is_tuple").alias("is_tuple"),
           error.alias("error")],
    )
    ok = F.col("error").isNull()
    return typed.select(
        "run_id", "component", "path", "line_no", "message_type",
        *[F.when(ok, F.col(c)).alias(c) for c in ("time_us", "model_origin", "port", "value", "is_tuple",
                                                  "time2", "time2_us", "model_dest")],
        "error",
    )


MESSAGE_COLUMNS = [
    "run_id", "component", "path", "line_no", "message_type", "time_us", "model_origin", "port",
    "value", "is_tuple", "time2", "time2_us", "model_dest", "error",
]


def valid_messages(messages: DataFrame) -> DataFrame:
    return messages.where(F.col("error").isNull()).drop("error")
