"""Streaming call-centre reports and trace and log ingestion.

Sources are Parquet line tables (``path, line_no, line``) read with
``readStream``; every query has a checkpoint location, so a stopped job
resumes from its saved progress.

* :func:`ingest_traces` decodes trace lines into the event table through
  Spark's file sink, which commits each micro-batch exactly once.
* :func:`latency_report_stream` and :func:`throughput_report_stream` keep
  the periodic report tables up to date with the incremental scheme of
  :mod:`tracelens.streaming.incremental`, so late lines update the periods
  they fall in and the final tables equal the batch reports.
* :func:`log_ingest_stream` types component log lines once; they are matched
  to index entries, which may arrive before or after them, when read.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tracelens.functions.ordered import counted
from tracelens.operators import latency, throughput
from tracelens.sources import logs
from tracelens.sources.tables import LINES
from tracelens.sources.traces import EVENT_COLUMNS, decode_trace_lines, valid_events
from tracelens.streaming import incremental

# Cuts per output block: the unit a micro-batch rewrites in a report table.
BLOCK_CUTS = 64

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("file_kind", T.StringType()),
        T.StructField("time_us", T.LongType()),
        T.StructField("port", T.StringType()),
        T.StructField("value", T.ArrayType(T.DoubleType())),
        T.StructField("is_tuple", T.BooleanType()),
        T.StructField("error", T.StringType()),
    ]
)

LATENCY_SCHEMA = T.StructType(
    [
        T.StructField("cut_us", T.LongType()),
        T.StructField("n_served", T.LongType()),
        T.StructField("avg_wait_s", T.DoubleType()),
        T.StructField("max_wait_s", T.DoubleType()),
        T.StructField("n_finished", T.LongType()),
        T.StructField("avg_total_s", T.DoubleType()),
        T.StructField("max_total_s", T.DoubleType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("block", T.LongType()),
    ]
)

THROUGHPUT_SCHEMA = T.StructType(
    [
        T.StructField("cut_us", T.LongType()),
        T.StructField("n_arrived", T.LongType()),
        T.StructField("n_solved", T.LongType()),
        T.StructField("solved_per_s", T.DoubleType()),
        T.StructField("cum_solved_per_s", T.DoubleType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("block", T.LongType()),
    ]
)

LATENCY_COLUMNS = [
    "run_id", "cut_us", "n_served", "avg_wait_s", "max_wait_s", "n_finished", "avg_total_s", "max_total_s",
]
THROUGHPUT_COLUMNS = ["run_id", "cut_us", "n_arrived", "n_solved", "solved_per_s", "cum_solved_per_s"]

# When each call's last event of a stage was, by report period.
LAST_EVENTS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("entity_id", T.LongType()),
        T.StructField("stage", T.StringType()),
        T.StructField("k", T.LongType()),
        T.StructField("time_us", T.LongType()),
    ]
)
# Distinct events by report period, and how many there are.
DISTINCT_EVENTS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("k", T.LongType()),
        T.StructField("time_us", T.LongType()),
        T.StructField("port", T.StringType()),
        T.StructField("value", T.ArrayType(T.DoubleType())),
    ]
)
PERIOD_COUNTS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("k", T.LongType()),
        T.StructField("n_arrived", T.LongType()),
        T.StructField("n_solved", T.LongType()),
    ]
)


def line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming line table over ``source``: a folder of Parquet files, to
    which new files may be added, or one Parquet file."""
    reader = spark.readStream.schema(LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if incremental.is_directory(spark, source):
        return reader.parquet(source)
    # One file arrives as one coarse micro-batch; spread it over the task
    # slots before decoding, as the batch readers do.
    folder, _, name = source.rstrip("/").rpartition("/")
    lines = reader.option("pathGlobFilter", name).parquet(folder)
    return lines.repartition(spark.sparkContext.defaultParallelism, "path", "line_no")


def _start(writer, trigger: dict) -> StreamingQuery:
    return writer.trigger(**trigger).start()


def ingest_traces(
    lines: DataFrame, events_dir: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Decode a stream of trace lines into the event table at ``events_dir``.

    The file sink records every committed micro-batch in its log, so a
    restarted query neither loses nor repeats a line.  Rows whose line does
    not decode land in the ``quarantine=true`` partition, where readers of
    valid events skip them by partition pruning.  The sink sorts what a task
    writes, so lines are first spread over tasks of bounded size.
    """
    events = decode_trace_lines(lines.hint("rebalance")).withColumn("quarantine", F.col("error").isNotNull())
    writer = (
        events.writeStream.format("parquet")
        .option("path", events_dir)
        .option("checkpointLocation", checkpoint_dir)
        .partitionBy("quarantine")
        .outputMode("append")
    )
    return _start(writer, trigger or {"availableNow": True})


def read_ingested_traces(spark: SparkSession, events_dir: str) -> DataFrame:
    """The event table written by :func:`ingest_traces`, committed files only."""
    schema = T.StructType([*EVENT_SCHEMA.fields, T.StructField("quarantine", T.BooleanType())])
    return incremental.read_result(spark, events_dir, schema, EVENT_COLUMNS)


def _stage_events(batch: DataFrame) -> DataFrame:
    """Valid events on the ports that set a report's cuts, as stored; joining the report periods leaves call-centre runs.

    A line on one of these ports has its name in it, so other lines are not decoded.
    """
    ports = list(latency.STAGE_PORTS)
    named = reduce(or_, [F.col("line").contains(port) for port in ports])
    events = valid_events(decode_trace_lines(batch.where(named)))
    return events.where((F.col("file_kind") == "out") & F.col("port").isin(ports)).select("run_id", "line_no", "time_us", "port", "value")


def _last_events(rows: DataFrame) -> DataFrame:
    return rows.groupBy("run_id", "entity_id", "stage", "k").agg(F.max("time_us").alias("time_us"))


def _known(store: incremental.SummaryStore, new: DataFrame, batch_id: int) -> DataFrame:
    """What ``store`` has from earlier batches of the runs in ``new``."""
    return store.before(new.sparkSession, batch_id).join(new.select("run_id").distinct(), "run_id", "left_semi")


def _ends(new: DataFrame, old: DataFrame, periods: DataFrame) -> DataFrame:
    """Each run in ``new`` with its ``period_us``, its first period there and its last one.

    The last period is given as of now (``last_k``) and in ``old`` (``known_k``, null for a new run).
    """
    known = old.groupBy("run_id").agg(F.max("k").alias("known_k"))
    ends = new.groupBy("run_id").agg(F.min("k").alias("first_k"), F.max("k").alias("_k")).join(known, "run_id", "left")
    return ends.join(periods, "run_id").select("run_id", "period_us", "first_k", "known_k", F.greatest("_k", "known_k").alias("last_k"))


def _block(k: str, block_cuts: int) -> Column:
    return F.floor(F.col(k) / block_cuts).cast("long")


def _write_blocks(rows: DataFrame, runs: DataFrame, out_dir: str, block_cuts: int, changed: Column | None = None) -> None:
    """Replace the blocks that ``rows`` are in; of these only those for which ``changed``, an expression over ``block`` and ``runs``, holds."""
    k = (F.col("cut_us") / F.col("period_us")).cast("long") - 1
    placed = rows.join(runs, "run_id").withColumn("block", F.floor(k / block_cuts).cast("long"))
    if changed is not None:
        placed = placed.where(changed)
    incremental.overwrite_partitions(placed.select(*rows.columns, "block"), out_dir, ["run_id", "block"], summary=True)


IS_ARRIVAL, IS_MILESTONE = f"stage = '{latency.ARRIVED}'", f"stage <> '{latency.ARRIVED}'"
SAME_CALL = "run_id <=> _run and entity_id <=> _id"


def _changed_blocks(new: DataFrame, state: DataFrame, block_cuts: int) -> DataFrame:
    """Blocks with milestones in ``new``, or with later ones in ``state`` of calls that ``new`` has arrivals of."""
    arrived = new.where(IS_ARRIVAL).groupBy(F.col("run_id").alias("_run"), F.col("entity_id").alias("_id")).agg(F.min("k").alias("_k"))
    later = state.where(IS_MILESTONE).join(arrived, F.expr(f"{SAME_CALL} and k >= _k"), "left_semi")
    return new.where(IS_MILESTONE).unionByName(later).select("run_id", _block("k", block_cuts).alias("block"))


def _events_of_blocks(events: DataFrame, blocks: DataFrame, block_cuts: int) -> DataFrame:
    """The milestones in ``blocks`` and all arrivals of their calls."""
    milestones = events.where(IS_MILESTONE).withColumn("block", _block("k", block_cuts)).join(blocks, ["run_id", "block"], "left_semi").drop("block")
    calls = milestones.select(F.col("run_id").alias("_run"), F.col("entity_id").alias("_id")).distinct()
    return milestones.unionByName(events.where(IS_ARRIVAL).join(calls, F.expr(SAME_CALL), "left_semi"))


def _latency_batch(work_dir: str, periods: DataFrame, block_cuts: int) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` body of the latency report.

    The report of a period depends on the last milestone of each call in it
    and on the call's last arrival before its end, so the last event of each
    call, stage and period is all that is kept.  A batch changes the periods
    of its milestones, those of later milestones of the calls that it has
    arrivals of, and those up to a run's new end: in the first batch, all.
    """
    store = incremental.SummaryStore(f"{work_dir}/last-events", LAST_EVENTS, _last_events)

    def run(batch: DataFrame, batch_id: int) -> None:
        stages = latency.lifecycle(_stage_events(batch)).join(periods, "run_id")
        new = _last_events(stages.withColumn("k", F.expr("floor(time_us / period_us)").cast("long"))).persist()
        cached = [new]
        try:
            if new.isEmpty():
                return
            old = _known(store, new, batch_id)
            runs = _ends(new, old, periods).persist()
            cached.append(runs)

            grown = runs.where("known_k is null or last_k > known_k").select(
                "run_id", F.coalesce(_block("known_k", block_cuts), F.lit(0)).alias("_first"), _block("last_k", block_cuts).alias("_last")
            )
            blocks, events = counted(grown, "_first", "_last", "block").select("run_id", "block"), new
            if batch_id:
                state = _last_events(old.unionByName(new)).persist()
                blocks = blocks.unionByName(_changed_blocks(new, state, block_cuts)).distinct().persist()
                events = _events_of_blocks(state, blocks, block_cuts)
                cached += [state, blocks]

            in_block = F.sequence(F.col("block") * block_cuts, F.least((F.col("block") + 1) * block_cuts - 1, F.col("last_k")))
            cuts = blocks.join(runs, "run_id").select("run_id", "period_us", F.explode(in_block).alias("k"))
            events = events.withColumn("flag", F.lit(None).cast("double"))
            report = latency.latency_report(events, runs.select("run_id", "period_us"), cuts=cuts)
            _write_blocks(report, runs, f"{work_dir}/report", block_cuts)
            # Writing to the store drops what was cached from it, so this comes last.
            store.add(new, batch_id)
        finally:
            for table in cached:
                table.unpersist()

    return run


def _add_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("run_id", "k").agg(F.sum("n_arrived").alias("n_arrived"), F.sum("n_solved").alias("n_solved"))


def _throughput_batch(work_dir: str, periods: DataFrame, block_cuts: int) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` body of the throughput report.

    Repeated lines count once, so a batch's events are compared with the
    known ones of the same periods; those that are new add to the counts of
    their periods, from which the report follows.
    """
    known_events = incremental.SummaryStore(f"{work_dir}/events", DISTINCT_EVENTS, lambda rows: rows)
    known_counts = incremental.SummaryStore(f"{work_dir}/counts", PERIOD_COUNTS, _add_counts)

    def run(batch: DataFrame, batch_id: int) -> None:
        events = throughput.distinct_events(_stage_events(batch), periods).persist()
        cached = [events]
        try:
            if events.isEmpty():
                return
            fresh = events
            if batch_id:
                known = known_events.before(batch.sparkSession, batch_id).join(events.select("run_id", "k").distinct(), ["run_id", "k"], "left_semi")
                fresh = events.join(known, DISTINCT_EVENTS.names, "left_anti").persist()
            new = throughput.period_counts(fresh).persist()
            old = _known(known_counts, new, batch_id)
            runs = _ends(new, old, periods).persist()
            cached += [fresh, new, runs]

            cuts = counted(runs.withColumn("_first", F.lit(0)), "_first", "last_k", "k").select("run_id", "period_us", "k")
            rows = throughput.rates(_add_counts(old.unionByName(new)), cuts)
            # What was solved by then changes from the first new event on.
            since = F.when(F.col("known_k").isNotNull(), F.least("first_k", "known_k")).otherwise(0)
            _write_blocks(rows, runs, f"{work_dir}/report", block_cuts, F.col("block") >= F.floor(since / block_cuts))
            # Writing to a store drops what was cached from it, so this comes last.
            known_counts.add(new, batch_id)
            known_events.add(fresh, batch_id)
        finally:
            for table in cached:
                table.unpersist()

    return run


def _report_stream(lines: DataFrame, runs: DataFrame, work_dir: str, body: Callable, block_cuts: int, trigger: dict | None) -> StreamingQuery:
    periods = latency.report_periods(runs)
    writer = lines.writeStream.foreachBatch(body(work_dir, periods, block_cuts))
    return _start(writer.option("checkpointLocation", f"{work_dir}/checkpoint"), trigger or {"availableNow": True})


def latency_report_stream(
    lines: DataFrame,
    runs: DataFrame,
    work_dir: str,
    block_cuts: int = BLOCK_CUTS,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the call-centre latency report at ``work_dir/report`` up to date.

    ``lines`` is a stream of trace lines and ``runs`` the static run table.
    ``work_dir`` holds the summaries, the report table and the query's
    checkpoint; start the query again with the same folder to resume.
    """
    return _report_stream(lines, runs, work_dir, _latency_batch, block_cuts, trigger)


def throughput_report_stream(
    lines: DataFrame,
    runs: DataFrame,
    work_dir: str,
    block_cuts: int = BLOCK_CUTS,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the call-centre throughput report at ``work_dir/report`` up to date."""
    return _report_stream(lines, runs, work_dir, _throughput_batch, block_cuts, trigger)


def read_latency_report(spark: SparkSession, work_dir: str) -> DataFrame:
    return incremental.read_result(spark, f"{work_dir}/report", LATENCY_SCHEMA, LATENCY_COLUMNS)


def read_throughput_report(spark: SparkSession, work_dir: str) -> DataFrame:
    return incremental.read_result(spark, f"{work_dir}/report", THROUGHPUT_SCHEMA, THROUGHPUT_COLUMNS)


# Typed log lines as they are stored: which run and component they belong to is for the index to say.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("message_type", T.StringType()),
        T.StructField("time_us", T.LongType()),
        T.StructField("model_origin", T.StringType()),
        T.StructField("port", T.StringType()),
        T.StructField("value", T.ArrayType(T.DoubleType())),
        T.StructField("is_tuple", T.BooleanType()),
        T.StructField("time2", T.StringType()),
        T.StructField("time2_us", T.LongType()),
        T.StructField("model_dest", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("quarantine", T.BooleanType()),
    ]
)
INDEX_SOURCE, LOG_SOURCE = "index", "log"


def _log_batch(work_dir: str) -> Callable[[DataFrame, int], None]:
    def run(batch: DataFrame, batch_id: int) -> None:
        lines = batch.persist()
        try:
            incremental.append_to_store(lines.where(F.col("source") == INDEX_SOURCE).drop("source"), batch_id, f"{work_dir}/index", ["path"])
            typed = logs.type_messages(logs.split_all_log_lines(lines.where(F.col("source") == LOG_SOURCE)))
            typed = typed.withColumn("quarantine", F.col("error").isNotNull()).select(*MESSAGE_SCHEMA.names)
            incremental.append_to_store(typed, batch_id, f"{work_dir}/messages", ["quarantine", "path"])
        finally:
            lines.unpersist()

    return run


def log_ingest_stream(
    index_lines: DataFrame, log_lines: DataFrame, work_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Type component log lines as they arrive, before or after the index entries that name their files.

    Both inputs are streams of line tables.  Every log line is typed and
    stored once, those with ``error`` set apart from the others; index lines are
    stored beside them.  :func:`read_ingested_logs` brings the two together, so
    an index that changes later rewrites no message.  A micro-batch that is
    repeated replaces what it had written.
    """
    both = index_lines.withColumn("source", F.lit(INDEX_SOURCE)).unionByName(
        log_lines.withColumn("source", F.lit(LOG_SOURCE))
    )
    writer = both.writeStream.foreachBatch(_log_batch(work_dir)).option("checkpointLocation", f"{work_dir}/checkpoint")
    return _start(writer, trigger or {"availableNow": True})


def read_ingested_logs(spark: SparkSession, work_dir: str) -> DataFrame:
    """The messages of all files that an index names by now, with the run and component that it gives them."""
    index = logs.read_log_index(incremental.read_result(spark, f"{work_dir}/index", LINES, LINES.names))
    entries = index.select("run_id", "component", F.col("log_path").alias("path"))
    messages = incremental.read_result(spark, f"{work_dir}/messages", MESSAGE_SCHEMA, MESSAGE_SCHEMA.names)
    return messages.join(entries, "path").select(*logs.MESSAGE_COLUMNS)
