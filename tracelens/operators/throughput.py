"""Periodic throughput: calls arrived and solved per report period.

The periods and cuts are those of the latency report.  Counting is a
partial/final aggregate by ``(run, period)``; the cumulative rate is a running
sum over the per-period table, which has one row per period rather than per
event, so its window stays small however many events a run holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelens.operators.latency import STAGE_PORTS, report_cuts


ARRIVED_PORT, SOLVED_PORT = "entrante", "finalizada"


def distinct_events(events: DataFrame, periods: DataFrame) -> DataFrame:
    """Each ``(time_us, port, value)`` of a run once, with its period ``k``; exact repeated lines are one event."""
    timed = events.where(F.col("port").isin(list(STAGE_PORTS))).join(periods, "run_id")
    k = F.expr("floor(time_us / period_us)").cast("long")
    return timed.select("run_id", k.alias("k"), "time_us", "port", "value").distinct()


def period_counts(events: DataFrame) -> DataFrame:
    """Calls arrived and solved in each ``(run_id, k)`` that has any of :func:`distinct_events`."""
    return events.groupBy("run_id", "k").agg(
        F.count_if(F.col("port") == ARRIVED_PORT).alias("n_arrived"), F.count_if(F.col("port") == SOLVED_PORT).alias("n_solved")
    )


def throughput_report(events: DataFrame, periods: DataFrame) -> DataFrame:
    """Per run and cut: arrivals, completions, completions per second and cumulatively.

    An event is a distinct ``(time_us, port, value)``, so exact repeated
    lines count once.  ``cum_solved_per_s`` divides all completions before the
    cut by the cut in seconds.  Empty periods give zeros.
    """
    counts = period_counts(distinct_events(events, periods))
    return rates(counts, report_cuts(events.where(F.col("port").isin(list(STAGE_PORTS))), periods))


def rates(counts: DataFrame, cuts: DataFrame) -> DataFrame:
    """The report for ``cuts`` (``run_id, period_us, k``), all of a run's, from :func:`period_counts`."""
    filled = cuts.join(counts, ["run_id", "k"], "left").fillna(0, ["n_arrived", "n_solved"])
    # One row per period, so this window holds a run's simulated span
    # divided by its period, however many events the run has.
    upto = Window.partitionBy("run_id").orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = filled.withColumn("_cum_solved", F.sum("n_solved").over(upto))
    cut_us = (F.col("k") + 1) * F.col("period_us")
    return summed.select(
        "run_id",
        cut_us.alias("cut_us"),
        "n_arrived",
        "n_solved",
        (F.col("n_solved") / (F.col("period_us") / 1e6)).alias("solved_per_s"),
        (F.col("_cum_solved") / (cut_us / 1e6)).alias("cum_solved_per_s"),
    )
