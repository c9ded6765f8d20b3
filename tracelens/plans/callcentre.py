"""Call-centre jobs: latency and throughput reports, scenario comparisons.

Every function takes ``(spark, data_dir)``, reads the stored tables of that
folder and returns the result as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.functions.paths import run_id
from tracelens.operators import flows, latency, scenarios, series, throughput
from tracelens.plans import logs as log_jobs
from tracelens.plans.common import run_output_events, runs, stored, trace_events
from tracelens.session import checkpoint_table
from tracelens.sources import logs
from tracelens.sources.tables import read_table
from tracelens.sources.traces import decode_trace_lines, valid_events

CALLCENTRE = "callcentre"


def _stages(spark: SparkSession, data_dir: str) -> DataFrame:
    return latency.lifecycle(run_output_events(spark, data_dir, CALLCENTRE, list(latency.STAGE_PORTS)))


def _periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return latency.report_periods(runs(spark, data_dir), CALLCENTRE)


def centre_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and report cut: mean and max wait and total time, zeros for empty periods; stored by run."""
    report = latency.latency_report(_stages(spark, data_dir), _periods(spark, data_dir))
    return stored(spark, report, "latency-report", error_col=None)


def orphan_effect_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports that calls without a recorded arrival distort, with and without these calls."""
    return latency.orphan_effect(_stages(spark, data_dir), _periods(spark, data_dir))


def run_acceptance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All behaviour checks of the call-centre model over every recorded run."""
    centre = runs(spark, data_dir).where(F.col("kind") == CALLCENTRE)
    is_output = (F.col("file_kind") == "out") & F.lower("port").isin([p.lower() for p in scenarios.CHECKED_PORTS])
    is_stop = (F.col("file_kind") == "ev") & (F.col("port") == "in_parar")
    events = valid_events(trace_events(spark, data_dir)).where(is_output | is_stop).join(centre, "run_id", "left_semi")
    events = checkpoint_table(spark, events.select("run_id", "file_kind", "line_no", "time_us", "port", "value"), "checked-events")
    return scenarios.acceptance_report(events.where("file_kind = 'out'"), series.stop_events(events), centre)


def centre_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and report period: how busy the agents were."""
    events = _centre_events(spark, data_dir, *latency.STAGE_PORTS)
    return scenarios.usage_report(events, _periods(spark, data_dir), runs(spark, data_dir))


def agent_count_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether calls take less time with more agents, and how sure that is."""
    centre = runs(spark, data_dir).where(F.col("kind") == CALLCENTRE)
    return scenarios.agent_count_effect(lifecycle_latency(spark, data_dir), centre)


def model_settings_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which distribution reproduces the gaps between calls and the service times of each run."""
    events = _centre_events(spark, data_dir, *latency.STAGE_PORTS)
    gaps = series.inter_arrival(series.arrivals(events)).select("run_id", F.lit("gap").alias("sample"), (F.col("time_us") - F.col("prev_time_us")).alias("value_us"))
    service = flows.call_journey(events).select("run_id", F.lit("service").alias("sample"), (F.col("finished_us") - F.col("served_us")).alias("value_us"))
    samples = checkpoint_table(spark, gaps.unionByName(service.where("value_us >= 0")), "time-samples")
    return scenarios.fit_distributions(samples)


def latency_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latency report split by the kept milestone's customer flag (``flag == 1``).

    Milestones without a flag are left out; both groups are reported for
    every cut, zeros where empty.
    """
    periods = _periods(spark, data_dir)
    customer = F.when(F.col("flag").isNotNull(), F.col("flag") == 1)
    groups = [{"customer": True}, {"customer": False}]
    return latency.latency_report(
        _stages(spark, data_dir), periods, by={"customer": customer}, by_values=groups
    )


def lifecycle_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct served or finished milestone with its latency since arrival."""
    return latency.lifecycle_latency(_stages(spark, data_dir))


def orphan_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served or finished lines whose call never arrived at or before them."""
    return latency.orphan_milestones(_stages(spark, data_dir))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: approximate median, 90th and 99th percentile of wait and total time."""
    return latency.latency_percentiles(lifecycle_latency(spark, data_dir))


def scenario_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latency of all calls grouped by agents, mean gap and mean service time."""
    return latency.scenario_comparison(lifecycle_latency(spark, data_dir), runs(spark, data_dir))


def _centre_events(spark: SparkSession, data_dir: str, *ports: str, read_once: bool = False) -> DataFrame:
    return run_output_events(spark, data_dir, CALLCENTRE, ports, read_once)


def centre_throughput_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and cut: calls arrived and solved, solved per second in the period and cumulatively; stored by run."""
    report = throughput.throughput_report(_centre_events(spark, data_dir, *latency.STAGE_PORTS), _periods(spark, data_dir))
    return stored(spark, report, "throughput-report", error_col=None)


def inter_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps between consecutive call arrivals of each run."""
    return series.inter_arrival(series.arrivals(_centre_events(spark, data_dir, series.ARRIVAL_PORT)))


def gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """50-bin equal-width histogram of the inter-arrival gaps of each run."""
    return series.histogram(inter_arrival(spark, data_dir), ["run_id"], "gap_s")


def poisson_overlay(spark: SparkSession, data_dir: str, mu: float = 5.0) -> DataFrame:
    """Poisson(mu) mass at every gap-histogram edge next to the observed density."""
    return series.poisson_overlay(gap_histogram(spark, data_dir), ["run_id"], mu)


def arrival_rate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per call-centre run: arrivals, span, mean gap and rate, next to the configured gap."""
    centre_runs = runs(spark, data_dir).where(F.col("kind") == CALLCENTRE)
    events = _centre_events(spark, data_dir, series.ARRIVAL_PORT, read_once=True)
    return series.arrival_rate_summary(series.arrivals(events), centre_runs)


def queue_length_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls waiting in each run's queue over time, as step intervals."""
    return series.queue_length_series(_centre_events(spark, data_dir, "entrada", "salida"))


def route_by_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving calls labelled customer or non-customer, invalid ids dropped."""
    events = _centre_events(spark, data_dir, series.ARRIVAL_PORT, read_once=True).where(
        F.col("port") == series.ARRIVAL_PORT
    )
    return flows.route_by_flag(events)


def audit_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every router output line checked against the port its flag calls for."""
    return flows.audit_routing(_centre_events(spark, data_dir, *flows.ROUTER_PORTS, read_once=True))


def dropped_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls that arrived but were never served, with how far they got."""
    return flows.dropped_calls(_centre_events(spark, data_dir, *flows.STAGE_ORDER, "atendida", read_once=True))


def pair_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each agent request paired, in order, with the call it is given."""
    return flows.pair_requests(_centre_events(spark, data_dir, "pedido", "atendida"))


def audit_fifo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue order check: do calls leave in the order they entered?"""
    return flows.audit_fifo(_centre_events(spark, data_dir, "entrada", "salida"))


def agent_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each agent asked for a call, against the configured number of agents."""
    return flows.agent_request_counts(
        _centre_events(spark, data_dir, "pedido", read_once=True), runs(spark, data_dir)
    )


def call_journey(spark: SparkSession, data_dir: str) -> DataFrame:
    """When every call reached each stage, which area took it, and how long each part lasted."""
    return flows.call_journey(_centre_events(spark, data_dir, *flows.JOURNEY_PORTS, read_once=True))


def agent_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls requested, taken and finished by each agent, with idle and busy time."""
    return flows.agent_workload(_centre_events(spark, data_dir, "pedido", "atendida", "finalizada"))


# Component names under which call-centre runs log their meter.
METER_NAMES = ("meter", "medidor")


def meter_report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports that meters logged, in recorded runs and in small test runs, next to those recomputed from the same run's trace."""
    centre = runs(spark, data_dir).where(F.col("kind") == CALLCENTRE).select("run_id", "report_period_s", "kind")
    test_lines = read_table(spark, data_dir, "test_run_lines")
    test_traces, test_logs = (test_lines.where(F.col("path").endswith(end)) for end in ("/out/centre.out", ".log"))
    tests = test_traces.select(run_id("path").alias("run_id"), F.lit(None).cast("double").alias("report_period_s"), F.lit(CALLCENTRE).alias("kind"))
    periods = latency.report_periods(centre.unionByName(tests.distinct()), CALLCENTRE)

    messages = log_jobs._valid(spark, data_dir).unionByName(logs.valid_messages(logs.type_messages(logs.split_all_log_lines(test_logs))))
    is_meter = F.lower(F.regexp_extract("model_origin", r"^([^(]+)", 1)).isin(*METER_NAMES)
    reports = messages.where((F.col("message_type") == "Y") & is_meter).join(periods, "run_id", "left_semi")
    reports = checkpoint_table(spark, reports.select("run_id", "line_no", "time_us", "value"), "meter-output")

    # Only traces of runs with a meter log are made into reports.
    recorded = _centre_events(spark, data_dir, *latency.STAGE_PORTS, read_once=True)
    events = recorded.unionByName(valid_events(decode_trace_lines(test_traces)).select(*recorded.columns))
    events = checkpoint_table(spark, events.join(reports.select("run_id").distinct(), "run_id", "left_semi"), "metered-events")
    return latency.reconcile_meter_reports(reports, latency.latency_report(latency.lifecycle(events), periods))
