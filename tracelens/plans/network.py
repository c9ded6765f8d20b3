"""Network-run jobs: delivery and delay of messages over a link."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.operators import flows
from tracelens.plans.common import run_output_events, runs

NETWORK = "network"
PORTS = ("sent", "received")


def transit_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every message id sent on a network run: delivered or lost, and its delay."""
    return flows.transit_match(run_output_events(spark, data_dir, NETWORK, PORTS))


def link_loss_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per network run: sent, delivered, lost, loss rate and delay next to the configured delay."""
    events = run_output_events(spark, data_dir, NETWORK, PORTS)
    network_runs = runs(spark, data_dir).where(F.col("kind") == NETWORK)
    return flows.link_loss_delay(flows.transit_match(events), events, network_runs)
