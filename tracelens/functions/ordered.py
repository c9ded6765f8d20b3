"""Order-dependent window functions that stay parallel inside one huge group.

A plain ``Window.partitionBy(run).orderBy(time)`` sends a whole run to a
single task.  One run can hold a large share of all rows, so these helpers
split each group into ordered buckets (ranges of the sort key that hold about
as many rows each), evaluate the window inside each bucket in parallel,
and stitch buckets together through a small per-bucket summary: offsets for
ranks, carried values for lag and lead, prefix totals for running sums and
maxima.  The summary has one row per bucket, not per event, so the only
group-wide window runs over a table that is orders of magnitude smaller.

Summaries are joined by merging: the rows are already sorted by bucket, and a
table of many small groups is too large to send to every task.

Every helper requires that the bucket column never decreases along the sort
order, i.e. all rows of bucket ``b`` sort before all rows of bucket ``b + 1``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# A group is cut at so many places of its own distribution, squared.
COARSE_CUTS = 16


def with_buckets(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    rows_per_bucket: int = 1 << 16,
    name: str = "_bucket",
) -> DataFrame:
    """Add ``name``: an ordered bucket of ``order_col`` (a long) within ``keys``.

    Buckets follow the rows, not the range of values.  A mergeable quantile
    sketch of each group sets its cut points, ``COARSE_CUTS`` squared parts of
    about equal size; in a very large group each part is cut further, into
    equal ranges of about ``rows_per_bucket`` rows.  So a value far from all
    others costs its neighbours nothing.  Groups of up to ``rows_per_bucket``
    rows are one bucket.  The per-group summary is one row per key.
    """
    parts = COARSE_CUTS * COARSE_CUTS
    shares = [i / parts for i in range(1, parts)]
    stats = df.groupBy(*keys).agg(
        F.percentile_approx(order_col, shares, 10 * parts).alias("_cuts"),
        F.min(order_col).alias("_lo"),
        F.max(order_col).alias("_hi"),
        F.count(F.lit(1)).alias("_n"),
    )
    # The lowest value of each part, in rows of COARSE_CUTS, so that a search compares few of them.
    lows = F.concat(F.array("_lo"), F.col("_cuts"))
    table = F.transform(F.sequence(F.lit(0), F.lit(COARSE_CUTS - 1)), lambda i: F.slice(lows, i * COARSE_CUTS + 1, COARSE_CUTS))
    stats = stats.select(
        *keys, "_hi",
        F.when(F.col("_n") > rows_per_bucket, table).alias("_lows"),
        F.ceil(F.col("_n") / (parts * rows_per_bucket)).cast("long").alias("_pieces"),
    )
    x = F.col(order_col)
    reached = lambda values, low: F.greatest(F.size(F.filter(values, low)) - 1, F.lit(0))
    if keys:
        # Only groups that are cut need their summary, so the table to join stays small however many groups there are.
        found = df.where(reduce(and_, [F.col(k).isNotNull() for k in keys])).join(stats.where(F.col("_lows").isNotNull()), list(keys), "left")
    else:
        found = df.crossJoin(F.broadcast(stats))
    found = found.withColumn("_row", reached(F.col("_lows"), lambda row: row[0] <= x))
    found = found.withColumn("_at", reached(F.get("_lows", F.col("_row")), lambda low: low <= x))
    low = F.get(F.get("_lows", F.col("_row")), F.col("_at"))
    part = F.col("_row") * COARSE_CUTS + F.col("_at")
    above = F.coalesce(F.get(F.get("_lows", F.floor((part + 1) / COARSE_CUTS).cast("int")), (part + 1) % COARSE_CUTS), F.col("_hi") + 1)
    piece = F.floor((x - low) * F.col("_pieces") / F.greatest(above - low, F.lit(1)))
    bucket = part * F.col("_pieces") + F.least(piece, F.col("_pieces") - 1)
    return found.withColumn(name, F.when(F.col("_lows").isNull(), 0).otherwise(bucket).cast("long")).drop("_hi", "_lows", "_pieces", "_row", "_at")


# Numbers that one row is expanded to at once.
COUNT_BLOCK = 1 << 12


def counted(df: DataFrame, first: str, last: str, name: str) -> DataFrame:
    """Each row once for every whole number from column ``first`` to ``last``, as ``name``.

    Rows are expanded in two steps, with the blocks of the first spread over
    all task slots, so that neither an array nor a task holds a long range.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    starts = F.sequence(F.col(first).cast("long"), F.col(last).cast("long"), F.lit(COUNT_BLOCK).cast("long"))
    blocks = df.where(F.col(last) >= F.col(first)).withColumn("_from", F.explode(starts)).repartition(slots)
    to = F.least(F.col("_from") + COUNT_BLOCK - 1, F.col(last).cast("long"))
    return blocks.withColumn(name, F.explode(F.sequence("_from", to))).drop("_from")


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def ranked(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    bucket: str,
    name: str = "rank",
) -> DataFrame:
    """Add ``name``: the 1-based row number of each row within ``keys`` by ``order``."""
    local = df.withColumn(
        "_local_rank", F.row_number().over(Window.partitionBy(*keys, bucket).orderBy(*order))
    )
    prior = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        df.groupBy(*keys, bucket)
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_offset", F.coalesce(F.sum("_n").over(prior), F.lit(0)))
        .drop("_n")
    )
    return (
        local.join(offsets.hint("merge"), [*keys, bucket])
        .withColumn(name, (F.col("_local_rank") + F.col("_offset")).cast("long"))
        .drop("_local_rank", "_offset")
    )


def shifted(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    order_names: Sequence[str],
    bucket: str,
    values: Sequence[str],
    direction: int,
    prefix: str,
) -> DataFrame:
    """Add ``prefix + v`` for each v in ``values``: its value on the previous
    (``direction=-1``) or next (``direction=1``) row within ``keys``.

    ``order_names`` are the columns behind ``order``; they pick each bucket's
    last (or first) row, which is carried across the bucket boundary.
    """
    w = Window.partitionBy(*keys, bucket).orderBy(*order)
    fn = F.lag if direction < 0 else F.lead
    packed = F.struct(*_cols(values))
    local = df.withColumn("_near", fn(packed, 1).over(w))

    sort_key = F.struct(*_cols(order_names))
    edge_agg = F.max_by(packed, sort_key) if direction < 0 else F.min_by(packed, sort_key)
    across = Window.partitionBy(*keys).orderBy(bucket)
    edges = (
        df.groupBy(*keys, bucket)
        .agg(edge_agg.alias("_edge"))
        .withColumn("_carry", fn("_edge", 1).over(across))
        .drop("_edge")
    )
    out = local.join(edges.hint("merge"), [*keys, bucket]).withColumn(
        "_near", F.coalesce("_near", "_carry")
    )
    for v in values:
        out = out.withColumn(prefix + v, F.col("_near")[v])
    return out.drop("_near", "_carry")


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    bucket: str,
    value: str,
    how: str,
    name: str,
    include_current: bool = True,
) -> DataFrame:
    """Add ``name``: the running ``how`` ("sum" or "max") of ``value`` within
    ``keys`` up to each row (or up to the row before it)."""
    agg = {"sum": F.sum, "max": F.max}[how]
    end = Window.currentRow if include_current else -1
    w = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    local = df.withColumn("_local", agg(value).over(w))
    prior = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        df.groupBy(*keys, bucket)
        .agg(agg(value).alias("_bucket_total"))
        .withColumn("_before", agg("_bucket_total").over(prior))
        .drop("_bucket_total")
    )
    joined = local.join(totals.hint("merge"), [*keys, bucket])
    if how == "sum":
        combined = F.coalesce(F.col("_local"), F.lit(0)) + F.coalesce(F.col("_before"), F.lit(0))
        combined = F.when(F.col("_local").isNull() & F.col("_before").isNull(), None).otherwise(combined)
    else:
        combined = F.greatest("_local", "_before")
    return joined.withColumn(name, combined).drop("_local", "_before")


def fill_forward(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    bucket: str,
    value: str,
    name: str,
) -> DataFrame:
    """Add ``name``: the latest non-null ``value`` at or before each row within
    ``keys`` in ``order_col`` order (null before the first one).

    Inside a bucket this is ``last(value, ignorenulls)`` over a running
    frame; the value carried into a bucket is the last non-null value of the
    buckets before it, taken from a one-row-per-bucket summary.
    """
    w = Window.partitionBy(*keys, bucket).orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = df.withColumn("_local", F.last(value, ignorenulls=True).over(w))
    prior = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        df.groupBy(*keys, bucket)
        .agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.col(order_col))).alias("_last"))
        .withColumn("_carry", F.last("_last", ignorenulls=True).over(prior))
        .drop("_last")
    )
    return (
        local.join(carried.hint("merge"), [*keys, bucket])
        .withColumn(name, F.coalesce("_local", "_carry"))
        .drop("_local", "_carry", bucket, value)
    )
