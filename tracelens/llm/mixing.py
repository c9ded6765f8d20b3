"""Mix documents to target weights for each source by Poisson replication.

A source's target weight fixes how often each of its documents should appear
on average.  The copies of a document are a Poisson number with that mean,
found by inverting the distribution at a uniform value hashed from the
document, so a run is repeatable and no task needs to know another's draws.
The copies are then dealt out and ordered at random over the whole output.
"""

from __future__ import annotations

from itertools import accumulate
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelens.session import checkpoint_table

# A larger mean is the sum of several draws with means up to this.
LARGEST_MEAN = 16.0
# Above this count, the chance is less than 2**-53 for the largest mean.
LARGEST_COUNT = 80
LOG_FACTORIALS = [0.0, *accumulate(log(k) for k in range(1, LARGEST_COUNT + 1))]
BROADCAST_SOURCES = 10_000


def tempered_weights(sizes: DataFrame, power: float = 0.5) -> DataFrame:
    """Target weights that raise small sources: each source's size to ``power``."""
    return sizes.select("source", F.pow("size", F.lit(power)).alias("weight"))


def source_sizes(documents: DataFrame, *, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Bytes of text in each source; a null source is a source of its own."""
    return documents.groupBy(F.col(source_col).alias("source")).agg(F.sum(F.coalesce(F.octet_length(text_col), F.lit(0))).cast("double").alias("size"))


def mean_copies(sizes: DataFrame, weights: DataFrame, epochs: float = 1.0) -> DataFrame:
    """Average copies of each source's documents for an output of ``epochs`` times the input's size.

    Weights are relative, and those of sources without text are not counted.
    A source with text but without a weight, or with one of 0 or less, gets
    no copies.
    """
    wanted = weights.select(F.col("source").alias("wanted"), F.greatest("weight", F.lit(0.0)).alias("weight"))
    both = sizes.join(wanted, F.col("source").eqNullSafe(F.col("wanted")), "left").where("size > 0")
    total = both.agg(F.sum("size").alias("total_size"), F.sum("weight").alias("total_weight"))
    mean = F.col("weight") / F.col("total_weight") * F.col("total_size") * F.lit(float(epochs)) / F.col("size")
    return both.join(F.broadcast(total)).select("source", F.coalesce(F.when(F.col("total_weight") > 0, mean), F.lit(0.0)).alias("mean"))


def _chances(mean: Column) -> Column:
    """Chances of at most 0, 1, 2, ... events at ``mean``."""
    terms = F.transform(F.array(*[F.struct(F.lit(float(k)).alias("k"), F.lit(f).alias("f")) for k, f in enumerate(LOG_FACTORIALS)]), lambda t: F.exp(t.k * F.log(mean) - mean - t.f))
    return F.transform(F.sequence(F.lit(1), F.lit(LARGEST_COUNT + 1)), lambda n: F.aggregate(F.slice(terms, 1, n), F.lit(0.0), lambda a, x: a + x))


def uniform(*key: Column) -> Column:
    """A value between 0 and 1, hashed from ``key``."""
    return (F.shiftrightunsigned(F.xxhash64(*key), 11).cast("double") + 0.5) / F.lit(float(1 << 53))


def mix_sources(
    documents: DataFrame, weights: DataFrame | None = None, *, id_col: str = "doc_id", source_col: str = "source",
    text_col: str = "text", epochs: float = 1.0, seed: int = 0,
) -> DataFrame:
    """Replicate and shuffle ``documents`` so that sources take the shares that ``weights`` asks for.

    ``weights`` has a row (source, weight) for each source, :func:`tempered_weights`
    if not given.  Returns all columns of ``documents``, one row per copy; a
    document may appear several times or not at all.  Repeated rows get the
    same number of copies each.  Documents of sources without any text are
    left out.
    """
    spark = documents.sparkSession
    sizes = checkpoint_table(spark, source_sizes(documents, source_col=source_col, text_col=text_col), "source-sizes")
    means = mean_copies(sizes, tempered_weights(sizes) if weights is None else weights, epochs).where("mean > 0")
    draws = F.ceil(F.col("mean") / LARGEST_MEAN).cast("int")
    rates = checkpoint_table(spark, means.withColumn("draws", draws).withColumn("chances", _chances(F.col("mean") / F.col("draws"))), "mean-copies")
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    # The document stays whole in one column, so its own column names cannot clash.
    packed = documents.select(F.struct("*").alias("document"), F.col(source_col).alias("of"), F.xxhash64(id_col, text_col, F.lit(seed)).alias("key"))
    count = F.aggregate(
        F.sequence(F.lit(1), F.col("draws")), F.lit(0),
        lambda n, draw: n + F.size(F.filter("chances", lambda chance: chance < uniform(F.col("key"), draw))),
    )
    copies = packed.join(rates, F.col("of").eqNullSafe(F.col("source"))).select("document", "key", count.alias("n")).where("n > 0")
    placed = copies.select("document", "key", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy")).select(
        "document", F.xxhash64("key", "copy", F.lit("place")).alias("place"), F.xxhash64("key", "copy", F.lit("order")).alias("order")
    )
    return placed.repartition("place").sortWithinPartitions("order").select("document.*")
