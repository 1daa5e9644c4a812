"""Mix sources to target weights by Poisson replication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.session import stored

# Poisson distribution function at 0, 1, 2, ... for mean ``rate``, summed in logarithms so that large
# means do not underflow, up to a point beyond any uniform number of 53 bits.
_DISTRIBUTION = """
aggregate(
  sequence(1, cast(ceil(rate + 12 * sqrt(rate) + 30) as int)),
  named_struct('log_p', -rate, 'sums', array(exp(-rate))),
  (done, k) -> named_struct(
    'log_p', done.log_p + ln(rate) - ln(k),
    'sums', array_append(done.sums, element_at(done.sums, -1) + exp(done.log_p + ln(rate) - ln(k)))),
  done -> done.sums)
"""


def source_rates(docs: DataFrame, weights: DataFrame | None = None, power: float = 0.5) -> DataFrame:
    """``(source, rate)``: how often to repeat each source's documents on average.

    The rates give each source its share of the bytes of ``docs`` and keep their total. The shares
    follow ``weights(source, weight)``, or without it each source's bytes to ``power``, which lifts
    small sources. A source that ``weights`` does not name keeps the rate 1 and its bytes.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("double").alias("bytes"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("bytes", F.lit(power)))
    else:
        named = weights.groupBy(F.col("source").alias("named")).agg(F.sum("weight").cast("double").alias("weight"))
        weighted = sizes.join(named, F.col("source").eqNullSafe(F.col("named")), "left").drop("named")
    # The table has one row a source. Reading it back from storage lets Spark see how small it is.
    weighted = stored(weighted, "source-weights")
    total = weighted.filter("weight is not null").agg(F.sum("bytes").alias("bytes"), F.sum("weight").alias("weight")).first()
    rate = F.col("weight") / F.lit(total["weight"] or 1.0) * F.lit(total["bytes"]) / F.col("bytes")
    return weighted.select("source", F.when(F.col("weight").isNull(), 1.0).otherwise(rate).alias("rate"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, power: float = 0.5, seed: int = 0) -> DataFrame:
    """Repeat or leave out the rows of ``docs`` so that sources reach their target shares, in random order.

    Each row appears a Poisson number of times with its source's rate as mean. The number comes from
    a hash of the seed, ``doc_id`` and ``text``, so a run can be repeated and a lost task gives the
    same rows again; rows equal in both share their fate. All columns stay, whatever their names. Rows without a source
    form a source of their own, and a source of weight 0 goes, also if all weights are 0.
    """
    rates = source_rates(docs, weights, power).select(
        "source", F.when(F.col("rate") > 0, F.expr(_DISTRIBUTION)).alias("sums"))
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc.doc_id", "doc.text"), 11) * F.lit(2.0 ** -53)
    times = F.size(F.filter("sums", lambda x: x <= F.col("uniform")))
    order = F.xxhash64(F.lit(seed + 1), "doc.doc_id", "doc.text", "copy")
    # The row travels as one column, so that its own columns may have any names.
    return (docs.select(F.struct("*").alias("doc")).join(rates, F.col("doc.source").eqNullSafe(F.col("source")))
            .filter("sums is not null").withColumn("uniform", uniform)
            .select("doc", F.posexplode(F.array_repeat(F.lit(True), times)).alias("copy", "any"))
            .withColumn("order", order).repartition("order").sortWithinPartitions("order").select("doc.*"))
