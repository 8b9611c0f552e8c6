"""Exact nearest-rank percentiles that stay bounded per task, and approximate ones.

``percentile_disc`` keeps every distinct value of a group in one buffer, so a
flow holding most of the data would need it all in one task. Here values are
first counted per ``(group, value)`` (map-side), then a histogram over
log-scale buckets locates the bucket holding each target rank, and only the
distinct values of those few buckets are ranked exactly.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netgauge.operators.ordering import null_safe_key

# Buckets per doubling of magnitude: bucket width is about 1.1% of the value.
BUCKETS_PER_OCTAVE = 64


def log_bucket(c: Column, per_octave: int = BUCKETS_PER_OCTAVE) -> Column:
    """A bucket number that never decreases as ``c`` grows, negative values included."""
    x = c.cast("double")
    pos = F.floor(F.log2(x + F.lit(1.0)) * F.lit(per_octave))
    neg = F.lit(-1) - F.floor(F.log2(-x + F.lit(1.0)) * F.lit(per_octave))
    return F.when(x >= 0, pos).otherwise(neg).cast("bigint")


def nearest_rank_percentiles(
    df: DataFrame, group: Sequence[str], value: str, probs: Mapping[str, str | Fraction], n_col: str = "n"
) -> DataFrame:
    """Per group, the value at 1-based rank ``ceil(p * n)`` (at least 1) of the ascending non-NULL values.

    ``probs`` maps output column names to probabilities given exactly, e.g.
    ``{"p50_ns": "0.5"}``. Equal values count separately. Groups with no
    non-NULL value give no row. Returns the group columns, ``n_col`` and one
    column per probability.
    """
    vals = df.where(F.col(value).isNotNull()).select(*group, F.col(value).alias("value"))
    counts = vals.groupBy(*group, log_bucket(F.col("value")).alias("bucket"), "value").agg(F.count(F.lit(1)).alias("rows"))
    hist = counts.groupBy(*group, "bucket").agg(F.sum("rows").alias("rows"))
    return percentiles_of_counts(counts, rank_buckets(hist, group, probs), group, probs, n_col)


def rank_buckets(hist: DataFrame, group: Sequence[str], probs: Mapping[str, str | Fraction]) -> DataFrame:
    """Where each percentile lies: its ``bucket`` and its place in it.

    ``hist`` counts ``rows`` per group and ``bucket``, as ``log_bucket`` gives it.
    """
    wk = Window.partitionBy("_k")
    hist = hist.withColumn("_k", null_safe_key(group)).withColumn(
        "_cum", F.sum("rows").over(wk.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).withColumn("_n", F.sum("rows").over(wk))
    fractions = {name: Fraction(p) for name, p in probs.items()}
    targets = F.array(
        *[F.struct(F.lit(name).alias("name"), F.lit(fr.numerator).alias("num"), F.lit(fr.denominator).alias("den"))
          for name, fr in fractions.items()]
    )
    t = hist.select("_k", "bucket", "rows", "_cum", "_n", F.explode(targets).alias("_t"))
    rank = F.greatest(
        F.lit(1), F.call_function("div", F.col("_t.num") * F.col("_n") + F.col("_t.den") - F.lit(1), F.col("_t.den"))
    )
    t = t.withColumn("_r", rank).where((F.col("_cum") - F.col("rows") < F.col("_r")) & (F.col("_r") <= F.col("_cum")))
    return t.select("_k", "bucket", "_n", F.col("_t.name").alias("_name"), (F.col("_r") - (F.col("_cum") - F.col("rows"))).alias("_off"))


def percentiles_of_counts(
    counts: DataFrame, ranks: DataFrame, group: Sequence[str], probs: Mapping[str, str | Fraction], n_col: str = "n"
) -> DataFrame:
    """The percentiles that ``ranks`` locates, from ``counts`` (``rows`` per group, ``bucket`` and distinct ``value``).

    Only the buckets named in ``ranks`` have to be present in ``counts``.
    """
    picked = counts.withColumn("_k", null_safe_key(group)).join(ranks, ["_k", "bucket"])
    wv = Window.partitionBy("_k", "bucket", "_name").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    picked = picked.withColumn("_vc", F.sum("rows").over(wv)).where(
        (F.col("_vc") - F.col("rows") < F.col("_off")) & (F.col("_off") <= F.col("_vc"))
    )
    out = picked.groupBy("_k").agg(
        F.first("_n").alias(n_col), *[F.max(F.when(F.col("_name") == name, F.col("value"))).alias(name) for name in probs]
    )
    return out.select(*[F.col("_k")[g].alias(g) for g in group], F.col(n_col).cast("bigint").alias(n_col), *probs)


def approx_percentiles(
    df: DataFrame, group: Sequence[str], value: str, probs: Mapping[str, float], accuracy: int = 10_000,
    n_col: str = "n",
) -> DataFrame:
    """Per group, Greenwald-Khanna quantiles (rank error about ``n / accuracy``) and the exact count.

    Each returned quantile is one of the group's values. Memory per group is
    bounded by ``accuracy``, whatever the group's size.
    """
    names = list(probs)
    agg = df.where(F.col(value).isNotNull()).groupBy(*group).agg(
        F.count(F.lit(1)).alias(n_col),
        F.percentile_approx(value, [float(probs[n]) for n in names], accuracy).alias("_q"),
    )
    return agg.select(*group, n_col, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
