"""Exact and approximate quantiles, overall or per group.

``exact_quantiles`` returns linearly interpolated quantiles (position q*(n-1)
between the two nearest sorted values) without holding a group's values in one
task: equal values are counted first, and running totals of the counts, taken over
ranges of values, tell which value stands at a wanted position. ``approx_quantiles``
uses ``percentile_approx`` with a rank error of at most n / accuracy, which
keeps a fixed-size sketch per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadsense.session import cut_lineage, shuffle_partitions

# Sketch accuracy for approximate quantiles: rank error at most n / 10000.
APPROX_ACCURACY = 10_000


def _value_positions(base: DataFrame, keys: list[str]) -> DataFrame:
    """Each distinct value's positions ``[_q_from, _q_to)`` among its group's ``_q_n`` sorted values."""
    counts = base.groupBy(*keys, "_q_v").agg(F.count(F.lit(1)).alias("_q_c"))
    ranged = counts.repartitionByRange(shuffle_partitions(base.sparkSession), *keys, "_q_v")
    # Stored, since another run of the range partitioning could cut elsewhere.
    ranged = cut_lineage(ranged.withColumn("_q_p", F.spark_partition_id()))
    group = Window.partitionBy(*keys)
    before = group.orderBy("_q_p").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy(*keys, "_q_p").agg(F.sum("_q_c").alias("_q_s")).select(
        *keys, "_q_p", F.coalesce(F.sum("_q_s").over(before), F.lit(0)).alias("_q_b"), F.sum("_q_s").over(group).alias("_q_n")
    )
    up_to = Window.partitionBy(*keys, "_q_p").orderBy("_q_v").rowsBetween(Window.unboundedPreceding, 0)
    placed = ranged.withColumn("_q_r", F.sum("_q_c").over(up_to)).join(parts, [*keys, "_q_p"])
    end = F.col("_q_b") + F.col("_q_r")
    return placed.select(*keys, "_q_v", "_q_n", (end - F.col("_q_c")).alias("_q_from"), end.alias("_q_to"))


def exact_quantiles(
    df: DataFrame, value: str, qs: Sequence[float], names: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """One row per group with a column per quantile, named by ``names``.

    Null and NaN values are ignored; without any other value there is no row.
    Group keys must be non-null.
    """
    keys = list(group_cols) or ["_q_g"]
    base = df if group_cols else df.withColumn("_q_g", F.lit(0))
    base = base.select(*keys, F.col(value).alias("_q_v")).where(F.col("_q_v").isNotNull() & ~F.isnan("_q_v"))

    def value_at(position):
        return F.max(F.when((F.col("_q_from") <= position) & (position < F.col("_q_to")), F.col("_q_v")))

    found = []
    for q, name in zip(qs, names):
        exact = F.lit(float(q)) * (F.col("_q_n") - 1)
        low = F.floor(exact)
        below, above = value_at(low), value_at(F.least(low + 1, F.col("_q_n") - 1))
        found.append((below + (above - below) * F.max(exact - low)).alias(name))
    return _value_positions(base, keys).groupBy(*keys).agg(*found).select(*group_cols, *names)


def approx_quantiles(
    df: DataFrame,
    value: str,
    qs: Sequence[float],
    names: Sequence[str],
    group_cols: Sequence[str] = (),
    accuracy: int = APPROX_ACCURACY,
) -> DataFrame:
    """Quantiles from a fixed-size sketch; each result is one of the values."""
    v = F.col(value)
    base = df.where(v.isNotNull() & ~F.isnan(v))
    arr = F.percentile_approx(v, [float(q) for q in qs], accuracy).alias("_q_arr")
    agg = base.groupBy(*group_cols).agg(arr) if group_cols else base.agg(arr)
    return agg.select(
        *group_cols, *[F.col("_q_arr")[i].alias(n) for i, n in enumerate(names)]
    )
