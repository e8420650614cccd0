"""Distributed row numbering within groups.

``Window.partitionBy(g).orderBy(o)`` puts each group in one task, and a window
without ``partitionBy`` puts the whole table in one task. ``row_index`` gives
the same 0-based numbers while spreading every group, however large, over many
tasks: rows are range-partitioned on (group, order), each partition numbers its
rows with ``monotonically_increasing_id``, and a small table of per-partition
group counts turns local numbers into group-wide ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadsense.session import broadcast_if_small, cut_lineage, shuffle_partitions


def row_index(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    out: str = "row_idx",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the 0-based position of each row within its group.

    ``group_cols`` must not be null; ``order_cols`` should make the order total
    (add a unique key as the last order column) for the numbering to be
    repeatable. The ranged, numbered rows are checkpointed so the counts and the
    local numbers come from one materialisation.
    """
    group_cols = list(group_cols)
    keys = group_cols + list(order_cols)
    p = num_partitions or shuffle_partitions(df.sparkSession)
    ranged = df.repartitionByRange(p, *keys).sortWithinPartitions(*keys)
    tagged = cut_lineage(
        ranged.select(
            "*",
            F.spark_partition_id().alias("_rx_pid"),
            F.monotonically_increasing_id().alias("_rx_mid"),
        )
    )
    parts = tagged.groupBy("_rx_pid", *group_cols).agg(
        F.min("_rx_mid").alias("_rx_first"), F.count(F.lit(1)).alias("_rx_cnt")
    )
    spec = Window.partitionBy(*group_cols) if group_cols else Window
    before = spec.orderBy("_rx_pid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    parts = parts.withColumn(
        "_rx_base", F.coalesce(F.sum("_rx_cnt").over(before), F.lit(0)).cast("long")
    ).drop("_rx_cnt")
    joined = tagged.join(broadcast_if_small(parts), ["_rx_pid", *group_cols])
    return joined.withColumn(
        out, F.col("_rx_base") + F.col("_rx_mid") - F.col("_rx_first")
    ).drop("_rx_pid", "_rx_mid", "_rx_first", "_rx_base")
