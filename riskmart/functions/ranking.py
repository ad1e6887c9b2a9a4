"""Positions of rows in a sorted order, computed without funnelling a group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskmart.sources.tables import materialise


def positions(df: DataFrame, group: str, order: str, name: str = "position") -> DataFrame:
    """1-based position of each row within ``group`` in ascending ``order`` (ties get distinct positions).

    The rows are range-partitioned by (group, order) and written once, so each
    partition holds a contiguous slice of the sorted order. Rows are numbered
    within their partition, each partition's count is added up over the
    partitions before it in the same group, and the offset is joined back:
    the counts table has at most one row per (group, partition), so it is
    broadcast, and no task ever sees more than one partition of rows.
    """
    sliced, _ = materialise(df.repartitionByRange(group, order).withColumn("_part", F.spark_partition_id()))
    within = Window.partitionBy(group, "_part").orderBy(order)
    local = sliced.withColumn("_local", F.row_number().over(within))
    counts = sliced.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(group, "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    joined = local.join(F.broadcast(offsets), [group, "_part"])
    return joined.withColumn(name, (F.col("_offset") + F.col("_local")).cast("int")).drop("_part", "_local", "_offset")
