"""Running sums in the order of a column, worked out in many tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage


def running_sums(df: DataFrame, group: str, order: str, columns: Sequence[str]) -> DataFrame:
    """``df`` with each of ``columns`` replaced by its sum over the group's rows up to this one.

    Rows are sorted into ranges. Each range sums up its own rows and adds the
    totals of the ranges before it, of which there is one row a range and group.
    ``order`` must be unique in its group.
    """
    ranged = cut_lineage(df.repartitionByRange(group, order).withColumn("range", F.spark_partition_id()))
    earlier = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(group, "range").agg(*(F.sum(c).alias(c) for c in columns))
    totals = totals.select(group, "range", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in columns))
    within = Window.partitionBy(group, "range").orderBy(order)
    summed = {c: F.col(f"{c}_before") + F.sum(c).over(within) for c in columns}
    return ranged.join(totals, [group, "range"]).withColumns(summed).select(*df.columns)
