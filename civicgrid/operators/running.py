"""Ranks and running totals within groups, for groups of any size.

A window over a group runs in one task. Here the rows are dealt into ranges of
(group, order) instead, so that a large group spans many tasks. Each range
adds up its own rows and starts from the totals of the ranges before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicgrid.session import write_table


def with_running_total(df: DataFrame, group: str, order: list[Column], value: str, rank: str, total: str) -> DataFrame:
    """``df`` with each row's ``rank`` from 1 within its ``group``, and the ``total`` of ``value`` up to it.

    NULL is a group like any other, and NULL values add nothing. ``order``
    has to tell all rows of a group apart.
    """
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Written, as the bounds of the ranges would differ if they were sampled again.
    dealt = write_table(df.repartitionByRange(ranges, F.col(group), *order).withColumn("__range", F.spark_partition_id()), "running-ranges")
    sums = dealt.groupBy(group, "__range").agg(F.count("*").alias("__rows"), F.sum(value).alias("__sum"))
    earlier = Window.partitionBy(group).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(
        F.col(group).alias("__group"),
        F.col("__range").alias("__of"),
        F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__rows_before"),
        F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__sum_before"),
    )
    placed = dealt.join(before, dealt[group].eqNullSafe(F.col("__group")) & (F.col("__range") == F.col("__of")))
    own = Window.partitionBy(group, "__range").orderBy(*order)
    running = F.coalesce(F.sum(value).over(own.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0))
    return placed.select(
        *df.columns,
        (F.col("__rows_before") + F.row_number().over(own)).cast("int").alias(rank),
        (F.col("__sum_before") + running).alias(total),
    )
