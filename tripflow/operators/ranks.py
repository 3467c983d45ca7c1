"""Exact percentiles of groups that no single task could hold.

``F.percentile`` keeps a count for every distinct value of a group in one task. Here the values
are put in order across all tasks, in blocks, and only counted at first. The counts tell which
blocks hold the wanted ranks; only those few are looked into.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.operators.ordered import BLOCK
from tripflow.session import ensure_checkpoint_dir


def exact_percentile(df: DataFrame, groups: Sequence[str], value: str, fraction: float, out: str, blocks: int | None = None) -> DataFrame:
    """The columns ``groups`` and ``out``: the continuous percentile of each group's values.

    Equal to ``F.percentile``: the value at 0-based position fraction * (n - 1) of the n sorted
    values, interpolated between its neighbours. NULL values do not count, and a group without
    others has no row; NULL is a group key like any other.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    values = df.where(F.col(value).isNotNull()).select(F.struct(*groups).alias("_group"), F.col(value).cast("double").alias("_value"))
    # The checkpoint pins the block of each row, also when an executor is lost.
    ordered = values.repartitionByRange(n, "_group", "_value").withColumn(BLOCK, F.spark_partition_id()).checkpoint(eager=True)

    group = Window.partitionBy("_group")
    counts = ordered.groupBy("_group", BLOCK).agg(F.count("*").alias("_rows"))
    position = F.lit(fraction) * (F.sum("_rows").over(group) - 1)
    before = F.sum("_rows").over(group.orderBy(BLOCK)) - F.col("_rows")
    placed = counts.select("_group", BLOCK, "_rows", before.alias("_before"), position.alias("_position"))
    lower, upper = F.floor("_position"), F.ceil("_position")
    wanted = placed.where((F.col("_before") <= upper) & (F.col("_before") + F.col("_rows") > lower)).drop("_rows")

    rank = F.col("_before") + F.row_number().over(Window.partitionBy("_group", BLOCK).orderBy("_value")) - 1
    around = ordered.join(wanted, ["_group", BLOCK]).withColumn("_rank", rank).where((F.col("_rank") == lower) | (F.col("_rank") == upper))
    ends = around.groupBy("_group", "_position").agg(F.min("_value").alias("_low"), F.max("_value").alias("_high"))
    between = (upper - F.col("_position")) * F.col("_low") + (F.col("_position") - lower) * F.col("_high")
    return ends.select("_group.*", F.when(lower == upper, F.col("_low")).otherwise(between).alias(out))
