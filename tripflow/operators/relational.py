"""Relational building blocks: bounded broadcast joins, first-row-per-key,
top-k per group, and unions of conformed sources."""

from __future__ import annotations

from functools import reduce
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A lookup side is marked for broadcast only when its estimated size is below this
# bound; beyond it Spark chooses the join.
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024
BYTE_LIMIT_CONF = "spark.tripflow.broadcast.maxBytes"


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` (file sizes for scans; an upper
    bound through filters and projections)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def bounded_broadcast(df: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when the optimizer's estimate proves it small.

    No job runs for this. A side without such a proof is left as it is, and adaptive
    execution picks the join from the sizes it meets. The bound defaults to the session
    setting ``spark.tripflow.broadcast.maxBytes``.
    """
    if max_bytes is None:
        max_bytes = int(df.sparkSession.conf.get(BYTE_LIMIT_CONF, str(BROADCAST_BYTE_LIMIT)))
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the least by ``order``.

    ``row_number() = 1`` is planned as a window group limit, which keeps only
    the best row per key inside each input partition before the shuffle, so
    a key that holds a large share of the rows does not flood one task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def top_n_per_group(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Rows at positions 1..n of ``order`` within each group, numbered in ``rank_col``."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def union_tagged(parts: Iterable[tuple[DataFrame, str]], tag_col: str) -> DataFrame:
    """Union conformed DataFrames by name, tagging each row with its origin."""
    tagged = [df.withColumn(tag_col, F.lit(tag)) for df, tag in parts]
    return reduce(lambda a, b: a.unionByName(b), tagged)
