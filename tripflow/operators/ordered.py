"""Neighbouring rows in key order without putting a whole key in one task.

``Window.partitionBy(key)`` sends every row of a key to one task, so a key
holding a large share of the rows becomes one huge task. Here rows are
range-partitioned on (key, order) into balanced blocks; a key may then span
several blocks. Previous and next rows are found inside each block with a
window over (block, key), and the rows at block edges take their neighbour
from a small table holding the first and last row of every block.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.session import ensure_checkpoint_dir

BLOCK = "_block"


def with_neighbors(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    cols: Sequence[str],
    blocks: int | None = None,
    keep_block: bool = False,
    with_next: bool = True,
) -> DataFrame:
    """Add ``prev_<c>`` and ``next_<c>`` for each ``c`` in ``cols``, plus
    ``has_prev`` and ``has_next``: the values of the previous and next row of
    the same ``key`` in ``order`` (which must be unique within a key).

    Block ids are pinned with a reliable checkpoint, so a lost executor
    recomputes the same blocks; ``keep_block`` keeps them as ``_block``, and
    ``with_next=False`` leaves out the next-row columns.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, key, *order).withColumn(BLOCK, F.spark_partition_id()).checkpoint(eager=True)
    )
    row = F.struct(F.col(key).alias("k"), *[F.col(o).alias(f"o_{i}") for i, o in enumerate(order)],
                   *[F.col(c).alias(f"v_{i}") for i, c in enumerate(cols)])
    edges = ranged.groupBy(BLOCK).agg(F.min(row).alias("_first"), F.max(row).alias("_last"))
    before = Window.orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy(BLOCK).rowsBetween(1, Window.unboundedFollowing)
    edges = edges.select(
        BLOCK,
        F.last("_last", ignorenulls=True).over(before).alias("_edge_prev"),
        F.first("_first", ignorenulls=True).over(after).alias("_edge_next"),
    )
    w = Window.partitionBy(BLOCK, key).orderBy(*order)
    following = (
        [F.lead(F.lit(True)).over(w).alias("_in_next")]
        + [F.lead(c).over(w).alias(f"_lead_{i}") for i, c in enumerate(cols)]
        if with_next
        else []
    )
    marked = ranged.select(
        "*",
        F.lag(F.lit(True)).over(w).alias("_in_prev"),
        *[F.lag(c).over(w).alias(f"_lag_{i}") for i, c in enumerate(cols)],
        *following,
    ).join(F.broadcast(edges), BLOCK, "left")  # one row per block
    edge_prev = F.col("_in_prev").isNull() & (F.col("_edge_prev.k") == F.col(key))
    previous = [
        (F.col("_in_prev").isNotNull() | F.coalesce(edge_prev, F.lit(False))).alias("has_prev"),
        *[
            F.when(F.col("_in_prev").isNotNull(), F.col(f"_lag_{i}"))
            .when(edge_prev, F.col(f"_edge_prev.v_{i}"))
            .alias(f"prev_{c}")
            for i, c in enumerate(cols)
        ],
    ]
    nxt = []
    if with_next:
        edge_next = F.col("_in_next").isNull() & (F.col("_edge_next.k") == F.col(key))
        nxt = [
            (F.col("_in_next").isNotNull() | F.coalesce(edge_next, F.lit(False))).alias("has_next"),
            *[
                F.when(F.col("_in_next").isNotNull(), F.col(f"_lead_{i}"))
                .when(edge_next, F.col(f"_edge_next.v_{i}"))
                .alias(f"next_{c}")
                for i, c in enumerate(cols)
            ],
        ]
    return marked.select(*df.columns, *([BLOCK] if keep_block else []), *previous, *nxt)


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_seconds: int,
    tiebreak: str | None = None,
    blocks: int | None = None,
) -> DataFrame:
    """Sessions per key: events at most ``gap_seconds`` apart share a session.

    Returns the key columns, ``session_start`` (first event), ``session_end``
    (last event plus the gap) and ``events``. A row starts a session when it
    has no earlier row of its key or the gap to the previous one is larger
    than ``gap_seconds``. Session numbers are running counts of those starts:
    inside each block, plus the starts of the key in earlier blocks (a small
    table with one row per block and key). The final count is a plain
    aggregation, so neither a frequent key nor a long session is held in one
    task. ``tiebreak`` orders events with equal times (equal times never
    start a session, so without one any order of them gives the same result).
    """
    tiebreak = tiebreak or time_col
    keyed = df.select(F.struct(*keys).alias("_key"), *dict.fromkeys([time_col, tiebreak]))
    nb = with_neighbors(keyed, "_key", [time_col, tiebreak], [time_col], blocks, keep_block=True, with_next=False)
    gap_us = int(gap_seconds) * 1_000_000
    starts = ~F.col("has_prev") | (
        F.unix_micros(time_col) - F.unix_micros(f"prev_{time_col}") > F.lit(gap_us)
    )
    flagged = nb.withColumn("_new", starts.cast("long"))
    running = Window.partitionBy(BLOCK, "_key").orderBy(time_col, tiebreak).rowsBetween(
        Window.unboundedPreceding, 0
    )
    local = flagged.withColumn("_local", F.sum("_new").over(running))
    earlier = Window.partitionBy("_key").orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        flagged.groupBy(BLOCK, "_key")
        .agg(F.sum("_new").alias("_starts"))
        .select(BLOCK, "_key", F.coalesce(F.sum("_starts").over(earlier), F.lit(0)).alias("_offset"))
    )
    numbered = local.join(offsets, [BLOCK, "_key"], "inner").withColumn(
        "_session", F.col("_local") + F.col("_offset")
    )
    sessions = numbered.groupBy("_key", "_session").agg(
        F.min(time_col).alias("session_start"),
        F.max(time_col).alias("_last"),
        F.count(F.lit(1)).alias("events"),
    )
    return sessions.select(
        *[F.col(f"_key.{k}").alias(k) for k in keys],
        "session_start",
        F.timestamp_micros(F.unix_micros("_last") + F.lit(gap_us)).alias("session_end"),
        "events",
    )
