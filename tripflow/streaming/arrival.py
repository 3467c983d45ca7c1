"""Late-event handling when messages arrive one at a time.

Before each message the watermark is the greatest event time of all
earlier arrivals minus a delay. A message whose event time is at or before
that watermark is late. This module computes the watermark of every message
from the arrival log as a distributed prefix maximum:

1. Range-partition the log on the arrival order (publish_time, msg_offset)
   into blocks of similar size and pin the block ids with a reliable
   checkpoint in the shared checkpoint folder.
2. Take the maximum event time of each block (one row per block) and its
   running maximum over earlier blocks; the block table is tiny.
3. Inside each block take the running maximum over earlier rows with a
   window partitioned by block, so no task holds more than one block.

Late events can then be dropped and counted (``drop_late``), sent to a side
output (``late_side_output``), or still accepted within a grace period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.session import ensure_checkpoint_dir, fresh_dir
from tripflow.sources.tables import table_path
from tripflow.streaming.decode import DECODED_PROBE_SQL, decode_probe

ARRIVAL_ORDER = ("publish_time", "msg_offset")


def prior_max(
    df: DataFrame, value: str, order=ARRIVAL_ORDER, blocks: int | None = None, out: str = "prior_max"
) -> DataFrame:
    """Add ``out``: the greatest non-NULL ``value`` over all rows earlier in ``order``."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocked = (
        df.repartitionByRange(n, *order)
        .withColumn("_block", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    per_block = blocked.groupBy("_block").agg(F.max(value).alias("_block_max"))
    earlier_blocks = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    block_prefix = per_block.select(
        "_block", F.max("_block_max").over(earlier_blocks).alias("_before_block")
    )
    earlier_rows = (
        Window.partitionBy("_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    )
    within = blocked.withColumn("_in_block", F.max(value).over(earlier_rows))
    return (
        # One row per block: bounded by the block count, not the data.
        within.join(F.broadcast(block_prefix), "_block", "inner")
        .withColumn(out, F.greatest("_before_block", "_in_block"))
        .drop("_block", "_before_block", "_in_block")
    )


def with_watermark(events: DataFrame, delay_seconds: float, grace_seconds: float = 0.0, blocks: int | None = None) -> DataFrame:
    """Add ``watermark`` (prior max event time minus delay and grace) and ``late``."""
    marked = prior_max(events, "event_timestamp", blocks=blocks)
    shift = int(round((delay_seconds + grace_seconds) * 1_000_000))
    wm = F.timestamp_micros(F.unix_micros("prior_max") - F.lit(shift))
    return marked.withColumn("watermark", wm).withColumn(
        "late",
        F.col("event_timestamp").isNotNull()
        & F.col("watermark").isNotNull()
        & (F.col("event_timestamp") <= F.col("watermark")),
    )


def drop_late_counts(marked: DataFrame) -> DataFrame:
    """One-minute counts per key of accepted events, with how many were dropped as late."""
    return (
        marked.where(F.col("event_timestamp").isNotNull())
        .groupBy(F.date_trunc("minute", "event_timestamp").alias("window_start"), "test_data")
        .agg(
            F.count_if(~F.col("late")).alias("num_hits"),
            F.count_if(F.col("late")).alias("dropped"),
        )
    )


def late_side_output(marked: DataFrame) -> DataFrame:
    """The late messages with the watermark at their arrival."""
    return marked.where("late").select("msg_offset", "test_data", "event_timestamp", "watermark")


def accepted_counts(marked: DataFrame) -> DataFrame:
    """One-minute counts per key of accepted (not late) events."""
    return (
        marked.where(F.col("event_timestamp").isNotNull() & ~F.col("late"))
        .groupBy(F.date_trunc("minute", "event_timestamp").alias("window_start"), "test_data")
        .agg(F.count(F.lit(1)).alias("num_hits"))
    )


def _probe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_probe(spark.read.parquet(table_path(data_dir, "probe_messages")))


def late_event_drop_count(spark: SparkSession, data_dir: str, delay_seconds: float = 5.0) -> DataFrame:
    return drop_late_counts(with_watermark(_probe_events(spark, data_dir), delay_seconds))


def late_event_side_output(
    spark: SparkSession, data_dir: str, delay_seconds: float = 5.0, root: str | None = None
) -> DataFrame:
    """The late messages; one-minute counts of all others are written to ``counts`` under ``root``."""
    marked = with_watermark(_probe_events(spark, data_dir), delay_seconds)
    root = root or fresh_dir(spark, "late_side_output")
    accepted_counts(marked).write.mode("overwrite").parquet(f"{root}/counts")
    return late_side_output(marked)


def late_event_grace_counts(
    spark: SparkSession, data_dir: str, delay_seconds: float = 5.0, grace_seconds: float = 10.0
) -> DataFrame:
    return accepted_counts(with_watermark(_probe_events(spark, data_dir), delay_seconds, grace_seconds))


# --- reference SQL (DuckDB) over the message table, used to test the jobs ----


def _marked_sql(shift_seconds: int) -> str:
    return f"""
    SELECT *, prior_max - INTERVAL {shift_seconds} SECOND AS watermark,
           coalesce(event_timestamp <= prior_max - INTERVAL {shift_seconds} SECOND, false) AS late
    FROM (
        SELECT *, max(event_timestamp) OVER (ORDER BY publish_time, msg_offset
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
        FROM ({DECODED_PROBE_SQL}) AS e
    ) AS m"""


LATE_EVENT_DROP_COUNT_SQL = f"""
SELECT date_trunc('minute', event_timestamp) AS window_start, test_data,
       count(*) FILTER (WHERE NOT late) AS num_hits, count(*) FILTER (WHERE late) AS dropped
FROM ({_marked_sql(5)}) AS w
WHERE event_timestamp IS NOT NULL
GROUP BY 1, 2
"""

LATE_EVENT_SIDE_OUTPUT_SQL = f"""
SELECT msg_offset, test_data, event_timestamp, watermark FROM ({_marked_sql(5)}) AS w WHERE late
"""

LATE_EVENT_GRACE_COUNTS_SQL = f"""
SELECT date_trunc('minute', event_timestamp) AS window_start, test_data, count(*) AS num_hits
FROM ({_marked_sql(15)}) AS w
WHERE event_timestamp IS NOT NULL AND NOT late
GROUP BY 1, 2
"""
