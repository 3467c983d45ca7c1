"""What happens next in the same place, also where one place has a large share of all rows.

A join on "the first event at or after this one" needs the events of a key in order. A window over
the key would put a whole key in one task. Here the rows are dealt in order to balanced blocks; a
key may span several of them, and then the next event of the blocks behind is carried forward.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.operators.ordered import BLOCK
from tripflow.session import ensure_checkpoint_dir


def with_next_time(df: DataFrame, key: str, time: str, wanted: Column, out: str, blocks: int | None = None) -> DataFrame:
    """Add ``out``: the earliest ``time`` of a ``wanted`` row of the same ``key``, at or after the row's own.

    A wanted row finds itself. ``out`` is NULL where no such row follows, and for rows whose key or
    time is NULL. Repeated rows all stay.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    events = df.withColumn("_wanted", F.when(wanted, F.col(time)))
    # The checkpoint pins the block of each row, also when an executor is lost.
    ordered = events.repartitionByRange(n, key, time).withColumn(BLOCK, F.spark_partition_id()).checkpoint(eager=True)

    # Backwards in time, so that the frame grows row by row; rows of equal time are in it too.
    inside = F.min("_wanted").over(Window.partitionBy(BLOCK, key).orderBy(F.desc(time)))
    behind = Window.partitionBy(key).orderBy(F.desc(BLOCK)).rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        ordered.groupBy(key, BLOCK)
        .agg(F.min("_wanted").alias("_first"))
        .select(key, BLOCK, F.min("_first").over(behind).alias("_carried"))
        .where(F.col("_carried").isNotNull())
    )
    # Only a key that goes on in the next block has a row here: fewer rows than blocks.
    found = ordered.withColumn("_inside", inside).join(F.broadcast(carried), [key, BLOCK], "left")
    placed = F.col(key).isNotNull() & F.col(time).isNotNull()
    return found.select(*df.columns, F.when(placed, F.coalesce("_inside", "_carried")).alias(out))
