"""Load patterns: keyed insert, cursor-incremental append, merge by key,
snapshot history and additive schema evolution.

Targets are Parquet datasets at paths under a shared folder. Parquet has no
transactions, so each pattern is single-writer: a merge writes the new
version of the table to a staging path first and then replaces the target
from it.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tripflow.operators.ordered import with_neighbors
from tripflow.operators.relational import first_per_key


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if path_exists(spark, path) else None


def null_safe_match(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    cond = None
    for c in columns:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


# --- keyed insert ----------------------------------------------------------


@dataclass
class InsertReport:
    offered: int
    inserted: int

    @property
    def rejected(self) -> int:
        return self.offered - self.inserted


def insert_new_keys(
    spark: SparkSession, path: str, offered: DataFrame, key: str, order: Sequence[Column]
) -> InsertReport:
    """Insert rows whose ``key`` is not in the table yet; reject the others.

    Within the offered rows the first by ``order`` wins a key. The table is
    created on first use, and its key is recorded in ``_primary_key`` beside
    the data. New rows go to a staging path first, so the insert and the
    reported counts come from the same rows.
    """
    existing = read_if_exists(spark, path)
    candidates = first_per_key(offered.where(F.col(key).isNotNull()), [key], order)
    if existing is not None:
        keys = existing.select(F.col(key).alias("_existing_key"))
        candidates = candidates.join(keys, F.col(key) == F.col("_existing_key"), "left_anti")
    staging = f"{path}_staging/{uuid.uuid4().hex}"
    candidates.write.mode("overwrite").parquet(staging)
    new_rows = spark.read.parquet(staging)
    new_rows.write.mode("append").parquet(path)
    if existing is None:
        spark.createDataFrame([(key,)], "primary_key string").write.mode("overwrite").text(
            f"{path}_primary_key"
        )
    return InsertReport(offered=offered.count(), inserted=new_rows.count())


# --- cursor-incremental load -----------------------------------------------


@dataclass
class CursorLoad:
    """Append rows newer than a stored cursor; the cursor state lives in its own table.

    A row is loaded when its cursor is at or after the stored value ``last``,
    unless an identical row (on ``data_columns``) was already loaded with
    cursor ``last``; identical rows within one run load once. After each run
    ``last`` becomes the greatest loaded cursor. On start the target's own
    greatest cursor wins over the state table, so a crash between the data
    write and the state write loses nothing and repeats nothing.
    """

    target: str
    state: str
    cursor: str
    data_columns: Sequence[str]
    initial_value: str

    def last(self, spark: SparkSession) -> DataFrame:
        """One-row DataFrame with the current cursor value ``_last``.

        The state table gives a lower bound; the target is only scanned for
        rows at or after it, a filter that Parquet statistics push down, so
        the check does not grow with the history already loaded.
        """
        start = spark.createDataFrame([(self.initial_value,)], "v string").select(
            F.to_timestamp("v").alias("_last")
        )
        state = read_if_exists(spark, self.state)
        if state is not None:
            start = start.unionByName(state.select(F.col("last_value").alias("_last")))
        floor = start.agg(F.max("_last").alias("_last"))
        target = read_if_exists(spark, self.target)
        if target is None:
            return floor
        # ``floor`` is a one-row aggregate.
        newer = target.join(F.broadcast(floor), F.col(self.cursor) >= F.col("_last"), "left_semi")
        return floor.unionByName(newer.select(F.col(self.cursor).alias("_last"))).agg(
            F.max("_last").alias("_last")
        )

    def run(self, spark: SparkSession, batch: DataFrame) -> int:
        """Load one run's rows; returns the number of rows appended."""
        last = F.broadcast(self.last(spark))  # one row
        fresh = (
            batch.where(F.col(self.cursor).isNotNull())
            .join(last, F.col(self.cursor) >= F.col("_last"), "inner")
            .drop("_last")
            .dropDuplicates(list(self.data_columns))
        )
        target = read_if_exists(spark, self.target)
        if target is not None:
            at_last = target.join(last, F.col(self.cursor) == F.col("_last"), "inner").select(
                *self.data_columns
            )
            fresh = fresh.join(at_last, null_safe_match(fresh, at_last, self.data_columns), "left_anti")
        # Write the run to a staging path first: the append and the new cursor
        # then come from the same rows.
        staging = f"{self.target}_staging/{uuid.uuid4().hex}"
        fresh.write.mode("overwrite").parquet(staging)
        loaded = spark.read.parquet(staging)
        n = loaded.count()
        if n:
            loaded.write.mode("append").parquet(self.target)
            loaded.agg(F.max(self.cursor).alias("last_value")).withColumn(
                "updated_at", F.current_timestamp()
            ).write.mode("append").parquet(self.state)
        return n

    def run_backlog(self, spark: SparkSession, rows: DataFrame, run: str) -> int:
        """Load many runs in one pass, with the same result as one after another in order of ``run``.

        The cursor before a run is the greatest of the stored one and of all earlier runs' rows.
        A row that is served again never lies beyond the cursor, so it can only be loaded in
        the first run that serves it. The state table gets a row for each run.
        """
        last = self.last(spark)
        timed = rows.where(F.col(self.cursor).isNotNull())
        tops = timed.groupBy(run).agg(F.max(self.cursor).alias("_top"))
        start = last.select(F.lit(None).cast(rows.schema[run].dataType).alias(run), F.col("_last").alias("_top"))
        # One row for each run and one for the stored cursor, which comes first.
        earlier = Window.orderBy(F.col(run).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
        cursors = tops.unionByName(start).withColumn("_before", F.max("_top").over(earlier)).where(F.col(run).isNotNull())
        served = timed.groupBy(*self.data_columns, self.cursor).agg(F.min(run).alias(run))
        fresh = served.join(F.broadcast(cursors), run).where(F.col(self.cursor) >= F.col("_before")).select(*rows.columns)
        target = read_if_exists(spark, self.target)
        if target is not None:
            at_last = target.join(F.broadcast(last), F.col(self.cursor) == F.col("_last")).select(*self.data_columns)
            fresh = fresh.join(at_last, null_safe_match(fresh, at_last, self.data_columns), "left_anti")
        staging = f"{self.target}_staging/{uuid.uuid4().hex}"
        fresh.write.parquet(staging)
        states = cursors.select(F.greatest("_before", "_top").alias("last_value"), F.current_timestamp().alias("updated_at")).persist()
        states.count()  # before the target changes, from which the stored cursor is read
        loaded = spark.read.schema(fresh.schema).parquet(staging)
        n = loaded.count()
        if n:
            loaded.write.mode("append").parquet(self.target)
            states.write.mode("append").parquet(self.state)
        states.unpersist()
        return n


# --- merge by key ----------------------------------------------------------


def latest_per_key(df: DataFrame, key: str, version: str, tiebreak: Sequence[str] = ()) -> DataFrame:
    """The row with the greatest ``version`` per key (exact repeats collapse)."""
    order = [F.col(version).desc()] + [F.col(c).asc_nulls_first() for c in tiebreak]
    return first_per_key(df, [key], order)


SINK_PARTITION = "sink_partition"


def _replacement_note(spark: SparkSession, target: str):
    """The file system and path of the note that names an unfinished replacement."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{target}_replacing")
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def _note_replacement(spark: SparkSession, target: str, staging: str) -> None:
    fs, path = _replacement_note(spark, target)
    out = fs.create(path, True)
    out.writeUTF(staging)
    out.close()


def _put_in_place(spark: SparkSession, target: str, staging: str) -> None:
    (
        spark.read.parquet(staging)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(SINK_PARTITION)
        .parquet(target)
    )


def finish_replacement(spark: SparkSession, target: str) -> None:
    """Put partitions in place that an interrupted run had written but not yet moved."""
    fs, path = _replacement_note(spark, target)
    if not fs.exists(path) or not fs.getFileStatus(path).getLen():
        return
    note = fs.open(path)
    staging = note.readUTF()
    note.close()
    if staging:
        _put_in_place(spark, target, staging)
        _note_replacement(spark, target, "")


def rewrite_touched_partitions(
    spark: SparkSession,
    target: str,
    incoming: DataFrame,
    partition: Column,
    combine: Callable[[DataFrame | None, DataFrame], DataFrame],
) -> None:
    """Rewrite only the partitions of ``target`` that ``incoming`` touches.

    ``partition`` gives each row's partition value. The values touched by
    ``incoming`` (one per partition, a short list) select the current rows
    to read; ``combine(current, incoming)`` builds their new content, which
    is written to a staging path and then put in place with dynamic partition
    overwrite. Partitions not touched are neither read nor rewritten.

    Spark removes a partition's old files before it moves the new ones in. The
    staging path is therefore noted beside the table until that is done, and the
    next call first finishes what an interrupted one left.
    """
    finish_replacement(spark, target)
    inc = incoming.withColumn(SINK_PARTITION, partition)
    # One value per partition the incoming rows touch (days or key buckets).
    touched = [r[0] for r in inc.select(SINK_PARTITION).distinct().collect()]
    if not touched:
        return
    current = read_if_exists(spark, target)
    if current is not None:
        values = [v for v in touched if v is not None]
        keep = F.col(SINK_PARTITION).isin(*values) if values else F.lit(False)
        if len(values) < len(touched):
            keep = keep | F.col(SINK_PARTITION).isNull()
        current = current.where(keep)
    merged = combine(current, inc)
    if current is None:
        # First write: nothing is read from the target, so write it directly.
        merged.write.mode("overwrite").partitionBy(SINK_PARTITION).parquet(target)
        return
    staging = f"{target}_staging/{uuid.uuid4().hex}"
    merged.write.mode("overwrite").partitionBy(SINK_PARTITION).parquet(staging)
    _note_replacement(spark, target, staging)
    _put_in_place(spark, target, staging)
    _note_replacement(spark, target, "")


def read_sink(spark: SparkSession, target: str, schema: StructType | None = None) -> DataFrame:
    """A table written by :func:`rewrite_touched_partitions`, without its partition column.

    A table that was never written reads as empty with ``schema`` when given.
    """
    if schema is not None and not path_exists(spark, target):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(target).drop(SINK_PARTITION)


def key_bucket(key: str, buckets: int) -> Column:
    """A stable hash bucket of ``key``, for partitioning a table merged by key."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def merge_by_key(
    spark: SparkSession,
    target: str,
    incoming: DataFrame,
    key: str,
    version: str,
    tiebreak: Sequence[str] = (),
    buckets: int = 64,
) -> DataFrame:
    """Replace rows of the keys in ``incoming`` and insert the others.

    The table is partitioned by a hash bucket of the key, and only the
    buckets holding incoming keys are rewritten (through a staging path,
    since a Parquet dataset cannot be overwritten while read).
    """

    def combine(current: DataFrame | None, inc: DataFrame) -> DataFrame:
        both = inc if current is None else current.unionByName(inc)
        return latest_per_key(both, key, version, tiebreak)

    rewrite_touched_partitions(spark, target, incoming, key_bucket(key, buckets), combine)
    return read_sink(spark, target, incoming.schema)


def upsert_by_key(spark: SparkSession, target: str, incoming: DataFrame, keys: Sequence[str], partition: Column) -> None:
    """Replace rows sharing ``keys`` with ``incoming`` and add the rest, per touched partition.

    Replaying the same rows gives the same table.
    """

    def combine(current: DataFrame | None, inc: DataFrame) -> DataFrame:
        fresh = inc.dropDuplicates(list(keys))
        if current is None:
            return fresh
        kept = current.join(fresh.select(*keys), null_safe_match(current, fresh, keys), "left_anti")
        return kept.unionByName(fresh)

    rewrite_touched_partitions(spark, target, incoming, partition, combine)


# --- snapshot history ------------------------------------------------------


def snapshot_versions(
    df: DataFrame, key: str, ts: str, tracked: Sequence[str], blocks: int | None = None
) -> DataFrame:
    """Version rows per key: a row starts a version when a tracked value changes.

    Exact repeats are dropped first (a map-side combined aggregate). Each
    remaining row is compared with the previous row of its key in time order
    (NULL equals NULL, lists compare element by element), and ``valid_to`` is
    the next version's start. Neighbours come from
    :func:`tripflow.operators.ordered.with_neighbors`, so a key with a very
    long history is spread over several tasks instead of one.
    """
    order = [ts, *tracked]
    distinct = df.select(key, ts, *tracked).dropDuplicates([key, ts, *tracked])
    nb = with_neighbors(distinct, key, order, list(tracked), blocks)
    same = None
    for c in tracked:
        term = F.col(c).eqNullSafe(F.col(f"prev_{c}"))
        same = term if same is None else same & term
    versions = nb.where(~F.col("has_prev") | ~same).select(key, ts, *tracked)
    bounded = with_neighbors(versions, key, order, [ts], blocks)
    return bounded.select(
        key,
        F.col(ts).alias("valid_from"),
        F.col(f"next_{ts}").alias("valid_to"),
        *tracked,
    )


def append_snapshot(
    spark: SparkSession,
    target: str,
    load: DataFrame,
    key: str,
    ts: str,
    tracked: Sequence[str],
    buckets: int = 64,
) -> DataFrame:
    """Append one load to a snapshot history, closing the versions it supersedes.

    The history (``key``, ``valid_from``, ``valid_to``, tracked columns) is
    partitioned by a hash bucket of the key; only buckets holding keys of the
    load are rewritten. The distinct loaded rows are kept beside it, in
    ``<target>_rows`` with the same buckets, so a load that arrives late still
    gives the versions that all rows together have.
    """
    bucket = key_bucket(key, buckets)
    rows = load.select(key, ts, *tracked)

    def with_earlier(current: DataFrame | None, inc: DataFrame) -> DataFrame:
        return (inc if current is None else current.unionByName(inc)).dropDuplicates([key, ts, *tracked])

    def versions(_current: DataFrame | None, inc: DataFrame) -> DataFrame:
        touched = inc.select(SINK_PARTITION).distinct()
        known = spark.read.parquet(f"{target}_rows").join(touched, SINK_PARTITION, "left_semi")
        return snapshot_versions(known, key, ts, tracked).withColumn(SINK_PARTITION, bucket)

    rewrite_touched_partitions(spark, f"{target}_rows", rows, bucket, with_earlier)
    rewrite_touched_partitions(spark, target, rows, bucket, versions)
    bounds = [StructField(name, rows.schema[ts].dataType) for name in ("valid_from", "valid_to")]
    return read_sink(spark, target, StructType([rows.schema[key], *bounds, *(rows.schema[c] for c in tracked)]))


# --- schema evolution ------------------------------------------------------


def append_evolving(df: DataFrame, path: str) -> DataFrame:
    """Append ``df`` to a Parquet dataset whose schema may lack some of its columns.

    New columns are added to the table's schema; earlier files are not
    rewritten and read the new columns as NULL.
    """
    spark = df.sparkSession
    df.write.mode("append").parquet(path)
    return spark.read.option("mergeSchema", "true").parquet(path)
