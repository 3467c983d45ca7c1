"""Live jobs whose tables do not depend on how a topic is cut into micro-batches.

Nothing that arrives is forgotten when a window or a watermark closes: the jobs keep what they
need in tables below ``root``, and each micro-batch changes those tables by an amount that is the
same however often the batch is tried. A job that is stopped goes on from its checkpoint, and its
tables end up as those of one uninterrupted run. Micro-batches follow the order of arrival.

Each job takes a stream of messages (msg_offset, publish_time, value), reads what is there and
stops, or runs on with ``available_now=False``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripflow.functions.casts import to_money
from tripflow.operators.relational import first_per_key
from tripflow.plans.core import FACT_COLUMNS
from tripflow.plans.staging import staged_cab_columns
from tripflow.plans.upkeep import flag_known_zones, pickup_partition
from tripflow.session import fresh_dir
from tripflow.sinks.loads import SINK_PARTITION, null_safe_match, path_exists, read_sink, rewrite_touched_partitions
from tripflow.sources.tables import RawTables
from tripflow.streaming.arrival import _marked_sql, prior_max
from tripflow.streaming.decode import DECODED_TRIPS_SQL, TRIP_FIELDS, decode_probe, decode_trips, json_text_fields, typed_trip_field
from tripflow.streaming.jobs import SESSION_KEYS, SESSION_SCHEMA, file_messages, run_stream, trip_sessions_of

COUNT_KEYS = ("window_start", "test_data")
COUNTS = "window_start timestamp, window_end timestamp, test_data int, num_hits long"
LATE = "msg_offset long, window_start timestamp, test_data int"


def _run(messages: DataFrame, root: str, write: Callable[[DataFrame, int], None], available_now: bool):
    return run_stream(messages.writeStream.foreachBatch(write).option("checkpointLocation", f"{root}/_checkpoint"), available_now)


def _write_batch(rows: DataFrame, path: str, batch_id: int, *partition_by: str) -> None:
    """Write a micro-batch's rows to partitions of its own; trying again replaces them."""
    writer = rows.withColumn("batch_id", F.lit(batch_id).cast("int")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by, "batch_id").parquet(path)


def _read_batches(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


# --- counts per minute -------------------------------------------------------


def minute_counts(events: DataFrame) -> DataFrame:
    """Events with a time, by minute and key."""
    minute = F.date_trunc("minute", "event_timestamp")
    counts = events.where("event_timestamp is not null").groupBy(minute.alias("window_start"), "test_data").agg(F.count("*").alias("num_hits"))
    return counts.select("window_start", (F.col("window_start") + F.expr("interval 1 minute")).alias("window_end"), "test_data", "num_hits")


def add_counts(spark: SparkSession, target: str, counts: DataFrame, batch_id: int) -> None:
    """Add a micro-batch's counts to the table keyed by minute and key.

    Each row also keeps its count before the last batch that rewrote it. Only the last batch is
    ever tried again, and then starts from that count, so it is added once.
    """

    def summed(current: DataFrame | None, new: DataFrame) -> DataFrame:
        parts = new.withColumns({"hits_before": F.lit(0).cast("long"), "added": F.col("num_hits")})
        if current is not None:
            before = F.when(F.col("batch_id") == batch_id, F.col("hits_before")).otherwise(F.col("num_hits"))
            parts = parts.unionByName(current.withColumns({"hits_before": before, "added": F.lit(0).cast("long")}).drop("batch_id"))
        sums = parts.groupBy(SINK_PARTITION, "window_start", "window_end", "test_data").agg(F.sum("hits_before").alias("hits_before"), F.sum("added").alias("added"))
        return sums.select(SINK_PARTITION, "window_start", "window_end", "test_data", (F.col("hits_before") + F.col("added")).alias("num_hits"), "hits_before", F.lit(batch_id).alias("batch_id"))

    rewrite_touched_partitions(spark, target, counts, F.date_format("window_start", "'day' yyyy-MM-dd"), summed)


def counted_minutes(spark: SparkSession, root: str) -> DataFrame:
    """The count table of a job, as of its last micro-batch."""
    return read_sink(spark, f"{root}/counts", spark.createDataFrame([], COUNTS).schema).select("window_start", "window_end", "test_data", "num_hits")


def run_minute_counts(messages: DataFrame, root: str, available_now: bool = True):
    """Count test events by minute and key. Nothing is late: a count grows whenever an event arrives."""

    def write(batch: DataFrame, batch_id: int) -> None:
        add_counts(batch.sparkSession, f"{root}/counts", minute_counts(decode_probe(batch)), batch_id)

    return _run(messages, root, write, available_now)


def run_counts_with_late_events(messages: DataFrame, root: str, delay_seconds: float = 5.0, grace_seconds: float = 10.0, available_now: bool = True):
    """Count test events by minute and key, and write those that come too late to a table of their own.

    Each message is judged by the greatest event time that arrived before it, in its own
    micro-batch or an earlier one. It is late if it lies more than the delay and the grace
    period behind that time.
    """
    shift = round((delay_seconds + grace_seconds) * 1_000_000)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        newest = _read_batches(spark, f"{root}/newest", "newest long, batch_id int").where(F.col("batch_id") < batch_id)
        carried = newest.agg(F.max("newest")).first()[0]
        timed = prior_max(decode_probe(batch).where("event_timestamp is not null"), "event_timestamp")
        at = F.unix_micros("event_timestamp")
        late = F.coalesce(at <= F.greatest(F.unix_micros("prior_max"), F.lit(carried).cast("long")) - shift, F.lit(False))
        judged = timed.withColumn("late", late).persist()
        left_out = judged.where("late").select("msg_offset", F.date_trunc("minute", "event_timestamp").alias("window_start"), "test_data")
        _write_batch(left_out, f"{root}/late", batch_id)
        add_counts(spark, f"{root}/counts", minute_counts(judged.where("not late")), batch_id)
        _write_batch(judged.agg(F.max(at).alias("newest")), f"{root}/newest", batch_id)
        judged.unpersist()

    return _run(messages, root, write, available_now)


def live_counts_with_late_events(spark: SparkSession, data_dir: str, root: str | None = None, grace_seconds: float = 10.0) -> DataFrame:
    """Minute counts of the probe topic and its late messages, by one live job."""
    root = root or fresh_dir(spark, "counts_and_late")
    run_counts_with_late_events(file_messages(spark, data_dir, "probe_messages"), root, grace_seconds=grace_seconds)
    return counts_and_late_events(spark, root)


def counts_and_late_events(spark: SparkSession, root: str) -> DataFrame:
    """Both tables of the job in one; ``output`` says which a row is from."""
    counts = counted_minutes(spark, root).select(F.lit("counts").alias("output"), *COUNT_KEYS, "num_hits", F.lit(None).cast("long").alias("msg_offset"))
    late = _read_batches(spark, f"{root}/late", LATE)
    return counts.unionByName(late.select(F.lit("late").alias("output"), *COUNT_KEYS, F.lit(None).cast("long").alias("num_hits"), "msg_offset"))


# --- sessions ----------------------------------------------------------------


def run_trip_sessions(messages: DataFrame, root: str, available_now: bool = True):
    """Sessions of trips by location pair that any later trip may still start, extend or join.

    The sessions within each micro-batch are kept as parts. Where they touch written sessions,
    all of these give way to one, and its trips are counted from the parts that it spans.
    """
    part_schema = StructType([*SESSION_SCHEMA.fields, *StructType.fromDDL("batch_id int").fields])
    pair = list(SESSION_KEYS[:2])

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _write_batch(trip_sessions_of(decode_trips(batch), streaming=False), f"{root}/parts", batch_id)
        parts = _read_batches(spark, f"{root}/parts", part_schema)
        new = parts.where(F.col("batch_id") == batch_id).drop("batch_id")
        first, last = new.agg(F.min("session_start"), F.max("session_end")).first()
        if first is None:
            return
        near = written_sessions(spark, root).where((F.col("session_end") >= first) & (F.col("session_start") <= last))
        meets = (near["session_start"] <= new["session_end"]) & (new["session_start"] <= near["session_end"])
        replaced = near.join(new, null_safe_match(near, new, pair) & meets, "left_semi").persist()
        joined = joined_spans(new.union(replaced), pair).persist()
        earliest, latest = joined.agg(F.min("session_start"), F.max("session_end")).first()
        within = parts.where(F.col("session_start").between(earliest, latest)).select(*pair, F.col("session_start").alias("part_start"), "trip_streak")
        spanned = joined.join(within, pair).where("part_start between session_start and session_end")
        sessions = spanned.groupBy(*SESSION_KEYS, "session_end").agg(F.sum("trip_streak").alias("trip_streak"))
        gone = replaced.join(sessions, list(SESSION_KEYS), "left_anti")
        changes = sessions.withColumn("stands", F.lit(True)).unionByName(gone.withColumn("stands", F.lit(False)))
        rewrite_touched_partitions(spark, f"{root}/sessions", changes, F.date_format("session_start", "'day' yyyy-MM-dd"), _replace_sessions)
        replaced.unpersist()
        joined.unpersist()

    return _run(messages, root, write, available_now)


def joined_spans(sessions: DataFrame, keys: list[str]) -> DataFrame:
    """Spans of sessions that touch or overlap, by key. A pair has few sessions in a day, however many trips."""
    by_start = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    end_before = F.max("session_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    begins = sessions.withColumn("begins", F.coalesce(F.col("session_start") > end_before, F.lit(True)).cast("int"))
    numbered = begins.withColumn("span", F.sum("begins").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "span").agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end")).drop("span")


def _replace_sessions(current: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Sessions that have given way stay as marked rows, so that no day is left without a row to write."""
    return changes if current is None else current.join(changes, list(SESSION_KEYS), "left_anti").unionByName(changes)


def written_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The session table of the job, as of its last micro-batch."""
    schema = StructType([*SESSION_SCHEMA.fields, *StructType.fromDDL("stands boolean").fields])
    return read_sink(spark, f"{root}/sessions", schema).where("stands").drop("stands")


# --- trip fact ---------------------------------------------------------------


def message_trips(messages: DataFrame) -> DataFrame:
    """Messages with a vendor as raw green rows with typed codes and amounts; times stay text."""
    fields = json_text_fields("value", [name for name, _ in TRIP_FIELDS])
    typed = [typed_trip_field(F.nullif(F.col(f"_j.{name}"), F.lit("")), kind).alias(name) for name, kind in TRIP_FIELDS if kind != "timestamp"]
    texts = [F.coalesce("_j.lpep_pickup_datetime", F.lit("")).alias("pickup"), F.col("_j.lpep_dropoff_datetime").alias("dropoff")]
    return messages.withColumn("_j", fields).select("msg_offset", "publish_time", *texts, *typed).where("VendorID is not null")


def run_trip_fact(messages: DataFrame, zones: DataFrame, root: str, available_now: bool = True):
    """Turn trip messages into fact rows. The first message of a vendor and pickup text is the trip for ever.

    All first messages are kept, also those of trips that an unknown zone keeps out of the fact.
    A micro-batch is compared with those of its own pickup months.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first = first_per_key(message_trips(batch), ["VendorID", "pickup"], [F.col("publish_time"), F.col("msg_offset")])
        staged = first.select(F.lit("Green").alias("service_type"), "pickup", *staged_cab_columns("pickup", "dropoff", F.col("trip_type"), to_money("ehail_fee")))
        trips = flag_known_zones(staged, zones, "pickup").withColumn(SINK_PARTITION, pickup_partition()).persist()
        months = [row[0] for row in trips.select(SINK_PARTITION).distinct().collect()]
        known = _read_batches(spark, f"{root}/trips", f"vendorid long, pickup string, {SINK_PARTITION} string, batch_id int")
        known = known.where(F.col(SINK_PARTITION).isin(months) & (F.col("batch_id") < batch_id))
        _write_batch(trips.join(known.select("vendorid", "pickup"), ["vendorid", "pickup"], "left_anti"), f"{root}/trips", batch_id, SINK_PARTITION)
        trips.unpersist()

    return _run(messages, root, write, available_now)


def live_trip_fact(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The trip fact of the green trip topic, each trip once."""
    root = root or fresh_dir(spark, "live_fact")
    run_trip_fact(file_messages(spark, data_dir, "trip_messages"), RawTables(spark, data_dir).zones(), root)
    return spark.read.parquet(f"{root}/trips").where("in_fact").select(*FACT_COLUMNS)


# --- reference SQL (DuckDB) over the message tables, used to test the jobs ----

LIVE_COUNTS_WITH_LATE_EVENTS_SQL = f"""
WITH judged AS (SELECT *, date_trunc('minute', event_timestamp) AS window_start FROM ({_marked_sql(15)}) WHERE event_timestamp IS NOT NULL)
SELECT 'counts' AS output, window_start, test_data, count(*) AS num_hits, CAST(NULL AS BIGINT) AS msg_offset FROM judged WHERE NOT late GROUP BY ALL
UNION ALL
SELECT 'late', window_start, test_data, NULL, msg_offset FROM judged WHERE late
"""

LIVE_TRIP_FACT_SQL = f"""
WITH texts AS (SELECT msg_offset, CASE WHEN json_valid(value) THEN json_extract_string(value, '$.lpep_pickup_datetime') END AS pickup FROM trip_messages),
trips AS (
    SELECT t.* REPLACE (nullif(store_and_fwd_flag, '') AS store_and_fwd_flag), coalesce(x.pickup, '') AS pickup,
           row_number() OVER (PARTITION BY VendorID, coalesce(x.pickup, '') ORDER BY publish_time, t.msg_offset) AS place
    FROM ({DECODED_TRIPS_SQL}) AS t JOIN texts AS x USING (msg_offset) WHERE VendorID IS NOT NULL
)
SELECT md5(VendorID || '-' || t.pickup) AS tripid, VendorID AS vendorid, 'Green' AS service_type, RatecodeID AS ratecodeid,
       PULocationID AS pickup_locationid, p.borough AS pickup_borough, p.zone AS pickup_zone,
       DOLocationID AS dropoff_locationid, d.borough AS dropoff_borough, d.zone AS dropoff_zone,
       lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, trip_type,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount, coalesce(payment_type, 0) AS payment_type,
       CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' ELSE 'EMPTY' END AS payment_type_description
FROM trips AS t
JOIN zones AS p ON p.locationid = t.PULocationID AND p.borough <> 'Unknown'
JOIN zones AS d ON d.locationid = t.DOLocationID AND d.borough <> 'Unknown'
WHERE t.place = 1
"""
