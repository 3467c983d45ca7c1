"""Session settings shared by every job.

All time arithmetic in this library assumes the session time zone is UTC:
raw trip times are zone-less text that the project defines as UTC.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

UTC_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC and adaptive execution; safe on a session handed in."""
    for key, value in UTC_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str | None = "local[*]", app: str = "tripflow", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the library's settings plus ``conf``.

    ``master=None`` leaves the master to ``spark-submit`` or the cluster's defaults.
    """
    builder = SparkSession.builder.appName(app)
    if master is not None:
        builder = builder.master(master)
    startup = {
        "spark.ui.enabled": "false",
        # Checkpoints pin block ids of large logs; remove them once unreferenced.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    for key, value in {**UTC_SETTINGS, **startup, **conf}.items():
        builder = builder.config(key, value)
    return use_utc(builder.getOrCreate())


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that land files (exports, backfills, stream checkpoints, load state)
    write below it so that every executor and a restarted driver see them.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        # The warehouse holds the managed tables, so it is shared as well.
        path = spark.conf.get("spark.sql.warehouse.dir") + "/_tripflow_work"
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/tripflow/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Use the configured checkpoint folder; name one under the shared folder if none is set."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/checkpoints")
