"""Materialize a model as a catalog table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def qualified(spark, name: str) -> str:
    """``name`` in the current catalog and database, so a temporary view of the
    same name never shadows the table."""
    return f"`{spark.catalog.currentCatalog()}`.`{spark.catalog.currentDatabase()}`.`{name}`"


def new_location(spark, name: str) -> str:
    """A new folder in the warehouse for the files of one version of table ``name``.

    Sessions that share a warehouse may build a table of the same name at the same time, and
    frames of an earlier version may still be read. Neither finds its files replaced.
    """
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def as_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Create or replace the catalog table ``name`` from ``df`` and read this version back.

    The files of replaced versions stay in the warehouse.
    """
    spark = df.sparkSession
    path = new_location(spark, name)
    writer = df.write.mode("overwrite").format("parquet").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(qualified(spark, name))
    return spark.read.schema(df.schema).parquet(path)


def empty_like(df: DataFrame, name: str) -> None:
    """Create table ``name`` with the schema of ``df`` and no rows."""
    as_table(df.limit(0), name)


def insert_into(df: DataFrame, name: str) -> None:
    """Append ``df`` to an existing table, matching columns by name."""
    spark = df.sparkSession
    target = spark.table(qualified(spark, name)).columns
    df.select(*target).write.insertInto(qualified(spark, name))
