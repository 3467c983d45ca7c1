"""File sources: CSV seeds and external CSV views, Parquet external tables,
and nested JSON records."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tripflow.sinks.files import CSV_OPTIONS

# The zone lookup seed: one row per location id. Literal texts such as 'NA'
# and 'N/A' are values, so only an empty field reads as NULL.
ZONE_SEED_SCHEMA = StructType(
    [
        StructField("locationid", IntegerType()),
        StructField("borough", StringType()),
        StructField("zone", StringType()),
        StructField("service_zone", StringType()),
    ]
)


def read_seed_csv(spark: SparkSession, path: str, schema: StructType = ZONE_SEED_SCHEMA) -> DataFrame:
    """A small lookup CSV with a header, typed by ``schema``."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def register_csv_view(
    spark: SparkSession, name: str, paths: Sequence[str], schema: StructType | None = None
) -> DataFrame:
    """A temporary view over CSV files (plain or gzip, several globs), with a header.

    Without a schema every column is text, to be cast by the staging models.
    """
    reader = spark.read.options(**CSV_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(list(paths))
    df.createOrReplaceTempView(name)
    return df


def read_json_records(spark: SparkSession, paths: Sequence[str] | str, schema: StructType | None = None) -> DataFrame:
    """Nested JSON records (one object per line); the schema is inferred unless given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(paths if isinstance(paths, str) else list(paths))
