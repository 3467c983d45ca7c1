"""Named raw tables in a folder of Parquet files.

A data folder holds one Parquet dataset per raw table, named ``<table>.parquet``
(a file or a directory of files). Readers only declare the scan; Catalyst
prunes columns and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.session import use_utc

GREEN = "green_trips"
YELLOW = "yellow_trips"
FHV = "fhv_trips"
ZONES = "zones"
FILE_MANIFEST = "file_manifest"
PROBE_MESSAGES = "probe_messages"
TRIP_MESSAGES = "trip_messages"
NESTED_RIDES = "nested_rides"
API_RIDES = "api_rides"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(folder, name))


class RawTables:
    """Accessors for the project's raw tables under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = use_utc(spark)
        self.folder = folder

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def green(self) -> DataFrame:
        return self.read(GREEN)

    def yellow(self) -> DataFrame:
        return self.read(YELLOW)

    def fhv(self) -> DataFrame:
        return self.read(FHV)

    def zones(self) -> DataFrame:
        return self.read(ZONES)

    def manifest(self) -> DataFrame:
        return self.read(FILE_MANIFEST)

    def probe_messages(self) -> DataFrame:
        return self.read(PROBE_MESSAGES)

    def trip_messages(self) -> DataFrame:
        return self.read(TRIP_MESSAGES)

    def nested_rides(self) -> DataFrame:
        return self.read(NESTED_RIDES)

    def api_rides(self) -> DataFrame:
        return self.read(API_RIDES)
