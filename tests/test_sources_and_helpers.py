"""File sources, repartitioned writes, type casting and SQL functions."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from tripflow.functions.expressions import register_sql_functions
from tripflow.sources.files import read_json_records
from tripflow.sources.tables import RawTables


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_json_records_infer_nested_schema(spark, data_dir):
    rides = RawTables(spark, data_dir).nested_rides()
    path = os.path.join(scratch(), "rides_json")
    rides.write.json(path)
    back = read_json_records(spark, path)
    assert back.count() == rides.count()
    assert back.schema["passengers"].dataType.elementType.fieldNames() == ["name", "rating"]


def test_sql_functions_decode_payment_types(spark):
    register_sql_functions(spark)
    got = spark.sql(
        "SELECT payment_type_description(1), payment_type_description(7), "
        "payment_type_description(NULL), quarter_label(2020, 1)"
    ).first()
    assert tuple(got) == ("Credit card", "EMPTY", "EMPTY", "2020-Q1")
