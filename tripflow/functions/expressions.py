"""Reusable column expressions (the project's macros)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions.casts import col_

# Payment type codes and their descriptions; any other code (NULL included) is 'EMPTY'.
PAYMENT_TYPES = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
PAYMENT_UNKNOWN = "EMPTY"
ACCEPTED_PAYMENT_TYPES = tuple(PAYMENT_TYPES)


def payment_type_description(code: Column | str) -> Column:
    """Decode a payment type code; unknown and NULL codes give 'EMPTY'."""
    code = col_(code)
    expr = None
    for key, text in PAYMENT_TYPES.items():
        expr = (F.when(code == key, text) if expr is None else expr.when(code == key, text))
    return expr.otherwise(PAYMENT_UNKNOWN)


def trip_key(vendor: Column | str, pickup_text: Column | str) -> Column:
    """Trip surrogate key: hex MD5 of '<vendor>-<pickup text>'."""
    return F.md5(F.concat(col_(vendor).cast("string"), F.lit("-"), col_(pickup_text)))


def rename_service_zone(c: Column | str) -> Column:
    """The dimension calls the borough service zone 'Green' instead of 'Boro'."""
    return F.replace(col_(c), F.lit("Boro"), F.lit("Green"))


def quarter_label(year: Column | str, quarter: Column | str) -> Column:
    """'2020-Q1' style label."""
    return F.concat(col_(year).cast("string"), F.lit("-Q"), col_(quarter).cast("string"))


def growth_percent(current: Column | str, previous: Column | str) -> Column:
    """100 * (current - previous) / previous, NULL for a 0 or NULL base.

    Rounded once, half away from zero, to 2 decimals: whole hundredths come from an integer
    division of the decimals, which no intermediate rounding can change.
    """
    change = col_(current) - col_(previous)
    base = F.nullif(col_(previous), F.lit(0))
    hundredths = F.call_function("div", F.abs(change) * 20000 + F.abs(base), F.abs(base) * 2)
    return (F.signum(change.cast("double")) * F.signum(base.cast("double")) * hundredths / 100).cast("double")


def month_start(ts: Column | str) -> Column:
    return F.date_trunc("month", col_(ts))


def file_period(source_file: Column | str) -> tuple[Column, Column]:
    """(year, month) from a '<service>_tripdata_YYYY-MM.csv.gz' file name."""
    name = col_(source_file)
    year = F.regexp_extract(name, r"_(\d{4})-(\d{2})", 1)
    month = F.regexp_extract(name, r"_(\d{4})-(\d{2})", 2)
    return (F.nullif(year, F.lit("")).cast("int"), F.nullif(month, F.lit("")).cast("int"))


def file_service(source_file: Column | str) -> Column:
    return F.nullif(F.regexp_extract(col_(source_file), r"^([a-z]+)_tripdata_", 1), F.lit(""))


def register_sql_functions(spark) -> None:
    """Make the macros callable from Spark SQL as temporary SQL functions."""
    cases = " ".join(f"WHEN {k} THEN '{v}'" for k, v in PAYMENT_TYPES.items())
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION payment_type_description(code INT) "
        f"RETURNS STRING RETURN CASE code {cases} ELSE '{PAYMENT_UNKNOWN}' END"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION quarter_label(y INT, q INT) "
        "RETURNS STRING RETURN concat(CAST(y AS STRING), '-Q', CAST(q AS STRING))"
    )
