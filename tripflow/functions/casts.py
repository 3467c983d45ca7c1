"""Casts and time parsing (strict, safe, epoch and text timestamps)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw trip times are zone-less text in this layout; the project reads them as UTC.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

MONEY = "decimal(38,9)"

#: 9999-12-31 23:59:59.999 UTC.
LAST_MILLISECOND = 253_402_300_799_999


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c: Column | str, fmt: str = TIME_FORMAT) -> Column:
    """Text to TIMESTAMP; NULL (never an error) when the text does not parse."""
    return F.try_to_timestamp(col_(c), F.lit(fmt))


def canonical_time_text(value) -> str:
    """'2019-10-01' or a datetime as the raw layout text '2019-10-01 00:00:00'."""
    text = str(value).strip().replace("T", " ")
    if len(text) == 10:
        text += " 00:00:00"
    return dt.datetime.fromisoformat(text).strftime("%Y-%m-%d %H:%M:%S")


def text_time_range(c: Column | str, start=None, end=None) -> Column:
    """start <= time < end on raw time text, as plain string comparisons.

    Only canonical 'yyyy-MM-dd HH:mm:ss' text parses, and such text sorts
    like the times it holds, so this predicate keeps every row the parsed
    range keeps. Unlike the parsed comparison it reaches the Parquet scan,
    where row-group statistics skip files of other months.
    """
    c = col_(c)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= F.lit(canonical_time_text(start)))
    if end is not None:
        cond = cond & (c < F.lit(canonical_time_text(end)))
    return cond


def to_money(c: Column | str) -> Column:
    """Raw double amount rounded to 9 places as DECIMAL(38,9)."""
    return F.round(col_(c).cast("double"), 9).cast(MONEY)


def safe_double(c: Column | str) -> Column:
    return F.trim(col_(c)).try_cast("double")


def epoch_millis_to_timestamp(c: Column | str) -> Column:
    """Epoch milliseconds (possibly fractional, possibly text) to TIMESTAMP.

    The value goes through a decimal so that fractional milliseconds are
    truncated (toward zero) instead of failing a BIGINT cast. Numbers beyond
    the year 9999 give NULL.
    """
    whole = F.trim(col_(c).cast("string")).try_cast("decimal(38,18)").try_cast("bigint")
    return F.timestamp_millis(F.when(F.abs(whole) <= LAST_MILLISECOND, whole))


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """end - start in whole seconds (negative when end is earlier)."""
    return F.unix_seconds(col_(end)) - F.unix_seconds(col_(start))


def fractional_hours_between(start: Column | str, end: Column | str) -> Column:
    return (F.unix_timestamp(col_(end)) - F.unix_timestamp(col_(start))) / F.lit(3600.0)
