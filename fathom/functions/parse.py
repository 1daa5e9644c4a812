"""Parsers that turn raw text fields into typed columns, all as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fathom.functions.tokens import split_keep_inner

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_PATTERN = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def parse_reading(line: Column) -> Column:
    """Struct ``(valid, reading_time, reading)`` for a ``yyyy-MM-dd HH:mm:ss R`` line.

    The line is cut at single spaces (trailing empty fields dropped, leading and inner
    ones kept); it is valid when exactly three fields remain: a real calendar date, a
    time of day and an optionally signed integer that fits in 32 bits.
    """
    fields = split_keep_inner(line, " ")
    date, time, value = (F.try_element_at(fields, F.lit(i)) for i in (1, 2, 3))
    shaped = (F.size(fields) == 3) & date.rlike(DATE_PATTERN) & time.rlike(TIME_PATTERN) & value.rlike(INTEGER_PATTERN)
    ts = F.try_to_timestamp(F.concat_ws(" ", date, time), F.lit("yyyy-MM-dd HH:mm:ss"))
    reading = value.try_cast("int")
    valid = F.coalesce(shaped & ts.isNotNull() & reading.isNotNull(), F.lit(False))
    return F.struct(valid.alias("valid"),
                    F.when(valid, ts).alias("reading_time"),
                    F.when(valid, reading).alias("reading"))


def parse_loose_integer(text: Column) -> Column:
    """Integer from text with surrounding spaces removed; null unless it is all digits
    with an optional sign and fits in 32 bits."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(INTEGER_PATTERN), trimmed.try_cast("int"))


ISO_MILLIS_Z_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"
PLAIN_DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


# The most milliseconds that fit in a timestamp, which counts microseconds in 64 bits.
MAX_MILLIS = (2**63 - 1) // 1000


def parse_flexible_timestamp(text: Column) -> Column:
    """Timestamp from epoch milliseconds, ISO ``yyyy-MM-ddTHH:mm:ss.SSSZ`` or
    ``yyyy-MM-dd HH:mm:ss`` (UTC), tried in that order; anything else is null.

    Digits are tried first because a run of digits such as ``12345`` would otherwise
    parse as a year.
    """
    count = text.try_cast("bigint")
    millis = F.when(text.rlike(INTEGER_PATTERN) & count.between(-MAX_MILLIS, MAX_MILLIS), F.timestamp_millis(count))
    iso = F.when(text.rlike(ISO_MILLIS_Z_PATTERN),
                 F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")))
    plain = F.when(text.rlike(PLAIN_DATETIME_PATTERN), F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))
    return F.coalesce(millis, iso, plain)
