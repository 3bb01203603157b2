"""Time parsing and UTC calendar arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlens.functions.columns import col

# ISO 8601 shapes accepted for billing times: date, 'T' or one space, time, optional
# fraction, then 'Z', an offset +HH:MM / -HH:MM, or nothing (nothing means UTC).
ISO_TIME_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$"

_SECONDS_PER_DAY = 86400


def iso_utc(c: Column | str) -> Column:
    """Parse ISO 8601 text to a UTC instant; any other text, impossible dates and null give null.

    The text is rewritten into one canonical shape (six fraction digits and an explicit
    offset) and parsed with a strict pattern, so '2026-02-30' and '24:00:00' are refused.
    """
    s = col(c)
    date = F.regexp_extract(s, ISO_TIME_PATTERN, 1)
    clock = F.regexp_extract(s, ISO_TIME_PATTERN, 2)
    fraction = F.regexp_extract(s, ISO_TIME_PATTERN, 3)
    offset = F.regexp_extract(s, ISO_TIME_PATTERN, 4)
    micros = F.rpad(F.substring(fraction, 2, 64), 6, "0")
    zone = F.when((offset == "") | (offset == "Z"), F.lit("+00:00")).otherwise(offset)
    canonical = F.concat_ws("", date, F.lit(" "), clock, F.lit("."), micros, zone)
    return F.when(s.rlike(ISO_TIME_PATTERN),
                  F.try_to_timestamp(canonical, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSXXX")))


def epoch_seconds_instant(c: Column | str) -> Column:
    """An epoch-seconds number as a timestamp instant."""
    return F.timestamp_seconds(col(c))


def floor_to_seconds(ts: Column | str, seconds: int) -> Column:
    """Floor an instant to a multiple of ``seconds`` since the epoch (UTC buckets)."""
    t = F.unix_micros(col(ts))
    step = seconds * 1_000_000
    return F.timestamp_micros(t - F.pmod(t, F.lit(step)))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(_SECONDS_PER_DAY * 1_000_000)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """UTC hour of day (0-23) of an instant."""
    secs = F.floor(F.unix_micros(col(ts)) / F.lit(1_000_000))
    return F.floor(F.pmod(secs, F.lit(_SECONDS_PER_DAY)) / F.lit(3600)).cast("int")
