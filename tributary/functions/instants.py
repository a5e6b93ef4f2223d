"""Instants: strict parsing of ISO and patterned text, and instant text output."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 UTC instant: date, 'T', time, an optional 1 to 9 digit fraction, 'Z'.
ISO_INSTANT_Z = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z\z"
# Zone-less event time text, exactly 'yyyy-MM-dd HH:mm:ss'.
SPACE_DATETIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
# Event time with a zone written Z, +HH, -HH, +HHmm or -HHmm.
ZONED_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}(\d{2})?)\z"


def utc_seconds(date_time_text: Column, pattern: str) -> Column:
    """Parse date and time text (no zone) as UTC; null when not a real instant."""
    return F.try_to_timestamp(F.concat(date_time_text, F.lit("+0000")), F.lit(pattern + "Z"))


def iso_base(text: Column) -> Column:
    """The whole seconds of ISO-8601 text 'yyyy-MM-ddTHH:mm:ss...' read in UTC, or null."""
    return utc_seconds(F.substring(text, 1, 19), "yyyy-MM-dd'T'HH:mm:ss")


def iso_fraction_micros(text: Column) -> Column:
    """Microseconds of the fraction in '...ss.fffffffffZ' (truncated; 0 when absent)."""
    frac = F.regexp_extract(text, r"\.(\d{1,9})Z$", 1)
    return F.substring(F.rpad(frac, 6, "0"), 1, 6).cast("long")


def iso_instant_from(text: Column, base: Column) -> Column:
    """Timestamp of strict ISO-8601 UTC text given its parsed whole seconds, or null."""
    ok = text.rlike(ISO_INSTANT_Z) & base.isNotNull()
    return F.when(ok, F.timestamp_micros(F.unix_micros(base) + iso_fraction_micros(text)))


def parse_iso_instant_z(text: Column) -> Column:
    """Timestamp (microseconds) of strict ISO-8601 UTC text, or null.

    Fractions beyond microseconds are truncated; a fraction shorter than six
    digits is read as written (``.5`` is half a second).
    """
    return iso_instant_from(text, iso_base(text))


def parse_space_datetime(text: Column) -> Column:
    """Timestamp of exactly 'yyyy-MM-dd HH:mm:ss' read in UTC, or null."""
    base = utc_seconds(text, "yyyy-MM-dd HH:mm:ss")
    return F.when(text.rlike(SPACE_DATETIME), base)


def parse_zoned_datetime(text: Column) -> Column:
    """UTC timestamp of 'yyyy-MM-ddTHH:mm:ss' plus Z, +HH, -HH, +HHmm or -HHmm, or null."""
    base = iso_base(text)
    zone = F.substring(text, 20, 5)
    sign = F.when(zone.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    hh = F.when(zone == "Z", F.lit(0)).otherwise(F.substring(zone, 2, 2).cast("int"))
    mm = F.when(F.length(zone) == 5, F.substring(zone, 4, 2).cast("int")).otherwise(F.lit(0))
    ok = text.rlike(ZONED_DATETIME) & base.isNotNull() & (hh <= 18) & (mm <= 59)
    shift_seconds = sign * (hh * 3600 + mm * 60)
    return F.when(ok, F.timestamp_seconds(F.unix_seconds(base) - shift_seconds))


def floor_millis(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp, truncated toward the past."""
    return F.unix_millis(ts)


def instant_text_millis(ms: Column) -> Column:
    """UTC text of epoch milliseconds: yyyy-MM-ddTHH:mm:ss, '.SSS' unless zero, 'Z'."""
    ts = F.timestamp_millis(ms)
    frac = F.pmod(ms, F.lit(1000))
    return F.concat(
        F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"),
        F.when(frac == 0, F.lit("")).otherwise(F.concat(F.lit("."), F.lpad(frac.cast("string"), 3, "0"))),
        F.lit("Z"),
    )


def instant_text_micros(ts: Column) -> Column:
    """UTC text of a timestamp with the fraction in groups of three digits as needed."""
    us = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    frac = F.when(us == 0, F.lit("")).when(
        F.pmod(us, F.lit(1000)) == 0, F.concat(F.lit("."), F.lpad((us / 1000).cast("long").cast("string"), 3, "0"))
    ).otherwise(F.concat(F.lit("."), F.lpad(us.cast("string"), 6, "0")))
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), frac, F.lit("Z"))
