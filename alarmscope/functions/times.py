"""Event-time normalisation and hour labels.

Every function here is independent of the session time zone: instants are
built from their text parts with ``TIMESTAMP_NTZ`` arithmetic and labels are
rendered with ``cast(... as string)``, never with ``date_format`` or
``date_trunc``, which consult the session zone even for ``TIMESTAMP_NTZ``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An ISO-8601 date-time that must carry an offset: date, 'T', hours and minutes,
# optional seconds with 1 to 9 fraction digits, then 'Z' or +-HH:MM. Letters in any case.
EVENT_TIME_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}[Tt]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?([Zz]|[+-]\d{2}:\d{2})\z"
)
# The key format of the hour count topic and of every served time series.
HOUR_KEY_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
# Largest UTC offset an ISO-8601 zone offset may carry, in minutes (18 hours).
MAX_OFFSET_MINUTES = 18 * 60


def _int(c: Column) -> Column:
    return c.try_cast("int")


def event_time_parts(text: Column) -> dict[str, Column]:
    """The fields of an offset date-time text, read by position: shape flag, date and
    time parts, fraction in microseconds and offset in minutes (nulls where absent)."""
    t = text
    n = F.length(t)
    zulu = t.endswith("Z") | t.endswith("z")
    has_seconds = F.substring(t, 17, 1) == ":"
    zone_len = F.when(zulu, F.lit(1)).otherwise(F.lit(6))
    frac_len = F.when(has_seconds & (F.substring(t, 20, 1) == "."), n - zone_len - 20).otherwise(F.lit(0))
    sign = F.when(F.substring(t, -6, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    return {
        "_et_shaped": F.coalesce(t.rlike(EVENT_TIME_PATTERN), F.lit(False)),
        "_et_y": _int(F.substring(t, 1, 4)),
        "_et_mo": _int(F.substring(t, 6, 2)),
        "_et_d": _int(F.substring(t, 9, 2)),
        "_et_h": _int(F.substring(t, 12, 2)),
        "_et_mi": _int(F.substring(t, 15, 2)),
        "_et_s": F.when(has_seconds, _int(F.substring(t, 18, 2))).otherwise(F.lit(0)),
        # rpad both pads and truncates, so the fraction becomes exactly six digits.
        "_et_us": F.when(frac_len > 0, _int(F.rpad(t.substr(F.lit(21), frac_len), 6, "0"))).otherwise(F.lit(0)),
        "_et_oh": F.when(zulu, F.lit(0)).otherwise(_int(F.substring(t, -5, 2))),
        "_et_om": F.when(zulu, F.lit(0)).otherwise(_int(F.substring(t, -2, 2))),
        "_et_sign": F.when(zulu, F.lit(1)).otherwise(sign),
    }


def event_time_from_parts(p: dict[str, Column]) -> Column:
    """UTC instant from ``event_time_parts``: whole-second local time, then integer shifts."""
    offset_minutes = p["_et_sign"] * (p["_et_oh"] * 60 + p["_et_om"])
    valid = (
        p["_et_shaped"] & (p["_et_h"] < 24) & (p["_et_mi"] < 60) & (p["_et_s"] < 60)
        & (p["_et_om"] < 60) & (p["_et_oh"] * 60 + p["_et_om"] <= MAX_OFFSET_MINUTES)
    )
    local = F.try_make_timestamp_ntz(p["_et_y"], p["_et_mo"], p["_et_d"], p["_et_h"], p["_et_mi"], F.lit(0))
    shift_us = p["_et_s"].cast("bigint") * 1_000_000 + p["_et_us"] - offset_minutes.cast("bigint") * 60_000_000
    return F.when(valid, F.timestamp_add("MICROSECOND", shift_us, local))


def parse_event_time(text: Column) -> Column:
    """UTC instant (``TIMESTAMP_NTZ``) of an offset date-time text, or null if invalid.

    The fraction is truncated to microseconds; the calendar date must exist.
    Fields are read by position once the pattern has matched and the instant
    is built with integer arithmetic, keeping decimals off the per-row path.
    On large inputs prefer ``with_event_time``, which runs the same steps as
    two projections.
    """
    return event_time_from_parts(event_time_parts(text))


def with_event_time(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out`` = ``parse_event_time(text)``, as two projections.

    One expression tree for the whole parse compiles to a method too large for
    the JVM to compile to native code; reading the fields in one projection
    and assembling the instant in the next keeps both small, which makes the
    parse several times faster.
    """
    parts = event_time_parts(F.col(text))
    staged = df.select("*", *[c.alias(name) for name, c in parts.items()])
    assembled = event_time_from_parts({name: F.col(name) for name in parts})
    return staged.select(*df.columns, assembled.alias(out))


def instant_to_utc(ts: Column) -> Column:
    """UTC wall time (``TIMESTAMP_NTZ``) of an instant (``TIMESTAMP``), whatever the session zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch)


def utc_to_instant(utc: Column) -> Column:
    """The instant (``TIMESTAMP``) of a UTC wall time (``TIMESTAMP_NTZ``), whatever the session zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, utc))


def hour24_label(utc: Column) -> Column:
    """'yyyy-MM-dd HH:00:00' of the hour holding a UTC ``TIMESTAMP_NTZ``; a year beyond four digits has its sign."""
    return F.concat(F.substring_index(utc.cast("string"), ":", 1), F.lit(":00:00"))


def hour12_label(utc: Column) -> Column:
    """The same label on a 12-hour clock without AM/PM: 00 and 12 give 12, 13 gives 01."""
    s = utc.cast("string")
    hh = (_int(F.right(F.substring_index(s, ":", 1), F.lit(2))) + 11) % 12 + 1
    return F.concat(F.substring_index(s, " ", 1), F.lit(" "), F.lpad(hh.cast("string"), 2, "0"), F.lit(":00:00"))


def utc_day(utc: Column) -> Column:
    """UTC calendar date of a UTC ``TIMESTAMP_NTZ``."""
    return F.to_date(F.substring_index(utc.cast("string"), " ", 1))


def hour_start(utc: Column) -> Column:
    """The UTC ``TIMESTAMP_NTZ`` at the start of the hour holding ``utc``."""
    return F.to_timestamp_ntz(hour24_label(utc))


def parse_hour_key(key: Column) -> Column:
    """Read a 'yyyy-MM-dd HH:mm:ss' key as ``TIMESTAMP_NTZ``; null if malformed.

    Month, hour, minute and second must be in range and the day within 1..31;
    a day past the end of its month reads as the month's last day.
    """
    shaped = F.coalesce(key.rlike(HOUR_KEY_PATTERN), F.lit(False))
    y = _int(F.substring(key, 1, 4))
    mo = _int(F.substring(key, 6, 2))
    d = _int(F.substring(key, 9, 2))
    h = _int(F.substring(key, 12, 2))
    mi = _int(F.substring(key, 15, 2))
    s = _int(F.substring(key, 18, 2))
    in_range = (
        mo.between(1, 12) & d.between(1, 31) & (h < 24) & (mi < 60) & (s < 60)
    )
    month_end = F.dayofmonth(F.last_day(F.try_make_timestamp_ntz(y, mo, F.lit(1), F.lit(0), F.lit(0), F.lit(0)).cast("date")))
    day = F.least(d, month_end)
    return F.when(shaped & in_range, F.try_make_timestamp_ntz(y, mo, day, h, mi, s))


def hour_key(ts: Column) -> Column:
    """Render a whole-second ``TIMESTAMP_NTZ`` as 'yyyy-MM-dd HH:mm:ss'."""
    return F.substring(ts.cast("string"), 1, 19)
