"""Time expressions: raw venue times to instants, UTC and Korean wall clock, minute buckets.

Everything is built from epoch microseconds and a ``timestamp_ntz`` epoch, so the results do not
depend on ``spark.sql.session.timeZone``. Korean time is a fixed nine hours ahead of UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE
KST_OFFSET_MICROS = 9 * 3600 * MICROS_PER_SECOND

# Raw ISO-8601 UTC trade time: seconds, an optional 1-6 digit fraction, then a literal Z.
ISO_UTC_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z$"
ISO_UTC_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]X"
# Epoch milliseconds as text: ASCII digits only.
EPOCH_MILLIS_REGEX = r"^[0-9]+$"
# The last millisecond whose instant a timestamp can hold in every time zone.
MAX_EPOCH_MILLIS = (2**63 - 1) // 1000 - MICROS_PER_DAY // 1000


def epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def ntz_from_micros(micros: Column) -> Column:
    """Wall-clock ``timestamp_ntz`` that is ``micros`` after the epoch."""
    return F.timestamp_add("MICROSECOND", micros, epoch_ntz())


def ntz_micros(ntz: Column) -> Column:
    """Microseconds from the epoch to a ``timestamp_ntz`` wall clock."""
    # The difference of two wall clocks knows no time zone; timestamp_diff would use the session's.
    seconds = (ntz - epoch_ntz()).cast("interval second").cast("decimal(19,6)")
    return (seconds * MICROS_PER_SECOND).cast("bigint")


def floor_micros(micros: Column, unit: int) -> Column:
    return micros - F.pmod(micros, F.lit(unit))


def parse_epoch_millis(text: Column) -> Column:
    """Instant from epoch-millisecond digits; null for anything else."""
    return from_epoch_millis(F.when(text.rlike(EPOCH_MILLIS_REGEX), text.try_cast("bigint")))


def from_epoch_millis(millis: Column) -> Column:
    """Instant from a number of milliseconds; null beyond what a timestamp can hold."""
    return F.timestamp_millis(F.when(F.abs(millis) <= MAX_EPOCH_MILLIS, millis))


def parse_iso_utc(text: Column) -> Column:
    """Instant from ``yyyy-MM-ddTHH:mm:ss[.f{1,6}]Z``; null if the text or the date is not real."""
    return F.when(text.rlike(ISO_UTC_REGEX), F.try_to_timestamp(text, F.lit(ISO_UTC_PATTERN)))


def utc_second(event_time: Column) -> Column:
    """The instant cut to its whole second, as a UTC wall clock."""
    return ntz_from_micros(floor_micros(F.unix_micros(event_time), MICROS_PER_SECOND))


def kst_second(event_time: Column) -> Column:
    """Korean wall clock of the instant, cut to the whole second."""
    micros = floor_micros(F.unix_micros(event_time), MICROS_PER_SECOND) + F.lit(KST_OFFSET_MICROS)
    return ntz_from_micros(micros)


def truncate_ntz(ntz: Column, unit_micros: int) -> Column:
    """Cut a wall clock down to a multiple of ``unit_micros`` (a minute, a day)."""
    return ntz_from_micros(floor_micros(ntz_micros(ntz), unit_micros))


def minute_of(ntz: Column) -> Column:
    return truncate_ntz(ntz, MICROS_PER_MINUTE)


def kst_from_epoch_seconds(seconds: Column) -> Column:
    """Epoch seconds read in UTC and shown as Korean wall clock.

    Seconds beyond what a timestamp can hold count as its limits.
    """
    most = MAX_EPOCH_MILLIS // 1000
    seconds = F.greatest(F.least(seconds, F.lit(most)), F.lit(-most))
    return ntz_from_micros(seconds * F.lit(MICROS_PER_SECOND) + F.lit(KST_OFFSET_MICROS))


def kst_wall_clock(instant: Column) -> Column:
    """Korean wall clock of an instant at full precision."""
    return ntz_from_micros(F.unix_micros(instant) + F.lit(KST_OFFSET_MICROS))


def kst_date(ntz: Column) -> Column:
    """Calendar date of a Korean wall clock (the store's date partition)."""
    return F.to_date(ntz)


def ntz_literal(value) -> Column:
    """A Korean wall-clock literal from a ``datetime`` or ``yyyy-MM-dd HH:mm:ss`` text."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")


def instant_literal(value) -> Column:
    """An instant literal from an aware ``datetime`` (naive means UTC) or ISO text with offset."""
    import datetime as dt

    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        text = value.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f") + "+00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp")
