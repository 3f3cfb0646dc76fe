"""Time column functions, independent of the session time zone.

Window bounds are computed on epoch microseconds, so hours and days are UTC
whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewell.functions.text import col

# Formats read by the feeds: the tweet event time and the clock marker lines.
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
EVENT_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
MARKER_TIME_FORMAT = "dd-MM-yyyy HH:mm:ss"
MARKER_TIME_SHAPE = r"^[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

MICROS = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}


def strict_utc_timestamp(c: Column | str, fmt: str, shape: str) -> Column:
    """Parse text of exactly ``shape`` with ``fmt`` as a UTC time; null when it is not a real time.

    The shape check rejects fractions, a ``T`` separator, missing seconds and
    surrounding spaces; the strict parser then rejects days such as 30 February.
    """
    c = col(c)
    parsed = F.try_to_timestamp(F.concat(c, F.lit(" +0000")), F.lit(fmt + " Z"))
    return F.when(c.rlike(shape), parsed)


def event_time(c: Column | str) -> Column:
    return strict_utc_timestamp(c, EVENT_TIME_FORMAT, EVENT_TIME_SHAPE)


def marker_time(c: Column | str) -> Column:
    return strict_utc_timestamp(c, MARKER_TIME_FORMAT, MARKER_TIME_SHAPE)


def floor_time(ts: Column | str, width_micros: int, offset_micros: int = 0) -> Column:
    """Start of the epoch-aligned bucket ``[k * width + offset, ...)`` holding ``ts``."""
    m = F.unix_micros(col(ts))
    return F.timestamp_micros(m - F.pmod(m - F.lit(offset_micros), F.lit(width_micros)))


def plus_micros(ts: Column | str, micros: int) -> Column:
    return F.timestamp_micros(F.unix_micros(col(ts)) + F.lit(micros))


def utc_day(ts: Column | str) -> Column:
    """Calendar date of ``ts`` in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(MICROS["day"])).cast("int"))


def epoch_millis(ts: Column | str) -> Column:
    """Milliseconds since the epoch, rounded down."""
    return F.unix_millis(col(ts))


def from_epoch_millis(ms: Column | str) -> Column:
    """The timestamp ``ms`` milliseconds after the epoch (the inverse of ``epoch_millis``)."""
    return F.timestamp_millis(col(ms))


def ingestion_stamp(df, name: str = "ingest_ts"):
    """Stamp each row with the time it entered the job (ingestion time), for use as event time."""
    return df.withColumn(name, F.current_timestamp())


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds with fractions."""
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))) / F.lit(1_000_000.0)
