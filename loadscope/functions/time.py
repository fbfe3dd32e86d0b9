"""Time arithmetic on microsecond timestamps.

All helpers work on epoch microseconds, so buckets, hours and dates are UTC
whatever ``spark.sql.session.timeZone`` is set to.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elapsed_seconds(now, start) -> Column:
    """Seconds from ``start`` to ``now``, rounded half away from zero to 2 decimals.

    The difference is taken in exact microseconds and rounded as a decimal, so
    1.005 s becomes 1.01 and -0.005 s becomes -0.01.  Negative ages caused by
    clock skew are kept.  Null when either side is null.
    """
    micros = (F.unix_micros(_col(now)) - F.unix_micros(_col(start))).cast("decimal(20,0)")
    seconds = micros / F.lit(MICROS_PER_SECOND).cast("decimal(7,0)")
    return F.round(seconds, 2).cast("double")


def seconds_between(later, earlier) -> Column:
    """Unrounded seconds from ``earlier`` to ``later``, exact to the microsecond."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(
        float(MICROS_PER_SECOND)
    )


def epoch_floor(ts, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` that holds ``ts``."""
    step = int(seconds) * MICROS_PER_SECOND
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def truncate_to_millis(ts) -> Column:
    """``ts`` with sub-millisecond digits dropped."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(1000)))


def utc_date(ts) -> Column:
    """Calendar date of ``ts`` in UTC."""
    micros = F.unix_micros(_col(ts))
    days = ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour_of_day(ts) -> Column:
    """Hour of day, 0 to 23, of ``ts`` in UTC."""
    hour_micros = 3600 * MICROS_PER_SECOND
    micros = F.unix_micros(_col(ts))
    return F.pmod((micros - F.pmod(micros, F.lit(hour_micros))) / F.lit(hour_micros), F.lit(24)).cast("int")


# A minute written as YYYY-MM-DDTHH:MM, the form incident requests use.
MINUTE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}$"


def parse_utc_minute(text) -> Column:
    """Start of a minute given as ``YYYY-MM-DDTHH:MM`` UTC text, after trimming.

    Null when the text is not of that form or names no real time.
    """
    trimmed = F.regexp_replace(_col(text), r"^\s+|\s+$", "")
    parsed = F.try_to_timestamp(F.concat(trimmed, F.lit(":00Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    return F.when(trimmed.rlike(MINUTE_TEXT), parsed)
