"""UTC calendar fields that do not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MICROS = 60 * 1_000_000
HOUR_MICROS = 60 * MINUTE_MICROS
DAY_MICROS = 24 * HOUR_MICROS


def period_start_micros(timestamp: Column | str, period_micros: int) -> Column:
    """Return the start of the period containing the timestamp, in epoch microseconds."""
    micros = F.unix_micros(timestamp)
    return micros - F.pmod(micros, F.lit(period_micros))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the hour in UTC."""
    return F.timestamp_micros(period_start_micros(timestamp, HOUR_MICROS))


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    days = period_start_micros(timestamp, DAY_MICROS) / DAY_MICROS
    return F.date_from_unix_date(days.cast("int"))
