"""Convert between instants, wall-clock times (``timestamp_ntz``) and strings.

``date_format`` and ``to_date`` convert through the session time zone, which shifts local times
that fall in a daylight-saving gap. These expressions are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_MINUTE = 60 * _MICROS_PER_SECOND


def wall_clock(instant: Column, offset_minutes: Column | None = None) -> Column:
    """Convert ``instant`` to ``timestamp_ntz`` at the given UTC offset, treating a missing offset as 0."""
    micros = F.unix_micros(instant)
    if offset_minutes is not None:
        micros += (
            F.coalesce(offset_minutes.cast("bigint"), F.lit(0)) * _MICROS_PER_MINUTE
        )
    return F.timestamp_add(
        "MICROSECOND", micros, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )


def to_local_timestamp(instant: Column, time_zone: str) -> Column:
    """Convert ``instant`` to ``timestamp_ntz`` in a time zone such as Europe/Oslo or +02:00."""
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), wall_clock(instant))


def to_utc_date(instant: Column) -> Column:
    """Return the UTC date of ``instant``."""
    return wall_clock(instant).cast("date")


def truncate_to_minute(instant: Column) -> Column:
    """Truncate ``instant`` to the start of its UTC minute."""
    micros = F.unix_micros(instant)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_MINUTE)))


def format_year(date: Column) -> Column:
    """Format the year of a date as four digits."""
    return F.substring_index(date.cast("string"), "-", 1)


def format_datetime(timestamp: Column) -> Column:
    """Format a ``timestamp_ntz`` as YYYY-MM-DD HH:MM:SS, truncating fractional seconds."""
    return F.substring_index(timestamp.cast("string"), ".", 1)


def iso_text(instant: Column) -> Column:
    """Format an instant as YYYY-MM-DDTHH:MM:SS.ffffffZ."""
    datetime_text = F.replace(
        format_datetime(wall_clock(instant)), F.lit(" "), F.lit("T")
    )
    fraction = F.pmod(F.unix_micros(instant), F.lit(_MICROS_PER_SECOND)).cast("string")
    return F.concat(datetime_text, F.lit("."), F.lpad(fraction, 6, "0"), F.lit("Z"))
