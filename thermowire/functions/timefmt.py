"""Epoch seconds as ISO-8601 text, independent of the session time zone.

The stored time text is part of the row key, so it must not depend on the
zone of whichever session runs the job.  Times are therefore computed on
``TIMESTAMP_NTZ`` values with operations that never consult the session
zone (adding seconds, casting to date or string, reading hour, minute and
second), and a named zone is applied explicitly with ``convert_timezone``.
``date_format`` and ``timestamp_diff`` on such values do go through the
session zone, which shifts wall-clock times inside a daylight-saving gap,
so neither is used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z in epoch seconds: the years a
# four-digit time text can hold.
EPOCH_MIN = -62135596800
EPOCH_MAX = 253402300799

_UTC_ZONES = {"UTC", "Z", "Etc/UTC", "GMT", "Etc/GMT", "+00:00"}


def epoch_in_range(seconds: Column) -> Column:
    """True when epoch seconds fall in the years 0001 to 9999 (UTC)."""
    return seconds.between(F.lit(EPOCH_MIN), F.lit(EPOCH_MAX))


def epoch_to_ntz(seconds: Column) -> Column:
    """Epoch seconds as a UTC wall-clock ``TIMESTAMP_NTZ``.

    Callers must guard the input with :func:`epoch_in_range`; under ANSI mode
    an out-of-range value raises instead of wrapping.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", seconds, epoch)


def wall_clock_seconds(ntz: Column) -> Column:
    """Epoch seconds of a whole-second ``TIMESTAMP_NTZ`` read as UTC wall clock."""
    days = F.unix_date(ntz.cast("date")).cast("long")
    return days * 86400 + F.hour(ntz) * 3600 + F.minute(ntz) * 60 + F.second(ntz)


def _wall_text(ntz: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` of a whole-second ``TIMESTAMP_NTZ``."""
    return F.regexp_replace(ntz.cast("string"), " ", "T")


def _local_ntz(seconds: Column, zone: str) -> Column:
    utc = epoch_to_ntz(seconds)
    if zone in _UTC_ZONES:
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def time_text(seconds: Column, zone: str = "UTC") -> Column:
    """Format epoch seconds as ``yyyy-MM-ddTHH:mm:ss`` plus the zone offset.

    The offset is ``Z`` when zero and ``+HH:MM`` / ``-HH:MM`` otherwise, the
    same text as the pattern ``yyyy-MM-dd'T'HH:mm:ssXXX`` gives in a session
    whose zone is ``zone``.  Null when ``seconds`` is null or outside the
    years 0001 to 9999.
    """
    local = _local_ntz(seconds, zone)
    wall = _wall_text(local)
    if zone in _UTC_ZONES:
        text = F.concat(wall, F.lit("Z"))
    else:
        offset = wall_clock_seconds(local) - seconds
        minutes = F.abs(offset) / 60
        hh = F.lpad((minutes / 60).cast("long").cast("string"), 2, "0")
        mm = F.lpad(F.pmod(minutes.cast("long"), F.lit(60)).cast("string"), 2, "0")
        sign = F.when(offset < 0, F.lit("-")).otherwise(F.lit("+"))
        suffix = F.when(F.abs(offset) < 60, F.lit("Z")).otherwise(F.concat(sign, hh, F.lit(":"), mm))
        text = F.concat(wall, suffix)
    return F.when(epoch_in_range(seconds), text)


def day_of(seconds: Column, zone: str = "UTC") -> Column:
    """The calendar date written in :func:`time_text` for the same zone."""
    return F.when(epoch_in_range(seconds), _local_ntz(seconds, zone).cast("date"))


def hour_start(seconds: Column) -> Column:
    """Start of the UTC hour containing epoch ``seconds``, as a TIMESTAMP."""
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


# yyyy-MM-ddTHH:mm:ss followed by Z or a +HH:MM / -HH:MM offset.
_TIME_TEXT_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|([+-])(\d{2}):(\d{2}))$"


def time_text_to_epoch(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` with ``Z`` or ``+HH:MM`` into epoch seconds.

    Null when the text does not have that shape or names no valid instant.
    The wall-clock part is built as a ``TIMESTAMP_NTZ``, so the session
    zone (and its daylight-saving gaps) plays no part.
    """

    def part(i: int) -> Column:
        return F.regexp_extract(text, _TIME_TEXT_PATTERN, i).cast("int")

    wall = F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), part(6))
    wall_seconds = wall_clock_seconds(wall)
    sign = F.when(F.regexp_extract(text, _TIME_TEXT_PATTERN, 8) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_seconds = F.when(F.regexp_extract(text, _TIME_TEXT_PATTERN, 7) == "Z", F.lit(0)).otherwise(
        sign * (part(9) * 3600 + part(10) * 60)
    )
    return F.when(text.rlike(_TIME_TEXT_PATTERN), wall_seconds - offset_seconds)
