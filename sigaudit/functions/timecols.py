"""Time conversions that never depend on the session time zone.

The warehouse keeps two kinds of time: UTC instants (``TIMESTAMP``) and WIB
(UTC+7) wall-clock time (``TIMESTAMP_NTZ``).  All conversions here go through
epoch arithmetic on ``TIMESTAMP_NTZ``, which Spark evaluates without looking
at ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIB_OFFSET_SECONDS = 7 * 3600
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_epoch_micros(c) -> Column:
    """Microseconds between the epoch and a wall-clock timestamp.

    Built from the calendar day and the time of day, both of which Spark
    reads from ``TIMESTAMP_NTZ`` without any time zone.
    """
    t = _col(c)
    day = F.unix_date(F.to_date(t)).cast("bigint") * F.lit(86_400_000_000)
    clock = (F.hour(t).cast("bigint") * F.lit(3_600_000_000) + F.minute(t).cast("bigint") * F.lit(60_000_000)
             + (F.date_part(F.lit("SECOND"), t) * F.lit(1_000_000)).cast("bigint"))
    return day + clock


def utc_wall_to_instant(c) -> Column:
    """Read a wall-clock timestamp that was written in UTC as an instant."""
    return F.timestamp_micros(ntz_epoch_micros(c))


def instant_epoch_micros(c) -> Column:
    return F.unix_micros(_col(c))


def epoch_seconds_to_wall(seconds: Column) -> Column:
    """Wall-clock ``TIMESTAMP_NTZ`` for an epoch-second count (no zone)."""
    return F.timestamp_add("SECOND", seconds, F.expr(_EPOCH_NTZ))


def epoch_ms_to_wib(ms) -> Column:
    """Epoch milliseconds to WIB wall-clock time, cut to whole seconds."""
    seconds = F.floor(_col(ms) / F.lit(1000))
    return epoch_seconds_to_wall(seconds + F.lit(WIB_OFFSET_SECONDS))


def utc_wall_to_wib(c) -> Column:
    """UTC wall-clock time to WIB wall-clock time."""
    return F.timestamp_add("HOUR", F.lit(7), _col(c))


def instant_to_wib(c) -> Column:
    """A ``TIMESTAMP`` instant as WIB wall-clock time (microseconds kept)."""
    micros = instant_epoch_micros(c) + F.lit(WIB_OFFSET_SECONDS * 1_000_000)
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH_NTZ))


def wall_epoch_ms(c) -> Column:
    """Epoch milliseconds of a wall-clock timestamp read as UTC."""
    return F.floor(ntz_epoch_micros(c) / F.lit(1000)).cast("bigint")


def instant_epoch_ms(c) -> Column:
    return F.floor(instant_epoch_micros(c) / F.lit(1000)).cast("bigint")


def wall_clock_text(c) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a wall-clock timestamp.

    ``date_format`` would read the timestamp in the session time zone and shift
    times that the zone skips; a cast to text does not.
    """
    return F.substring(_col(c).cast("string"), 1, 19)


def wall_clock_digits(c) -> Column:
    """``yyyyMMddHHmmss`` text of a wall-clock timestamp."""
    return F.regexp_replace(wall_clock_text(c), "[^0-9]", "")


def ntz_literal(text: str) -> Column:
    """A ``TIMESTAMP_NTZ`` literal from ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.expr(f"TIMESTAMP_NTZ'{text}'")


def instant_literal(text: str) -> Column:
    """A UTC instant literal from ``yyyy-MM-dd HH:mm:ss`` text."""
    return utc_wall_to_instant(ntz_literal(text))


_WALL_CLOCK = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"


def parse_wall_clock(text) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to ``TIMESTAMP_NTZ``; NULL when unreadable.

    The fields are taken apart with a regular expression and rebuilt with
    ``try_make_timestamp_ntz``, so no time zone is involved and impossible
    dates give NULL instead of an error.
    """
    t = _col(text)
    part = [F.regexp_extract(t, _WALL_CLOCK, i).try_cast("int") for i in range(1, 7)]
    made = F.try_make_timestamp_ntz(part[0], part[1], part[2], part[3], part[4], part[5])
    return F.when(t.rlike(_WALL_CLOCK), made)
