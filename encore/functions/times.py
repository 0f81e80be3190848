"""Time parsing and period labels as built-in Spark expressions.

All results are zone-less (`timestamp_ntz`) UTC values computed without reading the
session time zone, so a job gives the same answer whatever `spark.sql.session.timeZone` is.
Text fields are built from `hour`, `minute`, `year` and `month`, which read a zone-less value
as it is; `date_format` would first convert it to an instant in the session zone, which moves
wall-clock times that fall into a daylight-saving gap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed offset of the listener's local clock, in hours east of UTC.
LOCAL_OFFSET_HOURS = 7

# ISO-8601 date-time: date, 'T' or space, time, optional fraction, optional 'Z' or +hh:mm offset.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$"
# Basic history end time: 'yyyy-MM-dd HH:mm' in UTC.
BASIC_END_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$"
# Local ISO time of a load event, with or without a fraction.
LOCAL_ISO = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?$"

# Largest epoch second that is still in year 9999, and the first second of year 1.
MAX_EPOCH_SECOND = 253402300799
MIN_EPOCH_SECOND = -62135596800


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_instant(ts: Column | str) -> Column:
    """ISO-8601 text to a zone-less UTC timestamp; NULL when it is not a valid date-time.

    Text without an offset is UTC; an offset converts to UTC. Bare numbers, other text and
    impossible dates (2021-02-30) give NULL.
    """
    s = _col(ts)
    has_zone = s.endswith("Z") | F.substring(s, -6, 1).isin("+", "-")
    zoned = F.when(has_zone, s).otherwise(F.concat(s, F.lit("Z")))
    instant = zoned.try_cast("timestamp")
    return F.when(s.rlike(ISO_INSTANT), F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch_ntz()))


def parse_basic_end_time(end_time: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm' UTC text to a zone-less timestamp; NULL if malformed."""
    s = _col(end_time)
    return F.when(s.rlike(BASIC_END_TIME), F.concat(s, F.lit(":00")).try_cast("timestamp_ntz"))


def parse_local_iso(text: Column | str) -> Column:
    """Local ISO time text (with or without fraction) to a zone-less timestamp."""
    s = _col(text)
    return F.when(s.rlike(LOCAL_ISO), s.try_cast("timestamp_ntz"))


def shift_hours(ts: Column | str, hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Wall-clock time at a fixed offset from a zone-less UTC timestamp."""
    return F.timestamp_add("HOUR", F.lit(hours), _col(ts)) if hours else _col(ts)


def epoch_seconds_to_local(seconds: Column | str, hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Epoch seconds plus a fixed offset, as a zone-less timestamp; NULL beyond year 9999.

    The addition cannot overflow into an error: an out-of-range value becomes NULL.
    """
    x = F.try_add(_col(seconds), F.lit(hours * 3600).cast("bigint"))
    in_range = (x >= MIN_EPOCH_SECOND) & (x <= MAX_EPOCH_SECOND)
    return F.when(in_range, F.timestamp_add("SECOND", x, _epoch_ntz()))


def clock_hm(ts: Column | str) -> Column:
    """'HH:mm' text of a zone-less timestamp."""
    c = _col(ts)
    return F.when(c.isNotNull(), F.format_string("%02d:%02d", F.hour(c), F.minute(c)))


def clock_h(ts: Column | str) -> Column:
    """Two-digit hour text of a zone-less timestamp."""
    c = _col(ts)
    return F.when(c.isNotNull(), F.format_string("%02d", F.hour(c)))


def month_label(ts: Column | str) -> Column:
    """'yyyy-MM' label of a zone-less timestamp or date."""
    c = _col(ts)
    return F.when(c.isNotNull(), F.format_string("%04d-%02d", F.year(c), F.month(c)))


def day_label(ts: Column | str) -> Column:
    """'yyyy-MM-dd' label of a zone-less timestamp or date."""
    return F.to_date(_col(ts)).cast("string")


def month_index(ts: Column | str) -> Column:
    """Months since year 0: consecutive months differ by exactly one."""
    c = _col(ts)
    return F.year(c) * 12 + F.month(c) - 1


def day_index(ts: Column | str) -> Column:
    """Days since 1970-01-01; leap days count."""
    return F.unix_date(F.to_date(_col(ts)))


def month_index_label(idx: Column | str) -> Column:
    """'yyyy-MM' label of a month index."""
    i = _col(idx)
    return F.when(i.isNotNull(), F.format_string("%04d-%02d", F.floor(i / 12).cast("int"), (i % 12 + 1).cast("int")))


def day_index_label(idx: Column | str) -> Column:
    """'yyyy-MM-dd' label of a day index."""
    return F.date_from_unix_date(_col(idx).cast("int")).cast("string")


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds since 1970-01-01 of a zone-less timestamp, read as UTC (fraction dropped)."""
    c = _col(ts)
    return (F.unix_date(F.to_date(c)).cast("bigint") * 86400 + F.hour(c) * 3600 + F.minute(c) * 60
            + F.floor(F.second(c)).cast("bigint"))
