"""Event-time expressions.

Report times are local wall-clock readings with no zone.  They are kept as
``TIMESTAMP_NTZ`` and every conversion here is zone-free, so results never
depend on ``spark.sql.session.timeZone`` (casting to ``TIMESTAMP`` or using
``timestampdiff`` would shift values across daylight-saving changes).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO local time with a mandatory fraction of 1 to 6 ASCII digits.
EVENT_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}\z"

MS_PER_DAY = 86_400_000
# Largest epoch milliseconds that a timestamp, which counts microseconds in 64 bits, can hold.
MAX_EPOCH_MS = 9_223_372_036_854_775


def _epoch_date() -> Column:
    return F.lit("1970-01-01").cast("date")


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: Column | str) -> Column:
    """Event time from ``yyyy-MM-ddTHH:mm:ss.f{1,6}`` text, truncated to milliseconds.

    Anything else (blank, ``N/A``, no fraction, 7+ fraction digits, a blank for
    ``T``, padding, impossible dates such as 31 February) gives null.
    """
    t = _col(text)
    millis_text = F.concat(F.substring(t, 1, 20), F.rpad(F.substring(t, 21, 3), 3, "0"))
    return F.when(t.rlike(EVENT_TIME_SHAPE), millis_text.try_cast("timestamp_ntz"))


def time_of_day_ms(ts: Column | str) -> Column:
    """Milliseconds since midnight of a ``TIMESTAMP_NTZ`` (sub-millisecond part dropped)."""
    t = _col(ts)
    seconds = F.date_part(F.lit("SECOND"), t)  # decimal seconds with microseconds
    return (F.hour(t).cast("long") * 3_600_000 + F.minute(t).cast("long") * 60_000
            + F.floor(seconds * 1000).cast("long"))


def epoch_millis(ts: Column | str) -> Column:
    """Whole milliseconds from 1970-01-01 00:00 wall-clock time to ``ts``."""
    t = _col(ts)
    days = F.datediff(F.to_date(t), _epoch_date()).cast("long")
    return days * MS_PER_DAY + time_of_day_ms(t)


def from_epoch_millis(ms: Column | str) -> Column:
    """``TIMESTAMP_NTZ`` that is ``ms`` milliseconds after 1970-01-01 00:00; null if out of range."""
    m = _col(ms)
    inside = F.when(m.between(-MAX_EPOCH_MS, MAX_EPOCH_MS), m)
    days = F.floor(inside.cast("decimal(20,0)") / MS_PER_DAY).cast("int")
    seconds = (F.pmod(inside, F.lit(MS_PER_DAY)) / F.lit(1000)).cast("decimal(18,3)")
    return _epoch_ntz() + F.make_dt_interval(days, F.lit(0), F.lit(0), seconds)


def floor_to_day(ts: Column | str) -> Column:
    """Midnight of the event's day, still ``TIMESTAMP_NTZ``."""
    return F.to_date(_col(ts)).cast("timestamp_ntz")


def day_label(ts: Column | str) -> Column:
    """Report label of the day, ``dd-MM-yyyy``."""
    return F.date_format(F.to_date(_col(ts)), "dd-MM-yyyy")


def format_ts(ts: Column | str, day: bool = True) -> Column:
    """``dd-MM-yyyy``, or ``dd-MM-yyyy HH:mm:ss`` with ``day=False``, of a ``TIMESTAMP_NTZ``."""
    if day:
        return day_label(ts)
    t = _col(ts)
    # date_format with a time pattern would pass through the session zone; hour, minute and
    # second read the wall-clock fields directly.
    clock = F.concat_ws(":", *[F.lpad(part.cast("string"), 2, "0")
                               for part in (F.hour(t), F.minute(t), F.second(t))])
    return F.concat_ws(" ", day_label(t), clock)


def event_instant(ts: Column | str) -> Column:
    """``TIMESTAMP`` whose internal value equals the wall-clock reading of ``ts``.

    Streaming watermarks need ``TIMESTAMP``; this keeps window boundaries on
    the wall-clock grid without consulting the session time zone.
    """
    return F.timestamp_millis(epoch_millis(ts))


def wall_clock(instant: Column | str) -> Column:
    """Inverse of :func:`event_instant`: back to ``TIMESTAMP_NTZ``."""
    return from_epoch_millis(F.unix_millis(_col(instant)))
