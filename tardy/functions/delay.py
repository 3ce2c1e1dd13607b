"""Free-text delay to minutes, as column expressions.

The rules are the feed's fixed rules, applied in order:

1. Text of ASCII digits only is that many minutes.
2. Text holding both ``:`` and ``est`` (any case) is an estimated end time and is
   read by :func:`delay_until`; it never falls back to the other rules.
3. Otherwise the text is cut into numbers, each with the text that trails it up
   to the next number.  A number is an integer, a decimal or ``int/int``; any
   other shape or a zero denominator fails the whole value.  A number whose
   trailing text holds an ``h`` (any case) is hours.  The numbers are summed,
   or averaged when the text holds a ``-`` or ``/`` anywhere.  No number is 0.

All of it runs as higher-order array expressions inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tardy.functions.timefn import time_of_day_ms

# A number (digits, optionally joined by `.` or `/` to more digits) and its trailing text.
NUMBER_TOKEN = r"([0-9]+(?:[./][0-9]+)*+)([^0-9]*)"
# Common shapes read without the token fold; each gives what the general rules give.
# "46-60 Min": two integers around a hyphen, no hours; the hyphen makes it a mean.
RANGE_SHAPE = r"^([0-9]+)-([0-9]+)( [^0-9hH./-]*)?$"
# "38 MINS": one integer, then text with no digit, point, slash, hyphen or hour mark.
SINGLE_SHAPE = r"^([0-9]+)[^0-9hH./-]+$"
# Lower-cased end-time text: a 12-hour clock time with no blank before am/pm.
END_TIME_PATTERN = r"^[^0-9m]*(1[0-2]|0?[1-9]):([0-5]?[0-9])([ap])m"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_end_time_text(text: Column | str) -> Column:
    """True for text that states an estimated end time (``:`` and ``est``, any case)."""
    t = _col(text)
    return t.contains(":") & F.lower(t).contains("est")


def _number_value(token: Column) -> Column:
    parts = F.split(token, "/")
    ratio = F.try_divide(F.get(parts, 0).try_cast("double"), F.get(parts, 1).try_cast("double"))
    return (F.when(token.rlike(r"^[0-9]+(\.[0-9]+)?$"), token.try_cast("double"))
             .when(token.rlike(r"^[0-9]+/[0-9]+$"), ratio))


def delay_minutes(text: Column | str) -> Column:
    """Minutes stated by delay text under rules 1 and 3 (end times are not handled here).

    One pass over the tokens folds (sum, count, failed); the sum runs left to
    right, as the rules state it.  An ``h`` in a token can only sit in its
    trailing text, since the number part is digits, points and slashes.
    """
    t = _col(text)
    tokens = F.regexp_extract_all(t, F.lit(NUMBER_TOKEN), 0)
    start = F.struct(F.lit(0.0).alias("total"), F.lit(0).alias("n"), F.lit(False).alias("failed"))

    def step(acc: Column, token: Column) -> Column:
        number = F.regexp_extract(token, r"^[0-9]+(?:[./][0-9]+)*+", 0)
        value = _number_value(number) * F.when(token.rlike("[hH]"), F.lit(60.0)).otherwise(F.lit(1.0))
        return F.struct((acc["total"] + F.coalesce(value, F.lit(0.0))).alias("total"),
                        (acc["n"] + 1).alias("n"), (acc["failed"] | value.isNull()).alias("failed"))

    def finish(acc: Column) -> Column:
        return (F.when(acc["failed"], F.lit(None).cast("double"))
                 .when(acc["n"] == 0, F.lit(0.0))
                 .when(t.rlike("[-/]"), acc["total"] / acc["n"])
                 .otherwise(acc["total"]))

    low = F.regexp_extract(t, RANGE_SHAPE, 1).try_cast("double")
    high = F.regexp_extract(t, RANGE_SHAPE, 2).try_cast("double")
    return (F.when(t.isNull(), F.lit(None).cast("double"))
             .when(t.rlike("^[0-9]+$"), t.try_cast("double"))
             .when(t.rlike(RANGE_SHAPE), (low + high) / 2)
             .when(t.rlike(SINGLE_SHAPE), F.regexp_extract(t, SINGLE_SHAPE, 1).try_cast("double"))
             .otherwise(F.aggregate(tokens, start, step, finish)))


def delay_until(text: Column | str, event_time: Column | str) -> Column:
    """Minutes from the event's time of day to an estimated end time such as ``est 8:30am``.

    The difference is taken in seconds modulo one day, rounded down to a whole
    second, then divided by 60.  Text that is not a 12-hour clock time gives null.
    """
    low = F.lower(_col(text))
    hour = F.regexp_extract(low, END_TIME_PATTERN, 1).try_cast("int")
    minute = F.regexp_extract(low, END_TIME_PATTERN, 2).try_cast("int")
    meridiem = F.regexp_extract(low, END_TIME_PATTERN, 3)
    end_ms = ((hour % 12) + F.when(meridiem == "p", 12).otherwise(0)).cast("long") * 3_600_000 \
        + minute.cast("long") * 60_000
    gap_ms = F.pmod(end_ms - time_of_day_ms(event_time), F.lit(86_400_000))
    minutes = F.floor(gap_ms / 1000) / 60.0
    return F.when(low.rlike(END_TIME_PATTERN) & _col(event_time).isNotNull(), minutes.cast("double"))
