"""Calendar arithmetic and the decoding of calendar labels."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from routewise.schema import PHASE_CODES, WEEKDAY_CODES


def truncate_to_day(ts: Column) -> Column:
    """Midnight of a timestamp's day, kept as timestamp_ntz."""
    return ts.cast("date").cast("timestamp_ntz")


def previous_workday(ts: Column) -> Column:
    """The last workday before ``ts``: Friday from a Monday or a Sunday, else the day before.

    Holidays are ignored. Returns midnight as timestamp_ntz.
    """
    day = ts.cast("date")
    weekday = F.dayofweek(day)  # Sunday = 1, Monday = 2
    back = F.when(weekday == 2, 3).when(weekday == 1, 2).otherwise(1)
    return F.date_sub(day, back).cast("timestamp_ntz")


def previous_workday_of(run_ts: dt.datetime) -> dt.datetime:
    """The same rule for a run time given as a parameter, used to fold constants."""
    back = {0: 3, 6: 2}.get(run_ts.weekday(), 1)
    day = run_ts.date() - dt.timedelta(days=back)
    return dt.datetime(day.year, day.month, day.day)


def _decode(label: Column, codes: dict[str, int]) -> Column:
    """Exact, case-sensitive label lookup; null for anything not listed."""
    branches = [(label == name, code) for name, code in codes.items()]
    first, *rest = branches
    expr = reduce(lambda acc, b: acc.when(b[0], b[1]), rest, F.when(first[0], first[1]))
    return expr.otherwise(F.lit(None)).cast("int")


def decode_weekday(day_name: Column) -> Column:
    """``Sunday`` ... ``Saturday`` to 1 ... 7; null for any other text."""
    return _decode(day_name, WEEKDAY_CODES)


def decode_phase(phase_name: Column) -> Column:
    """``One`` ... ``Four`` to 1 ... 4; null for any other text."""
    return _decode(phase_name, PHASE_CODES)


def week_start(ts: Column) -> Column:
    """The Monday on or before the date of ``ts``, as a date."""
    return F.trunc(ts.cast("date"), "week")
