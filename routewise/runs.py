"""Run days: the run times a worksheet is computed for, and their expected days.

A ``RunSchedule`` is a parameter, not data: a first and last run date, a time of day
and whether weekends run. It becomes a small DataFrame, one row per run date, whose
size is bounded by the date range, so operators may broadcast it. It also supplies
literal bounds (latest run time, earliest look-back start, expected-day range) that
operators put in front of their joins so Parquet scans skip row groups outside them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.functions.calendar import previous_workday, previous_workday_of
from routewise.schema import LOOKBACK_DAYS


def ts_literal(value: dt.datetime | dt.date) -> Column:
    """A timestamp_ntz literal that no session time zone can move."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_literal(value: dt.date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def parse_run_time(value: str | dt.datetime) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(value)


@dataclass(frozen=True)
class RunSchedule:
    """Run dates ``first`` to ``last`` at time of day ``at``.

    ``weekdays_only`` keeps Monday to Friday. ``lookback_days`` is the length of the
    recent-sale window (six days by default). ``skip_dates`` leaves run dates out,
    e.g. the days an interrupted backfill already wrote.
    """

    first: dt.date
    last: dt.date
    at: dt.time
    weekdays_only: bool = False
    lookback_days: int = LOOKBACK_DAYS
    skip_dates: tuple[dt.date, ...] = ()

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(f"first run date {self.first} is after the last {self.last}")

    @classmethod
    def single(cls, run_ts: str | dt.datetime, lookback_days: int = LOOKBACK_DAYS) -> RunSchedule:
        t = parse_run_time(run_ts)
        return cls(t.date(), t.date(), t.time(), False, lookback_days)

    @classmethod
    def daily(
        cls,
        first: str | dt.date,
        last: str | dt.date,
        at: str | dt.time = "08:00:00",
        weekdays_only: bool = True,
        lookback_days: int = LOOKBACK_DAYS,
    ) -> RunSchedule:
        first = dt.date.fromisoformat(first) if isinstance(first, str) else first
        last = dt.date.fromisoformat(last) if isinstance(last, str) else last
        at = dt.time.fromisoformat(at) if isinstance(at, str) else at
        return cls(first, last, at, weekdays_only, lookback_days)

    @property
    def span(self) -> int:
        return (self.last - self.first).days + 1

    @property
    def is_single(self) -> bool:
        return self.first == self.last

    def run_time(self, day: dt.date) -> dt.datetime:
        return dt.datetime.combine(day, self.at)

    # Literal bounds over all run days, used as pushed-down pre-filters.
    @property
    def latest_run_ts(self) -> dt.datetime:
        return self.run_time(self.last)

    @property
    def earliest_lookback(self) -> dt.datetime:
        return self.run_time(self.first) - dt.timedelta(days=self.lookback_days)

    @property
    def earliest_expected_day(self) -> dt.datetime:
        return previous_workday_of(self.run_time(self.first))

    @property
    def latest_expected_day(self) -> dt.datetime:
        return previous_workday_of(self.run_time(self.last))

    def frame(self, spark: SparkSession) -> DataFrame:
        """One row per run date: run_date, run_ts, expected_day, run_midnight, lookback_start."""
        at = self.at.strftime("%H:%M:%S.%f")
        days = spark.range(self.span).select(
            F.date_add(date_literal(self.first), F.col("id").cast("int")).alias("run_date")
        )
        if self.weekdays_only:
            days = days.where(~F.dayofweek("run_date").isin(1, 7))
        if self.skip_dates:
            days = days.where(~F.col("run_date").isin([date_literal(d) for d in self.skip_dates]))
        run_ts = F.concat(F.col("run_date").cast("string"), F.lit(" " + at)).cast("timestamp_ntz")
        return days.select(
            "run_date",
            run_ts.alias("run_ts"),
            previous_workday(F.col("run_date")).alias("expected_day"),
            F.col("run_date").cast("timestamp_ntz").alias("run_midnight"),
            (run_ts - F.expr(f"INTERVAL {int(self.lookback_days)} DAYS")).alias("lookback_start"),
        )
