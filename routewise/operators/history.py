"""Reports over a range of run days.

All of them read ``W``: the worksheet rows of every Monday-to-Friday run day of a
range whose calendar row is usable, each with its ``run_date``. ``W`` is one plan over
a broadcast run table (see :func:`routewise.operators.report.worksheets`), so the
invoice and survey tables are scanned once for the whole range, not once per day.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routewise.functions.calendar import week_start
from routewise.operators.common import null_safe_join
from routewise.operators.report import run_day_outcomes, worksheets
from routewise.runs import RunSchedule, date_literal
from routewise.schema import MISSED_STOP, NON_BUY, SERVED_RECENTLY, YES
from routewise.sources.tables import Tables


def range_worksheets(tables: Tables, schedule: RunSchedule) -> DataFrame:
    """``W``: worksheet rows of every run day that can run, with ``run_date``."""
    return worksheets(tables, schedule, strict=False)


def _counts() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("due"),
        F.count_if(F.col("sale_made") == YES).alias("sold_on_day"),
        F.count_if(F.col("service_status") == SERVED_RECENTLY).alias("served_recently"),
    ]


def _missed() -> Column:
    return F.col("survey_result") == MISSED_STOP


def _explained() -> Column:
    return F.col("_survey_reason").isNotNull()


def daily_compliance_summary(w: DataFrame) -> DataFrame:
    """Per run day and region: due, sold, served recently, non-buy, explained and missed."""
    return w.groupBy("run_date", "region").agg(
        F.max("expected_day").alias("expected_day"),
        *_counts(),
        F.count_if(F.col("service_status") == NON_BUY).alias("non_buy"),
        F.count_if(_explained()).alias("explained"),
        F.count_if(_missed()).alias("missed"),
    )


def territory_miss_rates(w: DataFrame) -> DataFrame:
    """Per territory, the share of due visits over the range that ended as missed stops."""
    g = w.groupBy("territory").agg(
        F.max("region").alias("region"),
        F.count(F.lit(1)).alias("due_visits"),
        F.count_if(_missed()).alias("missed"),
        F.count_if(_explained()).alias("explained"),
    )
    return g.withColumn("miss_rate", F.col("missed") / F.col("due_visits"))


def region_weekly_scorecard(w: DataFrame) -> DataFrame:
    """Weekly service scorecard per region (weeks start on the Monday of the expected day)."""
    g = w.groupBy("region", week_start(F.col("expected_day")).alias("week")).agg(
        *_counts(),
        F.count_if(_missed()).alias("missed"),
        F.count_if(_explained()).alias("explained"),
    )
    return g.withColumn("completion_rate", (F.col("due") - F.col("missed")) / F.col("due"))


def repeat_missed_customers(w: DataFrame, min_missed: int = 2) -> DataFrame:
    """Customers (null as one) missed at least ``min_missed`` times over the range."""
    g = w.groupBy("customer_id").agg(
        F.count_if(_missed()).alias("missed_days"),
        F.count(F.lit(1)).alias("due_days"),
        F.min(F.when(_missed(), F.col("expected_day"))).alias("first_missed"),
        F.max(F.when(_missed(), F.col("expected_day"))).alias("last_missed"),
        F.max(F.struct("run_date", "customer_name", "territory")).alias("_latest"),
    )
    return g.where(F.col("missed_days") >= min_missed).select(
        "customer_id",
        F.col("_latest.customer_name").alias("customer_name"),
        F.col("_latest.territory").alias("territory"),
        "missed_days",
        "due_days",
        "first_missed",
        "last_missed",
    )


def customer_miss_streaks(w: DataFrame) -> DataFrame:
    """Per customer with a missed stop, its longest and current run of consecutive misses.

    Gaps and islands: within a customer's rows ordered by expected day, consecutive
    misses share ``position - position among misses``. A customer's partition holds
    one row per run day it was due, so its size is bounded by the range, not the data.
    """
    rows = w.select("customer_id", "expected_day", _missed().alias("missed"))
    by_customer = Window.partitionBy("customer_id").orderBy("expected_day")
    rows = rows.withColumn("pos", F.row_number().over(by_customer)).withColumn(
        "n", F.count(F.lit(1)).over(Window.partitionBy("customer_id"))
    )
    misses = rows.where("missed").withColumn(
        "island", F.col("pos") - F.row_number().over(Window.partitionBy("customer_id").orderBy("expected_day"))
    )
    islands = misses.groupBy("customer_id", "island").agg(
        F.count(F.lit(1)).alias("length"),
        F.min("expected_day").alias("start"),
        F.max("expected_day").alias("end"),
        F.max("pos").alias("last_pos"),
        F.max("n").alias("n"),
    )
    g = islands.groupBy("customer_id").agg(
        F.min(F.struct((-F.col("length")).alias("neg_len"), "start", "end")).alias("best"),
        F.sum(F.when(F.col("last_pos") == F.col("n"), F.col("length")).otherwise(0)).alias("current"),
    )
    return g.select(
        "customer_id",
        (-F.col("best.neg_len")).cast("int").alias("longest_streak"),
        F.col("best.start").alias("streak_start"),
        F.col("best.end").alias("streak_end"),
        F.col("current").cast("int").alias("current_streak"),
    )


def miss_recovery_days(w: DataFrame, invoices: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """For each missed stop, the customer's next sale after the expected day and days to it.

    ``also`` names further columns of the worksheet to keep.

    Sales are first reduced to one row per customer and day (the day's first sale and
    its first sale after midnight), so a customer's series is bounded by the number of
    days, however many lines it has; each missed stop then takes the next value along
    that series with a window.
    """
    missed = w.where(_missed()).select("run_date", "customer_id", "expected_day", *also)
    sales = invoices.where(
        F.col("customer_id").isNotNull()
        & F.col("invoice_ts").isNotNull()
        & F.col("total_cases").isNotNull()
        & (F.col("total_cases") != 0)
    )
    midnight = F.col("invoice_ts").cast("date").cast("timestamp_ntz")
    daily = sales.groupBy("customer_id", F.unix_date(F.col("invoice_ts").cast("date")).alias("day")).agg(
        F.min("invoice_ts").alias("first_ts"),
        F.min(F.when(F.col("invoice_ts") > midnight, F.col("invoice_ts"))).alias("first_after_midnight"),
    )
    probes = missed.where(F.col("customer_id").isNotNull()).select(
        "customer_id", F.unix_date(F.col("expected_day").cast("date")).alias("day")
    ).distinct()
    series = daily.withColumn("probe", F.lit(False)).unionByName(
        probes.select(
            "customer_id",
            "day",
            F.lit(None).cast("timestamp_ntz").alias("first_ts"),
            F.lit(None).cast("timestamp_ntz").alias("first_after_midnight"),
            F.lit(True).alias("probe"),
        )
    )
    order = Window.partitionBy("customer_id").orderBy("day")
    later = order.rangeBetween(1, Window.unboundedFollowing)
    same = order.rangeBetween(0, 0)
    series = series.withColumn(
        "recovery_ts", F.least(F.min("first_ts").over(later), F.min("first_after_midnight").over(same))
    )
    found = series.where("probe").select("customer_id", "day", "recovery_ts")
    keyed = missed.withColumn("day", F.unix_date(F.col("expected_day").cast("date")))
    out = keyed.join(found, ["customer_id", "day"], "left")
    return out.select(
        "run_date",
        "customer_id",
        "expected_day",
        "recovery_ts",
        F.datediff(F.col("recovery_ts").cast("date"), F.col("expected_day").cast("date")).alias("days_to_recovery"),
        *also,
    )


def miss_recovery_curve(w: DataFrame, invoices: DataFrame, observed_until: dt.date) -> DataFrame:
    """Per region, the share of missed customers without a purchase after each number of days.

    A customer who has not bought by ``observed_until`` counts as still out for as long as
    it was watched, and not at all after that (the Kaplan-Meier estimate). Cases are first
    counted by region and length, so the running products go over days, not over cases.
    """
    until, day = date_literal(observed_until), F.col("expected_day").cast("date")
    recovered = F.coalesce(F.col("recovery_ts").cast("date") <= until, F.lit(False))
    cases = miss_recovery_days(w, invoices, ["region"]).where("customer_id is not null")
    lengths = cases.groupBy(
        "region", F.when(recovered, F.col("days_to_recovery")).otherwise(F.datediff(until, day)).alias("days")
    ).agg(F.count("*").alias("ended"), F.count_if(recovered).alias("recovered"))
    by_days = Window.partitionBy("region").orderBy("days")
    at_risk = F.sum("ended").over(by_days.rowsBetween(0, Window.unboundedFollowing))
    still_out = F.product(1 - F.col("recovered") / F.col("at_risk")).over(by_days.rowsBetween(Window.unboundedPreceding, 0))
    curve = lengths.withColumn("at_risk", at_risk).withColumn("still_out", still_out)
    return curve.where("recovered > 0").select("region", "days", "at_risk", "recovered", "still_out")


def service_breaks(visits: Sequence[int], missed: Sequence[int], least: float) -> list[tuple[int, float, float, float]]:
    """Where the missed share of successive weeks shifts: (week, score, share before, share after).

    A stretch of weeks is cut where the misses so far differ most from what its overall share
    would give, if the score is at least ``least``; both parts are then judged in the same way.
    """
    found, open_ = [], [(0, len(visits))]
    while open_:
        first, end = open_.pop()
        n, m = sum(visits[first:end]), sum(missed[first:end])
        if not 0 < m < n:
            continue
        before_n = before_m = best = 0
        for week in range(first + 1, end):
            before_n, before_m = before_n + visits[week - 1], before_m + missed[week - 1]
            # The gaps are whole numbers, so that equal ones are exactly equal.
            gap = abs(before_m * n - m * before_n)
            if gap > best:
                best, at, left_n, left_m = gap, week, before_n, before_m
        score = best / math.sqrt(n * m * (n - m))
        if best and score >= least:
            found.append((at, score, left_m / left_n, (m - left_m) / (n - left_n)))
            open_ += [(first, at), (at, end)]
    return sorted(found)


def route_service_breaks(w: DataFrame, least: float) -> DataFrame:
    """The weeks in which a route's share of missed stops shifted lastingly.

    Visits are counted per route and week first, so a route's group holds one row per week
    of the range. A score of 1.36 comes up by chance in one of 20 steady routes, 1.63 in one
    of 100.
    """
    weekly = (
        w.where("route_code is not null")
        .groupBy("route_code", week_start(F.col("expected_day").cast("date")).alias("week"))
        .agg(F.count("*").alias("visits"), F.count_if(_missed()).alias("missed"))
    )

    def breaks(route: pd.DataFrame) -> pd.DataFrame:
        route = route.sort_values("week", ignore_index=True)
        found = service_breaks(route["visits"].tolist(), route["missed"].tolist(), least)
        rows = [(route["route_code"][0], route["week"][at], *values) for at, *values in found]
        return pd.DataFrame(rows, columns=["route_code", "week", "score", "rate_before", "rate_after"])

    return weekly.groupBy("route_code").applyInPandas(
        breaks, "route_code string, week date, score double, rate_before double, rate_after double"
    )


COMPARED = ["sale_made", "net_sales", "last_sale_date", "last_sale_amount", "service_status", "survey_result"]


def late_data_report_changes(tables: Tables, schedule: RunSchedule) -> DataFrame:
    """Worksheet rows of past run days that late invoice lines or surveys would have changed.

    ``final`` treats every row stamped by the run time as received by then: a row is
    received by T when ``least(received_ts, stamp) <= T``, so one rewrite of the
    receipt time serves every run day of the range at once.
    """
    known = run_day_outcomes(tables, schedule)
    on_time = tables.replace(
        invoices=tables.invoices.withColumn("received_ts", F.least("received_ts", "invoice_ts")),
        surveys=tables.surveys.withColumn("received_ts", F.least("received_ts", "completed_ts")),
    )
    final = run_day_outcomes(on_time, schedule).select(
        "run_date", "customer_id", *[F.col(c).alias(f"final_{c}") for c in COMPARED]
    )
    joined = null_safe_join(known, final, ["run_date", "customer_id"], how="inner", null_safe=["customer_id"])
    differs = None
    for c in COMPARED:
        d = ~F.col(c).eqNullSafe(F.col(f"final_{c}"))
        differs = d if differs is None else differs | d
    return joined.where(differs).select(
        F.col("run_date"),
        "customer_id",
        F.col("service_status").alias("known_service_status"),
        F.col("final_service_status"),
        F.col("survey_result").alias("known_survey_result"),
        F.col("final_survey_result"),
    )


def route_code_compliance(w: DataFrame) -> DataFrame:
    """Per route and weekday code, due visits, misses and completion over the range.

    Helps re-plan routes: a route whose visits on one weekday are often missed shows
    up as a low completion rate for that (route_code, day_of_week).
    """
    g = w.groupBy("route_code", "day_of_week").agg(
        F.count(F.lit(1)).alias("due_visits"),
        F.countDistinct("customer_id").alias("customers"),
        F.count_if(F.col("sale_made") == YES).alias("sold_on_day"),
        F.count_if(_missed()).alias("missed"),
        F.count_if(_explained()).alias("explained"),
    )
    return g.withColumn("completion_rate", (F.col("due_visits") - F.col("missed")) / F.col("due_visits"))


def outcome_changes(w: DataFrame) -> DataFrame:
    """Due visits whose result differs from the same customer's previous due visit.

    Flapping between served and missed points at unreliable visits. The window spans
    one customer's due run days, bounded by the range, not by the data.
    """
    keyed = w.where(F.col("customer_id").isNotNull())
    prev = Window.partitionBy("customer_id").orderBy("run_date")
    rows = keyed.select(
        "customer_id",
        "run_date",
        "expected_day",
        F.lag("run_date").over(prev).alias("previous_run_date"),
        F.lag("survey_result").over(prev).alias("previous_result"),
        "survey_result",
    )
    return rows.where(F.col("previous_run_date").isNotNull() & (F.col("previous_result") != F.col("survey_result")))
