"""Reports that follow up on misses: who to revisit, whose stops they were, what the worksheet overlooked.

Reports over a range of run days take ``w``, its worksheet rows (see
:func:`routewise.operators.history.range_worksheets`), and the schedule that ``w`` was
built for. Invoices and surveys are reduced to one row per run day and customer first.
"""

from __future__ import annotations

import datetime as dt
import itertools

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routewise.functions.calendar import week_start
from routewise.functions.text import is_missing_text
from routewise.operators.common import deal_out, distinct_lines, first_by
from routewise.operators.daily import missed_stop_list
from routewise.operators.sales import first_run_date, received_by
from routewise.operators.schedule import route_day_codes
from routewise.runs import RunSchedule, date_literal, parse_run_time, ts_literal
from routewise.schema import MISSED_STOP, NO
from routewise.sources.tables import Tables


def _on_expected_days(rows: DataFrame, stamp: str, schedule: RunSchedule) -> DataFrame:
    """Rows stamped on a run's expected day, at any time of day, with run_date and run_ts."""
    end = schedule.latest_expected_day + dt.timedelta(days=1)
    dated = rows.where((F.col(stamp) >= ts_literal(schedule.earliest_expected_day)) & (F.col(stamp) < ts_literal(end)))
    runs = schedule.frame(rows.sparkSession).select("run_date", "run_ts", F.col("expected_day").cast("date").alias("_day"))
    return dated.join(F.broadcast(runs), F.col(stamp).cast("date") == F.col("_day")).drop("_day")


def driver_missed_stops(w: DataFrame, surveys: DataFrame, schedule: RunSchedule) -> DataFrame:
    """Missed stops per week and the driver who had surveyed the customer most recently.

    A survey counts from the first run that it had been completed and received for. The
    latest survey of each customer and first run is carried forward over the run days, so
    no window is longer than the range, however many surveys a customer has.
    """
    known = F.greatest("received_ts", "completed_ts")
    surveyed = (
        surveys.where(F.col("driver_code").isNotNull() & F.col("customer_num").isNotNull() & F.col("completed_ts").isNotNull())
        .where((F.col("received_ts") <= ts_literal(schedule.latest_run_ts)) & (F.col("completed_ts") <= ts_literal(schedule.latest_run_ts)))
        .groupBy(
            F.col("customer_num").alias("customer_id"),
            F.greatest(first_run_date(known, schedule), date_literal(schedule.first)).alias("run_date"),
        )
        .agg(F.max(F.struct("completed_ts", "response_id", "driver_code")).alias("latest"))
    )
    missed = w.where(F.col("survey_result") == MISSED_STOP).select("customer_id", "run_date", "expected_day")
    so_far = Window.partitionBy("customer_id").orderBy("run_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    events = missed.unionByName(surveyed, allowMissingColumns=True).withColumn("latest", F.max("latest").over(so_far))
    return (
        events.where(F.col("expected_day").isNotNull())
        .groupBy(F.col("latest.driver_code").alias("driver_code"), week_start(F.col("expected_day")).alias("week"))
        .agg(
            F.count(F.lit(1)).alias("missed"),
            (F.countDistinct("customer_id") + F.max(F.col("customer_id").isNull().cast("int"))).alias("customers"),
        )
    )


def overlooked_evidence(w: DataFrame, invoices: DataFrame, surveys: DataFrame, schedule: RunSchedule) -> DataFrame:
    """Due visits with an invoice or a survey reason of the expected day that the worksheet overlooks.

    The worksheet counts only what is stamped at midnight of that day, and only the first
    survey. Here every line and response of the day counts that the run could know.
    """
    known = F.col("received_ts") <= F.col("run_ts")
    lines = (
        _on_expected_days(invoices, "invoice_ts", schedule).where(known)
        .groupBy("run_date", "customer_id")
        .agg(F.countDistinct("invoice_no", "line_no").alias("lines"))
    )
    reasons = (
        _on_expected_days(surveys, "completed_ts", schedule).where(known & ~is_missing_text(F.col("reason")))
        .groupBy("run_date", F.col("customer_num").alias("customer_id"))
        .agg(F.min(F.struct("response_id", "reason")).alias("first"))
    )
    keys = ["run_date", "customer_id"]
    lost_lines = F.when(F.col("sale_made") == NO, F.coalesce("lines", F.lit(0))).otherwise(0)
    return (
        w.select(*keys, "survey_result", "sale_made", "_survey_reason")
        .join(lines, keys, "left")
        .join(reasons, keys, "left")
        .select(
            *keys,
            "survey_result",
            lost_lines.cast("long").alias("overlooked_lines"),
            F.when(F.col("_survey_reason").isNull(), F.col("first.reason")).alias("overlooked_reason"),
        )
        .where("customer_id is not null and (overlooked_lines > 0 or overlooked_reason is not null)")
    )


def route_outages(w: DataFrame, invoices: DataFrame, schedule: RunSchedule, min_due: int = 3) -> DataFrame:
    """Routes of at least ``min_due`` due customers, none of whom had an invoice of the day at run time.

    ``billed_late`` counts the customers whose invoice of that day came after the run; with 0,
    the route most likely did not run.
    """
    billed = (
        _on_expected_days(invoices, "invoice_ts", schedule)
        .groupBy("run_date", "customer_id")
        .agg(
            F.bool_or(F.col("received_ts") <= F.col("run_ts")).alias("in_time"),
            F.bool_or(F.col("received_ts") > F.col("run_ts")).alias("late"),
        )
    )
    return (
        w.where(F.col("customer_id").isNotNull() & F.col("route_code").isNotNull())
        .select("run_date", "customer_id", "route_code", "expected_day", "survey_result")
        .join(billed, ["run_date", "customer_id"], "left")
        .groupBy("run_date", "route_code", "expected_day")
        .agg(
            F.count(F.lit(1)).alias("due"),
            F.count_if(F.col("survey_result") == MISSED_STOP).alias("missed"),
            F.count_if("late").alias("billed_late"),
            F.count_if("in_time").alias("billed"),
        )
        .where((F.col("due") >= min_due) & (F.col("billed") == 0))
        .drop("billed")
    )


def _planned_days(codes: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per date, the slot planned by its week's commonest phase and the slot its calendar row gives.

    One row per date whose week has a phase: visit_date, phase, day_of_week, cal_phase,
    cal_day, valid. Weeks run from Monday to Sunday; ties go to the smaller phase.
    """
    by_phase = codes.where("phase is not null").groupBy(week_start(F.col("cal_date")).alias("week"), "phase").count()
    weeks = by_phase.groupBy("week").agg(F.max(F.struct("count", (-F.col("phase")).alias("low"))).alias("best"))
    day = F.explode(F.sequence(date_literal(first), date_literal(last)))
    days = codes.sparkSession.range(1).select(day.alias("visit_date")).withColumn("week", week_start(F.col("visit_date")))
    rows = codes.select(
        F.col("cal_date").alias("_at"), F.col("phase").alias("cal_phase"), F.col("day_of_week").alias("cal_day"), "valid"
    )
    return (
        days.join(weeks, "week")
        .join(rows, F.col("visit_date").cast("timestamp_ntz") == F.col("_at"), "left")
        .select(
            "visit_date",
            (-F.col("best.low")).alias("phase"),
            F.dayofweek("visit_date").alias("day_of_week"),
            "cal_phase",
            "cal_day",
            F.coalesce("valid", F.lit(False)).alias("valid"),
        )
    )


def unchecked_visits(stops: DataFrame, invoices: DataFrame, phases: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Planned visits that no worksheet lists: weekends, failed runs and wrong calendar slots.

    ``invoiced`` tells whether the customer has an invoice of that date all the same. The
    days are one small row each and are broadcast; days that are checked drop out before
    the schedule is read.
    """
    weekend = F.col("day_of_week").isin(1, 7)
    cause = F.when(weekend, "weekend").when(~F.col("valid"), "run_failed").otherwise("wrong_slot")
    days = _planned_days(route_day_codes(phases), first, last).withColumn("cause", cause)
    same = (F.col("phase") == F.col("cal_phase")) & (F.col("day_of_week") == F.col("cal_day"))
    days = days.where((F.col("cause") != "wrong_slot") | ~same)
    slots = stops.where("customer_id is not null").select("customer_id", "phase", "day_of_week")
    planned = slots.join(F.broadcast(days), ["phase", "day_of_week"]).select("visit_date", "customer_id", "cause").distinct()
    elsewhere = days.where("cause = 'wrong_slot'").select(
        "visit_date", F.col("cal_phase").alias("phase"), F.col("cal_day").alias("day_of_week")
    )
    listed = slots.join(F.broadcast(elsewhere), ["phase", "day_of_week"]).select("visit_date", "customer_id")
    keys = ["visit_date", "customer_id"]
    in_range = (F.col("invoice_ts") >= ts_literal(first)) & (F.col("invoice_ts") < ts_literal(last + dt.timedelta(days=1)))
    billed = invoices.where(in_range).select(F.col("invoice_ts").cast("date").alias("visit_date"), "customer_id").distinct()
    return (
        planned.join(listed, keys, "left_anti")
        .join(billed.withColumn("billed", F.lit(True)), keys, "left")
        .select(*keys, "cause", F.coalesce("billed", F.lit(False)).alias("invoiced"))
    )


def _next_visits(stops: DataFrame, phases: DataFrame, today: Column) -> DataFrame:
    """Per customer, the earliest date from today on whose calendar slot it has a stop in."""
    day = F.col("cal_date").cast("date")
    # At most 28 slots.
    slots = route_day_codes(phases).where(F.col("valid") & (day >= today)).groupBy("phase", "day_of_week").agg(F.min(day).alias("next_visit"))
    return stops.join(F.broadcast(slots), ["phase", "day_of_week"]).groupBy("customer_id").agg(F.min("next_visit").alias("next_visit"))


def usual_purchases(invoices: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Per customer, its number of sale days, their mean cases and the last of them.

    A sale day is a date before today whose lines, as received by the run time, sum to more
    than 0 cases. Customers without one have no row.
    """
    known = received_by(invoices, run_time).where(
        (F.col("invoice_ts") < ts_literal(run_time.date())) & F.col("customer_id").isNotNull()
    )
    days = distinct_lines(known).groupBy("customer_id", F.col("invoice_ts").cast("date").alias("day")).agg(
        F.sum(F.coalesce("total_cases", F.lit(0.0))).alias("cases")
    )
    return days.where("cases > 0").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("sale_days"), F.avg("cases").alias("mean_cases"), F.max("day").alias("last_sale_day")
    )


def redelivery_plan(tables: Tables, run_ts) -> DataFrame:
    """Each missed stop with its next regular visit and what the customer usually buys.

    Customers without a sale day (see :func:`usual_purchases`) get 0 of them.
    """
    run_time = parse_run_time(run_ts)
    today = date_literal(run_time.date())
    usual = usual_purchases(tables.invoices, run_time)
    missed = missed_stop_list(tables, run_ts).select("customer_id", "customer_name", "territory", "region", "expected_day")
    return (
        missed.join(_next_visits(tables.stops, tables.phases, today), "customer_id", "left")
        .join(usual, "customer_id", "left")
        .select(
            *missed.columns,
            "next_visit",
            F.datediff("next_visit", today).alias("days_to_next_visit"),
            F.coalesce("sale_days", F.lit(0)).cast("long").alias("sale_days"),
            "mean_cases",
            "last_sale_day",
        )
    )


def loaded_trucks(customers: dict[int, int], capacity: int) -> list[tuple[int, int, int]]:
    """Trucks of one route, for its numbers of customers by cases: (cases, truck, customers).

    The largest orders are placed first, each on the first truck with room for it, so no two
    trucks could be loaded onto one. An order above the capacity has a truck of its own.
    """
    free, loads = [], []
    for cases, left in sorted(customers.items(), reverse=True):
        for truck in itertools.count():
            if not left:
                break
            if truck == len(free):
                free.append(max(capacity, cases))
            many = min(left, free[truck] // cases)
            if many:
                free[truck] -= many * cases
                loads.append((cases, truck + 1, many))
                left -= many
    return loads


def truck_load_plan(tables: Tables, run_ts, capacity: int) -> DataFrame:
    """Which truck of its route each customer due on the run's own day rides on.

    ``cases`` is what the customer usually buys on a sale day, rounded up, or 1 without one.
    Customers of a route are counted by their cases, trucks are loaded from these counts, and
    the customers then dealt to them. Fails if the calendar has no valid row for the day.
    """
    run_time = parse_run_time(run_ts)
    codes = route_day_codes(tables.phases).where(F.col("cal_date") == ts_literal(run_time.date())).where("valid").first()
    if codes is None:
        raise ValueError(f"route calendar has no valid row for {run_time.date()}")
    due = tables.stops.where((F.col("phase") == codes.phase) & (F.col("day_of_week") == codes.day_of_week))
    due = first_by(due.where("customer_id is not null"), ["customer_id"], "line_no", ["line_no", "route_code"])
    cases = F.coalesce(F.ceil("mean_cases"), F.lit(1)).cast("long")
    usual = usual_purchases(tables.invoices, run_time)
    orders = due.join(usual, "customer_id", "left").select("customer_id", "route_code", cases.alias("cases"))
    counts = orders.groupBy("route_code", "cases").agg(F.count("*").alias("customers"))

    def load(route: pd.DataFrame) -> pd.DataFrame:
        found = loaded_trucks(dict(zip(route["cases"].tolist(), route["customers"].tolist())), capacity)
        out = pd.DataFrame(found, columns=["cases", "truck", "customers"])
        out["upto"] = out.groupby("cases")["customers"].cumsum()
        return out.assign(route_code=route["route_code"].iloc[0], after=out["upto"] - out["customers"])[
            ["route_code", "cases", "truck", "after", "upto"]
        ]

    trucks = counts.groupBy("route_code").applyInPandas(load, "route_code string, cases long, truck int, after long, upto long")
    return deal_out(orders, ["route_code", "cases"], "customer_id", trucks)
