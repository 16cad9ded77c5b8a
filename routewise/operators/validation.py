"""Checks of the schedule, the calendar and the territory lookup."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routewise.functions.calendar import decode_phase, decode_weekday
from routewise.operators.common import first_by
from routewise.operators.schedule import first_due_stops, route_day_codes
from routewise.runs import date_literal


def _problem_list(*flags: tuple[str, Column]) -> Column:
    """Sorted array of the names whose condition holds."""
    named = F.array(*[F.when(cond, F.lit(name)) for name, cond in flags])
    return F.array_sort(F.filter(named, lambda x: x.isNotNull()))


def calendar_validation(phases: DataFrame) -> DataFrame:
    """Every problem of the route calendar that can fail or mislead a daily run."""
    by_date = Window.partitionBy("cal_date").orderBy("line_no")
    rows = phases.withColumn("_rank", F.row_number().over(by_date))
    dow = decode_weekday(F.col("day_name"))
    checks = {
        "repeated_date": F.col("_rank") > 1,
        "bad_day_label": dow.isNull(),
        "bad_phase_label": decode_phase(F.col("phase_name")).isNull(),
        "label_mismatch": dow.isNotNull() & (dow != F.dayofweek("cal_date")),
    }
    row_problems = rows.select(
        "cal_date",
        F.explode(F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in checks.items()]), lambda x: x.isNotNull())).alias(
            "problem"
        ),
        "line_no",
        "day_name",
        "phase_name",
    )
    # Dates inside the calendar's span that have no row at all. The span is one row,
    # and the generated dates are bounded by it.
    span = phases.agg(F.min("cal_date").alias("lo"), F.max("cal_date").alias("hi"))
    all_days = span.select(
        F.explode(F.sequence(F.col("lo").cast("date"), F.col("hi").cast("date"))).alias("_day")
    ).select(F.col("_day").cast("timestamp_ntz").alias("cal_date"))
    missing = all_days.join(phases.select("cal_date").distinct(), "cal_date", "left_anti").select(
        "cal_date",
        F.lit("missing_date").alias("problem"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.lit(None).cast("string").alias("day_name"),
        F.lit(None).cast("string").alias("phase_name"),
    )
    return row_problems.unionByName(missing)


def stop_validation(stops: DataFrame, region_lookup: DataFrame) -> DataFrame:
    """Schedule rows that are incomplete, unmatched or contradict an earlier row."""
    known = region_lookup.select("territory").where(F.col("territory").isNotNull()).distinct()
    known = known.withColumn("_known", F.lit(True))
    s = stops.join(known, "territory", "left")
    # Rows without a customer cannot repeat or contradict a row, so they skip the
    # per-customer windows instead of all landing in one window partition.
    keyed = s.where(F.col("customer_id").isNotNull())
    slot = Window.partitionBy("customer_id", "phase", "day_of_week").orderBy("line_no")
    earlier = Window.partitionBy("customer_id").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    keyed = keyed.withColumn("_slot_rank", F.row_number().over(slot))
    keyed = keyed.withColumn("_lo", F.min("territory").over(earlier)).withColumn("_hi", F.max("territory").over(earlier))
    unkeyed = s.where(F.col("customer_id").isNull()).select(
        "*",
        F.lit(1).alias("_slot_rank"),
        F.lit(None).cast("string").alias("_lo"),
        F.lit(None).cast("string").alias("_hi"),
    )
    s = keyed.unionByName(unkeyed)
    has_slot = F.col("customer_id").isNotNull() & F.col("phase").isNotNull() & F.col("day_of_week").isNotNull()
    conflict = (
        F.col("customer_id").isNotNull()
        & F.col("territory").isNotNull()
        & F.col("_lo").isNotNull()
        & ((F.col("_lo") != F.col("territory")) | (F.col("_hi") != F.col("territory")))
    )
    problems = _problem_list(
        ("null_customer", F.col("customer_id").isNull()),
        ("null_territory", F.col("territory").isNull()),
        ("bad_phase", F.coalesce(~F.col("phase").between(1, 4), F.lit(True))),
        ("bad_day", F.coalesce(~F.col("day_of_week").between(1, 7), F.lit(True))),
        ("unknown_territory", F.col("territory").isNotNull() & F.col("_known").isNull()),
        ("repeated_slot", has_slot & (F.col("_slot_rank") > 1)),
        ("territory_conflict", conflict),
    )
    return s.select("line_no", "customer_id", problems.alias("problems")).where(F.size("problems") > 0)


def _squeeze_upper(col: Column) -> Column:
    return F.upper(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""))


def unmatched_territories(stops: DataFrame, region_lookup: DataFrame) -> DataFrame:
    """Stop territories the lookup lacks exactly, with the lookup code they likely mean."""
    known = region_lookup.select("territory").distinct()
    used = stops.where(F.col("territory").isNotNull()).join(known, "territory", "left_anti")
    counts = used.groupBy("territory").agg(
        F.count(F.lit(1)).alias("stop_rows"), F.countDistinct("customer_id").alias("customers")
    )
    normalized = region_lookup.where(F.col("territory").isNotNull()).withColumn("_key", _squeeze_upper(F.col("territory")))
    suggestions = first_by(normalized, ["_key"], "line_no", ["line_no", "territory"]).select(
        "_key", F.col("territory").alias("suggestion")
    )
    return (
        counts.withColumn("_key", _squeeze_upper(F.col("territory")))
        .join(suggestions, "_key", "left")
        .select("territory", "stop_rows", "customers", "suggestion")
    )


def duplicate_stop_conflicts(stops: DataFrame) -> DataFrame:
    """Route slots listed more than once for a customer, and whether copies disagree on territory."""
    keyed = stops.where(
        F.col("customer_id").isNotNull() & F.col("phase").isNotNull() & F.col("day_of_week").isNotNull()
    )
    g = keyed.groupBy("customer_id", "phase", "day_of_week").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("line_no").alias("first_line_no"),
        F.array_sort(F.collect_set("territory")).alias("territories"),
    )
    return g.where(F.col("rows") > 1).withColumn("conflicting", F.size("territories") > 1)


def customer_visit_frequency(stops: DataFrame) -> DataFrame:
    """Per customer, its distinct slots per four-week cycle, weekdays, phases and whether weekly."""
    valid = stops.where(
        F.col("customer_id").isNotNull() & F.col("phase").between(1, 4) & F.col("day_of_week").between(1, 7)
    )
    per_day = valid.groupBy("customer_id", "day_of_week").agg(F.collect_set("phase").alias("_phases"))
    g = per_day.groupBy("customer_id").agg(
        F.sum(F.size("_phases")).cast("int").alias("slots"),
        F.array_sort(F.collect_list("day_of_week")).alias("weekdays"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_phases")))).alias("phases"),
        F.max(F.size("_phases") == 4).alias("weekly"),
    )
    return g


def route_day_workload(stops: DataFrame, phases: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Customers due per territory on each valid calendar day from ``first`` to ``last``."""
    codes = route_day_codes(phases).where(
        F.col("valid") & F.col("cal_date").cast("date").between(date_literal(first), date_literal(last))
    )
    runs = codes.select(
        F.col("cal_date").cast("date").alias("run_date"),
        F.col("cal_date").alias("expected_day"),
        "phase",
        "day_of_week",
    )
    due = first_due_stops(stops, runs)
    return due.groupBy(F.col("expected_day").alias("cal_date"), "territory").agg(
        F.count(F.lit(1)).alias("due_customers")
    )
