"""Invoice-line reports: daily cases, zero and return days, late arrivals, skew, quarantine.

Unless said otherwise a report counts each invoice line once: export copies share
``(invoice_no, line_no)`` and all their values, so they are dropped on that key first.
The key spreads evenly over partitions however skewed the customers are, and the
per-customer aggregates after it combine per task before their shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routewise.operators.common import distinct_lines, first_by
from routewise.operators.schedule import route_day_codes, territory_regions
from routewise.operators.validation import _problem_list

INVOICE_VALUES = ["customer_id", "invoice_ts", "total_cases", "net_amount", "product_code", "received_ts"]


def _cases() -> Column:
    return F.coalesce(F.col("total_cases"), F.lit(0.0))


def _dated_lines(invoices: DataFrame) -> DataFrame:
    return distinct_lines(invoices).where(F.col("invoice_ts").isNotNull()).withColumn(
        "invoice_day", F.col("invoice_ts").cast("date")
    )


def daily_customer_cases(invoices: DataFrame) -> DataFrame:
    """Delivered cases and money per customer and invoice day, copies counted once."""
    lines = _dated_lines(invoices).where(F.col("customer_id").isNotNull())
    return lines.groupBy("customer_id", "invoice_day").agg(
        F.countDistinct("invoice_no").alias("invoices"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(_cases()).alias("cases"),
        F.sum(F.coalesce(F.col("net_amount"), F.lit(0.0))).alias("amount"),
        F.count_if(F.col("total_cases").isNull()).alias("null_quantity_lines"),
    )


def zero_sum_invoice_days(invoices: DataFrame) -> DataFrame:
    """Customer days whose lines net to exactly zero cases (still a completed sale)."""
    lines = _dated_lines(invoices).where(F.col("customer_id").isNotNull())
    g = lines.groupBy("customer_id", "invoice_day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("total_cases") == 0).alias("zero_lines"),
        F.count_if(F.col("total_cases").isNull()).alias("null_lines"),
        F.coalesce(F.sum(F.when(F.col("total_cases") < 0, F.col("total_cases"))), F.lit(0.0)).alias("returned_cases"),
        F.sum(_cases()).alias("_net"),
    )
    return g.where(F.col("_net") == 0).drop("_net")


def return_only_days(invoices: DataFrame) -> DataFrame:
    """Customer days on which returned cases outweigh delivered ones."""
    lines = _dated_lines(invoices).where(F.col("customer_id").isNotNull())
    g = lines.groupBy("customer_id", "invoice_day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(_cases()).alias("net_cases"),
        F.sum(F.coalesce(F.col("net_amount"), F.lit(0.0))).alias("net_amount"),
    )
    return g.where(F.col("net_cases") < 0)


def customer_regions(stops: DataFrame, region_lookup: DataFrame) -> DataFrame:
    """Each scheduled customer's region, by the territory of its lowest-line_no stop."""
    first = first_by(stops.where(F.col("customer_id").isNotNull()), ["customer_id"], "line_no", ["line_no", "territory"])
    regions = territory_regions(region_lookup).select("territory", "region")
    return first.join(regions, "territory", "left").select("customer_id", "region")


def region_daily_cases(invoices: DataFrame, stops: DataFrame, region_lookup: DataFrame) -> DataFrame:
    """Delivered cases per region and invoice day, customers placed by their first stop.

    Lines are first reduced to one row per customer and day, combining inside each
    task, so a customer with a large share of the lines reaches the region join as
    one row per day.
    """
    per_customer = _dated_lines(invoices).groupBy("customer_id", "invoice_day").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(_cases()).alias("cases")
    )
    placed = per_customer.join(customer_regions(stops, region_lookup), "customer_id", "left")
    return placed.groupBy("region", "invoice_day").agg(
        F.count("customer_id").alias("customers"),
        F.sum("lines").alias("lines"),
        F.sum("cases").alias("cases"),
    )


def late_invoice_arrivals(invoices: DataFrame, late_days: int = 2) -> DataFrame:
    """Per invoice day, how many lines reached the feed more than ``late_days`` days late."""
    lines = _dated_lines(invoices)
    delay_hours = F.expr("timestampdiff(MICROSECOND, invoice_ts, received_ts)") / 3.6e9
    late = F.col("received_ts") > F.col("invoice_ts") + F.expr(f"INTERVAL {int(late_days)} DAYS")
    return lines.groupBy("invoice_day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(late).alias("late_lines"),
        F.max(delay_hours).alias("max_delay_hours"),
    )


def customer_invoice_concentration(invoices: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers holding the most invoice rows (copies counted) and their share."""
    if k < 1:
        raise ValueError("k must be at least 1")
    total = invoices.select(F.count(F.lit(1))).scalar()
    counts = invoices.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines")
    )
    top = counts.orderBy(F.desc("lines"), F.asc("customer_id")).limit(k)
    order = Window.orderBy(F.desc("lines"), F.asc("customer_id"))
    return top.select(
        F.row_number().over(order).alias("rank"),
        "customer_id",
        "lines",
        (F.col("lines") / total).alias("share"),
    )


def unscheduled_customer_invoices(invoices: DataFrame, stops: DataFrame) -> DataFrame:
    """Billing activity of customers that have no route stop at all.

    Aggregated per customer before the anti-join with the schedule, so the join sees
    one row per customer however many lines a customer has.
    """
    scheduled = stops.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    per_customer = (
        distinct_lines(invoices)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("invoice_no").alias("invoices"),
            F.min("invoice_ts").alias("first_invoice_ts"),
            F.max("invoice_ts").alias("last_invoice_ts"),
            F.sum(_cases()).alias("cases"),
        )
    )
    return per_customer.join(scheduled, "customer_id", "left_anti")


def _visit_bit(phase: Column, day_of_week: Column) -> Column:
    """A number with the bit of one of the cycle's 28 slots; null where the slot does not exist."""
    at = (phase - 1) * 7 + day_of_week - 1
    return F.when(phase.between(1, 4) & day_of_week.between(1, 7), F.call_function("shiftleft", F.lit(1).cast("long"), at.cast("int")))


def off_schedule_service(invoices: DataFrame, stops: DataFrame, phases: DataFrame) -> DataFrame:
    """Invoice days of scheduled customers that are not one of their scheduled visit days.

    All slots of a customer are one number, so its invoice days meet the schedule in one narrow join.
    """
    bit = F.coalesce(F.bit_or(_visit_bit(F.col("phase"), F.col("day_of_week"))), F.lit(0))
    calendar = route_day_codes(phases).where("valid").groupBy(F.col("cal_date").cast("date").alias("invoice_day")).agg(bit.alias("slots"))
    visits = stops.where("customer_id is not null").groupBy("customer_id").agg(bit.alias("visits"))
    first, last = (phases.select(end("cal_date").cast("date")).scalar() for end in (F.min, F.max))
    days = (
        _dated_lines(invoices.where(F.col("invoice_ts").cast("date").between(first, last)))
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "invoice_day")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(_cases()).alias("cases"))
    )
    # The calendar has one row per date.
    placed = days.join(F.broadcast(calendar), "invoice_day", "left").join(visits, "customer_id")
    scheduled = F.coalesce("slots", F.lit(0)).bitwiseAND(F.col("visits")) != 0
    return placed.where(~scheduled).select("customer_id", "invoice_day", "lines", "cases")


def checked_invoices(invoices: DataFrame) -> DataFrame:
    """Every invoice line once, with its number of ``copies`` and its ``problems``."""
    lines = first_by(invoices, ["invoice_no", "line_no"], "received_ts", INVOICE_VALUES, count_as="copies")
    midnight = F.col("invoice_ts") == F.col("invoice_ts").cast("date").cast("timestamp_ntz")
    checks = [
        ("null_customer", F.col("customer_id").isNull()),
        ("null_invoice_ts", F.col("invoice_ts").isNull()),
        ("null_quantity", F.col("total_cases").isNull()),
        ("time_of_day", F.col("invoice_ts").isNotNull() & ~midnight),
        ("after_receipt", F.coalesce(F.col("invoice_ts") > F.col("received_ts"), F.lit(False))),
        ("repeated", F.col("copies") > 1),
    ]
    return lines.withColumn("problems", _problem_list(*checks))


def invoice_quarantine(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split checked invoice lines into (quarantined lines with problems, clean lines).

    A line is clean when its only problem, if any, is that the export repeated it.
    """
    quarantine = flagged.where(F.size("problems") > 0).select("invoice_no", "line_no", "copies", "problems")
    clean = flagged.where(F.size(F.array_remove("problems", "repeated")) == 0).select(
        "invoice_no", "line_no", *INVOICE_VALUES
    )
    return quarantine, clean


def approx_served_customers_per_day(invoices: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct customers invoiced per day (HyperLogLog++), exact line counts."""
    dated = invoices.where(F.col("invoice_ts").isNotNull()).withColumn("invoice_day", F.col("invoice_ts").cast("date"))
    return dated.groupBy("invoice_day").agg(
        F.approx_count_distinct("customer_id", rsd=relative_error).alias("customers_estimate"),
        F.count(F.lit(1)).alias("lines"),
    )


def approx_case_quantiles(invoices: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of line quantities per product."""
    lines = distinct_lines(invoices).where(F.col("total_cases").isNotNull())
    g = lines.groupBy("product_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("total_cases", [0.5, 0.9], accuracy).alias("_q"),
    )
    return g.select("product_code", "lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
