"""Queries about one run time, built from the worksheet's parts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routewise.operators.common import null_safe_join
from routewise.operators.report import worksheets
from routewise.operators.sales import expected_day_matches, last_sales, recent_invoices
from routewise.operators.schedule import due_stops_for_runs, resolved_runs
from routewise.operators.surveys import expected_day_surveys
from routewise.runs import RunSchedule, parse_run_time
from routewise.schema import LOOKUP_COLUMNS, MISSED_STOP, STOP_COLUMNS, YES
from routewise.sources.tables import Tables


def run_day_resolution(phases: DataFrame, run_ts) -> DataFrame:
    """The expected day of a run time and its route-cycle slot; fails on a bad calendar."""
    runs = resolved_runs(phases, RunSchedule.single(run_ts), strict=True)
    return runs.select("expected_day", "phase", "day_of_week", "calendar_line_no")


def due_stops(tables: Tables, run_ts) -> DataFrame:
    """Customers due on the run's expected day, with their first due stop and region."""
    schedule = RunSchedule.single(run_ts)
    runs = resolved_runs(tables.phases, schedule, strict=True)
    due = due_stops_for_runs(tables.stops, tables.region_lookup, runs)
    return due.select(*STOP_COLUMNS, *LOOKUP_COLUMNS, "expected_day")


def expected_day_invoice_match(tables: Tables, run_ts) -> DataFrame:
    """Per customer, the count and rounded net of invoice lines stamped on the expected day."""
    schedule = RunSchedule.single(run_ts)
    runs = resolved_runs(tables.phases, schedule, strict=True)
    return expected_day_matches(tables.invoices, runs, schedule).drop("run_date")


def customer_last_sale(invoices: DataFrame, run_ts) -> DataFrame:
    """Per customer, the latest non-zero invoice line in the run's look-back window.

    Needs no calendar: the window depends on the run time alone.
    """
    schedule = RunSchedule.single(run_ts)
    runs = schedule.frame(invoices.sparkSession)
    return last_sales(invoices, runs, schedule).drop("run_date")


def expected_day_survey(tables: Tables, run_ts) -> DataFrame:
    """Per customer_num, the first survey reason recorded on the expected day."""
    schedule = RunSchedule.single(run_ts)
    runs = resolved_runs(tables.phases, schedule, strict=True)
    return expected_day_surveys(tables.surveys, runs, schedule).drop("run_date")


def recent_invoice_lines(invoices: DataFrame, run_ts) -> DataFrame:
    """All invoice lines inside the look-back window of the run time, copies kept."""
    return recent_invoices(invoices, parse_run_time(run_ts))


def unserved_due_customers(tables: Tables, run_ts) -> DataFrame:
    """Due customers with no invoice line stamped exactly on the expected day."""
    schedule = RunSchedule.single(run_ts)
    runs = resolved_runs(tables.phases, schedule, strict=True)
    due = due_stops_for_runs(tables.stops, tables.region_lookup, runs)
    matched = expected_day_matches(tables.invoices, runs, schedule).select("run_date", "customer_id")
    joined = null_safe_join(due, matched, ["run_date", "customer_id"], null_safe=["customer_id"])
    return joined.where(~F.col("_matched")).select(
        "customer_id", "line_no", "territory", "region", "route_code", "expected_day"
    )


def missed_stop_list(tables: Tables, run_ts) -> DataFrame:
    """Due customers whose worksheet result is a missed stop, for dispatch follow-up."""
    w = worksheets(tables, RunSchedule.single(run_ts), strict=True)
    return w.where(F.col("survey_result") == MISSED_STOP).select(
        "customer_id",
        "customer_name",
        "territory",
        "region",
        "route_code",
        "address",
        "delivery_notes",
        "expected_day",
    )


def outcome_counts(tables: Tables, run_ts) -> DataFrame:
    """How the run's due customers split over (service_status, survey_result), with shares."""
    w = worksheets(tables, RunSchedule.single(run_ts), strict=True)
    counts = w.groupBy("service_status", "survey_result").agg(F.count(F.lit(1)).alias("customers"))
    total = counts.agg(F.sum("customers")).scalar()
    return counts.select(
        "service_status", "survey_result", "customers", (F.col("customers") / total).alias("share")
    )


def survey_override_sales(tables: Tables, run_ts) -> DataFrame:
    """Customers sold to on the expected day whose result is nevertheless a survey reason."""
    w = worksheets(tables, RunSchedule.single(run_ts), strict=True)
    return w.where((F.col("sale_made") == YES) & F.col("_survey_reason").isNotNull()).select(
        "customer_id", "net_sales", "survey_result", F.col("_response_id").alias("response_id")
    )


def days_since_last_sale(tables: Tables, run_ts) -> DataFrame:
    """For each due customer, calendar days from its last recent sale to the expected day."""
    schedule = RunSchedule.single(run_ts)
    runs = resolved_runs(tables.phases, schedule, strict=True)
    due = due_stops_for_runs(tables.stops, tables.region_lookup, runs)
    last = last_sales(tables.invoices, runs, schedule).select("run_date", "customer_id", "last_sale_ts")
    joined = null_safe_join(due, last, ["run_date", "customer_id"])
    return joined.select(
        "customer_id",
        "expected_day",
        "last_sale_ts",
        F.datediff(F.col("expected_day").cast("date"), F.col("last_sale_ts").cast("date")).alias("days_before"),
    )
