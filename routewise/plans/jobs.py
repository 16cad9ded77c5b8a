"""Jobs over the input tables in a folder; each returns a lazy DataFrame.

Every job reads ``<folder>/<table>.parquet`` with the declared schemas and builds one
plan; only the run table, one row per run day, passes through the driver. Parameters default to
:mod:`routewise.plans.defaults`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.operators import baskets, billing, daily, follow_up, history, rebalancing, survey_reports, validation
from routewise.operators.report import service_report as _service_report
from routewise.operators.schedule import first_stop_per_customer as _first_stop_per_customer
from routewise.operators.schedule import route_day_codes as _route_day_codes
from routewise.operators.schedule import territory_regions as _territory_regions
from routewise.plans import defaults as d
from routewise.plans import maintenance
from routewise.runs import RunSchedule, ts_literal
from routewise.schema import WORKSHEET_COLUMNS
from routewise.sources.scratch import lasting_output_path, new_output_path
from routewise.sources.sink import read_worksheet, write_worksheet
from routewise.sources.tables import read_table, read_tables


def _range(first: str, last: str, at: str) -> RunSchedule:
    return RunSchedule.daily(first, last, at, weekdays_only=True)


# One run time -----------------------------------------------------------------------


def service_report(
    spark: SparkSession, folder: str, run_ts: str = d.RUN_TS, output: str | None = None
) -> DataFrame:
    """The daily service worksheet for ``run_ts``.

    The worksheet is written as CSV to ``output``, replacing the previous one, and the
    written rows are returned. Without ``output`` it goes below the session's shared
    folder, to the same place whenever the folder and run time are the same.
    """
    report = _service_report(read_tables(spark, folder), run_ts)
    output = output or lasting_output_path(spark, "worksheet", folder, str(run_ts))
    write_worksheet(report, output)
    return read_worksheet(spark, output, report.schema)


def run_day_resolution(spark: SparkSession, folder: str, run_ts: str = d.RUN_TS) -> DataFrame:
    return daily.run_day_resolution(read_table(spark, folder, "phases"), run_ts)


def due_stops(spark: SparkSession, folder: str, run_ts: str = d.RUN_TS) -> DataFrame:
    return daily.due_stops(read_tables(spark, folder), run_ts)


def expected_day_invoice_match(spark: SparkSession, folder: str, run_ts: str = d.RUN_TS) -> DataFrame:
    return daily.expected_day_invoice_match(read_tables(spark, folder), run_ts)


def customer_last_sale(spark: SparkSession, folder: str, run_ts: str = d.RUN_TS) -> DataFrame:
    return daily.customer_last_sale(read_table(spark, folder, "invoices"), run_ts)


def expected_day_survey(spark: SparkSession, folder: str, run_ts: str = d.RUN_TS) -> DataFrame:
    return daily.expected_day_survey(read_tables(spark, folder), run_ts)


def recent_invoices(spark: SparkSession, folder: str, run_ts: str = d.RUN_TS) -> DataFrame:
    return daily.recent_invoice_lines(read_table(spark, folder, "invoices"), run_ts)


def unserved_due_customers(spark: SparkSession, folder: str, run_ts: str = d.RUN_TS) -> DataFrame:
    return daily.unserved_due_customers(read_tables(spark, folder), run_ts)


def missed_stop_list(spark: SparkSession, folder: str, run_ts: str = d.RUN_TS) -> DataFrame:
    return daily.missed_stop_list(read_tables(spark, folder), run_ts)


def outcome_counts(spark: SparkSession, folder: str, run_ts: str = d.RUN_TS) -> DataFrame:
    return daily.outcome_counts(read_tables(spark, folder), run_ts)


def survey_override_sales(spark: SparkSession, folder: str, run_ts: str = d.RUN_TS) -> DataFrame:
    return daily.survey_override_sales(read_tables(spark, folder), run_ts)


def days_since_last_sale(spark: SparkSession, folder: str, run_ts: str = d.RUN_TS) -> DataFrame:
    return daily.days_since_last_sale(read_tables(spark, folder), run_ts)


def redelivery_plan(spark: SparkSession, folder: str, run_ts: str = d.RUN_TS) -> DataFrame:
    return follow_up.redelivery_plan(read_tables(spark, folder), run_ts)


def truck_load_plan(spark: SparkSession, folder: str, run_ts: str = d.RUN_TS, capacity: int = d.TRUCK_CASES) -> DataFrame:
    """Trucks for the customers due on the run's own day."""
    return follow_up.truck_load_plan(read_tables(spark, folder), run_ts, capacity)


# Schedule and lookup data ----------------------------------------------------------


def territory_regions(spark: SparkSession, folder: str) -> DataFrame:
    return _territory_regions(read_table(spark, folder, "region_lookup"))


def route_day_codes(spark: SparkSession, folder: str) -> DataFrame:
    return _route_day_codes(read_table(spark, folder, "phases")).drop("day_name", "phase_name")


def first_stop_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    return _first_stop_per_customer(read_table(spark, folder, "stops"))


def duplicate_stop_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return validation.duplicate_stop_conflicts(read_table(spark, folder, "stops"))


def customer_visit_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return validation.customer_visit_frequency(read_table(spark, folder, "stops"))


def calendar_validation(spark: SparkSession, folder: str) -> DataFrame:
    return validation.calendar_validation(read_table(spark, folder, "phases"))


def stop_validation(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return validation.stop_validation(t.stops, t.region_lookup)


def unmatched_territories(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return validation.unmatched_territories(t.stops, t.region_lookup)


def route_day_workload(
    spark: SparkSession, folder: str, first: str = d.WORKLOAD_FIRST, last: str = d.WORKLOAD_LAST
) -> DataFrame:
    t = read_tables(spark, folder)
    return validation.route_day_workload(t.stops, t.phases, dt.date.fromisoformat(first), dt.date.fromisoformat(last))


def route_day_rebalancing(spark: SparkSession, folder: str) -> DataFrame:
    """Weekdays that would spread each territory's visits evenly over the week."""
    return rebalancing.route_day_rebalancing(read_table(spark, folder, "stops"))


def unchecked_visits(
    spark: SparkSession, folder: str, first: str = d.WORKLOAD_FIRST, last: str = d.WORKLOAD_LAST
) -> DataFrame:
    t = read_tables(spark, folder)
    return follow_up.unchecked_visits(
        t.stops, t.invoices, t.phases, dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    )


# Billing ----------------------------------------------------------------------------


def daily_customer_cases(spark: SparkSession, folder: str) -> DataFrame:
    return billing.daily_customer_cases(read_table(spark, folder, "invoices"))


def zero_sum_invoice_days(spark: SparkSession, folder: str) -> DataFrame:
    return billing.zero_sum_invoice_days(read_table(spark, folder, "invoices"))


def return_only_days(spark: SparkSession, folder: str) -> DataFrame:
    return billing.return_only_days(read_table(spark, folder, "invoices"))


def region_daily_cases(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return billing.region_daily_cases(t.invoices, t.stops, t.region_lookup)


def late_invoice_arrivals(spark: SparkSession, folder: str, late_days: int = d.LATE_DAYS) -> DataFrame:
    return billing.late_invoice_arrivals(read_table(spark, folder, "invoices"), late_days)


def customer_invoice_concentration(spark: SparkSession, folder: str, k: int = d.TOP_CUSTOMERS) -> DataFrame:
    return billing.customer_invoice_concentration(read_table(spark, folder, "invoices"), k)


def unscheduled_customer_invoices(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return billing.unscheduled_customer_invoices(t.invoices, t.stops)


def products_bought_together(spark: SparkSession, folder: str, one_in: int = d.BASKET_SHARE) -> DataFrame:
    """Products that customers often buy on one invoice."""
    return baskets.products_bought_together(read_table(spark, folder, "invoices"), one_in)


def off_schedule_service(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return billing.off_schedule_service(t.invoices, t.stops, t.phases)


def approx_served_customers_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return billing.approx_served_customers_per_day(read_table(spark, folder, "invoices"))


def approx_case_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return billing.approx_case_quantiles(read_table(spark, folder, "invoices"))


# Surveys ----------------------------------------------------------------------------


def survey_reason_normalization(spark: SparkSession, folder: str) -> DataFrame:
    return survey_reports.survey_reason_normalization(read_table(spark, folder, "surveys"))


def survey_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    return survey_reports.survey_reason_counts(read_table(spark, folder, "surveys"))


def orphan_surveys(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return survey_reports.orphan_surveys(t.surveys, t.stops)


def driver_survey_activity(spark: SparkSession, folder: str) -> DataFrame:
    return survey_reports.driver_survey_activity(read_table(spark, folder, "surveys"))


# Ranges of run days -----------------------------------------------------------------


def _w(spark: SparkSession, folder: str, first: str, last: str, at: str) -> DataFrame:
    return history.range_worksheets(read_tables(spark, folder), _range(first, last, at))


def daily_compliance_summary(
    spark: SparkSession, folder: str, first: str = d.RANGE_FIRST, last: str = d.RANGE_LAST, at: str = d.RUN_AT
) -> DataFrame:
    return history.daily_compliance_summary(_w(spark, folder, first, last, at))


def territory_miss_rates(
    spark: SparkSession, folder: str, first: str = d.RANGE_FIRST, last: str = d.RANGE_LAST, at: str = d.RUN_AT
) -> DataFrame:
    return history.territory_miss_rates(_w(spark, folder, first, last, at))


def region_weekly_scorecard(
    spark: SparkSession, folder: str, first: str = d.RANGE_FIRST, last: str = d.RANGE_LAST, at: str = d.RUN_AT
) -> DataFrame:
    return history.region_weekly_scorecard(_w(spark, folder, first, last, at))


def repeat_missed_customers(
    spark: SparkSession,
    folder: str,
    first: str = d.RANGE_FIRST,
    last: str = d.RANGE_LAST,
    at: str = d.RUN_AT,
    min_missed: int = d.REPEAT_MISSES,
) -> DataFrame:
    return history.repeat_missed_customers(_w(spark, folder, first, last, at), min_missed)


def customer_miss_streaks(
    spark: SparkSession, folder: str, first: str = d.RANGE_FIRST, last: str = d.RANGE_LAST, at: str = d.RUN_AT
) -> DataFrame:
    return history.customer_miss_streaks(_w(spark, folder, first, last, at))


def miss_recovery_days(
    spark: SparkSession, folder: str, first: str = d.RANGE_FIRST, last: str = d.RANGE_LAST, at: str = d.RUN_AT
) -> DataFrame:
    t, schedule = read_tables(spark, folder), _range(first, last, at)
    later = t.invoices.where(F.col("invoice_ts") >= ts_literal(schedule.earliest_expected_day))
    return history.miss_recovery_days(history.range_worksheets(t, schedule), later)


def miss_recovery_curve(
    spark: SparkSession,
    folder: str,
    first: str = d.RANGE_FIRST,
    last: str = d.RANGE_LAST,
    at: str = d.RUN_AT,
    observed_until: str = d.OBSERVED_UNTIL,
) -> DataFrame:
    """How long missed customers stay without a purchase, per region."""
    t, schedule = read_tables(spark, folder), _range(first, last, at)
    later = t.invoices.where(F.col("invoice_ts") >= ts_literal(schedule.earliest_expected_day))
    return history.miss_recovery_curve(history.range_worksheets(t, schedule), later, dt.date.fromisoformat(observed_until))


def route_service_breaks(
    spark: SparkSession,
    folder: str,
    first: str = d.RANGE_FIRST,
    last: str = d.RANGE_LAST,
    at: str = d.RUN_AT,
    least: float = d.BREAK_SCORE,
) -> DataFrame:
    """The weeks in which a route's service level broke, and its missed shares before and after."""
    return history.route_service_breaks(_w(spark, folder, first, last, at), least)


def route_code_compliance(
    spark: SparkSession, folder: str, first: str = d.RANGE_FIRST, last: str = d.RANGE_LAST, at: str = d.RUN_AT
) -> DataFrame:
    return history.route_code_compliance(_w(spark, folder, first, last, at))


def outcome_changes(
    spark: SparkSession, folder: str, first: str = d.RANGE_FIRST, last: str = d.RANGE_LAST, at: str = d.RUN_AT
) -> DataFrame:
    return history.outcome_changes(_w(spark, folder, first, last, at))


def driver_missed_stops(
    spark: SparkSession, folder: str, first: str = d.RANGE_FIRST, last: str = d.RANGE_LAST, at: str = d.RUN_AT
) -> DataFrame:
    t, schedule = read_tables(spark, folder), _range(first, last, at)
    return follow_up.driver_missed_stops(history.range_worksheets(t, schedule), t.surveys, schedule)


def overlooked_evidence(
    spark: SparkSession, folder: str, first: str = d.RANGE_FIRST, last: str = d.RANGE_LAST, at: str = d.RUN_AT
) -> DataFrame:
    t, schedule = read_tables(spark, folder), _range(first, last, at)
    return follow_up.overlooked_evidence(history.range_worksheets(t, schedule), t.invoices, t.surveys, schedule)


def route_outages(
    spark: SparkSession,
    folder: str,
    first: str = d.RANGE_FIRST,
    last: str = d.RANGE_LAST,
    at: str = d.RUN_AT,
    min_due: int = d.OUTAGE_DUE,
) -> DataFrame:
    t, schedule = read_tables(spark, folder), _range(first, last, at)
    return follow_up.route_outages(history.range_worksheets(t, schedule), t.invoices, schedule, min_due)


def late_data_report_changes(
    spark: SparkSession, folder: str, first: str = d.RANGE_FIRST, last: str = d.RANGE_LAST, at: str = d.RUN_AT
) -> DataFrame:
    return history.late_data_report_changes(
        read_tables(spark, folder), RunSchedule.daily(first, last, at, weekdays_only=False)
    )


# Tables on storage ------------------------------------------------------------------


def service_report_backfill(
    spark: SparkSession,
    folder: str,
    first: str = d.RANGE_FIRST,
    last: str = d.RANGE_LAST,
    at: str = d.RUN_AT,
    output: str | None = None,
) -> DataFrame:
    """Backfill worksheets for a run-day range and return the partitioned table.

    Without ``output`` a fresh folder below the session's shared folder is used; the
    failures table sits beside it with the suffix ``_failures``.
    """
    output = output or new_output_path(spark, "worksheet_backfill")
    maintenance.backfill_worksheets(
        read_tables(spark, folder),
        dt.date.fromisoformat(first),
        dt.date.fromisoformat(last),
        dt.time.fromisoformat(at),
        output,
        output + "_failures",
    )
    return maintenance.read_run_day_table(spark, output, ["run_date", *WORKSHEET_COLUMNS])


def worksheet_history_merge(
    spark: SparkSession,
    folder: str,
    first: str = d.RANGE_FIRST,
    last: str = d.RANGE_LAST,
    at: str = d.RUN_AT,
    history: str | None = None,
) -> DataFrame:
    """Merge every run day of the range into a history table (later half first, then all)."""
    history = history or new_output_path(spark, "worksheet_history")
    tables = read_tables(spark, folder)
    a, b = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    middle = a + (b - a) / 2
    at_time = dt.time.fromisoformat(at)
    maintenance.merge_worksheet_days(tables, RunSchedule(middle, b, at_time), history)
    maintenance.merge_worksheet_days(tables, RunSchedule(a, b, at_time), history)
    return maintenance.read_run_day_table(spark, history, maintenance.HISTORY_COLUMNS)


def invoice_dedup_upsert(spark: SparkSession, folder: str, curated: str | None = None) -> DataFrame:
    """Merge the invoice feed into a curated line table, month by month of receipt.

    The last month is applied twice to show that reapplying a batch changes nothing.
    """
    curated = curated or new_output_path(spark, "curated_invoices")
    invoices = read_table(spark, folder, "invoices")
    month = F.trunc(F.col("received_ts").cast("date"), "month")
    # The receipt months are a handful of dates; each becomes one merge job, whose range
    # of receipt times is compared with the file statistics.
    months = sorted(r[0] for r in invoices.select(month.alias("m")).distinct().collect())
    for first in [*months, *months[-1:]]:
        after = (first + dt.timedelta(days=31)).replace(day=1)
        received = (F.col("received_ts") >= ts_literal(first)) & (F.col("received_ts") < ts_literal(after))
        maintenance.merge_invoice_batch(invoices.where(received), curated)
    return maintenance.read_curated_invoices(spark, curated)


def invoice_quarantine(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the quarantine and clean invoice tables; return the quarantine table."""
    output = output or new_output_path(spark, "invoice_quarantine")
    maintenance.write_invoice_quarantine(read_table(spark, folder, "invoices"), output + "/quarantine", output + "/clean")
    return spark.read.parquet(output + "/quarantine")


def survey_quarantine(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the quarantine and clean survey tables; return the quarantine table."""
    output = output or new_output_path(spark, "survey_quarantine")
    maintenance.write_survey_quarantine(read_table(spark, folder, "surveys"), output + "/quarantine", output + "/clean")
    return spark.read.parquet(output + "/quarantine")


def customers_reached_by_period(
    spark: SparkSession, folder: str, periods: Sequence[tuple[str, str]] = d.REACH_PERIODS, store: str | None = None
) -> DataFrame:
    """Different customers served per region and period, answered from stored daily summaries."""
    store = store or new_output_path(spark, "reached_customers")
    maintenance.load_reached_customers(read_tables(spark, folder), store)
    days = [(dt.date.fromisoformat(a), dt.date.fromisoformat(b)) for a, b in periods]
    return maintenance.customers_reached(spark, store, days)


# Learned views -----------------------------------------------------------------------


def missed_stop_risk_model(
    spark: SparkSession,
    folder: str,
    first: str = d.RANGE_FIRST,
    last: str = d.RANGE_LAST,
    at: str = d.RUN_AT,
    score_run_ts: str = d.SCORE_RUN_TS,
) -> DataFrame:
    """Miss probabilities of the customers due at ``score_run_ts``, learned from the range."""
    from routewise.operators import models

    scores, _ = models.missed_stop_risk(read_tables(spark, folder), _range(first, last, at), score_run_ts)
    return scores


def customer_case_forecast(
    spark: SparkSession, folder: str, as_of: str = d.FORECAST_AS_OF, observed_until: str = d.OBSERVED_UNTIL
) -> DataFrame:
    """Forecast each scheduled customer's next two visits after ``as_of``, with actuals to compare."""
    from routewise.operators import models

    return models.case_forecast(
        read_tables(spark, folder), dt.date.fromisoformat(as_of), observed_until=dt.date.fromisoformat(observed_until)
    )
