"""DuckDB statements of what the jobs return, with the jobs' default parameters.

They run over the input tables registered as views under their names and serve as
an independent check of the Spark plans.
"""

from __future__ import annotations

import datetime as dt

from routewise.plans import defaults as d
from routewise.schema import LOOKBACK_DAYS
from routewise.sql import sql_text

SINGLE_RUN = [
    "service_report",
    "run_day_resolution",
    "due_stops",
    "expected_day_invoice_match",
    "customer_last_sale",
    "expected_day_survey",
    "recent_invoices",
    "unserved_due_customers",
    "missed_stop_list",
    "outcome_counts",
    "survey_override_sales",
    "days_since_last_sale",
    "redelivery_plan",
]
RANGE = [
    "daily_compliance_summary",
    "territory_miss_rates",
    "region_weekly_scorecard",
    "repeat_missed_customers",
    "customer_miss_streaks",
    "miss_recovery_days",
    "miss_recovery_curve",
    "route_code_compliance",
    "outcome_changes",
    "driver_missed_stops",
    "overlooked_evidence",
    "route_outages",
]
TABLE_LEVEL = [
    "territory_regions",
    "route_day_codes",
    "first_stop_per_customer",
    "duplicate_stop_conflicts",
    "customer_visit_frequency",
    "calendar_validation",
    "stop_validation",
    "unmatched_territories",
    "route_day_workload",
    "daily_customer_cases",
    "zero_sum_invoice_days",
    "return_only_days",
    "region_daily_cases",
    "late_invoice_arrivals",
    "customer_invoice_concentration",
    "unscheduled_customer_invoices",
    "off_schedule_service",
    "products_bought_together",
    "unchecked_visits",
    "invoice_quarantine",
    "invoice_dedup_upsert",
    "survey_quarantine",
    "survey_reason_normalization",
    "survey_reason_counts",
    "orphan_surveys",
    "driver_survey_activity",
]


def worksheet_parts(
    first: str,
    last: str,
    at: str,
    weekdays_only: bool,
    invoices: str = "invoices",
    surveys: str = "surveys",
    lookback_days: int = LOOKBACK_DAYS,
) -> str:
    return sql_text(
        "operators/sql/worksheet_parts.sql",
        first=first,
        last=last,
        at=at,
        weekdays_only=str(weekdays_only).lower(),
        lookback_days=lookback_days,
        invoices=invoices,
        surveys=surveys,
    )


def single_run_sql(name: str, run_ts: str = d.RUN_TS) -> str:
    t = dt.datetime.fromisoformat(run_ts)
    parts = worksheet_parts(t.date().isoformat(), t.date().isoformat(), t.time().isoformat(), False)
    return parts + sql_text(f"operators/sql/{name}.sql")


def range_sql(name: str, first: str = d.RANGE_FIRST, last: str = d.RANGE_LAST, at: str = d.RUN_AT) -> str:
    parts = worksheet_parts(first, last, at, True)
    return parts + sql_text(f"operators/sql/{name}.sql", min_missed=d.REPEAT_MISSES, min_due=d.OUTAGE_DUE, observed_until=d.OBSERVED_UNTIL)


def late_data_sql(first: str = d.RANGE_FIRST, last: str = d.RANGE_LAST, at: str = d.RUN_AT) -> str:
    known = worksheet_parts(first, last, at, False)
    final = worksheet_parts(
        first,
        last,
        at,
        False,
        invoices="(SELECT * REPLACE (least(received_ts, invoice_ts) AS received_ts) FROM invoices)",
        surveys="(SELECT * REPLACE (least(received_ts, completed_ts) AS received_ts) FROM surveys)",
    )
    return sql_text("operators/sql/late_data_report_changes.sql", known=known, final=final)


def backfill_sql(first: str = d.RANGE_FIRST, last: str = d.RANGE_LAST, at: str = d.RUN_AT) -> str:
    return worksheet_parts(first, last, at, False) + sql_text("operators/sql/service_report_backfill.sql")


def history_sql(first: str = d.RANGE_FIRST, last: str = d.RANGE_LAST, at: str = d.RUN_AT) -> str:
    return worksheet_parts(first, last, at, False) + sql_text("operators/sql/worksheet_history_merge.sql")


def table_sql(name: str) -> str:
    return sql_text(
        f"operators/sql/{name}.sql",
        first=d.WORKLOAD_FIRST,
        last=d.WORKLOAD_LAST,
        late_days=d.LATE_DAYS,
        k=d.TOP_CUSTOMERS,
        one_in=d.BASKET_SHARE,
    )


def oracle_statements() -> dict[str, str]:
    out = {name: single_run_sql(name) for name in SINGLE_RUN}
    out.update({name: range_sql(name) for name in RANGE})
    out["late_data_report_changes"] = late_data_sql()
    out["service_report_backfill"] = backfill_sql()
    out["worksheet_history_merge"] = history_sql()
    out.update({name: table_sql(name) for name in TABLE_LEVEL})
    return out
