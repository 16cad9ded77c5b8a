"""The service worksheet: due customers labelled served, served recently, explained or missed.

Every derived column depends only on the customer and the run. So the narrow facts of all
inputs (due lines, invoice lines, recent sales, survey responses) are put under one
another and grouped once by run day and customer; the wide columns of a stop are fetched
last, for the lines that the worksheet shows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routewise.functions.labels import (
    classify_outcome,
    classify_service,
    flag_positive_sale,
    flag_sale_made,
    label_no_sale,
)
from routewise.functions.text import null_missing_text
from routewise.operators.sales import due_day_sales, expected_day_lines, net_of, recent_sales
from routewise.operators.schedule import (
    due_lines,
    other_columns,
    resolved_runs,
    territory_regions,
    with_distinct_columns,
    with_regions,
    with_stop_columns,
)
from routewise.operators.surveys import expected_day_responses
from routewise.runs import RunSchedule
from routewise.schema import LOOKUP_COLUMNS, STOP_COLUMNS, WORKSHEET_COLUMNS
from routewise.sources.tables import Tables


def customer_facts(due: DataFrame, tables: Tables, runs: DataFrame, schedule: RunSchedule) -> DataFrame:
    """One row per run day and due customer (null as one): its first due line and ``_facts``.

    ``due`` has run_date, expected_day, customer_id and line_no; of further columns each
    customer's smallest value is kept.

    For a range of run days, the invoice lines are combined by run day and customer beforehand,
    and nearly all other rows are the only ones of their kind. So the facts are brought together
    as they are: no task has to sort all that it reads only to combine little of it.
    """
    kept = [c for c in due.columns if c not in ("run_date", "expected_day", "customer_id", "line_no")]
    if schedule.is_single:
        matches = expected_day_lines(tables.invoices, runs, schedule).drop("expected_day").withColumn("lines", F.lit(1).cast("long"))
        sales = [matches, recent_sales(tables.invoices, runs, schedule)]
    else:
        sales = [due_day_sales(tables.invoices, runs, schedule, due)]
    responses = expected_day_responses(tables.surveys, runs, schedule).drop("expected_day").withColumnRenamed("customer_num", "customer_id")
    facts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [due, *sales, responses])
    if not schedule.is_single:
        facts = facts.repartition("run_date", "customer_id")
    grouped = facts.groupBy("run_date", "customer_id").agg(
        F.min("expected_day").alias("expected_day"),
        F.min("line_no").alias("line_no"),
        F.sum("lines").alias("lines"),
        F.sum("cases").alias("cases"),
        F.max("sale").alias("sale"),
        F.min("response").alias("response"),
        *[F.min(c).alias(c) for c in kept],
    )
    return grouped.where(F.col("line_no").isNotNull()).select(
        "run_date",
        "expected_day",
        "customer_id",
        "line_no",
        *kept,
        F.struct(
            (F.coalesce("lines", F.lit(0)) > 0).alias("sold"),
            net_of(F.col("cases")).alias("net_sales"),
            F.col("sale.invoice_ts").alias("last_sale_ts"),
            F.col("sale.total_cases").alias("last_sale_amount"),
            F.col("response.response_id").alias("response_id"),
            null_missing_text(F.col("response.reason")).alias("reason"),
        ).alias("_facts"),
    )


def outcome_columns() -> dict[str, Column]:
    """How the worksheet judges a visit, from the ``_facts`` of its run day and customer."""
    sale_made, last_sale_date = flag_sale_made(F.col("_facts.sold")), label_no_sale(F.col("_facts.last_sale_ts"))
    status = classify_service(sale_made, F.col("_facts.last_sale_amount"))
    columns = {
        "sale_made": sale_made,
        "net_sales": F.col("_facts.net_sales"),
        "last_sale_date": last_sale_date,
        "last_sale_amount": F.col("_facts.last_sale_amount"),
        "service_status": status,
        "survey_result": classify_outcome(F.col("_facts.reason"), last_sale_date, status),
    }
    return {name: column.alias(name) for name, column in columns.items()}


def run_day_outcomes(tables: Tables, schedule: RunSchedule) -> DataFrame:
    """The judgement of every visit in :func:`worksheets`, without what the stops and the lookup say of it."""
    runs = resolved_runs(tables.phases, schedule, strict=False)
    facts = customer_facts(due_lines(tables.stops, runs), tables, runs, schedule)
    return facts.select("run_date", "customer_id", *outcome_columns().values())


def worksheets(tables: Tables, schedule: RunSchedule, *, strict: bool) -> DataFrame:
    """Worksheet rows of every run day of ``schedule``, with ``run_date`` and the survey reason.

    ``_survey_reason`` and ``_response_id`` describe the expected-day survey (null when
    none) and ``_last_sale_ts`` the last sale, kept for reports built on the worksheet.
    With ``strict`` a run day with a bad calendar fails the job; otherwise it gives no rows.
    """
    runs = resolved_runs(tables.phases, schedule, strict=strict)
    stops, region_lookup = with_distinct_columns(tables.stops, tables.region_lookup)
    w = with_stop_columns(customer_facts(due_lines(stops, runs), tables, runs, schedule), stops, runs)
    w = with_regions(w, region_lookup)

    judged = outcome_columns()
    return w.select(
        "run_date",
        *STOP_COLUMNS,
        *LOOKUP_COLUMNS,
        "expected_day",
        F.when(F.col("_facts.sold"), F.col("expected_day")).alias("invoice_on_expected_day"),
        judged["sale_made"],
        judged["net_sales"],
        flag_positive_sale(F.col("_facts.net_sales")).alias("positive_sale"),
        judged["last_sale_date"],
        judged["last_sale_amount"],
        judged["service_status"],
        judged["survey_result"],
        F.col("_facts.reason").alias("_survey_reason"),
        F.col("_facts.response_id").alias("_response_id"),
        F.col("_facts.last_sale_ts").alias("_last_sale_ts"),
        *[c for c in other_columns(w, [*STOP_COLUMNS, *LOOKUP_COLUMNS]) if c != "_facts"],
    )


def worksheets_by_valid_schedule(history: DataFrame, tables: Tables, schedule: RunSchedule) -> DataFrame:
    """Worksheets of past run days, each with the customers that its own schedule made due.

    ``history`` has each slot's territory and route code with the period they were valid
    (:func:`routewise.plans.maintenance.read_stop_history`). Slots meet run days by phase and
    weekday, so only a slot's own few run days are compared with its period. Run days with a
    bad calendar, or from before the first export, have no rows.
    """
    runs = resolved_runs(tables.phases, schedule, strict=False)
    slots = F.broadcast(runs.select("run_date", "expected_day", "phase", "day_of_week"))
    day = F.col("expected_day").cast("date")
    due = history.join(slots, ["phase", "day_of_week"]).where(
        (F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day))
    )
    due = due.select(
        "run_date", "expected_day", "customer_id", F.lit(0).cast("long").alias("line_no"), F.struct("territory", "route_code").alias("slot")
    )
    facts = customer_facts(due, tables, runs, schedule).select("*", "slot.*")
    regions = territory_regions(tables.region_lookup).select("territory", "region")
    judged = outcome_columns()
    return facts.join(regions, "territory", "left").select(
        "run_date",
        "customer_id",
        "expected_day",
        "territory",
        "route_code",
        "region",
        judged["sale_made"],
        judged["service_status"],
        judged["survey_result"],
    )


def service_report(tables: Tables, run_ts) -> DataFrame:
    """The daily service worksheet for one run time, in the worksheet's column order.

    Columns of the stops and the lookup that are not declared follow at the end.
    """
    w = worksheets(tables, RunSchedule.single(run_ts), strict=True)
    return w.select(*WORKSHEET_COLUMNS, *[c for c in other_columns(w, []) if not c.startswith("_")])
