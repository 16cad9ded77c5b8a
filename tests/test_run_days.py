"""Run days against calendars that change, long ranges and weekends."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from routewise.functions.text import reason_code
from routewise.operators.history import late_data_report_changes
from routewise.operators.sales import due_day_sales, expected_day_lines, last_sales, recent_sales
from routewise.operators.schedule import resolved_runs
from routewise.plans import jobs
from routewise.runs import RunSchedule
from tests import golden


def test_a_replaced_calendar_is_seen_in_the_same_session(spark, tmp_path):
    path = str(tmp_path / "phases.parquet")
    phases = golden.tables(spark).phases
    found = []
    for label in ("Three", "Four"):
        phases.withColumn("phase_name", F.lit(label)).write.mode("overwrite").parquet(path)
        found.append(jobs.run_day_resolution(spark, str(tmp_path), golden.RUN_TS).first().phase)
    assert found == [3, 4]


def test_one_and_many_days_treat_a_bad_calendar_alike(spark):
    phases = golden.tables(spark).phases.where("false")
    for last in (dt.date(2024, 1, 29), dt.date(2024, 1, 30), dt.date(2040, 1, 1)):
        schedule = RunSchedule(dt.date(2024, 1, 29), last, dt.time(8))
        assert resolved_runs(phases, schedule, strict=False).count() == 0
        with pytest.raises(PySparkException, match="route calendar has no row for"):
            resolved_runs(phases, schedule, strict=True)


def test_last_sales_agree_for_one_day_and_for_a_range(spark):
    tables = golden.tables(spark)
    single = RunSchedule(dt.date(2024, 1, 29), dt.date(2024, 1, 29), dt.time(8))
    ranged = RunSchedule(dt.date(2024, 1, 27), dt.date(2024, 1, 30), dt.time(8))
    rows = [
        sorted(map(tuple, last_sales(tables.invoices, s.frame(spark), s).where("run_date = '2024-01-29'").collect()))
        for s in (single, ranged)
    ]
    assert rows[0] and rows[0] == rows[1]


def test_late_lines_change_weekend_worksheets_too(spark):
    # Made-up line: sold on Friday the 26th, received on Monday at 07:00.
    line = (9001, 1, 1, dt.datetime(2024, 1, 26), 5.0, 10.0, "P1", dt.datetime(2024, 1, 29, 7))
    tables = golden.tables(spark, invoices=[line], surveys=[])
    rows = late_data_report_changes(tables, RunSchedule(dt.date(2024, 1, 27), dt.date(2024, 1, 29), dt.time(8))).collect()
    assert {(r.run_date, r.customer_id, r.final_service_status) for r in rows} == {
        (dt.date(2024, 1, 27), 1, "Completed"),
        (dt.date(2024, 1, 28), 1, "Completed"),
    }


def test_dotless_i_is_another_letter(spark):
    rows = spark.createDataFrame([("Credıt hold",), ("CREDIT HOLD",)], "reason string")
    assert [r[0] for r in rows.select(reason_code(F.col("reason"))).collect()] == ["Unlisted", "Credit hold"]


def test_sales_are_only_spread_over_the_days_their_customer_is_due(spark):
    tables = golden.tables(spark)
    schedule = RunSchedule.daily("2024-01-22", "2024-02-02")
    runs = resolved_runs(tables.phases, schedule, strict=False)
    every = recent_sales(tables.invoices, runs, schedule).collect()
    some = sorted({(row.run_date, row.customer_id) for row in every})[::7]
    due = spark.createDataFrame(some, "run_date date, customer_id long")
    found = recent_sales(tables.invoices, runs, schedule, due).collect()
    assert len(every) > len(found) > 1
    assert sorted(found) == sorted(row for row in every if (row.run_date, row.customer_id) in some)


def test_due_day_sales_hold_the_lines_of_the_expected_day_and_the_last_sale(spark):
    # Made-up lines: one without a customer, and one of quantity 0, which is a visit but no sale.
    on_friday = [(9001, 1, None), (9002, 1, 1)]
    friday, night = dt.datetime(2024, 1, 26), dt.datetime(2024, 1, 27, 3)
    lines = [(no, line, customer, friday, 0.0 if customer else 2.0, 1.0, "P1", night) for no, line, customer in on_friday]
    tables = golden.tables(spark)
    columns = ", ".join(f"{name} {kind}" for name, kind in tables.invoices.dtypes)
    invoices = tables.invoices.union(spark.createDataFrame(lines, columns))
    schedule = RunSchedule(dt.date(2024, 1, 22), dt.date(2024, 2, 2), dt.time(8))
    runs = resolved_runs(tables.phases, schedule, strict=False)
    matches = expected_day_lines(invoices, runs, schedule).groupBy("run_date", "customer_id").agg(
        F.count("cases").alias("lines"), F.sum("cases").alias("cases")
    )
    sales = recent_sales(invoices, runs, schedule).groupBy("run_date", "customer_id").agg(F.max("sale").alias("sale"))
    wanted = {(r.run_date, r.customer_id): [r.lines, r.cases, None] for r in matches.collect()}
    for row in sales.collect():
        wanted.setdefault((row.run_date, row.customer_id), [0, None, None])[2] = row.sale
    due = spark.createDataFrame(list(wanted), "run_date date, customer_id long")
    found = {(r.run_date, r.customer_id): [r.lines, r.cases, r.sale] for r in due_day_sales(invoices, runs, schedule, due).collect()}
    assert found == wanted
    assert (dt.date(2024, 1, 29), None) in found and found[dt.date(2024, 1, 29), 1][0] > 0
