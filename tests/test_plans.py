"""The worksheet plans stay inside the JVM and read only what they need."""

import contextlib
import io
import re

from routewise.operators.history import range_worksheets
from routewise.operators.report import service_report
from routewise.plans import jobs
from routewise.plans.defaults import RUN_TS
from routewise.runs import RunSchedule
from routewise.sources.tables import read_tables
from tests.helpers import data_dir


def plan_text(df) -> str:
    df.collect()  # the explain below then shows the final adaptive plan
    return explained(df)


def explained(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()


FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF"]


def test_daily_worksheet_plan(spark):
    # The job returns the written file; what is checked is the plan that computes it.
    text = plan_text(service_report(read_tables(spark, data_dir("sf0.01")), RUN_TS))
    for op in FORBIDDEN:
        assert op not in text, op
    pushed = [line for line in text.splitlines() if "PushedFilters" in line and "received_ts" in line]
    # Both invoice reads and the survey read carry the run-time bound into the scan.
    assert len(pushed) >= 3
    assert all("LessThanOrEqual(received_ts,2024-03-18T08:00)" in line for line in pushed)
    assert any("GreaterThanOrEqual(invoice_ts,2024-03-12T08:00)" in line for line in pushed)


def test_range_worksheet_plan(spark):
    text = plan_text(jobs.daily_compliance_summary(spark, data_dir("sf0.01")))
    for op in FORBIDDEN:
        assert op not in text, op
    assert "[codegen id" in text


def test_worksheet_facts_are_shuffled_once(spark):
    broadcasts = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = explained(service_report(read_tables(spark, data_dir("sf0.001")), RUN_TS))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcasts)
    keys = re.findall(r"Arguments: hashpartitioning\((.*?), \d+\)", text)
    keys = [re.sub(r"#\d+L?", "", key) for key in keys]
    # The facts; the picked lines and their stops; the worksheet rows, the lookup and its rows by territory.
    assert sorted(keys) == ["line_no", "line_no", "run_date, customer_id", "territory", "territory"]


def test_range_facts_are_not_sorted_before_they_are_brought_together(spark):
    schedule = RunSchedule.daily("2024-01-08", "2024-03-29")
    facts = explained(range_worksheets(read_tables(spark, data_dir("sf0.001")), schedule).select("customer_id", "survey_result"), "simple")
    together = re.findall(r"Exchange hashpartitioning\(run_date#.*\n(.*)", facts)
    assert together and not any("SortAggregate" in below for below in together)
