import datetime as dt
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from routewise.operators import daily
from routewise.operators.report import service_report
from routewise.schema import WORKSHEET_COLUMNS
from tests import golden


def by_customer(df):
    return {r["customer_id"]: r for r in df.collect()}


def test_golden_worksheet(spark):
    report = service_report(golden.tables(spark), golden.RUN_TS)
    assert report.columns == WORKSHEET_COLUMNS
    rows = by_customer(report)
    assert set(rows) == set(golden.EXPECTED)
    for cust, want in golden.EXPECTED.items():
        got = tuple(rows[cust][c] for c in golden.EXPECTED_COLUMNS)
        assert got == want, f"customer {cust}: {got} != {want}"
        assert rows[cust]["expected_day"] == golden.EXPECTED_DAY
        sold = rows[cust]["sale_made"] == "Yes"
        assert rows[cust]["invoice_on_expected_day"] == (golden.EXPECTED_DAY if sold else None)


def test_first_due_stop_wins(spark):
    rows = by_customer(service_report(golden.tables(spark), golden.RUN_TS))
    assert rows[14]["territory"] == "T2"
    assert rows[14]["delivery_notes"] == "first due row wins"


def test_run_at_midnight_keeps_the_sixth_day(spark):
    rows = by_customer(service_report(golden.tables(spark), "2024-01-29 00:00:00"))
    assert rows[8]["service_status"] == golden.SR


@pytest.mark.parametrize("run_ts", ["2024-01-27 09:00:00", "2024-01-28 09:00:00"])
def test_weekend_runs_report_on_friday(spark, run_ts):
    res = daily.run_day_resolution(golden.tables(spark).phases, run_ts).collect()
    assert res[0]["expected_day"] == golden.EXPECTED_DAY


def test_invoice_with_time_of_day_does_not_match(spark):
    specs = [s if s[0] != 6 else (6, "2024-01-26 10:30:00", -3.0) for s in golden.INVOICE_SPECS]
    rows = by_customer(service_report(golden.tables(spark, invoices=golden.invoice_rows(specs)), golden.RUN_TS))
    assert rows[6]["sale_made"] == "No"
    assert rows[6]["net_sales"] is None
    assert rows[6]["service_status"] == golden.SR


def test_invoice_later_on_run_day_counts(spark):
    specs = [s if s[0] != 9 else (9, "2024-01-29 07:00:00", 6.0) for s in golden.INVOICE_SPECS]
    rows = by_customer(service_report(golden.tables(spark, invoices=golden.invoice_rows(specs)), golden.RUN_TS))
    assert rows[9]["service_status"] == golden.SR


def test_null_customer_is_one_customer(spark):
    stops = golden.STOP_SPECS + [(None, "null customer a", "T1", 4, 6), (None, "null customer b", "T1", 4, 6)]
    invoices = golden.INVOICE_SPECS + [(None, "2024-01-26", 5.0)]
    t = golden.tables(spark, stops=golden.stop_rows(stops), invoices=golden.invoice_rows(invoices))
    rows = service_report(t, golden.RUN_TS).where(F.col("customer_id").isNull()).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["sale_made"], r["net_sales"], r["last_sale_date"], r["survey_result"]) == (
        "Yes",
        None,
        golden.NS,
        "Completed",
    )
    assert r["delivery_notes"] == "null customer a"


def test_missing_calendar_row_fails(spark):
    phases = [p for p in golden.PHASE_ROWS if p[1] != golden.EXPECTED_DAY]
    with pytest.raises(PySparkException, match="no row for 2024-01-26"):
        service_report(golden.tables(spark, phases=phases), golden.RUN_TS).collect()


def test_wrongly_cased_phase_label_fails(spark):
    phases = [p if p[1] != golden.EXPECTED_DAY else (3, p[1], "Friday", "four") for p in golden.PHASE_ROWS]
    with pytest.raises(PySparkException, match="unknown phase label"):
        service_report(golden.tables(spark, phases=phases), golden.RUN_TS).collect()


def test_weekday_comes_from_the_label(spark):
    phases = [p if p[1] != golden.EXPECTED_DAY else (3, p[1], "Thursday", "Four") for p in golden.PHASE_ROWS]
    rows = by_customer(service_report(golden.tables(spark, phases=phases), golden.RUN_TS))
    assert set(rows) == {22}


def test_no_stop_due_gives_empty_report_with_schema(spark):
    stops = [s for s in golden.STOP_SPECS if s[3] != 4]
    report = service_report(golden.tables(spark, stops=golden.stop_rows(stops)), golden.RUN_TS)
    assert report.columns == WORKSHEET_COLUMNS
    assert report.count() == 0


def test_rounding_scales_first(spark):
    specs = [s if s[0] != 12 else (12, "2024-01-26", 1.015) for s in golden.INVOICE_SPECS]
    rows = by_customer(service_report(golden.tables(spark, invoices=golden.invoice_rows(specs)), golden.RUN_TS))
    assert rows[12]["net_sales"] == 1.01


def test_rows_received_after_run_time_are_ignored(spark):
    late = [
        (r[0], r[1], r[2], r[3], r[4], r[5], r[6], dt.datetime(2024, 1, 29, 9, 0)) if r[2] == 1 else r
        for r in golden.invoice_rows()
    ]
    rows = by_customer(service_report(golden.tables(spark, invoices=late), golden.RUN_TS))
    assert rows[1]["sale_made"] == "No"
    assert rows[1]["survey_result"] == "Missed Stop"


def test_result_does_not_depend_on_partitioning(spark):
    t = golden.tables(spark)
    spread = t.replace(
        stops=t.stops.repartition(7),
        invoices=t.invoices.repartition(5, "customer_id"),
        surveys=t.surveys.repartition(3),
    )
    a = sorted(service_report(t, golden.RUN_TS).collect(), key=lambda r: r["customer_id"])
    b = sorted(service_report(spread, golden.RUN_TS).collect(), key=lambda r: r["customer_id"])
    assert a == b


def test_columns_that_stops_and_lookup_share(spark):
    tables = golden.tables(spark)
    stops = tables.stops.withColumns({"Region": F.lit("own"), "note": F.lit("stop"), "depot": F.lit("D1")})
    lookup = tables.region_lookup.withColumns({"NOTE": F.lit("lookup"), "address": F.lit("office")})
    plain = service_report(tables, golden.RUN_TS)
    report = service_report(replace(tables, stops=stops, region_lookup=lookup), golden.RUN_TS)
    assert report.columns == [*plain.columns, "Region_x", "note_x", "depot", "NOTE_y", "address_y"]
    assert sorted(map(str, report.select(plain.columns).collect())) == sorted(map(str, plain.collect()))
    rows = report.collect()
    assert {(row["Region_x"], row["note_x"], row["depot"]) for row in rows} == {("own", "stop", "D1")}
    assert {row["NOTE_y"] for row in rows if row.region} == {"lookup"}
    for name in ("net_sales", "Net_Sales", "run_ts"):
        with pytest.raises(ValueError, match=name):
            service_report(replace(tables, stops=tables.stops.withColumn(name, F.lit(1))), golden.RUN_TS)
