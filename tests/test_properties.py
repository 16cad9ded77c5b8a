"""Random small inputs: the worksheet equals its SQL statement row for row.

Rows are generated (made up) around the hand-traced case's run time, with nulls,
repeated keys, off-day stamps, zero and null quantities and late receipts.
"""

import datetime as dt

import duckdb
import pyarrow as pa
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from routewise.operators.report import service_report
from routewise.plans.oracles import single_run_sql
from routewise.schema import INVOICES, PHASES, REGION_LOOKUP, STOPS, SURVEYS
from routewise.sources.tables import Tables, literal_table
from tests import golden
from tests.helpers import assert_same

customers = st.sampled_from([1, 2, 3, 4, 5, None])
stamps = st.sampled_from(
    [dt.datetime(2024, 1, d) for d in (22, 23, 24, 25, 26, 27, 29, 30)]
    + [dt.datetime(2024, 1, 26, 10, 30), dt.datetime(2024, 1, 23, 9, 0), None]
)
received = st.sampled_from([dt.datetime(2024, 1, 28, 22, 0), dt.datetime(2024, 1, 29, 9, 0)])

stop_row = st.tuples(
    customers,
    st.sampled_from(["T1", "T2", "T3", "T9", None]),
    st.sampled_from([4, 3, None]),
    st.sampled_from([6, 5, None]),
)
invoice_row = st.tuples(customers, stamps, st.sampled_from([0.0, 1.0, -1.0, 2.125, 0.375, None]), received)
survey_row = st.tuples(
    customers,
    st.sampled_from([dt.datetime(2024, 1, 26), dt.datetime(2024, 1, 25), dt.datetime(2024, 1, 26, 10, 0)]),
    st.sampled_from(["Store closed", "", "N/A", None, " Overstocked "]),
    received,
)


def arrow(rows, schema):
    types = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "double": pa.float64(), "timestamp_ntz": pa.timestamp("us")}
    fields = [pa.field(f.name, types[f.dataType.simpleString()]) for f in schema.fields]
    return pa.Table.from_pylist([dict(zip(schema.fieldNames(), r)) for r in rows], schema=pa.schema(fields))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(stop_row, min_size=1, max_size=8),
    st.lists(invoice_row, max_size=12),
    st.lists(survey_row, max_size=6),
)
def test_worksheet_matches_statement_on_random_rows(spark, stops, invoices, surveys):
    stop_rows = [(i, c, f"S{c}", t, "R", p, d, "addr", None) for i, (c, t, p, d) in enumerate(stops, 1)]
    inv_rows = [(100 + i // 2, i % 2 + 1, c, ts, q, q, "P", r) for i, (c, ts, q, r) in enumerate(invoices)]
    srv_rows = [(500 + i, c, ts, reason, None, "D", r) for i, (c, ts, reason, r) in enumerate(surveys)]
    data = {
        "stops": (stop_rows, STOPS),
        "invoices": (inv_rows, INVOICES),
        "surveys": (srv_rows, SURVEYS),
        "phases": (golden.PHASE_ROWS, PHASES),
        "region_lookup": (golden.LOOKUP_ROWS, REGION_LOOKUP),
    }
    tables = Tables(**{name: literal_table(spark, rows, schema) for name, (rows, schema) in data.items()})
    con = duckdb.connect()
    for name, (rows, schema) in data.items():
        con.register(name, arrow(rows, schema))
    assert_same(service_report(tables, golden.RUN_TS), con, single_run_sql("service_report", golden.RUN_TS))


range_stamps = st.sampled_from(
    [dt.datetime(2024, 1, d) for d in range(19, 32)] + [dt.datetime(2024, 1, 26, 10, 30), dt.datetime(2025, 1, 27), None]
)
range_received = st.sampled_from(
    [
        dt.datetime(2024, 1, 25, 12, 0),
        dt.datetime(2024, 1, 27, 7, 59),
        dt.datetime(2024, 1, 27, 8, 0),
        dt.datetime(2024, 1, 27, 8, 1),
        dt.datetime(2024, 1, 29, 8, 0),
        dt.datetime(2024, 1, 30, 23, 0),
    ]
)
range_invoice_row = st.tuples(customers, range_stamps, st.sampled_from([0.0, 1.0, -1.0, 2.125, None]), range_received)
range_survey_row = st.tuples(
    customers,
    st.sampled_from([dt.datetime(2024, 1, 26), dt.datetime(2024, 1, 25), dt.datetime(2024, 1, 29)]),
    st.sampled_from(["Store closed", "", "N/A", None]),
    range_received,
)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(stop_row, min_size=1, max_size=8),
    st.lists(range_invoice_row, max_size=14),
    st.lists(range_survey_row, max_size=6),
)
def test_range_worksheets_match_statement_on_random_rows(spark, stops, invoices, surveys):
    from routewise.operators.report import worksheets
    from routewise.plans.oracles import worksheet_parts
    from routewise.runs import RunSchedule
    from routewise.schema import WORKSHEET_COLUMNS
    from routewise.sql import sql_text

    stop_rows = [(i, c, f"S{c}", t, "R", p, d, "addr", None) for i, (c, t, p, d) in enumerate(stops, 1)]
    stop_rows += [(100 + i, c, f"S{c}", t, "R", 1, 2, "addr", None) for i, (c, t, _, _) in enumerate(stops)]
    inv_rows = [(100 + i // 2, i % 2 + 1, c, ts, q, q, "P", r) for i, (c, ts, q, r) in enumerate(invoices)]
    srv_rows = [(500 + i, c, ts, reason, None, "D", r) for i, (c, ts, reason, r) in enumerate(surveys)]
    data = {
        "stops": (stop_rows, STOPS),
        "invoices": (inv_rows, INVOICES),
        "surveys": (srv_rows, SURVEYS),
        "phases": (golden.PHASE_ROWS, PHASES),
        "region_lookup": (golden.LOOKUP_ROWS, REGION_LOOKUP),
    }
    tables = Tables(**{name: literal_table(spark, rows, schema) for name, (rows, schema) in data.items()})
    con = duckdb.connect()
    for name, (rows, schema) in data.items():
        con.register(name, arrow(rows, schema))
    schedule = RunSchedule.daily("2024-01-25", "2024-01-31", "08:00:00", weekdays_only=False)
    got = worksheets(tables, schedule, strict=False).select("run_date", *WORKSHEET_COLUMNS)
    sql = worksheet_parts("2024-01-25", "2024-01-31", "08:00:00", False) + sql_text(
        "operators/sql/service_report_backfill.sql"
    )
    assert_same(got, con, sql)
