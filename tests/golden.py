"""A small hand-traced case of the worksheet, built as DataFrames.

All rows are made up for the test. The run time is Monday 2024-01-29 08:00, so the
expected day is Friday 2024-01-26 (phase 4, weekday code 6) and the look-back starts
at 2024-01-23 08:00. Each stop row's name says what it exercises.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from routewise.schema import INVOICES, PHASES, REGION_LOOKUP, STOPS, SURVEYS
from routewise.sources.tables import Tables, literal_table

RUN_TS = "2024-01-29 08:00:00"
EXPECTED_DAY = dt.datetime(2024, 1, 26)
RECEIVED = dt.datetime(2024, 1, 28, 22, 0)


def d(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


PHASE_ROWS = [
    (1, d("2024-01-19"), "Friday", "Three"),
    (2, d("2024-01-25"), "Thursday", "Four"),
    (3, d("2024-01-26"), "Friday", "Four"),
    (4, d("2024-01-29"), "Monday", "One"),
]

LOOKUP_ROWS = [
    (1, "T1", "North", "D1", "Ann"),
    (2, "T2", "South", "D1", "Ben"),
    (3, "T3", "West", "D2", "Cat"),
    (4, "T3", "East", "D2", "Dan"),
]

# (customer, what it tests, territory, phase, weekday code)
STOP_SPECS = [
    (1, "two invoices on the day", "T1", 4, 6),
    (2, "sale earlier in the window", "T1", 4, 6),
    (3, "no activity", "T1", 4, 6),
    (4, "survey explains the miss", "T1", 4, 6),
    (5, "zero-case invoice", "T1", 4, 6),
    (6, "return only", "T1", 4, 6),
    (7, "sale and return cancel", "T1", 4, 6),
    (8, "invoice six days ago", "T1", 4, 6),
    (9, "invoice at today's midnight", "T1", 4, 6),
    (10, "future invoice", "T1", 4, 6),
    (11, "latest quantity is null", "T1", 4, 6),
    (12, "survey overrides a sale", "T1", 4, 6),
    (13, "first survey is blank", "T1", 4, 6),
    (14, "other phase comes first", "T1", 3, 6),
    (14, "first due row wins", "T2", 4, 6),
    (14, "duplicate stop", "T1", 4, 6),
    (15, "unknown territory", "T9", 4, 6),
    (16, "duplicate territory", "T3", 4, 6),
    (17, "reason is a missing-value token", "T1", 4, 6),
    (18, "survey on another day", "T1", 4, 6),
    (19, "later sale after the day", "T1", 4, 6),
    (20, "only a null quantity on the day", "T1", 4, 6),
    (21, "wrong phase", "T1", 3, 6),
    (22, "wrong day", "T1", 4, 5),
]

# (customer, invoice date, cases)
INVOICE_SPECS = [
    (1, "2024-01-26", 10.0),
    (1, "2024-01-26", 2.125),
    (2, "2024-01-24", 4.0),
    (5, "2024-01-26", 0.0),
    (6, "2024-01-26", -3.0),
    (7, "2024-01-26", 5.0),
    (7, "2024-01-26", -5.0),
    (8, "2024-01-23", 6.0),
    (9, "2024-01-29", 6.0),
    (10, "2024-01-30", 8.0),
    (11, "2024-01-24", 4.0),
    (11, "2024-01-25", None),
    (12, "2024-01-26", 9.0),
    (19, "2024-01-27", 7.0),
    (19, "2024-01-26", 2.0),
    (20, "2024-01-26", None),
    (21, "2024-01-26", 1.0),
    (99, "2024-01-26", 1.0),
]

# (customer, completed, reason)
SURVEY_SPECS = [
    (4, "2024-01-26", "Store closed"),
    (12, "2024-01-26", "Overstocked"),
    (13, "2024-01-26", ""),
    (13, "2024-01-26", "Overstocked"),
    (17, "2024-01-26", "N/A"),
    (18, "2024-01-25", "Store closed"),
]


def stop_rows(specs=STOP_SPECS):
    return [
        (i, cust, f"Shop {cust}", terr, f"R{phase}{dow}", phase, dow, f"{cust} Main St", case)
        for i, (cust, case, terr, phase, dow) in enumerate(specs, start=1)
    ]


def invoice_rows(specs=INVOICE_SPECS):
    return [
        (1000 + i, 1, cust, d(day) if isinstance(day, str) else day, cases, None if cases is None else cases * 10,
         "P1", RECEIVED)
        for i, (cust, day, cases) in enumerate(specs, start=1)
    ]


def survey_rows(specs=SURVEY_SPECS):
    return [
        (500 + i, cust, d(day), reason, None, "DRV-1", RECEIVED)
        for i, (cust, day, reason) in enumerate(specs, start=1)
    ]


def tables(
    spark: SparkSession,
    stops=None,
    invoices=None,
    surveys=None,
    phases=None,
    lookup=None,
) -> Tables:
    return Tables(
        stops=literal_table(spark, stops if stops is not None else stop_rows(), STOPS),
        invoices=literal_table(spark, invoices if invoices is not None else invoice_rows(), INVOICES),
        surveys=literal_table(spark, surveys if surveys is not None else survey_rows(), SURVEYS),
        phases=literal_table(spark, phases if phases is not None else PHASE_ROWS, PHASES),
        region_lookup=literal_table(spark, lookup if lookup is not None else LOOKUP_ROWS, REGION_LOOKUP),
    )


NS = "No Sale Last 6 Days"
SR = "Service Completed In Last 6 Days"
NB = "6 Day Non Buy"

# customer: region, sale_made, net_sales, positive_sale, last_sale_date, last_sale_amount, status, result
EXPECTED = {
    1: ("North", "Yes", 12.12, 1, "2024-01-26 00:00:00", 2.125, "Completed", "Completed"),
    2: ("North", "No", None, 0, "2024-01-24 00:00:00", 4.0, SR, SR),
    3: ("North", "No", None, 0, NS, None, NB, "Missed Stop"),
    4: ("North", "No", None, 0, NS, None, NB, "Store closed"),
    5: ("North", "Yes", 0.0, 0, NS, None, "Completed", "Completed"),
    6: ("North", "Yes", -3.0, 1, "2024-01-26 00:00:00", -3.0, "Completed", "Completed"),
    7: ("North", "Yes", 0.0, 0, "2024-01-26 00:00:00", -5.0, "Completed", "Completed"),
    8: ("North", "No", None, 0, NS, None, NB, "Missed Stop"),
    9: ("North", "No", None, 0, NS, None, NB, "Missed Stop"),
    10: ("North", "No", None, 0, "2024-01-30 00:00:00", 8.0, SR, SR),
    11: ("North", "No", None, 0, "2024-01-25 00:00:00", None, NB, "Completed"),
    12: ("North", "Yes", 9.0, 1, "2024-01-26 00:00:00", 9.0, "Completed", "Overstocked"),
    13: ("North", "No", None, 0, NS, None, NB, "Missed Stop"),
    14: ("South", "No", None, 0, NS, None, NB, "Missed Stop"),
    15: (None, "No", None, 0, NS, None, NB, "Missed Stop"),
    16: ("West", "No", None, 0, NS, None, NB, "Missed Stop"),
    17: ("North", "No", None, 0, NS, None, NB, "Missed Stop"),
    18: ("North", "No", None, 0, NS, None, NB, "Missed Stop"),
    19: ("North", "Yes", 2.0, 1, "2024-01-27 00:00:00", 7.0, "Completed", "Completed"),
    20: ("North", "Yes", 0.0, 0, "2024-01-26 00:00:00", None, "Completed", "Completed"),
}

EXPECTED_COLUMNS = [
    "region",
    "sale_made",
    "net_sales",
    "positive_sale",
    "last_sale_date",
    "last_sale_amount",
    "service_status",
    "survey_result",
]
