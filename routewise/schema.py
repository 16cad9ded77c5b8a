"""Declared column types of the five inputs and the worksheet, and the fixed labels.

Every input is read with these types rather than inferred ones, so a file whose
column cannot be read as declared fails instead of silently changing a key's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

STOPS = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("territory", T.StringType()),
        T.StructField("route_code", T.StringType()),
        T.StructField("phase", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("address", T.StringType()),
        T.StructField("delivery_notes", T.StringType()),
    ]
)

INVOICES = T.StructType(
    [
        T.StructField("invoice_no", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("invoice_ts", T.TimestampNTZType()),
        T.StructField("total_cases", T.DoubleType()),
        T.StructField("net_amount", T.DoubleType()),
        T.StructField("product_code", T.StringType()),
        T.StructField("received_ts", T.TimestampNTZType()),
    ]
)

SURVEYS = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("customer_num", T.LongType()),
        T.StructField("completed_ts", T.TimestampNTZType()),
        T.StructField("reason", T.StringType()),
        T.StructField("comments", T.StringType()),
        T.StructField("driver_code", T.StringType()),
        T.StructField("received_ts", T.TimestampNTZType()),
    ]
)

PHASES = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("cal_date", T.TimestampNTZType()),
        T.StructField("day_name", T.StringType()),
        T.StructField("phase_name", T.StringType()),
    ]
)

REGION_LOOKUP = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("territory", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("district", T.StringType()),
        T.StructField("territory_manager", T.StringType()),
    ]
)

TABLES: dict[str, T.StructType] = {
    "stops": STOPS,
    "invoices": INVOICES,
    "surveys": SURVEYS,
    "phases": PHASES,
    "region_lookup": REGION_LOOKUP,
}

STOP_COLUMNS = [f.name for f in STOPS.fields]
LOOKUP_COLUMNS = ["region", "district", "territory_manager"]

# Derived worksheet columns, in output order, after the stop and lookup columns.
WORKSHEET_DERIVED = [
    "expected_day",
    "invoice_on_expected_day",
    "sale_made",
    "net_sales",
    "positive_sale",
    "last_sale_date",
    "last_sale_amount",
    "service_status",
    "survey_result",
]
WORKSHEET_COLUMNS = STOP_COLUMNS + LOOKUP_COLUMNS + WORKSHEET_DERIVED

# Display headers of the worksheet file, as the route office reads them.
WORKSHEET_HEADERS = {
    "expected_day": "Expected Day of Sale",
    "invoice_on_expected_day": "Invoice on Expected Day",
    "sale_made": "Sale Made on Expected Day?",
    "net_sales": "Net Sales for Expected Day",
    "positive_sale": "Positive Sale",
    "last_sale_date": "Last Sale Date",
    "last_sale_amount": "Last Sale Date Amount",
    "service_status": "Sale Complete On Expected Day?",
    "survey_result": "Survey Results",
}

# Text that a spreadsheet export writes for a missing value; read as null.
NA_TOKENS = [
    "",
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
]

# The reasons a driver can pick on the no-sale survey form.
LISTED_REASONS = [
    "Store closed",
    "Overstocked",
    "Buyer unavailable",
    "Refused delivery",
    "Credit hold",
    "Access blocked",
    "Out of business",
    "Holiday closure",
    "Wrong delivery window",
    "Other",
]

# Calendar label decoding: weekday names to stop weekday codes (Sunday = 1),
# and phase names to the week of the four-week route cycle.
WEEKDAY_CODES = {
    "Sunday": 1,
    "Monday": 2,
    "Tuesday": 3,
    "Wednesday": 4,
    "Thursday": 5,
    "Friday": 6,
    "Saturday": 7,
}
PHASE_CODES = {"One": 1, "Two": 2, "Three": 3, "Four": 4}

# Worksheet labels.
YES, NO = "Yes", "No"
COMPLETED = "Completed"
SERVED_RECENTLY = "Service Completed In Last 6 Days"
NON_BUY = "6 Day Non Buy"
MISSED_STOP = "Missed Stop"
NO_RECENT_SALE = "No Sale Last 6 Days"

LOOKBACK_DAYS = 6
