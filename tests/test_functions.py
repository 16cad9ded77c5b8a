import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routewise.functions import (
    classify_outcome,
    classify_service,
    decode_phase,
    decode_weekday,
    flag_positive_sale,
    previous_workday,
    reason_code,
    reason_key,
    round_cases,
)
from routewise.functions.calendar import previous_workday_of
from routewise.schema import COMPLETED, MISSED_STOP, NO_RECENT_SALE, NON_BUY, SERVED_RECENTLY
from routewise.sources.tables import literal_table


def one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first()["v"]


@pytest.mark.parametrize(
    "day, expected",
    [
        ("2024-01-29", "2024-01-26"),  # Monday -> Friday
        ("2024-01-30", "2024-01-29"),
        ("2024-01-31", "2024-01-30"),
        ("2024-02-01", "2024-01-31"),
        ("2024-02-02", "2024-02-01"),
        ("2024-02-03", "2024-02-02"),  # Saturday -> Friday
        ("2024-02-04", "2024-02-02"),  # Sunday -> Friday
    ],
)
def test_previous_workday_all_weekdays(spark, day, expected):
    ts = F.lit(day + " 15:45:00").cast("timestamp_ntz")
    assert one(spark, previous_workday(ts)) == dt.datetime.fromisoformat(expected)
    assert previous_workday_of(dt.datetime.fromisoformat(day + " 15:45:00")) == dt.datetime.fromisoformat(expected)


def test_label_decoding_is_exact(spark):
    rows = [("Sunday", "One"), ("Saturday", "Four"), ("sunday", "four"), ("Sunday ", "3"), (None, None)]
    df = literal_table(spark, rows, T.StructType([T.StructField("d", T.StringType()), T.StructField("p", T.StringType())]))
    got = [(r[0], r[1]) for r in df.select(decode_weekday(F.col("d")), decode_phase(F.col("p"))).collect()]
    assert got == [(1, 1), (7, 4), (None, None), (None, None), (None, None)]


@pytest.mark.parametrize(
    "x, expected",
    [(2.125, 2.12), (0.375, 0.38), (1.015, 1.01), (12.125, 12.12), (-0.001, 0.0), (-2.625, -2.62), (0.0, 0.0)],
)
def test_round_cases_half_even_after_scaling(spark, x, expected):
    v = one(spark, round_cases(F.lit(x)))
    assert v == expected
    assert str(v) != "-0.0"


def test_positive_sale_flags_non_zero(spark):
    vals = [None, 0.0, -3.0, 2.5]
    df = literal_table(spark, [(v,) for v in vals], T.StructType([T.StructField("n", T.DoubleType())]))
    assert [r[0] for r in df.select(flag_positive_sale(F.col("n"))).collect()] == [0, 0, 1, 1]


def test_service_status_table(spark):
    cases = [("Yes", 5.0, COMPLETED), ("Yes", None, COMPLETED), ("No", 4.0, SERVED_RECENTLY), ("No", None, NON_BUY)]
    schema = T.StructType([T.StructField("s", T.StringType()), T.StructField("a", T.DoubleType())])
    df = literal_table(spark, [c[:2] for c in cases], schema)
    got = [r[0] for r in df.select(classify_service(F.col("s"), F.col("a"))).collect()]
    assert got == [c[2] for c in cases]


def test_outcome_table(spark):
    cases = [
        ("Store closed", "2024-01-26 00:00:00", COMPLETED, "Store closed"),
        (None, NO_RECENT_SALE, NON_BUY, MISSED_STOP),
        (None, "2024-01-25 00:00:00", NON_BUY, COMPLETED),
        (None, "2024-01-24 00:00:00", SERVED_RECENTLY, SERVED_RECENTLY),
        (None, NO_RECENT_SALE, COMPLETED, COMPLETED),
        ("Overstocked", NO_RECENT_SALE, NON_BUY, "Overstocked"),
    ]
    schema = T.StructType([T.StructField(n, T.StringType()) for n in ("r", "d", "s")])
    df = literal_table(spark, [c[:3] for c in cases], schema)
    got = [r[0] for r in df.select(classify_outcome(F.col("r"), F.col("d"), F.col("s"))).collect()]
    assert got == [c[3] for c in cases]


def test_reason_normalization(spark):
    nbsp = " "
    rows = [
        ("Store closed", "Store closed", "store closed"),
        ("  store   CLOSED ", "Store closed", "store closed"),
        (f"Store{nbsp}closed", "Store closed", "store closed"),
        ("N/A", None, None),
        (" N/A ", None, None),
        ("", None, None),
        ("   ", None, None),
        (None, None, None),
        ("Laden geschlossen \U0001f6aa", "Unlisted", "laden geschlossen \U0001f6aa"),
        ("OTHER", "Other", "other"),
    ]
    df = literal_table(spark, [(r[0],) for r in rows], T.StructType([T.StructField("r", T.StringType())]))
    got = [(r[0], r[1]) for r in df.select(reason_code(F.col("r")), reason_key(F.col("r"))).collect()]
    assert got == [(r[1], r[2]) for r in rows]


def test_last_sale_text_ignores_session_time_zone(spark):
    from routewise.functions import label_no_sale

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on 2024-03-10 does not exist in New York (clocks jump to 03:00).
        ts = F.lit("2024-03-10 02:30:00").cast("timestamp_ntz")
        assert one(spark, label_no_sale(ts)) == "2024-03-10 02:30:00"
        assert one(spark, label_no_sale(F.lit(None).cast("timestamp_ntz"))) == NO_RECENT_SALE
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
