"""Approximate aggregates stay within their stated error of an exact count."""

import math

from pyspark.sql import functions as F

from routewise.operators.billing import approx_case_quantiles, approx_served_customers_per_day, distinct_lines
from routewise.sources.tables import read_table
from tests.helpers import data_dir


def test_served_customers_estimate_within_tolerance(spark):
    inv = read_table(spark, data_dir("sf0.01"), "invoices")
    est = {r["invoice_day"]: r for r in approx_served_customers_per_day(inv).collect()}
    dated = inv.where(F.col("invoice_ts").isNotNull()).withColumn("invoice_day", F.col("invoice_ts").cast("date"))
    exact = dated.groupBy("invoice_day").agg(F.countDistinct("customer_id").alias("n"), F.count("*").alias("lines"))
    rows = exact.collect()
    assert len(rows) == len(est)
    for r in rows:
        e = est[r["invoice_day"]]
        assert e["lines"] == r["lines"]
        assert abs(e["customers_estimate"] - r["n"]) <= max(0.05 * r["n"], 2)


def test_repeated_rows_do_not_change_the_estimate(spark):
    inv = read_table(spark, data_dir("sf0.001"), "invoices")
    a = {r["invoice_day"]: r["customers_estimate"] for r in approx_served_customers_per_day(inv).collect()}
    b = {r["invoice_day"]: r["customers_estimate"] for r in approx_served_customers_per_day(inv.unionByName(inv)).collect()}
    assert a == b


def test_quantile_positions_within_one_percent(spark):
    inv = read_table(spark, data_dir("sf0.01"), "invoices")
    got = {r["product_code"]: r for r in approx_case_quantiles(inv).collect()}
    lines = distinct_lines(inv).where(F.col("total_cases").isNotNull())
    values = {}
    for r in lines.select("product_code", "total_cases").collect():
        values.setdefault(r[0], []).append(r[1])
    assert set(values) == set(got)
    for product, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[product]["lines"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            exact_pos = math.ceil(q * n)
            v = got[product][col]
            lo = sum(1 for x in vals if x < v) + 1
            hi = sum(1 for x in vals if x <= v)
            # The returned value's positions, ties counted in its favour.
            dist = 0 if lo <= exact_pos <= hi else min(abs(lo - exact_pos), abs(hi - exact_pos))
            assert dist <= 0.01 * n, (product, q, v, exact_pos, lo, hi)
