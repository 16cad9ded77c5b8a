import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from routewise.operators.history import miss_recovery_curve, route_service_breaks, service_breaks
from routewise.plans import jobs, maintenance
from routewise.sources.tables import read_tables
from tests.helpers import data_dir, duck

W = "run_date date, customer_id long, expected_day timestamp_ntz, region string, route_code string, survey_result string"


def missed(day, customer, region="North", route="R1", result="Missed Stop"):
    return day, customer, dt.datetime.combine(day, dt.time()), region, route, result


def test_recovery_curve_by_hand(spark):
    # Five misses on one day: two buy after 2 days, one after 5, one is lost from view after 9, one buys too late.
    day = dt.date(2024, 3, 4)
    w = spark.createDataFrame([missed(day, i) for i in range(5)] + [missed(day, 9, None), missed(day, 8, result="Completed")], W)
    sales = [(0, 2), (1, 2), (2, 5), (4, 12), (8, 1)]
    invoices = spark.createDataFrame(
        [(i, dt.datetime(2024, 3, 4 + days), 1.0) for i, days in sales], "customer_id long, invoice_ts timestamp_ntz, total_cases double"
    )
    rows = miss_recovery_curve(w, invoices, dt.date(2024, 3, 13)).orderBy("days").collect()
    assert [tuple(row)[:4] for row in rows] == [("North", 2, 5, 2), ("North", 5, 3, 1)]
    assert [row.still_out for row in rows] == pytest.approx([0.6, 0.4])


def plain_breaks(visits, missed, least, first=0):
    """The same cuts, by trying every week with the formula itself."""
    n, m = sum(visits), sum(missed)
    if not 0 < m < n:
        return []
    score = lambda at: abs(sum(missed[:at]) * n - m * sum(visits[:at])) / math.sqrt(n * m * (n - m))
    at = max(range(len(visits)), key=score)
    if at == 0 or score(at) < least:
        return []
    own = (first + at, score(at), sum(missed[:at]) / sum(visits[:at]), sum(missed[at:]) / sum(visits[at:]))
    return sorted([own, *plain_breaks(visits[:at], missed[:at], least, first), *plain_breaks(visits[at:], missed[at:], least, first + at)])


def test_breaks_equal_a_plain_search():
    pick = random.Random(3)
    for _ in range(200):
        visits = [pick.randint(1, 12) for _ in range(pick.randint(1, 20))]
        lost = [pick.randint(0, n) for n in visits]
        assert service_breaks(visits, lost, 1.0) == plain_breaks(visits, lost, 1.0)


def test_planted_break_is_found_at_its_week(spark):
    # Route A misses a tenth of its visits and, from the ninth week on, half of them; route B is steady.
    rows = []
    for week in range(16):
        for visit in range(20):
            for route, every in (("A", 2 if week >= 8 else 10), ("B", 5), (None, 2 if week >= 8 else 10)):
                result = "Missed Stop" if visit % every == 0 else "Completed"
                rows.append(missed(dt.date(2024, 1, 2) + dt.timedelta(weeks=week, days=visit % 4), visit, route=route, result=result))
    (found,) = route_service_breaks(spark.createDataFrame(rows, W), 1.63).collect()
    assert (found.route_code, found.week) == ("A", dt.date(2024, 2, 26))
    assert (found.rate_before, found.rate_after) == pytest.approx((0.1, 0.5))


REACHED = """
WITH cust AS (SELECT customer_id, arg_min(territory, line_no) FILTER (true) AS territory FROM
                (SELECT customer_id, line_no, {'t': territory} AS territory FROM stops) GROUP BY customer_id),
     reg AS (SELECT territory, arg_min({'r': region}, line_no).r AS region FROM region_lookup GROUP BY territory)
SELECT region, count(DISTINCT i.customer_id) AS n
FROM invoices i LEFT JOIN cust ON cust.customer_id = i.customer_id LEFT JOIN reg ON reg.territory = cust.territory.t
WHERE CAST(invoice_ts AS DATE) BETWEEN ? AND ? GROUP BY region
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_customers_reached_are_close_to_exact_counts(spark, tmp_path, scale):
    folder, store = data_dir(scale), str(tmp_path / "reached")
    periods = [("2024-03-15", "2024-03-15"), ("2024-03-01", "2024-03-31"), ("2024-01-01", "2024-06-30")]
    found = jobs.customers_reached_by_period(spark, folder, periods, store)
    rows = {(row.region, str(row.first_day), str(row.last_day)): row.customers_estimate for row in found.collect()}
    con = duck(folder)
    exact = {(region, *period): n for period in periods for region, n in con.execute(REACHED, period).fetchall()}
    assert set(rows) == set(exact)
    assert all(abs(rows[key] - n) <= max(2, 0.05 * n) for key, n in exact.items())
    # Loading a month again changes nothing.
    maintenance.load_reached_customers(read_tables(spark, folder), store, dt.date(2024, 3, 1), dt.date(2024, 3, 31))
    again = maintenance.customers_reached(spark, store, [(dt.date(2024, 1, 1), dt.date(2024, 6, 30))])
    assert {row.region: row.customers_estimate for row in again.collect()} == {key[0]: n for key, n in rows.items() if key[1:] == periods[2]}
    assert spark.read.parquet(store).groupBy("day", "region").count().where(F.col("count") > 1).isEmpty()
