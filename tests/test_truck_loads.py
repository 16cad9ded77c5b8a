import random
from collections import defaultdict
from itertools import combinations

import pytest

from routewise.operators.follow_up import loaded_trucks
from routewise.plans import defaults as d
from routewise.plans import jobs
from routewise.plans.oracles import single_run_sql
from tests.helpers import data_dir, duck

CASES = """
, loading AS (
  SELECT s.* FROM stops s JOIN cal ON s.phase = cal.phase AND s.day_of_week = cal.dow JOIN runs ON cal.cal_date = runs.run_midnight
  WHERE s.customer_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY s.customer_id ORDER BY s.line_no) = 1
)
SELECT d.customer_id, d.route_code, CAST(coalesce(ceil(u.mean_cases), 1) AS BIGINT) FROM loading d LEFT JOIN usual u USING (customer_id)
"""


def check_trucks(loads, capacity):
    """``loads`` has the cases of each truck's customers."""
    assert sorted(loads) == list(range(1, len(loads) + 1))
    assert all(sum(cases) <= capacity or len(cases) == 1 for cases in loads.values())
    assert all(sum(a) + sum(b) > capacity for a, b in combinations(loads.values(), 2))


def test_no_two_trucks_fit_together():
    pick = random.Random(6)
    for _ in range(100):
        orders = {pick.randint(1, 130): pick.randint(1, 9) for _ in range(pick.randint(1, 12))}
        loads, placed = defaultdict(list), defaultdict(int)
        for cases, truck, many in loaded_trucks(orders, 100):
            loads[truck] += [cases] * many
            placed[cases] += many
        check_trucks(loads, 100)
        assert placed == orders


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_due_customer_rides_once(spark, scale):
    rows = jobs.truck_load_plan(spark, data_dir(scale)).collect()
    # The usual purchases are those of the redelivery plan.
    before = single_run_sql("redelivery_plan").rpartition("\nSELECT w.customer_id")[0]
    expected = duck(data_dir(scale)).execute(before + CASES).fetchall()
    assert sorted((r.customer_id, r.route_code or "", r.cases) for r in rows) == sorted((c, route or "", n) for c, route, n in expected)
    routes = defaultdict(lambda: defaultdict(list))
    for row in rows:
        routes[row.route_code][row.truck].append(row.cases)
    for loads in routes.values():
        check_trucks(loads, d.TRUCK_CASES)


def test_day_without_a_calendar_row_fails(spark):
    with pytest.raises(ValueError, match="2024-05-27"):
        jobs.truck_load_plan(spark, data_dir("sf0.001"), "2024-05-27 08:00:00")
