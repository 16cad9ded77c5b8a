from collections import defaultdict

import pytest

from routewise.operators.rebalancing import route_day_rebalancing
from routewise.plans import jobs
from tests.helpers import data_dir, duck


def check_laws(slots, territories, rows):
    """``slots`` are (customer, phase, day); every law is checked for every row and other day."""
    phases = defaultdict(set)
    for customer, phase, day in slots:
        phases[customer, day].add(phase)
    assert {(r.customer_id, r.old_day): r.visits for r in rows} == {key: len(found) for key, found in phases.items()}
    assert len(rows) == len(phases)
    old, new, days = defaultdict(lambda: defaultdict(int)), defaultdict(lambda: defaultdict(int)), defaultdict(list)
    for r in rows:
        assert r.territory == territories[r.customer_id] and 2 <= r.new_day <= 6
        days[r.customer_id].append(r.new_day)
        for phase in phases[r.customer_id, r.old_day]:
            old[r.territory][r.old_day, phase] += 1
            new[r.territory][r.new_day, phase] += 1
    assert all(len(found) == len(set(found)) for found in days.values())
    for territory, loads in new.items():
        assert max(loads.values()) <= max(old[territory].values())
        assert sum(n * n for n in loads.values()) <= sum(n * n for n in old[territory].values())
    for r in rows:
        loads, highest = new[r.territory], max(old[r.territory].values())
        own = phases[r.customer_id, r.old_day]
        for day in set(range(2, 7)) - set(days[r.customer_id]):
            change = sum(2 * (loads[day, phase] - loads[r.new_day, phase]) + 2 for phase in own)
            assert change >= 0 or any(loads[day, phase] + 1 > highest for phase in own)
    return {t: (sum(n * n for n in old[t].values()), sum(n * n for n in new[t].values())) for t in new}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_laws_hold_and_no_single_move_helps(spark, scale):
    con = duck(data_dir(scale))
    slots = con.execute(
        "SELECT DISTINCT customer_id, phase, day_of_week FROM stops WHERE customer_id IS NOT NULL AND phase BETWEEN 1 AND 4 AND day_of_week BETWEEN 2 AND 6"
    ).fetchall()
    first = "SELECT customer_id, territory FROM stops QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY line_no) = 1"
    uneven = check_laws(slots, dict(con.execute(first).fetchall()), jobs.route_day_rebalancing(spark, data_dir(scale)).collect())
    assert sum(after for _, after in uneven.values()) < sum(before for before, _ in uneven.values())


def test_large_territory_becomes_even(spark):
    # All of 5,000 customers are due on Monday of every phase, some on Friday too.
    slots = [(c, phase, day) for c in range(5000) for phase in range(1, 5) for day in ([2, 6] if c % 10 == 0 else [2])]
    stops = spark.createDataFrame([(i, c, "T", phase, day) for i, (c, phase, day) in enumerate(slots)], "line_no long, customer_id long, territory string, phase int, day_of_week int")
    stops = stops.selectExpr("*", *[f"cast(null as string) {name}" for name in ("customer_name", "route_code", "address", "delivery_notes")])
    rows = route_day_rebalancing(stops).collect()
    (before, after), = check_laws(slots, dict.fromkeys(range(5000), "T"), rows).values()
    assert after == 4 * 5 * 1100**2 < before
