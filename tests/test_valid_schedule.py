import datetime as dt

from routewise.operators.report import worksheets_by_valid_schedule
from routewise.plans.maintenance import STOP_PERIODS
from routewise.runs import RunSchedule
from tests import golden


def test_a_changed_slot_keeps_its_old_route_on_old_days(spark):
    tables, run = golden.tables(spark), dt.datetime.fromisoformat(str(golden.RUN_TS))
    day, customer = golden.EXPECTED_DAY.date(), next(iter(golden.EXPECTED))
    slot = tables.stops.where(f"customer_id = {customer}").first()
    before, after = day - dt.timedelta(days=30), day + dt.timedelta(days=1)
    periods = [
        (customer, slot.phase, slot.day_of_week, slot.territory, "old", before, after),
        (customer, slot.phase, slot.day_of_week, slot.territory, "new", after, None),
        (-1, slot.phase, slot.day_of_week, None, "ended", before, day),
        (-2, slot.phase, slot.day_of_week, None, "begins", day, None),
        (-3, slot.phase, slot.day_of_week, None, "later", after, None),
    ]
    history = spark.createDataFrame(periods, STOP_PERIODS)
    rows = {row.customer_id: row for row in worksheets_by_valid_schedule(history, tables, RunSchedule.single(run)).collect()}
    assert {key: row.route_code for key, row in rows.items()} == {customer: "old", -2: "begins"}
    expected = dict(zip(golden.EXPECTED_COLUMNS, golden.EXPECTED[customer]))
    found = rows[customer].asDict()
    assert all(found[name] == value for name, value in expected.items() if name in found)
    assert rows[-2].survey_result == "Missed Stop"
