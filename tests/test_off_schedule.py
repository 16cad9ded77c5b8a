"""Invoice days outside a customer's scheduled visit days."""

import datetime as dt

from routewise.operators.billing import off_schedule_service
from routewise.schema import INVOICES, PHASES, STOPS


def test_a_day_is_scheduled_if_any_of_its_calendar_rows_is(spark):
    monday, tuesday = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    calendar = [(1, monday, "Monday", "One"), (2, monday.replace(hour=12), "Monday", "Two"), (3, tuesday, "Tuesday", "One")]
    # Customer 1 is visited on Mondays of the first phase; customer 2 has a stop without a slot.
    stop = lambda line, customer, phase, day: (line, customer, None, None, None, phase, day, None, None)
    stops = [stop(1, 1, 1, 2), stop(2, 2, None, 2), stop(3, None, 1, 3)]
    line = lambda number, customer, day: (number, 1, customer, day, 2.0, None, None, day)
    lines = [line(1, 1, monday), line(2, 1, tuesday), line(2, 1, tuesday), line(3, 2, monday), line(4, 3, monday), line(5, None, monday)]
    found = off_schedule_service(
        spark.createDataFrame(lines, INVOICES), spark.createDataFrame(stops, STOPS), spark.createDataFrame(calendar, PHASES)
    )
    assert sorted(map(tuple, found.collect())) == [(1, tuesday.date(), 1, 2.0), (2, monday.date(), 1, 2.0)]
