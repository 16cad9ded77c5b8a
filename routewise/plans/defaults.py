"""Default parameters of the jobs; every job takes them as keyword arguments too."""

# Run time of the one-day jobs: a Monday morning, so the expected day is Friday.
RUN_TS = "2024-03-18 08:00:00"

# Run-day range of the multi-day jobs, and the time of day each run day runs at.
RANGE_FIRST = "2024-01-08"
RANGE_LAST = "2024-06-28"
RUN_AT = "08:00:00"

# Calendar range of the jobs on planned visits.
WORKLOAD_FIRST = "2024-01-01"
WORKLOAD_LAST = "2024-06-30"

LATE_DAYS = 2          # an invoice line is late when received over two days after its stamp
TOP_CUSTOMERS = 20     # customers listed by the concentration report
REPEAT_MISSES = 3      # misses that make a customer a repeat-missed customer
OUTAGE_DUE = 3         # due customers a route needs before a day without invoices counts as an outage

BREAK_SCORE = 1.63     # change of a route's missed share that a steady route shows once in 100 times
TRUCK_CASES = 100      # cases that a delivery truck holds
BASKET_SHARE = 500     # products bought together count from one in so many baskets on
# Periods of the report on customers reached: a day, a week, a month, and all.
REACH_PERIODS = (
    ("2024-03-15", "2024-03-15"),
    ("2024-03-11", "2024-03-17"),
    ("2024-03-01", "2024-03-31"),
    ("2024-01-01", "2024-06-30"),
)

# Run time whose due customers the risk model scores (the Monday after the range).
SCORE_RUN_TS = "2024-07-01 08:00:00"
# Day up to which the case forecast learns; later visits are forecast and backtested.
FORECAST_AS_OF = "2024-05-31"
# Last day the invoice history is complete; visits up to it carry their actual demand.
OBSERVED_UNTIL = "2024-06-28"
