"""Invoice operators of the worksheet: the look-back window, expected-day matches, last sale.

Each takes a run table (see :mod:`routewise.runs`) so the same code serves one run
time or a range of run days. Literal bounds derived from the schedule come first, so
the Parquet scan skips row groups outside every run's window before any join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routewise.functions.labels import flag_positive_sale, label_no_sale
from routewise.functions.numeric import round_cases
from routewise.runs import RunSchedule, date_literal, ts_literal


def received_by(df: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Rows that had reached the data feed at run time."""
    return df.where(F.col("received_ts") <= ts_literal(run_ts))


def recent_invoices(invoices: DataFrame, run_ts: dt.datetime, lookback_days: int = 6) -> DataFrame:
    """Invoice lines inside the look-back window of one run time.

    Kept: received by the run time, a non-null invoice_ts at or after the run time
    minus ``lookback_days`` (its time of day kept) and not exactly the run day's
    midnight. There is no upper bound, so later and future-dated lines stay.
    """
    start = run_ts - dt.timedelta(days=lookback_days)
    midnight = dt.datetime(run_ts.year, run_ts.month, run_ts.day)
    return received_by(invoices, run_ts).where(
        (F.col("invoice_ts") >= ts_literal(start)) & (F.col("invoice_ts") != ts_literal(midnight))
    )


def first_run_date(known: Column, schedule: RunSchedule) -> Column:
    """The first date whose run, at the schedule's time of day, comes at or after ``known``."""
    at = F.expr(f"INTERVAL '{schedule.at.strftime('%H:%M:%S.%f')}' HOUR TO SECOND")
    day = (known - at).cast("date")
    return F.when(known - at == day.cast("timestamp_ntz"), day).otherwise(F.date_add(day, 1))


def _sale_groups(invoices: DataFrame, schedule: RunSchedule) -> DataFrame:
    """Sale lines collapsed to one row per (customer, stamp, first run day that sees them).

    A line counts for run day D when it was received by D's run time, i.e. from the
    first run date on or after ``received_ts`` minus the run's time of day. Lines of
    one customer with the same stamp and first run date therefore behave alike for
    every run, and only the best of them (largest invoice_no, then line_no) can be a
    last sale. Collapsing them before expanding into run days shrinks the expansion,
    most of all for customers with many lines a day.
    """
    first_run = first_run_date(F.col("received_ts"), schedule)
    sales = invoices.where(
        (F.col("received_ts") <= ts_literal(schedule.latest_run_ts))
        & (F.col("invoice_ts") >= ts_literal(schedule.earliest_lookback))
        & ~F.col("total_cases").eqNullSafe(0.0)
        & F.col("customer_id").isNotNull()
    )
    return sales.groupBy("customer_id", "invoice_ts", first_run.alias("first_run_date")).agg(
        F.max(F.struct("invoice_no", "line_no", "total_cases")).alias("best")
    )


def _due_bit(run_date: Column) -> Column:
    """A run date's place among the 56 days of two route cycles."""
    return F.pmod(F.unix_date(run_date), F.lit(56)).cast("int")


def _due_days(due: DataFrame) -> DataFrame:
    """Each known customer's due run days, as the bits of one number ``due`` (see :func:`_due_bit`)."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), _due_bit(F.col("run_date")))
    return due.where("customer_id is not null").groupBy("customer_id").agg(F.bit_or(bit).alias("due"))


def _only_due(days: Column) -> Column:
    """Those of the run dates ``days`` that may be due by the number ``due``."""
    return F.filter(days, lambda day: F.call_function("shiftright", F.col("due"), _due_bit(day)).bitwiseAND(1) == 1)


def recent_sales(invoices: DataFrame, runs: DataFrame, schedule: RunSchedule, due: DataFrame | None = None) -> DataFrame:
    """Candidates for the last sale: run_date, customer_id and a ``sale`` that sorts by time.

    Only lines of a known customer inside the run's look-back window whose quantity is
    not 0; a null quantity counts as a sale. Ties on the time sort by invoice_no, then
    line_no. With ``due`` (run_date, customer_id), sales of run days on which their customer
    is not due may be left out: most customers are due on few days of the cycle.
    """
    if schedule.is_single:
        # The window is a literal filter, and each line belongs to the one run day.
        lines = recent_invoices(invoices, schedule.run_time(schedule.first), schedule.lookback_days).where(
            ~F.col("total_cases").eqNullSafe(0.0) & F.col("customer_id").isNotNull()
        )
        sale = F.struct("invoice_ts", "invoice_no", "line_no", "total_cases")
        return lines.select(date_literal(schedule.first).alias("run_date"), "customer_id", sale.alias("sale"))
    groups = _sale_groups(invoices, schedule)
    lo = F.greatest(F.col("first_run_date"), date_literal(schedule.first))
    hi = F.least(
        F.date_add(F.col("invoice_ts").cast("date"), schedule.lookback_days + 1), date_literal(schedule.last)
    )
    days = F.sequence(lo, hi)
    if due is not None:
        # One number per customer, so a sale meets its customer once and not once per run day.
        groups, days = groups.join(_due_days(due), "customer_id"), _only_due(days)
    candidates = groups.withColumn("run_date", F.explode(F.when(lo <= hi, days)))
    windows = F.broadcast(runs.select("run_date", "run_midnight", "lookback_start"))
    recent = candidates.join(windows, "run_date").where(
        (F.col("invoice_ts") >= F.col("lookback_start")) & (F.col("invoice_ts") != F.col("run_midnight"))
    )
    return recent.select("run_date", "customer_id", F.struct("invoice_ts", "best.*").alias("sale"))


def last_sales(invoices: DataFrame, runs: DataFrame, schedule: RunSchedule) -> DataFrame:
    """Per run day and non-null customer, the latest recent line whose quantity is not 0.

    The aggregation combines per task before its shuffle, so a customer holding a large
    share of the lines costs one row per task and key.
    """
    last = recent_sales(invoices, runs, schedule).groupBy("run_date", "customer_id").agg(F.max("sale").alias("sale"))
    return last.select(
        "run_date",
        "customer_id",
        F.col("sale.invoice_ts").alias("last_sale_ts"),
        label_no_sale(F.col("sale.invoice_ts")).alias("last_sale_date"),
        F.col("sale.total_cases").alias("last_sale_amount"),
    )


def expected_day_lines(invoices: DataFrame, runs: DataFrame, schedule: RunSchedule) -> DataFrame:
    """Invoice lines stamped exactly on a run's expected day and received by its run time.

    ``cases`` is the quantity with nulls as 0.
    """
    pre = invoices.where(
        (F.col("received_ts") <= ts_literal(schedule.latest_run_ts))
        & F.col("invoice_ts").between(
            ts_literal(schedule.earliest_expected_day), ts_literal(schedule.latest_expected_day)
        )
    )
    days = F.broadcast(runs.select("run_date", "run_ts", "expected_day"))
    matched = pre.join(days, pre["invoice_ts"] == days["expected_day"]).where(F.col("received_ts") <= F.col("run_ts"))
    return matched.select(
        "run_date", "expected_day", "customer_id", F.coalesce(F.col("total_cases"), F.lit(0.0)).alias("cases")
    )


def due_day_sales(invoices: DataFrame, runs: DataFrame, schedule: RunSchedule, due: DataFrame) -> DataFrame:
    """What the invoices say of each run day's due customers: run_date, customer_id, lines, cases, sale.

    ``lines`` and ``cases`` are the number and quantity of the :func:`expected_day_lines`,
    ``sale`` is the latest of the :func:`recent_sales`. Each line meets its customer's due days
    first, so only the few run days that it can matter for are looked at, and all that follows
    stays with the customer. Other customers, and other days, may have rows too.
    """
    totals = [F.count("cases").alias("lines"), F.sum("cases").alias("cases")]
    nobody = expected_day_lines(invoices.where("customer_id is null"), runs, schedule).groupBy("run_date", "customer_id").agg(*totals)
    lines = invoices.where(
        (F.col("received_ts") <= ts_literal(schedule.latest_run_ts))
        & (F.col("invoice_ts") >= ts_literal(min(schedule.earliest_lookback, schedule.earliest_expected_day)))
        & F.col("customer_id").isNotNull()
    ).select("customer_id", "invoice_ts", "invoice_no", "line_no", "total_cases", first_run_date(F.col("received_ts"), schedule).alias("first_run_date"))
    lo = F.greatest(F.col("first_run_date"), date_literal(schedule.first))
    # A Monday's expected day is three days before it.
    reach = max(schedule.lookback_days + 1, 3)
    hi = F.least(F.date_add(F.col("invoice_ts").cast("date"), reach), date_literal(schedule.last))
    # The limits are compared first, because a sequence may also run backwards.
    days = F.when(lo <= hi, _only_due(F.sequence(lo, hi)))
    windows = F.broadcast(runs.select("run_date", "run_midnight", "lookback_start", "expected_day"))
    # One short row per customer is looked up, so the many lines need no sort.
    seen = lines.join(_due_days(due).hint("shuffle_hash"), "customer_id").withColumn("run_date", F.explode(days)).join(windows, "run_date")
    recent = (
        (F.col("invoice_ts") >= F.col("lookback_start"))
        & (F.col("invoice_ts") != F.col("run_midnight"))
        & ~F.col("total_cases").eqNullSafe(0.0)
    )
    known = seen.select(
        "run_date",
        "customer_id",
        F.when(F.col("invoice_ts") == F.col("expected_day"), F.coalesce("total_cases", F.lit(0.0))).alias("cases"),
        F.when(recent, F.struct("invoice_ts", "invoice_no", "line_no", "total_cases")).alias("sale"),
    ).where("cases is not null or sale is not null")
    known = known.groupBy("run_date", "customer_id").agg(*totals, F.max("sale").alias("sale"))
    return known.unionByName(nobody, allowMissingColumns=True)


def net_of(cases: Column) -> Column:
    """Net sales from a customer's summed cases, half to even; null for the null customer."""
    return F.when(F.col("customer_id").isNull(), F.lit(None).cast("double")).otherwise(round_cases(cases))


def expected_day_matches(invoices: DataFrame, runs: DataFrame, schedule: RunSchedule) -> DataFrame:
    """Per run day and customer (null as one), the lines stamped exactly on the expected day.

    ``invoice_lines`` counts every stored copy; ``net_sales`` sums quantities with
    nulls as 0, rounded half to even to two decimals, and is null for the null customer.
    """
    agg = expected_day_lines(invoices, runs, schedule).groupBy("run_date", "expected_day", "customer_id").agg(
        F.count(F.lit(1)).alias("invoice_lines"), F.sum("cases").alias("cases")
    )
    net = net_of(F.col("cases"))
    return agg.select(
        "run_date",
        "customer_id",
        "expected_day",
        "invoice_lines",
        net.alias("net_sales"),
        flag_positive_sale(net).alias("positive_sale"),
    )
