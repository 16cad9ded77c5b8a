"""Jobs that maintain tables on storage: backfills, history merges, upserts, quarantine.

Every write is a Spark job whose output becomes visible at job commit, so a stopped
job leaves earlier commits intact and nothing half-written. Run-day tables are
partitioned by ``run_date`` and written with dynamic partition overwrite: a job
replaces exactly the run days it wrote and leaves every other partition untouched.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routewise.operators.billing import checked_invoices, invoice_quarantine
from routewise.operators.common import first_by
from routewise.operators.report import worksheets
from routewise.operators.schedule import first_stop_per_customer, resolved_runs, run_day_status, territory_regions
from routewise.operators.survey_reports import checked_surveys, survey_quarantine
from routewise.runs import RunSchedule, date_literal
from routewise.schema import INVOICES, WORKSHEET_COLUMNS
from routewise.sources.scratch import stored
from routewise.sources.tables import Tables

HISTORY_COLUMNS = [
    "run_date",
    "customer_id",
    "service_status",
    "survey_result",
    "sale_made",
    "net_sales",
    "last_sale_date",
    "region",
]
_HAS_ROWS = "has_rows"
STOP_PERIODS = (
    "customer_id long, phase int, day_of_week int, territory string, route_code string, valid_from date, valid_to date"
)
FAILURES = T.StructType(
    [T.StructField("run_date", T.DateType()), T.StructField("expected_day", T.TimestampNTZType()), T.StructField("reason", T.StringType())]
)


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _write_run_days(df: DataFrame, days: DataFrame, path: str) -> None:
    """Replace the partitions of all ``days`` (run_date) by the rows of ``df``, which are of these days.

    Each day also gets a marker row, because only a partition that is written replaces an
    older one. :func:`read_run_day_table` leaves markers out.
    """
    markers = days.select("run_date", F.lit(False).alias(_HAS_ROWS))
    rows = df.withColumn(_HAS_ROWS, F.lit(True)).unionByName(markers, allowMissingColumns=True)
    (
        rows.hint("rebalance", F.col("run_date"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_date")
        .parquet(path)
    )


def _run_dates(spark: SparkSession, path: str, with_rows: bool) -> set[dt.date]:
    """Run days written to the table, or only those with rows; one value per day of the range."""
    if not _path_exists(spark, path):
        return set()
    # An explicit schema also reads a table whose jobs have written no rows yet.
    written = spark.read.schema(f"run_date date, {_HAS_ROWS} boolean").parquet(path)
    if with_rows:
        written = written.where(_HAS_ROWS)
    return {row.run_date for row in written.select("run_date").distinct().collect()}


def _chunks(first: dt.date, last: dt.date, days: int):
    start = first
    while start <= last:
        end = min(last, start + dt.timedelta(days=days - 1))
        yield start, end
        start = end + dt.timedelta(days=1)


def backfill_worksheets(
    tables: Tables,
    first: dt.date,
    last: dt.date,
    at: dt.time,
    output: str,
    failures: str,
    chunk_days: int = 31,
    rerun: bool = False,
) -> None:
    """Write the worksheet of every run day from ``first`` to ``last`` (weekends too).

    Each run day is one ``run_date`` partition of ``output``; run days whose calendar
    row is missing or mislabelled are written to ``failures`` with the reason. The
    range is committed in chunks of ``chunk_days``; a restart skips run days that already
    succeeded and tries failed ones again. With ``rerun`` every day of the range is
    recomputed. A day's earlier rows are replaced in both tables, also by no rows.
    """
    spark = tables.stops.sparkSession
    done: set[dt.date] = set()
    if not rerun:
        # A day is done once its failure record is settled, which is written last.
        done = _run_dates(spark, failures, with_rows=False) - _run_dates(spark, failures, with_rows=True)
    for start, end in _chunks(first, last, chunk_days):
        days = {start + dt.timedelta(days=i) for i in range((end - start).days + 1)}
        if days <= done:
            continue
        schedule = RunSchedule(start, end, at, weekdays_only=False, skip_dates=tuple(sorted(days & done)))
        rows = worksheets(tables, schedule, strict=False)
        days_run = schedule.frame(spark)
        _write_run_days(rows.select(*WORKSHEET_COLUMNS, "run_date"), days_run, output)
        failed = run_day_status(days_run, tables.phases).where(F.col("failure").isNotNull())
        _write_run_days(failed.select("expected_day", F.col("failure").alias("reason"), "run_date"), days_run, failures)


def read_backfill_failures(spark: SparkSession, path: str) -> DataFrame:
    """The failed run days of a backfill (empty when none failed)."""
    table = spark.read.schema(T.StructType([*FAILURES.fields, T.StructField(_HAS_ROWS, T.BooleanType())])).parquet(path)
    return table.where(_HAS_ROWS).select("run_date", "expected_day", "reason")


def read_run_day_table(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    df = spark.read.parquet(path).where(_HAS_ROWS)
    return df.select(F.col("run_date").cast("date").alias("run_date"), *[c for c in columns if c != "run_date"])


def merge_worksheet_days(tables: Tables, schedule: RunSchedule, history: str) -> None:
    """Merge the worksheets of the schedule's run days into the history table.

    A run day's rows are replaced as one unit (customers no longer due disappear, also
    when none is left); failed run days and other run days are left as they are. Merging a day again
    gives the same table.
    """
    rows = worksheets(tables, schedule, strict=False).select(*HISTORY_COLUMNS)
    good = resolved_runs(tables.phases, schedule, strict=False)
    _write_run_days(rows, good, history)


def load_stop_export(stops: DataFrame, exported: dt.date, history: str) -> None:
    """Bring the route schedule's history up to date with the export of one date.

    A slot is a customer's visit in a phase and weekday, with the territory and route code
    of its first stop row. Each export writes one partition, ``as_of``: the periods that it
    ends and those open after it. It starts from the open periods of the export before, so
    loading an export again writes the same partition again. After a corrected export, load
    the later ones once more.
    """
    spark = stops.sparkSession
    slot, values = ["customer_id", "phase", "day_of_week"], F.struct("territory", "route_code")
    now = first_by(stops.where(" and ".join(f"{c} is not null" for c in slot)), slot, "line_no", ["line_no", "territory", "route_code"])
    now = now.select(*slot, values.alias("now"))
    before = _stop_periods(spark, history, exported).where("valid_to is null").select(*slot, values.alias("old"), "valid_from")
    both = before.join(now, slot, "full")
    today, still = date_literal(exported), F.col("old").eqNullSafe(F.col("now"))
    none = F.lit(None).cast("date")
    periods = F.array(
        F.when(F.col("old").isNotNull() & ~still, F.struct(F.col("old").alias("of"), "valid_from", today.alias("valid_to"))),
        F.when(
            F.col("now").isNotNull(),
            F.struct(F.col("now").alias("of"), F.when(still, F.col("valid_from")).otherwise(today).alias("valid_from"), none.alias("valid_to")),
        ),
    )
    rows = both.select(*slot, F.inline(F.array_compact(periods))).select(*slot, "of.*", "valid_from", "valid_to")
    rows.write.mode("overwrite").parquet(f"{history}/as_of={exported.isoformat()}")


def _stop_periods(spark: SparkSession, history: str, before: dt.date | None = None) -> DataFrame:
    """Periods known from the exports, or from those ahead of a date."""
    if not _path_exists(spark, history):
        return spark.createDataFrame([], STOP_PERIODS)
    table = spark.read.schema(f"{STOP_PERIODS}, as_of date").parquet(history)
    if before is not None:
        table = table.where(F.col("as_of") < date_literal(before))
    # The latest export's date, from the partitions' names.
    latest = table.agg(F.max("as_of")).first()[0]
    return table.where(F.col("valid_to").isNotNull() | (F.col("as_of") == F.lit(latest))).drop("as_of")


def read_stop_history(spark: SparkSession, history: str) -> DataFrame:
    """One row per slot and period with the same values; ``valid_to`` is null while it lasts."""
    return _stop_periods(spark, history)


def load_reached_customers(tables: Tables, store: str, first: dt.date | None = None, last: dt.date | None = None) -> None:
    """Store a sketch of the customers invoiced per day and region, for the days from ``first`` to ``last``.

    A customer belongs to the region of its first stop's territory. Each day is a partition
    of its own; loading a day again replaces it. A sketch takes at most 16 KB, whatever the
    number of customers.
    """
    day = F.col("invoice_ts").cast("date")
    lines = tables.invoices.where("invoice_ts is not null and customer_id is not null")
    lines = lines.where(day >= date_literal(first)) if first else lines
    lines = lines.where(day <= date_literal(last)) if last else lines
    regions = territory_regions(tables.region_lookup).select("territory", "region")
    customers = first_stop_per_customer(tables.stops).select("customer_id", "territory").join(regions, "territory", "left")
    reached = lines.select("customer_id", day.alias("day")).distinct().join(customers, "customer_id", "left")
    (
        reached.groupBy("day", "region")
        .agg(F.hll_sketch_agg("customer_id", F.lit(14)).alias("customers"))
        .repartition("day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(store)
    )


def customers_reached(spark: SparkSession, store: str, periods: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """About how many different customers each region served in each period, from the stored sketches.

    The standard error is below 1%. A period and region without an invoice have no row.
    """
    days = spark.createDataFrame(list(dict.fromkeys(periods)), "first_day date, last_day date").withColumn(
        "day", F.explode(F.sequence("first_day", "last_day"))
    )
    sketches = spark.read.schema("region string, customers binary, day date").parquet(store)
    merged = sketches.join(days, "day").groupBy("region", "first_day", "last_day").agg(F.hll_union_agg("customers").alias("customers"))
    return merged.select("region", "first_day", "last_day", F.hll_sketch_estimate("customers").alias("customers_estimate"))


def dates_of(batch: DataFrame, column: str) -> list[dt.date]:
    """The dates in a batch, one value per calendar day, to name the partitions it touches."""
    days = batch.where(F.col(column).isNotNull()).select(F.col(column).cast("date").alias("day")).distinct()
    return [row.day for row in days.collect()]


def merge_invoice_batch(batch: DataFrame, curated: str) -> None:
    """Insert the batch's invoice lines whose (invoice_no, line_no) is not yet curated.

    The curated table is partitioned by the day a line was received. Copies of a line
    are identical, received time included, so a line can only already exist in the
    partitions of the batch's own receipt days; only those are read for the check.
    Reapplying a batch inserts nothing.
    """
    spark = batch.sparkSession
    lines = batch.dropDuplicates(["invoice_no", "line_no"]).withColumn("received_day", F.col("received_ts").cast("date"))
    if _path_exists(spark, curated):
        existing = (
            spark.read.schema(T.StructType([*INVOICES.fields, T.StructField("received_day", T.DateType())]))
            .parquet(curated)
            .where(F.col("received_day").isin(dates_of(batch, "received_ts")))
            .select("invoice_no", "line_no")
        )
        lines = lines.join(existing, ["invoice_no", "line_no"], "left_anti")
    # Each day's lines come together first, so that a large batch does not write a file per task and day.
    lines.hint("rebalance", F.col("received_day")).write.mode("append").partitionBy("received_day").parquet(curated)


def read_curated_invoices(spark: SparkSession, curated: str) -> DataFrame:
    return spark.read.parquet(curated).select(*INVOICES.fieldNames())


def write_invoice_quarantine(invoices: DataFrame, quarantine: str, clean: str) -> None:
    """Write the quarantined invoice lines and the clean, de-duplicated line table."""
    q, c = invoice_quarantine(stored(checked_invoices(invoices), "checked-invoices"))
    q.write.mode("overwrite").parquet(quarantine)
    c.write.mode("overwrite").parquet(clean)


def write_survey_quarantine(surveys: DataFrame, quarantine: str, clean: str) -> None:
    """Write the quarantined survey responses and the clean, de-duplicated responses."""
    q, c = survey_quarantine(stored(checked_surveys(surveys), "checked-surveys"))
    q.write.mode("overwrite").parquet(quarantine)
    c.write.mode("overwrite").parquet(clean)
