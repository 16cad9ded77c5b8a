import datetime as dt
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from routewise.plans import maintenance
from routewise.runs import RunSchedule
from routewise.schema import INVOICES, WORKSHEET_COLUMNS
from routewise.sources.tables import read_table
from tests import golden
from tests.helpers import data_dir

AT = dt.time(8, 0)


def backfill(spark, tables, first, last, out, **kw):
    maintenance.backfill_worksheets(tables, first, last, AT, out, out + "_failures", **kw)
    rows = maintenance.read_run_day_table(spark, out, ["run_date", *WORKSHEET_COLUMNS])
    fails = maintenance.read_backfill_failures(spark, out + "_failures").collect()
    return rows, fails


def test_backfill_partitions_failures_and_resume(spark):
    t = golden.tables(spark)
    full = tempfile.mkdtemp(prefix="routewise-bf-") + "/w"
    rows, fails = backfill(spark, t, dt.date(2024, 1, 26), dt.date(2024, 1, 31), full, chunk_days=2)
    per_day = Counter(r["run_date"] for r in rows.collect())
    # Saturday and Sunday report on Friday and are their own run days.
    assert per_day[dt.date(2024, 1, 27)] == per_day[dt.date(2024, 1, 28)] == 20
    assert per_day[dt.date(2024, 1, 26)] == 1  # Thursday's slot: customer 22 only
    assert {r["run_date"] for r in fails} == {dt.date(2024, 1, 31)}
    assert "missing calendar row" in fails[0]["reason"]

    # A run stopped after the first days, then restarted over the whole range.
    part = tempfile.mkdtemp(prefix="routewise-bf-") + "/w"
    backfill(spark, t, dt.date(2024, 1, 26), dt.date(2024, 1, 28), part, chunk_days=2)
    resumed, _ = backfill(spark, t, dt.date(2024, 1, 26), dt.date(2024, 1, 31), part, chunk_days=4)
    key = lambda r: (r["run_date"], r["customer_id"])
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, rows.collect()))
    assert max(Counter(map(key, resumed.collect())).values()) == 1


def test_backfill_rerun_replaces_only_its_day(spark):
    early = [(*r[:7], dt.datetime(2024, 1, 26, 6, 0)) for r in golden.invoice_rows()]
    t = golden.tables(spark, invoices=early)
    out = tempfile.mkdtemp(prefix="routewise-bf-") + "/w"
    backfill(spark, t, dt.date(2024, 1, 26), dt.date(2024, 1, 29), out)
    fewer = golden.tables(spark, invoices=[r for r in early if r[2] != 1])
    rows, _ = backfill(spark, fewer, dt.date(2024, 1, 29), dt.date(2024, 1, 29), out, rerun=True)
    got = {(r["run_date"], r["customer_id"]): r["sale_made"] for r in rows.collect()}
    assert got[(dt.date(2024, 1, 29), 1)] == "No"
    assert got[(dt.date(2024, 1, 27), 1)] == "Yes"


def test_history_merge_is_idempotent(spark):
    t = golden.tables(spark)
    hist = tempfile.mkdtemp(prefix="routewise-hist-") + "/h"
    maintenance.merge_worksheet_days(t, RunSchedule.daily("2024-01-29", "2024-01-29", "08:00:00", False), hist)
    maintenance.merge_worksheet_days(t, RunSchedule.daily("2024-01-26", "2024-01-31", "08:00:00", False), hist)
    once = sorted(map(tuple, maintenance.read_run_day_table(spark, hist, maintenance.HISTORY_COLUMNS).collect()))
    maintenance.merge_worksheet_days(t, RunSchedule.daily("2024-01-27", "2024-01-29", "08:00:00", False), hist)
    again = sorted(map(tuple, maintenance.read_run_day_table(spark, hist, maintenance.HISTORY_COLUMNS).collect()))
    assert once == again
    assert {r[0] for r in once} == {dt.date(2024, 1, d) for d in (26, 27, 28, 29)}


def test_invoice_upsert_any_order_and_repeats(spark):
    inv = read_table(spark, data_dir("sf0.001"), "invoices")
    curated = tempfile.mkdtemp(prefix="routewise-up-") + "/c"
    day = F.col("received_ts").cast("date")
    batches = [inv.where(day < "2024-02-15"), inv.where(day >= "2024-02-15"), inv.where(day < "2024-02-15")]
    for b in reversed(batches):
        maintenance.merge_invoice_batch(b, curated)
    got = maintenance.read_curated_invoices(spark, curated)
    assert got.count() == inv.dropDuplicates(["invoice_no", "line_no"]).count()
    assert got.groupBy("invoice_no", "line_no").count().where("count > 1").count() == 0
    assert got.exceptAll(inv.dropDuplicates(["invoice_no", "line_no"])).count() == 0


def test_a_day_that_fails_or_empties_leaves_no_old_rows(spark):
    day = dt.date(2024, 1, 29)
    good = golden.tables(spark)
    bad = good.replace(phases=good.phases.where("false"))
    none_due = good.replace(stops=good.stops.where("false"))
    out = tempfile.mkdtemp(prefix="routewise-bf-") + "/w"

    def run(tables, **kw):
        rows, fails = backfill(spark, tables, day, day, out, **kw)
        return rows.count(), len(fails)

    full = run(good)
    assert full[0] > 0 and full[1] == 0
    assert run(bad) == full  # already done, so not tried again
    assert run(bad, rerun=True) == (0, 1)
    assert run(good) == full  # a failed day is tried again
    assert run(none_due, rerun=True) == (0, 0)

    hist = tempfile.mkdtemp(prefix="routewise-hist-") + "/h"
    schedule = RunSchedule(day, day, AT)
    sizes = []
    for tables in (good, bad, none_due):
        maintenance.merge_worksheet_days(tables, schedule, hist)
        sizes.append(maintenance.read_run_day_table(spark, hist, maintenance.HISTORY_COLUMNS).count())
    assert sizes == [full[0], full[0], 0]


def test_stop_history_follows_exports(spark, tmp_path):
    schema = "line_no long, customer_id long, phase int, day_of_week int, territory string, route_code string"
    path = str(tmp_path / "history")
    exports = {
        dt.date(2024, 1, 1): [(1, 1, 1, 2, "T1", "R1"), (2, 1, 1, 2, "T9", "R9"), (3, 2, 1, 2, None, "R1"), (4, None, 1, 2, "T1", "R1")],
        dt.date(2024, 2, 1): [(1, 1, 1, 2, "T1", "R2"), (3, 2, 1, 2, None, "R1")],
        dt.date(2024, 3, 1): [],
        dt.date(2024, 4, 1): [(7, 1, 1, 2, "T1", "R2")],
    }
    jan, feb, mar, apr = exports
    want = {
        (1, 1, 2, "T1", "R1", jan, feb),
        (1, 1, 2, "T1", "R2", feb, mar),
        (1, 1, 2, "T1", "R2", apr, None),
        (2, 1, 2, None, "R1", jan, mar),
    }
    for date in [*exports, apr, feb]:
        maintenance.load_stop_export(spark.createDataFrame(exports[date], schema), date, path)
    got = [tuple(r) for r in maintenance.read_stop_history(spark, path).collect()]
    assert len(got) == len(want) and set(got) == want


def test_run_days_are_written_without_a_join_on_the_date(spark, tmp_path):
    from routewise.plans.maintenance import _write_run_days

    days = spark.range(40).select(F.date_add(F.lit("2024-01-01").cast("date"), F.col("id").cast("int")).alias("run_date"))
    rows = days.where("run_date < '2024-02-01'").withColumn("n", F.lit(1))
    for _ in range(2):
        _write_run_days(rows, days, str(tmp_path / "days"))
    assert maintenance.read_run_day_table(spark, str(tmp_path / "days"), ["n"]).count() == 31
    assert spark.read.parquet(str(tmp_path / "days")).select("run_date").distinct().count() == 40


def test_a_merged_batch_writes_each_day_as_few_files(spark, tmp_path):
    day = F.expr("TIMESTAMP_NTZ '2024-01-01 00:00:00' + make_interval(0, 0, 0, CAST(id % 3 AS INT))")
    values = {"invoice_no": F.col("id"), "line_no": F.lit(1), "received_ts": day}
    lines = spark.range(0, 600, 1, 6).select(
        *[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in INVOICES.fields]
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        maintenance.merge_invoice_batch(lines.union(lines), str(tmp_path / "curated"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(list(tmp_path.glob("curated/received_day=*/*.parquet"))) == 3
    assert sorted(row.invoice_no for row in maintenance.read_curated_invoices(spark, str(tmp_path / "curated")).collect()) == list(range(600))
