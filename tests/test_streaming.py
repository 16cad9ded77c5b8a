import os
import tempfile

from pyspark.sql import functions as F

from routewise.operators.report import service_report
from routewise.plans.maintenance import read_curated_invoices
from routewise.schema import INVOICES, SURVEYS
from routewise.sources.tables import literal_table
from routewise.sources.sink import read_published
from routewise.streaming import feeds
from routewise.streaming.ledger import land_batch, read_ledger
from tests import golden


def land(spark, rows, schema, folder):
    literal_table(spark, rows, schema).coalesce(1).write.mode("overwrite").parquet(folder)


def test_invoice_ingest_survives_restart_and_late_copies(spark):
    work = tempfile.mkdtemp(prefix="routewise-stream-")
    rows = golden.invoice_rows()
    first, second = rows[:10], rows[10:] + rows[:3]  # the second chunk repeats three lines
    land(spark, first, INVOICES, f"{work}/feed/c=0")
    feeds.start_invoice_ingest(spark, f"{work}/feed/*", f"{work}/curated", f"{work}/ckpt").awaitTermination()
    land(spark, second, INVOICES, f"{work}/feed/c=1")
    feeds.start_invoice_ingest(spark, f"{work}/feed/*", f"{work}/curated", f"{work}/ckpt").awaitTermination()
    got = read_curated_invoices(spark, f"{work}/curated")
    assert got.count() == len(rows)
    assert got.select("invoice_no", "line_no").distinct().count() == len(rows)


def test_replayed_batch_lands_once(spark):
    ledger = tempfile.mkdtemp(prefix="routewise-ledger-") + "/l"
    batch = literal_table(spark, golden.invoice_rows(), INVOICES)
    land_batch(batch, 7, ledger, F.col("received_ts"))
    land_batch(batch, 7, ledger, F.col("received_ts"))
    assert read_ledger(spark, ledger, INVOICES).count() == len(golden.invoice_rows())


def test_live_worksheet_equals_batch_worksheet(spark):
    work = tempfile.mkdtemp(prefix="routewise-live-")
    t = golden.tables(spark)
    inv, srv = golden.invoice_rows(), golden.survey_rows()
    land(spark, inv[:9], INVOICES, f"{work}/inv/c=0")
    land(spark, srv[:2], SURVEYS, f"{work}/srv/c=0")
    args = (spark, t, f"{work}/inv/*", f"{work}/srv/*", golden.RUN_TS, work, f"{work}/out")
    feeds.start_live_worksheet(*args)
    partial = read_published(spark, f"{work}/out")
    some = golden.tables(spark, invoices=inv[:9], surveys=srv[:2])
    assert sorted(map(tuple, partial.collect())) == sorted(map(tuple, service_report(some, golden.RUN_TS).collect()))
    land(spark, inv[9:], INVOICES, f"{work}/inv/c=1")
    land(spark, srv[2:], SURVEYS, f"{work}/srv/c=1")
    feeds.start_live_worksheet(*args)
    assert partial.count() > 0  # the version before can still be read
    os.makedirs(f"{work}/out/version=999")  # as a refresh that was cut short leaves it
    final = read_published(spark, f"{work}/out")
    assert sorted(map(tuple, final.collect())) == sorted(map(tuple, service_report(t, golden.RUN_TS).collect()))
