"""Streaming ingestion and live tables fed by the invoice and survey feeds.

Every job is a ``foreachBatch`` query with a checkpoint: progress survives a stop,
and a restarted query resumes after the last committed batch. Each batch lands in a
ledger (see :mod:`routewise.streaming.ledger`) and the derived table is refreshed
from the ledger for what the batch touched, so the result after any batch equals the
batch computation over every row that has arrived.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from routewise.operators.billing import distinct_lines
from routewise.operators.daily import missed_stop_list
from routewise.operators.report import service_report
from routewise.operators.survey_reports import checked_surveys, survey_quarantine
from routewise.plans.maintenance import dates_of, merge_invoice_batch
from routewise.runs import parse_run_time
from routewise.schema import INVOICES, SURVEYS
from routewise.sources.sink import publish
from routewise.sources.tables import Tables
from routewise.streaming.ledger import land_batch, read_feed, read_ledger


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_invoice_ingest(
    spark: SparkSession,
    source: str,
    curated: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep a curated line table with one row per (invoice_no, line_no).

    Each batch is merged with :func:`routewise.plans.maintenance.merge_invoice_batch`,
    which inserts only keys not yet curated, so a replayed batch and a copy arriving
    in a later batch, weeks late or after a restart, add nothing.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_invoice_batch(batch, curated)

    return _start(read_feed(spark, source, INVOICES, files_per_batch), handle, checkpoint, available_now)


def _write_days(df: DataFrame, path: str, column: str) -> None:
    (
        df.hint("rebalance", F.col(column))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )


def start_survey_ingest(
    spark: SparkSession,
    source: str,
    ledger: str,
    clean: str,
    quarantine: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the clean and quarantined survey tables current as responses arrive.

    Copies of a response are identical, receipt time included, so all of them fall
    on one receipt day. Both tables are partitioned by that day, and a batch
    recomputes just its receipt days from the ledger: ``copies`` counts every stored
    copy that has arrived, wherever it arrived.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        land_batch(batch, batch_id, ledger, F.col("received_ts"))
        touched = read_ledger(spark, ledger, SURVEYS, dates_of(batch, "received_ts")).select(*SURVEYS.fieldNames())
        q, c = survey_quarantine(checked_surveys(touched))
        day_of = touched.select("response_id", F.col("received_ts").cast("date").alias("received_day")).distinct()
        _write_days(q.join(day_of, "response_id"), quarantine, "received_day")
        _write_days(c.withColumn("received_day", F.col("received_ts").cast("date")), clean, "received_day")

    return _start(read_feed(spark, source, SURVEYS, files_per_batch), handle, checkpoint, available_now)


def daily_cases(lines: DataFrame) -> DataFrame:
    """Lines, customers and cases per invoice day, each line counted once."""
    dated = distinct_lines(lines).where(F.col("invoice_ts").isNotNull())
    return dated.groupBy(F.col("invoice_ts").cast("date").alias("invoice_day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("customer_id").alias("customers"),
        F.sum(F.coalesce(F.col("total_cases"), F.lit(0.0))).alias("cases"),
    )


def start_daily_cases(
    spark: SparkSession,
    source: str,
    ledger: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep per-day invoiced cases current; a late line refreshes its own invoice day."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        land_batch(batch, batch_id, ledger, F.col("invoice_ts"))
        touched = read_ledger(spark, ledger, INVOICES, dates_of(batch, "invoice_ts")).select(*INVOICES.fieldNames())
        _write_days(daily_cases(touched), output, "invoice_day")

    return _start(read_feed(spark, source, INVOICES, files_per_batch), handle, checkpoint, available_now)


def _refresh_worksheet(spark: SparkSession, fixed: Tables, invoice_ledger: str, survey_ledger: str, run_ts, output: str, missed_only: bool) -> None:
    # Ledgers are partitioned by receipt day: later days cannot count for the run.
    run_day = F.lit(parse_run_time(run_ts).date().isoformat()).cast("date")
    tables = fixed.replace(
        invoices=read_ledger(spark, invoice_ledger, INVOICES).where(F.col("day") <= run_day).select(*INVOICES.fieldNames()),
        surveys=read_ledger(spark, survey_ledger, SURVEYS).where(F.col("day") <= run_day).select(*SURVEYS.fieldNames()),
    )
    result = missed_stop_list(tables, run_ts) if missed_only else service_report(tables, run_ts)
    publish(result, output)


def start_live_worksheet(
    spark: SparkSession,
    fixed: Tables,
    invoice_source: str,
    survey_source: str,
    run_ts,
    work: str,
    output: str,
    missed_only: bool = False,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Keep the worksheet for ``run_ts`` (or its missed-stop list) current as rows arrive.

    Stops, calendar and territory lookup are fixed tables. Every batch of either feed
    lands in its ledger and the result is recomputed from both ledgers for the run
    time, so it always equals the batch result over the rows arrived so far; rows
    received after the run time never count. Each refresh is published as a new version;
    read the current one with :func:`routewise.sources.sink.read_published`.
    """
    inv_ledger, srv_ledger = f"{work}/invoice_ledger", f"{work}/survey_ledger"
    # Both feeds refresh one output; the lock keeps their refreshes from interleaving.
    lock = threading.Lock()

    def handler(ledger):
        def handle(batch: DataFrame, batch_id: int) -> None:
            with lock:
                land_batch(batch, batch_id, ledger, F.col("received_ts"))
                _refresh_worksheet(spark, fixed, inv_ledger, srv_ledger, run_ts, output, missed_only)

        return handle

    feeds = [
        (invoice_source, INVOICES, inv_ledger, f"{work}/ckpt_invoices"),
        (survey_source, SURVEYS, srv_ledger, f"{work}/ckpt_surveys"),
    ]
    queries = []
    for source, schema, ledger, checkpoint in feeds:
        q = _start(read_feed(spark, source, schema, files_per_batch), handler(ledger), checkpoint, available_now)
        if available_now:
            q.awaitTermination()
        queries.append(q)
    return queries
