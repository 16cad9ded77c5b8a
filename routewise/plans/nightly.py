"""The nightly operation: take in the night's exports, build its worksheet, and log the night.

Everything a night stores lies in partitions of its own below one folder: its invoice lines
and survey responses as exported, its worksheet, its missed stops, and its line in the log,
which is written last. So a night that was cut short, or is run again, replaces what it wrote
and nothing is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routewise.operators.report import service_report
from routewise.operators.schedule import run_day_status
from routewise.runs import RunSchedule, date_literal, parse_run_time
from routewise.schema import INVOICES, MISSED_STOP, SURVEYS
from routewise.sources.csv_export import lacking_columns, read_csv_export
from routewise.sources.tables import Tables

NIGHTS = "status string, invoice_rows long, survey_rows long, due long, missed long, run_date date"
_FEEDS = {"invoices": INVOICES, "surveys": SURVEYS}


def run_night(spark: SparkSession, reference: Tables, exports: dict[str, str], run_ts, store: str) -> None:
    """Run the night of ``run_ts``: only its new ``exports`` (invoices, surveys) are read.

    An export that lacks a declared column is refused; nothing of that night is stored then,
    so the source has to send its rows again. Otherwise the rows are stored, and the worksheet
    is built from all that is stored up to this night, with the stops, calendar and lookup of
    ``reference``. If the calendar cannot tell the night's slot, only the rows are stored.
    """
    run_date = parse_run_time(run_ts).date()
    night = f"run_date={run_date.isoformat()}"

    def log(status: str, *counts: int | None) -> None:
        row = spark.createDataFrame([(status, *counts, run_date)], NIGHTS).drop("run_date")
        row.coalesce(1).write.mode("overwrite").parquet(f"{store}/nights/{night}")

    if any(lacking_columns(spark, exports[name], schema) for name, schema in _FEEDS.items()):
        return log("bad_export", 0, 0, None, None)
    stored, rows = {}, []
    for name, schema in _FEEDS.items():
        path = f"{store}/{name}/{night}"
        read_csv_export(spark, exports[name], schema, missing_tokens=False).write.mode("overwrite").parquet(path)
        rows.append(spark.read.schema(schema).parquet(path).count())
        by_night = T.StructType([*schema.fields, T.StructField("run_date", T.DateType())])
        known = spark.read.schema(by_night).parquet(f"{store}/{name}")
        stored[name] = known.where(F.col("run_date") <= date_literal(run_date)).select(*schema.fieldNames())

    schedule = RunSchedule.single(run_ts)
    if run_day_status(schedule.frame(spark), reference.phases).where("failure is not null").count():
        return log("bad_calendar", *rows, None, None)
    report = service_report(reference.replace(**stored), run_ts)
    report.write.mode("overwrite").parquet(f"{store}/worksheets/{night}")
    worksheet = spark.read.schema(report.schema).parquet(f"{store}/worksheets/{night}")
    missed = worksheet.where(F.col("survey_result") == MISSED_STOP)
    missed.write.mode("overwrite").parquet(f"{store}/missed_stops/{night}")
    log("done", *rows, worksheet.count(), missed.count())


def read_nights(spark: SparkSession, store: str) -> DataFrame:
    """One row per night: what became of it, and how many rows, due customers and missed stops it had."""
    nights = spark.read.schema(NIGHTS).parquet(f"{store}/nights")
    return nights.select("run_date", "status", "invoice_rows", "survey_rows", "due", "missed")
