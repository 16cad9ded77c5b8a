import csv
import datetime as dt

from routewise.operators.report import service_report
from routewise.plans.nightly import read_nights, run_night
from routewise.schema import INVOICES, SURVEYS
from tests import golden


def export(folder, rows, schema, drop=()):
    """A night's CSV file; timestamps as text, null as an empty field."""
    folder.mkdir(parents=True, exist_ok=True)
    kept = [i for i, name in enumerate(schema.fieldNames()) if name not in drop]
    with open(folder / "a.csv", "w", newline="") as file:
        out = csv.writer(file)
        out.writerow([schema.fieldNames()[i] for i in kept])
        out.writerows([["" if row[i] is None else row[i] for i in kept] for row in rows])
    return str(folder)


def test_nights_refuse_bad_exports_and_can_run_again(spark, tmp_path):
    tables, store = golden.tables(spark), str(tmp_path / "store")
    run = dt.datetime.fromisoformat(str(golden.RUN_TS))
    invoices, surveys = golden.invoice_rows(), golden.survey_rows()
    early = run - dt.timedelta(days=1)

    def night(at, name, lines, answers, drop=()):
        files = {
            "invoices": export(tmp_path / name / "invoices", lines, INVOICES, drop),
            "surveys": export(tmp_path / name / "surveys", answers, SURVEYS),
        }
        run_night(spark, tables, files, at, store)
        return {row.run_date: tuple(row)[1:] for row in read_nights(spark, store).collect()}

    assert night(early, "bad", invoices[:5], surveys[:1], drop=["total_cases"])[early.date()] == ("bad_export", 0, 0, None, None)
    # The source sends the refused rows again with the next export.
    first = night(run, "good", invoices, surveys)
    plain = service_report(tables, run)
    missed = plain.where("survey_result = 'Missed Stop'").count()
    assert first[run.date()] == ("done", len(invoices), len(surveys), plain.count(), missed)
    assert night(run, "good", invoices, surveys) == first
    worksheet = spark.read.parquet(f"{store}/worksheets/run_date={run.date()}")
    assert worksheet.select("customer_id", "survey_result").exceptAll(plain.select("customer_id", "survey_result")).isEmpty()
    assert spark.read.parquet(f"{store}/missed_stops").count() == missed
