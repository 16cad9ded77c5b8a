import csv
import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from routewise.schema import INVOICES, PHASES, REGION_LOOKUP, STOPS, WORKSHEET_COLUMNS
from routewise.sources import csv_export
from routewise.sources.csv_export import read_csv_export
from routewise.sources.sink import read_worksheet, write_worksheet
from routewise.sources.workbook import read_workbooks
from routewise.operators.report import service_report
from tests import golden, xlsx


def write_csv(path, header, rows):
    with open(path, "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh, quoting=csv.QUOTE_MINIMAL, lineterminator="\n")
        w.writerow(header)
        w.writerows(rows)


# Made-up schedule rows with awkward text: commas, quotes, line breaks, Unicode, tokens.
STOP_ROWS = [
    (1, 10, "Café \"Zum Hafen\", GmbH", "TR-1", "R1", 1, 2, "1 Quay St", "Ring twice\nthen wait"),
    (2, 11, "Plain Shop", "TR-2 ", "R1", 4, 6, "2 Main St", ""),
    (3, None, "N/A", None, "R2", None, 7, "3 Side St", "NULL"),
    (4, 12, "Łąka 🌾", "tr-3", "R2", 2, 3, "4 Hill Rd", "tabs\tand, commas"),
]


def test_csv_export_reads_by_header_name(spark):
    folder = tempfile.mkdtemp(prefix="routewise-csv-")
    names = [f.name for f in STOPS.fields]
    order_a = names
    order_b = list(reversed(names))
    as_text = lambda v: "" if v is None else str(v)
    write_csv(os.path.join(folder, "a.csv"), order_a, [[as_text(v) for v in r] for r in STOP_ROWS[:2]])
    write_csv(
        os.path.join(folder, "b.csv"),
        order_b,
        [[as_text(r[names.index(c)]) for c in order_b] for r in STOP_ROWS[2:]],
    )
    got = sorted(read_csv_export(spark, folder, STOPS).collect(), key=lambda r: r["line_no"])
    want = [
        tuple(None if (isinstance(v, str) and v in ("", "N/A", "NULL")) else v for v in r) for r in STOP_ROWS
    ]
    assert [tuple(r) for r in got] == want


def test_csv_export_fails_on_unparseable_field(spark):
    folder = tempfile.mkdtemp(prefix="routewise-csv-")
    header = [f.name for f in INVOICES.fields]
    row = ["7", "1", "10", "not a date", "1.5", "2.0", "P1", "2024-01-02 03:04:05"]
    write_csv(os.path.join(folder, "bad.csv"), header, [row])
    with pytest.raises(PySparkException, match="invoice_ts"):
        read_csv_export(spark, folder, INVOICES).collect()


def test_csv_export_keeps_exact_doubles_and_micros(spark):
    folder = tempfile.mkdtemp(prefix="routewise-csv-")
    header = [f.name for f in INVOICES.fields]
    row = ["7", "1", "", "2024-01-02 00:00:00", "0.1", "1.0E-7", "P1", "2024-01-02 03:04:05.000123"]
    write_csv(os.path.join(folder, "ok.csv"), header, [row])
    r = read_csv_export(spark, folder, INVOICES).first()
    assert r["customer_id"] is None
    assert r["total_cases"] == 0.1 and r["net_amount"] == 1e-7
    assert r["received_ts"] == dt.datetime(2024, 1, 2, 3, 4, 5, 123)


def test_workbook_reads_first_sheet_only(spark):
    folder = tempfile.mkdtemp(prefix="routewise-xlsx-")
    strings = ["line_no", "cal_date", "day_name", "phase_name", "Friday", "Four"]
    first = xlsx.sheet_xml(
        [
            [xlsx.shared("A1", 0), xlsx.shared("B1", 1), xlsx.shared("C1", 2), xlsx.shared("D1", 3)],
            [xlsx.number("A2", 1), xlsx.number("B2", 45317, True), xlsx.shared("C2", 4), xlsx.shared("D2", 5)],
            # C3 is skipped: the phase stays in column D.
            [xlsx.number("A3", 2), xlsx.number("B3", 45318, True), xlsx.inline("D3", "Four ")],
            [xlsx.inline("A4", "3"), xlsx.number("B4", 59, True), xlsx.inline("C4", "sunday"), xlsx.inline("D4", "3")],
        ]
    )
    other = xlsx.sheet_xml([[xlsx.inline("A1", "unrelated")], [xlsx.number("A2", 5)]])
    # The first sheet of the workbook is stored in a part named sheet2.xml.
    with open(os.path.join(folder, "calendar.xlsx"), "wb") as fh:
        fh.write(xlsx.workbook([("sheet2.xml", first), ("sheet1.xml", other)], strings))
    rows = sorted(read_workbooks(spark, folder, PHASES).collect(), key=lambda r: r["line_no"])
    assert [tuple(r) for r in rows] == [
        (1, dt.datetime(2024, 1, 26), "Friday", "Four"),
        (2, dt.datetime(2024, 1, 27), None, "Four "),
        (3, dt.datetime(1900, 2, 28), "sunday", "3"),
    ]


def test_workbook_1904_dates_and_digit_territories(spark):
    folder = tempfile.mkdtemp(prefix="routewise-xlsx-")
    header = [xlsx.inline(f"{c}1", n) for c, n in zip("ABCDE", [f.name for f in REGION_LOOKUP.fields])]
    body = [xlsx.number("A2", 1), xlsx.inline("B2", "0417"), xlsx.inline("C2", "North  "), xlsx.inline("E2", "Zoë")]
    with open(os.path.join(folder, "lookup.xlsx"), "wb") as fh:
        fh.write(xlsx.workbook([("sheet1.xml", xlsx.sheet_xml([header, body]))], [], date1904=True))
    r = read_workbooks(spark, folder, REGION_LOOKUP).first()
    assert tuple(r) == (1, "0417", "North  ", None, "Zoë")

    cal = tempfile.mkdtemp(prefix="routewise-xlsx-")
    header = [xlsx.inline(f"{c}1", n) for c, n in zip("ABCD", [f.name for f in PHASES.fields])]
    body = [xlsx.number("A2", 1), xlsx.number("B2", 0, True), xlsx.inline("C2", "Friday"), xlsx.inline("D2", "One")]
    with open(os.path.join(cal, "cal.xlsx"), "wb") as fh:
        fh.write(xlsx.workbook([("sheet1.xml", xlsx.sheet_xml([header, body]))], [], date1904=True))
    assert read_workbooks(spark, cal, PHASES).first()["cal_date"] == dt.datetime(1904, 1, 1)


@pytest.mark.parametrize(
    "cell", [xlsx.inline("B2", "26/01/2024"), xlsx.number("B2", 45317), '<c r="B2" s="1" t="b"><v>1</v></c>']
)
def test_workbook_cell_that_is_no_date_fails(spark, cell):
    folder = tempfile.mkdtemp(prefix="routewise-xlsx-")
    header = [xlsx.inline(f"{c}1", n) for c, n in zip("ABCD", [f.name for f in PHASES.fields])]
    body = [xlsx.number("A2", 1), cell, xlsx.inline("C2", "Friday"), xlsx.inline("D2", "One")]
    with open(os.path.join(folder, "bad.xlsx"), "wb") as fh:
        fh.write(xlsx.workbook([("sheet1.xml", xlsx.sheet_xml([header, body]))], []))
    with pytest.raises(PySparkException, match="cal_date"):
        read_workbooks(spark, folder, PHASES).collect()


def test_workbook_with_its_own_headers_and_other_columns(spark):
    folder = tempfile.mkdtemp(prefix="routewise-xlsx-")
    names = ["line_no", "Territory", "Region", "district", "territory_manager", "depot"]
    header = [xlsx.inline(f"{c}1", n) for c, n in zip("ABCDEF", names)]
    body = [xlsx.number("A2", 1), xlsx.inline("B2", "T1"), '<c r="C2" t="inlineStr"/>', xlsx.number("F2", 7)]
    with open(os.path.join(folder, "lookup.xlsx"), "wb") as fh:
        fh.write(xlsx.workbook([("sheet1.xml", xlsx.sheet_xml([header, body]))], []))
    headers = {"territory": "Territory", "region": "Region"}
    row = read_workbooks(spark, folder, REGION_LOOKUP, headers, other_columns=True).first()
    assert row.asDict() == dict(line_no=1, territory="T1", region=None, district=None, territory_manager=None, depot="7")
    with pytest.raises(PySparkException, match="no column 'territory'"):
        read_workbooks(spark, folder, REGION_LOOKUP).collect()


def test_worksheet_file_round_trip(spark):
    from pyspark.sql import types as T

    report = service_report(golden.tables(spark), golden.RUN_TS)
    folder = tempfile.mkdtemp(prefix="routewise-sink-") + "/worksheet"
    write_worksheet(report, folder)
    write_worksheet(report, folder)  # replaces the earlier output
    back = read_csv_export(spark, folder, report.schema)
    assert back.columns == WORKSHEET_COLUMNS
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, report.collect()), key=str)
    assert isinstance(report.schema["expected_day"].dataType, T.TimestampNTZType)


def test_daily_job_writes_and_replaces_the_worksheet(spark):
    from routewise.plans import jobs
    from tests.helpers import data_dir

    out = tempfile.mkdtemp(prefix="routewise-job-") + "/worksheet"
    first = jobs.service_report(spark, data_dir("sf0.001"), output=out).count()
    second = jobs.service_report(spark, data_dir("sf0.001"), output=out)  # replaces the first file
    plain = jobs.service_report(spark, data_dir("sf0.001"))
    assert first == second.count() == plain.count() > 0
    assert sorted(map(tuple, second.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)


def test_csv_export_with_its_own_headers_and_date_format(spark):
    folder = tempfile.mkdtemp(prefix="routewise-csv-")
    headers = {"customer_id": "Customer ID", "invoice_ts": "Date", "total_cases": "Total Cases"}
    names = [headers.get(f.name, f.name) for f in INVOICES.fields]
    write_csv(os.path.join(folder, "a.csv"), [*names, "Extra"], [["7", "1", "10", "1/26/2024", "1.5", "2.0", "N/A", "2024-01-27", "x"]])
    read = lambda **kw: read_csv_export(spark, folder, INVOICES, formats={"invoice_ts": "M/d/yyyy"}, **kw)
    row = read(headers=headers, missing_tokens=False).first()
    assert (row.customer_id, row.invoice_ts, row.total_cases, row.product_code) == (10, dt.datetime(2024, 1, 26), 1.5, "N/A")
    assert read(headers=headers).first().product_code is None
    assert read(headers=headers, other_columns=True).first().Extra == "x"
    with pytest.raises(PySparkException, match="no column 'customer_id'"):
        read().collect()


def test_worksheet_comes_back_unchanged(spark, tmp_path):
    # Made-up cells: tokens, empty text, quotes, line breaks and blanks at the ends.
    cells = ["N/A", "", None, "null", 'say "x", y', "two\r\nlines\n", "  wide ", "\\", 'a\\"b', "é 🌾"]
    rows = [(i, cell, dt.datetime(2024, 1, 26, 8, i), i / 8) for i, cell in enumerate(cells)]
    report = spark.createDataFrame(rows, "n long, cell string, at timestamp_ntz, cases double")
    path = str(tmp_path / "worksheet")
    for _ in range(2):
        write_worksheet(report, path)
    assert sorted(map(tuple, read_worksheet(spark, path, report.schema).collect())) == rows


def test_large_export_is_split_over_tasks(spark, tmp_path):
    rows = [[str(i), "1", str(i % 50), "2024-01-26", "1.5", "2.0", 'P "1", x', "2024-01-27"] for i in range(4000)]
    write_csv(str(tmp_path / "a.csv"), [f.name for f in INVOICES.fields], rows)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        found = read_csv_export(spark, str(tmp_path), INVOICES)
        assert found.select(F.spark_partition_id()).distinct().count() > 5
        assert sorted(row.invoice_no for row in found.collect()) == list(range(4000))
        # One field with a line break keeps the file whole.
        write_csv(str(tmp_path / "b.csv"), [f.name for f in INVOICES.fields], [*rows[:9], [*rows[9][:6], "two\nlines", rows[9][7]]])
        whole = read_csv_export(spark, str(tmp_path / "b.csv"), INVOICES)
        assert {row.product_code for row in whole.collect()} == {'P "1", x', "two\nlines"}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_headers_without_a_name_or_used_twice(spark, tmp_path):
    names = [f.name for f in PHASES.fields]
    write_csv(str(tmp_path / "a.csv"), [*names, "note", "note", "", "note"], [["1", "2024-01-26", "Friday", "One", "a", "b", "c", "d"]])
    row = read_csv_export(spark, str(tmp_path), PHASES, other_columns=True).first()
    assert (row["note"], row["note_1"], row["Unnamed: 6"], row["note_2"]) == ("a", "b", "c", "d")
    assert read_csv_export(spark, str(tmp_path), PHASES).first().day_name == "Friday"


def test_records_are_read_by_place_and_files_looked_through_by_number(spark, tmp_path):
    names = [f.name for f in PHASES.fields]
    write_csv(str(tmp_path / "a.csv"), names, [["1", "2024-01-26", "Friday", "One"]])
    write_csv(str(tmp_path / "b.csv"), names[::-1], [["Two", "Monday", "2024-01-29", "2"]])
    found = read_csv_export(spark, str(tmp_path), PHASES)
    assert sorted((row.line_no, row.day_name, row.phase_name) for row in found.collect()) == [(1, "Friday", "One"), (2, "Monday", "Two")]
    # No map is built for each record, and no record is sorted to find the headers.
    plan = found._jdf.queryExecution().toString()
    assert "map_from_arrays" not in plan and "SortAggregate" not in plan


def test_headers_of_large_files_are_read_alone_and_equal_ones_together(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_export, "LARGE_FILE", 2000)
    names = [f.name for f in PHASES.fields]
    rows = [[str(i), "2024-01-26", "Friday", "One"] for i in range(400)]
    write_csv(str(tmp_path / "large a.csv"), names, rows[:200])
    write_csv(str(tmp_path / "large b.csv"), names[::-1], [row[::-1] for row in rows[200:390]])
    write_csv(str(tmp_path / "small.csv"), names, rows[390:])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    try:
        found = read_csv_export(spark, str(tmp_path), PHASES)
        assert sorted((row.line_no, row.day_name, row.phase_name) for row in found.collect()) == [(i, "Friday", "One") for i in range(400)]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    # Records are not joined with the headers: each order of columns is read as it stands.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("FileScan csv") == 2
