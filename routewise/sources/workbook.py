"""Reading the first sheet of ``.xlsx`` workbooks into typed tables.

Spark has no spreadsheet source, so each workbook file is read whole with the
``binaryFile`` source and unzipped inside one task (``mapInPandas``), which emits the
records of the first sheet with their cells named by the header row. Spark then
converts them to the declared types. Work is parallel across workbooks.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator, Mapping, Sequence
from itertools import islice

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "pr": "http://schemas.openxmlformats.org/package/2006/relationships",
}

_CELL = "struct<name:string,text:string,number:double,is_date:boolean>"
# Number formats that show a serial as a date or time; 14 to 22 and 45 to 47 are built in,
# the others are the built-in ones of East Asian locales.
_DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_TEXT = re.compile(r'"[^"]*"|\\.|\[[^\]]*\]|_.|\*.')
_ROWS_AT_ONCE = 10_000
_DAYS_1904 = 1462  # from 1899-12-30, where serials count from, to 1904-01-01


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text_of(node) -> str:
    # A string item is either one <t> or rich-text runs <r><t>…</t></r>; phonetic guides are left out.
    return "".join(t.text or "" for t in [*node.findall("m:t", _NS), *node.findall("m:r/m:t", _NS)])


def _date_styles(book: zipfile.ZipFile) -> list[bool]:
    """For each cell style, whether it shows a number as a date or time."""
    if "xl/styles.xml" not in book.namelist():
        return []
    styles = ET.fromstring(book.read("xl/styles.xml"))
    own = {
        int(f.get("numFmtId")): bool(re.search("[dmyhs]", _FORMAT_TEXT.sub("", f.get("formatCode", "")), re.I))
        for f in styles.iterfind("m:numFmts/m:numFmt", _NS)
    }
    ids = [int(xf.get("numFmtId", 0)) for xf in styles.iterfind("m:cellXfs/m:xf", _NS)]
    return [own.get(i, i in _DATE_FORMATS) for i in ids]


def _first_sheet_rows(content: bytes) -> Iterator[dict[int, tuple[str | None, float | None, bool]]]:
    """(text, number, is a date) of the non-empty cells of each row, by column number."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        book = ET.fromstring(z.read("xl/workbook.xml"))
        pr = book.find("m:workbookPr", _NS)
        shift = _DAYS_1904 if pr is not None and pr.get("date1904") in ("1", "true") else 0
        first = book.find("m:sheets/m:sheet", _NS)
        rel_id = first.get(f"{{{_NS['r']}}}id")
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.findall("pr:Relationship", _NS) if r.get("Id") == rel_id)
        target = target.lstrip("/")
        sheet_path = target if target.startswith("xl/") else f"xl/{target}"
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text_of(si) for si in sst.findall("m:si", _NS)]
        dates = _date_styles(z)
        sheet = ET.fromstring(z.read(sheet_path))
    for row in sheet.iterfind("m:sheetData/m:row", _NS):
        cells, col = {}, 0
        for cell in row.findall("m:c", _NS):
            ref, kind, v = cell.get("r"), cell.get("t", "n"), cell.find("m:v", _NS)
            col = _column_index(ref) if ref else col + 1
            if kind == "inlineStr":
                node = cell.find("m:is", _NS)
                if node is not None and len(node):
                    cells[col] = (_text_of(node), None, False)
            elif v is None or v.text is None:
                continue
            elif kind == "s":
                cells[col] = (shared[int(v.text)], None, False)
            elif kind == "n":
                style = int(cell.get("s", 0))
                is_date = style < len(dates) and dates[style]
                serial = float(v.text)
                if is_date and not shift and serial < 61:
                    serial += 1  # the 1900 system counts a 29 February 1900 that never was
                cells[col] = (None, serial + shift * is_date, is_date)
            elif kind == "b":
                cells[col] = ("TRUE" if v.text == "1" else "FALSE", None, False)
            else:
                cells[col] = (v.text, None, False)
        if cells:
            yield cells


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            rows = _first_sheet_rows(content)
            names = {col: text for col, (text, _, _) in next(rows, {}).items() if text is not None}
            header = list(names.values())
            while records := list(islice(rows, _ROWS_AT_ONCE)):
                cells = [
                    [{"name": names[col], "text": t, "number": n, "is_date": d} for col, (t, n, d) in row.items() if col in names]
                    for row in records
                ]
                yield pd.DataFrame({"path": path, "names": [header] * len(cells), "cells": cells})


def _workbook_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    # The task code travels with the job, so executors need no copy of this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
    return files.load(paths if isinstance(paths, str) else list(paths)).select("path", "content")


def _serial_to_timestamp(serial: Column) -> Column:
    days = F.floor(serial).cast("int")
    micros = F.round((serial - F.floor(serial)) * 86_400_000_000).cast("long")
    day = F.date_add(F.lit("1899-12-30").cast("date"), days).cast("timestamp_ntz")
    return day + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), micros / 1_000_000)


def _convert(cell: Column, name: str, dtype: T.DataType) -> Column:
    text, number = cell["text"], cell["number"]
    if isinstance(dtype, T.StringType):
        whole = number == F.floor(number)
        return F.coalesce(text, F.when(whole, number.cast("long").cast("string")).otherwise(number.cast("string")))
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType, T.DateType)):
        parsed = F.when(cell["is_date"], _serial_to_timestamp(number).cast(dtype))
    else:
        parsed = F.coalesce(text.try_cast(dtype), number.cast(dtype))
    shown = F.coalesce(text, number.cast("string"))
    fail = F.raise_error(F.concat(F.lit(f"cell of column {name} is not a {dtype.simpleString()}: "), shown))
    return F.when(cell.isNull(), F.lit(None).cast(dtype)).otherwise(F.coalesce(parsed, fail.cast(dtype)))


def read_workbooks(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: T.StructType,
    headers: Mapping[str, str] | None = None,
    other_columns: bool = False,
) -> DataFrame:
    """Read the first sheet of every workbook: a header row, then one row per record.

    Columns are matched by header text, so their order may differ between files; a column
    that a workbook lacks fails the read. Empty or absent cells read as null. Dates must be
    cells with a date format. ``headers`` maps column names to the headers that the
    workbooks use, where they differ. ``other_columns`` adds the columns that ``schema``
    does not declare, as text; their names are read from the workbooks at once.
    """
    headers = {f.name: (headers or {}).get(f.name, f.name) for f in schema.fields}
    records = _workbook_files(spark, paths).mapInPandas(_records, f"path string, names array<string>, cells array<{_CELL}>")
    record = F.map_from_arrays(F.transform("cells", lambda c: c["name"]), F.col("cells"))

    def cell(header: str) -> Column:
        absent = F.raise_error(F.concat(F.lit(f"no column {header!r} in "), F.col("path"))).cast(_CELL)
        return F.when(F.array_contains("names", header), F.element_at(record, header)).otherwise(absent)

    columns = [_convert(cell(headers[f.name]), f.name, f.dataType).alias(f.name) for f in schema.fields]
    if other_columns:
        found = records.select(F.explode("names").alias("name")).distinct().collect()
        others = sorted({row.name for row in found} - set(headers.values()))
        columns += [_convert(F.element_at(record, name), name, T.StringType()).alias(name) for name in others]
    return records.select(*columns)
