"""Reading CSV exports by header name with declared types.

Export files may list their columns in any order, so a file's own header decides
what each field is. Files are read by Spark's CSV reader as plain text fields (quoted
fields may hold commas, doubled quotes and line breaks); each file's first record is
its header, which says at which place each column stands. Files with the same header are read
together, and the fields of their other records are cast to the declared types. A column without a header is called ``Unnamed: N`` after
its place, and the second of two equal headers gets ``_1``, the third ``_2``. Empty fields and missing-value tokens read as
null; any other text that does not parse fails the job rather than becoming null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routewise.functions.text import null_missing_text

LARGE_FILE = 8 * 1024 * 1024  # bytes from which a file's header is read on its own


def present_text(text: Column, tokens: bool = True) -> Column:
    """Exported text, or null where it is missing.

    ``tokens`` reads missing-value tokens such as ``N/A`` as null; otherwise only empty text is.
    """
    return null_missing_text(text) if tokens else F.nullif(text, F.lit(""))


def parse_field(value: Column, name: str, dtype: T.DataType, pattern: str | None = None) -> Column:
    """Cast exported text to ``dtype``; null stays null, and bad text is an error.

    ``pattern`` is the date or time format of the export (ISO without one).
    """
    if isinstance(dtype, T.StringType):
        return value
    if pattern is None:
        parsed = value.try_cast(dtype)
    else:
        # Without a time zone, so that no hour is skipped where clocks change.
        parsed = F.to_timestamp_ntz(value, F.lit(pattern)).cast(dtype)
    failure = F.raise_error(
        F.concat(F.lit(f"cannot read column {name} as {dtype.simpleString()}: "), value)
    )
    return F.when(value.isNull(), F.lit(None).cast(dtype)).otherwise(F.coalesce(parsed, failure.cast(dtype)))


def has_quoted_line_breaks(spark: SparkSession, paths: str | list[str]) -> bool:
    """Whether any line ends inside a quoted field, which leaves it an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(paths).where(F.contains("value", F.lit('"')) & (quotes % 2 == 1)).isEmpty()


def distinct_headers(names: Column) -> Column:
    """Headers of a file, with names for those that are missing or used before."""
    filled = F.transform(names, lambda name, at: F.coalesce(F.nullif(name, F.lit("")), F.concat(F.lit("Unnamed: "), at)))

    def numbered(name: Column, at: Column) -> Column:
        before = F.size(F.filter(F.slice(filled, F.lit(1), at), lambda other: other == name))
        return F.when(before == 0, name).otherwise(F.concat(name, F.lit("_"), before))

    return F.transform(filled, numbered)


def _first_records(rows: DataFrame) -> DataFrame:
    """The first record of each file, found by looking through all of them."""
    # Parts of a file are read front to back, so its header is the lowest record of the part at 0.
    rows = rows.where("_part = 0").withColumn("_record", F.monotonically_increasing_id())
    # The records are looked through by number alone; only the headers' own fields are kept.
    first = rows.groupBy("_file").agg(F.min("_record").alias("_header"))
    return rows.join(F.broadcast(first), "_file").where("_record = _header")


def _records(spark: SparkSession, paths: str | Sequence[str], multiline: bool | None) -> tuple[DataFrame, dict[str, list[str]]]:
    """All records of the files as text fields, and the header of each file, which is read at once."""
    paths = paths if isinstance(paths, str) else list(paths)
    if multiline is None:
        multiline = has_quoted_line_breaks(spark, paths)
    reader = lambda header: spark.read.options(header=header, escape='"', multiLine=multiline, mode="FAILFAST", encoding="UTF-8")
    raw = reader(False).csv(paths)
    if not raw.columns:
        return raw, {}
    rows = raw.select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_part"),
        F.array(*raw.columns).alias("_values"),
        F.col("_metadata.file_size").alias("_size"),
    )
    names = distinct_headers(F.col("_values")).alias("_names")
    # Without their content, files are only listed. Reading a large one ends at its first record.
    sizes = spark.read.format("binaryFile").load(paths).select("_metadata.file_path", "_metadata.file_size")
    large = [row.file_path for row in sizes.where(F.col("file_size") >= LARGE_FILE).collect()]
    first_of = lambda file: rows.where((F.col("_file") == file) & (F.col("_part") == 0)).select("_file", names).head(1)
    with ThreadPoolExecutor(8) as pool:
        found = [row for head in pool.map(first_of, large) for row in head]
    if not sizes.where(F.col("file_size") < LARGE_FILE).isEmpty():
        found += _first_records(rows.where(F.col("_size") < LARGE_FILE)).select("_file", names).collect()
    return reader(True).schema(raw.schema).csv(paths), {row["_file"]: row["_names"] for row in found}


def lacking_columns(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType) -> list[str]:
    """Columns of ``schema`` that the header of at least one file does not have."""
    _, found = _records(spark, paths, None)
    return sorted({name for names in found.values() for name in schema.fieldNames() if name not in names})


def read_csv_export(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: T.StructType,
    multiline: bool | None = None,
    headers: Mapping[str, str] | None = None,
    formats: Mapping[str, str] | None = None,
    missing_tokens: bool = True,
    other_columns: bool = False,
) -> DataFrame:
    """Read CSV exports with a header row into ``schema``'s columns and types.

    Large files are split over tasks, unless fields hold quoted line breaks: then each file
    needs a task of its own, so such exports should come as several files. The lines are
    looked through for them at once; ``multiline`` says it instead. ``headers`` maps column names to the headers that
    the files use, where they differ, and ``formats`` maps date and time columns to their
    pattern. A column that a file's header lacks fails the read. See :func:`present_text`
    for ``missing_tokens``. ``other_columns`` adds the columns that ``schema`` does not
    declare, as text; their names are read from the files at once.
    """
    records, found = _records(spark, paths, multiline)
    headers = {f.name: (headers or {}).get(f.name, f.name) for f in schema.fields}
    others = sorted({name for names in found.values() for name in names} - set(headers.values())) if other_columns else []
    layouts: dict[tuple[str, ...], list[str]] = {}
    for file, names in found.items():
        layouts.setdefault(tuple(names), []).append(file)
    if not layouts:
        return spark.createDataFrame([], schema)
    file = F.col("_metadata.file_path")

    def typed(names: tuple[str, ...], files: list[str]) -> DataFrame:
        """The records of files with the same header; other files are not opened."""
        def text_of(name: str, needed: bool) -> Column:
            if name in names:
                return present_text(F.col(records.columns[names.index(name)]).cast("string"), missing_tokens)
            return F.raise_error(F.concat(F.lit(f"no column {name!r} in "), file)).cast("string") if needed else F.lit(None).cast("string")

        # Each text is taken from its record once, then parsed.
        wanted = [(f.name, text_of(headers[f.name], True), f.dataType) for f in schema.fields]
        wanted += [(name, text_of(name, False), T.StringType()) for name in others]
        own = records.where(file.isin(files)) if len(layouts) > 1 else records
        texts = own.select(*[text.alias(f"_text_{i}") for i, (_, text, _) in enumerate(wanted)])
        return texts.select(
            *[parse_field(F.col(f"_text_{i}"), name, dtype, (formats or {}).get(name)).alias(name) for i, (name, _, dtype) in enumerate(wanted)]
        )

    return reduce(DataFrame.unionByName, [typed(names, files) for names, files in layouts.items()])
