"""What several document operators share: words, stored intermediate tables, row order."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routewise.sources.scratch import stored

# White space between words, as a regular expression's character list.
BLANKS = r"\x20\x09-\x0D"
ROW_KEY = "_row_key"


def read_parquet(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def with_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``_row_key`` of each row that is the same each time the rows are read.

    Unlike doc_id it is never null or shared. A row of a file is known by the file and its
    place there; ``docs`` may be filtered, but no row may have been multiplied. A table that
    does not come from files is stored first.
    """
    try:
        place = docs.metadataColumn("_metadata")
        return docs.select("*", F.struct(F.xxhash64(place["file_path"]).alias("file"), place["row_index"].alias("row")).alias(ROW_KEY))
    except AnalysisException:
        return with_row_key(stored(docs, "rows"))


def named_by_row(rows: DataFrame) -> DataFrame:
    """doc_id and text of ``with_row_key`` rows, with the key added to doc_id; null ids come last."""
    return rows.select(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", F.col(ROW_KEY).alias("key")).alias("doc_id"), "text")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def numbered(df: DataFrame, group: list[str], order: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 0 in ``order``: ``place``, and ``total`` rows of the group.

    Rows are dealt into sorted ranges, so a group of any size is spread over many tasks; each
    range then only needs to know how many rows of a group lie in earlier ones.
    """
    ranges = df.repartitionByRange(shuffle_partitions(df.sparkSession), *group, *order).sortWithinPartitions(*group, *order)
    rows = stored(ranges.withColumn("at", F.monotonically_increasing_id()), name)
    task = F.shiftright("at", 33)
    in_group = Window.partitionBy(*group)
    before = in_group.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    # At most one row per range and group.
    runs = stored(
        rows.groupBy(task.alias("task"), *group)
        .agg(F.min("at").alias("first"), F.count("*").alias("rows"))
        .withColumn("shift", F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first"))
        .withColumn("total", F.sum("rows").over(in_group)),
        f"{name}-runs",
    ).alias("runs")
    same = task == F.col("runs.task")
    for column in group:
        same &= rows[column].eqNullSafe(F.col(f"runs.{column}"))
    return rows.join(runs, same).select(
        *[rows[column] for column in df.columns], (F.col("at") + F.col("runs.shift")).alias("place"), "runs.total"
    )


def word_count(text: Column) -> Column:
    """Number of words (runs of non-blank characters); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{BLANKS}]+")), F.lit(0)).cast("long")


def texts_of(column: pa.Array, most: int = 512) -> Iterator[tuple[int, list[str]]]:
    """An Arrow text column in short lists with their first row; null counts as empty."""
    for start in range(0, len(column), most):
        yield start, [text or "" for text in column.slice(start, most).to_pylist()]
