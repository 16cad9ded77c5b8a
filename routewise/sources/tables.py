"""Loading the five inputs from Parquet with their declared column types."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routewise.schema import TABLES


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema.

    The declared schema makes a type drift in the files fail the read instead of
    changing join keys; Parquet still prunes columns and pushes filters down.
    """
    return spark.read.schema(TABLES[name]).parquet(os.path.join(folder, f"{name}.parquet"))


@dataclass(frozen=True)
class Tables:
    """The five inputs of the worksheet."""

    stops: DataFrame
    invoices: DataFrame
    surveys: DataFrame
    phases: DataFrame
    region_lookup: DataFrame

    def replace(self, **frames: DataFrame) -> Tables:
        values = {name: getattr(self, name) for name in TABLES}
        values.update(frames)
        return Tables(**values)


def read_tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(**{name: read_table(spark, folder, name) for name in TABLES})


def _literal(value, dtype: T.DataType) -> Column:
    if value is None:
        return F.lit(None).cast(dtype)
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)) and isinstance(value, dt.datetime):
        # Through text, so no time zone can shift a wall-clock time.
        return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast(dtype)
    if isinstance(dtype, T.DateType) and isinstance(value, dt.date):
        return F.lit(value.isoformat()).cast(dtype)
    return F.lit(value).cast(dtype)


def literal_table(spark: SparkSession, rows: Sequence[Sequence], schema: T.StructType) -> DataFrame:
    """A small table of literal rows, planned as a local relation inside the JVM.

    For parameter-sized tables only (a few thousand rows at most): the rows become
    part of the plan, so no task and no Python worker is needed to read them.
    """
    if not rows:
        return spark.range(0).select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
        )
    structs = [
        F.struct(*[_literal(v, f.dataType).alias(f.name) for v, f in zip(row, schema.fields)]) for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))
