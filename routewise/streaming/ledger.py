"""Exactly-once landing of micro-batches.

``foreachBatch`` may run a micro-batch again after a failure, with the same batch id
and the same rows. Each batch is written to its own ``day=<d>/batch=<id>`` partitions
with dynamic overwrite: a replay replaces its own earlier attempt and never adds a
second copy. Writes become visible at job commit, so readers see whole batches only.
The day column is the one downstream refreshes select by, so a refresh reads only
the days a batch touched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routewise.plans.maintenance import _path_exists
from routewise.sources.tables import literal_table

LEDGER_PARTS = [T.StructField("day", T.DateType()), T.StructField("batch", T.LongType())]


def land_batch(batch: DataFrame, batch_id: int, ledger: str, day: Column) -> None:
    (
        batch.withColumn("day", day.cast("date"))
        .withColumn("batch", F.lit(batch_id).cast("long"))
        .hint("rebalance", F.col("day"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day", "batch")
        .parquet(ledger)
    )


def read_ledger(
    spark: SparkSession, ledger: str, schema: T.StructType, days: list[dt.date] | None = None
) -> DataFrame:
    """Every row landed so far with its ``day`` and ``batch``; copies in the feed stay.

    With ``days``, only the partitions of those days are read.
    """
    full = T.StructType([*schema.fields, *LEDGER_PARTS])
    if not _path_exists(spark, ledger):
        return literal_table(spark, [], full)
    landed = spark.read.schema(full).parquet(ledger)
    return landed if days is None else landed.where(F.col("day").isin(days))


def read_feed(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int | None) -> DataFrame:
    """A file feed (Parquet files arriving under ``source``) as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)
