"""Alarms for territories whose billing feed has gone silent.

The invoice feed itself is the clock: once any row of it is later than a territory's last row
by more than the allowed silence, that territory's alarm is raised, while it is still silent.
Each micro-batch writes its alarms and, for the next one, when each territory was last heard.
A batch that runs again after a failure starts from the same state and replaces what it wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from routewise.operators.schedule import first_stop_per_customer
from routewise.runs import ts_literal
from routewise.schema import INVOICES
from routewise.sources.tables import literal_table
from routewise.streaming.ledger import read_feed

_STATE = "territory string, last_ts timestamp_ntz, heard_until timestamp_ntz"
_ALARMS = "territory string, silent_since timestamp_ntz, alarm_ts timestamp_ntz, resumed_ts timestamp_ntz, raised boolean"
_EPOCH = dt.datetime(1970, 1, 1)


def silences(times: DataFrame, allowed: dt.timedelta) -> DataFrame:
    """Each territory's rows that may start a silence, with its next row: (territory, silent_since, resumed_ts).

    ``times`` has territory and received_ts. Rows within one span of the allowed length are
    never silent among themselves, so a task sorts at most one row per territory and span.
    """
    seconds = F.timestamp_diff("MICROSECOND", ts_literal(_EPOCH), F.col("received_ts")) / 1_000_000
    spans = times.groupBy("territory", F.floor(seconds / allowed.total_seconds()).alias("span")).agg(
        F.min("received_ts").alias("first_ts"), F.max("received_ts").alias("silent_since")
    )
    order = Window.partitionBy("territory").orderBy("span")
    return spans.select("territory", "silent_since", F.lead("first_ts").over(order).alias("resumed_ts"))


def start_silence_alarms(
    spark: SparkSession,
    source: str,
    stops: DataFrame,
    allowed: dt.timedelta,
    work: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Raise an alarm for each territory from which no invoice line has come for longer than ``allowed``.

    The feed's batches must follow each other in the order of received_ts; within a batch any
    order will do. A line belongs to the territory of its customer's first stop; lines without
    one only move the clock. Read the alarms with :func:`read_silence_alarms`.
    """
    territories = first_stop_per_customer(stops).select("customer_id", "territory").where("territory is not null")

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        before = literal_table(session, [], session.createDataFrame([], _STATE).schema)
        if batch_id:
            before = session.read.schema(_STATE).parquet(f"{work}/state/batch={batch_id - 1}")
        heard_before = before.agg(F.max("heard_until")).first()[0] or dt.datetime.min.replace(year=1000)
        heard = max(heard_before, batch.agg(F.max("received_ts")).first()[0] or heard_before)
        known = before.where("territory is not null").select("territory", F.col("last_ts").alias("received_ts"))
        found = silences(known.union(batch.join(territories, "customer_id").select("territory", "received_ts")), allowed)
        found = found.withColumn("alarm_ts", F.col("silent_since") + F.lit(allowed))
        # Only a silence that began before this batch can have had its alarm already.
        raised = F.col("alarm_ts") >= ts_literal(heard_before)
        silent = F.coalesce("resumed_ts", ts_literal(heard)) > F.col("alarm_ts")
        alarms = found.where(silent & (raised | F.col("resumed_ts").isNotNull()))
        alarms.select("territory", "silent_since", "alarm_ts", "resumed_ts", raised.alias("raised")).write.mode("overwrite").parquet(
            f"{work}/alarms/batch={batch_id}"
        )
        last = found.groupBy("territory").agg(F.max("silent_since").alias("last_ts"))
        clock = literal_table(session, [(None, None, heard)], before.schema)
        last.withColumn("heard_until", ts_literal(heard)).union(clock).write.mode("overwrite").parquet(f"{work}/state/batch={batch_id}")

    writer = read_feed(spark, source, INVOICES, files_per_batch).writeStream.foreachBatch(handle)
    writer = writer.option("checkpointLocation", f"{work}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def read_silence_alarms(spark: SparkSession, work: str) -> DataFrame:
    """One row per silence: territory, silent_since, alarm_ts and resumed_ts, null while it lasts."""
    alarms = spark.read.schema(f"{_ALARMS}, batch long").parquet(f"{work}/alarms")
    return alarms.groupBy("territory", "silent_since", "alarm_ts").agg(F.max("resumed_ts").alias("resumed_ts"))
