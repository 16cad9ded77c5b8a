import datetime as dt

from pyspark.sql import functions as F

from routewise.schema import INVOICES, STOPS
from routewise.sources.tables import literal_table
from routewise.streaming.alarms import read_silence_alarms, start_silence_alarms

START = dt.datetime(2024, 3, 1)


def land(spark, rows, folder):
    """Made-up invoice lines of (customer, hours after the start)."""
    at = lambda hours: START + dt.timedelta(hours=hours)
    lines = [dict(invoice_no=1, line_no=i, customer_id=customer, received_ts=at(hours)) for i, (customer, hours) in enumerate(rows)]
    table = literal_table(spark, [tuple(line.get(f.name) for f in INVOICES.fields) for line in lines], INVOICES)
    table.coalesce(1).write.parquet(folder)


def test_one_alarm_for_each_silence_also_after_restarts(spark, tmp_path):
    stops = [(1, 1, "T1"), (2, 2, "T2"), (3, 3, None), (4, 2, "T9")]
    stops = spark.createDataFrame(stops, "line_no long, customer_id long, territory string")
    stops = stops.select([F.col(f.name) if f.name in stops.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in STOPS.fields])
    work = str(tmp_path)

    def run(batch, rows):
        land(spark, rows, f"{work}/feed/chunk={batch}")
        start_silence_alarms(spark, f"{work}/feed/*", stops, dt.timedelta(hours=10), work).awaitTermination()
        hours = lambda at: at and int((at - START).total_seconds() // 3600)
        found = [(r.territory, hours(r.silent_since), hours(r.alarm_ts), hours(r.resumed_ts)) for r in read_silence_alarms(spark, work).collect()]
        return sorted(found, key=str)

    # T1 speaks at 0 and again exactly 10 hours later, which is no silence; T2 only at 1.
    assert run(0, [(1, 0), (2, 1), (1, 10), (1, 10)]) == []
    # Lines of a customer without a territory move the clock: T2's alarm is raised while it is silent.
    assert run(1, [(3, 12)]) == [("T2", 1, 11, None)]
    assert run(2, [(None, 20)]) == [("T2", 1, 11, None)]
    # T2 resumes; T1 has been silent for longer than allowed and resumes in the same batch.
    assert run(3, [(2, 21), (1, 22), (2, 40)]) == [("T1", 10, 20, 22), ("T1", 22, 32, None), ("T2", 1, 11, 21), ("T2", 21, 31, 40)]
    alarms = spark.read.parquet(f"{work}/alarms").where("raised")
    assert alarms.count() == alarms.select("territory", "silent_since").distinct().count() == 4
