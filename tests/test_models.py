"""Held-out checks of the learned views."""

import datetime as dt

from pyspark.sql import functions as F

from routewise.operators import models
from routewise.runs import RunSchedule
from routewise.sources.tables import read_tables
from tests.helpers import data_dir


def test_risk_model_ranks_held_out_visits_better_than_chance(spark):
    t = read_tables(spark, data_dir("sf0.01"))
    scores, evaluation = models.missed_stop_risk(t, RunSchedule.daily("2024-01-08", "2024-06-28"), "2024-07-01 08:00:00", evaluate=True)
    ev = evaluation.first()
    assert ev["held_out_visits"] > 1000 and ev["held_out_missed"] > 50
    assert ev["auc"] > 0.55
    rows = scores.collect()
    assert rows and all(0.0 <= r["miss_probability"] <= 1.0 for r in rows)
    assert len({r["customer_id"] for r in rows}) == len(rows)
    # Scoring reads the stored features, not the invoices once more.
    assert all("risk-features" in path for path in scores.inputFiles())


def test_case_forecast_beats_naive_forecasts_on_held_out_visits(spark):
    t = read_tables(spark, data_dir("sf0.01"))
    fc = models.case_forecast(t, dt.date(2024, 5, 31), observed_until=dt.date(2024, 6, 28))
    err = fc.where(F.col("actual_cases").isNotNull()).agg(
        F.avg(F.abs(F.col("forecast_cases") - F.col("actual_cases"))).alias("model"),
        F.avg(F.abs(F.col("last_visit_cases") - F.col("actual_cases"))).alias("last_visit"),
        F.avg(F.abs(F.col("actual_cases"))).alias("zero"),
        F.count("*").alias("n"),
    ).first()
    assert err["n"] > 1000
    assert err["model"] < err["last_visit"] and err["model"] < err["zero"]


def test_visit_demand_keeps_every_case_once(spark):
    t = read_tables(spark, data_dir("sf0.001"))
    demand = models.visit_demand(t)
    assert demand.groupBy("customer_id", "visit_day").count().where("count > 1").count() == 0
