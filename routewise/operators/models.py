"""Learned and forecast views: missed-stop risk and per-customer case forecasts.

Both learn from the same history the reports use and run as Spark jobs: features
come from window functions over per-customer (or per-territory) histories whose
length is bounded by the number of run days or visit days, and the risk model is
Spark ML's logistic regression, trained with distributed gradient steps.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routewise.operators.billing import _dated_lines
from routewise.operators.report import worksheets
from routewise.operators.schedule import due_stops_for_runs, resolved_runs, route_day_codes
from routewise.runs import RunSchedule
from routewise.schema import MISSED_STOP, SERVED_RECENTLY
from routewise.sources.scratch import stored
from routewise.sources.tables import Tables

FEATURES = [
    "prior_due",
    "prior_missed",
    "prior_miss_rate",
    "prior_served_recently",
    "last_visit_missed",
    "territory_prior_miss_rate",
    "day_of_week",
]


def _history_features(visits: DataFrame) -> DataFrame:
    """Features of each visit from earlier visits only (no look-ahead).

    ``visits`` has run_date, customer_id, territory, day_of_week and, for past
    visits, ``missed`` and ``served_recently`` flags (null for the visit scored).
    Customer windows span the customer's due run days; the territory rate is built
    from per-(territory, run day) counts, so its window spans run days too.
    """
    earlier = Window.partitionBy("customer_id").orderBy("run_date").rowsBetween(Window.unboundedPreceding, -1)
    by_customer = Window.partitionBy("customer_id").orderBy("run_date")
    missed = F.col("missed").cast("double")
    v = (
        visits.withColumn("prior_due", F.count("missed").over(earlier).cast("double"))
        .withColumn("prior_missed", F.coalesce(F.sum(missed).over(earlier), F.lit(0.0)))
        .withColumn("prior_served_recently", F.coalesce(F.sum(F.col("served_recently").cast("double")).over(earlier), F.lit(0.0)))
        .withColumn("last_visit_missed", F.coalesce(F.lag(missed).over(by_customer), F.lit(0.0)))
    )
    daily = visits.groupBy("territory", "run_date").agg(
        F.sum(missed).alias("_m"), F.count("missed").alias("_n")
    )
    before = Window.partitionBy("territory").orderBy("run_date").rowsBetween(Window.unboundedPreceding, -1)
    daily = daily.select(
        F.col("territory").alias("_territory"),
        F.col("run_date").alias("_run_date"),
        F.coalesce(F.sum("_m").over(before) / F.sum("_n").over(before), F.lit(0.0)).alias("territory_prior_miss_rate"),
    )
    v = v.join(
        daily,
        F.col("territory").eqNullSafe(F.col("_territory")) & (F.col("run_date") == F.col("_run_date")),
        "left",
    ).drop("_territory", "_run_date")
    return v.withColumn(
        "prior_miss_rate",
        F.when(F.col("prior_due") > 0, F.col("prior_missed") / F.col("prior_due")).otherwise(F.lit(0.0)),
    )


def _past_visits(w: DataFrame) -> DataFrame:
    return w.select(
        "run_date",
        "customer_id",
        "territory",
        "region",
        "expected_day",
        F.col("day_of_week").cast("double").alias("day_of_week"),
        (F.col("survey_result") == MISSED_STOP).alias("missed"),
        (F.col("service_status") == SERVED_RECENTLY).alias("served_recently"),
    ).where(F.col("customer_id").isNotNull())


def _pipeline() -> Pipeline:
    onehot = OneHotEncoder(inputCols=["day_of_week"], outputCols=["day_vec"], handleInvalid="keep")
    assemble = VectorAssembler(
        inputCols=[c for c in FEATURES if c != "day_of_week"] + ["day_vec"], outputCol="features"
    )
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[onehot, assemble, model])


def missed_stop_risk(
    tables: Tables, history: RunSchedule, score_run_ts, *, evaluate: bool = False
) -> tuple[DataFrame, DataFrame | None]:
    """Train on the worksheets of ``history`` and score the customers due at ``score_run_ts``.

    Returns (scores, evaluation): scores has one row per customer due at the scoring
    run with its miss probability, learned from all run days of the history. With
    ``evaluate``, evaluation holds the area under the ROC curve on the last fifth of the
    run days for a second model that never trained on them.
    """
    past = _past_visits(worksheets(tables, history, strict=False))
    score = RunSchedule.single(score_run_ts)
    runs = resolved_runs(tables.phases, score, strict=True)
    coming = due_stops_for_runs(tables.stops, tables.region_lookup, runs).where(F.col("customer_id").isNotNull())
    coming = coming.select(
        "run_date",
        "customer_id",
        "territory",
        "region",
        "expected_day",
        F.col("day_of_week").cast("double").alias("day_of_week"),
        F.lit(None).cast("boolean").alias("missed"),
        F.lit(None).cast("boolean").alias("served_recently"),
    )
    # The fit goes over the visits again and again, so worksheets and features are computed once.
    visits = stored(past.unionByName(coming), "risk-visits")
    feats = stored(_history_features(visits), "risk-features")
    labelled = feats.where(F.col("missed").isNotNull()).withColumn("label", F.col("missed").cast("double"))
    split = history.first + (history.last - history.first) * 4 / 5
    train = labelled.where(F.col("run_date") <= F.lit(split))
    held_out = labelled.where(F.col("run_date") > F.lit(split))
    prob = vector_to_array(F.col("probability"))[1]
    if evaluate:
        auc = BinaryClassificationEvaluator().evaluate(_pipeline().fit(train).transform(held_out))
        evaluation = held_out.agg(
            F.count("*").alias("held_out_visits"), F.sum("label").alias("held_out_missed"), F.lit(auc).alias("auc")
        )
    else:
        evaluation = None
    scores = _pipeline().fit(labelled).transform(feats.where(F.col("missed").isNull())).select(
        "run_date",
        "customer_id",
        "territory",
        "region",
        "expected_day",
        prob.alias("miss_probability"),
        "prior_due",
        "prior_missed",
    )
    return scores, evaluation


def visit_demand(tables: Tables, known: Column | None = None) -> DataFrame:
    """Per scheduled customer and scheduled visit day, the cases bought for that visit.

    ``known_cases`` counts only the invoice lines for which ``known`` holds (all by default).

    Invoices often fall a day or two off the scheduled day, so each invoice day is
    attributed to the customer's next scheduled visit on or after it: a visit's
    demand is what the customer bought since the previous visit. Done as one window
    over the customer's merged series of visit and invoice days, whose length is
    bounded by the number of days, however many lines the customer has.
    """
    codes = route_day_codes(tables.phases).where("valid")
    slots = tables.stops.where(F.col("customer_id").isNotNull()).select("customer_id", "phase", "day_of_week").distinct()
    visits = slots.join(F.broadcast(codes.select("cal_date", "phase", "day_of_week")), ["phase", "day_of_week"]).select(
        "customer_id", F.col("cal_date").cast("date").alias("day")
    ).distinct()
    cases = F.coalesce(F.col("total_cases"), F.lit(0.0))
    known = F.lit(True) if known is None else known
    sold = (
        _dated_lines(tables.invoices)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", F.col("invoice_day").alias("day"))
        .agg(F.sum(cases).alias("cases"), F.sum(F.when(known, cases).otherwise(0.0)).alias("known_cases"))
    )
    series = visits.withColumns({"is_visit": F.lit(True), "cases": F.lit(0.0), "known_cases": F.lit(0.0)}).unionByName(
        sold.withColumn("is_visit", F.lit(False))
    )
    # A visit day sorts after the invoices of the same day, so they belong to it.
    following = Window.partitionBy("customer_id").orderBy("day", "is_visit").rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    assigned = series.withColumn("visit_day", F.min(F.when(F.col("is_visit"), F.col("day"))).over(following))
    demand = assigned.where(F.col("visit_day").isNotNull()).groupBy("customer_id", "visit_day").agg(
        F.sum("cases").alias("cases"), F.sum("known_cases").alias("known_cases")
    )
    return demand


def case_forecast(
    tables: Tables,
    as_of: dt.date,
    visits_ahead: int = 2,
    decay: float = 0.7,
    observed_until: dt.date | None = None,
) -> DataFrame:
    """Forecast the demand of each customer's next ``visits_ahead`` scheduled visits after ``as_of``.

    The forecast is an exponentially weighted mean of the demand of the customer's
    visits up to ``as_of`` (weights ``decay**age``, see :func:`visit_demand`), from the
    invoice lines received by the end of that day. For visits on or before ``observed_until`` (a day up to
    which the invoice history is complete) ``actual_cases`` holds the visit's real
    demand, which backtests the forecast; otherwise it is null.
    """
    cutoff = F.lit(as_of.isoformat()).cast("date")
    received = F.col("received_ts") < F.date_add(cutoff, 1).cast("timestamp_ntz")
    # Everything below works within a customer, so the visits are built and shuffled once.
    customer = Window.partitionBy("customer_id")
    ahead = F.col("visit_day") > cutoff
    visits = visit_demand(tables, received).withColumns({
        "_age": F.when(~ahead, F.row_number().over(customer.orderBy(ahead, F.desc("visit_day"))) - 1),
        "visit_number": F.when(ahead, F.row_number().over(customer.orderBy(F.desc(ahead), "visit_day"))),
    })
    weight = F.pow(F.lit(decay), F.col("_age"))
    upcoming = visits.withColumns({
        "forecast_cases": F.sum(weight * F.col("known_cases")).over(customer) / F.sum(weight).over(customer),
        "history_visits": F.count("_age").over(customer),
        "last_visit_cases": F.max(F.when(F.col("_age") == 0, F.col("known_cases"))).over(customer),
    }).where((F.col("visit_number") <= visits_ahead) & (F.col("history_visits") > 0))
    if observed_until is None:
        actual = F.lit(None).cast("double")
    else:
        actual = F.when(F.col("visit_day") <= F.lit(observed_until.isoformat()).cast("date"), F.col("cases"))
    return upcoming.select(
        "customer_id",
        "visit_day",
        "visit_number",
        "forecast_cases",
        "last_visit_cases",
        "history_visits",
        actual.alias("actual_cases"),
    )
