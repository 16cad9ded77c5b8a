"""Survey operators of the worksheet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routewise.functions.text import null_missing_text
from routewise.runs import RunSchedule, ts_literal


def expected_day_responses(surveys: DataFrame, runs: DataFrame, schedule: RunSchedule) -> DataFrame:
    """Responses completed exactly on a run's expected day and received by its run time.

    ``response`` holds response_id and reason and sorts by submission.
    """
    pre = surveys.where(
        (F.col("received_ts") <= ts_literal(schedule.latest_run_ts))
        & F.col("completed_ts").between(
            ts_literal(schedule.earliest_expected_day), ts_literal(schedule.latest_expected_day)
        )
    )
    days = F.broadcast(runs.select("run_date", "run_ts", "expected_day"))
    matched = pre.join(days, pre["completed_ts"] == days["expected_day"]).where(
        F.col("received_ts") <= F.col("run_ts")
    )
    return matched.select("run_date", "expected_day", "customer_num", F.struct("response_id", "reason").alias("response"))


def expected_day_surveys(surveys: DataFrame, runs: DataFrame, schedule: RunSchedule) -> DataFrame:
    """Per run day and customer_num (null as one), the first survey completed on the expected day.

    Only responses received by the run time count. The first is the lowest
    response_id; its reason is null when the stored text is missing or a
    missing-value token, and such a blank first response hides a later one.
    """
    first = expected_day_responses(surveys, runs, schedule).groupBy("run_date", "expected_day", "customer_num").agg(
        F.min("response").alias("f")
    )
    return first.select(
        "run_date",
        "customer_num",
        "expected_day",
        F.col("f.response_id").alias("response_id"),
        null_missing_text(F.col("f.reason")).alias("reason"),
    )
