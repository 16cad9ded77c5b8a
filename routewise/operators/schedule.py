"""The route calendar and the stop schedule: which customers are due on a run's expected day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routewise.functions.calendar import decode_phase, decode_weekday
from routewise.operators.common import first_by
from routewise.runs import RunSchedule, ts_literal
from routewise.schema import LOOKUP_COLUMNS, STOP_COLUMNS, WORKSHEET_COLUMNS

RUN_COLUMNS = ["run_date", "run_ts", "expected_day", "run_midnight", "lookback_start"]


def other_columns(table: DataFrame, declared: list[str]) -> list[str]:
    """Columns of a table beyond its declared ones and those the worksheet derives, whatever their case."""
    known = {c.lower() for c in [*declared, *RUN_COLUMNS, *WORKSHEET_COLUMNS]}
    return [c for c in table.columns if c.lower() not in known]


def with_distinct_columns(stops: DataFrame, region_lookup: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables, with undeclared columns renamed where the two share a name in any case.

    Such a column of the stops gets the suffix ``_x``, one of the lookup ``_y``; declared
    columns keep their names. A column that has the name of one that the worksheet derives
    is an error, as is a suffixed name that is taken.
    """
    declared = {"stops": STOP_COLUMNS, "lookup": ["line_no", "territory", *LOOKUP_COLUMNS]}
    tables = {"stops": stops, "lookup": region_lookup}
    own = {name: {c.lower() for c in table.columns} for name, table in tables.items()}
    derived = {c.lower() for c in [*RUN_COLUMNS, *WORKSHEET_COLUMNS]} - {*STOP_COLUMNS, *LOOKUP_COLUMNS}
    for name, other, suffix in (("stops", "lookup", "_x"), ("lookup", "stops", "_y")):
        renamed = {}
        for column in tables[name].columns:
            if column.lower() in declared[name]:
                continue
            if column.lower() in derived or column.startswith("_"):
                raise ValueError(f"the {name} have a column {column!r}, a name that the worksheet needs; rename it")
            if column.lower() in own[other]:
                renamed[column] = column + suffix
                if renamed[column].lower() in own["stops"] | own["lookup"]:
                    raise ValueError(f"the {name} have both {column!r} and {renamed[column]!r}; rename one of them")
        tables[name] = tables[name].withColumnsRenamed(renamed)
    return tables["stops"], tables["lookup"]


def territory_regions(region_lookup: DataFrame) -> DataFrame:
    """The first lookup row (lowest line_no) of each exact territory, and its row count.

    Later rows of a repeated territory are ignored, as the worksheet ignores them.
    """
    return first_by(
        region_lookup.where(F.col("territory").isNotNull()),
        ["territory"],
        "line_no",
        ["line_no", *LOOKUP_COLUMNS],
        count_as="rows",
    )


def route_day_codes(phases: DataFrame) -> DataFrame:
    """Every calendar date decoded from its first row: phase, weekday code and checks.

    ``valid`` needs both labels to be exactly listed; ``label_matches_date`` compares
    the weekday label with the date's real weekday.
    """
    first = first_by(phases, ["cal_date"], "line_no", ["line_no", "day_name", "phase_name"], "rows")
    phase = decode_phase(F.col("phase_name"))
    dow = decode_weekday(F.col("day_name"))
    return first.select(
        "cal_date",
        phase.alias("phase"),
        dow.alias("day_of_week"),
        (phase.isNotNull() & dow.isNotNull()).alias("valid"),
        F.coalesce(dow == F.dayofweek("cal_date"), F.lit(False)).alias("label_matches_date"),
        F.col("line_no").alias("calendar_line_no"),
        "rows",
        "day_name",
        "phase_name",
    )


def run_day_status(runs: DataFrame, phases: DataFrame) -> DataFrame:
    """Each run day with its slot from the calendar, or the reason it cannot run.

    ``failure`` is null for a good run day, else ``missing calendar row``,
    ``unknown day label`` or ``unknown phase label``.
    """
    codes = route_day_codes(phases)
    joined = runs.join(
        codes.withColumnRenamed("cal_date", "expected_day"), "expected_day", "left"
    )
    failure = (
        F.when(F.col("calendar_line_no").isNull(), F.lit("missing calendar row"))
        .when(F.col("day_of_week").isNull(), F.concat(F.lit("unknown day label: "), F.coalesce("day_name", F.lit("null"))))
        .when(F.col("phase").isNull(), F.concat(F.lit("unknown phase label: "), F.coalesce("phase_name", F.lit("null"))))
    )
    return joined.select(*RUN_COLUMNS, "phase", "day_of_week", "calendar_line_no", failure.alias("failure"))


def resolved_runs(phases: DataFrame, schedule: RunSchedule, *, strict: bool) -> DataFrame:
    """The run days that can run, with their phase and weekday code.

    A run day fails when the calendar has no row for its expected day or the row's labels
    are not listed. With ``strict`` any such day fails the job at once, in one small job of
    its own; otherwise those days are left out (see :func:`run_day_status`).

    The calendar is read when this is called. The result, one row per run day of the
    schedule, becomes a local table of the plan: all branches share it, and a later call
    sees a later calendar.
    """
    spark = phases.sparkSession
    expected = F.col("cal_date").between(
        ts_literal(schedule.earliest_expected_day), ts_literal(schedule.latest_expected_day)
    )
    status = run_day_status(schedule.frame(spark), phases.where(expected))
    if strict:
        day = F.col("expected_day").cast("date").cast("string")
        message = F.when(
            F.col("calendar_line_no").isNull(), F.concat(F.lit("route calendar has no row for "), day)
        ).otherwise(F.concat("failure", F.lit(" on "), day))
        failed = F.raise_error(message).cast("date")
        status = status.withColumn("run_date", F.when(F.col("failure").isNotNull(), failed).otherwise(F.col("run_date")))
        runs = status.drop("failure")
    else:
        runs = status.where(F.col("failure").isNull()).drop("failure")
    return spark.createDataFrame(runs.toArrow(), runs.schema)


def due_lines(stops: DataFrame, runs: DataFrame) -> DataFrame:
    """Lines of the schedule due on each run's expected day, as narrow rows.

    A stop is due when its phase and weekday code equal the run's; nulls never match. The
    run table has one row per run day, so it is broadcast and the schedule is not shuffled.
    """
    slots = F.broadcast(runs.select("run_date", "expected_day", "phase", "day_of_week"))
    due = stops.select("line_no", "customer_id", "phase", "day_of_week").join(slots, ["phase", "day_of_week"])
    return due.select("run_date", "expected_day", "customer_id", "line_no")


def with_stop_columns(picked: DataFrame, stops: DataFrame, runs: DataFrame) -> DataFrame:
    """Picked due lines, with all other columns of their stop.

    The wide stop row (address, notes) is fetched once per picked line instead of
    travelling through the aggregation that picked it.
    """
    slots = F.broadcast(runs.select("phase", "day_of_week").distinct())
    in_slot = stops.drop("customer_id").join(slots, ["phase", "day_of_week"], "left_semi")
    return picked.join(in_slot, "line_no")


def first_due_stops(stops: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run day, each due customer's (null as one) lowest-line_no due stop."""
    picked = due_lines(stops, runs).groupBy("run_date", "expected_day", "customer_id").agg(F.min("line_no").alias("line_no"))
    return with_stop_columns(picked, stops, runs).select(
        "run_date", "expected_day", *STOP_COLUMNS, *other_columns(stops, STOP_COLUMNS)
    )


def with_regions(due: DataFrame, region_lookup: DataFrame) -> DataFrame:
    """Due stops with the region, district and manager of their territory.

    They come from the territory's first lookup row (exact match; a null territory matches
    nothing). Undeclared columns of the lookup follow; see :func:`with_distinct_columns`.
    """
    columns = [*LOOKUP_COLUMNS, *other_columns(region_lookup, [])]
    regions = first_by(region_lookup.where("territory is not null"), ["territory"], "line_no", ["line_no", *columns])
    return due.join(regions.drop("line_no"), "territory", "left")


def due_stops_for_runs(stops: DataFrame, region_lookup: DataFrame, runs: DataFrame) -> DataFrame:
    """Due customers per run day with their first due stop and its territory's region.

    Undeclared columns of both tables follow at the end.
    """
    stops, region_lookup = with_distinct_columns(stops, region_lookup)
    due = with_regions(first_due_stops(stops, runs), region_lookup)
    declared = ["run_date", *STOP_COLUMNS, *LOOKUP_COLUMNS, "expected_day"]
    return due.select(*declared, *other_columns(due, declared))


def first_stop_per_customer(stops: DataFrame) -> DataFrame:
    """One master row per customer (null as one): its lowest-line_no stop and row count."""
    return first_by(stops, ["customer_id"], "line_no", STOP_COLUMNS, count_as="stop_rows").select(
        *STOP_COLUMNS, "stop_rows"
    )
