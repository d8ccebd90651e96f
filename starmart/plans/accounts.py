"""Tables for readers outside the star: one flat table for dashboards, and an account of left-out rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import constants as C
from starmart.functions import calendar as cal
from starmart.functions.measures import holiday_status, priority_label
from starmart.functions.text import in_year_window, normalize_time, year_parses
from starmart.operators.relational import attach_child_count
from starmart.plans.star import Star, clean_crash_rows
from starmart.session import new_work_dir
from starmart.sources import sinks, tables

DASHBOARD_COLUMNS = [
    "crash_id", "year", "month", "date", "season", "quarter", "tourism_season", "dayweek", "time", "day_of_week", "time_of_day",
    "holiday_status", "crash_type", "vehicle_type", "speed_limit", "road_type", "state", "remoteness_area", "remoteness_population",
    "sa4_name", "lga_name", "lga_population", "fatalities", "driver_count",
]


def flat_crashes(star: Star) -> DataFrame:
    """Every clean crash row with what the star knows about it; look-ups neither drop nor multiply rows."""
    known = cal.valid_month("month")
    rows = star.crashes.withColumns({
        "date": cal.month_start("year", "month"), "season": cal.season("month"),
        "quarter": F.when(known, cal.quarter("month")), "tourism_season": F.when(known, cal.tourism_season("month")),
        "time": normalize_time(F.col("time")), "holiday_status": holiday_status("christmas_period", "easter_period"),
        "vehicle_type": priority_label(), "fatalities": F.col("number_fatalities"),
    })
    rows = attach_child_count(rows, star.driver_rows, "crash_id", "driver_count")
    for names, name, population in ((star.population_rows, "remoteness_area", "remoteness_population"), (star.lga_rows, "lga_name", "lga_population")):
        # One row per name; crashes stay where they are, since a few names hold most of them.
        rows = rows.join(F.broadcast(names.select(name, F.col("population").alias(population))), name, "left")
    return rows.na.fill("Unknown", ["sa4_name", "lga_name"]).select(*DASHBOARD_COLUMNS)


def dashboard_extract(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write and return one flat table for dashboards: every clean crash record with its calendar,
    place, population, vehicle and person figures."""
    path = f"{out_dir or new_work_dir(spark, 'dashboard')}/crashes"
    sinks.write_table(flat_crashes(Star(spark, folder)), path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- rows left out

def _year_reason() -> Column:
    return F.when(~year_parses("year"), "unreadable year").when(~in_year_window("year"), "year out of range")


def _equal_rows(rows: DataFrame) -> DataFrame:
    """Each distinct row with ``rows``, how often it occurs."""
    return rows.groupBy(*rows.columns).agg(F.count("*").alias("rows"))


def rejected_crashes(raw: DataFrame) -> DataFrame:
    """Crash rows that cleaning drops, and all but one of those that are equal once cleaned."""
    bad = _equal_rows(raw.select(*C.CRASH_COLUMNS, _year_reason().alias("reason")).where("reason IS NOT NULL"))
    repeats = _equal_rows(clean_crash_rows(raw)).where(F.col("rows") > 1)
    repeats = repeats.withColumns({"year": F.col("year").cast("string"), "rows": F.col("rows") - 1, "reason": F.lit("repeat")})
    return bad.unionByName(repeats)


def rejected_persons(raw: DataFrame, crashes: DataFrame) -> DataFrame:
    """Person rows that cleaning drops, for their own year or for want of a clean crash."""
    known = crashes.groupBy("crash_id").agg(F.max(in_year_window("year")).alias("kept"))
    rows = _equal_rows(raw.select(*C.PERSON_COLUMNS)).join(known, "crash_id", "left")
    reason = F.coalesce(_year_reason(), F.when(F.col("kept").isNull(), "no crash record").when(~F.col("kept"), "crash left out"))
    return rows.withColumn("reason", reason).where("reason IS NOT NULL").drop("kept")


def rejected_rows(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Account for every delivered crash and person row that the warehouse leaves out, with the reason.

    Writes the rows themselves below ``out_dir``, equal ones once with their number, and returns how many
    there are for each table, crash and reason."""
    work = out_dir or new_work_dir(spark, "rejected")
    crashes = tables.crashes(spark, folder)
    parts = {tables.CRASHES: rejected_crashes(crashes), tables.PERSONS: rejected_persons(tables.persons(spark, folder), crashes)}
    counts = []
    for name, rows in parts.items():
        sinks.write_table(rows, f"{work}/{name}")
        stored = spark.read.parquet(f"{work}/{name}").groupBy("crash_id", "reason").agg(F.sum("rows").alias("rows"))
        counts.append(stored.select(F.lit(name).alias("table_name"), "crash_id", "reason", "rows"))
    return counts[0].unionByName(counts[1])
