"""Repairs of stored warehouse tables. Each keeps a snapshot of the prior table, reads the
snapshot, and overwrites the stored table with the repaired rows; reports are written
beside the table. Running a repair twice gives the same rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import constants as C
from starmart.functions.text import CLOCK_PATTERN, repair_clock
from starmart.operators import quality as Q
from starmart.operators.clean import canonical_date, impute_group_median
from starmart.operators.lookup import match_spelling
from starmart.plans.star import Star
from starmart.session import new_work_dir
from starmart.sources import reports, sinks, tables


def impute_ages(df: DataFrame) -> DataFrame:
    return impute_group_median(df, "age", "age_group", C.UNKNOWN_LABELS)


def repair_times(df: DataFrame) -> DataFrame:
    """Malformed clock times become ``00:00``; dates become ``YYYY-MM-DD`` text."""
    return canonical_date(df.withColumn("time", repair_clock(F.col("time"))), "date")


def fill_location_names(df: DataFrame) -> DataFrame:
    return df.na.fill({"sa4_name": "Unknown", "lga_name": "Unknown"})


def _store(df: DataFrame, path: str) -> None:
    sinks.write_table(df, path)


def repair_driver_ages(spark: SparkSession, folder: str, out_dir: str | None = None, with_audit: bool = False):
    """Store the clean persons, repair missing ages by group medians, audit before/after."""
    work = out_dir or new_work_dir(spark, "repair-ages")
    path, backup = f"{work}/person_table", f"{work}/person_table_snapshot"
    before = Star(spark, folder).persons.select("crash_id", "road_user", "gender", "age", "age_group")
    _store(before, path)
    repaired = sinks.repair_table(spark, path, impute_ages, backup)
    audit = Q.repair_audit(spark.read.parquet(backup), repaired, "age", "age_group", C.UNKNOWN_LABELS)
    sinks.write_quality_results({"age_repair_audit": audit}, f"{work}/reports")
    if with_audit:
        return repaired, spark.read.parquet(f"{work}/reports/age_repair_audit")
    return repaired


def age_repair_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows missing age before the repair, those with a usable group, NULLs left after."""
    return repair_driver_ages(spark, folder, with_audit=True)[1]


def repair_time_values(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Store the time dimension, report malformed times, repair times and date text."""
    work = out_dir or new_work_dir(spark, "repair-times")
    path, backup = f"{work}/time_dimension", f"{work}/time_dimension_snapshot"
    _store(Star(spark, folder).time_dimension, path)
    report = Q.check_pattern(spark.read.parquet(path), "time", CLOCK_PATTERN)
    sinks.write_quality_results({"malformed_times": report}, f"{work}/reports")
    repaired = sinks.repair_table(spark, path, repair_times, backup)
    return repaired.select("crash_id", "year", "month", "time", "date")


def date_validity(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the repaired time table's date text."""
    return Q.check_dates(repair_time_values(spark, folder), "date")


def repair_location_names(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Store unfilled locations, report how names are missing, then fill them with Unknown."""
    work = out_dir or new_work_dir(spark, "repair-locations")
    path, backup = f"{work}/location_table", f"{work}/location_table_snapshot"
    stored = Star(spark, folder).crashes.select("crash_id", "state", "remoteness_area", "sa4_name", "lga_name").distinct()
    _store(stored, path)
    current = spark.read.parquet(path)
    reports = {
        "co_missing": Q.co_missing(current, ["sa4_name", "lga_name"]),
        "missing_sa4_by_group": Q.missing_by_group(current, "sa4_name", "state").unionByName(
            Q.missing_by_group(current, "sa4_name", "remoteness_area")
        ),
    }
    sinks.write_quality_results(reports, f"{work}/reports")
    return sinks.repair_table(spark, path, fill_location_names, backup)


def conform_lga_names(spark: SparkSession, folder: str) -> DataFrame:
    """Match every spelling of an LGA name in the crash records to its official area, so that the crashes of
    one area can be counted together. Areas are compared without a bracketed ending such as `` (C)``."""
    crashes, areas = tables.crashes(spark, folder), reports.lga_report(tables.report_lines(spark, folder))
    names = crashes.where("lga_name IS NOT NULL").groupBy("lga_name").agg(F.count("*").alias("crash_rows"))
    areas = areas.select(
        F.regexp_replace("lga_name", r"\([^(]*\)\z", "").alias("area"), "lga_code", F.col("lga_name").alias("official_name"),
        F.col("lga_population").alias("population"))
    return match_spelling(names, "lga_name", areas, "area", ["lga_code", "official_name", "population"])
