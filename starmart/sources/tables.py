"""Loading the stored input tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CRASHES = "crash_extract"
PERSONS = "fatality_extract"
BASKETS = "baskets"
REPORT_LINES = "report_lines"
SEASON_NAMES = "season_names"
DELIVERIES = "person_deliveries"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def crashes(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, CRASHES)


def persons(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, PERSONS)


def baskets(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, BASKETS)


def report_lines(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, REPORT_LINES)


def season_names(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, SEASON_NAMES)
