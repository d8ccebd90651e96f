"""What makes a fatal crash kill several people: circumstances found together more often than chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import calendar as cal
from starmart.functions.measures import holiday_status, priority_label, to_items
from starmart.operators.mining import raising_patterns
from starmart.plans.star import Star


def circumstances() -> Column:
    """The road, time, place and vehicle circumstances of a crash row as ``name=value`` items."""
    as_recorded = ("state", "crash_type", "speed_limit", "road_type", "day_of_week", "time_of_day")
    return to_items([
        *[(name, F.col(name)) for name in as_recorded],
        ("vehicle", priority_label()),
        ("holiday", holiday_status("christmas_period", "easter_period")),
        ("season", cal.season("month")),
    ])


def severity_patterns(spark: SparkSession, folder: str, min_support=0.01) -> DataFrame:
    """Sets of circumstances under which a larger share of fatal crashes kills several people than
    under any part of the set, among those found in at least ``min_support`` of all crashes."""
    crashes = Star(spark, folder).crashes.where("number_fatalities IS NOT NULL")
    found = raising_patterns(crashes.select(circumstances().alias("items"), (F.col("number_fatalities") > 1).alias("severe")), "severe", min_support)
    return found.select(
        F.col("items").alias("circumstances"), F.col("n").alias("crashes"), F.col("flagged").alias("severe_crashes"),
        F.col("share").alias("severe_share"), "lift")
