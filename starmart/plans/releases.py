"""Stored tables brought up to date from a new crash release, year by year.

A release states whole years: the years it covers are replaced, the files of all others stay as they are.
Taking in the same release again gives the same tables, so a job that failed is simply run again.
Releases are crash-extract rows as delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.relational import surrogate_key
from starmart.plans.star import Star
from starmart.plans.warehouse import write_star_table
from starmart.sources import sinks

# ---------------------------------------------------------------- monthly fact

def store_monthly_fact(spark: SparkSession, release: DataFrame, path: str) -> None:
    """Write the monthly fact of a first release, a folder for each year."""
    write_star_table(Star.from_frames(spark, release).monthly_fact, path, "monthly_fact")


def refresh_monthly_fact(spark: SparkSession, release: DataFrame, path: str) -> DataFrame:
    """Replace the years of the stored monthly fact that ``release`` covers; return the whole fact."""
    fact = Star.from_frames(spark, release).monthly_fact
    sinks.replace_partitions(fact, path, "year")
    return spark.read.parquet(path).select(*fact.columns)


# ---------------------------------------------------------------- crashes that refer to numbered places

#: Dimension, its id and name, and the column of a crash that holds the name.
PLACES = [("lga_dimension", "lga_id", "lga_name"), ("population_dimension", "population_id", "remoteness_area")]


def _with_places(spark: SparkSession, crashes: DataFrame, path: str) -> DataFrame:
    """Crashes with the ids that the stored dimensions give their places."""
    for dimension, key, name in PLACES:
        crashes = crashes.join(spark.read.parquet(f"{path}/{dimension}").select(name, key), name, "left")
    return crashes


def store_places(spark: SparkSession, release: DataFrame, report_lines: DataFrame, path: str) -> None:
    """Write the place dimensions of a first release and its crashes, a folder for each year."""
    star = Star.from_frames(spark, release, lines=report_lines)
    for dimension, _, _ in PLACES:
        sinks.write_table(getattr(star, dimension), f"{path}/{dimension}")
    sinks.write_table(_with_places(spark, star.crashes, path).hint("rebalance", "year"), f"{path}/crashes", partition_by=["year"])


def refresh_places(spark: SparkSession, release: DataFrame, report_lines: DataFrame, path: str) -> DataFrame:
    """Add the places that only ``release`` names, then replace the years of crashes that it covers.

    Stored places keep their ids; new ones get the next ids after the largest, in order of their
    names. Returns every place with the number of stored crashes that refer to it.
    """
    star, counts = Star.from_frames(spark, release, lines=report_lines), []
    for dimension, key, name in PLACES:
        stored = spark.read.parquet(f"{path}/{dimension}")
        new = getattr(star, dimension.replace("_dimension", "_rows")).join(stored.select(name), name, "left_anti")
        last = stored.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
        new = surrogate_key(new, key, [name]).withColumn(key, F.col(key) + last)
        new.select(*stored.columns).write.mode("append").parquet(f"{path}/{dimension}")
    sinks.replace_partitions(_with_places(spark, star.crashes, path), f"{path}/crashes", "year")

    crashes = spark.read.parquet(f"{path}/crashes")
    for dimension, key, name in PLACES:
        rows = crashes.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("crash_rows"))
        members = spark.read.parquet(f"{path}/{dimension}").join(rows, key, "left")
        counts.append(members.select(F.lit(dimension).alias("dimension"), F.col(key).alias("id"), F.col(name).alias("name"), "population",
                                     F.coalesce("crash_rows", F.lit(0)).alias("crash_rows")))
    return counts[0].unionByName(counts[1]).orderBy("dimension", "id")
