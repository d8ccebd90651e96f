"""Persons killed, as successive deliveries state them: the current table, its history, and how the
persons of a crash compare with what its record says.

A delivery may repeat, correct or withdraw what an earlier one said of a person. Everything here is an
aggregate over person or crash ids, so rows that are sent again, or arrive in another order, never
change a result, and one id with very many rows is combined before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart import constants as C
from starmart.plans.star import Star
from starmart.session import new_work_dir
from starmart.sources import sinks, tables

VALUES = ["crash_id", "road_user", "gender", "age", "age_group"]


def _row() -> Column:
    """What one delivered row says; a missing ``withdrawn`` means no."""
    return F.struct(*VALUES, F.coalesce("withdrawn", F.lit(False)).alias("withdrawn"))


def _says(first: str, last: str) -> Column:
    """The values a person has, if the smallest and largest row of a delivery are the same one and
    it withdraws nothing; else NULL."""
    row = F.col(last)
    alone = F.col(first).eqNullSafe(row) & ~row["withdrawn"]
    return F.when(alone, F.struct(*[row[c].alias(c) for c in VALUES]))


def latest_rows(deliveries: DataFrame) -> DataFrame:
    """Per person: the last ``delivery`` and the smallest and largest of its rows, ``first`` and ``last``.

    Both are kept by one aggregate: the largest row of the largest delivery, and the smallest row of
    the smallest negated delivery.
    """
    back = (-F.col("delivery").cast("long")).alias("back")
    found = deliveries.groupBy("person_id").agg(
        F.max(F.struct("delivery", _row().alias("row"))).alias("last"), F.min(F.struct(back, _row().alias("row"))).alias("first"))
    return found.select("person_id", F.col("last.delivery").alias("delivery"), F.col("first.row").alias("first"), F.col("last.row").alias("last"))


def current_persons(deliveries: DataFrame) -> DataFrame:
    """Persons as their latest delivery states them, without those withdrawn or in conflict."""
    said = latest_rows(deliveries).select("person_id", "delivery", _says("first", "last").alias("says")).where("says IS NOT NULL")
    return said.select("person_id", "says.crash_id", "delivery", "says.road_user", "says.gender", "says.age", "says.age_group")


def conflicts(deliveries: DataFrame) -> DataFrame:
    """The differing latest rows of persons on whom one delivery says several things."""
    torn = latest_rows(deliveries).where(~F.col("first").eqNullSafe(F.col("last"))).select("person_id", "delivery")
    return deliveries.join(torn, ["person_id", "delivery"], "left_semi").select("person_id", "delivery", F.inline(F.array(_row()))).distinct()


def merge_person_deliveries(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Merge all deliveries into one current table of persons killed, and set conflicting rows aside.

    Writes ``persons`` and ``person_conflicts`` below ``out_dir`` and returns the persons.
    """
    work = out_dir or new_work_dir(spark, "persons")
    deliveries = tables.table(spark, folder, tables.DELIVERIES)
    sinks.write_table(current_persons(deliveries), f"{work}/persons")
    sinks.write_table(conflicts(deliveries), f"{work}/person_conflicts")
    return spark.read.parquet(f"{work}/persons")


def history(deliveries: DataFrame) -> DataFrame:
    """Each person's values with the deliveries between which they held, ``valid_from`` and ``valid_to``.

    A person who is withdrawn, or on whom a delivery says several things, is absent until a later
    delivery says something else. The window sees one row for each delivery that names a person.
    """
    said = deliveries.groupBy("person_id", "delivery").agg(F.min(_row()).alias("first"), F.max(_row()).alias("last"))
    said = said.select("person_id", "delivery", _says("first", "last").alias("says"))
    order = Window.partitionBy("person_id").orderBy("delivery")
    changes = said.withColumn("before", F.lag("says").over(order)).where(~F.col("says").eqNullSafe(F.col("before")))
    changes = changes.withColumn("valid_to", F.lead("delivery").over(order)).where("says IS NOT NULL")
    return changes.select("person_id", *[F.col(f"says.{c}").alias(c) for c in VALUES], F.col("delivery").alias("valid_from"), "valid_to")


def person_history(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write and return each person's record over all deliveries, so that the table of persons can
    be shown as it stood after any of them."""
    work = out_dir or new_work_dir(spark, "person-history")
    sinks.write_table(history(tables.table(spark, folder, tables.DELIVERIES)), f"{work}/person_history")
    return spark.read.parquet(f"{work}/person_history")


# ---------------------------------------------------------------- persons against crash records

def reconcile(crashes: DataFrame, persons: DataFrame) -> DataFrame:
    """Per crash id of either side: the deaths its records state, the persons delivered, and a verdict.

    Both sides meet in one aggregate over the crash id instead of a full outer join, so the rows of
    a crash that is repeated very often are combined before they travel.
    """
    stated = crashes.select("crash_id", F.when(F.col("number_fatalities") != -9, F.col("number_fatalities")).alias("stated"),
                            F.lit(1).alias("record"), F.lit(0).alias("person"))
    named = persons.select("crash_id", F.lit(None).cast("int").alias("stated"), F.lit(0).alias("record"), F.lit(1).alias("person"))
    both = stated.unionByName(named).groupBy("crash_id").agg(
        F.array_sort(F.collect_set("stated")).alias("stated_counts"), F.sum("person").alias("persons"), F.max("record").alias("record"))
    status = (F.when(F.col("record") == 0, "no crash record").when(F.size("stated_counts") == 0, "uncounted")
              .when(F.array_contains("stated_counts", F.col("persons").cast("int")), "agrees").otherwise("differs"))
    return both.select("crash_id", "stated_counts", "persons", status.alias("status"))


def reconcile_fatality_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the deaths that each crash record states with the persons delivered for that crash."""
    return reconcile(tables.crashes(spark, folder), current_persons(tables.table(spark, folder, tables.DELIVERIES)))


def settle(crashes: DataFrame, persons: DataFrame) -> DataFrame:
    """One row per crash: what its versions agree on, those that count the persons right going first.

    ``crashes`` are clean rows without repeats. If versions state as many deaths as there are
    ``persons``, only they are candidates, otherwise all are. A column on which the candidates differ
    is NULL. ``settled`` tells whether there is just one candidate.
    """
    killed = persons.groupBy("crash_id").agg(F.count("*").alias("persons"))
    rows = crashes.join(killed, "crash_id", "left").withColumn("persons", F.coalesce("persons", F.lit(0)))
    right = F.coalesce(F.col("number_fatalities") == F.col("persons"), F.lit(False))
    values = [c for c in crashes.columns if c != "crash_id"]
    # most crashes have one version, which needs no comparing
    rows = rows.withColumn("versions", F.count("*").over(Window.partitionBy("crash_id")))
    alone = rows.where("versions = 1").select("crash_id", *values, "versions", "persons", F.lit(True).alias("settled"))
    rows = rows.where("versions > 1").drop("versions")
    # the smallest and largest value among the candidates, which the flag in front puts first and last
    found = rows.groupBy("crash_id").agg(
        F.count("*").alias("versions"), F.max("persons").alias("persons"), F.count_if(right).alias("right"),
        *[F.min(F.struct((~right).alias("other"), F.col(c).alias("value"))).alias(f"least_{c}") for c in values],
        *[F.max(F.struct(right.alias("right"), F.col(c).alias("value"))).alias(f"most_{c}") for c in values])
    agreed = [F.when(F.col(f"least_{c}.value").eqNullSafe(F.col(f"most_{c}.value")), F.col(f"least_{c}.value")).alias(c) for c in values]
    candidates = F.when(F.col("right") > 0, F.col("right")).otherwise(F.col("versions"))
    return found.select("crash_id", *agreed, "versions", "persons", (candidates == 1).alias("settled")).unionByName(alone)


def settle_crash_versions(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Settle crashes delivered in differing versions, with the persons killed as evidence.

    Writes ``crashes``, one row each, and ``unsettled_versions``, every version of the crashes left
    open, below ``out_dir``; returns the crashes.
    """
    work = out_dir or new_work_dir(spark, "settled-crashes")
    versions = Star(spark, folder).crashes
    persons = current_persons(tables.table(spark, folder, tables.DELIVERIES))
    sinks.write_table(settle(versions, persons), f"{work}/crashes")
    crashes = spark.read.parquet(f"{work}/crashes").select(*C.CRASH_COLUMNS, "versions", "persons", "settled")
    sinks.write_table(versions.join(crashes.where("NOT settled"), "crash_id", "left_semi"), f"{work}/unsettled_versions")
    return crashes
