"""Crashes as one record each, holding the sets of their dimension rows.

A question over the star pairs the rows of a crash with rows of its dimensions. Here all of them are
gathered by one aggregate over the crash id, so a question reads the crash table once, however many
dimensions it names, and what meets within a crash is paired inside its record, without a join. Repeated
rows collapse before they are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart import constants as C
from starmart.functions import calendar as cal
from starmart.functions.measures import decode_year, holiday_status, per_100
from starmart.functions.text import normalize_time
from starmart.plans.star import Star

#: Columns that groups of the star questions have, with their types.
GROUPS = {"vehicle_type": "string", "season": "string", "state": "string", "age_group": "string", "gender": "string",
          "time_of_day": "string", "day_of_week": "string", "holiday_status": "string", "year": "int"}


def gathered(parts: list[DataFrame], sets: list[str], lists: list[str] = ()) -> DataFrame:
    """One record per crash of ``parts``: the distinct non-NULL values of each column of ``sets``, and all
    non-NULL values of each column of ``lists``.

    Adds ``crashes``, the number of crash rows, and ``deaths``, their sum, NULL if no row states any.
    Ids without a crash row (persons of unknown crashes) are left out.
    """
    # nearly every crash has one row, so combining before the shuffle would cost more than it saves
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).repartition("crash_id")
    records = rows.groupBy("crash_id").agg(
        *[F.collect_set(c).alias(c) for c in sets], *[F.collect_list(c).alias(c) for c in lists]).where(F.size("crash_rows") > 0)
    deaths = F.aggregate("crash_rows", F.lit(None).cast("bigint"), lambda sum_, row: F.coalesce(sum_ + row["number_fatalities"], sum_, row["number_fatalities"].cast("bigint")))
    return records.select("*", F.size("crash_rows").cast("bigint").alias("crashes"), deaths.alias("deaths"))


def crash_records(star: Star, persons: bool = False) -> DataFrame:
    """Records of the clean crashes, read from the extracts; with ``persons``, also of the persons killed."""
    rows = star.crash_rows_raw.select(
        "crash_id",
        F.struct("crash_type", "number_fatalities").alias("crash_rows"),
        F.struct("state", "remoteness_area", *[F.coalesce(c, F.lit("Unknown")).alias(c) for c in ("sa4_name", "lga_name")]).alias("locations"),
        F.struct(*[flag for _, flag in C.VEHICLE_GROUPS]).alias("vehicles"),
        F.struct("speed_limit", "road_type").alias("roads"),
        F.struct("year", "month", "dayweek", normalize_time(F.col("time")).alias("time"), "day_of_week", "time_of_day",
                 "christmas_period", "easter_period").alias("times"),
        F.when(cal.valid_month("month"), F.struct("year", "month", cal.season("month").alias("season"))).alias("months"),
    )
    sets = [c for c in rows.columns if c != "crash_id"]
    if not persons:
        return gathered([rows], sets)
    killed = star.person_rows_raw.select("crash_id", F.struct("age_group", "gender").alias("persons"))
    return gathered([rows, killed], [*sets, "persons"])


def stored_records(tables: dict[str, DataFrame]) -> DataFrame:
    """What the star questions need of the same records, from the stored fact and dimensions, each table read once.

    Stored rows are distinct, so each counts by itself, and only columns that a question names are gathered."""
    def part(name: str, key: str, into: str, columns: list) -> DataFrame:
        return tables[name].select(F.col(key).alias("crash_id"), F.struct(*columns).alias(into))

    # one season row for each month of the calendar
    seasons = F.broadcast(tables["season_dimension"].select("year", "month", "season"))
    tables = {**tables, "time_dimension": tables["time_dimension"].join(seasons, ["year", "month"], "left")}
    flags = [flag for _, flag in C.VEHICLE_GROUPS]
    involved = reduce(lambda a, b: a | b, [F.col(f"vehicles.{flag}") == "Yes" for flag in flags])
    parts = [
        part("fact_table", "crash_id", "crash_rows", [F.col("fatalities").alias("number_fatalities")]),
        part("location_dimension", "location_id", "locations", ["state"]),
        part("vehicle_dimension", "vehicle_id", "vehicles", flags).where(involved),
        part("time_dimension", "crash_id", "times", ["year", "month", "season", "day_of_week", "time_of_day", "christmas_period", "easter_period"]),
        part("driver_dimension", "crash_id", "persons", ["age_group", "gender"]),
    ]
    records = gathered(parts, ["persons"], [p.columns[1] for p in parts[:-1]])
    months = F.transform("times", lambda t: F.when(t["season"].isNotNull(), F.struct(t["year"], t["month"], t["season"])))
    return records.withColumn("months", F.array_distinct(F.array_compact(months)))


def _group(crashes: Column | None = None, **values: Column) -> Column:
    """A group that a crash counts in, and how often it counts there (by default once for each crash row)."""
    return F.struct(*[values.get(c, F.lit(None)).cast(kind).alias(c) for c, kind in GROUPS.items()],
                    (F.col("crashes") if crashes is None else crashes).cast("bigint").alias("counts"))


def _vehicles(row: Column) -> Column:
    return F.array_compact(F.array(*[F.when(row[flag] == "Yes", _group(vehicle_type=F.lit(label))) for label, flag in C.VEHICLE_GROUPS]))


def _seasons(month: Column) -> Column:
    return F.flatten(F.transform("locations", lambda place: F.transform("persons", lambda person: _group(
        season=month["season"], state=place["state"], age_group=person["age_group"], gender=person["gender"]))))


def questions() -> dict[str, tuple[Column, list[str]]]:
    """Per star question: the groups that a crash record counts in, and the columns that tell groups apart."""
    return {
        "fatality_rate_by_vehicle": (F.flatten(F.transform("vehicles", _vehicles)), ["vehicle_type"]),
        "fatality_rate_by_demographics": (
            F.transform("persons", lambda p: _group(age_group=p["age_group"], gender=p["gender"])), ["age_group", "gender"]),
        "fatality_rate_by_state": (F.transform("locations", lambda p: _group(state=p["state"])), ["state"]),
        "fatalities_by_time_of_day": (
            F.transform("times", lambda t: _group(time_of_day=t["time_of_day"], day_of_week=t["day_of_week"])), ["time_of_day", "day_of_week"]),
        "yearly_trend": (F.array(_group(F.lit(1), year=decode_year(F.col("crash_id")))), ["year"]),
        "fatalities_by_holiday": (
            F.transform("times", lambda t: _group(holiday_status=holiday_status(t["christmas_period"], t["easter_period"]))), ["holiday_status"]),
        "fatality_rate_by_season_state_demographics": (
            F.flatten(F.transform("months", _seasons)), ["season", "state", "age_group", "gender"]),
    }


def answers(records: DataFrame, names: list[str]) -> DataFrame:
    """The measures of every group of the named questions, from one pass over the records."""
    def named(name: str, groups: Column) -> Column:
        return F.transform(groups, lambda group: F.struct(F.lit(name).alias("question"), group.alias("group")))

    asked = questions()
    groups = F.concat(*[named(n, asked[n][0]) for n in names])
    rows = records.select("deaths", F.explode(groups).alias("found"))
    keys = [c for c in GROUPS if any(c in asked[n][1] for n in names)]
    out = rows.groupBy(F.col("found.question").alias("question"), *[F.col(f"found.group.{c}").alias(c) for c in keys]).agg(
        F.sum("found.group.counts").alias("total_crashes"), F.sum("deaths").cast("bigint").alias("total_fatalities"))
    rate = per_100(F.col("total_fatalities"), F.col("total_crashes"))
    return out.withColumn("fatality_rate_per_100", F.when(F.col("question") != "yearly_trend", rate))


def answer(records: DataFrame, name: str) -> DataFrame:
    """The groups and measures of one question."""
    return answers(records, [name]).drop("question")


def paired(records: DataFrame, *sets: str) -> DataFrame:
    """A row for each way to take one value of each set of a record, their fields as columns."""
    for name in sets:
        records = records.select("*", F.inline(name)).drop(name)
    return records
