"""Star-schema queries and cube navigation over the warehouse of a table folder.

Each public function takes ``(spark, folder)`` and returns a DataFrame. The crash grain is
the crash-type row. It pairs with the dimension rows of its crash inside the crash's record
(see :mod:`starmart.plans.records`), so a query scans the crash table once, shuffles it once by
crash id, and ends with a partially aggregated group-by.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import calendar as cal
from starmart.functions.measures import decode_year, per_100k, priority_label
from starmart.operators import olap
from starmart.operators.relational import rate_by
from starmart.plans import warehouse
from starmart.plans.records import GROUPS, answer, answers, crash_records, paired, questions, stored_records
from starmart.plans.star import Star
from starmart.sources import tables


def _rate_order(df: DataFrame, keys: list[str], by: str = "fatality_rate_per_100") -> DataFrame:
    return df.orderBy(F.desc_nulls_last(by), *[F.asc_nulls_first(k) for k in keys])


# ---------------------------------------------------------------- the eight star queries

def fatality_rate_by_vehicle(spark: SparkSession, folder: str) -> DataFrame:
    """Measures per involved vehicle type; a crash counts in every group it flags."""
    return _rate_order(answer(crash_records(Star(spark, folder)), "fatality_rate_by_vehicle"), ["vehicle_type"])


def fatality_rate_by_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Measures by age group and gender; a crash counts once in each group it touches."""
    out = answer(crash_records(Star(spark, folder), persons=True), "fatality_rate_by_demographics")
    return _rate_order(out, ["age_group", "gender"])


def fatality_rate_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Measures by the state of the crash location."""
    return _rate_order(answer(crash_records(Star(spark, folder)), "fatality_rate_by_state"), ["state"])


def fatalities_by_time_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """Measures by time of day and weekday/weekend, each crash with its own time rows."""
    out = answer(crash_records(Star(spark, folder)), "fatalities_by_time_of_day")
    return _rate_order(out, ["time_of_day", "day_of_week"], "total_fatalities")


def yearly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct crashes and summed fatalities per decoded crash year, oldest first."""
    rows = Star(spark, folder).crash_rows.groupBy("crash_id").agg(F.sum("number_fatalities").alias("deaths"))
    out = rows.groupBy(decode_year(F.col("crash_id")).alias("year")).agg(
        F.count("*").alias("total_crashes"), F.sum("deaths").cast("bigint").alias("total_fatalities"))
    return out.orderBy("year")


def fatalities_by_holiday(spark: SparkSession, folder: str) -> DataFrame:
    """Holiday periods (Christmas or Easter) against other days."""
    out = answer(crash_records(Star(spark, folder)), "fatalities_by_holiday")
    return _rate_order(out, ["holiday_status"], "total_fatalities")


SEASON_GROUPS = ["season", "state", "age_group", "gender"]


def fatality_rate_by_season_state_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Measures by season, state, age group and gender; a crash counts in every group it touches."""
    out = answer(crash_records(Star(spark, folder), persons=True), "fatality_rate_by_season_state_demographics")
    return _rate_order(out, SEASON_GROUPS)


def season_list(names: DataFrame) -> DataFrame:
    """The seasons that a list names, in lower case, each once."""
    return names.select(F.lower("season").alias("_season")).where("_season IS NOT NULL").distinct()


def fatality_rate_by_clean_season(spark: SparkSession, folder: str, season_names: DataFrame | None = None) -> DataFrame:
    """The season/state/demographic measures for seasons named in a supplied list, matched
    without regard to case; the list filters the (small) aggregated result."""
    names = season_names if season_names is not None else tables.season_names(spark, folder)
    out = answer(crash_records(Star(spark, folder), persons=True), "fatality_rate_by_season_state_demographics")
    return _rate_order(out.join(season_list(names), F.lower("season") == F.col("_season"), "left_semi"), SEASON_GROUPS)


def star_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Store the star once, then answer all eight star questions from the stored tables in one report.

    Each stored table is read once: all questions are answered in one pass over the crash records. The
    question by listed seasons repeats groups of the one by all seasons.
    """
    path = warehouse.store_star(spark, folder, out_dir)
    found = answers(stored_records(warehouse.open_star(spark, path)), list(questions()))
    listed = F.broadcast(season_list(tables.season_names(spark, folder)))  # no more rows than there are spellings of the seasons
    by_season = F.col("question") == "fatality_rate_by_season_state_demographics"
    names = F.array_compact(F.array("question", F.when(by_season & F.col("_season").isNotNull(), "fatality_rate_by_clean_season")))
    report = found.join(listed, F.lower("season") == F.col("_season"), "left").withColumn("question", F.explode(names))
    return report.select("question", *GROUPS, "total_crashes", "total_fatalities", "fatality_rate_per_100").orderBy(
        "question", *[F.asc_nulls_first(c) for c in GROUPS])


# ---------------------------------------------------------------- cube navigation

def slice_year_by_state(spark: SparkSession, folder: str, year: int = 2019) -> DataFrame:
    """The cube sliced at one year, by state."""
    fact = Star(spark, folder).monthly_fact
    return olap.slice_(fact, "year", year, ["state"]).orderBy(F.asc_nulls_first("state"))


def dice_states_years(spark: SparkSession, folder: str, states=("NSW", "Vic"), years=(2015, 2019)) -> DataFrame:
    """The cube diced to a set of states and a range of years, by state and year."""
    fact = Star(spark, folder).monthly_fact
    return olap.dice(fact, {"state": list(states), "year": tuple(years)}, ["state", "year"]).orderBy("state", "year")


def rollup_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Measures rolled up month, quarter, year, grand total."""
    fact = Star(spark, folder).monthly_fact.withColumn("quarter", cal.quarter("month"))
    out = olap.roll_up(fact, ["year", "quarter", "month"])
    return out.select("level", "year", "quarter", "month", "total_crashes", "total_fatalities", "fatality_rate_per_100").orderBy(
        "level", F.asc_nulls_first("year"), F.asc_nulls_first("quarter"), F.asc_nulls_first("month")
    )


def _location_pairs(s: Star) -> DataFrame:
    return paired(crash_records(s), "crash_rows", "locations")


def rollup_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Measures rolled up LGA, SA4, state, grand total."""
    out = olap.roll_up(_location_pairs(Star(spark, folder)), ["state", "sa4_name", "lga_name"], "number_fatalities")
    return out.orderBy("level", F.asc_nulls_first("state"), F.asc_nulls_first("sa4_name"), F.asc_nulls_first("lga_name"))


def drill_down_state_to_sa4(spark: SparkSession, folder: str, state: str = "NSW") -> DataFrame:
    """One state broken down by its SA4 areas."""
    out = olap.drill_down(_location_pairs(Star(spark, folder)), {"state": state}, "sa4_name", "number_fatalities")
    return out.orderBy(F.desc("total_crashes"), "sa4_name")


def cube_state_crash_type_time_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """Measures for every subset of state, crash type and time of day."""
    records = crash_records(Star(spark, folder)).select(
        "crash_rows", F.transform("locations", lambda p: F.struct(p["state"].alias("state"))).alias("states"),
        F.transform("times", lambda t: F.struct(t["time_of_day"].alias("time_of_day"))).alias("times"))
    rows = paired(records, "crash_rows", "states", "times")
    out = olap.cube(rows, ["state", "crash_type", "time_of_day"], "number_fatalities")
    return out.orderBy("grouping_mask", F.asc_nulls_first("state"), F.asc_nulls_first("crash_type"), F.asc_nulls_first("time_of_day"))


def _pair_totals(s: Star, key: str) -> DataFrame:
    """Crash pairs aggregated per location attribute before meeting the small dimension."""
    return _location_pairs(s).groupBy(key).agg(
        F.count(F.lit(1)).alias("total_crashes"), F.sum("number_fatalities").cast("bigint").alias("total_fatalities")
    )


def lga_fatality_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Crashes, fatalities and deaths per 100,000 residents per LGA of the LGA dimension."""
    s = Star(spark, folder)
    totals = _pair_totals(s, "lga_name")
    out = s.lga_dimension.join(totals, "lga_name", "left").select(
        "lga_id",
        "lga_name",
        "population",
        F.coalesce("total_crashes", F.lit(0)).cast("bigint").alias("total_crashes"),
        F.coalesce("total_fatalities", F.lit(0)).cast("bigint").alias("total_fatalities"),
    )
    return out.withColumn("fatalities_per_100k", per_100k(F.col("total_fatalities"), F.col("population"))).orderBy("lga_id")


def remoteness_fatality_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Crashes, fatalities and deaths per 100,000 residents per remoteness label."""
    s = Star(spark, folder)
    totals = _pair_totals(s, "remoteness_area")
    out = s.population_dimension.join(totals, "remoteness_area", "left").select(
        "remoteness_area",
        "state",
        "population",
        "data_source",
        F.coalesce("total_crashes", F.lit(0)).cast("bigint").alias("total_crashes"),
        F.coalesce("total_fatalities", F.lit(0)).cast("bigint").alias("total_fatalities"),
    )
    return out.withColumn("fatalities_per_100k", per_100k(F.col("total_fatalities"), F.col("population"))).orderBy("remoteness_area")


def monthly_trend_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly crashes and fatalities per state with the running total within the year."""
    from pyspark.sql import Window

    fact = Star(spark, folder).monthly_fact.where(cal.valid_month("month"))
    monthly = fact.groupBy("state", "year", "month").agg(
        F.count(F.lit(1)).alias("total_crashes"),
        F.coalesce(F.sum("fatalities"), F.lit(0)).cast("bigint").alias("total_fatalities"),
    )
    # The window runs over the aggregated table: one row per state and month.
    w = Window.partitionBy("state", "year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    out = monthly.withColumn("year_to_date_fatalities", F.sum("total_fatalities").over(w).cast("bigint"))
    return out.orderBy(F.asc_nulls_first("state"), "year", "month")


def vehicle_type_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Crashes by the single vehicle label of the miner (articulated truck first)."""
    v = Star(spark, folder).vehicle_dimension.withColumn("label", priority_label())
    out = v.groupBy("label").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("vehicle_id").alias("crashes"))
    return out.orderBy(F.desc("rows"), "label")


def first_month_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """The earliest observed month of each crash year with its season row."""
    from starmart.operators.relational import first_per_key

    seasons = Star(spark, folder).season_dimension.select("year", "month", "time_id", "season", "season_id")
    first = first_per_key(seasons, ["year"], ["month"])
    return first.select("year", "time_id", "month", "season", "season_id").orderBy("year")


def fatality_rate_by_road_condition(spark: SparkSession, folder: str) -> DataFrame:
    """Measures by posted speed limit text and national road type, each crash row paired
    with the road-condition rows of its own crash."""
    rows = paired(crash_records(Star(spark, folder)), "crash_rows", "roads")
    return _rate_order(rate_by(rows, ["speed_limit", "road_type"]), ["speed_limit", "road_type"])


def lookup_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How much of the crash data the two population reports cover: per dimension and data
    source, the labels and the crash rows behind them."""
    s = Star(spark, folder)
    pairs = _location_pairs(s)
    lga = (
        pairs.groupBy("lga_name").agg(F.count(F.lit(1)).alias("_n"))
        .join(s.lga_dimension.select("lga_name", "data_source"), "lga_name")
        .groupBy("data_source").agg(F.count(F.lit(1)).alias("labels"), F.sum("_n").cast("bigint").alias("crash_rows"))
        .withColumn("dimension", F.lit("lga_dimension"))
    )
    pop = (
        pairs.groupBy("remoteness_area").agg(F.count(F.lit(1)).alias("_n"))
        .join(s.population_dimension.select("remoteness_area", "data_source"), "remoteness_area")
        .groupBy("data_source").agg(F.count(F.lit(1)).alias("labels"), F.sum("_n").cast("bigint").alias("crash_rows"))
        .withColumn("dimension", F.lit("population_dimension"))
    )
    return lga.unionByName(pop).select("dimension", "data_source", F.col("labels").cast("bigint"), "crash_rows").orderBy("dimension", "data_source")
