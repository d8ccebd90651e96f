"""The warehouse as lazily built DataFrames over one folder of input tables.

:class:`Star` holds the raw extracts and derives every cleaned table, dimension and fact
from them on first use. Clean crashes are hash-partitioned by ``crash_id`` once; every
per-crash dimension is a distinct projection of them and inherits that partitioning, so the
distincts and the crash-id joins between dimensions add no further shuffle.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import constants as C
from starmart.functions import calendar as cal
from starmart.functions.measures import decode_state, decode_year, provenance
from starmart.functions.text import first_token, in_year_window, normalize_time, parse_year
from starmart.operators.clean import impute_group_median
from starmart.operators.lookup import match_contains, match_label
from starmart.operators.relational import attach_child_count, period_totals, surrogate_key
from starmart.sources import reports, tables

#: Crash rows that one task collapses in memory.
TASK_ROWS = 500_000


def clean_crash_rows(raw: DataFrame, first: int = C.FIRST_YEAR, last: int = C.LAST_YEAR) -> DataFrame:
    """Crash rows with a parseable year in the window (year as int), ``-9`` month and
    fatality counts as NULL; repeats not yet collapsed, no shuffle."""
    cols = []
    for c in C.CRASH_COLUMNS:
        if c == "year":
            cols.append(parse_year(F.col("year")).cast("int").alias("year"))
        elif c in ("month", "number_fatalities"):
            cols.append(F.when(F.col(c) != -9, F.col(c)).cast("int").alias(c))
        else:
            cols.append(F.col(c))
    return raw.filter(in_year_window(F.col("year"), first, last)).select(*cols)


def clean_crashes(raw: DataFrame, first: int = C.FIRST_YEAR, last: int = C.LAST_YEAR, parts: int | None = None) -> DataFrame:
    """Clean crash rows with exact repeats collapsed, hash-partitioned by ``crash_id``, into ``parts`` if given."""
    return clean_crash_rows(raw, first, last).repartition(*[parts] * (parts is not None), "crash_id").distinct()


def parts_for(rows: DataFrame) -> int | None:
    """How many partitions keep each below about ``TASK_ROWS`` rows; None for a table that one task can collapse.

    Spark merges the partitions of a shuffle by their compressed size, which says little about the memory that
    their rows take, unless it is given a number. That is a divisor or a multiple of the session's own number, so
    that a bucketed table gets one file for each bucket."""
    usual, total = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows.count()
    if total <= TASK_ROWS:
        return None
    least = max(-(-total // TASK_ROWS), rows.sparkSession.sparkContext.defaultParallelism)
    return next((n for n in range(least, usual) if usual % n == 0), usual * -(-least // usual))


def clean_crash_keys(raw: DataFrame, first: int = C.FIRST_YEAR, last: int = C.LAST_YEAR) -> DataFrame:
    """Crash ids of clean crashes, from a column-pruned scan (collapsing repeats does not
    change the set of ids)."""
    return raw.filter(in_year_window(F.col("year"), first, last)).select("crash_id")


def clean_persons(raw: DataFrame, crashes: DataFrame, first: int = C.FIRST_YEAR, last: int = C.LAST_YEAR) -> DataFrame:
    """Person rows with a parseable year in the window whose crash is a clean crash
    (``crashes`` needs only a ``crash_id`` column); ``-9`` ages are NULL; repeats kept.
    Hash-partitioned by ``crash_id`` like the clean crashes."""
    cols = []
    for c in C.PERSON_COLUMNS:
        if c == "year":
            cols.append(parse_year(F.col("year")).cast("int").alias("year"))
        elif c == "age":
            cols.append(F.when(F.col("age") != -9, F.col("age")).cast("double").alias("age"))
        else:
            cols.append(F.col(c))
    kept = raw.filter(in_year_window(F.col("year"), first, last)).select(*cols).repartition("crash_id")
    return kept.join(crashes.select("crash_id"), "crash_id", "left_semi").select(*C.PERSON_COLUMNS)


class Star:
    """Lazily built warehouse over the tables of ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, first: int = C.FIRST_YEAR, last: int = C.LAST_YEAR):
        self.spark = spark
        self.folder = folder
        self.first = first
        self.last = last

    @classmethod
    def from_frames(cls, spark, crashes: DataFrame, persons: DataFrame | None = None, lines: DataFrame | None = None) -> "Star":
        """A warehouse over DataFrames that are already loaded (for instance CSV extracts)."""
        star = cls(spark, "")
        star.__dict__["raw_crashes"] = crashes
        if persons is not None:
            star.__dict__["raw_persons"] = persons
        if lines is not None:
            star.__dict__["report_lines"] = lines
        return star

    # ------------------------------------------------------------ inputs

    @cached_property
    def raw_crashes(self) -> DataFrame:
        return tables.crashes(self.spark, self.folder)

    @cached_property
    def raw_persons(self) -> DataFrame:
        return tables.persons(self.spark, self.folder)

    @cached_property
    def report_lines(self) -> DataFrame:
        return tables.report_lines(self.spark, self.folder)

    @cached_property
    def crash_rows_raw(self) -> DataFrame:
        """Clean crash rows before repeats collapse: enough for distinct values of a few
        columns (year-months, labels, names), which then need no crash-id shuffle."""
        return clean_crash_rows(self.raw_crashes, self.first, self.last)

    @cached_property
    def person_rows_raw(self) -> DataFrame:
        """Age group and gender of the persons dated in the window, whether or not their crash is known."""
        rows = self.raw_persons.filter(in_year_window(F.col("year"), self.first, self.last))
        return rows.select("crash_id", "age_group", "gender")

    @cached_property
    def crashes(self) -> DataFrame:
        return clean_crashes(self.raw_crashes, self.first, self.last, parts_for(self.raw_crashes))

    @cached_property
    def crash_keys(self) -> DataFrame:
        return clean_crash_keys(self.raw_crashes, self.first, self.last)

    @cached_property
    def persons(self) -> DataFrame:
        return clean_persons(self.raw_persons, self.crash_keys, self.first, self.last)

    # ------------------------------------------------------------ lookups

    @cached_property
    def lga_lookup(self) -> DataFrame:
        return reports.lga_report(self.report_lines)

    @cached_property
    def remoteness_lookup(self) -> DataFrame:
        return reports.remoteness_report(self.report_lines)

    # ------------------------------------------------------------ per-crash dimensions

    @cached_property
    def location_dimension(self) -> DataFrame:
        c = self.crashes
        return c.select(
            F.col("crash_id").alias("location_id"),
            "state",
            "remoteness_area",
            F.coalesce("sa4_name", F.lit("Unknown")).alias("sa4_name"),
            F.coalesce("lga_name", F.lit("Unknown")).alias("lga_name"),
        ).distinct()

    @cached_property
    def vehicle_dimension(self) -> DataFrame:
        return self.crashes.select(
            F.col("crash_id").alias("vehicle_id"),
            "bus_involvement",
            "heavy_rigid_truck_involvement",
            "articulated_truck_involvement",
        ).distinct()

    @cached_property
    def road_condition_dimension(self) -> DataFrame:
        return self.crashes.select(F.col("crash_id").alias("road_condition_id"), "speed_limit", "road_type").distinct()

    @cached_property
    def crash_type_dimension(self) -> DataFrame:
        return self.crashes.select(F.col("crash_id").alias("crash_type_id"), "crash_type", "number_fatalities").distinct()

    @cached_property
    def crash_rows(self) -> DataFrame:
        """Crash-type rows under the name ``crash_id``: the grain of the analytical queries."""
        return self.crash_type_dimension.withColumnRenamed("crash_type_id", "crash_id")

    @cached_property
    def time_dimension(self) -> DataFrame:
        c = self.crashes
        return c.select(
            "crash_id",
            "year",
            "month",
            "dayweek",
            normalize_time(F.col("time")).alias("time"),
            "day_of_week",
            "time_of_day",
            "christmas_period",
            "easter_period",
            cal.month_start("year", "month").alias("date"),
            cal.date_key("year", "month").alias("date_key"),
        ).distinct()

    @cached_property
    def season_dimension(self) -> DataFrame:
        months = self.crash_rows_raw.select("year", "month").where(cal.valid_month("month")).distinct()
        return months.select(
            cal.month_key("year", "month").alias("time_id"),
            "year",
            "month",
            cal.season("month").alias("season"),
            cal.quarter("month").alias("quarter"),
            cal.is_holiday_season("month").alias("is_holiday_season"),
            cal.is_school_holiday("month").alias("is_school_holiday"),
            cal.tourism_season("month").alias("tourism_season"),
            cal.month_start("year", "month").alias("date"),
            cal.season_id("year", "month").alias("season_id"),
        )

    @cached_property
    def monthly_fact(self) -> DataFrame:
        rows = self.crashes.select(
            "crash_id", "state", F.col("number_fatalities").alias("fatalities"), "year", "month"
        ).distinct()
        totals = period_totals(rows, ["year", "month"], "fatalities", "monthly_crash_count", "monthly_fatality_count")
        # One row per year-month of the 23-year window.
        joined = rows.join(F.broadcast(totals), ["year", "month"], "left")
        return joined.select(
            "crash_id",
            "state",
            "fatalities",
            "year",
            "month",
            cal.month_start("year", "month").alias("date"),
            "monthly_crash_count",
            "monthly_fatality_count",
            cal.season("month").alias("season"),
            cal.season_id("year", "month").alias("season_id"),
        )

    # ------------------------------------------------------------ persons

    @cached_property
    def driver_rows(self) -> DataFrame:
        """Imputed, de-duplicated persons, before numbering."""
        p = self.persons.select("crash_id", "road_user", "gender", "age", "age_group")
        return impute_group_median(p, "age", "age_group").distinct()

    @cached_property
    def driver_dimension(self) -> DataFrame:
        return surrogate_key(self.driver_rows, "driver_id", ["crash_id", "road_user", "gender", "age", "age_group"])

    # ------------------------------------------------------------ small dimensions

    @cached_property
    def population_rows(self) -> DataFrame:
        """Remoteness labels with their population, before numbering."""
        labels = self.crash_rows_raw.select("remoteness_area").where(F.col("remoteness_area").isNotNull()).distinct()
        lookup = self.remoteness_lookup.withColumn("_order", F.col("state_order") * 100 + F.col("category_order"))
        matched = match_label(
            labels, "remoteness_area", lookup, "remoteness_area", "remoteness_category", "state", "population", "_order"
        )
        return matched.select(
            "remoteness_area",
            first_token(F.col("remoteness_area")).alias("state"),
            F.col("population").cast("double").alias("population"),
            provenance(F.col("population")).alias("data_source"),
        )

    @cached_property
    def population_dimension(self) -> DataFrame:
        return surrogate_key(self.population_rows, "population_id", ["remoteness_area"])

    @cached_property
    def lga_rows(self) -> DataFrame:
        """LGA names with their population, before numbering."""
        names = (
            self.crash_rows_raw.select("lga_name")
            .where(F.col("lga_name").isNotNull() & (F.col("lga_name") != "Unknown"))
            .distinct()
        )
        matched = match_contains(names, "lga_name", self.lga_lookup, "lga_name", "lga_population", "line_no", out_col="population")
        return matched.select(
            "lga_name",
            F.col("population").cast("double").alias("population"),
            provenance(F.col("population")).alias("data_source"),
        )

    @cached_property
    def lga_dimension(self) -> DataFrame:
        return surrogate_key(self.lga_rows, "lga_id", ["lga_name"])

    # ------------------------------------------------------------ keyed fact

    @cached_property
    def keyed_rows(self) -> DataFrame:
        """The fact rows with every column the keyed and star facts need. What is looked up by crash is joined
        before rows are numbered, while they are still dealt by crash id, and names give way to their ids; what
        follows needs no shuffle, and rows are stored in the order of their crash ids."""
        base = self.crashes.groupBy("crash_id", "crash_type", F.col("number_fatalities").alias("fatalities")).agg(
            F.min("month").alias("month"),
            F.min("lga_name").alias("lga_name"),
            F.min("remoteness_area").alias("remoteness_area"),
        )
        base = attach_child_count(base, self.driver_rows, "crash_id", "driver_count")
        # One row per name.
        base = base.join(F.broadcast(self.lga_dimension.select("lga_name", "lga_id")), "lga_name", "left")
        base = base.join(F.broadcast(self.population_dimension.select("remoteness_area", "population_id")), "remoteness_area", "left")
        numbered = surrogate_key(base.drop("lga_name", "remoteness_area"), "fact_id", ["crash_id", "fatalities", "crash_type"])
        rows = numbered.withColumns({"year": decode_year(F.col("crash_id")), "state": decode_state(F.col("crash_id"))})
        yearly = period_totals(rows, ["year"], "fatalities", "yearly_crash_count", "yearly_fatality_count")
        # One row per crash year.
        rows = rows.join(F.broadcast(yearly), "year", "left")
        return rows.select(
            "fact_id",
            "crash_id",
            "year",
            "state",
            (F.col("year") * 100 + F.col("month")).cast("int").alias("time_id"),
            "fatalities",
            "crash_type",
            "month",
            "driver_count",
            "yearly_crash_count",
            "yearly_fatality_count",
            cal.year_start("year").alias("crash_date"),
            "lga_id",
            "population_id",
        )

    @cached_property
    def keyed_fact(self) -> DataFrame:
        """One row per crash-type row with surrogate id, decoded year and state, time key,
        person count, yearly totals and the LGA and population keys."""
        return self.keyed_rows.select(
            "fact_id", "crash_id", "year", "state", "time_id", "fatalities", "driver_count",
            "yearly_crash_count", "yearly_fatality_count", "crash_date", "lga_id", "population_id",
        )

    @cached_property
    def star_fact(self) -> DataFrame:
        """The keyed fact with every dimension key of the star."""
        return self.keyed_rows.select(
            "fact_id",
            "crash_id",
            "time_id",
            cal.season_id("year", "month").alias("season_id"),
            F.col("crash_id").alias("location_id"),
            F.col("crash_id").alias("crash_type_id"),
            F.col("crash_id").alias("road_condition_id"),
            F.col("crash_id").alias("vehicle_id"),
            "population_id",
            "lga_id",
            "state",
            "year",
            "month",
            "crash_date",
            "fatalities",
            "driver_count",
            "yearly_crash_count",
            "yearly_fatality_count",
        )

    # ------------------------------------------------------------ catalogue

    def dimension_tables(self) -> dict[str, DataFrame]:
        """The ten tables of the warehouse build, by name."""
        return {
            "location_dimension": self.location_dimension,
            "vehicle_dimension": self.vehicle_dimension,
            "road_condition_dimension": self.road_condition_dimension,
            "driver_dimension": self.driver_dimension,
            "time_dimension": self.time_dimension,
            "population_dimension": self.population_dimension,
            "lga_dimension": self.lga_dimension,
            "crash_type_dimension": self.crash_type_dimension,
            "season_dimension": self.season_dimension,
            "monthly_fact": self.monthly_fact,
        }
