"""Profiling jobs over the raw extracts and the built warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import constants as C
from starmart.functions.measures import decode_state, decode_year
from starmart.functions.text import CLOCK_PATTERN, clock_shape_ok, normalize_time, parse_year, valid_time
from starmart.operators import quality as Q
from starmart.operators.clean import group_medians
from starmart.operators.relational import top_values
from starmart.plans.star import Star
from starmart.session import new_work_dir
from starmart.sources import tables

RAW_TABLES = (tables.CRASHES, tables.PERSONS, tables.BASKETS)
RAW_KEYS = {tables.CRASHES: "crash_id", tables.PERSONS: "crash_id", tables.BASKETS: "basket_id"}


def _raw(spark: SparkSession, folder: str, names=RAW_TABLES) -> dict[str, DataFrame]:
    return {n: tables.table(spark, folder, n) for n in names}


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null count and share per column of the raw tables, columns with NULLs only."""
    return Q.union_all([Q.null_percentage(df, name) for name, df in _raw(spark, folder).items()])


def table_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Share of NULL cells per raw table and the columns that have any."""
    return Q.union_all([Q.completeness(df, name) for name, df in _raw(spark, folder).items()])


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Rows beyond the first per key value for each raw table's key column."""
    frames = []
    for name, df in _raw(spark, folder).items():
        key = RAW_KEYS[name]
        frames.append(Q.check_duplicates(df, name, [key]).withColumn("key_column", F.lit(key)))
    out = Q.union_all(frames)
    return out.select("table_name", "key_column", "row_count", "duplicates", "duplicate_percentage")


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-row repeats per raw table."""
    return Q.union_all([Q.check_duplicates(df, name) for name, df in _raw(spark, folder).items()])


def numeric_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Min, max, mean, exact median and sample standard deviation of numeric columns."""
    raw = _raw(spark, folder, (tables.CRASHES, tables.PERSONS))
    picks = [(tables.CRASHES, "month"), (tables.CRASHES, "number_fatalities"), (tables.PERSONS, "month"), (tables.PERSONS, "age")]
    return Q.union_all([Q.numeric_distribution(raw[t], t, c) for t, c in picks])


def categorical_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct count and the ten most frequent values of every text column of the crash extract."""
    df = tables.crashes(spark, folder)
    return Q.top_values_per_column(df, Q.string_columns(df), 10).orderBy("column_name", "rank")


def referential_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Crash keys of the person extract and the basket export without a crash record."""
    raw = _raw(spark, folder)
    parent = raw[tables.CRASHES]
    return Q.union_all([
        Q.referential_integrity(parent, raw[tables.PERSONS], "crash_id", tables.PERSONS),
        Q.referential_integrity(parent, raw[tables.BASKETS], "crash_id", tables.BASKETS),
    ])


def year_range_check(spark: SparkSession, folder: str) -> DataFrame:
    """Years outside 2001-2023 and unparseable years in the raw extracts."""
    raw = _raw(spark, folder, (tables.CRASHES, tables.PERSONS))
    return Q.union_all([Q.check_year_range(df, name, "year", C.FIRST_YEAR, C.LAST_YEAR) for name, df in raw.items()])


def co_missing_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Raw crash rows missing both SA4 and LGA names."""
    return Q.co_missing(tables.crashes(spark, folder), ["sa4_name", "lga_name"])


def missing_sa4_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Missing SA4 names per state and per remoteness area."""
    df = tables.crashes(spark, folder)
    out = Q.missing_by_group(df, "sa4_name", "state").unionByName(Q.missing_by_group(df, "sa4_name", "remoteness_area"))
    return out.orderBy("grouping", "group_value")


def missing_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Which crash-extract columns are NULL together, and how often."""
    return Q.missing_patterns(tables.crashes(spark, folder)).orderBy(F.desc("rows"), "null_columns")


def approx_distinct_profile(spark: SparkSession, folder: str, entries: int = 14) -> DataFrame:
    """Approximate distinct counts for every column of both extracts, from one pass of theta
    sketches. A sketch keeps up to 2**``entries`` hashes, and is exact below that many values."""
    frames = []
    for name, df in _raw(spark, folder, (tables.CRASHES, tables.PERSONS)).items():
        counts = df.agg(*[F.theta_sketch_estimate(F.theta_sketch_agg(F.col(c).cast("string"), entries)).alias(c) for c in df.columns])
        row = F.array(*[F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("approx_distinct")) for c in df.columns])
        frames.append(counts.select(F.inline(row)).select(F.lit(name).alias("table_name"), "column_name", "approx_distinct"))
    return Q.union_all(frames)


def approx_age_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate age quartiles per age group over the raw person extract (negative and
    NULL ages left out); ``n`` is exact."""
    p = tables.persons(spark, folder).where(F.col("age").isNotNull() & (F.col("age") >= 0))
    q = F.percentile_approx("age", [0.25, 0.5, 0.75], accuracy)
    out = p.groupBy("age_group").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(
        "age_group",
        F.col("n").cast("bigint"),
        F.col("_q")[0].cast("double").alias("q25"),
        F.col("_q")[1].cast("double").alias("q50"),
        F.col("_q")[2].cast("double").alias("q75"),
    ).orderBy(F.asc_nulls_first("age_group"))


def top_lgas_by_crashes(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` LGA names with most raw crash rows."""
    top = top_values(tables.crashes(spark, folder), "lga_name", k, "crash_rows")
    return top.select("rank", "lga_name", F.col("crash_rows").cast("bigint")).orderBy("rank")


def normalize_crash_times(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw clock time with its normalised text and validity."""
    df = tables.crashes(spark, folder).where(F.col("time").isNotNull())
    counts = df.groupBy(F.col("time").alias("raw_time")).agg(F.count(F.lit(1)).alias("rows"))
    norm = normalize_time(F.col("raw_time"))
    return counts.select(
        "raw_time",
        norm.alias("normalised"),
        F.coalesce(clock_shape_ok(norm), F.lit(False)).alias("shape_ok"),
        valid_time(norm).alias("valid"),
        F.col("rows").cast("bigint"),
    ).orderBy("raw_time")


def decode_crash_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Year and state decoded from each raw crash id, compared with the stated values."""
    df = tables.crashes(spark, folder)
    rows = df.select(
        "crash_id",
        decode_year(F.col("crash_id")).alias("id_year"),
        decode_state(F.col("crash_id")).alias("id_state"),
        parse_year(F.col("year")).alias("_year"),
        F.upper(F.col("state")).alias("_state"),
    )
    out = rows.groupBy("crash_id", "id_year", "id_state").agg(
        F.bool_and(F.col("_year") == F.col("id_year")).alias("year_agrees"),
        F.bool_and(F.col("_state") == F.col("id_state")).alias("state_agrees"),
    )
    return out.orderBy("crash_id")


def group_median_ages(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median age per age group and overall, over the clean persons."""
    p = Star(spark, folder).persons
    groups = group_medians(p, "age", "age_group").select(
        "age_group", F.lit(False).alias("is_overall"), F.col("observed").cast("bigint"), F.col("median").cast("double").alias("median_age")
    )
    overall = p.agg(
        F.lit(None).cast("string").alias("age_group"),
        F.lit(True).alias("is_overall"),
        F.count("age").cast("bigint").alias("observed"),
        F.median("age").cast("double").alias("median_age"),
    )
    return groups.unionByName(overall).orderBy("is_overall", F.asc_nulls_first("age_group"))


def time_pattern_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count and samples of malformed normalised times in the time dimension."""
    return Q.check_pattern(Star(spark, folder).time_dimension, "time", CLOCK_PATTERN, 5)


def year_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed-fact records per decoded year, oldest first."""
    rows = Star(spark, folder).crash_rows.select(decode_year(F.col("crash_id")).alias("year"))
    return rows.groupBy("year").agg(F.count(F.lit(1)).alias("records")).orderBy("year")


def warehouse_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row: fact and driver counts, top states, busiest year and month, failed checks.

    The fact rows are reduced once to counts per (decoded year, decoded state, month), a
    table bounded by the calendar and the state codes. It is stored, and every figure but the
    distinct crash count is read off it."""
    s = Star(spark, folder)
    fact = s.crashes.groupBy("crash_id", "crash_type", "number_fatalities").agg(F.min("month").alias("month"))
    small = fact.groupBy(
        decode_year(F.col("crash_id")).alias("year"), decode_state(F.col("crash_id")).alias("state"), "month"
    ).agg(F.count(F.lit(1)).alias("n"))
    path = new_work_dir(spark, "fact-counts")
    small.write.parquet(path)
    small = spark.read.parquet(path)
    by_state = small.where(F.col("state").isNotNull()).groupBy("state").agg(F.sum("n").alias("n"))
    top3 = by_state.orderBy(F.desc("n"), "state").limit(3)
    top_states = top3.select(
        F.transform(F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("k"), F.col("state").alias("s")))), lambda x: x["s"])
    ).scalar()
    by_year = small.groupBy("year").agg(F.sum("n").alias("n"))
    best_year = by_year.select(F.max_by(F.struct("year", "n"), F.struct(F.col("n"), -F.col("year")))).scalar()
    by_month = small.where(F.col("month").between(1, 12)).groupBy("month").agg(F.sum("n").alias("n"))
    best_month = by_month.select(F.max_by(F.struct("month", "n"), F.struct(F.col("n"), -F.col("month")))).scalar()
    totals = small.select(
        F.struct(
            F.sum("n").alias("rows"),
            F.coalesce(F.sum(F.when(~F.col("year").between(C.FIRST_YEAR, C.LAST_YEAR), F.col("n"))), F.lit(0)).alias("bad_years"),
        )
    ).scalar()
    return spark.range(1).select(
        F.coalesce(totals["rows"], F.lit(0)).cast("bigint").alias("fact_rows"),
        fact.select(F.count_distinct("crash_id")).scalar().cast("bigint").alias("distinct_crashes"),
        s.driver_rows.select(F.count(F.lit(1))).scalar().cast("bigint").alias("driver_rows"),
        F.coalesce(top_states, F.array().cast("array<string>")).alias("top_states"),
        best_year["year"].cast("int").alias("busiest_year"),
        best_year["n"].cast("bigint").alias("busiest_year_rows"),
        best_month["month"].cast("int").alias("busiest_month"),
        best_month["n"].cast("bigint").alias("busiest_month_rows"),
        totals["bad_years"].cast("bigint").alias("year_violations"),
        s.time_dimension.select(F.count_if(F.col("time").isNotNull() & ~F.col("time").rlike(CLOCK_PATTERN))).scalar().cast("bigint").alias("bad_times"),
    )


PROFILED_TABLES = {
    "location_dimension": "location_id",
    "vehicle_dimension": "vehicle_id",
    "road_condition_dimension": "road_condition_id",
    "driver_dimension": "driver_id",
    "time_dimension": "crash_id",
    "population_dimension": "population_id",
    "crash_type_dimension": "crash_type_id",
    "monthly_fact": "crash_id",
}


MONTHLY_FACT_COLUMNS = [
    "crash_id", "state", "fatalities", "year", "month", "date", "monthly_crash_count", "monthly_fatality_count",
    "season", "season_id",
]


def warehouse_quality_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Quality report of eight warehouse tables (season and LGA tables are not profiled):
    row counts, NULLs, duplicate keys and rows, types, distinct counts, numeric statistics
    and top five values, in long form. The warehouse is built and stored first and the stored
    tables are profiled, so each profiling pass reads a written table instead of rebuilding it."""
    from starmart.plans.warehouse import bucketed_star, write_warehouse

    work = out_dir or new_work_dir(spark, "quality-report")
    write_warehouse(bucketed_star(spark, folder, work), work)
    reports = []
    for name, key in PROFILED_TABLES.items():
        table = spark.read.parquet(f"{work}/{name}")
        if name == "monthly_fact":
            # Stored partitioned by year, which moves that column last; restore table order.
            table = table.select(*MONTHLY_FACT_COLUMNS)
        reports.append(Q.generate_report(table, name, key))
    return Q.union_all(reports)


__all__ = [
    "warehouse_quality_report",
    "approx_age_quantiles", "approx_distinct_profile", "categorical_distribution", "co_missing_locations",
    "decode_crash_ids", "duplicate_keys", "duplicate_rows", "group_median_ages", "missing_patterns",
    "missing_sa4_by_group", "normalize_crash_times", "null_profile", "numeric_distribution",
    "referential_integrity", "table_completeness", "time_pattern_check", "top_lgas_by_crashes",
    "warehouse_summary", "year_distribution", "year_range_check",
]
