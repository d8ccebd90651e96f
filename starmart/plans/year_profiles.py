"""Quality profiles kept per stored year.

Each year's profile is computed from its own rows and stored in a folder of its own. Counts, sums and extremes
add up, and distinct values and medians are kept as sketches that merge, so a new year is profiled without
reading the old ones, and all years are summed up from their profiles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources import sinks

#: Numeric columns with figures of their own.
MEASURES = ["month", "number_fatalities", "age"]
#: A theta sketch keeps up to 2**14 hashes: it is exact below that, and rarely 2% off above.
HASHES = 14
#: Size of the quantile sketches; ranks are rarely 0.5% off.
QUANTILES = 800


def _profile(column: str) -> Column:
    """The figures of one column, all of which can be merged."""
    # adding zero turns negative zero, which some ages hold, into zero
    number = F.col(column).cast("double") + 0.0 if column in MEASURES else None
    value = F.lit(None).cast("double") if number is None else number
    return F.struct(
        F.lit(column).alias("column_name"), F.count("*").alias("row_count"), F.count_if(F.col(column).isNull()).alias("null_count"),
        F.theta_sketch_agg((F.col(column) if number is None else number).cast("string"), HASHES).alias("distinct"),
        F.min(value).alias("minimum"), F.max(value).alias("maximum"), F.sum(value).alias("total"), F.count(value).alias("values"),
        (F.lit(None).cast("binary") if number is None else F.kll_sketch_agg_double(value, QUANTILES)).alias("quantiles"))


def profile_years(tables: dict[str, DataFrame], path: str) -> None:
    """Profile every column of each table by ``year`` and store the profiles, replacing those of the same years."""
    rows = None
    for name, table in tables.items():
        figures = table.groupBy("year").agg(F.array(*[_profile(c) for c in table.columns if c != "year"]).alias("columns"))
        part = figures.select(F.lit(name).alias("table_name"), "year", F.inline("columns"))
        rows = part if rows is None else rows.unionByName(part)
    sinks.replace_partitions(rows, path, "year")


def stored_profiles(spark: SparkSession, path: str) -> DataFrame:
    """The profile of every column for each stored year, and for all years together (``year`` NULL)."""
    stored = spark.read.parquet(path)
    merged = stored.groupBy("table_name", "column_name").agg(
        F.lit(None).cast("int").alias("year"), *[F.sum(c).alias(c) for c in ("row_count", "null_count", "total", "values")],
        F.min("minimum").alias("minimum"), F.max("maximum").alias("maximum"),
        F.theta_union_agg("distinct", HASHES).alias("distinct"), F.kll_merge_agg_double("quantiles").alias("quantiles"))
    rows = stored.unionByName(merged)
    some = F.col("values") > 0
    return rows.select(
        "table_name", "column_name", F.col("year").cast("int"), "row_count", "null_count",
        F.round(F.theta_sketch_estimate("distinct")).cast("bigint").alias("distinct_values"), "minimum", "maximum",
        F.when(some, F.col("total") / F.col("values")).alias("mean"),
        F.when(some, F.kll_sketch_get_quantile_double("quantiles", F.lit(0.5))).alias("median"),
    ).orderBy("table_name", "column_name", F.asc_nulls_last("year"))
