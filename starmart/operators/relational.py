"""Relational building blocks: joins, aggregates, keys, ordering and set operations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.measures import per_100
from starmart.session import new_work_dir


# ---------------------------------------------------------------- joins

def attach_child_count(parent: DataFrame, child: DataFrame, key: str, name: str, counted: str | None = None) -> DataFrame:
    """Number of child rows (non-NULL ``counted`` values) per parent key, 0 when none."""
    agg = F.count(counted) if counted else F.count(F.lit(1))
    counts = child.groupBy(key).agg(agg.alias(name))
    return parent.join(counts, key, "left").withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("bigint"))


# ---------------------------------------------------------------- aggregates


def period_totals(df: DataFrame, keys: list[str], measure: str, count_name: str, sum_name: str) -> DataFrame:
    """Rows and summed measure (NULLs as 0) per period."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        F.coalesce(F.sum(measure), F.lit(0)).cast("bigint").alias(sum_name),
    )


def rate_by(df: DataFrame, keys: list, measure: str = "number_fatalities") -> DataFrame:
    """The standard measures per group: rows, summed measure and deaths per 100 rows."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_crashes"),
        F.sum(measure).cast("bigint").alias("total_fatalities"),
    ).withColumn("fatality_rate_per_100", per_100(F.col("total_fatalities"), F.col("total_crashes")))


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequency of each non-NULL value."""
    return df.where(F.col(col).isNotNull()).groupBy(col).count()


# ---------------------------------------------------------------- keys and windows

def surrogate_key(df: DataFrame, name: str, order_by: list, work_dir: str | None = None) -> DataFrame:
    """Consecutive ids 1..N in the given order, with no global window over a large input.

    Rows are range-partitioned and sorted on the order, and written once below the checkpoint folder. A
    row's id is its position in its Parquet file, which the reader supplies, plus the number of rows in
    the files before it. The files stay as they are, so a recomputation can't move a row.
    """
    spark = df.sparkSession
    path = f"{work_dir or new_work_dir(spark, 'keys')}/{name}"
    orders = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]
    df.repartitionByRange(*orders).sortWithinPartitions(*orders).write.parquet(path)
    rows = spark.read.schema(df.schema).parquet(path).select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    # A file name starts with the number of the partition that wrote it, then of the file within it.
    before = Window.orderBy(F.regexp_extract("_file", r"^part-(\d+)", 1).cast("int"), F.regexp_extract("_file", r"-c(\d+)", 1).cast("int")).rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("_file").agg(F.count("*").alias("_n"))
    offsets = sizes.select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per file.
    keyed = rows.join(F.broadcast(offsets), "_file")
    return keyed.select((F.col("_offset") + F.col("_row") + 1).cast("bigint").alias(name), *[F.col(c) for c in df.columns])


def first_per_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """The first row per key in the given order, as an aggregate (``min_by``), so a hot key
    is combined map-side instead of sorted in one task."""
    rest = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.min_by(F.struct(*rest), F.struct(*[F.col(c) for c in order_by])).alias("_row")
    )
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])


# ---------------------------------------------------------------- order, limits, sets


def top_values(df: DataFrame, col: str, k: int, count_name: str = "count") -> DataFrame:
    """The ``k`` most frequent non-NULL values, ties by value; with their rank."""
    counts = value_counts(df, col).withColumnRenamed("count", count_name)
    top = counts.orderBy(F.desc(count_name), F.asc(col)).limit(k)
    # At most k rows.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc(count_name), F.asc(col))).cast("int"))


def flags_to_rows(df: DataFrame, flags: list[tuple[str, str]], label: str, yes: str = "Yes") -> DataFrame:
    """One output row per (row, flag that is exactly ``yes``), labelled; the same as a
    ``UNION ALL`` of one filtered branch per flag, in a single pass."""
    hits = F.array_compact(F.array(*[F.when(F.col(c) == yes, F.lit(name)) for name, c in flags]))
    return df.withColumn(label, F.explode(hits))


def project(df: DataFrame, mapping: dict[str, str] | list[str]) -> DataFrame:
    """Select, rename and reorder in one step: a list keeps those columns in that order, a
    dict maps source column to output name."""
    if isinstance(mapping, dict):
        return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])
    return df.select(*mapping)
