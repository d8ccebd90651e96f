"""Cleaning operators: sentinels, numeric coercion, ranges, placeholders, imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart import constants as C


def group_medians(df: DataFrame, value: str, group: str) -> DataFrame:
    """Exact median (mean of the two middle values for an even count) per group, NULLs
    ignored, with the count of observed values."""
    return df.groupBy(group).agg(F.count(value).alias("observed"), F.median(value).alias("median"))


def impute_group_median(
    df: DataFrame,
    value: str = "age",
    group: str = "age_group",
    unknown: list[str] = C.UNKNOWN_LABELS,
) -> DataFrame:
    """Fill missing values from group medians in two passes.

    Pass 1: a NULL value takes the exact median of its group, or the overall median when the
    group is NULL or one of ``unknown``. Pass 2: values still NULL (their group had none)
    take the median of all values after pass 1. Observed values never change.

    Everything is derived from one small aggregate, rows per (group, value): exact medians
    are frequency-weighted percentiles over it, and the pass-2 median is taken over observed
    values plus each group's imputed value weighted by its missing count. The resulting fill
    table has one row per group label (a category vocabulary) and is broadcast.
    """
    counts = df.groupBy(F.col(group).alias("_g"), F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    usable = F.col("_g").isNotNull() & ~F.col("_g").isin(list(unknown))
    # Windows over the (group, value) table, bounded by groups times distinct values.
    stats = counts.select(
        "_g", "_v", "_n",
        F.percentile("_v", 0.5, F.col("_n")).over(Window.partitionBy("_g")).alias("_gm"),
        F.percentile("_v", 0.5, F.col("_n")).over(Window.partitionBy()).alias("_om"),
    )
    missing = stats.where(F.col("_v").isNull()).select(
        "_g", "_n", F.when(usable, F.col("_gm")).otherwise(F.col("_om")).alias("_fill1")
    )
    after_values = stats.where(F.col("_v").isNotNull()).select(F.col("_v").alias("_x"), "_n").unionByName(
        missing.where(F.col("_fill1").isNotNull()).select(F.col("_fill1").alias("_x"), "_n")
    )
    after = after_values.select(F.percentile("_x", 0.5, F.col("_n")).over(Window.partitionBy()).alias("_after")).limit(1)
    fill_table = _attach_constant(missing, after, "_after").select(
        "_g", F.coalesce(F.col("_fill1"), F.col("_after")).alias("_fill")
    )
    joined = df.join(F.broadcast(fill_table), df[group].eqNullSafe(fill_table["_g"]), "left")
    dtype = df.schema[value].dataType
    filled = F.coalesce(F.col(value), F.col("_fill").cast(dtype)).alias(value)
    return joined.select(*[filled if c == value else df[c] for c in df.columns])


def _attach_constant(df: DataFrame, one_row: DataFrame, column: str) -> DataFrame:
    """Add the single value of a one-row frame to every row, as a window over the union
    (both sides are small aggregates)."""
    tagged = df.withColumn(column, F.lit(None).cast("double")).withColumn("_side", F.lit(0))
    extra = one_row.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema.fields], F.col(column).cast("double"), F.lit(1).alias("_side"))
    both = tagged.unionByName(extra)
    spread = both.withColumn(column, F.max(column).over(Window.partitionBy()))
    return spread.where(F.col("_side") == 0).drop("_side")


def canonical_date(df: DataFrame, column: str = "date", fmt: str = "yyyy-MM-dd") -> DataFrame:
    """If the column exists, rewrite it as ``YYYY-MM-DD`` text (unparseable text becomes NULL)."""
    if column not in df.columns:
        return df
    c = F.col(column)
    parsed = c.cast("date") if df.schema[column].dataType.typeName() in ("date", "timestamp", "timestamp_ntz") else F.try_to_date(c.cast("string"))
    return df.withColumn(column, F.date_format(parsed, fmt))
