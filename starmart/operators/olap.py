"""Cube navigation over a measure table: slice, dice, roll-up, drill-down and cube.

Every function aggregates with the standard measures (rows, summed measure, deaths per
100 rows recomputed per group, never averaged). Grouping sets run as one Expand plus a
partially aggregated shuffle, so a hot member is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import per_100
from starmart.operators.relational import rate_by


def _measures(measure: str) -> list[Column]:
    return [F.count(F.lit(1)).alias("total_crashes"), F.sum(measure).cast("bigint").alias("total_fatalities")]


def _with_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("fatality_rate_per_100", per_100(F.col("total_fatalities"), F.col("total_crashes")))


def slice_(df: DataFrame, dim: str, value, by: list[str], measure: str = "fatalities") -> DataFrame:
    """Fix one dimension member and show measures by ``by``."""
    return rate_by(df.filter(F.col(dim) == value), by, measure)


def dice(df: DataFrame, members: dict[str, list], by: list[str], measure: str = "fatalities") -> DataFrame:
    """Restrict several dimensions to member sets (a list, or a ``(lo, hi)`` tuple for a range)."""
    cond = F.lit(True)
    for dim, vals in members.items():
        cond = cond & (F.col(dim).between(*vals) if isinstance(vals, tuple) else F.col(dim).isin(list(vals)))
    return rate_by(df.filter(cond), by, measure)


def roll_up(df: DataFrame, hierarchy: list[str], measure: str = "fatalities") -> DataFrame:
    """Subtotals up a hierarchy (finest first in the output as level 0, grand total last)."""
    if not hierarchy:
        raise ValueError("a hierarchy needs at least one level")
    gid = F.grouping_id(*hierarchy)
    agg = df.rollup(*hierarchy).agg(*_measures(measure), gid.alias("_gid"))
    # grouping_id of the level that drops the last k columns is 2^k - 1.
    level = F.log2(F.col("_gid") + 1).cast("int")
    out = agg.select(level.alias("level"), *hierarchy, "total_crashes", "total_fatalities")
    return _with_rate(out)


def drill_down(df: DataFrame, path: dict[str, object], next_level: str, measure: str = "fatalities") -> DataFrame:
    """Break the member fixed by ``path`` down by the next level of its hierarchy."""
    cond = F.lit(True)
    for dim, value in path.items():
        cond = cond & (F.col(dim) == value)
    return rate_by(df.filter(cond), [next_level], measure)


def cube(df: DataFrame, dims: list[str], measure: str = "fatalities", mask_name: str = "grouping_mask") -> DataFrame:
    """Measures for every subset of ``dims``; the mask has a bit set per dropped dimension,
    the first dimension being the highest bit."""
    agg = df.cube(*dims).agg(*_measures(measure), F.grouping_id(*dims).cast("int").alias(mask_name))
    return _with_rate(agg.select(mask_name, *dims, "total_crashes", "total_fatalities"))
