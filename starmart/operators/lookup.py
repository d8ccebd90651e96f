"""Theta-join lookups re-expressed as equi-joins.

"Which lookup row does this label contain?" is answered by exploding every substring of
the longer side (up to the longest string on the shorter side, taken as a scalar subquery)
and equi-joining on it. That keeps the join distributed and hash-partitioned, with no
nested-loop or cartesian step, and it is exact: ``a`` contains ``b`` if and only if ``b``
is one of the substrings of ``a``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import strip


def substrings(text: Column, max_len: Column | None = None) -> Column:
    """Distinct substrings of ``text`` (the empty string included), at most ``max_len`` long.

    ``max_len`` must be a plain column or literal (evaluate a scalar subquery into a column
    first, since higher-order functions cannot hold subqueries).
    """
    n = F.coalesce(F.length(text), F.lit(0))
    cap = n if max_len is None else F.least(n, F.coalesce(max_len, F.lit(0)))
    starts = F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
    nested = F.transform(
        starts,
        lambda i: F.when(
            F.least(cap, n - i + 1) >= 1,
            F.transform(F.sequence(F.lit(1), F.least(cap, n - i + 1)), lambda k: F.substring(text, i, k)),
        ).otherwise(F.array().cast("array<string>")),
    )
    return F.array_distinct(F.concat(F.array(F.lit("")), F.flatten(nested)))


def _longest(df: DataFrame, column: str) -> Column:
    return df.select(F.max(F.length(column))).scalar()


def match_contains(
    names: DataFrame,
    name_col: str,
    lookup: DataFrame,
    lookup_col: str,
    value_col: str,
    order_col: str,
    exact_first: bool = True,
    out_col: str | None = None,
) -> DataFrame:
    """For each row of ``names``, the value of the first lookup row (by ``order_col``) whose
    ``lookup_col`` contains the name as literal, case-sensitive text. With ``exact_first`` an
    equal lookup name wins over an earlier containing one. Names with no match keep NULL.
    """
    out_col = out_col or value_col
    capped = lookup.select(
        F.col(lookup_col).alias("_lname"),
        F.col(value_col).alias("_value"),
        F.col(order_col).alias("_order"),
        _longest(names, name_col).alias("_cap"),
    )
    subs = capped.select("_lname", "_value", "_order", F.explode(substrings(F.col("_lname"), F.col("_cap"))).alias("_sub"))
    keys = names.select(F.col(name_col).alias("_name")).distinct()
    pairs = keys.join(subs, keys["_name"] == subs["_sub"])
    tier = F.when(F.col("_lname") == F.col("_name"), 0).otherwise(1) if exact_first else F.lit(0)
    best = pairs.groupBy("_name").agg(
        F.min_by("_value", F.struct(tier.alias("t"), F.col("_order").alias("o"))).alias(out_col)
    )
    return names.join(best, names[name_col].eqNullSafe(best["_name"]) & names[name_col].isNotNull(), "left").drop("_name")


def match_label(
    labels: DataFrame,
    label_col: str,
    lookup: DataFrame,
    area_col: str,
    category_col: str,
    state_col: str,
    value_col: str,
    order_col: str,
    exact_first: bool = True,
    out_col: str | None = None,
) -> DataFrame:
    """For each label, one lookup value: the row whose area equals the label; else the first
    (by ``order_col``) whose area the label contains; else the last whose category and state
    both occur in the label; else NULL. With ``exact_first=False`` equality is not preferred.
    """
    out_col = out_col or value_col
    keys = labels.select(F.col(label_col).alias("_label")).distinct().filter(F.col("_label").isNotNull())
    longest = lookup.select(F.greatest(F.max(F.length(area_col)), F.max(F.length(category_col)))).scalar()
    capped = keys.select("_label", longest.alias("_cap"))
    subs = capped.select("_label", F.explode(substrings(F.col("_label"), F.col("_cap"))).alias("_sub"))
    look = lookup.select(
        F.col(area_col).alias("_area"),
        F.col(category_col).alias("_category"),
        F.col(state_col).alias("_state"),
        F.col(value_col).alias("_value"),
        F.col(order_col).cast("bigint").alias("_order"),
    )
    by_area = subs.join(look, subs["_sub"] == look["_area"]).select(
        "_label",
        "_value",
        (F.when(F.col("_area") == F.col("_label"), 0).otherwise(1) if exact_first else F.lit(1)).alias("t"),
        F.col("_order").alias("o"),
    )
    by_parts = (
        subs.join(look, subs["_sub"] == look["_category"])
        .filter(F.col("_label").contains(F.col("_state")))
        .select("_label", "_value", F.lit(2).alias("t"), (-F.col("_order")).alias("o"))
    )
    cands = by_area.unionByName(by_parts)
    best = cands.groupBy("_label").agg(F.min_by("_value", F.struct("t", "o")).alias(out_col))
    return labels.join(best, labels[label_col] == best["_label"], "left").drop("_label")


def match_spelling(names: DataFrame, name: str, lookup: DataFrame, lookup_name: str, values: list[str]) -> DataFrame:
    """Every name with ``matches``, the number of lookup rows that spell it alike, and the ``values`` of that
    row if there is just one, else NULL.

    Spellings are alike when they are equal without outer white space and in lower case. The lookup is
    aggregated by spelling before it is joined, so no name is multiplied.
    """
    def key(c: str) -> Column:
        return F.lower(strip(c)).alias("_key")

    rows = lookup.select(key(lookup_name), F.struct(*values).alias("_row"))
    known = rows.groupBy("_key").agg(F.count("*").alias("matches"), F.min("_row").alias("_row"))
    found = names.withColumn("_key", key(name)).join(known, "_key", "left")
    single = F.when(F.col("matches") == 1, F.col("_row"))
    return found.select(*names.columns, F.coalesce("matches", F.lit(0)).alias("matches"), *[single[v].alias(v) for v in values])
