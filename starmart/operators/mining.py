"""Association mining over item baskets.

Frequent itemsets come from Spark ML's distributed FP-Growth, asked for a support a hair
below the threshold and then filtered on exact integer counts (FP-Growth derives its
minimum count from a floating-point product). Rules are derived in DataFrames: every
frequent itemset of two or more items is split by bit masks into antecedent and consequent
and joined back to the itemsets for their counts, so multi-item consequents are included
(Spark's built-in rule generator emits single-item consequents only).
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart import constants as C
from starmart.functions.measures import priority_label, to_items
from starmart.operators.relational import surrogate_key
from starmart.session import new_work_dir
from starmart.sources.sinks import write_table


def basket_items(items: Column) -> Column:
    """A basket's distinct non-NULL items; a NULL list is an empty basket."""
    return F.array_distinct(F.array_compact(F.coalesce(items, F.array().cast("array<string>"))))


def transactions(drivers: DataFrame, vehicles: DataFrame, locations: DataFrame, truthy: list[str] = C.TRUTHY_FLAGS) -> DataFrame:
    """One basket per person row and vehicle row of its crash, with the crash's location
    state if any: items ``vehicle=``, ``driver_age=``, ``gender=``, ``state=`` in that order,
    leaving out items whose value is NULL."""
    v = vehicles.select(F.col("vehicle_id").alias("crash_id"), priority_label(truthy=truthy).alias("_vehicle"))
    loc = locations.select(F.col("location_id").alias("crash_id"), F.col("state").alias("_state"))
    joined = drivers.join(v, "crash_id").join(loc, "crash_id", "left")
    items = to_items([
        ("vehicle", F.col("_vehicle")),
        ("driver_age", F.col("age_group")),
        ("gender", F.col("gender")),
        ("state", F.col("_state")),
    ])
    return joined.select("driver_id", "crash_id", items.alias("items"))


def item_numbers(baskets: DataFrame, items_col: str = "items") -> DataFrame:
    """Every distinct item with its number in sorted order, from 1."""
    found = baskets.select(F.explode(basket_items(F.col(items_col))).alias("item")).distinct()
    return surrogate_key(found, "item_id", ["item"])


def one_hot(baskets: DataFrame, numbers: DataFrame, key: str, items_col: str = "items", keep: list[str] = ()) -> DataFrame:
    """The item matrix in sparse form: per basket the ascending ``item_ids`` it holds.

    ``numbers`` comes from :func:`item_numbers`; ``key`` tells baskets apart. A dense row would
    have one column per item, of which a basket fills a handful."""
    cells = baskets.select(key, F.explode(basket_items(F.col(items_col))).alias("item")).join(numbers, "item")
    rows = cells.groupBy(key).agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    empty = F.array().cast("array<bigint>")
    return baskets.join(rows, key, "left").select(key, *keep, F.coalesce("item_ids", empty).alias("item_ids"))


def _wide(count: Column) -> Column:
    """A count as a decimal, so that products of billions don't overflow."""
    return count.cast("decimal(19,0)")


def _fraction(x) -> Fraction:
    return x if isinstance(x, Fraction) else Fraction(str(x)).limit_denominator(10**9)


def frequent_itemsets(baskets: DataFrame, min_support=0.2, items_col: str = "items", n: int | None = None) -> DataFrame:
    """Item sets contained in at least ``min_support * n`` baskets, exactly.

    Returns ``items`` (sorted ascending), ``freq`` and ``support``."""
    from pyspark.ml.fpm import FPGrowth

    s = _fraction(min_support)
    data = baskets.select(basket_items(F.col(items_col)).alias("items"))
    if n is None:
        n = data.count()
    schema = "items array<string>, freq bigint, support double"
    if n == 0:
        return baskets.sparkSession.createDataFrame([], schema)
    min_count = max(1, math.ceil(n * s))
    if min_count > n:
        return baskets.sparkSession.createDataFrame([], schema)
    fp_support = min(1.0, max((min_count - 0.5) / n, 1e-12))
    # FP-Growth mines with as many partitions as it is told; its input is spread over as many.
    parts = max(int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    data = data.repartition(parts)
    model = FPGrowth(itemsCol="items", minSupport=fp_support, minConfidence=1.0, numPartitions=parts).fit(data)
    sets = model.freqItemsets.where(_wide(F.col("freq")) * s.denominator >= _wide(F.lit(n)) * s.numerator)
    return sets.select(
        F.array_sort(F.col("items")).alias("items"),
        F.col("freq").cast("bigint").alias("freq"),
        (F.col("freq") / F.lit(n)).alias("support"),
    )


def association_rules(itemsets: DataFrame, n: int, min_lift=1.0, keep_counts: bool = False) -> DataFrame:
    """Every split of a frequent itemset S into non-empty A and C, with
    support = f(S)/n, confidence = f(S)/f(A), lift = n f(S) / (f(A) f(C)); kept when the lift,
    compared exactly in integers, is at least ``min_lift``. No confidence floor."""
    lift_floor = _fraction(min_lift)
    multi = itemsets.where(F.size("items") >= 2).select(F.col("items").alias("_s"), F.col("freq").alias("f_s"))
    masks = multi.select("_s", "f_s", F.explode(F.sequence(F.lit(1), F.pow(F.lit(2), F.size("_s")).cast("int") - 2)).alias("_mask"))
    split = masks.select(
        "f_s",
        F.filter("_s", lambda x, i: F.getbit(F.col("_mask"), i) == 1).alias("antecedents"),
        F.filter("_s", lambda x, i: F.getbit(F.col("_mask"), i) == 0).alias("consequents"),
    )
    fa = itemsets.select(F.col("items").alias("antecedents"), F.col("freq").alias("f_a"))
    fc = itemsets.select(F.col("items").alias("consequents"), F.col("freq").alias("f_c"))
    joined = split.join(fa, "antecedents").join(fc, "consequents")
    keep = _wide(F.lit(n)) * _wide(F.col("f_s")) * lift_floor.denominator >= _wide(F.col("f_a")) * _wide(F.col("f_c")) * lift_floor.numerator
    rules = joined.where(keep).select(
        "antecedents",
        "consequents",
        (F.col("f_s") / F.lit(n)).alias("support"),
        (F.col("f_s") / F.col("f_a")).alias("confidence"),
        ((_wide(F.lit(n)) * _wide(F.col("f_s"))).cast("double") / (_wide(F.col("f_a")) * _wide(F.col("f_c"))).cast("double")).alias("lift"),
        "f_s",
        "f_a",
        "f_c",
    )
    return rules if keep_counts else rules.drop("f_s", "f_a", "f_c")


def top_rules(rules: DataFrame, n: int, k: int = 10) -> DataFrame:
    """The ``k`` rules of highest lift, ties by antecedents then consequents, ranked 1..k.

    ``rules`` carry their counts over ``n`` baskets. Lifts are compared as exact fractions, by long
    division: the whole part, then twice 17 decimal places of what is left."""
    below = _wide(F.col("f_a")) * _wide(F.col("f_c"))
    digits, left = [], _wide(F.lit(n)) * _wide(F.col("f_s"))
    for _ in range(3):
        digits.append((left - left % below) / below)
        left = (left % below).cast("decimal(20,0)") * F.lit(10**17).cast("decimal(18,0)")
    order = [*[F.desc(f"_digits{i}") for i in range(3)], F.asc("antecedents"), F.asc("consequents")]
    top = rules.select("*", *[d.alias(f"_digits{i}") for i, d in enumerate(digits)]).orderBy(*order).limit(k)
    # At most k rows.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "antecedents", "consequents", "support", "confidence", "lift")


def raising_patterns(baskets: DataFrame, flag: str, min_support=0.01, items_col: str = "items") -> DataFrame:
    """Item sets that raise the share of flagged baskets above that of each of their proper subsets,
    the empty set (all baskets) included, and lie in at least ``min_support`` of the baskets.

    Returns ``items`` (sorted ascending), ``n`` and ``flagged`` (baskets holding them all), ``share``
    of flagged ones and its ``lift`` over that of all baskets.

    A set with an above-average share that lies in a part of all baskets lies in at least the same
    part of the flagged ones, and so do its subsets. So both counts come from itemsets frequent in
    their own kind of basket, and what is compared afterwards grows with the number of frequent
    sets, not with the baskets. Without flagged baskets there is no pattern."""
    data = baskets.select(basket_items(F.col(items_col)).alias("items"), F.coalesce(flag, F.lit(False)).alias("hit"))
    # read by several passes of the mining below
    path = new_work_dir(baskets.sparkSession, "baskets")
    write_table(data, path)
    data = baskets.sparkSession.read.parquet(path)
    n, hits = data.agg(F.count("*"), F.count_if("hit")).first()
    every = frequent_itemsets(data, min_support, n=n).select("items", F.col("freq").alias("n"))
    hit = frequent_itemsets(data.where("hit"), min_support, n=hits).select("items", F.col("freq").alias("flagged"))
    sets = every.join(hit, "items").where(_wide(F.col("flagged")) * _wide(F.lit(n)) > _wide(F.col("n")) * _wide(F.lit(hits)))
    # mined once, read twice below
    path = new_work_dir(baskets.sparkSession, "frequent-sets")
    write_table(sets, path)
    sets = baskets.sparkSession.read.parquet(path)

    masks = sets.where(F.size("items") >= 2).select("*", F.explode(F.sequence(F.lit(1), F.pow(F.lit(2), F.size("items")).cast("int") - 2)).alias("_mask"))
    parts = masks.select("items", "n", "flagged", F.filter("items", lambda x, i: F.getbit(F.col("_mask"), i) == 1).alias("part"))
    smaller = sets.select(F.col("items").alias("part"), F.col("n").alias("part_n"), F.col("flagged").alias("part_flagged"))
    matched = parts.join(smaller, "part").where(_wide(F.col("part_flagged")) * _wide(F.col("n")) >= _wide(F.col("flagged")) * _wide(F.col("part_n")))
    share = F.col("flagged") / F.col("n")
    return sets.join(matched.select("items"), "items", "left_anti").select(
        "items", "n", "flagged", share.alias("share"), (share / F.lit(hits / n if hits else 1.0)).alias("lift"))
