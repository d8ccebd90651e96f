"""Association-mining jobs: export baskets from the warehouse, mine itemsets and rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import mining as M
from starmart.plans.warehouse import bucketed_star
from starmart.session import new_work_dir
from starmart.sources import sinks, tables


def export_baskets(star: Star, path: str, per_location_row: bool = True) -> DataFrame:
    """Write the baskets. With ``per_location_row`` a crash with several location rows gives a
    basket per row; otherwise per distinct state of the crash, so location rows that differ
    only in area names do not repeat a basket."""
    locations = star.location_dimension
    if not per_location_row:
        locations = locations.select("location_id", "state").distinct()
    baskets = M.transactions(star.driver_dimension, star.vehicle_dimension, locations)
    return sinks.write_transactions(baskets, path)


def build_transactions(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """One basket of vehicle, age group, gender and state items per person row, exported."""
    work = out_dir or new_work_dir(spark, "baskets")
    return export_baskets(bucketed_star(spark, folder, work), f"{work}/baskets")


def _rules(baskets: DataFrame, support, keep_counts: bool = False) -> tuple[DataFrame, int]:
    n = baskets.count()
    sets = M.frequent_itemsets(baskets, support, n=n)
    return M.association_rules(sets, n, 1.0, keep_counts), n


def mine_association_rules(spark: SparkSession, folder: str, out_dir: str | None = None, support=0.2) -> DataFrame:
    """Baskets from the warehouse (one per person row and vehicle row of its crash, with the
    crash's state), exported; rules of lift at least 1 from itemsets at the given support; the
    ten best rules are written as a report beside them."""
    work = out_dir or new_work_dir(spark, "mining")
    baskets = export_baskets(bucketed_star(spark, folder, work), f"{work}/baskets", per_location_row=False)
    rules, n = _rules(baskets, support, keep_counts=True)
    rules.write.mode("overwrite").parquet(f"{work}/rules")
    stored = spark.read.parquet(f"{work}/rules")
    M.top_rules(stored, n, 10).write.mode("overwrite").parquet(f"{work}/top_rules")
    return stored.drop("f_s", "f_a", "f_c")


def frequent_itemsets(spark: SparkSession, folder: str, support=0.2) -> DataFrame:
    """Item sets in at least ``support`` of the exported baskets."""
    return M.frequent_itemsets(tables.baskets(spark, folder), support).orderBy("items")


def association_rules(spark: SparkSession, folder: str, support=0.2) -> DataFrame:
    """Every rule with lift at least 1 from itemsets of at least ``support``."""
    return _rules(tables.baskets(spark, folder), support)[0].orderBy("antecedents", "consequents")


def association_rules_low_support(spark: SparkSession, folder: str) -> DataFrame:
    """The same at support 0.02, where multi-item consequents matter."""
    return association_rules(spark, folder, 0.02)


def top_rules(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` rules of highest lift at support 0.2."""
    return M.top_rules(*_rules(tables.baskets(spark, folder), 0.2, keep_counts=True), k)


def one_hot_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """The exported baskets as a sparse item matrix: the numbers of the items in each basket, as
    ``basket_item_numbers`` gives them."""
    baskets = tables.baskets(spark, folder)
    return M.one_hot(baskets, M.item_numbers(baskets), "basket_id", keep=["crash_id"])


def basket_item_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Every item of the exported baskets with its number, in sorted order from 1: the columns of
    the item matrix by name."""
    return M.item_numbers(tables.baskets(spark, folder)).select("item_id", "item")
