"""Writers: tables, repairs with snapshots, basket exports, quality results, the star."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: How CSV is written and read: quotes inside a value are doubled, backslashes are plain, white space is kept,
#: a line ends with a newline only, NULL is nothing and empty text is a pair of quotes.
CSV = {"header": "true", "escape": '"', "lineSep": "\n", "nullValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_table(df: DataFrame, path: str, fmt: str = "parquet", skip_empty: bool = False, partition_by: list[str] | None = None) -> bool:
    """Overwrite a table at ``path``; CSV gets a header and is compressed with gzip. With ``skip_empty`` an empty table
    is not written. Returns whether it was written."""
    if skip_empty and df.limit(1).count() == 0:
        return False
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.options(**CSV).option("emptyValue", '""').csv(path, compression="gzip")
    else:
        writer.format(fmt).save(path)
    return True


def replace_partitions(df: DataFrame, path: str, by: str) -> None:
    """Replace the partitions of a stored table that ``df`` has rows for; the files of others stay.

    Each is replaced as a whole, so writing the same rows again changes nothing."""
    df.hint("rebalance", by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(path)


def repair_table(spark: SparkSession, path: str, fn: Callable[[DataFrame], DataFrame], backup_path: str, fmt: str = "parquet") -> DataFrame:
    """Keep the prior version of a table as a snapshot, then replace the table with ``fn``
    applied to the snapshot. Reading the snapshot (not the target) makes the overwrite safe."""
    spark.read.format(fmt).load(path).write.mode("overwrite").format(fmt).save(backup_path)
    snapshot = spark.read.format(fmt).load(backup_path)
    fn(snapshot).write.mode("overwrite").format(fmt).save(path)
    return spark.read.format(fmt).load(path)


def write_transactions(df: DataFrame, path: str, fmt: str = "parquet", items_col: str = "items") -> DataFrame:
    """Export baskets with their crash id; CSV cannot hold arrays, so there the list is JSON."""
    if fmt == "csv":
        df.withColumn(items_col, F.to_json(items_col)).write.mode("overwrite").option("header", "true").csv(path)
        return df.sparkSession.read.option("header", "true").csv(path)
    df.write.mode("overwrite").format(fmt).save(path)
    return df.sparkSession.read.format(fmt).load(path)


def write_quality_results(results: dict[str, DataFrame], path: str) -> dict[str, str]:
    """Persist each named check result under ``path/<name>``."""
    out = {}
    for name, df in results.items():
        target = f"{path.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(target)
        out[name] = target
    return out


def register_star(spark: SparkSession, fact: DataFrame, fact_name: str, fact_path: str, dims: dict[str, DataFrame]) -> DataFrame:
    """Store the typed fact as parquet at ``fact_path`` and register it, and every dimension,
    as a view under its name, replacing earlier registrations, so the star can be queried in
    SQL. Only views are replaced; no existing catalogue table or its files are touched."""
    fact.write.mode("overwrite").parquet(fact_path)
    stored = spark.read.parquet(fact_path)
    stored.createOrReplaceTempView(fact_name)
    for name, df in dims.items():
        df.createOrReplaceTempView(name)
    return stored
