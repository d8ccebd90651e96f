"""Crash and fatality totals per year-month, maintained while extract files arrive.

The stream keeps only clean rows, drops rows that repeat an earlier
``(crash_id, state, number_fatalities, year, month)`` (state kept in the state store, so
repeats are dropped across batches and restarts), and aggregates per year-month in
complete mode. Each micro-batch overwrites the totals table, which is idempotent, and the
checkpoint records progress, so a restart resumes without loss or double counting. Late
rows for earlier months simply update those months: there is no watermark, because a
watermark would drop them.

The de-duplication state grows with the number of distinct crash keys; on large inputs use
the RocksDB state store (``rocksdb=True``), which keeps it on local disk with checkpointed
changelogs instead of the JVM heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart import constants as C
from starmart.functions.calendar import valid_month
from starmart.functions.text import in_year_window, parse_year

DEDUP_KEY = ["crash_id", "state", "number_fatalities", "year", "month"]


def monthly_totals_stream(stream: DataFrame, first: int = C.FIRST_YEAR, last: int = C.LAST_YEAR) -> DataFrame:
    """The streaming aggregation over a stream of raw crash-extract rows."""
    clean = stream.filter(in_year_window(F.col("year"), first, last)).select(
        "crash_id",
        "state",
        F.when(F.col("number_fatalities") != -9, F.col("number_fatalities")).cast("int").alias("number_fatalities"),
        parse_year(F.col("year")).cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
    ).filter(valid_month("month"))
    unique = clean.dropDuplicates(DEDUP_KEY)
    return unique.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("crashes"),
        F.sum("number_fatalities").alias("fatalities"),
    )


def run_monthly_totals(
    spark: SparkSession,
    source_path: str,
    checkpoint_path: str,
    output_path: str,
    schema: StructType | None = None,
    max_files_per_trigger: int | None = None,
    rocksdb: bool = False,
    max_bytes_per_trigger: int = 4 << 30,
) -> None:
    """Process every file now present under ``source_path`` and stop; call again after
    more files arrive. Progress lives in ``checkpoint_path``; totals in ``output_path``.

    A batch takes files up to ``max_bytes_per_trigger``, so many small files don't make many batches,
    or up to ``max_files_per_trigger`` files if that is given."""
    if rocksdb:
        spark.conf.set(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    if schema is None:
        schema = spark.read.parquet(source_path).schema
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", max_bytes_per_trigger)
    stream = spark.readStream.schema(schema).option(*limit).parquet(source_path)
    totals = monthly_totals_stream(stream)

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        out = batch.select(
            F.col("year").cast("int"),
            F.col("month").cast("int"),
            F.col("crashes").cast("bigint"),
            F.coalesce(F.col("fatalities"), F.lit(0)).cast("bigint").alias("fatalities"),
        )
        out.write.mode("overwrite").parquet(output_path)

    query = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_totals(spark: SparkSession, output_path: str) -> DataFrame:
    return spark.read.parquet(output_path).orderBy("year", "month")
