"""Warehouse jobs: ingest the extracts, build and write the dimensions and facts, and
register the star for SQL.

Query functions take ``(spark, folder)`` where ``folder`` holds the input tables; the jobs
that write do so in a fresh folder below the session's checkpoint folder (see
:mod:`starmart.session`), or in ``out_dir`` when given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import constants as C
from starmart.operators import olap
from starmart.operators.quality import check_contract, completeness, missing_rows, referential_integrity, union_all
from starmart.plans.star import Star, clean_crashes, clean_persons
from starmart.session import new_work_dir
from starmart.sources import extracts, sinks, tables


# ---------------------------------------------------------------- ingest

def ingest_crash_extract(spark: SparkSession, csv_path: str, out_path: str, skip_rows: int = 4, multiline: bool = True) -> DataFrame:
    """Read preamble CSV crash extracts, keep crashes dated 2001-2023 with ``-9`` counts as
    NULL and exact repeats collapsed, write them as a table and return the written table.

    Files may have their columns in any order and lack involvement columns, which are NULL then; a file
    that lacks another column is refused. Turn ``multiline`` off for large files without line breaks
    in their values, so that each is split among tasks."""
    raw = extracts.read_extract(spark, csv_path, C.CRASH_TYPES, key="crash_id", skip_rows=skip_rows, columns=C.CRASH_COLUMNS,
                                optional=[flag for flag, _ in C.VEHICLE_PRIORITY], multiline=multiline)
    sinks.write_table(clean_crashes(raw), out_path)
    return spark.read.parquet(out_path)


def ingest_fatality_extract(spark: SparkSession, csv_path: str, crashes: DataFrame, out_path: str, skip_rows: int = 4, multiline: bool = True) -> DataFrame:
    """Read the preamble CSV person extract, keep 2001-2023 persons of clean crashes
    (repeats kept, ``-9`` ages NULL), write them as a table and return it."""
    raw = extracts.read_extract(spark, csv_path, C.PERSON_TYPES, key="crash_id", skip_rows=skip_rows, columns=C.PERSON_COLUMNS, multiline=multiline)
    sinks.write_table(clean_persons(raw, crashes), out_path)
    return spark.read.parquet(out_path)


# ---------------------------------------------------------------- dimensions as queries

def location_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Per-crash location rows (state, remoteness, SA4, LGA), missing names shown as Unknown."""
    return Star(spark, folder).location_dimension


def vehicle_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Per-crash bus, heavy rigid truck and articulated truck involvement flags."""
    return Star(spark, folder).vehicle_dimension


def road_condition_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Per-crash speed limit text and national road type."""
    return Star(spark, folder).road_condition_dimension


def driver_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Persons killed with ages imputed from group medians, de-duplicated and numbered."""
    return Star(spark, folder).driver_dimension


def time_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Per-crash calendar and clock attributes, times normalised to HH:MM, with the month's first day."""
    return Star(spark, folder).time_dimension


def population_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """One row per remoteness label seen in crashes, with its state and report population."""
    return Star(spark, folder).population_dimension


def lga_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """One row per LGA name seen in crashes, with population matched from the LGA report."""
    return Star(spark, folder).lga_dimension


def crash_type_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Per-crash crash type and fatality count: the grain of the keyed fact."""
    return Star(spark, folder).crash_type_dimension


def season_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """One calendar row per observed year-month: season, quarter, holiday and tourism flags."""
    return Star(spark, folder).season_dimension


def monthly_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Crash-level fact with state, fatalities, calendar, season and year-month totals."""
    return Star(spark, folder).monthly_fact


def scrape_lga_report(spark: SparkSession, folder: str) -> DataFrame:
    """LGA code, name and population rows of the LGA report."""
    return Star(spark, folder).lga_lookup


def scrape_remoteness_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-state remoteness-category populations of the remoteness report."""
    return Star(spark, folder).remoteness_lookup.select("state", "remoteness_category", "remoteness_area", "population")


# ---------------------------------------------------------------- builds

def bucketed_star(spark: SparkSession, folder: str, work: str, buckets: int | None = None, persons: bool = True) -> Star:
    """Write clean crashes and persons once, bucketed by ``crash_id``, and return a
    warehouse over them: every dimension then reads co-located buckets without a shuffle,
    and the lineage back to the raw extracts is cut. Without ``persons``, only crashes are read."""
    src = Star(spark, folder)
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    import uuid

    # Unique per run, so the tables dropped and created here are always this run's own.
    tag = uuid.uuid4().hex[:16]
    names = {label: f"{label}_{tag}" for label in ("clean_crashes", *["clean_persons"] * persons)}

    def write(label: str) -> None:
        df = src.crashes if label == "clean_crashes" else src.persons
        df.write.mode("overwrite").option("path", f"{work}/{label}").bucketBy(n, "crash_id").saveAsTable(names[label])

    # The two writes are independent jobs (persons are matched on raw crash keys).
    from concurrent.futures import ThreadPoolExecutor

    keys_ready = src.crash_keys  # built once before the threads share it
    assert keys_ready is not None
    with ThreadPoolExecutor(max_workers=2) as pool:
        list(pool.map(write, list(names)))
    star = Star(spark, folder)
    stored = {label: spark.table(name) for label, name in names.items()}
    for name in names.values():  # the files stay; only the catalogue entries of this run go
        spark.sql(f"DROP TABLE {name}")
    star.__dict__["crashes"] = stored["clean_crashes"]
    star.__dict__["crash_rows_raw"] = star.__dict__["crashes"]
    if persons:
        star.__dict__["persons"] = star.__dict__["person_rows_raw"] = stored["clean_persons"]
    return star


WAREHOUSE_TABLES = [
    "location_dimension", "vehicle_dimension", "road_condition_dimension", "driver_dimension", "time_dimension",
    "population_dimension", "lga_dimension", "crash_type_dimension", "season_dimension", "monthly_fact",
]


def write_star_table(df: DataFrame, path: str, name: str) -> None:
    """Write one warehouse table. Facts get a folder per year, so year slices read only theirs. A year has few
    files: the keyed fact is in the order of crash ids, which start with the year, and monthly rows are brought
    together by year first."""
    fact = name in ("monthly_fact", "fact_table")
    sinks.write_table(df.hint("rebalance", "year") if name == "monthly_fact" else df, path, partition_by=["year"] if fact else None)


def write_warehouse(star: Star, out_dir: str, parallel_jobs: int = 4) -> DataFrame:
    """Write (overwrite) the ten warehouse tables under ``out_dir`` and list row counts.
    The LGA table is written only when the LGA report yields rows.

    The writes are independent Spark jobs, submitted from ``parallel_jobs`` threads so the
    scheduler can overlap their stages."""
    from concurrent.futures import ThreadPoolExecutor

    spark = star.spark
    has_lga_rows = star.lga_lookup.limit(1).count() > 0

    def write_one(name: str) -> tuple[str, int]:
        if name == "lga_dimension" and not has_lga_rows:
            return name, 0
        path = f"{out_dir.rstrip('/')}/{name}"
        # Each table is built in its own thread; keyed tables write their keys on first use.
        write_star_table(getattr(star, name), path, name)
        return name, spark.read.parquet(path).count()

    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        rows = list(pool.map(write_one, WAREHOUSE_TABLES))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def build_warehouse(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Build and write every dimension and the monthly fact; one row per written table."""
    work = out_dir or new_work_dir(spark, "warehouse")
    return write_warehouse(bucketed_star(spark, folder, work), work)


def build_keyed_fact(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Build, write and return the keyed crash fact."""
    from concurrent.futures import ThreadPoolExecutor

    work = out_dir or new_work_dir(spark, "keyed-fact")
    path = f"{work}/fact_table"
    star = bucketed_star(spark, folder, work)
    # The two small keyed dimensions are independent jobs; build them side by side.
    with ThreadPoolExecutor(max_workers=2) as pool:
        list(pool.map(lambda name: getattr(star, name), ["lga_dimension", "population_dimension"]))
    fact = star.keyed_fact
    write_star_table(fact, path, "fact_table")
    return spark.read.parquet(path).select(*fact.columns)


STAR_TABLES = ["fact_table", *[name for name in WAREHOUSE_TABLES if name != "monthly_fact"]]


def store_star(spark: SparkSession, folder: str, out_dir: str | None = None, parallel_jobs: int = 4) -> str:
    """Write the keyed fact and its nine dimensions, each once; return the folder that holds them.

    The LGA and population dimensions are built first, since the fact refers to their ids."""
    from concurrent.futures import ThreadPoolExecutor

    work = out_dir or new_work_dir(spark, "star")
    star = bucketed_star(spark, folder, work)
    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        list(pool.map(lambda name: getattr(star, name), ["lga_dimension", "population_dimension"]))
        list(pool.map(lambda name: write_star_table(star.keyed_fact if name == "fact_table" else getattr(star, name), f"{work}/{name}", name), STAR_TABLES))
    return work


def open_star(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The tables of a stored star, by name."""
    return {name: spark.read.parquet(f"{path}/{name}") for name in STAR_TABLES}


def stored_tables(spark: SparkSession, folder: str, names: list[str], parallel_jobs: int = 4) -> dict[str, DataFrame]:
    """Build and write the named warehouse tables; return them as read back, columns in their order."""
    from concurrent.futures import ThreadPoolExecutor

    work = new_work_dir(spark, "tables")
    star = bucketed_star(spark, folder, work, persons="driver_dimension" in names)

    def store(name: str) -> DataFrame:
        table = getattr(star, name)
        write_star_table(table, f"{work}/{name}", name)
        return spark.read.parquet(f"{work}/{name}").select(*table.columns)

    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        return dict(zip(names, pool.map(store, names)))


def export_csv(tables: dict[str, DataFrame], path: str) -> DataFrame:
    """Write each table as headed CSV files below ``path``, read them back and compare.

    One row per table: its columns, the rows read back, and ``changed_rows``, the rows (repeats counted)
    that don't come back with all values equal; 0 for a faithful export."""
    checks = []
    for name, table in tables.items():
        sinks.write_table(table, f"{path}/{name}", fmt="csv")
        back = extracts.read_table(table.sparkSession, f"{path}/{name}", "csv", table.schema)
        checks.append(table.sparkSession.range(1).select(
            F.lit(name).alias("table_name"), F.array(*map(F.lit, back.columns)).alias("column_names"),
            back.select(F.count("*")).scalar().alias("row_count"), missing_rows(table, back).select(F.count("*")).scalar().alias("changed_rows")))
    return union_all(checks)


def export_warehouse_csv(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Export every warehouse table as a headed CSV file set and prove that it reads back unchanged."""
    return export_csv(stored_tables(spark, folder, WAREHOUSE_TABLES), out_dir or new_work_dir(spark, "csv"))


def year_slice_from_stored_fact(spark: SparkSession, folder: str, year: int = 2019) -> DataFrame:
    """One year of the stored monthly fact by state; only that year's folder is read."""
    fact = stored_tables(spark, folder, ["monthly_fact"])["monthly_fact"]
    return olap.slice_(fact, "year", year, ["state"])


def warehouse_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Share of NULL cells per stored warehouse table, and the columns that have any."""
    names = ["location_dimension", "vehicle_dimension", "road_condition_dimension", "driver_dimension",
             "time_dimension", "crash_type_dimension", "monthly_fact"]
    return union_all([completeness(df, name) for name, df in stored_tables(spark, folder, names).items()])


def warehouse_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Crashes of the stored monthly fact that a per-crash dimension lacks, one row per dimension."""
    keys = {"location_dimension": "location_id", "vehicle_dimension": "vehicle_id", "time_dimension": "crash_id", "crash_type_dimension": "crash_type_id"}
    stored = stored_tables(spark, folder, ["monthly_fact", *keys])
    checks = [referential_integrity(stored[name].select(F.col(key).alias("crash_id")), stored["monthly_fact"], "crash_id", name) for name, key in keys.items()]
    return union_all(checks).select(
        F.col("child_table").alias("dimension"), F.col("parent_keys").alias("dimension_keys"), F.col("child_keys").alias("fact_keys"), "orphan_keys", "sample_orphans")


STAR_FOREIGN_KEYS = [
    ("time_id", "season_dimension", "time_id"),
    ("season_id", "season_dimension", "season_id"),
    ("location_id", "location_dimension", "location_id"),
    ("crash_type_id", "crash_type_dimension", "crash_type_id"),
    ("road_condition_id", "road_condition_dimension", "road_condition_id"),
    ("vehicle_id", "vehicle_dimension", "vehicle_id"),
    ("population_id", "population_dimension", "population_id"),
    ("lga_id", "lga_dimension", "lga_id"),
]


def register_star_schema(spark: SparkSession, folder: str, out_dir: str | None = None, fact_name: str = "fact_table") -> DataFrame:
    """Store the typed star fact, register every star table for SQL, and check the declared
    primary key and each foreign key; one row per constraint with its violation count."""
    work = out_dir or new_work_dir(spark, "star")
    star = bucketed_star(spark, folder, work)
    dims = star.dimension_tables()
    fact = sinks.register_star(spark, star.star_fact, fact_name, f"{work}/{fact_name}", dims)
    fks = [(col, spark.table(dim), dim, key) for col, dim, key in STAR_FOREIGN_KEYS]
    result = check_contract(fact, "fact_id", fks, fact_name)
    path = f"{work}/constraint_checks"
    result.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


__all__ = [
    "build_keyed_fact", "build_warehouse", "crash_type_dimension", "driver_dimension", "ingest_crash_extract",
    "ingest_fatality_extract", "lga_dimension", "location_dimension", "monthly_fact", "population_dimension",
    "register_star_schema", "road_condition_dimension", "scrape_lga_report", "scrape_remoteness_report",
    "season_dimension", "time_dimension", "vehicle_dimension", "warehouse_completeness",
    "warehouse_integrity", "year_slice_from_stored_fact",
]
