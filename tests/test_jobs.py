"""Whole jobs: invariants, round trips, repairs, the star contract and the stream."""

import os

from pyspark.sql import functions as F

from starmart import constants as C
from starmart.plans import analytics, mining, profiling, repairs, warehouse
from starmart.plans.star import Star
from starmart.sources import extracts, reports, sinks, tables
from starmart.streaming import monthly_totals


def test_group_totals_add_up(spark, sf0001):
    star = Star(spark, sf0001)
    pairs = star.crash_rows.count()
    fat = star.crash_rows.agg(F.sum("number_fatalities")).first()[0]
    for q in (analytics.fatality_rate_by_state, analytics.fatalities_by_time_of_day, analytics.fatalities_by_holiday):
        agg = q(spark, sf0001).agg(F.sum("total_crashes"), F.sum("total_fatalities")).first()
        assert (agg[0], agg[1]) == (pairs, fat)
    yearly = analytics.yearly_trend(spark, sf0001).agg(F.sum("total_fatalities")).first()[0]
    assert yearly == fat
    levels = analytics.rollup_calendar(spark, sf0001).groupBy("level").agg(F.sum("total_crashes").alias("n")).collect()
    assert len({r.n for r in levels}) == 1


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    a = sorted(map(tuple, analytics.fatality_rate_by_demographics(spark, sf0001).collect()), key=repr)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    b = sorted(map(tuple, analytics.fatality_rate_by_demographics(spark, sf0001).collect()), key=repr)
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert a == b


def test_keyed_fact_one_row_per_crash_row(spark, sf0001, scratch):
    fact = warehouse.build_keyed_fact(spark, sf0001, out_dir=f"{scratch}/fact")
    n = fact.count()
    assert n == Star(spark, sf0001).crash_type_dimension.count()
    ids = sorted(r.fact_id for r in fact.select("fact_id").collect())
    assert ids == list(range(1, n + 1))
    first = fact.orderBy("fact_id").first()
    smallest = fact.agg(F.min("crash_id")).first()[0]
    assert first.crash_id == smallest
    per_year = fact.groupBy("year").agg(F.count("*").alias("n"), F.first("yearly_crash_count").alias("y")).collect()
    assert all(r.n == r.y for r in per_year)


def test_star_contract_has_no_violations(spark, sf0001, scratch):
    checks = {r.column_name: r.violations for r in warehouse.register_star_schema(spark, sf0001, out_dir=f"{scratch}/star").collect()}
    assert len(checks) == 9 and set(checks.values()) == {0}
    assert spark.sql("SELECT count(*) FROM fact_table").first()[0] > 0
    assert spark.sql("SELECT count(*) FROM season_dimension").first()[0] > 0


def test_build_warehouse_counts_match_tables(spark, sf0001, scratch):
    out = {r.table_name: r.row_count for r in warehouse.build_warehouse(spark, sf0001, out_dir=f"{scratch}/wh").collect()}
    star = Star(spark, sf0001)
    assert len(out) == 10
    for name, df in star.dimension_tables().items():
        assert out[name] == df.count(), name
        assert os.path.isdir(f"{scratch}/wh/{name}")
    assert os.path.isdir(f"{scratch}/wh/monthly_fact/year=2019")
    one_year = spark.read.parquet(f"{scratch}/wh/monthly_fact").where(F.col("year") == 2019)
    assert "PartitionFilters: [isnotnull(year" in one_year._jdf.queryExecution().executedPlan().toString()


def test_repairs_are_idempotent(spark, sf0001, scratch):
    ages = repairs.repair_driver_ages(spark, sf0001, out_dir=f"{scratch}/ages")
    assert ages.where(F.col("age").isNull()).count() == 0
    first = sorted(map(tuple, ages.collect()), key=repr)
    again = sinks.repair_table(spark, f"{scratch}/ages/person_table", repairs.impute_ages, f"{scratch}/ages/second_snapshot")
    assert first == sorted(map(tuple, again.collect()), key=repr)
    assert os.path.isdir(f"{scratch}/ages/person_table_snapshot")
    times = repairs.repair_time_values(spark, sf0001, out_dir=f"{scratch}/times")
    assert times.where(~F.col("time").rlike(r"^[0-9]{2}:[0-9]{2}$")).count() == 0
    locs = repairs.repair_location_names(spark, sf0001, out_dir=f"{scratch}/locs")
    dim = Star(spark, sf0001).location_dimension.withColumnRenamed("location_id", "crash_id")
    assert sorted(map(tuple, locs.collect()), key=repr) == sorted(map(tuple, dim.collect()), key=repr)


def test_audit_and_date_verdict(spark, sf0001):
    a = repairs.age_repair_audit(spark, sf0001).first()
    assert a.rows_before == a.rows_after and a.missing_after == 0 and a.with_group <= a.missing_before
    d = repairs.date_validity(spark, sf0001).first()
    assert d.verdict == "convertible" and d.invalid == 0


def test_csv_extract_round_trip(spark, sf0001, scratch):
    raw = tables.crashes(spark, sf0001)
    header = ",".join(
        ["Crash ID", "State", "Month", "Year", "Dayweek", "Time", "Crash Type", "Number Fatalities", '"Bus',
         'Involvement"', "Heavy Rigid Truck Involvement", "Articulated Truck Involvement", "Speed Limit", "Road Type",
         "Christmas Period", "Easter Period", "Remoteness Area", "SA4 Name", "LGA Name", "Day of week", "Time of Day"]
    ).replace('"Bus,Involvement"', '"Bus\nInvolvement"')
    body = raw.select(F.to_csv(F.struct(*[F.col(c).cast("string") for c in raw.columns]), {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}).alias("v"))
    lines = [r.v for r in body.collect()]
    os.makedirs(f"{scratch}/csv", exist_ok=True)
    with open(f"{scratch}/csv/extract.csv", "w") as fh:
        # Made-up preamble for the test, with one blank line.
        fh.write("\n".join(["Extract made up for the test", "", "Figures are invented", "Four lines", header] + lines))
    read = extracts.read_extract(spark, f"{scratch}/csv", C.CRASH_TYPES, columns=C.CRASH_COLUMNS)
    assert read.columns == C.CRASH_COLUMNS
    assert sorted(map(tuple, read.collect()), key=repr) == sorted(map(tuple, raw.collect()), key=repr)
    clean = warehouse.ingest_crash_extract(spark, f"{scratch}/csv", f"{scratch}/clean")
    assert clean.count() == Star(spark, sf0001).crashes.count()


def test_number_lines_reproduces_report_lines(spark, sf0001, scratch):
    rows = tables.report_lines(spark, sf0001).orderBy("file", "line_no").collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file, []).append(r.line)
    for name, lines in by_file.items():
        with open(os.path.join(scratch, name), "w") as fh:
            fh.write("\n".join(lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    got = sorted(map(tuple, reports.number_lines(spark, scratch).collect()))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == sorted((r.file, r.line_no, r.line) for r in rows)


def test_stream_takes_many_small_files_in_one_batch(spark, sf0001, scratch):
    raw = tables.crashes(spark, sf0001)
    raw.repartition(12).write.parquet(f"{scratch}/source")
    monthly_totals.run_monthly_totals(spark, f"{scratch}/source", f"{scratch}/ckpt", f"{scratch}/out", raw.schema)
    assert len([f for f in os.listdir(f"{scratch}/ckpt/commits") if f.isdigit()]) == 1


def test_stream_survives_restart_without_double_counting(spark, sf0001, scratch):
    import shutil

    raw = tables.crashes(spark, sf0001)
    raw.repartition(4).write.parquet(f"{scratch}/staging")
    files = sorted(f for f in os.listdir(f"{scratch}/staging") if f.endswith(".parquet"))
    os.makedirs(f"{scratch}/source")
    schema = raw.schema
    shutil.copy(f"{scratch}/staging/{files[0]}", f"{scratch}/source/{files[0]}")
    monthly_totals.run_monthly_totals(spark, f"{scratch}/source", f"{scratch}/ckpt", f"{scratch}/out", schema)
    for f in files[1:]:
        shutil.copy(f"{scratch}/staging/{f}", f"{scratch}/source/{f}")
    shutil.copy(f"{scratch}/staging/{files[1]}", f"{scratch}/source/again-{files[1]}")
    monthly_totals.run_monthly_totals(spark, f"{scratch}/source", f"{scratch}/ckpt", f"{scratch}/out", schema)
    got = sorted(map(tuple, monthly_totals.read_totals(spark, f"{scratch}/out").collect()))
    fact = Star(spark, sf0001).monthly_fact.where(F.col("month").between(1, 12))
    want = sorted(map(tuple, fact.groupBy("year", "month").agg(
        F.count("*").alias("c"), F.coalesce(F.sum("fatalities"), F.lit(0)).alias("f")).collect()))
    assert got == want


def test_transactions_and_mining(spark, sf0001, scratch):
    baskets = mining.build_transactions(spark, sf0001, out_dir=f"{scratch}/b")
    assert baskets.count() == Star(spark, sf0001).driver_dimension.count()
    assert all(r.items[0].startswith("vehicle=") for r in baskets.limit(20).collect())
    rules = mining.mine_association_rules(spark, sf0001, out_dir=f"{scratch}/m")
    assert rules.where(F.col("lift") < 1).count() == 0
    assert os.path.isdir(f"{scratch}/m/top_rules")


def test_profiles_run(spark, sf0001):
    s = profiling.warehouse_summary(spark, sf0001).first()
    assert s.fact_rows >= s.distinct_crashes and len(s.top_states) == 3
    approx = {(r.table_name, r.column_name): r.approx_distinct for r in profiling.approx_distinct_profile(spark, sf0001).collect()}
    raw = tables.crashes(spark, sf0001)
    exact = raw.agg(F.count_distinct("crash_id"), F.count_distinct("state")).first()
    assert abs(approx[("crash_extract", "crash_id")] - exact[0]) <= 0.05 * exact[0]
    assert approx[("crash_extract", "state")] == exact[1]
    q = profiling.approx_age_quantiles(spark, sf0001).collect()
    assert all(r.q25 <= r.q50 <= r.q75 for r in q)
    cat = profiling.categorical_distribution(spark, sf0001)
    assert cat.where(F.col("rank") > 10).count() == 0


def test_extract_with_quoted_line_breaks(spark, scratch):
    os.makedirs(f"{scratch}/ml", exist_ok=True)
    # Made-up extract for the test: a quoted value spans two lines.
    text = "\n".join([
        "Made-up preamble", "", "second part", "fourth line",
        'Crash ID,State,"LGA\nName"',
        '20011000001,NSW,"Long free text\nover two lines"',
        "20011000002,Vic,Plain",
    ])
    with open(f"{scratch}/ml/extract.csv", "w") as fh:
        fh.write(text)
    df = extracts.read_extract(spark, f"{scratch}/ml", {"crash_id": "bigint"}, multiline=True)
    assert df.columns == ["crash_id", "state", "lga_name"]
    assert sorted(map(tuple, df.collect())) == [(20011000001, "NSW", "Long free text\nover two lines"), (20011000002, "Vic", "Plain")]


def test_stream_with_rocksdb_state(spark, sf0001, scratch):
    raw = tables.crashes(spark, sf0001)
    raw.repartition(2).write.parquet(f"{scratch}/src")
    monthly_totals.run_monthly_totals(spark, f"{scratch}/src", f"{scratch}/ckpt", f"{scratch}/out", raw.schema, rocksdb=True)
    spark.conf.unset("spark.sql.streaming.stateStore.providerClass")
    got = sorted(map(tuple, monthly_totals.read_totals(spark, f"{scratch}/out").collect()))
    fact = Star(spark, sf0001).monthly_fact.where(F.col("month").between(1, 12))
    want = sorted(map(tuple, fact.groupBy("year", "month").agg(
        F.count("*").alias("c"), F.coalesce(F.sum("fatalities"), F.lit(0)).alias("f")).collect()))
    assert got == want


def test_stored_warehouse_answers_and_checks(spark, sf0001):
    from starmart.plans import analytics, warehouse

    before = {t.name for t in spark.catalog.listTables() if not t.isTemporary}
    stored = warehouse.year_slice_from_stored_fact(spark, sf0001)
    assert sorted(map(tuple, stored.collect()), key=repr) == sorted(map(tuple, analytics.slice_year_by_state(spark, sf0001).collect()), key=repr)
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "= 2019" in plan
    assert [r.orphan_keys for r in warehouse.warehouse_integrity(spark, sf0001).collect()] == [0] * 4
    share = {r.table_name: r for r in warehouse.warehouse_completeness(spark, sf0001).collect()}
    assert len(share) == 7 and all(r.null_cells <= r.cells for r in share.values())
    warehouse.register_star_schema(spark, sf0001)
    assert {t.name for t in spark.catalog.listTables() if not t.isTemporary} == before
    assert spark.table("driver_dimension").count() > 0 and spark.table("time_dimension").count() > 0
