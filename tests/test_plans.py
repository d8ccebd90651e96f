"""Plan shape: no Python UDF, no cartesian or nested-loop join, filters and pruning reach the scan."""

import pytest
from pyspark.sql import functions as F

from starmart.plans import accounts, analytics, profiling, star, warehouse
from starmart.plans.records import stored_records
from starmart.plans.star import Star

BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")

LAZY_QUERIES = [
    analytics.fatality_rate_by_vehicle, analytics.fatality_rate_by_demographics, analytics.fatality_rate_by_state,
    analytics.fatalities_by_time_of_day, analytics.yearly_trend, analytics.fatalities_by_holiday,
    analytics.fatality_rate_by_season_state_demographics, analytics.fatality_rate_by_clean_season,
    analytics.slice_year_by_state, analytics.dice_states_years, analytics.rollup_calendar, analytics.rollup_geography,
    analytics.drill_down_state_to_sa4, analytics.cube_state_crash_type_time_of_day, analytics.monthly_trend_by_state,
    analytics.vehicle_type_labels, analytics.first_month_per_year, profiling.null_profile, profiling.duplicate_keys,
    profiling.duplicate_rows, profiling.numeric_distribution, profiling.categorical_distribution,
    profiling.referential_integrity, profiling.year_range_check, profiling.table_completeness,
    profiling.co_missing_locations, profiling.missing_sa4_by_group, profiling.missing_patterns,
    profiling.top_lgas_by_crashes, profiling.normalize_crash_times, profiling.decode_crash_ids,
    profiling.group_median_ages, profiling.time_pattern_check, profiling.year_distribution, profiling.warehouse_summary,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=lambda q: q.__name__)
def test_no_banned_operators(spark, sf0001, query):
    text = plan_text(query(spark, sf0001))
    assert not [b for b in BANNED if b in text]


def test_dice_pushes_state_filter_and_prunes_columns(spark, sf0001):
    df = analytics.dice_states_years(spark, sf0001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [" in text and "In(state, [NSW,Vic])" in text
    assert "road_type" not in text and "lga_name" not in text


def test_state_query_reads_only_needed_columns(spark, sf0001):
    plan = analytics.fatality_rate_by_state(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and not [line for line in scans if "time_of_day" in line or "speed_limit" in line]


@pytest.mark.parametrize("query", LAZY_QUERIES[:8] + [analytics.cube_state_crash_type_time_of_day, analytics.rollup_geography], ids=lambda q: q.__name__)
def test_star_queries_scan_the_crash_table_once(spark, sf0001, query):
    plan = query(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert len([line for line in plan.splitlines() if "Relation [" in line and "heavy_rigid_truck_involvement" in line]) == 1


def test_dashboard_rows_are_not_gathered_by_place_name(spark, sf0001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = accounts.flat_crashes(Star(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    outer = [line for line in plan.splitlines() if "Join [" in line][:2]
    assert "BroadcastHashJoin [lga_name" in outer[0] and "BroadcastHashJoin [remoteness_area" in outer[1]


def test_large_crash_tables_are_cleaned_in_more_partitions(spark, sf0001, monkeypatch):
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = Star(spark, sf0001).raw_crashes.count()
    monkeypatch.setattr(star, "TASK_ROWS", rows // (3 * usual) + 1)
    crashes = Star(spark, sf0001).crashes
    assert "RepartitionByExpression [crash_id" in (plan := crashes._jdf.queryExecution().optimizedPlan().toString())
    assert f", {3 * usual}" in next(line for line in plan.splitlines() if "RepartitionByExpression" in line)


def test_tasks_that_clean_crashes_have_a_bounded_number_of_rows(spark, sf0001, monkeypatch):
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = Star(spark, sf0001).raw_crashes.count()
    monkeypatch.setattr(star, "TASK_ROWS", rows // 2 + 1)
    assert star.parts_for(Star(spark, sf0001).raw_crashes) == usual  # fewer would do, but would leave cores idle
    monkeypatch.setattr(star, "TASK_ROWS", rows)
    assert star.parts_for(Star(spark, sf0001).raw_crashes) is None


def test_time_rows_of_a_large_table_are_not_merged_into_few_tasks(spark, sf0001, monkeypatch):
    rows = Star(spark, sf0001).raw_crashes.count()
    monkeypatch.setattr(star, "TASK_ROWS", rows // 2 + 1)
    per_task = Star(spark, sf0001).time_dimension.groupBy(F.spark_partition_id()).count()
    assert max(r["count"] for r in per_task.collect()) <= rows // 2 + 1


def test_stored_star_answers_gather_only_what_questions_name(spark, sf0001, scratch):
    stored = warehouse.open_star(spark, warehouse.store_star(spark, sf0001, f"{scratch}/star"))
    plan = stored_records(stored)._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "FileScan parquet" in line and ("lga_name" in line or "dayweek" in line)]
    assert stored["fact_table"].count() == Star(spark, sf0001).crash_type_dimension.count()


def test_the_fact_is_not_shuffled_once_its_rows_are_numbered(spark, sf0001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = Star(spark, sf0001).star_fact._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
