"""Each query with reference SQL returns the same rows as that SQL run by DuckDB."""

import pytest

from starmart.plans import accounts, analytics, mining, persons, profiling, repairs, severity, warehouse
from starmart.plans.reference_sql import all_sql
from tests.compare import same_rows

QUERIES = {
    **{n: getattr(warehouse, n) for n in (
        "location_dimension", "vehicle_dimension", "road_condition_dimension", "driver_dimension", "time_dimension",
        "crash_type_dimension", "season_dimension", "monthly_fact")},
    **{n: getattr(analytics, n) for n in (
        "fatality_rate_by_vehicle", "fatality_rate_by_demographics", "fatality_rate_by_state", "fatalities_by_time_of_day",
        "yearly_trend", "fatalities_by_holiday", "fatality_rate_by_season_state_demographics", "fatality_rate_by_clean_season",
        "slice_year_by_state", "dice_states_years", "rollup_calendar", "rollup_geography", "drill_down_state_to_sa4",
        "cube_state_crash_type_time_of_day", "monthly_trend_by_state", "vehicle_type_labels", "first_month_per_year")},
    **{n: getattr(profiling, n) for n in (
        "null_profile", "duplicate_keys", "duplicate_rows", "numeric_distribution", "referential_integrity",
        "year_range_check", "co_missing_locations", "missing_sa4_by_group", "top_lgas_by_crashes", "normalize_crash_times",
        "decode_crash_ids", "group_median_ages", "time_pattern_check", "year_distribution", "categorical_distribution",
        "missing_patterns", "table_completeness")},
    **{n: getattr(warehouse, n) for n in ("scrape_lga_report", "scrape_remoteness_report", "population_dimension", "lga_dimension", "build_keyed_fact")},
    **{n: getattr(analytics, n) for n in (
        "lga_fatality_rates", "remoteness_fatality_rates", "fatality_rate_by_road_condition", "lookup_coverage")},
    **{n: getattr(mining, n) for n in (
        "frequent_itemsets", "association_rules", "association_rules_low_support", "top_rules", "build_transactions",
        "mine_association_rules")},
    **{n: getattr(repairs, n) for n in (
        "repair_driver_ages", "age_repair_audit", "repair_time_values", "date_validity", "repair_location_names", "conform_lga_names")},
    **{n: getattr(persons, n) for n in (
        "merge_person_deliveries", "person_history", "reconcile_fatality_counts", "settle_crash_versions")},
    **{n: getattr(warehouse, n) for n in ("build_warehouse", "register_star_schema")},
    "warehouse_summary": profiling.warehouse_summary,
    "rejected_rows": accounts.rejected_rows,
    "severity_patterns": severity.severity_patterns,
}


def test_every_sql_file_has_a_query():
    assert set(all_sql()) <= set(QUERIES)


@pytest.mark.parametrize("name", sorted(all_sql()))
def test_matches_reference_sql(spark, sf001, name):
    ok, msg = same_rows(QUERIES[name](spark, sf001), sf001, all_sql()[name])
    assert ok, msg


ODD_CHECKS = [
    "driver_dimension", "population_dimension", "lga_dimension", "build_keyed_fact", "fatality_rate_by_state",
    "fatality_rate_by_clean_season", "rollup_geography", "decode_crash_ids", "association_rules_low_support",
    "mine_association_rules", "table_completeness", "missing_patterns", "merge_person_deliveries", "person_history",
    "reconcile_fatality_counts", "settle_crash_versions", "conform_lga_names", "rejected_rows",
    "severity_patterns",
]
