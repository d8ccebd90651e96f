WITH x AS (SELECT 1)
SELECT 'crash_extract' AS table_name, CAST(count(*) * 20 AS BIGINT) AS cells, CAST((count(*) - count(crash_id)) + (count(*) - count(state)) + (count(*) - count(month)) + (count(*) - count(year)) + (count(*) - count(dayweek)) + (count(*) - count(time)) + (count(*) - count(crash_type)) + (count(*) - count(number_fatalities)) + (count(*) - count(bus_involvement)) + (count(*) - count(heavy_rigid_truck_involvement)) + (count(*) - count(articulated_truck_involvement)) + (count(*) - count(speed_limit)) + (count(*) - count(road_type)) + (count(*) - count(christmas_period)) + (count(*) - count(easter_period)) + (count(*) - count(remoteness_area)) + (count(*) - count(sa4_name)) + (count(*) - count(lga_name)) + (count(*) - count(day_of_week)) + (count(*) - count(time_of_day)) AS BIGINT) AS null_cells,
    coalesce(CASE WHEN (count(*) * 20) > 0 AND ((count(*) - count(crash_id)) + (count(*) - count(state)) + (count(*) - count(month)) + (count(*) - count(year)) + (count(*) - count(dayweek)) + (count(*) - count(time)) + (count(*) - count(crash_type)) + (count(*) - count(number_fatalities)) + (count(*) - count(bus_involvement)) + (count(*) - count(heavy_rigid_truck_involvement)) + (count(*) - count(articulated_truck_involvement)) + (count(*) - count(speed_limit)) + (count(*) - count(road_type)) + (count(*) - count(christmas_period)) + (count(*) - count(easter_period)) + (count(*) - count(remoteness_area)) + (count(*) - count(sa4_name)) + (count(*) - count(lga_name)) + (count(*) - count(day_of_week)) + (count(*) - count(time_of_day))) IS NOT NULL THEN ((2 * 100 * 100 * CAST(((count(*) - count(crash_id)) + (count(*) - count(state)) + (count(*) - count(month)) + (count(*) - count(year)) + (count(*) - count(dayweek)) + (count(*) - count(time)) + (count(*) - count(crash_type)) + (count(*) - count(number_fatalities)) + (count(*) - count(bus_involvement)) + (count(*) - count(heavy_rigid_truck_involvement)) + (count(*) - count(articulated_truck_involvement)) + (count(*) - count(speed_limit)) + (count(*) - count(road_type)) + (count(*) - count(christmas_period)) + (count(*) - count(easter_period)) + (count(*) - count(remoteness_area)) + (count(*) - count(sa4_name)) + (count(*) - count(lga_name)) + (count(*) - count(day_of_week)) + (count(*) - count(time_of_day))) AS HUGEINT) + (count(*) * 20)) // (2 * (count(*) * 20))) / 100.0 END, 0.0) AS null_cell_percentage, list_sort(list_filter([CASE WHEN count(*) > count(crash_id) THEN 'crash_id' END, CASE WHEN count(*) > count(state) THEN 'state' END, CASE WHEN count(*) > count(month) THEN 'month' END, CASE WHEN count(*) > count(year) THEN 'year' END, CASE WHEN count(*) > count(dayweek) THEN 'dayweek' END, CASE WHEN count(*) > count(time) THEN 'time' END, CASE WHEN count(*) > count(crash_type) THEN 'crash_type' END, CASE WHEN count(*) > count(number_fatalities) THEN 'number_fatalities' END, CASE WHEN count(*) > count(bus_involvement) THEN 'bus_involvement' END, CASE WHEN count(*) > count(heavy_rigid_truck_involvement) THEN 'heavy_rigid_truck_involvement' END, CASE WHEN count(*) > count(articulated_truck_involvement) THEN 'articulated_truck_involvement' END, CASE WHEN count(*) > count(speed_limit) THEN 'speed_limit' END, CASE WHEN count(*) > count(road_type) THEN 'road_type' END, CASE WHEN count(*) > count(christmas_period) THEN 'christmas_period' END, CASE WHEN count(*) > count(easter_period) THEN 'easter_period' END, CASE WHEN count(*) > count(remoteness_area) THEN 'remoteness_area' END, CASE WHEN count(*) > count(sa4_name) THEN 'sa4_name' END, CASE WHEN count(*) > count(lga_name) THEN 'lga_name' END, CASE WHEN count(*) > count(day_of_week) THEN 'day_of_week' END, CASE WHEN count(*) > count(time_of_day) THEN 'time_of_day' END], lambda x: x IS NOT NULL)) AS affected_columns FROM crash_extract
UNION ALL SELECT 'fatality_extract' AS table_name, CAST(count(*) * 9 AS BIGINT) AS cells, CAST((count(*) - count(crash_id)) + (count(*) - count(state)) + (count(*) - count(year)) + (count(*) - count(month)) + (count(*) - count(road_user)) + (count(*) - count(gender)) + (count(*) - count(age)) + (count(*) - count(age_group)) + (count(*) - count(lga_name)) AS BIGINT) AS null_cells,
    coalesce(CASE WHEN (count(*) * 9) > 0 AND ((count(*) - count(crash_id)) + (count(*) - count(state)) + (count(*) - count(year)) + (count(*) - count(month)) + (count(*) - count(road_user)) + (count(*) - count(gender)) + (count(*) - count(age)) + (count(*) - count(age_group)) + (count(*) - count(lga_name))) IS NOT NULL THEN ((2 * 100 * 100 * CAST(((count(*) - count(crash_id)) + (count(*) - count(state)) + (count(*) - count(year)) + (count(*) - count(month)) + (count(*) - count(road_user)) + (count(*) - count(gender)) + (count(*) - count(age)) + (count(*) - count(age_group)) + (count(*) - count(lga_name))) AS HUGEINT) + (count(*) * 9)) // (2 * (count(*) * 9))) / 100.0 END, 0.0) AS null_cell_percentage, list_sort(list_filter([CASE WHEN count(*) > count(crash_id) THEN 'crash_id' END, CASE WHEN count(*) > count(state) THEN 'state' END, CASE WHEN count(*) > count(year) THEN 'year' END, CASE WHEN count(*) > count(month) THEN 'month' END, CASE WHEN count(*) > count(road_user) THEN 'road_user' END, CASE WHEN count(*) > count(gender) THEN 'gender' END, CASE WHEN count(*) > count(age) THEN 'age' END, CASE WHEN count(*) > count(age_group) THEN 'age_group' END, CASE WHEN count(*) > count(lga_name) THEN 'lga_name' END], lambda x: x IS NOT NULL)) AS affected_columns FROM fatality_extract
UNION ALL SELECT 'baskets' AS table_name, CAST(count(*) * 3 AS BIGINT) AS cells, CAST((count(*) - count(basket_id)) + (count(*) - count(crash_id)) + (count(*) - count(items)) AS BIGINT) AS null_cells,
    coalesce(CASE WHEN (count(*) * 3) > 0 AND ((count(*) - count(basket_id)) + (count(*) - count(crash_id)) + (count(*) - count(items))) IS NOT NULL THEN ((2 * 100 * 100 * CAST(((count(*) - count(basket_id)) + (count(*) - count(crash_id)) + (count(*) - count(items))) AS HUGEINT) + (count(*) * 3)) // (2 * (count(*) * 3))) / 100.0 END, 0.0) AS null_cell_percentage, list_sort(list_filter([CASE WHEN count(*) > count(basket_id) THEN 'basket_id' END, CASE WHEN count(*) > count(crash_id) THEN 'crash_id' END, CASE WHEN count(*) > count(items) THEN 'items' END], lambda x: x IS NOT NULL)) AS affected_columns FROM baskets
