WITH p AS (SELECT list_filter([CASE WHEN crash_id IS NULL THEN 'crash_id' END, CASE WHEN state IS NULL THEN 'state' END, CASE WHEN month IS NULL THEN 'month' END, CASE WHEN year IS NULL THEN 'year' END, CASE WHEN dayweek IS NULL THEN 'dayweek' END, CASE WHEN time IS NULL THEN 'time' END, CASE WHEN crash_type IS NULL THEN 'crash_type' END, CASE WHEN number_fatalities IS NULL THEN 'number_fatalities' END, CASE WHEN bus_involvement IS NULL THEN 'bus_involvement' END, CASE WHEN heavy_rigid_truck_involvement IS NULL THEN 'heavy_rigid_truck_involvement' END, CASE WHEN articulated_truck_involvement IS NULL THEN 'articulated_truck_involvement' END, CASE WHEN speed_limit IS NULL THEN 'speed_limit' END, CASE WHEN road_type IS NULL THEN 'road_type' END, CASE WHEN christmas_period IS NULL THEN 'christmas_period' END, CASE WHEN easter_period IS NULL THEN 'easter_period' END, CASE WHEN remoteness_area IS NULL THEN 'remoteness_area' END, CASE WHEN sa4_name IS NULL THEN 'sa4_name' END, CASE WHEN lga_name IS NULL THEN 'lga_name' END, CASE WHEN day_of_week IS NULL THEN 'day_of_week' END, CASE WHEN time_of_day IS NULL THEN 'time_of_day' END], lambda x: x IS NOT NULL) AS null_columns FROM crash_extract)
SELECT null_columns, count(*) AS rows, CASE WHEN (SELECT count(*) FROM crash_extract) > 0 AND count(*) IS NOT NULL THEN ((2 * 100 * 100 * CAST(count(*) AS HUGEINT) + (SELECT count(*) FROM crash_extract)) // (2 * (SELECT count(*) FROM crash_extract))) / 100.0 END AS row_percentage FROM p GROUP BY null_columns
