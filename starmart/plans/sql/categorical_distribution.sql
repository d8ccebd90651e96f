WITH v AS (SELECT 'state' AS column_name, state AS value FROM crash_extract WHERE state IS NOT NULL UNION ALL SELECT 'year' AS column_name, year AS value FROM crash_extract WHERE year IS NOT NULL UNION ALL SELECT 'dayweek' AS column_name, dayweek AS value FROM crash_extract WHERE dayweek IS NOT NULL UNION ALL SELECT 'time' AS column_name, time AS value FROM crash_extract WHERE time IS NOT NULL UNION ALL SELECT 'crash_type' AS column_name, crash_type AS value FROM crash_extract WHERE crash_type IS NOT NULL UNION ALL SELECT 'bus_involvement' AS column_name, bus_involvement AS value FROM crash_extract WHERE bus_involvement IS NOT NULL UNION ALL SELECT 'heavy_rigid_truck_involvement' AS column_name, heavy_rigid_truck_involvement AS value FROM crash_extract WHERE heavy_rigid_truck_involvement IS NOT NULL UNION ALL SELECT 'articulated_truck_involvement' AS column_name, articulated_truck_involvement AS value FROM crash_extract WHERE articulated_truck_involvement IS NOT NULL UNION ALL SELECT 'speed_limit' AS column_name, speed_limit AS value FROM crash_extract WHERE speed_limit IS NOT NULL UNION ALL SELECT 'road_type' AS column_name, road_type AS value FROM crash_extract WHERE road_type IS NOT NULL UNION ALL SELECT 'christmas_period' AS column_name, christmas_period AS value FROM crash_extract WHERE christmas_period IS NOT NULL UNION ALL SELECT 'easter_period' AS column_name, easter_period AS value FROM crash_extract WHERE easter_period IS NOT NULL UNION ALL SELECT 'remoteness_area' AS column_name, remoteness_area AS value FROM crash_extract WHERE remoteness_area IS NOT NULL UNION ALL SELECT 'sa4_name' AS column_name, sa4_name AS value FROM crash_extract WHERE sa4_name IS NOT NULL UNION ALL SELECT 'lga_name' AS column_name, lga_name AS value FROM crash_extract WHERE lga_name IS NOT NULL UNION ALL SELECT 'day_of_week' AS column_name, day_of_week AS value FROM crash_extract WHERE day_of_week IS NOT NULL UNION ALL SELECT 'time_of_day' AS column_name, time_of_day AS value FROM crash_extract WHERE time_of_day IS NOT NULL),
c AS (SELECT column_name, value, count(*) AS value_count FROM v GROUP BY ALL),
d AS (SELECT column_name, count(*) AS distinct_count FROM c GROUP BY column_name)
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, value_count, distinct_count FROM (
    SELECT c.*, d.distinct_count, row_number() OVER (PARTITION BY c.column_name ORDER BY c.value_count DESC, c.value) AS rank
    FROM c JOIN d USING (column_name)) WHERE rank <= 10
