WITH c AS (
    SELECT 'crash_extract' AS table_name, u.column_name, u.null_count, (SELECT count(*) FROM crash_extract) AS n
    FROM (UNPIVOT (SELECT count(*) - count(crash_id) AS crash_id, count(*) - count(state) AS state, count(*) - count(month) AS month,
        count(*) - count(year) AS year, count(*) - count(dayweek) AS dayweek, count(*) - count(time) AS time,
        count(*) - count(crash_type) AS crash_type, count(*) - count(number_fatalities) AS number_fatalities,
        count(*) - count(bus_involvement) AS bus_involvement, count(*) - count(heavy_rigid_truck_involvement) AS heavy_rigid_truck_involvement,
        count(*) - count(articulated_truck_involvement) AS articulated_truck_involvement, count(*) - count(speed_limit) AS speed_limit,
        count(*) - count(road_type) AS road_type, count(*) - count(christmas_period) AS christmas_period,
        count(*) - count(easter_period) AS easter_period, count(*) - count(remoteness_area) AS remoteness_area,
        count(*) - count(sa4_name) AS sa4_name, count(*) - count(lga_name) AS lga_name,
        count(*) - count(day_of_week) AS day_of_week, count(*) - count(time_of_day) AS time_of_day FROM crash_extract)
        ON COLUMNS(*) INTO NAME column_name VALUE null_count) u
    UNION ALL
    SELECT 'fatality_extract', u.column_name, u.null_count, (SELECT count(*) FROM fatality_extract)
    FROM (UNPIVOT (SELECT count(*) - count(crash_id) AS crash_id, count(*) - count(state) AS state, count(*) - count(year) AS year,
        count(*) - count(month) AS month, count(*) - count(road_user) AS road_user, count(*) - count(gender) AS gender,
        count(*) - count(age) AS age, count(*) - count(age_group) AS age_group, count(*) - count(lga_name) AS lga_name FROM fatality_extract)
        ON COLUMNS(*) INTO NAME column_name VALUE null_count) u
    UNION ALL
    SELECT 'baskets', u.column_name, u.null_count, (SELECT count(*) FROM baskets)
    FROM (UNPIVOT (SELECT count(*) - count(basket_id) AS basket_id, count(*) - count(crash_id) AS crash_id, count(*) - count(items) AS items FROM baskets)
        ON COLUMNS(*) INTO NAME column_name VALUE null_count) u
)
SELECT table_name, column_name, CAST(null_count AS BIGINT) AS null_count, CASE WHEN n > 0 AND null_count IS NOT NULL THEN ((2 * 100 * 100 * CAST(null_count AS HUGEINT) + n) // (2 * n)) / 100.0 END AS null_percentage
FROM c WHERE null_count > 0
