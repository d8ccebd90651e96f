WITH clean AS (
    SELECT DISTINCT
        crash_id, state,
        CASE WHEN month = -9 THEN NULL ELSE month END AS month,
        CAST(TRY_CAST(regexp_extract(regexp_replace(year, '^\s+|\s+$', '', 'g'), '^([0-9]+)', 1) AS BIGINT) AS INTEGER) AS year,
        dayweek, time, crash_type,
        CASE WHEN number_fatalities = -9 THEN NULL ELSE number_fatalities END AS number_fatalities,
        bus_involvement, heavy_rigid_truck_involvement, articulated_truck_involvement,
        speed_limit, road_type, christmas_period, easter_period, remoteness_area,
        sa4_name, lga_name, day_of_week, time_of_day
    FROM crash_extract
    WHERE regexp_full_match(regexp_replace(year, '^\s+|\s+$', '', 'g'), '[0-9]+(\.[0-9]+)?')
      AND TRY_CAST(regexp_extract(regexp_replace(year, '^\s+|\s+$', '', 'g'), '^([0-9]+)', 1) AS BIGINT) BETWEEN 2001 AND 2023
),
mrows AS (SELECT DISTINCT crash_id, state, number_fatalities AS fatalities, year, month FROM clean),
q AS (SELECT *, CASE WHEN month BETWEEN 1 AND 12 THEN (month - 1) // 3 + 1 END AS quarter FROM mrows)
SELECT level, year, quarter, month, total_crashes, total_fatalities, CASE WHEN total_crashes > 0 AND total_fatalities IS NOT NULL THEN ((2 * 100 * 100 * CAST(total_fatalities AS HUGEINT) + total_crashes) // (2 * total_crashes)) / 100.0 END AS fatality_rate_per_100 FROM (
    SELECT 0 AS level, year, quarter, month, count(*) AS total_crashes, CAST(sum(fatalities) AS BIGINT) AS total_fatalities FROM q GROUP BY year, quarter, month
    UNION ALL SELECT 1, year, quarter, NULL, count(*), CAST(sum(fatalities) AS BIGINT) FROM q GROUP BY year, quarter
    UNION ALL SELECT 2, year, NULL, NULL, count(*), CAST(sum(fatalities) AS BIGINT) FROM q GROUP BY year
    UNION ALL SELECT 3, NULL, NULL, NULL, count(*), CAST(sum(fatalities) AS BIGINT) FROM q)
