WITH every_row AS (
    SELECT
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
crashes AS (SELECT crash_id, CASE WHEN year IS NULL OR NOT regexp_full_match(regexp_replace(year, '^\s+|\s+$', '', 'g'), '[0-9]+(\.[0-9]+)?') THEN 'unreadable year'
            WHEN coalesce(TRY_CAST(regexp_extract(regexp_replace(year, '^\s+|\s+$', '', 'g'), '^([0-9]+)', 1) AS BIGINT), -1) NOT BETWEEN 2001 AND 2023 THEN 'year out of range' END AS reason FROM crash_extract),
persons AS (
    SELECT p.crash_id, coalesce(CASE WHEN year IS NULL OR NOT regexp_full_match(regexp_replace(year, '^\s+|\s+$', '', 'g'), '[0-9]+(\.[0-9]+)?') THEN 'unreadable year'
            WHEN coalesce(TRY_CAST(regexp_extract(regexp_replace(year, '^\s+|\s+$', '', 'g'), '^([0-9]+)', 1) AS BIGINT), -1) NOT BETWEEN 2001 AND 2023 THEN 'year out of range' END, CASE WHEN k.crash_id IS NULL THEN 'no crash record' WHEN NOT k.kept THEN 'crash left out' END) AS reason
    FROM fatality_extract p LEFT JOIN (SELECT crash_id, bool_or(reason IS NULL) AS kept FROM crashes GROUP BY crash_id) k USING (crash_id)
),
repeats AS (SELECT crash_id, count(*) - 1 AS n FROM every_row GROUP BY crash_id, state, month, year, dayweek, time, crash_type, number_fatalities, bus_involvement, heavy_rigid_truck_involvement, articulated_truck_involvement, speed_limit, road_type, christmas_period, easter_period, remoteness_area, sa4_name, lga_name, day_of_week, time_of_day HAVING count(*) > 1)
SELECT 'crash_extract' AS table_name, crash_id, reason, count(*) AS rows FROM crashes WHERE reason IS NOT NULL GROUP BY crash_id, reason
UNION ALL SELECT 'crash_extract', crash_id, 'repeat', sum(n)::BIGINT FROM repeats GROUP BY crash_id
UNION ALL SELECT 'fatality_extract', crash_id, reason, count(*) FROM persons WHERE reason IS NOT NULL GROUP BY crash_id, reason
