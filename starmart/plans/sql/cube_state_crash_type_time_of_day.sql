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
crash_rows AS (SELECT DISTINCT crash_id, crash_type, number_fatalities FROM clean),
loc AS (SELECT DISTINCT crash_id, state, remoteness_area, coalesce(sa4_name, 'Unknown') AS sa4_name, coalesce(lga_name, 'Unknown') AS lga_name FROM clean),
tdim AS (
    SELECT DISTINCT crash_id, year, month, dayweek,
        CASE WHEN time IS NULL THEN NULL ELSE
            substr(lpad(replace(time, ':', ''), CAST(greatest(length(replace(time, ':', '')), 4) AS INTEGER), '0'), 1, 2) || ':' ||
            substr(lpad(replace(time, ':', ''), CAST(greatest(length(replace(time, ':', '')), 4) AS INTEGER), '0'), 3, 2) END AS time,
        day_of_week, time_of_day, christmas_period, easter_period,
        CASE WHEN month BETWEEN 1 AND 12 THEN make_date(year, month, 1) END AS date,
        CASE WHEN month BETWEEN 1 AND 12 THEN year * 10000 + month * 100 + 1 END AS date_key
    FROM clean
),
r AS (SELECT l.state, c.crash_type, t.time_of_day, c.number_fatalities FROM crash_rows c JOIN loc l USING (crash_id) JOIN tdim t ON t.crash_id = c.crash_id)
SELECT CAST(grouping_mask AS INTEGER) AS grouping_mask, state, crash_type, time_of_day, total_crashes, total_fatalities, CASE WHEN total_crashes > 0 AND total_fatalities IS NOT NULL THEN ((2 * 100 * 100 * CAST(total_fatalities AS HUGEINT) + total_crashes) // (2 * total_crashes)) / 100.0 END AS fatality_rate_per_100 FROM (
    SELECT GROUPING(state, crash_type, time_of_day) AS grouping_mask, state, crash_type, time_of_day, count(*) AS total_crashes, CAST(sum(number_fatalities) AS BIGINT) AS total_fatalities
    FROM r GROUP BY CUBE (state, crash_type, time_of_day))
