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
persons AS (
    SELECT p.crash_id, p.state,
        CAST(TRY_CAST(regexp_extract(regexp_replace(p.year, '^\s+|\s+$', '', 'g'), '^([0-9]+)', 1) AS BIGINT) AS INTEGER) AS year,
        p.month, p.road_user, p.gender,
        CASE WHEN p.age = -9 THEN NULL ELSE p.age END AS age, p.age_group, p.lga_name
    FROM fatality_extract p
    WHERE regexp_full_match(regexp_replace(p.year, '^\s+|\s+$', '', 'g'), '[0-9]+(\.[0-9]+)?')
      AND TRY_CAST(regexp_extract(regexp_replace(p.year, '^\s+|\s+$', '', 'g'), '^([0-9]+)', 1) AS BIGINT) BETWEEN 2001 AND 2023
      AND p.crash_id IN (SELECT crash_id FROM clean)
),
gm AS (
    SELECT age_group AS g, median(age) AS m FROM persons
    WHERE age_group IS NOT NULL AND age_group NOT IN ('Unknown', '-9') GROUP BY age_group
),
pass1 AS (
    SELECT p.crash_id, p.road_user, p.gender,
        CASE WHEN p.age IS NOT NULL THEN p.age
             WHEN p.age_group IS NOT NULL AND p.age_group NOT IN ('Unknown', '-9') THEN gm.m
             ELSE (SELECT median(age) FROM persons) END AS age,
        p.age_group
    FROM persons p LEFT JOIN gm ON p.age_group = gm.g
),
drivers AS (
    SELECT DISTINCT crash_id, road_user, gender,
        coalesce(age, (SELECT median(age) FROM pass1)) AS age, age_group
    FROM pass1
),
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
kf AS (
    SELECT crash_id, min(month) AS month, CAST(substr(CAST(crash_id AS VARCHAR), 1, 4) AS INTEGER) AS year, CASE substr(CAST(crash_id AS VARCHAR), 5, 1) WHEN '1' THEN 'NSW' WHEN '2' THEN 'VIC' WHEN '3' THEN 'QLD' WHEN '4' THEN 'SA' WHEN '5' THEN 'WA' WHEN '6' THEN 'TAS' WHEN '7' THEN 'NT' WHEN '8' THEN 'ACT' END AS state
    FROM clean GROUP BY crash_id, crash_type, number_fatalities
),
st AS (SELECT state, count(*) AS n FROM kf WHERE state IS NOT NULL GROUP BY state ORDER BY n DESC, state LIMIT 3),
yr AS (SELECT year, count(*) AS n FROM kf GROUP BY year ORDER BY n DESC, year LIMIT 1),
mo AS (SELECT month, count(*) AS n FROM kf WHERE month BETWEEN 1 AND 12 GROUP BY month ORDER BY n DESC, month LIMIT 1)
SELECT (SELECT count(*) FROM kf) AS fact_rows, (SELECT count(DISTINCT crash_id) FROM kf) AS distinct_crashes,
    (SELECT count(*) FROM drivers) AS driver_rows,
    (SELECT list(state ORDER BY n DESC, state) FROM st) AS top_states,
    (SELECT year FROM yr) AS busiest_year, (SELECT n FROM yr) AS busiest_year_rows,
    (SELECT month FROM mo) AS busiest_month, (SELECT n FROM mo) AS busiest_month_rows,
    (SELECT count(*) FROM kf WHERE year NOT BETWEEN 2001 AND 2023) AS year_violations,
    (SELECT count(*) FROM tdim WHERE time IS NOT NULL AND NOT regexp_full_match(time, '[0-9]{2}:[0-9]{2}')) AS bad_times
