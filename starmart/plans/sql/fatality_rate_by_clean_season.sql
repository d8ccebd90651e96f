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
pg AS (SELECT DISTINCT crash_id, age_group, gender FROM drivers),
sdim AS (SELECT DISTINCT year * 100 + month AS time_id, CASE WHEN month IN (12, 1, 2) THEN 'Summer' WHEN month IN (3, 4, 5) THEN 'Autumn' WHEN month IN (6, 7, 8) THEN 'Winter' WHEN month IN (9, 10, 11) THEN 'Spring' END AS season FROM clean WHERE month BETWEEN 1 AND 12),
months AS (SELECT DISTINCT crash_id, year * 100 + month AS time_id FROM clean),
agg AS (
    SELECT s.season, l.state, g.age_group, g.gender, count(*) AS total_crashes, CAST(sum(number_fatalities) AS BIGINT) AS total_fatalities
    FROM crash_rows c JOIN months m USING (crash_id) JOIN sdim s ON s.time_id = m.time_id
    JOIN loc l ON l.crash_id = c.crash_id JOIN pg g ON g.crash_id = c.crash_id
    GROUP BY s.season, l.state, g.age_group, g.gender
)
SELECT season, state, age_group, gender, total_crashes, total_fatalities, CASE WHEN total_crashes > 0 AND total_fatalities IS NOT NULL THEN ((2 * 100 * 100 * CAST(total_fatalities AS HUGEINT) + total_crashes) // (2 * total_crashes)) / 100.0 END AS fatality_rate_per_100 FROM agg
WHERE lower(season) IN (SELECT lower(season) FROM season_names WHERE season IS NOT NULL)
