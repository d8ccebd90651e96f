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
imputed AS (
    SELECT crash_id, road_user, gender,
        coalesce(age, (SELECT median(age) FROM pass1)) AS age, age_group
    FROM pass1
)
SELECT (SELECT count(*) FROM persons) AS rows_before,
    (SELECT count(*) FROM persons WHERE age IS NULL) AS missing_before,
    (SELECT count(*) FROM persons WHERE age IS NULL AND age_group IS NOT NULL AND age_group NOT IN ('Unknown', '-9')) AS with_group,
    (SELECT count(*) FROM imputed WHERE age IS NULL) AS missing_after,
    (SELECT count(*) FROM imputed) AS rows_after
