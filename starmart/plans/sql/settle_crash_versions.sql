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
said AS (
    SELECT DISTINCT person_id, crash_id, delivery, road_user, gender, age, age_group, coalesce(withdrawn, false) AS withdrawn
    FROM person_deliveries
    QUALIFY delivery = max(delivery) OVER (PARTITION BY person_id)
),
killed AS (
    SELECT crash_id, count(*) AS persons
    FROM (SELECT * FROM said QUALIFY count(*) OVER (PARTITION BY person_id) = 1 AND NOT withdrawn)
    GROUP BY crash_id
),
versions AS (
    SELECT clean.*, coalesce(persons, 0) AS persons, count(*) OVER (PARTITION BY crash_id) AS versions,
        coalesce(number_fatalities = coalesce(persons, 0), false) AS fits
    FROM clean LEFT JOIN killed USING (crash_id)
),
candidates AS (SELECT * FROM versions QUALIFY fits OR NOT bool_or(fits) OVER (PARTITION BY crash_id))
SELECT crash_id,
    CASE WHEN count(state) IN (0, count(*)) AND count(DISTINCT state) <= 1 THEN min(state) END AS state,
    CASE WHEN count(month) IN (0, count(*)) AND count(DISTINCT month) <= 1 THEN min(month) END AS month,
    CASE WHEN count(year) IN (0, count(*)) AND count(DISTINCT year) <= 1 THEN min(year) END AS year,
    CASE WHEN count(dayweek) IN (0, count(*)) AND count(DISTINCT dayweek) <= 1 THEN min(dayweek) END AS dayweek,
    CASE WHEN count(time) IN (0, count(*)) AND count(DISTINCT time) <= 1 THEN min(time) END AS time,
    CASE WHEN count(crash_type) IN (0, count(*)) AND count(DISTINCT crash_type) <= 1 THEN min(crash_type) END AS crash_type,
    CASE WHEN count(number_fatalities) IN (0, count(*)) AND count(DISTINCT number_fatalities) <= 1 THEN min(number_fatalities) END AS number_fatalities,
    CASE WHEN count(bus_involvement) IN (0, count(*)) AND count(DISTINCT bus_involvement) <= 1 THEN min(bus_involvement) END AS bus_involvement,
    CASE WHEN count(heavy_rigid_truck_involvement) IN (0, count(*)) AND count(DISTINCT heavy_rigid_truck_involvement) <= 1 THEN min(heavy_rigid_truck_involvement) END AS heavy_rigid_truck_involvement,
    CASE WHEN count(articulated_truck_involvement) IN (0, count(*)) AND count(DISTINCT articulated_truck_involvement) <= 1 THEN min(articulated_truck_involvement) END AS articulated_truck_involvement,
    CASE WHEN count(speed_limit) IN (0, count(*)) AND count(DISTINCT speed_limit) <= 1 THEN min(speed_limit) END AS speed_limit,
    CASE WHEN count(road_type) IN (0, count(*)) AND count(DISTINCT road_type) <= 1 THEN min(road_type) END AS road_type,
    CASE WHEN count(christmas_period) IN (0, count(*)) AND count(DISTINCT christmas_period) <= 1 THEN min(christmas_period) END AS christmas_period,
    CASE WHEN count(easter_period) IN (0, count(*)) AND count(DISTINCT easter_period) <= 1 THEN min(easter_period) END AS easter_period,
    CASE WHEN count(remoteness_area) IN (0, count(*)) AND count(DISTINCT remoteness_area) <= 1 THEN min(remoteness_area) END AS remoteness_area,
    CASE WHEN count(sa4_name) IN (0, count(*)) AND count(DISTINCT sa4_name) <= 1 THEN min(sa4_name) END AS sa4_name,
    CASE WHEN count(lga_name) IN (0, count(*)) AND count(DISTINCT lga_name) <= 1 THEN min(lga_name) END AS lga_name,
    CASE WHEN count(day_of_week) IN (0, count(*)) AND count(DISTINCT day_of_week) <= 1 THEN min(day_of_week) END AS day_of_week,
    CASE WHEN count(time_of_day) IN (0, count(*)) AND count(DISTINCT time_of_day) <= 1 THEN min(time_of_day) END AS time_of_day,
    any_value(versions) AS versions, any_value(persons) AS persons, count(*) = 1 AS settled
FROM candidates GROUP BY crash_id
