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
tdim AS (
    SELECT DISTINCT crash_id, year, month, dayweek,
        CASE WHEN time IS NULL THEN NULL ELSE
            substr(lpad(replace(time, ':', ''), CAST(greatest(length(replace(time, ':', '')), 4) AS INTEGER), '0'), 1, 2) || ':' ||
            substr(lpad(replace(time, ':', ''), CAST(greatest(length(replace(time, ':', '')), 4) AS INTEGER), '0'), 3, 2) END AS time,
        day_of_week, time_of_day, christmas_period, easter_period,
        CASE WHEN month BETWEEN 1 AND 12 THEN make_date(year, month, 1) END AS date,
        CASE WHEN month BETWEEN 1 AND 12 THEN year * 10000 + month * 100 + 1 END AS date_key
    FROM clean
)
SELECT CASE WHEN count(*) FILTER (WHERE date IS NOT NULL AND TRY_CAST(strftime(date, '%Y-%m-%d') AS DATE) IS NULL) = 0 THEN 'convertible' ELSE 'invalid' END AS verdict,
    count(date) AS checked,
    count(*) FILTER (WHERE date IS NOT NULL AND TRY_CAST(strftime(date, '%Y-%m-%d') AS DATE) IS NULL) AS invalid
FROM tdim
