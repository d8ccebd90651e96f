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
-- equal crashes are counted once, then each of their 512 sets of circumstances
kinds AS (
    SELECT list_filter([
            'state=' || state, 'crash_type=' || crash_type, 'speed_limit=' || speed_limit, 'road_type=' || road_type,
            'day_of_week=' || day_of_week, 'time_of_day=' || time_of_day,
            'vehicle=' || CASE WHEN articulated_truck_involvement IN ('Yes', '1') THEN 'Articulated Truck'
                WHEN heavy_rigid_truck_involvement IN ('Yes', '1') THEN 'Heavy Rigid Truck'
                WHEN bus_involvement IN ('Yes', '1') THEN 'Bus' ELSE 'Other' END,
            'holiday=' || CASE WHEN christmas_period = 'Yes' OR easter_period = 'Yes' THEN 'Holiday' ELSE 'Non-Holiday' END,
            'season=' || CASE WHEN month IN (12, 1, 2) THEN 'Summer' WHEN month IN (3, 4, 5) THEN 'Autumn'
                WHEN month IN (6, 7, 8) THEN 'Winter' WHEN month IN (9, 10, 11) THEN 'Spring' END
        ], lambda x: x IS NOT NULL) AS items,
        count(*) AS n, count(*) FILTER (number_fatalities > 1) AS severe
    FROM clean WHERE number_fatalities IS NOT NULL GROUP BY items
),
total AS (SELECT sum(n) AS n, sum(severe) AS severe FROM kinds),
subsets AS (
    SELECT list_sort(list_filter(items, lambda x, i: (mask >> (i - 1)) & 1 = 1)) AS items, n, severe
    FROM kinds, range(512) AS masks(mask) WHERE mask < 1 << len(items)
),
sets AS (
    SELECT items, sum(n) AS n, sum(severe) AS severe FROM subsets GROUP BY items
    HAVING sum(n) * 100 >= (SELECT n FROM total)
),
parts AS (
    SELECT items, n, severe, list_filter(items, lambda x, i: (mask >> (i - 1)) & 1 = 1) AS part
    FROM sets, range(512) AS masks(mask) WHERE mask < (1 << len(items)) - 1
),
beaten AS (SELECT DISTINCT p.items FROM parts p JOIN sets s ON s.items = p.part WHERE s.severe * p.n >= p.severe * s.n)
SELECT items AS circumstances, n::BIGINT AS crashes, severe::BIGINT AS severe_crashes, severe / n AS severe_share,
    (severe / n) / (SELECT severe / n FROM total) AS lift
FROM sets WHERE len(items) > 0 AND items NOT IN (SELECT items FROM beaten)
