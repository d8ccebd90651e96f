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
loc AS (SELECT DISTINCT crash_id, state, remoteness_area, coalesce(sa4_name, 'Unknown') AS sa4_name, coalesce(lga_name, 'Unknown') AS lga_name FROM clean),
dd AS (
    SELECT row_number() OVER (ORDER BY crash_id NULLS FIRST, road_user NULLS FIRST, gender NULLS FIRST, age NULLS FIRST, age_group NULLS FIRST) AS driver_id, *
    FROM drivers
),
veh AS (SELECT DISTINCT crash_id, bus_involvement, heavy_rigid_truck_involvement, articulated_truck_involvement FROM clean),
tx AS (
    SELECT d.driver_id, d.crash_id,
        list_filter([
            'vehicle=' || CASE WHEN v.articulated_truck_involvement IN ('Yes', '1') THEN 'Articulated Truck'
                WHEN v.heavy_rigid_truck_involvement IN ('Yes', '1') THEN 'Heavy Rigid Truck'
                WHEN v.bus_involvement IN ('Yes', '1') THEN 'Bus' ELSE 'Other' END,
            'driver_age=' || d.age_group, 'gender=' || d.gender, 'state=' || l.state], lambda x: x IS NOT NULL) AS items
    FROM dd d JOIN veh v ON v.crash_id = d.crash_id LEFT JOIN (SELECT DISTINCT crash_id, state FROM loc) l ON l.crash_id = d.crash_id
),
b AS (SELECT driver_id, list_sort(list_distinct(list_filter(coalesce(items, []::VARCHAR[]), lambda x: x IS NOT NULL))) AS s FROM tx),
n AS (SELECT count(*) AS n FROM tx),
subs AS (
    SELECT list_filter(s, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS items
    FROM b, LATERAL (SELECT unnest(range(1, CAST(pow(2, len(s)) AS BIGINT))) AS m)
    WHERE len(s) > 0
),
freq AS (SELECT items, count(*) AS freq FROM subs GROUP BY items HAVING count(*) * 5 >= (SELECT n FROM n)),
splits AS (
    SELECT f.items AS s, f.freq AS fs, list_filter(f.items, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS a,
        list_filter(f.items, lambda x, i: ((m >> (i - 1)) & 1) = 0) AS c
    FROM freq f, LATERAL (SELECT unnest(range(1, CAST(pow(2, len(f.items)) AS BIGINT) - 1)) AS m) WHERE len(f.items) >= 2
),
r AS (
    SELECT sp.a AS antecedents, sp.c AS consequents, sp.fs / (SELECT n FROM n) AS support, sp.fs / fa.freq AS confidence,
        CAST((SELECT n FROM n) * sp.fs AS DOUBLE) / CAST(fa.freq * fc.freq AS DOUBLE) AS lift
    FROM splits sp JOIN freq fa ON fa.items = sp.a JOIN freq fc ON fc.items = sp.c
    WHERE CAST((SELECT n FROM n) AS HUGEINT) * sp.fs >= CAST(fa.freq AS HUGEINT) * fc.freq
)
SELECT * FROM r
