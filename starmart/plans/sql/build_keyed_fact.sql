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
rem_lines AS (SELECT line_no, line FROM report_lines WHERE file = 'remoteness_population_2021.csv'),
anchors AS (
    SELECT state, max(line_no) AS a FROM (SELECT line_no, CASE WHEN contains(line, 'NSW') THEN 'NSW' WHEN contains(line, 'Vic') THEN 'Vic' WHEN contains(line, 'Qld') THEN 'Qld' WHEN contains(line, 'SA') THEN 'SA' WHEN contains(line, 'WA') THEN 'WA' WHEN contains(line, 'Tas') THEN 'Tas' WHEN contains(line, 'NT') THEN 'NT' WHEN contains(line, 'ACT') THEN 'ACT' END AS state FROM rem_lines WHERE contains(line, 'Australia'))
    WHERE state IS NOT NULL GROUP BY state
),
cats AS (SELECT 1 AS category_order, 'Major Cities' AS remoteness_category UNION ALL SELECT 2 AS category_order, 'Inner Regional' AS remoteness_category UNION ALL SELECT 3 AS category_order, 'Outer Regional' AS remoteness_category UNION ALL SELECT 4 AS category_order, 'Remote' AS remoteness_category UNION ALL SELECT 5 AS category_order, 'Very Remote' AS remoteness_category),
hits AS (
    SELECT an.state, c.category_order, c.remoteness_category, l.line_no, l.line
    FROM anchors an CROSS JOIN cats c JOIN rem_lines l ON l.line_no BETWEEN an.a AND an.a + 9 AND contains(l.line, c.remoteness_category)
),
firsts AS (
    SELECT state, category_order, remoteness_category, arg_min(line, line_no) AS line FROM hits GROUP BY ALL
),
figures AS (
    SELECT state, category_order, remoteness_category,
        list_filter(string_split(line, ','), lambda x: regexp_full_match(trim(x), '[0-9]+\.?[0-9]*|\.[0-9]+'))[1] AS fig
    FROM firsts
),
rem_lookup AS (
    SELECT state, remoteness_category, remoteness_category || ' Australia (' || state || ')' AS remoteness_area,
        TRY_CAST(trim(fig) AS DOUBLE) AS population, CASE state WHEN 'NSW' THEN 1 WHEN 'Vic' THEN 2 WHEN 'Qld' THEN 3 WHEN 'SA' THEN 4 WHEN 'WA' THEN 5 WHEN 'Tas' THEN 6 WHEN 'NT' THEN 7 WHEN 'ACT' THEN 8 END * 100 + category_order AS ord
    FROM figures WHERE fig IS NOT NULL
),
labels AS (SELECT DISTINCT remoteness_area AS label FROM clean WHERE remoteness_area IS NOT NULL),
cand AS (
    SELECT l.label, r.population, CASE WHEN r.remoteness_area = l.label THEN 0 ELSE 1 END AS t, r.ord AS o
    FROM labels l JOIN rem_lookup r ON contains(l.label, r.remoteness_area)
    UNION ALL
    SELECT l.label, r.population, 2, -r.ord FROM labels l JOIN rem_lookup r
        ON contains(l.label, r.remoteness_category) AND contains(l.label, r.state)
),
best AS (SELECT label, arg_min(population, t * 100000 + o) AS population FROM cand GROUP BY label),
popdim AS (
    SELECT row_number() OVER (ORDER BY l.label) AS population_id, l.label AS remoteness_area, coalesce(CASE WHEN contains(label, 'NSW') THEN 'NSW' END, CASE WHEN contains(label, 'Vic') THEN 'Vic' END, CASE WHEN contains(label, 'Qld') THEN 'Qld' END, CASE WHEN contains(label, 'SA') THEN 'SA' END, CASE WHEN contains(label, 'WA') THEN 'WA' END, CASE WHEN contains(label, 'Tas') THEN 'Tas' END, CASE WHEN contains(label, 'NT') THEN 'NT' END, CASE WHEN contains(label, 'ACT') THEN 'ACT' END, 'Unknown') AS state,
        b.population, CASE WHEN b.population IS NOT NULL THEN 'Reference Data' ELSE 'Derived' END AS data_source
    FROM labels l LEFT JOIN best b USING (label)
),
lga_lines AS (SELECT line_no, line FROM report_lines WHERE file = 'lga_population_2021.csv'),
hdr AS (SELECT min(line_no) AS h FROM lga_lines WHERE contains(line, 'LGA') AND contains(line, 'Code') AND contains(line, 'Name')),
body AS (
    SELECT line_no, line,
        CASE WHEN strpos(line, ',') > 0 THEN substr(line, 1, strpos(line, ',') - 1) ELSE line END AS f1,
        CASE WHEN strpos(line, ',') > 0 THEN substr(line, strpos(line, ',') + 1) END AS rest
    FROM lga_lines WHERE line_no > (SELECT h FROM hdr)
),
body2 AS (
    SELECT line_no, f1,
        CASE WHEN rest LIKE '"%' THEN replace(regexp_extract(rest, '^"((?:[^"]|"")*)"', 1), '""', '"')
             WHEN strpos(rest, ',') > 0 THEN substr(rest, 1, strpos(rest, ',') - 1) ELSE rest END AS f2,
        CASE WHEN rest LIKE '"%' THEN substr(rest, length(regexp_extract(rest, '^("(?:[^"]|"")*")', 1)) + 1)
             WHEN strpos(rest, ',') > 0 THEN substr(rest, strpos(rest, ',')) END AS tail
    FROM body
),
body3 AS (
    SELECT line_no, f1, f2,
        CASE WHEN tail LIKE ',%' THEN split_part(substr(tail, 2), ',', 1) END AS f3
    FROM body2
),
lga_lookup AS (
    SELECT CAST(line_no AS BIGINT) AS line_no, trim(f1) AS lga_code, replace(trim(f2), '"', '') AS lga_population_name,
        TRY_CAST(trim(f3) AS DOUBLE) AS lga_population
    FROM body3
    WHERE trim(f1) <> '' AND trim(f2) <> '' AND regexp_full_match(trim(f3), '[0-9]+\.?[0-9]*|\.[0-9]+')
),
names AS (SELECT DISTINCT lga_name FROM clean WHERE lga_name IS NOT NULL AND lga_name <> 'Unknown'),
lcand AS (
    SELECT n.lga_name, k.lga_population, CASE WHEN k.lga_population_name = n.lga_name THEN 0 ELSE 1 END AS t, k.line_no
    FROM names n JOIN lga_lookup k ON contains(k.lga_population_name, n.lga_name)
),
lbest AS (SELECT lga_name, arg_min(lga_population, t * 1000000000 + line_no) AS population FROM lcand GROUP BY lga_name),
lgadim AS (
    SELECT row_number() OVER (ORDER BY n.lga_name) AS lga_id, n.lga_name, b.population,
        CASE WHEN b.population IS NOT NULL THEN 'Reference Data' ELSE 'Derived' END AS data_source
    FROM names n LEFT JOIN lbest b USING (lga_name)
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
base AS (
    SELECT crash_id, crash_type, number_fatalities AS fatalities, min(month) AS month, min(lga_name) AS lga_name, min(remoteness_area) AS remoteness_area
    FROM clean GROUP BY crash_id, crash_type, number_fatalities
),
dc AS (SELECT crash_id, count(*) AS n FROM drivers GROUP BY crash_id),
rows1 AS (
    SELECT b.*, CAST(substr(CAST(b.crash_id AS VARCHAR), 1, 4) AS INTEGER) AS year, CASE substr(CAST(b.crash_id AS VARCHAR), 5, 1) WHEN '1' THEN 'NSW' WHEN '2' THEN 'VIC' WHEN '3' THEN 'QLD' WHEN '4' THEN 'SA' WHEN '5' THEN 'WA' WHEN '6' THEN 'TAS' WHEN '7' THEN 'NT' WHEN '8' THEN 'ACT' END AS state,
        coalesce(dc.n, 0) AS driver_count
    FROM base b LEFT JOIN dc USING (crash_id)
),
yt AS (SELECT year, count(*) AS yc, coalesce(sum(fatalities), 0) AS yf FROM rows1 GROUP BY year)
SELECT row_number() OVER (ORDER BY r.crash_id NULLS FIRST, r.fatalities NULLS FIRST, r.crash_type NULLS FIRST) AS fact_id,
    r.crash_id, r.year, r.state, CAST(r.year * 100 + r.month AS INTEGER) AS time_id, r.fatalities, CAST(r.driver_count AS BIGINT) AS driver_count,
    CAST(yt.yc AS BIGINT) AS yearly_crash_count, CAST(yt.yf AS BIGINT) AS yearly_fatality_count, make_date(r.year, 1, 1) AS crash_date,
    g.lga_id, p.population_id
FROM rows1 r JOIN yt USING (year) LEFT JOIN lgadim g ON g.lga_name = r.lga_name LEFT JOIN popdim p ON p.remoteness_area = r.remoteness_area
