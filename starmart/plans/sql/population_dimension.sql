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
)
SELECT * FROM popdim
