WITH rem_lines AS (SELECT line_no, line FROM report_lines WHERE file = 'remoteness_population_2021.csv'),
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
)
SELECT state, remoteness_category, remoteness_area, population FROM rem_lookup
