WITH lga_lines AS (SELECT line_no, line FROM report_lines WHERE file = 'lga_population_2021.csv'),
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
areas AS (
    SELECT lower(regexp_replace(regexp_replace(lga_population_name, '\([^(]*\)$', ''), '^\s+|\s+$', '', 'g')) AS k,
        lga_code, lga_population_name, lga_population
    FROM lga_lookup
),
names AS (SELECT lga_name, count(*) AS crash_rows FROM crash_extract WHERE lga_name IS NOT NULL GROUP BY lga_name)
SELECT lga_name, any_value(crash_rows) AS crash_rows, count(lga_code) AS matches,
    CASE WHEN count(lga_code) = 1 THEN min(lga_code) END AS lga_code,
    CASE WHEN count(lga_code) = 1 THEN min(lga_population_name) END AS official_name,
    CASE WHEN count(lga_code) = 1 THEN min(lga_population) END AS population
FROM names LEFT JOIN areas ON lower(regexp_replace(lga_name, '^\s+|\s+$', '', 'g')) = k
GROUP BY lga_name
