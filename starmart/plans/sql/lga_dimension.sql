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
)
SELECT * FROM lgadim
