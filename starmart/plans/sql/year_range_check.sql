WITH x AS (SELECT 1)
SELECT 'crash_extract' AS table_name,
    count(*) FILTER (WHERE regexp_full_match(regexp_replace(year, '^\s+|\s+$', '', 'g'), '[0-9]+(\.[0-9]+)?') AND NOT coalesce(TRY_CAST(regexp_extract(regexp_replace(year, '^\s+|\s+$', '', 'g'), '^([0-9]+)', 1) AS BIGINT) BETWEEN 2001 AND 2023, false)) AS violations,
    count(*) FILTER (WHERE year IS NOT NULL AND NOT regexp_full_match(regexp_replace(year, '^\s+|\s+$', '', 'g'), '[0-9]+(\.[0-9]+)?')) AS unparseable,
    count(*) FILTER (WHERE year IS NULL) AS nulls FROM crash_extract
UNION ALL SELECT 'fatality_extract' AS table_name,
    count(*) FILTER (WHERE regexp_full_match(regexp_replace(year, '^\s+|\s+$', '', 'g'), '[0-9]+(\.[0-9]+)?') AND NOT coalesce(TRY_CAST(regexp_extract(regexp_replace(year, '^\s+|\s+$', '', 'g'), '^([0-9]+)', 1) AS BIGINT) BETWEEN 2001 AND 2023, false)) AS violations,
    count(*) FILTER (WHERE year IS NOT NULL AND NOT regexp_full_match(regexp_replace(year, '^\s+|\s+$', '', 'g'), '[0-9]+(\.[0-9]+)?')) AS unparseable,
    count(*) FILTER (WHERE year IS NULL) AS nulls FROM fatality_extract
