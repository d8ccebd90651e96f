WITH x AS (SELECT 1)
SELECT grouping, group_value, missing, total, CASE WHEN total > 0 AND missing IS NOT NULL THEN ((2 * 100 * 100 * CAST(missing AS HUGEINT) + total) // (2 * total)) / 100.0 END AS missing_percentage FROM (
    SELECT 'state' AS grouping, state AS group_value, count(*) FILTER (WHERE sa4_name IS NULL) AS missing, count(*) AS total
    FROM crash_extract WHERE state IS NOT NULL GROUP BY state
    UNION ALL
    SELECT 'remoteness_area', remoteness_area, count(*) FILTER (WHERE sa4_name IS NULL), count(*)
    FROM crash_extract WHERE remoteness_area IS NOT NULL GROUP BY remoteness_area)
