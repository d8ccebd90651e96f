WITH x AS (SELECT 1)
SELECT total, both_missing, CASE WHEN total > 0 AND both_missing IS NOT NULL THEN ((2 * 100 * 100 * CAST(both_missing AS HUGEINT) + total) // (2 * total)) / 100.0 END AS both_missing_percentage
FROM (SELECT count(*) AS total, count(*) FILTER (WHERE sa4_name IS NULL AND lga_name IS NULL) AS both_missing FROM crash_extract)
