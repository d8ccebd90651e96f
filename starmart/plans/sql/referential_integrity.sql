WITH x AS (SELECT 1)
SELECT 'fatality_extract' AS child_table,
    (SELECT count(DISTINCT crash_id) FROM crash_extract) AS parent_keys,
    (SELECT count(DISTINCT crash_id) FROM fatality_extract) AS child_keys,
    (SELECT count(DISTINCT crash_id) FROM fatality_extract WHERE crash_id NOT IN (SELECT crash_id FROM crash_extract)) AS orphan_keys,
    (SELECT count(*) FROM fatality_extract WHERE crash_id IS NOT NULL AND crash_id NOT IN (SELECT crash_id FROM crash_extract)) AS orphan_rows,
    coalesce((SELECT list(crash_id ORDER BY crash_id) FROM (SELECT DISTINCT crash_id FROM fatality_extract WHERE crash_id NOT IN (SELECT crash_id FROM crash_extract) ORDER BY crash_id LIMIT 5)), []::BIGINT[]) AS sample_orphans
UNION ALL SELECT 'baskets' AS child_table,
    (SELECT count(DISTINCT crash_id) FROM crash_extract) AS parent_keys,
    (SELECT count(DISTINCT crash_id) FROM baskets) AS child_keys,
    (SELECT count(DISTINCT crash_id) FROM baskets WHERE crash_id NOT IN (SELECT crash_id FROM crash_extract)) AS orphan_keys,
    (SELECT count(*) FROM baskets WHERE crash_id IS NOT NULL AND crash_id NOT IN (SELECT crash_id FROM crash_extract)) AS orphan_rows,
    coalesce((SELECT list(crash_id ORDER BY crash_id) FROM (SELECT DISTINCT crash_id FROM baskets WHERE crash_id NOT IN (SELECT crash_id FROM crash_extract) ORDER BY crash_id LIMIT 5)), []::BIGINT[]) AS sample_orphans
