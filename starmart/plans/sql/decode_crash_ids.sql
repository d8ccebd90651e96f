WITH r AS (SELECT crash_id,
    CAST(substr(CAST(crash_id AS VARCHAR), 1, 4) AS INTEGER) AS id_year,
    CASE substr(CAST(crash_id AS VARCHAR), 5, 1) WHEN '1' THEN 'NSW' WHEN '2' THEN 'VIC' WHEN '3' THEN 'QLD' WHEN '4' THEN 'SA'
        WHEN '5' THEN 'WA' WHEN '6' THEN 'TAS' WHEN '7' THEN 'NT' WHEN '8' THEN 'ACT' END AS id_state,
    CASE WHEN regexp_full_match(regexp_replace(year, '^\s+|\s+$', '', 'g'), '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(regexp_replace(year, '^\s+|\s+$', '', 'g'), '^([0-9]+)', 1) AS BIGINT) END AS y,
    upper(state) AS s FROM crash_extract)
SELECT crash_id, id_year, id_state, bool_and(y = id_year) AS year_agrees, bool_and(s = id_state) AS state_agrees
FROM r GROUP BY crash_id, id_year, id_state
