WITH n AS (SELECT time AS raw_time, count(*) AS rows,
    substr(lpad(replace(time, ':', ''), CAST(greatest(length(replace(time, ':', '')), 4) AS INTEGER), '0'), 1, 2) || ':' ||
    substr(lpad(replace(time, ':', ''), CAST(greatest(length(replace(time, ':', '')), 4) AS INTEGER), '0'), 3, 2) AS normalised
    FROM crash_extract WHERE time IS NOT NULL GROUP BY time)
SELECT raw_time, normalised, regexp_full_match(normalised, '[0-9]{2}:[0-9]{2}') AS shape_ok,
    coalesce(regexp_full_match(normalised, '[0-9]{2}:[0-9]{2}') AND TRY_CAST(substr(normalised, 1, 2) AS INTEGER) BETWEEN 0 AND 23
        AND TRY_CAST(substr(normalised, 4, 2) AS INTEGER) BETWEEN 0 AND 59, false) AS valid, rows
FROM n
