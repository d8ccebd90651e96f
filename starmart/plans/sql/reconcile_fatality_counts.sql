WITH said AS (
    SELECT DISTINCT person_id, crash_id, delivery, road_user, gender, age, age_group, coalesce(withdrawn, false) AS withdrawn
    FROM person_deliveries
    QUALIFY delivery = max(delivery) OVER (PARTITION BY person_id)
),
persons AS (
    SELECT * FROM said QUALIFY count(*) OVER (PARTITION BY person_id) = 1 AND NOT withdrawn
),
named AS (SELECT crash_id, count(*) AS persons FROM persons GROUP BY crash_id),
stated AS (
    SELECT crash_id, coalesce(list_sort(list(DISTINCT number_fatalities) FILTER (number_fatalities <> -9)), []) AS stated_counts
    FROM crash_extract GROUP BY crash_id
)
SELECT crash_id, coalesce(stated_counts, []) AS stated_counts, coalesce(persons, 0) AS persons,
       CASE WHEN stated_counts IS NULL THEN 'no crash record'
            WHEN len(stated_counts) = 0 THEN 'uncounted'
            WHEN list_contains(stated_counts, coalesce(persons, 0)) THEN 'agrees'
            ELSE 'differs' END AS status
FROM stated FULL JOIN named USING (crash_id)
