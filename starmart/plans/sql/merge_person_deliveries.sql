WITH said AS (
    SELECT DISTINCT person_id, crash_id, delivery, road_user, gender, age, age_group, coalesce(withdrawn, false) AS withdrawn
    FROM person_deliveries
    QUALIFY delivery = max(delivery) OVER (PARTITION BY person_id)
)
SELECT person_id, crash_id, delivery, road_user, gender, age, age_group
FROM said
QUALIFY count(*) OVER (PARTITION BY person_id) = 1 AND NOT withdrawn
