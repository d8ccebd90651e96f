-- One row per person and delivery, absent persons as a NULL record, then runs of equal records.
WITH said AS (
    SELECT DISTINCT person_id, delivery, coalesce(withdrawn, false) AS withdrawn,
           {'crash_id': crash_id, 'road_user': road_user, 'gender': gender, 'age': age, 'age_group': age_group} AS r
    FROM person_deliveries
),
per_delivery AS (
    SELECT person_id, delivery, CASE WHEN count(*) = 1 AND NOT bool_or(withdrawn) THEN any_value(r) END AS r
    FROM said GROUP BY person_id, delivery
),
changes AS (
    SELECT person_id, delivery, r FROM per_delivery
    QUALIFY r IS DISTINCT FROM lag(r) OVER (PARTITION BY person_id ORDER BY delivery)
),
spans AS (
    SELECT *, lead(delivery) OVER (PARTITION BY person_id ORDER BY delivery) AS valid_to FROM changes
)
SELECT person_id, r.crash_id AS crash_id, r.road_user AS road_user, r.gender AS gender, r.age AS age, r.age_group AS age_group,
       delivery AS valid_from, valid_to
FROM spans WHERE r IS NOT NULL
