WITH b AS (SELECT basket_id, list_sort(list_distinct(list_filter(coalesce(items, []::VARCHAR[]), lambda x: x IS NOT NULL))) AS s FROM baskets),
n AS (SELECT count(*) AS n FROM baskets),
subs AS (
    SELECT list_filter(s, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS items
    FROM b, LATERAL (SELECT unnest(range(1, CAST(pow(2, len(s)) AS BIGINT))) AS m)
    WHERE len(s) > 0
),
freq AS (SELECT items, count(*) AS freq FROM subs GROUP BY items HAVING count(*) * 5 >= (SELECT n FROM n))
SELECT items, freq, freq / (SELECT n FROM n) AS support FROM freq
