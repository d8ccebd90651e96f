WITH b AS (SELECT basket_id, list_sort(list_distinct(list_filter(coalesce(items, []::VARCHAR[]), lambda x: x IS NOT NULL))) AS s FROM baskets),
n AS (SELECT count(*) AS n FROM baskets),
subs AS (
    SELECT list_filter(s, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS items
    FROM b, LATERAL (SELECT unnest(range(1, CAST(pow(2, len(s)) AS BIGINT))) AS m)
    WHERE len(s) > 0
),
freq AS (SELECT items, count(*) AS freq FROM subs GROUP BY items HAVING count(*) * 5 >= (SELECT n FROM n)),
splits AS (
    SELECT f.items AS s, f.freq AS fs, list_filter(f.items, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS a,
        list_filter(f.items, lambda x, i: ((m >> (i - 1)) & 1) = 0) AS c
    FROM freq f, LATERAL (SELECT unnest(range(1, CAST(pow(2, len(f.items)) AS BIGINT) - 1)) AS m) WHERE len(f.items) >= 2
),
r AS (
    SELECT sp.a AS antecedents, sp.c AS consequents, sp.fs / (SELECT n FROM n) AS support, sp.fs / fa.freq AS confidence,
        CAST((SELECT n FROM n) * sp.fs AS DOUBLE) / CAST(fa.freq * fc.freq AS DOUBLE) AS lift
    FROM splits sp JOIN freq fa ON fa.items = sp.a JOIN freq fc ON fc.items = sp.c
    WHERE CAST((SELECT n FROM n) AS HUGEINT) * sp.fs >= CAST(fa.freq AS HUGEINT) * fc.freq
)
SELECT * FROM r
