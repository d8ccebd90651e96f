"""The SQL text of the star queries, over the registered views, equals the DataFrame jobs."""

from starmart.plans import analytics, star_sql


def test_sql_text_equals_dataframe_queries(spark, sf0001, scratch):
    star_sql.register(spark, sf0001, out_dir=f"{scratch}/star")
    for name in star_sql.STAR_SQL:
        got = sorted(map(tuple, star_sql.run(spark, name).collect()), key=repr)
        want = sorted(map(tuple, getattr(analytics, name)(spark, sf0001).collect()), key=repr)
        assert got == want, name
