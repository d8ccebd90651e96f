"""Merging deliveries of persons, and settling crashes by them, on rows made up here."""

import random

from starmart.plans import persons

SCHEMA = "person_id long, crash_id long, delivery int, road_user string, gender string, age double, age_group string, withdrawn boolean"


def row(person, delivery, age, withdrawn=None, crash=1):
    return (person, crash, delivery, "Driver", "Male", age, None, withdrawn)


ROWS = [
    row(1, 1, 30.0), row(1, 1, 30.0), row(1, 3, 31.0),  # sent twice, then corrected
    row(2, 1, 40.0), row(2, 2, 40.0, True), row(2, 4, 40.0),  # withdrawn, then sent again
    row(3, 1, 50.0), row(3, 2, 51.0), row(3, 2, None),  # one delivery says two things
    row(4, 2, None), row(4, 2, None, False), row(4, 5, None, True),  # a missing flag means not withdrawn
    row(5, 7, 20.0, crash=9),
]


def test_merge_ignores_order_and_repeats(spark):
    for seed in range(3):
        rows = ROWS + random.Random(seed).sample(ROWS, 6)
        random.Random(seed).shuffle(rows)
        df = spark.createDataFrame(rows, SCHEMA)
        got = {r.person_id: (r.delivery, r.age) for r in persons.current_persons(df).collect()}
        assert got == {1: (3, 31.0), 2: (4, 40.0), 5: (7, 20.0)}
        assert sorted(((r.person_id, r.age) for r in persons.conflicts(df).collect()), key=repr) == [(3, 51.0), (3, None)]


def test_one_person_with_most_rows_is_combined_before_the_shuffle(spark):
    df = spark.range(200_000).selectExpr(
        "IF(id % 3 = 0, id, 7) person_id", "id % 5 crash_id", "CAST(id % 100 AS INT) delivery", "'Driver' road_user", "'Male' gender",
        "CAST(id % 100 AS DOUBLE) age", "'x' age_group", "false withdrawn")
    plan = persons.latest_rows(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("partial_max") == 1 and plan.count("Exchange") == 1
    assert persons.current_persons(df).where("person_id <> 7").count() == 66_667


def test_history_gives_the_table_after_any_delivery(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    spans = persons.history(df).collect()
    for d in range(8):
        held = {(r.person_id, r.crash_id, r.age) for r in spans if r.valid_from <= d and (r.valid_to is None or r.valid_to > d)}
        now = persons.current_persons(df.where(df.delivery <= d)).collect()
        assert held == {(r.person_id, r.crash_id, r.age) for r in now}


def test_reconcile_lists_crashes_of_either_side(spark):
    crashes = spark.createDataFrame([(1, 2), (1, 2), (1, 1), (2, -9), (3, 0), (4, 3)], "crash_id long, number_fatalities int")
    killed = spark.createDataFrame([(1,), (1,), (4,), (8,)], "crash_id long")
    got = {r.crash_id: (r.stated_counts, r.persons, r.status) for r in persons.reconcile(crashes, killed).collect()}
    assert got == {1: ([1, 2], 2, "agrees"), 2: ([], 0, "uncounted"), 3: ([0], 0, "agrees"), 4: ([3], 1, "differs"), 8: ([], 1, "no crash record")}


def test_settled_crashes_follow_the_version_that_counts_right(spark):
    crashes = spark.createDataFrame(
        [(1, "NSW", 2), (1, "Vic", 1), (2, "Qld", 5), (3, "SA", 4), (3, None, 4), (4, "WA", None), (4, "WA", 2)], "crash_id long, state string, number_fatalities int")
    killed = spark.createDataFrame([(1,), (1,), (3,)], "crash_id long")
    got = {r.crash_id: tuple(r)[1:] for r in persons.settle(crashes, killed).collect()}
    assert got == {1: ("NSW", 2, 2, 2, True), 2: ("Qld", 5, 1, 0, True), 3: (None, 4, 2, 1, False), 4: ("WA", None, 2, 0, False)}
