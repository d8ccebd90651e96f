"""Operators on small hand-made tables with their edge cases."""

import itertools
import random
from fractions import Fraction

from pyspark.sql import functions as F

from starmart.operators import quality as Q
from starmart.operators.clean import impute_group_median
from starmart.operators.lookup import match_contains, match_label, substrings
from starmart.operators.mining import association_rules, frequent_itemsets, raising_patterns, top_rules
from starmart.operators.relational import first_per_key, flags_to_rows, surrogate_key
from starmart.sources import reports


def test_two_pass_median_imputation(spark):
    rows = [("a", 10.0), ("a", 20.0), ("a", None), ("a", None), ("b", 60.0), ("c", None), ("Unknown", None), (None, None), ("-9", None)]
    df = spark.createDataFrame(rows, "age_group string, age double")
    out = {(r.age_group, i): r.age for i, r in enumerate(impute_group_median(df).collect())}
    vals = [v for _, v in sorted(out.items(), key=lambda kv: kv[0][1])]
    # a -> 15; Unknown, NULL and -9 -> overall median of 10, 20, 60 = 20; c -> median after
    # pass 1 of 10, 20, 15, 15, 60, 20, 20, 20 = 20.
    assert vals == [10.0, 20.0, 15.0, 15.0, 60.0, 20.0, 20.0, 20.0, 20.0]


def test_imputation_even_count_pass_two(spark):
    rows = [("a", 10.0), ("a", 20.0), ("a", None), ("a", None), ("b", 60.0), ("c", None), ("Unknown", None)]
    df = spark.createDataFrame(rows, "age_group string, age double")
    got = [r.age for r in impute_group_median(df).collect()]
    # After pass 1: 10, 20, 15, 15, 60, NULL, 20 -> median of six values is 17.5.
    assert got == [10.0, 20.0, 15.0, 15.0, 60.0, 17.5, 20.0]


def test_imputation_is_idempotent_and_keeps_values(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), ("b", None)], "age_group string, age double")
    once = impute_group_median(df)
    twice = impute_group_median(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_substrings(spark):
    got = spark.range(1).select(F.sort_array(substrings(F.lit("abc")))).first()[0]
    assert got == ["", "a", "ab", "abc", "b", "bc", "c"]
    assert spark.range(1).select(substrings(F.lit(""))).first()[0] == [""]


def test_match_contains_exact_first(spark):
    names = spark.createDataFrame([("Alpha",), ("Beta (C)",), ("Zed",), (None,)], "name string")
    lookup = spark.createDataFrame([(1, "North Alpha", 7.0), (2, "Alpha", 9.0), (3, "Beta (C) East", 4.0)], "pos int, lname string, pop double")
    exact = {r.name: r.pop for r in match_contains(names, "name", lookup, "lname", "pop", "pos").collect()}
    assert exact == {"Alpha": 9.0, "Beta (C)": 4.0, "Zed": None, None: None}
    literal = {r.name: r.pop for r in match_contains(names, "name", lookup, "lname", "pop", "pos", exact_first=False).collect()}
    assert literal["Alpha"] == 7.0


def test_match_label_tiers(spark):
    labels = spark.createDataFrame([("Very Remote Australia (NSW)",), ("Remote Australia",), ("Remote area, NSW",)], "label string")
    lookup = spark.createDataFrame(
        [(1, "Remote Australia (NSW)", "Remote", "NSW", 20.0), (2, "Very Remote Australia (NSW)", "Very Remote", "NSW", 5.0)],
        "pos int, area string, cat string, st string, pop double",
    )
    got = {r.label: r.pop for r in match_label(labels, "label", lookup, "area", "cat", "st", "pop", "pos").collect()}
    assert got == {"Very Remote Australia (NSW)": 5.0, "Remote Australia": None, "Remote area, NSW": 20.0}
    literal = {r.label: r.pop for r in match_label(labels, "label", lookup, "area", "cat", "st", "pop", "pos", exact_first=False).collect()}
    assert literal["Very Remote Australia (NSW)"] == 20.0


import pytest


def test_surrogate_key_is_dense_and_ordered(spark):
    df = spark.createDataFrame([(i % 7, None if i % 5 == 0 else str(i)) for i in range(500)], "k int, s string").repartition(9)
    keyed = surrogate_key(df, "id", ["k", "s"]).collect()
    ids = sorted(r.id for r in keyed)
    assert ids == list(range(1, 501))
    ordered = sorted(keyed, key=lambda r: r.id)
    expected = sorted(((r.k, r.s) for r in keyed), key=lambda x: (x[0], x[1] is not None, x[1] or ""))
    assert [(r.k, r.s) for r in ordered] == expected


def test_first_per_key(spark):
    df = spark.createDataFrame([(2001, 3, "x"), (2001, 1, "y"), (2002, 5, "z")], "year int, month int, v string")
    got = sorted(map(tuple, first_per_key(df, ["year"], ["month"]).collect()))
    assert got == [(2001, 1, "y"), (2002, 5, "z")]


def test_flags_to_rows_counts_every_flag(spark):
    df = spark.createDataFrame([(1, "Yes", "Yes"), (2, "No", "Yes"), (3, "No", "No")], "id int, bus string, art string")
    got = sorted(map(tuple, flags_to_rows(df, [("Bus", "bus"), ("Articulated Truck", "art")], "t").select("id", "t").collect()))
    assert got == [(1, "Articulated Truck"), (1, "Bus"), (2, "Articulated Truck")]


def test_duplicates_with_nulls(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,), (None,)], "k long")
    r = Q.check_duplicates(df, "t", ["k"]).first()
    assert (r.row_count, r.duplicates, r.duplicate_percentage) == (6, 3, 50.0)
    empty = spark.createDataFrame([], "k long")
    e = Q.check_duplicates(empty, "t", ["k"]).first()
    assert (e.row_count, e.duplicates, e.duplicate_percentage) == (0, 0, 0.0)


def test_referential_integrity_counts_keys(spark):
    parent = spark.createDataFrame([(1,), (2,)], "crash_id long")
    child = spark.createDataFrame([(1,), (3,), (3,), (None,)], "crash_id long")
    r = Q.referential_integrity(parent, child, "crash_id", "c").first()
    assert (r.parent_keys, r.child_keys, r.orphan_keys, r.orphan_rows, r.sample_orphans) == (2, 2, 1, 2, [3])


def test_null_profile_and_patterns(spark):
    df = spark.createDataFrame([(1, None, "x"), (None, None, "-9"), (3, "a", None)], "a long, b string, c string")
    prof = {r.column_name: (r.null_count, r.null_percentage) for r in Q.null_percentage(df, "t").collect()}
    assert prof == {"a": (1, 33.33), "b": (2, 66.67), "c": (1, 33.33)}
    pats = {tuple(r.null_columns): r.rows for r in Q.missing_patterns(df).collect()}
    assert pats == {("b",): 1, ("a", "b"): 1, ("c",): 1}
    comp = Q.completeness(df, "t").first()
    assert (comp.cells, comp.null_cells, comp.affected_columns) == (9, 4, ["a", "b", "c"])


def test_check_pattern_and_dates(spark):
    df = spark.createDataFrame([("09:05",), ("90:50",), ("un:kn",), ("00:-9",), (None,), ("un:kn",)], "time string")
    r = Q.check_pattern(df, "time").first()
    assert (r.bad_count, r.distinct_bad, r.samples) == (3, 2, ["00:-9", "un:kn"])
    dates = spark.createDataFrame([("2014-07-01",), ("2014-02-30",), (None,), ("2014-7-1",)], "date string")
    d = Q.check_dates(dates, "date").first()
    assert (d.verdict, d.checked, d.invalid) == ("invalid", 3, 2)


def test_report_parsers(spark):
    # Made-up report lines for the test.
    lga = [
        "Preamble", "LGA Code,LGA Name,Estimated Resident Population", "10,Alpha,1200", '11,"Beta, East",300',
        "12,Gamma,n.a.", ",Total,1500", "", "13, Delta ,45.0", "Footnote",
    ]
    rem = ["Major Cities of Australia (NSW),500", "Remote Australia (NSW),20", "NSW,Major Cities,7"]
    rows = [("lga_population_2021.csv", i, v) for i, v in enumerate(lga)] + [("remoteness_population_2021.csv", i, v) for i, v in enumerate(rem)]
    lines = spark.createDataFrame(rows, "file string, line_no long, line string")
    got = sorted((r.lga_code, r.lga_name, r.lga_population) for r in reports.extract_after_header(lines).collect())
    assert got == [("10", "Alpha", 1200.0), ("11", "Beta, East", 300.0), ("13", "Delta", 45.0)]
    blocks = sorted((r.state, r.remoteness_category, r.population) for r in reports.extract_blocks(lines).collect())
    assert blocks == [("NSW", "Major Cities", 7.0), ("NSW", "Remote", 20.0)]
    none = spark.createDataFrame([("lga_population_2021.csv", 0, "no header here")], "file string, line_no long, line string")
    assert reports.extract_after_header(none).count() == 0


def test_number_lines_under_any_split(spark, scratch):
    import os

    # Made-up report text for the test, with blank lines and a long line.
    text = ["first", "", "x" * 5000, "a,b,c", "", "last line"] * 40
    for name in ("one.csv", "two.csv"):
        with open(os.path.join(scratch, name), "w") as fh:
            fh.write("\n".join(text))
    expected = sorted((n, i, v) for n in ("one.csv", "two.csv") for i, v in enumerate(text))
    for split in ("1000", "64kb", "128mb"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        spark.conf.set("spark.sql.files.openCostInBytes", "1000")
        got = sorted(map(tuple, reports.number_lines(spark, scratch).collect()))
        assert got == expected, split
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def brute_force_sets(baskets, min_count):
    counts = {}
    for b in baskets:
        items = sorted(set(x for x in (b or []) if x is not None))
        for k in range(1, len(items) + 1):
            for combo in itertools.combinations(items, k):
                counts[combo] = counts.get(combo, 0) + 1
    return {k: v for k, v in counts.items() if v >= min_count}


def test_itemsets_and_rules_match_brute_force(spark):
    # Five baskets {a, b, c} and five {d}: eight itemsets, twelve rules of lift 2.
    baskets = [["a", "b", "c"]] * 5 + [["d"]] * 5
    df = spark.createDataFrame([(b,) for b in baskets], "items array<string>")
    sets = frequent_itemsets(df, 0.2)
    assert sets.count() == 8
    rules = association_rules(sets, 10).collect()
    assert len(rules) == 12 and all(abs(r.lift - 2.0) < 1e-12 for r in rules)


def test_itemsets_odd_baskets(spark):
    # Repeats, NULL items, empty and NULL lists; n counts them all.
    baskets = [["a", "a", "b"], ["a", None], [], None, ["b", "c"], ["a", "b", "c"], ["state=nan", "a"]]
    df = spark.createDataFrame([(b,) for b in baskets], "items array<string>")
    n = len(baskets)
    for support in (0.2, 0.3, 2 / 7):
        min_count = -(-int(round(support * n * 1e9)) // int(1e9))
        want = brute_force_sets(baskets, max(1, min_count))
        got = {tuple(r.items): r.freq for r in frequent_itemsets(df, support).collect()}
        assert got == want, support


def test_rules_brute_force_on_exported_baskets(spark, sf001):
    from starmart.sources import tables

    baskets = [r.items for r in tables.baskets(spark, sf001).collect()]
    n = len(baskets)
    df = tables.baskets(spark, sf001)
    for support_den in (5, 50):
        sets = brute_force_sets(baskets, 1)
        frequent = {k: v for k, v in sets.items() if v * support_den >= n}
        want = set()
        for s, fs in frequent.items():
            for k in range(1, len(s)):
                for a in itertools.combinations(s, k):
                    c = tuple(x for x in s if x not in a)
                    if n * fs >= frequent[a] * frequent[c]:
                        want.add((a, c))
        got_sets = frequent_itemsets(df, 1 / support_den)
        got = {(tuple(r.antecedents), tuple(r.consequents)) for r in association_rules(got_sets, n).collect()}
        assert got == want
    top = top_rules(association_rules(frequent_itemsets(df, 0.2), n, keep_counts=True), n, 10).collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    lifts = [r.lift for r in top]
    assert lifts == sorted(lifts, reverse=True)


def test_generate_report(spark):
    df = spark.createDataFrame([(1, "a", 2.0), (1, "a", 2.0), (2, None, 4.0), (3, "b", None)], "k long, s string, x double")
    rep = {(r.column_name, r.metric): r.value for r in Q.generate_report(df, "t", "k").collect()}
    assert rep[(None, "row_count")] == "4"
    assert rep[(None, "duplicate_rows")] == "1" and rep[("k", "duplicate_keys")] == "1"
    assert rep[("s", "null_count")] == "1" and rep[("s", "distinct_count")] == "2"
    assert rep[("s", "top_1")] == "a (2)" and rep[("x", "approx_median")] == "2.0"
    assert rep[("k", "type")] == "bigint" and rep[("x", "null_percentage")] == "25.0"


def test_project_and_canonical_date(spark):
    import datetime

    from starmart.operators.clean import canonical_date
    from starmart.operators.relational import project

    df = spark.createDataFrame([(1, datetime.date(2014, 7, 1)), (2, None)], "a long, date date")
    assert project(df, {"a": "b"}).columns == ["b"]
    assert [r.date for r in canonical_date(df).collect()] == ["2014-07-01", None]
    text = spark.createDataFrame([("2014-07-01",), ("junk",)], "date string")
    assert [r.date for r in canonical_date(text).collect()] == ["2014-07-01", None]
    assert canonical_date(df, "missing").columns == df.columns


def test_lookups_on_empty_inputs(spark):
    names = spark.createDataFrame([], "name string")
    lookup = spark.createDataFrame([(1, "Alpha", 9.0)], "pos int, lname string, pop double")
    assert match_contains(names, "name", lookup, "lname", "pop", "pos").count() == 0
    some = spark.createDataFrame([("Alpha",)], "name string")
    empty_lookup = spark.createDataFrame([], "pos int, lname string, pop double")
    assert [r.pop for r in match_contains(some, "name", empty_lookup, "lname", "pop", "pos").collect()] == [None]


def test_one_hot_matches_baskets(spark):
    from starmart.operators.mining import item_numbers, one_hot

    baskets = [(1, ["b", "a", "a"]), (2, None), (3, ["c", None]), (4, [])]
    df = spark.createDataFrame(baskets, "basket_id long, items array<string>")
    numbers = item_numbers(df)
    assert {r.item: r.item_id for r in numbers.collect()} == {"a": 1, "b": 2, "c": 3}
    assert {r.basket_id: r.item_ids for r in one_hot(df, numbers, "basket_id").collect()} == {1: [1, 2], 2: [], 3: [3], 4: []}


def test_rules_of_billions_of_baskets(spark):
    from starmart.operators.mining import association_rules, top_rules

    big = 4_000_000_000
    sets = spark.createDataFrame([(["a"], big), (["b"], big), (["c"], big - 1), (["a", "b"], big - 5), (["a", "c"], big - 6)], "items array<string>, freq long")
    n = 5_000_000_000
    rules = association_rules(sets, n, 1.0, keep_counts=True)
    assert rules.count() == 4
    # both lifts round to nearly the same double: n(f-5)/f^2 against n(f-6)/(f(f-1))
    best = [(r.antecedents, r.consequents) for r in top_rules(rules, n, 4).collect()]
    assert best == [(["a"], ["b"]), (["b"], ["a"]), (["a"], ["c"]), (["c"], ["a"])]


def test_extracts_with_doubled_quotes_other_orders_and_absent_flags(spark, scratch):
    from starmart.sources.extracts import read_extract

    top = "t\n\n\n\n"
    with open(f"{scratch}/a.csv", "w", encoding="utf-8") as f:
        f.write(top + 'Crash ID,State,National LGA Name 2021,Bus Involvement\n1,NSW,"Smith ""Big"", North",Yes\n2,Vic,"ends in \\",No\n')
    with open(f"{scratch}/b.csv", "w", encoding="utf-8") as f:
        f.write(top + "Crash ID,National LGA Name 2021,State\n3,West,Qld\n")
    columns = ["crash_id", "state", "lga_name", "bus_involvement"]
    rows = read_extract(spark, scratch, {"crash_id": "bigint"}, columns=columns, optional=["bus_involvement"]).orderBy("crash_id").collect()
    assert [tuple(r) for r in rows] == [(1, "NSW", 'Smith "Big", North', "Yes"), (2, "Vic", "ends in \\", "No"), (3, "Qld", "West", None)]
    with pytest.raises(ValueError):
        read_extract(spark, scratch, {}, columns=columns)


def test_report_statistics_of_empty_and_single_values(spark):
    df = spark.createDataFrame([(1, None), (None, None)], "x long, y double")
    rep = {(r.column_name, r.metric): r.value for r in Q.generate_report(df, "t").collect()}
    assert float(rep[("x", "mean")]) == 1.0 and rep[("x", "stddev")] is None
    assert rep[("y", "mean")] is None and rep[("y", "distinct_count")] == "0"


def test_item_numbers_name_the_columns_of_the_matrix(spark, sf0001):
    from starmart.plans import mining
    from starmart.sources import tables

    names = {r.item_id: r.item for r in mining.basket_item_numbers(spark, sf0001).collect()}
    assert sorted(names) == list(range(1, len(names) + 1)) and list(names[i] for i in sorted(names)) == sorted(names.values())
    items = {r.basket_id: set(r["items"] or []) - {None} for r in tables.baskets(spark, sf0001).collect()}
    assert {r.basket_id: {names[i] for i in r.item_ids} for r in mining.one_hot_baskets(spark, sf0001).collect()} == items


def test_raising_patterns_beat_every_part(spark):
    rng = random.Random(3)
    rows = [([x for x in (rng.choice("ab"), rng.choice("cde"), rng.choice(["f", "g", None]), "always") if x or rng.random() < 0.5], rng.random() < 0.2) for _ in range(400)]
    rows += [(["a", "c", "f"], True)] * 30 + [(None, True), ([], None), (["a", "a"], False)]
    sets = [(frozenset(x for x in items or [] if x), bool(hit)) for items, hit in rows]
    every = {frozenset(c) for items, _ in sets for k in range(len(items) + 1) for c in itertools.combinations(items, k)}
    counts = {s: (sum(s <= items for items, _ in sets), sum(hit for items, hit in sets if s <= items)) for s in every}
    share = {s: Fraction(hits, n) for s, (n, hits) in counts.items()}
    want = {tuple(sorted(s)): counts[s] for s in every if s and counts[s][0] * 20 >= len(rows) and all(share[s] > share[t] for t in every if t < s)}
    baskets = spark.createDataFrame(rows, "items array<string>, hit boolean")
    got = raising_patterns(baskets, "hit", 0.05).collect()
    assert {tuple(r["items"]): (r.n, r.flagged) for r in got} == want and len(got) == len(want) > 3
    assert raising_patterns(baskets.where("NOT hit"), "hit").count() == raising_patterns(baskets.limit(0), "hit").count() == 0


def test_whole_rows_are_compared_by_digest(spark):
    rows = [(1, None, ["a", "b"], -0.0), (1, None, ["a", "b"], 0.0), (None, 1, ["a", "b"], 0.0), (1, None, ["a,b"], 0.0), (1, None, ["b", None], 0.0), (1, None, [None, "b"], 0.0)]
    df = spark.createDataFrame(rows, "a int, b int, items array<string>, x double")
    found = Q.check_duplicates(df, "t")
    assert found.first().duplicates == 1
    assert "items" not in [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line][0]


def test_missing_rows_counts_repeats_and_moves_no_equal_rows(spark):
    df = spark.createDataFrame([(i % 50, f"n{i % 7}") for i in range(700)], "a int, b string")
    assert Q.missing_rows(df, df.orderBy("b")).count() == 0
    assert Q.missing_rows(df.unionByName(df.limit(3)), df).count() == 3
    assert Q.missing_rows(df, df.where("a <> 3")).count() == df.where("a = 3").count()
