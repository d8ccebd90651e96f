"""Stored tables refreshed by year, faithful CSV, changing extracts and name conforming."""

import os

import pytest
from pyspark.sql import functions as F

from starmart import constants as C
from starmart.functions.text import in_year_window
from starmart.operators.lookup import match_spelling
from starmart.plans import analytics, releases, warehouse, year_profiles
from starmart.plans.reference_sql import all_sql
from starmart.plans.star import Star
from starmart.sources import tables

# Made-up texts that a careless CSV writer or reader changes.
ODD_TEXTS = [None, "", " ", " a ", '"', '""', 'say "hi"', "a,b", "\\", '\\"', "a\\", "two\nlines", "\n", "\r", "a\r\nb", "\t", "NULL", "#x", "'", "é"]


def files(path: str) -> dict[str, int]:
    """Every data file below a folder with its time of change."""
    found = [os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")]
    return {f: os.stat(f).st_mtime_ns for f in found}


def test_refresh_replaces_only_the_years_of_the_release(spark, sf0001, scratch):
    crashes, path = tables.crashes(spark, sf0001), f"{scratch}/fact"
    first = in_year_window("year", 2001, 2019) | (in_year_window("year", 2020, 2021) & (F.col("crash_id") % 2 == 1))
    releases.store_monthly_fact(spark, crashes.where(first), path)
    before = files(path)
    want = sorted(map(tuple, Star(spark, sf0001).monthly_fact.collect()), key=repr)
    for _ in range(2):
        fact = releases.refresh_monthly_fact(spark, crashes.where(in_year_window("year", 2020, 2023)), path)
        assert sorted(map(tuple, fact.collect()), key=repr) == want
    old = {f: t for f, t in before.items() if not any(f"year={y}" in f for y in range(2020, 2024))}
    assert old and old.items() <= files(path).items() and not (before.keys() - old.keys()) & files(path).keys()


def test_places_keep_their_ids(spark, sf0001, scratch):
    crashes, lines = tables.crashes(spark, sf0001), tables.report_lines(spark, sf0001)
    releases.store_places(spark, crashes.where(in_year_window("year", 2001, 2005)), lines, scratch)
    known = {r.lga_name: r.lga_id for r in spark.read.parquet(f"{scratch}/lga_dimension").collect()}
    got = [list(map(tuple, releases.refresh_places(spark, crashes.where(in_year_window("year", 2005, 2023)), lines, scratch).collect())) for _ in range(2)]
    assert got[0] == got[1]
    ids = {name: i for d, i, name, *_ in got[0] if d == "lga_dimension"}
    new = sorted(ids.keys() - known.keys(), key=str.encode)
    assert new and known.items() <= ids.items() and [ids[n] for n in new] == list(range(len(known) + 1, len(ids) + 1))
    rows = Star(spark, sf0001).crashes
    for dimension, name in (("lga_dimension", "lga_name"), ("population_dimension", "remoteness_area")):
        count = {r[name]: r["count"] for r in rows.groupBy(name).count().collect() if r[name] not in (None, "Unknown")}
        assert {n: rows for d, _, n, _, rows in got[0] if d == dimension} == count


def test_csv_export_keeps_every_text(spark, scratch):
    odd = spark.createDataFrame([(i, a, b) for i, a in enumerate(ODD_TEXTS) for b in ODD_TEXTS], "id int, a string, b string")
    dates = spark.sql("SELECT DATE'2020-02-29' d, 0.1D x, CAST(NULL AS BIGINT) n UNION ALL SELECT NULL, NULL, 5 UNION ALL SELECT NULL, NULL, 5")
    got = {r.table_name: r for r in warehouse.export_csv({"odd": odd, "dates": dates, "none": odd.limit(0)}, scratch).collect()}
    assert [(got[n].row_count, got[n].changed_rows) for n in ("odd", "dates", "none")] == [(len(ODD_TEXTS) ** 2, 0), (3, 0), (0, 0)]
    assert got["none"].column_names == ["id", "a", "b"]
    # what has changed is found, repeats counted
    back = spark.createDataFrame([(5,), (5,), (6,)], "n long").exceptAll(spark.createDataFrame([(5,), (6,)], "n long"))
    assert back.count() == 1


def extract(scratch: str, name: str, columns: list[str], rows: list[dict]) -> None:
    """Write a made-up extract: two preamble lines, a header, records."""
    def field(v):
        return "" if v is None else '"' + str(v).replace('"', '""') + '"'

    with open(f"{scratch}/{name}.csv", "w", encoding="utf-8", newline="") as out:
        out.write("\n".join(["made up", "", ",".join(columns), *[",".join(field(r.get(c)) for c in columns) for r in rows]]) + "\n")


def test_extracts_of_other_shapes_keep_every_text(spark, scratch):
    rows = [{**dict.fromkeys(C.CRASH_COLUMNS), "crash_id": 20_201_000 + i, "year": "2020", "month": 3, "number_fatalities": 1,
             "bus_involvement": "Yes", "lga_name": t, "crash_type": t} for i, t in enumerate(ODD_TEXTS)]
    flags = [flag for flag, _ in C.VEHICLE_PRIORITY]
    extract(scratch, "a", [c for c in C.CRASH_COLUMNS if c not in flags], rows[::2])
    extract(scratch, "b", C.CRASH_COLUMNS[::-1], rows[1::2])
    got = warehouse.ingest_crash_extract(spark, f"{scratch}/*.csv", f"{scratch}/clean", skip_rows=2).collect()
    assert {r.crash_id: (r.lga_name, r.crash_type) for r in got} == {r["crash_id"]: (r["lga_name"],) * 2 for r in rows}
    assert {r.crash_id: r.bus_involvement for r in got} == {r["crash_id"]: "Yes" if i % 2 else None for i, r in enumerate(rows)}
    extract(scratch, "c", C.CRASH_COLUMNS[:-1], rows[:1])
    with pytest.raises(ValueError, match="time_of_day"):
        warehouse.ingest_crash_extract(spark, f"{scratch}/*.csv", f"{scratch}/refused", skip_rows=2)


def test_spellings_of_one_name_get_one_area(spark):
    names = spark.createDataFrame([("Abc",), ("ABC",), ("Abc \t",), ("Ab c",), ("Xy",), (None,)], "name string")
    areas = spark.createDataFrame([("abc", 1), (" xy", 2), ("XY", 3), (None, 4)], "area string, code int")
    got = {r.name: (r.matches, r.code) for r in match_spelling(names, "name", areas, "area", ["code"]).collect()}
    assert got == {"Abc": (1, 1), "ABC": (1, 1), "Abc \t": (1, 1), "Ab c": (0, None), "Xy": (2, None), None: (0, None)}


def test_year_slice_needs_no_persons(spark, sf0001, scratch):
    tables.crashes(spark, sf0001).write.parquet(f"{scratch}/crash_extract.parquet")
    got = warehouse.year_slice_from_stored_fact(spark, scratch).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, analytics.slice_year_by_state(spark, sf0001).collect()), key=repr)


def test_years_profiled_one_by_one_sum_up_to_all(spark, scratch):
    people = spark.range(6_000).selectExpr(
        "CAST(2001 + id % 4 AS INT) year", "IF(id % 7 = 0, NULL, CAST(id % 90 AS DOUBLE)) age", "CONCAT('p', id % 3000) name", "IF(id = 5, -0.0D, 0.0D) number_fatalities")
    for years in ((2001, 2002), (2003, 2003), (2004, 2004), (2003, 2003)):  # one of them twice
        kept = files(scratch)
        year_profiles.profile_years({"people": people.where(people.year.between(*years))}, f"{scratch}/p")
        assert {f: t for f, t in kept.items() if not any(f"year={y}" in f for y in years)}.items() <= files(scratch).items()
    got = {(r.column_name, r.year): r for r in year_profiles.stored_profiles(spark, f"{scratch}/p").collect()}
    assert len(got) == 3 * 5
    ages = [i % 90 for i in range(6_000) if i % 7]
    age, name, deaths = got["age", None], got["name", None], got["number_fatalities", None]
    assert (age.row_count, age.null_count, age.distinct_values, age.minimum, age.maximum) == (6_000, 6_000 - len(ages), 90, 0, 89)
    assert abs(age.mean - sum(ages) / len(ages)) < 1e-9
    assert abs(sum(a < age.median for a in ages) / len(ages) - 0.5) < 0.02 and age.median in ages
    assert abs(name.distinct_values - 3_000) < 150 and name.minimum is None and name.median is None
    assert deaths.distinct_values == 1 and got["age", 2003].row_count == 1_500
