"""Column expressions on small hand-made rows, including odd values."""

from pyspark.sql import functions as F

from starmart.functions import calendar as cal
from starmart.functions import measures as m
from starmart.functions import text as t


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_year_parsing(spark):
    vals = ["2000", "2001", "2001.0", " 2023 ", "2024", "x", None, "1e3", "2014.5", ""]
    assert one_col(spark, vals, t.parse_year) == [2000, 2001, 2001, 2023, 2024, None, None, None, 2014, None]
    assert one_col(spark, vals, t.in_year_window) == [False, True, True, True, False, False, False, False, True, False]


def test_normalize_time(spark):
    vals = ["9:05", "905", "5", "14:30:00", "9:05:00", None, "unknown", "-9", ""]
    assert one_col(spark, vals, t.normalize_time) == ["09:05", "09:05", "00:05", "14:30", "90:50", None, "un:kn", "00:-9", "00:00"]


def test_repair_clock_and_validity(spark):
    vals = ["09:05", "90:50", "0n:an", None, "23:59", "24:00"]
    assert one_col(spark, vals, t.repair_clock) == ["09:05", "90:50", "00:00", None, "23:59", "24:00"]
    assert one_col(spark, vals, t.valid_time) == [True, False, False, False, True, False]


def test_plain_number(spark):
    vals = ["1200", " 300 ", "n.a.", "1.0", ".5", "5.", "1.2.3", "-9", "1e3", ""]
    assert one_col(spark, vals, t.plain_number) == [1200.0, 300.0, None, 1.0, 0.5, 5.0, None, None, None, None]


def test_first_token_and_area_label(spark):
    vals = ["Remote Australia (WA)", "Major Cities of Australia", "Inner Regional Australia (Tas)", None]
    assert one_col(spark, vals, t.first_token) == ["WA", "Unknown", "Tas", "Unknown"]
    df = spark.createDataFrame([("Remote", "NT")], "c string, s string")
    assert df.select(t.area_label("c", "s")).first()[0] == "Remote Australia (NT)"


def test_header_normalisation():
    assert t.normalize_header("Crash ID") == "crash_id"
    assert t.normalize_header(" Bus  Involvement ") == "bus_involvement"
    assert t.normalize_header("Bus\nInvolvement") == "bus_involvement"
    assert t.normalize_header("Number Fatalities") == "number_fatalities"


def test_calendar(spark):
    months = [1, 2, 3, 6, 9, 11, 12, 13, -9, None]
    assert one_col(spark, months, cal.season, "int") == ["Summer", "Summer", "Autumn", "Winter", "Spring", "Spring", "Summer", None, None, None]
    assert one_col(spark, months, cal.quarter, "int") == [1, 1, 1, 2, 3, 4, 4, None, None, None]
    assert one_col(spark, months, cal.is_holiday_season, "int")[:7] == [1, 0, 0, 0, 0, 1, 1]
    assert one_col(spark, months, cal.is_school_holiday, "int")[:7] == [1, 0, 0, 0, 1, 0, 0]
    assert one_col(spark, months, cal.tourism_season, "int")[:7] == ["Peak", "Peak", "Off Peak", "Secondary Peak", "Off Peak", "Off Peak", "Peak"]
    df = spark.createDataFrame([(2014, 7), (2014, 13), (2014, None)], "y int, m int")
    rows = df.select(cal.month_start("y", "m"), cal.season_id("y", "m"), cal.date_key("y", "m")).collect()
    assert str(rows[0][0]) == "2014-07-01" and rows[0][1] == "2014_3" and rows[0][2] == 20140701
    assert rows[1][0] is None and rows[1][1] is None and rows[2][2] is None


def test_decode_crash_id(spark):
    df = spark.createDataFrame([(20012001,), (20019001,), (2019300000000001,)], "c long")
    rows = df.select(m.decode_year("c"), m.decode_state("c")).collect()
    assert [tuple(r) for r in rows] == [(2001, "VIC"), (2001, None), (2019, "QLD")]


def test_rates_round_half_up(spark):
    df = spark.createDataFrame([(1, 8), (190, 172), (5, 2), (None, 3), (3, 0), (1, 3)], "n long, d long")
    got = [r[0] for r in df.select(m.per_100("n", "d")).collect()]
    assert got == [12.5, 110.47, 250.0, None, None, 33.33]
    df2 = spark.createDataFrame([(1, 16.0), (12, 560517.0)], "n long, d double")
    assert [r[0] for r in df2.select(m.per_100k("n", "d")).collect()] == [6250.0, 2.14]
    # 100 * 1 / 8000 = 0.0125 rounds half-up to 0.01.
    assert spark.createDataFrame([(1, 8000)], "n long, d long").select(m.per_100("n", "d")).first()[0] == 0.01


def test_vehicle_priority_and_items(spark):
    df = spark.createDataFrame(
        [("Yes", "Yes", "Yes"), ("Yes", "No", "-9"), ("No", "1", None), ("-9", None, "No")],
        "bus_involvement string, heavy_rigid_truck_involvement string, articulated_truck_involvement string",
    )
    assert [r[0] for r in df.select(m.priority_label()).collect()] == ["Articulated Truck", "Bus", "Heavy Rigid Truck", "Other"]
    items = spark.createDataFrame([("a", None)], "x string, y string").select(m.to_items([("p", F.col("x")), ("q", F.col("y"))])).first()[0]
    assert items == ["p=a"]


def test_holiday_status(spark):
    df = spark.createDataFrame([("Yes", "No"), ("No", "Yes"), (None, None), ("yes", "No")], "c string, e string")
    assert [r[0] for r in df.select(m.holiday_status("c", "e")).collect()] == ["Holiday", "Holiday", "Non-Holiday", "Non-Holiday"]
