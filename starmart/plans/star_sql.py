"""The eight star queries as Spark SQL text over the registered star views.

``register(spark, folder)`` builds the star, stores the fact and registers ``fact_table`` and
the dimensions as views; ``run(spark, name)`` then answers a query in SQL. Joins go through
the crash key of each per-crash dimension; demographic groups are distinct
(crash, age group, gender) so a crash counts once per group it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.star import Star
from starmart.session import new_work_dir
from starmart.sources import sinks

RATE = "CAST((2 * 100 * 100 * CAST(SUM({f}) AS DECIMAL(38,0)) + COUNT(*)) div (2 * COUNT(*)) AS DOUBLE) / 100"

MEASURES = "COUNT(*) AS total_crashes, CAST(SUM({f}) AS BIGINT) AS total_fatalities, " + RATE + " AS fatality_rate_per_100"


def _m(f: str = "f.fatalities") -> str:
    return MEASURES.format(f=f)


STAR_SQL = {
    "fatality_rate_by_vehicle": f"""
        SELECT vehicle_type, {_m()} FROM fact_table f
        JOIN (
            SELECT vehicle_id, 'Bus' AS vehicle_type FROM vehicle_dimension WHERE bus_involvement = 'Yes'
            UNION ALL SELECT vehicle_id, 'Heavy Rigid Truck' FROM vehicle_dimension WHERE heavy_rigid_truck_involvement = 'Yes'
            UNION ALL SELECT vehicle_id, 'Articulated Truck' FROM vehicle_dimension WHERE articulated_truck_involvement = 'Yes'
        ) v ON f.vehicle_id = v.vehicle_id
        GROUP BY vehicle_type ORDER BY fatality_rate_per_100 DESC""",
    "fatality_rate_by_demographics": f"""
        SELECT d.age_group, d.gender, {_m()} FROM fact_table f
        JOIN (SELECT DISTINCT crash_id, age_group, gender FROM driver_dimension) d ON f.crash_id = d.crash_id
        GROUP BY d.age_group, d.gender ORDER BY fatality_rate_per_100 DESC""",
    "fatality_rate_by_state": f"""
        SELECT l.state, {_m()} FROM fact_table f JOIN location_dimension l ON f.location_id = l.location_id
        GROUP BY l.state ORDER BY fatality_rate_per_100 DESC""",
    "fatalities_by_time_of_day": f"""
        SELECT t.time_of_day, t.day_of_week, {_m()} FROM fact_table f JOIN time_dimension t ON f.crash_id = t.crash_id
        GROUP BY t.time_of_day, t.day_of_week ORDER BY total_fatalities DESC""",
    "yearly_trend": """
        SELECT year, COUNT(DISTINCT crash_id) AS total_crashes, CAST(SUM(fatalities) AS BIGINT) AS total_fatalities
        FROM fact_table GROUP BY year ORDER BY year""",
    "fatalities_by_holiday": f"""
        SELECT CASE WHEN t.christmas_period = 'Yes' OR t.easter_period = 'Yes' THEN 'Holiday' ELSE 'Non-Holiday' END AS holiday_status,
            {_m()}
        FROM fact_table f JOIN time_dimension t ON f.crash_id = t.crash_id
        GROUP BY 1 ORDER BY total_fatalities DESC""",
    "fatality_rate_by_season_state_demographics": f"""
        SELECT s.season, l.state, d.age_group, d.gender, {_m()} FROM fact_table f
        JOIN (SELECT DISTINCT crash_id, year * 100 + month AS time_id FROM time_dimension) m ON f.crash_id = m.crash_id
        JOIN season_dimension s ON s.time_id = m.time_id
        JOIN location_dimension l ON f.location_id = l.location_id
        JOIN (SELECT DISTINCT crash_id, age_group, gender FROM driver_dimension) d ON f.crash_id = d.crash_id
        GROUP BY s.season, l.state, d.age_group, d.gender ORDER BY fatality_rate_per_100 DESC""",
    "fatality_rate_by_clean_season": f"""
        SELECT s.season, l.state, d.age_group, d.gender, {_m()} FROM fact_table f
        JOIN (SELECT DISTINCT crash_id, year * 100 + month AS time_id FROM time_dimension) m ON f.crash_id = m.crash_id
        JOIN season_dimension s ON s.time_id = m.time_id
        JOIN location_dimension l ON f.location_id = l.location_id
        JOIN (SELECT DISTINCT crash_id, age_group, gender FROM driver_dimension) d ON f.crash_id = d.crash_id
        WHERE lower(s.season) IN (SELECT lower(season) FROM season_names WHERE season IS NOT NULL)
        GROUP BY s.season, l.state, d.age_group, d.gender ORDER BY fatality_rate_per_100 DESC""",
}


def register(spark: SparkSession, folder: str, out_dir: str | None = None, season_names: DataFrame | None = None) -> None:
    """Build the star over ``folder``, store the fact and register the star views."""
    from starmart.plans.warehouse import bucketed_star
    from starmart.sources import tables

    work = out_dir or new_work_dir(spark, "star-sql")
    star: Star = bucketed_star(spark, folder, work)
    dims = dict(star.dimension_tables())
    sinks.register_star(spark, star.star_fact, "fact_table", f"{work}/fact_table", dims)
    names = season_names if season_names is not None else tables.season_names(spark, folder)
    names.createOrReplaceTempView("season_names")


def run(spark: SparkSession, name: str) -> DataFrame:
    """One of the star queries, in SQL over the registered views."""
    return spark.sql(STAR_SQL[name])
