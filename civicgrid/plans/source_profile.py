"""District figures from four source tables as they were uploaded, under whatever column names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicgrid.functions.columns import district_key
from civicgrid.operators import outbreak_panel as O
from civicgrid.operators.roads import distinct_roads
from civicgrid.operators.services import forecasts
from civicgrid.sources.roles import conform_table
from civicgrid.sources.tables import schema_of

DEFAULT_AS_OF = "2024-09-30"


def district_source_profile(health: DataFrame, population: DataFrame, requests: DataFrame, roads: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Population, outbreaks, forecast demand and road upkeep of every district in any of the tables.

    The tables' columns are found by their roles, and what a table doesn't
    tell of a district is NULL. Requests without a service column are of one
    type; roads without a maintenance date count from the middle of the year.
    A table without a district column, or requests without a date, are an error.
    """
    def conform(df: DataFrame, name: str, *required: str) -> DataFrame:
        return conform_table(df, name, schema_of(name), required=("district", *required), absent={"service_type": "All"})

    health = conform(health, "health_facilities", "report_date")
    population = conform(population, "population_demographics")
    requests = conform(requests, "citizen_services_requests", "request_date")
    roads = conform(roads, "infrastructure_roads")

    key = district_key("district").alias("district_norm")
    districts = reduce(DataFrame.unionByName, (t.select(key).distinct() for t in (health, population, requests, roads))).where("district_norm IS NOT NULL").distinct()
    weeks = O.health_weekly(health).groupBy("district_norm").agg(
        F.sum("outbreak_count").alias("outbreak_count"),
        F.max("patient_inflow_mean").alias("peak_inflow"),
        F.max("week_start").alias("last_week"),
    )
    demand = forecasts(requests, as_of).groupBy(key).agg(F.sum("forecast_next_7d").alias("forecast_next_7d"))
    age = F.datediff(F.to_date(F.lit(as_of)), "last_maintenance_date")
    upkeep = distinct_roads(roads).groupBy(key).agg(F.avg(age).alias("days_since_maintenance"))
    people = O.population_dedupe(population).select("district_norm", "total_population")
    joined = reduce(lambda a, b: a.join(b, "district_norm", "left"), (people, weeks, demand, upkeep), districts)
    return joined.select("district_norm", "total_population", "outbreak_count", "peak_inflow", "last_week", "forecast_next_7d", "days_since_maintenance")
