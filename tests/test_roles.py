"""Columns found by their role in tables that name them otherwise."""

import datetime as dt

import pytest

from civicgrid.plans import services, signals
from civicgrid.plans.source_profile import district_source_profile
from civicgrid.sources.roles import conform_table, find_columns
from civicgrid.sources.tables import schema_of


def table(spark, *columns):
    return spark.createDataFrame([], ", ".join(f"`{c}` string" if " date" not in c else c for c in columns))


@pytest.mark.parametrize("columns,found", [
    (["DISTRICT ", "Report-Date"], {"district": "DISTRICT ", "report_date": "Report-Date"}),
    (["DistrictName", "Visited on", "Visit Time"], {"district": "DistrictName", "report_date": "Visit Time"}),
    (["district", "district_name", "seen date"], {"district": "district", "report_date": "seen"}),
    (["Disease Outbreak", "event_date", "updated"], {"disease_outbreak": "Disease Outbreak", "report_date": "event_date"}),
    (["hospital"], {}),
])
def test_roles_of_health_columns(spark, columns, found):
    assert find_columns(table(spark, *columns), "health_facilities", schema_of("health_facilities").fieldNames()) == found


def test_a_resolution_date_is_no_request_date(spark):
    requests = table(spark, "district", "resolution_date")
    with pytest.raises(ValueError, match="citizen_services_requests has no column for: request_date"):
        conform_table(requests, "citizen_services_requests", schema_of("citizen_services_requests"), required=("request_date",))


def test_maintenance_year_stands_in_for_the_date(spark):
    roads = spark.createDataFrame([("a", 2020), ("b", None), ("c", 0), ("d", 12345)], "road_id string, last_maintenance_year int")
    got = conform_table(roads, "infrastructure_roads", schema_of("infrastructure_roads")).select("road_id", "last_maintenance_date")
    assert dict(map(tuple, got.collect())) == {"a": dt.date(2020, 7, 1), "b": None, "c": None, "d": None}


def test_requests_without_services_are_of_one_type(spark, sf001, tmp_path):
    source = spark.read.parquet(f"{sf001}/citizen_services_requests.parquet")
    source.drop("service_type").write.parquet(str(tmp_path / "citizen_services_requests.parquet"))
    got = services.services_forecast_batch(spark, str(tmp_path)).collect()
    assert {r.service_type for r in got} == {"All"}
    assert {r.district for r in got} >= {r.district for r in services.services_forecast_batch(spark, sf001).collect()}


def test_profile_of_renamed_tables_equals_that_of_the_stored_ones(spark, sf001):
    read = lambda name: spark.read.parquet(f"{sf001}/{name}.parquet")
    health, people, requests, roads = map(read, ["health_facilities", "population_demographics", "citizen_services_requests", "infrastructure_roads"])
    want = {r.district_norm: r for r in district_source_profile(health, people, requests, roads).collect()}
    renamed = health.withColumnsRenamed({"district": "District", "report_date": "Visit Date"})
    got = {r.district_norm: r for r in district_source_profile(renamed, people.withColumnRenamed("total_population", "Population"), requests, roads).collect()}
    assert got == want and len(want) > 30
    outbreaks = signals.health_weekly(spark, sf001).groupBy().sum("outbreak_count").first()[0]
    assert sum(r.outbreak_count or 0 for r in got.values()) == outbreaks
    with pytest.raises(ValueError, match="infrastructure_roads has no column for: district"):
        district_source_profile(health, people, requests, roads.drop("district"))
