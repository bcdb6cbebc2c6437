"""Readers for the district warehouse tables.

Each table has one declared schema. ``read_table`` reads the Parquet file,
keeps only declared columns (so the scan's ReadSchema is pruned by Catalyst
to what a query uses), finds renamed ones by their role, casts drifting types,
and adds absent optional columns as typed NULLs so that downstream code never
probes for column names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civicgrid.sources.roles import conform_table

SCHEMAS: dict[str, str] = {
    "citizen_services_requests": (
        "request_id string, district string, service_type string, request_date date, "
        "resolution_date date, response_time_hours double, satisfaction_score double, "
        "status string, feedback_comments string, citizen_name string, severity string, "
        "department_assigned string, closure_reason string"
    ),
    "health_facilities": (
        "hospital_name string, district string, patient_inflow_daily bigint, "
        "disease_outbreak string, vaccination_coverage bigint, staff_count bigint, "
        "hospital_type string, emergency_services boolean, report_date date, district_1 string"
    ),
    "environment_monitoring": (
        "station_id string, district string, location_name string, air_quality_index double, "
        "pm25_level double, pm10_level double, co_level double, noise_level_db double, "
        "waste_collection_efficiency double, water_quality_index double, "
        "vegetation_cover_percentage double, renewable_energy_usage_percent double, "
        "last_inspection_date date, status string, monitoring_type string, dominant_pollutant string"
    ),
    "agriculture_insights": (
        "farm_id string, district string, crop_type string, farm_area_hectares double, "
        "soil_quality_score double, average_yield_tonnes double, irrigation_source string, "
        "rainfall_mm_last_month double, fertilizer_usage_kg_per_hectare double, "
        "pest_incidents_last_season bigint, crop_health_index double, last_updated date, "
        "farmer_name string, farming_method string, market_price_per_tonne_inr double, "
        "crop_variety string"
    ),
    "population_demographics": (
        "district_id string, district string, total_population bigint, "
        "urban_population_percentage double, rural_population_percentage double, "
        "youth_population_percentage double, senior_population_percentage double, "
        "male_population bigint, female_population bigint, literacy_rate double, "
        "employment_rate double, avg_household_size double, population_density_per_sqkm double, "
        "last_census_year int, projected_growth_rate double, last_updated date"
    ),
    "infrastructure_roads": (
        "road_id string, district string, road_name string, construction_year int, "
        "last_maintenance_year int, condition_score double, repair_requests_last_quarter bigint, "
        "estimated_repair_cost bigint, status string, road_length_km double, "
        "traffic_volume_daily double, surface_type string, last_maintenance_date date"
    ),
    "maintenance_work_orders": (
        "work_order_id string, road_id string, district string, work_type string, "
        "contractor_name string, actual_cost_cr double, start_date date, completion_date date, "
        "status string"
    ),
    "public_safety_reports": (
        "station_id string, police_station string, district string, complaints_logged bigint, "
        "crime_reports string, avg_response_time_minutes double, resolved_cases_percentage double, "
        "community_engagement_score double, priority_cases_count double, officers_on_duty bigint, "
        "last_updated date, station_type string"
    ),
    "department_budgets": (
        "dept_id string, department_name string, district string, financial_year string, "
        "total_budget_allocated_cr double, budget_utilized_cr double, last_updated date"
    ),
    "transport_vehicles": (
        "record_id string, district string, vehicle_type string, registered_vehicles string, "
        "year int, last_updated date"
    ),
    "outbreak_score_events": (
        "event_id bigint, received_at timestamp, source string, body string"
    ),
    "landing_objects": (
        "path string, modificationTime timestamp, length bigint, content binary"
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def with_table_row_index(df: DataFrame) -> DataFrame:
    """``df`` read from Parquet with ``row_index``, its position across all files."""
    located = df.withColumns({"__file": F.col("_metadata.file_path"), "__pos": F.col("_metadata.row_index")})
    files = located.groupBy("__file").agg(F.count(F.lit(1)).alias("__rows"))
    # One row per file, so a single ordered pass over the file list is cheap.
    before = Window.orderBy("__file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("__file", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__off"))
    return (
        located.join(offsets, "__file")
        .withColumn("row_index", (F.col("__off") + F.col("__pos")).cast("bigint"))
        .drop("__file", "__pos", "__off")
    )


def read_table(
    spark: SparkSession,
    root: str,
    name: str,
    with_row_index: bool = False,
    required: tuple[str, ...] = (),
    absent: dict[str, object] | None = None,
) -> DataFrame:
    """One warehouse table under ``root`` as a typed DataFrame.

    ``with_row_index`` adds ``row_index``, the row's 0-based position in the
    table as read: files in path order, rows in file order. It is the
    reader's position inside the file plus the rows of all earlier files, so
    repeated rows keep distinct identities without ordering the rows
    themselves; only the one-row-per-file counts are ordered. Columns are
    found by their role (see ``roles``); those that the files lack come back
    as NULL or as given in ``absent``, but those in ``required`` must be there.
    """
    df = spark.read.parquet(table_path(root, name))
    keep = None
    if with_row_index:
        df = with_table_row_index(df)
        keep = ["row_index"]
    if name in SCHEMAS:
        return conform_table(df, name, schema_of(name), keep, required, absent)
    return df


class Tables:
    """Lazy access to the tables under one folder: ``Tables(spark, root).roads``."""

    ALIASES = {
        "requests": "citizen_services_requests",
        "health": "health_facilities",
        "env": "environment_monitoring",
        "agri": "agriculture_insights",
        "population": "population_demographics",
        "roads": "infrastructure_roads",
        "work_orders": "maintenance_work_orders",
        "safety": "public_safety_reports",
        "budgets": "department_budgets",
        "vehicles": "transport_vehicles",
        "events": "outbreak_score_events",
        "landing": "landing_objects",
    }

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, alias: str) -> DataFrame:
        name = Tables.ALIASES.get(alias)
        if name is None:
            raise AttributeError(alias)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
