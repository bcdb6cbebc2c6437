"""Each query with a SQL statement of its result must equal that SQL run by DuckDB."""

import pytest

from civicgrid.plans import dashboard, district_risk, landing, outbreak, roads, safety, services, signals
from oracle import assert_matches_sql

CASES = [
    (services, "services_sla_labels"),
    (services, "services_daily_arrivals"),
    (services, "services_daily_resolved"),
    (services, "services_forecast_batch"),
    (services, "services_district_summary"),
    (services, "services_weekly_summary"),
    (services, "services_long_eta"),
    (services, "road_recent_demand"),
    (services, "services_forecast_accuracy"),
    (services, "services_overdue_requests"),
    (signals, "outbreak_episodes"),
    (signals, "outbreak_crime_rates"),
    (roads, "road_repair_plan"),
    (signals, "health_weekly"),
    (signals, "env_weekly"),
    (signals, "services_weekly"),
    (signals, "population_dedupe"),
    (signals, "district_key_normalize"),
    (signals, "outbreak_top_values"),
    (signals, "week_aligned_env"),
    (signals, "crime_weekly"),
    (signals, "crime_explode"),
    (signals, "crime_station_totals"),
    (signals, "crime_district_totals"),
    (signals, "signal_district_keys"),
    (signals, "district_key_overlap"),
    (signals, "district_key_gaps"),
    (signals, "source_profile"),
    (signals, "outbreak_weekly_panel"),
    (signals, "outbreak_training_features"),
    (signals, "outbreak_time_split"),
    (signals, "label_balance"),
    (signals, "join_coverage"),
    (signals, "null_coverage"),
    (signals, "outbreak_future_labels"),
    (roads, "fiscal_year_parse"),
    (roads, "latest_district_budget"),
    (roads, "road_vehicle_density"),
    (roads, "road_month_rainfall"),
    (roads, "road_repair_labels"),
    (roads, "road_features"),
    (roads, "road_rule_scores"),
    (roads, "road_district_summary"),
    (safety, "env_stress"),
    (safety, "safety_hotspot_batch"),
    (safety, "safety_district_summary"),
    (safety, "safety_summary_backfill"),
    (landing, "latest_alerts"),
    (landing, "alert_feed"),
    (landing, "document_page_text"),
    (dashboard, "headline_kpis"),
    (dashboard, "kpi_backfill"),
    (dashboard, "cross_domain_features"),
    (dashboard, "alerts_by_district"),
    (outbreak, "outbreak_class_weights"),
    (district_risk, "district_profile"),
    (district_risk, "district_feature_table"),
]


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, sf001, module, name):
    df = getattr(module, name)(spark, sf001)
    assert_matches_sql(df, getattr(module, name.upper() + "_SQL"), sf001)


@pytest.mark.parametrize("name", ["services_daily_panel", "services_daily_panel_all_resolutions"])
def test_panels_match_sql(spark, sf001, name):
    df = getattr(services, name)(spark, sf001)
    assert_matches_sql(df, getattr(services, name.upper() + "_SQL"), sf001)
