"""Queries stay well-defined on the small tables with nulls, repeats and repeated keys."""

import pytest

from civicgrid.plans import landing, roads, safety, services, signals

QUERIES = [
    services.services_district_summary,
    services.services_weekly_summary,
    signals.health_weekly,
    signals.crime_explode,
    signals.outbreak_training_features,
    signals.district_key_gaps,
    roads.road_rule_scores,
    roads.road_district_summary,
    safety.safety_district_summary,
    landing.alert_feed,
    landing.ingest_report,
    landing.factor_reply_clean,
]


@pytest.mark.parametrize("fn", QUERIES, ids=[f.__name__ for f in QUERIES])
def test_runs_on_odd_tables(spark, odd, fn):
    fn(spark, odd).collect()


def test_road_scores_in_range(spark, odd):
    for r in roads.road_rule_scores(spark, odd).collect():
        if r["repair_probability_90d"] is not None:
            assert 0.0 <= r["repair_probability_90d"] <= 1.0
        assert 0.0 <= r["traffic_impact_0_100"] <= 100.0
        if r["priority_rank_0_100"] is not None:
            assert 0.0 <= r["priority_rank_0_100"] <= 100.0


def test_panel_is_dense_and_unique(spark, sf001):
    panel = signals.outbreak_weekly_panel(spark, sf001)
    n = panel.count()
    assert n == panel.select("district_norm", "week_start").distinct().count()
    d = panel.select("district_norm").distinct().count()
    w = panel.select("week_start").distinct().count()
    assert n == d * w
