"""Dashboard cards, advice context and snapshot over a small warehouse folder."""

import json

import pytest

from civicgrid.plans.dashboard import Dashboard


@pytest.fixture(scope="module")
def dashboard(spark, sf001):
    return Dashboard(spark, sf001)


def test_departments_share_district_keys(dashboard):
    cards = dashboard.cards().toPandas()
    assert not cards.duplicated(["district", "department", "metric"]).any()
    names = {department: set(rows.district) for department, rows in cards.groupby("department")}
    assert set(names) == {"health", "roads", "public_safety", "citizen_services"}
    # Names differ between departments only where one has no rows for a district, never by spelling.
    assert all(name == " ".join(name.lower().split()) for name in set.union(*names.values()))
    assert len(names["health"] & names["roads"]) > 1
    assert cards[cards.department == "health"].latest_trigger.notna().any()


def test_advice_context_has_health_values(dashboard):
    contexts = {r.district: json.loads(r.context) for r in dashboard.advice_context().collect()}
    inflow = {r.district: r.value for r in dashboard.cards().where("metric = 'avg_inflow'").collect()}
    mixed_case = {name: inflow[key] for name in contexts if name != (key := " ".join(name.lower().split())) and key in inflow}
    assert mixed_case
    for name, value in mixed_case.items():
        assert contexts[name]["card_values"]["health.avg_inflow"] == pytest.approx(value)


def test_snapshot_records_have_their_time(dashboard):
    rows = dashboard.snapshot().collect()
    risks = json.loads(rows[0].document)["district_risks"]
    assert len(rows) == 4 and risks and all(r["last_updated"] for r in risks.values())
