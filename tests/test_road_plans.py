"""Road repairs within a budget, and repair forecasts against the orders that followed."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from civicgrid.operators.roads import repair_plan, roads_money_left
from civicgrid.operators.running import with_running_total
from civicgrid.plans import roads
from civicgrid.sources.tables import SCHEMAS

SCORES = "road_id string, district string, priority_rank_0_100 double, repair_cost_estimate_cr double"


def budget(district, year, total, used, name="PWD Roads", dept="d1"):
    return (dept, name, district, year, total, used, dt.date(2024, 1, 1))


def test_plan_against_a_plain_loop(spark):
    rng = random.Random(3)
    rows = [(f"R{i:03}", rng.choice(["Ada", "Ada", " ada", "B", None, "none"]), rng.choice([None, *range(9)]) , rng.choice([None, 0.5, 1.25, 3.0])) for i in range(300)]
    rows = [(i, d, p if p is None else float(p), c) for i, d, p, c in rows]
    money = [budget("ADA", "2023", 900.0, 0.0), budget("ada", "2024", 90.0, 12.5), budget("B", "2024", 5.0, 9.0), budget("B", "2023", 50.0, 0.0)]
    got = {r.road_id: tuple(r)[1:] for r in repair_plan(spark.createDataFrame(rows, SCORES), spark.createDataFrame(money, SCHEMAS["department_budgets"])).collect()}
    want = {}
    for group, left in (("ada", 77.5), ("b", 0.0), (None, 0.0)):
        name = lambda d: None if d in (None, "none") else d.strip().lower()
        mine = sorted((r for r in rows if name(r[1]) == group), key=lambda r: (r[2] is None, -(r[2] or 0), r[0]))
        spent = 0.0
        for rank, (road, _, _, cost) in enumerate(mine, 1):
            spent += cost or 0
            want[road] = (group, rank, spent, left, cost is not None and spent <= left)
    assert got == want
    assert 10 < sum(v[-1] for v in got.values()) < 100


def test_money_left_of_odd_budgets(spark):
    rows = [
        budget("a", "2024", 9.0, 1.0), budget("a", "2024", 9.0, 4.0), budget("a", "2025", 99.0, 1.0, name="Health"),
        budget("b", "2024", None, 1.0), budget("c", "2024", float("nan"), 1.0), budget(None, "2024", 5.0, 1.0), budget("e", None, 5.0, 1.0, name="ROADS"),
    ]
    got = roads_money_left(spark.createDataFrame(rows, SCHEMAS["department_budgets"]))
    assert dict(map(tuple, got.collect())) == {"a": 5.0, "b": 0.0, "c": 0.0, "e": 4.0}


def test_one_group_spans_many_ranges(spark):
    table = spark.range(5000).select(F.lit("one").alias("g"), "id", (F.col("id") % 7).alias("n"))
    rows = with_running_total(table, "g", [F.col("id").desc()], "n", "rank", "total").orderBy("rank").collect()
    total = 0
    for rank, row in enumerate(rows, 1):
        total += row.n
        assert (row.id, row["rank"], row.total) == (5000 - rank, rank, total)


@pytest.fixture(scope="module")
def backtest(spark, sf01):
    return roads.road_repair_backtest(spark, sf01).toPandas()


def test_backtest_tells_worn_roads(spark, backtest):
    assert backtest.road_id.is_unique and backtest.fitted.all()
    assert backtest.repair_probability_90d.between(0, 1).all()
    if backtest.repair_in_90d.sum() >= 100:
        assert roads.backtest_metrics(spark.createDataFrame(backtest)).first().roc_auc > 0.6


def test_later_orders_change_outcomes_only(spark, sf01, backtest, tmp_path):
    for name in ("infrastructure_roads", "citizen_services_requests", "transport_vehicles", "agriculture_insights", "department_budgets"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sf01}/{name}.parquet")
    orders = spark.read.parquet(f"{sf01}/maintenance_work_orders.parquet")
    orders.where("start_date <= '2024-09-30'").write.parquet(str(tmp_path / "maintenance_work_orders.parquet"))
    got = roads.road_repair_backtest(spark, str(tmp_path)).toPandas().set_index("road_id")
    assert got.repair_in_90d.sum() == 0
    want = backtest.set_index("road_id").repair_probability_90d
    assert (got.repair_probability_90d - want).abs().max() < 1e-6
