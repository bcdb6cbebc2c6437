"""Past forecasts against what came, and the worklist of overdue requests."""

import datetime as dt
import random

import pytest

from civicgrid.operators.services import forecast_accuracy, forecasts, overdue_requests
from civicgrid.sources.tables import SCHEMAS

REQUESTS = SCHEMAS["citizen_services_requests"]
START = dt.date(2024, 1, 1)


def date(day):
    return None if day is None else START + dt.timedelta(days=day)


def request(number, day, district="a", service="pothole", resolved=None, status="Open"):
    return (f"r{number}", district, service, date(day), date(resolved), None, None, status, None, None, None, None, None)


def test_past_forecasts_are_those_of_the_nightly_job(spark):
    rng = random.Random(2)
    rows = [request(i, rng.choice([rng.randrange(40), rng.randrange(10)])) for i in range(120)] + [request(500, 0)]
    table = spark.createDataFrame(rows, REQUESTS)
    made, came = [], []
    for day in range(40 - 7 + 1):
        now = START + dt.timedelta(days=day)
        made.append(forecasts(table, now).first().forecast_next_7d)
        came.append(sum(now < r[3] <= now + dt.timedelta(days=7) for r in rows))
    got = forecast_accuracy(table, START + dt.timedelta(days=40)).first()
    assert (got.forecasts, got.actual_total) == (len(made), sum(came))
    assert got.forecast_total == pytest.approx(sum(made))
    assert got.error_pct == pytest.approx(100 * sum(abs(m - c) for m, c in zip(made, came)) / sum(came))


def test_later_requests_leave_earlier_forecasts_as_they_were(spark):
    rows = [request(i, i % 20) for i in range(60)]
    until = START + dt.timedelta(days=27)
    before = forecast_accuracy(spark.createDataFrame(rows, REQUESTS), until).first()
    after = forecast_accuracy(spark.createDataFrame(rows + [request(100 + i, 21) for i in range(50)], REQUESTS), until).first()
    # Only the forecasts of the days since then can differ, and the last run was made on day 20.
    assert after.forecast_total == before.forecast_total
    assert after.actual_total > before.actual_total


def test_groups_without_a_whole_week_have_no_row(spark):
    assert forecast_accuracy(spark.createDataFrame([request(1, 3)], REQUESTS), START + dt.timedelta(days=9)).count() == 0


def test_versions_of_a_request_are_merged(spark):
    rows = [
        request(1, 10), request(1, 5, "b", "Drainage"), request(1, None, None, None),
        request(2, 5), request(2, 5, resolved=20), request(3, 5, status=" CLOSED "), request(4, 5, resolved=50),
        request(5, 5, resolved=50, status="Resolved"), request(6, 27), request(7, 26), request(8, None), request(9, 40), (None, *request(0, 5)[1:]),
    ]
    table = spark.createDataFrame(rows, REQUESTS)
    got = overdue_requests(table, START + dt.timedelta(days=30))
    want = {
        ("r1", "a", "Drainage", START + dt.timedelta(days=5), 120.0, 25, 480.0),
        ("r4", "a", "pothole", START + dt.timedelta(days=5), 72.0, 25, 528.0),
        ("r5", "a", "pothole", START + dt.timedelta(days=5), 72.0, 25, 528.0),
        ("r7", "a", "pothole", START + dt.timedelta(days=26), 72.0, 4, 24.0),
    }
    assert {tuple(r) for r in got.collect()} == want
    assert {tuple(r) for r in overdue_requests(table.union(table), START + dt.timedelta(days=30)).collect()} == want
