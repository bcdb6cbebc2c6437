"""Outbreak episodes, what followed past alerts, and scoring of districts with gaps."""

import datetime as dt
import random
from itertools import groupby

from pyspark.sql import functions as F

from civicgrid.operators.outbreak_panel import MODEL_FEATURES, WeeklySignals
from civicgrid.plans import signals
from civicgrid.plans.outbreak import scoring_features
from civicgrid.sources.tables import Tables

HEALTH = "district string, disease_outbreak string, report_date date, hospital_name string, patient_inflow_daily bigint"


def day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def slow_episodes(rows, gap):
    out = set()
    keyed = [(" ".join(d.lower().split()), s.strip().lower(), t, h, n) for d, s, t, h, n in rows if d and s and t and s.strip().lower() != "none"]
    keyed.sort(key=lambda r: r[:3])
    for key, reports in groupby(keyed, key=lambda r: r[:2]):
        episode = []
        for report in [*reports, None]:
            if episode and (report is None or (report[2] - episode[-1][2]).days > gap):
                out.add((*key, episode[0][2], episode[-1][2], len(episode), len({r[3] for r in episode if r[3]}), max(r[4] for r in episode)))
                episode = []
            episode.append(report)
    return out


def test_episode_reports_add_up_to_the_weekly_counts(spark, odd):
    counts = lambda df, c: {r[0]: r[1] for r in df.groupBy("district_norm").agg(F.sum(c)).collect() if r[1]}
    assert counts(signals.outbreak_episodes(spark, odd), "report_count") == counts(signals.health_weekly(spark, odd), "outbreak_count")


def test_every_population_district_can_be_scored(spark, sf001):
    t = Tables(spark, sf001)
    people = t.population
    one = people.where("district_id IS NOT NULL").orderBy("district_id").first().district_id
    gone = lambda c: F.when(F.col("district_id") != one, F.col(c)).alias(c)
    gappy = people.select(*(gone(c) if c == "population_density_per_sqkm" else c for c in people.columns))
    rows = scoring_features(t.health, t.env, gappy).collect()
    assert {r.district_norm for r in rows} == {r.district_norm for r in signals.population_dedupe(spark, sf001).collect()}
    assert len({r.week_start for r in rows}) == 1
    assert all(r[c] is not None for r in rows for c in MODEL_FEATURES)


def test_weekly_signals_read_each_table_once(sf001, spark):
    t = Tables(spark, sf001)
    weekly = WeeklySignals(t.health, t.env, t.requests, t.safety)
    raw = {file for table in (t.health, t.env, t.requests, t.safety) for file in table.inputFiles()}
    assert len(raw) == 4
    assert not raw & set(weekly.keys().inputFiles())
