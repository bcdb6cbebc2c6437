"""Citizen-services demand and backlog pipeline.

Answers "how many requests will each district get next week, and how long will
its backlog take to clear?". Requests are aggregated per district, service and
day (map-side partial aggregation keeps the shuffle at one row per group-day
per task), expanded to a dense daily panel, and every rolling statistic is a
row-frame window over one shared ``(district, service_type)`` partitioning, so
the panel needs exactly one shuffle whatever the number of windows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicgrid.functions.columns import clip, num, round_half_even
from civicgrid.operators.quantiles import exact_median

GROUP = ["district", "service_type"]

# Service types whose SLA is 120 hours instead of 72 (matched as substrings
# of the trimmed, lower-cased service type).
LONG_SLA_SERVICES = ["drainage", "road repair"]
LONG_SLA_HOURS = 120.0
DEFAULT_SLA_HOURS = 72.0


def _date(as_of) -> F.Column:
    if isinstance(as_of, (dt.date, dt.datetime)):
        as_of = as_of.isoformat()[:10]
    return F.to_date(F.lit(str(as_of)[:10]))


def require_columns(df: DataFrame, cols: list[str]) -> None:
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"requests input lacks required columns: {missing}")


def sla_labels(requests: DataFrame) -> DataFrame:
    """Each request with its SLA limit in hours and a 0/1 breach flag."""
    t = F.lower(F.trim(F.col("service_type")))
    long_sla = F.lit(False)
    for s in LONG_SLA_SERVICES:
        long_sla = long_sla | F.coalesce(t.contains(s), F.lit(False))
    hours = F.when(long_sla, LONG_SLA_HOURS).otherwise(DEFAULT_SLA_HOURS)
    breach = F.when(num("response_time_hours") > hours, 1.0).otherwise(0.0)
    return requests.withColumns({"sla_hours": hours, "sla_breach": breach})


def _request_days(requests: DataFrame, as_of) -> DataFrame:
    """Labelled requests made up to ``as_of``, with their day."""
    labelled = sla_labels(
        requests.where(
            (F.col("request_date") <= _date(as_of))
            & F.col("district").isNotNull()
            & F.col("service_type").isNotNull()
        )
    )
    return labelled.withColumn("req_day", F.col("request_date"))


def _day_sums(days: DataFrame) -> DataFrame:
    """Number, satisfaction and SLA breaches of each district and service's requests a day."""
    return days.groupBy(*GROUP, "req_day").agg(
        F.count("request_id").alias("req_count"),
        F.avg(num("satisfaction_score")).alias("avg_sat"),
        F.avg("sla_breach").alias("sla_breach_rate"),
    )


def daily_arrivals(requests: DataFrame, as_of) -> DataFrame:
    """Arrivals per district, service and request day up to ``as_of``."""
    keys = [*GROUP, "req_day"]
    days = _request_days(requests, as_of)
    # The median goes by rank position rather than one buffer per group, so
    # a district-day holding most of the requests is still split over tasks.
    medians = exact_median(days, keys, num("response_time_hours"), "med_resp_h")
    return _day_sums(days).join(medians, keys, "left").select(*keys, "req_count", "avg_sat", "med_resp_h", "sla_breach_rate")


def daily_resolved(requests: DataFrame, as_of) -> DataFrame:
    """Resolutions per district, service and resolution day among requests made by ``as_of``."""
    return (
        requests.where(
            (F.col("request_date") <= _date(as_of))
            & F.col("district").isNotNull()
            & F.col("service_type").isNotNull()
            & F.col("resolution_date").isNotNull()
        )
        .groupBy(*GROUP, F.col("resolution_date").alias("req_day"))
        .agg(F.count(F.lit(1)).alias("resolved_count"))
    )


def _calendar(arrivals: DataFrame, as_of) -> DataFrame:
    """Every day from each group's first arrival to ``as_of``."""
    firsts = arrivals.groupBy(*GROUP).agg(F.min("req_day").alias("first_day"))
    # The groups are few but each expands to one row per calendar day, so
    # spread them over a fixed number of partitions before the explode;
    # adaptive execution would otherwise merge the tiny pre-explode shuffle
    # into one task and run the whole dense panel there. The count differs
    # from the aggregate's so the planner keeps this repartition, and the
    # window below reuses it.
    n = 2 * int(arrivals.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    firsts = firsts.repartition(n, *GROUP)
    return firsts.select(
        *GROUP, F.explode(F.sequence(F.col("first_day"), _date(as_of))).alias("req_day")
    )


def daily_panel(requests: DataFrame, as_of, count_all_resolutions: bool = False) -> DataFrame:
    """Dense daily panel with backlog, moving averages and rolling quality.

    By default resolutions are only counted on days that also had arrivals,
    which is how the published backlog has always been computed; with
    ``count_all_resolutions`` every resolution inside the panel's days counts.
    """
    arrivals = daily_arrivals(requests, as_of)
    resolved = daily_resolved(requests, as_of)
    keys = GROUP + ["req_day"]
    grid = _calendar(arrivals, as_of)
    if count_all_resolutions:
        panel = grid.join(arrivals, keys, "left").join(resolved, keys, "left")
    else:
        panel = grid.join(arrivals.join(resolved, keys, "left"), keys, "left")
    panel = panel.withColumns(
        {
            "req_count": F.coalesce("req_count", F.lit(0)).cast("bigint"),
            "resolved_count": F.coalesce("resolved_count", F.lit(0)).cast("bigint"),
        }
    )
    w = Window.partitionBy(*GROUP).orderBy("req_day")
    running = w.rowsBetween(Window.unboundedPreceding, 0)

    def last(n: int):
        return w.rowsBetween(1 - n, 0)

    prev7 = F.sum("req_count").over(w.rowsBetween(-13, -7))
    last7 = F.sum("req_count").over(last(7))
    backlog = F.sum("req_count").over(running) - F.sum("resolved_count").over(running)
    return panel.select(
        *keys,
        "req_count",
        "resolved_count",
        "avg_sat",
        "med_resp_h",
        "sla_breach_rate",
        F.greatest(backlog, F.lit(0)).cast("double").alias("open_eod"),
        F.avg("req_count").over(last(7)).alias("req_count_7d_ma"),
        F.avg("req_count").over(last(14)).alias("req_count_14d_ma"),
        F.avg("req_count").over(last(28)).alias("req_count_28d_ma"),
        F.when(F.coalesce(prev7, F.lit(0)) == 0, F.lit(0.0))
        .otherwise((last7 - prev7) / prev7)
        .alias("wow_change_pct"),
        F.avg("avg_sat").over(last(7)).alias("avg_sat_7d"),
        F.percentile("med_resp_h", 0.5).over(last(7)).alias("med_resp_h_7d"),
        F.avg("sla_breach_rate").over(last(28)).alias("sla_breach_rate_28d"),
    )


FORECAST_COLUMNS = [
    "district", "service_type", "req_day", "req_count_7d_ma", "wow_change_pct", "open_eod",
    "forecast_per_day_next_7", "forecast_next_7d", "forecast_next_30d",
    "expected_sla_breach_rate", "expected_satisfaction_next_7d", "backlog_eta_days",
]


def latest_panel_row(requests: DataFrame, as_of, count_all_resolutions: bool = False) -> DataFrame:
    """The daily panel's ``as_of`` row of every group, without building the panel.

    Every rolling statistic on that row covers the last N days before
    ``as_of`` (fewer when the group started later), and the backlog is the
    difference of the group's totals, so one aggregation over the sparse
    per-day aggregates gives exactly the values the dense panel would hold on
    its last day. This avoids materialising one row per group and calendar
    day, which typo dates can stretch over a century.
    """
    d = _date(as_of)
    keys = GROUP + ["req_day"]
    arrivals = _day_sums(_request_days(requests, as_of))
    resolved = daily_resolved(requests, as_of)
    if count_all_resolutions:
        firsts = arrivals.groupBy(*GROUP).agg(F.min("req_day").alias("__first"))
        res = (
            resolved.join(firsts, GROUP, "inner")
            .where((F.col("req_day") >= F.col("__first")) & (F.col("req_day") <= d))
            .drop("__first")
        )
        days = arrivals.join(res, keys, "full")
    else:
        days = arrivals.join(resolved, keys, "left")
    age = F.datediff(d, F.col("req_day"))

    def within(n: int, c: str):
        return F.when(age < n, F.col(c))

    g = days.groupBy(*GROUP).agg(
        F.min(F.when(F.col("req_count").isNotNull(), F.col("req_day"))).alias("first_day"),
        F.sum("req_count").alias("arrived"),
        F.sum("resolved_count").alias("closed"),
        F.sum(within(7, "req_count")).alias("last7"),
        F.sum(within(14, "req_count")).alias("last14"),
        F.sum(within(28, "req_count")).alias("last28"),
        F.sum(F.when((age >= 7) & (age < 14), F.col("req_count"))).alias("prev7"),
        F.avg(within(7, "avg_sat")).alias("avg_sat_7d"),
        F.avg(within(28, "sla_breach_rate")).alias("sla_breach_rate_28d"),
    )
    span = F.datediff(d, F.col("first_day")) + 1

    def mean(total: str, n: int):
        return F.coalesce(F.col(total), F.lit(0)) / F.least(span, F.lit(n)).cast("double")

    prev7 = F.coalesce(F.col("prev7"), F.lit(0))
    return g.where(F.col("first_day").isNotNull()).select(
        *GROUP,
        d.alias("req_day"),
        F.greatest(F.col("arrived") - F.coalesce(F.col("closed"), F.lit(0)), F.lit(0)).cast("double").alias("open_eod"),
        mean("last7", 7).alias("req_count_7d_ma"),
        mean("last14", 14).alias("req_count_14d_ma"),
        mean("last28", 28).alias("req_count_28d_ma"),
        F.when(prev7 == 0, F.lit(0.0))
        .otherwise((F.coalesce(F.col("last7"), F.lit(0)) - prev7) / prev7)
        .alias("wow_change_pct"),
        "avg_sat_7d",
        "sla_breach_rate_28d",
    )


def next_week(mean_7d: F.Column, change: F.Column) -> F.Column:
    """Requests expected in the next 7 days, by the last week's mean and its change on the week before."""
    return 7.0 * mean_7d * clip(1.0 + 0.5 * change, 0.5, 1.5)


def forecasts(requests: DataFrame, as_of, count_all_resolutions: bool = False) -> DataFrame:
    """Per district and service: next-week and next-month demand, SLA breach,
    satisfaction and backlog clearance time, from the panel's ``as_of`` row."""
    require_columns(requests, ["request_date", "district"])
    latest = latest_panel_row(requests, as_of, count_all_resolutions)
    ma7 = F.col("req_count_7d_ma")
    rate = F.col("sla_breach_rate_28d")
    next7 = next_week(ma7, F.col("wow_change_pct"))
    out = latest.withColumns(
        {
            "forecast_next_7d": next7,
            "forecast_next_30d": 30.0 * F.col("req_count_28d_ma"),
            "expected_sla_breach_rate": F.coalesce(100.0 * clip(rate, 0.0, 1.0), F.lit(0.0)),
            "expected_satisfaction_next_7d": F.coalesce(clip(F.col("avg_sat_7d"), 0.0, 10.0), F.lit(0.0)),
            "backlog_eta_days": F.col("open_eod")
            / F.greatest(ma7 * (1.0 - F.coalesce(rate, F.lit(0.0))), F.lit(0.01)),
        }
    ).withColumn("forecast_per_day_next_7", round_half_even(F.col("forecast_next_7d") / 7.0, 2))
    return out.select(*FORECAST_COLUMNS)


def _top_per_district(df: DataFrame, order: list) -> DataFrame:
    w = Window.partitionBy("district").orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def district_summary(fc: DataFrame) -> DataFrame:
    """Services card per district: volume, open-weighted ETA, satisfaction,
    breach, pending backlog and a demand-spike line for the fastest-growing service."""
    agg = fc.groupBy("district").agg(
        # Per-day forecasts are already rounded to cents; sum them exactly so
        # the final rounding does not depend on the order of float additions.
        F.sum(F.col("forecast_per_day_next_7").cast("decimal(20,2)")).cast("double").alias("vol"),
        F.sum(F.col("backlog_eta_days") * F.col("open_eod")).alias("eta_x_open"),
        F.sum("open_eod").alias("open_total"),
        F.avg("backlog_eta_days").alias("eta_mean"),
        F.avg("expected_satisfaction_next_7d").alias("sat"),
        F.avg("expected_sla_breach_rate").alias("breach"),
    )
    top = _top_per_district(fc, [F.col("wow_change_pct").desc(), F.col("service_type").asc()])
    top = top.select(
        "district",
        F.col("service_type").alias("top_service"),
        round_half_even(100.0 * F.col("wow_change_pct")).cast("bigint").alias("spike_n"),
    )
    eta = F.when(F.col("open_total") > 0, F.col("eta_x_open") / F.col("open_total")).otherwise(
        F.col("eta_mean")
    )
    alert = F.when(
        F.col("spike_n") >= 15,
        F.format_string("Spike likely in %s (%s): +%d%% volume", "district", "top_service", "spike_n"),
    ).otherwise(F.format_string("Stable demand in %s (%s)", "district", "top_service"))
    return agg.join(top, "district", "left").select(
        "district",
        round_half_even(F.col("vol"), 1).alias("volume_per_day"),
        round_half_even(eta, 1).alias("backlog_eta_days"),
        round_half_even(F.col("sat"), 1).alias("satisfaction"),
        round_half_even(F.col("breach"), 1).alias("breach_pct"),
        round_half_even(F.col("open_total")).cast("bigint").alias("pending"),
        F.lit("Citizen Services").alias("alert_title"),
        alert.alias("alert"),
    )


def weekly_summary(fc: DataFrame) -> DataFrame:
    """Dashboard roll-up per district: 7-day volume, unweighted mean ETA,
    satisfaction, services with a non-zero breach forecast, and the worst-ETA line."""
    agg = fc.groupBy("district").agg(
        F.sum("forecast_next_7d").alias("volume_7d"),
        F.avg("backlog_eta_days").alias("avg_eta_days"),
        F.avg("expected_satisfaction_next_7d").alias("avg_satisfaction"),
        F.count_if(F.col("expected_sla_breach_rate") > 0).alias("services_at_risk"),
    )
    worst = _top_per_district(fc, [F.col("backlog_eta_days").desc(), F.col("service_type").asc()])
    worst = worst.select(
        "district",
        F.format_string(
            "CSF-%s (ETA: %dd)",
            F.col("service_type"),
            F.floor(F.col("backlog_eta_days") + 0.5).cast("bigint"),
        ).alias("worst_line"),
    )
    return agg.join(worst, "district", "left").select(
        "district", "volume_7d", "avg_eta_days", "avg_satisfaction", "services_at_risk", "worst_line"
    )


def long_eta(fc: DataFrame, min_days: float = 100.0, n: int = 2) -> DataFrame:
    """Per district, the ``n`` services with the longest backlog of at least ``min_days``."""
    w = Window.partitionBy("district").orderBy(F.col("backlog_eta_days").desc(), F.col("service_type").asc())
    return (
        fc.where(F.col("backlog_eta_days") >= min_days)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("district", "rank", "service_type", "backlog_eta_days")
    )


def recent_demand(requests: DataFrame, as_of, days: int, types: list[str]) -> DataFrame:
    """Requests per district (text as stored) of the given service types over
    the ``days`` up to and including ``as_of``."""
    d = _date(as_of)
    t = F.lower(F.trim(F.col("service_type")))
    return (
        requests.where(
            t.isin([x.lower() for x in types])
            & (F.col("request_date") >= F.date_sub(d, days))
            & (F.col("request_date") <= d)
            & F.col("district").isNotNull()
        )
        .groupBy("district")
        .agg(F.count(F.lit(1)).alias("recent_demand"))
    )


def forecast_accuracy(requests: DataFrame, as_of) -> DataFrame:
    """How the next-7-day forecast of every past day compares with the week that followed.

    Each day of a group's calendar whose next 7 days end by ``as_of`` stands
    for one nightly run, which knew only the requests up to that day. The
    weeks overlap, so a request can count up to 7 times. All runs of a group
    are worked out in one pass over its days.
    """
    arrivals = _day_sums(_request_days(requests, as_of)).select(*GROUP, "req_day", "req_count")
    days = _calendar(arrivals, as_of).join(arrivals, [*GROUP, "req_day"], "left").withColumn("n", F.coalesce("req_count", F.lit(0)))
    order = Window.partitionBy(*GROUP).orderBy("req_day")
    last7 = F.sum("n").over(order.rowsBetween(-6, 0))
    before = F.coalesce(F.sum("n").over(order.rowsBetween(-13, -7)), F.lit(0))
    runs = days.select(
        *GROUP,
        next_week(F.avg("n").over(order.rowsBetween(-6, 0)), F.when(before == 0, 0.0).otherwise((last7 - before) / before)).alias("forecast"),
        F.sum("n").over(order.rowsBetween(1, 7)).alias("actual"),
        "req_day",
    ).where(F.date_add("req_day", 7) <= _date(as_of))
    totals = runs.groupBy(*GROUP).agg(
        F.count("*").alias("forecasts"),
        F.sum("forecast").alias("forecast_total"),
        F.sum("actual").alias("actual_total"),
        F.sum(F.abs(F.col("forecast") - F.col("actual"))).alias("error"),
    )
    error = F.when(F.col("actual_total") != 0, 100.0 * F.col("error") / F.col("actual_total"))
    return totals.withColumn("error_pct", error).drop("error")


def overdue_requests(requests: DataFrame, as_of) -> DataFrame:
    """Requests that are still open at ``as_of`` and past their time limit.

    Rows with the same id are deliveries or versions of one request, and each
    field has its own rule for merging them: the earliest request date, the
    smallest text, the longest limit; and one closed version closes the
    request. Repeated rows change nothing. Rows without an id are left out.
    """
    day = _date(as_of)
    done = F.lower(F.trim("status")).isin("resolved", "closed")
    closed = F.when(F.col("resolution_date").isNull(), F.coalesce(done, F.lit(False))).otherwise(F.col("resolution_date") <= day)
    merged = sla_labels(requests.where("request_id IS NOT NULL")).groupBy("request_id").agg(
        F.min("district").alias("district"),
        F.min("service_type").alias("service_type"),
        F.min("request_date").alias("request_date"),
        F.max("sla_hours").alias("sla_hours"),
        F.max(closed).alias("closed"),
    )
    late = merged.where(~F.col("closed") & (F.col("request_date") <= day)).withColumn("days_open", F.datediff(day, "request_date"))
    return late.withColumn("hours_overdue", 24 * F.col("days_open") - F.col("sla_hours")).where("hours_overdue > 0").drop("closed")
