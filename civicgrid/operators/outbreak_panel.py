"""Weekly district signals and the dense panel the outbreak model trains on.

Fact tables are reduced to one row per (district, week) with partial
aggregation before any shuffle, so a district holding a large share of the
rows only costs one pre-aggregated row per task and week. Everything after
that works on the small district-by-week panel, partitioned by district.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicgrid.functions.columns import district_key, num, outbreak_flag, table_stat, week_start
from civicgrid.functions.crime import explode_crimes
from civicgrid.session import materialize, write_table

KEY = ["district_norm", "week_start"]
ENV_MEANS = [
    "air_quality_index", "pm25_level", "pm10_level", "water_quality_index", "waste_collection_efficiency",
]
FILLED = ["patient_inflow_mean"] + ENV_MEANS
POPULATION_FIELDS = ["total_population", "population_density_per_sqkm", "avg_household_size"]

# The 14 model features, in the order the classifier consumes them.
MODEL_FEATURES = [
    "pm25_level", "pm10_level", "air_quality_index", "water_quality_index",
    "waste_collection_efficiency", "population_density_per_sqkm", "avg_household_size",
    "patient_inflow_mean", "pm25_roll_1w", "pm25_roll_2w", "pm25_roll_4w",
    "patient_inflow_roll_1w", "patient_inflow_roll_2w", "patient_inflow_roll_4w",
]
LABEL = "outbreak_next_14d"


def _keyed(df: DataFrame, date_col: str) -> DataFrame:
    return df.withColumns(
        {"district_norm": district_key("district"), "week_start": week_start(date_col)}
    ).where(F.col("district_norm").isNotNull() & F.col(date_col).isNotNull())


def health_weekly(health: DataFrame) -> DataFrame:
    """Hospital reports, mean patient inflow and outbreak reports per district-week."""
    return _keyed(health, "report_date").groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("health_events"),
        F.avg("patient_inflow_daily").alias("patient_inflow_mean"),
        F.sum(outbreak_flag("disease_outbreak")).cast("bigint").alias("outbreak_count"),
    )


def env_weekly(env: DataFrame) -> DataFrame:
    """Mean air quality, particulates, water quality and waste collection per district-week."""
    return _keyed(env, "last_inspection_date").groupBy(*KEY).agg(
        *[F.avg(num(c)).alias(c) for c in ENV_MEANS]
    )


def services_weekly(requests: DataFrame) -> DataFrame:
    """Citizen requests and typed complaints per district-week."""
    return _keyed(requests, "request_date").groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("services_events"),
        F.count("service_type").alias("complaint_count"),
    )


def crime_weekly(safety: DataFrame) -> DataFrame:
    """Crime counts per district-week and crime type from the report JSON."""
    rows = _keyed(safety, "last_updated")
    return (
        explode_crimes(rows, keep=KEY)
        .groupBy(*KEY, "crime_type")
        .agg(F.sum("count").alias("count"))
        .where(F.col("count") > 0)
    )


def crime_wide(long: DataFrame, keys: list[str], types: list[str]) -> DataFrame:
    """Wide form of per-type crime counts: one ``crime_<type>`` column per given
    type, 0 where a key has none. The type list is passed in, so the output
    schema does not depend on the data."""
    return (
        long.groupBy(*keys)
        .pivot("crime_type", types)
        .agg(F.sum("count"))
        .select(*keys, *[F.coalesce(F.col(f"`{t}`"), F.lit(0)).cast("bigint").alias(f"crime_{t}") for t in types])
    )


def crime_district_totals(safety: DataFrame) -> DataFrame:
    """All-time crime counts per district and crime type."""
    rows = safety.withColumn("district_norm", district_key("district")).where(
        F.col("district_norm").isNotNull()
    )
    return (
        explode_crimes(rows, keep=["district_norm"])
        .groupBy("district_norm", "crime_type")
        .agg(F.sum("count").alias("count"))
        .where(F.col("count") > 0)
    )


def population_dedupe(population: DataFrame) -> DataFrame:
    """One population record per district key: the latest revision."""
    keyed = population.withColumn("district_norm", district_key("district")).where(
        F.col("district_norm").isNotNull()
    )
    w = Window.partitionBy("district_norm").orderBy(
        F.col("last_updated").desc_nulls_last(), F.col("district_id").asc()
    )
    return (
        keyed.withColumn("__rn", F.row_number().over(w))
        .where("__rn = 1")
        .select(
            "district_norm", "district_id", "total_population", "population_density_per_sqkm",
            "avg_household_size", "last_updated",
        )
    )


class WeeklySignals:
    """The four weekly signal sources.

    Each is written when it is first needed, so that its raw table is read
    once, however many steps use it.
    """

    def __init__(self, health: DataFrame, env: DataFrame, requests: DataFrame, safety: DataFrame):
        self._health, self._env, self._requests, self._safety = health, env, requests, safety

    @cached_property
    def health(self) -> DataFrame:
        return write_table(health_weekly(self._health), "health-weeks")

    @cached_property
    def env(self) -> DataFrame:
        return write_table(env_weekly(self._env), "env-weeks")

    @cached_property
    def services(self) -> DataFrame:
        return write_table(services_weekly(self._requests), "services-weeks")

    @cached_property
    def crime(self) -> DataFrame:
        return write_table(crime_weekly(self._safety), "crime-weeks")

    def crime_cells(self) -> DataFrame:
        return self.crime.select(*KEY).distinct()

    def sources(self) -> dict[str, DataFrame]:
        return {
            "health": self.health.select(*KEY),
            "env": self.env.select(*KEY),
            "services": self.services.select(*KEY),
            "safety": self.crime_cells(),
        }

    def keys(self) -> DataFrame:
        """Every (district, week) cell seen by any source."""
        parts = list(self.sources().values())
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.distinct()


def signal_district_keys(signals: WeeklySignals) -> DataFrame:
    """Districts seen in any weekly source, with the sorted list of sources."""
    parts = [df.select("district_norm", F.lit(name).alias("source")) for name, df in signals.sources().items()]
    tagged = parts[0]
    for p in parts[1:]:
        tagged = tagged.unionByName(p)
    return tagged.groupBy("district_norm").agg(F.sort_array(F.collect_set("source")).alias("sources"))


def _week_list(signals: WeeklySignals):
    """All observed weeks as one sorted array (bounded by the calendar span)."""
    weeks = signals.keys().select("week_start")
    return table_stat(weeks, F.sort_array(F.collect_set("week_start")))


def panel_cells(signals: WeeklySignals, people: DataFrame, districts: DataFrame | None = None, weeks=None, include_crime_districts: bool = True) -> DataFrame:
    """Every (district, week) of the panel; ``people`` has one row per population district."""
    if districts is None:
        src = signals.sources()
        if not include_crime_districts:
            src.pop("safety")
        cand = None
        for df in src.values():
            d = df.select("district_norm")
            cand = d if cand is None else cand.unionByName(d)
        districts = cand.distinct().join(people.select("district_norm"), "district_norm", "left_semi")
    if weeks is None:
        weeks = _week_list(signals)
    return districts.select("district_norm", F.explode(weeks).alias("week_start"))


def weekly_panel(
    signals: WeeklySignals,
    population: DataFrame,
    districts: DataFrame | None = None,
    weeks=None,
    include_crime_districts: bool = True,
) -> DataFrame:
    """Dense district-by-week panel with gap-filled signals and population.

    ``districts`` defaults to the signal districts that have a population
    record; ``weeks`` (an array column) defaults to every observed week. The
    grid is each district's row expanded by the week array, so building it is
    a narrow ``explode`` rather than a join.
    """
    pop = population_dedupe(population)
    grid = panel_cells(signals, pop, districts, weeks, include_crime_districts)
    panel = (
        grid.join(signals.health, KEY, "left")
        .join(signals.env, KEY, "left")
        .join(signals.services, KEY, "left")
        .join(pop.select("district_norm", *POPULATION_FIELDS), "district_norm", "left")
    )
    panel = panel.withColumns(
        {c: F.coalesce(c, F.lit(0)).cast("bigint")
         for c in ["health_events", "outbreak_count", "services_events", "complaint_count"]}
    )
    return fill_series(panel, FILLED)


def fill_series(panel: DataFrame, cols: list[str]) -> DataFrame:
    """Forward fill, then backward fill within each district in week order;
    what is still missing takes the panel-wide median of the filled column.

    The backward fill is a forward fill over the reversed order, so both are
    running frames (linear per district) instead of unbounded-following ones.
    """
    fwd = Window.partitionBy("district_norm").orderBy("week_start").rowsBetween(Window.unboundedPreceding, 0)
    bwd = (
        Window.partitionBy("district_norm")
        .orderBy(F.col("week_start").desc())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = panel.withColumns({c: F.last(c, ignorenulls=True).over(fwd) for c in cols})
    filled = filled.withColumns({c: F.coalesce(F.col(c), F.last(c, ignorenulls=True).over(bwd)) for c in cols})
    # The panel is small (districts x weeks) but sits on top of every fact
    # scan; writing it once to the checkpoint folder lets the median scalars
    # and every later step read it instead of re-running the fact scans.
    filled = materialize(filled)
    medians = {c: table_stat(filled, F.median(c)) for c in cols}
    return filled.withColumns({c: F.coalesce(F.col(c), medians[c]) for c in cols})


PANEL_COLUMNS = [
    "district_norm", "week_start", "health_events", "outbreak_count", "services_events",
    "complaint_count", "patient_inflow_mean", *ENV_MEANS, *POPULATION_FIELDS,
]


def training_features(panel: DataFrame) -> DataFrame:
    """Lagged means of PM2.5 and patient inflow over the 1, 2 and 4 preceding
    weeks (current week excluded) and the forward label: an outbreak in either
    of the next two panel weeks."""
    w = Window.partitionBy("district_norm").orderBy("week_start")
    lags = {}
    for n in (1, 2, 4):
        lags[f"pm25_roll_{n}w"] = F.avg("pm25_level").over(w.rowsBetween(-n, -1))
        lags[f"patient_inflow_roll_{n}w"] = F.avg("patient_inflow_mean").over(w.rowsBetween(-n, -1))
    ahead = F.coalesce(F.sum("outbreak_count").over(w.rowsBetween(1, 2)), F.lit(0))
    lags[LABEL] = F.when(ahead > 0, 1).otherwise(0)
    return panel.withColumns(lags)


FEATURE_COLUMNS = ["district_norm", "week_start", *MODEL_FEATURES[:8], *MODEL_FEATURES[8:], LABEL]


def future_outbreak_labels(panel: DataFrame, health: DataFrame, horizon_days: int = 14) -> DataFrame:
    """1 when the district reports an outbreak in ``(week_start, week_start + horizon]``.

    Each distinct outbreak day is mapped to the week starts whose window
    contains it (at most ``horizon/7 + 1`` of them, since week starts fall
    7 days apart), so this is an equi-join on (district, week) rather than a
    range join over all pairs.
    """
    days = (
        health.where(outbreak_flag("disease_outbreak") == 1)
        .select(district_key("district").alias("district_norm"), F.col("report_date").alias("d"))
        .where(F.col("district_norm").isNotNull() & F.col("d").isNotNull())
        .distinct()
    )
    last_start = week_start(F.date_sub(F.col("d"), 1))
    steps = F.sequence(F.lit(0), F.lit(horizon_days // 7 + 1))
    cand = days.select(
        "district_norm", "d", F.explode(F.transform(steps, lambda k: F.date_sub(last_start, k * 7))).alias("week_start")
    ).where(F.col("week_start") >= F.date_sub(F.col("d"), horizon_days))
    hits = cand.select(*KEY).distinct().withColumn("has_future_outbreak", F.lit(1))
    return (
        panel.select(*KEY)
        .join(hits, KEY, "left")
        .select(*KEY, F.coalesce("has_future_outbreak", F.lit(0)).cast("int").alias("has_future_outbreak"))
    )


def week_aligned_env(health: DataFrame, env_w: DataFrame) -> DataFrame:
    """Each dated hospital report day with its week's mean PM2.5, PM10 and AQI."""
    days = (
        health.select(district_key("district").alias("district_norm"), "report_date")
        .where(F.col("district_norm").isNotNull() & F.col("report_date").isNotNull())
        .distinct()
        .withColumn("week_start", week_start("report_date"))
    )
    return days.join(env_w.select(*KEY, "pm25_level", "pm10_level", "air_quality_index"), KEY, "left").select(
        "district_norm", "report_date", "week_start", "pm25_level", "pm10_level", "air_quality_index"
    )


def time_split(features: DataFrame, quantile: float = 0.8) -> DataFrame:
    """Complete rows split at the interpolated ``quantile`` of their week days."""
    complete = features.na.drop(subset=MODEL_FEATURES + [LABEL])
    day = F.unix_date("week_start").cast("double")
    cutoff = table_stat(complete, F.percentile(F.unix_date("week_start").cast("double"), quantile))
    return complete.withColumn("split", F.when(day <= cutoff, "train").otherwise("test"))


def crime_rates(signals: WeeklySignals, population: DataFrame) -> DataFrame:
    """Crimes per 100,000 people for every panel cell and crime type, 0 where none are known.

    The crime types, few enough for one array, are those of any district.
    """
    people = population_dedupe(population)
    types = table_stat(signals.crime, F.sort_array(F.collect_set("crime_type")))
    cells = panel_cells(signals, people).join(people.select("district_norm", "total_population"), "district_norm")
    full = cells.withColumn("crime_type", F.explode(types)).join(signals.crime, [*KEY, "crime_type"], "left")
    count = F.coalesce("count", F.lit(0)).cast("bigint")
    rate = F.when(F.col("total_population") > 0, count / (F.col("total_population") / 100000.0)).otherwise(0.0)
    return full.select(*KEY, "crime_type", count.alias("crime_count"), F.coalesce(rate, F.lit(0.0)).alias("crimes_per_100k"))
