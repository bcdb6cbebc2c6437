"""Cross-domain district profile and the district road-risk regressor."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicgrid.functions.columns import district_key, num, outbreak_flag
from civicgrid.functions.crime import crime_total
from civicgrid.operators import outbreak_panel as O
from civicgrid.operators import roads as R
from civicgrid.plans import roads as PR
from civicgrid.plans import signals as PSG
from civicgrid.session import ensure_checkpoint_dir, materialize
from civicgrid.sources.tables import Tables

PROFILE_FEATURES = [
    "total_population", "population_density_per_sqkm", "avg_household_size", "patient_inflow_mean",
    "outbreak_count", "air_quality_index", "pm25_level", "pm10_level", "water_quality_index",
    "waste_collection_efficiency", "total_crime_count", "service_requests_count", "backlog_cr",
    "critical_roads_count",
]
SPLIT_SEED = 42
TEST_SHARE = 0.2


def _keyed(df: DataFrame) -> DataFrame:
    return df.withColumn("district_norm", district_key("district")).where(F.col("district_norm").isNotNull())


def profile(t: Tables, records: DataFrame) -> DataFrame:
    """One row per normalised district with population, health, environment,
    crime, request and road-risk aggregates; anything missing is 0."""
    pop = O.population_dedupe(t.population).select("district_norm", *O.POPULATION_FIELDS)
    health = _keyed(t.health).groupBy("district_norm").agg(
        F.avg("patient_inflow_daily").alias("patient_inflow_mean"),
        F.sum(outbreak_flag("disease_outbreak")).alias("outbreak_count"),
    )
    env = _keyed(t.env).groupBy("district_norm").agg(*[F.avg(num(c)).alias(c) for c in O.ENV_MEANS])
    crime = _keyed(t.safety).groupBy("district_norm").agg(F.sum(crime_total()).alias("total_crime_count"))
    req = _keyed(t.requests).groupBy("district_norm").agg(F.count(F.lit(1)).alias("service_requests_count"))
    roads = _keyed(records).groupBy("district_norm").agg(
        F.sum("backlog_cr").alias("backlog_cr"),
        F.sum("critical_roads_count").alias("critical_roads_count"),
        F.avg("risk").alias("risk"),
    )
    parts = [pop, health, env, crime, req, roads]
    keys = None
    for p in parts:
        k = p.select("district_norm")
        keys = k if keys is None else keys.unionByName(k)
    out = keys.distinct()
    for p in parts:
        out = out.join(p, "district_norm", "left")
    return out.select(
        "district_norm",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in PROFILE_FEATURES + ["risk"]],
    )


def _records(t: Tables) -> DataFrame:
    return R.district_records(R.district_summary(R.rule_scores(PR._features(t, PR.DEFAULT_AS_OF))))


def district_profile(spark: SparkSession, root: str) -> DataFrame:
    """Cross-domain profile per normalised district."""
    t = Tables(spark, root)
    return profile(t, _records(t))


def _keyed_sql(table: str) -> str:
    return f"(SELECT *, {PSG.district_key_sql('district')} AS district_norm FROM {table})"


DISTRICT_PROFILE_SQL = f"""
WITH pop AS ({PSG.POPULATION_DEDUPE_SQL}),
health AS (
  SELECT district_norm, avg(patient_inflow_daily) AS patient_inflow_mean,
         sum(CASE WHEN lower(trim(disease_outbreak)) IS NOT NULL
                   AND lower(trim(disease_outbreak)) NOT IN ('', 'none', 'null', 'nan') THEN 1 ELSE 0 END) AS outbreak_count
  FROM {_keyed_sql('health_facilities')} WHERE district_norm IS NOT NULL GROUP BY district_norm
),
env AS (
  SELECT district_norm, {PSG.ENV_MEANS_SQL}
  FROM {_keyed_sql('environment_monitoring')} WHERE district_norm IS NOT NULL GROUP BY district_norm
),
crime AS (
  SELECT district_norm, sum(list_sum(list_transform({PSG.REPORT_CRIMES_SQL}, lambda x: x.n))) AS total_crime_count
  FROM {_keyed_sql('public_safety_reports')} s WHERE district_norm IS NOT NULL GROUP BY district_norm
),
req AS (
  SELECT district_norm, count(*) AS service_requests_count
  FROM {_keyed_sql('citizen_services_requests')} WHERE district_norm IS NOT NULL GROUP BY district_norm
),
roads AS (
  SELECT district_norm, sum(backlog_cr) AS backlog_cr, sum(critical_roads) AS critical_roads_count,
         avg(avg_prob_pct) AS risk
  FROM (SELECT *, {PSG.district_key_sql('district')} AS district_norm FROM ({PR.ROAD_DISTRICT_SUMMARY_SQL}))
  WHERE district_norm IS NOT NULL GROUP BY district_norm
),
keys AS (
  SELECT district_norm FROM pop UNION SELECT district_norm FROM health UNION SELECT district_norm FROM env
  UNION SELECT district_norm FROM crime UNION SELECT district_norm FROM req UNION SELECT district_norm FROM roads
)
SELECT k.district_norm,
       {", ".join(f"coalesce({c}::DOUBLE, 0.0) AS {c}" for c in PROFILE_FEATURES + ["risk"])}
FROM keys k
LEFT JOIN pop USING (district_norm) LEFT JOIN health USING (district_norm) LEFT JOIN env USING (district_norm)
LEFT JOIN crime USING (district_norm) LEFT JOIN req USING (district_norm) LEFT JOIN roads USING (district_norm)
"""

DISTRICT_FEATURE_TABLE_SQL = f"""
SELECT district_norm, [{", ".join(PROFILE_FEATURES)}]::DOUBLE[] AS features, risk AS target
FROM ({DISTRICT_PROFILE_SQL})
"""


def district_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Model-ready feature vector and risk target per district."""
    p = district_profile(spark, root)
    return p.select(
        "district_norm", F.array(*[F.col(c) for c in PROFILE_FEATURES]).alias("features"),
        F.col("risk").alias("target"),
    )


def holdout_split(features: DataFrame) -> DataFrame:
    """Reproducible 80/20 split of districts.

    Districts are ordered by a seeded hash of their key, and the first
    ``round(0.2 n)`` (at least one when there are two or more) are the test
    set, so the split depends only on the key and the seed. The table has one
    row per district, so numbering it in one ordered pass is cheap.
    """
    n = features.count()
    k = max(1, int(round(TEST_SHARE * n))) if n >= 2 else 0
    h = F.xxhash64(F.col("district_norm"), F.lit(SPLIT_SEED))
    w = Window.orderBy(h, F.col("district_norm"))
    return features.select(
        "district_norm", F.when(F.row_number().over(w) <= k, "test").otherwise("train").alias("split")
    )


def district_risk_holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Train or test label of every district for the district risk model."""
    return holdout_split(district_feature_table(spark, root))


def district_risk_training(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Fit 100 regression trees on the district profile and report hold-out error."""
    feats = materialize(district_feature_table(spark, root))
    split = holdout_split(feats)
    data = feats.join(split, "district_norm").select(
        array_to_vector("features").alias("features"), F.coalesce("target", F.lit(0.0)).alias("label"), "split"
    )
    train, test = data.where("split = 'train'"), data.where("split = 'test'")
    rf = RandomForestRegressor(numTrees=100, featureSubsetStrategy="all", seed=SPLIT_SEED)
    model = Pipeline(stages=[rf]).fit(train)
    path = model_dir or f"{ensure_checkpoint_dir(spark).rstrip('/')}/models/district-risk"
    model.write().overwrite().save(path)
    pred = model.transform(test)
    ev = RegressionEvaluator(labelCol="label", predictionCol="prediction")
    n_test = test.count()
    mse = ev.setMetricName("mse").evaluate(pred) if n_test else None
    r2 = ev.setMetricName("r2").evaluate(pred) if n_test > 1 else None
    return spark.createDataFrame(
        [(mse, r2, train.count(), n_test)], "mse double, r2 double, n_train bigint, n_test bigint"
    )

