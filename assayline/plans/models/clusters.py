"""Cluster countries by seasonal production profile, independent of production volume."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayline.functions.periods import period_month, period_year
from assayline.plans.silver.panel import read_panel
from assayline.session import run_concurrently
from assayline.sources.scratch import materialize


def build_seasonal_profiles(panel: DataFrame, min_years: int = 3) -> DataFrame:
    """Compute each month's median ratio to the annual median per country, using years with 12 positive values."""
    production = F.col("production_bpd")
    period = F.col("period")
    year_window = Window.partitionBy("country_id", period_year(period))
    return (
        panel.filter(production > 0)
        .repartition("country_id")
        .withColumns(
            {
                "ratio": production / F.median(production).over(year_window),
                "months": F.count("*").over(year_window),
            }
        )
        .filter(F.col("months") == 12)
        .groupBy("country_id", period_month(period).alias("month"))
        .agg(F.count("*").alias("years"), F.median("ratio").alias("ratio"))
        .filter(F.col("years") >= min_years)
        .groupBy("country_id", "years")
        .agg(
            F.sort_array(F.collect_list(F.struct("month", "ratio")))["ratio"].alias(
                "profile"
            )
        )
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, num_runs: int = 3
) -> DataFrame:
    """Add ``cluster_id`` using k-means, keeping the best of several seeded runs to guard against poor local optima."""
    profiles = materialize(profiles)
    if profiles.isEmpty():
        return profiles.withColumn("cluster_id", F.lit(0))
    features_df = profiles.withColumn("features", array_to_vector(F.col("profile")))
    # The block solver fails when there are fewer distinct profiles than clusters.
    options = {
        "predictionCol": "cluster_id",
        "k": num_clusters,
        "maxIter": 100,
        "tol": 1e-6,
        "solver": "row",
    }
    fit_tasks = [
        partial(KMeans(seed=seed, **options).fit, features_df)
        for seed in range(num_runs)
    ]
    models = run_concurrently(features_df.sparkSession, *fit_tasks)
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )


def seasonal_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster countries by seasonal production profile."""
    return cluster_profiles(build_seasonal_profiles(read_panel(spark, data_dir)))
