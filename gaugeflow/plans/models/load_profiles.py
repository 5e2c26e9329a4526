"""Daily load profiles: similarity search, clustering and day-ahead forecasting."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.columns import sum_of
from gaugeflow.functions.times import (
    DAY,
    HOUR,
    Period,
    block_of_day,
    timestamp_literal,
    utc_date,
)
from gaugeflow.operators.neighbours import nearest_neighbours
from gaugeflow.operators.ranking import top_overall
from gaugeflow.readings import compute_bucket_means, get_power_points
from gaugeflow.schemas import DEVICE_KEY
from gaugeflow.sources.scratch import materialize

BLOCK_DURATION = 3 * HOUR
BLOCK_INDICES = range(DAY // BLOCK_DURATION)

# k-means can converge to a poor local optimum, so keep the best of several restarts.
KMEANS_RESTARTS = 8


def _build_load_profiles(readings: DataFrame, *keys: Column) -> DataFrame:
    """Average power by time-of-day block for each device and key, dropping incomplete profiles."""
    block = block_of_day("event_time", BLOCK_DURATION)
    block_values = (
        F.when(F.col("block") == index, F.col("value")) for index in BLOCK_INDICES
    )
    # Corrupt values near the largest double overflow the sum, so cap the mean to keep it finite.
    means = [F.least(F.avg(watts), F.max(watts)) for watts in block_values]
    return (
        get_power_points(readings)
        .withColumn("block", block)
        .groupBy(*DEVICE_KEY, *keys)
        .agg(F.array_compact(F.array(*means)).alias("vector"))
        .filter(F.size("vector") == len(BLOCK_INDICES))
    )


def find_similar_days(readings: DataFrame, num_neighbours: int = 3) -> DataFrame:
    """Find the nearest neighbours of each daily load profile among those of other devices."""
    profiles = _build_load_profiles(
        readings, utc_date("event_time").alias("event_date")
    )
    profiles = materialize(profiles.withColumn("id", F.monotonically_increasing_id()))
    matches = nearest_neighbours(
        profiles.withColumnRenamed("device_id", "owner"), num_neighbours
    )
    profile_keys = profiles.select("id", "device_id", "event_date")
    return (
        matches.join(profile_keys, "id")
        .join(
            profile_keys.toDF("match_id", "match_device_id", "match_date"), "match_id"
        )
        .select(
            *DEVICE_KEY,
            "event_date",
            "match_rank",
            "match_device_id",
            "match_date",
            "distance",
        )
    )


def cluster_load_profiles(readings: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster devices with k-means on their daily load profiles, normalized to ignore magnitude.

    Clusters are numbered by their minimum device id, so the numbering doesn't depend on the seed.
    """
    mean = sum_of(F.col("vector")[block] for block in BLOCK_INDICES) / len(
        BLOCK_INDICES
    )
    mean_normalized = F.transform("vector", lambda watts: watts / mean)
    peak_normalized = F.transform("vector", lambda watts: watts / F.array_max("vector"))
    scaled = _build_load_profiles(readings).withColumn("vector", peak_normalized)
    profiles = materialize(scaled.select(*DEVICE_KEY, mean_normalized.alias("shape")))

    if (
        profiles.select("shape").distinct().limit(num_clusters + 1).count()
        <= num_clusters
    ):
        assignments = profiles.withColumn("cluster", F.col("shape"))
    else:
        vectors = profiles.withColumn("features", array_to_vector("shape"))
        assignments = (
            _fit_best_kmeans(vectors, num_clusters).transform(vectors).drop("features")
        )

    centroids = assignments.groupBy("cluster").agg(
        F.min("device_id").alias("least_id"),
        F.count("*").alias("cluster_size"),
        F.array(*(F.avg(F.col("shape")[block]) for block in BLOCK_INDICES)).alias(
            "centre"
        ),
    )
    ranked_centroids = top_overall(centroids, ["least_id"], num_clusters, "place")
    squared_diffs = (
        F.pow(F.col("shape")[block] - F.col("centre")[block], 2)
        for block in BLOCK_INDICES
    )
    return assignments.join(F.broadcast(ranked_centroids), "cluster").select(
        *DEVICE_KEY,
        (F.col("place") - 1).alias("cluster_id"),
        "cluster_size",
        F.sqrt(sum_of(squared_diffs)).alias("distance"),
    )


def _fit_best_kmeans(vectors: DataFrame, num_clusters: int) -> KMeansModel:
    """Return the lowest-cost model across restarts, preferring those with no empty clusters."""

    @inheritable_thread_target(vectors.sparkSession)
    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters, seed=seed, initSteps=4, predictionCol="cluster"
        ).fit(vectors)

    with ThreadPoolExecutor(KMEANS_RESTARTS) as pool:
        models = list(pool.map(fit, range(KMEANS_RESTARTS)))
    models.sort(key=lambda model: model.summary.trainingCost)
    valid_models = (
        m
        for m in models
        if sum(size > 0 for size in m.summary.clusterSizes) == num_clusters
    )
    return next(valid_models, models[0])


def forecast_day_ahead(
    readings: DataFrame, day: date, min_hours: int = 48, lookback_days: int = 14
) -> DataFrame:
    """Forecast each device's hourly power for a UTC day from its history before that day.

    Each forecast is the median for that hour over the last ``lookback_days`` days with data for it,
    which is robust to spikes and atypical days. Hours with no history fall back to the overall
    mean, ``baseline_watts``. ``actual_watts`` is included to measure the error once the day is over.
    """
    target = Period.of_days(day, day)
    readings_to_date = readings.filter(
        F.col("event_time") < timestamp_literal(target.end)
    )
    hourly_means = compute_bucket_means(get_power_points(readings_to_date), HOUR)
    hourly_means = hourly_means.withColumn(
        "hour", block_of_day("bucket_start", HOUR)
    ).repartition(*DEVICE_KEY)

    past_watts = F.when(
        F.col("bucket_start") < timestamp_literal(target.start), F.col("mean")
    )
    recency_rank = F.count(past_watts).over(
        Window.partitionBy(*DEVICE_KEY, "hour").orderBy(F.desc("bucket_start"))
    )
    forecast_struct = F.struct(
        F.median(F.when(F.col("age") <= lookback_days, past_watts)).alias("forecast"),
        F.max(F.when(target.contains("bucket_start"), F.col("mean"))).alias("actual"),
    )
    device_forecasts = (
        hourly_means.withColumn("age", recency_rank)
        .groupBy(*DEVICE_KEY, "hour")
        .agg(
            forecast_struct.alias("outlook"),
            F.count(past_watts).alias("hours"),
            F.sum(past_watts).alias("watts"),
        )
        .groupBy(*DEVICE_KEY)
        .agg(
            F.sum("hours").alias("hours"),
            F.try_divide(F.sum("watts"), F.sum("hours")).alias("baseline_watts"),
            F.map_from_entries(F.collect_list(F.struct("hour", "outlook"))).alias(
                "outlooks"
            ),
        )
        .filter(F.col("hours") >= min_hours)
    )
    hour_entry = F.try_element_at("outlooks", "hour")
    return device_forecasts.select(
        "*", F.posexplode(target.steps(HOUR)).alias("hour", "hour_start")
    ).select(
        *DEVICE_KEY,
        "hour_start",
        F.round(F.coalesce(hour_entry["forecast"], "baseline_watts"), 6).alias(
            "forecast_watts"
        ),
        "baseline_watts",
        hour_entry["actual"].alias("actual_watts"),
    )
