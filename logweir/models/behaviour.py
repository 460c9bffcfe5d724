"""Behavioural features per IP address and unsupervised clustering, into six clusters by default."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.frames import filter_not_null
from logweir.functions.http import (
    error_count,
    is_auth_failure,
    request_count,
    sum_columns,
)
from logweir.operators.floods import window_counts
from logweir.sources.scratch import checkpoint

log = logging.getLogger(__name__)


def address_behaviour(requests: DataFrame) -> DataFrame:
    """Return one row of counts per address, pre-aggregating by path and by window to limit skew."""
    not_found = F.col("not_found")
    totals = (
        filter_not_null(requests, "ip_address")
        .groupBy("ip_address", "endpoint")
        .agg(
            request_count(),
            error_count(),
            F.count_if(F.col("http_method") == "POST").alias("posts"),
            F.count_if(F.col("status_code") == 404).alias("not_found"),
            F.count_if(is_auth_failure()).alias("refused"),
            F.count_if(F.col("referer").startswith("http")).alias("referred"),
        )
        .groupBy("ip_address")
        .agg(
            *sum_columns(
                "requests", "errors", "posts", "not_found", "refused", "referred"
            ),
            F.count("endpoint").alias("endpoints"),
            F.count_if(not_found > 0).alias("missing_paths"),
        )
    )
    windows = window_counts(requests).groupBy("ip_address")
    rates = windows.agg(F.max("requests").alias("peak"), F.count("*").alias("windows"))
    return totals.join(rates, "ip_address", "left").fillna({"peak": 1, "windows": 0})


def share_of(count: str) -> Column:
    """Return a count column from `address_behaviour` as a fraction of the address's requests."""
    return F.col(count) / F.col("requests")


def behaviour_clusters(
    requests: DataFrame,
    num_clusters: int = 6,
    max_unexplained: float = 0.4,
    max_attempts: int = 4,
) -> DataFrame:
    """Return `ip_address, requests, cluster` from k-means clustering of address behaviour.

    The features are request volume, distinct endpoints, error rate, POST ratio and peak rate. K-means can
    converge to a poor local optimum, so it runs with up to `max_attempts` seeds, stopping once the
    within-cluster fraction of the variance is at most `max_unexplained`. The best model is used.
    """
    features = [
        F.log("requests"),
        F.log1p("endpoints"),
        share_of("errors"),
        share_of("posts"),
        F.log("peak"),
    ]
    feature_names = [f"trait_{i}" for i in range(len(features))]
    features_df = checkpoint(
        address_behaviour(requests)
        .select("ip_address", "requests", *features)
        .toDF("ip_address", "requests", *feature_names)
    )
    num_addresses, means, stddevs = features_df.agg(
        F.count("*"),
        F.array(*map(F.avg, feature_names)),
        F.array(*map(F.stddev_pop, feature_names)),
    ).first()
    scaled = [
        (F.col(name) - mean) / stddev
        for name, mean, stddev in zip(feature_names, means, stddevs)
        if stddev
    ]
    if not scaled:
        return features_df.select("ip_address", "requests", F.lit(0).alias("cluster"))

    points = features_df.withColumn("features", array_to_vector(F.array(*scaled)))
    best_model, best_unexplained = None, float("inf")
    for seed in range(max_attempts):
        model = KMeans(
            k=num_clusters, seed=seed, maxIter=60, tol=0.01, predictionCol="cluster"
        ).fit(points)
        unexplained = model.summary.trainingCost / (num_addresses * len(scaled))
        if unexplained < best_unexplained:
            best_model, best_unexplained = model, unexplained
        if best_unexplained <= max_unexplained:
            break
    else:
        log.warning(
            "all %d attempts left over %.0f%% of the variance unexplained",
            max_attempts,
            100 * max_unexplained,
        )
    log.info(
        "%d clusters leave %.1f%% of the variance unexplained",
        num_clusters,
        100 * best_unexplained,
    )
    return best_model.transform(points).select("ip_address", "requests", "cluster")
