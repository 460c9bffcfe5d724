"""Machine learning jobs over the stored requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.times import epoch_micros, timestamp_literal
from logweir.models import abuse, anomalies, behaviour, forecast, templates
from logweir.sources.datasets import read_table, stored_requests
from logweir.sources.scratch import checkpoint, materialize, work_folder


def abusive_client_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    test_from: str = "2024-03-25",
    work_dir: str | None = None,
) -> DataFrame:
    """Train on analyst labels and score every IP address for abuse, including types the flood rule misses.

    Labels from `test_from` onward are held out of training and used to compute the logged evaluation metrics.
    """
    model_path = f"{work_dir or work_folder(spark, 'abuse')}/model"
    reviews = read_table(spark, data_dir, "address_reviews")
    in_training_period = F.col("reviewed_at") < timestamp_literal(
        epoch_micros(test_from)
    )
    train_labels = abuse.get_latest_labels(reviews.filter(in_training_period))
    test_labels = abuse.get_latest_labels(reviews.filter(~in_training_period)).join(
        train_labels, "ip_address", "anti"
    )
    features = materialize(
        behaviour.address_behaviour(stored_requests(spark, data_dir))
    )
    abuse.train(features, train_labels, model_path)
    scores = abuse.score(features, model_path)
    abuse.evaluate_ranking(scores, test_labels)
    return scores


def client_behaviour_clusters(
    spark: SparkSession, data_dir: str, *, clusters: int = 6
) -> DataFrame:
    """Group IP addresses by behaviour using unsupervised clustering."""
    return behaviour.behaviour_clusters(stored_requests(spark, data_dir), clusters)


def traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = "2024-03-16",
    hours: int = 48,
    half_life_days: float = 28,
) -> DataFrame:
    """Forecast normal hourly load from `start`, and log the errors of the model and an hourly-mean baseline."""
    predictions = checkpoint(
        forecast.forecast_load(
            stored_requests(spark, data_dir), start, hours, half_life_days
        )
    )
    forecast.forecast_errors(predictions)
    return predictions.drop("yardstick")


def traffic_anomaly_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = 6.0
) -> DataFrame:
    """Score every minute against an hour-of-day baseline of request volume, clients, errors and bytes."""
    minute_metrics = anomalies.minute_signals(stored_requests(spark, data_dir))
    return anomalies.score_minutes(
        minute_metrics, anomalies.build_baseline_profile(minute_metrics), threshold
    )


def endpoint_template_mining(
    spark: SparkSession, data_dir: str, *, min_variants: int = 8
) -> DataFrame:
    """Map every endpoint to a learned template with placeholders for IDs, hashes and slugs."""
    return templates.endpoint_templates(stored_requests(spark, data_dir), min_variants)


def template_traffic(
    spark: SparkSession, data_dir: str, *, min_variants: int = 8
) -> DataFrame:
    """Report requests, errors and bytes per learned path template."""
    return templates.template_traffic(
        endpoint_template_mining(spark, data_dir, min_variants=min_variants)
    )
