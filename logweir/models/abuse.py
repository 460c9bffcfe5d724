"""Abuse scoring for all IP addresses, trained on the small subset labelled by analysts."""

import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.frames import create_single_row_df
from logweir.models.behaviour import share_of
from logweir.sources.scratch import cached, checkpoint

log = logging.getLogger(__name__)

_COUNT_FEATURES = (
    "requests",
    "peak",
    "windows",
    "endpoints",
    "missing_paths",
    "refused",
)
_RATIO_FEATURES = ("errors", "posts", "not_found", "refused", "referred")
_PRIOR_WEIGHT = 0.01


@dataclass(frozen=True)
class RankingQuality:
    """Class counts and ROC AUC.

    `auc` is the fraction of (abusive, harmless) pairs ranked correctly, or None if either class is empty.
    """

    abusive: int
    harmless: int
    auc: float | None


def get_latest_labels(reviews: DataFrame) -> DataFrame:
    """Return `ip_address, abusive` from the latest conclusive review of each address."""
    conclusive = reviews.filter(F.col("abusive").isin(0, 1))
    return conclusive.groupBy("ip_address").agg(
        F.max_by("abusive", F.struct("reviewed_at", "review_id")).alias("abusive")
    )


def train(behaviour: DataFrame, labels: DataFrame, path: str) -> None:
    """Fit a logistic regression on the `address_behaviour` of the labelled addresses and save it to `path`.

    A weak prior of one synthetic example per class keeps the fit well defined when the labels are empty
    or contain only one class.
    """
    labelled = behaviour.join(labels, "ip_address")
    examples = labelled.select(
        _feature_array().alias("traits"), "abusive", F.lit(1.0).alias("weight")
    )
    zero_features = [0.0] * len(_COUNT_FEATURES + _RATIO_FEATURES)
    prior = create_single_row_df(
        behaviour.sparkSession,
        traits=zero_features,
        abusive=F.explode(F.lit([0, 1])),
        weight=_PRIOR_WEIGHT,
    )
    estimator = LogisticRegression(
        labelCol="abusive", weightCol="weight", regParam=0.02, maxIter=50, tol=1e-4
    )
    estimator.fit(
        checkpoint(examples.union(prior)).withColumn(
            "features", array_to_vector("traits")
        )
    ).save(path)


def score(behaviour: DataFrame, path: str) -> DataFrame:
    """Return `ip_address, requests, score` using the model at `path`. The address itself is not a feature."""
    scored = LogisticRegressionModel.load(path).transform(
        behaviour.withColumn("features", array_to_vector(_feature_array()))
    )
    # Round the score because its last digits depend on task completion order during training.
    return scored.select(
        "ip_address",
        "requests",
        F.round(vector_to_array("probability")[1], 6).alias("score"),
    )


def evaluate_ranking(scores: DataFrame, labels: DataFrame) -> RankingQuality:
    """Compute the ROC AUC of `scores` on the labelled addresses, counting ties as half correct."""
    with cached(
        scores.join(labels, "ip_address").select("score", "abusive")
    ) as labelled:
        abusive, harmless = labelled.agg(
            *[F.count_if(F.col("abusive") == label) for label in (1, 0)]
        ).first()
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="score", labelCol="abusive", numBins=0
        )
        quality = RankingQuality(
            abusive,
            harmless,
            evaluator.evaluate(labelled) if abusive and harmless else None,
        )
    log.info("abuse scores on held-out addresses: %s", quality)
    return quality


def _feature_array() -> Column:
    return F.array(*map(F.log1p, _COUNT_FEATURES), *map(share_of, _RATIO_FEATURES))
