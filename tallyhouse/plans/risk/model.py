"""Predict the probability that an issuer declines an authorisation request.

All features are bucketed or categorical, so the training data is pre-aggregated into one weighted row per
combination of label and features. Logistic regression on these rows is equivalent to fitting on all examples.
This keeps optimiser iterations cheap at any data volume, and the exact counts make training bit-for-bit reproducible.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.common import any_null, all_not_null
from tallyhouse.functions.dates import (
    timestamp_literal,
    interval_literal,
    current_run_timestamp,
)
from tallyhouse.functions.money import is_yen
from tallyhouse.functions.text import MCC_PATTERN, matches
from tallyhouse.operators.groups import OrderedGroups
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.skew import salted_lookup
from tallyhouse.operators.timeline import Contribution, with_active_totals
from tallyhouse.plans.risk.screening import VELOCITY_PERIOD
from tallyhouse.plans.service_views import OPERATION_ORDER, select_operations
from tallyhouse.sources.inputs import create_small_dataframe
from tallyhouse.sources.lakehouse import Lakehouse
from tallyhouse.sources.scratch import checkpoint, measure
from tallyhouse.vocabulary import CURRENCIES

log = logging.getLogger(__name__)

MODEL_REGISTRY = "risk/model_registry"
FEATURES = (
    "amount_band",
    "currency_code",
    "online",
    "time_of_day",
    "category",
    "attempts_band",
)
NUM_HASHED_FEATURES = 4096


def _feature_columns() -> dict[str, Column]:
    """Build features from data available at request time. Issuer responses are excluded to avoid target leakage."""
    minor_units = F.when(is_yen(), F.col("amount")).otherwise(F.col("amount") * 100)
    return {
        "amount_band": F.floor(F.log2(F.when(minor_units > 0, minor_units))),
        "currency_code": F.when(F.col("currency").isin(*CURRENCIES), F.col("currency")),
        "online": any_null("terminal_id"),
        "time_of_day": F.floor(F.hour("occurred_at") / 3),
        "category": F.when(matches("mcc", MCC_PATTERN), F.col("mcc")),
        "attempts_band": F.least(
            F.ceil(F.log2(F.col("recent_attempts") + 1)), F.lit(3)
        ),
    }


def examples(operations: DataFrame, merchants: DataFrame) -> DataFrame:
    """Return the ID, timestamp, ``declined`` label and features of each distinct authorisation with a response."""
    required_columns = (
        "card_id",
        "occurred_at",
        "merchant_id",
        "terminal_id",
        "amount",
        "currency",
        "approved",
    )
    attempts = select_operations(operations, "AUTHORIZE", *required_columns)
    # A request with a null card_id has no card history, so use operation_id to put it in its own group.
    attempts = attempts.withColumn("card_id", F.coalesce("card_id", "operation_id"))
    with_velocity = with_active_totals(
        OrderedGroups.of(attempts, ["card_id"], OPERATION_ORDER, drop_copies=True),
        {
            "recent_attempts": Contribution(
                F.lit(1), until=F.col("occurred_at") + interval_literal(VELOCITY_PERIOD)
            )
        },
        include_ties=False,
    )
    merchant_mccs = merchants.select("merchant_id", "mcc")
    labelled = salted_lookup(
        with_velocity.filter(all_not_null("approved")),
        merchant_mccs,
        "merchant_id",
        keys_like=attempts,
    )
    features = (
        expr.cast("string").alias(name) for name, expr in _feature_columns().items()
    )
    return labelled.select(
        "operation_id", "occurred_at", (~F.col("approved")).alias("declined"), *features
    )


def _hash_features(df: DataFrame) -> DataFrame:
    return FeatureHasher(
        numFeatures=NUM_HASHED_FEATURES, inputCols=list(FEATURES), outputCol="features"
    ).transform(df)


def train(training_df: DataFrame) -> LogisticRegressionModel:
    """Fit the model to :func:`examples`, adding one null-feature row per label so both classes are always present."""
    label = F.col("declined").cast("double").alias("label")
    counts = training_df.groupBy(label, *FEATURES).agg(F.count("*").alias("weight"))
    prior = create_small_dataframe(
        training_df.sparkSession, [(0.0, 1), (1.0, 1)], "label double, weight bigint"
    )
    sorted_df = checkpoint(
        union_all([counts, prior]).repartition(1).sortWithinPartitions(counts.columns)
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=3e-4, standardization=False, maxIter=25, tol=1e-4
    )
    return estimator.fit(_hash_features(sorted_df))


def score(model: LogisticRegressionModel, requests: DataFrame) -> DataFrame:
    probability = vector_to_array(F.col("probability"))[1].alias("decline_probability")
    return model.transform(_hash_features(requests)).select(
        "operation_id", "declined", probability
    )


def area_under_roc(predictions: DataFrame) -> float:
    """Return the ROC AUC: the probability that a declined request scores higher than an approved one."""
    labelled = predictions.withColumn("label", F.col("declined").cast("double"))
    return BinaryClassificationEvaluator(
        rawPredictionCol="decline_probability"
    ).evaluate(labelled)


def decline_model(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    train_before: str = "2026-04-15T00:00:00",
) -> DataFrame:
    """Train on authorisations before ``train_before`` (UTC), save the model and score the later requests."""
    lake = Lakehouse(spark, data_dir, lake_dir)
    labelled = checkpoint(
        examples(lake.input("payment_operations"), lake.input("merchants"))
    )
    is_training = F.col("occurred_at") < timestamp_literal(train_before)
    path = lake.folder(f"risk/models/{uuid.uuid4()}")
    train(labelled.filter(is_training)).save(path)

    predictions = measure(
        score(LogisticRegressionModel.load(path), labelled.filter(~is_training))
    )
    auc = area_under_roc(predictions.rows) if predictions.count else None
    log.info("the decline model at %s has an area under the ROC curve of %s", path, auc)
    schema = (
        "path string, trained_at string, train_before string, area_under_roc double"
    )
    lake.table(MODEL_REGISTRY).append(
        create_small_dataframe(
            spark, [(path, current_run_timestamp(), train_before, auc)], schema
        )
    )
    return predictions.rows
