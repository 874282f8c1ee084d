"""Queries that train a model. Predictions use events before ``CUTOFF`` and are returned with actual outcomes."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from dwellmark.columns import PRODUCT_KEYS
from dwellmark.models.anomalies import score_sessions
from dwellmark.models.forecast import forecast_session_starts
from dwellmark.models.gap_mixture import fit_gap_mixtures
from dwellmark.models.products import embed_products, recommend_products
from dwellmark.models.session_outcomes import (
    predict_carts,
    predict_lengths,
    build_session_examples,
    train_cart_model,
)
from dwellmark.models.users import predict_returns, segment_users
from dwellmark.queries.common import shop_events, build_shop_sessions
from dwellmark.sources.scratch import scratch_folder

CUTOFF = dt.date(2025, 3, 31)


def session_gap_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a two-component log-normal mixture per category to event gaps within and between visits."""
    return fit_gap_mixtures(shop_events(spark, data_dir))


def session_length_model(
    spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Predict the probability that each new session is short, medium or long."""
    return predict_lengths(
        *build_session_examples(shop_events(spark, data_dir), cutoff)
    )


def cart_propensity_model(
    spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Train, save and reload a model, then predict the add-to-cart probability of each new session."""
    train_examples, test_examples = build_session_examples(
        shop_events(spark, data_dir), cutoff
    )
    model_path = f"{scratch_folder(spark, 'cart-model')}/model"
    train_cart_model(train_examples, model_path)
    return predict_carts(test_examples, model_path)


def user_return_model(
    spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Predict the probability that each existing user returns in the next week."""
    return predict_returns(shop_events(spark, data_dir), cutoff)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by browsing frequency, duration and intent."""
    return segment_users(shop_events(spark, data_dir))


def session_volume_forecast(
    spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Forecast hourly session starts per category for the next week."""
    return forecast_session_starts(build_shop_sessions(spark, data_dir), cutoff)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Recommend 10 products to each user, excluding those they have already viewed."""
    return recommend_products(shop_events(spark, data_dir, PRODUCT_KEYS), cutoff)


def product_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unit-length embeddings for products in at least five sessions; similar products get nearby vectors."""
    return embed_products(shop_events(spark, data_dir))


def unusual_session_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's anomaly score from its event count, duration, event rate, timing and event types."""
    return score_sessions(shop_events(spark, data_dir))
