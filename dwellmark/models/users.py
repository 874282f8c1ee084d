"""User models: retention prediction and behavioural segmentation."""

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, least, lit, log1p, when

from dwellmark.columns import GAP_SECONDS, EVENT_TS_COL
from dwellmark.functions.labels import session_duration
from dwellmark.functions.times import DAY, to_epoch_day, date_to_epoch_seconds
from dwellmark.models.classifier import fit_classifier, with_probabilities
from dwellmark.models.session_outcomes import sessionize_with_cart_flag
from dwellmark.sources.scratch import materialize

_RETURN_FEATURES = (
    "absence",
    "log_absence",
    "recent_days",
    "active_days",
    "recent_events",
    "is_new",
)


def predict_returns(
    events: DataFrame, cutoff: dt.date, horizon_days: int = 7
) -> DataFrame:
    """Predict the probability that each user seen before ``cutoff`` returns within ``horizon_days``.

    The result includes the actual outcome. The model is trained on a cutoff ``horizon_days`` earlier,
    so that its labels are known by ``cutoff``.
    """
    user_days = events.groupBy("user_id", to_epoch_day(EVENT_TS_COL).alias("day"))
    user_days = materialize(
        user_days.agg(
            F.max(EVENT_TS_COL).alias(EVENT_TS_COL), count("*").alias("events")
        ),
        "user-days",
    )
    train_examples = materialize(
        _build_return_examples(
            user_days, cutoff - dt.timedelta(days=horizon_days), horizon_days
        ),
        "return-examples",
    )
    model = fit_classifier(train_examples, _RETURN_FEATURES, "came_back", 2)
    return with_probabilities(
        model, _build_return_examples(user_days, cutoff, horizon_days), _RETURN_FEATURES
    ).select(
        "user_id",
        "last_seen_ts",
        "came_back",
        col("probabilities")[1].alias("return_probability"),
    )


def _build_return_examples(
    user_days: DataFrame, cutoff: dt.date, horizon_days: int
) -> DataFrame:
    """Build per-user labels and features. A fixed lookback of two horizons avoids training/serving skew."""
    days_ago = date_to_epoch_seconds(cutoff) // DAY - col("day")
    recency_days = least(
        (date_to_epoch_seconds(cutoff) - col("last_seen_ts")) / DAY,
        lit(2.0 * horizon_days),
    )
    return (
        user_days.groupBy("user_id")
        .agg(
            F.max(when(days_ago > 0, col(EVENT_TS_COL))).alias("last_seen_ts"),
            F.max(days_ago.between(1 - horizon_days, 0)).alias("came_back"),
            log1p(count_if(days_ago.between(1, horizon_days))).alias("recent_days"),
            log1p(count_if(days_ago.between(1, 2 * horizon_days))).alias("active_days"),
            log1p(
                F.sum(
                    when(
                        days_ago.between(1, 2 * horizon_days), col("events")
                    ).otherwise(0)
                )
            ).alias("recent_events"),
            (F.max(days_ago) <= horizon_days).cast("double").alias("is_new"),
        )
        .filter(col("last_seen_ts").isNotNull())
        .withColumns({"absence": recency_days, "log_absence": log1p(recency_days)})
    )


def segment_users(
    events: DataFrame, num_segments: int = 5, num_runs: int = 3, gap: int = GAP_SECONDS
) -> DataFrame:
    """Return each user's browsing metrics and k-means ``segment``, using the lowest-cost fit of ``num_runs``.

    Counts and durations are log-transformed, and all four features are standardized across users.
    """
    profiles = (
        sessionize_with_cart_flag(events, gap)
        .groupBy("user_id")
        .agg(
            count("*").alias("session_count"),
            avg(session_duration()).alias("mean_duration_sec"),
            avg("event_count").alias("mean_events"),
            avg(col("has_cart").cast("double")).alias("cart_share"),
        )
    )
    profiles = materialize(profiles, "user-profiles")
    if profiles.isEmpty():
        return profiles.withColumn("segment", lit(0))

    log_features = {
        f"log_{name}": log1p(name)
        for name in ("session_count", "mean_duration_sec", "mean_events")
    }
    assembler = VectorAssembler(
        inputCols=[*log_features, "cart_share"], outputCol="figures"
    )
    assembled = assembler.transform(profiles.withColumns(log_features))
    scaled = (
        StandardScaler(withMean=True, inputCol="figures", outputCol="features")
        .fit(assembled)
        .transform(assembled)
    )
    estimators = (
        KMeans(k=num_segments, predictionCol="segment", tol=0.02, maxIter=50, seed=seed)
        for seed in range(num_runs)
    )
    best_model = min(
        (kmeans.fit(scaled) for kmeans in estimators),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(scaled).select(*profiles.columns, "segment")
