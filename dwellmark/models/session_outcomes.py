"""Predict, at the start of a session, how long it will last and whether it will include an add-to-cart event.

Both models use the user's historical outcome rates, shop-wide and in the current category. Each
rate is smoothed towards the next broader level when it is based on few sessions. An earlier session
counts only after a full inactivity gap has elapsed, since only then is it known to have ended.
"""

import datetime as dt
import math

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, cos, lag, lit, log, log1p, sin

from dwellmark.columns import (
    CART_ADD,
    CATEGORY_KEYS,
    SESSION_END_COL,
    GAP_SECONDS,
    SESSION_START_COL,
    VISIT_KEYS,
)
from dwellmark.functions.labels import duration_bucket
from dwellmark.functions.times import DAY, date_to_epoch_seconds
from dwellmark.models.classifier import fit_classifier, with_probabilities
from dwellmark.operators.sequences import with_preceding_aggregates
from dwellmark.operators.sessions import sessionize
from dwellmark.sources.scratch import materialize

_OUTCOMES = ("short", "medium", "long", "cart")
_COUNT_COLUMNS = ("sessions", *_OUTCOMES)

FEATURES = (
    *(
        f"{level}_{outcome}"
        for level in ("category", "user", "key")
        for outcome in _OUTCOMES
    ),
    "user_experience",
    "key_experience",
    "is_resumed",
    "day_sin",
    "day_cos",
)

# Smoothing prior: at this many sessions, an observed rate has the same weight as the broader level's rate.
_PRIOR_SESSIONS = 5


def sessionize_with_cart_flag(events: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """Build category sessions with a ``has_cart`` flag that is true if they contain an add-to-cart event."""
    flagged = events.withColumn("has_cart", col("event_type").eqNullSafe(CART_ADD))
    return sessionize(flagged, CATEGORY_KEYS, gap, has_cart=F.max)


def build_session_examples(
    events: DataFrame, cutoff: dt.date, gap: int = GAP_SECONDS
) -> tuple[DataFrame, DataFrame]:
    """Return labelled sessions with ``FEATURES``: those closed before ``cutoff`` and those starting at or after it."""
    bucket = duration_bucket()
    flags = dict(
        zip(
            _COUNT_COLUMNS,
            (lit(True), bucket == 0, bucket == 1, bucket == 2, col("has_cart")),
        )
    )
    sessions = sessionize_with_cart_flag(events, gap).withColumns(
        {name: flag.cast("int") for name, flag in flags.items()}
    )
    key_window = Window.partitionBy(*CATEGORY_KEYS).orderBy(SESSION_START_COL)
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sessions = sessions.withColumns(
        {
            "session_kind_code": bucket,
            "previous_end": lag(SESSION_END_COL).over(key_window),
            **{
                f"key_count_{name}": F.sum(name).over(running_window) - col(name)
                for name in _COUNT_COLUMNS
            },
        }
    )
    sessions = materialize(sessions, "sessions")

    is_train = col(SESSION_END_COL) + gap < date_to_epoch_seconds(cutoff)
    by_category = sessions.filter(is_train).groupBy("category")
    category_counts = by_category.agg(
        *(F.sum(name).alias(f"category_count_{name}") for name in _COUNT_COLUMNS)
    )
    examples = (
        _with_user_counts(sessions, gap)
        .join(category_counts, "category", "left")
        .withColumns(_build_features(gap))
        .select(
            *CATEGORY_KEYS,
            SESSION_START_COL,
            SESSION_END_COL,
            "session_kind_code",
            "has_cart",
            *FEATURES,
        )
    )
    examples = materialize(examples, "session-examples")
    return examples.filter(is_train), examples.filter(
        col(SESSION_START_COL) >= date_to_epoch_seconds(cutoff)
    )


def predict_lengths(train_examples: DataFrame, test_examples: DataFrame) -> DataFrame:
    """Return each test session's actual duration bucket and the predicted probability of each bucket."""
    scored = with_probabilities(
        fit_classifier(train_examples, FEATURES, "session_kind_code", 3),
        test_examples,
        FEATURES,
    )
    probability_cols = (
        col("probabilities")[bucket].alias(f"p_{name}")
        for bucket, name in enumerate(_OUTCOMES[:3])
    )
    return scored.select(
        *CATEGORY_KEYS, SESSION_START_COL, "session_kind_code", *probability_cols
    )


def train_cart_model(train_examples: DataFrame, model_path: str) -> None:
    """Fit the cart model and save it, overwriting any existing model."""
    fit_classifier(train_examples, FEATURES, "has_cart", 2).write().overwrite().save(
        model_path
    )


def predict_carts(test_examples: DataFrame, model_path: str) -> DataFrame:
    """Return each test session's ``has_cart`` label and the add-to-cart probability from the saved model."""
    scored = with_probabilities(
        LogisticRegressionModel.load(model_path), test_examples, FEATURES
    )
    return scored.select(
        *CATEGORY_KEYS,
        SESSION_START_COL,
        "has_cart",
        col("probabilities")[1].alias("cart_probability"),
    )


def _with_user_counts(sessions: DataFrame, gap: int) -> DataFrame:
    """Add outcome counts over the user's sessions, in any category, known to have ended as of each session's start."""
    starts = sessions.drop(*_COUNT_COLUMNS).withColumn("moment", col(SESSION_START_COL))
    ends = sessions.select(
        "user_id", *_COUNT_COLUMNS, (col(SESSION_END_COL) + gap).alias("moment")
    )
    timeline = starts.unionByName(ends, allowMissingColumns=True)
    return (
        with_preceding_aggregates(
            timeline,
            VISIT_KEYS,
            col("moment"),
            DAY,
            **dict.fromkeys(_COUNT_COLUMNS, F.sum),
        )
        .filter(col(SESSION_START_COL).isNotNull())
        .withColumnsRenamed(
            {f"earlier_{name}": f"user_count_{name}" for name in _COUNT_COLUMNS}
        )
    )


def _build_features(gap: int) -> dict[str, Column]:
    def get_count(level: str, name: str) -> Column:
        return coalesce(f"{level}_count_{name}", lit(0))

    features = {}
    for outcome in _OUTCOMES:
        prior_rate = lit(1 / len(_OUTCOMES))
        for level in ("category", "user", "key"):
            smoothed_rate = (
                get_count(level, outcome) + _PRIOR_SESSIONS * prior_rate
            ) / (get_count(level, "sessions") + _PRIOR_SESSIONS)
            features[f"{level}_{outcome}"] = log(smoothed_rate / prior_rate)
            prior_rate = smoothed_rate
    time_of_day = col(SESSION_START_COL) * (2 * math.pi / DAY)
    return features | {
        "user_experience": log1p(get_count("user", "sessions")),
        "key_experience": log1p(get_count("key", "sessions")),
        "is_resumed": coalesce(
            col(SESSION_START_COL) - col("previous_end") <= 6 * gap, lit(False)
        ).cast("double"),
        "day_sin": sin(time_of_day),
        "day_cos": cos(time_of_day),
    }
