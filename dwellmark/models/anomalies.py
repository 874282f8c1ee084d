"""Session anomaly scoring, to detect bots that fixed thresholds miss.

The baseline is each feature's empirical distribution over all sessions, with bot sessions weighted
the same as any other. A feature's *surprisal* is the negative log of the fraction of sessions that
are at least as extreme, and a session's score is the sum over features (based on Li et al., "ECOD:
Unsupervised Outlier Detection Using Empirical Cumulative Distribution Functions").
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    floor,
    greatest,
    lit,
    log,
    log1p,
    sqrt,
    struct,
    try_divide,
    when,
)

from dwellmark.columns import (
    CATEGORY_KEYS,
    SESSION_END_COL,
    GAP_SECONDS,
    SESSION_START_COL,
)
from dwellmark.functions.labels import session_duration
from dwellmark.operators.sequences import cells_with_gaps
from dwellmark.operators.sessions import (
    FIRST,
    PREVIOUS,
    cell_width,
    event_cells,
    join_on_cells,
    is_session_start,
    explode_sessions_to_cells,
    merge_cells_into_sessions,
)
from dwellmark.sources.scratch import materialize

# The timing features (pace and rhythm) are unreliable for sessions with fewer events than this.
_MIN_TIMED_EVENTS = 5

# Features are log-scaled, so their histograms have at most a few hundred bins.
_BIN_WIDTH = 0.05


def score_sessions(events: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """Return each category session's metrics, anomaly score (``unusual_score``) and top feature (``main_trait``)."""
    metrics = materialize(compute_session_metrics(events, gap), "session-figures")
    bins = {
        name: floor(value / _BIN_WIDTH)
        for name, value in _build_anomaly_features().items()
    }
    scored = metrics.withColumns(bins)

    tail_window = Window.partitionBy("trait").orderBy(desc("bin"))
    tail_probability = F.sum("count").over(tail_window) / F.sum("count").over(
        Window.partitionBy("trait")
    )
    histograms = (
        scored.unpivot([], list(bins), "trait", "bin")
        .dropna()
        .groupBy("trait", "bin")
        .count()
    )
    surprisals = materialize(
        histograms.select("trait", "bin", log(1 / tail_probability).alias("surprise")),
        "surprises",
    )

    for name in bins:
        feature_surprisals = surprisals.filter(col("trait") == name).select(
            "bin", "surprise"
        )
        scored = scored.join(
            feature_surprisals.toDF(name, f"{name}_surprise"), name, "left"
        )
    feature_scores = {name: coalesce(f"{name}_surprise", lit(0.0)) for name in bins}
    top_feature = greatest(
        *(
            struct(score.alias("part"), lit(name).alias("name"))
            for name, score in feature_scores.items()
        )
    )
    return scored.select(
        *metrics.columns,
        top_feature["name"].alias("main_trait"),
        sum(feature_scores.values()).alias("unusual_score"),
    )


def compute_session_metrics(events: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """Compute each session's mean pause, the coefficient of variation of its pauses, and its action divergence.

    ``action_divergence`` is the log-likelihood ratio of the session's event type distribution against
    that of the average session. Every event type is counted separately, however rare.
    """
    leading_pause = when(is_session_start(gap), 0).otherwise(col(FIRST) - col(PREVIOUS))
    sum_of_squares = aggregate(
        "inner_pauses", leading_pause**2, lambda acc, pause: acc + pause * pause
    )
    cells = cells_with_gaps(events, CATEGORY_KEYS, gap).withColumn(
        "squared_pauses", sum_of_squares
    )
    sessions = materialize(
        merge_cells_into_sessions(
            cells, CATEGORY_KEYS, gap, event_count=F.sum, squared_pauses=F.sum
        ),
        "sessions",
    )

    event_count = col("event_count")
    mean_pause = try_divide(session_duration(), event_count - 1)
    variance = try_divide("squared_pauses", event_count - 1) - mean_pause**2
    return sessions.join(
        _compute_action_divergences(events, sessions, gap),
        [*CATEGORY_KEYS, SESSION_START_COL],
    ).select(
        *CATEGORY_KEYS,
        SESSION_START_COL,
        SESSION_END_COL,
        event_count,
        mean_pause.alias("mean_pause_sec"),
        try_divide(sqrt(F.abs(variance)), mean_pause).alias("pause_variation"),
        "action_divergence",
    )


def _compute_action_divergences(
    events: DataFrame, sessions: DataFrame, gap: int
) -> DataFrame:
    session_keys = [*CATEGORY_KEYS, SESSION_START_COL]
    cells_by_type = event_cells(
        events.fillna("", ["event_type"]),
        (*CATEGORY_KEYS, "event_type"),
        cell_width(gap),
    )
    cells_by_type = cells_by_type.withColumnRenamed("event_count", "uses")
    session_cells = join_on_cells(
        cells_by_type, explode_sessions_to_cells(sessions, gap), CATEGORY_KEYS
    )
    action_counts = session_cells.groupBy(*session_keys, "event_type").agg(
        F.sum("uses").alias("uses"),
        (F.sum("uses") / F.max("event_count")).alias("share"),
    )
    action_counts = materialize(action_counts, "actions")
    baseline = action_counts.groupBy("event_type").agg(
        (F.sum("share") / max(sessions.count(), 1)).alias("usual")
    )
    divergence = greatest(
        F.sum(col("uses") * log(col("share") / col("usual"))), lit(0.0)
    )
    with_baseline = action_counts.join(materialize(baseline, "usual-mix"), "event_type")
    return with_baseline.groupBy(*session_keys).agg(
        divergence.alias("action_divergence")
    )


def _build_anomaly_features() -> dict[str, Column]:
    """Build log-scaled feature expressions, where higher values are more bot-like."""
    has_enough_events = col("event_count") >= _MIN_TIMED_EVENTS
    return {
        "size": log("event_count"),
        "length": log1p(session_duration()),
        "pace": when(has_enough_events, -log1p("mean_pause_sec")),
        "rhythm": when(has_enough_events, -log(col("pause_variation") + 0.01)),
        "actions": log1p("action_divergence"),
    }
