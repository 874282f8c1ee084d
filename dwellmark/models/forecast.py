"""Week-ahead forecasting of hourly session starts per category."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
)

from dwellmark.functions.times import HOUR, WEEK, date_to_epoch_seconds
from dwellmark.reports.trends import hourly_starts
from dwellmark.sources.scratch import materialize

# Hourly session count at which the category estimate and the shop-wide pooled estimate get equal weight.
_PRIOR_SESSIONS = 500


def forecast_session_starts(sessions: DataFrame, cutoff: dt.date) -> DataFrame:
    """Return actual and forecast session starts for the 168 hours from ``cutoff``, per category seen before it.

    Every past week is weighted by its volume and decayed by age, so a few bad timestamps are not mistaken
    for a low-traffic week. Each hour is estimated by a weighted trimmed mean across weeks, which is robust
    to one-off sales. Small categories have too few sessions per hour for this, so their weekly volume is
    distributed by the shop-wide seasonal profile. Busier hours give more weight to the category's own counts.
    """
    cutoff_ts = date_to_epoch_seconds(cutoff)
    hour_start = col("hour_start_ts")
    hourly_counts = materialize(hourly_starts(sessions), "hourly-starts")
    history = hourly_counts.filter(hour_start < cutoff_ts).select(
        "category",
        ceil((cutoff_ts - hour_start) / WEEK).alias("age"),
        (cutoff_ts + pmod(hour_start - cutoff_ts, lit(WEEK))).alias("hour_start_ts"),
        "session_count",
    )
    decayed_volume = F.sum(col("session_count") / sqrt("age"))
    volume_share = decayed_volume / (history.agg(decayed_volume).first()[0] or 1)
    week_weights = history.groupBy("age").agg(volume_share.alias("weight"))

    shop_counts = history.groupBy("age", "hour_start_ts").agg(
        F.sum("session_count").alias("session_count")
    )
    shop_profile = _compute_trimmed_mean_counts(
        shop_counts.join(week_weights, "age"), ["hour_start_ts"], "shop_typical"
    )
    category_profile = _compute_trimmed_mean_counts(
        history.join(week_weights, "age"), ["category", "hour_start_ts"], "own_typical"
    )
    category_shares = history.groupBy("category").agg(volume_share.alias("share"))

    forecast_hours = sequence(
        lit(cutoff_ts).cast("long"), lit(cutoff_ts + WEEK - 1), lit(HOUR)
    )
    pooled_estimate = col("share") * col("shop_typical")
    category_weight = pooled_estimate / (pooled_estimate + _PRIOR_SESSIONS)
    return (
        hourly_counts.filter(hour_start < cutoff_ts)
        .select("category")
        .distinct()
        .withColumn("hour_start_ts", explode(forecast_hours))
        .join(hourly_counts, ["category", "hour_start_ts"], "left")
        .join(category_profile, ["category", "hour_start_ts"], "left")
        .join(shop_profile, "hour_start_ts", "left")
        .join(category_shares, "category", "left")
        .fillna(0)
        .select(
            "category",
            "hour_start_ts",
            col("session_count").alias("actual_sessions"),
            (
                category_weight * col("own_typical")
                + (1 - category_weight) * pooled_estimate
            ).alias("forecast_sessions"),
        )
    )


def _compute_trimmed_mean_counts(
    counts: DataFrame, keys: list[str], output_col: str
) -> DataFrame:
    """Compute the mean count over the middle third of cumulative week weight. Missing weeks count as 0 and sort last."""
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy(*keys).orderBy(desc("session_count"), "age")
    )
    trimmed_weight = greatest(
        least(cumulative_weight, lit(2 / 3))
        - greatest(cumulative_weight - col("weight"), lit(1 / 3)),
        lit(0),
    )
    return (
        counts.withColumn("part", 3 * trimmed_weight * col("session_count"))
        .groupBy(*keys)
        .agg(F.sum("part").alias(output_col))
    )
