"""Queries based on sketches or resampling. Results are approximate, so they have no reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from dwellmark.queries.common import shop_events, build_shop_sessions
from dwellmark.reports.confidence import median_intervals
from dwellmark.reports.sketches import (
    audience_overlap,
    daily_duration_sketches,
    daily_user_sketches,
    estimated_histogram,
    weekly_percentiles,
)
from dwellmark.sources.scratch import materialize


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly duration percentiles per category by merging materialized daily sketches."""
    sketches = materialize(
        daily_duration_sketches(build_shop_sessions(spark, data_dir)),
        "daily-duration-sketches",
    )
    return weekly_percentiles(sketches)


def approx_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per duration bucket, by category and overall, from materialized daily sketches."""
    sketches = materialize(
        daily_user_sketches(build_shop_sessions(spark, data_dir)), "daily-user-sketches"
    )
    return estimated_histogram(sketches)


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users in the union and intersection of each pair of categories."""
    return audience_overlap(shop_events(spark, data_dir))


def median_duration_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median session duration per category with a 95% confidence interval.

    The intervals show which differences may be due to sampling noise.
    """
    return median_intervals(build_shop_sessions(spark, data_dir))
