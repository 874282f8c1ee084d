"""Mixture model of within-session and between-session pauses, used to choose the session gap.

A two-component Gaussian mixture is fitted to each category's log pause durations. Spark aggregates
the pauses into a fine-grained histogram with at most a few thousand bins, regardless of input size.
Each category is fitted on its histogram, and the fit is evaluated on the unbinned pauses.
"""

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    exp,
    explode,
    floor,
    greatest,
    log,
    log1p,
)

from dwellmark.columns import GAP_SECONDS
from dwellmark.operators.sequences import cells_with_gaps
from dwellmark.operators.sessions import FIRST, PREVIOUS
from dwellmark.sources.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARAMETERS = ("short_weight", "short_mean", "short_sd", "long_mean", "long_sd")

# Pauses are whole seconds, so without a floor a component could collapse onto a single value.
MIN_SD = 0.1

_BIN_WIDTH = 0.01
_MIN_WEIGHT = 1e-9
_TOLERANCE = 1e-9
_MAX_ITERATIONS = 5000


def fit_gap_mixtures(
    events: DataFrame, min_pauses: int = 200, gap: int = GAP_SECONDS
) -> DataFrame:
    """Fit a mixture per category with at least ``min_pauses`` positive pauses, initialized by splitting at ``gap``."""
    pause_counts = (
        cells_with_gaps(events)
        .withColumn(
            "pause", explode(concat("inner_pauses", array(col(FIRST) - col(PREVIOUS))))
        )
        .where(col("pause").isNotNull())
        .groupBy("category", log("pause").alias("log_pause"))
        .agg(F.count("*").alias("pauses"))
    )
    pause_counts = materialize(pause_counts, "pauses")
    log_pause = col("log_pause")
    count = col("pauses")
    # Bin 0 starts just above the gap, so negative bins contain exactly the short pauses.
    bins = pause_counts.groupBy(
        "category", floor((log_pause - math.log(gap + 0.5)) / _BIN_WIDTH).alias("bin")
    ).agg(
        F.sum(count).alias("pauses"),
        (F.sum(count * log_pause) / F.sum(count)).alias("mean"),
        (F.sum(count * log_pause**2) / F.sum(count)).alias("mean_square"),
    )
    schema = ", ".join(
        [
            "category string",
            "gap_count bigint",
            *(f"{name} double" for name in PARAMETERS),
        ]
    )
    mixtures = (
        bins.groupBy("category")
        .applyInPandas(_fit_category, schema)
        .where(col("gap_count") >= min_pauses)
    )
    return (
        pause_counts.join(materialize(mixtures, "mixtures"), "category")
        .groupBy("category", "gap_count", *PARAMETERS)
        .agg(
            (F.sum(count * _log_density(log_pause)) / F.sum(count)).alias(
                "mean_log_likelihood"
            )
        )
    )


def _log_density(value: Column) -> Column:
    def weighted_log_density(component: str, weight: Column) -> Column:
        mean = col(f"{component}_mean")
        sd = col(f"{component}_sd")
        return (
            log(weight / sd / math.sqrt(2 * math.pi)) - ((value - mean) / sd) ** 2 / 2
        )

    log_short = weighted_log_density("short", col("short_weight"))
    log_long = weighted_log_density("long", 1 - col("short_weight"))
    return greatest(log_short, log_long) + log1p(exp(-F.abs(log_short - log_long)))


def _fit_category(bins: pd.DataFrame) -> pd.DataFrame:
    """Fit the mixture to one category's histogram using expectation-maximization."""
    bins = bins.sort_values("bin")
    count, mean, mean_square = (
        bins[name].to_numpy(float) for name in ("pauses", "mean", "mean_square")
    )
    is_short = bins["bin"].to_numpy() < 0
    if is_short.all() or not is_short.any():
        is_short = mean <= np.average(mean, weights=count)
    responsibilities = np.clip([is_short, ~is_short], _MIN_WEIGHT, 1)

    prev_log_likelihood = -np.inf
    for _ in range(_MAX_ITERATIONS):
        weighted_counts = responsibilities * count
        component_counts = weighted_counts.sum(axis=1, keepdims=True)
        weights = component_counts / component_counts.sum()
        means = (weighted_counts * mean).sum(axis=1, keepdims=True) / component_counts
        squared_distance = mean_square - 2 * mean * means + means**2
        sds = np.maximum(
            np.sqrt(
                np.abs((weighted_counts * squared_distance).sum(axis=1, keepdims=True))
                / component_counts
            ),
            MIN_SD,
        )

        component_log_probs = np.log(weights / sds) - squared_distance / (2 * sds**2)
        mixture_log_probs = np.logaddexp(*component_log_probs)
        log_likelihood = np.average(mixture_log_probs, weights=count)
        if log_likelihood - prev_log_likelihood < _TOLERANCE:
            break
        prev_log_likelihood = log_likelihood
        responsibilities = np.clip(
            np.exp(component_log_probs - mixture_log_probs), _MIN_WEIGHT, 1
        )

    short_idx, long_idx = np.argsort(means[:, 0])
    param_values = (
        weights[short_idx],
        means[short_idx],
        sds[short_idx],
        means[long_idx],
        sds[long_idx],
    )
    metadata = {"category": bins["category"].iloc[0], "gap_count": bins["pauses"].sum()}
    return pd.DataFrame(metadata | dict(zip(PARAMETERS, param_values)))
