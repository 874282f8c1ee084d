"""Check median confidence intervals against a standard bootstrap that resamples users with a fixed sample size."""

import numpy as np

from dwellmark.reports.confidence import median_intervals
from tests.support import assert_rows, collect_sorted_rows

SCHEMA = (
    "category string, user_id string, session_start_ts bigint, session_end_ts bigint"
)


def bootstrap_medians(user_ids: np.ndarray, durations: np.ndarray, rng) -> np.ndarray:
    order = np.argsort(durations)
    n_users = user_ids.max() + 1
    cum_weights = rng.multinomial(n_users, np.full(n_users, 1 / n_users), 5000)[
        :, user_ids[order]
    ].cumsum(axis=1)
    return durations[order][(2 * cum_weights >= cum_weights[:, -1:]).argmax(axis=1)]


def test_intervals_match_reference_bootstrap_regardless_of_partitioning(spark):
    rng = np.random.default_rng(3)
    user_ids = {
        "few": np.arange(90) % 30,
        "many": np.arange(2000) % 500,
        "shared": np.minimum(np.arange(600), 399),
    }
    durations = {name: rng.poisson(20 + 3 * users) for name, users in user_ids.items()}
    rows = [
        (name, str(user), 0, int(end))
        for name in user_ids
        for user, end in zip(user_ids[name], durations[name])
    ]
    sessions = spark.createDataFrame(rows, SCHEMA)
    result = collect_sorted_rows(median_intervals(sessions))
    assert [row[:2] for row in result] == [("few", 30), ("many", 500), ("shared", 400)]
    for name, _, median, low, high in result:
        medians = bootstrap_medians(user_ids[name], durations[name], rng)
        bounds = np.quantile(medians, [0.005, 0.06, 0.94, 0.995], method="inverted_cdf")
        assert median == np.quantile(durations[name], 0.5, method="inverted_cdf")
        assert bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3]
    assert collect_sorted_rows(median_intervals(sessions.repartition(3))) == result


def test_too_few_users_return_null_interval_and_empty_input_returns_no_rows(spark):
    sessions = spark.createDataFrame(
        [("tea", str(user), 0, user) for user in range(29)], SCHEMA
    )
    assert_rows(median_intervals(sessions), [("tea", 29, 14, None, None)])
    assert_rows(median_intervals(sessions.limit(0)), [])
