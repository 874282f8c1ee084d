"""Evaluate models against simple baselines on the holdout week and check for data leakage."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, islice

import numpy as np
import pandas as pd
import pytest

from dwellmark.functions.times import WEEK, date_to_epoch_seconds
from dwellmark.models.anomalies import score_sessions
from dwellmark.models.forecast import forecast_session_starts
from dwellmark.models.gap_mixture import MIN_SD, fit_gap_mixtures
from dwellmark.models.products import embed_products, recommend_products
from dwellmark.models.session_outcomes import FEATURES, build_session_examples
from dwellmark.operators.sessions import sessionize
from dwellmark.operators.validation import usable_events
from dwellmark.queries import predictions
from dwellmark.queries.common import CATEGORY_SESSIONS_SQL, EVENTS_SQL
from dwellmark.queries.products import PAIRS_SQL
from tests.support import (
    MONDAY_TS,
    make_event,
    frame,
    sort_rows,
    collect_sorted_rows,
    fetch_sql_rows,
    write_tables,
)

CUTOFF_TS = date_to_epoch_seconds(predictions.CUTOFF)

OUTCOMES_SQL = f"""WITH {CATEGORY_SESSIONS_SQL}
SELECT user_id, category, session_start_ts, (duration >= 60)::INTEGER + (duration >= 300)::INTEGER,
       coalesce(bool_or(event_type = 'cart_add'), false), duration, event_count
FROM session_events JOIN sessions USING (user_id, category, session_start_ts) GROUP BY ALL"""


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def roc_auc(labels, scores) -> float:
    labels = np.asarray(labels, dtype=bool)
    positives = labels.sum()
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    return (
        (ranks[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


@pytest.fixture(scope="module")
def outcomes(medium_dir):
    columns = [
        "user_id",
        "category",
        "start",
        "bucket",
        "has_cart",
        "duration",
        "events",
    ]
    return pd.DataFrame(fetch_sql_rows(medium_dir, OUTCOMES_SQL), columns=columns)


def to_sorted_rows(pdf: pd.DataFrame) -> list[tuple]:
    return sort_rows(pdf.itertuples(index=False))


def test_session_length_model_beats_class_prior_baseline(spark, medium_dir, outcomes):
    result = to_pandas(predictions.session_length_model(spark, medium_dir))
    assert to_sorted_rows(result.iloc[:, :4]) == to_sorted_rows(
        outcomes[outcomes.start >= CUTOFF_TS].iloc[:, :4]
    )
    probabilities = result[["p_short", "p_medium", "p_long"]].to_numpy()
    assert (probabilities > 0).all() and probabilities.sum(axis=1) == pytest.approx(1)

    class_priors = outcomes[outcomes.start < CUTOFF_TS].bucket.value_counts(
        normalize=True
    )
    log_loss = -np.log(probabilities[result.index, result.session_kind_code]).mean()
    assert log_loss < 0.99 * -np.log(class_priors[result.session_kind_code]).mean()


def test_reloaded_cart_model_beats_base_rate(spark, medium_dir, outcomes):
    result = to_pandas(predictions.cart_propensity_model(spark, medium_dir))
    holdout = outcomes[outcomes.start >= CUTOFF_TS]
    assert to_sorted_rows(result.iloc[:, :4]) == to_sorted_rows(
        holdout[["user_id", "category", "start", "has_cart"]]
    )

    def log_loss(probability):
        return -np.log(np.where(result.has_cart, probability, 1 - probability)).mean()

    assert roc_auc(result.has_cart, result.cart_probability) >= 0.55
    assert log_loss(result.cart_probability) < log_loss(
        outcomes[outcomes.start < CUTOFF_TS].has_cart.mean()
    )


def test_session_features_exclude_events_at_or_after_session_start(spark):
    start = CUTOFF_TS + 5000
    history = [
        make_event(MONDAY_TS, kind="cart_add"),
        make_event(start - 2000),
        make_event(start - 300, category="maps"),
        make_event(start),
    ]
    future = [
        make_event(start + offset, category=name, kind="cart_add")
        for offset in (0, 200)
        for name in ("tea", "maps")
    ]

    def compute_features(rows):
        _, holdout = build_session_examples(
            usable_events(frame(spark, rows)), predictions.CUTOFF
        )
        (row,) = collect_sorted_rows(
            holdout.where(holdout.session_start_ts == start), *FEATURES
        )
        return row

    assert compute_features(history + future) == compute_features(history)


def test_user_return_model_matches_or_beats_recency_baseline(spark, medium_dir):
    result = to_pandas(predictions.user_return_model(spark, medium_dir))
    sql = f"""WITH {EVENTS_SQL}
    SELECT user_id, max(event_ts) FILTER (event_ts < {CUTOFF_TS}) AS last_seen,
           bool_or(event_ts >= {CUTOFF_TS} AND event_ts < {CUTOFF_TS + WEEK})
    FROM kept GROUP BY ALL HAVING last_seen IS NOT NULL"""
    assert to_sorted_rows(result.iloc[:, :3]) == fetch_sql_rows(medium_dir, sql)
    recency_auc = roc_auc(result.came_back, result.last_seen_ts)
    assert roc_auc(result.came_back, result.return_probability) >= recency_auc
    assert result.return_probability.mean() == pytest.approx(
        result.came_back.mean(), abs=0.05
    )


def test_user_segments_have_correct_profiles_and_form_compact_clusters(
    spark, medium_dir, outcomes
):
    result = (
        to_pandas(predictions.user_segments(spark, medium_dir))
        .set_index("user_id")
        .sort_index()
    )
    profiles = outcomes.groupby("user_id").agg(
        {"start": "count", "duration": "mean", "events": "mean", "has_cart": "mean"}
    )
    assert result.iloc[:, :4].to_numpy() == pytest.approx(profiles.to_numpy())

    points = np.column_stack([np.log1p(profiles.iloc[:, :3]), profiles.has_cart])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segments = result.segment.to_numpy()
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert distances[range(len(points)), segments].sum() <= 0.4 * (points**2).sum()


def test_forecast_beats_seasonal_naive_baseline(spark, medium_dir, outcomes):
    hourly_counts = Counter(zip(outcomes.category, outcomes.start // 3600 * 3600))
    rows = collect_sorted_rows(predictions.session_volume_forecast(spark, medium_dir))
    train_categories = set(outcomes[outcomes.start < CUTOFF_TS].category)
    expected_keys = [
        (name, hour)
        for name in train_categories
        for hour in range(CUTOFF_TS, CUTOFF_TS + WEEK, 3600)
    ]
    assert [row[:3] for row in rows] == sort_rows(
        (*key, hourly_counts[key]) for key in expected_keys
    )
    assert min(row[3] for row in rows) >= 0
    error = sum(abs(actual - forecast) for _, _, actual, forecast in rows)
    assert error < sum(
        abs(actual - hourly_counts[name, hour - WEEK]) for name, hour, actual, _ in rows
    )


def test_forecast_uses_older_history_and_ignores_outlier_timestamps(spark):
    history = [
        make_event(CUTOFF_TS - week * WEEK, f"user {user}")
        for week in range(9, 21)
        for user in range(100)
    ]
    outliers = [make_event(week * WEEK + 7200, "wrong clock") for week in range(30)]
    forecast = forecast_session_starts(
        sessionize(usable_events(frame(spark, history + outliers))), predictions.CUTOFF
    )
    assert collect_sorted_rows(forecast.where("forecast_sessions > 0")) == [
        ("tea", CUTOFF_TS, 0, pytest.approx(100))
    ]


def test_recommendations_exclude_seen_items_and_beat_popularity_baseline(
    spark, medium_dir
):
    seen, holdout = defaultdict(set), defaultdict(set)
    sql = f"WITH {EVENTS_SQL} SELECT DISTINCT user_id, category, product, event_ts < {CUTOFF_TS} FROM kept_products"
    for user, *item, is_past in fetch_sql_rows(medium_dir, sql):
        (seen if is_past else holdout)[user].add(tuple(item))
    popularity = Counter(item for items in seen.values() for item in items)
    popular_items = sorted(popularity, key=lambda item: (-popularity[item], item))

    result = to_pandas(
        predictions.product_recommendations(spark, medium_dir)
    ).sort_values("item_rank")
    assert set(result.user_id) == set(seen)
    hits = baseline_hits = 0
    for user, rows in result.groupby("user_id"):
        items = set(zip(rows.category, rows["product"]))
        assert (
            list(rows.item_rank) == list(range(1, 11))
            and rows.score.is_monotonic_decreasing
        )
        assert len(items - seen[user]) == 10 and items <= popularity.keys()
        hits += bool(items & holdout[user])
        baseline_hits += not holdout[user].isdisjoint(
            islice((i for i in popular_items if i not in seen[user]), 10)
        )
    assert hits > 1.2 * baseline_hits


def test_user_gets_fewer_recommendations_only_when_unseen_items_are_exhausted(spark):
    views = {"all": range(30), "most": range(27), "one": [29]}
    rows = [
        make_event(MONDAY_TS + item, user, f"c{item % 4}", f"p{item}")
        for user, items in views.items()
        for item in items
    ]
    result = recommend_products(usable_events(frame(spark, rows)), predictions.CUTOFF)
    assert Counter(user for (user,) in collect_sorted_rows(result, "user_id")) == {
        "most": 3,
        "one": 10,
    }


def test_recommends_successors_of_hub_product_with_many_tied_transitions(spark):
    rows = [
        make_event(MONDAY_TS, f"after {hub}", product=hub) for hub in ("pot", "cup")
    ]
    for index in range(100):
        for user, hub in enumerate(["pot", "cup"] * 2):
            rows += [
                make_event(
                    MONDAY_TS + step,
                    f"{user} {index}",
                    product=f"{hub}{step * str(index)}",
                )
                for step in (0, 1)
            ]
        rows += [
            make_event(
                MONDAY_TS, f"loner {index} {viewer}", product=f"more popular {index}"
            )
            for viewer in range(3)
        ]
    result = recommend_products(usable_events(frame(spark, rows)), predictions.CUTOFF)
    for hub in ("pot", "cup"):
        products = collect_sorted_rows(
            result.where(result.user_id == f"after {hub}"), "product"
        )
        assert sum(product.startswith(hub) for (product,) in products) == 9


def test_embeddings_are_independent_of_hour_boundaries(spark):
    def compute_embeddings(start):
        views = ((user, step) for user in range(50) for step in range(6))
        rows = [
            make_event(
                start + 10 * step, f"user {user}", product=f"p{(user % 3 + step) % 7}"
            )
            for user, step in views
        ]
        return np.array(
            [
                row[-1]
                for row in collect_sorted_rows(
                    embed_products(usable_events(frame(spark, rows)), size=4)
                )
            ]
        )

    assert compute_embeddings(MONDAY_TS + 3575) == pytest.approx(
        compute_embeddings(MONDAY_TS + 100)
    )


def test_cooccurring_products_have_more_similar_embeddings(spark, medium_dir):
    result = to_pandas(predictions.product_vectors(spark, medium_dir))
    counts = fetch_sql_rows(
        medium_dir,
        f"WITH {PAIRS_SQL} SELECT * FROM product_counts WHERE session_count >= 5",
    )
    assert to_sorted_rows(result.iloc[:, :3]) == counts
    assert np.stack(result.embedding).shape[1] == 32
    assert np.linalg.norm(np.stack(result.embedding), axis=1) == pytest.approx(1)

    pair_counts = {
        row[:3]: row[3]
        for row in fetch_sql_rows(medium_dir, f"WITH {PAIRS_SQL} SELECT * FROM pairs")
    }
    labeled_similarities = [
        (shared_sessions > 0, vector @ other_vector)
        for category, rows in result.groupby("category")
        for (product, vector), (other, other_vector) in combinations(
            zip(rows["product"], rows.embedding), 2
        )
        if (shared_sessions := pair_counts.get((category, product, other), 0))
        not in (1, 2)
    ]
    assert roc_auc(*zip(*labeled_similarities)) >= 0.85


def mean_log_density(
    values, short_weight, short_mean, short_sd, long_mean, long_sd
) -> float:
    def weighted_logpdf(weight, mean, sd):
        return (
            math.log(weight / sd / math.sqrt(2 * math.pi))
            - ((values - mean) / sd) ** 2 / 2
        )

    return np.logaddexp(
        weighted_logpdf(short_weight, short_mean, short_sd),
        weighted_logpdf(1 - short_weight, long_mean, long_sd),
    ).mean()


def test_gap_mixture_is_local_optimum_and_beats_threshold_split(spark, medium_dir):
    sql = f"""WITH {CATEGORY_SESSIONS_SQL}
    SELECT category, list(pause) FROM session_events WHERE pause > 0 GROUP BY ALL HAVING count(*) >= 200"""
    gaps = {
        category: np.array(values)
        for category, values in fetch_sql_rows(medium_dir, sql)
    }
    rows = collect_sorted_rows(predictions.session_gap_mixture(spark, medium_dir))
    assert {row[0]: row[1] for row in rows} == {
        category: len(values) for category, values in gaps.items()
    }
    for category, _, *params, log_likelihood in rows:
        log_gaps, is_short = np.log(gaps[category]), gaps[category] <= 300
        assert (
            0 < params[0] < 1
            and params[1] <= params[3]
            and min(params[2], params[4]) >= MIN_SD
        )
        assert log_likelihood == pytest.approx(
            mean_log_density(log_gaps, *params), abs=1e-9
        )
        baseline_params = [
            value
            for group in (log_gaps[is_short], log_gaps[~is_short])
            for value in (group.mean(), group.std())
        ]
        assert log_likelihood >= mean_log_density(
            log_gaps, is_short.mean(), *baseline_params
        )
        for perturbed in np.array(params) * (
            1 + 0.002 * np.vstack([np.eye(5), -np.eye(5)])
        ):
            if perturbed[0] < 1 and min(perturbed[2], perturbed[4]) >= MIN_SD:
                assert mean_log_density(log_gaps, *perturbed) <= log_likelihood + 1e-5


def test_constant_gaps_produce_non_degenerate_mixture(spark):
    events = usable_events(frame(spark, [make_event(10 * step) for step in range(201)]))
    fit = fit_gap_mixtures(events).first()
    assert 0 < fit.short_weight < 1 and fit.short_sd == fit.long_sd == MIN_SD
    assert fit.short_mean == pytest.approx(math.log(10)) and math.isfinite(
        fit.mean_log_likelihood
    )


def test_low_volume_fixed_interval_bot_has_highest_anomaly_score(spark):
    rng = random.Random(3)
    rows = [
        make_event(MONDAY_TS + 2 * step, "robot", kind="stock_query")
        for step in range(25)
    ]
    for user in range(300):
        offsets = np.cumsum(
            [int(rng.lognormvariate(3, 1)) for _ in range(rng.randint(1, 30))]
        ).tolist()
        kinds = rng.choices(
            ["page_open", "photo_zoom", "stock_query", None],
            [6, 3, 1, 0.1],
            k=len(offsets),
        )
        rows += [
            make_event(MONDAY_TS + offset, f"person {user}", kind=kind)
            for offset, kind in zip(offsets, kinds)
        ]
    scores = to_pandas(score_sessions(usable_events(frame(spark, rows))))
    assert scores.event_count.sum() == len(rows) and (scores.unusual_score >= 0).all()
    top = scores.loc[scores.unusual_score.idxmax()]
    assert (top.user_id, top.mean_pause_sec, top.pause_variation) == ("robot", 2, 0)


def test_unique_action_has_higher_anomaly_score_than_ninth_most_common(spark):
    def make_session(user, last_action):
        actions = [*(f"action {index}" for index in 2 * list(range(8))), last_action]
        return [
            make_event(MONDAY_TS + 7 * step, user, kind=action)
            for step, action in enumerate(actions)
        ]

    rows = [
        row for user in range(40) for row in make_session(f"user {user}", "ninth")
    ] + make_session("odd one", "unheard of")
    scores = dict(
        collect_sorted_rows(
            score_sessions(usable_events(frame(spark, rows))),
            "user_id",
            "unusual_score",
        )
    )
    assert scores.pop("odd one") > max(scores.values())


@pytest.fixture(scope="module")
def past_only_dir(awkward_dir, tmp_path_factory):
    rows = fetch_sql_rows(
        awkward_dir,
        f"SELECT * FROM shop_events WHERE event_time < '{predictions.CUTOFF}'",
    )
    return write_tables(tmp_path_factory.mktemp("past"), shop_events=rows)


@pytest.mark.parametrize(
    ("query", "outcome"),
    [
        (predictions.user_return_model, "came_back"),
        (predictions.session_volume_forecast, "actual_sessions"),
        (predictions.product_recommendations, None),
    ],
)
def test_holdout_events_do_not_leak_into_predictions(
    spark, awkward_dir, past_only_dir, query, outcome
):
    def collect_predictions(data_dir):
        result = query(spark, data_dir)
        return collect_sorted_rows(result.drop(outcome) if outcome else result)

    with_holdout = collect_predictions(awkward_dir)
    without_holdout = collect_predictions(past_only_dir)
    assert with_holdout and [row[:-1] for row in with_holdout] == [
        row[:-1] for row in without_holdout
    ]
    assert [row[-1] for row in with_holdout] == pytest.approx(
        [row[-1] for row in without_holdout], abs=1e-4
    )


@pytest.mark.parametrize(
    "query",
    [
        predictions.session_gap_mixture,
        predictions.session_length_model,
        predictions.cart_propensity_model,
        predictions.user_return_model,
        predictions.user_segments,
        predictions.session_volume_forecast,
        predictions.product_recommendations,
        predictions.product_vectors,
        predictions.unusual_session_scores,
    ],
)
def test_models_return_no_rows_for_empty_input(spark, empty_dir, query):
    assert collect_sorted_rows(query(spark, empty_dir)) == []
