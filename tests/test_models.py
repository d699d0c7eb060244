"""Tests that the models beat simple baselines on holdout data without data leakage."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import islice

import numpy as np
import pytest
from pyspark.sql.functions import col

from shoptrail.functions.clock import timestamp_lit
from shoptrail.models import forecasts, purchases, recommendations, returns, segments
from shoptrail.operators.selection import filter_time_range
from shoptrail.plans import learning
from shoptrail.plans.common import START_OF_WEEK as CUT_OFF
from shoptrail.schemas import DELIVERY, HISTORY
from shoptrail.sources.datasets import read_feed, read_history
from tests.building import NOON, delivery, make_dataframe, read_rows, stored
from tests.comparison import assert_tables_equal, to_sorted_tuples


def area_under_curve(predictions: list[tuple[bool, float]]) -> float:
    positives, negatives = (
        np.array([p for label, p in predictions if label is target])
        for target in (True, False)
    )
    return (np.sign(positives[:, None] - negatives[None, :]).mean() + 1) / 2


def split_user_products_at_cutoff(data_dir: str) -> tuple[dict, dict]:
    """Split each user's viewed or carted products into train (before the cutoff) and holdout sets."""
    train = defaultdict(set)
    holdout = defaultdict(set)
    for row in read_rows(data_dir, "raw_events"):
        is_interaction = row["event_type"] in ("product_view", "add_to_cart")
        if is_interaction and row["user_id"] and row["product_id"] is not None:
            (train if row["ts"] < CUT_OFF else holdout)[row["user_id"]].add(
                row["product_id"]
            )
    return train, holdout


def test_purchase_model_auc_beats_random_baseline(spark, large_sample_dir):
    scored_df = learning.predict_session_purchase(spark, large_sample_dir)
    assert (
        area_under_curve(
            to_sorted_tuples(scored_df, "purchased", "purchase_probability")
        )
        >= 0.66
    )


def test_scores_every_holdout_session_with_a_product_view(spark, awkward_dir):
    first_deliveries = {}
    for row in sorted(
        read_rows(awkward_dir, "shop_events"), key=lambda r: r["delivery_id"]
    ):
        first_deliveries.setdefault(row["event_id"], row)
    event_times = defaultdict(list)
    for event_id, row in first_deliveries.items():
        if event_id is not None and row["ts"] and row["session_id"]:
            event_times[row["session_id"], row["event_type"]].append(row["ts"])
    assert to_sorted_tuples(learning.predict_session_purchase(spark, awkward_dir)) == [
        (
            session,
            min(timestamps),
            (session, "purchase") in event_times,
            pytest.approx(0.5, abs=0.5),
        )
        for (session, event_type), timestamps in sorted(
            event_times.items(), key=lambda item: item[0][0]
        )
        if event_type == "product_view" and min(timestamps) >= CUT_OFF
    ]


def test_purchase_probability_ignores_events_after_first_view(spark, sample_dir):
    after_view = NOON + timedelta(seconds=1)
    paired_session_rows = [
        delivery(-1, "product_view", session_id="quiet", device="unheard of"),
        delivery(-2, "product_view", session_id="busy", device="unheard of"),
        delivery(-3, "session_start", after_view, session_id="busy", referrer="email"),
        delivery(-4, "search", after_view, session_id="busy"),
        delivery(-5, "purchase", NOON - timedelta(seconds=1), session_id="busy"),
    ]
    feed_df = read_feed(spark, sample_dir).union(
        make_dataframe(spark, DELIVERY, paired_session_rows)
    )
    scored_df = purchases.predict_purchases(feed_df, CUT_OFF)
    probabilities = dict(
        to_sorted_tuples(scored_df, "session_id", "purchase_probability")
    )
    assert probabilities["quiet"] == probabilities["busy"]


def test_return_model_auc_beats_random_baseline(spark, large_sample_dir):
    scored_df = learning.predict_user_return(spark, large_sample_dir)
    assert (
        area_under_curve(to_sorted_tuples(scored_df, "returned", "return_probability"))
        >= 0.7
    )


def test_return_probabilities_have_no_label_leakage(spark, awkward_dir):
    visits_by_user = defaultdict(list)
    returned_users = set()
    for row in read_rows(awkward_dir, "raw_events"):
        if row["user_id"] and row["ts"] < CUT_OFF:
            visits_by_user[row["user_id"]].append((row["ts"].date(), row["session_id"]))
        elif row["ts"] < CUT_OFF + timedelta(days=7):
            returned_users.add(row["user_id"])
    train_only_df = returns.predict_returns(
        filter_time_range(read_history(spark, awkward_dir), end=CUT_OFF), CUT_OFF
    )
    probabilities = dict(
        to_sorted_tuples(train_only_df, "user_id", "return_probability")
    )
    assert to_sorted_tuples(learning.predict_user_return(spark, awkward_dir)) == [
        (
            user,
            len({session for _, session in visits}),
            (CUT_OFF.date() - max(visits)[0]).days,
            user in returned_users,
            pytest.approx(probabilities[user]),
        )
        for user, visits in sorted(visits_by_user.items())
    ]


def test_return_probability_defaults_to_half_without_training_data(spark):
    history_df = make_dataframe(
        spark, HISTORY, [stored(delivery(1, "search", CUT_OFF - timedelta(days=1)))]
    )
    assert to_sorted_tuples(returns.predict_returns(history_df, CUT_OFF)) == [
        ("u1", 1, 1, False, 0.5)
    ]


def test_recommendation_hit_rate_beats_popularity_baseline(spark, large_sample_dir):
    train, holdout = split_user_products_at_cutoff(large_sample_dir)
    user_counts = Counter(
        product for products in train.values() for product in products
    )
    popular = sorted(user_counts, key=lambda product: (-user_counts[product], product))
    recommended = defaultdict(set)
    for user, _, product, _ in to_sorted_tuples(
        learning.recommend_products(spark, large_sample_dir)
    ):
        recommended[user].add(product)
    hits = baseline_hits = 0
    for user, seen in train.items():
        baseline_products = set(
            islice((product for product in popular if product not in seen), 10)
        )
        hits += bool(recommended[user] & holdout[user])
        baseline_hits += bool(baseline_products & holdout[user])
    assert hits >= 1.1 * baseline_hits > 0


def test_recommends_up_to_ten_unseen_products_per_user(spark, awkward_dir):
    train, _ = split_user_products_at_cutoff(awkward_dir)
    all_products = set().union(*train.values())
    rows = to_sorted_tuples(
        recommendations.recommend(read_history(spark, awkward_dir), CUT_OFF)
    )
    assert {row[0] for row in rows} <= train.keys()
    for user, seen in train.items():
        user_rows, unseen = [row for row in rows if row[0] == user], all_products - seen
        assert [row[1] for row in user_rows] == list(range(1, min(10, len(unseen)) + 1))
        assert len({row[2] for row in user_rows} & unseen) == len(user_rows)
        assert [row[3] for row in user_rows] == sorted(
            (row[3] for row in user_rows), reverse=True
        )


def test_clusters_converge_with_inertia_within_tolerance_of_quartile_baseline(
    spark, sample_dir
):
    rows = np.array(
        [
            row[1:]
            for row in to_sorted_tuples(learning.cluster_shoppers(spark, sample_dir))
        ]
    )
    log_features = np.log1p(rows[:, :4])
    clusters = rows[:, 4]
    points = (log_features - log_features.mean(0)) / log_features.std(0)
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [points[clusters == cluster_id].mean(0) for cluster_id in range(4)]
    )
    distances = ((points[:, None] - centroids[None]) ** 2).sum(2)
    assert (distances.argmin(1) == clusters).mean() >= 0.97
    quartiles = np.array_split(points[points.sum(1).argsort()], 4)
    baseline_inertia = sum(((group - group.mean(0)) ** 2).sum() for group in quartiles)
    assert ((points - centroids[clusters]) ** 2).sum() <= 1.05 * baseline_inertia


def test_users_with_identical_features_form_one_cluster(spark):
    rows = [
        stored(delivery(n, "purchase", user_id=user))
        for n, user in enumerate(["a", "b", ""])
    ]
    clustered_df = segments.cluster_shoppers(make_dataframe(spark, HISTORY, rows))
    assert to_sorted_tuples(clustered_df) == [
        ("a", 1, 0, 0, 1, 0),
        ("b", 1, 0, 0, 1, 0),
    ]


@pytest.mark.parametrize(
    ("data", "bound"), [("sample_dir", 1.0), ("large_sample_dir", 0.9)]
)
def test_forecast_beats_mean_baseline(spark, request, data, bound):
    data_dir = request.getfixturevalue(data)
    hourly_counts = Counter(
        (
            row["device"] or "unknown",
            row["arrived_at"].replace(minute=0, second=0, microsecond=0),
        )
        for row in read_rows(data_dir, "shop_events")
    )
    train_hours = (CUT_OFF - min(hour for _, hour in hourly_counts)) / timedelta(
        hours=1
    )
    train_counts = Counter(
        device for device, hour in hourly_counts.elements() if hour < CUT_OFF
    )
    rows = to_sorted_tuples(learning.forecast_hourly_traffic(spark, data_dir))
    assert len(rows) == 168 * len(train_counts)
    assert all(
        actual == hourly_counts[device, hour] for device, hour, actual, _ in rows
    )
    assert min(predicted for *_, predicted in rows) >= 0
    error = sum(abs(actual - predicted) for _, _, actual, predicted in rows)
    baseline_error = sum(
        abs(actual - train_counts[device] / train_hours)
        for device, _, actual, _ in rows
    )
    assert error < bound * baseline_error


def test_forecast_is_robust_to_a_single_traffic_spike(spark):
    hours = [CUT_OFF - timedelta(hours=offset) for offset in range(1, 24 * 14 + 1)]
    rows = [
        delivery(n, "search", arrived_at)
        for n, arrived_at in enumerate(hours + hours[5:6] * 500)
    ]
    forecast_df = forecasts.forecast_traffic(
        make_dataframe(spark, DELIVERY, rows), CUT_OFF
    )
    assert (
        to_sorted_tuples(forecast_df, "forecast_events") == [(pytest.approx(1),)] * 168
    )


def test_forecast_has_no_leakage_from_holdout_week(spark, awkward_dir):
    feed_df = read_feed(spark, awkward_dir)
    train_only_df = forecasts.forecast_traffic(
        feed_df.filter(col("arrived_at") < timestamp_lit(CUT_OFF)), CUT_OFF
    )
    full_data_df = forecasts.forecast_traffic(feed_df, CUT_OFF)
    assert_tables_equal(
        full_data_df.drop("actual_events"), train_only_df.drop("actual_events")
    )
