"""Tests that compare the random walk operators with direct solutions of the same linear systems."""

from collections import defaultdict
from itertools import pairwise, takewhile

import numpy as np
import pytest

from shoptrail.operators import affinity, fixed_point, walks
from shoptrail.schemas import HISTORY
from shoptrail.sources.datasets import read_history
from tests.building import delivery, make_dataframe, read_rows, stored
from tests.comparison import to_sorted_tuples


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_ordered_sessions(data_dir: str) -> list[list[dict]]:
    sessions = defaultdict(list)
    for row in sorted(
        read_rows(data_dir, "raw_events"), key=lambda r: (r["ts"], r["event_id"])
    ):
        if row["session_id"]:
            sessions[row["session_id"]].append(row)
    return list(sessions.values())


def count_transitions(paths: list[list], nodes: list) -> np.ndarray:
    node_index = {node: index for index, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for path in paths:
        for source, target in pairwise(path):
            transitions[node_index[source], node_index[target]] += 1
    return transitions


def make_history(spark, *sessions: list[str | None]):
    """Build event history from session lists, with a view per product ID and a purchase per None."""
    rows = []
    for session, products in enumerate(sessions):
        for product in products:
            event_type = "product_view" if product else "purchase"
            event = delivery(
                len(rows), event_type, session_id=str(session), product_id=product
            )
            rows.append(stored(event))
    return make_dataframe(spark, HISTORY, rows)


@pytest.mark.usefixtures("small_keys_are_hot")
def test_pagerank_matches_stationary_distribution(spark, data_dir):
    paths = [
        [e["product_id"] for e in events if e["event_type"] == "product_view"]
        for events in read_ordered_sessions(data_dir)
    ]
    paths = [[product for product in path if product is not None] for path in paths]
    products = sorted({product for path in paths for product in path})
    size = len(products)
    transitions = count_transitions(paths, products)
    np.fill_diagonal(transitions, 0)
    transition_probs = np.array(
        [
            row / row.sum() if row.any() else np.full(size, 1 / size)
            for row in transitions
        ]
    )
    scores = np.linalg.solve(
        np.eye(size) - 0.85 * transition_probs.T, np.full(size, 0.15 / size)
    )

    expected = zip(
        products, transitions.sum(0), transitions.sum(1), scores, strict=True
    )
    assert to_sorted_tuples(
        walks.compute_product_pagerank(read_history(spark, data_dir))
    ) == [(*counts, pytest.approx(score, rel=1e-4)) for *counts, score in expected]


@pytest.mark.usefixtures("small_keys_are_hot")
def test_purchase_probabilities_match_markov_absorption_probabilities(spark, data_dir):
    paths = []
    for events in read_ordered_sessions(data_dir):
        steps = list(takewhile(lambda event: event["event_type"] != "purchase", events))
        absorbing_state = "left" if len(steps) == len(events) else "bought"
        paths.append(
            [
                *((e["event_type"], e["product_id"] or "") for e in steps),
                absorbing_state,
            ]
        )
    states = sorted({state for path in paths for state in path[:-1]})
    transitions = count_transitions(paths, [*states, "bought", "left"])[:-2]
    visits = transitions.sum(1)
    purchases = transitions[:, -2]
    exits = transitions[:, -1]
    probabilities = np.linalg.solve(np.diag(visits) - transitions[:, :-2], purchases)

    expected = zip(states, visits, purchases, exits, probabilities, strict=True)
    assert to_sorted_tuples(
        walks.compute_purchase_probabilities(read_history(spark, data_dir))
    ) == [
        (
            *state,
            *counts,
            pytest.approx(probability, rel=1e-3) if probability > 1e-12 else 0,
        )
        for state, *counts, probability in expected
    ]


def test_purchase_probability_propagates_along_long_path_and_is_zero_if_unreachable(
    spark,
):
    chain = [f"c{index:02d}" for index in range(15)]
    history_df = make_history(spark, [*chain, None], ["c14"], ["x", "y", "x", "x"])
    actual = dict(
        to_sorted_tuples(
            walks.compute_purchase_probabilities(history_df),
            "product_id",
            "purchase_chance",
        )
    )
    assert actual == dict.fromkeys(chain, pytest.approx(0.5)) | {"x": 0, "y": 0}


def test_solver_raises_not_converged_on_undamped_cycle(spark):
    cycle_edges_df = spark.range(2).selectExpr(
        "id AS source", "1 - id AS target", "1d AS share"
    )
    ones_df = spark.range(2).selectExpr("id AS node", "1d AS value")
    with pytest.raises(fixed_point.NotConvergedError):
        fixed_point.solve(cycle_edges_df, ones_df, tolerance=1e-6, max_passes=1)


def test_long_chain_of_co_viewed_products_forms_one_affinity_group(spark):
    chain = [f"p{index:02d}" for index in range(12)]
    # Co-view counts increase with each pair, so each product's strongest edge points along the chain.
    sessions = [
        list(pair)
        for index, pair in enumerate(pairwise(chain))
        for _ in range(index + 1)
    ]
    single_view_sessions = [[product] for product in chain for _ in range(40)]
    groups_df = affinity.affinity_groups(
        make_history(spark, *sessions, *single_view_sessions, ["alone"])
    )
    assert set(to_sorted_tuples(groups_df, "group_id", "group_size")) == {
        ("p00", 12),
        ("alone", 1),
    }
