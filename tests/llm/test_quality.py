"""Tests for the quality classifier on held-out labels, and for positive-unlabelled learning."""

import random

import numpy as np
import pytest

from shoptrail.llm import plans, quality
from shoptrail.llm.tables import read_table
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    random_text,
    table,
    write_table,
)

pytestmark = pytest.mark.usefixtures("few_partitions")


def test_classifies_held_out_documents_accurately(spark, large_sample_dir):
    scores_df = plans.quality_scores(spark, large_sample_dir).filter("held_out")
    labelled_df = scores_df.join(
        read_table(spark, large_sample_dir, "labels"), "doc_id"
    )
    label, predicted, prior = np.array(
        to_sorted_tuples(labelled_df, "quality", "predicted", "class_prior")
    ).T
    assert predicted[label == 1].mean() > 0.99
    assert predicted[label == 0].mean() < 0.03
    assert prior[0] == pytest.approx(label.mean(), abs=0.03)


def test_trusted_documents_are_positives_outside_held_out_split(spark, tmp_path):
    # IDs 5 and 7 are held out: the checksums of "5" and "7" are 2 modulo 4.
    labels = [(1, 1), (2, 0), (3, None), (4, 1), (5, 1), (7, 1)]
    data_dir = write_table(tmp_path, "labels", "doc_id long, quality int", labels)
    assert to_sorted_tuples(plans.load_trusted_documents(spark, data_dir)) == [
        (1,),
        (4,),
    ]


def test_estimates_class_prior_above_threshold_that_excludes_negatives():
    positives = np.array([0, 0, 1000, 3000])
    assert quality.estimate_prior(
        positives, np.array([500, 200, 75, 225])
    ) == pytest.approx(0.3)
    assert quality.estimate_prior(positives, positives * 9) == 1


def test_gradient_is_reversed_when_risk_is_negative():
    gradient_fn = quality.make_risk_gradient(prior=0.5)
    probs = np.array([0.5])
    assert np.concatenate(gradient_fn(probs, probs)).tolist() == [-0.25, 0.25]
    positive_grad, unlabelled_grad = gradient_fn(np.array([0.9]), np.array([0.1]))
    assert positive_grad > 0 > unlabelled_grad


def test_model_learns_from_trusted_documents_and_scores_edge_cases(spark):
    rng = random.Random(7)
    texts = [random_text(rng, rng.randint(40, 90)) for _ in range(400)]
    rows = [
        (doc_id, text.upper() if doc_id % 2 else text)
        for doc_id, text in enumerate(texts)
    ]
    edge_case_rows = [(None, text) for text in EDGE_CASE_TEXTS] + [
        (-1, random_text(rng, 200_000))
    ] * 2
    docs_df = table(
        spark, DOCUMENT_SCHEMA, rows + edge_case_rows, "score", "lot", "features"
    )
    trusted_df = table(
        spark,
        "doc_id long",
        [(doc_id,) for doc_id in (None, 1, 999, *range(1, 200, 2))],
    )
    model = quality.fit_quality_model(docs_df, trusted_df, sample_rows=300)
    scores = to_sorted_tuples(quality.score_quality(docs_df, model), "doc_id", "score")
    assert len(scores) == len(rows + edge_case_rows)
    assert all(0 <= score <= 1 for _, score in scores)
    assert all(
        (score >= 0.7) == doc_id % 2 for doc_id, score in scores[2 : 2 + len(rows)]
    )


def test_keeps_all_rows_without_trusted_documents(spark):
    docs_df = table(spark, DOCUMENT_SCHEMA, enumerate(EDGE_CASE_TEXTS))
    model = quality.fit_quality_model(docs_df, docs_df.limit(0))
    assert to_sorted_tuples(quality.drop_low_quality(docs_df, model)) == list(
        enumerate(EDGE_CASE_TEXTS)
    )
