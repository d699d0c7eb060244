"""Tests for word hashing, cross-task aggregation, workspaces and connected components."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm import components
from shoptrail.llm.tables import Workspace, deduplicate_by_id
from shoptrail.llm.tasks import sum_over_tasks
from shoptrail.llm.words import hash_shingles, hash_words
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    extract_shingles,
    table,
    split_words,
)

pytestmark = pytest.mark.usefixtures("few_partitions")

_TEXT_FRAGMENTS = [
    "a",
    "A",
    "É",
    "é",
    " ",
    "\n",
    "\t",
    "\0",
    "\x1c",
    "12345678",
    "b" * 31,
]
_TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(_TEXT_FRAGMENTS)).map("".join), max_size=6
)


@settings(deadline=None, database=None)
@given(_TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    texts = texts + EDGE_CASE_TEXTS[: len(texts)]
    hashes = hash_words(pa.array(["skipped", *texts], pa.string())[1:])
    words = [word for text in texts for word in split_words(text)]
    assert hashes.sizes.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(words, hashes.values)))
        == len(set(words))
        == len(set(hashes.values))
    )
    for width in (2, 5):
        sizes = hash_shingles(hashes, width).distinct().sizes
        assert sizes.tolist() == [len(extract_shingles(text, width)) for text in texts]


def test_sums_vectors_across_tasks(spark):
    def accumulate_counts(batches, counts):
        for batch in batches:
            np.add.at(counts, batch["id"].to_numpy() % 300, 1)

    assert (
        sum_over_tasks(spark.range(0, 900, 1, 4), accumulate_counts, 300).tolist()
        == [3] * 300
    )
    assert not sum_over_tasks(spark.range(0), accumulate_counts, 3).any()


def test_deduplicate_by_id_keeps_max_text_and_all_null_id_rows(spark):
    rows = [
        (1, None),
        (1, "b"),
        (1, "a"),
        (2, None),
        (2, None),
        (None, "x"),
        (None, "x"),
    ]
    deduped_df = deduplicate_by_id(
        table(spark, DOCUMENT_SCHEMA, rows, "row", "count"), "doc_id", "text"
    )
    assert to_sorted_tuples(deduped_df, "doc_id", "text") == [
        (1, "b"),
        (2, None),
        (None, "x"),
        (None, "x"),
    ]


def test_workspace_uses_checkpoint_dir_and_cleans_up_on_exit(spark):
    with Workspace(spark, "test") as workspace:
        path = Path(
            workspace.keep(spark.range(3)).inputFiles()[0].removeprefix("file:")
        )
        assert path.exists() and spark.conf.get("spark.checkpoint.dir") in str(path)
    assert not path.exists()


@pytest.mark.usefixtures("small_groups_are_huge")
def test_finds_chain_and_star_components_across_tasks_and_chunks(spark, monkeypatch):
    monkeypatch.setattr(components, "_BATCHES_AT_ONCE", 1)
    chain = random.Random(1).sample(range(200), 200)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    edges += [(2000, parent) for parent in range(1000, 1120)]
    with Workspace(spark, "test") as workspace:
        components_df = components.connected_components(
            table(spark, "node long, parent long", edges), workspace
        )
        assert to_sorted_tuples(components_df) == [
            *((node, 0) for node in range(1, 200)),
            *((node, 1000) for node in (*range(1001, 1120), 2000)),
        ]
