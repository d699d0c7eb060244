"""Shared configuration and data fixtures for the corpus tests."""

from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from shoptrail.llm.verification import SLICE_ROWS_SETTING
from shoptrail.runtime import session_settings
from shoptrail.sources.datasets import get_table_path


@pytest.fixture
def small_groups_are_huge(
    spark: SparkSession, small_keys_are_hot: None
) -> Iterator[None]:
    """Configure Spark so a few dozen rows exercise the code paths meant for millions."""
    settings = {
        SLICE_ROWS_SETTING: "6",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def sample_texts(sample_dir: str) -> dict[int, str]:
    table = pq.read_table(get_table_path(sample_dir, "documents"))
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
