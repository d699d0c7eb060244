"""Helpers for small synthetic corpora, and pure-Python reference implementations."""

import random
import re
from collections.abc import Callable, Iterable, Mapping
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string"
EMBEDDING_SCHEMA = "vec_id long, embedding array<float>, label int"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "École école ÉCOLE 日本語 🙂\N{NO-BREAK SPACE}x",
    "a  b \n\n c\t'd  ",
    "\0 nul \x1f",
    "x" * 5000,
    "x" * 4999 + "y",
]


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(
    spark: SparkSession, schema: str, rows: Iterable[tuple], *extra_cols: str
) -> DataFrame:
    """Create a DataFrame from rows, adding a dummy column for each name in ``extra_cols``."""
    df = spark.createDataFrame(make_arrow_table(schema, rows)).coalesce(2)
    return df.select("*", *(lit("mine").alias(name) for name in extra_cols))


def write_table(data_dir: Path, name: str, schema: str, rows: Iterable[tuple]) -> str:
    pq.write_table(make_arrow_table(schema, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def extract_shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words(text)
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[start : start + width]) for start in starts}


def are_similar(one: set, other: set) -> bool:
    return bool(one) and 5 * len(one & other) >= 4 * len(one | other)


def find_connected_components(items: Mapping, is_linked: Callable) -> dict:
    """Map each key to the smallest key in its connected component, comparing all pairs."""
    roots = {key: key for key in items}
    for left, right in combinations(items, 2):
        if roots[left] != roots[right] and is_linked(items[left], items[right]):
            low, high = sorted((roots[left], roots[right]))
            roots = {key: low if root == high else root for key, root in roots.items()}
    return roots


def random_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply up to ``num_edits`` random word substitutions, deletions or insertions."""
    words = text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = random_text(
            rng, rng.randint(0, 1)
        ).split()
        words = words or ["gone"]
    return " ".join(words)
