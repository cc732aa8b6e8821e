"""Helpers for generating synthetic text and small test DataFrames."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = ("ka", "to", "mi", "ren", "sul", "ba", "né", "vor", "di", "lu", "pem", "za")
FUNCTION_WORDS = ("the", "of", "and", "to", "a", "in")
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "1 2 3",
    "\0",
    "\U0001f600 ß\xa0İ",
    "y" * 100_000,
]
# Column names the operators use internally, included to catch name collisions.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "label",
    "size",
    "key",
    "root",
    "block",
    "pivot",
    "score",
    "host",
    "copy",
)


def generate_words(
    rng: random.Random, n_words: int, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    """Generate random words of two to four syllables, mixed with about 25% function words."""
    return [
        (
            rng.choice(FUNCTION_WORDS)
            if rng.random() < 0.25
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    ]


def replace_random_words(
    rng: random.Random, words: Sequence[str], n_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``n_edits`` randomly chosen words replaced."""
    positions = set(rng.sample(range(len(words)), n_edits))
    return [
        f"new{rng.getrandbits(30)}" if i in positions else word
        for i, word in enumerate(words)
    ]


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a three-partition DataFrame with extra columns whose names the operators also use."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
    extra_columns = {
        name: lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in struct_type.names
    }
    return df.withColumns(extra_columns).repartition(3)


def create_documents_df(
    spark: SparkSession, texts: Iterable[str | None], *extra_rows: Sequence
) -> DataFrame:
    """Create a DataFrame of texts with IDs from 0, plus any ``extra_rows`` of (doc_id, text)."""
    return table(spark, [*enumerate(texts), *extra_rows], "doc_id long, text string")


def evaluate_per_document(
    spark: SparkSession, texts: Iterable[str | None], column
) -> list:
    """Evaluate a column expression for each text and return the values in input order."""
    rows = create_documents_df(spark, texts).select("doc_id", column).collect()
    return [value for _, value in sorted(rows)]


def reference_connected_components(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Label each node with the smallest node ID in its connected component."""
    roots = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        if low != high:
            roots = [low if root == high else root for root in roots]
    return roots
