"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string
import zlib
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.records import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "ÀB c 😀 İ \x00 \x1c",
    "12 34 !!",
    "x" * 70_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "size",
    "count",
    "word",
    "score",
    "shard",
    "slot",
    "block",
    "lot",
    "kept",
    "content",
    "document",
    "component",
    "language",
    "secrets",
    "payload",
    "vector",
    "rank",
    "a.b",
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from full or partial rows, adding columns with conflicting names."""
    return with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, list(rows)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def read_sample_rows(
    data_dir: Path, table: str, scale_factor: str = "sf0.01"
) -> list[dict]:
    return pyarrow.parquet.read_table(
        data_dir / scale_factor / f"{table}.parquet"
    ).to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\v\f\r]+", (text or "").translate(_LOWER))


def hash_bucket(doc_id: int, num_buckets: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_buckets


def random_text(
    rng: random.Random, num_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}
