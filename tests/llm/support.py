"""Shared test helpers: synthetic text, sample table readers and brute-force reference implementations."""

import hashlib
import random
import re
from collections.abc import Callable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Names that the operators use for their output and intermediate columns.
_CONFLICTING_COLUMNS = """
    key count node salt found record doc size rate copies target kept score spans proposals removed component_id n_links
    anomaly n_words token_ids lang_pred
""".split()


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_random_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghilmnoprstu"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in [*_CONFLICTING_COLUMNS, "odd.name"]}
    )


def build_shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def brute_force_components(
    ids: Sequence, has_edge: Callable[[int, int], bool]
) -> list[tuple[int, int | None]]:
    """Return each row's degree and the minimum ID in its connected component by checking all pairs of row indices."""
    adjacency = [
        [j for j in range(len(ids)) if j != i and has_edge(i, j)]
        for i in range(len(ids))
    ]
    results = []
    for start, neighbours in enumerate(adjacency):
        visited, stack = {start}, [start]
        while stack:
            unvisited = set(adjacency[stack.pop()]) - visited
            visited |= unvisited
            stack += unvisited
        results.append(
            (
                len(neighbours),
                min((ids[i] for i in visited if ids[i] is not None), default=None),
            )
        )
    return results
