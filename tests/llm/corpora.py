"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = [
    "spans",
    "tags",
    "lines",
    "dropped",
    "others",
    "key",
    "keys",
    "root",
    "node",
    "ids",
    "copies",
    "chosen",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 34 !!",
    "É ǅ İ ß é 日本語 🙂 z y\x1c\x00w",
    "\n\n",
]


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ba ko mi tu re sha lé no"
) -> str:
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(spark: SparkSession, texts: dict[int, str | None]) -> DataFrame:
    """Build a documents DataFrame, adding a duplicate row, a duplicate ID, a null ID and conflicting columns."""
    rows = list(texts.items())
    if rows:
        rows += [rows[0], (rows[-1][0], None), (None, rows[0][1])]
    table = pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": pa.array([text for _, text in rows], pa.string()),
        }
    )
    return (
        spark.createDataFrame(table)
        .withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMNS})
        .coalesce(3)
    )


def assign_doc_ids(texts: list[str | None], seed: int = 0) -> dict[int, str | None]:
    """Key the texts by shuffled, non-contiguous IDs, including negative values and the int64 limits."""
    ids = [-(2**63), 2**63 - 1, *range(-15, 7 * len(texts), 7)][: len(texts)]
    random.Random(seed).shuffle(ids)
    return dict(zip(ids, texts))


def find_connected_components(node_ids, edges) -> dict[int, int]:
    """Map each node ID to the smallest ID in its connected component."""
    roots = {node_id: node_id for node_id in node_ids}
    changed = True
    while changed:
        changed = False
        for left, right in edges:
            if roots[left] != roots[right]:
                roots[left] = roots[right] = min(roots[left], roots[right])
                changed = True
    return roots
