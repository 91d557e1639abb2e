"""Small synthetic corpora for tests."""

import os
import random
import re
import string
from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ÄÖÜ İstanbul ΟΔΟΣ ǅ no break   漢字 😀😀 \x00\x02\x03 ﻿",
    "a\r\nb\n\n\na\r\nb\n",
    "x" * 30_000,
    "la " * 20_000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row node text_hash id_hash spans count score label words length offset style component cut".split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wa é ün".split()
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate sentences of synthetic words with occasional line breaks."""
    words = generate_words(rng, n_words)
    sentences = []
    while words:
        sentence_length = rng.randint(4, 14)
        sentences.append(
            " ".join(words[:sentence_length]).capitalize()
            + rng.choice([". ", ". ", ". ", ".\n"])
        )
        words = words[sentence_length:]
    return "".join(sentences).strip()


def replace_random_words(rng: random.Random, words: Sequence[str], n_edits: int) -> str:
    """Join ``words`` into a string, replacing ``n_edits`` of them with random tokens."""
    positions = set(rng.sample(range(len(words)), n_edits))
    return " ".join(
        f"z{rng.randrange(10**9)}" if pos in positions else word
        for pos, word in enumerate(words)
    )


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns to expose column name collisions."""
    return (
        make_df(spark, schema, rows)
        .repartition(3)
        .withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(items: Sequence, width: int) -> list[tuple]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def find_connected_components(edges: Iterable[tuple[Hashable, Hashable]]) -> dict:
    """Map each node in ``edges`` to the smallest node in its connected component."""
    neighbours, components = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = start
                stack += neighbours[node]
    return components


def get_covered_positions(spans: Iterable[dict]) -> set[int]:
    return {pos for span in spans for pos in range(span["start"], span["end"])}


def tokenizer_path(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(f"set TOKENIZER_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)
