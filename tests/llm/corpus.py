"""Synthetic test documents and reference implementations of logic shared across operators."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = [
    "an",
    "ber",
    "ci",
    "do",
    "él",
    "fu",
    "gö",
    "hi",
    "ka",
    "lo",
    "mi",
    "nu",
    "st",
    "the",
]

# Synthetic texts that deliberately cover edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two  WORDS\n",
    "no break space   stays\x1cin\x85words 　 \n\n x",
    "日本語 🙂🙂 é \x00 nul\x00 it's 'll  we've 12345 <|endoftext|> ...",
    "x" * 5000 + " " + "x" * 5000 + " " + "x" * 4999,
    "same line\nsame line\n\n \n \nsame line \nsame line",
    "echo " * 300,
]


def split_into_words(text: str | None, fold_case: bool = False) -> list[str]:
    normalized = (
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        if fold_case
        else text or ""
    )
    return re.findall(r"[^\x20\x09-\x0D]+", normalized)


def generate_text(seed: int, n_words: int) -> str:
    """Generate ``n_words`` random words, split into lines of varying length."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(word + rng.choice([" "] * 14 + [".\n"]) for word in words).rstrip()


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Apply ``n_edits`` random word substitutions, insertions or deletions to the text."""
    rng = random.Random(seed)
    words = split_into_words(text)
    for edit_idx in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"new{seed}x{edit_idx}"][
            : rng.randint(0, 2)
        ]
    return " ".join(words)


def create_documents_df(spark, rows) -> DataFrame:
    """Create a three-partition documents DataFrame from texts or (id, text[, source]) tuples."""
    tuples = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    records = [
        (row[0], row[1], None, (*row, "web")[2], len(row[1] or "")) for row in tuples
    ]
    return create_df(spark, DOCUMENTS_SCHEMA, records).repartition(
        3, F.xxhash64("doc_id")
    )


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add literal columns set to their own names, plus one whose name requires quoting."""
    return df.withColumns({name: F.lit(name) for name in (*names, "odd.na`me")})


def brute_force_components(ids: list, is_linked) -> Counter:
    """Compute (id, link count, minimum id in its connected component) per row by brute force."""
    nodes = range(len(ids))
    non_null_nodes = [node for node in nodes if ids[node] is not None]
    neighbors = {
        a: [b for b in non_null_nodes if a != b and is_linked(a, b)]
        for a in non_null_nodes
    }

    def find_component_id(node: int):
        visited, stack = {node}, [node]
        while stack:
            unvisited = set(neighbors.get(stack.pop(), ())) - visited
            visited |= unvisited
            stack += unvisited
        return min(ids[member] for member in visited)

    return Counter(
        (ids[node], len(neighbors.get(node, ())), find_component_id(node))
        for node in nodes
    )
