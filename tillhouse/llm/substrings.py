"""Exact substring deduplication using suffix trees partitioned by prefix.

A suffix tree of the whole corpus does not fit in memory, but the subtree under each prefix can be
built independently; see Mansour et al., "ERA: Efficient Serial and Parallel Suffix Tree
Construction for Very Long Strings" (2011). Prefixes are extended until the suffixes under each fit
in one task. An internal node at least ``min_words`` deep is then a maximal repeat, and only its
first occurrence is kept.

The trees are sparse, which keeps the shuffle close to the size of the repeated text. A suffix can
start a maximal repeat only if its first window also occurs after a different word, and a prefilter
finds these candidates. Each is truncated where the next candidate starts: every window in between
always follows the same word, so all its occurrences lie at the same offset within such a suffix.
The trees compare the actual words, so hash collisions cannot cause false positives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import span_coverage_mask
from tillhouse.llm.documents import DOC_KEY_SCHEMA, join_by_doc_key, unnest_row
from tillhouse.llm.packets import unpack
from tillhouse.llm.sieve import (
    MIXED_CONTEXTS,
    NO_CONTEXT,
    SAME_CONTEXT,
    mark_repeated_keys,
)
from tillhouse.llm.tasks import (
    Columns,
    in_steps,
    map_batches,
    map_groups,
    with_computed_columns,
)
from tillhouse.llm.words import Words
from tillhouse.operators.joins import join_lookup
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.scratch import materialize

_SPAN_SCHEMA = "struct<start: int, end: int>"
_SUFFIX_SCHEMA = "struct<start: int, length: int, words: binary>"
# Per-leaf memory overhead in a task, excluding the leaf's words.
_LEAF_BYTES = 200


def remove_repeats(
    docs: DataFrame, min_words: int = 20, group_bytes: int = 8 * 2**20
) -> DataFrame:
    """Remove repeated passages, adding ``kept_text``, ``n_words`` and ``n_removed``.

    A word is removed if it is part of a ``min_words``-word sequence that also starts earlier,
    either in a document with a smaller ``doc_id`` or in the same document. Its trailing whitespace
    is removed with it, and all other text is preserved.

    Null text has no words and stays null. Rows with the same ID and text count as one document, and
    each gets that document's result. Different texts with the same ID are ordered by hash, and null
    IDs sort last. Existing columns with the same name as an output column are replaced. Empty input
    produces empty output.
    """
    joined_df = join_by_doc_key(docs, repeated_spans(docs, min_words, group_bytes))
    input_col = F.struct(F.col("row.text").cast("binary").alias("text"), "spans")
    deduped_df = with_computed_columns(
        joined_df,
        input_col,
        _remove_spans,
        "kept_text binary, n_words long, n_removed long",
    )
    deduped_df = deduped_df.withColumn("kept_text", F.col("kept_text").cast("string"))
    return unnest_row(deduped_df, ["kept_text", "n_words", "n_removed"])


@in_steps
def repeated_spans(
    docs: DataFrame, min_words: int = 20, group_bytes: int = 8 * 2**20
) -> DataFrame:
    """Return ``doc`` and the word ``spans`` that repeat earlier text. Spans may overlap.

    ``group_bytes`` is the maximum size of the suffixes under a prefix before it is extended.
    """
    if min_words < 1:
        raise ValueError("a repeat has at least one word")
    marks_df = mark_repeated_keys(docs, partial(_extract_window_keys, width=min_words))
    marked_df = join_by_doc_key(docs.select("doc_id", "text"), marks_df, "inner")
    marked_df = marked_df.select(
        "doc", F.col("row.text").cast("binary").alias("text"), "marks"
    )
    schema = f"doc {DOC_KEY_SCHEMA}, spans array<{_SPAN_SCHEMA}>, suffixes array<{_SUFFIX_SCHEMA}>"
    extracted_df = materialize(
        map_batches(marked_df, partial(_extract_suffixes, width=min_words), schema)
    )

    leaves_df, duplicates_df = _deduplicate_suffixes(
        extracted_df.select("doc", F.inline("suffixes"))
    )
    grouped_df, oversized_df = _group_by_prefix(leaves_df, min_words, group_bytes)
    find_spans = partial(_find_repeated_spans, min_depth=min_words)
    span_dfs = [
        extracted_df.select("doc", F.inline("spans")),
        duplicates_df,
        map_groups(
            grouped_df,
            ["group"],
            find_spans,
            f"doc {DOC_KEY_SCHEMA}, start int, end int",
        ),
    ]
    if oversized_df is not None:
        span_dfs.append(
            _deduplicate_suffixes(
                materialize(_split_into_windows(oversized_df, min_words))
            )[1]
        )
    spans_df = reduce(DataFrame.unionByName, span_dfs)
    return spans_df.groupBy("doc").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )


def _extract_window_keys(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extract a hash key for each word window, using the preceding word as its context."""
    words = Words(texts)
    hashes, window_starts, offsets = words.windows(width)
    contexts = words.hashes[window_starts - 1].astype(np.uint32)
    counts = np.diff(offsets)
    contexts[offsets[:-1][counts > 0]] = NO_CONTEXT
    return hashes, contexts, counts


def _extract_suffixes(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[Columns]:
    """Extract the suffixes that can start a maximal repeat, with a space after each word.

    A suffix that duplicates an earlier one in its batch needs no leaf and is emitted as a span.
    """
    for batch in batches:
        first_seen: dict[bytes, tuple] = {}
        columns = {"doc": [], "spans": [], "suffixes": []}
        for row in sorted(
            batch.to_pylist(), key=lambda row: tuple(row["doc"].values())
        ):
            words = row["text"].split()
            marks = unpack(row["marks"], np.uint8)
            bounds = np.append(np.flatnonzero(marks != SAME_CONTEXT), len(marks))
            start_idx = np.flatnonzero(marks[bounds[:-1]] == MIXED_CONTEXTS)
            spans, suffixes = [], []
            for start, end in zip(
                bounds[start_idx].tolist(), (bounds[start_idx + 1] + width - 1).tolist()
            ):
                suffix = b" ".join(words[start:end]) + b" "
                position = (row["doc"], start)
                if first_seen.setdefault(suffix, position) == position:
                    suffixes.append((start, end - start, suffix))
                elif spans and spans[-1][1] >= start:
                    spans[-1] = (spans[-1][0], end)
                else:
                    spans.append((start, end))
            for column, value in zip(columns.values(), (row["doc"], spans, suffixes)):
                column.append(value)
        yield columns


def _deduplicate_suffixes(suffixes_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the first occurrence of each distinct suffix, and the spans of its duplicates."""
    position = F.struct("doc", "start")
    first_df = materialize(
        suffixes_df.groupBy("words", "length").agg(F.min(position).alias("first"))
    )
    digest = F.unhex(F.sha2("words", 256)).alias("digest")
    positions_df = materialize(suffixes_df.select(digest, "doc", "start", "length"))
    joined_df = join_lookup(
        positions_df, first_df.select(digest, "first"), "digest", "inner"
    )
    end = (F.col("start") + F.col("length")).alias("end")
    duplicates_df = joined_df.filter(position != F.col("first")).select(
        "doc", "start", end
    )
    return first_df.select("first.*", "length", "words"), duplicates_df


def _prefix_hash(length: int) -> Column:
    prefix = F.substring_index(F.col("words").cast("string"), " ", length)
    return F.xxhash64(F.lit(length), prefix)


def _group_by_prefix(
    leaves_df: DataFrame, max_length: int, group_bytes: int
) -> tuple[DataFrame, DataFrame | None]:
    """Assign each leaf a ``group`` by prefix, doubling the length of oversized prefixes.

    A prefix is oversized if its leaves exceed ``group_bytes`` or the average partition size. Small
    prefixes share a group. Leaves whose prefix still exceeds ``group_bytes`` at ``max_length`` are
    returned separately.
    """
    lengths = [
        *(2**exponent for exponent in range((max_length - 1).bit_length())),
        max_length,
    ]
    leaf_bytes = F.length("words") + _LEAF_BYTES
    num_partitions = get_shuffle_partitions(leaves_df.sparkSession)
    total_bytes = leaves_df.agg(F.sum(leaf_bytes)).first()[0] or 0
    target_bytes = min(group_bytes, total_bytes // num_partitions)
    max_bytes = F.when(F.col("depth") < max_length, target_bytes).otherwise(group_bytes)
    prefixes = F.map_from_arrays(F.lit(lengths), F.array(*map(_prefix_hash, lengths)))
    hot_prefixes_df = materialize(
        leaves_df.select(
            leaf_bytes.alias("weight"), F.explode(prefixes).alias("depth", "prefix")
        )
        .groupBy("depth", "prefix")
        .agg(((F.sum("weight") > max_bytes) & (F.count("*") > 1)).alias("crowded"))
        .filter("crowded")
    )
    max_hot_depth = hot_prefixes_df.agg(F.max("depth")).first()[0] or 0

    def flag_oversized(rows: DataFrame) -> DataFrame:
        return join_lookup(rows, hot_prefixes_df.drop("depth"), "prefix")

    keyed_df = leaves_df.withColumn("prefix", _prefix_hash(1))
    oversized_df = None
    for length, next_length in pairwise(lengths):
        if length <= max_hot_depth:
            next_prefix = F.when(F.col("crowded"), _prefix_hash(next_length)).otherwise(
                F.col("prefix")
            )
            keyed_df = (
                flag_oversized(keyed_df)
                .withColumn("prefix", next_prefix)
                .drop("crowded")
            )
    if max_hot_depth == max_length:
        keyed_df = materialize(flag_oversized(keyed_df))
        keyed_df, oversized_df = keyed_df.filter(
            F.col("crowded").isNull()
        ), keyed_df.filter("crowded")
    num_groups = max(num_partitions, math.ceil(total_bytes / group_bytes))
    return keyed_df.withColumn("group", F.pmod("prefix", num_groups)), oversized_df


def _split_into_windows(leaves_df: DataFrame, width: int) -> DataFrame:
    """Split the leaves of a node that is still oversized at maximum depth into sliding windows.

    Windows are either identical or diverge before that depth, so a group-by replaces the tree.
    """

    def split_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for leaf in (leaf for batch in batches for leaf in batch.to_pylist()):
            words, offsets = leaf["words"].split(), range(leaf["length"] - width + 1)
            yield {
                "doc": [leaf["doc"]] * len(offsets),
                "start": [leaf["start"] + offset for offset in offsets],
                "length": [width] * len(offsets),
                "words": [
                    b" ".join(words[offset : offset + width]) for offset in offsets
                ],
            }

    return map_batches(
        leaves_df,
        split_leaves,
        f"doc {DOC_KEY_SCHEMA}, start int, length int, words binary",
    )


def find_deep_nodes(
    leaves: Sequence[bytes], min_depth: int
) -> Iterator[tuple[int, list[int]]]:
    """Yield the internal suffix tree nodes that are at least ``min_depth`` words deep.

    Each node is represented by its depth and the smallest leaf index under each child. The tree is
    built bottom-up from the sorted leaves, keeping the path to the current leaf on a stack.
    """
    order = sorted(range(len(leaves)), key=leaves.__getitem__)
    stack: list[tuple[int, list[int]]] = [(0, [])]
    for leaf, next_leaf in zip(order, [*order[1:], None]):
        lcp = (
            0
            if next_leaf is None
            else _count_common_prefix_words(leaves[leaf], leaves[next_leaf])
        )
        min_leaf = leaf
        while stack[-1][0] > lcp:
            depth, children = stack.pop()
            children.append(min_leaf)
            if depth >= min_depth:
                yield depth, children
            min_leaf = min(children)
        if stack[-1][0] < lcp:
            stack.append((lcp, []))
        stack[-1][1].append(min_leaf)


def _count_common_prefix_words(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:size], "big") ^ int.from_bytes(right[:size], "big")
    return left.count(b" ", 0, size - (diff_bits.bit_length() + 7) // 8)


def _find_repeated_spans(group: pa.Table, min_depth: int) -> Iterator[Columns]:
    """Emit a span for each child of a deep node, except the child with the first occurrence."""
    leaves = group.sort_by([("doc", "ascending"), ("start", "ascending")])
    span_lengths = np.zeros(len(leaves), np.int32)
    for depth, children in find_deep_nodes(leaves["words"].to_pylist(), min_depth):
        span_lengths[sorted(children)[1:]] = depth
    duplicates = leaves.filter(span_lengths > 0).combine_chunks()
    starts = duplicates["start"].to_numpy()
    yield {
        "doc": duplicates["doc"].to_pylist(),
        "start": starts,
        "end": starts + span_lengths[span_lengths > 0],
    }


def _remove_spans(rows: pa.StructArray) -> Columns:
    texts, spans = rows.flatten()
    words = Words(texts)
    kept_texts = texts.to_pylist()
    n_removed = np.zeros(len(rows), np.int64)
    for i in np.flatnonzero(spans.is_valid()):
        word_slice = slice(*words.offsets[i : i + 2])
        starts, ends = (field.to_numpy() for field in spans[i].values.flatten())
        is_removed = span_coverage_mask(words.counts[i], starts, ends)
        # The byte mask covers the leading whitespace, then each word with its trailing whitespace.
        word_starts = words.starts[word_slice] - words.byte_offsets[i]
        keep_mask = np.repeat(
            np.append(True, ~is_removed),
            np.diff(word_starts, prepend=0, append=len(kept_texts[i])),
        )
        kept_texts[i], n_removed[i] = (
            np.frombuffer(kept_texts[i], np.uint8)[keep_mask].tobytes(),
            is_removed.sum(),
        )
    return {"kept_text": kept_texts, "n_words": words.counts, "n_removed": n_removed}
