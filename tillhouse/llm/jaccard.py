"""Exact Jaccard self-join on word shingles, using size-banded tiles and a bitmap filter.

Similar sets have similar sizes, so a set is only compared with its own size band and the one below.
Each band is split into blocks, and each block pair forms a tile processed by one task. Within a
tile, each set is hashed into a short bitmap. The Hamming distance of two bitmaps is at most the
size of the sets' symmetric difference, which gives an upper bound on overlap; see Sandes et al.,
"Bitmap filter: Speeding up exact set similarity joins with bitwise operations" (2020). Candidate
pairs that pass the filter are verified by intersecting sorted arrays.

Tiling whole bands would be quadratic in corpus size, so bands are formed within candidate groups,
using a blocking rule with no false negatives. Shingles are hashed into more partitions than two
similar sets can have differences, so at least one partition is identical in both. The leader of a
shared partition is the set with the minimum id, and a set joins the group of each of its leaders.

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    is_run_start,
    concat_ranges,
    segment_ids,
    segment_sums,
    mix64,
)
from tillhouse.llm.documents import join_by_doc_key, unnest_row
from tillhouse.llm.links import (
    TILE_SUMMARY_SCHEMA,
    group_exact_duplicates,
    summarize_tile,
    with_components,
)
from tillhouse.llm.packets import unpack
from tillhouse.llm.sieve import NO_CONTEXT, UNIQUE, mark_repeated_keys
from tillhouse.llm.tasks import Columns, in_steps, map_groups, with_computed_columns
from tillhouse.llm.words import Words, window_hashes
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.scratch import materialize

# Minimum weight of a set, in shingles, when sizing blocks. Bounds the number of sets per tile.
_MIN_WEIGHT = 512


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = 2**18,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``n_links``, ``component_id`` and ``kept`` for each row.

    Two rows are linked if the Jaccard similarity of their ASCII-lowercased shingle sets is at least
    ``threshold``. ``component_id`` is the minimum id in the row's connected component, and ``kept``
    is true if that is the row's own id. A tile holds about ``2 * block_shingles`` shingles.

    A text shorter than ``shingle_words`` forms a single shingle. Null or empty texts have no
    shingles or links, and rows with a null id have no links. Duplicate rows link to each other like
    any exact copies; rows that share an id may have their components merged through it. Other
    columns are ignored. Empty input produces empty output.
    """
    return _join(docs, shingle_words, threshold, block_shingles).drop("doc")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = 2**18,
) -> DataFrame:
    """Return the rows kept by ``jaccard_join`` with all columns, deduplicating repeated rows."""
    results = _join(docs, shingle_words, threshold, block_shingles)
    counts = results.groupBy("doc").agg(F.count_if("kept").alias("rows"))
    dedup_keys = materialize(counts.filter(F.col("rows") != 1))
    unique_docs = join_by_doc_key(docs, dedup_keys, "left_anti")
    repeated_keys = dedup_keys.filter(F.col("rows") > 1)
    if repeated_keys.isEmpty():
        return unnest_row(unique_docs)
    return unnest_row(
        unique_docs.unionByName(
            join_by_doc_key(docs, repeated_keys, "left_semi").dropDuplicates(["doc"])
        )
    )


@in_steps
def _join(
    docs: DataFrame, width: int, threshold: float, block_shingles: int
) -> DataFrame:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word, and the threshold must be above 0 and at most 1"
        )
    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    marks = mark_repeated_keys(
        docs, partial(_compute_batch_signatures, width=width, least=min_jaccard)
    )
    rows = join_by_doc_key(docs.select("doc_id", "text"), marks)
    describe = partial(_describe_sets, width=width, least=min_jaccard)
    schema = "n_shingles long, digest string, shingles binary, parts array<long>"
    sets = with_computed_columns(rows, F.struct("row.text", "marks"), describe, schema)
    digest = F.when(F.col("row.doc_id").isNotNull(), F.col("digest")).alias("digest")
    set_id = F.monotonically_increasing_id().alias("set")
    content_cols = ["n_shingles", "parts", "shingles"]
    sets = materialize(sets.select("doc", "row.doc_id", digest, set_id, *content_cols))

    # Assign tiles without the shingle payload, which is joined back on ``set`` at the end.
    distinct_sets = materialize(
        group_exact_duplicates(sets, "doc_id", "set", "n_shingles", "parts")
    )
    tile_keys = ["leader", "band", "first_block", "second_block"]
    # Tiles are compute-heavy for their size, so Spark must not coalesce their partitions.
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    tiles = _assign_tiles(distinct_sets, sets, min_jaccard, block_shingles).repartition(
        n_partitions, *tile_keys
    )
    summaries = map_groups(
        tiles, tile_keys, partial(_compare_tile, least=min_jaccard), TILE_SUMMARY_SCHEMA
    )
    return with_components(
        sets.drop("set", "shingles", "parts"), "doc_id", distinct_sets, summaries
    )


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted hashes of each text's distinct shingles."""
    words = Words(texts, fold_case=True)
    hashes, _, offsets = words.windows(width)
    for i, n_words in enumerate(words.counts.tolist()):
        if 0 < n_words < width:
            yield window_hashes(words.hashes[words.offsets[i] :][:n_words], n_words)
        else:
            sorted_hashes = np.sort(hashes[offsets[i] : offsets[i + 1]])
            yield sorted_hashes[is_run_start(sorted_hashes)]


def compute_signatures(shingles: np.ndarray, least: Fraction) -> np.ndarray:
    """Compute partition signatures such that sets with similarity >= ``least`` always share one.

    The partition count depends on the larger set of a pair. If the sets differ in at most ``d``
    shingles, their largest common partition is among the ``d + 1`` largest of each, so only those
    are returned. This also skips near-empty partitions, which unrelated sets often share.
    """

    def max_differences(size: int) -> int:
        return size * (least.denominator - least.numerator) // least.numerator

    def partition_bits(size: int) -> int:
        return (max_differences(size) * 9 // 8 + 1).bit_length()

    size, keys = len(shingles), []
    if not size:
        return shingles
    prefix_sums = np.append(np.uint64(0), np.cumsum(shingles))
    for bits in range(
        partition_bits(size), partition_bits(size + max_differences(size)) + 1
    ):
        counts = np.bincount(
            (shingles >> np.uint64(64 - bits)).view(np.int64), minlength=2**bits
        )
        largest = np.argsort(-counts, kind="stable")[: max_differences(size) + 1]
        ends = np.cumsum(counts)[largest]
        sums = prefix_sums[ends] - prefix_sums[ends - counts[largest]]
        keys.append(sums + (largest + 2**bits).view(np.uint64) * GOLDEN_GAMMA)
    return mix64(np.concatenate(keys))


def _compute_batch_signatures(
    texts: pa.Array, width: int, least: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys = [
        compute_signatures(shingles, least) for shingles in shingle_sets(texts, width)
    ]
    counts = np.array([len(doc_keys) for doc_keys in keys])
    return np.concatenate(keys), np.full(counts.sum(), NO_CONTEXT, np.uint32), counts


def _describe_sets(rows: pa.StructArray, width: int, least: Fraction) -> Columns:
    """Return each set's size, plus its digest, shingles and shared signatures if it shares any."""
    texts, all_marks = rows.flatten()
    records = []
    for shingles, marks in zip(shingle_sets(texts, width), all_marks.to_pylist()):
        if marks is None:
            records.append((len(shingles), None, None, None))
        else:
            shared = compute_signatures(shingles, least)[
                unpack(marks, np.uint8) != UNIQUE
            ].view(np.int64)
            payload = shingles.tobytes()
            records.append(
                (len(shingles), xxhash.xxh3_128_hexdigest(payload), payload, shared)
            )
    return dict(zip(("n_shingles", "digest", "shingles", "parts"), zip(*records)))


def _find_candidate_groups(distinct_sets: DataFrame) -> DataFrame:
    """Return the ``id`` and group ``leaders`` of each set that shares a signature with another."""
    postings = distinct_sets.select("id", F.explode("parts").alias("part"))
    stats = postings.groupBy("part").agg(
        F.min("id").alias("leader"), F.count("*").alias("holders")
    )
    shared = materialize(stats.filter(F.col("holders") > 1).drop("holders"))
    memberships = postings.join(shared, "part")
    return memberships.groupBy("id").agg(F.collect_set("leader").alias("leaders"))


def _assign_bands(
    distinct_sets: DataFrame, least: Fraction, block_shingles: int
) -> DataFrame:
    """Assign sets to size bands, listing each leader, band and block count in ``places``.

    Each set belongs to its own band (``at_home``) and is replicated to the next one up. Bands with
    no new pairs are skipped, e.g. when all members are already compared under an earlier leader.
    """
    size = F.col("n_shingles")
    leader = F.col("leader")
    # Widen the bands slightly so that rounding error cannot separate two similar sets.
    size_band = F.floor(F.log(size) / math.log(1.001 / least))
    members = materialize(
        distinct_sets.drop("parts").join(_find_candidate_groups(distinct_sets), "id")
    )
    banded = (
        members.withColumn("first_leader", F.array_min("leaders"))
        .select("set", size, "first_leader", F.explode("leaders").alias("leader"))
        .withColumn("band", F.explode(F.array(size_band, size_band + 1)))
        .withColumn("at_home", F.col("band") == size_band)
    )
    weight = F.least(F.greatest(size, F.lit(_MIN_WEIGHT)), F.lit(block_shingles))
    is_redundant = (F.min("first_leader") == F.max("first_leader")) & (
        F.max("first_leader") < leader
    )
    bands = banded.groupBy("leader", "band").agg(
        F.ceil(F.sum(weight) / block_shingles).alias("blocks"),
        (F.bool_or("at_home") & (F.count("*") > 1) & ~is_redundant).alias("has_pairs"),
    )
    assignments = F.collect_list(F.struct("leader", "band", "at_home", "blocks")).alias(
        "places"
    )
    candidates = banded.join(materialize(bands.filter("has_pairs")), ["leader", "band"])
    return members.join(candidates.groupBy("set").agg(assignments), "set")


def _assign_tiles(
    distinct_sets: DataFrame, sets: DataFrame, least: Fraction, block_shingles: int
) -> DataFrame:
    """Replicate each distinct set to its tiles, returning one row per set and tile."""
    shingles = sets.select("set", "shingles").dropna()
    block = F.col("block")
    return (
        _assign_bands(distinct_sets, least, block_shingles)
        .join(shingles, "set")
        .select("*", F.inline("places"))
        .withColumn(
            "earlier_leaders",
            F.filter("leaders", lambda other: other < F.col("leader")),
        )
        .withColumn("block", F.pmod(F.xxhash64("digest"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("first_block", F.least(block, "other"))
        .withColumn("second_block", F.greatest(block, "other"))
        .drop("set", "places", "leaders", "blocks", "other")
    )


def build_bitmaps(sets: list[np.ndarray], n_words: int) -> np.ndarray:
    """Build an XOR bitmap of ``n_words * 64`` bits per set, where each shingle flips one bit."""
    n_bits = np.uint64(64 * n_words)
    parities = (
        np.bincount((shingles % n_bits).view(np.int64), minlength=n_bits) & 1
        for shingles in sets
    )
    return np.array([np.packbits(bits) for bits in parities]).view(np.uint64)


def _build_leader_bitmaps(leaders: pa.ChunkedArray) -> np.ndarray:
    """Encode each leader list as a bitmap. Two bitmaps intersect if their lists share a leader."""
    lists = leaders.combine_chunks()
    distinct, indices = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    membership = np.zeros((len(lists), len(distinct)), bool)
    membership[
        segment_ids(sizes_to_offsets(lists.value_lengths().to_numpy())), indices
    ] = True
    return np.packbits(membership, axis=1)


def _diff_from_majority(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's symmetric difference from the majority set, concatenated, with offsets.

    Two sets have the same symmetric difference as their deltas, which are small for near duplicates.
    """
    shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
    majority = shingles[2 * counts > len(sets)]
    deltas = [
        np.setxor1d(shingle_set, majority, assume_unique=True) for shingle_set in sets
    ]
    return np.concatenate(deltas), sizes_to_offsets(
        np.array([len(delta) for delta in deltas])
    )


def _compare_tile(tile: pa.Table, least: Fraction) -> Iterator[Columns]:
    sets = [
        np.frombuffer(payload, np.uint64) for payload in tile["shingles"].to_pylist()
    ]
    sizes, blocks, in_own_band = (
        tile[name].to_numpy() for name in ("n_shingles", "block", "at_home")
    )
    is_diagonal = tile["first_block"][0] == tile["second_block"][0]
    # Four bits per allowed difference puts unrelated sets well beyond the filter's bound.
    bitmaps = build_bitmaps(sets, int(4 * sizes.max() * float(1 / least - 1)) // 64 + 1)
    earlier_leaders, (deltas, offsets) = _build_leader_bitmaps(
        tile["earlier_leaders"]
    ), _diff_from_majority(sets)
    lengths = np.diff(offsets)

    def filter_similar(
        i: int, candidates: np.ndarray, differences: np.ndarray
    ) -> np.ndarray:
        overlap = (sizes[i] + sizes[candidates] - differences) // 2
        return candidates[
            overlap * least.denominator >= (overlap + differences) * least.numerator
        ]

    def find_matches(i: int) -> np.ndarray:
        candidates = np.arange(i + 1, len(sets))
        # Each pair belongs to one tile: in the larger set's band, under their first common leader.
        in_tile = (is_diagonal | (blocks[candidates] != blocks[i])) & (
            in_own_band[i] | in_own_band[candidates]
        )
        candidates = candidates[
            in_tile & ~(earlier_leaders[candidates] & earlier_leaders[i]).any(axis=1)
        ]
        hamming = np.bitwise_count(bitmaps[candidates] ^ bitmaps[i]).sum(
            axis=1, dtype=np.int64
        )
        candidates = filter_similar(
            i, candidates, np.maximum(hamming, np.abs(sizes[candidates] - sizes[i]))
        )
        delta = deltas[offsets[i] : offsets[i + 1]]
        other_deltas = deltas[concat_ranges(offsets[candidates], lengths[candidates])]
        in_both = np.searchsorted(delta, other_deltas, "right") > np.searchsorted(
            delta, other_deltas
        )
        n_common = segment_sums(in_both, sizes_to_offsets(lengths[candidates]))
        return filter_similar(
            i, candidates, len(delta) + lengths[candidates] - 2 * n_common
        )

    if len(sets) > 1:
        matches = [find_matches(i) for i in range(len(sets) - 1)]
        left = np.repeat(np.arange(len(matches)), [len(indices) for indices in matches])
        yield summarize_tile(tile, left, np.concatenate(matches))
