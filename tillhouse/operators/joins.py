"""Skew-aware joins using broadcasts, key salting and bitmap filters."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.ranking import top_k
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.scratch import materialize
from tillhouse.sources.sizing import (
    get_broadcast_threshold,
    estimate_size_bytes,
    fits_broadcast,
)

# Salts hash to arbitrary tasks, so each task-sized share of a hot key is split over several salts.
SALTS_PER_TASK = 4
# Fixed size, in 64-bit words, of the Bloom filter used by ``flag_bloom_filter_matches``.
BITMAP_WORDS = 2**20
# Size of one bitmap word plus its index.
BYTES_PER_BITMAP_WORD = 16


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
    counted_in: str | None = None,
) -> DataFrame:
    """Equi-join rows to a lookup table: ``inner``, ``left``, ``left_semi`` or ``left_anti``.

    The lookup is broadcast if it is small enough. Otherwise it is shuffled, with each hot key
    salted across several tasks and its lookup rows replicated per salt. Adaptive query execution
    is not sufficient: it does not split a skewed join if one side was just aggregated on the key.
    Hot key detection is skipped if ``rows`` is broadcastable, as it cannot then overload a task.

    ``keys_from`` is a cheaper DataFrame with the same key distribution, used to detect hot keys.
    If it is pre-aggregated, ``counted_in`` names its row count column.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), keys, how)
    if fits_broadcast(rows):
        return rows.join(lookup, keys, how)
    salt_counts = compute_hot_key_salt_counts(
        rows if keys_from is None else keys_from, keys, counted_in
    )
    if not salt_counts:
        return rows.join(lookup, keys, how)
    rows, lookup = (_with_salt_count(df, keys, salt_counts) for df in (rows, lookup))
    salted = rows.withColumn(
        "_salt", F.pmod(_deterministic_row_hash(rows), "_spread").cast("int")
    )
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_spread") - 1))
    )
    return (
        salted.drop("_spread")
        .join(replicated.drop("_spread"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def join_lookup_around_shuffle(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    key_counts: DataFrame | None,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Inner-join a lookup, keeping its columns out of the shuffle in ``transform`` where possible.

    Lookup rows for the hottest keys, as many as can be broadcast, are joined after the transform.
    Only rows with other keys need a shuffle join, which runs before it. ``key_counts`` holds the
    row ``count`` per key and is required unless the whole lookup can be broadcast. The transform
    must preserve all columns and must not read the lookup's columns.
    """
    if fits_broadcast(lookup):
        return join_lookup(transform(rows), lookup, key, "inner")
    hot_lookup = _select_hot_lookup_rows(lookup, key, key_counts)
    if hot_lookup is None:
        return transform(join_lookup(rows, lookup, key, "inner", key_counts, "count"))
    # Both branches filter the same flagged DataFrame, so they reuse any upstream shuffle.
    hot_keys = hot_lookup.select(F.col(key).alias("_frequent")).distinct()
    flagged = rows.join(F.broadcast(hot_keys), F.col(key) == F.col("_frequent"), "left")
    cold_rows = flagged.filter(F.col("_frequent").isNull()).drop("_frequent")
    hot_rows = flagged.filter(F.col("_frequent").isNotNull()).drop("_frequent")
    cold_key_counts = key_counts.join(
        F.broadcast(hot_lookup.select(key)), key, "left_anti"
    )
    cold_joined = join_lookup(cold_rows, lookup, key, "inner", cold_key_counts, "count")
    transformed = transform(cold_joined.unionByName(hot_rows, allowMissingColumns=True))

    value_columns = lookup.drop(key).columns
    deferred_lookup = F.broadcast(
        hot_lookup.select(key, F.struct(*value_columns).alias("_late"))
    )
    coalesced = {name: F.coalesce(name, F.col("_late")[name]) for name in value_columns}
    return (
        transformed.join(deferred_lookup, key, "left")
        .withColumns(coalesced)
        .drop("_late")
    )


def _select_hot_lookup_rows(
    lookup: DataFrame, key: str, key_counts: DataFrame
) -> DataFrame | None:
    """Return all lookup rows for the most frequent keys, or None if they cannot be broadcast."""
    # Reserve half of the threshold as headroom for larger-than-average rows and duplicate keys.
    budget_bytes = get_broadcast_threshold(lookup.sparkSession) // 2
    if budget_bytes <= 0:
        return None
    hot_keys = top_k(
        key_counts,
        F.col("count"),
        lookup.count() * budget_bytes // estimate_size_bytes(lookup),
        [key],
    )
    hot_lookup = materialize(lookup.join(hot_keys, key, "left_semi"))
    return hot_lookup if fits_broadcast(hot_lookup) else None


def compute_hot_key_salt_counts(
    rows: DataFrame,
    keys: Sequence[str],
    counted_in: str | None = None,
    tasks: int | None = None,
) -> dict[int, int]:
    """Map the hash of each hot key to the number of salts it needs.

    A hot key has more rows than the average shuffle task, so there are always fewer than tasks.
    """
    tasks = tasks or get_shuffle_partitions(rows.sparkSession)
    count = (F.sum(counted_in) if counted_in else F.count("*")).alias("count")
    key_counts = (
        rows.withColumn("key_hash", F.xxhash64(*keys)).rollup("key_hash").agg(count)
    )
    top_counts = dict(
        key_counts.orderBy(F.desc("count"), "key_hash").limit(tasks + 1).collect()
    )
    rows_per_task = top_counts.pop(None, 0) / tasks
    skew_factors = {
        key: count / rows_per_task
        for key, count in top_counts.items()
        if count > rows_per_task
    }
    return {
        key: math.ceil(SALTS_PER_TASK * factor) for key, factor in skew_factors.items()
    }


def _deterministic_row_hash(rows: DataFrame) -> Column:
    """Return a hash that distributes rows, including duplicates, and is stable across task retries.

    A random salt would drop or duplicate rows on retry. So might one derived from computed
    doubles, whose last digits depend on summation order.
    """
    exact_columns = [
        name for name, dtype in rows.dtypes if dtype in ("int", "bigint", "date")
    ]
    return F.xxhash64(F.spark_partition_id(), *exact_columns)


def _with_salt_count(
    rows: DataFrame, keys: Sequence[str], salt_counts: Mapping[int, int]
) -> DataFrame:
    values_sql = ", ".join(
        f"({key_hash}L, {salt_count})" for key_hash, salt_count in salt_counts.items()
    )
    hot_keys = rows.sparkSession.sql(f"VALUES {values_sql} AS hot (_key_hash, _spread)")
    hashed = rows.withColumn("_key_hash", F.xxhash64(*keys))
    hashed = hashed.join(F.broadcast(hot_keys), "_key_hash", "left")
    return hashed.drop("_key_hash").fillna({"_spread": 1})


def _bitmap_position(bit_index: Column) -> dict[str, Column]:
    one = F.lit(1).cast("bigint")
    shift = F.pmod(bit_index, 64).cast("int")
    return {
        "_word": F.shiftright(bit_index, 6),
        "_bit": F.call_function("shiftleft", one, shift),
    }


def _build_bitmap(rows: DataFrame, bit_index: Column) -> DataFrame:
    with_positions = rows.withColumns(_bitmap_position(bit_index))
    return with_positions.groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))


def build_broadcast_bitmaps(
    ids_by_key: Mapping[str, DataFrame],
) -> dict[str, DataFrame] | None:
    """Build an exact bitmap of ids per integer key, or return None if any cannot be broadcast.

    Only non-zero words are stored, so adjacent ids share a row and an isolated id takes its own.
    """
    bitmaps = {}
    for key, ids in ids_by_key.items():
        threshold_bytes = get_broadcast_threshold(ids.sparkSession)
        if threshold_bytes <= 0:
            return None
        bitmaps[key] = materialize(_build_bitmap(ids, F.col(key)))
        if bitmaps[key].count() * BYTES_PER_BITMAP_WORD > threshold_bytes:
            return None
    return bitmaps


def flag_bitmap_matches(
    rows: DataFrame, bitmap: DataFrame, bit_index: Column, flag_name: str
) -> DataFrame:
    """Add a non-null flag for whether ``bit_index`` is set in the bitmap, without shuffling rows."""
    joined = rows.withColumns(_bitmap_position(bit_index)).join(
        F.broadcast(bitmap), "_word", "left"
    )
    is_set = (F.col("_bits").bitwiseAND(F.col("_bit")) != 0).eqNullSafe(True)
    return joined.select(*rows.columns, is_set.alias(flag_name))


def flag_bloom_filter_matches(
    rows: DataFrame, ids: DataFrame, key: str, flag_name: str
) -> DataFrame:
    """Flag every row whose key is in ``ids``, plus a few false positives, without shuffling rows.

    Uses a single-hash Bloom filter whose size is independent of the number of ids.
    """
    bit_index = F.pmod(F.xxhash64(key), 64 * BITMAP_WORDS)
    return flag_bitmap_matches(
        rows, _build_bitmap(ids, bit_index), bit_index, flag_name
    )


def prefilter_by_keys(
    existing: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop existing rows whose keys are absent from ``rows``, if possible without a shuffle.

    The filter applies only if the key hashes can be broadcast. Matching rows are never dropped.
    """
    key_hash = F.xxhash64(*keys)
    hashes = rows.select(key_hash.alias("_key_hash"))
    if not fits_broadcast(hashes):
        return existing
    return existing.join(
        F.broadcast(hashes), key_hash == F.col("_key_hash"), "left_semi"
    )


def find_new_rows(rows: DataFrame, existing: DataFrame) -> DataFrame:
    """Return rows not in ``existing``, using null-safe equality. Both must be deduplicated."""
    candidates = prefilter_by_keys(existing.select(rows.columns), rows, rows.columns)
    join_conditions = [
        F.col(f"new.{name}").eqNullSafe(F.col(f"old.{name}")) for name in rows.columns
    ]
    return rows.alias("new").join(candidates.alias("old"), join_conditions, "left_anti")
