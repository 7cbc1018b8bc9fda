"""Compute each row's link count and connected component from the links found in each tile.

Exact duplicates are grouped, and only the groups are compared. For each linked group, a tile emits
the number of rows it links to within that tile and its local component root. A tile therefore never
outputs more rows than it receives, regardless of link density.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.tasks import Columns
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import join_lookup
from tillhouse.sources.scratch import materialize

TILE_SUMMARY_SCHEMA = "digest string, id long, links long, root long"


def group_exact_duplicates(
    df: DataFrame, id_column: str, *content_columns: str
) -> DataFrame:
    """Return the minimum ``id``, number of ``copies`` and shared content per non-null ``digest``."""
    return (
        df.filter(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min(id_column).cast("long").alias("id"),
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in content_columns),
        )
    )


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots


def summarize_tile(groups: pa.Table, left: np.ndarray, right: np.ndarray) -> Columns:
    """Return each linked group's link count and root, given the edges ``(left[i], right[i])``."""
    num_groups = len(groups)
    ids = groups["id"].to_numpy()
    copies = groups["copies"].to_numpy()
    link_counts = np.bincount(left, copies[right], num_groups) + np.bincount(
        right, copies[left], num_groups
    )
    linked_indices = np.flatnonzero(link_counts)
    return {
        "digest": groups["digest"].take(linked_indices).to_pylist(),
        "id": ids[linked_indices],
        "links": link_counts[linked_indices].astype(np.int64),
        "root": ids[find_component_roots(num_groups, left, right)[linked_indices]],
    }


def with_components(
    df: DataFrame, id_column: str, groups: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept``. Rows with a null ``digest`` are singletons."""
    # Rebalance to avoid small files: tiles run in many tasks that each produce little output.
    summaries = materialize(summaries.hint("rebalance"))
    roots = connected_components(summaries.select("id", "root")).withColumnRenamed(
        "node", "id"
    )
    duplicate_links = groups.select(
        "digest", "id", (F.col("copies") - 1).alias("links")
    )
    link_counts = duplicate_links.filter(F.col("links") > 0).unionByName(
        summaries.drop("root")
    )
    linked_groups = link_counts.groupBy("digest", "id").agg(
        F.sum("links").alias("links")
    )
    root = F.coalesce("root", "id").alias("root")
    linked_groups = linked_groups.join(roots, "id", "left").select(
        "digest", "links", root
    )
    component_id = F.coalesce("root", id_column)
    return join_lookup(df, materialize(linked_groups), "digest").select(
        *df.drop("digest").columns,
        F.coalesce("links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col(id_column)).alias("kept"),
    )
