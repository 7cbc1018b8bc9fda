"""Exact near-duplicate detection for embeddings using dual cover tree traversal.

See Beygelzimer, Kakade and Langford, "Cover Trees for Nearest Neighbor" (2006). Each label has a
tree whose upper levels are DataFrames. Oversized nodes are split around centres separated by the
level's radius, and node pairs are expanded with joins and pruned by their covering radii. Each
leaf is hash-partitioned into cells of bounded size, each with a local tree. Candidate cell pairs
are grouped into tiles, and a single task continues the traversal within each tile.

Radii are computed over all points, so the result is exact regardless of the sampled centres.
Pruning depends on the data and is weak if vectors are spread uniformly across all dimensions.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.cover_tree import (
    CoverTree,
    assign_centres,
    distances,
    halving_radii,
    cosine_to_distance,
    l2_normalize,
)
from tillhouse.llm.links import (
    TILE_SUMMARY_SCHEMA,
    group_exact_duplicates,
    summarize_tile,
    with_components,
)
from tillhouse.llm.tasks import Columns, in_steps, map_groups
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ranking import running_totals, top_k_per_group
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.scratch import materialize

# Maximum number of children per split, and the number of points sampled to choose their centres.
MAX_CHILDREN = 64
CENTRE_SAMPLE_SIZE = 256
# Cells per side of a tile. A cell is shuffled once per tile rather than once per cell pair.
TILE_WIDTH = 8

_MEMBER_COLUMNS = ("digest", "id", "copies")
_MEMBER_SCHEMA = "digest string, id long, copies long"
ReportFn = Callable[[pa.Table, np.ndarray, np.ndarray, np.ndarray], Columns]


@in_steps
def near_duplicates(
    vectors: DataFrame, cosine: float = 0.98, cell_size: int = 1024
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row.

    Two rows are linked if they share a ``label`` and the cosine similarity of their ``embedding``
    values, in double precision, is at least ``cosine``. ``component_id`` is the minimum id in the
    row's connected component, and ``kept`` is true if that is the row's own id.

    A row has no links if its id, label or vector is null, or the vector is empty, all zeros, or
    contains a null or non-finite value. Vectors of different lengths never link. Duplicate rows
    link to each other like any exact copies; rows that share an id may have their components
    merged through it. Other columns are ignored. Empty input produces empty output.
    """

    def report(
        members: pa.Table, left: np.ndarray, right: np.ndarray, _: np.ndarray
    ) -> Columns:
        return summarize_tile(members, left, right)

    rows = _with_digests(vectors)
    points = materialize(group_exact_duplicates(rows, "vec_id", "node", "vector"))
    summaries = _run_similarity_join(
        points, cosine, cell_size, TILE_WIDTH, report, TILE_SUMMARY_SCHEMA
    )
    digests = materialize(rows.select("vec_id", "digest"))
    return with_components(digests, "vec_id", points, summaries)


@in_steps
def similar_pairs(
    vectors: DataFrame, cosine: float = 0.98, cell_size: int = 1024
) -> DataFrame:
    """Return ``left_id``, ``right_id`` and ``cosine`` for distinct vectors that ``near_duplicates``
    links. Exact duplicates are represented by their minimum id, and ``left_id`` is the smaller id.
    """

    def report(
        tile: pa.Table, left: np.ndarray, right: np.ndarray, cosines: np.ndarray
    ) -> Columns:
        left_ids, right_ids = np.sort(tile["id"].to_numpy()[[left, right]], axis=0)
        return {"left_id": left_ids, "right_id": right_ids, "cosine": cosines}

    points = materialize(
        group_exact_duplicates(_with_digests(vectors), "vec_id", "node", "vector")
    )
    schema = "left_id long, right_id long, cosine double"
    # A task holds all of a tile's links in memory, so limit each tile to a single cell pair.
    return _run_similarity_join(points, cosine, cell_size, 1, report, schema)


def _with_digests(vectors: DataFrame) -> DataFrame:
    """Add each row's root ``node`` and, for valid rows, a ``digest`` shared by exact duplicates."""
    vector = F.col("embedding")
    is_finite = F.forall(
        vector, lambda value: F.abs(value.cast("double")) < float("inf")
    )
    has_keys = F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    is_valid = has_keys & is_finite & F.exists(vector, lambda value: value != 0)
    digest = F.concat_ws(
        ":", *(F.xxhash64(F.lit(salt), "label", vector) for salt in (1, 2))
    )
    root = F.to_json(F.struct("label", F.size(vector).alias("size"))).alias("node")
    digest_or_null = F.when(is_valid, digest).alias("digest")
    return vectors.select("vec_id", digest_or_null, root, vector.alias("vector"))


def _run_similarity_join(
    points: DataFrame,
    cosine: float,
    cell_size: int,
    tile_width: int,
    report: ReportFn,
    schema: str,
) -> DataFrame:
    if not -1 <= cosine <= 1 or cell_size < 1:
        raise ValueError(
            "a cosine lies between -1 and 1, and a cell holds at least one point"
        )
    reach = cosine_to_distance(cosine)
    n_cells = F.ceil(F.count("*") / cell_size).alias("cells")
    points = points.withColumn("vector", F.col("vector").cast("array<double>"))
    root_bounds = {"centre": F.lit(None).cast("array<double>"), "radius": F.lit(2.0)}
    nodes = materialize(points.groupBy("node").agg(n_cells).withColumns(root_bounds))
    pairs = nodes.select(F.col("node").alias("left"), F.col("node").alias("right"))
    for radius in halving_radii(reach):
        oversized = nodes.filter(F.col("cells") > 1).select("node", "cells")
        if oversized.isEmpty():
            break
        reassigned, children = _split_nodes(
            join_lookup(points, oversized, "node", "inner"), radius, n_cells
        )
        unchanged = join_lookup(points, oversized, "node", "left_anti")
        points = materialize(unchanged).unionByName(reassigned.drop("distance"))
        unsplit = nodes.filter(F.col("cells") == 1).withColumn("parent", F.col("node"))
        nodes = materialize(children.unionByName(unsplit))
        pairs = materialize(_expand_node_pairs(pairs, nodes, reach))

    # Number cells in tree order so that each tile groups cells from nearby subtrees.
    totals = running_totals(
        nodes.select("node", "cells"), ["node"], {"cells": F.col("cells")}
    )
    first_cell = (F.col("running_cells") - F.col("cells")).alias("first_cell")
    leaves = materialize(totals.select("node", "cells", first_cell))
    bucketed = join_lookup(points, leaves, "node", "inner")
    bucketed = bucketed.withColumn(
        "cell", F.col("first_cell") + F.pmod(F.xxhash64("digest"), "cells")
    )
    cell_schema = f"cell long, members array<struct<{_MEMBER_SCHEMA}>>, tree binary"
    trees = map_groups(
        bucketed, ["cell"], partial(_build_cover_tree, reach=reach), cell_schema
    )
    tiles = _assign_cells_to_tiles(pairs, leaves, tile_width).join(
        materialize(trees), "cell"
    )
    tiles = tiles.repartition(get_shuffle_partitions(points.sparkSession), "tile")
    return map_groups(
        tiles, ["tile"], partial(_search_tile, cosine=cosine, report=report), schema
    )


def _to_unit_matrix(table: pa.Table) -> np.ndarray:
    return l2_normalize(
        pc.list_flatten(table["vector"]).to_numpy().reshape(len(table), -1)
    )


def _split_nodes(
    points: DataFrame, radius: float, n_cells: Column
) -> tuple[DataFrame, DataFrame]:
    """Reassign each point to the child with the nearest centre. Return the points and children."""

    def choose_centres(sample: pa.Table) -> Iterator[Columns]:
        vectors = _to_unit_matrix(sample.sort_by("place"))
        node = sample.slice(0, 1).to_pylist()[0]
        assignments = assign_centres(
            distances(vectors, vectors) <= radius, np.zeros(1, np.int64)
        )
        centre_ids = np.unique(assignments)[: min(node["cells"] * 3 // 2, MAX_CHILDREN)]
        yield {
            "node": [node["node"]] * len(centre_ids),
            "cells": [node["cells"]] * len(centre_ids),
            "child": [f"{node['node']}/{centre}" for centre in centre_ids],
            "vector": list(vectors[centre_ids]),
        }

    def reassign_points(partition: pa.Table) -> Iterator[Columns]:
        centres = partition.filter(partition["child"].is_valid()).sort_by("child")
        members = partition.filter(partition["child"].is_null())
        if len(members):
            dists = distances(_to_unit_matrix(members), _to_unit_matrix(centres))
            nearest = centres["child"].take(dists.argmin(axis=1)).combine_chunks()
            cols = {
                name: members[name].combine_chunks()
                for name in (*_MEMBER_COLUMNS, "vector")
            }
            yield cols | {"node": nearest, "distance": dists.min(axis=1)}

    sample = top_k_per_group(
        points, ["node"], [F.xxhash64("digest"), "digest"], CENTRE_SAMPLE_SIZE
    )
    schema = "node string, cells long, child string, vector array<double>"
    centres = materialize(map_groups(sample, ["node"], choose_centres, schema))
    salted = points.withColumn(
        "part", F.pmod(F.xxhash64("digest"), "cells")
    ).unionByName(
        centres.withColumn("part", _explode_range("cells")), allowMissingColumns=True
    )
    schema = f"{_MEMBER_SCHEMA}, node string, vector array<double>, distance double"
    reassigned = materialize(
        map_groups(salted, ["node", "part"], reassign_points, schema)
    )
    node_stats = reassigned.groupBy("node").agg(
        n_cells, F.max("distance").alias("radius")
    )
    return reassigned, node_stats.join(
        centres.drop("cells").toDF("parent", "node", "centre"), "node"
    )


def _explode_range(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))


def _expand_node_pairs(pairs: DataFrame, nodes: DataFrame, reach: float) -> DataFrame:
    """Expand node pairs into child pairs, pruning those too far apart to contain a match."""

    def select_children(side: str, alias: str) -> DataFrame:
        bounds = F.struct("node", "centre", "radius").alias(alias)
        return nodes.select(F.col("parent").alias(side), bounds)

    expanded = pairs.join(select_children("left", "a"), "left").join(
        select_children("right", "b"), "right"
    )
    squared_diffs = F.zip_with("a.centre", "b.centre", lambda x, y: (x - y) * (x - y))
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    is_canonical = (F.col("left") != F.col("right")) | (
        F.col("a.node") < F.col("b.node")
    )
    in_range = is_canonical & (
        distance <= reach + F.col("a.radius") + F.col("b.radius")
    )
    candidates = expanded.filter((F.col("a.node") == F.col("b.node")) | in_range)
    return candidates.select(
        F.col("a.node").alias("left"), F.col("b.node").alias("right")
    )


def _assign_cells_to_tiles(
    pairs: DataFrame, leaves: DataFrame, width: int
) -> DataFrame:
    """Return one row per ``tile`` and ``cell``, with up to ``width`` ``partners`` to search."""
    for side in ("left", "right"):
        pairs = join_lookup(
            pairs, leaves.withColumnRenamed("node", side), side, "inner"
        )
        pairs = pairs.withColumn("place", _explode_range("cells"))
        pairs = pairs.withColumn(f"{side}_cell", F.col("first_cell") + F.col("place"))
        pairs = pairs.drop("cells", "first_cell", "place")
    cells = F.col("left_cell"), F.col("right_cell")
    is_canonical = (F.col("left") != F.col("right")) | (cells[0] <= cells[1])
    ordered = pairs.filter(is_canonical).select(
        F.least(*cells).alias("low"), F.greatest(*cells).alias("high")
    )
    tile_cells = ordered.selectExpr(
        f"concat(low div {width}, ':', high div {width}) AS tile",
        "stack(2, low, high, high, NULL) AS (cell, partner)",
    )
    return tile_cells.groupBy("tile", "cell").agg(
        F.collect_list("partner").alias("partners")
    )


def _build_cover_tree(cell: pa.Table, reach: float) -> Iterator[Columns]:
    cell = cell.sort_by("digest")
    yield {
        "cell": cell["cell"][:1].to_pylist(),
        "members": [cell.select(_MEMBER_COLUMNS).to_pylist()],
        "tree": [pickle.dumps(CoverTree(_to_unit_matrix(cell), reach))],
    }


def _search_tile(tile: pa.Table, cosine: float, report: ReportFn) -> Iterator[Columns]:
    cells = tile["cell"].to_pylist()
    trees = {
        cell: pickle.loads(tree.as_buffer()) for cell, tree in zip(cells, tile["tree"])
    }
    members = {
        cell: cell_members.values for cell, cell_members in zip(cells, tile["members"])
    }
    for cell, partners in zip(cells, tile["partners"].to_pylist()):
        for partner in partners:
            left, right, cosines = trees[cell].pairs_with(trees[partner], cosine)
            if partner != cell:
                right = right + len(members[cell])
            if (is_canonical := left < right).any():
                pair_members = pa.concat_arrays([members[cell], members[partner]])
                matches = left[is_canonical], right[is_canonical], cosines[is_canonical]
                yield report(pa.Table.from_struct_array(pair_members), *matches)
