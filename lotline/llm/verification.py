"""Verify candidate buckets by weighted Jaccard similarity without enumerating all pairs.

A *vector* is a row ``node, shingles, weights, shared, total, buckets``. ``shingles`` holds those it may share with
other vectors, packed in ascending order. ``shared`` is their combined weight, and ``total`` that of all its shingles.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.llm import arrays
from lotline.llm.frames import with_components
from lotline.operators.graphs import connected_components
from lotline.operators.joins import lookup_join
from lotline.workspace import materialize_as_parquet

# Approximate bytes of shingles per part. Each tile holds two parts.
PART_BYTES = 2 << 20


def link_buckets(
    vectors: DataFrame, threshold: float, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Return ``node, component`` for linked vectors, connecting all pairs that share a bucket and meet the threshold.

    Bucket members are first compared with the bucket's leader, the text with the lowest ratio of unique to shared
    weight. This resolves a group of duplicates in linear time. If a leader's followers still span several components,
    those outside the largest one are compared with the rest, tile by tile.
    """
    followers = materialize_as_parquet(
        _compare_to_leaders(vectors, threshold), "followers"
    )
    leader_edges = followers.filter(F.col("to_leader") >= threshold).selectExpr(
        "node AS a", "leader AS b"
    )
    components = materialize_as_parquet(
        connected_components(leader_edges), "components"
    )
    follower_components = materialize_as_parquet(
        with_components(followers, components), "placed"
    )
    tiles = _assign_tiles(
        follower_components, vectors.drop("buckets"), part_bytes
    ).groupBy("leader", "left", "right")
    tile_edges = materialize_as_parquet(
        tiles.applyInArrow(
            lambda tile: _link_within_tile(tile, threshold), "a binary, b binary"
        ),
        "links",
    )
    return (
        components
        if tile_edges.isEmpty()
        else connected_components(tile_edges.union(components))
    )


def _compare_to_leaders(vectors: DataFrame, threshold: float) -> DataFrame:
    """Return ``node, leader, to_leader, size`` for members that could match any vector in that leader's bucket."""

    @F.arrow_udf("double")
    def weighted_overlap(left: pa.Array, right: pa.Array) -> pa.Array:
        overlaps = []
        for pair in zip(left, right):
            shingles = [
                np.frombuffer(vector["shingles"].as_buffer(), np.uint64)
                for vector in pair
            ]
            weights = [np.frombuffer(vector["weights"].as_buffer()) for vector in pair]
            indices = np.searchsorted(shingles[1][:-1], shingles[0])
            overlaps.append(
                np.minimum(weights[0], weights[1][indices])[
                    shingles[0] == shingles[1][indices]
                ].sum()
            )
        return pa.array(overlaps, pa.float64())

    members = vectors.selectExpr(
        "node", "total / shared - 1 AS own", "explode(buckets) AS bucket"
    )
    bucket_stats = members.groupBy("bucket").agg(
        F.min(F.struct("own", "node")).alias("first"), F.count("*").alias("n")
    )
    leaders = bucket_stats.filter("n > 1").selectExpr(
        "bucket", "first.node AS leader", "first.own AS least_own"
    )
    can_meet_threshold = threshold * (1 + F.col("own") + F.col("least_own")) <= 1
    followers = lookup_join(members, leaders, ["bucket"], "inner").filter(
        F.expr("node != leader") & can_meet_threshold
    )
    pairs = followers.select("node", "leader").distinct()
    for join_key in ("node", "leader"):
        lookup = vectors.selectExpr(
            f"node AS {join_key}", f"struct(shingles, weights, total) AS of_{join_key}"
        )
        pairs = lookup_join(pairs, lookup, [join_key], "inner")
    return pairs.withColumn(
        "overlap", weighted_overlap("of_node", "of_leader")
    ).selectExpr(
        "node",
        "leader",
        "overlap / (of_node.total + of_leader.total - overlap) AS to_leader",
        "length(of_node.shingles) AS size",
    )


def _assign_tiles(
    followers: DataFrame, vectors: DataFrame, part_bytes: int
) -> DataFrame:
    """Split each leader's followers into parts, main component last; pair each non-main part with all later parts."""
    component_sizes = followers.groupBy("leader", "component").agg(
        F.sum("size").alias("size")
    )
    totals = component_sizes.groupBy("leader").agg(
        F.expr("max((size, component)) AS main"), F.sum("size").alias("size")
    )
    part_counts = totals.filter("size > main.size").selectExpr(
        "leader",
        "main.component AS main",
        f"ceil((size - main.size) / {part_bytes}) AS outer_parts",
        f"ceil(main.size / {part_bytes}) AS main_parts",
    )
    members = lookup_join(
        lookup_join(followers, part_counts, ["leader"], "inner"),
        vectors,
        ["node"],
        "inner",
    )
    node_hash = "xxhash64(node)"
    replicated = members.selectExpr(
        "*",
        f"if(component = main, outer_parts + pmod({node_hash}, main_parts), pmod({node_hash}, outer_parts)) AS part",
        "explode(sequence(0, outer_parts + if(component = main, 0, main_parts) - 1)) AS other",
    )
    output_columns = ["leader", "part", "component", "to_leader", *vectors.columns]
    return replicated.selectExpr(
        *output_columns, "least(part, other) AS left", "greatest(part, other) AS right"
    )


def _link_within_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return edges ``a, b`` between components that are connected by matches within the tile.

    A pair is skipped if it is already connected, or is pruned by its weight bounds or the triangle inequality.
    """
    components = tile["component"].combine_chunks().dictionary_encode()
    roots = np.arange(len(components.dictionary))
    component_ids = components.indices.to_numpy()
    part, shared, total, to_leader = (
        tile[name].to_numpy() for name in ("part", "shared", "total", "to_leader")
    )
    offsets, shingles = arrays.unpack_binary(tile["shingles"], np.uint64)
    vocabulary = pa.array(shingles).dictionary_encode()
    shingle_ids = arrays.to_list_array(offsets, vocabulary.indices)
    weights = arrays.to_list_array(*arrays.unpack_binary(tile["weights"], np.float64))
    pending = part == tile["right"][0].as_py()
    dense_weights = np.zeros(len(vocabulary.dictionary))
    for row in np.flatnonzero(part == tile["left"][0].as_py()):
        pending[row] = False
        min_overlap = threshold / (1 + threshold) * (total + total[row])
        can_match = (np.minimum(shared, shared[row]) >= min_overlap) & (
            np.abs(to_leader - to_leader[row]) <= 1 - threshold
        )
        candidates = np.flatnonzero(
            pending & can_match & (roots[component_ids] != roots[component_ids[row]])
        )
        if len(candidates):
            row_shingles = shingle_ids[row].values.to_numpy()
            candidate_shingles = shingle_ids.take(candidates)
            dense_weights[row_shingles] = weights[row].values.to_numpy()
            overlap_weights = np.minimum(
                dense_weights[candidate_shingles.values.to_numpy()],
                weights.take(candidates).values.to_numpy(),
            )
            matches = candidates[
                np.add.reduceat(
                    overlap_weights, candidate_shingles.offsets.to_numpy()[:-1]
                )
                >= min_overlap[candidates]
            ]
            roots[np.isin(roots, roots[component_ids[matches]])] = roots[
                component_ids[row]
            ]
            dense_weights[row_shingles] = 0
    merged = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.table(
        {
            "a": components.dictionary.take(merged),
            "b": components.dictionary.take(roots[merged]),
        }
    )
