"""Near-duplicate detection for embeddings, using an exact similarity join over subspaces.

Unit vectors with cosine similarity of at least ``t`` have a squared distance of at most ``2 - 2t``. After a random
rotation, the coordinates are split into low-dimensional blocks, and this distance bound is divided among the blocks
in proportion to their size. By the pigeonhole principle, a matching pair is within the bound of at least one block,
so running a range join on every block finds all matches.

Each range join is partitioned by a k-d tree. A vector is assigned to one home cell and replicated to the
higher-numbered cells within range; oversized cells are split into tiles. A candidate pair is verified only in the
first block whose bound it satisfies, by the task that finds it. Tasks return degree counts and spanning edges, so a
dense cluster is never expanded into one row per pair.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.llm import arrays
from lotline.llm.frames import digest, with_cluster_ids, with_components
from lotline.operators.graphs import connected_components, merge_labels
from lotline.operators.joins import lookup_join
from lotline.workspace import materialize_as_parquet

# Rotated coordinates are quantized to multiples of 1 / QUANTIZATION_SCALE, and distance bounds are widened to match.
# Squared distances are then integers that float32 represents exactly, so all tasks compute the same values.
QUANTIZATION_SCALE = 1024

# Batch sizes: ROUTED_ROWS vectors per tree traversal, and LEAF_ROWS x PROBE_ROWS vectors per pairwise comparison.
ROUTED_ROWS = 512
LEAF_ROWS = 256
PROBE_ROWS = 4096


@dataclass(frozen=True)
class SimilarityJoinConfig:
    """The cosine similarity threshold, plus tuning parameters that affect performance but not results.

    A tile holds about ``tile_values`` vector elements on each side of the join, and the k-d trees are fitted to a
    sample of at most ``sample_values`` elements.
    """

    threshold: float = 0.95
    block_dimensions: int = 8
    tile_values: int = 1 << 20
    sample_values: int = 1 << 22
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.block_dimensions, self.tile_values, self.sample_values) < 1
        ):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and the sizes positive"
            )

    def blocks(self, dimensions: int) -> list[tuple[slice, int]]:
        """Return each block's coordinate slice and maximum squared distance, in quantized units."""
        offsets = [*range(0, dimensions, self.block_dimensions), dimensions]
        bound_per_axis = (
            QUANTIZATION_SCALE * math.sqrt((2 - 2 * self.threshold) / dimensions) + 1
        ) ** 2
        return [
            (slice(start, end), math.ceil(bound_per_axis * (end - start)))
            for start, end in zip(offsets, offsets[1:])
        ]


@dataclass(frozen=True)
class Tree:
    """A complete k-d tree rooted at node 1. Node ``n`` has children ``2n`` (below its split value) and ``2n + 1``."""

    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, min_cells: float) -> "Tree":
        """Split the points at the median of the highest-variance axis until there are at least ``min_cells`` cells."""
        n_cells = 1 << math.ceil(math.log2(max(min_cells, 1)))
        axes = np.zeros(n_cells, int)
        split_values = np.zeros(n_cells, np.float32)
        node_points = {1: points}
        for node in range(1, n_cells):
            subset = node_points.pop(node)
            if len(subset):
                axes[node] = subset.var(axis=0).argmax()
                split_values[node] = np.ceil(np.median(subset[:, axes[node]]))
            is_right = subset[:, axes[node]] >= split_values[node]
            node_points[2 * node], node_points[2 * node + 1] = (
                subset[~is_right],
                subset[is_right],
            )
        return cls(axes, split_values)

    def reach(
        self, points: np.ndarray, max_sq_dist: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of point indices and the cells within ``max_sq_dist`` of those points.

        The first ``len(points)`` entries give each point's home cell, in input order.
        """
        rows = np.arange(len(points))
        nodes = np.ones(len(points), int)
        axis_sq_dists = np.zeros(points.shape, np.float32)
        for _ in range(len(self.axes).bit_length() - 1):
            axes = self.axes[nodes]
            split_deltas = points[rows, axes] - self.cuts[nodes]
            nodes = 2 * nodes + (split_deltas >= 0)
            sibling_sq_dists = axis_sq_dists.copy()
            sibling_sq_dists[np.arange(len(rows)), axes] = split_deltas**2
            in_range = sibling_sq_dists.sum(axis=1) <= max_sq_dist
            rows = np.concatenate([rows, rows[in_range]])
            nodes = np.concatenate([nodes, nodes[in_range] ^ 1])
            axis_sq_dists = np.concatenate([axis_sq_dists, sibling_sq_dists[in_range]])
        return rows, nodes


def find_duplicate_components(
    df: DataFrame,
    config: SimilarityJoinConfig = SimilarityJoinConfig(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicate vectors and return ``vec_id, n_links, component_id, kept`` for every row.

    Two rows are linked if their cosine similarity, in double precision, is at least the threshold. ``component_id``
    is the smallest id in the connected component, and the row with that id is marked as kept.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked. Neither are
    vectors of different dimensions. Identical valid vectors are always linked, including duplicate rows, each of
    which gets its own output row. ``component_id`` is null only if the component has no non-null id. Empty input
    produces an empty result, and other columns are ignored.
    """
    vectors_df = df.select(
        F.col(id_column).alias("id"), F.col(vector_column).alias("vector")
    )
    is_valid = F.expr(
        "forall(vector, x -> abs(double(x)) < double('inf')) AND exists(vector, x -> x != 0)"
    )
    members_df = materialize_as_parquet(
        vectors_df.withColumn(
            "node", F.when(is_valid, digest(F.col("vector").cast("string")))
        ),
        "members",
    )
    distinct_df = (
        members_df.filter("node IS NOT NULL")
        .groupBy("node", "vector")
        .agg(F.count("*").alias("copies"))
    )
    points_df = materialize_as_parquet(
        _rotate_and_quantize(distinct_df, config.seed), "points"
    )

    by_tile = _assign_tiles(points_df, config).groupBy(
        "dimensions", "block", "cell", "home_part", "probe_part"
    )
    links_df = materialize_as_parquet(
        by_tile.applyInArrow(
            lambda tile: _link_within_tile(tile, config),
            "node binary, root binary, n long",
        ),
        "links",
    )
    duplicate_counts_df = points_df.selectExpr("node", "copies - 1 AS n")
    degrees_df = (
        links_df.select("node", "n")
        .union(duplicate_counts_df)
        .groupBy("node")
        .agg(F.sum("n").alias("n_links"))
    )
    components_df = connected_components(links_df.selectExpr("node AS a", "root AS b"))
    clustered_df = with_cluster_ids(
        with_components(members_df.drop("vector"), components_df)
    )
    return lookup_join(clustered_df, degrees_df, ["node"]).selectExpr(
        "id AS vec_id",
        "coalesce(n_links, 0) AS n_links",
        "class_id AS component_id",
        "id <=> class_id AS kept",
    )


def _rotate_and_quantize(vectors_df: DataFrame, seed: int) -> DataFrame:
    """Add ``dimensions`` and ``point``, the normalized, randomly rotated and quantized vector."""

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotation = np.empty((0, 0))
        for dimensions, batch in _split_by_dimensions(batches):
            if len(rotation) != dimensions:
                rotation = np.linalg.qr(
                    np.random.default_rng(seed).normal(size=(dimensions, dimensions))
                )[0]
            scaled, norms = _rescale_with_norms(_to_matrix(batch["vector"]))
            points = np.rint(
                QUANTIZATION_SCALE * (scaled / norms[:, None]) @ rotation
            ).astype(np.int16)
            yield batch.append_column(
                "point",
                arrays.to_list_array(
                    np.arange(len(points) + 1) * dimensions, points.ravel()
                ),
            )

    sized_df = vectors_df.withColumn("dimensions", F.size("vector"))
    return sized_df.mapInArrow(
        rotate, sized_df.withColumn("point", F.lit(None).cast("array<short>")).schema
    )


def _fit_trees(
    points_df: DataFrame, config: SimilarityJoinConfig
) -> dict[tuple[int, int], Tree]:
    """Fit a k-d tree per dimensionality and block. Requiring eight sampled points per cell bounds the tree size."""
    n_points, max_dimensions = points_df.agg(F.count("*"), F.max("dimensions")).first()
    sample_size = max(config.sample_values // (max_dimensions or 1), 1)
    sampled_df = points_df.filter(
        F.pmod(F.xxhash64("node"), F.lit(n_points or 1)) < sample_size
    )
    sample = (
        sampled_df.orderBy("node")
        .limit(sample_size)
        .select("dimensions", "point")
        .toArrow()
        .combine_chunks()
    )
    trees = {}
    for dimensions, batch in _split_by_dimensions(sample.to_batches()):
        min_cells = min(
            n_points * len(batch) / len(sample) * dimensions / config.tile_values,
            len(batch) / 8,
        )
        for block, (axes, _) in enumerate(config.blocks(dimensions)):
            trees[dimensions, block] = Tree.fit(
                _to_matrix(batch["point"])[:, axes], min_cells
            )
    return trees


def _assign_tiles(points_df: DataFrame, config: SimilarityJoinConfig) -> DataFrame:
    """Replicate each point to every tile where it is on the build (home) side, the probe side, or both."""
    trees = _fit_trees(points_df, config)

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(start, ROUTED_ROWS)
            for batch in batches
            for start in range(0, len(batch), ROUTED_ROWS)
        )
        for dimensions, batch in _split_by_dimensions(slices):
            for block, (axes, max_sq_dist) in enumerate(config.blocks(dimensions)):
                projected = _to_matrix(batch["point"])[:, axes]
                rows, cells = (
                    trees.get((dimensions, block)) or Tree.fit(projected, 1)
                ).reach(projected, max_sq_dist)
                output_indices = np.flatnonzero(cells >= cells[rows])
                for chunk in np.array_split(
                    output_indices, math.ceil(len(output_indices) / PROBE_ROWS)
                ):
                    cell_columns = [
                        np.full(len(chunk), block),
                        cells[chunk],
                        chunk < len(batch),
                    ]
                    names = [*batch.schema.names, "block", "cell", "at_home"]
                    yield pa.record_batch(
                        [*batch.take(rows[chunk]).columns, *cell_columns], names=names
                    )

    def assign_cells(df: DataFrame) -> DataFrame:
        return df.mapInArrow(
            route_batches,
            df.selectExpr("*", "0L AS block", "0L AS cell", "true AS at_home").schema,
        )

    cell_keys = ["dimensions", "block", "cell"]
    partition_counts_df = (
        assign_cells(points_df.select("dimensions", "point"))
        .groupBy(*cell_keys)
        .agg(
            F.expr(
                f"ceil(count_if(at_home) * dimensions / {config.tile_values}) AS home_parts"
            ),
            F.expr(
                f"ceil(count(*) * dimensions / {2 * config.tile_values}) AS probe_parts"
            ),
        )
    )
    routed_df = lookup_join(
        assign_cells(points_df),
        materialize_as_parquet(partition_counts_df, "cells"),
        cell_keys,
        "inner",
    ).filter("home_parts > 0")
    salted_df = routed_df.selectExpr(
        "*",
        "pmod(xxhash64(node), home_parts) AS home",
        "pmod(hash(node), probe_parts) AS probe",
    )
    probe_tiles_sql = "transform(sequence(0, home_parts - 1), part -> struct(part AS home_part, probe AS probe_part))"
    build_tiles_sql = "transform(sequence(0, probe_parts - 1), part -> struct(home AS home_part, part AS probe_part))"
    tiles_sql = f"inline(array_union({probe_tiles_sql}, if(at_home, {build_tiles_sql}, array())))"
    side_flags = {
        "at_home": F.expr("at_home AND home = home_part"),
        "probes": F.expr("probe = probe_part"),
    }
    tiled_df = salted_df.selectExpr(
        "*", "NOT at_home AS visits", tiles_sql
    ).withColumns(side_flags)
    return tiled_df.drop("home", "probe", "home_parts", "probe_parts")


def _link_within_tile(tile: pa.Table, config: SimilarityJoinConfig) -> pa.Table:
    """Return ``node, root, n`` for each linked vector in a tile: its local component root and linked row count."""
    tile = tile.sort_by("node")
    *prior_blocks, (axes, max_sq_dist) = config.blocks(tile["dimensions"][0].as_py())[
        : tile["block"][0].as_py() + 1
    ]
    points = _to_matrix(tile["point"]).astype(np.float32)
    vectors = _to_matrix(tile["vector"])
    copy_counts = tile["copies"].to_numpy()
    from_other_cell = tile["visits"].to_numpy()
    roots = np.arange(len(tile))
    degrees = np.zeros(len(tile), np.int64)
    join_sides = np.flatnonzero(tile["at_home"]), np.flatnonzero(tile["probes"])
    for build_rows, probe_rows, matches in _range_join(
        points[:, axes], *join_sides, max_sq_dist
    ):
        matches &= (build_rows[:, None] < probe_rows) | from_other_cell[probe_rows]
        for prior_axes, prior_max_sq_dist in prior_blocks:
            if matches.any():
                matches &= ~_within_squared_distance(
                    points[build_rows, prior_axes],
                    points[probe_rows, prior_axes],
                    prior_max_sq_dist,
                )
        if matches.any():
            (left, left_norms), (right, right_norms) = _rescale_with_norms(
                vectors[build_rows]
            ), _rescale_with_norms(vectors[probe_rows])
            matches &= (
                left @ right.T / np.outer(left_norms, right_norms) >= config.threshold
            )
            degrees[build_rows] += matches @ copy_counts[probe_rows]
            degrees[probe_rows] += copy_counts[build_rows] @ matches
            rows, columns = np.nonzero(matches)
            roots = merge_labels(roots, build_rows[rows], probe_rows[columns])
    linked_rows = np.flatnonzero(degrees)
    return pa.table(
        {
            "node": tile["node"].take(linked_rows),
            "root": tile["node"].take(roots[linked_rows]),
            "n": degrees[linked_rows],
        }
    )


def _range_join(
    points: np.ndarray, build_rows: np.ndarray, probe_rows: np.ndarray, max_sq_dist: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (build indices, probe indices, match mask) that cover every pair within ``max_sq_dist``."""
    if not (len(build_rows) and len(probe_rows)):
        return
    tree = Tree.fit(points[build_rows], len(build_rows) / LEAF_ROWS)
    (_, build_leaves), (probe_positions, probe_leaves) = tree.reach(
        points[build_rows], -1
    ), tree.reach(points[probe_rows], max_sq_dist)
    for leaf in np.unique(build_leaves):
        leaf_build_rows = build_rows[build_leaves == leaf]
        leaf_probe_rows = probe_rows[probe_positions[probe_leaves == leaf]]
        for left in np.split(
            leaf_build_rows, range(LEAF_ROWS, len(leaf_build_rows), LEAF_ROWS)
        ):
            for right in np.split(
                leaf_probe_rows, range(PROBE_ROWS, len(leaf_probe_rows), PROBE_ROWS)
            ):
                in_range = _within_squared_distance(
                    points[left], points[right], max_sq_dist
                )
                if (left_mask := in_range.any(axis=1)).any():
                    right_mask = in_range[left_mask].any(axis=0)
                    yield left[left_mask], right[right_mask], in_range[left_mask][
                        :, right_mask
                    ]


def _within_squared_distance(
    left: np.ndarray, right: np.ndarray, max_sq_dist: int
) -> np.ndarray:
    return (-2 * left) @ right.T + (right**2).sum(axis=1) <= max_sq_dist - (
        left**2
    ).sum(axis=1, keepdims=True)


def _rescale_with_norms(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return rescaled float64 vectors and their L2 norms. Scaling by a power of two keeps squares from overflowing."""
    vectors = vectors.astype(float)
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled, np.linalg.norm(scaled, axis=1)


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(list_array)).reshape(len(list_array), -1)


def _split_by_dimensions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for dimensions in batch["dimensions"].unique():
            yield dimensions.as_py(), batch.filter(
                pc.equal(batch["dimensions"], dimensions)
            )
