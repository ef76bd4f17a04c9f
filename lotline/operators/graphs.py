"""Graph operators: connected components, chain roots and nearest sources.

Each alternates two steps until convergence. Spark joins and aggregations propagate results across the
whole graph; in between, every task runs the algorithm locally on a bounded chunk of rows, which saves
most of the iterations. Results never depend on how rows are assigned to chunks. Every iteration ends
in a reliable checkpoint.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotline.operators.joins import lookup_join
from lotline.parallel import get_shuffle_partitions
from lotline.workspace import materialize

# Maximum number of rows a task holds in memory at a time.
CHUNK_ROWS = 1_000_000


def connected_components(edges: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Return ``node, component`` for every node of the undirected ``edges(a, b)`` that has a neighbor.

    A component's ID is its smallest node. Uses the alternating star contraction of Kiveris et al.
    (2014), which never grows the edge set, with a per-chunk union-find between iterations. The edges of
    a high-degree node are only ever aggregated or split across tasks, and a component that has
    converged to a star is excluded from the remaining iterations.
    """
    links = edges.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")
    )
    converged = []
    while True:
        # The first iteration contracts the edges in their existing order, before any shuffle.
        links = materialize(
            _map_chunks(
                links,
                ["node", "parent"] if converged else [],
                _link_to_smallest,
                chunk_rows,
            )
        )
        unconverged = materialize(_find_unconverged_parents(links))
        if unconverged.isEmpty():
            break
        converged.append(lookup_join(links, unconverged, ["parent"], "left_anti"))
        links = _small_star(
            _large_star(lookup_join(links, unconverged, ["parent"], "left_semi"))
        )
    stars = reduce(DataFrame.union, converged, links)
    return stars.union(
        stars.select("parent").distinct().select("parent", "parent")
    ).toDF("node", "component")


def find_chain_roots(
    df: DataFrame,
    node_col: str,
    parent_col: str,
    sort_cols: Sequence[str],
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Add ``root`` and ``depth`` by following the links in ``parent_col``, which must be acyclic.

    Uses pointer jumping, so each iteration doubles the distance covered. Sorting by ``sort_cols`` should
    place linked rows close together.
    """
    has_parent = F.col(parent_col).isNotNull()
    initial = df.withColumns(
        {
            "root": F.coalesce(parent_col, node_col),
            "depth": has_parent.cast("long"),
            "_settled": ~has_parent,
        }
    )
    state = materialize(
        _map_chunks(
            initial,
            sort_cols,
            lambda chunk: _jump_pointers_in_chunk(chunk, node_col),
            chunk_rows,
        )
    )
    while not (unresolved := state.filter("NOT _settled")).isEmpty():
        pointers = state.select(
            F.col(node_col).alias("root"),
            F.struct("root", "depth", "_settled").alias("_next"),
        )
        advanced = lookup_join(unresolved, pointers, ["root"], "inner").withColumns(
            {
                "root": F.col("_next.root"),
                "depth": F.col("depth") + F.col("_next.depth"),
                "_settled": F.col("_next._settled"),
            }
        )
        state = materialize(
            state.filter("_settled").unionByName(advanced.drop("_next"))
        )
    return state.drop("_settled")


def find_nearest_sources(
    memberships: DataFrame, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Return ``node, hops, source`` for every non-source node that can reach a source.

    In ``memberships(node, link, is_source)``, all nodes that share a link are one hop apart, so a link with
    many nodes is never expanded into pairs. Distance ties are broken by the smallest source.

    Rows are chunked once, by ``place`` if that column exists and otherwise by node. Each iteration takes only
    the links whose label has just improved, and searches only the chunks that contain one of them.
    """
    memberships = materialize(memberships)
    label = F.struct("hops", "source")
    sort_cols = ["place", "node"] if "place" in memberships.columns else ["node"]
    partitioned = _repartition_by_range(
        memberships.filter("NOT is_source"), sort_cols, chunk_rows
    )
    chunked = materialize(
        partitioned.selectExpr(
            "node", "link", f"monotonically_increasing_id() DIV {chunk_rows} AS chunk"
        )
    )
    members = materialize(
        chunked.withColumn("chunk", F.min("chunk").over(Window.partitionBy("node")))
    )
    link_chunks = members.select("link", "chunk").distinct()
    seeds = (
        memberships.filter("is_source")
        .groupBy("link")
        .agg(F.min("node").alias("source"))
    )
    candidates = lookup_join(link_chunks, seeds, ["link"], "inner").selectExpr(
        "link", "chunk", "0L AS hops", "source"
    )
    boundary_links = materialize(
        lookup_join(
            link_chunks,
            link_chunks.groupBy("link").count().filter("count > 1"),
            ["link"],
            "left_semi",
        )
    )

    # Each row in ``results`` labels either a node or a link. A link takes the label of its nearest node in that chunk.
    schema = members.selectExpr(
        "chunk", "node", "link", "0L AS hops", "node AS source"
    ).schema.toNullable()
    results = []
    propagated = candidates.select("link", label.alias("sent")).limit(0)
    while True:
        active_chunks = lookup_join(
            members, candidates.select("chunk").distinct(), ["chunk"], "left_semi"
        ).groupBy("chunk")
        chunk_candidates = candidates.toDF(*candidates.columns).groupBy("chunk")
        results.append(
            materialize(
                active_chunks.cogroup(chunk_candidates).applyInArrow(
                    _breadth_first_search, schema
                )
            )
        )
        reached = results[-1].join(boundary_links, ["link", "chunk"], "left_semi")
        outgoing = reached.groupBy("link").agg(F.min(label).alias("best"))
        frontier = materialize(
            outgoing.join(propagated, "link", "left")
            .filter("sent IS NULL OR best < sent")
            .drop("sent")
        )
        if frontier.isEmpty():
            break
        propagated = materialize(
            propagated.union(frontier).groupBy("link").agg(F.min("sent").alias("sent"))
        )
        candidates = lookup_join(boundary_links, frontier, ["link"], "inner").select(
            "link", "chunk", "best.*"
        )
    node_labels = reduce(DataFrame.union, results).filter("node IS NOT NULL")
    return (
        node_labels.groupBy("node")
        .agg(F.min(label).alias("best"))
        .select("node", "best.*")
    )


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge ``left`` and ``right`` with an in-memory union-find, and return each node's smallest connected node."""
    left, right = labels[left], labels[right]
    while not np.array_equal(left, right):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
        left, right = labels[left], labels[right]
    return labels


def _large_star(links: DataFrame) -> DataFrame:
    """Repoint each link from its parent to that parent's own smallest parent."""
    grandparents = links.groupBy(F.col("node").alias("parent")).agg(
        F.min("parent").alias("grandparent")
    )
    joined = lookup_join(links, grandparents, ["parent"])
    return joined.select("node", F.coalesce("grandparent", "parent").alias("parent"))


def _small_star(links: DataFrame) -> DataFrame:
    """Keep each node's smallest parent, and link its other parents to that one."""
    min_parents = links.groupBy("node").agg(F.min("parent").alias("smallest"))
    joined = lookup_join(links, min_parents, ["node"], "inner")
    return joined.selectExpr(
        "if(parent = smallest, node, parent) AS node", "smallest AS parent"
    ).distinct()


def _find_unconverged_parents(links: DataFrame) -> DataFrame:
    """Return the parents that have a parent themselves, or a child that appears in another link."""
    endpoints = links.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "node")
    )
    unconverged = (
        endpoints.groupBy("node")
        .agg(F.expr("max(is_child) = 1 AND count(*) > 1 AS tangled"))
        .filter("tangled")
    )
    unconverged_links = lookup_join(links, unconverged, ["node"], "left_semi")
    return unconverged_links.select(
        F.explode(F.array("parent", "node")).alias("parent")
    ).distinct()


def _repartition_by_range(
    df: DataFrame, sort_cols: Sequence[str], chunk_rows: int
) -> DataFrame:
    """Partition into about one chunk per task, sorted by ``sort_cols`` if given.

    Smaller partitions would resolve less of the graph locally.
    """
    df = materialize(df)
    n_tasks = min(
        max(math.ceil(df.count() / chunk_rows), 1),
        get_shuffle_partitions(df.sparkSession),
    )
    return (
        df.repartitionByRange(n_tasks, *sort_cols).sortWithinPartitions(*sort_cols)
        if sort_cols
        else df.coalesce(n_tasks)
    )


def _map_chunks(
    df: DataFrame,
    sort_cols: Sequence[str],
    transform: Callable[[pa.Table], pa.Table],
    chunk_rows: int,
) -> DataFrame:
    """Apply ``transform`` to chunks of at most ``chunk_rows`` consecutive rows, ordered by ``sort_cols``."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in batches:
            batch_table = pa.Table.from_batches([batch])
            buffer = (
                batch_table
                if buffer is None
                else pa.concat_tables([buffer, batch_table])
            )
            while buffer.num_rows >= chunk_rows:
                yield from transform(buffer.slice(0, chunk_rows)).to_batches()
                buffer = buffer.slice(chunk_rows)
        if buffer is not None and buffer.num_rows:
            yield from transform(buffer).to_batches()

    return _repartition_by_range(df, sort_cols, chunk_rows).mapInArrow(
        process_partition, df.schema
    )


def _link_to_smallest(links: pa.Table) -> pa.Table:
    """Replace a chunk's links with one link from each node to the smallest node reachable within the chunk."""
    nodes = (
        pa.chunked_array(links["node"].chunks + links["parent"].chunks).unique().sort()
    )
    left, right = (
        pc.index_in(links[name], value_set=nodes).to_numpy()
        for name in ("node", "parent")
    )
    labels = merge_labels(np.arange(len(nodes)), left, right)
    non_roots = np.flatnonzero(labels != np.arange(len(nodes)))
    return pa.table(
        [nodes.take(non_roots), nodes.take(labels[non_roots])], schema=links.schema
    )


def _jump_pointers_in_chunk(chunk: pa.Table, node_col: str) -> pa.Table:
    """Advance each row's ``root`` pointer while it references a row in the same chunk."""
    row_idx = np.arange(chunk.num_rows)
    target_idx = (
        pc.index_in(chunk["root"], value_set=chunk[node_col]).fill_null(-1).to_numpy()
    )
    pointers = np.where(target_idx < 0, row_idx, target_idx)
    depth = chunk["depth"].to_numpy()
    distance = np.where(pointers == row_idx, 0, depth)
    while not np.array_equal(pointers[pointers], pointers):
        distance = distance + distance[pointers]
        pointers = pointers[pointers]
    updated_cols = {
        "root": chunk["root"].take(pointers),
        "depth": pa.array(distance + depth[pointers]),
        "_settled": chunk["_settled"].take(pointers),
    }
    return pa.table(
        [updated_cols.get(name, chunk[name]) for name in chunk.column_names],
        schema=chunk.schema,
    )


def _breadth_first_search(members: pa.Table, offers: pa.Table) -> pa.Table:
    """Search a chunk breadth-first from the links in ``offers``. A label encodes hops and source in one integer."""
    nodes, links = (
        members[name].combine_chunks().dictionary_encode() for name in ("node", "link")
    )
    sources = offers["source"].unique().sort()
    unreached = np.iinfo(np.int64).max
    node_labels, link_labels = (
        np.full(len(encoded.dictionary), unreached) for encoded in (nodes, links)
    )
    frontier = pc.index_in(offers["link"], value_set=links.dictionary).to_numpy()
    source_idx = pc.index_in(offers["source"], value_set=sources).to_numpy()
    link_labels[frontier] = offers["hops"].to_numpy() * len(sources) + source_idx
    nodes_by_link = _build_adjacency_lists(links.indices, nodes.indices)
    links_by_node = _build_adjacency_lists(nodes.indices, links.indices)
    while len(frontier):
        frontier = _propagate_min_labels(
            node_labels,
            nodes_by_link.take(frontier),
            link_labels[frontier] + len(sources),
        )
        frontier = _propagate_min_labels(
            link_labels, links_by_node.take(frontier), node_labels[frontier]
        )

    def build_label_table(
        name: str, encoded: pa.DictionaryArray, labels: np.ndarray
    ) -> pa.Table:
        hops, source = np.divmod(labels, len(sources))
        columns = {
            "chunk": pa.repeat(members["chunk"][0], len(labels)),
            name: encoded.dictionary,
            "hops": hops,
        }
        return pa.table({**columns, "source": sources.take(source)}).filter(
            labels < unreached
        )

    tables = [
        build_label_table("node", nodes, node_labels),
        build_label_table("link", links, link_labels),
    ]
    return pa.concat_tables(tables, promote_options="default")


def _build_adjacency_lists(vertices: pa.Array, neighbors: pa.Array) -> pa.ListArray:
    offsets = np.concatenate(([0], np.cumsum(np.bincount(vertices))))
    return pa.ListArray.from_arrays(offsets, neighbors.take(pc.sort_indices(vertices)))


def _propagate_min_labels(
    labels: np.ndarray, neighbors: pa.ListArray, candidates: np.ndarray
) -> np.ndarray:
    """Propagate one candidate label to each neighbor list, and return the neighbors whose label decreased."""
    targets = neighbors.flatten().to_numpy()
    candidates = candidates[neighbors.value_parent_indices()]
    improved = candidates < labels[targets]
    np.minimum.at(labels, targets[improved], candidates[improved])
    return np.unique(targets[improved])
