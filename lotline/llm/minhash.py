"""Near-duplicate document detection using weighted MinHash.

Each text is represented as a vector of word shingles with TF-IDF weights. Improved consistent weighted sampling
(Ioffe, 2010) draws samples that match between two vectors with probability equal to their weighted Jaccard
similarity. Texts that match on an entire band of samples hash to the same LSH bucket, and are linked if their exact
similarity meets the threshold.

Three optimizations reduce the cost:

- Exact duplicates are removed first, and count as one text in the document frequencies.
- Distinct texts are hash-partitioned into blocks. Each block requests document frequencies once per shingle, in
  packed rows, and receives only those of shingles that occur in multiple texts. Even the most frequent shingle
  costs only one entry per block.
- A shingle unique to one text cannot contribute to a match. Texts with too much weight on unique shingles cannot
  meet the threshold and are pruned before sampling; in the rest, unique shingles are merged into one feature.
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
from lotline.llm.frames import (
    digest,
    document_key,
    get_unique_column_name,
    select_id_and_text,
    with_cluster_ids,
    with_components,
)
from lotline.llm.verification import link_buckets
from lotline.parallel import get_shuffle_partitions
from lotline.workspace import materialize_as_parquet

# Target bytes of input text per document block, and per shard of the shingle hash range.
BLOCK_BYTES = 4 << 20
SHARE_BYTES = 12 << 20

# A task clears its deduplication cache once it exceeds this many texts.
MAX_CACHED_TEXTS = 500_000

# Number of features sampled per chunk.
FEATURES_PER_STEP = 256

# Floating-point tolerance for similarity comparisons.
EPSILON = 1e-9

VECTOR_SCHEMA = pa.schema(
    {
        "node": pa.binary(),
        "shingles": pa.binary(),
        "weights": pa.binary(),
        "shared": pa.float64(),
        "total": pa.float64(),
        "buckets": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class MinHashConfig:
    """Near-duplicate matching parameters. The default bands miss about 1 in 20,000 pairs at similarity 0.8."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    samples_per_band: int = 5
    idf_smoothing: float = 0.05
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.samples_per_band) < 1
        ):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and the sizes positive"
            )


def find_duplicate_clusters(
    docs_df: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near-duplicate documents and return ``doc_id, class_id, kept`` for every row.

    A cluster is a connected component of linked documents, and its smallest id is marked as kept.

    Words are lowercased alphanumeric runs, and a text shorter than the shingle size forms a single shingle. Null
    text is treated as empty; a text without words matches only its exact duplicates. Duplicate rows each get their
    own output row. ``class_id`` is null only if the cluster has no non-null id. Empty input produces an empty
    result, and other columns are ignored.
    """
    members_df = with_cluster_ids(
        _assign_components(select_id_and_text(docs_df, id_column, text_column), config)
    )
    return members_df.select(
        F.col("id").alias("doc_id"), "class_id", F.expr("id <=> class_id AS kept")
    )


def drop_duplicates(
    docs_df: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each cluster (see ``find_duplicate_clusters``), preserving all columns."""
    members_df = _assign_components(
        select_id_and_text(docs_df, id_column, text_column), config
    )
    key_column = get_unique_column_name(docs_df, "key")
    canonical_key = F.min_by("key", F.struct(F.isnull("id"), "key"))
    canonical_keys_df = members_df.groupBy("component").agg(
        F.to_json(canonical_key).alias(key_column)
    )
    keyed_df = docs_df.withColumn(
        key_column, F.to_json(document_key(id_column, text_column))
    )
    return (
        keyed_df.join(canonical_keys_df, key_column, "left_semi")
        .dropDuplicates([key_column])
        .drop(key_column)
    )


def inverse_document_frequency(
    doc_fraction: np.ndarray, smoothing: float
) -> np.ndarray:
    """Return the smoothed IDF of a shingle that occurs in ``doc_fraction`` of the texts; 1 if it occurs in all.

    Without smoothing, the text shared by a large near-duplicate cluster would be downweighted like boilerplate, and
    its few unique shingles would split the cluster. The effect grows with corpus size, so the smoothing term is a
    fraction of the corpus.
    """
    return 1 + np.log((1 + smoothing) / (doc_fraction + smoothing))


def draw_consistent_weighted_samples(
    features: np.ndarray, weights: np.ndarray, n_samples: int, seed: int = 0
) -> np.ndarray:
    """Draw ``n_samples`` from a weighted set, each a hash of the selected feature and its quantized log weight."""
    salts = arrays.mix64(np.arange(n_samples) + (seed << 32))[:, None]
    min_cost = np.full(n_samples, np.inf)
    samples = np.zeros(n_samples, np.uint64)
    sample_indices = np.arange(n_samples)
    for start in range(0, len(features), FEATURES_PER_STEP):
        chunk = slice(start, start + FEATURES_PER_STEP)
        bits = arrays.mix64(features[chunk] ^ salts)
        u1, u2, u3, u4, offset = *_bits_to_uniforms(bits, 3), *_bits_to_uniforms(
            arrays.mix64(bits), 2
        )
        rate, scale = -np.log(u1 * u2), -np.log(u3 * u4)
        weight_bin = np.floor(np.log(weights[chunk]).astype(np.float32) / rate + offset)
        cost = np.log(scale) - rate * (weight_bin - offset + 1)
        min_index = sample_indices, cost.argmin(axis=1)
        is_new_min = cost[min_index] < min_cost
        min_cost[is_new_min] = cost[min_index][is_new_min]
        samples[is_new_min] = (
            bits[min_index] + arrays.mix64(weight_bin[min_index].astype(np.int64))
        )[is_new_min]
    return samples


def _bits_to_uniforms(bits: np.ndarray, count: int) -> list[np.ndarray]:
    """Convert random bits to ``count`` arrays of uniform values in the open interval (0, 1), using 21 bits each."""
    fields = [
        (bits >> np.uint64(21 * index)).astype(np.int32) & 0x1FFFFF
        for index in range(count)
    ]
    return [(field.astype(np.float32) + 0.5) / (1 << 21) for field in fields]


def _assign_components(texts_df: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return each row's ``key``, ``id`` and ``node`` with its connected ``component``."""
    text_size = F.octet_length("text").alias("size")
    members_df = materialize_as_parquet(
        texts_df.select(
            document_key().alias("key"), digest("text").alias("node"), text_size
        ),
        "members",
    )
    n_texts, n_bytes = (
        members_df.select("node", "size")
        .distinct()
        .agg(F.count("*"), F.sum("size"))
        .first()
    )
    vectors_df = materialize_as_parquet(
        _build_minhash_vectors(texts_df, n_texts, n_bytes or 0, config), "vectors"
    )
    return with_components(
        members_df.select("key", "key.id", "node"),
        link_buckets(vectors_df, config.threshold - EPSILON),
    )


def _build_minhash_vectors(
    texts_df: DataFrame, n_texts: int, n_bytes: int, config: MinHashConfig
) -> DataFrame:
    """Build a ``VECTOR_SCHEMA`` row for each distinct text with enough shared shingle weight to be a near duplicate."""
    n_partitions = get_shuffle_partitions(texts_df.sparkSession)
    n_blocks, n_shards = (
        n_partitions * max(math.ceil(n_bytes / target_bytes / n_partitions), 1)
        for target_bytes in (BLOCK_BYTES, SHARE_BYTES)
    )

    def count_block_shingles(block: pa.Table) -> pa.Table:
        _, shingles, _ = _compute_term_frequencies(block["words"], config.shingle_words)
        distinct_shingles, counts = np.unique(shingles, return_counts=True)
        shard_ids = (
            (distinct_shingles >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)
        ).astype(np.int32)
        shard_offsets = arrays.find_run_offsets(shard_ids)
        packed_columns = {
            "shingles": arrays.pack_binary(shard_offsets, distinct_shingles),
            "counts": arrays.pack_binary(shard_offsets, counts.astype(np.int32)),
        }
        return pa.table(
            {
                "share": shard_ids[shard_offsets[:-1]],
                "block": pa.repeat(block["block"][0], len(shard_offsets) - 1),
                **packed_columns,
            }
        )

    def aggregate_doc_freqs(partial_counts: pa.Table) -> pa.Table:
        offsets, shingles = arrays.unpack_binary(partial_counts["shingles"], np.uint64)
        _, inverse = np.unique(shingles, return_inverse=True)
        doc_freqs = np.bincount(
            inverse, arrays.unpack_binary(partial_counts["counts"], np.int32)[1]
        ).astype(np.int64)[inverse]
        shared_indices = np.flatnonzero(doc_freqs > 1)
        shared_offsets = np.searchsorted(shared_indices, offsets)
        packed_columns = {
            "shingles": arrays.pack_binary(shared_offsets, shingles[shared_indices]),
            "counts": arrays.pack_binary(shared_offsets, doc_freqs[shared_indices]),
        }
        return pa.table({"block": partial_counts["block"], **packed_columns}).filter(
            np.diff(shared_offsets) > 0
        )

    def build_block_vectors(block: pa.Table, doc_freq_table: pa.Table) -> pa.Table:
        offsets, shingles, term_freqs = _compute_term_frequencies(
            block["words"], config.shingle_words
        )
        doc_freqs = _lookup_document_frequencies(shingles, doc_freq_table)
        weights = term_freqs * inverse_document_frequency(
            doc_freqs / n_texts, config.idf_smoothing
        )
        vectors = []
        for node, start, end in zip(block["node"].to_pylist(), offsets, offsets[1:]):
            shared_indices = start + np.flatnonzero(doc_freqs[start:end] > 1)
            total_weight = weights[start:end].sum()
            if (
                len(shared_indices)
                and weights[shared_indices].sum()
                >= (config.threshold - EPSILON) * total_weight
            ):
                vectors.append(
                    _build_minhash_vector(
                        node,
                        shingles[shared_indices],
                        weights[shared_indices],
                        total_weight,
                        config,
                    )
                )
        return pa.Table.from_pylist(vectors, VECTOR_SCHEMA)

    words_df = texts_df.select(digest("text").alias("node"), "text").mapInArrow(
        _hash_words, "node binary, words binary"
    )
    partitioned_df = words_df.withColumn(
        "block", F.pmod(F.xxhash64("node"), F.lit(n_blocks))
    ).repartition("block")
    by_block = partitioned_df.dropDuplicates(["block", "node"]).groupBy("block")
    partial_counts_df = by_block.applyInArrow(
        count_block_shingles, "share int, block long, shingles binary, counts binary"
    )
    by_shard = partial_counts_df.repartitionById(n_partitions, "share").groupBy("share")
    doc_freqs_df = by_shard.applyInArrow(
        aggregate_doc_freqs, "block long, shingles binary, counts binary"
    )
    schema = "node binary, shingles binary, weights binary, shared double, total double, buckets array<long>"
    return by_block.cogroup(doc_freqs_df.groupBy("block")).applyInArrow(
        build_block_vectors, schema
    )


def _hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokenize each text into 32-bit word hashes, skipping texts already in the task's deduplication cache."""
    is_word_char = np.char.isalnum(arrays.all_characters())
    hasher = arrays.RangeHasher()
    seen_nodes = set()
    for batch in arrays.iter_batch_slices(batches):
        if len(seen_nodes) > MAX_CACHED_TEXTS:
            seen_nodes.clear()
        new_rows_by_node = {
            node: row
            for row, node in enumerate(batch["node"].to_pylist())
            if node not in seen_nodes
        }
        if new_rows_by_node:
            seen_nodes.update(new_rows_by_node)
            texts = arrays.to_strings(
                batch["text"].take(list(new_rows_by_node.values()))
            )
            code_points, text_offsets = arrays.to_code_points(
                [text.lower() for text in texts]
            )
            starts, ends = (
                arrays.find_run_offsets(is_word_char[code_points])[1:-1]
                .reshape(-1, 2)
                .T
            )
            words = arrays.pack_binary(
                np.searchsorted(starts, text_offsets),
                hasher(code_points, starts, ends).astype(np.uint32),
            )
            yield pa.record_batch({"node": list(new_rows_by_node), "words": words})


def _compute_term_frequencies(
    words: pa.ChunkedArray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-text offsets, each text's distinct shingles in ascending order, and their term frequencies."""
    word_offsets, word_hashes = arrays.unpack_binary(words, np.uint32)
    word_counts = np.diff(word_offsets)
    offsets = arrays.sizes_to_offsets(
        np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    )
    text_indices = arrays.offsets_to_parent_indices(offsets)
    starts = np.arange(len(text_indices)) + (word_offsets - offsets)[text_indices]
    shingles = arrays.RangeHasher()(
        word_hashes,
        starts,
        starts + np.minimum(word_counts, shingle_size)[text_indices],
    )
    for start, end in zip(offsets, offsets[1:]):
        shingles[start:end].sort()
    is_run_start = np.zeros(len(shingles) + 1, bool)
    is_run_start[arrays.find_run_offsets(shingles)] = is_run_start[offsets] = True
    run_offsets = np.flatnonzero(is_run_start)
    return (
        np.searchsorted(run_offsets, offsets),
        shingles[run_offsets[:-1]],
        np.diff(run_offsets),
    )


def _lookup_document_frequencies(
    shingles: np.ndarray, doc_freq_table: pa.Table
) -> np.ndarray:
    """Return the number of distinct texts containing each shingle, defaulting to 1 if not in ``doc_freq_table``."""
    _, shared_shingles = arrays.unpack_binary(doc_freq_table["shingles"], np.uint64)
    _, doc_freqs = arrays.unpack_binary(doc_freq_table["counts"], np.int64)
    return (
        pa.array(doc_freqs)
        .take(pc.index_in(shingles, value_set=pa.array(shared_shingles)))
        .fill_null(1)
        .to_numpy()
    )


def _build_minhash_vector(
    node: bytes,
    shingles: np.ndarray,
    weights: np.ndarray,
    total_weight: float,
    config: MinHashConfig,
) -> dict:
    shared_weight = weights.sum()
    features = shingles
    feature_weights = weights
    if total_weight - shared_weight > EPSILON * total_weight:
        features = np.append(shingles, np.frombuffer(node, np.uint64, 1))
        feature_weights = np.append(weights, total_weight - shared_weight)
    signature = draw_consistent_weighted_samples(
        features, feature_weights, config.bands * config.samples_per_band, config.seed
    )
    buckets = (
        arrays.mix64(signature).reshape(config.bands, -1).sum(axis=1).view(np.int64)
    )
    return dict(
        zip(
            VECTOR_SCHEMA.names,
            (
                node,
                shingles.tobytes(),
                weights.tobytes(),
                shared_weight,
                total_weight,
                buckets,
            ),
        )
    )
