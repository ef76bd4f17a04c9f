"""Exact substring deduplication: remove all occurrences of long repeated passages using a sparse suffix array.

A *window* is ``min_bytes`` consecutive bytes of one document. Winnowing selects an *anchor* in each window from its
content alone, so identical windows have their anchors at the same offset, and only suffixes starting at anchors
need sorting. Consecutive windows that share an anchor form a *segment*.

1. Spark counts anchors by the hash of their leading bytes. Segments with a unique anchor are skipped.
2. The remaining segments are extracted, deduplicated and shuffled so that those sharing an anchor go to one task.
3. The task deep-shallow sorts the suffixes after the anchors and the reversed prefixes before them.
   A window is repeated if another segment has a long enough common prefix with it in both sort orders.

A skewed anchor with too many distinct segments, as in boilerplate, is split: each half of its windows shares more
bytes and so gets a more selective key. Hashes are only used for partitioning; matches compare the actual bytes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.columns import let
from lotline.llm import arrays
from lotline.llm.frames import digest, document_key, select_id_and_text
from lotline.llm.suffix_order import build_suffix_array
from lotline.operators.joins import lookup_join
from lotline.parallel import get_shuffle_partitions
from lotline.workspace import materialize_as_parquet

# Number of windows processed per winnowing step.
WINDOWS_PER_STEP = 1 << 15

SPANS_SCHEMA = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class RepeatSearchConfig:
    """The minimum repeat length and the limit on segments per sort."""

    min_bytes: int = 400
    pieces_per_sort: int = 20_000

    def __post_init__(self) -> None:
        if self.min_bytes < 2 or self.pieces_per_sort < 2:
            raise ValueError("min_bytes and pieces_per_sort must be at least 2")

    @property
    def offsets(self) -> int:
        """The number of candidate anchor offsets in a window; always a power of two."""
        return 1 << (2 * self.min_bytes // 3).bit_length() - 1

    @property
    def anchor_bytes(self) -> int:
        """The number of bytes, starting at an anchor, contained in every window that selects it."""
        return self.min_bytes - self.offsets + 1


def remove_repeats(
    docs: DataFrame,
    config: RepeatSearchConfig = RepeatSearchConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id, n_bytes, removed, kept`` per row, with the maximal removed byte ranges and remaining bytes.

    A byte of the UTF-8 text is removed if it is in a substring of ``min_bytes`` that also occurs elsewhere, in the
    same document or another. All occurrences are removed, including overlapping ones, and matches never cross
    document boundaries. ``kept`` is binary because a removal may split a multi-byte character.

    Null text is treated as empty, and texts shorter than ``min_bytes`` are unchanged. Ids may be null or non-unique;
    a duplicate row counts as another occurrence of its text and gets its own output row. Empty input gives an empty
    result, and other columns are ignored.
    """

    @F.arrow_udf(f"removed {SPANS_SCHEMA}, kept binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        span_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
        results = [
            doc_spans and _remove_spans(text.as_py(), doc_spans)
            for text, doc_spans in zip(texts, spans.to_pylist())
        ]
        return pa.array(
            results, pa.struct({"removed": pa.list_(span_type), "kept": pa.binary()})
        )

    texts = select_id_and_text(docs, id_column, text_column).select(
        document_key().alias("doc"), F.col("text").cast("binary")
    )
    repeated = _find_repeated_spans(
        _find_candidate_segments(texts, config), config, config.offsets
    )
    spans = materialize_as_parquet(
        repeated.groupBy("doc").agg(
            F.collect_set(F.array("start", "end")).alias("spans")
        ),
        "spans",
    )
    texts_with_spans = texts.join(spans, "doc", "left")
    results = texts_with_spans.withColumn(
        "cut",
        remove_spans_udf(F.when(F.col("spans").isNotNull(), F.col("text")), "spans"),
    )
    return results.select(
        F.col("doc.id").alias("doc_id"),
        F.length("text").cast("long").alias("n_bytes"),
        F.coalesce("cut.removed", F.array().cast(SPANS_SCHEMA)).alias("removed"),
        F.coalesce("cut.kept", "text").alias("kept"),
    )


def _find_candidate_segments(texts: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    """Return ``doc, start, lead, stretch, content`` for every segment whose anchor is not unique.

    ``lead`` is the anchor's byte offset within the content. In periodic text, one row represents a run of identical
    segments, the last of which starts ``stretch`` bytes after the first.
    """

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = arrays.RangeHasher()
        for batch in arrays.iter_batch_slices(batches):
            text_indices, anchors = _extract_anchored_segments(
                batch["text"].to_pylist(), config, hasher
            )
            yield pa.record_batch({"doc": batch["doc"].take(text_indices), **anchors})

    def extract_contents(text: Column) -> Column:
        return F.transform(
            "places",
            lambda loc: loc.withField(
                "content", F.substring(text, loc.start + 1, loc.size)
            ),
        )

    doc_type = texts.schema["doc"].dataType.simpleString()
    schema = f"doc {doc_type}, anchor long, start int, size int, lead int, stretch int"
    anchors = materialize_as_parquet(texts.mapInArrow(find_anchors, schema), "anchors")
    repeated_anchors = (
        anchors.groupBy("anchor")
        .agg(F.expr("count(*) > 1 OR max(stretch) > 0 AS again"))
        .filter("again")
    )
    candidates = lookup_join(anchors, repeated_anchors, ["anchor"], "left_semi")
    locations = candidates.groupBy("doc").agg(
        F.collect_set(F.struct("start", "size", "lead", "stretch")).alias("places")
    )
    contents = let(F.col("text"), extract_contents)
    return (
        texts.join(materialize_as_parquet(locations, "places"), "doc")
        .select("doc", F.inline(contents))
        .drop("size")
    )


def _extract_anchored_segments(
    texts: list[bytes], config: RepeatSearchConfig, hasher: arrays.RangeHasher
) -> tuple[np.ndarray, dict]:
    """Return each segment's text index and a dict of the segment columns."""
    buffer = b"".join(texts)
    text_offsets = arrays.sizes_to_offsets([len(text) for text in texts])
    first_windows, positions, hashes = _winnow(
        np.frombuffer(buffer, np.uint8), config, hasher
    )
    text_indices = np.searchsorted(text_offsets, positions, "right") - 1
    starts = np.maximum(first_windows, text_offsets[text_indices])
    ends = np.minimum(
        np.append(first_windows, len(buffer))[1:] - 1 + config.min_bytes,
        text_offsets[text_indices + 1],
    )
    has_full_window = ends - starts >= config.min_bytes
    text_indices, starts, ends, anchor_offsets, hashes = (
        values[has_full_window]
        for values in (text_indices, starts, ends, positions - starts, hashes)
    )

    is_run_start = np.ones(len(text_indices) + 1, bool)
    for i in np.flatnonzero(
        (np.diff(hashes) == 0)
        & (np.diff(anchor_offsets) == 0)
        & (np.diff(text_indices) == 0)
    ):
        is_run_start[i + 1] = (
            buffer[starts[i] : ends[i]] != buffer[starts[i + 1] : ends[i + 1]]
        )
    run_offsets = np.flatnonzero(is_run_start)
    first = run_offsets[:-1]
    last = run_offsets[1:] - 1
    columns = {
        "start": (starts - text_offsets[text_indices])[first],
        "size": (ends - starts)[first],
        "lead": anchor_offsets[first],
        "stretch": starts[last] - starts[first],
    }
    int32_columns = {name: values.astype(np.int32) for name, values in columns.items()}
    return text_indices[first], {"anchor": hashes[first], **int32_columns}


def _winnow(
    data: np.ndarray, config: RepeatSearchConfig, hasher: arrays.RangeHasher
) -> np.ndarray:
    """Select anchors by winnowing and return each anchor's first window, position and hash.

    Each window selects the offset whose next ``anchor_bytes`` have the smallest hash; ties go to the leftmost.
    """
    results = [np.empty((3, 0), np.int64)]
    prev_position = -1
    index_mask = np.uint64(0xFFFFFFFF)
    for base in range(0, len(data) - config.min_bytes + 1, WINDOWS_PER_STEP):
        chunk = data[base : base + WINDOWS_PER_STEP + config.min_bytes - 1]
        count = len(chunk) - config.anchor_bytes + 1
        hashes = hasher(chunk, slice(count), slice(config.anchor_bytes, None))
        min_keys = hashes & ~index_mask | np.arange(count, dtype=np.uint64)
        for level in range(config.offsets.bit_length() - 1):
            min_keys = np.minimum(min_keys[: -(1 << level)], min_keys[1 << level :])
        windows = arrays.find_run_offsets(min_keys)[:-1]
        positions = (min_keys[windows] & index_mask).view(np.int64)
        anchors = np.stack(
            [base + windows, base + positions, hashes[positions].view(np.int64)]
        )
        results.append(anchors[:, anchors[1] != prev_position])
        prev_position = anchors[1, -1]
    return np.concatenate(results, axis=1)


def _find_repeated_spans(
    segments: DataFrame, config: RepeatSearchConfig, width: int
) -> DataFrame:
    """Return ``doc, start, end``: the byte range of each segment that is covered by repeated windows.

    The anchor offsets of a segment's windows must all fall between the same two multiples of ``width``. The segment
    is then keyed by the bytes common to every window with an offset in that bucket.
    """

    def find_group_repeats(group: pa.Table) -> pa.Table:
        anchor_offsets = group["lead"].to_numpy()
        is_duplicate = group["again"].to_numpy()
        first, last = _find_repeated_windows(
            group["content"].to_pylist(), anchor_offsets, is_duplicate, config.min_bytes
        )
        columns = {
            "variant": group["variant"],
            "lead": anchor_offsets,
            "first": first,
            "last": last,
        }
        return pa.table(columns).filter(first <= last)

    bucket_start = F.col("lead") - F.col("lead") % width
    common_bytes = F.substring(
        "content", F.col("lead") - bucket_start + 1, F.lit(config.min_bytes - width + 1)
    )
    segments = materialize_as_parquet(
        segments.withColumns(
            {
                "key": F.xxhash64(bucket_start, common_bytes),
                "variant": digest("content"),
            }
        ),
        "pieces",
    )
    variant_counts = segments.groupBy("key").agg(
        F.count_distinct("variant", "lead").alias("n")
    )
    skewed_keys = materialize_as_parquet(
        variant_counts.filter(F.col("n") > config.pieces_per_sort).select("key"),
        "crowded",
    )

    non_skewed = segments.join(skewed_keys, "key", "left_anti")
    is_duplicate = F.expr("count(*) > 1 OR max(stretch) > 0 AS again")
    deduplicated = non_skewed.groupBy("key", "variant", "lead", "content").agg(
        is_duplicate
    )
    n_groups = max(
        math.ceil(segments.count() / config.pieces_per_sort),
        get_shuffle_partitions(segments.sparkSession),
    )
    grouped = deduplicated.withColumn("key", F.pmod("key", F.lit(n_groups))).groupBy(
        "key"
    )
    windows = grouped.applyInArrow(
        find_group_repeats, "variant binary, lead int, first int, last int"
    )
    spans = lookup_join(non_skewed, windows, ["variant", "lead"], "inner").selectExpr(
        "doc",
        "start + first AS start",
        f"start + stretch + last + {config.min_bytes} AS end",
    )
    if width == 1 or skewed_keys.isEmpty():
        return spans
    subsegments = _split_segments(
        segments.join(skewed_keys, "key", "left_semi"), config.min_bytes, width // 2
    )
    return spans.union(_find_repeated_spans(subsegments, config, width // 2))


def _split_segments(segments: DataFrame, min_bytes: int, width: int) -> DataFrame:
    """Split each segment in two where its windows' anchor offsets cross a multiple of ``width``."""
    min_offset = F.col("lead") - (F.length("content") - min_bytes)
    exploded = segments.withColumn(
        "least",
        F.explode(
            F.sequence(min_offset - min_offset % width, F.col("lead"), F.lit(width))
        ),
    )
    anchor_offset = F.least("lead", F.col("least") + width - 1)
    skipped_bytes = F.col("lead") - anchor_offset
    n_windows = anchor_offset - F.greatest(min_offset, "least") + 1
    content = F.substring(
        "content", skipped_bytes + 1, n_windows + min_bytes - 1
    ).alias("content")
    return exploded.select(
        "doc",
        (F.col("start") + skipped_bytes).alias("start"),
        anchor_offset.alias("lead"),
        "stretch",
        content,
    )


def _find_repeated_windows(
    contents: list[bytes],
    anchor_offsets: np.ndarray,
    is_duplicate: np.ndarray,
    min_bytes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets of each segment's first and last repeated windows.

    Every window contains the anchor, so the repeated windows cover a contiguous range.
    """
    suffix_order, suffix_lcp = build_suffix_array(
        [content[anchor:] for content, anchor in zip(contents, anchor_offsets)]
    )
    prefix_order, prefix_lcp = build_suffix_array(
        [content[:anchor][::-1] for content, anchor in zip(contents, anchor_offsets)]
    )
    prefix_ranks = np.argsort(prefix_order)[suffix_order]
    max_starts = np.array([len(content) - min_bytes for content in contents], np.int32)
    first = np.where(is_duplicate, 0, max_starts + 1)
    last = np.where(is_duplicate, max_starts, -1)
    for offset in range((anchor_offsets - max_starts).min(), anchor_offsets.max() + 1):
        suffix_groups = np.cumsum(suffix_lcp < min_bytes - offset)
        prefix_groups = np.cumsum(prefix_lcp < offset)[prefix_ranks]
        candidates = np.flatnonzero(np.bincount(suffix_groups)[suffix_groups] > 1)
        window_keys = suffix_groups[candidates] << 32 | prefix_groups[candidates]
        _, inverse, counts = np.unique(
            window_keys, return_inverse=True, return_counts=True
        )
        repeated = suffix_order[candidates[counts[inverse] > 1]]
        first[repeated] = np.minimum(first[repeated], anchor_offsets[repeated] - offset)
        last[repeated] = np.maximum(last[repeated], anchor_offsets[repeated] - offset)
    return first, last


def _remove_spans(text: bytes, spans: list[list[int]]) -> dict:
    merged_spans, retained_chunks, cursor = [], [], 0
    for start, end in sorted(spans):
        if not merged_spans or start > cursor:
            retained_chunks.append(text[cursor:start])
            merged_spans.append({"start": start})
        merged_spans[-1]["end"] = cursor = max(cursor, end)
    return {
        "removed": merged_spans,
        "kept": b"".join([*retained_chunks, text[cursor:]]),
    }
