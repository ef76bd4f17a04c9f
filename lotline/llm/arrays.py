"""Array helpers for processing Arrow batches in Spark tasks."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Limits on how much text a task processes at once. An oversized text gets its own slice.
SLICE_BYTES = 1 << 19
SLICE_ROWS = 1024

NUM_CODE_POINTS = 0x110000

# The multiplier must be odd to be invertible modulo 2 ** 64.
HASH_BASE = 0x9E3779B97F4A7C15


def cuts(
    sizes: np.ndarray, max_size: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Yield consecutive slices capped at ``max_rows`` and a total of ``max_size``. An oversized item gets its own."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop_by_size = (
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        )
        stop = min(max(stop_by_size, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def iter_batch_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices bounded by the size of their ``text`` column."""
    for batch in batches:
        for row_slice in cuts(byte_lengths(batch["text"]), max_bytes):
            yield batch[row_slice]


def iter_text_slices(
    columns: Iterable[pa.Array], max_bytes: int = SLICE_BYTES
) -> Iterator[list[str]]:
    """Split Arrow text arrays into size-bounded lists of strings."""
    for column in columns:
        for row_slice in cuts(byte_lengths(column), max_bytes):
            yield to_strings(column[row_slice])


def to_strings(texts: pa.Array) -> list[str]:
    """Decode to Python strings. Nulls become empty strings, and invalid UTF-8 becomes the replacement character."""
    return [
        (raw or b"").decode(errors="replace")
        for raw in texts.cast(pa.large_binary()).to_pylist()
    ]


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return one code point array of the texts, separated and surrounded by spaces, and each text's offset."""
    code_points = np.frombuffer(f" {' '.join(texts)} ".encode("utf-32-le"), np.uint32)
    return code_points, sizes_to_offsets([len(text) + 1 for text in texts]) + 1


def all_characters() -> np.ndarray:
    """Return all Unicode characters, indexed by code point, for building lookup tables."""
    return np.arange(NUM_CODE_POINTS, dtype=np.uint32).view("U1")


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets in a flattened array, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index for each element of a flattened array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64) + np.uint64(HASH_BASE)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


class RangeHasher:
    """Computes rolling hashes for any number of array ranges in one pass. Equal contents give equal hashes."""

    def __init__(self) -> None:
        self._powers = self._inverses = np.empty(0, np.uint64)

    def __call__(
        self, values: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        if len(self._powers) <= len(values):
            capacity = len(values) * 5 // 4 + 1
            self._powers = np.cumprod(np.full(capacity, HASH_BASE, np.uint64))
            self._inverses = np.cumprod(
                np.full(capacity, pow(HASH_BASE, -1, 1 << 64), np.uint64)
            )
        prefix_sums = np.zeros(len(values) + 1, np.uint64)
        np.multiply(values, self._powers[: len(values)], out=prefix_sums[1:])
        np.cumsum(prefix_sums, out=prefix_sums)
        return mix64((prefix_sums[ends] - prefix_sums[starts]) * self._inverses[starts])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from ``offsets`` and flattened ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_binary(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Pack slices of ``values`` into a binary column, which Spark transfers without per-element overhead."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, offsets_buffer, pa.py_buffer(values.tobytes())],
    )


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and values of a column created by ``pack_binary``."""
    values = np.frombuffer(b"".join(column.to_pylist()), dtype)
    return sizes_to_offsets(byte_lengths(column)) // values.itemsize, values
