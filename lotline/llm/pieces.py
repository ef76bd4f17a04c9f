"""SentencePiece encoding and decoding for byte-pair encoding (BPE) vocabularies.

Encoding starts from single characters. A priority queue holds every adjacent symbol pair that forms a vocabulary
piece, highest score first with ties broken by leftmost position. Pairs are merged until the queue is empty.

No merge can join two characters that are never adjacent in any piece. Texts are split at these boundaries, and
BPE runs once per distinct segment. The sentencepiece library handles normalization and decoding, and is the
reference for validation: every distinct segment is compared with it, as is a sample of full texts in each batch.
"""

import heapq
import os
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.llm import arrays
from lotline.llm.frames import text_or_empty, with_struct_fields

DEFAULT_MODEL = "piece_bpe_32k.model"

# Serialized normalizer fields that, appended to a model file, disable the dummy prefix and whitespace collapsing.
PRESERVE_WHITESPACE_SPEC = b"\x1a\x04\x18\x00\x20\x00"

# A task clears its cache of encoded segments once their total length exceeds this limit.
MAX_CACHED_CHARACTERS = 3_000_000


class TokenizerMismatchError(ValueError):
    """The encoding differs from sentencepiece's, as it will for a unigram model or one with user-defined symbols."""


def merge_by_agenda(segment: str, scores: Mapping[str, float]) -> list[str]:
    """Merge the highest-scoring adjacent pair until no BPE merge applies, and return the resulting symbols."""
    size = len(segment)
    # Symbols are indexed by start offset. An end of 0 marks a symbol that was merged into its left neighbor.
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    heap = [
        (-scores[pair], start, start + 1, start + 2)
        for start in range(size - 1)
        if (pair := segment[start : start + 2]) in scores
    ]
    heapq.heapify(heap)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (pair := segment[prev_starts[start] : end]) in scores:
            heapq.heappush(heap, (-scores[pair], prev_starts[start], start, end))
        if end < size and (pair := segment[start : ends[end]]) in scores:
            heapq.heappush(heap, (-scores[pair], start, end, ends[end]))
    return [segment[start:end] for start, end in enumerate(ends) if end]


class Codec:
    """Per-task encoder and decoder. Every ``check_every``-th text in a batch is also validated in full."""

    def __init__(self, model: bytes, check_every: int = 1) -> None:
        self._library = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        self._verbatim = sentencepiece.SentencePieceProcessor(
            model_proto=model + PRESERVE_WHITESPACE_SPEC
        )
        self._check_every = check_every
        self._ids = {}
        self._scores = {}
        self._byte_ids = {}
        for piece_id, piece in enumerate(
            processor.id_to_piece(list(range(len(processor))))
        ):
            if processor.is_byte(piece_id):
                self._byte_ids[int(piece[1:-1], 16)] = piece_id
            elif not (processor.is_control(piece_id) or processor.is_unknown(piece_id)):
                self._ids[piece], self._scores[piece] = piece_id, processor.get_score(
                    piece_id
                )
        if len(self._byte_ids) != 256:
            raise ValueError("the model must fall back on bytes for unknown characters")
        self._symbols, self._joinable = _build_adjacency_table(list(self._ids))
        self._known, self._remembered = {}, 0

    def encode(
        self, texts: Sequence[str], add_bos: bool = False, add_eos: bool = False
    ) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        normalized = [self._library.normalize(text) for text in texts]
        code_points = np.frombuffer("".join(normalized).encode("utf-32-le"), np.uint32)
        text_offsets = arrays.sizes_to_offsets([len(text) for text in normalized])
        char_indices = self._symbols[code_points]
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[char_indices[:-1], char_indices[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = arrays.pack_binary(boundaries, code_points).dictionary_encode()
        encoded = self._encode_segments(segments.dictionary.to_pylist()).take(
            segments.indices
        )
        offsets = encoded.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)]
        ids = encoded.values.to_numpy()
        if add_bos:
            offsets, ids = offsets + np.arange(len(offsets)), np.insert(
                ids, offsets[:-1], self._library.bos_id()
            )
        if add_eos:
            offsets, ids = offsets + np.arange(len(offsets)), np.insert(
                ids, offsets[1:], self._library.eos_id()
            )
        result = arrays.to_list_array(offsets, ids)
        expected = self._library.encode(
            texts[:: self._check_every], add_bos=add_bos, add_eos=add_eos, num_threads=1
        )
        _check_matches_reference(result[:: self._check_every].to_pylist(), expected)
        return result

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text using sentencepiece."""
        return pa.array(
            [self._library.decode(row.values.to_numpy().tolist()) or "" for row in ids],
            pa.string(),
        )

    def _encode_segments(self, segments: list[bytes]) -> pa.ListArray:
        if self._remembered > MAX_CACHED_CHARACTERS:
            self._known, self._remembered = {}, 0
        uncached = {
            raw: raw.decode("utf-32-le") for raw in segments if raw not in self._known
        }
        if uncached:
            encoded = [
                self._piece_ids(merge_by_agenda(segment, self._scores))
                for segment in uncached.values()
            ]
            _check_matches_reference(
                encoded, self._verbatim.encode(list(uncached.values()), num_threads=1)
            )
            self._known.update(zip(uncached, map(tuple, encoded)))
            self._remembered += sum(map(len, uncached.values()))
        return pa.array([self._known[raw] for raw in segments], pa.list_(pa.int32()))

    def _piece_ids(self, symbols: list[str]) -> list[int]:
        ids = []
        for symbol in symbols:
            ids += (
                [self._ids[symbol]]
                if symbol in self._ids
                else [self._byte_ids[byte] for byte in symbol.encode()]
            )
        return ids


def read_model(path: str | os.PathLike | None = None) -> bytes:
    """Read a model file, by default ``DEFAULT_MODEL`` in ``TOKENIZER_DIR``. Only the driver needs the file."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL).read_bytes()


def encode(
    docs: DataFrame,
    model: bytes,
    *,
    text_column: str = "text",
    add_bos: bool = False,
    add_eos: bool = True,
    round_trip: bool = False,
    check_every: int = 32,
) -> DataFrame:
    """Tokenize each full text into ``ids``. With ``round_trip``, also decode the ids into ``decoded``.

    Null text is treated as empty and yields only the requested BOS and EOS ids. All rows are preserved, including
    duplicates. Other columns pass through; existing columns with an output name are overwritten. The job fails with
    ``TokenizerMismatchError`` if the ids differ from sentencepiece's. With ``check_every=1``, every text is
    validated in full in addition to its segments.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    fields = (
        {"ids": "array<int>", "decoded": "string"}
        if round_trip
        else {"ids": "array<int>"}
    )

    @F.arrow_udf(", ".join(f"{name} {data_type}" for name, data_type in fields.items()))
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(broadcast_model.value, check_every)
        for texts in arrays.iter_text_slices(batches, 4 * arrays.SLICE_BYTES):
            ids = codec.encode(texts, add_bos, add_eos)
            yield pa.StructArray.from_arrays(
                [ids, codec.decode(ids)] if round_trip else [ids], list(fields)
            )

    return with_struct_fields(docs, tokenize(text_or_empty(text_column)), *fields)


def decode(df: DataFrame, model: bytes, *, ids_column: str = "ids") -> DataFrame:
    """Decode each row's token ids into ``decoded``, overwriting the column if it exists.

    Null ids are skipped, and a null or empty list decodes to an empty string. An out-of-vocabulary id is an error.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def detokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(broadcast_model.value)
        for batch in batches:
            for row_slice in arrays.cuts(pc.list_value_length(batch).to_numpy()):
                yield codec.decode(batch[row_slice])

    ids = F.coalesce(F.array_compact(ids_column), F.array()).cast("array<int>")
    return df.withColumn("decoded", detokenize(ids))


def _build_adjacency_table(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return a dense index of the characters in multi-character pieces, and their adjacency matrix."""
    pairs = np.array(
        [
            (ord(left), ord(right))
            for piece in pieces
            for left, right in zip(piece, piece[1:])
        ],
        int,
    )
    code_points = np.unique(pairs)
    char_indices = np.zeros(arrays.NUM_CODE_POINTS, np.int32)
    char_indices[code_points] = np.arange(1, len(code_points) + 1)
    adjacency = np.zeros((len(code_points) + 1,) * 2, bool)
    adjacency[*char_indices[pairs.reshape(-1, 2)].T] = True
    return char_indices, adjacency


def _check_matches_reference(found: list, expected: list) -> None:
    if found != expected:
        n_mismatches = sum(
            actual != reference for actual, reference in zip(found, expected)
        )
        raise TokenizerMismatchError(
            f"{n_mismatches} of {len(found)} results differ from the sentencepiece library's"
        )
