"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Every letter has a fixed random vector of +1 and -1. A trigram's vector binds (multiplies) its letters' vectors,
each rotated according to its position. A text's profile bundles (adds) the vectors of its trigrams, and a language's
prototype is the profile of all its training text. A text is assigned the language whose prototype has the highest
cosine similarity to its profile.

Trigrams are weighted by the square root of their frequency, so that a few function words or a frequently repeated
line cannot dominate the prediction. Weights are integers, which makes sums independent of aggregation order.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.llm import arrays
from lotline.llm.frames import text_or_empty, with_struct_fields

UNDETERMINED = "und"

LETTER_BITS = 21
WEIGHT_QUANTIZATION_STEPS = 4

# Number of trigram vectors unpacked per chunk.
TRIGRAMS_PER_STEP = 512


@dataclass(frozen=True)
class LetterVectorSpace:
    """Random letter vectors derived from the seed, so any script is supported without storing a lookup table."""

    dimensions: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if self.dimensions < 192 or self.dimensions % 64:
            raise ValueError("dimensions must be a multiple of 64, and at least 192")

    def bind(self, trigrams: np.ndarray) -> np.ndarray:
        """Return one vector of +1 and -1 per trigram. Signs are stored as bits, so multiplication is an XOR."""
        salts = arrays.mix64(np.arange(self.dimensions // 64) + (self.seed << 32))
        bits = np.zeros((len(trigrams), len(salts)), np.uint64)
        for position in range(3):
            letters = (trigrams >> (position * LETTER_BITS)) & ((1 << LETTER_BITS) - 1)
            bits ^= np.roll(
                arrays.mix64(letters.astype(np.uint64)[:, None] ^ salts),
                position,
                axis=1,
            )
        return (
            1 - 2 * np.unpackbits(bits.view(np.uint8), axis=1).view(np.int8)
        ).astype(np.float32)

    def bundle(
        self,
        n_profiles: int,
        trigrams: np.ndarray,
        trigram_indices: np.ndarray,
        profile_indices: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        """Sum weighted trigram vectors into ``n_profiles`` profiles.

        Profile ``profile_indices[i]`` has ``counts[i]`` occurrences of ``trigrams[trigram_indices[i]]``.
        ``trigram_indices`` must be sorted in ascending order.
        """
        profiles = np.zeros((n_profiles, self.dimensions))
        weights = np.rint(WEIGHT_QUANTIZATION_STEPS * np.sqrt(counts))
        exact_dtype = (
            np.float32
            if weights.max(initial=0) * TRIGRAMS_PER_STEP < 1 << 24
            else np.float64
        )
        for start in range(0, len(trigrams), TRIGRAMS_PER_STEP):
            vectors = self.bind(trigrams[start : start + TRIGRAMS_PER_STEP])
            chunk = slice(
                *np.searchsorted(trigram_indices, [start, start + len(vectors)])
            )
            in_chunk = np.bincount(profile_indices[chunk], minlength=n_profiles) > 0
            weight_matrix = np.zeros((n_profiles, len(vectors)), exact_dtype)
            weight_matrix[profile_indices[chunk], trigram_indices[chunk] - start] = (
                weights[chunk]
            )
            profiles[in_chunk] += weight_matrix[in_chunk] @ vectors
        return profiles


@dataclass(frozen=True)
class LanguagePrototypes:
    """A trained model with one unit-length prototype vector per language."""

    space: LetterVectorSpace
    languages: tuple[str, ...]
    vectors: np.ndarray


def learn_prototypes(
    docs_df: DataFrame,
    space: LetterVectorSpace = LetterVectorSpace(),
    *,
    text_column: str = "text",
    language_column: str = "lang",
    max_languages: int = 1000,
) -> LanguagePrototypes:
    """Train one prototype per language from all the text labelled with that language.

    Rows with a null or ``und`` label and texts without letters are ignored. Duplicate rows are counted each time.
    Empty input produces no prototypes. Raises ``ValueError`` if there are more than ``max_languages`` languages,
    which bounds the size of the broadcast model.
    """

    def count_trigrams_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        letter_table = _build_letter_table()
        for batch in arrays.iter_batch_slices(batches, 4 * arrays.SLICE_BYTES):
            languages = batch["lang"].dictionary_encode()
            texts = arrays.to_strings(batch["text"])
            trigrams, trigram_indices, lang_indices, counts = _count_trigrams(
                texts, languages.indices.to_numpy(), letter_table
            )
            yield pa.record_batch(
                {
                    "lang": languages.dictionary.take(lang_indices),
                    "trigram": trigrams[trigram_indices],
                    "n": counts,
                }
            )

    def build_partial_profiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch["lang"].dictionary_encode()
            labels = languages.dictionary
            lang_indices = languages.indices.to_numpy()
            trigrams = batch["trigram"].to_numpy()
            counts = batch["n"].to_numpy()
            profiles = space.bundle(
                len(labels), trigrams, np.arange(len(trigrams)), lang_indices, counts
            )
            yield pa.record_batch(
                {"lang": labels, "part": list(profiles.astype(np.int64))}
            )

    lang = F.col(language_column).cast("string")
    labelled_df = docs_df.filter(lang != UNDETERMINED).select(
        lang.alias("lang"), text_or_empty(text_column).alias("text")
    )
    partial_counts_df = labelled_df.mapInArrow(
        count_trigrams_by_language, "lang string, trigram long, n long"
    )
    frequencies_df = partial_counts_df.groupBy("lang", "trigram").agg(
        F.sum("n").alias("n")
    )
    partial_profiles_df = frequencies_df.mapInArrow(
        build_partial_profiles, "lang string, part array<long>"
    ).select("lang", F.posexplode("part"))
    sums_df = partial_profiles_df.groupBy("lang", "pos").agg(
        F.sum("col").alias("total")
    )
    profiles_df = sums_df.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("pos", "total")))["total"].alias("sum")
    )
    profile_rows = profiles_df.orderBy("lang").take(max_languages + 1)
    if len(profile_rows) > max_languages:
        raise ValueError(f"{language_column} holds more than {max_languages} languages")
    vectors = np.array([row["sum"] for row in profile_rows], float).reshape(
        -1, space.dimensions
    )
    return LanguagePrototypes(
        space, tuple(row.lang for row in profile_rows), _l2_normalize(vectors)
    )


def predict_language(
    docs_df: DataFrame, prototypes: LanguagePrototypes, *, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the nearest prototype's language, and ``score``, its cosine similarity clipped to [0, 1].

    All rows are preserved, including duplicates, and each is classified from its full text alone. Null or empty
    texts and texts without letters get ``und`` and a score of 0, as does every text if there are no prototypes.
    Ties are broken by language name. Other columns pass through; existing output columns are overwritten.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(
        (prototypes.languages, prototypes.vectors)
    )
    space = prototypes.space

    @F.arrow_udf("lang_pred string, score double")
    def predict_udf(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        (languages, vectors), letter_table = (
            broadcast_model.value,
            _build_letter_table(),
        )
        labels = pa.array([*languages, UNDETERMINED])
        for texts in arrays.iter_text_slices(text_batches, 2 * arrays.SLICE_BYTES):
            profiles = space.bundle(
                len(texts), *_count_trigrams(texts, np.arange(len(texts)), letter_table)
            )
            undetermined_scores = np.where(profiles.any(axis=1), -np.inf, np.inf)
            similarities = np.column_stack(
                [np.round(_l2_normalize(profiles) @ vectors.T, 12), undetermined_scores]
            )
            scores = similarities[:, :-1].max(axis=1, initial=0).clip(0, 1)
            yield pa.StructArray.from_arrays(
                [labels.take(similarities.argmax(axis=1)), scores],
                ["lang_pred", "score"],
            )

    return with_struct_fields(
        docs_df, predict_udf(text_or_empty(text_column)), "lang_pred", "score"
    )


def _build_letter_table() -> np.ndarray:
    """Build a lookup table that maps letters to their code points and all other characters to 0."""
    return np.where(
        np.char.isalpha(arrays.all_characters()), np.arange(arrays.NUM_CODE_POINTS), 0
    )


def _count_trigrams(
    texts: Sequence[str], profile_indices: np.ndarray, letter_table: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Count letter-centered trigrams per profile, in the sparse format expected by ``LetterVectorSpace.bundle``."""
    code_points, text_offsets = arrays.to_code_points([text.lower() for text in texts])
    code_points = letter_table[code_points]
    center_is_letter = code_points[1:-1] > 0
    trigrams = pa.array(
        (
            (code_points[:-2] << 2 * LETTER_BITS)
            | (code_points[1:-1] << LETTER_BITS)
            | code_points[2:]
        )[center_is_letter]
    )
    encoded = trigrams.dictionary_encode()
    trigram_profile_indices = np.repeat(profile_indices, np.diff(text_offsets))[:-1][
        center_is_letter
    ]
    pair_keys, counts = np.unique(
        encoded.indices.to_numpy().astype(np.int64) * len(texts)
        + trigram_profile_indices,
        return_counts=True,
    )
    return encoded.dictionary.to_numpy(), *np.divmod(pair_keys, len(texts)), counts


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
