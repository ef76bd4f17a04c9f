"""Text quality classifier using an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented as a set of hashed n-grams. Each binary feature is scaled by its log-count ratio between
the two classes, and a linear model with hinge loss is fitted to the scaled rows by dual coordinate descent
(Hsieh et al., 2008). Counts are computed over all labelled rows; the SVM is fitted on a bounded sample.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.llm import arrays
from lotline.llm.frames import bounded_sample, text_or_empty
from lotline.operators.fields import with_column_no_inline
from lotline.workspace import materialize_as_parquet

FEATURE_BITS = 20
NUM_FEATURES = 1 << FEATURE_BITS

# Character classes. The last three are word characters.
SPACE, LINE_BREAK, SYMBOL, LOWER, UPPER, DIGIT = range(6)

# Value of the constant feature used to fit the intercept.
INTERCEPT = 0.1

# Sigmoid slope: a text exactly on the margin scores about 0.95 or 0.05.
SCORE_SLOPE = 3.0


class Featurizer:
    """Convert texts to sets of hashed feature indices.

    Tokens are words, runs of symbols and line breaks. The features are token unigrams and bigrams; word-shape
    n-grams (``Word``, ``WORD``, ``1999``) up to trigrams, which generalize to unseen words; and the bucketed text
    length and distinct-bigram ratio, which binary features would otherwise lose.
    """

    def __init__(self) -> None:
        characters = arrays.all_characters()
        predicates = (
            np.char.isdigit,
            np.char.isupper,
            np.char.isalpha,
            lambda c: c == "\n",
            np.char.isspace,
        )
        char_classes = np.select(
            [predicate(characters) for predicate in predicates],
            [DIGIT, UPPER, LOWER, LINE_BREAK, SPACE],
            SYMBOL,
        )
        self._kinds = char_classes.astype(np.uint8)
        self._hash = arrays.RangeHasher()

    def __call__(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text offsets and the flattened feature indices. Even an empty text has features."""
        text_indices, tokens, shapes = self._tokens(texts)
        bigrams = _deduplicate_sorted(_hash_ngrams(text_indices, tokens, 2))
        n_tokens = np.bincount(text_indices, minlength=len(texts))
        distinct_ratio = np.bincount(
            bigrams >> FEATURE_BITS, minlength=len(texts)
        ) / np.maximum(n_tokens - 1, 1)
        text_stats = (
            -1 - np.rint(2 * np.log2(n_tokens + 1)),
            -100 - np.rint(10 * distinct_ratio),
        )
        keys = [
            bigrams,
            _hash_ngrams(text_indices, tokens, 1),
            *(_hash_ngrams(text_indices, shapes, n) for n in (1, 2, 3)),
        ]
        keys += [
            _hash_ngrams(np.arange(len(texts)), arrays.mix64(stat.astype(np.int64)), 1)
            for stat in text_stats
        ]
        keys = _deduplicate_sorted(np.concatenate(keys))
        return np.searchsorted(keys >> FEATURE_BITS, np.arange(len(texts) + 1)), (
            keys % NUM_FEATURES
        ).astype(np.int32)

    def _tokens(
        self, texts: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        code_points, text_offsets = arrays.to_code_points(texts)
        char_classes = self._kinds[code_points]
        run_offsets = arrays.find_run_offsets(np.minimum(char_classes, LOWER))
        is_token = char_classes[run_offsets[:-1]] != SPACE
        starts = run_offsets[:-1][is_token]
        ends = run_offsets[1:][is_token]
        tokens = self._hash(code_points, starts, ends)
        word_shapes = arrays.mix64(
            (char_classes[starts] * 8 + char_classes[ends - 1]).astype(np.int64) << 32
        )
        text_indices = arrays.offsets_to_parent_indices(
            np.searchsorted(starts, text_offsets)
        )
        return (
            text_indices,
            tokens,
            np.where(char_classes[starts] >= LOWER, word_shapes, tokens),
        )


@dataclass(frozen=True)
class Classifier:
    """Fitted model parameters: per-feature log-count ratios and weights, and the bias."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float


def train(
    labelled_docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    cost: float = 1.0,
    max_fit_rows: int = 20_000,
    max_fit_bytes: int = 48 << 20,
    seed: int = 0,
) -> Classifier:
    """Fit a classifier on rows labelled 0 or 1. Rows with any other label, including null, are excluded.

    The SVM is fitted on a seeded sample of at most ``max_fit_rows`` full texts and about ``max_fit_bytes`` bytes.
    Null text is treated as empty, rows are not deduplicated, and other columns are ignored. With no labelled rows,
    every text scores 0.5; with only one class, the model always predicts that class.
    """

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        featurizer = Featurizer()
        for batch in arrays.iter_batch_slices(batches):
            features = arrays.pack_binary(*featurizer(arrays.to_strings(batch["text"])))
            yield pa.record_batch({"label": batch["label"], "features": features})

    train_df = labelled_docs.filter(
        F.col(label_column).cast("double").isin(0, 1)
    ).select(
        F.col(id_column).alias("doc_id"),
        text_or_empty(text_column).alias("text"),
        F.col(label_column).cast("int").alias("label"),
    )
    train_df = materialize_as_parquet(train_df, "labelled")
    schema = "label int, features binary"
    ratios = log_count_ratios(
        _count_features_by_class(train_df.drop("doc_id").mapInArrow(featurize, schema))
    )
    sample_df = bounded_sample(train_df, max_fit_rows, max_fit_bytes, seed).mapInArrow(
        featurize, schema
    )
    examples = sorted(
        (bytes(row.features), row.label) for row in sample_df.take(max_fit_rows)
    )
    features = [np.frombuffer(raw, np.int32) for raw, _ in examples]
    signed_labels = [2 * label - 1 for _, label in examples]
    return Classifier(
        ratios, *dual_coordinate_descent(features, signed_labels, ratios, cost, seed)
    )


def score(
    docs: DataFrame, classifier: Classifier, *, text_column: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1, higher when label 1 is more likely) and ``predicted`` (1 if ``score >= 0.5``).

    All rows are preserved, and each is scored on its full text alone. Null and empty texts get the same score.
    Other columns pass through; existing columns with an output name are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (classifier.ratios, classifier.weights)
    )
    bias = classifier.bias

    @F.arrow_udf("double")
    def compute_margin(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        (ratios, weights), featurizer = broadcast_model.value, Featurizer()
        for texts in arrays.iter_text_slices(batches):
            offsets, features = featurizer(texts)
            scaled = ratios[features].astype(float)
            norms = np.sqrt(np.add.reduceat(scaled**2, offsets[:-1]))
            dot_products = np.add.reduceat(scaled * weights[features], offsets[:-1])
            yield pa.array(dot_products / np.where(norms > 0, norms, 1) + bias)

    scored = with_column_no_inline(
        docs,
        "score",
        1 / (1 + F.exp(-SCORE_SLOPE * compute_margin(text_or_empty(text_column)))),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def log_count_ratios(counts: np.ndarray, smoothing: float = 10.0) -> np.ndarray:
    """Return the log ratio of each feature's relative frequency in class 1 to that in class 0.

    Smoothing pseudocounts are split in proportion to class size, so an unseen feature has a log ratio of 0.
    """
    totals = counts.sum(axis=1, keepdims=True)
    if not totals.all():
        return np.zeros(counts.shape[1], np.float32)
    frequencies = counts / totals + smoothing / totals.sum()
    return np.log(frequencies[1] / frequencies[0]).astype(np.float32)


def dual_coordinate_descent(
    features: Sequence[np.ndarray],
    signed_labels: Sequence[int],
    ratios: np.ndarray,
    cost: float,
    seed: int = 0,
    tolerance: float = 0.05,
    max_passes: int = 40,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize ``|w|^2 / 2 + cost * hinge loss`` over L2-normalized rows."""
    weights, intercept = np.zeros(len(ratios)), 0.0
    norms = [float(np.linalg.norm(ratios[row])) for row in features]
    alphas = [0.0] * len(features)
    rng = np.random.default_rng(seed)
    for _ in range(max_passes):
        largest_step = 0.0
        for index in rng.permutation(len(features)):
            row, label, norm = features[index], signed_labels[index], norms[index]
            values = ratios[row] / (norm or 1)
            gradient = label * (weights[row] @ values + intercept * INTERCEPT) - 1
            curvature = bool(norm) + INTERCEPT**2
            step = (
                min(max(alphas[index] - gradient / curvature, 0), cost) - alphas[index]
            )
            if step:
                alphas[index] += step
                weights[row] += step * label * values
                intercept += step * label * INTERCEPT
                largest_step = max(largest_step, abs(step) * curvature)
        if largest_step < tolerance:
            break
    return weights.astype(np.float32), float(intercept * INTERCEPT)


def _count_features_by_class(df: DataFrame) -> np.ndarray:
    """Count the rows containing each feature, by class. Each partition is pre-aggregated before the shuffle."""
    page_size = NUM_FEATURES // 128

    def count_partition_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * NUM_FEATURES, np.int64)
        for batch in batches:
            offsets, features = arrays.unpack_binary(batch["features"], np.int32)
            np.add.at(
                counts,
                np.repeat(batch["label"].to_numpy(), np.diff(offsets)) * NUM_FEATURES
                + features,
                1,
            )
        indices = np.flatnonzero(counts)
        page_offsets = arrays.find_run_offsets(indices // page_size)
        list_columns = {
            "cells": arrays.to_list_array(page_offsets, indices.astype(np.int32)),
            "n": arrays.to_list_array(page_offsets, counts[indices]),
        }
        yield pa.record_batch(
            {"page": indices[page_offsets[:-1]] // page_size, **list_columns}
        )

    pages = df.mapInArrow(
        count_partition_features, "page long, cells array<int>, n array<long>"
    ).repartition("page")
    partial_counts = pages.select("page", F.inline(F.arrays_zip("cells", "n")))
    totals = (
        partial_counts.groupBy("page", "cells")
        .agg(F.sum("n").alias("n"))
        .drop("page")
        .toArrow()
    )
    counts = np.zeros(2 * NUM_FEATURES)
    counts[totals["cells"].to_numpy()] = totals["n"].to_numpy()
    return counts.reshape(2, NUM_FEATURES)


def _hash_ngrams(text_indices: np.ndarray, tokens: np.ndarray, n: int) -> np.ndarray:
    """Hash each n-gram within a text, packing the text index and feature index into one integer."""
    count = max(len(tokens) - n + 1, 0)
    hashes = tokens[:count]
    for offset in range(1, n):
        hashes = hashes * np.uint64(arrays.HASH_BASE) + tokens[offset : offset + count]
    keys = text_indices[:count] << FEATURE_BITS | (
        hashes >> np.uint64(64 - FEATURE_BITS)
    ).view(np.int64)
    return keys[text_indices[:count] == text_indices[n - 1 :]]


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[arrays.find_run_offsets(values)[:-1]]
