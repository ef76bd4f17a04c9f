"""Detect credentials in text using regex patterns and a statistical randomness score.

Two character-level Markov models are trained on labelled strings, one on random keys and one on ordinary
identifiers. A long token is flagged if it is much more likely under the first model than the second. This catches
keys that match no pattern without flagging long names and paths, as an entropy threshold would.
"""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm import arrays
from lotline.llm.frames import bounded_sample, select_id_and_text, text_or_empty
from lotline.operators.fields import with_column_no_inline
from lotline.workspace import create_small_df, materialize_as_parquet

# Secret kind -> (regex, minimum secret length). The last capture group is the secret itself.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}

# Span kind for model-detected secrets, and the regex for the candidate tokens that the models score.
RANDOM_KIND = "random"
CANDIDATE_PATTERN = r"([A-Za-z0-9+/_-]{16,})={0,2}"

SECRET_KINDS = (*PATTERNS, RANDOM_KIND)
SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, secret_start: int>>"

BASE64 = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"

# Model vocabulary. The first symbol is used for start-of-string padding and out-of-vocabulary characters.
ALPHABET = f" {BASE64}_-"

# Alphabets commonly used to encode keys.
KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.digits + string.ascii_lowercase,
    BASE64[:62],
    BASE64[:62] + "-_",
    BASE64,
)

# Words that are common in source code identifiers and paths but underrepresented in a prose corpus.
CODE_WORDS = """
    abstract access account adapter address application args array async attribute authentication base buffer
    builder button cache callback change check child class click client column command component config connection
    container content context controller convert count create current data database default delete descriptor
    development directory display document download element enabled engine environment error event exception
    execute factory field file filter find format function generate get group handler header helper http image
    implementation import include index information initialize input instance interface internal item java json
    key layout length library list listener load local lock log main manager map max message method min model
    module name network node notification number object offset option output package page parameter parse path
    payment point pool position process product property provider proxy public python query queue read record
    register remove render repository request resource response result retry row schema search security select
    serialize server service session set settings share size source specific src start state static status
    storage stream string style system table target task template test text thread timeout transaction type
    update url user usr util validate value version view width window with worker wrapper write
""".split()


@dataclass(frozen=True)
class SecretDetector:
    """Token classifier based on per-trigram log-likelihood ratios (key vs. identifier), in bits.

    A token is a secret if it scores at least ``min_bits`` in total and ``min_bits_per_character`` on average.
    """

    log_ratios: np.ndarray
    min_bits: float = 20.0
    min_bits_per_character: float = 1.0

    def log_likelihood_ratio(self, token: str) -> float:
        """Return the token's score in bits; positive if it is more likely under the key model."""
        symbols = np.array(
            [0, 0, *(max(ALPHABET.find(character), 0) for character in token)]
        )
        return float(self.log_ratios[symbols[:-2], symbols[1:-1], symbols[2:]].sum())

    def is_secret(self, token: str) -> bool:
        """Return whether the token meets both thresholds."""
        return self.log_likelihood_ratio(token) >= max(
            self.min_bits, self.min_bits_per_character * len(token)
        )


def train(
    samples: DataFrame, *, value_column: str = "value", label_column: str = "is_secret"
) -> SecretDetector:
    """Fit both models on labelled strings. Spark counts the trigrams; the alphabet size bounds the collected result.

    Rows with a null or empty value or a null label are ignored, and duplicate rows count each time. Unless both
    labels are present, the models flag nothing and a scan returns only pattern matches.
    """
    padded = F.concat(
        F.lit("  "), F.regexp_replace(value_column, f"[^{re.escape(ALPHABET)}]", " ")
    )
    trigrams = F.explode(F.regexp_extract_all(padded, F.lit("(?=(...))"), 1))
    labelled_trigrams = samples.select(
        F.col(label_column).cast("boolean").alias("label"), trigrams.alias("trigram")
    )
    table = (
        labelled_trigrams.filter("label IS NOT NULL")
        .groupBy("label", "trigram")
        .count()
        .toArrow()
    )
    symbols = np.array(
        [
            ALPHABET.index(character)
            for character in "".join(table["trigram"].to_pylist())
        ],
        int,
    )
    counts = np.zeros((2, *[len(ALPHABET)] * 3))
    counts[table["label"].to_numpy().astype(int), *symbols.reshape(-1, 3).T] = table[
        "count"
    ].to_numpy()
    identifier_counts, secret_counts = counts
    if not (identifier_counts.any() and secret_counts.any()):
        return SecretDetector(np.zeros(secret_counts.shape, np.float32))
    return SecretDetector(
        np.log2(
            transition_probabilities(secret_counts)
            / transition_probabilities(identifier_counts)
        ).astype(np.float32)
    )


def transition_probabilities(counts: np.ndarray, prior: float = 30.0) -> np.ndarray:
    """Return P(symbol | previous two), smoothing each order toward the next lower with ``prior`` pseudocounts."""
    probabilities = np.full(len(counts), 1 / len(counts))
    for ngram_counts in (counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
        probabilities = (ngram_counts + prior * probabilities) / (
            ngram_counts.sum(axis=-1, keepdims=True) + prior
        )
    return probabilities


def generate_labelled_samples(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_docs: int = 2000,
    max_bytes: int = 1 << 20,
    num_keys: int = 35_000,
) -> DataFrame:
    """Generate synthetic ``value, is_secret`` training rows for use when no hand-labelled data is available.

    Positive samples are ``num_keys`` seeded random strings in common key alphabets. Negative samples are identifiers
    in common naming styles, built from ``CODE_WORDS`` and from the words and numbers in a bounded sample of ``docs``,
    plus runs of a single character, as found in separator lines and placeholders.
    """
    spark = docs.sparkSession
    sample = bounded_sample(
        select_id_and_text(docs, id_column, text_column), max_docs, max_bytes
    )
    word_pattern = r"(?:[A-Z]?[a-z]{1,24}|[0-9]{1,20})(?![A-Za-z0-9])"
    matches = F.regexp_extract_all(
        "text",
        F.lit(
            rf"(?<![A-Za-z0-9]){word_pattern}(?:[^A-Za-z0-9]{{1,3}}{word_pattern}){{0,2}}"
        ),
        0,
    )
    lowercased = F.translate("phrase", string.ascii_uppercase, string.ascii_lowercase)
    prose_phrases = sample.select(F.explode(matches).alias("phrase")).select(
        F.split(lowercased, "[^a-z0-9]+")
    )
    sampled_words = [
        F.lit(CODE_WORDS)[_hash_bucket(len(CODE_WORDS), F.col("id"), F.lit(i))]
        for i in range(3)
    ]
    numeric_suffix = F.substring(
        F.abs(F.hash("id").cast("long")).cast("string"),
        1,
        _hash_bucket(32, F.col("id")) - 23,
    )
    code_phrases = spark.range(num_keys).select(
        F.array_remove(F.array(*sampled_words, numeric_suffix), "")
    )
    phrases = prose_phrases.union(code_phrases).toDF("words").distinct()
    names = phrases.select(_format_identifier(F.col("words")).alias("name"))
    name = F.col("name")
    identifiers = names.select(
        F.when(_hash_bucket(4, name) == 0, _ascii_upper(name)).otherwise(name),
        F.lit(False),
    )
    placeholders = create_small_df(
        spark,
        [(symbol * 40, False) for symbol in ALPHABET * 10],
        "value string, is_secret boolean",
    )
    labelled = identifiers.union(placeholders).union(
        _generate_random_keys(spark, num_keys).select("key", F.lit(True))
    )
    return materialize_as_parquet(labelled.toDF("value", "is_secret"), "samples")


def scan(
    docs: DataFrame, detector: SecretDetector, *, text_column: str = "text"
) -> DataFrame:
    """Add ``spans``: all secrets detected in the full text, sorted by start and then in ``SECRET_KINDS`` order.

    Offsets are zero-based code points, and ``end`` is exclusive. An ``assign`` span starts at the variable name,
    and its value starts at ``secret_start``. Matches of the same kind never overlap; those of different kinds may.
    The models add a ``random`` span unless a pattern match covers the token. Null or empty text has no spans.
    All rows are preserved, including duplicates. Other columns pass through; an existing ``spans`` is replaced.
    """
    span_type = pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "secret_start": pa.int32(),
        }
    )

    @F.arrow_udf(SPANS_SCHEMA)
    def find_secrets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays.iter_text_slices(batches):
            yield pa.array(_find_spans(texts, detector), pa.list_(span_type))

    return with_column_no_inline(
        docs, "spans", find_secrets(text_or_empty(text_column))
    )


def redact(
    docs: DataFrame,
    detector: SecretDetector,
    *,
    text_column: str = "text",
    mask: str = "<SECRET>",
) -> DataFrame:
    """Replace each secret detected by ``scan`` with ``mask``, merging overlapping secrets into one mask.

    Variable names in assignments are preserved. Null text stays null; no rows are dropped or other columns changed.
    """

    def mask_spans(text: str, spans: list[tuple]) -> str:
        unmasked_parts, cursor = [], 0
        for start, end in sorted(
            (secret_start, end) for _, _, end, secret_start in spans
        ):
            if start >= cursor:
                unmasked_parts.append(text[cursor:start])
            cursor = max(cursor, end)
        return mask.join([*unmasked_parts, text[cursor:]])

    @F.arrow_udf("string")
    def redact_secrets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays.iter_text_slices(batches):
            yield pa.array(
                map(mask_spans, texts, _find_spans(texts, detector)), pa.string()
            )

    return docs.withColumn(
        text_column,
        F.when(
            F.col(text_column).isNotNull(), redact_secrets(text_or_empty(text_column))
        ),
    )


def _find_spans(
    texts: list[str], detector: SecretDetector
) -> list[list[tuple[str, int, int, int]]]:
    text_array = pa.array(texts, pa.large_string())

    def iter_matches(pattern: str) -> Iterator[tuple[int, re.Match]]:
        # Prefilter with Arrow's regex engine so the slower search for offsets runs only on the few matching texts.
        for index in np.flatnonzero(pc.match_substring_regex(text_array, pattern)):
            for match in re.finditer(pattern, texts[index], re.ASCII):
                yield index, match

    spans = [[] for _ in texts]
    covered = [bytearray(len(text)) for text in texts]
    for kind, (pattern, min_length) in PATTERNS.items():
        for index, match in iter_matches(pattern):
            if len(match[1]) >= min_length:
                spans[index].append((kind, *match.span(), match.start(1)))
                covered[index][slice(*match.span())] = b"\1" * len(match[0])
    for index, match in iter_matches(CANDIDATE_PATTERN):
        if 0 in covered[index][slice(*match.span(1))] and detector.is_secret(match[1]):
            spans[index].append((RANDOM_KIND, *match.span(), match.start()))
    return [sorted(text_spans, key=lambda span: span[1]) for text_spans in spans]


def _generate_random_keys(spark: SparkSession, num_keys: int) -> DataFrame:
    digest = F.base64(F.unhex(F.sha2(F.col("id").cast("string"), 384)))
    encodings = F.array(
        *[
            F.translate(digest, BASE64, (alphabet * 4)[:64])
            for alphabet in KEY_ALPHABETS
        ]
    )
    key = encodings[(F.col("id") % len(KEY_ALPHABETS)).cast("int")]
    return spark.range(num_keys).select(
        F.substring(key, 1, 20 + _hash_bucket(44, F.col("id"))).alias("key")
    )


def _format_identifier(words: Column) -> Column:
    """Join the words into an identifier, choosing the naming style by their hash."""
    capitalised = F.transform(
        words,
        lambda w: F.concat(_ascii_upper(F.substring(w, 1, 1)), F.substr(w, F.lit(2))),
    )
    styles = [
        (capitalised, ""),
        (capitalised, "_"),
        *((words, separator) for separator in ("", "_", "-", "/")),
    ]
    style_index = _hash_bucket(len(styles), words)
    return F.coalesce(
        *[
            F.when(style_index == i, F.array_join(*join_args))
            for i, join_args in enumerate(styles)
        ]
    )


def _ascii_upper(ascii_text: Column) -> Column:
    """Uppercase ASCII text. Avoids ``upper``, which takes seconds per executor to load Unicode case tables."""
    return F.translate(ascii_text, string.ascii_lowercase, string.ascii_uppercase)


def _hash_bucket(num_buckets: int, *keys: Column) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets)).cast("int")
