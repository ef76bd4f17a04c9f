"""Jobs that run the corpus operators with production settings on a directory of Parquet tables.

The directory contains ``documents(doc_id, text, lang, source)``, ``labels(doc_id, quality)`` and
``embeddings(vec_id, embedding)``. Jobs report digests where the operator itself returns full texts or token lists,
so that two runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions.columns import decode
from lotline.llm import (
    embeddings,
    language,
    minhash,
    mixing,
    pieces,
    quality,
    repeats,
    secrets,
)
from lotline.operators.joins import broadcast_if_small
from lotline.sources.tables import table_path

# Training mixture configuration. Unlisted sources default to the web domain.
DOMAINS = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
    "science": ("src8",),
}
MIXTURE = (
    mixing.MixtureLevel(
        "domain", {"web": 0.45, "books": 0.25, "news": 0.2, "science": 0.1}
    ),
    mixing.MixtureLevel("lang", {"en": 0.55}, default=0.15),
    mixing.MixtureLevel("source"),
)
MIXTURE_SHARE = 0.75
MIXTURE_EPOCHS = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for credentials and return counts by kind, a digest of the pattern matches, and all spans."""

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs_df = read_documents(spark, data_dir)
    return secrets.scan(
        docs_df, secrets.train(secrets.generate_labelled_samples(docs_df))
    ).select(
        "doc_id",
        *map(count_spans, secrets.PATTERNS),
        F.sha2(
            serialize_spans(
                F.filter("spans", lambda span: span.kind != secrets.RANDOM_KIND)
            ),
            256,
        ).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
        count_spans(secrets.RANDOM_KIND),
    )


def dedup_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors with cosine similarity >= 0.95, marking the smallest id in each component as kept."""
    return embeddings.find_duplicate_components(
        spark.read.parquet(table_path(data_dir, "embeddings"))
    )


def dedup_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with weighted Jaccard >= 0.8 on five-word shingles, marking each cluster's smallest id as kept."""
    return minhash.find_duplicate_clusters(read_documents(spark, data_dir))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training mixture, with one row per sampled document and epoch."""
    mixture_df = training_mixture(read_documents(spark, data_dir))
    return mixture_df.select("doc_id", "domain", "lang", "source", "epoch", "n_tokens")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 80% of the documents."""
    predictions_df = with_languages(read_documents(spark, data_dir))
    return predictions_df.select(
        "doc_id", (_assign_fold(5) == 0).alias("held_out"), "lang_pred", "score"
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of at least 400 bytes and return removal counts and a digest of each remaining text."""
    return repeats.remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on two thirds of the labels."""
    docs_df = read_documents(spark, data_dir).select("doc_id", "text")
    is_held_out = _assign_fold(3) == 1
    labels_df = (
        spark.read.parquet(table_path(data_dir, "labels"))
        .select("doc_id", "quality")
        .filter(~is_held_out)
    )
    classifier = quality.train(
        docs_df.filter(~is_held_out).join(broadcast_if_small(labels_df), "doc_id")
    )
    return quality.score(docs_df, classifier).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with an EOS token and decode it; return the token count and digests of the ids and text."""
    return pieces.encode(
        read_documents(spark, data_dir), pieces.read_model(), round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def with_languages(docs_df: DataFrame) -> DataFrame:
    """Add ``lang_pred`` and ``score``, holding out 20% of the documents from training so accuracy can be measured."""
    return language.predict_language(
        docs_df, language.learn_prototypes(docs_df.filter(_assign_fold(5) != 0))
    )


def training_mixture(docs_df: DataFrame) -> DataFrame:
    """Sample documents according to ``MIXTURE``, adding ``domain``, ``epoch`` and ``n_tokens``."""
    domain = decode(
        F.col("source"),
        {source: name for name, sources in DOMAINS.items() for source in sources},
    )
    with_domain_df = docs_df.withColumn("domain", F.coalesce(domain, F.lit("web")))
    return mixing.sample_mixture(
        with_domain_df, MIXTURE, share=MIXTURE_SHARE, max_epochs=MIXTURE_EPOCHS
    )


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
