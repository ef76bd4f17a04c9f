"""Five-stage pipeline that turns raw documents into a tokenized training mixture.

Every stage takes the Spark session, the previous stage's output and the table directory. All but the last return
``doc_id, text, lang, source, n_chars`` and drop any other column. Empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm import jobs, language, minhash, pieces, secrets
from lotline.workspace import materialize_as_parquet

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Unrelated profiles have a cosine similarity of 0 +/- 0.022, so a text scoring below this matches no trained language.
MIN_LANGUAGE_SCORE = 0.07

# Texts of one or two words have too few trigrams to score above that noise, so they are exempt from the threshold.
MIN_CHARS_FOR_LANGUAGE_ID = 12


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written in one of the corpus languages and set ``lang`` to the predicted language.

    Texts that are null, empty or contain no letters are dropped. Other texts too short to classify are kept.
    Duplicate rows are either all kept or all dropped.
    """
    is_plausible = (F.col("score") >= MIN_LANGUAGE_SCORE) | (
        F.length("text") < MIN_CHARS_FOR_LANGUAGE_ID
    )
    is_known = (F.col("lang_pred") != language.UNDETERMINED) & is_plausible
    return (
        jobs.with_languages(docs)
        .filter(is_known)
        .withColumn("lang", F.col("lang_pred"))
        .select(*DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id. Repeated rows and empty texts are deduplicated too."""
    return minhash.drop_duplicates(docs.select(*DOCUMENT_COLUMNS))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    redacted = secrets.redact(
        docs, secrets.train(secrets.generate_labelled_samples(docs))
    )
    return redacted.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the target domain, language and source weights.

    A document appears once for each epoch in which it is sampled. Documents with no words are never sampled.
    """
    return jobs.training_mixture(docs).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ids plus an EOS id and flag lossless round trips. Null text is treated as empty."""
    return pieces.encode(docs, pieces.read_model(), round_trip=True).select(
        "doc_id",
        "lang",
        "source",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet in the shared directory."""
    docs = jobs.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
