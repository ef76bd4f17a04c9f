import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from lotline.llm import jobs, language
from lotline.workspace import create_small_df
from tests.llm.support import SYLLABLES, make_documents_df, random_text
from tests.support import collect_by_key, rows, read_table_rows

SCHEMA = "lang string, text string"


def reference_profile(space: language.LetterVectorSpace, text: str) -> np.ndarray:
    padded_words = [f"\0{word}\0" for word in re.findall(r"[^\W\d_]+", text.lower())]
    trigram_counts = Counter(
        word[start : start + 3]
        for word in padded_words
        for start in range(len(word) - 2)
    )
    vectors = space.bind(
        np.array([ord(a) << 42 | ord(b) << 21 | ord(c) for a, b, c in trigram_counts])
    )
    profile = np.rint(4 * np.sqrt(list(trigram_counts.values()))) @ vectors
    return profile / np.linalg.norm(profile)


@pytest.fixture(scope="module")
def training():
    rng = random.Random(1)
    return [
        (lang, random_text(rng, 200, lang)) for lang in SYLLABLES for _ in range(10)
    ]


@pytest.fixture(scope="module")
def prototypes(spark, training):
    invalid_rows = [
        (None, "nobody's words"),
        ("und", "unknown words"),
        ("dd", "123"),
        ("aa", None),
        ("bb", ""),
    ]
    return language.learn_prototypes(
        create_small_df(spark, training + invalid_rows, SCHEMA).repartition(4)
    )


def test_scores_match_reference_implementation(spark, training, prototypes):
    text_by_lang = {
        lang: " ".join(text for label, text in training if label == lang)
        for lang in SYLLABLES
    }
    assert prototypes.languages == tuple(text_by_lang)
    assert prototypes.vectors == pytest.approx(
        np.array(
            [
                reference_profile(prototypes.space, text)
                for text in text_by_lang.values()
            ]
        )
    )
    held_out = [
        (lang, random_text(random.Random(size), size, lang).title())
        for lang in SYLLABLES
        for size in (4, 50, 200_000)
    ]
    predictions = collect_by_key(
        language.predict_language(
            make_documents_df(spark, [text for _, text in held_out]), prototypes
        ),
        "doc_id",
    )
    for doc_id, (lang, text) in enumerate(held_out):
        cosine = reference_profile(prototypes.space, text) @ reference_profile(
            prototypes.space, text_by_lang[lang]
        )
        assert (predictions[doc_id]["lang_pred"], predictions[doc_id]["score"]) == (
            lang,
            pytest.approx(cosine),
        )


def test_trigram_vectors_depend_on_letter_order():
    forward, backward = language.LetterVectorSpace().bind(
        np.array([1 << 42 | 2 << 21 | 3, 3 << 42 | 2 << 21 | 1])
    )
    assert abs(forward @ backward) < 0.1 * len(forward)


def test_handles_edge_case_rows_and_column_name_collisions(spark, prototypes):
    texts = [
        (1, None),
        (2, ""),
        (3, "12 ?! 😀"),
        (None, "kari tomu"),
        (None, "kari tomu"),
    ]
    predictions = rows(
        language.predict_language(
            make_documents_df(spark, texts, found="mine", score="old", lang="cc"),
            prototypes,
        )
    )
    assert [(row["lang_pred"], row["score"] > 0) for row in predictions] == [
        ("und", False)
    ] * 3 + [("aa", True)] * 2
    assert {row["found"] for row in predictions} == {"mine"}
    assert (
        language.predict_language(make_documents_df(spark, []), prototypes).count() == 0
    )


def test_handles_ties_empty_training_set_and_language_limit(spark):
    docs = make_documents_df(spark, ["kari"])
    tied_training_df = create_small_df(spark, [("zz", "kari"), ("yy", "kari")], SCHEMA)
    assert language.predict_language(
        docs, language.learn_prototypes(tied_training_df)
    ).first()[2:] == ("yy", 1)
    assert language.predict_language(
        docs, language.learn_prototypes(tied_training_df.limit(0))
    ).first()[2:] == ("und", 0)
    with pytest.raises(ValueError, match="more than 1"):
        language.learn_prototypes(tied_training_df, max_languages=1)


def test_job_is_accurate_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels = collect_by_key(read_table_rows(data_dir, "documents"), "doc_id", "lang")
    predictions = collect_by_key(jobs.identify_languages(spark, data_dir), "doc_id")
    held_out_ids = [doc_id for doc_id in labels if zlib.crc32(b"%d" % doc_id) % 5 == 0]
    assert {doc_id for doc_id, row in predictions.items() if row["held_out"]} == set(
        held_out_ids
    )
    assert (
        np.mean(
            [
                predictions[doc_id]["lang_pred"] == labels[doc_id]
                for doc_id in held_out_ids
            ]
        )
        >= 0.98
    )
