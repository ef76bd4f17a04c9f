import hashlib
import random

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from lotline.llm import jobs, pieces
from lotline.workspace import create_small_df
from tests.llm.support import make_documents_df, random_text
from tests.support import collect_by_key, rows, read_table_rows


@pytest.fixture(scope="module")
def model():
    return pieces.read_model()


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model)


@pytest.fixture(scope="module")
def codec(model):
    return pieces.Codec(model)


def test_merges_highest_score_first_and_leftmost_on_ties():
    assert pieces.merge_by_agenda("abc", {"ab": -2, "bc": -1}) == ["a", "bc"]
    assert pieces.merge_by_agenda("aaa", {"aa": -1}) == ["aa", "a"]
    assert pieces.merge_by_agenda(
        "abcd", {"ab": -3, "cd": -1, "abcd": -2, "bcd": -4}
    ) == ["abcd"]
    assert pieces.merge_by_agenda("", {}) == []


@settings(deadline=None)
@given(st.lists(st.text() | st.text(" ▁\n\tthean<s>/.=-é😀")))
def test_encoding_matches_sentencepiece_for_arbitrary_text(codec, library, texts):
    expected = [library.encode(text, add_bos=True, add_eos=True) for text in texts]
    assert codec.encode(texts, add_bos=True, add_eos=True).to_pylist() == expected


def test_incorrect_merge_raises_mismatch_error(model, monkeypatch):
    monkeypatch.setattr(
        pieces, "merge_by_agenda", lambda segment, scores: list(segment)
    )
    with pytest.raises(pieces.TokenizerMismatchError):
        pieces.Codec(model, check_every=1000).encode(["", "the text"])


def test_edge_case_rows_round_trip(spark, model, library):
    long_text = random_text(random.Random(1), 150_000, "bb")
    texts = [
        (1, None),
        (2, ""),
        (None, "  two  spaces </s>"),
        (3, "a" * 20_000),
        (3, "a" * 20_000),
        (4, long_text),
    ]
    encoded_df = pieces.encode(
        make_documents_df(spark, texts, found="mine", ids="old"), model
    )
    for (_, text), row in zip(
        texts, rows(pieces.decode(encoded_df, model)), strict=True
    ):
        assert (row["ids"], row["decoded"], row["found"]) == (
            library.encode(text or "") + [2],
            text or "",
            "mine",
        )
    assert pieces.encode(make_documents_df(spark, []), model).count() == 0


def test_decode_ignores_null_ids(spark, model, library):
    token_ids_df = create_small_df(
        spark, [(None,), ([],), ([None, *library.encode("ok")],)], "ids array<long>"
    )
    assert [row["decoded"] for row in rows(pieces.decode(token_ids_df, model))] == [
        "",
        "",
        "ok",
    ]


def test_job_matches_sentencepiece(spark, tiny_dir, library):
    expected = {}
    for doc in read_table_rows(tiny_dir, "documents"):
        ids = library.encode(doc["text"], add_eos=True)
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), library.decode(ids))
        ]
        expected[doc["doc_id"]] = (len(ids), *digests)
    result_df = jobs.tokenize_documents(spark, tiny_dir)
    assert (
        collect_by_key(result_df, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
        == expected
    )
