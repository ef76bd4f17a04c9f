"""Tests for secret detection and redaction. All credentials in this file are fake."""

import hashlib
import random
import re
import string

import pytest

from lotline.llm import jobs, secrets
from lotline.workspace import create_small_df
from tests.llm.support import make_documents_df, random_text
from tests.support import collect_by_key, rows, read_table_rows

KEY = "q7ZxK2mVp9LrT4wYb8NcJ3hF"
HEX = "0123456789abcdef01234567"


def find_pattern_spans(text: str) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def detector(spark):
    return secrets.train(
        secrets.generate_labelled_samples(
            make_documents_df(spark, [random_text(random.Random(1), 3000), None])
        )
    )


def scan_texts(spark, detector, texts):
    spans_by_doc = collect_by_key(
        secrets.scan(make_documents_df(spark, texts, spans="old"), detector),
        "doc_id",
        "spans",
    )
    return [
        [(span["kind"], span["start"], span["end"]) for span in spans_by_doc[doc_id]]
        for doc_id in range(len(texts))
    ]


def test_pattern_spans_match_reference_regex_search(spark, detector):
    parts = [
        "Token",
        "API_KEY",
        "apikey",
        "paſſword",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "é😀",
        "AKIA",
        "ABCD2345",
        HEX[:12],
    ]
    rng = random.Random(2)
    texts = ["".join(rng.choices(parts, k=14)) for _ in range(600)]
    texts += [
        None,
        "",
        "token=token: abcdefg",
        "secret=12345",
        HEX[:23],
        "AKIA" + "A" * 15,
        "😀 " * 300_000 + HEX,
    ]
    for text, spans in zip(texts, scan_texts(spark, detector, texts)):
        assert [span for span in spans if span[0] != "random"] == find_pattern_spans(
            text or ""
        )


def test_models_detect_keys_missed_by_patterns(spark, detector):
    assert scan_texts(
        spark, detector, [f"é Bearer {KEY}==", f"token={KEY}", f"passwd: '{HEX}'"]
    ) == [
        [("random", 9, 35)],
        [("assign", 0, 30)],
        [("assign", 0, 33), ("hex", 9, 33)],
    ]


def test_detector_flags_unseen_keys_but_not_identifiers(detector):
    rng = random.Random(3)
    alphabets = (
        string.ascii_letters + string.digits,
        "0123456789ABCDEF",
        string.ascii_lowercase + string.digits,
    )
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(24, 48)))
        for alphabet in alphabets
        for _ in range(200)
    ]
    assert sum(map(detector.is_secret, keys)) >= 0.97 * len(keys)
    non_secrets = """AbstractSingletonProxyFactoryBean getElementsByTagName MAXIMUM_RECURSION_DEPTH internationalization
        /usr/share/doc/examples com/example/project/Main snake_case_variable_2 2024-01-15-quarterly-report
        4111111111111111 XMLHttpRequestUpload -------------------- aaaaaaaaaaaaaaaaaaaa""".split()
    assert [value for value in non_secrets if detector.is_secret(value)] == []


def test_training_fits_labels_and_handles_edge_cases(spark):
    schema = "value string, is_secret boolean"
    samples = [("xyz" * 9, True), ("abc" * 9, False)] * 20 + [
        (None, True),
        ("", False),
        ("abc", None),
        ("é\n", False),
    ]
    detector = secrets.train(create_small_df(spark, samples, schema))
    assert detector.is_secret("xyz" * 6) and not detector.is_secret("abc" * 6)
    for insufficient_samples in ([], [(KEY, True)]):
        assert not secrets.train(
            create_small_df(spark, insufficient_samples, schema)
        ).is_secret(KEY)


def test_redaction_masks_only_secret_values(spark, detector):
    texts = [
        (1, f'a token = "{HEX}" b {KEY}'),
        (2, None),
        (3, ""),
        (None, "plain"),
        (None, "plain"),
    ]
    redacted = rows(
        secrets.redact(make_documents_df(spark, texts, spans="mine"), detector)
    )
    assert [row["text"] for row in redacted] == [
        'a token = "<SECRET>" b <SECRET>',
        None,
        "",
        "plain",
        "plain",
    ]
    assert {row["spans"] for row in redacted} == {"mine"}
    assert secrets.scan(make_documents_df(spark, []), detector).count() == 0


def test_job_reports_every_document(spark, data_root):
    results = collect_by_key(
        jobs.scan_secrets(spark, str(data_root / "sf0.01")), "doc_id"
    )
    docs = read_table_rows(data_root / "sf0.01", "documents")
    assert len(results) == len(docs) and any(
        row["n_assign"] for row in results.values()
    )
    for doc in docs:
        spans = ",".join(
            ":".join(map(str, span)) for span in find_pattern_spans(doc["text"])
        )
        row = results[doc["doc_id"]]
        assert (row["spans"], row["base_sha256"]) == (
            spans,
            hashlib.sha256(spans.encode()).hexdigest(),
        )
        assert (row["n_assign"], row["n_access"], row["n_hex"]) == tuple(
            map(spans.count, secrets.PATTERNS)
        )
