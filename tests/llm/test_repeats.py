import hashlib
import os
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotline.llm import jobs, repeats
from lotline.llm.suffix_order import build_suffix_array
from tests.llm.support import make_documents_df, random_text
from tests.support import collect_by_key, rows, read_table_rows


def brute_force_remove_repeats(
    texts: list[str | None], min_bytes: int
) -> list[tuple[list[dict], bytes]]:
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        text[start : start + min_bytes]
        for text in encoded
        for start in range(len(text) - min_bytes + 1)
    )
    results = []
    for text in encoded:
        repeat_mask = bytearray(len(text))
        for start in range(len(text) - min_bytes + 1):
            if counts[text[start : start + min_bytes]] > 1:
                repeat_mask[start : start + min_bytes] = b"\1" * min_bytes
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", repeat_mask)
        ]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_repeated in zip(text, repeat_mask)
                    if not is_repeated
                ),
            )
        )
    return results


def assert_equals_brute_force(spark, texts, config):
    result_df = repeats.remove_repeats(
        make_documents_df(spark, texts, doc="clash", spans="clash").repartition(3),
        config,
    )
    assert collect_by_key(result_df, "doc_id", "removed", "kept") == dict(
        enumerate(brute_force_remove_repeats(texts, config.min_bytes))
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"a", b"b", b"\0", b"ab" * 20]), max_size=12),
    st.sampled_from([0, 8, 24]),
)
def test_build_suffix_array_returns_sort_order_and_lcp(parts, shallow_depth):
    text = b"".join(parts)
    suffixes = [text[start : start + 60] for start in range(len(text))]
    suffix_array, lcp = build_suffix_array(suffixes, shallow_depth)
    ordered = [suffixes[index] for index in suffix_array]
    assert ordered == sorted(suffixes) and sorted(suffix_array) == list(
        range(len(text))
    )
    assert list(lcp[1:]) == [
        len(os.path.commonprefix(pair)) for pair in zip(ordered, ordered[1:])
    ]


def test_removes_injected_duplicate_passages(spark):
    rng = random.Random(1)
    passage = random_text(rng, 300)
    long_text = random_text(rng, 30_000, "cc")
    texts = [
        f"<{passage[:400]}>",
        f"[{passage[:400]}]",
        f"<{passage[500:899]}>",
        f"[{passage[500:899]}]",
    ]
    texts += [
        passage[1000:1200],
        passage[1200:1400],
        passage[1000:1400],
        f"{long_text[:700]}|{long_text[:700]}",
        long_text,
    ]
    texts += [
        "a" * 400,
        "b" * 401,
        "xyz" * 30_000,
        f"é{long_text[-300:]}ä",
        f"ũ{long_text[-300:]}ö",
        None,
        "",
        "short",
        "short",
    ]
    texts += [
        f"{long_text[40_000:41_000]}{n}{long_text[41_000 + n : 42_000]}"
        for n in range(5)
    ]
    assert_equals_brute_force(spark, texts, repeats.RepeatSearchConfig())


@pytest.mark.parametrize(("size", "pieces_per_sort"), [(14, 20_000), (12, 40), (2, 2)])
def test_removes_dense_repeats_with_and_without_anchor_skew(
    spark, size, pieces_per_sort
):
    rng = random.Random(size)
    alphabet = "ab" if size > 2 else [chr(code) for code in range(33, 127)]
    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(0, 45))) for _ in range(70)
    ] + ["ab" * 40]
    assert_equals_brute_force(
        spark, texts, repeats.RepeatSearchConfig(size, pieces_per_sort)
    )


def test_handles_duplicate_rows_duplicate_ids_and_empty_input(spark):
    texts = [
        (1, "abcdefgh"),
        (1, "abcdefgh"),
        (1, "ijklmnop"),
        (None, "qrstuvwx"),
        (None, "..ijklm"),
    ]
    cleaned_df = repeats.remove_repeats(
        make_documents_df(spark, texts), repeats.RepeatSearchConfig(5)
    )
    actual = Counter((row["doc_id"], row["kept"]) for row in rows(cleaned_df))
    assert actual == Counter(
        [(1, b""), (1, b""), (1, b"nop"), (None, b"qrstuvwx"), (None, b"..")]
    )
    assert repeats.remove_repeats(make_documents_df(spark, [])).count() == 0


def test_job_matches_brute_force(spark, tiny_dir):
    texts = collect_by_key(read_table_rows(tiny_dir, "documents"), "doc_id", "text")
    expected = {
        doc_id: (
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in zip(
            texts.items(), brute_force_remove_repeats(list(texts.values()), 400)
        )
    }
    result_df = jobs.remove_repeated_passages(spark, tiny_dir)
    assert (
        collect_by_key(
            result_df, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"
        )
        == expected
    )


def test_job_matches_passages_by_bytes_and_reports_input_size(spark, tmp_path):
    # Two synthetic 60-word passages, 299 and 479 bytes long.
    short_text, long_text = (
        " ".join(f"{stem}{n:02}" for n in range(60)) for stem in ("ab", "cdefg")
    )
    texts = [
        f"<{short_text}>",
        f"[{short_text}]",
        f"<{long_text}>",
        f"[{long_text}]",
        long_text.upper(),
    ]
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_by_key(
        jobs.remove_repeated_passages(spark, str(tmp_path)),
        "doc_id",
        "n_bytes",
        "n_removed",
    )
    assert actual == {
        0: (301, 0),
        1: (301, 0),
        2: (481, 479),
        3: (481, 479),
        4: (479, 0),
    }
