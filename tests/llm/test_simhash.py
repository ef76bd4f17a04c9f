import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from lotline.llm import simhash
from lotline.workspace import create_small_df
from tests.llm.support import make_documents_df, random_text, uses_python_workers
from tests.support import collect_by_key, rows

SCHEMA = "doc_id long, fingerprint long"


def to_signed_int64(bits: int) -> int:
    return int.from_bytes(bits.to_bytes(8), signed=True)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % (1 << 64)).bit_count()


def reference_fingerprint(text: str) -> int:
    counts = Counter(re.findall(r"[^\W_]+", text.lower()))
    weighted_hashes = [
        (xxhash.xxh64_intdigest(term.encode(), 42), min(n, 2) * min(len(term), 12))
        for term, n in counts.items()
    ]
    return to_signed_int64(
        sum(
            (sum(w if bits >> bit & 1 else -w for bits, w in weighted_hashes) > 0)
            << bit
            for bit in range(64)
        )
    )


def test_fingerprints_match_reference_implementation(spark):
    rng = random.Random(1)
    texts = [
        random_text(rng, size, language)
        for size in (1, 2, 30, 500)
        for language in ("aa", "bb", "cc")
    ]
    texts += [None, "", "?!", "ab cd", "A a, a. a 9", "x" * 50, "ka " * 400_000 + "end"]
    fingerprints_df = simhash.compute_fingerprints(
        make_documents_df(spark, texts, term="clash", fingerprint="clash")
    )
    assert not uses_python_workers(fingerprints_df)
    assert collect_by_key(fingerprints_df, "doc_id", "fingerprint") == {
        n: reference_fingerprint(text or "") for n, text in enumerate(texts)
    }


def test_handles_duplicate_rows_duplicate_ids_and_empty_input(spark):
    actual = rows(
        simhash.compute_fingerprints(
            make_documents_df(
                spark, [(1, "one"), (1, "one"), (1, "two"), (None, "one")]
            )
        )
    )
    expected = [
        (1, reference_fingerprint("one")),
        (1, reference_fingerprint("two")),
        (None, reference_fingerprint("one")),
    ]
    assert Counter(tuple(row.values()) for row in actual) == Counter(expected)
    assert (
        simhash.with_neighbors(
            simhash.compute_fingerprints(make_documents_df(spark, []))
        ).count()
        == 0
    )


def test_similarity_decreases_as_texts_diverge(spark):
    rng = random.Random(2)
    text = random_text(rng, 600)
    other_text = random_text(rng, 600, "bb")
    fingerprints_df = simhash.compute_fingerprints(
        make_documents_df(
            spark, [text, text + " more", text[:1900] + other_text[:1900], other_text]
        )
    )
    similarity = simhash.hamming_similarity(
        F.col("fingerprint"), F.lit(reference_fingerprint(text))
    )
    identical, near_duplicate, half_overlap, unrelated = [
        row[0] for row in fingerprints_df.orderBy("doc_id").select(similarity).collect()
    ]
    assert 1 == identical >= near_duplicate > 0.9 > half_overlap > unrelated


@pytest.mark.parametrize(("radius", "blocks"), [(3, 6), (6, 7)])
def test_radius_search_matches_brute_force(spark, radius, blocks):
    rng = random.Random(3)
    centers = [rng.getrandbits(64) for _ in range(20)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(450)
    ]
    values = [
        to_signed_int64(rng.choice([centers[0], rng.choice(centers)]) ^ mask)
        for mask in flip_masks
    ]
    fingerprints_df = create_small_df(
        spark, [*enumerate(values), (999, None)], SCHEMA
    ).withColumn("table", F.lit("mine"))
    neighbor_ids = [
        [
            n
            for n, other in enumerate(values)
            if hamming_distance(value, other) <= radius
        ]
        for value in values
    ]
    neighbors_df = simhash.with_neighbors(fingerprints_df, radius, blocks, page_rows=16)
    actual = collect_by_key(neighbors_df, "doc_id", "n_near", "first_near_id", "table")
    assert actual == {
        n: (len(ids) - 1, ids[0], "mine") for n, ids in enumerate(neighbor_ids)
    } | {999: (0, 999, "mine")}
    expected_pairs = [
        (a, b, hamming_distance(a, b))
        for a, b in combinations(sorted(set(values)), 2)
        if hamming_distance(a, b) <= radius
    ]
    assert (
        sorted(
            map(
                tuple,
                simhash.find_near_pairs(fingerprints_df, radius, blocks).collect(),
            )
        )
        == expected_pairs
    )
