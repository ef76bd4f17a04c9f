import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from lotline.llm import jobs, minhash
from lotline.llm.verification import link_buckets
from lotline.workspace import create_small_df
from tests.llm.support import make_documents_df, random_text, random_words
from tests.support import collect_by_key, reference_components, rows, read_table_rows


def brute_force_clusters(texts: dict[int, str]) -> dict[int, int]:
    def count_shingles(text):
        tokens = re.findall(r"[^\W_]+", text.lower())
        return Counter(
            tuple(tokens[start : start + 5])
            for start in range(max(len(tokens) - 4, bool(tokens)))
        )

    counts = {text: count_shingles(text) for text in set(texts.values())}
    doc_frequency = Counter(
        shingle for shingles in counts.values() for shingle in shingles
    )
    idf = {
        shingle: 1 + math.log(1.05 / (n / len(counts) + 0.05))
        for shingle, n in doc_frequency.items()
    }
    total_weights = {
        text: sum(n * idf[shingle] for shingle, n in shingles.items())
        for text, shingles in counts.items()
    }

    def is_near_duplicate(left, right):
        overlap = sum(
            min(counts[left][s], counts[right][s]) * idf[s]
            for s in counts[left].keys() & counts[right].keys()
        )
        return (
            left == right
            or overlap > 0
            and overlap / (total_weights[left] + total_weights[right] - overlap) >= 0.8
        )

    clusters = reference_components(
        (a, b)
        for a, b in combinations(texts, 2)
        if is_near_duplicate(texts[a], texts[b])
    )
    return {doc_id: clusters.get(doc_id, doc_id) for doc_id in texts}


def apply_random_edits(rng, text: str, num_edits: int) -> str:
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = random_words(rng, 1, "bb")[0]
    return " ".join(tokens)


def test_clusters_match_brute_force(spark):
    rng = random.Random(1)
    base_texts = [random_text(rng, 200) for _ in range(12)]
    boilerplate = random_text(rng, 60)
    texts = [
        apply_random_edits(rng, base_text, rng.randint(0, 5))
        for base_text in base_texts
        for _ in range(7)
    ]
    texts += [apply_random_edits(rng, base_texts[0], 1) for _ in range(60)] + [
        base_texts[1]
    ] * 60
    texts += [f"{boilerplate} {random_text(rng, 40)}" for _ in range(20)]
    for _ in range(10):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    long_text = random_text(rng, 60_000)
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 50),
        long_text[:5000],
        "a b " * 50,
        "a b " * 55,
        "a b " * 200,
    ]
    texts += ["Two words", "two, WORDS!", "two", "...", "!!!", "...", ""]
    result_df = minhash.find_duplicate_clusters(
        make_documents_df(spark, texts).repartition(5)
    )
    expected = brute_force_clusters(dict(enumerate(texts)))
    assert collect_by_key(result_df, "doc_id", "class_id", "kept") == {
        n: (cluster_id, cluster_id == n) for n, cluster_id in expected.items()
    }


def test_near_duplicates_form_one_cluster_in_skewed_corpus(spark):
    rng = random.Random(3)
    base_text = random_text(rng, 150)
    texts = [
        base_text,
        *(apply_random_edits(rng, base_text, 1) for _ in range(299)),
        *(random_text(rng, 50) for _ in range(600)),
    ]
    actual = collect_by_key(
        minhash.find_duplicate_clusters(make_documents_df(spark, texts)),
        "doc_id",
        "class_id",
    )
    assert actual == {n: 0 if n < 300 else n for n in range(900)}


@pytest.mark.parametrize("part_bytes", [2000, 1 << 20])
def test_links_bucket_members_when_representative_is_dissimilar(spark, part_bytes):
    def make_vector_row(node_id, shingles):
        packed = np.array(sorted(shingles), np.uint64).tobytes()
        weights = np.ones(len(shingles))
        return (
            bytes([node_id]),
            packed,
            weights.tobytes(),
            weights.sum(),
            weights.sum(),
            [7],
        )

    rng = random.Random(4)
    shingle_sets = [
        set(range(100, 110)),
        *(set(rng.sample(range(16), rng.randint(8, 11))) for _ in range(150)),
    ]
    schema = "node binary, shingles binary, weights binary, shared double, total double, buckets array<long>"
    vectors_df = create_small_df(
        spark, [make_vector_row(*item) for item in enumerate(shingle_sets)], schema
    )
    edges = [
        (a, b)
        for a, b in combinations(range(151), 2)
        if len(shingle_sets[a] & shingle_sets[b])
        >= 0.79 * len(shingle_sets[a] | shingle_sets[b])
    ]
    expected = {
        bytes([node_id]): bytes([component_id])
        for node_id, component_id in reference_components(edges).items()
    }
    assert len(set(expected.values())) > 5
    assert (
        collect_by_key(link_buckets(vectors_df, 0.79, part_bytes), "node", "component")
        == expected
    )


def test_sample_collision_rate_approximates_weighted_jaccard_similarity():
    rng = np.random.default_rng(2)
    features = rng.integers(0, 1 << 63, 700).astype(np.uint64)
    left, right = rng.uniform(0.1, 9, (2, 700))
    similarity = np.minimum(left, right)[:600].sum() / (
        np.maximum(left, right)[:600].sum() + left[600:].sum()
    )
    samples = [
        minhash.draw_consistent_weighted_samples(*weighted_set, 4000)
        for weighted_set in ((features, left), (features[:600], right[:600]))
    ]
    assert np.equal(*samples).mean() == pytest.approx(similarity, abs=0.03)
    assert np.array_equal(
        minhash.draw_consistent_weighted_samples(features[::-1], left[::-1], 4000),
        samples[0],
    )


def test_drop_duplicates_keeps_one_row_per_cluster_and_preserves_columns(spark):
    texts = [
        (5, "same text"),
        (5, "same text"),
        (9, "Same text"),
        (None, "same text"),
        (5, "other"),
        (None, "alone"),
    ]
    docs = make_documents_df(
        spark, [*texts, (1, None), (2, "")], key="mine", node="mine"
    )
    deduplicated = rows(minhash.drop_duplicates(docs))
    expected = [(1, None), (5, "same text"), (5, "other"), (None, "alone")]
    assert Counter(tuple(row.values()) for row in deduplicated) == Counter(
        (*pair, "mine", "mine") for pair in expected
    )
    assert minhash.find_duplicate_clusters(make_documents_df(spark, [])).count() == 0


def test_job_matches_brute_force(spark, tiny_dir):
    expected = brute_force_clusters(
        collect_by_key(read_table_rows(tiny_dir, "documents"), "doc_id", "text")
    )
    assert (
        collect_by_key(jobs.dedup_documents(spark, tiny_dir), "doc_id", "class_id")
        == expected
    )
