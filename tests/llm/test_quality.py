import random
import zlib

import numpy as np
import pytest

from lotline.llm import jobs, quality
from lotline.llm.frames import bounded_sample
from lotline.workspace import create_small_df
from tests.llm.support import make_documents_df, random_text, random_words
from tests.support import collect_by_key, rows, read_table_rows

SCHEMA = "doc_id long, text string, quality int"


def make_labelled_docs(seed: int, count: int) -> list[tuple]:
    # The low-quality texts are deliberately corrupted for the test.
    rng = random.Random(seed)
    return [
        (n, (" | " if n % 4 == 0 else " ").join(random_words(rng, 40)), int(n % 4 > 0))
        for n in range(count)
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    edge_cases = [
        (None, None, 0),
        (500, "", 0),
        (500, "", 0),
        (501, "unlabelled", None),
        (502, "neither", 7),
    ]
    return quality.train(
        create_small_df(spark, make_labelled_docs(1, 200) + edge_cases, SCHEMA)
    )


def test_scores_unseen_and_edge_case_texts(spark, classifier):
    unseen = make_labelled_docs(2, 40)
    texts = [text for _, text, _ in unseen] + [
        None,
        "",
        random_text(random.Random(3), 200_000),
    ]
    scored = rows(
        quality.score(
            make_documents_df(spark, texts, score="old", features="mine"), classifier
        )
    )
    assert [row["predicted"] for row in scored] == [label for _, _, label in unseen] + [
        0,
        0,
        1,
    ]
    assert all(0 <= row["score"] <= 1 and row["features"] == "mine" for row in scored)
    assert scored[-3]["score"] == scored[-2]["score"]
    assert quality.score(make_documents_df(spark, []), classifier).count() == 0


def test_feature_counts_use_all_rows_and_fit_is_independent_of_partitioning(spark):
    records = make_labelled_docs(4, 120)
    model_a, model_b = (
        quality.train(
            create_small_df(spark, records, SCHEMA).repartition(n), max_fit_rows=30
        )
        for n in (1, 5)
    )
    offsets, features = quality.Featurizer()([text for _, text, _ in records])
    counts = np.zeros((2, quality.NUM_FEATURES))
    np.add.at(
        counts,
        (np.repeat([label for *_, label in records], np.diff(offsets)), features),
        1,
    )
    assert np.array_equal(model_a.ratios, quality.log_count_ratios(counts))
    assert np.array_equal(model_a.weights, model_b.weights)


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0.5), ([0] * 200, 0.05), ([1] * 200, 0.95)]
)
def test_training_handles_fewer_than_two_classes(spark, labels, expected):
    model = quality.train(
        create_small_df(
            spark, [(n, "text", label) for n, label in enumerate(labels)], SCHEMA
        )
    )
    assert quality.score(
        make_documents_df(spark, ["other"]), model
    ).first().score == pytest.approx(expected, abs=0.01)


def test_coordinate_descent_minimizes_hinge_objective():
    rng = np.random.default_rng(5)
    feature_mask = rng.random((60, 12)) < 0.5
    ratios = rng.normal(size=12)
    signs = rng.choice([-1, 1], 60)
    features = [np.flatnonzero(row) for row in feature_mask]
    weights, bias = quality.dual_coordinate_descent(
        features, signs, ratios, 1.0, tolerance=1e-9, max_passes=5000
    )
    scaled = (
        feature_mask
        * ratios
        / np.linalg.norm(feature_mask * ratios, axis=1, keepdims=True)
    )
    design_matrix = np.column_stack([scaled, np.full(60, quality.INTERCEPT)])

    def objective(w):
        return w @ w / 2 + np.maximum(0, 1 - signs * (design_matrix @ w)).sum()

    solution = np.append(weights, bias / quality.INTERCEPT)
    assert all(
        objective(solution) <= objective(solution + delta) + 1e-6
        for delta in 0.01 * rng.normal(size=(300, 13))
    )


def test_bounded_sample_respects_row_and_size_limits(spark):
    docs = make_documents_df(spark, ["x" * 10] * 100)
    assert [
        bounded_sample(docs, *bounds).count()
        for bounds in ((7, 1000), (70, 35), (500, 5000))
    ] == [7, 4, 100]


def test_job_is_accurate_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels = collect_by_key(read_table_rows(data_dir, "labels"), "doc_id", "quality")
    scored = collect_by_key(jobs.score_quality(spark, data_dir), "doc_id")
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in scored.items()
    )
    for label in (0, 1):
        correct = [
            row["predicted"] == label
            for n, row in scored.items()
            if row["held_out"] and labels.get(n) == label
        ]
        assert np.mean(correct) >= 0.8
