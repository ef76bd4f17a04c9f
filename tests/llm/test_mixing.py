import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lotline.llm import jobs, mixing
from lotline.llm.mixing import MixtureLevel
from lotline.workspace import create_small_df
from tests.support import rows, read_table_rows

LEVELS = (
    MixtureLevel("domain", {"web": 3, "junk": 0}),
    MixtureLevel("lang", {"en": 2, ("books", "en"): 1}),
    MixtureLevel("source"),
)


def allocate_quotas(
    spark, available_tokens: dict, token_budget: int, max_epochs: float = 1
) -> dict:
    records = [
        (path.split(), num_tokens) for path, num_tokens in available_tokens.items()
    ]
    leaves_df = create_small_df(spark, records, "path array<string>, available long")
    return {
        " ".join(row["path"]): row["quota"]
        for row in rows(
            mixing.allocate_token_quotas(leaves_df, LEVELS, token_budget, max_epochs)
        )
    }


@pytest.mark.parametrize(
    ("scarce", "expected"),
    [
        ({}, [300, 300, 300, 150, 150]),
        ({"web en a": 100}, [100, 500, 300, 150, 150]),
        ({"web en a": 100, "web en b": 200}, [100, 200, 600, 150, 150]),
        (
            {"web en a": 100, "web en b": 200, "web de a": 100},
            [100, 200, 100, 400, 400],
        ),
    ],
)
def test_redistributes_shortfall_to_siblings_before_ancestors(spark, scarce, expected):
    leaf_paths = ["web en a", "web en b", "web de a", "books en a", "books de a"]
    available_tokens = dict.fromkeys([*leaf_paths, "junk en a"], 10_000) | scarce
    assert allocate_quotas(spark, available_tokens, 1200) == dict(
        zip(leaf_paths, expected)
    )


def test_max_epochs_caps_leaf_quota(spark):
    assert allocate_quotas(spark, {"web en a": 10, "books en a": 20}, 1000, 2.5) == {
        "web en a": 25,
        "books en a": 50,
    }


def test_samples_each_leaf_in_seeded_epoch_order_until_quota_is_met(spark):
    rng = random.Random(1)
    records = [
        (doc_id, rng.choices("abc", [30, 3, 1])[0], rng.randint(1, 50))
        for doc_id in range(9000)
    ]
    docs = create_small_df(spark, records, "doc_id long, source string, size long")
    sampled_df = mixing.sample_mixture(
        docs.repartition(7),
        [MixtureLevel("source")],
        total_tokens=45_000,
        max_epochs=4,
        tokens=F.col("size"),
    )
    candidates_df = docs.select(
        "*", F.explode(F.expr("sequence(0L, 3L)")).alias("epoch")
    )
    expected = set()
    tokens_by_source = defaultdict(int)
    for row in rows(
        candidates_df.orderBy(
            "epoch", F.xxhash64(F.xxhash64("doc_id", F.lit(0)), "epoch")
        )
    ):
        if tokens_by_source[row["source"]] < 15_000:
            tokens_by_source[row["source"]] += row["size"]
            expected.add((row["doc_id"], row["epoch"]))
    assert sorted((row["doc_id"], row["epoch"]) for row in rows(sampled_df)) == sorted(
        expected
    )
    assert {epoch for _, epoch in expected} == {0, 1, 2}


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    records = [
        (1, "a b", None),
        (1, "a b", None),
        (None, "c " * 100_000, "x"),
        (2, None, "x"),
        (3, " ", "y"),
    ]
    docs = create_small_df(spark, records, "doc_id long, text string, source string")
    docs = docs.withColumns({name: F.lit("mine") for name in ("leaf", "path", "epoch")})
    sampled_rows = rows(
        mixing.sample_mixture(docs, [MixtureLevel("source")], share=5, max_epochs=2)
    )
    actual = Counter(
        (row["doc_id"], row["epoch"], row["n_tokens"], row["leaf"], row["path"])
        for row in sampled_rows
    )
    expected_per_epoch = {(1, 2): 2, (None, 100_000): 1}
    assert actual == {
        (doc_id, epoch, num_tokens, "mine", "mine"): n
        for (doc_id, num_tokens), n in expected_per_epoch.items()
        for epoch in (0, 1)
    }
    assert mixing.sample_mixture(docs.limit(0), [MixtureLevel("source")]).count() == 0
    with pytest.raises(ValueError, match="not negative"):
        MixtureLevel("source", {"x": -1})


def test_job_output_matches_domain_weights(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    tokens_by_domain = Counter()
    for row in rows(jobs.mix_sources(spark, data_dir)):
        tokens_by_domain[row["domain"]] += row["n_tokens"]
    token_budget = jobs.MIXTURE_SHARE * sum(
        len(doc["text"].split()) for doc in read_table_rows(data_dir, "documents")
    )
    assert tokens_by_domain == pytest.approx(
        {
            domain: token_budget * weight
            for domain, weight in jobs.MIXTURE[0].weights.items()
        },
        rel=0.05,
    )
