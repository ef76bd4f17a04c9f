import random

from pyspark.sql import functions as F

import corpus_pipeline
from lotline.workspace import create_small_df, materialize_as_parquet
from tests.llm.support import random_text
from tests.support import collect_by_key, rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_stages(spark, docs) -> list[list[dict]]:
    results = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == list(corpus_pipeline.DOCUMENT_COLUMNS)
        conflicting_df = docs.withColumns(
            {
                column: F.lit("clash")
                for column in ("score", "key", "spans", "epoch", "ids")
            }
        )
        docs = materialize_as_parquet(stage(spark, conflicting_df, "unused"), name)
        results.append(rows(docs))
    return results


def test_each_stage_transforms_documents(spark):
    rng = random.Random(1)
    records = [
        (n, random_text(rng, 150, lang), lang, f"src{n % 3}", 0)
        for n, lang in enumerate(["aa", "bb"] * 15)
    ]
    # The password is a fake test credential.
    secret_text = f"{random_text(rng, 80)} password = hunter2hunter2"
    records += [
        (40, records[0][1], "aa", "src1", 0),
        (41, f"{records[1][1]} ach", "bb", "src1", 0),
        records[2],
    ]
    records += [
        (42, secret_text, None, None, None),
        (43, None, "aa", "src1", 0),
        (44, "1 2 3", "aa", "src1", 0),
    ]
    records += [(45, "これは知らない言語で書かれた文章です", None, "src1", 0)]
    filtered, deduplicated, redacted, mixed, tokenized = run_stages(
        spark, create_small_df(spark, records, SCHEMA)
    )
    assert sorted(row["doc_id"] for row in filtered) == sorted(
        [*range(30), 2, 40, 41, 42]
    )
    assert sorted(row["doc_id"] for row in deduplicated) == [*range(30), 42]
    redacted_text = secret_text.replace("hunter2hunter2", "<SECRET>")
    assert collect_by_key(redacted, "doc_id", "text", "lang", "n_chars")[42] == (
        redacted_text,
        "aa",
        len(redacted_text),
    )
    assert (
        all(row in redacted for row in mixed)
        and 15 < len({row["doc_id"] for row in mixed}) < 31
    )
    assert sorted(row["doc_id"] for row in tokenized) == sorted(
        row["doc_id"] for row in mixed
    )
    assert all(
        row["lossless"] and row["n_tokens"] == len(row["ids"]) > 100
        for row in tokenized
    )


def test_language_filter_keeps_single_rare_word(spark):
    rng = random.Random(2)
    records = [(n, random_text(rng, 150), "aa", "src1", 0) for n in range(10)]
    records += [
        (20, "Quiz.", None, "src1", 0),
        (21, "?!", None, "src1", 0),
        (22, "未知の言語の文章" * 5, None, "src1", 0),
    ]
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, create_small_df(spark, records, SCHEMA), "unused"
    )
    assert sorted(collect_by_key(filtered_df, "doc_id")) == [*range(10), 20]


def test_each_stage_handles_empty_input(spark):
    assert run_stages(spark, create_small_df(spark, [], SCHEMA)) == [[]] * 5


def test_each_stage_handles_all_null_rows(spark):
    docs = create_small_df(spark, [(None,) * 5] * 2, SCHEMA)
    assert [
        stage(spark, docs, "unused").count() for _, stage in corpus_pipeline.STAGES
    ] == [0, 1, 2, 0, 2]


def test_run_tokenizes_the_mixture(spark, tiny_dir):
    tokenized = rows(corpus_pipeline.run(spark, tiny_dir))
    assert len(tokenized) > 100 and all(row["ids"][-1] == 2 for row in tokenized)
