"""Helpers for building small test corpora. All words are synthetic."""

import random

from lotline.workspace import create_small_df

SYLLABLES = {
    "aa": "ka ri to mu sen ba lo ne chi da".split(),
    "bb": "sch ung ei ver lich pf tz ö ach keit".split(),
    "cc": "да ни ро ж ст ов ка ли ть щи".split(),
}


def random_words(rng: random.Random, num_words: int, language: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    return " ".join(random_words(rng, num_words, language))


def make_documents_df(spark, texts, **constant_cols):
    """Create a DataFrame from texts or ``(doc_id, text)`` pairs, with optional constant string columns."""
    pairs = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    schema = ", ".join(
        ["doc_id long", "text string", *(f"{name} string" for name in constant_cols)]
    )
    return create_small_df(
        spark, [(*pair, *constant_cols.values()) for pair in pairs], schema
    )


def uses_python_workers(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Pandas", "Arrow"))
