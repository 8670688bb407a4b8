"""Synthetic documents and test helpers. None of the texts, credentials or addresses in these tests is real."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.made_up import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Four WORDS are\there",
    "É é İ ß ẞ Σ ς K k",
    "no break here 　 \u0085   x \x1c y",
    "﻿😀 中文字符 \x00 é 𝒳",
    "it's we'll   THEY'RE don't\n\n\nnext  \n line\r\n",
    "a<|endoftext|> b <|endoftext|><|endoftext|>  <|endoftext|",
    "x" * 50_000,
    "again and " * 3000,
]

# Column names the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "row key words lines kept block candidates secrets redacted content_hash version root value group norm matches "
    "n_words shingles visit period entry _digest ids score"
).split()


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def make_documents_df(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    texts = list(texts)
    ids = range(len(texts)) if ids is None else ids
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (doc_id, text, "en", "web", text and len(text) or 0)
            for doc_id, text in zip(ids, texts)
        ],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit(name)
            for name in [*CONFLICTING_COLUMNS, "odd.name"]
            if name not in df.columns
        }
    )


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    rows = df.select("doc_id", *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) if len(columns) > 1 else row[1] for row in rows}


def collect_sorted(data: DataFrame | Iterable[tuple]) -> list[tuple]:
    return sorted(
        map(tuple, data.collect() if isinstance(data, DataFrame) else data), key=repr
    )
