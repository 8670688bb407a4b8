"""Test quality metrics against a pure Python reference, and per-source outlier thresholds."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow.parquet as pq

from hexgrowth.llm.quality import drop_low_quality, evaluate_quality, measure_texts
from hexgrowth.llm.queries import quality_verdicts
from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
)
from tests.made_up import make_df
from tests.test_plans import get_query_plan

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def measured(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(5)
        }
    )
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference_for_edge_case_and_repetitive_texts(spark):
    phrase = "a b c d e"
    boundary_texts = [f"{phrase} {generate_text(1, n)} {phrase}" for n in (39, 40)]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        "x\nx\nx \n\n\n \n \nx\r",
        "a a a a a a",
        "<#é> | $",
        generate_text(2, 100_000, 12),
    ]
    texts += [generate_text(seed, 60, 3) for seed in range(20)]
    assert collect_by_id(
        evaluate_quality(make_documents_df(spark, texts)), *METRIC_COLUMNS
    ) == dict(enumerate(map(measured, texts)))


def test_sample_metrics_match_reference_and_high_quality_documents_are_kept(
    spark, sample_folder, sample_texts
):
    results = collect_by_id(
        quality_verdicts(spark, sample_folder), *METRIC_COLUMNS, "kept"
    )
    assert {doc_id: row[:-1] for doc_id, row in results.items()} == {
        doc_id: measured(text) for doc_id, text in sample_texts.items()
    }
    labels = pq.read_table(f"{sample_folder}/labels.parquet").to_pylist()
    outcome_counts = Counter(
        (label["quality"], *results[label["doc_id"]][-2:]) for label in labels
    )
    assert (
        outcome_counts[1, False, False]
        == outcome_counts[0, True, True]
        == outcome_counts[1, True, True]
        == 0
    )
    assert outcome_counts[0, False, False] > 9 * outcome_counts[0, False, True]


def test_outlier_thresholds_depend_on_source(spark):
    def generate_code_like_text(seed: int) -> str:
        return generate_text(seed, 80).replace(" ", "* ")

    rows = [(n, generate_text(n, 80), "en", "news", 0) for n in range(300)]
    rows += [(300 + n, generate_code_like_text(n), "en", None, 0) for n in range(60)]
    rows += [
        (-1, generate_code_like_text(0), "en", "news", 0),
        (-2, generate_code_like_text(0), "en", "tiny", 0),
        (-3, generate_code_like_text(0), None, "alone", 0),
    ]
    rejected_df = evaluate_quality(make_df(spark, DOCUMENTS_SCHEMA, rows)).where(
        "NOT kept"
    )
    assert collect_by_id(rejected_df, "outliers") == {-1: ["symbols"], -2: ["symbols"]}


def test_repeated_phrases_are_checked_only_by_base_rule(spark):
    rows = [(n, generate_text(n, 100), "en", "news", 0) for n in range(60)]
    rows += [
        (
            -n,
            f"{generate_text(1, n)} {generate_text(2, 100 - 2 * n)} {generate_text(1, n)}",
            "en",
            "news",
            0,
        )
        for n in (10, 20)
    ]
    rejected_df = evaluate_quality(make_df(spark, DOCUMENTS_SCHEMA, rows)).where(
        "NOT kept"
    )
    assert collect_by_id(rejected_df, "base_failed", "outliers") == {-20: (True, [])}


def test_drop_low_quality_distinguishes_rows_with_null_or_duplicate_ids(spark):
    valid_text = generate_text(1, 30)
    df = with_conflicting_columns(
        make_documents_df(
            spark,
            [valid_text, valid_text, "short", valid_text, None],
            [1, 1, 1, None, None],
        )
    )
    assert collect_sorted(drop_low_quality(df)) == collect_sorted(
        df.where(df.text == valid_text)
    )


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark):
    assert drop_low_quality(make_documents_df(spark, [])).collect() == []
    assert not re.search(
        "Python|Arrow|Pandas",
        get_query_plan(measure_texts(make_documents_df(spark, ["x"]).repartition(8))),
    )
