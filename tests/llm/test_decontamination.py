"""Test suffix array construction and contamination detection against brute-force reference implementations."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hexgrowth.llm.decontamination import drop_contaminated, find_contamination
from hexgrowth.llm.queries import benchmark_overlap
from hexgrowth.llm.suffix_array import suffix_array
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
)
from tests.made_up import make_df

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def compute_expected_overlaps(
    texts: dict, items: list[tuple], window: int = 10
) -> dict[int, tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[words[start : start + window]].add(
                "" if item_id is None else str(item_id)
            )
    overlaps = {}
    for doc_id, text in texts.items():
        words = tokenize_words(text)
        matched_positions = set()
        item_ids = set()
        for length in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    item_ids |= item_ids_by_ngram[words[start : start + length]]
        overlaps[doc_id] = (
            len(words),
            len(matched_positions),
            sorted(item_ids),
            bool(matched_positions),
        )
    return overlaps


@given(
    st.lists(st.integers(0, 2), max_size=40),
    st.integers(1, 6),
    st.sampled_from([1, 2**29]),
)
def test_suffix_array_matches_naive_sort(symbols, repeats, scale):
    symbols = [symbol * scale for symbol in symbols * repeats]
    assert suffix_array(np.array(symbols, np.int32)).tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "block_bytes": 250}])
def test_overlaps_match_reference_across_shard_and_block_sizes(spark, sizes):
    texts = [
        *EDGE_CASE_TEXTS,
        "words are",
        "FOUR words",
        *(generate_text(seed, 60, 3) for seed in range(40)),
    ]
    items = [
        *enumerate(EDGE_CASE_TEXTS[:9]),
        (None, "ONE!"),
        (10, "again and " * 9),
        (10, "words, are"),
        (10, "words, are"),
    ]
    items += [(20 + seed, generate_text(100 + seed, 14, 3)) for seed in range(5)]
    result_df = find_contamination(
        make_documents_df(spark, texts),
        make_df(spark, ITEMS_SCHEMA, items),
        window=6,
        **sizes,
    )
    assert collect_by_id(
        result_df, "n_words", "n_hit", "item_ids", "contaminated"
    ) == compute_expected_overlaps(dict(enumerate(texts)), items, 6)


def test_reports_maximal_matches_with_offsets_within_document_boundaries(spark):
    item_words = generate_text(1, 40).split()
    doc_words = [
        ["x", *item_words[5:30], "y", *item_words[:10], "z", *item_words[:9]],
        item_words[:7],
        item_words[7:14],
    ]
    result_df = find_contamination(
        make_documents_df(spark, map(" ".join, doc_words)),
        make_df(spark, ITEMS_SCHEMA, [(7, " ".join(item_words))]),
    )
    expected_matches = [(1, 25, "7", 5), (27, 10, "7", 0)]
    assert collect_by_id(result_df, "longest_match", "matches") == {
        0: (25, expected_matches),
        1: (0, []),
        2: (0, []),
    }


def test_drop_contaminated_handles_edge_case_rows_and_empty_inputs(spark):
    df = with_conflicting_columns(
        make_documents_df(
            spark, ["a leak", "clean", "clean", "leak", None], [1, 1, 1, None, None]
        )
    )
    benchmark_df = with_conflicting_columns(make_df(spark, ITEMS_SCHEMA, [(1, "leak")]))
    expected_df = df.filter("text IS NULL OR text = 'clean'")
    assert collect_sorted(drop_contaminated(df, benchmark_df)) == collect_sorted(
        expected_df
    )
    assert drop_contaminated(df, benchmark_df.limit(0)).count() == 5
    assert drop_contaminated(df.limit(0), benchmark_df).collect() == []


def test_benchmark_overlap_matches_reference_on_sample_data(
    spark, sample_folder, sample_texts
):
    items = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_folder}/benchmark.parquet").to_pylist()
    ]
    expected = {
        doc_id: (
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            is_contaminated,
        )
        for doc_id, (
            n_words,
            n_hit,
            item_ids,
            is_contaminated,
        ) in compute_expected_overlaps(sample_texts, items).items()
    }
    result_df = benchmark_overlap(spark, sample_folder)
    assert (
        collect_by_id(
            result_df, "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
        )
        == expected
    )
