"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from hexgrowth.llm import components, near_duplicates
from hexgrowth.llm.components import label_components
from hexgrowth.llm.near_duplicates import (
    drop_near_duplicates,
    min_similarity_estimate,
    near_duplicate_groups,
)
from hexgrowth.llm.queries import duplicate_groups
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
)
from tests.made_up import make_df

COLUMNS = ("n_shingles", "component_id", "kept")


def compute_expected_components(texts: dict[int, str | None]) -> dict[int, tuple]:
    shingles_by_doc = {}
    for doc_id, text in texts.items():
        words = tuple((text or "").encode().lower().split())
        shingles_by_doc[doc_id] = {
            words[start : start + 5]
            for start in range(max(len(words) - 4, bool(words)))
        }
    groups = {doc_id: {doc_id} for doc_id in texts}
    for (id_a, shingles_a), (id_b, shingles_b) in combinations(
        shingles_by_doc.items(), 2
    ):
        if (
            shingles_a
            and id_b not in groups[id_a]
            and 4 * min(len(shingles_a), len(shingles_b))
            >= 3 * max(len(shingles_a), len(shingles_b))
        ):
            if 7 * len(shingles_a & shingles_b) >= 3 * (
                len(shingles_a) + len(shingles_b)
            ):
                merged = groups[id_a] | groups[id_b]
                groups.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (
            len(shingles_by_doc[doc_id]),
            min(groups[doc_id]),
            doc_id == min(groups[doc_id]),
        )
        for doc_id in texts
    }


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def test_groups_match_reference_for_borderline_pairs_chains_and_shared_passages(spark):
    rng = random.Random(3)
    chain_words = generate_text(1, 900).split()
    passage = generate_text(2, 64)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "four words ARE here",
        "four words are",
    ]
    texts += [
        generate_text(3, 34),
        generate_text(3, 44),
        generate_text(4, 34),
        generate_text(4, 45),
        generate_text(5, 7),
        generate_text(5, 8),
    ]
    texts += [" ".join(chain_words[start : start + 74]) for start in range(0, 800, 10)]
    texts += [
        f"{passage} {generate_text(100 + n, rng.randint(4, 40))}" for n in range(120)
    ]
    texts += [
        apply_random_edits(rng, generate_text(6 + n % 3, 150), rng.randint(1, 6))
        for n in range(150)
    ]
    texts += [generate_text(1000 + n, 70, 2) for n in range(60)]
    ids = rng.sample(range(-(2**40), 2**40), len(texts))
    assert collect_by_id(
        near_duplicate_groups(make_documents_df(spark, texts, ids)), *COLUMNS
    ) == compute_expected_components(dict(zip(ids, texts)))


def test_candidate_pair_count_is_linear_for_large_groups_and_shared_passages(
    spark, monkeypatch
):
    pair_counts = []
    original_verify = near_duplicates._verified
    monkeypatch.setattr(
        near_duplicates,
        "_verified",
        lambda *args: pair_counts.append(args[0].count()) or original_verify(*args),
    )
    rng = random.Random(4)
    base_text = generate_text(1, 200)
    passage = generate_text(2, 100)
    texts = [apply_random_edits(rng, base_text, 1) for _ in range(3000)] + [
        generate_text(3, 50)
    ] * 3000
    texts += [f"{passage} {generate_text(10 + n, 25)}" for n in range(3000)]
    component_ids = collect_by_id(
        near_duplicate_groups(make_documents_df(spark, texts)), "component_id"
    )
    assert component_ids == {
        doc_id: doc_id if doc_id >= 6000 else doc_id - doc_id % 3000
        for doc_id in range(9000)
    }
    assert sum(pair_counts) < 3 * len(texts)


def test_label_components_handles_chain_and_star_graphs_in_small_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "200")
    edges = [(n, n + 1) for n in range(999)] + [(5000, n) for n in range(5001, 6000)]
    random.Random(5).shuffle(edges)
    labels = label_components(make_df(session, "a bigint, b bigint", edges)).collect()
    assert (
        len(labels) == 2000
        and len({(row.node < 5000, row.root) for row in labels}) == 2
    )


def test_label_components_handles_edge_count_above_merge_limit(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "70")
    edges = [(n, n + 1) for n in range(999)] + [(5000, n) for n in range(5001, 6000)]
    random.Random(6).shuffle(edges)
    labels = label_components(
        make_df(session, "a bigint, b bigint", edges), links_at_once=200
    ).collect()
    assert sorted(row.node for row in labels) == [*range(1000), *range(5000, 6000)]
    assert (
        len({(row.node < 5000, row.root) for row in labels})
        == len({row.root for row in labels})
        == 2
    )


def test_label_components_skips_relabeling_for_small_graph_in_many_partitions(
    spark, monkeypatch
):
    relabel_calls = []
    original_relabel = components.relabel
    monkeypatch.setattr(
        components,
        "relabel",
        lambda *args: relabel_calls.append(args) or original_relabel(*args),
    )
    labels = label_components(
        spark.range(300).selectExpr("id AS a", "id + 1 AS b").repartition(50)
    ).collect()
    assert len(labels) == 301 and len({row.root for row in labels}) == 1
    assert not relabel_calls


def test_drop_near_duplicates_handles_edge_case_rows_and_empty_input(spark):
    text = generate_text(1, 50)
    texts = [text, text, text, "a", "b", None, None, text, text]
    ids = [1, 1, 2, 3, 3, 4, 5, None, None]
    df = with_conflicting_columns(make_documents_df(spark, texts, ids))
    deduplicated_rows = collect_sorted(drop_near_duplicates(df))
    assert [row[0] for row in deduplicated_rows] == [1, 3, 4, 5, None, None] and set(
        deduplicated_rows
    ) <= set(collect_sorted(df))
    assert drop_near_duplicates(df.limit(0)).collect() == []


def test_sketch_size_must_support_false_negative_rate():
    assert (
        0.35
        < min_similarity_estimate(0.75, 64, 1e-9)
        < min_similarity_estimate(0.75, 256, 1e-9)
        < 0.75
    )
    with pytest.raises(ValueError, match="too small"):
        min_similarity_estimate(0.75, 8, 1e-9)


def test_duplicate_groups_match_reference_on_sample_data(
    spark, sample_folder, sample_texts
):
    assert collect_by_id(
        duplicate_groups(spark, sample_folder), *COLUMNS
    ) == compute_expected_components(sample_texts)
