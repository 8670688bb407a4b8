"""Near-duplicate document detection using bottom-k MinHash sketches.

1. Sketch each document as its k smallest shingle hashes, and deduplicate documents with identical shingle sets.
2. Build an inverted index of sketch values with prefix filtering. Sketches with enough overlap must share one of
   their rarer values, so only those are indexed, and common passages do not produce long posting lists.
3. Pair each member of a posting list with the list's centre (its most typical member), so n copies cost n pairs.
4. Estimate each pair's similarity from the bottom k of the union of its sketches, and prune unlikely pairs.
5. Verify the remaining pairs on their full shingle sets, and compute connected components from the edges.
6. A posting list that still spans several components may contain missed edges. Bounds from the full sets of just
   those documents prune nearly all their pairs, and the remaining candidates are verified too.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    col,
    count_if,
    desc,
    explode,
    expr,
    min_by,
    row_number,
    size,
    sort_array,
    struct,
    xxhash64,
)

from hexgrowth.llm.components import label_components, relabel
from hexgrowth.llm.frames import materialise_lookup_table, select_texts
from hexgrowth.llm.shingles import shingle_sets
from hexgrowth.operators.relational import skew_join
from hexgrowth.workspace import materialize, materialize_with_metrics


def near_duplicate_groups(
    documents: DataFrame,
    similarity: float = 0.75,
    width: int = 5,
    sketch_size: int = 64,
    miss_rate: float = 1e-9,
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, ``component_id``, ``kept`` and its row count ``n_rows``.

    Two documents are connected if their sets of ``width``-word shingles have a Jaccard similarity of at least
    ``similarity``. Text is split on ASCII whitespace, and A to Z are lowercased. Each component is labelled with its
    smallest id, and that document is kept. The sketches miss an edge with probability at most ``miss_rate``.

    Texts are not truncated, and null or wordless texts match nothing. Rows that share an id are deduplicated to
    the text with the smallest hash. Rows with a null id cannot be referenced by an edge and are omitted. Other
    columns are ignored, and empty input produces empty output.
    """
    if not (0 < similarity <= 1 and width > 0):
        raise ValueError(
            "the similarity must lie above 0 and at most at 1, and a shingle needs a word"
        )
    threshold = Fraction(str(similarity))
    min_estimate = min_similarity_estimate(similarity, sketch_size, miss_rate)
    texts = (
        select_texts(documents)
        .filter("doc_id IS NOT NULL")
        .withColumn("version", xxhash64("text"))
    )
    sketches = _deduplicate_by_id(shingle_sets(texts, width, sketch_size))
    sketches, metrics = materialize_with_metrics(
        sketches, repeated=count_if(col("n_rows") > 1)
    )

    canonical_ids = (
        sketches.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("root"))
    )
    exact_groups = skew_join(
        sketches.drop("shingles"), canonical_ids, ["fingerprint"], "left"
    )
    exact_groups = materialize(
        exact_groups.selectExpr(
            "doc_id", "n_shingles", "n_rows", "coalesce(root, doc_id) AS root"
        )
    )
    unique_sketches = sketches.join(
        materialise_lookup_table(
            exact_groups.filter("doc_id != root").select("doc_id")
        ),
        "doc_id",
        "left_anti",
    )

    postings = materialize(_prefix_filter_postings(unique_sketches, min_estimate))
    indexed_texts = texts.join(
        materialise_lookup_table(postings.filter("is_rarest").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    sets = shingle_sets(
        (
            _deduplicate_by_id(indexed_texts) if metrics["repeated"] else indexed_texts
        ).select("doc_id", "text"),
        width,
    )
    sets = materialize(
        sets.select(
            "doc_id", "shingles", F.slice("shingles", 1, sketch_size).alias("sketch")
        )
    )

    candidates = _join_pair_values(
        _pairs_with_centres(postings), sets, "sketch"
    ).filter(_passes_sketch_filter(sketch_size, min_estimate))
    labels = sets.selectExpr("doc_id", "doc_id AS root")
    labels = materialize(
        relabel(
            labels,
            label_components(_verified(candidates.select("a", "b"), sets, threshold)),
        )
    )
    labels = _merge_linked_components(labels, postings, sets, threshold)

    component_ids = skew_join(
        labels, labels.groupBy("root").agg(F.min("doc_id").alias("smallest")), ["root"]
    )
    return relabel(
        exact_groups, component_ids.selectExpr("doc_id AS node", "smallest AS root")
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "root AS component_id",
        "doc_id = root AS kept",
        "n_rows",
    )


def drop_near_duplicates(documents: DataFrame, **settings) -> DataFrame:
    """Keep one row, with all columns, per group from ``near_duplicate_groups``. Rows with a null id are all kept."""
    duplicates = near_duplicate_groups(documents, **settings).filter(
        "NOT kept OR n_rows > 1"
    )
    duplicates, metrics = materialize_with_metrics(
        duplicates.select("doc_id", "kept"), repeated=count_if("kept")
    )
    duplicate_ids = materialise_lookup_table(duplicates.select("doc_id"))
    unique_docs = documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
    if not metrics["repeated"]:
        return unique_docs
    rows = documents.selectExpr(
        "doc_id", "xxhash64(coalesce(text, '')) AS version", "struct(*) AS row"
    )
    duplicate_id_rows = rows.join(
        materialise_lookup_table(duplicates.filter("kept").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    return unique_docs.union(_deduplicate_by_id(duplicate_id_rows).select("row.*"))


def min_similarity_estimate(
    similarity: float, sketch_size: int, miss_rate: float
) -> Fraction:
    """Return the estimate cutoff that a pair of this similarity falls below with probability at most ``miss_rate``."""
    p = Fraction(str(similarity))
    binomial_pmf = (
        math.comb(sketch_size, n) * p**n * (1 - p) ** (sketch_size - n)
        for n in range(sketch_size + 1)
    )
    min_overlap = sum(cdf <= miss_rate for cdf in accumulate(binomial_pmf))
    if not min_overlap:
        raise ValueError("the sketch is too small for this similarity and miss rate")
    return Fraction(min_overlap, sketch_size)


def _deduplicate_by_id(rows: DataFrame) -> DataFrame:
    """Keep the row with the smallest ``version`` for each ``doc_id``, and add the id's row count as ``n_rows``."""
    min_version_row = min_by(
        struct(*rows.drop("doc_id", "version").columns), "version"
    ).alias("chosen")
    return (
        rows.groupBy("doc_id")
        .agg(min_version_row, F.count("*").alias("n_rows"))
        .select("doc_id", "chosen.*", "n_rows")
    )


def _prefix_filter_postings(sets: DataFrame, share: Fraction) -> DataFrame:
    """Index each set under every value that could be the rarest one it shares with a matching set.

    A match contains at least the fraction ``share`` of the set's values. ``remaining`` counts the values from the
    indexed one to the most frequent, so it is an upper bound on the overlap. ``typicality`` is the mean document
    frequency of the set's values, counting unshared ones as 0. Each indexed set has exactly one ``is_rarest`` posting.
    """
    postings = sets.select(
        "doc_id", size("shingles").alias("size"), explode("shingles").alias("value")
    )
    doc_frequencies = materialize(
        postings.groupBy("value")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    doc_window = Window.partitionBy("doc_id")
    ranked = postings.join(doc_frequencies.hint("merge"), "value").select(
        "value",
        "doc_id",
        "size",
        row_number()
        .over(doc_window.orderBy(desc("holders"), "value"))
        .alias("remaining"),
        (F.sum("holders").over(doc_window) / col("size")).alias("typicality"),
        F.count("*").over(doc_window).alias("n_shared"),
    )
    ranked = ranked.withColumn("is_rarest", expr("remaining = n_shared")).drop(
        "n_shared"
    )
    return ranked.filter(_meets_threshold(col("remaining"), share, col("size")))


def _pairs_with_centres(postings: DataFrame) -> DataFrame:
    centres = postings.groupBy("value").agg(
        expr("min_by(doc_id, struct(-typicality, doc_id)) AS b")
    )
    members = postings.selectExpr("value", "doc_id AS a")
    return (
        skew_join(members, centres, ["value"])
        .filter("a != b")
        .select("a", "b")
        .distinct()
    )


def _join_pair_values(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    """Join ``column`` as ``of_a`` and ``of_b``. Centres (``b``) join last so Spark detects skew from shuffle sizes."""
    for side in "ab":
        pairs = pairs.join(
            sets.selectExpr(f"doc_id AS {side}", f"{column} AS of_{side}").hint(
                "merge"
            ),
            side,
        )
    return pairs


def _passes_sketch_filter(sketch_size: int, min_estimate: Fraction) -> Column:
    """Check that enough of the union's sketch, a uniform sample of the two sets' union, appears in both sketches."""
    union_sketch = F.slice(sort_array(array_union("of_a", "of_b")), 1, sketch_size)
    return _meets_threshold(
        size(array_intersect(union_sketch, array_intersect("of_a", "of_b"))),
        min_estimate,
        size(union_sketch),
    )


def _verified(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    overlap = size(array_intersect("of_a", "of_b"))
    total_size = size("of_a") + size("of_b")
    is_similar = _meets_threshold(overlap, threshold / (1 + threshold), total_size)
    return (
        _join_pair_values(pairs, sets, "shingles")
        .filter(is_similar)
        .select(*pairs.columns)
    )


def _merge_linked_components(
    labels: DataFrame, postings: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Merge components connected by an edge between two non-centre members of a posting list."""
    members = postings.select("value", "doc_id").join(labels, "doc_id")
    mixed_lists = (
        members.groupBy("value")
        .agg(expr("count(*) > 2 AND min(root) < max(root) AS mixed"))
        .filter("mixed")
    )
    mixed_list_members = skew_join(members, mixed_lists, ["value"])
    unresolved_docs, metrics = materialize_with_metrics(
        mixed_list_members.select("doc_id", "root").distinct()
    )
    if not metrics["rows"]:
        return labels
    sets = sets.join(
        materialise_lookup_table(unresolved_docs.select("doc_id")),
        "doc_id",
        "left_semi",
    )
    full_postings = _prefix_filter_postings(sets, threshold).drop(
        "typicality", "is_rarest"
    )
    full_postings = materialize(full_postings.join(unresolved_docs, "doc_id"))
    pairs, metrics = materialize_with_metrics(
        _pairs_across_components(full_postings, threshold)
    )
    if not metrics["rows"]:
        return labels
    return relabel(
        labels,
        label_components(_verified(pairs, sets, threshold).select("root_a", "root_b")),
    )


def _pairs_across_components(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all cross-component pairs that could reach the threshold if their remaining values all matched.

    A posting's ``remaining`` count gives an upper bound (``room``) on the size of a matching set. The smaller set
    of a pair, ``b``, must allow a match of at least its own size. The ``b`` postings are first aggregated to their
    loosest bounds per component, so a huge component is only expanded for documents that satisfy those bounds.
    """
    size_to_overlap_ratio = (1 + threshold) / threshold
    max_match_size = f"(bigint(remaining) * {size_to_overlap_ratio.numerator}) DIV {size_to_overlap_ratio.denominator} - size"
    larger, smaller = (
        postings.selectExpr(
            "value",
            f"doc_id AS {side}",
            f"root AS root_{side}",
            f"size AS size_{side}",
            f"{max_match_size} AS room_{side}",
        )
        for side in "ab"
    )
    smaller = smaller.filter("size_b <= room_b")
    component_bounds = smaller.groupBy("value", "root_b").agg(
        F.min("size_b").alias("size_b"), F.max("room_b").alias("room_b")
    )
    pair_filter = (
        "root_a != root_b AND size_b <= least(size_a, room_a) AND size_a <= room_b"
    )
    candidates = (
        skew_join(larger, component_bounds, ["value"])
        .filter(pair_filter)
        .drop("size_b", "room_b")
    )
    pairs = skew_join(candidates, smaller, ["value", "root_b"]).filter(
        f"{pair_filter} AND (size_b < size_a OR b < a)"
    )
    return pairs.select("a", "b", "root_a", "root_b").distinct()


def _meets_threshold(count: Column, share: Fraction, whole: Column) -> Column:
    return (
        count.cast("long") * share.denominator >= whole.cast("long") * share.numerator
    )
