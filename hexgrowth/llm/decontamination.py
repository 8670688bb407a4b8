"""Detect benchmark contamination in training documents using suffix arrays.

Each task splits its documents into size-bounded shards and builds a word-level suffix array per shard. Every suffix
of every benchmark item is then looked up by binary search to find all its occurrences and, from those, the maximal
exact matches. Documents are never shuffled by content, so duplicates and common passages cause no skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from hexgrowth.llm.arrays import (
    ALPHANUMERIC_OR_NOT_ASCII,
    Words,
    split_batches,
    list_array,
    split_words,
)
from hexgrowth.llm.frames import drop_rejected_rows
from hexgrowth.llm.suffix_array import maximal_matches
from hexgrowth.operators.relational import skew_join
from hexgrowth.workspace import (
    repartition_if_small,
    materialize,
    materialize_with_metrics,
)

_SEARCH_RESULT_SCHEMA = (
    "key struct<doc_id: long, content_hash: long>, n_words long, "
    "matches array<struct<start: long, length: long, item_id: string, item_start: long>>"
)
_END_OF_DOCUMENT, _NOT_IN_SHARD = 0, -1


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 2**22,
    block_bytes: int = 2**23,
) -> DataFrame:
    """Return one row per input document describing its overlap with ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII alphanumeric and non-ASCII characters, with ASCII letters lowercased. ``matches`` lists
    every maximal match of at least ``window`` words, or of an entire item if it is shorter, with its ``start`` and
    ``length`` in words, the ``item_id`` as a string and the ``item_start``. The derived columns are ``n_hit``
    (words covered by any match), the sorted ``item_ids``, ``longest_match`` and ``contaminated``.

    The benchmark is broadcast in blocks of about ``block_bytes``, with one pass over the documents per block.
    Neither ``block_bytes`` nor ``shard_bytes`` affects the result; oversized texts are never split.

    Null and empty texts have no words and never match. Items with the same id count as one, and a null item id is
    treated as an empty string. Documents with null or duplicate ids are searched independently. Other columns are
    ignored, empty input gives empty output, and an empty benchmark flags no documents.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    key = struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("content_hash"),
    )
    texts = repartition_if_small(documents.select(key.alias("key"), "text"))
    block_results = (
        _search_texts(texts, items, window, shard_bytes)
        for items in _iter_benchmark_blocks(benchmark, block_bytes)
    )
    results = next(block_results)
    if remaining_results := [
        materialize(df.filter("size(matches) > 0").distinct()) for df in block_results
    ]:
        extra_matches = (
            reduce(DataFrame.union, remaining_results)
            .groupBy("key")
            .agg(flatten(collect_list("matches")).alias("more"))
        )
        results = skew_join(results, extra_matches, ["key"], "left")
        results = results.withColumn(
            "matches", coalesce(concat("matches", "more"), "matches")
        )
    return results.withColumn("matches", sort_array("matches")).select(
        "key.*",
        "n_words",
        _count_covered_words(col("matches")).alias("n_hit"),
        sort_array(array_distinct("matches.item_id")).alias("item_ids"),
        coalesce(array_max("matches.length"), lit(0)).alias("longest_match"),
        (size("matches") > 0).alias("contaminated"),
        "matches",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **kwargs
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all columns."""
    return drop_rejected_rows(
        documents,
        find_contamination(documents, benchmark, **kwargs).filter("contaminated"),
        "text",
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the deduplicated benchmark items in hash-partitioned blocks. Always yields at least one block."""
    items = benchmark.selectExpr(
        "coalesce(string(item_id), '') AS item_id", "text"
    ).distinct()
    items, metrics = materialize_with_metrics(
        items, size=F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    )
    num_blocks = max(1, math.ceil((metrics["size"] or 0) / block_bytes))
    for block_index in range(num_blocks):
        yield items.filter(
            pmod(xxhash64("item_id", "text"), num_blocks) == block_index
        ).toArrow()


def _search_texts(
    texts: DataFrame, items: pa.Table, window: int, shard_bytes: int
) -> DataFrame:
    broadcast_items = texts.sparkSession.sparkContext.broadcast(items)

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, item_texts = (
            column.combine_chunks() for column in broadcast_items.value.columns
        )
        item_words = split_words(item_texts, ALPHANUMERIC_OR_NOT_ASCII)
        for shard in split_batches(batches, "text", shard_bytes):
            doc_words = split_words(shard["text"], ALPHANUMERIC_OR_NOT_ASCII)
            matches = _matches_by_document(doc_words, item_words, item_ids, window)
            yield pa.record_batch(
                {
                    "key": shard["key"],
                    "n_words": np.diff(doc_words.offsets),
                    "matches": matches,
                }
            )

    return texts.mapInArrow(search_shards, _SEARCH_RESULT_SCHEMA)


def _matches_by_document(
    doc_words: Words, item_words: Words, item_ids: pa.Array, window: int
) -> pa.Array:
    symbols = (
        pc.add(pc.index_in(item_words.vocabulary, doc_words.vocabulary), 1)
        .fill_null(_NOT_IN_SHARD)
        .to_numpy()
    )
    shard, doc_offsets = _insert_separators(
        doc_words.ids + 1, doc_words.offsets, _END_OF_DOCUMENT
    )
    query, item_offsets = _insert_separators(
        symbols[item_words.ids], item_words.offsets, _NOT_IN_SHARD
    )
    min_lengths = np.repeat(
        np.clip(np.diff(item_words.offsets), 1, window), np.diff(item_offsets)
    )
    raw_matches = np.stack(maximal_matches(shard, query, min_lengths))
    shard_positions, query_positions, lengths = raw_matches[
        :, np.argsort(raw_matches[0])
    ]
    doc_indices = np.searchsorted(doc_offsets, shard_positions, "right") - 1
    item_indices = np.searchsorted(item_offsets, query_positions, "right") - 1
    matches = pa.StructArray.from_arrays(
        [
            shard_positions - doc_offsets[doc_indices],
            lengths,
            item_ids.take(item_indices),
            query_positions - item_offsets[item_indices],
        ],
        ["start", "length", "item_id", "item_start"],
    )
    return list_array(matches, np.searchsorted(shard_positions, doc_offsets))


def _insert_separators(
    symbols: np.ndarray, offsets: np.ndarray, separator: int
) -> tuple[np.ndarray, np.ndarray]:
    """Insert a separator after each text and return the symbols with their updated offsets."""
    return np.insert(symbols, offsets[1:], separator), offsets + np.arange(len(offsets))


def _count_covered_words(sorted_matches: Column) -> Column:
    def make_state(count: Column, end: Column) -> Column:
        return struct(count.cast("long").alias("count"), end.cast("long").alias("end"))

    def merge_match(acc: Column, match: Column) -> Column:
        end = greatest(acc["end"], match["start"] + match["length"])
        return make_state(
            acc["count"] + end - greatest(acc["end"], match["start"]), end
        )

    return aggregate(sorted_matches, make_state(lit(0), lit(0)), merge_match)["count"]
