"""A trigram inverted index, and translation of regular expressions into Boolean queries on it.

A text can match ``secret|token`` only if it contains sec, ecr, cre and ret, or tok, oke and ken. Postings are
bitmaps over blocks of 64 document ids, so intersection is a bitwise AND, and even a trigram that occurs in every
document is distributed evenly across blocks.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Sequence
from functools import reduce
from itertools import groupby
from re import _parser as syntax
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    lit,
    lower,
    map_from_entries,
    regexp_extract_all,
    shiftright,
    struct,
)

from hexgrowth.llm.frames import select_texts

# A subpattern that expands to more literals than this is treated as a wildcard, which can only add candidates.
_MAX_EXPANSIONS = 32

# Nested classes, class intersections and Unicode case folding, which Java and Python interpret differently.
_INCOMPATIBLE_REGEX_SYNTAX = re.compile(r"\[(?:\\.|[^\]\\])*\[|&&|\(\?[a-z]*u")


class AllOf(NamedTuple):
    parts: tuple[Query, ...]


class AnyOf(NamedTuple):
    parts: tuple[Query, ...]


Query = str | AllOf | AnyOf


def trigram_query(pattern: str) -> Query | None:
    """Build a lowercase trigram query that every matching text satisfies, or None if no trigram is required."""
    if _INCOMPATIBLE_REGEX_SYNTAX.search(pattern):
        return None
    try:
        return _sequence_query(syntax.parse(pattern))
    except re.error:
        return None


def collect_trigrams(queries: Iterable[Query]) -> set[str]:
    return set().union(
        *(
            {query} if isinstance(query, str) else collect_trigrams(query.parts)
            for query in queries
        )
    )


def build_trigram_index(
    documents: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Index each text in full, returning a ``members`` bitmap per lowercase ``trigram`` and ``block``.

    Store the full index to support future rules. For a single scan, pass just the ``trigrams`` its queries use.
    Rows with the same id map to the same bit, and a null id is treated as 0.
    """
    trigram_pattern = "..." if trigrams is None else _alternation_pattern(trigrams)
    doc_trigrams = array_distinct(
        regexp_extract_all("text", lit(f"(?is)(?=({trigram_pattern}))"), 1)
    )
    doc_id = col("doc_id")
    return (
        select_texts(documents)
        .select(
            doc_block_id(doc_id).alias("block"),
            doc_bit_mask(doc_id).alias("bit"),
            explode(doc_trigrams).alias("trigram"),
        )
        .groupBy(lower("trigram").alias("trigram"), "block")
        .agg(bit_or("bit").alias("members"))
    )


def search_index(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each ``block`` that matches at least one query, with one ``candidates`` bitmap per query."""
    postings = index.filter(col("trigram").isin(sorted(collect_trigrams(queries))))
    bitmaps_by_trigram = map_from_entries(collect_list(struct("trigram", "members")))
    blocks = postings.groupBy("block").agg(bitmaps_by_trigram.alias("of"))
    candidates = blocks.select(
        "block",
        array(*(_query_bitmap(query, col("of")) for query in queries)).alias(
            "candidates"
        ),
    )
    return candidates.filter(exists("candidates", lambda bitmap: bitmap != 0))


def doc_block_id(doc_id: Column) -> Column:
    return shiftright(coalesce(doc_id.cast("long"), lit(0)), 6)


def doc_bit_mask(doc_id: Column) -> Column:
    bit_index = coalesce(doc_id.cast("long"), lit(0)).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_index)


def _query_bitmap(query: Query, postings: Column) -> Column:
    if isinstance(query, str):
        return coalesce(postings[query], lit(0))
    combine = (
        (lambda a, b: a.bitwiseAND(b))
        if isinstance(query, AllOf)
        else (lambda a, b: a.bitwiseOR(b))
    )
    return reduce(
        combine, (_query_bitmap(subquery, postings) for subquery in query.parts)
    )


def _alternation_pattern(trigrams: Collection[str]) -> str:
    """Build a regex that matches any of the trigrams, grouped so that each first character is tested once."""
    branches = (
        f"{re.escape(first_char)}(?:{'|'.join(re.escape(trigram[1:]) for trigram in group)})"
        for first_char, group in groupby(
            sorted(trigrams), key=lambda trigram: trigram[0]
        )
    )
    return "|".join(branches) or "(?!)"


def _sequence_query(nodes: Iterable[tuple]) -> Query | None:
    """Build a query by splitting regex nodes into runs with few expansions. A match contains one literal per run."""
    conditions, run_literals = [], {""}
    for node in nodes:
        literals = _expand_literals([node])
        if extended := _cross_concat(run_literals, literals):
            run_literals = extended
        else:
            conditions += [
                _literals_query(run_literals),
                None if literals else _node_query(*node),
            ]
            run_literals = literals or {""}
    return _combine_queries(
        AllOf,
        [
            condition
            for condition in (*conditions, _literals_query(run_literals))
            if condition
        ],
    )


def _node_query(opcode: int, value) -> Query | None:
    if opcode is syntax.SUBPATTERN:
        return _sequence_query(value[-1])
    if opcode is syntax.BRANCH:
        return _combine_queries(AnyOf, [_sequence_query(branch) for branch in value[1]])
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        return _sequence_query(list(value[2]) * min(value[0], 3))
    return None


def _expand_literals(nodes: Iterable[tuple]) -> set[str] | None:
    """Return all strings the nodes can match, lowercased, or None unless they are a small set of printable ASCII."""
    literals = {""}
    for opcode, value in nodes:
        if opcode is syntax.LITERAL:
            alternatives = [{chr(value).lower()} if 32 <= value < 127 else None]
        elif opcode is syntax.IN:
            alternatives = [_expand_literals([member]) for member in value]
        elif opcode is syntax.BRANCH:
            alternatives = [_expand_literals(branch) for branch in value[1]]
        elif opcode is syntax.SUBPATTERN:
            alternatives = [_expand_literals(value[-1])]
        elif opcode is syntax.MAX_REPEAT and value[1] <= 3:
            alternatives = [
                _expand_literals(list(value[2]) * n_repeats)
                for n_repeats in range(value[0], value[1] + 1)
            ]
        elif opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
            alternatives = [{""}]
        else:
            return None
        if None in alternatives or not (
            literals := _cross_concat(literals, set().union(*alternatives))
        ):
            return None
    return literals


def _cross_concat(prefixes: set[str], suffixes: set[str] | None) -> set[str] | None:
    if suffixes is None or len(prefixes) * len(suffixes) > _MAX_EXPANSIONS:
        return None
    return {prefix + suffix for prefix in prefixes for suffix in suffixes}


def _literals_query(literals: set[str]) -> Query | None:
    minimal_literals = sorted(
        literal
        for literal in literals
        if not any(other in literal for other in literals - {literal})
    )
    return _combine_queries(
        AnyOf,
        [
            _combine_queries(AllOf, sorted({s[i : i + 3] for i in range(len(s) - 2)}))
            for s in minimal_literals
        ],
    )


def _combine_queries(query_type: type, subqueries: list[Query | None]) -> Query | None:
    if not subqueries or None in subqueries:
        return None
    return subqueries[0] if len(subqueries) == 1 else query_type(tuple(subqueries))
