"""Text normalisation and blocking keys for fuzzy address matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    flatten,
    lit,
    nullif,
    overlay,
    regexp_replace,
    sequence,
    transform,
    trim,
    upper,
    when,
    xxhash64,
)

# The number of deletion variants grows as length ** max_edits. Above this limit, use the length alone as the key.
_MAX_VARIANTS = 96**2


def normalise_text(text: Column | str) -> Column:
    """Convert to upper case, collapse repeated spaces and trim. Return null if the result is empty."""
    return nullif(trim(regexp_replace(upper(text), " {2,}", " ")), lit(""))


def deletion_keys(text: Column, max_edits: int) -> Column:
    """Generate join keys such that any two strings within edit distance ``max_edits`` share at least one.

    Such strings become equal after at most ``max_edits`` deletions from each, so the keys are the hashes of a
    string's deletion neighbourhood (Bocek, Hunt and Stiller, "Fast Similarity Search in Large Dictionaries",
    2007). A shared key only identifies a candidate pair: the edit distance must still be verified.
    """
    if not max_edits:
        return array(xxhash64(text))
    max_length = round(_MAX_VARIANTS ** (1 / max_edits))

    def generate_deletions(variant: Column) -> Column:
        positions = sequence(lit(1), F.length(variant) + 1)
        return transform(positions, lambda pos: overlay(variant, lit(""), pos, lit(1)))

    def to_join_key(variant: Column) -> Column:
        return when(F.length(variant) > max_length, F.length(variant)).otherwise(
            xxhash64(variant)
        )

    variants = array(text)
    for _ in range(max_edits):
        variants = flatten(transform(variants, generate_deletions))
    length = F.length(text).cast("long")
    return when(
        length - max_edits > max_length, sequence(length - max_edits, length)
    ).otherwise(array_distinct(transform(variants, to_join_key)))
