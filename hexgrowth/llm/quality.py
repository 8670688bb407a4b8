"""Quality filtering with thresholds per language and source, using only DataFrame functions.

Symbols are normal in source code and long words are normal in German, so no global threshold suits every group.
Text metrics are computed once. Mergeable quantile sketches then give the quartiles of each signal in each group,
and a document is rejected if it lies far outside the interquartile range (IQR) of its own group.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    expr,
    floor,
    get,
    greatest,
    kll_merge_agg_float,
    kll_sketch_agg_float,
    kll_sketch_get_n_float,
    kll_sketch_get_quantile_float,
    least,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from hexgrowth.llm.frames import let, materialise_lookup_table, drop_rejected_rows
from hexgrowth.operators.relational import skew_join
from hexgrowth.workspace import repartition_if_small, materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

_CONTENT_COLUMNS = ("text", "lang", "source")
_POSITION_BITS = 31

# Sketches of this size are exact up to a thousand documents, with a rank error of about 0.3% beyond that.
_SKETCH_SIZE = 1024
_TASKS_PER_MERGE = 256


class Signal(NamedTuple):
    """A ratio of two metrics. ``least_spread`` is a floor on the IQR, for groups with very little variance."""

    name: str
    part: str
    whole: str
    least_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        return try_divide(self.part, self.whole)


# Repeated phrases are handled only by the base rule, since a tighter threshold rejects good texts.
SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.4, two_sided=True),
    Signal("symbols", "n_symbols", "n_words", 0.02),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", 0.08),
    Signal("doubled_words", "n_doubled_words", "n_words", 0.02),
)


def evaluate_quality(
    documents: DataFrame, fence: float = 5.0, min_group_size: int = 50
) -> DataFrame:
    """Return one row per input row with the ``measure_texts`` metrics, the signals that are ``outliers``, and ``kept``.

    A signal is an outlier if it is more than ``fence`` IQRs beyond its group's quartiles (Tukey's fences). Ratios
    are noisier for short texts, so their fences widen by the square root of the group's median word count divided
    by their own. A document is kept if it has no outliers and passes the base rules. The sketches are randomised,
    so in a large group the result for a document very close to a fence may differ between runs.

    Null and empty texts fail the base rules. A null language or source forms its own group. Duplicate rows are
    each counted and get the same result, a value exactly on a fence is kept, and null ids are passed through.
    Other columns are ignored, and empty input produces empty output.
    """
    metrics = materialize(measure_texts(documents))
    row_bytes = 256 + octet_length(concat_ws("", "group.lang", "group.source"))
    group_stats = materialise_lookup_table(
        compute_group_norms(sketch_groups(metrics), min_group_size), row_bytes
    )
    joined = metrics.withColumn("group", struct("lang", "source")).join(
        group_stats, "group", "left"
    )
    iqr_multiplier = fence * sqrt(
        greatest(lit(1.0), try_divide("norm.median_words", "n_words"))
    )
    outliers = array_compact(
        array(
            *(
                when(_is_outlier(signal, iqr_multiplier), signal.name)
                for signal in SIGNALS
            )
        )
    )
    evaluated = joined.select(*metrics.columns, outliers.alias("outliers"))
    return evaluated.withColumn("kept", ~col("base_failed") & (size("outliers") == 0))


def drop_low_quality(documents: DataFrame, **settings) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their columns."""
    return drop_rejected_rows(
        documents,
        evaluate_quality(documents, **settings).filter("NOT kept"),
        *_CONTENT_COLUMNS,
    )


def measure_texts(documents: DataFrame) -> DataFrame:
    """Count the words, symbols, lines and repetitions in each full text, and apply the base rules.

    A word is a run of characters other than ASCII whitespace, and blank lines are not counted. ``base_failed``
    is true if a text has fewer than ten words, or if more than 20% of them are in repeated phrases.
    """
    text = coalesce("text", lit(""))
    tokenized = repartition_if_small(
        documents.select("doc_id", *_CONTENT_COLUMNS)
    ).select(
        "doc_id",
        "lang",
        "source",
        xxhash64(*_CONTENT_COLUMNS).alias("content_hash"),
        regexp_extract_all(text, lit(r"\S+"), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
        (
            octet_length(text) - octet_length(regexp_replace(text, "[#*$%&|<>]+", ""))
        ).alias("n_symbols"),
    )
    words = col("words")
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": col("n_symbols"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": when(
            size(words) > REPEAT_WINDOW, let(words, _count_words_in_repeats)
        ).otherwise(0),
        "n_doubled_words": size(
            F.filter(words, lambda word, i: word == get(words, i - 1))
        ),
    }
    metrics = tokenized.withColumns(
        {name: count.cast("long") for name, count in counts.items()}
    ).drop("words", "lines")
    fails_base_rules = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return metrics.withColumn("base_failed", expr(fails_base_rules))


def sketch_groups(metrics: DataFrame) -> DataFrame:
    """Build KLL sketches of word counts and signals per ``lang`` and ``source``, over rows that pass the base rules.

    Each task sketches its own partition. Sketches are merged in two stages, first across a few hundred tasks at a
    time and then per group, so even a source present in every partition sends little data to any one reducer.
    Sketches from separate runs can also be merged.
    """
    values = {"n_words": col("n_words")} | {
        signal.name: signal.value() for signal in SIGNALS
    }
    sketches = (
        kll_sketch_agg_float(value.cast("float"), _SKETCH_SIZE).alias(name)
        for name, value in values.items()
    )
    valid_rows = metrics.filter("NOT base_failed").withColumn(
        "tasks", floor(spark_partition_id() / _TASKS_PER_MERGE)
    )
    return _merge_sketches(
        valid_rows.groupBy("lang", "source", "tasks").agg(*sketches), "lang", "source"
    )


def compute_group_norms(sketches: DataFrame, min_group_size: int) -> DataFrame:
    """Compute ``norm``, the median word count and each signal's quartiles, per ``group`` of language and source.

    A group with fewer than ``min_group_size`` documents falls back to its language's statistics, pooled across
    all sources. If the language is also too small, ``norm`` is null.
    """
    quartiles = (
        kll_sketch_get_quantile_float(name, lit([0.25, 0.75])).alias(name)
        for name, *_ in SIGNALS
    )
    median = kll_sketch_get_quantile_float("n_words", lit(0.5)).alias("median_words")
    stats = when(
        kll_sketch_get_n_float("n_words") >= min_group_size, struct(median, *quartiles)
    )
    language = struct("lang").alias("language")
    group_stats = sketches.select(
        language, struct("lang", "source").alias("group"), stats.alias("norm")
    )
    language_stats = _merge_sketches(sketches, "lang").select(
        language, stats.alias("pooled")
    )
    return skew_join(group_stats, language_stats, ["language"]).select(
        "group", coalesce("norm", "pooled").alias("norm")
    )


def _merge_sketches(sketches: DataFrame, *group_keys: str) -> DataFrame:
    sketch_columns = ["n_words", *(signal.name for signal in SIGNALS)]
    return sketches.groupBy(*group_keys).agg(
        *(
            kll_merge_agg_float(name, _SKETCH_SIZE).alias(name)
            for name in sketch_columns
        )
    )


def _is_outlier(signal: Signal, iqr_multiplier: Column) -> Column:
    q1, q3 = (col("norm")[signal.name][i] for i in range(2))
    margin = iqr_multiplier * greatest(q3 - q1, lit(signal.least_spread))
    too_high = signal.value() > q3 + margin
    return too_high | (signal.value() < q1 - margin) if signal.two_sided else too_high


def _count_words_in_repeats(words: Column) -> Column:
    """Count the words covered by an n-gram of ``REPEAT_WINDOW`` words that occurs more than once.

    Sorting integers is much cheaper than sorting strings, so each n-gram is packed into one integer, with its hash
    in the high bits and its position in the low bits. Only the few with duplicate hashes are compared as text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start], *(words[start + i] for i in range(1, REPEAT_WINDOW))]

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, i: least(lit(REPEAT_WINDOW), start - get(starts, i - 1)),
        )
        return aggregate(new_word_counts, lit(0), lambda total, count: total + count)

    packed_ngrams = transform(
        sequence(lit(0), size(words) - REPEAT_WINDOW),
        lambda start: shiftleft(xxhash64(*get_ngram(start)), _POSITION_BITS).bitwiseOR(
            start
        ),
    )
    candidates = transform(
        _filter_duplicate_items(
            packed_ngrams, lambda packed: shiftright(packed, _POSITION_BITS)
        ),
        unpack_ngram,
    )
    return let(
        sort_array(
            _filter_duplicate_items(candidates, lambda candidate: candidate["phrase"])[
                "start"
            ]
        ),
        count_covered_words,
    )


def _filter_duplicate_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Sorting the items must also order them by key."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: key(item).isin(
                key(get(sorted_items, i - 1)), key(get(sorted_items, i + 1))
            ),
        )

    return let(sort_array(items), keep_adjacent_duplicates)
