"""Relational helpers that are robust to data skew."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    expr,
    lit,
    pmod,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from hexgrowth.functions.levels import explode_constant_rows
from hexgrowth.workspace import (
    materialize,
    materialize_with_metrics,
    get_target_task_count,
)

# Broadcasting this many 64-bit hashes takes about 32 MB.
_BROADCAST_KEYS = 1_000_000

_SALT_BUCKETS_PER_TASK = 4
_MIN_SALT_BUCKET_ROWS = 64


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key in the mapping, for use in ``select`` or ``agg``."""
    return [value.alias(name) for name, value in columns.items()]


def skew_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can split hot keys across tasks.

    Spark splits a skewed partition only if both sides come straight from a shuffle and no later step relies
    on their partitioning, which rules out a join next to an aggregate on the same key. Adding a hash to the
    join key forces dedicated shuffles for the join. It also speeds up sorting ids with a common prefix.
    """
    key_hash = xxhash64(*on)
    joined = left.withColumn("_digest", key_hash).join(
        right.withColumn("_digest", key_hash), ["_digest", *on], how
    )
    return joined.drop("_digest")


def semi_join(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left semi join against ``keys``, deduplicated first because Spark cannot split a hot key on that side."""
    return skew_join(df, keys.select(*on).distinct(), on, "left_semi")


def build_key_filter(
    keys: DataFrame, on: Sequence[str], strict: bool = True
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that restricts a large history table to these integer or string keys, with rare false positives.

    Each key column's range is pushed down to the scan, which skips the files and pages outside it. The remaining
    rows are checked against a broadcast of the key hashes to avoid a shuffle. If there are too many keys for that,
    a Bloom filter is broadcast instead, and only the rows that pass it are joined to the keys. With ``strict=False``
    that join is skipped and false positives remain, which suits a caller that joins on the keys anyway.
    """
    bounds = (
        struct(*(agg_fn(name).alias(name) for name in on)) for agg_fn in (F.min, F.max)
    )
    key_count, min_values, max_values = keys.agg(count("*"), *bounds).first()
    key_hash = xxhash64(*on)
    use_bloom_filter = key_count > _BROADCAST_KEYS
    if use_bloom_filter:
        lookup, join_condition = _build_bloom_filter(keys, key_hash)
    else:
        lookup, join_condition = keys.select(
            key_hash.alias("_digest")
        ), key_hash == col("_digest")

    def filter_by_keys(df: DataFrame) -> DataFrame:
        for name in on:
            df = df.filter(col(name).between(min_values[name], max_values[name]))
        df = df.join(broadcast(lookup), join_condition, "left_semi")
        return (
            semi_join(df, keys, on).select(*df.columns)
            if strict and use_bloom_filter
            else df
        )

    return filter_by_keys


def with_salt(df: DataFrame, key_columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Materialize ``df`` and add a ``_salt`` that splits each hot key into buckets of a fraction of one task's rows.

    Use this for fan-out joins, where AQE sees only the small input size and misses the skew. Also returns the
    hot keys with their number of ``_salts``. There are at most a few hot keys per task.
    """
    df, metrics = materialize_with_metrics(df)
    rows_per_salt = max(
        metrics["rows"]
        // (_SALT_BUCKETS_PER_TASK * get_target_task_count(df.sparkSession)),
        _MIN_SALT_BUCKET_ROWS,
    )
    hot_keys = broadcast(
        df.groupBy(*key_columns)
        .agg(ceil(count("*") / rows_per_salt).alias("_salts"))
        .filter("_salts > 1")
    )
    salt = coalesce(pmod(xxhash64(*df.columns), "_salts"), lit(0))
    return (
        df.join(hot_keys, list(key_columns), "left").select(
            *df.columns, salt.alias("_salt")
        ),
        hot_keys,
    )


def with_columns_evaluated_once(
    df: DataFrame, *steps: Mapping[str, Column | str]
) -> DataFrame:
    """Add or replace the expensive columns of the last step, evaluating each only once per row.

    Earlier steps define intermediate columns that are dropped afterwards. Values are columns or SQL expressions.

    Spark pushes a filter below a projection by inlining the column's whole expression at every reference.
    It cannot do that with the output of a generator, so the values pass through one that yields a single row.
    Filters on other columns are still pushed down to the scan. The generator also starts a new method in the
    generated code, which keeps methods short enough for the JVM to JIT-compile.
    """
    *intermediate_steps, output_columns = steps
    passthrough_columns = [
        f"`{name}`" for name in df.columns if name not in output_columns
    ]
    for step in (
        *intermediate_steps,
        {f"_draft_{name}": value for name, value in output_columns.items()},
    ):
        df = _with_columns(df, step)
    fields = ", ".join(f"'{name}', _draft_{name}" for name in output_columns)
    return df.selectExpr(*passthrough_columns, f"inline(array(named_struct({fields})))")


def top_n_per_group(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_column``.

    Spark applies the limit in every task before the shuffle, so a large group is never shuffled in full.
    """
    ranked = df.withColumn(
        rank_column,
        row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by)),
    )
    return ranked.filter(col(rank_column) <= n)


def weighted_mode(value_column: str, weight_column: str) -> Column:
    """Aggregate (value, frequency) rows to the most frequent non-null value, taking the smallest on ties."""
    return expr(
        f"min_by({value_column}, struct(-{weight_column}, {value_column})) FILTER (WHERE {value_column} IS NOT NULL)"
    )


def build_cartesian_product(
    spark: SparkSession, **dimensions: Iterable[int | str]
) -> DataFrame:
    """Return one row per combination of a few constant values, for reports that must include empty groups."""
    rows = (dict(zip(dimensions, values)) for values in product(*dimensions.values()))
    return spark.range(1, numPartitions=1).select(explode_constant_rows(rows))


def fill_missing_groups(
    report: DataFrame, count_columns: Sequence[str], **dimensions: Iterable[int | str]
) -> DataFrame:
    """Densify a report with at most one row per combination of ``dimensions``, zero-filling ``count_columns``."""
    return (
        build_cartesian_product(report.sparkSession, **dimensions)
        .join(report, list(dimensions), "left")
        .fillna(0, list(count_columns))
    )


def _build_bloom_filter(keys: DataFrame, key_hash: Column) -> tuple[DataFrame, Column]:
    """Return a bounded table of 64-bit words and its join condition. Each key sets three bits in one word."""
    word_index = pmod(key_hash, _BROADCAST_KEYS)
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (46, 52, 58)
    )
    first_bit, second_bit, third_bit = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    words = materialize(
        keys.groupBy(word_index.alias("_word")).agg(bit_or(bitmask).alias("_bits"))
    )
    return words, (word_index == col("_word")) & (
        bitmask.bitwiseAND(bitwise_not("_bits")) == 0
    )


def _with_columns(df: DataFrame, columns: Mapping[str, Column | str]) -> DataFrame:
    sql_exprs = [
        f"{value} AS {name}"
        for name, value in columns.items()
        if isinstance(value, str)
    ]
    column_exprs = {
        name: value for name, value in columns.items() if not isinstance(value, str)
    }
    df = df.selectExpr("*", *sql_exprs) if sql_exprs else df
    return df.withColumns(column_exprs) if column_exprs else df
