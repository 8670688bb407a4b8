"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    floor,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from hexgrowth.workspace import repartition_if_small, materialize_with_metrics

BROADCAST_BYTES = 32 * 2**20

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string and invalid UTF-8 with U+FFFD."""
    text = coalesce(make_valid_utf8("text"), lit(""))
    return repartition_if_small(
        documents.select(col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    )


def with_small_batches(operator: Callable) -> Callable:
    """Limit Arrow batches to a few MB while the decorated operator runs, unless a limit is already configured.

    The default is up to 64 MB per batch, and the JVM (off-heap) and the Python worker each hold several copies.
    """

    @wraps(operator)
    def wrapper(documents: DataFrame, *args, **kwargs):
        conf = documents.sparkSession.conf
        if conf.get(_ARROW_BATCH_BYTES, None) is not None:
            return operator(documents, *args, **kwargs)
        conf.set(_ARROW_BATCH_BYTES, "4000k")
        try:
            return operator(documents, *args, **kwargs)
        finally:
            conf.unset(_ARROW_BATCH_BYTES)

    return wrapper


def materialise_lookup_table(df: DataFrame, row_bytes: Column | int = 32) -> DataFrame:
    """Materialize the small side of a join, adding a broadcast hint if its size is at most ``BROADCAST_BYTES``.

    Broadcasting avoids shuffling the text on the other side. Larger tables fall back to a shuffle join.
    """
    lookup_df, metrics = materialize_with_metrics(df, size=F.sum(lit(row_bytes)))
    return (
        broadcast(lookup_df) if (metrics["size"] or 0) <= BROADCAST_BYTES else lookup_df
    )


def drop_rejected_rows(
    documents: DataFrame, rejected: DataFrame, *content_cols: str
) -> DataFrame:
    """Anti-join ``documents`` against ``rejected`` on ``doc_id`` and ``content_hash``.

    The hash of ``content_cols`` distinguishes rows with null or duplicate IDs.
    """
    rejected = materialise_lookup_table(
        rejected.select("doc_id", "content_hash").distinct()
    )
    same_content = (
        xxhash64(*(documents[name] for name in content_cols))
        == rejected["content_hash"]
    )
    return documents.join(
        rejected,
        documents["doc_id"].eqNullSafe(rejected["doc_id"]) & same_content,
        "left_anti",
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array under an associative operation, in O(log n) passes."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(items: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(size(items) + 1))), items, scan_step
        )

    return let(values, scan)
