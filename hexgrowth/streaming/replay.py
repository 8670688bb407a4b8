"""Backfill streaming jobs by replaying stored tables as streams."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, unix_micros, xxhash64
from pyspark.sql.streaming import StreamingQuery

from hexgrowth.sources.register import Release
from hexgrowth.streaming.batches import Output, read_inbox
from hexgrowth.workspace import new_checkpoint_path, temporary_results

Job = Callable[..., StreamingQuery]


def replay_stream(
    release: Release,
    tables: Sequence[str],
    job: Job,
    num_batches: int = 3,
    **job_kwargs,
) -> Output:
    """Write the tables to a new inbox in batches, running ``job(*streams, output, **job_kwargs)`` after each batch.

    Each run resumes from the previous run's checkpoint, as a scheduled job would. Returns the job's output,
    which is stored in the session's checkpoint directory.
    """
    spark = release.spark
    output = Output(spark, new_checkpoint_path(spark, "stream"))
    batch_filters = {
        table: _build_batch_filters(release[table], num_batches) for table in tables
    }
    with temporary_results(spark):
        inbox = new_checkpoint_path(spark, "inbox")
        for batch_index in range(num_batches):
            for table in tables:
                release[table].filter(batch_filters[table][batch_index]).write.mode(
                    "append"
                ).parquet(f"{inbox}/{table}")
            await_query_termination(
                job(
                    *(read_inbox(spark, inbox, table) for table in tables),
                    output,
                    **job_kwargs,
                )
            )
    return output


def await_query_termination(query: StreamingQuery) -> None:
    """Wait for a query to terminate, propagating any failure. Stop the query if the wait is interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _build_batch_filters(df: DataFrame, num_batches: int) -> list[Column]:
    """Build filters for roughly equal batches, split by ``received_at`` if present and by hash otherwise."""
    if "received_at" not in df.columns:
        return [
            pmod(xxhash64(df.columns[0]), lit(num_batches)) == i
            for i in range(num_batches)
        ]
    received_micros = unix_micros("received_at")
    probabilities = [i / num_batches for i in range(1, num_batches)]
    boundaries = (
        df.select(received_micros.alias("arrival")).approxQuantile(
            "arrival", probabilities, 0.01
        )
        or probabilities
    )
    return [
        (received_micros > start) & (received_micros <= end)
        for start, end in pairwise([float("-inf"), *boundaries, float("inf")])
    ]
