"""Shared streaming utilities for file ingestion and exactly-once micro-batch processing.

Jobs keep their state in stored tables. Spark's state store would send all rows of a hot key to one task, and
a watermark would drop rows from late-arriving files. Each batch reads the tables through ``build_key_filter``,
so it shuffles only the rows matching its own keys, regardless of the size of the history.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from hexgrowth.operators.relational import build_key_filter
from hexgrowth.sources.register import get_schema_ddl
from hexgrowth.sources.tables import Table
from hexgrowth.workspace import materialize, new_checkpoint_path, temporary_results

BatchHandler = Callable[[DataFrame, int], None]


def read_inbox(spark: SparkSession, inbox: str, table: str) -> DataFrame:
    """Stream the Parquet files in ``<inbox>/<table>`` using the table's declared schema."""
    return spark.readStream.schema(get_schema_ddl(table)).parquet(f"{inbox}/{table}")


@dataclass(frozen=True)
class Output:
    """Output location for a streaming job's tables and checkpoints, and the job's trigger interval.

    Without an ``interval`` such as ``"5 minutes"``, the job processes all available data and stops.
    """

    spark: SparkSession
    target: str
    interval: str | None = None

    def table(self, name: str, sorted_by: Sequence[str] = ()) -> Table:
        """Return one of the job's tables. Sorting its files by key lets range scans skip most Parquet pages."""

        def apply_sort_order(df: DataFrame) -> DataFrame:
            return df.sortWithinPartitions(*sorted_by) if sorted_by else df

        return Table(self.spark, f"{self.target}/{name}", layout=apply_sort_order)

    def start(
        self, name: str, stream_df: DataFrame, handler: BatchHandler
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` with each batch and its ID. A restart may replay the last batch.

        Each batch is materialized and read back in this session, where adaptive query execution is enabled. Empty
        batches are skipped unless they are the first, so the job's tables are created even if no data arrives.
        """

        def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_results(self.spark):
                path = new_checkpoint_path(self.spark, "batch")
                batch_df.write.parquet(path)
                materialized_df = self.spark.read.schema(batch_df.schema).parquet(path)
                if batch_id == 0 or not materialized_df.isEmpty():
                    handler(materialized_df, batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.trigger(**trigger).foreachBatch(
            materialize_and_process
        )
        return writer.start(checkpointLocation=f"{self.target}/checkpoints/{name}")

    def start_without_repeats(
        self, name: str, stream_df: DataFrame, id_column: str, handler: BatchHandler
    ) -> StreamingQuery:
        """Like ``start``, but deduplicate by ``id_column``, however late or out of order duplicates arrive.

        Duplicates share the same ``received_at``, so each batch only checks stored IDs within its own time range.
        """
        dedup_key = ["_received", id_column]
        seen_table = self.table(f"{name}_seen", sorted_by=dedup_key)

        def deduplicate_and_process(batch_df: DataFrame, batch_id: int) -> None:
            if is_batch_committed(seen_table, batch_id):
                return
            batch_df = batch_df.withColumn(
                "_received", coalesce(unix_seconds("received_at"), lit(0))
            )
            new_df = materialize(
                batch_df.distinct().join(
                    read_rows_by_key(seen_table, batch_df, dedup_key),
                    dedup_key,
                    "left_anti",
                )
            )
            handler(new_df.select(*stream_df.columns), batch_id)
            seen_table.append(new_df.select(*dedup_key), batch=batch_id)

        return self.start(name, stream_df, deduplicate_and_process)


def read_rows_by_key(
    table: Table,
    keys_df: DataFrame,
    key_columns: Sequence[str],
    like: DataFrame | None = None,
    strict: bool = True,
) -> DataFrame:
    """Read rows by key. If the table does not exist, return no rows, with the schema of ``like`` or ``keys_df``."""
    return (
        table.read(only=build_key_filter(keys_df, key_columns, strict))
        if table.exists()
        else (like or keys_df).limit(0)
    )


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether the table's ``batch`` property records this batch or a later one."""
    return table.properties.get("batch", -1) >= batch_id


def append_batch_idempotently(table: Table, df: DataFrame, batch_id: int) -> None:
    """Append a batch unless an interrupted run has already committed it."""
    if not is_batch_committed(table, batch_id):
        table.append(df, batch=batch_id)
