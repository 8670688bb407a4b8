"""Address CDC feed of inserts (``I``), updates (``U``) and deletes (``D``), possibly out of order or duplicated."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from hexgrowth.operators.addresses import year_added
from hexgrowth.operators.projection import POSITION_COLUMNS
from hexgrowth.operators.relational import skew_join

INSERT, UPDATE, DELETE = "I", "U", "D"

# Sort key for changes to the same address; the highest value takes precedence.
CHANGE_ORDER = ("changed_at", "change_id")

# Address columns compared between releases.
RELEASE_COLUMNS = ("gnaf_pid", "date_created", *POSITION_COLUMNS)


def change_rejection_reason() -> Column:
    """Return the reason a change is invalid, or null if it is valid."""
    has_known_type = coalesce(
        col("change_type").isin(INSERT, UPDATE, DELETE), lit(False)
    )
    return (
        when(~has_known_type, "unknown_type")
        .when(isnull("gnaf_pid"), "no_address_id")
        .when(isnull("changed_at"), "no_time")
    )


def invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the changes that fail validation, with the rejection ``reason``."""
    return changes.withColumn("reason", change_rejection_reason()).filter(
        col("reason").isNotNull()
    )


def get_valid_changes(changes: DataFrame) -> DataFrame:
    """Return the changes that pass validation, with ``year_added`` derived from ``date_created``."""
    return changes.filter(change_rejection_reason().isNull()).withColumn(
        "year_added", year_added()
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change for each ``gnaf_pid``, with its ``is_deleted`` flag, position and year."""
    state = struct(
        *CHANGE_ORDER,
        (col("change_type") == DELETE).alias("is_deleted"),
        "year_added",
        *POSITION_COLUMNS,
    )
    return (
        get_valid_changes(changes)
        .groupBy("gnaf_pid")
        .agg(F.max(state).alias("last"))
        .select("gnaf_pid", "last.*")
    )


def filter_newer_changes(incoming: DataFrame, applied: DataFrame) -> DataFrame:
    """Keep the ``get_latest_changes`` rows newer than any applied change, adding the superseded one as ``before``."""
    joined = skew_join(
        incoming,
        applied.select("gnaf_pid", struct("*").alias("before")),
        ["gnaf_pid"],
        "left",
    )
    is_newer = struct(*CHANGE_ORDER) > struct(
        *(f"before.{name}" for name in CHANGE_ORDER)
    )
    return joined.filter(isnull("before") | is_newer)


def diff_releases(old: DataFrame, new: DataFrame, changed_at: datetime) -> DataFrame:
    """Diff two releases into a change feed, with one change per id whose rows or duplicate counts differ.

    The releases are compared by union and aggregation, which avoids a many-to-many join on a hot id.
    ``old_rows`` and ``new_rows`` are the id's row counts. A change holds only one row, so the latest is used if
    there are several new rows. ``change_id`` is a hash of the address id and timestamp, so it differs between feeds.
    """
    changed_addresses = (
        old.selectExpr(*RELEASE_COLUMNS, "false AS is_new")
        .union(new.selectExpr(*RELEASE_COLUMNS, "true AS is_new"))
        .groupBy(*RELEASE_COLUMNS)
        .agg(count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new"))
        .groupBy("gnaf_pid")
        .agg(
            F.sum("old").alias("old_rows"),
            F.sum("new").alias("new_rows"),
            F.max(
                when(col("new") > 0, struct("date_created", *POSITION_COLUMNS))
            ).alias("row"),
            bool_or(col("old") != col("new")).alias("differs"),
        )
        .filter("differs")
    )
    change_type = (
        when(col("old_rows") == 0, INSERT)
        .when(col("new_rows") == 0, DELETE)
        .otherwise(UPDATE)
    )
    return changed_addresses.select(
        shiftrightunsigned(xxhash64("gnaf_pid", lit(changed_at)), 1).alias("change_id"),
        "gnaf_pid",
        change_type.alias("change_type"),
        *(lit(changed_at).alias(name) for name in ("changed_at", "received_at")),
        *(
            lit(None).cast("string").alias(name)
            for name in ("address", "locality_name")
        ),
        "row.*",
        "old_rows",
        "new_rows",
    )
