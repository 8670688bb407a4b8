"""Join address points to their creation dates and look up addresses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    year,
)

from hexgrowth.operators.relational import skew_join

# An id with 1,000 date rows is almost certain to be detected at this sampling rate.
# If the sample has too many hot keys, all ids are pre-aggregated.
_SAMPLE_FRACTION = 0.01
_MAX_HOT_KEYS = 1000


def year_added() -> Column:
    return year("date_created").cast("short")


def join_dates(points: DataFrame, dates: DataFrame) -> DataFrame:
    """Inner join points to date rows on the exact address id and add ``year_added``.

    Points without a date row are dropped, and duplicate ids yield one row per pair. Also supports streaming input.
    """
    years = dates.select(
        col("address_detail_pid").alias("gnaf_pid"), year_added().alias("year_added")
    )
    return skew_join(points, years, ["gnaf_pid"])


def build_dated_addresses(
    points: DataFrame, dates: DataFrame, by_day: bool = False
) -> DataFrame:
    """Return the addresses from ``join_dates`` in the schema that the counting operators expect.

    Date rows for hot keys, such as placeholder ids, are pre-aggregated into a ``copies`` count to avoid a
    many-to-many row explosion in the join. Hot keys are detected by sampling; all other ids skip the aggregation
    and are shuffled only by the join. With ``by_day``, the output also includes ``date_created``.
    """
    day_columns = ["date_created"] if by_day else []
    years = dates.select(
        col("address_detail_pid").alias("gnaf_pid"),
        year_added().alias("year_added"),
        *day_columns,
    )
    hot_key_counts = (
        years.sample(_SAMPLE_FRACTION, seed=0)
        .groupBy("gnaf_pid")
        .count()
        .filter("count > 2")
    )
    hot_keys = [row.gnaf_pid for row in hot_key_counts.dropna().take(_MAX_HOT_KEYS + 1)]
    if not hot_keys:
        return skew_join(points, with_unit_counts(years), ["gnaf_pid"])
    should_aggregate = (
        col("gnaf_pid").isin(hot_keys) if len(hot_keys) <= _MAX_HOT_KEYS else lit(True)
    )
    aggregated = (
        years.filter(should_aggregate)
        .groupBy(*years.columns)
        .agg(count("*").alias("copies"))
    )
    return skew_join(
        points,
        aggregated.union(with_unit_counts(years.filter(~should_aggregate))),
        ["gnaf_pid"],
    )


def with_unit_counts(addresses: DataFrame) -> DataFrame:
    """Add ``copies = 1`` to single-address rows with a ``year_added``, as the counting operators expect."""
    return addresses.withColumn("copies", lit(1).cast("long"))


def with_first_date(
    points: DataFrame, dates: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the earliest non-null ``date_created`` for each point's id. Use ``how="left"`` to keep undated points."""
    first_dates = (
        dates.filter(col("date_created").isNotNull())
        .groupBy(col("address_detail_pid").alias("gnaf_pid"))
        .agg(F.min("date_created").alias("date_created"))
    )
    return skew_join(points, first_dates, ["gnaf_pid"], how)


def all_addresses(principals: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return the union of principal and alias addresses."""
    common_columns = [
        "gnaf_pid",
        "alias_principal",
        "address",
        "locality_name",
        "latitude",
        "longitude",
    ]
    return principals.select(*common_columns).unionByName(
        aliases.select(*common_columns)
    )


def filter_by_locality(addresses: DataFrame, name: str) -> DataFrame:
    """Return the addresses whose ``locality_name`` matches ``name`` exactly."""
    return addresses.filter(col("locality_name") == name)


def find_addresses(lookups: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return one row per lookup and exactly matching address, or one row of nulls for an unmatched lookup.

    Lookups with a ``gnaf_pid`` are matched on that key only; the rest are matched on ``address`` and
    ``locality_name``. Of the lookup columns, only ``lookup_id`` is kept.
    """
    id_key = ["gnaf_pid"]
    text_key = ["address", "locality_name"]
    text_lookups = lookups.filter(col("gnaf_pid").isNull())
    matches = skew_join(
        addresses, lookups.select("lookup_id", *id_key), id_key
    ).unionByName(
        skew_join(addresses, text_lookups.select("lookup_id", *text_key), text_key)
    )
    return skew_join(lookups.select("lookup_id"), matches, ["lookup_id"], "left")


def preview_rows(
    df: DataFrame, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows in ascending order, nulls last, with a 1-based ``position``.

    Each task emits only its local top ``limit`` rows, and at most that many are collected into one array.
    """
    sort_key = struct(
        *(field for column in order_by for field in (isnull(column), column))
    )
    top_rows = (
        df.select(sort_key.alias("key"), struct("*").alias("row"))
        .orderBy("key")
        .limit(limit)
    )
    collected = top_rows.agg(
        sort_array(collect_list(struct("key", "row"))).alias("rows")
    )
    return collected.select(posexplode("rows.row")).select(
        (col("pos") + 1).alias("position"), "col.*"
    )
