"""Expressions that compute growth metrics from dated addresses.

Input tables have ``year_added`` and ``copies`` columns. ``copies`` is the number of addresses a row
represents, so duplicates are counted without being materialized.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, try_divide, when


def is_baseline(baseline_year: int) -> Column:
    """Check whether an address was created in or before the baseline year. Never null."""
    return coalesce(col("year_added") <= baseline_year, lit(False))


def is_new(baseline_year: int) -> Column:
    """Check whether an address was created after the baseline year or has an unknown creation date."""
    return ~is_baseline(baseline_year)


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum a value over the rows in a group that match a condition, returning 0 if none match."""
    return F.sum(
        when(condition, col(value) if isinstance(value, str) else value).otherwise(0)
    )


def count_addresses(condition: Column | None = None) -> Column:
    """Count the addresses in a group, optionally filtered by a condition."""
    return F.sum("copies") if condition is None else sum_where(condition, "copies")


def growth_percent(baseline: Column, current: Column) -> Column:
    """Return growth as an integer percentage, rounded half to even. With a zero baseline, each address adds 100.

    The division must come before the multiplication: the order affects how ratios near a half are rounded.
    """
    return when(baseline == 0, current * 100).otherwise(
        rint(current / baseline * 100).cast("long") - 100
    )


def share_percent(part: Column, total: Column) -> Column:
    """Return ``part`` as an integer percentage of ``total``, rounded half to even."""
    return rint(try_divide(part, total) * 100).cast("long")
