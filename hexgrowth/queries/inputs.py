"""Shared query inputs, derived from the tables in a release directory."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from hexgrowth.grid import BASELINE_YEAR, STANDARD, Level
from hexgrowth.operators.addresses import (
    all_addresses,
    build_dated_addresses,
    with_first_date,
)
from hexgrowth.operators.cells import validate_cells, decode_ids, with_polygon
from hexgrowth.operators.growth import cell_counts, growth_cells
from hexgrowth.plans.build import BuildOptions
from hexgrowth.plans.store import GrowthTables
from hexgrowth.sources.register import Release
from hexgrowth.workspace import materialize, new_checkpoint_path


class Inputs(Release):
    """A release directory with helpers for commonly derived datasets."""

    @property
    def sources(self) -> tuple[str, str]:
        return self.location("address_principals"), self.location("address_detail")

    @cached_property
    def target(self) -> str:
        """Output path under the session's shared directory. Resolved lazily, as read-only queries do not need one."""
        return new_checkpoint_path(self.spark, "query")

    def addresses(self, by_day: bool = False) -> DataFrame:
        """Return address points joined to their date rows, ready for aggregation."""
        return build_dated_addresses(
            self["address_principals"], self["address_detail"], by_day
        )

    def all_addresses(self) -> DataFrame:
        """Return the principal addresses and their aliases."""
        return all_addresses(self["address_principals"], self["address_aliases"])

    def first_dated_points(self) -> DataFrame:
        """Return each dated point with its earliest creation date."""
        return with_first_date(self["address_principals"], self["address_detail"])

    def cell_counts(self, levels: Sequence[Level] = STANDARD) -> DataFrame:
        return cell_counts(self.addresses(), levels)

    def growth_cells(self) -> DataFrame:
        return growth_cells(self.addresses())

    def map_cells(self) -> DataFrame:
        """Return the growth cells with their polygons, materialized for operators that read them repeatedly."""
        return materialize(with_polygon(self.growth_cells()))

    def stored_growth(self) -> GrowthTables:
        """Write the growth tables under ``target`` and return them."""
        growth_tables = GrowthTables(self.spark, self.target, STANDARD)
        growth_tables.replace(self.growth_cells(), baseline_year=BASELINE_YEAR)
        return growth_tables

    def watch_list(self) -> DataFrame:
        """Return the watched cells with ``level``, ``x``, ``y`` and an ``on_grid`` validity flag."""
        return validate_cells(
            decode_ids(self["watched_cells"].withColumnRenamed("hex_level", "level"))
        )

    def build_options(self, **settings) -> BuildOptions:
        return BuildOptions(*self.sources, self.target, **settings)
