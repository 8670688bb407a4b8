"""Output tables of a build: tagged addresses, counts for all occupied cells, and growth cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, shiftright

from hexgrowth.functions.zoom import level_for_zoom
from hexgrowth.grid import Ladder, Level
from hexgrowth.operators.cells import with_lattice_index, with_polygon
from hexgrowth.operators.growth import MEASURE_COLUMNS
from hexgrowth.operators.quality import require_unique, require_non_null
from hexgrowth.operators.tagging import CELL_KEY
from hexgrowth.operators.viewports import filter_cells_in_box
from hexgrowth.sources.tables import MissingTableError, Table
from hexgrowth.workspace import get_target_task_count

# Cells are clustered in east-west bands 2**7 lattice rows high, so each Parquet page covers a compact area.
_BAND_BITS = 7

# Small pages and row groups give tight min/max statistics, so a bounding-box scan can skip most of a level.
_PARQUET_OPTIONS = {
    "parquet.page.row.count.limit": 1024,
    "parquet.block.size": 8 * 2**20,
}


class IncompleteBuildError(RuntimeError):
    """Raised when some levels of the growth tables have not been written."""


def cluster_cells(cells: DataFrame, levels: Sequence[Level]) -> DataFrame:
    """Repartition and sort cells for spatial locality. The same sort is used to fail the job on duplicate cells."""
    banded_df = (
        with_lattice_index(cells, levels)
        .withColumn("_band", shiftright("j", _BAND_BITS))
        .drop("i", "j")
    )
    sort_columns = ["level", "_band", "x", "y"]
    repartitioned_df = banded_df.repartition(
        get_target_task_count(cells.sparkSession), "level", "_band"
    )
    return (
        require_unique(repartitioned_df, sort_columns)
        .sortWithinPartitions(*sort_columns)
        .drop("_band")
    )


def prepare_for_write(cells: DataFrame, levels: Sequence[Level]) -> DataFrame:
    """Cluster cells and add their polygons. A duplicate key or a null measure fails the write."""
    required_columns = [name for name in cells.columns if name != "level"]
    return with_polygon(
        require_non_null(cluster_cells(cells, levels), required_columns), levels
    )


def get_tagged_table(spark: SparkSession, target: str) -> Table:
    """Return the table of dated addresses with their cell id at each level. Its properties record how it was built."""
    return Table(spark, f"{target}/address_hexes")


def get_counts_table(spark: SparkSession, target: str) -> Table:
    """Return the table of counts for all occupied cells, kept to avoid recounting a cell that later passes its threshold."""
    return Table(spark, f"{target}/occupied_cells")


class GrowthTables:
    """The growth cells stored under a target location, partitioned by level."""

    def __init__(self, spark: SparkSession, target: str, ladder: Ladder):
        self.ladder = ladder
        self.table = Table(
            spark, self._location(target), "level", self._layout, _PARQUET_OPTIONS
        )

    @classmethod
    def open(cls, spark: SparkSession, target: str) -> GrowthTables:
        """Open existing growth tables with the ``Ladder`` settings they were written with."""
        properties = Table(spark, cls._location(target)).properties
        if not properties:
            raise MissingTableError(f"there are no growth tables under {target}")
        return cls(spark, target, Ladder(**properties["ladder"]))

    def missing_levels(self) -> list[Level]:
        properties = self.table.properties
        stored_indexes = (
            properties["levels"]
            if properties.get("ladder") == self.ladder.settings()
            else []
        )
        return [level for level in self.ladder if level.index not in stored_indexes]

    def check_complete(self) -> None:
        if missing := self.missing_levels():
            widths = ", ".join(f"{level.width_km:f}" for level in missing)
            raise IncompleteBuildError(
                f"{self.table.location} lacks the widths {widths} km"
            )

    def read(self) -> DataFrame:
        """Read the cells of all levels with their measures and polygons. Raises if a level is missing."""
        self.check_complete()
        return self.table.read()

    def read_view(
        self, west: float, south: float, east: float, north: float, zoom: int
    ) -> DataFrame:
        """Read the cells visible in one map view. The scan skips other levels and cells far from the box."""
        level = level_for_zoom(lit(zoom), len(self.ladder))
        return filter_cells_in_box(
            self.read().filter(col("level") == level), west, south, east, north
        )

    def replace(
        self, cells: DataFrame, levels: Sequence[Level] | None = None, **properties
    ) -> None:
        """Overwrite the whole table with the cells of the given levels (all levels by default)."""
        indexes = [level.index for level in levels or self.ladder]
        self.table.replace(
            cells, ladder=self.ladder.settings(), levels=indexes, **properties
        )

    def replace_levels(
        self, cells: DataFrame, levels: Sequence[Level], **properties
    ) -> None:
        """Write or overwrite the partitions of the given levels, leaving the others unchanged."""
        indexes = [level.index for level in levels]
        stored_indexes = sorted({*self.table.properties["levels"], *indexes})
        self.table.replace_partitions(
            cells, indexes, levels=stored_indexes, **properties
        )

    def upsert(
        self, cells: DataFrame, deleted: str | None = None, **properties
    ) -> None:
        """Upsert cells by key, deleting those for which the column named by ``deleted`` is true."""
        validated_df = require_non_null(
            cells.select(*CELL_KEY, *MEASURE_COLUMNS, *([deleted] if deleted else [])),
            [*CELL_KEY, *MEASURE_COLUMNS],
        )
        level_properties = {
            "ladder": self.ladder.settings(),
            "levels": [level.index for level in self.ladder],
        }
        self.table.upsert(
            with_polygon(validated_df, self.ladder),
            CELL_KEY,
            deleted,
            **level_properties,
            **properties,
        )

    @staticmethod
    def _location(target: str) -> str:
        return f"{target}/address_counts"

    def _layout(self, cells: DataFrame) -> DataFrame:
        return prepare_for_write(cells.select(*CELL_KEY, *MEASURE_COLUMNS), self.ladder)
