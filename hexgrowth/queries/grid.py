"""Queries that assign points to grid cells and describe those cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, posexplode, when

from hexgrowth.functions import cell_ids
from hexgrowth.functions.levels import level_attribute
from hexgrowth.functions.sql import register_functions
from hexgrowth.grid import STANDARD, Level
from hexgrowth.operators import addresses, cells, projection, tagging
from hexgrowth.operators.tagging import CELL_KEY
from hexgrowth.plans.build import DATE_COLUMNS, POINT_COLUMNS
from hexgrowth.queries.inputs import Inputs

# Extent of mainland Australia and Tasmania in projected metres.
MAINLAND_X = (-2_000_000, 2_200_000)
MAINLAND_Y = (-4_900_000, -1_000_000)


def project_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each address point to equal-area coordinates in metres."""
    return projection.project(Inputs(spark, data_dir)["address_principals"]).select(
        "gid", "easting", "northing"
    )


def unproject_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each survey point to longitude and latitude in degrees."""
    return projection.unproject(Inputs(spark, data_dir)["survey_points"]).select(
        "point_id", "longitude", "latitude"
    )


def join_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join address points to their date rows by id and add the creation year, returning one row per match."""
    inputs = Inputs(spark, data_dir)
    points = inputs.checked("address_principals", ["gid", *POINT_COLUMNS])
    joined_df = addresses.join_dates(
        points, inputs.checked("address_detail", DATE_COLUMNS)
    )
    return joined_df.select(
        "gid", "gnaf_pid", "alias_principal", "year_added", "latitude", "longitude"
    )


def tag_points(spark: SparkSession, data_dir: str, width_km: float = 1) -> DataFrame:
    """Return the cell of each principal and alias address at one width, which need not be a standard level."""
    tagged_df = tagging.tag_points(
        Inputs(spark, data_dir).all_addresses(), Level(width_km)
    )
    return tagged_df.select(
        "gnaf_pid", "alias_principal", "x", "y", cell_ids.encode().alias("hex_pid")
    )


def tag_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all address points, including undated ones, with one cell id column per width."""
    tagged_df = tagging.tag_wide(Inputs(spark, data_dir)["address_principals"])
    return tagged_df.select("gid", "gnaf_pid", *(level.id_column for level in STANDARD))


def tag_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cell of each address point at each of the ten widths."""
    tagged_df = tagging.tag_levels(Inputs(spark, data_dir)["address_principals"])
    return tagged_df.select(
        "gid", "gnaf_pid", *CELL_KEY, cell_ids.encode().alias("hex_pid")
    )


def tag_projected_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cell of each survey point at each width, or a status explaining why it has none."""
    tagged_df = tagging.classify_projected(Inputs(spark, data_dir)["survey_points"])
    return tagged_df.select("point_id", "level", "status", "x", "y")


def candidate_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eighteen 0.3 km cells around each survey point, and whether it is inside, on or outside each."""
    return tagging.generate_candidate_cells(
        Inputs(spark, data_dir)["survey_points"]
    ).select("point_id", "x", "y", "relation")


def decode_cell_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each watch list id into coordinates and flag whether they identify a valid cell."""
    return Inputs(spark, data_dir).watch_list().select("watch_id", "x", "y", "on_grid")


def cell_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven points of the polygon ring of each valid cell on the watch list."""
    watched_cells = (
        Inputs(spark, data_dir)
        .watch_list()
        .filter("on_grid")
        .select(*CELL_KEY)
        .distinct()
    )
    vertices = cells.with_polygon(watched_cells).select(
        *CELL_KEY, posexplode("ring").alias("vertex", "point")
    )
    return vertices.select(*CELL_KEY, "vertex", "point.*")


def points_in_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join address points to the watched cells that contain them, with each cell's watcher count."""
    inputs = Inputs(spark, data_dir)
    watched_cells = (
        inputs.watch_list()
        .filter("on_grid")
        .groupBy(*CELL_KEY)
        .agg(count("*").alias("watchers"))
    )
    return cells.join_points_to_cells(
        inputs["address_principals"], watched_cells
    ).select("gid", "gnaf_pid", *CELL_KEY, "watchers")


def lattice_cells(
    spark: SparkSession, data_dir: str, level: Level = STANDARD[5]
) -> DataFrame:
    """Return the address density of every cell (9.6 km by default) over the continent, including empty cells."""
    grid_df = cells.generate_lattice(spark, level, MAINLAND_X, MAINLAND_Y)
    return cells.with_address_density(
        grid_df, Inputs(spark, data_dir)["address_principals"], level
    )


def lookup_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the principal and alias addresses that match user lookups by id or text, with their 0.3 km cell."""
    inputs = Inputs(spark, data_dir)
    matched_df = tagging.with_hex_pid(
        addresses.find_addresses(inputs["address_lookups"], inputs.all_addresses())
    )
    return matched_df.select(
        "lookup_id",
        "gnaf_pid",
        "alias_principal",
        "address",
        "hex_pid",
        "latitude",
        "longitude",
    )


def sql_hex_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count principal and alias addresses per cell at three widths, using the ``hex_id`` SQL function."""
    inputs = Inputs(spark, data_dir)
    register_functions(spark)
    return spark.sql(
        """
        WITH addresses AS (
            SELECT longitude, latitude, true AS is_principal FROM {principals}
            UNION ALL
            SELECT longitude, latitude, false AS is_principal FROM {aliases}
        ), tagged AS (
            SELECT width_m, hex_id(width_m / 1000, longitude, latitude) AS id, is_principal
            FROM addresses LATERAL VIEW explode(array(150, 300, 1000)) AS width_m
        )
        SELECT width_m, coalesce(id, 'none') AS hex_pid,
               count_if(is_principal) AS principal_rows, count_if(NOT is_principal) AS alias_rows
        FROM tagged
        GROUP BY width_m, id
        """,
        principals=inputs["address_principals"],
        aliases=inputs["address_aliases"],
    )


def sql_hex_polygon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watch list polygons as well-known text (WKT), using the ``hex_polygon`` SQL function."""
    register_functions(spark)
    width_km = when(col("on_grid"), level_attribute(STANDARD, "width_m") / 1000)
    watched_cells = (
        Inputs(spark, data_dir).watch_list().withColumn("width_km", width_km)
    )
    return spark.sql(
        "SELECT watch_id, polygon_wkt(hex_polygon(width_km, x, y)) AS wkt FROM {watched}",
        watched=watched_cells,
    )
