"""K-means clustering of cell growth histories and new address locations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, lit

from hexgrowth.functions.measures import count_addresses, is_new
from hexgrowth.grid import BASELINE_YEAR, Level
from hexgrowth.learning.kmeans import fit_clusters, assign_clusters
from hexgrowth.operators.projection import PROJECTED_COLUMNS, POSITION_COLUMNS, project
from hexgrowth.operators.relational import alias_columns
from hexgrowth.operators.tagging import tag_points_or_drop
from hexgrowth.workspace import materialize

# Initial centres are fitted on points pre-aggregated into square bins of this size. The extent bounds the bin count.
_SUMMARY_BIN_SIZE_M = 5000


def cluster_histories(
    addresses: DataFrame,
    level: Level,
    years: range,
    num_clusters: int,
    min_addresses: int = 20,
    baseline_year: int = BASELINE_YEAR,
) -> DataFrame:
    """Cluster cells with at least ``min_addresses`` dated addresses by the share that existed in each year.

    The shares are returned as ``share_<year>`` columns. ``cluster`` ids are ordered by ascending mean share in
    the baseline year, so cluster 0 is the most recently built.
    """
    share_exprs = {
        f"share_{year}": count_addresses(col("year_added") <= year) / count_addresses()
        for year in years
    }
    cells = materialize(
        tag_points_or_drop(addresses.filter(col("year_added").isNotNull()), level)
        .groupBy("x", "y")
        .agg(count_addresses().alias("addresses"), *alias_columns(share_exprs))
        .filter(col("addresses") >= min_addresses)
    )
    profiles = materialize(cells.groupBy(*share_exprs).agg(count("*").alias("weight")))
    clusters = fit_clusters(profiles, list(share_exprs), num_clusters, tolerance=0.02)
    clusters.sort(key=lambda cluster: cluster.mean[years.index(baseline_year)])
    assigned = assign_clusters(
        cells, list(share_exprs), [cluster.centre for cluster in clusters]
    )
    return assigned.select(*cells.columns, col("nearest").cast("int").alias("cluster"))


def find_growth_centres(
    addresses: DataFrame,
    num_clusters: int,
    extent: tuple[float, float, float, float],
    baseline_year: int = BASELINE_YEAR,
) -> DataFrame:
    """Cluster the new addresses within ``extent`` (west, south, east, north) and return the centres in projected metres.

    ``addresses`` is the number of addresses assigned to a centre, and ``rms_m`` is their RMS distance to it.
    """
    west, south, east, north = extent
    in_extent = col("longitude").between(west, east) & col("latitude").between(
        south, north
    )
    site_counts = (
        addresses.filter(in_extent & is_new(baseline_year))
        .groupBy(*POSITION_COLUMNS)
        .agg(count_addresses().alias("weight"))
    )
    sites = materialize(project(site_counts).drop(*POSITION_COLUMNS))
    bins = sites.groupBy(
        *(floor(col(axis) / _SUMMARY_BIN_SIZE_M) for axis in PROJECTED_COLUMNS)
    ).agg(
        *(
            expr(f"sum(weight * {axis}) / sum(weight) AS {axis}")
            for axis in PROJECTED_COLUMNS
        ),
        F.sum("weight").alias("weight"),
    )
    summary = materialize(bins.select(*sites.columns))
    centres = [
        cluster.centre
        for cluster in fit_clusters(
            sites, PROJECTED_COLUMNS, num_clusters, tolerance=0.05, summary=summary
        )
    ]
    centre_coords = lit([list(centre) for centre in centres]).cast(
        "array<array<double>>"
    )[col("centre_id")]
    return (
        assign_clusters(sites, PROJECTED_COLUMNS, centres)
        .groupBy(col("nearest").cast("int").alias("centre_id"))
        .agg(
            F.sum("weight").alias("addresses"),
            expr("sqrt(sum(weight * squared_distance) / sum(weight)) AS rms_m"),
        )
        .select(
            "centre_id",
            centre_coords[0].alias("easting"),
            centre_coords[1].alias("northing"),
            "addresses",
            "rms_m",
        )
    )
