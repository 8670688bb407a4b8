"""Check the physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, spark_partition_id

from hexgrowth import STANDARD, Ladder
from hexgrowth.operators.addresses import with_unit_counts, build_dated_addresses
from hexgrowth.operators.cells import generate_lattice
from hexgrowth.operators.growth import MEASURE_COLUMNS, growth_cells
from hexgrowth.operators.maps import build_view_collections
from hexgrowth.operators.relational import build_key_filter, skew_join, top_n_per_group
from hexgrowth.operators.requests import get_valid_views
from hexgrowth.operators.tagging import tag_points_or_drop
from hexgrowth.operators.viewports import join_views_to_cells
from hexgrowth.plans.build import build_tagged_addresses
from hexgrowth.plans.store import GrowthTables, prepare_for_write
from hexgrowth.sources.register import Release
from hexgrowth.sources.tables import Table

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
HUGE_METHOD_LIMIT = 8000


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the query and return the total shuffle records written. AQE must be disabled."""
    df.collect()
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        nodes += (node.children().apply(i) for i in range(node.children().size()))
    return total


@pytest.fixture
def session(spark):
    """Return a session with automatic broadcast joins disabled, so plans match those for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.fixture
def release(session, releases) -> Release:
    return Release(session, releases["sample"])


@pytest.fixture
def growth(session, tmp_path) -> GrowthTables:
    """Return growth tables populated with about 170,000 cells around Melbourne."""
    cells_df = generate_lattice(
        session, STANDARD[0], (1_100_000, 1_200_000), (-4_250_000, -4_150_000)
    )
    growth = GrowthTables(session, str(tmp_path), STANDARD)
    growth.replace(
        cells_df.selectExpr(
            "0 AS level", "*", *(f"2L AS {name}" for name in MEASURE_COLUMNS)
        )
    )
    return growth


def test_growth_cells_uses_one_pruned_scan_projection_and_shuffle_for_all_levels(
    release,
):
    addresses_df = with_unit_counts(
        release["address_principals"].withColumn("year_added", lit(2015))
    )
    plan = get_query_plan(growth_cells(addresses_df))
    assert plan.count("Exchange") == plan.count("COS(") == plan.count("FileScan") == 1
    assert "partial_sum" in plan and "Python" not in plan
    assert "ReadSchema: struct<latitude:decimal(10,8),longitude:decimal(11,8)>" in plan


def test_filters_are_pushed_down_through_tagging(release):
    plan = get_query_plan(
        tag_points_or_drop(release["address_principals"]).filter(
            "state_code = 'ZAN' AND y > 0"
        )
    )
    assert "EqualTo(state_code,ZAN)" in plan and plan.count("COS(") == 1


def test_cell_clustering_and_validation_share_one_shuffle_and_sort(session):
    plan = get_query_plan(
        prepare_for_write(
            session.range(9).selectExpr(
                "int(id) AS level", "int(id) AS x", "int(id) AS y"
            ),
            STANDARD,
        )
    )
    assert plan.count("Exchange") == plan.count("Sort ") == 1


def test_generated_methods_stay_below_jit_size_limit(session, release, growth):
    session.conf.set("spark.sql.adaptive.enabled", "false")
    tagged_df = build_tagged_addresses(
        release["address_principals"], release["address_detail"], Ladder(0.01, 2, 1000)
    )
    for df in (
        tagged_df,
        join_views_to_cells(get_valid_views(release["viewports"]), growth.read()),
    ):
        assert (
            max(
                map(
                    int,
                    re.findall(
                        r"maxMethodCodeSize:(\d+)", get_query_plan(df, "codegen")
                    ),
                )
            )
            < HUGE_METHOD_LIMIT
        )
        assert not re.search("Cartesian|NestedLoop", get_query_plan(df))
        assert all(
            "_salts" in child
            for child in re.findall(r"- BroadcastExchange.*\n(.*)", get_query_plan(df))
        )


def test_view_cell_join_uses_codegen_and_splits_skewed_block_across_tasks(
    session, growth
):
    session.conf.set("spark.sql.adaptive.enabled", "false")
    views_df = session.range(4000).selectExpr(
        "id",
        "0 AS level",
        "144.9592D AS west",
        "-37.811D AS south",
        "west + id / 1e9 AS east",
        "south AS north",
    )
    joined_df = join_views_to_cells(views_df, growth.read())
    assert re.search(
        r"\*\(\d+\) SortMergeJoin \[level#\d+, _block", get_query_plan(joined_df)
    )
    assert not re.search(r"- Exchange.*\n.*- Exchange", get_query_plan(joined_df))
    partition_counts = joined_df.groupBy(spark_partition_id()).count().collect()
    assert (
        sum(row["count"] for row in partition_counts)
        == 4000
        > 3 * max(row["count"] for row in partition_counts)
    )
    # The first exchange below the join with the requests shuffles individual features, not whole collections.
    collections_plan = get_query_plan(
        build_view_collections(views_df.withColumn("decimals", lit(4)), growth.read())
    )
    assert collections_plan.count("Exchange hashpartitioning(_question") == 2


def test_dates_are_shuffled_once(release):
    assert (
        get_query_plan(
            build_dated_addresses(
                release["address_principals"], release["address_detail"]
            )
        ).count("Exchange")
        == 2
    )


def test_batch_shuffle_size_is_independent_of_history_size(session, tmp_path):
    session.conf.set("spark.sql.adaptive.enabled", "false")
    shuffled_row_counts = []
    for size in (1000, 10_000):
        history = Table(session, f"{tmp_path}/{size}")
        df = session.range(size).selectExpr("md5(string(id)) AS key", "id")
        history.append(df)
        for _ in range(2):
            history.upsert(df.filter("id % 2 = 0"), ["key"])
        batch_history_df = history.read(
            only=build_key_filter(df.filter("id < 50"), ["key"])
        )
        assert batch_history_df.count() == 50
        shuffled_row_counts.append(count_shuffled_rows(batch_history_df))
    assert 0 < shuffled_row_counts[0] == shuffled_row_counts[1]


def test_read_view_scans_small_fraction_of_one_level_partition(session, growth):
    session.conf.set("spark.sql.adaptive.enabled", "false")
    visible_cells_df = growth.read_view(144.95, -37.82, 144.97, -37.80, zoom=14)
    assert 60 < len(visible_cells_df.collect()) < 120
    assert re.search(
        r"PartitionFilters: \[.*level#\d+ = 0", get_query_plan(visible_cells_df)
    )
    scan = visible_cells_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        scan.metrics().apply("numOutputRows").value()
        < growth.table.version().measures["rows"] / 20
    )


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(session):
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "20k")
    df = session.range(200_000, numPartitions=8).selectExpr(
        "IF(id % 10 = 0, id, 1) AS key", "xxhash64(id) AS value"
    )
    joined_df = (
        skew_join(df, df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(max_by("value", "count"))
    )
    joined_df.collect()
    assert "skew=true" in get_query_plan(joined_df)


def test_top_n_per_group_applies_partial_limit_before_shuffle(release):
    plan = get_query_plan(
        top_n_per_group(
            release["address_principals"], ["locality_pid"], ["gid"], 20, "rank"
        )
    )
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)
