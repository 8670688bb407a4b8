"""Tests for building, resuming and incrementally updating the stored tables."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, pmod

from hexgrowth import Ladder
from hexgrowth.operators.addresses import with_unit_counts
from hexgrowth.operators.cells import with_polygon
from hexgrowth.operators.growth import growth_cells
from hexgrowth.operators.tagging import tag_wide
from hexgrowth.plans import store, updates
from hexgrowth.plans.build import BuildOptions, rebuild_level, run_build
from hexgrowth.plans.store import GrowthTables, IncompleteBuildError, get_tagged_table
from hexgrowth.plans.updates import derive_changes, merge_changes, refresh_growth
from hexgrowth.sources.register import MissingColumnsError, Release
from hexgrowth.sources.tables import Table
from tests.comparison import assert_same_rows, get_reference_rows
from tests.made_up import (
    AWAY_COORDS,
    HOME_COORDS,
    NEW,
    OLD,
    START_TIME,
    make_change_event,
    make_df,
    make_address_tables,
    make_table_df,
    write_release,
)

LADDER = Ladder(max_width_km=2)
CELLS_SCHEMA = "level int, x int, y int, count_baseline bigint, count_current bigint, difference bigint, percent bigint"


def make_build_options(release_dir: str, tmp_path: Path) -> BuildOptions:
    sources = (
        f"{release_dir}/{name}.parquet"
        for name in ("address_principals", "address_detail")
    )
    return BuildOptions(*sources, f"{tmp_path}/target", LADDER)


@pytest.fixture
def options(releases, tmp_path) -> BuildOptions:
    return make_build_options(releases["awkward"], tmp_path)


def assert_matches_full_rebuild(spark, target: str) -> None:
    rebuilt_df = with_polygon(
        growth_cells(with_unit_counts(get_tagged_table(spark, target).read()), LADDER),
        LADDER,
    )
    assert_same_rows(GrowthTables.open(spark, target).read(), rebuilt_df)


@pytest.mark.parametrize("first_levels", [0, 2])
def test_incomplete_build_raises_and_is_unreadable_until_resumed(
    spark, options, first_levels
):
    with pytest.raises(IncompleteBuildError, match="1.2 km"):
        run_build(spark, replace(options, max_levels=first_levels))
    with pytest.raises(IncompleteBuildError):
        GrowthTables(spark, options.target, LADDER).read()

    resume_options = replace(options, resume=True)
    assert run_build(spark, resume_options).levels_built == list(range(first_levels, 3))
    assert get_tagged_table(spark, options.target).version().number == 1
    assert_matches_full_rebuild(spark, options.target)

    files = sorted(Path(options.target).rglob("*"))
    assert run_build(spark, resume_options).levels_built == []
    assert sorted(Path(options.target).rglob("*")) == files


def test_resume_rebuilds_when_sources_or_settings_change(spark, tmp_path):
    release_dir = write_release(
        tmp_path / "release", **make_address_tables([HOME_COORDS] * 2)
    )
    options = replace(
        make_build_options(release_dir, tmp_path),
        points=f"{release_dir}/address_p*.parquet",
        resume=True,
    )
    run_build(spark, options)
    write_release(
        tmp_path / "release",
        **make_address_tables([{**AWAY_COORDS, "date_created": NEW}] * 3 + [{}]),
    )
    report = run_build(spark, options)
    assert (report.addresses, report.untagged) == (
        4,
        {"hex_pid_0_3": 1, "hex_pid_0_6": 1, "hex_pid_1_2": 1},
    )
    assert [
        cell.difference
        for cell in GrowthTables.open(spark, options.target).read().collect()
    ] == [3]
    run_build(spark, replace(options, baseline_year=2016))
    assert GrowthTables.open(spark, options.target).read().isEmpty()


def test_resume_detects_catalog_table_changes(spark, tmp_path):
    options = BuildOptions(
        "table:address_principals",
        "table:address_detail",
        str(tmp_path),
        LADDER,
        resume=True,
    )
    for address_count, levels_built in ((2, [0, 1, 2]), (2, []), (7, [0, 1, 2])):
        for name, rows in make_address_tables([HOME_COORDS] * address_count).items():
            make_table_df(spark, name, rows).createOrReplaceTempView(name)
        report = run_build(spark, options)
        assert (report.addresses, report.levels_built) == (address_count, levels_built)


def test_partial_growth_write_is_unreadable_until_resumed(spark, options, monkeypatch):
    def fail_on_last_level(cells, levels):
        return with_polygon(cells, levels).withColumn(
            "x", expr("IF(level < 2, x, raise_error('disk full'))")
        )

    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setattr(store, "with_polygon", fail_on_last_level)
        run_build(spark, options)
    with pytest.raises(IncompleteBuildError):
        GrowthTables(spark, options.target, LADDER).read()
    assert run_build(spark, replace(options, resume=True)).levels_built == [0, 1, 2]
    assert get_tagged_table(spark, options.target).version().number == 1
    assert_matches_full_rebuild(spark, options.target)


def test_missing_required_column_fails_before_any_write(spark, options):
    spark.read.parquet(options.points).drop("latitude").createOrReplaceTempView(
        "flat_points"
    )
    with pytest.raises(MissingColumnsError, match="latitude"):
        run_build(spark, replace(options, points="table:flat_points"))
    assert not Path(options.target).exists()


def test_null_in_required_column_fails_build(spark, tmp_path):
    options = make_build_options(
        write_release(
            tmp_path / "release", **make_address_tables([{"alias_principal": None}])
        ),
        tmp_path,
    )
    with pytest.raises(Exception, match="alias_principal must not be null"):
        run_build(spark, options)
    assert not get_tagged_table(spark, options.target).exists()


@pytest.mark.parametrize(
    ("rows", "complaint"),
    [
        ([(0, 4, -4, 1, 3, 2, 200)] * 2, "repeated key"),
        ([(0, 4, -4, 1, 3, 2, None)], "percent must not be null"),
    ],
)
def test_growth_tables_enforce_constraints(spark, tmp_path, rows, complaint):
    growth_tables = GrowthTables(spark, str(tmp_path), LADDER)
    with pytest.raises(Exception, match=complaint):
        growth_tables.replace(make_df(spark, CELLS_SCHEMA, rows))
    assert not growth_tables.table.exists()


def test_rebuild_level_leaves_other_partitions_unchanged(spark, options, releases):
    run_build(spark, options)
    growth_tables = GrowthTables.open(spark, options.target)
    before_df = growth_tables.read()
    ((unusable_id_count,),) = get_reference_rows(
        "SELECT (SELECT count(*) FROM joined) - count(*) FROM placed WHERE level = 1 AND y < 0",
        releases["awkward"],
    )
    assert rebuild_level(spark, options.target, 1) == unusable_id_count
    assert_same_rows(growth_tables.read(), before_df.filter("level != 1 OR y < 0"))
    assert all(
        "level=1" in file
        for file in set(growth_tables.read().inputFiles()) - set(before_df.inputFiles())
    )


def test_merge_and_refresh_are_idempotent_and_match_full_rebuild(
    spark, options, releases
):
    run_build(spark, options)
    changes_df = Release(spark, releases["awkward"])["address_changes"]
    merged_df = merge_changes(changes_df, options.target).read()
    assert not refresh_growth(spark, options.target).isEmpty()
    assert_matches_full_rebuild(spark, options.target)

    id_columns = [level.id_column for level in LADDER]
    assert_same_rows(
        tag_wide(merged_df.drop(*id_columns), LADDER).select(*merged_df.columns),
        merged_df,
    )
    assert merged_df.select("gid").dropna().distinct().count() == merged_df.count()
    reasons = (
        Table(spark, f"{options.target}/rejected_changes")
        .read()
        .select("reason")
        .distinct()
        .collect()
    )
    assert sorted(reasons) == [("no_address_id",), ("no_time",), ("unknown_type",)]

    assert refresh_growth(spark, options.target).isEmpty()
    assert_same_rows(merge_changes(changes_df, options.target).read(), merged_df)
    assert refresh_growth(spark, options.target).isEmpty()
    assert_matches_full_rebuild(spark, options.target)


def test_single_refresh_applies_multiple_merges(spark, tmp_path):
    addresses = [{**HOME_COORDS, "date_created": NEW}] * 2 + [
        {**AWAY_COORDS, "date_created": day} for day in (OLD, NEW)
    ]
    options = make_build_options(
        write_release(tmp_path / "release", **make_address_tables(addresses)), tmp_path
    )
    run_build(spark, options)
    for event in (
        make_change_event(1, "D", "A0", 1),
        make_change_event(2, "I", "B", 2, **AWAY_COORDS),
    ):
        merge_changes(make_table_df(spark, "address_changes", [event]), options.target)
    assert sorted(
        cell[3:] for cell in refresh_growth(spark, options.target).collect()
    ) == [
        ("added", None, None, 1, 3, 2, 200),
        ("removed", 2, 200, None, None, None, None),
    ]
    assert_matches_full_rebuild(spark, options.target)


@pytest.mark.parametrize("order", [(2, 1, 0), (1, 0, 2)])
def test_out_of_order_batches_match_single_merge(spark, options, releases, order):
    delete_and_stale_update = [
        make_change_event(3_000_001, "D", "gone", 20),
        make_change_event(3_000_000, "U", "gone", 10, **HOME_COORDS),
    ]
    changes_df = Release(spark, releases["awkward"])["address_changes"]
    changes_df = changes_df.union(
        make_table_df(spark, "address_changes", delete_and_stale_update)
    )
    run_build(spark, options)
    single_merge_df = merge_changes(changes_df, options.target).read()
    run_build(spark, options)
    for batch_id in order:
        batched_merge_df = merge_changes(
            changes_df.filter(pmod("change_id", 3) == batch_id), options.target
        ).read()
        refresh_growth(spark, options.target)
    assert_same_rows(batched_merge_df, single_merge_df)
    assert batched_merge_df.filter("gnaf_pid = 'gone'").isEmpty()
    assert_matches_full_rebuild(spark, options.target)


def test_interrupted_merge_is_completed_by_next_merge(spark, tmp_path, monkeypatch):
    options = make_build_options(
        write_release(tmp_path / "release", **make_address_tables([HOME_COORDS] * 3)),
        tmp_path,
    )
    run_build(spark, options)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(updates, "tag_wide", None)
        merge_changes(
            make_table_df(
                spark, "address_changes", [make_change_event(1, "D", "A0", 20)]
            ),
            options.target,
        )
    assert get_tagged_table(spark, options.target).read().count() == 3
    merged_table = merge_changes(
        make_table_df(spark, "address_changes", [make_change_event(2, "U", "A0", 10)]),
        options.target,
    )
    assert sorted(row.gnaf_pid for row in merged_table.read().collect()) == ["A1", "A2"]


def test_refresh_counts_only_changed_addresses(spark, tmp_path, monkeypatch):
    addresses = [{**HOME_COORDS, "date_created": day} for day in [OLD] * 50 + [NEW]]
    options = make_build_options(
        write_release(tmp_path / "release", **make_address_tables(addresses)), tmp_path
    )
    run_build(spark, options)
    merge_changes(
        make_table_df(
            spark,
            "address_changes",
            [make_change_event(1, "U", "A0", 1, **HOME_COORDS)],
        ),
        options.target,
    )
    input_row_counts = []
    original_cell_counts = updates.cell_counts
    monkeypatch.setattr(
        updates,
        "cell_counts",
        lambda *args: input_row_counts.append(args[0].count())
        or original_cell_counts(*args),
    )
    (cell,) = refresh_growth(spark, options.target).collect()
    assert cell[3:] == ("added", None, None, 49, 51, 2, 4) and input_row_counts == [2]


def test_merging_derived_changes_reproduces_new_release(spark, tmp_path):
    old_rows = [
        {"gnaf_pid": pid, **HOME_COORDS}
        for pid in ("same", "twice", "twice", "moved", "gone")
    ] + [{"gnaf_pid": "null"}]
    new_rows = [
        *old_rows[:2],
        old_rows[-1],
        {"gnaf_pid": "moved", **AWAY_COORDS, "date_created": NEW},
        {"gnaf_pid": "Gone ", **HOME_COORDS},
    ]
    for name, rows in (("old", old_rows), ("new", new_rows)):
        make_table_df(spark, "address_changes", rows).write.parquet(
            f"{tmp_path}/{name}"
        )
    options = make_build_options(
        write_release(tmp_path / "release", **make_address_tables(old_rows)), tmp_path
    )
    changes_df = derive_changes(
        spark,
        f"{tmp_path}/old",
        f"{tmp_path}/new",
        options.target,
        START_TIME + timedelta(days=1),
    ).read()
    assert sorted(
        changes_df.select("gnaf_pid", "change_type", "old_rows").collect()
    ) == [
        ("Gone ", "I", 0),
        ("gone", "D", 1),
        ("moved", "U", 1),
        ("twice", "U", 2),
    ]
    run_build(spark, options)
    merged_df = (
        merge_changes(changes_df, options.target)
        .read()
        .select("gnaf_pid", "latitude", "longitude")
    )
    assert_same_rows(
        merged_df, spark.read.parquet(f"{tmp_path}/new").select(*merged_df.columns)
    )
    assert (
        derive_changes(spark, f"{tmp_path}/old", f"{tmp_path}/old", options.target)
        .read()
        .isEmpty()
    )
