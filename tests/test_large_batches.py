"""Tests for batches whose key count exceeds the broadcast limit. All IDs and addresses are synthetic."""

from __future__ import annotations

import pytest

from hexgrowth import Ladder
from hexgrowth.operators.addresses import build_dated_addresses
from hexgrowth.operators.growth import growth_cells
from hexgrowth.operators.relational import build_key_filter
from hexgrowth.plans.store import GrowthTables
from hexgrowth.sources.register import Release
from hexgrowth.streaming.addresses import maintain_growth
from hexgrowth.streaming.replay import replay_stream
from tests.made_up import make_edge_case_tables, write_release
from tests.shuffles import create_non_adaptive_session, measure_shuffle


@pytest.fixture(autouse=True)
def small_broadcasts(monkeypatch):
    monkeypatch.setattr("hexgrowth.operators.relational._BROADCAST_KEYS", 10)


def test_large_batch_does_not_shuffle_full_history(spark):
    history_df = (
        create_non_adaptive_session(spark)
        .range(20_000)
        .selectExpr("md5(string(id)) AS key", "id")
    )
    exact_df, approx_df = (
        build_key_filter(history_df.filter("id < 60"), ["key"], exact)(history_df)
        for exact in (True, False)
    )
    assert measure_shuffle(exact_df) < 2000 and sorted(
        row.id for row in exact_df.collect()
    ) == list(range(60))
    assert (
        measure_shuffle(approx_df) == 0
        and approx_df.filter("id < 60").count() == 60 < approx_df.count() < 2000
    )


def test_growth_is_exact_despite_key_filter_false_positives(spark, tmp_path):
    release = Release(spark, write_release(tmp_path, **make_edge_case_tables()))
    ladder = Ladder(max_width_km=1)
    points_df = release["address_principals"]
    dates_df = release["address_detail"]
    output = replay_stream(
        release,
        ["address_principals"],
        maintain_growth,
        2,
        dates=dates_df,
        ladder=ladder,
    )
    expected_df = growth_cells(build_dated_addresses(points_df, dates_df), ladder)
    actual_df = (
        GrowthTables.open(spark, output.target).read().select(*expected_df.columns)
    )
    assert sorted(actual_df.collect()) == sorted(expected_df.collect()) != []
