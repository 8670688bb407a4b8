"""End-to-end tests for the command-line interface."""

from __future__ import annotations

import json

import pytest

from hexgrowth.cli import main
from hexgrowth.sources.tables import Table


def test_query_command_runs_named_query(spark, releases, tmp_path):
    main(
        [
            "query",
            "decode_cell_ids",
            "--release",
            releases["awkward"],
            "--output",
            f"{tmp_path}/decoded",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/decoded").columns == [
        "watch_id",
        "x",
        "y",
        "on_grid",
    ]


@pytest.mark.parametrize(
    "ladder", ["--multiplier 1", "--min-width 0", "--max-width -5"]
)
def test_invalid_ladder_is_rejected_before_any_write(spark, tmp_path, ladder):
    with pytest.raises(ValueError):
        main(
            f"build --points unread --dates unread --target {tmp_path}/target {ladder}".split()
        )
    assert not (tmp_path / "target").exists()
