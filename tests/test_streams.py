"""Test streaming job output after each micro-batch, and recovery from a crash before the batch is committed."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import unix_seconds

from hexgrowth import Ladder
from hexgrowth.operators.addresses import build_dated_addresses
from hexgrowth.operators.growth import growth_cells
from hexgrowth.plans.store import GrowthTables
from hexgrowth.sources.register import SCHEMAS
from hexgrowth.sources.tables import Table
from hexgrowth.streaming import addresses, changes, requests
from hexgrowth.streaming.batches import Output, read_inbox
from hexgrowth.streaming.replay import await_query_termination
from tests.made_up import (
    AWAY_COORDS,
    HOME_COORDS,
    NEW,
    OLD,
    START_TIME,
    make_arrow_table,
    make_change_event,
    make_address_tables,
    make_request,
    make_table_df,
)

LADDER = Ladder(max_width_km=1)
HOME_X = 1146004


class StreamHarness:
    """Manage the input directories and output tables of a streaming job under test."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder
        self.output = Output(spark, str(folder))

    def stream(self, table_name: str):
        (self.folder / table_name).mkdir(exist_ok=True)
        return read_inbox(self.spark, str(self.folder), table_name)

    def deliver(self, table_name: str, *rows: dict) -> None:
        input_dir = self.folder / table_name
        input_dir.mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(SCHEMAS[table_name], list(rows)),
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
        )

    def outputs(self, *names: str) -> list[Table]:
        return [self.output.table(name) for name in names]

    def run_with_a_crash(self, start_job, monkeypatch, after_writes: int) -> None:
        """Fail the job after ``after_writes`` table writes, before Spark commits the batch, then restart it."""
        original_commit = Table._commit
        countdown = iter(range(after_writes - 1, -1, -1))

        def commit_then_fail(*args, **kwargs):
            original_commit(*args, **kwargs)
            if not next(countdown, 0):
                raise OSError("simulated crash")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="simulated crash"
        ):
            patch.setattr(Table, "_commit", commit_then_fail)
            await_query_termination(start_job())
        await_query_termination(start_job())


@pytest.fixture
def feed(spark, tmp_path) -> StreamHarness:
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return StreamHarness(session, tmp_path)


def read_sorted_rows(table: Table, *columns: str) -> list[tuple]:
    """Return the selected columns as sorted tuples, with timestamps converted to minutes since ``START_TIME``."""
    df = table.read().select(*columns)
    minute_cols = {
        name: (unix_seconds(name) - START_TIME.timestamp()) / 60
        for name, dtype in df.dtypes
        if dtype == "timestamp"
    }
    return sorted(map(tuple, df.withColumns(minute_cols).collect()))


def make_dated_addresses_df(spark, rows: list[dict]):
    return build_dated_addresses(
        *(
            make_table_df(spark, name, table)
            for name, table in make_address_tables(rows).items()
        )
    )


def test_tag_changes_deduplicates_and_quarantines_invalid_changes(feed, monkeypatch):
    tagged, rejected = feed.outputs("tagged_changes", "invalid_changes")

    def start_job():
        return changes.tag_changes(feed.stream("address_changes"), feed.output, LADDER)

    first_batch = [
        make_change_event(1, "I", "A", 5, **HOME_COORDS),
        make_change_event(2, "D", "A", 6),
        make_change_event(3, "X", "A", 7),
        make_change_event(4, "U", None, 8),
    ]
    feed.deliver("address_changes", *first_batch)
    feed.run_with_a_crash(start_job, monkeypatch, after_writes=1)
    feed.deliver(
        "address_changes",
        *first_batch,
        make_change_event(5, "U", "A", -99_999),
        make_change_event(6, "I", "B", None),
    )
    feed.run_with_a_crash(start_job, monkeypatch, after_writes=2)
    assert read_sorted_rows(tagged, "change_id", "hex_pid_0_3") == [
        (1, "1146004-4191794"),
        (5, None),
    ]
    assert read_sorted_rows(rejected, "change_id", "reason") == [
        (3, "unknown_type"),
        (4, "no_address_id"),
        (6, "no_time"),
    ]


@pytest.mark.parametrize("after_writes", [1, 2])
def test_stream_join_matches_rows_in_either_arrival_order(
    feed, monkeypatch, after_writes
):
    (dated_points,) = feed.outputs("dated_points")

    def start_job():
        streams = feed.stream("address_principals"), feed.stream("address_detail")
        return addresses.join_arriving_dates(*streams, feed.output)

    points, dates = make_address_tables(
        [{**HOME_COORDS, "date_created": day} for day in (OLD, NEW, NEW)]
    ).values()
    feed.deliver("address_principals", points[0], points[2])
    feed.deliver("address_detail", dates[1])
    await_query_termination(start_job())
    assert read_sorted_rows(dated_points, "gid") == []
    feed.deliver("address_principals", points[1])
    feed.deliver("address_detail", dates[0], dates[0])
    feed.run_with_a_crash(start_job, monkeypatch, after_writes)
    assert read_sorted_rows(dated_points, "gid", "year_added") == [
        (0, 2010),
        (0, 2010),
        (1, 2015),
    ]


def test_cell_crossing_threshold_includes_addresses_from_earlier_batches(
    feed, monkeypatch
):
    points, dates = make_address_tables(
        [{**HOME_COORDS, "date_created": day} for day in (OLD, NEW, NEW)]
    ).values()
    dates = make_table_df(feed.spark, "address_detail", dates)
    growth = GrowthTables(feed.spark, str(feed.folder), LADDER)

    def start_job():
        return addresses.maintain_growth(
            feed.stream("address_principals"), feed.output, dates, LADDER
        )

    feed.deliver("address_principals", *points[:2])
    await_query_termination(start_job())
    assert growth.read().isEmpty()
    feed.deliver("address_principals", points[2])
    feed.run_with_a_crash(start_job, monkeypatch, after_writes=1)
    (cell,) = (
        GrowthTables.open(feed.spark, str(feed.folder))
        .read_view(144, -38, 145, -37, 13)
        .collect()
    )
    assert (cell.x, cell.count_baseline, cell.count_current, len(cell.ring)) == (
        HOME_X,
        1,
        3,
        7,
    )


def test_maintain_counts_applies_retractions_and_ignores_stale_changes(
    feed, monkeypatch
):
    snapshot_df = make_dated_addresses_df(
        feed.spark,
        [{**HOME_COORDS, "date_created": OLD}, {**AWAY_COORDS, "date_created": NEW}],
    )
    (counts,) = feed.outputs("cell_counts")

    def start_job():
        return changes.maintain_counts(
            feed.stream("address_changes"), feed.output, snapshot_df
        )

    move_event = make_change_event(1, "U", "A1", 10, **HOME_COORDS, date_created=NEW)
    feed.deliver("address_changes", move_event)
    feed.run_with_a_crash(start_job, monkeypatch, after_writes=1)
    assert read_sorted_rows(
        counts, "x", "count_baseline", "count_current", "difference"
    ) == [(HOME_X, 1, 2, 1)]
    feed.deliver("address_changes", make_change_event(2, "D", "A1", 20))
    feed.run_with_a_crash(start_job, monkeypatch, after_writes=2)
    feed.deliver(
        "address_changes",
        move_event,
        make_change_event(3, "I", "A1", 15, **AWAY_COORDS),
    )
    await_query_termination(start_job())
    assert read_sorted_rows(
        counts, "x", "count_baseline", "count_current", "difference"
    ) == [(HOME_X, 1, 1, 0)]


def test_alert_is_raised_at_threshold_and_backdated_by_late_inserts(feed, monkeypatch):
    (alerts,) = feed.outputs("alerts")

    def start_job():
        return changes.raise_alerts(feed.stream("address_changes"), feed.output, LADDER)

    feed.deliver(
        "address_changes",
        *(
            make_change_event(i, "I", pid, 100 * i, **HOME_COORDS)
            for i, pid in enumerate("AAB", 1)
        ),
    )
    await_query_termination(start_job())
    assert read_sorted_rows(alerts, "level", "inserted", "first_at", "crossed_at") == [
        (0, 2, 100, 300)
    ]
    feed.deliver(
        "address_changes",
        *(
            make_change_event(i, "I", pid, 50, **HOME_COORDS)
            for i, pid in enumerate("BCDE", 4)
        ),
    )
    feed.run_with_a_crash(start_job, monkeypatch, after_writes=1)
    assert read_sorted_rows(alerts, "level", "inserted", "first_at", "crossed_at") == [
        (0, 5, 50, 50),
        (1, 5, 50, 100),
    ]
    feed.deliver(
        "address_changes",
        *(
            make_change_event(i, "I", pid, 900, **HOME_COORDS)
            for i, pid in enumerate("AFF", 8)
        ),
    )
    feed.run_with_a_crash(start_job, monkeypatch, after_writes=2)
    feed.deliver("address_changes", make_change_event(11, "I", "F", 10, **HOME_COORDS))
    await_query_termination(start_job())
    assert read_sorted_rows(alerts, "level", "inserted", "first_at", "crossed_at") == [
        (0, 6, 10, 50),
        (1, 6, 10, 50),
    ]


def test_answer_requests_deduplicates_across_batches_of_running_query(feed):
    growth = GrowthTables(feed.spark, str(feed.folder), LADDER)
    growth.replace(
        growth_cells(make_dated_addresses_df(feed.spark, [HOME_COORDS] * 3), LADDER)
    )
    answers, rejected = feed.outputs("answers", "invalid_requests")
    query = requests.answer_requests(
        feed.stream("request_log"), replace(feed.output, interval="1 second"), growth
    )
    try:
        for log_id in (3, 4):
            malformed_request, unrelated_request = make_request(
                1, 0, request_url="/get-data?z=1"
            ), make_request(2, 0, request_url="/")
            feed.deliver(
                "request_log",
                malformed_request,
                unrelated_request,
                make_request(0, None),
                make_request(log_id, 0, zoom=12),
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert read_sorted_rows(answers, "*") == [
        (0, 0, 1, 3, "1146004-4191794"),
        (3, 1, 0, 0, None),
        (4, 1, 0, 0, None),
    ]
    assert read_sorted_rows(rejected, "log_id") == [(1,)]


def test_future_event_time_does_not_close_open_hourly_windows(feed, monkeypatch):
    demand, late_requests = feed.outputs("hourly_demand", "late_requests")

    def start_job():
        return requests.count_hourly_demand(feed.stream("request_log"), feed.output)

    feed.deliver(
        "request_log",
        make_request(1, 10),
        make_request(1, 10),
        make_request(2, 60_000, delay=-59_980),
    )
    await_query_termination(start_job())
    feed.deliver(
        "request_log",
        make_request(3, 59, zoom=15, delay=1440),
        make_request(4, 30, None),
        make_request(5, 59, delay=1441),
    )
    feed.run_with_a_crash(start_job, monkeypatch, after_writes=1)
    assert read_sorted_rows(
        demand, "hour_start", "requests", "visitors", "max_zoom"
    ) == [(0, 3, 1, 15), (60_000, 1, 1, 13)]
    assert read_sorted_rows(late_requests, "log_id") == [(5,)]

    for log_id, after_writes in ((6, 2), (7, 3), (8, 4)):
        feed.deliver(
            "request_log",
            make_request(log_id, 20, visitor=log_id // 2),
            make_request(5, 59, delay=1441),
        )
        feed.run_with_a_crash(start_job, monkeypatch, after_writes)
    assert read_sorted_rows(demand, "hour_start", "requests", "visitors") == [
        (0, 6, 3),
        (60_000, 1, 1),
    ]
    assert read_sorted_rows(late_requests, "log_id") == [(5,)]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (requests.count_hourly_demand, "hourly_demand"),
        (requests.track_sessions, "sessions"),
    ],
)
def test_on_time_requests_are_counted_when_files_arrive_out_of_order(feed, job, table):
    week_minutes = 7 * 24 * 60
    for rows in (
        [make_request(1, week_minutes)],
        [make_request(2, week_minutes + 3000)],
        [make_request(3, 0)],
        [make_request(1, week_minutes), make_request(3, 0)],
    ):
        feed.deliver("request_log", *rows)
        await_query_termination(job(feed.stream("request_log"), feed.output))
    assert read_sorted_rows(feed.output.table(table), "requests") == [(1,), (1,), (1,)]


def test_delayed_request_merges_two_sessions(feed, monkeypatch):
    (sessions,) = feed.outputs("sessions")
    columns = (
        "started_at",
        "ended_at",
        "requests",
        "first_zoom",
        "last_zoom",
        "levels_seen",
    )

    def start_job():
        return requests.track_sessions(
            feed.stream("request_log"), feed.output, timedelta(minutes=30)
        )

    feed.deliver(
        "request_log",
        make_request(5, 0, zoom=10),
        make_request(6, 60, zoom=11),
        make_request(7, 90.5),
    )
    await_query_termination(start_job())
    assert read_sorted_rows(sessions, *columns) == [
        (0, 0, 1, 10, 10, 1),
        (60, 60, 1, 11, 11, 1),
        (90.5, 90.5, 1, 13, 13, 1),
    ]
    feed.deliver(
        "request_log",
        make_request(7, 90.5),
        make_request(8, 30, zoom=14, delay=99),
        make_request(4, 0, zoom=15, delay=130),
    )
    feed.run_with_a_crash(start_job, monkeypatch, after_writes=1)
    assert read_sorted_rows(sessions, *columns) == [
        (0, 60, 4, 15, 11, 3),
        (90.5, 90.5, 1, 13, 13, 1),
    ]
