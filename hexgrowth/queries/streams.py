"""Queries that replay a table through a streaming job over several runs and return the job's output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hexgrowth.grid import STANDARD
from hexgrowth.operators.growth import MEASURE_COLUMNS
from hexgrowth.operators.projection import POSITION_COLUMNS
from hexgrowth.operators.tagging import CELL_KEY
from hexgrowth.plans.store import GrowthTables
from hexgrowth.queries.inputs import Inputs
from hexgrowth.streaming import addresses, changes, requests
from hexgrowth.streaming.replay import replay_stream
from hexgrowth.workspace import materialize


def stream_tag_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and tag change feed inserts and updates on arrival, returning three of the ten cell ID columns."""
    output = replay_stream(
        Inputs(spark, data_dir), ["address_changes"], changes.tag_changes
    )
    id_columns = (STANDARD[index].id_column for index in (0, 4, 9))
    return (
        output.table("tagged_changes")
        .read()
        .select("change_id", "gnaf_pid", "changed_at", "year_added", *id_columns)
    )


def stream_join_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the address point and creation date streams, and tag each match with its 0.3 km cell."""
    output = replay_stream(
        Inputs(spark, data_dir),
        ["address_principals", "address_detail"],
        addresses.join_arriving_dates,
    )
    return output.table("dated_points").read()


def stream_growth_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the growth cells at every level from a stream of address points."""
    inputs = Inputs(spark, data_dir)
    output = replay_stream(
        inputs,
        ["address_principals"],
        addresses.maintain_growth,
        dates=inputs["address_detail"],
    )
    return (
        GrowthTables.open(spark, output.target)
        .read()
        .select(*CELL_KEY, *MEASURE_COLUMNS)
    )


def stream_release_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the address counts of each non-empty 0.3 km cell from the change feed."""
    inputs = Inputs(spark, data_dir)
    initial_snapshot = materialize(
        inputs.addresses().select("gnaf_pid", *POSITION_COLUMNS, "year_added", "copies")
    )
    output = replay_stream(
        inputs, ["address_changes"], changes.maintain_counts, addresses=initial_snapshot
    )
    return output.table("cell_counts").read().drop("level", "percent")


def stream_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per cell whose change feed inserts exceed the growth threshold, with the time it was crossed."""
    return (
        replay_stream(
            Inputs(spark, data_dir), ["address_changes"], changes.raise_alerts
        )
        .table("alerts")
        .read()
    )


def stream_viewport_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the visible growth cells for each valid logged request as it arrives."""
    inputs = Inputs(spark, data_dir)
    output = replay_stream(
        inputs, ["request_log"], requests.answer_requests, growth=inputs.stored_growth()
    )
    return output.table("answers").read()


def stream_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count map requests and visitors per hour and 9.6 km cell, accepting requests up to one day late."""
    output = replay_stream(
        Inputs(spark, data_dir), ["request_log"], requests.count_hourly_demand
    )
    return output.table("hourly_demand").read().drop("hour")


def stream_map_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each visitor's map requests, including sessions still open when the stream ends."""
    sessions = (
        replay_stream(Inputs(spark, data_dir), ["request_log"], requests.track_sessions)
        .table("sessions")
        .read()
    )
    return sessions.select(
        "visitor_id",
        "started_at",
        "ended_at",
        "requests",
        "first_zoom",
        "last_zoom",
        "levels_seen",
    )
