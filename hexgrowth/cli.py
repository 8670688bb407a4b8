"""The command line. Every command runs one job and ends with an error if any step of it fails."""

from __future__ import annotations

import json
import logging
import os
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import SparkSession

from hexgrowth.grid import BASELINE_YEAR, STANDARD, Ladder, Level
from hexgrowth.operators.addresses import with_unit_counts
from hexgrowth.operators.maps import with_feature
from hexgrowth.operators.projection import POSITION_COLUMNS
from hexgrowth.plans import build, intake, serving, updates
from hexgrowth.plans.store import GrowthTables, get_tagged_table
from hexgrowth.queries.catalog import get_all_queries
from hexgrowth.sources.database import Database
from hexgrowth.sources.register import SCHEMAS, read_source
from hexgrowth.sources.tables import Table
from hexgrowth.streaming.addresses import join_arriving_dates, maintain_growth
from hexgrowth.streaming.batches import Output, read_inbox
from hexgrowth.streaming.changes import maintain_counts, raise_alerts, tag_changes
from hexgrowth.streaming.replay import await_query_termination
from hexgrowth.streaming.requests import (
    answer_requests,
    count_hourly_demand,
    track_sessions,
)
from hexgrowth.workspace import temporary_results

PASSWORD_VARIABLE = "HEXGROWTH_DB_PASSWORD"

_SOURCE_HELP = "a Parquet path, a stored table or table:NAME"

# The tables that each streaming job reads, and the job.
_STREAMING_JOBS = {
    "join-dates": (["address_principals", "address_detail"], join_arriving_dates),
    "growth": (["address_principals"], maintain_growth),
    "tag-changes": (["address_changes"], tag_changes),
    "counts": (["address_changes"], maintain_counts),
    "alerts": (["address_changes"], raise_alerts),
    "answers": (["request_log"], answer_requests),
    "hourly-demand": (["request_log"], count_hourly_demand),
    "sessions": (["request_log"], track_sessions),
}


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("hexgrowth").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"hexgrowth {options.command}").getOrCreate()
    with temporary_results(spark):
        options.run(spark, options)


def _load(spark: SparkSession, options: Namespace) -> None:
    """Load a table of a release from pipe-separated text files."""
    intake.load_delivery(
        spark,
        options.files,
        options.table,
        options.target,
        "\r\n" if options.crlf else "\n",
    )


def _import_table(spark: SparkSession, options: Namespace) -> None:
    """Copy a table of a release from a database, in parallel slices of one column."""
    rows = _create_database_client(spark, options).read_in_parallel(
        options.source, options.key, options.connections
    )
    Table(spark, f"{options.target}/{options.table}").replace(rows)


def _validate(spark: SparkSession, options: Namespace) -> None:
    """List the addresses that a build would drop, multiply or leave untagged."""
    intake.validate_sources(spark, options.points, options.dates, options.target)


def _check_locality(spark: SparkSession, options: Namespace) -> None:
    """Tag one locality at any width, as a spot check."""
    points = read_source(
        spark, options.points, "address_principals", intake.LOCALITY_COLUMNS
    )
    intake.check_locality(
        points, options.locality, Level(options.width), options.target
    )


def _build(spark: SparkSession, options: Namespace) -> None:
    """Tag the addresses and store the growth table of every width."""
    ladder = Ladder(
        options.min_width,
        options.multiplier,
        options.max_width,
        options.threshold_factor,
    )
    settings = build.BuildOptions(
        options.points,
        options.dates,
        options.target,
        ladder,
        options.baseline_year,
        options.resume,
        options.max_levels,
    )
    print(json.dumps(asdict(build.run_build(spark, settings))))
    if options.to_schema:
        serving.publish_to_catalog(spark, options.target, options.to_schema)


def _build_from_database(spark: SparkSession, options: Namespace) -> None:
    """Build from the points and dates in two schemas of a database."""
    options.points, options.dates = intake.import_sources(
        _create_database_client(spark, options),
        options.points_schema,
        options.dates_schema,
        options.target,
        options.connections,
    )
    _build(spark, options)


def _rebuild_level(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the growth table of one level from the tagged table."""
    build.rebuild_level(spark, options.target, options.level)


def _share(spark: SparkSession, options: Namespace) -> None:
    """Store the share of each cell's addresses that is new, from the tagged table."""
    addresses = with_unit_counts(get_tagged_table(spark, options.target).read())
    build.build_share_table(
        addresses, options.target, Level(options.width), options.baseline_year
    )


def _diff(spark: SparkSession, options: Namespace) -> None:
    """Derive the change feed between two releases of dated addresses."""
    updates.derive_changes(
        spark, options.old, options.new, options.target, options.changed_at
    )


def _update(spark: SparkSession, options: Namespace) -> None:
    """Merge a change feed into the tagged table and refresh the growth tables."""
    updates.merge_changes(
        read_source(spark, options.changes, "address_changes"), options.target
    )
    updates.refresh_growth(spark, options.target)


def _answer(spark: SparkSession, options: Namespace) -> None:
    """Answer a table of viewports with GeoJSON."""
    answers = serving.answer_viewports(
        read_source(spark, options.viewports, "viewports"), options.target
    )
    answers.select("request_id", "decimals", "feature_count", "geojson").write.parquet(
        options.output
    )


def _export(spark: SparkSession, options: Namespace) -> None:
    """Export the growth cells as lines of GeoJSON or as ready-made map tiles."""
    growth = GrowthTables.open(spark, options.target)
    location = f"{options.target}/{options.form}"
    if options.form == "features":
        export = serving.export_features(with_feature(growth.read()), location)
    else:
        export = serving.export_tiles(growth.read(), location, growth.ladder)
    print(export.plain_folder())


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Replace the growth tables in the web map's database."""
    growth = GrowthTables.open(spark, options.target)
    year = growth.table.properties["baseline_year"]
    database = _create_database_client(spark, options)
    serving.publish_growth(
        growth.read(),
        database,
        options.schema,
        growth.ladder,
        year,
        options.connections,
    )
    if options.with_addresses:
        addresses = get_tagged_table(spark, options.target).read()
        serving.publish_tagged(addresses, database, options.schema, options.connections)


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in INBOX/<table>."""
    tables, job = _STREAMING_JOBS[options.job]
    output = Output(spark, options.target, options.interval)
    settings = {}
    if job is maintain_growth:
        if not options.dates:
            raise ValueError("the growth job needs --dates")
        settings["dates"] = read_source(
            spark, options.dates, "address_detail", build.DATE_COLUMNS
        )
    elif job is maintain_counts:
        # Every run must start from the same addresses, whatever is merged into the tagged table meanwhile.
        start = output.table("starting_addresses")
        if not start.exists():
            start.replace(
                get_tagged_table(spark, options.target)
                .read()
                .select("gnaf_pid", "year_added", *POSITION_COLUMNS)
            )
        settings["addresses"] = with_unit_counts(start.read())
    elif job is answer_requests:
        settings["growth"] = GrowthTables.open(spark, options.target)
    await_query_termination(
        job(
            *(read_inbox(spark, options.inbox, table) for table in tables),
            output,
            **settings,
        )
    )


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made query on a release folder."""
    result = get_all_queries()[options.name](spark, options.release)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _create_database_client(spark: SparkSession, options: Namespace) -> Database:
    login = {"user": options.user, "password": os.environ.get(PASSWORD_VARIABLE)}
    return Database(
        spark, options.url, {name: value for name, value in login.items() if value}
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="hexgrowth", description="Growth of address points on a hexagonal grid."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        run: Callable[[SparkSession, Namespace], None], *shared: ArgumentParser
    ) -> Callable:
        name = run.__name__.strip("_").replace("_", "-")
        own = commands.add_parser(
            name,
            help=run.__doc__,
            description=run.__doc__,
            parents=shared,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        own.set_defaults(run=run)
        return own.add_argument

    target, table, points, dates, baseline, database, building = (
        ArgumentParser(add_help=False) for _ in range(7)
    )
    target.add_argument(
        "--target", required=True, help="the folder of the stored tables"
    )
    table.add_argument(
        "--table",
        required=True,
        choices=SCHEMAS,
        help="which table of the release this is",
    )
    points.add_argument(
        "--points", required=True, help=f"the address points: {_SOURCE_HELP}"
    )
    dates.add_argument(
        "--dates", required=True, help=f"the creation dates: {_SOURCE_HELP}"
    )
    baseline.add_argument(
        "--baseline-year",
        type=int,
        default=BASELINE_YEAR,
        help="the last year that is not growth",
    )
    database.add_argument("--url", required=True, help="the JDBC URL")
    database.add_argument(
        "--user",
        help=f"the database user; the password is read from ${PASSWORD_VARIABLE}",
    )
    database.add_argument(
        "--connections", type=int, default=6, help="how many connections to use at once"
    )

    option = command(_load, target, table)
    option("--files", required=True, help="the folder of the delivery")
    option(
        "--crlf",
        action="store_true",
        help="records end with a carriage return and a line feed",
    )

    option = command(_import_table, target, table, database)
    option("--source", required=True, help="the table's name in the database")
    option("--key", default="gid", help="the integer or text column to slice by")

    command(_validate, target, points, dates)

    option = command(_check_locality, target, points)
    option("--locality", required=True, help="the exact name of the locality")
    option("--width", type=float, default=0.15, help="the cell width in km")

    option = building.add_argument
    option(
        "--min-width",
        type=float,
        default=float(STANDARD.min_width_km),
        help="the smallest cell width in km",
    )
    option(
        "--multiplier",
        type=int,
        default=STANDARD.multiplier,
        help="the factor from one width to the next",
    )
    option(
        "--max-width",
        type=float,
        default=float(STANDARD.max_width_km),
        help="widths stay below this many km",
    )
    option(
        "--threshold-factor",
        type=int,
        default=STANDARD.threshold_factor,
        help="the same for the threshold",
    )
    option(
        "--resume",
        action="store_true",
        help="keep what an unfinished run of the same build stored",
    )
    option("--max-levels", type=int, help="stop after this many growth levels")
    option(
        "--to-schema",
        nargs="?",
        const="hex",
        help="also register the tables in the catalog, in hex unless named",
    )
    command(_build, target, points, dates, baseline, building)

    option = command(_build_from_database, target, database, baseline, building)
    option(
        "--points-schema",
        required=True,
        help="the schema that holds address_principals",
    )
    option("--dates-schema", required=True, help="the schema that holds address_detail")

    option = command(_rebuild_level, target)
    option(
        "--level",
        type=int,
        required=True,
        help="the level, from 0 for the smallest width",
    )

    option = command(_share, target, baseline)
    option(
        "--width",
        type=float,
        default=float(STANDARD.min_width_km),
        help="the cell width in km",
    )

    option = command(_diff, target)
    option("--old", required=True, help=f"the earlier release: {_SOURCE_HELP}")
    option("--new", required=True, help=f"the later release: {_SOURCE_HELP}")
    option(
        "--changed-at",
        type=datetime.fromisoformat,
        help="the time of the changes, if not now",
    )

    option = command(_update, target)
    option("--changes", required=True, help=f"the change feed: {_SOURCE_HELP}")

    option = command(_answer, target)
    option("--viewports", required=True, help=f"the requests: {_SOURCE_HELP}")
    option("--output", required=True, help="a new folder for the answers")

    option = command(_export, target)
    option("form", choices=("features", "tiles"))

    option = command(_publish, target, database)
    option("--schema", default="hex", help="the schema of the growth tables")
    option(
        "--with-addresses",
        action="store_true",
        help="also replace the table of tagged addresses",
    )

    option = command(_stream, target)
    option("job", choices=_STREAMING_JOBS)
    option(
        "--inbox",
        required=True,
        help="a folder with one folder of arriving files per table",
    )
    option(
        "--interval",
        help="the time between batches, such as '5 minutes'; without it the job runs once",
    )
    option("--dates", help=f"for the growth job, the creation dates: {_SOURCE_HELP}")

    option = command(_query)
    option(
        "name", choices=get_all_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    option(
        "--release", required=True, help="a folder with each table as <name>.parquet"
    )
    option(
        "--output",
        help="a new folder for the result; without it the first rows are shown",
    )
    return parser
