"""Schemas and readers for the address register and web map tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, to_json, xxhash64

from hexgrowth.sources.files import Folder
from hexgrowth.sources.tables import Table

_POSITION_FIELDS = {"latitude": "decimal(10,8)", "longitude": "decimal(11,8)"}
_NAME_FIELDS = {"address": "string", "locality_name": "string"}

SCHEMAS: dict[str, dict[str, str]] = {
    "address_principals": {
        "gid": "bigint",
        "gnaf_pid": "string",
        "alias_principal": "string",
        "address": "string",
        "street_locality_pid": "string",
        "locality_pid": "string",
        "locality_name": "string",
        "postcode": "string",
        "state_code": "string",
        **_POSITION_FIELDS,
    },
    "address_detail": {
        "address_detail_pid": "string",
        "date_created": "date",
        "date_last_modified": "date",
        "date_retired": "date",
        "locality_pid": "string",
        "confidence": "smallint",
    },
    "address_aliases": {
        "gnaf_pid": "string",
        "principal_pid": "string",
        "alias_principal": "string",
        **_NAME_FIELDS,
        **_POSITION_FIELDS,
    },
    "address_history": {
        "gnaf_pid": "string",
        **_NAME_FIELDS,
        **_POSITION_FIELDS,
        "date_created": "date",
        "date_retired": "date",
    },
    "address_changes": {
        "change_id": "bigint",
        "gnaf_pid": "string",
        "change_type": "string",
        "changed_at": "timestamp",
        "received_at": "timestamp",
        **_NAME_FIELDS,
        **_POSITION_FIELDS,
        "date_created": "date",
    },
    "address_lookups": {"lookup_id": "bigint", "gnaf_pid": "string", **_NAME_FIELDS},
    "address_reviews": {
        "review_id": "bigint",
        "gnaf_pid": "string",
        "reviewed_on": "date",
        "is_new_dwelling": "boolean",
    },
    "viewports": {
        "request_id": "bigint",
        "west": "double",
        "south": "double",
        "east": "double",
        "north": "double",
        "zoom": "int",
        "theme": "string",
    },
    "request_log": {
        "log_id": "bigint",
        "visitor_id": "bigint",
        "requested_at": "timestamp",
        "received_at": "timestamp",
        "request_url": "string",
    },
    "watched_cells": {"watch_id": "bigint", "hex_level": "int", "hex_pid": "string"},
    "survey_points": {"point_id": "bigint", "easting": "double", "northing": "double"},
    "places": {"place_id": "bigint", "place_name": "string", **_POSITION_FIELDS},
}

_CATALOG_PREFIX = "table:"


class MissingColumnsError(ValueError):
    """Raised when a source is missing required columns."""


def get_schema_ddl(table: str) -> str:
    """Return a table's declared schema as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in SCHEMAS[table].items()
    )


def read_source(
    spark: SparkSession, location: str, table: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a table's required columns from a Parquet path, a stored ``Table``, or a catalog table (``table:NAME``).

    The source schema is validated because Spark would otherwise read a missing Parquet column as all nulls.
    Columns are cast to their declared types.
    """
    if location.startswith(_CATALOG_PREFIX):
        source_df = spark.table(location.removeprefix(_CATALOG_PREFIX))
    elif (
        Folder(spark, location).is_folder()
        and (stored_table := Table(spark, location)).exists()
    ):
        source_df = stored_table.read()
    else:
        source_df = spark.read.parquet(location)
    columns = list(columns or SCHEMAS[table])
    source_columns = {name.lower() for name in source_df.columns}
    missing_columns = [name for name in columns if name not in source_columns]
    if missing_columns:
        raise MissingColumnsError(
            f"{table} at {location} lacks the columns {', '.join(missing_columns)}"
        )
    return source_df.select(
        *(col(name).cast(SCHEMAS[table][name]).alias(name) for name in columns)
    )


def compute_source_fingerprint(
    spark: SparkSession, location: str, table: str, columns: Sequence[str]
) -> list:
    """Compute a fingerprint for detecting changes to a source.

    File sources use their size and modification time. A catalog table may be an arbitrary view, so its rows are hashed.
    """
    if location.startswith(_CATALOG_PREFIX):
        row_hash = xxhash64(to_json(struct(*columns))).cast("decimal(38, 0)")
        return [
            location,
            str(
                read_source(spark, location, table, columns)
                .agg(F.sum(row_hash))
                .first()[0]
            ),
        ]
    folder = Folder(spark, location)
    return [location, folder.size(), folder.modified_at()]


class Release:
    """A register release: a directory that stores each table as ``<name>.parquet`` with its declared schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def location(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.read.schema(get_schema_ddl(table)).parquet(
            self.location(table)
        )

    def checked(self, table: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Read a table after validating that its files contain the required columns."""
        return read_source(self.spark, self.location(table), table, columns)
