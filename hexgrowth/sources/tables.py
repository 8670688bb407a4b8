"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder in place exposes partial data to readers while the job runs, and permanently if it
fails. Instead, every write goes to a new folder under ``data/`` and is committed by a numbered manifest under
``versions/`` that lists the table's folders. Files are never deleted. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, row_number
from pyspark.sql.types import StructType

from hexgrowth.sources.files import Folder

# Upserts since the last full write are merged on read. The table is compacted once this many are pending.
_MAX_PENDING_UPSERTS = 16

# Tiered compaction: this many appended folders of one tier are merged into one, limiting write amplification.
_FOLDERS_PER_MERGE = 8

Transform = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class MissingTableError(LookupError):
    """Raised when a table location has no committed version."""


@dataclass(frozen=True)
class TableVersion:
    """Snapshot of a table's metadata after a commit."""

    number: int = 0
    schema: dict | None = None
    # Maps each data folder to its partition values that later writes have overwritten.
    folders: dict[str, list] = field(default_factory=dict)
    upserts: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    # Number of appends since the last non-append write.
    appends: int = 0
    operation: str | None = None
    # Writer-supplied metadata, carried forward until the table is replaced.
    properties: dict = field(default_factory=dict)
    # Aggregate metrics collected during the last full replace.
    measures: dict = field(default_factory=dict)


class Table:
    """A versioned table. ``layout`` is applied before a full write; ``options`` are passed to the writer."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partition_by: str | None = None,
        layout: Transform = _identity,
        options: Mapping[str, object] | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._versions = Folder(spark, f"{self.location}/versions")
        self._partition_by = partition_by
        self._layout = layout
        self._options = dict(options or {})
        self._format = file_format

    def version(self, number: int | None = None) -> TableVersion:
        """Return the given version, or the latest by default. A table with no commits is at the empty version 0."""
        number = self._latest_number() if number is None else number
        return (
            TableVersion(
                **json.loads(self._versions.read_text(_version_file_name(number)))
            )
            if number
            else TableVersion()
        )

    def exists(self) -> bool:
        return self._versions.has(_version_file_name(1))

    @property
    def properties(self) -> dict:
        """The properties committed since the table was last replaced."""
        return self.version().properties

    def plain_folder(self) -> str:
        """Compact the table if needed and return a data folder that external tools can read directly."""
        self.compact()
        (folder,) = self.version().folders
        return f"{self.location}/{folder}"

    def read(
        self, version: TableVersion | None = None, only: Transform = _identity
    ) -> DataFrame:
        """Read a snapshot of the given version, or the latest by default. Later writes do not affect the result.

        ``only`` is an optional key filter. It is applied before merging upserts, so only matching rows are shuffled.
        """
        version = version or self.version()
        if not version.number:
            raise MissingTableError(f"there is no complete table at {self.location}")
        base_df = only(self._read_folders(version))
        if not version.upserts:
            return base_df
        upserts_df = only(self._read_upserts(version, version.upserts))
        unchanged_df = base_df.join(upserts_df, version.key, "left_anti")
        if len(version.upserts) > 1:
            latest_first_window = Window.partitionBy(*version.key).orderBy(
                desc("_version")
            )
            upserts_df = upserts_df.withColumn(
                "_age", row_number().over(latest_first_window)
            ).filter("_age = 1")
        return (
            upserts_df.filter("NOT _deleted")
            .select(*base_df.columns)
            .unionByName(unchanged_df)
        )

    def keys_changed_since(self, number: int, key: Sequence[str]) -> DataFrame | None:
        """Return the keys upserted or deleted after a version, or None if another operation also changed rows."""
        later_versions = [
            self.version(n) for n in range(number + 1, self._latest_number() + 1)
        ]
        if any(
            version.operation not in ("upsert", "compact") for version in later_versions
        ):
            return None
        upsert_folders = [
            version.upserts[-1]
            for version in later_versions
            if version.operation == "upsert"
        ]
        return self._read_upserts(self.version(), upsert_folders).select(*key)

    def replace(
        self,
        rows: DataFrame,
        measures: Mapping[str, Column] | None = None,
        **properties,
    ) -> dict:
        """Overwrite the table with the given rows.

        Returns the row count (as ``rows``) and the aggregates in ``measures``. These metrics are collected
        during the write and stored with the version.
        """
        observation = Observation()
        aggregates = [
            expr.alias(name)
            for name, expr in {"rows": count("*"), **(measures or {})}.items()
        ]
        previous_number = self._latest_number()
        rows = self._layout(rows)
        folder = self._write(rows.observe(observation, *aggregates), self._partition_by)
        base_version = TableVersion(previous_number, measures=observation.get)
        self._commit(
            base_version,
            "replace",
            properties,
            schema=rows.schema.jsonValue(),
            folders={folder: []},
        )
        return base_version.measures

    def replace_partitions(
        self, rows: DataFrame, values: Sequence, **properties
    ) -> None:
        """Overwrite the given partitions without rewriting the files of other partitions."""
        current = self._without_upserts()
        folder = self._write(
            self._layout(rows.filter(col(self._partition_by).isin(*values))),
            self._partition_by,
        )
        folders = {
            name: sorted({*replaced, *values})
            for name, replaced in current.folders.items()
        }
        self._commit(
            current,
            "replace_partitions",
            properties,
            folders=folders | {folder: []},
            appends=0,
        )

    def append(self, rows: DataFrame, **properties) -> None:
        """Append rows, creating the table if it does not exist."""
        current = self._without_upserts()
        rows = self._layout(rows)
        folders = current.folders | {self._write(rows, self._partition_by): []}
        append_count = tier_count = current.appends + 1
        while tier_count % _FOLDERS_PER_MERGE == 0:
            to_merge = replace(
                current,
                folders=dict(folders.popitem() for _ in range(_FOLDERS_PER_MERGE)),
            )
            folders[
                self._write(
                    self._layout(self._read_folders(to_merge)), self._partition_by
                )
            ] = []
            tier_count //= _FOLDERS_PER_MERGE
        self._commit(
            current,
            "append",
            properties,
            schema=rows.schema.jsonValue(),
            folders=folders,
            appends=append_count,
        )

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        deleted: str | None = None,
        **properties,
    ) -> None:
        """Upsert rows, replacing all stored rows with the same key. Input keys must be unique and non-null.

        Rows where the boolean column ``deleted`` is true are tombstones. Only the input rows are written,
        so the cost scales with the size of the change rather than the size of the table.
        """
        current = self.version()
        flag_columns = [deleted] if deleted else []
        delta_df = rows.withColumns(
            {
                "_deleted": F.expr(deleted or "false"),
                "_version": lit(current.number + 1),
            }
        )
        upsert_folders = [*current.upserts, self._write(delta_df.drop(*flag_columns))]
        schema = rows.drop(*flag_columns).schema.jsonValue()
        self._commit(
            current,
            "upsert",
            properties,
            schema=schema,
            upserts=upsert_folders,
            key=list(key),
        )
        if len(upsert_folders) >= _MAX_PENDING_UPSERTS:
            self.compact()

    def compact(self) -> None:
        """Merge pending upserts and appended folders into a single data folder without changing the rows."""
        current = self.version()
        if current.upserts or len(current.folders) > 1:
            folder = self._write(self._layout(self.read(current)), self._partition_by)
            self._commit(
                current, "compact", {}, folders={folder: []}, upserts=[], appends=0
            )

    def _without_upserts(self) -> TableVersion:
        if self.version().upserts:
            self.compact()
        return self.version()

    def _latest_number(self) -> int:
        """Find the latest version number. Numbers are contiguous, so exponential search avoids a full listing."""
        upper_bound = 1
        while self._versions.has(_version_file_name(upper_bound)):
            upper_bound *= 2
        candidates = range(upper_bound // 2 + 1, upper_bound)
        return upper_bound // 2 + bisect_left(
            candidates,
            True,
            key=lambda number: not self._versions.has(_version_file_name(number)),
        )

    def _write(self, rows: DataFrame, partition_by: str | None = None) -> str:
        folder = f"data/{uuid.uuid4().hex}"
        rows.write.save(
            f"{self.location}/{folder}",
            self._format,
            partitionBy=partition_by,
            **self._options,
        )
        return folder

    def _commit(
        self, current: TableVersion, operation: str, properties: dict, **changes
    ) -> None:
        next_version = replace(
            current,
            number=current.number + 1,
            operation=operation,
            properties=current.properties | properties,
            **changes,
        )
        self._versions.create_text(
            _version_file_name(next_version.number), json.dumps(asdict(next_version))
        )

    def _scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.load(
            [f"{self.location}/{folder}" for folder in folders], self._format, schema
        )

    def _read_folders(self, version: TableVersion) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        if not self._partition_by or not version.folders:
            return self._scan(schema, list(version.folders))
        folder_dfs = [
            self._scan(schema, [folder]).filter(
                ~col(self._partition_by).isin(*replaced) if replaced else "true"
            )
            for folder, replaced in version.folders.items()
        ]
        return reduce(DataFrame.unionByName, folder_dfs).select(*schema.names)

    def _read_upserts(self, version: TableVersion, folders: Sequence[str]) -> DataFrame:
        schema = (
            StructType.fromJson(version.schema)
            .add("_deleted", "boolean")
            .add("_version", "integer")
        )
        return self._scan(schema, folders)


def _version_file_name(number: int) -> str:
    return f"{number:010d}.json"
