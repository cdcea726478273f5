"""Atomic publication of multiple Parquet tables.

A job writes to new directories under ``<destination>/data`` and then adds one small manifest to
``<destination>/commits`` that lists each table's schema and directories. Readers use the latest
manifest, so partial writes are never visible and a failed job can safely be rerun. Nothing is
overwritten or deleted.

A table may be partitioned (by month or ID bucket, for example), so that a job can read and replace
some partitions and leave the rest unchanged.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tiergate.errors import (
    ConcurrentCommitError,
    NotPublishedError,
    SchemaMismatchError,
)
from tiergate.session import run_concurrently
from tiergate.sources.files import Location
from tiergate.sources.placement import repartition_for_write
from tiergate.sources.schemas import empty_table

# Compact a partition's directories once it has more than this many at the same compaction level.
MAX_FOLDERS_PER_PART = 32

_DEFAULT_PARTITION = "all"
_COMPACTED = "packed"
_TABLE_COLUMN = "into_table"
_PARTITION_COLUMN = "into_part"


@dataclass(frozen=True)
class Table:
    """Table metadata: the schema and the data directories of each partition."""

    schema: StructType
    parts: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def folders(self, parts: Iterable[str] | None = None) -> list[str]:
        labels = self.parts if parts is None else parts
        return [folder for label in labels for folder in self.parts.get(label, ())]

    def without(self, parts: Collection[str]) -> Table:
        return Table(
            self.schema, {k: v for k, v in self.parts.items() if k not in parts}
        )

    def crowded(self, level: int, most_folders: int) -> dict[str, list[str]]:
        """Return each partition's directories at compaction ``level``, if over ``most_folders``."""
        at_level = {
            k: [f for f in v if _compaction_level(f) == level]
            for k, v in self.parts.items()
        }
        return {
            label: folders
            for label, folders in at_level.items()
            if len(folders) > most_folders
        }

    def minus(self, other: Table) -> Table:
        excluded = set(other.folders())
        return Table(
            self.schema,
            {k: [f for f in v if f not in excluded] for k, v in self.parts.items()},
        )

    def plus(self, other: Table) -> Table:
        if {(f.name, f.dataType) for f in self.schema} != {
            (f.name, f.dataType) for f in other.schema
        }:
            raise SchemaMismatchError(
                f"cannot add {other.schema.simpleString()} to {self.schema.simpleString()}"
            )
        labels = sorted({*self.parts, *other.parts})
        return Table(
            self.schema, {k: self.folders([k]) + other.folders([k]) for k in labels}
        )


@dataclass(frozen=True)
class Snapshot:
    """The tables at a destination as of one commit. Version 0 has no tables."""

    spark: SparkSession
    destination: str
    version: int
    tables: dict[str, Table]
    notes: dict[str, Any]

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str, parts: Iterable[str] | None = None) -> DataFrame:
        """Read a table or selected partitions, preserving the schema even when empty."""
        return self._rows(self._table(name), parts)

    def paths(self, name: str) -> list[str]:
        """Return a table's Parquet directories, for tools that don't use this library."""
        return [
            f"{self.destination}/{folder}" for folder in self._table(name).folders()
        ]

    def read_together(
        self, *names: str, parts: Collection[str] | None = None
    ) -> DataFrame:
        """Union several tables and add ``table_name``. Missing columns are filled with nulls."""
        dfs = (
            self.read(name, parts).withColumn("table_name", F.lit(name))
            for name in names
        )
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)

    def row_counts(self) -> DataFrame:
        """Return ``table_name`` and ``row_count`` for every table, including empty ones."""
        zero_counts = self.spark.range(1).select(
            F.explode(F.lit(list(self.tables))), F.lit(0)
        )
        row_markers = (
            self.read(name).select(F.lit(name), F.lit(1)) for name in self.tables
        )
        counts = reduce(DataFrame.union, row_markers, zero_counts).toDF(
            "table_name", "row_count"
        )
        return counts.groupBy("table_name").agg(F.sum("row_count").alias("row_count"))

    def apart_from(self, other: Snapshot) -> Snapshot:
        """Return this snapshot minus directories shared with another of the same destination."""
        tables = {}
        for name, table in self.tables.items():
            shared = set(other.tables[name].folders()) if name in other else set()
            unshared = [folder for folder in table.folders() if folder not in shared]
            tables[name] = Table(table.schema, {_DEFAULT_PARTITION: unshared})
        return Snapshot(self.spark, self.destination, self.version, tables, self.notes)

    def revise(self) -> Transaction:
        return Transaction(
            self.spark,
            self.destination,
            self.version + 1,
            dict(self.tables),
            dict(self.notes),
        )

    def _table(self, name: str) -> Table:
        if name not in self:
            raise NotPublishedError(
                f"no table '{name}' is published at {self.destination}"
            )
        return self.tables[name]

    def _rows(self, table: Table, parts: Iterable[str] | None = None) -> DataFrame:
        paths = [f"{self.destination}/{folder}" for folder in table.folders(parts)]
        if not paths:
            return empty_table(self.spark, table.schema)
        return self.spark.read.schema(table.schema).parquet(*paths)


@dataclass(frozen=True)
class AppendResult:
    """The rows added by one append, read back from storage, and the affected partitions."""

    rows: DataFrame
    parts: list[str]


class Transaction(Snapshot):
    """An uncommitted version. It reads its own writes; other readers see them after commit."""

    def declare(self, name: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        self.tables.setdefault(name, Table(schema))

    def drop(self, name: str) -> None:
        self.tables.pop(name, None)

    def clear(self, name: str, parts: Collection[str] | None = None) -> None:
        """Truncate a table or selected partitions, keeping the table definition."""
        if name in self:
            table = self.tables[name]
            self.tables[name] = table.without(
                table.parts if parts is None else set(parts)
            )

    def append(
        self, name: str, df: DataFrame, partition: Column | None = None
    ) -> AppendResult:
        """Append to a table, creating it if absent. ``partition`` values must be non-null."""
        folder = self._write(name, df, [], partition, gather=True)
        added = Table(df.schema, self._parts_in(folder, partition))
        self._add(name, added)
        return AppendResult(self._rows(added), list(added.parts))

    def replace(
        self, name: str, df: DataFrame, partition: Column | None = None
    ) -> AppendResult:
        self.drop(name)
        return self.append(name, df, partition)

    def route(
        self,
        df: DataFrame,
        target_table: Column,
        table_columns: Mapping[str, Sequence[str]],
        partition: Column | None = None,
        gather: bool = True,
    ) -> None:
        """Append to several tables in a single pass over the data.

        ``target_table`` names each row's table, and ``table_columns`` lists each table's columns.
        If ``gather`` is false, rows are written without first being shuffled by ``partition``.
        """
        unused_columns = set(df.columns).difference(*table_columns.values())
        routed = df.withColumn(_TABLE_COLUMN, target_table).drop(*unused_columns)
        table_folders = self._subfolders(
            self._write("routed", routed, [_TABLE_COLUMN], partition, gather)
        )
        if undeclared := table_folders.keys() - table_columns.keys():
            raise ValueError(
                f"rows were routed to undeclared tables: {sorted(undeclared)}"
            )
        for name, columns in table_columns.items():
            parts = (
                self._parts_in(table_folders[name], partition)
                if name in table_folders
                else {}
            )
            self._add(
                name,
                Table(StructType([df.schema[column] for column in columns]), parts),
            )

    def compact(self, most_folders: int = MAX_FOLDERS_PER_PART) -> None:
        """Compact a partition's directories, level by level, when they exceed ``most_folders``.

        Rows are rewritten a logarithmic number of times. One write per level covers all affected
        partitions of a table.
        """
        for name in self.tables:
            level = 0
            while to_compact := self.tables[name].crowded(level, most_folders):
                level += 1
                table = self.tables[name]
                source = Table(table.schema, to_compact)
                dfs = (
                    self._rows(source, [k]).withColumn(_PARTITION_COLUMN, F.lit(k))
                    for k in to_compact
                )
                df = reduce(DataFrame.union, dfs)
                partition = F.col(_PARTITION_COLUMN)
                folder = self._write(
                    f"{_COMPACTED}{level}", df, [], partition, gather=True
                )
                compacted = Table(table.schema, self._parts_in(folder, partition))
                self.tables[name] = table.minus(source).plus(compacted)

    def commit(self) -> Snapshot:
        """Publish all changes atomically."""
        tables = {
            name: {"schema": table.schema.jsonValue(), "parts": table.parts}
            for name, table in self.tables.items()
        }
        manifest_json = json.dumps({"tables": tables, "notes": self.notes})
        if not _manifest_location(
            self.spark, self.destination, self.version
        ).create_text(manifest_json):
            raise ConcurrentCommitError(
                f"{self.destination} already has version {self.version}"
            )
        return self.snapshot()

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the current state, isolated from further changes."""
        return Snapshot(
            self.spark,
            self.destination,
            self.version,
            dict(self.tables),
            dict(self.notes),
        )

    def _add(self, name: str, added: Table) -> None:
        self.tables[name] = self.tables[name].plus(added) if name in self else added

    def _write(
        self,
        label: str,
        df: DataFrame,
        partition_by: list[str],
        partition: Column | None,
        gather: bool,
    ) -> str:
        if partition is not None:
            df = (repartition_for_write(df, partition) if gather else df).withColumn(
                _PARTITION_COLUMN, partition
            )
            partition_by = [*partition_by, _PARTITION_COLUMN]
        folder = f"data/{self.version:08d}-{label}-{uuid4().hex[:12]}"
        df.write.partitionBy(partition_by).parquet(f"{self.destination}/{folder}")
        return folder

    def _parts_in(self, folder: str, partition: Column | None) -> dict[str, list[str]]:
        if partition is None:
            return {_DEFAULT_PARTITION: [folder]}
        return {label: [path] for label, path in self._subfolders(folder).items()}

    def _subfolders(self, folder: str) -> dict[str, str]:
        names = Location(self.spark, f"{self.destination}/{folder}").names()
        return {
            unquote(n.partition("=")[2]): f"{folder}/{n}" for n in names if "=" in n
        }


def _compaction_level(folder: str) -> int:
    match = re.match(rf"data/\d+-{_COMPACTED}(\d*)-", folder)
    return int(match[1] or 1) if match else 0


def _manifest_location(spark: SparkSession, destination: str, version: int) -> Location:
    return Location(spark, f"{destination}/commits/{version:08d}.json")


def latest_version(spark: SparkSession, destination: str) -> int:
    """Find the latest version by binary search; streams leave too many manifests to list often."""

    def is_missing(version: int) -> bool:
        return not _manifest_location(spark, destination, version).exists()

    if Location(spark, destination).is_file():
        return 0
    if is_missing(1):
        # Either nothing is published yet, or the oldest manifests have been deleted.
        names = Location(spark, f"{destination}/commits").names()
        return max(
            (int(n.removesuffix(".json")) for n in names if n.endswith(".json")),
            default=0,
        )
    upper_bound = 2
    while not is_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing) - 1
    )


def open_publication(
    spark: SparkSession, destination: str, version: int | None = None
) -> Snapshot:
    """Load the snapshot at ``version`` (default: latest). Later commits don't affect it."""
    if version is None:
        version = latest_version(spark, destination)
    if version == 0:
        return Snapshot(spark, destination, 0, {}, {})
    manifest_file = _manifest_location(spark, destination, version)
    if not manifest_file.exists():
        raise NotPublishedError(f"{destination} has no version {version}")
    manifest = json.loads(manifest_file.read_text())
    tables = {
        name: Table(StructType.fromJson(entry["schema"]), entry["parts"])
        for name, entry in manifest["tables"].items()
    }
    return Snapshot(spark, destination, version, tables, manifest["notes"])


def publish(
    spark: SparkSession, destination: str, tables: Mapping[str, DataFrame]
) -> Snapshot:
    """Replace the named tables in one commit, writing them concurrently."""
    txn = open_publication(spark, destination).revise()
    run_concurrently(spark, lambda name: txn.replace(name, tables[name]), tables)
    return txn.commit()


def unused_folders(spark: SparkSession, destination: str, keep: int = 2) -> list[str]:
    """List data directories not referenced by the latest ``keep`` versions, for a retention job.

    They hold replaced tables or orphaned output from failed runs. Directories of an uncommitted
    version are never listed, because a job may still be writing to them.
    """
    if keep < 1:
        raise ValueError("the newest version must be kept")
    latest = latest_version(spark, destination)
    referenced = set()
    for version in range(max(1, latest - keep + 1), latest + 1):
        snapshot = open_publication(spark, destination, version)
        paths = [
            folder for table in snapshot.tables.values() for folder in table.folders()
        ]
        referenced.update(path.split("/")[1] for path in paths)
    return [
        f"{destination}/data/{name}"
        for name in Location(spark, f"{destination}/data").names()
        if name not in referenced and name[:8].isdigit() and int(name[:8]) <= latest
    ]
