"""Parquet tables that can be overwritten or updated while they are being read.

Spark's overwrite mode deletes before it writes, so a job that fails midway, or that reads the
table it overwrites, loses the table. Here each write is staged in a hidden folder, which file
listings skip, and renamed to a new version once complete. Readers see either the old or the new
snapshot, and nothing is ever deleted. Requires a single writer per table and atomic folder renames.
"""

import uuid
from collections.abc import Sequence
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickerflow.operators.keyed import latest_per_key
from tickerflow.sources import files

# Compact a table into a single version once readers have to merge this many updates.
COMPACT_AFTER = 24
# Glob matching a table's initial full load and its append versions.
ADDING_VERSIONS = "{0000000000-*-full,*-append}"


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    row = lit(None).cast(f"struct<{schema}>").alias("row")
    return spark.range(0).select(row).select("row.*").filter(lit(False))


class ParquetTable:
    """A versioned Parquet table. Can also read plain Parquet written by other tools."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str | None = None,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self.schema = schema
        self.partition_by = list(partition_by)
        self._pending = f"{self.location}/_pending"

    def read(self) -> DataFrame:
        """Return the current snapshot; later writes do not affect the returned DataFrame."""
        df = None
        for (operation, *args), versions in groupby(
            self._live_versions(), _parse_operation
        ):
            folders = [f"{self.location}/{version}" for version in versions]
            single_scan = operation == "append" and not self.partition_by
            parts = (
                [self._scan(*folders)]
                if single_scan
                else list(map(self._scan, folders))
            )
            df = _COMBINE[operation](df, parts, *args)
        if df is not None:
            return df
        if self.is_versioned():
            raise FileNotFoundError(f"No write to {self.location} has finished.")
        return self._scan(self.location)

    def read_or_empty(self) -> DataFrame:
        """Return the current snapshot, or an empty DataFrame before the first commit."""
        return (
            self.read() if self.versions() else empty_dataframe(self.spark, self.schema)
        )

    def overwrite(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table. Like all writes, returns the written rows re-read from storage."""
        return self._commit(rows, "full")

    def append(self, rows: DataFrame) -> DataFrame:
        """Append rows to the table."""
        return self._commit(rows, "append")

    def upsert(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Upsert ``rows``, which must be unique on ``key``, writing only those rows."""
        return self._commit(rows, "upsert", *key)

    def replace_range(
        self, rows: DataFrame, column: str, first: int, last: int
    ) -> DataFrame:
        """Overwrite partitions ``first`` through ``last``, including those with no new rows."""
        if not 0 <= first <= last:
            raise ValueError(f"{first} to {last} is no range of partition numbers.")
        rows_in_range = rows.filter(col(column).between(first, last))
        return self._commit(rows_in_range, "range", column, str(first), str(last))

    def versions(self) -> list[str]:
        """Return the names of the committed versions, oldest first."""
        names = (
            files.list_folder(self.spark, self.location) if self.is_versioned() else []
        )
        return [name for name in names if name[0].isdigit()]

    def is_versioned(self) -> bool:
        """Return whether the location holds a versioned table rather than plain Parquet."""
        return files.exists(self.spark, self._pending)

    def current_folder(self) -> str:
        """Return a folder from which any Parquet reader can read the current snapshot.

        If the snapshot spans several versions, they are compacted first.
        """
        if len(self._live_versions()) > 1:
            self.overwrite(self.read())
        return "/".join([self.location, *self._live_versions()])

    def superseded_versions(self) -> list[str]:
        """Return the versions that new readers no longer use, for a retention policy to expire."""
        live = set(self._live_versions())
        return [version for version in self.versions() if version not in live]

    def _live_versions(self) -> list[str]:
        versions = self.versions()
        overwrite_indices = [
            index
            for index, name in enumerate(versions)
            if _parse_operation(name) == ["full"]
        ]
        return versions[max(overwrite_indices, default=0) :]

    def _scan(self, *folders: str) -> DataFrame:
        reader = self.spark.read
        return (reader.schema(self.schema) if self.schema else reader).parquet(*folders)

    def _commit(self, rows: DataFrame, *operation: str) -> DataFrame:
        live = self._live_versions()
        if not live:
            self._claim_location()
        version_number = int(live[-1].split("-")[0]) + 1 if live else 0
        version = "-".join([f"{version_number:010d}", uuid.uuid4().hex[:8], *operation])
        folder = f"{self.location}/{version}"
        rows.write.parquet(
            f"{self._pending}/{version}", partitionBy=self.partition_by or None
        )
        files.move(self.spark, f"{self._pending}/{version}", folder)
        updates = [
            name
            for name in (*live, version)
            if _parse_operation(name)[0] in ("upsert", "range")
        ]
        if version in updates and len(updates) >= COMPACT_AFTER:
            self.overwrite(self.read())
        return self.spark.read.schema(rows.schema).parquet(folder)

    def _claim_location(self) -> None:
        entries = files.list_folder(self.spark, self.location)
        if entries and "_pending" not in entries:
            raise FileExistsError(
                f"{self.location} holds files of another writer, whose readers would not see "
                "new versions. Copy them into a new table and update that."
            )
        files.make_folder(self.spark, self._pending)


def _parse_operation(version: str) -> list[str]:
    return version.split("-")[2:]


def _apply_appends(rows: DataFrame | None, parts: list[DataFrame]) -> DataFrame:
    dfs = parts if rows is None else [rows, *parts]
    return reduce(
        lambda first, second: first.unionByName(second, allowMissingColumns=True), dfs
    )


def _apply_upserts(
    rows: DataFrame | None, parts: list[DataFrame], *key: str
) -> DataFrame:
    changes = parts[0]
    if len(parts) > 1:
        indexed_parts = [
            part.withColumn("_write", lit(index)) for index, part in enumerate(parts)
        ]
        combined = _apply_appends(None, indexed_parts)
        changes = (
            latest_per_key(combined, key, ["_write"])
            .select(combined.columns)
            .drop("_write")
        )
    if rows is None:
        return changes
    return _apply_appends(
        rows.join(changes, list(key), "anti").select(rows.columns), [changes]
    )


def _apply_range_overwrite(
    rows: DataFrame | None, parts: list[DataFrame], column: str, first: str, last: str
) -> DataFrame:
    retained = (
        None
        if rows is None
        else rows.filter(~col(column).between(int(first), int(last)))
    )
    return _apply_appends(retained, parts[-1:])


_COMBINE = {
    "full": _apply_appends,
    "append": _apply_appends,
    "upsert": _apply_upserts,
    "range": _apply_range_overwrite,
}
