"""A Parquet table that supports upserts by key, for clusters without a table format."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from orderloom.sources.literals import create_literal_df
from orderloom.sources.versions import Version, iter_versions_descending, write_version

# A full snapshot sorts after the change set with the same version number, which it includes.
_CHANGES, _FULL = "changes", "full"


class KeyedTable:
    """A merge-on-read table stored as a full snapshot followed by versioned change sets.

    A merge writes only the changed keys, and reads apply them to the latest snapshot. Rewriting a
    version is a no-op, so using the micro-batch ID as the version gives exactly-once output.
    Concurrent writers are not supported.

    Args:
        schema: The table schema as a DDL string.
        key: The merge key columns. Keys may be null and need not be unique.
        max_change_sets: Above this many change sets, the table is compacted into a new snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        max_change_sets: int = 16,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._key = list(key)
        self._max_change_sets = max_change_sets

    @property
    def version(self) -> int | None:
        """The latest version number, or ``None`` if the table has never been written."""
        versions = self._live_versions()
        return versions[-1].number if versions else None

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version ``before``."""
        return self._overlay(self._live_versions(before), keys=None)

    def lookup(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows of :meth:`read` whose key appears in ``keys``."""
        return self._overlay(self._live_versions(before), keys)

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``df``, committing as ``version`` (default: the next one)."""
        commit_version = self._claim(version)
        if commit_version is not None:
            write_version(self._conform(df), self._path, commit_version, _FULL)

    def merge(
        self,
        df: DataFrame,
        version: int | None = None,
        deleted: DataFrame | None = None,
    ) -> None:
        """Upsert ``df``, replacing all rows with matching keys, and remove the ``deleted`` keys."""
        if self.version is None:
            self.replace(df, version)
            return
        commit_version = self._claim(version)
        if commit_version is None:
            return
        changes = self._conform(df).withColumn("_deleted", lit(False))
        if deleted is not None:
            tombstones = deleted.select(*self._key, lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        write_version(changes, self._path, commit_version, _CHANGES)
        if len(self._live_versions()) - 1 > self._max_change_sets:
            write_version(self.read(), self._path, commit_version, _FULL)

    def superseded_paths(self) -> list[str]:
        """List folders that neither the current nor previous version needs, for a retention job."""
        retained = self._live_versions(self.version) or self._live_versions()
        return [
            v.path
            for v in iter_versions_descending(self._spark, self._path)
            if v < retained[0]
        ]

    def _live_versions(self, before: int | None = None) -> list[Version]:
        """Return the latest full snapshot and its subsequent change sets."""
        active_versions: list[Version] = []
        for version in iter_versions_descending(self._spark, self._path):
            if before is None or version.number < before:
                active_versions.insert(0, version)
                if version.kind == _FULL:
                    return active_versions
        if active_versions:
            raise FileNotFoundError(
                f"The full copy that {active_versions[0].path} builds on is missing"
            )
        return active_versions

    def _claim(self, requested_version: int | None) -> int | None:
        """Return the version to commit, or ``None`` if ``requested_version`` was already reached."""
        latest_version = self.version
        next_version = 0 if latest_version is None else latest_version + 1
        if requested_version is None:
            return next_version
        return requested_version if requested_version >= next_version else None

    def _overlay(
        self, versions: Sequence[Version], keys: DataFrame | None
    ) -> DataFrame:
        """Apply the change sets to the snapshot, first filtering both to ``keys`` if given."""
        if not versions:
            return create_literal_df(self._spark, [], self._schema)

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return df if keys is None else self._match(df, keys, "left_semi")

        snapshot, *change_sets = versions
        snapshot_df = filter_by_keys(
            self._spark.read.schema(self._schema).parquet(snapshot.path)
        )
        if not change_sets:
            return snapshot_df
        changes = filter_by_keys(
            reduce(DataFrame.unionByName, map(self._read_changes, change_sets))
        )
        unchanged = self._match(snapshot_df, changes, "left_anti")
        if len(change_sets) > 1:
            latest_versions = changes.groupBy(*self._key).agg(
                F.max("_version").alias("_version")
            )
            changes = self._match(changes, latest_versions, "left_semi", "_version")
        return unchanged.unionByName(
            changes.where(~col("_deleted")).select(snapshot_df.columns)
        )

    def _read_changes(self, version: Version) -> DataFrame:
        reader = self._spark.read.schema(f"{self._schema}, _deleted boolean")
        return reader.parquet(version.path).withColumn("_version", lit(version.number))

    def _match(
        self, df: DataFrame, keys: DataFrame, how: str, *extra_join_columns: str
    ) -> DataFrame:
        join_columns = [*self._key, *extra_join_columns]
        aliased_keys = keys.select(
            [col(name).alias(f"_{name}") for name in join_columns]
        )
        join_conditions = [
            col(name).eqNullSafe(col(f"_{name}")) for name in join_columns
        ]
        return df.join(aliased_keys, join_conditions, how)

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.to(StructType.fromDDL(self._schema))
