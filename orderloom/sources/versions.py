"""Versioned Parquet folders that become visible only once committed.

Each write attempt uses its own folder, which Spark commits with a ``_SUCCESS`` marker. Folders are
never modified or deleted, so a failed write cannot affect readers. Versions are grouped into
buckets (``shelf-*``) of ``SHELF_SIZE`` version numbers, so a writer lists only the latest buckets.
"""

import re
import uuid
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom.sources.filesystem import matching_paths
from orderloom.sources.literals import create_literal_df

SHELF_SIZE = 64
_SUCCESS_MARKER_PATTERN = re.compile(r"(.*/(\d+)-([a-z]+)-[0-9a-f]+)/_SUCCESS")
_BATCH, _PACKED = "batch", "packed"


class Version(NamedTuple):
    """A committed version folder."""

    number: int
    kind: str
    path: str


def write_version(
    df: DataFrame, table_path: str, version_number: int, kind: str
) -> None:
    """Write ``df`` to a new version folder of the table."""
    bucket_path = _get_bucket_path(table_path, version_number // SHELF_SIZE)
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.parquet(f"{bucket_path}/{version_number:010d}-{kind}-{uuid.uuid4().hex[:8]}")


def iter_versions_descending(spark: SparkSession, table_path: str) -> Iterator[Version]:
    """Yield committed versions in descending (number, kind) order, listing each bucket lazily."""
    for bucket in _list_buckets(spark, table_path):
        yield from reversed(_list_bucket_versions(spark, bucket))


def _get_bucket_path(table_path: str, shelf: int) -> str:
    return f"{table_path}/shelf-{shelf:012d}" if shelf else table_path


def _list_buckets(spark: SparkSession, table_path: str) -> list[str]:
    return [*reversed(matching_paths(spark, f"{table_path}/shelf-*")), table_path]


def _list_bucket_versions(
    spark: SparkSession, shelf: str, kind: str = "*"
) -> list[Version]:
    matches = map(
        _SUCCESS_MARKER_PATTERN.fullmatch,
        matching_paths(spark, f"{shelf}/[0-9]*-{kind}-*/_SUCCESS"),
    )
    return sorted(
        Version(int(match[2]), match[3], match[1]) for match in matches if match
    )


class AppendOnlyTable:
    """A table of batches with increasing IDs, each appended at most once.

    The batches in a full bucket are compacted into one folder, so readers open fewer files.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch, unless ``batch_id`` has already been committed."""
        bucket_id = batch_id // SHELF_SIZE
        committed = _list_bucket_versions(
            self._spark, _get_bucket_path(self._path, bucket_id)
        )
        if any(
            version.number == batch_id or version.kind == _PACKED
            for version in committed
        ):
            return
        if bucket_id and not committed:
            self._pack(_get_bucket_path(self._path, bucket_id - 1))
        write_version(
            df.to(StructType.fromDDL(self._schema)), self._path, batch_id, _BATCH
        )

    def read(self) -> DataFrame:
        """Read all committed batches."""
        buckets = _list_buckets(self._spark, self._path)
        return self._read(
            [version for bucket in buckets for version in self._live(bucket)]
        )

    def superseded_paths(self) -> list[str]:
        """List batch folders superseded by compaction, for a retention job."""
        buckets = _list_buckets(self._spark, self._path)
        compacted = (
            bucket
            for bucket in buckets
            if _list_bucket_versions(self._spark, bucket, _PACKED)
        )
        return [
            batch.path
            for bucket in compacted
            for batch in _list_bucket_versions(self._spark, bucket, _BATCH)
        ]

    def _live(self, shelf: str) -> list[Version]:
        return _list_bucket_versions(
            self._spark, shelf, _PACKED
        ) or _list_bucket_versions(self._spark, shelf, _BATCH)

    def _pack(self, shelf: str) -> None:
        active_versions = self._live(shelf)
        if len(active_versions) > 1:
            write_version(
                self._read(active_versions),
                self._path,
                active_versions[-1].number,
                _PACKED,
            )

    def _read(self, versions: list[Version]) -> DataFrame:
        if not versions:
            return create_literal_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *(batch.path for batch in versions)
        )
