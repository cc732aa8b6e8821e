"""Shared streaming infrastructure: file sources, checkpoints and exactly-once output."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from orderloom.operators.orders import is_valid_sale
from orderloom.plans.mart import Mart
from orderloom.settings import DEFAULT_SETTINGS, Settings
from orderloom.sources.exports import ExportFolder
from orderloom.sources.keyed_table import KeyedTable
from orderloom.sources.pinned import pin_settings
from orderloom.sources.schemas import SALE_FIELDS
from orderloom.sources.staging import resolve_output_path, get_temp_path

SOURCE_OPTIONS = {"maxBytesPerTrigger": str(64 * 2**30)}

# State grows with the order count, so store it on disk. Existing session config takes precedence.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Lookup exports that enrich an order with its customer and, for sales, its revenue.
BUYER_LOOKUPS = ("shop_customers",)
SALE_LOOKUPS = (*BUYER_LOOKUPS, "order_items", "order_payments")

_QUERY_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """Base class for jobs that maintain tables from a stream of Parquet export files.

    No job sets a watermark, because orders can arrive months late and must still be counted. Each
    micro-batch reads its tables as of the preceding version and commits under its batch ID, so
    replaying a batch after a restart is idempotent. The exports in ``lookups`` are static inputs,
    reloaded before a micro-batch whenever their files have changed. Resuming with different
    settings raises an error.

    Args:
        output_dir: The job stores its checkpoint and tables under ``output_dir/name`` and resumes
            from them. If omitted, they are kept only until the application ends.
        source_options: File source options that limit the size of a micro-batch.
    """

    name: str
    lookups: Sequence[str] = ()

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        settings: Settings = DEFAULT_SETTINGS,
        output_dir: str | None = None,
        source_options: Mapping[str, str] = SOURCE_OPTIONS,
    ) -> None:
        self.spark = spark
        self.settings = settings
        self._exports = ExportFolder(
            spark, data_dir, multiline_csv=settings.multiline_csv
        )
        self.mart = Mart(self._exports, settings)
        self._lookup_stamps: list | None = None
        self.folder = resolve_output_path(spark, output_dir, self.name)
        self._scratch = get_temp_path(spark, "micro-batch")
        self._source_options = source_options

    @abstractmethod
    def source(self) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to :meth:`apply`."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit one micro-batch to the job's tables as version ``batch_id``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the last committed micro-batch."""

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the query, passing keyword arguments to ``DataStreamWriter.trigger``."""
        pin_settings(self.spark, self.folder, self.settings)
        writer = (
            self.source()
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._run_batch)
        )
        with _QUERY_START_LOCK, _temporary_session_defaults(
            self.spark, STATE_STORE_CONFIG
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available files, stop, and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()

    def follow(self, export_name: str) -> DataFrame:
        """Read an export as a stream."""
        return self._exports.stream(export_name, self._source_options)

    def follow_valid_orders(self) -> DataFrame:
        """Stream the raw orders with a valid sale status, omitting the delivery timestamps."""
        return (
            self.follow("shop_orders")
            .where(is_valid_sale(self.settings))
            .select(*SALE_FIELDS)
        )

    def table(self, name: str, schema: str, key: Sequence[str]) -> KeyedTable:
        """Open a keyed table in the job's output folder."""
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, key)

    def hold(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize ``df`` for reuse within a micro-batch; the next batch overwrites the files.

        The result is read back in the main session, where adaptive query execution is not disabled.
        """
        path = f"{self._scratch}/{name}"
        df.write.parquet(path, mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(path)

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        fingerprints = [self._exports.stamp(name) for name in self.lookups]
        if fingerprints != self._lookup_stamps:
            self.mart.release()
            self._exports.reopen()
            self.mart = Mart(self._exports, self.settings)
            if "order_payments" in self.lookups:
                self.mart.stage_revenue()
            self._lookup_stamps = fingerprints
        self.apply(self.hold("batch", batch_df), batch_id)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch in which it first arrives.

    ``dropDuplicates`` would send every duplicate to one task, while partial aggregation combines
    them before the shuffle. A row is new if its earliest and latest batch timestamps are equal.
    Batch timestamps are checkpointed, so they stay the same on replay.
    """
    grouped = stream_df.withColumn("batch_start", current_timestamp()).groupBy(
        stream_df.columns
    )
    arrival_times = grouped.agg(
        F.min("batch_start").alias("first"), F.max("batch_start").alias("last")
    )
    return arrival_times.where(col("first") == col("last")).select(stream_df.columns)


@contextmanager
def _temporary_session_defaults(
    spark: SparkSession, options: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any unset ``options`` while a query copies the session configuration."""
    unset_keys = [key for key in options if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, options[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
