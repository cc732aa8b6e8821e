"""Incremental upserts into the order fact table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct

from orderloom.columns import PURCHASED_AT
from orderloom.functions.numbers import cast_decimals_to_double
from orderloom.incremental.updates import VERSION_COLUMNS, get_latest_versions
from orderloom.operators.fact import FACT_COLUMNS
from orderloom.plans.mart import Mart
from orderloom.settings import DEFAULT_SETTINGS, Settings
from orderloom.sources.keyed_table import KeyedTable
from orderloom.sources.pinned import pin_settings
from orderloom.sources.schemas import to_ddl
from orderloom.sources.staging import resolve_output_path, stage


class IncrementalFactTable:
    """Order fact table with idempotent upserts that tolerate out-of-order updates.

    Each changed order has one marker row recording the applied version, committed atomically with
    its fact rows. The marker remains as a tombstone when an update removes the order, so a stale
    update can never overwrite a newer one. A mart with different settings is rejected.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{to_ddl(FACT_COLUMNS)}, changed_at timestamp_ntz, update_id bigint"
        self.table = KeyedTable(spark, path, schema, ["order_id"])
        self._pin = partial(pin_settings, spark, path)

    def read(self) -> DataFrame:
        """Return the current fact rows, excluding version markers."""
        return (
            self.table.read().where(col(PURCHASED_AT).isNotNull()).select(*FACT_COLUMNS)
        )

    def initialize(self, mart: Mart) -> None:
        """Create the fact table from the exported orders if it does not exist."""
        self._pin(mart.settings)
        if self.table.version is None:
            self.table.replace(mart.fact)

    def merge(self, mart: Mart, updates: DataFrame) -> None:
        """Upsert only the orders whose latest update is newer than the stored version."""
        self._pin(mart.settings)
        applied_versions = (
            self.table.read()
            .where(col("update_id").isNotNull())
            .select("order_id", struct(*VERSION_COLUMNS).alias("applied"))
        )
        pending_updates = stage(
            get_latest_versions(updates)
            .join(applied_versions, "order_id", "left")
            .where(isnull("applied") | (struct(*VERSION_COLUMNS) > col("applied")))
            .drop("applied")
        )
        if not pending_updates.isEmpty():
            version_markers = pending_updates.select("order_id", *VERSION_COLUMNS)
            fact_rows = mart.for_orders(pending_updates).fact
            self.table.merge(
                fact_rows.unionByName(version_markers, allowMissingColumns=True)
            )


def fact_orders_upsert(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge the change feed into the fact table under ``output_dir`` and return its rows."""
    mart = Mart.open(spark, data_dir, settings)
    fact = IncrementalFactTable(
        spark, resolve_output_path(spark, output_dir, "current_fact_orders")
    )
    fact.initialize(mart)
    fact.merge(mart, mart.exports["order_updates"])
    return cast_decimals_to_double(fact.read())
