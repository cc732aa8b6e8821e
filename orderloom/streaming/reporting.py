"""Maintain the five reporting tables from order, update, customer, item and payment streams."""

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    struct,
    when,
)

from orderloom.distributed.jobs import run_concurrently
from orderloom.distributed.joins import salted_join
from orderloom.functions.numbers import TOTAL_TYPE
from orderloom.incremental.updates import (
    VERSION_COLUMNS,
    VERSIONED_ORDER_SCHEMA,
    get_latest_versions,
    select_sale_fields,
)
from orderloom.operators.revenue import reconcile_revenue, with_order_revenue
from orderloom.plans.dashboard import unpivot_summary_tables
from orderloom.plans.mart import (
    REPORTING_TABLES,
    SUMMARY_TABLES,
    Mart,
    publishing_order,
)
from orderloom.settings import DEFAULT_SETTINGS, Settings
from orderloom.sources.keyed_table import KeyedTable
from orderloom.sources.schemas import EXPORT_COLUMNS, SALE_FIELDS, to_ddl
from orderloom.sources.versions import AppendOnlyTable
from orderloom.streaming.job import StreamJob

FACT = "fact_orders"
REVENUE_TOTAL_COLUMNS = {
    "items_total": TOTAL_TYPE,
    "freight_total": TOTAL_TYPE,
    "n_items": "bigint",
    "payment_revenue": TOTAL_TYPE,
}
# Heavily duplicated orders are expanded in chunks of this size to spread the writes across tasks.
COPIES_PER_CHUNK = 10_000


class ReportingStream(StreamJob):
    """Maintains the five reporting tables correctly regardless of row arrival order.

    State consists of each order's latest version, its running revenue totals and all customer
    records. Each micro-batch rebuilds fact rows only for the affected orders. The other four tables
    are then recomputed from the stored fact table, without repeating its joins, because a single
    sale can shift the snapshot and therefore every buyer's scores.
    """

    name = "live_reporting_tables"
    lookups = ("geolocation",)

    @cached_property
    def orders(self) -> KeyedTable:
        """The latest version of each order and its row count in the export."""
        return self.table(
            "orders", f"{VERSIONED_ORDER_SCHEMA}, copies bigint", ["order_id"]
        )

    @cached_property
    def ledger(self) -> KeyedTable:
        """Item, freight and payment totals per order, including orders not yet received."""
        return self.table(
            "ledger", f"order_id string, {to_ddl(REVENUE_TOTAL_COLUMNS)}", ["order_id"]
        )

    @cached_property
    def records(self) -> AppendOnlyTable:
        """All customer records received so far."""
        schema = to_ddl(EXPORT_COLUMNS["shop_customers"])
        return AppendOnlyTable(self.spark, f"{self.folder}/records", schema)

    @cached_property
    def tables(self) -> dict[str, KeyedTable]:
        """The five reporting tables by name, each keyed by its first column."""
        return {
            name: self.table(name, to_ddl(columns), list(columns)[:1])
            for name, columns in REPORTING_TABLES.items()
        }

    def source(self) -> DataFrame:
        """Union the input streams. Each row populates only the struct column for its source."""
        updates = select_sale_fields(
            self.follow("order_updates"), self.settings, *VERSION_COLUMNS
        )
        items = self.follow("order_items")
        payments = self.follow("order_payments")
        streams = {
            "order": select_sale_fields(self.follow("shop_orders"), self.settings),
            "update": updates,
            "record": self.follow("shop_customers"),
            "item": items.select("order_id", "order_item_id", "price", "freight_value"),
            "payment": payments.select("order_id", "payment_value"),
        }
        tagged_streams = (
            df.select(struct("*").alias(record_type))
            for record_type, df in streams.items()
        )
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            tagged_streams,
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        steps = (self._store_orders, self._store_money, self._store_records)
        run_concurrently(self.spark, lambda step: step(batch, batch_id), steps)
        self._revise_fact(batch, batch_id)
        mart = Mart.from_fact(self.tables[FACT].read(), self.settings).stage_buyers()
        derived = {
            target: mart.table(name)
            for name, target in self.tables.items()
            if name != FACT
        }
        run_concurrently(
            self.spark,
            lambda target: target.replace(derived[target], batch_id),
            derived,
        )
        mart.release()

    def result(self) -> DataFrame:
        tables = {name: self.tables[name].read() for name in SUMMARY_TABLES}
        if self.tables[FACT].version is None:
            tables["kpi_summary"] = Mart.from_fact(
                self.tables[FACT].read(), self.settings
            ).kpis
        return unpivot_summary_tables(tables, publishing_order)

    def _store_orders(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert the latest order versions. Any update supersedes an unversioned export row."""
        exported = _extract_records(batch, "order").withColumn("copies", lit(1))
        incoming = exported.unionByName(
            _extract_records(batch, "update"), allowMissingColumns=True
        )
        existing = self.orders.lookup(
            incoming.select("order_id").distinct(), before=batch_id
        )
        latest = get_latest_versions(
            existing.unionByName(incoming), F.sum("copies").alias("in_all")
        )
        self.orders.merge(latest.withColumn("copies", col("in_all")), batch_id)

    def _store_money(self, batch: DataFrame, batch_id: int) -> None:
        incoming = reconcile_revenue(
            _extract_records(batch, "item"), _extract_records(batch, "payment")
        )
        incoming = self.hold(
            "money", incoming.select("order_id", *REVENUE_TOTAL_COLUMNS)
        )
        entries = self.ledger.lookup(incoming, before=batch_id).unionByName(incoming)
        sums = (F.sum(name).alias(name) for name in REVENUE_TOTAL_COLUMNS)
        self.ledger.merge(entries.groupBy("order_id").agg(*sums), batch_id)

    def _store_records(self, batch: DataFrame, batch_id: int) -> None:
        self.records.append(_extract_records(batch, "record"), batch_id)

    def _revise_fact(self, batch: DataFrame, batch_id: int) -> None:
        """Rebuild the fact rows for orders whose ID or customer record appears in the batch."""
        customers = _extract_records(batch, "record").select("customer_id").distinct()
        customer_orders = salted_join(
            self.orders.read(), customers, "customer_id", scatter_by="order_id"
        )
        id_columns = (
            batch[record_type]["order_id"]
            for record_type in ("order", "update", "item", "payment")
        )
        order_ids = batch.select(coalesce(*id_columns).alias("order_id")).union(
            customer_orders.select("order_id")
        )
        affected_orders = self.hold(
            "touched", self.orders.lookup(self.hold("ids", order_ids.distinct()))
        )
        revenue = with_order_revenue(self.ledger.read())
        mart = self.mart.with_lookups(self.records.read(), revenue)
        fact_rows = mart.for_orders(
            self.hold("rows", _expand_order_copies(affected_orders))
        ).fact
        self.tables[FACT].merge(fact_rows, batch_id, deleted=affected_orders)


def _extract_records(batch: DataFrame, record_type: str) -> DataFrame:
    return batch.where(isnotnull(record_type)).select(f"{record_type}.*")


def _expand_order_copies(orders: DataFrame) -> DataFrame:
    """Return one row per updated order and one row per exported copy of every other order."""
    n_rows = when(isnull("update_id"), col("copies")).otherwise(1)
    chunk_start = col("first")
    chunk_size = COPIES_PER_CHUNK
    return (
        orders.withColumn("first", explode(sequence(lit(1), n_rows, lit(chunk_size))))
        .repartition("order_id", "first")
        .withColumn(
            "copy",
            explode(sequence(chunk_start, least(chunk_start + chunk_size - 1, n_rows))),
        )
        .select(*SALE_FIELDS)
    )


def stream_reporting_tables(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Update all five tables from the export streams and return the three summaries, unpivoted."""
    return ReportingStream(spark, data_dir, settings, output_dir).catch_up()
