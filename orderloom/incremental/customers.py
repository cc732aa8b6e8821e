"""Incremental refresh of the customer table from the order change feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct, when

from orderloom.columns import CUSTOMER_UNIQUE_ID, SEGMENT
from orderloom.distributed.joins import HotKeys, salted_join
from orderloom.functions.numbers import cast_decimals_to_double
from orderloom.incremental.updates import (
    VERSION_COLUMNS,
    VERSIONED_ORDER_SCHEMA,
    apply_order_updates,
    get_latest_versions,
    select_sale_fields,
)
from orderloom.operators.customers import (
    CUSTOMER_COLUMNS,
    TOTAL_COLUMNS,
    customer_totals,
    get_home_sort_column,
    filter_identified_sales,
    with_customer_metrics,
)
from orderloom.operators.scoring import with_rfm_scores
from orderloom.plans.mart import Mart
from orderloom.settings import DEFAULT_SETTINGS, Settings
from orderloom.sources.keyed_table import KeyedTable
from orderloom.sources.pinned import pin_settings
from orderloom.sources.schemas import to_ddl
from orderloom.sources.staging import resolve_output_path, release, stage

# Columns tracked in the change report, mapped to their names in the report.
CHANGE_REPORT_COLUMNS = {
    "frequency": "frequency",
    "monetary": "monetary",
    SEGMENT: "segment",
    "is_churned": "is_churned",
}


class IncrementalCustomerTable:
    """Customer table maintained incrementally from the order change feed.

    A state table tracks the latest applied version of each changed order, so updates can be batched
    arbitrarily, arrive out of order or be replayed. A mart with different settings is rejected.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(
            spark, path, to_ddl(CUSTOMER_COLUMNS), [CUSTOMER_UNIQUE_ID]
        )
        self._applied = KeyedTable(
            spark, f"{path}/applied", VERSIONED_ORDER_SCHEMA, ["order_id"]
        )
        self._pin = partial(pin_settings, spark, path)

    def initialize(self, mart: Mart) -> None:
        """Create the customer table from the exported orders if it does not exist."""
        self._pin(mart.settings)
        if self.table.version is None:
            self.table.replace(mart.customers)

    def refresh(self, mart: Mart, updates: DataFrame) -> DataFrame:
        """Apply ``updates`` on top of previously applied updates and return a change report.

        Totals are recomputed only for affected customers. All customers are rescored, because one
        order can shift the snapshot and the quintile cutoffs. If interrupted, retry with the same
        updates.
        """
        self._pin(mart.settings)
        exported_orders = select_sale_fields(mart.exports["shop_orders"], mart.settings)
        incoming_updates = select_sale_fields(updates, mart.settings, *VERSION_COLUMNS)
        latest_updates = stage(
            get_latest_versions(self._applied.read().unionByName(incoming_updates))
        )
        order_versions = stage(
            self._applied.lookup(incoming_updates)
            .unionByName(incoming_updates)
            .distinct()
        )
        affected_customers = stage(_find_affected_buyers(mart, order_versions))
        old_customers = self.table.read()
        unaffected_totals = old_customers.join(
            affected_customers, CUSTOMER_UNIQUE_ID, "left_anti"
        ).select(*TOTAL_COLUMNS)
        totals = stage(
            unaffected_totals.unionByName(
                _compute_current_totals(
                    affected_customers, mart, exported_orders, latest_updates
                )
            )
        )
        orders = apply_order_updates(
            exported_orders, latest_updates, mart.repeated_orders
        )
        new_customers = with_rfm_scores(
            with_customer_metrics(
                totals, mart.for_orders(orders).snapshot, mart.settings
            )
        )

        changes = stage(_find_changed_rows(old_customers, new_customers))
        n_changes = changes.count()
        if 2 * n_changes > totals.count():
            self.table.replace(new_customers)
        elif n_changes:
            upserts = changes.where("new IS NOT NULL").select("new.*")
            self.table.merge(upserts, deleted=changes.where("new IS NULL"))
        self._applied.merge(get_latest_versions(order_versions))
        release(latest_updates, order_versions, affected_customers, totals)
        return _build_change_report(changes)


def _filter_by_keys(
    df: DataFrame, keys: DataFrame, join_key: str, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return the rows of ``df`` whose ``join_key`` value appears in ``keys``."""
    distinct_keys = keys.select(join_key).distinct()
    return salted_join(
        df, distinct_keys, join_key, hot_left=hot_keys, scatter_by=df.columns[0]
    )


def _find_affected_buyers(mart: Mart, order_versions: DataFrame) -> DataFrame:
    """Return the unique customer IDs of the changed orders, in ``order_versions`` or the export."""
    exported_orders = _filter_by_keys(
        mart.exports["shop_orders"], order_versions, "order_id", mart.repeated_orders
    )
    customer_ids = exported_orders.select("customer_id").unionByName(
        order_versions.select("customer_id")
    )
    customer_records = _filter_by_keys(
        mart.exports["shop_customers"], customer_ids, "customer_id"
    )
    return (
        filter_identified_sales(customer_records).select(CUSTOMER_UNIQUE_ID).distinct()
    )


def _compute_current_totals(
    customers: DataFrame,
    mart: Mart,
    exported_orders: DataFrame,
    latest_updates: DataFrame,
) -> DataFrame:
    """Compute totals for ``customers`` from their exported orders with the updates applied."""
    customer_records = _filter_by_keys(
        mart.exports["shop_customers"], customers, CUSTOMER_UNIQUE_ID
    )
    customer_orders = _filter_by_keys(
        exported_orders, customer_records, "customer_id", mart.busy_customers
    )
    sales = mart.for_orders(
        stage(
            apply_order_updates(customer_orders, latest_updates, mart.repeated_orders)
        )
    ).sales
    totals = customer_totals(sales, home_by=get_home_sort_column(sales, mart.settings))
    return totals.join(customers, CUSTOMER_UNIQUE_ID, "left_semi")


def _find_changed_rows(old_customers: DataFrame, new_customers: DataFrame) -> DataFrame:
    """Return customers that differ in any column, with full rows as ``old`` and ``new`` structs."""
    before = old_customers.select(
        CUSTOMER_UNIQUE_ID, struct(*CUSTOMER_COLUMNS).alias("old")
    )
    after = new_customers.select(
        CUSTOMER_UNIQUE_ID, struct(*CUSTOMER_COLUMNS).alias("new")
    )
    return before.join(after, CUSTOMER_UNIQUE_ID, "full").where(
        ~col("old").eqNullSafe(col("new"))
    )


def _build_change_report(changes: DataFrame) -> DataFrame:
    before, after = (
        struct(*(col(side)[name].alias(name) for name in CHANGE_REPORT_COLUMNS))
        for side in ("old", "new")
    )
    change_type = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "deleted")
        .when(before != after, "updated")
    )
    value_columns = [
        col(side)[name].alias(f"{side}_{label}")
        for name, label in CHANGE_REPORT_COLUMNS.items()
        for side in ("old", "new")
    ]
    report = changes.select(
        CUSTOMER_UNIQUE_ID, change_type.alias("change_type"), *value_columns
    )
    return cast_decimals_to_double(report.where("change_type IS NOT NULL"))


def customer_table_refresh(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh the customer table under ``output_dir`` and report changed totals and labels."""
    mart = Mart.open(spark, data_dir, settings)
    path = resolve_output_path(spark, output_dir, "current_customers")
    customers = IncrementalCustomerTable(spark, path)
    customers.initialize(mart)
    return customers.refresh(mart, mart.exports["order_updates"])
