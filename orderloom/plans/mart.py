"""Data mart tables derived from one set of raw exports."""

import logging
from collections import ChainMap
from collections.abc import Mapping
from datetime import datetime
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, desc, lit

from orderloom.columns import (
    CITY,
    MONTH,
    CUSTOMER_UNIQUE_ID,
    PURCHASED_AT,
    SOURCE_POSITION,
    STATE,
)
from orderloom.distributed.joins import (
    HotKeys,
    find_hot_keys,
    find_hot_keys_by_column,
    prefilter_lookup,
)
from orderloom.functions.dates import timestamp_ntz_literal
from orderloom.operators.cohorts import COHORT_COLUMNS, cohort_table
from orderloom.operators.customers import (
    CUSTOMER_COLUMNS,
    customer_totals,
    get_home_sort_column,
    filter_identified_sales,
    with_customer_metrics,
)
from orderloom.operators.fact import FACT_COLUMNS, with_customers, with_revenue
from orderloom.operators.locations import (
    address_points,
    geocode_customers,
    compute_median_coordinates,
)
from orderloom.operators.orders import (
    OrderProfile,
    with_order_attributes,
    parse_orders,
    profile_orders,
)
from orderloom.operators.revenue import reconcile_revenue
from orderloom.operators.scoring import with_rfm_scores
from orderloom.operators.summaries import (
    KPI_COLUMNS,
    KPI_METRICS,
    STATE_COLUMNS,
    build_kpi_table,
    geocoded_sales_by_state,
    with_state_churn,
)
from orderloom.settings import DEFAULT_SETTINGS, SOURCE_ORDER, Settings
from orderloom.sources.exports import ExportFolder
from orderloom.sources.staging import release, stage

log = logging.getLogger(__name__)

REPORTING_TABLES = {
    "fact_orders": FACT_COLUMNS,
    "dim_customers_rfm": CUSTOMER_COLUMNS,
    "cohort_table": COHORT_COLUMNS,
    "geo_sales": STATE_COLUMNS,
    "kpi_summary": KPI_COLUMNS,
}
# Small tables whose size is bounded by the date range or the number of states.
SUMMARY_TABLES = ("cohort_table", "geo_sales", "kpi_summary")
_DATE_PARTS = (MONTH, "order_year", "order_month")
_SALE_COLUMNS = (
    "order_id",
    CUSTOMER_UNIQUE_ID,
    PURCHASED_AT,
    *_DATE_PARTS,
    "order_revenue",
    STATE,
    CITY,
)


def publishing_order(name: str) -> list[Column]:
    """Return the sort columns that put one of the ``SUMMARY_TABLES`` in display order."""
    match name:
        case "cohort_table":
            return [col("cohort_month"), col("cohort_index")]
        case "geo_sales":
            return [desc("total_sales"), col(STATE)]
        case "kpi_summary":
            return [array_position(lit(list(KPI_METRICS)), col("metric"))]
    raise KeyError(name)


def get_partition_columns(name: str) -> tuple[str, ...]:
    """Return the Parquet partition columns: month for the fact table, none for the others."""
    return (MONTH,) if name == "fact_orders" else ()


def _stage_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Stage the given order columns, plus the source position column if present."""
    return stage(df.select(*columns, *{SOURCE_POSITION}.intersection(df.columns)))


class Mart:
    """Builds each table lazily, reading only the exports it depends on.

    Orders are available at three levels of enrichment, so a job runs only the joins it needs:

    - ``purchases``: valid orders with customer and location
    - ``sales``: the same rows with revenue
    - ``fact``: all orders, valid or not, with revenue and coordinates

    These are lazy plans, recomputed on every use. A job that reads them more than once should
    call :meth:`stage_sales` or :meth:`stage_fact` first.

    Args:
        exports: The raw tables by name: an ``ExportFolder`` or any mapping of DataFrames.
    """

    def __init__(
        self, exports: Mapping[str, DataFrame], settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        self.exports = exports
        self.settings = settings
        self._stored_fact: DataFrame | None = None
        self._stored_sales: DataFrame | None = None
        self._stored_totals: DataFrame | None = None

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
    ) -> Self:
        """Create a mart from a directory of Parquet or CSV exports."""
        return cls(
            ExportFolder(spark, data_dir, multiline_csv=settings.multiline_csv),
            settings,
        )

    @classmethod
    def from_fact(cls, fact: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> Self:
        """Create a mart from a stored fact table, so reports and what-if analyses skip the joins.

        Order validity is re-evaluated using ``settings``. The fact table has no delivery
        timestamps or order items.
        """
        mart = cls({"shop_orders": fact}, settings)
        mart._store_fact(with_order_attributes(fact, settings))
        mart.purchases = mart.sales
        return mart

    def stage_sales(self, located: bool = False) -> Self:
        """Materialize sales for reuse, keeping the order, customer, time, revenue and location columns.

        If ``located`` is true, also include ``lat`` and ``lng``.
        """
        staged_sales = self._stored_sales
        if located and (staged_sales is None or "lat" not in staged_sales.columns):
            sales = self._with_lookups(self.valid_orders, self._located_records())
            self._stored_sales = _stage_columns(sales, *_SALE_COLUMNS, "lat", "lng")
        elif staged_sales is None:
            self._stored_sales = _stage_columns(self.sales, *_SALE_COLUMNS)
        return self

    def stage_fact(self) -> Self:
        """Materialize the fact table for reuse by both :attr:`fact` and :attr:`sales`."""
        if self._stored_fact is None:
            enriched_orders = self._with_lookups(self.orders, self._located_records())
            self._store_fact(_stage_columns(enriched_orders, *FACT_COLUMNS))
        return self

    def stage_buyers(self) -> Self:
        """Materialize per-customer sales totals for reuse by the customer tables."""
        if self._stored_totals is None:
            self._stored_totals = stage(self._totals())
        return self

    def stage_revenue(self) -> Self:
        """Materialize reconciled revenue for reuse across :meth:`for_orders` calls."""
        self.revenue = stage(self.revenue)
        return self

    def for_orders(self, raw_orders: DataFrame) -> "Mart":
        """Create a mart for other orders, such as a micro-batch, using this mart's lookup tables."""
        return _OrderBatch(self, raw_orders)

    def with_lookups(self, records: DataFrame, revenue: DataFrame) -> "Mart":
        """Create a mart for :meth:`for_orders` with new customers and revenue, reusing the centroids."""
        mart = Mart({"shop_customers": records}, self.settings)
        mart.revenue, mart.centroids = revenue, self.centroids
        return mart

    def release(self) -> None:
        """Release the staged tables. The mart must not be used afterwards."""
        release(
            *(value for value in vars(self).values() if isinstance(value, DataFrame))
        )

    @cached_property
    def profile(self) -> OrderProfile:
        """Row counts and sales date range of the orders export."""
        return profile_orders(self.exports["shop_orders"], self.settings)

    @cached_property
    def snapshot_time(self) -> datetime | None:
        """The as-of timestamp for recency; ``None`` if none is configured and there are no sales."""
        as_of = self.settings.snapshot or self.profile.latest_sale
        log.info("Snapshot: %s", as_of)
        return as_of

    @property
    def snapshot(self) -> Column:
        """:attr:`snapshot_time` as a literal column."""
        return timestamp_ntz_literal(self.snapshot_time)

    @cached_property
    def orders(self) -> DataFrame:
        """Orders that have a purchase time, with parsed timestamps, the valid-sale flag and date parts."""
        return with_order_attributes(
            parse_orders(self._rows("shop_orders"), self.settings), self.settings
        )

    @cached_property
    def valid_orders(self) -> DataFrame:
        """Orders whose status counts as a sale."""
        return self.orders.where(
            col("order_status").isin(*self.settings.valid_statuses)
        )

    @cached_property
    def revenue(self) -> DataFrame:
        """Reconciled revenue, with one row per order ID."""
        return reconcile_revenue(
            self.exports["order_items"], self.exports["order_payments"]
        )

    @cached_property
    def centroids(self) -> DataFrame:
        """Median coordinates per zip prefix, staged so that join planning uses the actual table size."""
        return stage(
            compute_median_coordinates(
                address_points(self.exports["geolocation"], self.settings)
            )
        )

    @cached_property
    def purchases(self) -> DataFrame:
        """Valid orders with all timestamps, customer and location."""
        return self._with_customers(self.valid_orders, self._rows("shop_customers"))

    @property
    def sales(self) -> DataFrame:
        """Valid orders with customer, location and revenue."""
        if self._stored_sales is None:
            return self._with_lookups(self.valid_orders, self._rows("shop_customers"))
        return self._stored_sales

    @property
    def fact(self) -> DataFrame:
        """The order fact table."""
        if self._stored_fact is not None:
            return self._stored_fact.drop(SOURCE_POSITION)
        return self._with_lookups(self.orders, self._located_records()).select(
            *FACT_COLUMNS
        )

    @property
    def customer_values(self) -> DataFrame:
        """Per-customer metrics, churn flag and lifetime values, none of which require ranking."""
        return filter_identified_sales(self._valued_totals())

    @cached_property
    def customers(self) -> DataFrame:
        """The full customer table, with RFM scores and segments. It is cheap to read repeatedly."""
        return with_rfm_scores(self.stage_buyers().customer_values).select(
            *CUSTOMER_COLUMNS
        )

    @cached_property
    def segments(self) -> DataFrame:
        """The customer table without the home location, which makes it much cheaper to build."""
        if self._stored_totals is not None:
            return self.customers.drop(STATE, CITY)
        totals = stage(customer_totals(filter_identified_sales(self.sales), home=()))
        return with_rfm_scores(
            with_customer_metrics(totals, self.snapshot, self.settings)
        )

    @property
    def cohorts(self) -> DataFrame:
        """The monthly cohort table."""
        return cohort_table(
            self.purchases if self._stored_sales is None else self._stored_sales
        )

    @cached_property
    def states(self) -> DataFrame:
        """Sales and churn metrics by state."""
        states = geocoded_sales_by_state(self.stage_sales(located=True).sales)
        return with_state_churn(states, self.customer_values)

    @cached_property
    def kpis(self) -> DataFrame:
        """The KPI summary table."""
        orders = self.valid_orders if self._stored_sales is None else self._stored_sales
        return build_kpi_table(orders, self._valued_totals(), self.settings)

    def table(self, name: str) -> DataFrame:
        """Return one of the ``REPORTING_TABLES`` by name."""
        match name:
            case "fact_orders":
                return self.fact
            case "dim_customers_rfm":
                return self.customers
            case "cohort_table":
                return self.cohorts
            case "geo_sales":
                return self.states
            case "kpi_summary":
                return self.kpis
        raise KeyError(name)

    @cached_property
    def repeated_customers(self) -> HotKeys:
        """Hot ``customer_id`` keys in the customers export (IDs with many records)."""
        return find_hot_keys(self.exports["shop_customers"], "customer_id")

    @property
    def busy_customers(self) -> HotKeys:
        """Hot ``customer_id`` keys in the orders export (IDs with many orders)."""
        return self._hot_in_orders["customer_id"]

    @property
    def repeated_orders(self) -> HotKeys:
        """Hot ``order_id`` keys in the orders export (IDs with many duplicates)."""
        return self._hot_in_orders["order_id"]

    @cached_property
    def _hot_in_orders(self) -> Mapping[str, HotKeys]:
        join_keys = ["customer_id", "order_id"]
        return find_hot_keys_by_column(
            self.exports["shop_orders"], join_keys, lambda: self.profile.n_rows
        )

    def _rows(self, name: str) -> DataFrame:
        """Return an export, with source row positions if the home rule requires them."""
        if self.settings.home_rule == SOURCE_ORDER and isinstance(
            self.exports, ExportFolder
        ):
            return self.exports.numbered(name)
        return self.exports[name]

    def _located_records(self) -> DataFrame:
        return geocode_customers(
            self._rows("shop_customers"), self.centroids, self.settings
        )

    def _totals(self) -> DataFrame:
        sales = self.sales
        return customer_totals(
            sales, home_by=get_home_sort_column(sales, self.settings)
        )

    def _store_fact(self, fact: DataFrame) -> None:
        self._stored_fact, self._stored_sales = fact, fact.where("is_valid_sale")

    def _valued_totals(self) -> DataFrame:
        totals = self._totals() if self._stored_totals is None else self._stored_totals
        return with_customer_metrics(totals, self.snapshot, self.settings)

    def _with_customers(self, orders: DataFrame, customers: DataFrame) -> DataFrame:
        return with_customers(
            orders,
            customers,
            self.settings,
            busy_customers=self.busy_customers,
            repeated_customers=self.repeated_customers,
        )

    def _with_revenue(self, orders: DataFrame) -> DataFrame:
        return with_revenue(orders, self.revenue, repeated_orders=self.repeated_orders)

    def _with_lookups(self, orders: DataFrame, customers: DataFrame) -> DataFrame:
        """Join customers and revenue to the orders.

        Revenue is joined last, so rows stay partitioned by order ID and counting orders needs no
        extra shuffle. If any customer ID is heavily duplicated, revenue is joined first instead,
        because the fan-out would turn that customer's orders into hot keys in the revenue join.
        """
        if self.repeated_customers:
            return self._with_customers(self._with_revenue(orders), customers)
        return self._with_revenue(self._with_customers(orders, customers))


class _OrderBatch(Mart):
    """A mart for a batch of orders, with the full mart's lookups prefiltered to the batch's join keys."""

    def __init__(self, full_mart: Mart, raw_orders: DataFrame) -> None:
        customers = prefilter_lookup(
            full_mart.exports["shop_customers"], raw_orders, "customer_id"
        )
        batch_exports = {"shop_orders": raw_orders, "shop_customers": customers}
        super().__init__(ChainMap(batch_exports, full_mart.exports), full_mart.settings)
        self._whole = full_mart

    @cached_property
    def revenue(self) -> DataFrame:
        return prefilter_lookup(
            self._whole.revenue, self.exports["shop_orders"], "order_id"
        )

    @cached_property
    def centroids(self) -> DataFrame:
        return self._whole.centroids

    @cached_property
    def repeated_customers(self) -> HotKeys:
        return self._whole.repeated_customers
