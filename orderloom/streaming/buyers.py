"""Streaming jobs keyed by customer. Each micro-batch rewrites only the affected customers.

Sales with no identified customer can determine the snapshot date, so the totals and session tables
store them under a null key and exclude them from the result.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    count_distinct,
    count_if,
    floor,
    lit,
    when,
)

from orderloom.columns import CUSTOMER_UNIQUE_ID, PURCHASED_AT, STATE
from orderloom.functions.dates import day_number, add_days, timestamp_ntz_literal
from orderloom.functions.numbers import TOTAL_TYPE, cast_decimals_to_double, sum_or_zero
from orderloom.operators.cohorts import (
    COHORT_COLUMNS,
    collect_active_months,
    count_cohort_customers,
    with_retention,
)
from orderloom.operators.customers import (
    earliest_sale,
    get_home_sort_column,
    filter_identified_sales,
    with_recency,
)
from orderloom.settings import DEFAULT_SETTINGS, Settings
from orderloom.sources.keyed_table import KeyedTable
from orderloom.sources.schemas import to_ddl
from orderloom.streaming.job import (
    BUYER_LOOKUPS,
    SALE_LOOKUPS,
    StreamJob,
    deduplicate_stream,
)


def _resolve_snapshot(
    df: DataFrame, timestamp_column: str, settings: Settings
) -> Column:
    return timestamp_ntz_literal(
        settings.snapshot or df.agg(F.max(timestamp_column)).first()[0]
    )


class CustomerTotalsStream(StreamJob):
    """Maintains customer totals. Recency and churn are derived on read, so they never go stale."""

    name = "live_customer_totals"
    lookups = SALE_LOOKUPS

    @cached_property
    def buyers(self) -> KeyedTable:
        """The running totals per customer."""
        schema = f"""{CUSTOMER_UNIQUE_ID} string,
            first_sale struct<{PURCHASED_AT}: timestamp_ntz, order_id: string, {STATE}: string>,
            last_purchase_date timestamp_ntz, frequency bigint, monetary {TOTAL_TYPE}"""
        return self.table("buyers", schema, [CUSTOMER_UNIQUE_ID])

    def source(self) -> DataFrame:
        """Union all valid order rows (for revenue) with deduplicated rows (for order counts)."""
        orders = self.follow_valid_orders()
        distinct_orders = deduplicate_stream(orders).withColumn("is_count", lit(True))
        return orders.withColumn("is_count", lit(False)).unionByName(distinct_orders)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        sales = self.mart.for_orders(batch_df).sales
        is_count = col("is_count")
        batch_totals = self.hold(
            "added",
            sales.groupBy(CUSTOMER_UNIQUE_ID).agg(
                earliest_sale(
                    STATE, by=get_home_sort_column(sales, self.settings)
                ).alias("first_sale"),
                F.max(PURCHASED_AT).alias("last_purchase_date"),
                count_distinct(when(is_count, col("order_id"))).alias("frequency"),
                sum_or_zero(when(~is_count, col("order_revenue"))).alias("monetary"),
            ),
        )
        totals = (
            self.buyers.lookup(batch_totals, before=batch_id)
            .unionByName(batch_totals)
            .groupBy(CUSTOMER_UNIQUE_ID)
            .agg(
                F.min("first_sale").alias("first_sale"),
                F.max("last_purchase_date").alias("last_purchase_date"),
                F.sum("frequency").alias("frequency"),
                F.sum("monetary").alias("monetary"),
            )
        )
        self.buyers.merge(totals, batch_id)

    def result(self) -> DataFrame:
        totals = self.buyers.read()
        snapshot = _resolve_snapshot(totals, "last_purchase_date", self.settings)
        customers = filter_identified_sales(totals).select(
            CUSTOMER_UNIQUE_ID,
            col("first_sale")[PURCHASED_AT].alias("first_purchase_date"),
            "last_purchase_date",
            "frequency",
            "monetary",
            col("first_sale")[STATE].alias(STATE),
        )
        return cast_decimals_to_double(with_recency(customers, snapshot, self.settings))


def stream_customer_totals(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute each customer's running totals, recency and churn flag from a stream of orders."""
    return CustomerTotalsStream(spark, data_dir, settings, output_dir).catch_up()


def merge_activity_sessions(
    intervals: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Merge each customer's purchase intervals that are separated by less than the churn threshold.

    Intervals that start in the same ``days_to_churn``-day bucket always belong to one session.
    Pre-aggregating them leaves few rows per customer for the window, regardless of order count.
    """
    session_aggs = [
        F.min("spell_start").alias("spell_start"),
        F.max("spell_end").alias("spell_end"),
        F.sum("n_orders").alias("n_orders"),
    ]
    time_bucket = floor(day_number("spell_start") / settings.days_to_churn).alias(
        "block"
    )
    customer_window = Window.partitionBy(CUSTOMER_UNIQUE_ID).orderBy("block")
    previous_end = F.max("spell_end").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    follows_churn = col("spell_start") >= add_days(previous_end, settings.days_to_churn)
    return (
        intervals.groupBy(CUSTOMER_UNIQUE_ID, time_bucket)
        .agg(*session_aggs)
        .withColumn("follows_churn", follows_churn)
        .withColumn("spell", count_if("follows_churn").over(customer_window))
        .groupBy(CUSTOMER_UNIQUE_ID, "spell")
        .agg(*session_aggs)
        .drop("spell")
    )


class ActivitySpellStream(StreamJob):
    """Maintains customer activity sessions, including open ones. A late sale can merge two.

    Spark's session windows emit a session only once a watermark has closed it, which would hide
    open sessions and drop late-arriving sales.
    """

    name = "live_activity_spells"
    lookups = BUYER_LOOKUPS

    @cached_property
    def spells(self) -> KeyedTable:
        """All activity sessions, keyed by customer."""
        time_ddl = "spell_start timestamp_ntz, spell_end timestamp_ntz"
        return self.table(
            "spells",
            f"{CUSTOMER_UNIQUE_ID} string, {time_ddl}, n_orders bigint",
            [CUSTOMER_UNIQUE_ID],
        )

    def source(self) -> DataFrame:
        return deduplicate_stream(self.follow_valid_orders())

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        purchases = self.mart.for_orders(batch_df).purchases
        daily_activity = purchases.groupBy(
            CUSTOMER_UNIQUE_ID, day_number(PURCHASED_AT).alias("day")
        ).agg(
            F.min(PURCHASED_AT).alias("spell_start"),
            F.max(PURCHASED_AT).alias("spell_end"),
            count_distinct("order_id").alias("n_orders"),
        )
        batch_intervals = self.hold("added", daily_activity.drop("day"))
        intervals = self.spells.lookup(batch_intervals, before=batch_id).unionByName(
            batch_intervals
        )
        self.spells.merge(merge_activity_sessions(intervals, self.settings), batch_id)

    def result(self) -> DataFrame:
        sessions = self.spells.read()
        churns_at = add_days("spell_end", self.settings.days_to_churn)
        has_churned = churns_at <= _resolve_snapshot(
            sessions, "spell_end", self.settings
        )
        return filter_identified_sales(sessions).withColumn(
            "churned_at", when(has_churned, churns_at)
        )


def stream_activity_spells(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute each customer's activity sessions and churn timestamps from a stream of orders."""
    return ActivitySpellStream(spark, data_dir, settings, output_dir).catch_up()


class CohortStream(StreamJob):
    """Maintains cohort counts by retracting and re-adding each changed customer's contribution.

    This also reassigns a customer whose late-arriving order predates their known first purchase.
    """

    name = "live_cohort_table"
    lookups = BUYER_LOOKUPS

    @cached_property
    def buyers(self) -> KeyedTable:
        """The months in which each customer made a purchase."""
        return self.table(
            "buyers",
            f"{CUSTOMER_UNIQUE_ID} string, months array<int>",
            [CUSTOMER_UNIQUE_ID],
        )

    @cached_property
    def cohorts(self) -> KeyedTable:
        """The cohort table."""
        return self.table(
            "cohorts", to_ddl(COHORT_COLUMNS), ["cohort_month", "cohort_index"]
        )

    def source(self) -> DataFrame:
        return self.follow_valid_orders()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        purchases = self.mart.for_orders(batch_df).purchases
        batch_months = self.hold("added", collect_active_months(purchases))
        previous_months = self.buyers.lookup(
            batch_months, before=batch_id
        ).withColumnRenamed("months", "known")
        changed_customers = self.hold(
            "changed",
            batch_months.join(previous_months, CUSTOMER_UNIQUE_ID, "left")
            .withColumn("months", coalesce(array_union("known", "months"), "months"))
            .where(~col("months").eqNullSafe(col("known"))),
        )
        additions = count_cohort_customers(changed_customers)
        retractions = count_cohort_customers(
            changed_customers.select(col("known").alias("months"))
        )
        cohort_counts = (
            self.cohorts.read(before=batch_id)
            .select(additions.columns)
            .unionByName(additions)
            .unionByName(retractions.withColumn("n_customers", -col("n_customers")))
            .groupBy("cohort_month", "cohort_index")
            .agg(F.sum("n_customers").alias("n_customers"))
        )
        self.buyers.merge(changed_customers, batch_id)
        self.cohorts.replace(
            with_retention(cohort_counts.where("n_customers > 0")), batch_id
        )

    def result(self) -> DataFrame:
        return self.cohorts.read()


def stream_cohort_retention(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute monthly cohort retention from a stream of orders."""
    return CohortStream(spark, data_dir, settings, output_dir).catch_up()
