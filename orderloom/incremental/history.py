"""Type 2 slowly changing dimension (SCD) for each customer's segment and churn flag."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
)

from orderloom.columns import CUSTOMER_UNIQUE_ID, PURCHASED_AT, SEGMENT
from orderloom.functions.dates import (
    month_end,
    month_label,
    month_number,
    timestamp_ntz_literal,
)
from orderloom.operators.customers import filter_identified_sales, with_recency
from orderloom.operators.scoring import apply_quintile_cutoffs, compute_quintile_cutoffs
from orderloom.plans.mart import Mart
from orderloom.settings import DEFAULT_SETTINGS, Settings
from orderloom.sources.keyed_table import KeyedTable
from orderloom.sources.pinned import pin_settings
from orderloom.sources.schemas import to_ddl
from orderloom.sources.staging import resolve_output_path, release, stage

HISTORY_COLUMNS = {
    CUSTOMER_UNIQUE_ID: "string",
    "from_month": "string",
    "to_month": "string",
    SEGMENT: "string",
    "is_churned": "boolean",
}
_KEY = [CUSTOMER_UNIQUE_ID, "from_month"]
# Load metadata per month: the as-of timestamp of its scores, and a count and checksum of its sales.
_LOAD_COLUMNS = {
    "month": "int",
    "moment": "timestamp_ntz",
    "n_sales": "bigint",
    "checksum": "decimal(38,0)",
}


class SegmentHistory:
    """SCD Type 2 table with one row per customer and interval of unchanged segment and churn flag.

    Customers are scored as of each month end, or as of the snapshot for the last month. The current
    interval has a null ``to_month``. A load metadata table tracks the sales used to score each
    month, so a load can find the earliest month affected by late-arriving or changed orders.
    Settings that differ from those of the initial load are rejected.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, to_ddl(HISTORY_COLUMNS), _KEY)
        self._loads = KeyedTable(
            spark, f"{path}/loads", to_ddl(_LOAD_COLUMNS), ["month"]
        )
        self._pin = partial(pin_settings, spark, path, ignore=["snapshot"])

    @property
    def loaded_until(self) -> datetime | None:
        """The snapshot timestamp of the latest load."""
        return self._loads.read().agg(F.max("moment")).first()[0]

    def extend(
        self, sales: DataFrame, until: datetime, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        """Run :meth:`load` without dropping months already loaded beyond ``until``."""
        self.load(sales, max(until, self.loaded_until or until), settings)

    def load(
        self,
        sales: DataFrame,
        until: datetime | None,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        """Update the table to match a full backfill of the staged ``sales`` up to ``until``.

        Rescores from the earliest month whose sales or as-of timestamp changed since the last load,
        closing expired intervals and opening new ones. Nothing is written if no month changed.
        """
        self._pin(settings)
        new_metadata = stage(
            _build_monthly_load_records(sales, timestamp_ntz_literal(until))
        )
        stored_metadata = self._loads.read()
        if self.table.version is None or self.table.version != self._loads.version:
            # Backfill on the initial load, or after a failure between the table and metadata writes.
            unbounded_start = lit(None).cast("int")
            monthly_segments = compute_monthly_segments(
                sales, unbounded_start, timestamp_ntz_literal(until), settings
            )
            self.table.replace(_collapse_unchanged_months(monthly_segments))
        else:
            changed_months = new_metadata.subtract(stored_metadata).unionByName(
                stored_metadata.subtract(new_metadata)
            )
            (first_month,) = changed_months.agg(F.min("month")).first()
            if first_month is None:
                return
            self._score_from(
                lit(first_month), sales, timestamp_ntz_literal(until), settings
            )
        self._loads.replace(new_metadata, self.table.version)

    def _score_from(
        self,
        first_month: Column,
        sales: DataFrame,
        snapshot: Column,
        settings: Settings,
    ) -> None:
        first_month = least(first_month, month_number(snapshot))
        monthly_segments = compute_monthly_segments(
            sales, first_month, snapshot, settings
        )
        is_affected = coalesce(month_number("to_month") + 1 >= first_month, lit(True))
        stored_intervals = stage(self.table.read().where(is_affected))
        stored_segments = stored_intervals.withColumn(
            "month", month_number("from_month")
        ).select(monthly_segments.columns)
        new_intervals = stage(
            _collapse_unchanged_months(
                stored_segments.where(col("month") < first_month).unionByName(
                    monthly_segments
                )
            )
        )
        self.table.merge(
            new_intervals.subtract(stored_intervals),
            deleted=stored_intervals.join(new_intervals, _KEY, "left_anti"),
        )
        release(stored_intervals, new_intervals)


def _build_monthly_load_records(sales: DataFrame, snapshot: Column) -> DataFrame:
    """Build load metadata (``_LOAD_COLUMNS``) for each month from the first sale to the snapshot."""
    row_hash = xxhash64(
        "order_id",
        CUSTOMER_UNIQUE_ID,
        PURCHASED_AT,
        col("order_revenue").cast("string"),
    )
    monthly_stats = (
        filter_identified_sales(sales)
        .where(col(PURCHASED_AT) <= snapshot)
        .groupBy(month_number(PURCHASED_AT).alias("month"))
        .agg(
            count("*").alias("n_sales"),
            F.sum(row_hash.cast("decimal(28,0)")).alias("checksum"),
        )
    )
    calendar = monthly_stats.agg(
        sequence(F.min("month"), month_number(snapshot)).alias("months")
    )
    return (
        calendar.select(explode("months").alias("month"))
        .join(monthly_stats, "month", "left")
        .withColumn("moment", least(month_end("month"), snapshot))
        .select(*_LOAD_COLUMNS)
    )


def compute_monthly_segments(
    sales: DataFrame,
    first_month: Column,
    snapshot: Column,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute each customer's segment and churn flag per ``month`` number through the snapshot.

    Months start at ``first_month``, or at the customer's first sale if that is later or
    ``first_month`` is null. Sales are scanned once, and the quintile cutoffs for all months are
    computed together.
    """
    month = greatest(month_number(PURCHASED_AT), first_month).alias("month")
    monthly_totals = (
        filter_identified_sales(sales)
        .where(col(PURCHASED_AT) <= snapshot)
        .groupBy(CUSTOMER_UNIQUE_ID, month)
        .agg(
            F.max(PURCHASED_AT).alias("last_purchase_date"),
            count_distinct("order_id").alias("frequency"),
            F.sum("order_revenue").alias("monetary"),
        )
    )
    customer_window = Window.partitionBy(CUSTOMER_UNIQUE_ID).orderBy("month")
    running_totals = monthly_totals.withColumns(
        {
            "frequency": F.sum("frequency").over(customer_window),
            "monetary": F.sum("monetary").over(customer_window),
            "holds_until": coalesce(
                lead("month").over(customer_window) - 1, month_number(snapshot)
            ),
        }
    )
    customer_months = stage(running_totals).withColumn(
        "month", explode(sequence("month", "holds_until"))
    )
    metrics = with_recency(
        customer_months, least(month_end("month"), snapshot), settings
    )
    # Small enough to broadcast: only twelve cutoffs per month.
    cutoffs = broadcast(compute_quintile_cutoffs(metrics, "month"))
    scored = apply_quintile_cutoffs(metrics.join(cutoffs, "month"), col("cuts"))
    return scored.select(CUSTOMER_UNIQUE_ID, "month", SEGMENT, "is_churned")


def _collapse_unchanged_months(monthly_segments: DataFrame) -> DataFrame:
    """Collapse a customer's consecutive months with the same segment and churn flag into intervals."""
    customer_window = Window.partitionBy(CUSTOMER_UNIQUE_ID).orderBy("month")
    state = struct(SEGMENT, "is_churned")
    has_changed = ~state.eqNullSafe(lag(state).over(customer_window))
    return (
        monthly_segments.withColumn("opens_run", has_changed)
        .where("opens_run")
        .select(
            CUSTOMER_UNIQUE_ID,
            month_label("month").alias("from_month"),
            month_label(lead("month").over(customer_window) - 1).alias("to_month"),
            SEGMENT,
            "is_churned",
        )
    )


def customer_segment_history(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Update the segment history under ``output_dir`` from the exports and return its rows."""
    mart = Mart.open(spark, data_dir, settings).stage_sales()
    history = SegmentHistory(
        spark, resolve_output_path(spark, output_dir, "segment_history")
    )
    load = history.extend if settings.snapshot else history.load
    load(mart.sales, mart.snapshot_time, settings)
    return history.table.read()
