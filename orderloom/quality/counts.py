"""Row count reconciliation for a pipeline run."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, when

from orderloom.columns import MONTH, PURCHASED_AT
from orderloom.functions.numbers import sum_or_zero
from orderloom.functions.parsing import parse_time
from orderloom.plans.mart import Mart
from orderloom.quality.keys import count_rows_by_key
from orderloom.settings import DEFAULT_SETTINGS, Settings
from orderloom.sources.schemas import OPTIONAL_EXPORTS, REQUIRED_EXPORTS


def audit_row_counts(mart: Mart) -> DataFrame:
    """Count the rows loaded, dropped, added by customer join fan-out, and built.

    Each count is computed independently, so the order counts can be reconciled against the fact
    table: ``loaded - dropped + multiplied == built``. A missing optional export has a count of 0.
    """
    exports = mart.exports
    input_tables = {name: exports[name] for name in REQUIRED_EXPORTS}
    empty_df = input_tables["shop_orders"].limit(0)
    input_tables |= {
        name: exports[name] if name in exports else empty_df
        for name in OPTIONAL_EXPORTS
    }
    purchased_at = parse_time(PURCHASED_AT, mart.settings.time_formats)
    undated_orders = exports["shop_orders"].where(purchased_at.isNull())
    join_inputs = {"orders": mart.orders, "records": exports["shop_customers"]}
    duplicate_key_counts = count_rows_by_key(
        join_inputs, dict.fromkeys(join_inputs, "customer_id")
    ).where("records > 1")
    n_fanout_rows = sum_or_zero(col("orders") * (col("records") - 1))
    output_tables = {
        "fact_orders": mart.stage_fact().fact,
        "dim_customers_rfm": mart.customer_values,
        "cohort_table": mart.cohorts,
        "geo_sales": mart.states,
        "kpi_summary": mart.kpis,
    }
    audit_rows = [
        *(
            _build_audit_row("loaded", name, table, count("*"))
            for name, table in input_tables.items()
        ),
        _build_audit_row("dropped", "shop_orders", undated_orders, count("*")),
        _build_audit_row(
            "multiplied", "shop_orders", duplicate_key_counts, n_fanout_rows
        ),
        *(
            _build_audit_row("built", name, table, count("*"))
            for name, table in output_tables.items()
        ),
    ]
    return reduce(DataFrame.unionByName, audit_rows)


def _build_audit_row(
    stage: str, table_name: str, df: DataFrame, count_expr: Column
) -> DataFrame:
    return df.agg(
        lit(stage).alias("stage"),
        lit(table_name).alias("table_name"),
        count_expr.alias("n_rows"),
    )


def audit_months(fact: DataFrame) -> DataFrame:
    """Summarize a stored fact table by month: rows, sales, geocoded rows and purchase time range."""
    is_sale = col("is_valid_sale")
    return fact.groupBy(MONTH).agg(
        count("*").alias("n_rows"),
        count_if(is_sale).alias("n_sales"),
        sum_or_zero(when(is_sale, col("order_revenue")))
        .cast("double")
        .alias("total_sales"),
        count_if(isnotnull("lat") & isnotnull("lng")).alias("n_located"),
        F.min(PURCHASED_AT).alias("first_purchase"),
        F.max(PURCHASED_AT).alias("last_purchase"),
    )


def row_count_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the row count audit on the exports in ``data_dir``."""
    return audit_row_counts(Mart.open(spark, data_dir, settings))
