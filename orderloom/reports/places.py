"""Geographic sales reports, based on each order's address rather than the customer's home location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, grouping, when

from orderloom.columns import CITY, STATE
from orderloom.distributed.joins import salted_join
from orderloom.distributed.ranking import select_top_k
from orderloom.functions.numbers import cast_decimals_to_double, safe_divide
from orderloom.operators.summaries import sales_aggregates, compute_state_coordinates
from orderloom.plans.mart import Mart
from orderloom.settings import DEFAULT_SETTINGS, Settings
from orderloom.sources.staging import stage


def top_states_by_sales(sales: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` states by total sales."""
    states = sales.groupBy(STATE).agg(F.sum("order_revenue").alias("total_sales"))
    top_k = select_top_k(states, k, [desc("total_sales"), STATE])
    return cast_decimals_to_double(top_k.select("position", STATE, "total_sales"))


def top_states(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    k: int = 10,
) -> DataFrame:
    """List the states with the highest sales."""
    return top_states_by_sales(Mart.open(spark, data_dir, settings).sales, k)


def map_points(geocoded_sales: DataFrame) -> DataFrame:
    """Return median coordinates and total sales per state, excluding states without coordinates."""
    sales = geocoded_sales.withColumnRenamed("order_revenue", "total_sales")
    points = compute_state_coordinates(sales, "total_sales")
    return cast_decimals_to_double(
        points.where("avg_lat IS NOT NULL AND avg_lng IS NOT NULL")
    )


def state_sales_map(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return state coordinates and totals for the sales map."""
    return map_points(
        Mart.open(spark, data_dir, settings).stage_sales(located=True).sales
    )


def sales_by_place(sales: DataFrame) -> DataFrame:
    """Aggregate sales by state and by city, with each row's share of its parent total.

    City names are free text and can be heavily skewed toward one state, so state totals are joined
    to the city rows instead of computed with a window function.
    """
    grouped = sales.groupingSets([[STATE, CITY], [STATE]], STATE, CITY)
    level = when(grouping(CITY) == 1, "state").otherwise("city")
    location_totals = stage(grouped.agg(level.alias("level"), *sales_aggregates()))
    is_state = col("level") == "state"
    state_totals = location_totals.where(is_state).select(
        STATE, col("total_sales").alias("state_sales")
    )
    grand_total = state_totals.agg(F.sum("state_sales")).scalar()
    parent_sales = when(is_state, grand_total).otherwise(col("state_sales"))
    return cast_decimals_to_double(
        salted_join(location_totals, state_totals, STATE, scatter_by=CITY).select(
            "level",
            STATE,
            CITY,
            "total_sales",
            "total_orders",
            "unique_customers",
            safe_divide("total_sales", parent_sales).alias("share_of_parent"),
        )
    )


def geo_drilldown(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report sales by state with a drilldown to cities."""
    return sales_by_place(Mart.open(spark, data_dir, settings).sales)
