"""Daily sales forecast per state, backtested on the latest complete days."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_from_unix_date,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    sort_array,
    when,
)

from orderloom.columns import STATE
from orderloom.distributed.sizing import collect_as_literal
from orderloom.functions.dates import day_number
from orderloom.functions.numbers import (
    TOTAL_TYPE,
    cast_decimals_to_double,
    safe_divide,
    sum_or_zero,
)
from orderloom.plans.mart import Mart
from orderloom.reports.sales import daily_totals
from orderloom.settings import DEFAULT_SETTINGS, Settings
from orderloom.sources.staging import stage

log = logging.getLogger(__name__)

DAYS_PER_WEEK = 7
LEVEL_WEEKS = 5
SEASONALITY_WEEKS = 26
# Recent order count at which a state's recent median and long-term mean get equal weight.
PRIOR_ORDERS = 5
# Weekly decay factor for the exponentially weighted long-term mean.
WEEKLY_DECAY = 0.95


def forecast_days(daily_sales: DataFrame, first_day: Column, horizon: int) -> DataFrame:
    """Forecast ``horizon`` days from the day number ``first_day``, using only earlier data.

    A state's level is the median of its recent weekly totals, which is robust to promotions and
    outlier orders. The fewer orders those weeks had, the more the level shrinks toward an
    exponentially weighted mean of all weeks, so intermittent demand does not yield a zero forecast.
    Weekday seasonality is pooled across states, since small states have too few orders to estimate
    their own. ``naive_sales`` is a seasonal naive baseline that repeats the state's last week.
    """
    offset = col("day") - first_day
    history = daily_sales.where(offset < 0).withColumns(
        {
            "weeks_ago": -floor(offset / DAYS_PER_WEEK),
            "weekday": pmod(offset, lit(DAYS_PER_WEEK)),
        }
    )

    def sum_sales_if(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("total_sales")))

    weeks_ago = col("weeks_ago")
    weekday = col("weekday")
    weekly_totals = array(
        *(sum_sales_if(weeks_ago == lag) for lag in range(1, LEVEL_WEEKS + 1))
    )
    last_week = array(
        *(
            sum_sales_if((weeks_ago == 1) & (weekday == day))
            for day in range(DAYS_PER_WEEK)
        )
    )
    median = sort_array(weekly_totals)[LEVEL_WEEKS // 2].cast("double")
    history_weeks = greatest(F.max(weeks_ago), lit(LEVEL_WEEKS))
    # Round to cents so the sum is exact and independent of row order.
    weighted_sales = sum_or_zero(
        (col("total_sales") * F.pow(WEEKLY_DECAY, weeks_ago - 1)).cast(TOTAL_TYPE)
    )
    long_term_mean = safe_divide(
        weighted_sales, (1 - F.pow(WEEKLY_DECAY, history_weeks)) / (1 - WEEKLY_DECAY)
    )
    recent_orders = sum_or_zero(when(weeks_ago <= LEVEL_WEEKS, col("total_orders")))
    level = (median * recent_orders + long_term_mean * PRIOR_ORDERS) / (
        recent_orders + PRIOR_ORDERS
    )
    state_levels = history.groupBy(STATE).agg(
        greatest(level, lit(0.0)).alias("level"), last_week.alias("last_week")
    )
    state_days = state_levels.withColumn(
        "ahead", explode(sequence(lit(0), lit(horizon - 1)))
    )
    target_weekday = col("ahead") % DAYS_PER_WEEK
    return state_days.select(
        STATE,
        (first_day + col("ahead")).alias("day"),
        col("last_week")[target_weekday].alias("naive_sales"),
        (col("level") * _smoothed_weekday_shares(history)[target_weekday]).alias(
            "forecast_sales"
        ),
    )


def _smoothed_weekday_shares(history: DataFrame) -> Column:
    """Return each weekday's share of recent orders, with Laplace smoothing to avoid zeros."""
    orders = col("total_orders")
    shares = (
        safe_divide(
            sum_or_zero(when(col("weekday") == day, orders)) + 1,
            sum_or_zero(orders) + DAYS_PER_WEEK,
        )
        for day in range(DAYS_PER_WEEK)
    )
    recent_history = history.where(col("weeks_ago") <= SEASONALITY_WEEKS)
    return collect_as_literal(recent_history.agg(array(*shares).alias("shares")))


def backtest_forecast(sales: DataFrame, snapshot: Column, horizon: int) -> DataFrame:
    """Return forecast and actual sales for the ``horizon`` days before the partial snapshot day."""
    daily_sales = stage(daily_totals(sales))
    forecast = forecast_days(daily_sales, day_number(snapshot) - horizon, horizon)
    return cast_decimals_to_double(
        forecast.join(daily_sales, [STATE, "day"], "left").select(
            STATE,
            date_from_unix_date("day").alias("sale_date"),
            coalesce("total_sales", lit(0)).alias("actual_sales"),
            "naive_sales",
            "forecast_sales",
        )
    )


def compute_forecast_errors(backtest: DataFrame) -> dict[str, float]:
    """Compute the total absolute error of the forecast and of the naive baseline."""
    errors = (
        sum_or_zero(F.abs(col(f"{name}_sales") - col("actual_sales"))).alias(name)
        for name in ("forecast", "naive")
    )
    return backtest.agg(*errors).first().asDict()


def state_sales_forecast(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    horizon: int = 28,
) -> DataFrame:
    """Backtest each state's daily sales forecast over the last ``horizon`` complete days."""
    mart = Mart.open(spark, data_dir, settings)
    backtest = backtest_forecast(mart.sales, mart.snapshot, horizon)
    log.info("Absolute errors: %s", compute_forecast_errors(backtest))
    return backtest


def state_sales_outlook(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    horizon: int = 28,
) -> DataFrame:
    """Forecast each state's daily sales from the snapshot day onward, with the backtested model."""
    mart = Mart.open(spark, data_dir, settings)
    forecast = forecast_days(
        stage(daily_totals(mart.sales)), day_number(mart.snapshot), horizon
    )
    return forecast.select(
        STATE, date_from_unix_date("day").alias("sale_date"), "forecast_sales"
    )
