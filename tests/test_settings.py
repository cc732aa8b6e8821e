"""Test non-default settings against brute-force reference implementations in plain Python."""

from collections import defaultdict
from datetime import datetime, timedelta

import pandas as pd
import pytest

from orderloom import Mart, Settings
from orderloom.columns import CUSTOMER_UNIQUE_ID
from orderloom.plans.steps import customers_as_of
from orderloom.reports.churn import monthly_churn_history
from orderloom.streaming.buyers import stream_activity_spells
from tests.comparing import (
    assert_matches_definition,
    assert_same_rows,
    run_definition_as_pandas,
)
from tests.marketplaces import SNAPSHOT

MID_MONTH = datetime(2024, 2, 10, 6)


@pytest.fixture(scope="module")
def orders_by_buyer(unruly_shop):
    """Return each customer's sorted (timestamp, order ID) pairs at or before ``MID_MONTH``."""
    orders = defaultdict(set)
    for sale in (
        run_definition_as_pandas(unruly_shop, "sales")
        .dropna(subset=CUSTOMER_UNIQUE_ID)
        .itertuples()
    ):
        if sale.sold_at <= MID_MONTH:
            orders[sale.customer_unique_id].add(
                (sale.sold_at.to_pydatetime(), sale.order_id)
            )
    return {
        customer_id: sorted(customer_orders)
        for customer_id, customer_orders in orders.items()
    }


@pytest.mark.parametrize("window", [0, 9, 45])
def test_churn_history_with_short_churn_windows(
    spark, unruly_shop, orders_by_buyer, window
):
    expected = []
    prev_customers = set()
    prev_churned = set()
    first_sale = min(orders[0][0] for orders in orders_by_buyer.values())
    for month in pd.period_range(first_sale, MID_MONTH, freq="M"):
        cutoff = min(month.end_time.floor("s"), MID_MONTH)
        last_purchase = {
            customer_id: max(time for time, _ in orders if time <= cutoff)
            for customer_id, orders in orders_by_buyer.items()
            if orders[0][0] <= cutoff
        }
        churned = {
            customer_id
            for customer_id, time in last_purchase.items()
            if (cutoff - time).days > window
        }
        transitions = (
            last_purchase.keys() - prev_customers,
            churned - prev_churned,
            prev_churned - churned,
        )
        metrics = (len(last_purchase), len(churned), len(churned) / len(last_purchase))
        expected.append((str(month), *metrics, *map(len, transitions)))
        prev_customers = set(last_purchase)
        prev_churned = churned
    settings = Settings(churn_window_days=window, snapshot=MID_MONTH)
    assert_same_rows(
        monthly_churn_history(spark, unruly_shop, settings).collect(), expected
    )


@pytest.mark.parametrize("window", [0, 9])
def test_activity_sessions_with_short_churn_windows(
    spark, unruly_shop, orders_by_buyer, window
):
    session_gap = timedelta(days=window + 1)
    expected = []
    for customer_id, orders in orders_by_buyer.items():
        sessions = []
        for time, _ in orders:
            if not sessions or time - sessions[-1][-1] >= session_gap:
                sessions.append([])
            sessions[-1].append(time)
        for session in sessions:
            churned_at = (
                session[-1] + session_gap
                if session[-1] + session_gap <= MID_MONTH
                else None
            )
            expected.append(
                (customer_id, session[0], session[-1], len(session), churned_at)
            )
    settings = Settings(churn_window_days=window, snapshot=MID_MONTH)
    assert_same_rows(
        stream_activity_spells(spark, unruly_shop, settings).collect(), expected
    )


def test_snapshot_at_latest_sale_matches_customer_table(spark, unruly_shop):
    customers_df = customers_as_of(spark, unruly_shop, Settings(snapshot=SNAPSHOT))
    assert_matches_definition(customers_df, unruly_shop, "dim_customers_rfm")


def test_custom_zip_width_and_unknown_label(spark, corner_shop):
    fact_df = Mart.open(
        spark, corner_shop, Settings(zip_width=4, unknown_label="?")
    ).fact
    locations = {
        row.order_id: (row.customer_state, row.lat) for row in fact_df.collect()
    }
    assert (locations["o01"], locations["o14"]) == (("AA", -23.0), ("?", None))
