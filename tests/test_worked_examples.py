"""Test reports against hand-computed rows on synthetic data with ties, nulls and boundary values.

The snapshot is 1 January 2024 at midnight. The five customers are:

    customer  home state  recency  orders  spend  RFM score
    abe       unknown          30       1      0  411
    bea       BB               90       1     20  322
    cal       AA              356       1     50  133
    dot       AA              181       1     50  244     (one order of 25, duplicated in the export)
    zoe       AA                0       3    200  555
"""

import math
import shutil
from datetime import date

import pytest

from orderloom.distributed.jobs import run_concurrently
from orderloom.registry import QUERIES
from tests.comparing import assert_same_rows
from tests.marketplaces import write_exports

ON_TIME = ("2023-02-01", "2023-02-02", "2023-02-05 22:00:00", "2023-02-05")
A_DAY_LATE = ("N/A", "2023-01-12", "2023-01-20", "2023-01-19")
SHOP = {
    "shop_orders": [
        ("a1", "c1", "delivered", "2023-01-31 23:00:00", *ON_TIME),
        ("a2", "c2", "delivered", "2023-02-01 01:00:00", None, None, "2023-01-30"),
        ("a3", "c1", "shipped", "2024-01-01"),
        ("b1", "c3", "delivered", "2023-01-10", *A_DAY_LATE),
        *[("k1", "c4", "delivered", "2023-07-04", None, None, "2023-07-06")] * 2,
        ("d1", "c5", "approved", "2023-12-02"),
        ("e1", "c6", "delivered", "2023-10-03"),
        ("n1", None, "shipped", "2023-02-15"),
        *[("x1", "c7", "canceled", "2023-01-05")] * 2,
        ("z1", "c3", "delivered", "31/01/2023"),
    ],
    "shop_customers": [
        ("c1", "zoe", "1", "x", "AA"),
        ("c2", "zoe", "2", "y", "BB"),
        ("c3", "cal", "1", "X", "AA"),
        ("c4", "dot", "1", "x", "AA"),
        ("c5", "abe"),
        ("c6", "bea", "2", "y", "BB"),
        *[("c7", "bea", "3", "z", "CC")] * 2,
    ],
    "order_items": [
        ("a1", 1, "p1", "s1", "2023-02-02 00:00:00", "30", "5"),
        ("a1", None, "p2", "s1", "2023-02-01 23:59:59", "10", None),
        ("a3", 1, "p3", None, None, "40", "60"),
        ("b1", 1, "p3", "s1", None, "40", "0"),
        ("k1", 1, "p9", "s2", None, "0", "25"),
        ("e1", 1, "p4", "s2", None, "20", "0"),
        ("n1", 1, "p1", "s3", None, "60", "0"),
    ],
    "order_payments": [
        ("a1", 1, "voucher", 3, "80"),
        ("a1", 2, "voucher", 0, "-20"),
        ("a2", 1, None, None, "40"),
        ("b1", 1, "VOUCHER", 1, "50"),
        *[("k1", 1, "voucher", 2, "12.5")] * 2,
        ("e1", 1, "voucher", None, "12,50"),
        ("n1", 1, "voucher", 1, "60"),
        ("x1", 1, "voucher", 1, "70"),
        ("unlisted", 1, "voucher", 1, "5"),
    ],
    "geolocation": [
        *[("1", 0.0, 0.0)] * 2,
        ("00001", 0.0, 1.0),
        ("1", 95.0, 0.0),
        *[("2", lat, 20.0) for lat in (10.0, 12.0, math.nan)],
        (None, 5.0, 5.0),
    ],
    "products": [("p1", "brinquedo"), ("p2", "jogo"), ("p3", "livro"), ("p4", None)],
    "category_translation": [("brinquedo", "toys"), ("jogo", "toys"), ("livro", None)],
    "sellers": [("s1", None, None, "AA"), ("s2",)],
}

BEST = "Champions"
LOYAL = "Loyal Customers"
NEW = "New / Promising"
OTHER = "Needs Attention"
RISK = "At Risk"
HIGH_RISK = "At Risk (High Value)"
LOST = "Lost / Hibernating"
ONE_DEGREE_KM = math.radians(6371)
OBSERVED_SHARE = 181 / 730.5

EXPECTED = {
    "segment_counts": [
        (RISK, 1, 1),
        (HIGH_RISK, 1, 2),
        (BEST, 1, 3),
        (OTHER, 1, 4),
        (NEW, 1, 5),
    ],
    "recency_frequency": [
        (0, 3, BEST, 1),
        (30, 1, NEW, 1),
        (90, 1, OTHER, 1),
        (181, 1, HIGH_RISK, 1),
        (356, 1, RISK, 1),
    ],
    "segment_clv": [
        (BEST, 1, 200, 400, 200, 400),
        (RISK, 1, 50, 0, 50, 0),
        (HIGH_RISK, 1, 50, 0, 50, 0),
        (OTHER, 1, 20, 40, 20, 40),
        (NEW, 1, 0, 0, 0, 0),
    ],
    "clv_treemap": [
        (BEST, "AA", 1, 200, 1),
        (RISK, "AA", 1, 50, 1),
        (HIGH_RISK, "AA", 1, 50, 1),
        (OTHER, "BB", 1, 20, 1),
        (NEW, "unknown", 1, 0, None),
    ],
    "segment_migration": [
        (NEW, OTHER, 1, 1),
        (BEST, HIGH_RISK, 1, 1),
        (HIGH_RISK, BEST, 1, 1),
        (LOST, RISK, 1, 1),
        ("none", NEW, 1, 1),
    ],
    "top_customers": [
        (1, "zoe", "AA", BEST, 3, False, 200, 400),
        (2, "cal", "AA", RISK, 1, True, 50, 0),
        (3, "dot", "AA", HIGH_RISK, 1, True, 50, 0),
        (4, "bea", "BB", OTHER, 1, False, 20, 40),
        (5, "abe", "unknown", NEW, 1, False, 0, 0),
    ],
    "winback_targets": [
        ("AA", 1, "dot", HIGH_RISK, 181, 50),
        ("AA", 2, "cal", RISK, 356, 50),
    ],
    "revenue_concentration": [
        (20, 1, 200, 200, 200 / 320),
        (40, 1, 50, 50, 250 / 320),
        (60, 1, 50, 50, 300 / 320),
        (80, 1, 20, 20, 1),
        (100, 1, 0, 0, 1),
    ],
    "clv_backtest": [
        (LOYAL, False, 2, 1, 100, 300 * OBSERVED_SHARE, 50 - 50 * OBSERVED_SHARE),
        (LOST, False, 1, 0, 0, 100 * OBSERVED_SHARE, 100 * OBSERVED_SHARE),
    ],
    "churn_by_slice": [
        (None, None, None, 5, 2, 0.4),
        ("AA", None, None, 3, 2, 2 / 3),
        ("BB", None, None, 1, 0, 0),
        ("unknown", None, None, 1, 0, 0),
        (None, None, "2023-01", 2, 1, 0.5),
        ("AA", None, "2023-01", 2, 1, 0.5),
    ],
    "churn_window_sensitivity": [
        (30, 5, 3, 0.6, 400),
        (60, 5, 3, 0.6, 400),
        (90, 5, 2, 0.4, 440),
        (120, 5, 2, 0.4, 440),
        (180, 5, 2, 0.4, 440),
        (270, 5, 1, 0.2, 540),
        (365, 5, 0, 0, 640),
    ],
    "cohort_heatmap": [
        ("2023-01", 1, 0.5, *[None] * 10, 0.5, *[None] * 12),
        *((month, 1, *[None] * 24) for month in ("2023-07", "2023-10", "2023-12")),
    ],
    "cohort_revenue": [
        ("2023-01", 0, 2, 110, 110, 55),
        ("2023-01", 1, 2, 40, 150, 75),
        *(("2023-01", index, 2, 0, 150, 75) for index in range(2, 12)),
        ("2023-01", 12, 2, 100, 250, 125),
    ],
    "cohort_assignment": [
        ("a1", "zoe", "2023-01", 60, "2023-01", 0),
        ("a2", "zoe", "2023-02", 40, "2023-01", 1),
        ("a3", "zoe", "2024-01", 100, "2023-01", 12),
        ("b1", "cal", "2023-01", 50, "2023-01", 0),
        *[("k1", "dot", "2023-07", 25, "2023-07", 0)] * 2,
        ("e1", "bea", "2023-10", 20, "2023-10", 0),
        ("d1", "abe", "2023-12", 0, "2023-12", 0),
    ],
    "purchase_gap_percentiles": [
        ("AA", 2, 1, 166.5, 249.75, 299.7, 0.5),
        (None, 2, 1, 166.5, 249.75, 299.7, 0.5),
    ],
    "kpi_cards": [(380, 0.4, 47.5, 5, 64, 88)],
    "monthly_sales": [
        ("2023-01", 110, 2, 2, 55, None),
        ("2023-02", 100, 2, 1, 50, -1 / 11),
        ("2023-07", 50, 1, 1, 50, None),
        ("2023-10", 20, 1, 1, 20, None),
        ("2023-12", 0, 1, 1, 0, None),
        ("2024-01", 100, 1, 1, 100, None),
    ],
    "sales_drilldown": [
        ("month", 2023, 1, 110, 2, 2, 55),
        ("month", 2023, 2, 100, 2, 1, 50),
        ("month", 2023, 7, 50, 1, 1, 50),
        ("month", 2023, 10, 20, 1, 1, 20),
        ("month", 2023, 12, 0, 1, 1, 0),
        ("month", 2024, 1, 100, 1, 1, 100),
        ("year", 2023, None, 280, 7, 5, 40),
        ("year", 2024, None, 100, 1, 1, 100),
        ("total", None, None, 380, 8, 5, 47.5),
    ],
    "daily_sales_trend": [
        ("AA", date(2023, 1, 10), 50, 1, 50, 50),
        *(("AA", date(2023, 1, day), 0, 0, 50, 50) for day in range(11, 17)),
        *(("AA", date(2023, 1, day), 0, 0, 0, 50) for day in range(17, 31)),
        ("AA", date(2023, 1, 31), 60, 1, 60, 110),
        *(("AA", date(2023, 2, day), 0, 0, 60, 110) for day in range(1, 7)),
        ("AA", date(2023, 2, 7), 0, 0, 0, 60),
    ],
    "segment_monthly_sales": [
        ("2023-01", BEST, 60, 0, 1, 1),
        ("2023-01", RISK, 50, 50, 1, 1),
        ("2023-02", BEST, 40, 0, 1, 1),
        ("2023-02", "unidentified", 60, 0, 1, 0),
        ("2023-07", HIGH_RISK, 50, 50, 1, 1),
        ("2023-10", OTHER, 20, 0, 1, 1),
        ("2023-12", NEW, 0, 0, 1, 1),
        ("2024-01", BEST, 100, 0, 1, 1),
    ],
    "top_states": [(1, "AA", 260), (2, "BB", 60), (3, "unknown", 60)],
    "state_sales_map": [("AA", 0, 0, 260), ("BB", 11, 20, 60)],
    "geo_drilldown": [
        ("state", "AA", None, 260, 4, 3, 260 / 380),
        ("state", "BB", None, 60, 2, 2, 60 / 380),
        ("state", "unknown", None, 60, 2, 1, 60 / 380),
        ("city", "AA", "x", 210, 3, 2, 210 / 260),
        ("city", "AA", "X", 50, 1, 1, 50 / 260),
        ("city", "BB", "y", 60, 2, 2, 1),
        ("city", "unknown", "unknown", 60, 2, 1, 1),
    ],
    "order_status_funnel": [
        ("2023-01", 3, 1, 2, 2, 2, 1, 0, 70),
        ("2023-02", 2, 0, 0, 1, 2, 0, 0, 0),
        ("2023-07", 1, 0, 0, 1, 1, 0, 0, 0),
        *(
            (month, 1, 0, 0, 0, 1, 0, 0, 0)
            for month in ("2023-10", "2023-12", "2024-01")
        ),
    ],
    "delivery_performance": [
        ("AA", "2023-01", 2, 1, 0.5, 7, 9.4),
        ("AA", "2023-07", 1, 0, 0, 2, 2),
    ],
    "late_delivery_churn": [
        ("2023-01", "on_time", 1, 1, 0),
        ("2023-01", "late", 1, 0, 1),
        ("2023-07", "unknown", 1, 0, 1),
        ("2023-10", "unknown", 1, 0, 0),
        ("2023-12", "unknown", 1, 0, 0),
    ],
    "payment_mix": [
        ("2023-01", "voucher", 2, 1, 60, 20, 3),
        ("2023-01", "VOUCHER", 1, 1, 50, 0, 1),
        ("2023-02", "unknown", 1, 1, 40, 0, None),
        ("2023-02", "voucher", 1, 1, 60, 0, 1),
        ("2023-07", "voucher", 2, 1, 25, 0, 2),
        ("2023-10", "voucher", 1, 1, 0, 0, None),
    ],
    "category_sales": [
        ("toys", "2023-01", 2, 1, 40, 5, 0.5),
        ("livro", "2023-01", 1, 1, 40, 0, 0.5),
        ("toys", "2023-02", 1, 1, 60, 0, 1),
        ("unknown", "2023-07", 1, 1, 0, 25, None),
        ("unknown", "2023-10", 1, 1, 20, 0, 1),
        ("livro", "2024-01", 1, 1, 40, 60, 1),
    ],
    "segment_top_categories": [
        (BEST, 1, "livro", 40, 1),
        (BEST, 2, "toys", 40, 1),
        (RISK, 1, "livro", 40, 1),
        (HIGH_RISK, 1, "unknown", 0, 1),
        (OTHER, 1, "unknown", 20, 1),
    ],
    "seller_performance": [
        ("s1", "AA", 3, 2, 80, 0.5, 2, 0.5),
        ("s2", "unknown", 2, 2, 20, None, 2, 0.5),
        ("s3", "unknown", 1, 1, 60, None, 0, None),
    ],
    "row_count_audit": [
        ("loaded", "shop_orders", 12),
        ("loaded", "shop_customers", 8),
        ("loaded", "order_items", 7),
        ("loaded", "order_payments", 10),
        ("loaded", "geolocation", 8),
        ("loaded", "products", 4),
        ("loaded", "category_translation", 3),
        ("dropped", "shop_orders", 1),
        ("multiplied", "shop_orders", 2),
        ("built", "fact_orders", 13),
        ("built", "dim_customers_rfm", 5),
        ("built", "cohort_table", 6),
        ("built", "geo_sales", 3),
        ("built", "kpi_summary", 8),
    ],
    "key_integrity_audit": [
        ("shop_orders", "shop_customers", 12, 1, 0, 9, 2),
        ("shop_orders", "order_items", 12, 0, 5, 6, 1),
        ("shop_orders", "order_payments", 12, 0, 3, 6, 3),
        ("order_items", "shop_orders", 7, 0, 0, 6, 1),
        ("order_payments", "shop_orders", 10, 0, 1, 6, 3),
        ("shop_customers", "geolocation", 8, 1, 2, 0, 5),
    ],
    "rejected_values": [
        (
            "shop_orders",
            "order_purchase_timestamp",
            "z1",
            "31/01/2023",
            "row_dropped",
            1,
        ),
        ("shop_orders", "order_approved_at", "b1", "N/A", "set_null", 1),
        ("order_items", "freight_value", "a1", None, "set_zero", 1),
        ("order_payments", "payment_value", "e1", "12,50", "set_zero", 1),
    ],
    "zip_point_spread": [
        ("00001", 3, 1, 0, ONE_DEGREE_KM),
        ("00002", 2, 2, ONE_DEGREE_KM, ONE_DEGREE_KM),
    ],
}
# For reports with many rows, only the rows matching these filters are checked.
RESULT_FILTERS = {
    "churn_by_slice": "RFM_segment IS NULL AND coalesce(cohort_month = '2023-01', TRUE)",
    "cohort_revenue": "cohort_month = '2023-01'",
    "daily_sales_trend": "customer_state = 'AA' AND sale_date <= '2023-02-07'",
}


def ints_to_floats(rows):
    return [
        [float(value) if type(value) is int else value for value in row] for row in rows
    ]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_exports(tmp_path_factory.mktemp("worked"), SHOP)

    def run_query(name):
        return (
            QUERIES[name](spark, data_dir)
            .where(RESULT_FILTERS.get(name, "TRUE"))
            .collect()
        )

    return run_concurrently(spark, run_query, EXPECTED)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_computed_rows(results, name):
    assert_same_rows(ints_to_floats(results[name]), ints_to_floats(EXPECTED[name]))


def test_row_count_audit_treats_missing_optional_exports_as_empty(spark, tmp_path):
    data_dir = write_exports(tmp_path, SHOP)
    missing_exports = ("products", "category_translation")
    for name in missing_exports:
        shutil.rmtree(tmp_path / f"{name}.parquet")
    expected = [
        (*row[:2], 0) if row[1] in missing_exports else row
        for row in EXPECTED["row_count_audit"]
    ]
    assert_same_rows(QUERIES["row_count_audit"](spark, data_dir).collect(), expected)
