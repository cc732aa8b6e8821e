"""Test reports and data quality checks against hand-computed results for ``corner_shop``."""

import pytest

from orderloom.registry import QUERIES
from tests.comparing import assert_same_rows
from tests.marketplaces import build_small_shop_rows, write_exports


@pytest.fixture
def rows_of(spark, corner_shop):
    return (
        lambda name, *columns: QUERIES[name](spark, corner_shop)
        .select(*columns)
        .collect()
    )


def test_reconciliation_fails_only_for_unidentified_customers_and_unweighted_means(
    rows_of,
):
    failed_checks = {
        name
        for name, ok in rows_of("metric_reconciliation", "check_name", "ok")
        if not ok
    }
    assert failed_checks == {"customer_sales", "state_mean_churn"}


def test_retention_counts_only_mature_cohorts(rows_of):
    curve = {row[0]: row[1:] for row in rows_of("retention_decay", "*")}
    assert sorted(curve) == list(range(21))
    expected = {0: (7, 7), 1: (1, 7), 2: (0, 5), 7: (0, 3), 20: (1, 3)}
    assert {index: curve[index][:2] for index in expected} == expected


def test_customer_is_reactivated_only_after_churning(rows_of):
    rows = rows_of(
        "new_vs_returning_sales", "buyer_type", "order_year_month", "total_sales"
    )
    assert_same_rows(
        (row for row in rows if row.buyer_type != "new"),
        [
            ("returning", "2017-01", 100.25),
            ("returning", "2017-02", 50.0),
            ("reactivated", "2018-09", 150.0),
            ("unidentified", "2018-06", 30.0),
        ],
    )


def test_survival_curve_censors_recent_customers_without_repeat_purchase(rows_of):
    curve = sorted(
        rows_of("repeat_purchase_survival", "duration_days", "at_risk", "survival")
    )
    assert_same_rows(curve[:3], [(0, 7, 6 / 7), (12, 6, 6 / 7), (15, 5, 6 / 7 * 4 / 5)])


def test_revenue_mismatches_report_first_matching_issue(rows_of):
    issues = dict(rows_of("revenue_mismatches", "order_id", "issue"))
    assert [
        issues[order_id] for order_id in ("o99", "o07", "o02", "o04", "o03", "o01")
    ] == [
        "no_order",
        "no_rows",
        "no_payment",
        "no_items",
        "not_positive",
        "overpaid",
    ]


def test_duplicates_inflate_revenue_until_merged_or_quarantined(spark, tmp_path):
    tables = build_small_shop_rows()
    tables["shop_orders"] += [
        order for order in tables["shop_orders"] if order[0] == "o10"
    ]
    tables["shop_customers"] += [("c3", "u9", "1037", "alpha", "AA")]
    data_dir = write_exports(tmp_path, tables)

    def collect_by_key(query_name, column):
        return {
            row[0]: row[column]
            for row in QUERIES[query_name](spark, data_dir).collect()
        }

    kpis = collect_by_key("kpi_summary", "value")
    assert (kpis["total_sales"], kpis["total_orders"]) == (657.75 + 20 + 80, 11)
    merged_spend = collect_by_key("merged_customers", "monetary")
    assert merged_spend["u2"] == 80 and "u9" not in merged_spend
    verdicts = collect_by_key("validated_orders", "verdict")
    assert (verdicts["o10"], verdicts["o04"]) == ("accepted", "conflicting_customer")
