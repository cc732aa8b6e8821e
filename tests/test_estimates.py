"""Test that approximate queries stay within their stated error bounds of the exact results."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, format_string, lit

from orderloom.columns import MONTH, CUSTOMER_UNIQUE_ID, STATE, ZIP_PREFIX
from orderloom.estimates.buyers import approx_active_customers, approx_unique_customers
from orderloom.estimates.quantiles import (
    approx_order_value_percentiles,
    approx_rfm_scores,
    approx_zip_centroids,
    with_estimated_scores,
)
from tests.comparing import assert_same_rows, run_definition_as_pandas


@pytest.fixture(params=["large_shop", "unruly_shop", "empty_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def assert_near_rank(estimate, values, quantile, relative_error):
    sorted_values = np.sort(values.dropna())
    if not len(sorted_values):
        assert estimate is None
        return
    min_rank = max(1, math.floor((quantile - relative_error) * len(sorted_values)))
    max_rank = math.ceil((quantile + relative_error) * len(sorted_values))
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def assert_near_count(estimate, customer_ids):
    assert estimate == pytest.approx(customer_ids.nunique(), rel=0.05, abs=2)
    assert (estimate == 0) == customer_ids.isna().all()


def test_approx_zip_centroids_within_tolerance(spark, shop):
    points_by_prefix = dict(
        list(run_definition_as_pandas(shop, "address_points").groupby(ZIP_PREFIX))
    )
    rows = approx_zip_centroids(spark, shop).collect()
    assert sorted(row[ZIP_PREFIX] for row in rows) == sorted(points_by_prefix)
    for prefix, n_points, lat, lng in rows:
        assert n_points == len(points_by_prefix[prefix])
        assert_near_rank(lat, points_by_prefix[prefix].lat, 0.5, 0.01)
        assert_near_rank(lng, points_by_prefix[prefix].lng, 0.5, 0.01)


def test_approx_order_value_percentiles_within_tolerance(spark, shop):
    sales_pdf = run_definition_as_pandas(shop, "sales")
    groups = dict(list(sales_pdf.groupby(STATE))) | (
        {None: sales_pdf} if len(sales_pdf) else {}
    )
    rows = approx_order_value_percentiles(spark, shop).collect()
    assert_same_rows(
        (row[:2] for row in rows), ((state, len(groups[state])) for state in groups)
    )
    for state, _, *estimates in rows:
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99), strict=True):
            assert_near_rank(estimate, groups[state].order_revenue, quantile, 0.002)


def test_approx_rfm_scores_within_rank_tolerance(spark, shop):
    exact_pdf = run_definition_as_pandas(shop, "rfm_scores").set_index(
        CUSTOMER_UNIQUE_ID
    )
    approx_pdf = approx_rfm_scores(spark, shop).toPandas().set_index(CUSTOMER_UNIQUE_ID)
    assert sorted(approx_pdf.index) == sorted(exact_pdf.index)
    positions = np.arange(len(exact_pdf))
    rank_tolerance = len(exact_pdf) // 100
    for metric in ("recency", "frequency", "monetary"):
        score_col = f"{metric[0].upper()}_score"
        ranking = exact_pdf.sort_values(f"{metric}_rank")[score_col]
        exact = ranking.to_numpy()
        shifted = ranking.to_numpy()[np.maximum(positions - rank_tolerance, 0)]
        actual = approx_pdf[score_col][ranking.index].to_numpy()
        assert ((actual == exact) | (actual == shifted)).all()
        assert list(actual) == sorted(actual, reverse=score_col == "R_score")


@pytest.mark.parametrize(
    "tolerance", [0.01, 0.001], ids=["slice_edges", "refined_slices"]
)
def test_quintile_boundaries_within_tolerance_with_many_ties(spark, tolerance):
    n_customers = 600_000
    metrics_df = spark.range(n_customers).select(
        format_string("%09d", "id").alias(CUSTOMER_UNIQUE_ID),
        floor(col("id") / 1_000).alias("recency_days"),
        lit(1).alias("frequency"),
        col("id").alias("monetary"),
    )
    scores_df = with_estimated_scores(metrics_df, tolerance).withColumn(
        "R_score", 6 - col("R_score")
    )
    unpivoted_df = scores_df.unpivot(
        "monetary", ["R_score", "F_score", "M_score"], "measure", "fifth"
    )
    by_quintile = unpivoted_df.groupBy("measure", "fifth")
    rows = by_quintile.agg(F.min("monetary"), F.max("monetary"), F.count("*")).collect()
    assert len(rows) == 15
    for _, quintile, min_rank, max_rank, count in rows:
        assert max_rank - min_rank + 1 == count
        assert max_rank / n_customers == pytest.approx(quintile / 5, abs=tolerance)


def test_approx_unique_customers_for_every_grouping_set(spark, shop, tmp_path):
    sales_pdf = run_definition_as_pandas(shop, "sales")
    cube_pdf = pd.concat(
        sales_pdf.assign(**dict.fromkeys(rolled_up_cols, "all"))
        for rolled_up_cols in ([], [STATE], [MONTH], [STATE, MONTH])
    )
    groups = dict(list(cube_pdf.groupby([STATE, MONTH])[CUSTOMER_UNIQUE_ID]))
    rows = (
        approx_unique_customers(spark, shop, output_dir=str(tmp_path))
        .fillna("all")
        .collect()
    )
    assert_same_rows(
        (row[:3] for row in rows), ((*key, len(groups[key])) for key in groups)
    )
    for state, month, _, estimate in rows:
        assert_near_count(estimate, groups[state, month])
    assert (tmp_path / "buyer_summaries" / "_SUCCESS").exists()


def test_approx_active_customers_for_every_day(spark, shop):
    sales_pdf = run_definition_as_pandas(shop, "sales")
    dates = pd.to_datetime(sales_pdf.sold_at).dt.normalize()
    customer_ids = sales_pdf[CUSTOMER_UNIQUE_ID].astype("category")
    rows = sorted(approx_active_customers(spark, shop).collect())
    calendar = list(pd.date_range(dates.min(), dates.max())) if len(sales_pdf) else []
    assert [pd.Timestamp(row.as_of_date) for row in rows] == calendar
    for day, row in zip(calendar, rows):
        age_days = (day - dates).dt.days
        assert row.n_orders == sales_pdf.order_id[age_days == 0].nunique()
        assert_near_count(row.active_30d, customer_ids[age_days.between(0, 29)])
        assert_near_count(row.active_180d, customer_ids[age_days.between(0, 179)])
