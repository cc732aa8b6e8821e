"""Test models on holdout customers and against independent NumPy reference implementations."""

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from orderloom import Mart
from orderloom.columns import CUSTOMER_UNIQUE_ID, PURCHASED_AT, SEGMENT, STATE
from orderloom.functions.dates import timestamp_ntz_literal
from orderloom.functions.rfm import SEGMENTS
from orderloom.models import alive
from orderloom.models.churn import (
    churn_factors,
    churn_prediction,
    evaluate_churn_predictions,
    churn_risk_scoring,
)
from orderloom.models.clusters import rfm_clusters
from orderloom.models.features import FEATURES, past_buyers, with_features
from orderloom.models.forecast import (
    backtest_forecast,
    state_sales_forecast,
    state_sales_outlook,
)
from orderloom.models.spend import future_spend_prediction
from orderloom.reports.segments import segment_forecast
from orderloom.sources.literals import create_literal_df
from tests.comparing import assert_same_rows, run_definition_as_pandas
from tests.marketplaces import SNAPSHOT, build_small_shop_rows, write_exports


def to_pandas(df):
    return pd.DataFrame(df.collect(), columns=df.columns)


def join_purchase_history(df, data_dir):
    history_pdf = run_definition_as_pandas(data_dir, "past_buyers").drop(
        columns="is_churned"
    )
    joined_pdf = to_pandas(df).merge(
        history_pdf, on=CUSTOMER_UNIQUE_ID, how="outer", validate="1:1", indicator=True
    )
    assert (joined_pdf._merge == "both").all()
    assert joined_pdf.is_holdout.mean() == pytest.approx(0.2, abs=0.02)
    return joined_pdf


def area_under_roc(labels, scores):
    n_positives = labels.sum()
    return (scores.rank()[labels].sum() / n_positives - (n_positives + 1) / 2) / (
        ~labels
    ).sum()


def standardize_features(pdf, *extra_features):
    log_spend = np.log1p(pdf.monetary.clip(lower=0))
    features = np.column_stack(
        [pdf.recency_days, np.log(pdf.frequency), log_spend, *extra_features]
    )
    return (features - features.mean(axis=0)) / features.std(axis=0)


def test_churn_model_beats_recency_baseline_and_is_reused_for_scoring(
    spark, large_shop, tmp_path
):
    customers_pdf = join_purchase_history(
        churn_prediction(spark, large_shop, output_dir=str(tmp_path)), large_shop
    )
    assert (customers_pdf.is_churned != customers_pdf.has_returned).all()
    assert customers_pdf.churn_probability.between(0, 1).all()
    holdout_pdf = customers_pdf[customers_pdf.is_holdout]
    model_auc = area_under_roc(holdout_pdf.is_churned, holdout_pdf.churn_probability)
    assert model_auc > max(
        0.65, area_under_roc(holdout_pdf.is_churned, holdout_pdf.recency_days)
    )
    assert holdout_pdf.churn_probability.mean() == pytest.approx(
        holdout_pdf.is_churned.mean(), abs=0.03
    )

    saved_paths = sorted(tmp_path.rglob("*"))
    risks_pdf = to_pandas(
        churn_risk_scoring(spark, large_shop, output_dir=str(tmp_path))
    )
    assert sorted(tmp_path.rglob("*")) == saved_paths
    churn_pdf = run_definition_as_pandas(large_shop, "churn_flag")
    assert sorted(risks_pdf[CUSTOMER_UNIQUE_ID]) == sorted(
        churn_pdf[CUSTOMER_UNIQUE_ID][~churn_pdf.is_churned]
    )
    assert risks_pdf.churn_probability.between(0, 1).all()
    assert risks_pdf.churn_probability.corr(risks_pdf.recency_days) > 0.2


def test_auc_gives_half_credit_for_ties(spark):
    scores = [(True, 0.9), (True, 0.5), (False, 0.5), (False, 0.1)]
    rows = (
        {"is_churned": label, "churn_probability": p, "recency": 1}
        for label, p in scores
    )
    scored_df = create_literal_df(
        spark, rows, "is_churned boolean, churn_probability double, recency int"
    )
    expected = {
        "auc": 0.875,
        "recency_auc": 0.5,
        "mean_probability": 0.5,
        "churned_share": 0.5,
    }
    assert evaluate_churn_predictions(scored_df) == pytest.approx(expected)


def test_features_do_not_leak_data_after_cutoff(spark, unruly_shop):
    mart = Mart.open(spark, unruly_shop).stage_sales()
    history_df = mart.sales.where(
        col(PURCHASED_AT) <= timestamp_ntz_literal(SNAPSHOT - timedelta(days=181))
    )
    with_future_df, without_future_df = (
        with_features(past_buyers(sales_df, mart.snapshot)).select(
            CUSTOMER_UNIQUE_ID, "is_holdout", *FEATURES
        )
        for sales_df in (mart.sales, history_df)
    )
    assert_same_rows(with_future_df.collect(), without_future_df.collect())


@pytest.mark.parametrize("shop", ["medium_shop", "unruly_shop"])
def test_churn_odds_ratios_match_maximum_likelihood_fit(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    customers_pdf = run_definition_as_pandas(data_dir, "past_buyers")
    features = np.column_stack(
        [
            np.ones(len(customers_pdf)),
            standardize_features(customers_pdf, customers_pdf.tenure_days),
        ]
    )
    weights = np.zeros(5)
    for _ in range(50):
        p = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (~customers_pdf.has_returned - p)
        weights += np.linalg.solve((features.T * p * (1 - p)) @ features, gradient)
    terms = ("intercept", "recency", "frequency", "monetary", "tenure")
    result_pdf = to_pandas(churn_factors(spark, data_dir))
    expected = dict(zip(terms, np.exp(weights)))
    assert dict(zip(result_pdf.term, result_pdf.odds_ratio)) == pytest.approx(
        expected, rel=1e-8
    )
    assert set(result_pdf.n_customers) == {len(customers_pdf)}


def test_spend_model_identifies_top_spenders(spark, large_shop):
    customers_pdf = join_purchase_history(
        future_spend_prediction(spark, large_shop), large_shop
    )
    assert (customers_pdf.actual_spend == customers_pdf.later_revenue).all()
    assert (
        np.isfinite(customers_pdf.predicted_spend).all()
        and (customers_pdf.predicted_spend >= 0).all()
    )
    holdout_pdf = customers_pdf[customers_pdf.is_holdout]
    holdout_pdf = holdout_pdf.drop(holdout_pdf.actual_spend.idxmax())
    top_decile_pdf = holdout_pdf.nlargest(len(holdout_pdf) // 10, "predicted_spend")
    assert top_decile_pdf.actual_spend.sum() >= 0.35 * holdout_pdf.actual_spend.sum()
    assert (
        0.6 <= holdout_pdf.predicted_spend.sum() / holdout_pdf.actual_spend.sum() <= 1.5
    )


def reference_log_likelihood_terms(summary_pdf, r, alpha, a, b):
    """Return the logs of the two BG/NBD likelihood terms per customer: alive and dropped out."""
    x, t_x, age = (
        summary_pdf[name].to_numpy() for name in alive.PURCHASE_SUMMARY_COLUMNS
    )
    lgamma = np.vectorize(math.lgamma)

    def lbeta(p, q):
        return lgamma(p) + lgamma(q) - lgamma(p + q)

    common_term = lgamma(r + x) - lgamma(r) + r * math.log(alpha) - lbeta(a, b)
    log_alive = common_term + lbeta(a, b + x) - (r + x) * np.log(alpha + age)
    log_dropout = (
        common_term
        + lbeta(a + 1, b + np.maximum(x, 1) - 1)
        - (r + x) * np.log(alpha + t_x)
    )
    return log_alive, np.where(x > 0, log_dropout, -np.inf)


@pytest.mark.parametrize("shop", ["medium_shop", "unruly_shop"])
def test_alive_model_maximizes_bg_nbd_likelihood(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    result_df = alive.customer_alive_probability(spark, data_dir)
    customers_pdf = to_pandas(result_df).set_index(CUSTOMER_UNIQUE_ID).sort_index()
    sales_pdf = run_definition_as_pandas(data_dir, "sales")
    sale_dates = sales_pdf.sold_at.dt.normalize()
    dates_by_customer = sale_dates.groupby(sales_pdf[CUSTOMER_UNIQUE_ID])
    assert (customers_pdf.repeat_days == dates_by_customer.nunique() - 1).all()
    assert (
        customers_pdf.last_day
        == (dates_by_customer.max() - dates_by_customer.min()).dt.days
    ).all()
    assert (
        customers_pdf.age_days == (sale_dates.max() - dates_by_customer.min()).dt.days
    ).all()

    params = np.array(alive.fit(result_df))
    log_alive, log_dropout = reference_log_likelihood_terms(customers_pdf, *params)
    log_likelihood = np.logaddexp(log_alive, log_dropout)
    assert customers_pdf.p_alive.to_numpy() == pytest.approx(
        np.exp(log_alive - log_likelihood), abs=1e-5
    )
    for noise in np.random.default_rng(1).normal(0, 0.02, (40, 4)):
        perturbed_log_likelihood = np.logaddexp(
            *reference_log_likelihood_terms(customers_pdf, *params * np.exp(noise))
        )
        assert perturbed_log_likelihood.mean() <= log_likelihood.mean() + 1e-8


def test_clusters_have_lower_inertia_than_rfm_segments(spark, medium_shop):
    rfm_pdf = run_definition_as_pandas(medium_shop, "dim_customers_rfm")
    customers_pdf = rfm_pdf.merge(
        to_pandas(rfm_clusters(spark, medium_shop)), on=[CUSTOMER_UNIQUE_ID, SEGMENT]
    )
    assert len(customers_pdf) == len(rfm_pdf)
    features = pd.DataFrame(standardize_features(customers_pdf))
    centroids = features.groupby(customers_pdf.cluster).mean()
    assert list(centroids.index) == list(range(7))
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert customers_pdf.distance.to_numpy() == pytest.approx(
        distances[customers_pdf.index, customers_pdf.cluster]
    )
    assert (distances.argmin(axis=1) == customers_pdf.cluster).mean() >= 0.9
    segment_squared_errors = (
        features - features.groupby(customers_pdf[SEGMENT]).transform("mean")
    ) ** 2
    assert (
        customers_pdf.distance**2
    ).sum() <= 0.7 * segment_squared_errors.to_numpy().sum()


def test_forecast_beats_seasonal_naive_baseline(spark, large_shop):
    forecast_pdf = to_pandas(state_sales_forecast(spark, large_shop))
    trend_pdf = run_definition_as_pandas(large_shop, "daily_sales_trend")
    daily_sales = trend_pdf.set_index([STATE, "sale_date"]).total_sales
    test_start = trend_pdf.sale_date.max() - timedelta(days=28)
    states = set(
        trend_pdf[STATE][
            (trend_pdf.sale_date < test_start) & (trend_pdf.total_orders > 0)
        ]
    )
    expected = [
        (
            state,
            day,
            daily_sales[state, day],
            daily_sales[state, test_start + timedelta(days=offset % 7 - 7)],
        )
        for state in states
        for offset, day in enumerate(pd.date_range(test_start, periods=28).date)
    ]
    assert_same_rows(forecast_pdf.iloc[:, :4].itertuples(index=False), expected)
    assert (forecast_pdf.forecast_sales >= 0).all()
    errors_pdf = (
        forecast_pdf[["forecast_sales", "naive_sales"]]
        .sub(forecast_pdf.actual_sales, axis=0)
        .abs()
    )
    assert errors_pdf.forecast_sales.sum() < errors_pdf.naive_sales.sum()


def test_outlook_captures_weekly_seasonality(spark, tmp_path):
    days = [SNAPSHOT - timedelta(days=offset) for offset in range(71)]
    orders = [
        (f"{day}/{n}", "c1", "shipped", str(day))
        for day in days
        for n in range(day.isoweekday())
    ]
    payments = [(order[0], 1, "voucher", 1, "10") for order in orders]
    tables = build_small_shop_rows() | {
        "shop_orders": orders,
        "order_payments": payments,
    }
    outlook = sorted(
        state_sales_outlook(spark, write_exports(tmp_path, tables)).collect()
    )
    assert [row.sale_date for row in outlook] == list(
        pd.date_range(SNAPSHOT, periods=28).date
    )
    for row in outlook:
        assert row.forecast_sales == pytest.approx(
            10 * row.sale_date.isoweekday(), abs=1
        )


def test_outlook_is_positive_for_states_with_intermittent_sales(spark, corner_shop):
    min_forecast = (
        to_pandas(state_sales_outlook(spark, corner_shop))
        .groupby(STATE)
        .forecast_sales.min()
    )
    assert min_forecast["AA"] > 0 and min_forecast["unknown"] > 0


def test_churn_risk_is_null_without_trained_model(spark, tmp_path):
    tables = build_small_shop_rows()
    tables["shop_orders"] = tables["shop_orders"][:1]
    (customer,) = churn_risk_scoring(spark, write_exports(tmp_path, tables)).collect()
    assert (customer.churn_probability, customer.value_at_risk) == (None, None)


def test_forecast_does_not_leak_test_period_data(spark, unruly_shop):
    mart = Mart.open(spark, unruly_shop).stage_sales()
    test_start = SNAPSHOT.replace(hour=0) - timedelta(days=28)
    train_df = mart.sales.where(col(PURCHASED_AT) < timestamp_ntz_literal(test_start))
    with_future, without_future = (
        backtest_forecast(sales_df, mart.snapshot, 28).drop("actual_sales").collect()
        for sales_df in (mart.sales, train_df)
    )
    assert with_future
    assert_same_rows(with_future, without_future)


@pytest.mark.parametrize("shop", ["corner_shop", "unruly_shop", "empty_shop"])
def test_segment_forecast_matches_markov_chain(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    transitions_pdf = run_definition_as_pandas(data_dir, "segment_migration")
    initial_counts = transitions_pdf.groupby("to_segment").n_customers.sum()
    counts = {label: float(initial_counts.get(label, 0)) for label in SEGMENTS}
    expected = []
    for step in range(9):
        expected += [(step, label, count) for label, count in counts.items()]
        next_counts = counts | dict.fromkeys(
            counts.keys() & set(transitions_pdf.from_segment), 0.0
        )
        for transition in transitions_pdf.itertuples():
            next_counts[transition.to_segment] += (
                counts.get(transition.from_segment, 0) * transition.share
            )
        counts = next_counts
    assert_same_rows(segment_forecast(spark, data_dir).collect(), expected)


@pytest.mark.parametrize(
    ("query", "n_rows"),
    [
        (churn_prediction, (0, 0, 1, 4)),
        (churn_risk_scoring, (0, 1, 1, 4)),
        (churn_factors, (5, 5, 5, 5)),
        (future_spend_prediction, (0, 0, 1, 4)),
        (alive.customer_alive_probability, (0, 1, 1, 7)),
        (rfm_clusters, (0, 1, 1, 7)),
        (state_sales_forecast, (0, 0, 56, 84)),
    ],
)
def test_models_handle_empty_or_minimal_history(spark, tmp_path, query, n_rows):
    for n_orders, expected in zip((0, 1, 3, 15), n_rows):
        tables = build_small_shop_rows()
        tables["shop_orders"] = tables["shop_orders"][:n_orders]
        rows = query(spark, write_exports(tmp_path / str(n_orders), tables)).collect()
        assert len(rows) == expected
        float_values = [
            value for row in rows for value in row if isinstance(value, float)
        ]
        assert all(map(math.isfinite, float_values))
