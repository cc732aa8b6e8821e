"""Registry of the queries and streaming jobs that the CLI can run, keyed by name."""

from orderloom.estimates.buyers import approx_active_customers, approx_unique_customers
from orderloom.estimates.quantiles import (
    approx_order_value_percentiles,
    approx_rfm_scores,
    approx_zip_centroids,
)
from orderloom.incremental.customers import customer_table_refresh
from orderloom.incremental.fact import fact_orders_upsert
from orderloom.incremental.history import customer_segment_history
from orderloom.models.alive import customer_alive_probability
from orderloom.models.churn import churn_factors, churn_prediction, churn_risk_scoring
from orderloom.models.clusters import rfm_clusters
from orderloom.models.forecast import state_sales_forecast, state_sales_outlook
from orderloom.models.spend import future_spend_prediction
from orderloom.plans.batch import custom_settings_run
from orderloom.plans.dashboard import dashboard_files
from orderloom.plans.steps import (
    churn_flag,
    clean_orders,
    cohort_assignment,
    customer_clv,
    customer_metrics,
    customers_as_of,
    item_totals,
    order_revenue,
    order_time_formats,
    payment_totals,
    rfm_scores,
    rfm_segments,
    snapshot_date,
    source_order_homes,
    state_churn,
    state_sales,
    valid_sales,
    zip_centroids,
)
from orderloom.plans.tables import (
    cohort_retention,
    dim_customers_rfm,
    export_fact_csv,
    fact_orders,
    geo_sales,
    kpi_summary,
)
from orderloom.quality.counts import row_count_audit
from orderloom.quality.identity import customer_identity_groups, merged_customers
from orderloom.quality.keys import key_integrity_audit
from orderloom.quality.reconciliation import metric_reconciliation
from orderloom.quality.strict import validated_orders
from orderloom.quality.values import (
    rejected_values,
    revenue_mismatches,
    zip_point_spread,
)
from orderloom.reports.churn import (
    churn_by_slice,
    churn_check,
    churn_window_sensitivity,
    monthly_churn_history,
)
from orderloom.reports.fulfilment import (
    delivery_performance,
    late_delivery_churn,
    order_status_funnel,
    payment_mix,
)
from orderloom.reports.places import geo_drilldown, state_sales_map, top_states
from orderloom.reports.products import (
    category_sales,
    segment_top_categories,
    seller_performance,
)
from orderloom.reports.retention import (
    cohort_heatmap,
    cohort_revenue,
    purchase_gap_percentiles,
    repeat_purchase_survival,
    retention_decay,
)
from orderloom.reports.sales import (
    daily_sales_trend,
    kpi_cards,
    monthly_sales,
    new_vs_returning_sales,
    sales_drilldown,
    segment_monthly_sales,
)
from orderloom.reports.segments import (
    clv_treemap,
    recency_frequency,
    segment_clv,
    segment_counts,
    segment_forecast,
    segment_migration,
)
from orderloom.reports.value import (
    clv_backtest,
    revenue_concentration,
    top_customers,
    winback_targets,
)
from orderloom.sources.profile import export_profile
from orderloom.streaming.buyers import (
    ActivitySpellStream,
    CohortStream,
    CustomerTotalsStream,
    stream_activity_spells,
    stream_cohort_retention,
    stream_customer_totals,
)
from orderloom.streaming.orders import (
    FactStream,
    RevenueStream,
    StatusStream,
    stream_fact_orders,
    stream_order_revenue,
    stream_order_status,
)
from orderloom.streaming.reporting import ReportingStream, stream_reporting_tables
from orderloom.streaming.sales import DailySalesStream, stream_daily_sales

QUERIES = {
    query.__name__: query
    for query in (
        export_profile,
        custom_settings_run,
        fact_orders,
        dim_customers_rfm,
        cohort_retention,
        geo_sales,
        kpi_summary,
        export_fact_csv,
        dashboard_files,
        clean_orders,
        order_time_formats,
        zip_centroids,
        item_totals,
        payment_totals,
        order_revenue,
        valid_sales,
        snapshot_date,
        customer_metrics,
        source_order_homes,
        rfm_scores,
        rfm_segments,
        churn_flag,
        customer_clv,
        customers_as_of,
        cohort_assignment,
        state_sales,
        state_churn,
        segment_counts,
        recency_frequency,
        segment_clv,
        clv_treemap,
        segment_migration,
        segment_forecast,
        top_customers,
        winback_targets,
        revenue_concentration,
        clv_backtest,
        churn_check,
        churn_by_slice,
        churn_window_sensitivity,
        monthly_churn_history,
        cohort_heatmap,
        retention_decay,
        cohort_revenue,
        purchase_gap_percentiles,
        repeat_purchase_survival,
        kpi_cards,
        monthly_sales,
        sales_drilldown,
        daily_sales_trend,
        segment_monthly_sales,
        new_vs_returning_sales,
        top_states,
        state_sales_map,
        geo_drilldown,
        order_status_funnel,
        delivery_performance,
        late_delivery_churn,
        payment_mix,
        category_sales,
        segment_top_categories,
        seller_performance,
        row_count_audit,
        key_integrity_audit,
        customer_identity_groups,
        merged_customers,
        rejected_values,
        revenue_mismatches,
        zip_point_spread,
        validated_orders,
        metric_reconciliation,
        approx_zip_centroids,
        approx_order_value_percentiles,
        approx_rfm_scores,
        approx_unique_customers,
        approx_active_customers,
        fact_orders_upsert,
        customer_table_refresh,
        customer_segment_history,
        stream_fact_orders,
        stream_order_revenue,
        stream_order_status,
        stream_daily_sales,
        stream_customer_totals,
        stream_activity_spells,
        stream_cohort_retention,
        stream_reporting_tables,
        churn_prediction,
        churn_risk_scoring,
        churn_factors,
        future_spend_prediction,
        customer_alive_probability,
        rfm_clusters,
        state_sales_forecast,
        state_sales_outlook,
    )
}

STREAMS = {
    job.name: job
    for job in (
        FactStream,
        RevenueStream,
        StatusStream,
        DailySalesStream,
        CustomerTotalsStream,
        ActivitySpellStream,
        CohortStream,
        ReportingStream,
    )
}
