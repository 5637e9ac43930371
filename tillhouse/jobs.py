"""The jobs that the command line offers, by the stage of the warehouse they belong to.

Each is a function of a session and a source folder that returns a DataFrame. Those that write also take
``warehouse_dir``, and all further parameters are keywords with defaults.
"""

from tillhouse.analytics import (
    analysis,
    customers,
    distributions,
    features,
    forecast,
    orders,
    pairs,
    products,
    profile,
    regression,
    report,
    rfm,
    sales,
    sketches,
)
from tillhouse.plans import (
    audit,
    catch_up,
    daily,
    first_build,
    landing,
    maintenance,
    mart,
    ods,
    slicing,
    source_load,
    upserts,
)
from tillhouse.quality import gate, mismatches, reports
from tillhouse.streaming import corrections, ingest, summaries

JOBS = {
    "source load": (
        source_load.source_load_job,
        source_load.source_load_customers,
        source_load.source_load_orders,
        source_load.source_load_items,
    ),
    "landing": (
        landing.landing_job,
        landing.landing_items,
        landing.landing_orders,
        landing.landing_customers,
        landing.landing_cascade,
        landing.landing_whole_orders,
        landing.landing_initial_load,
        landing.staging_customers,
        slicing.landing_time_slices,
        slicing.landing_id_slices,
        slicing.landing_pages,
        catch_up.landing_catch_up,
    ),
    "cleansing": (
        ods.ods_job,
        ods.ods_customer,
        ods.ods_product,
        ods.ods_salesorder,
        ods.ods_salesorderitem,
        ods.ods_orphan_purge,
        ods.ods_rejected_rows,
        ods.items_by_sku,
        ods.customer_min_merge,
    ),
    "mart": (mart.mart_job, mart.simple_warehouse_job),
    "chains": (
        first_build.warehouse_first_build,
        daily.warehouse_cumulative_run,
        daily.warehouse_daily_run,
    ),
    "merges": (
        upserts.ods_upsert_job,
        upserts.upsert_customers,
        upserts.upsert_products,
        upserts.upsert_orders,
        upserts.upsert_items,
        upserts.upsert_mart,
        audit.load_audit_merge,
    ),
    "maintenance": (
        maintenance.mart_hash_partition,
        maintenance.landing_consolidate,
        maintenance.mart_export,
    ),
    "quality": (
        gate.load_gate,
        reports.dq_landing_report,
        reports.dq_cleansed_report,
        reports.dq_mart_report,
        reports.dq_orphan_counts,
        reports.dq_stranded_items,
        reports.dq_duplicate_keys,
        reports.dq_constraint_violations,
        reports.dq_flat_validation,
        reports.dq_dirty_text,
        mismatches.dq_line_total_mismatches,
        mismatches.dq_timestamp_mismatches,
        mismatches.dq_order_reconciliation,
        mismatches.load_diff,
    ),
    "analysis": (
        analysis.analysis_job,
        features.mart_features,
        rfm.customer_rfm,
        rfm.rfm_segment_counts,
        rfm.top_customers,
        rfm.rfm_clusters,
        customers.gender_breakdown,
        customers.top_email_domains,
        customers.cohort_retention,
        orders.order_size_breakdown,
        orders.order_line_arrays,
        orders.order_size_rolling,
        sales.sales_monthly,
        sales.sales_weekly,
        sales.sales_trend,
        sales.sales_by_weekday,
        sales.sales_by_local_time,
        sales.daily_sales_rolling,
        sales.weekly_sales_rolling,
        products.product_totals,
        products.top_products,
        products.products_bought_together,
        products.product_identity_groups,
    ),
    "statistics": (
        distributions.describe_numeric,
        distributions.top_totals_histogram,
        distributions.top_prices_boxplot,
        distributions.numeric_density,
        distributions.mart_sample,
        regression.correlation_matrix,
        regression.price_total_regression,
        regression.regression_coefficient_tests,
        regression.regression_line,
        regression.regression_diagnostics,
        pairs.rank_correlations,
        pairs.pair_histograms,
        profile.profile_columns,
        profile.profile_top_values,
        report.profile_report,
        sketches.approx_monthly_distincts,
        sketches.approx_quantiles,
        sketches.approx_frequent_keys,
        forecast.weekly_sales_forecast,
        forecast.weekly_forecast_diagnostics,
        forecast.weekly_model_uncertainty,
        forecast.product_sales_forecast,
    ),
    "streams": (
        ingest.stream_export_ingest,
        ingest.stream_item_upsert,
        ingest.stream_quality_windows,
        ingest.stream_order_enrichment,
        corrections.stream_product_dimension,
        corrections.stream_order_totals,
        summaries.stream_monthly_summary,
        summaries.stream_customer_totals,
    ),
}
