"""Job registry. Each job takes a SparkSession and the source directory, and returns a DataFrame.

Jobs that write tables also accept ``warehouse_dir``; without it they write to scratch space.
"""

from lodgemart.identity import consolidation, contacts, matching, names
from lodgemart.incremental import (
    bookings,
    high_water_mark,
    monthly_revenue,
    profiles,
    star_refresh,
)
from lodgemart.learning import (
    arrivals,
    cancellations,
    marketing_mix,
    recommendations,
    segments,
)
from lodgemart.marts import star
from lodgemart.plans import build, catalog
from lodgemart.quality import (
    cleaning_audits,
    feed_audits,
    key_audits,
    profile,
    row_audits,
    suite,
)
from lodgemart.reports import (
    baskets,
    customers,
    estimates,
    exchange,
    headline,
    hotels,
    marketing,
    restaurants,
    rooms,
)
from lodgemart.sources import landing
from lodgemart.staging import layer
from lodgemart.streaming import appends, states, totals

JOB_GROUPS = {
    "Loading": (
        landing.ingest_landing_files,
        landing.ingest_quarantine,
        landing.ingest_booking_records,
    ),
    "Staging": (
        layer.stg_bookings,
        layer.stg_customers,
        layer.stg_pos_transactions,
        layer.stg_marketing_performance,
    ),
    "Star schema": (
        star.dim_customer,
        star.dim_hotel,
        star.dim_product,
        star.dim_campaign,
        star.fact_bookings,
        star.fact_pos_transactions,
        star.fact_marketing_daily,
        build.star_schema_build,
        build.gated_build,
        build.unknown_member_star,
        catalog.publish_catalog,
    ),
    "Data tests and audits": (
        suite.data_test_suite,
        suite.data_test_failures,
        profile.raw_column_profile,
        cleaning_audits.text_cleanup_audit,
        cleaning_audits.booking_code_audit,
        cleaning_audits.pos_code_audit,
        cleaning_audits.pos_list_audit,
        cleaning_audits.email_audit,
        cleaning_audits.safe_cast_audit,
        cleaning_audits.pos_date_audit,
        cleaning_audits.date_order_evidence,
        cleaning_audits.implied_fx_rates,
        row_audits.pos_dedupe,
        row_audits.pos_amount_backfill,
        row_audits.booking_quality_flags,
        row_audits.discarded_customer_profiles,
        row_audits.accepted_values_report,
        key_audits.surrogate_keys,
        key_audits.duplicate_key_report,
        key_audits.fallback_key_report,
        key_audits.layer_reconciliation,
        feed_audits.feed_delivery_report,
    ),
    "Change feeds": (
        high_water_mark.watermark_append,
        bookings.merge_fact_bookings,
        bookings.booking_snapshot_diff,
        monthly_revenue.incremental_monthly_revenue,
        profiles.customer_scd1_upsert,
        profiles.customer_scd2_history,
        profiles.revenue_by_tier_at_booking,
        profiles.late_customer_rekey,
        star_refresh.incremental_star_refresh,
    ),
    "Streams": (
        appends.stream_landing_ingest,
        appends.stream_fact_bookings,
        states.stream_booking_state,
        states.stream_best_profile,
        states.stream_marketing_daily,
        totals.stream_pos_daily_sales,
        totals.stream_cancellation_windows,
    ),
    "Reports": (
        headline.revenue_by_hotel_month,
        headline.fb_spend_per_booking,
        headline.fb_spend_by_hotel,
        headline.completion_by_channel,
        headline.roas_by_campaign,
        hotels.hotel_daily_scorecard,
        hotels.hotel_profile,
        rooms.nightly_rooms_sold,
        rooms.revenue_cube,
        rooms.booking_pace,
        rooms.weekday_stay_pattern,
        exchange.daily_fx_revenue,
        restaurants.in_stay_spend,
        restaurants.pos_sales_trend,
        restaurants.top_products,
        restaurants.price_outliers,
        baskets.product_pairs,
        baskets.frequent_item_sets,
        customers.customer_value,
        customers.rfm_scores,
        customers.cohort_retention,
        customers.overlapping_stays,
        marketing.marketing_funnel,
        marketing.spend_elasticity,
        estimates.approx_distinct_diners,
        estimates.approx_spend_quantiles,
        estimates.approx_heavy_customers,
    ),
    "Duplicate customers": (
        contacts.customer_identity_clusters,
        names.similar_customer_names,
        matching.customer_match_model,
        consolidation.consolidate_customers,
    ),
    "Models": (
        arrivals.arrivals_forecast,
        cancellations.cancellation_model,
        segments.guest_segments,
        recommendations.product_recommendations,
        marketing_mix.marketing_mix_attribution,
        marketing_mix.source_market_attribution,
    ),
}
JOBS = {job.__name__: job for jobs in JOB_GROUPS.values() for job in jobs}
