"""Registry of all queries and jobs, keyed by name.

Each takes a SparkSession and a data directory and returns a DataFrame.
"""

from tillsight.plans import (
    analyses,
    audits,
    combined,
    dashboard,
    estimates,
    etl,
    loads,
    reports,
    uploads,
)
from tillsight.streaming import notifications as notification_streams
from tillsight.streaming import sales as sales_streams
from tillsight.streaming import uploads as upload_streams

JOBS = {
    job.__name__: job
    for job in (
        etl.daily_etl_job,
        etl.portfolio_etl_job,
        etl.outlet_etl_job,
        etl.catalog_registration_job,
        etl.daily_enriched,
        etl.monthly_summary,
        etl.mom_trends,
        etl.outlet_quality_report,
        etl.quality_status_counts,
        uploads.csv_etl_job,
        uploads.upload_to_dashboard_job,
        uploads.upload_trigger_job,
        uploads.csv_files_parsed,
        uploads.csv_schema_inference,
        uploads.file_restatement_diff,
        uploads.file_event_reconciliation,
        combined.combined_sources_job,
        reports.business_reports_job,
        reports.outlet_reports_job,
        reports.yoy_growth,
        reports.revenue_by_year_therapy,
        reports.mom_report,
        reports.weekend_pattern,
        reports.quarterly_rank,
        reports.underperformance,
        reports.underperformance_alerts,
        reports.revenue_share,
        reports.weekend_premium,
        dashboard.dashboard_refresh_job,
        dashboard.dashboard_panels_job,
        dashboard.available_years,
        dashboard.filtered_yoy_table,
        dashboard.filtered_revenue_by_therapy,
        dashboard.worst_quarters_top5,
        dashboard.worst_declining_months,
        dashboard.day_type_summary,
        dashboard.dashboard_kpis,
        dashboard.quarter_year_pivot,
        dashboard.executive_summary_text,
        loads.latest_day_upsert,
        loads.incremental_monthly_refresh,
        loads.year_backfill,
        audits.bad_row_quarantine,
        audits.calendar_mismatches,
        audits.missing_day_gaps,
        audits.reporting_lag,
        audits.restatement_impact,
        audits.closure_periods,
        audits.product_code_outages,
        audits.keying_error_suspects,
        analyses.therapy_mom_trends,
        analyses.dominant_therapy_days,
        analyses.product_code_revenue,
        analyses.concentration_risk,
        analyses.decline_attribution,
        analyses.therapy_decline_streaks,
        analyses.best_quarter_consistency,
        analyses.recurring_decline_months,
        analyses.level_shift_detection,
        analyses.trailing_baseline_flags,
        analyses.underperforming_spells,
        analyses.partial_periods,
        analyses.like_for_like_yoy,
        analyses.therapy_trend_slopes,
        analyses.region_chain_rollup,
        analyses.outlet_league_table,
        analyses.chain_peer_shortfall,
        analyses.outlet_pareto_classes,
        analyses.crisis_recovery,
        analyses.growth_bridge,
        analyses.hidden_monthly_drops,
        analyses.regional_shocks,
        analyses.mid_year_review,
        analyses.quarterly_sales_targets,
        analyses.weekday_demand_profile,
        estimates.approx_daily_sales_quantiles,
        estimates.approx_reporting_outlets,
        estimates.sampled_revenue_share,
        estimates.seasonal_index_fit,
        estimates.robust_baseline,
        estimates.outlet_mix_segments,
        estimates.monthly_demand_forecast,
        estimates.demand_outlook,
        estimates.underperformance_risk_model,
        estimates.week_ahead_risk,
        sales_streams.stream_monthly_summary,
        sales_streams.stream_quality_monitor,
        sales_streams.stream_underperformance_alerts,
        sales_streams.stream_silent_outlets,
        notification_streams.stream_arrival_dedup,
        notification_streams.stream_upload_bursts,
        upload_streams.upload_triggered_etl_stream,
        upload_streams.reupload_to_sql_job,
    )
}
