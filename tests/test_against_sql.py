"""Check that every deterministic job matches its SQL definition run in DuckDB."""

import pytest

from tests.support import assert_matches_sql
from tillhouse.definitions import build_table_sql
from tillhouse.jobs import JOBS

# SQL definitions whose name differs from the job name.
SQL_DEFINITION_BY_JOB = {
    "land_partition": "landed_order_lines",
    "land_snapshot": "landed_snapshot_lines",
    "scan_orders_csv": "scanned_orders",
    "scan_products_jsonl": "scanned_products",
    "scan_users_jsonl": "scanned_users",
    "register_bronze_tables": "bronze_counts",
    "refresh_lake": "lake_summary",
    "resume_refresh": "resumed_lake_summary",
    "clean_orders": "orders_clean",
    "clean_products": "products_clean",
    "clean_users": "users_clean",
    "quarantine_rejected_orders": "rejected_orders",
    "build_dim_date": "dim_date",
    "build_dim_product": "dim_product",
    "build_dim_customer": "dim_customer",
    "build_fact_sales": "fact_sales",
    "build_fact_sales_lossless": "fact_sales_lossless",
    "partition_fact_by_month": "fact_month_totals",
    "star_join": "sales_wide",
    "export_reports": "export_summary",
    "run_quality_checks": "quality_checks",
    "check_row_counts": "order_row_counts",
    "check_return_flag": "unflagged_returns",
    "check_return_signs": "return_signs",
    "check_orphan_products": "orphan_product_count",
    "check_orphan_customers": "orphan_customer_count",
    "check_total_revenue": "total_revenue",
    "check_fact_joins": "fact_join_effects",
    "check_residual_anomalies": "residual_anomalies",
    "check_country_domain": "country_domain",
    "check_unknown_member_impact": "unknown_member_impact",
    "check_primary_keys": "repeated_keys",
    "reconcile_layers": "layer_reconciliation",
    "find_orphans": "orphan_ids",
    "flag_price_outliers": "price_outliers",
    "suggest_country_aliases": "alias_suggestions",
    "profile_missing": "missing_values",
    "profile_unreadable_values": "unreadable_patterns",
    "profile_anomalies": "raw_anomalies",
    "profile_date_formats": "date_formats",
    "profile_duplicates": "repeated_invoice_lines",
    "profile_values": "raw_spellings",
    "profile_missing_by_group": "missing_brands",
    "profile_catalog": "catalog_faults",
    "profile_raw_orphans": "raw_orphan_totals",
    "profile_rule_overlap": "rule_overlap",
    "profile_order_uploads": "order_upload_faults",
    "profile_ingestion_days": "ingestion_days",
    "merge_new_order_days": "merged_orders",
    "upsert_dim_product": "upserted_products",
    "sync_dim_customer": "customer_changes",
    "restate_monthly_revenue": "restated_revenue",
    "advance_lake_by_day": "daily_progress",
    "recover_quarantined_orders": "recovered_orders",
    "refresh_after_rule_change": "rule_change_runs",
    "build_keyed_dim_customer": "keyed_customers",
    "complete_invoice_lines": "completed_lines",
    "explain_revenue_change": "revenue_effects",
    "match_returns_to_sales": "matched_returns",
    "products_bought_together": "product_partners",
    "stream_clean_orders": "orders_clean",
    "stream_fact_sales": "fact_sales",
    "stream_daily_revenue": "daily_revenue",
    "stream_basket_totals": "basket_totals",
    "stream_quality_counts": "quality_counts",
    "stream_top_customers": "leaderboard",
}
# Jobs that reuse a table's SQL definition with different input feeds.
SQL_WITH_FEED_OVERRIDES = {
    "load_lake_from_files": build_table_sql(
        "loaded_lake_summary",
        orders_raw="latest_orders",
        products_raw="scanned_products",
        users_raw="scanned_users",
    ),
    "refresh_after_new_snapshots": build_table_sql(
        "fact_sales", products_raw="products_next", users_raw="users_next"
    ),
    "publish_reconciled_reports": build_table_sql(
        "report_rows",
        fact_sales="fact_sales_lossless",
        dim_product="keyed_products",
        dim_customer="keyed_customers",
    ),
    "replay_replaced_days": build_table_sql("orders_clean", orders_raw="latest_orders"),
    "stream_order_files": build_table_sql("orders_clean", orders_raw="scanned_orders"),
}
# These jobs are tested separately, as are the estimation and model jobs.
JOBS_WITHOUT_SQL = {
    "import_delivery",
    "watch_landing_folder",
    "link_duplicate_customers",
}


def get_job_names(*modules: str) -> list[str]:
    names = (name for name, job in JOBS.items() if job.__module__.endswith(modules))
    return [name for name in names if name not in JOBS_WITHOUT_SQL]


WRITE_JOBS = get_job_names(
    "landing", "refresh", "tables", "reconciled", "daily", "incremental"
)
STREAMING_JOBS = get_job_names("streaming.jobs")
READ_JOBS = get_job_names("reports", "quality", "profiles", "insights")


def statement(job_name: str) -> str:
    return SQL_WITH_FEED_OVERRIDES.get(job_name) or build_table_sql(
        SQL_DEFINITION_BY_JOB.get(job_name, job_name)
    )


@pytest.mark.parametrize("name", READ_JOBS)
def test_read_job_matches_sql_on_prebuilt_lake(spark, medium_dir, built, name):
    result_df = JOBS[name](spark, medium_dir, built.lake.root)
    assert_matches_sql(result_df, medium_dir, statement(name))


@pytest.mark.parametrize(
    "name",
    [
        "load_lake_from_files",
        "export_reports",
        "run_quality_checks",
        "reconcile_layers",
        "cleaning_funnel",
        "merge_new_order_days",
        "advance_lake_by_day",
        "recover_quarantined_orders",
        "explain_revenue_change",
        "category_brand_rollup",
        "stream_daily_revenue",
        *get_job_names("profiles"),
    ],
)
def test_job_matches_sql_on_empty_feeds(spark, empty_dir, name):
    assert_matches_sql(JOBS[name](spark, empty_dir), empty_dir, statement(name))
