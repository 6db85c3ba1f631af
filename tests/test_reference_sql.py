"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, rows_of
from tests.conftest import duck, tables_dir
from tillroll.plans import checks, cleaning, reporting, warehouse_jobs

PAIRS = {
    "dedup_exact": (cleaning.run_dedup_exact, cleaning.FIRST_OF_EQUAL_LINES_SQL),
    "drop_null_customer": (cleaning.run_drop_null_customer, cleaning.LINES_WITH_CUSTOMER_SQL),
    "drop_null_description": (cleaning.run_drop_null_description, cleaning.LINES_WITH_DESCRIPTION_SQL),
    "cast_types": (cleaning.run_cast_types, cleaning.TYPED_FIELDS_SQL),
    "drop_cancelled": (cleaning.run_drop_cancelled, cleaning.NOT_CANCELLED_SQL),
    "filter_positive": (cleaning.run_filter_positive, cleaning.POSITIVE_LINES_SQL),
    "filter_quantity_cap": (cleaning.run_filter_quantity_cap, cleaning.WITHIN_QUANTITY_CAP_SQL),
    "line_total": (cleaning.run_line_total, cleaning.LINE_AMOUNTS_SQL),
    "time_features": (cleaning.run_time_features, cleaning.TIME_FEATURES_SQL),
    "normalize_text": (cleaning.run_normalize_text, cleaning.NORMALIZED_TEXT_SQL),
    "clean_transactions": (cleaning.run_clean_transactions, cleaning.CLEAN_LINES_SQL),
    "rejected_lines": (cleaning.run_rejected_lines, cleaning.REJECTED_LINES_SQL),
    "cleaning_funnel": (cleaning.run_cleaning_funnel, cleaning.CLEANING_FUNNEL_SQL),
    "stored_total_amount": (cleaning.run_stored_total_amount, cleaning.STORED_AMOUNTS_SQL),
    "dim_dates": (cleaning.run_dim_dates, cleaning.BATCH_DATES_SQL),
    "dim_customers": (cleaning.run_dim_customers, cleaning.BATCH_CUSTOMERS_SQL),
    "dim_products": (cleaning.run_dim_products, cleaning.BATCH_PRODUCTS_SQL),
    "monthly_metrics": (reporting.run_monthly_metrics, reporting.MONTHLY_METRICS_SQL),
    "hot_key_report": (reporting.run_hot_key_report, reporting.HOT_KEYS_SQL),
    "customer_repeat_purchase": (reporting.run_customer_repeat_purchase, reporting.REPEAT_PURCHASES_SQL),
    "revenue_yoy": (reporting.run_revenue_yoy, reporting.REVENUE_YOY_SQL),
    "revenue_mom": (reporting.run_revenue_mom, reporting.REVENUE_MOM_SQL),
    "revenue_qoq": (reporting.run_revenue_qoq, reporting.REVENUE_QOQ_SQL),
    "top_products": (reporting.run_top_products, reporting.TOP_PRODUCTS_SQL),
    "customer_segments": (reporting.run_customer_segments, reporting.CUSTOMER_SEGMENTS_SQL),
    "country_performance": (reporting.run_country_performance, reporting.COUNTRY_PERFORMANCE_SQL),
    "category_trends": (reporting.run_category_trends, reporting.CATEGORY_TRENDS_SQL),
    "weekday_sales": (reporting.run_weekday_sales, reporting.WEEKDAY_SALES_SQL),
    "product_frequency": (reporting.run_product_frequency, reporting.PRODUCT_FREQUENCY_SQL),
    "facts_between_dates": (reporting.run_facts_between_dates, reporting.FACTS_IN_RANGE_SQL),
    "facts_enriched": (reporting.run_facts_enriched, reporting.ENRICHED_FACTS_SQL),
    "table_row_counts": (reporting.run_table_row_counts, reporting.TABLE_ROW_COUNTS_SQL),
    "profile_nulls": (checks.run_profile_nulls, checks.NULL_COUNTS_SQL),
    "profile_duplicates": (checks.run_profile_duplicates, checks.DUPLICATE_LINES_SQL),
    "profile_cardinality": (checks.run_profile_cardinality, checks.DISTINCT_VALUES_SQL),
    "profile_date_range": (checks.run_profile_date_range, checks.DATE_RANGE_SQL),
    "warehouse_validation_report": (checks.run_warehouse_validation_report, checks.STORED_WAREHOUSE_MEASURES_SQL),
    "validate_warehouse": (checks.run_validate_warehouse, checks.LOADED_WAREHOUSE_MEASURES_SQL),
    "constraint_violations": (checks.run_constraint_violations, checks.CONSTRAINT_BREACHES_SQL),
    "foreign_key_orphans": (checks.run_foreign_key_orphans, checks.ORPHAN_KEYS_SQL),
    "repeated_load_check": (checks.run_repeated_load_check, checks.REPEATED_FACTS_BY_MONTH_SQL),
    "load_run": (warehouse_jobs.run_load_run, warehouse_jobs.LOAD_COUNTERS_SQL),
    "surrogate_keys": (warehouse_jobs.run_surrogate_keys, warehouse_jobs.NEW_PRODUCT_KEYS_SQL),
    "fact_resolve_keys": (warehouse_jobs.run_fact_resolve_keys, warehouse_jobs.RESOLVED_FACTS_SQL),
    "monthly_refresh": (warehouse_jobs.run_monthly_refresh, reporting.MONTHLY_METRICS_SQL),
    "clustered_write": (warehouse_jobs.run_clustered_write, warehouse_jobs.CLUSTERED_FACTS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_reference_sql(spark, name, scale):
    folder = tables_dir(scale)
    job, sql = PAIRS[name]
    df = job(spark, folder)
    con = duck(folder)
    expected = con.sql(sql)
    assert df.columns == expected.columns
    assert_same_rows(rows_of(df), expected.fetchall(), df.columns)


def test_batch_reload_matches_reference_sql(spark):
    folder = tables_dir("sf0.001")
    df = warehouse_jobs.run_load_batch_rerun(spark, folder)
    expected = duck(folder).sql(warehouse_jobs.FACTS_PER_BATCH_SQL)
    assert_same_rows(rows_of(df), expected.fetchall(), df.columns)
