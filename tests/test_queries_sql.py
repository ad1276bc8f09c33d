"""Every job that has a SQL statement of its result is compared with it, run by DuckDB."""

import pytest

from same_rows import assert_same
from tablekit.plans import accounts, corrections, ledger, models, orders, quality, sales, seeds, warehouse

CASES = [
    (orders.customer_order_history_snapshot, orders.CUSTOMER_ORDER_HISTORY_SQL),
    (accounts.account_snapshot_timestamp, accounts.ACCOUNT_HISTORY_TIMESTAMP_SQL),
    (accounts.account_snapshot_check_cols, accounts.ACCOUNT_HISTORY_CHECK_COLS_SQL),
    (accounts.account_snapshot_check_all, accounts.ACCOUNT_HISTORY_CHECK_ALL_SQL),
    (accounts.snapshot_initial, accounts.SNAPSHOT_INITIAL_SQL),
    (accounts.snapshot_current_versions, accounts.SNAPSHOT_CURRENT_VERSIONS_SQL),
    (accounts.snapshot_point_in_time, accounts.SNAPSHOT_POINT_IN_TIME_SQL),
    (accounts.snapshot_restart_after_failure, accounts.ACCOUNT_HISTORY_TIMESTAMP_SQL),
    (accounts.account_extract_validate, accounts.ACCOUNT_EXTRACT_VALIDATE_SQL),
    (accounts.account_extract_ingest, accounts.ACCOUNT_EXTRACT_INGEST_SQL),
    (accounts.account_merge_upsert, accounts.ACCOUNT_MERGE_UPSERT_SQL),
    (accounts.partition_move_cleanup, accounts.PARTITION_MOVE_CLEANUP_SQL),
    (ledger.ledger_landing_ingest, ledger.LEDGER_LANDING_INGEST_SQL),
    (ledger.landing_partition_scan, ledger.LANDING_PARTITION_SCAN_SQL),
    (ledger.ledger_incremental_append, ledger.LEDGER_ALL_SQL),
    (ledger.ledger_insert_overwrite_by_day, ledger.LEDGER_BY_DAY_SQL),
    (ledger.ledger_merge_latest, ledger.LEDGER_CURRENT_SQL),
    (ledger.incremental_full_refresh, ledger.LEDGER_CURRENT_SQL),
    (ledger.incremental_catchup_batches, ledger.LEDGER_CURRENT_SQL),
    (ledger.incremental_restart_after_failure, ledger.LEDGER_CURRENT_SQL),
    (ledger.append_missing_columns, ledger.APPEND_MISSING_COLUMNS_SQL),
    (ledger.create_table_like_job, ledger.CREATE_TABLE_LIKE_SQL),
    (ledger.insert_into_job, ledger.LEDGER_ALL_SQL),
    (ledger.insert_overwrite_job, ledger.INSERT_OVERWRITE_SQL),
    (ledger.partitioned_table_write, ledger.LEDGER_BY_DAY_SQL),
    (ledger.clustered_table_write, ledger.LEDGER_CURRENT_SQL),
    (ledger.range_clustered_table_write, ledger.LEDGER_CURRENT_SQL),
    (ledger.lifecycle_retention_expire, ledger.LIFECYCLE_RETENTION_SQL),
    (ledger.ledger_dedup_deliveries, ledger.LEDGER_DEDUP_SQL),
    (ledger.late_rows_by_entry_day, ledger.LATE_ROWS_SQL),
    (ledger.top_accounts_by_rows, ledger.TOP_ACCOUNTS_SQL),
    (ledger.run_time_stamp, ledger.RUN_TIME_STAMP_SQL),
    (ledger.timestamp_add_units, ledger.TIMESTAMP_ADD_UNITS_SQL),
    (models.daily_revenue_model, models.DAILY_REVENUE_PER_ENTRY_RATE_SQL),
    (models.sql_model_scoped_settings, models.DAILY_REVENUE_PER_ENTRY_RATE_SQL),
    (models.materialize_table_job, models.DAILY_REVENUE_PER_ENTRY_RATE_SQL),
    (models.materialize_view_job, models.ACCOUNT_ACTIVITY_SQL),
    (models.ephemeral_model, models.EPHEMERAL_MODEL_SQL),
    (models.singular_test_ephemeral, models.SINGULAR_TEST_SQL),
    (models.staging_table_job, ledger.LEDGER_CURRENT_SQL),
    (models.replace_relation_job, models.ACCOUNT_DAY_TOTALS_FROM_LEDGER_SQL),
    (models.fx_rates_latest, models.FX_RATES_LATEST_SQL),
    (models.enforce_contract_job, models.ENFORCE_CONTRACT_SQL),
    (quality.data_tests_suite, quality.DATA_TESTS_SUITE_SQL),
    (quality.unique_key_test, quality.UNIQUE_KEY_TEST_SQL),
    (quality.relationships_test, quality.RELATIONSHIPS_TEST_SQL),
    (quality.accepted_values_test, quality.ACCEPTED_VALUES_TEST_SQL),
    (quality.not_null_test, quality.NOT_NULL_TEST_SQL),
    (quality.scd_id_hash, quality.SCD_ID_HASH_SQL),
    (quality.relations_equal_diff, quality.RELATIONS_EQUAL_DIFF_SQL),
    (quality.bulk_overwrite_job, quality.BULK_OVERWRITE_SQL),
    (quality.order_data_tests, quality.ORDER_DATA_TESTS_SQL),
    (seeds.seed_csv_load, seeds.SEED_CSV_LOAD_SQL),
    (seeds.seed_reload, seeds.SEED_CSV_LOAD_SQL),
    (seeds.seed_column_overrides, seeds.SEED_COLUMN_OVERRIDES_SQL),
    (seeds.seed_type_inference, seeds.SEED_TYPE_INFERENCE_SQL),
    (accounts.account_snapshot_partitioned, accounts.ACCOUNT_SNAPSHOT_PARTITIONED_SQL),
    (accounts.account_history_partitioned_restart, accounts.ACCOUNT_SNAPSHOT_PARTITIONED_SQL),
    (accounts.account_change_log, accounts.ACCOUNT_CHANGE_LOG_SQL),
    (ledger.account_ledger_newest_first, ledger.LEDGER_CURRENT_SQL),
    (seeds.seed_lines_malformed, seeds.SEED_LINES_MALFORMED_SQL),
    (accounts.snapshot_add_columns, accounts.SNAPSHOT_ADD_COLUMNS_SQL),
    (models.ledger_with_account_version, models.LEDGER_WITH_ACCOUNT_VERSION_SQL),
    (models.revenue_by_tier_asof, models.REVENUE_BY_TIER_ASOF_SQL),
    (quality.table_profile, quality.TABLE_PROFILE_SQL),
    (sales.sales_wide_table, sales.SALES_WIDE_TABLE_SQL),
    (sales.sales_cube, sales.SALES_CUBE_SQL),
    (corrections.revenue_restatements, corrections.REVENUE_RESTATEMENTS_SQL),
    (corrections.ledger_merge_partition_moves, corrections.LEDGER_PARTITION_MOVES_SQL),
    (warehouse.warehouse_build, warehouse.WAREHOUSE_BUILD_SQL),
    (quality.persist_docs_comments, quality.PERSIST_DOCS_COMMENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, small, job, sql):
    assert_same(job(spark, small), sql, small)
