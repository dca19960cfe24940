"""Every job that has an SQL statement of its result gives the same rows as that SQL in DuckDB."""

from __future__ import annotations

import pytest

from eventkit.plans import actions, calls, files, messages, orders, payments, sensors
from oracle import assert_same, duck, duck_rows, spark_rows

CASES = [
    (sensors.bounded_streaks_by_window, sensors.BOUNDED_STREAKS_BY_WINDOW_SQL),
    (sensors.device_arrival_window_avg, sensors.DEVICE_ARRIVAL_WINDOW_AVG_SQL),
    (sensors.device_daily_alert_summary, sensors.DEVICE_DAILY_ALERT_SUMMARY_SQL),
    (sensors.device_rolling_max, sensors.DEVICE_ROLLING_MAX_SQL),
    (sensors.device_window_summary, sensors.DEVICE_WINDOW_SUMMARY_SQL),
    (sensors.early_fire_every_n_rows, sensors.EARLY_FIRE_EVERY_N_ROWS_SQL),
    (sensors.hot_streak_once_alerts, sensors.HOT_STREAK_ONCE_ALERTS_SQL),
    (sensors.idle_device_window_counts, sensors.IDLE_DEVICE_WINDOW_COUNTS_SQL),
    (sensors.integer_avg_temperature, sensors.INTEGER_AVG_TEMPERATURE_SQL),
    (sensors.late_reading_report, sensors.LATE_READING_REPORT_SQL),
    (sensors.partition_by_parity, sensors.PARTITION_BY_PARITY_SQL),
    (sensors.running_sums_rows_and_range, sensors.RUNNING_SUMS_ROWS_AND_RANGE_SQL),
    (sensors.threshold_alert_messages, sensors.THRESHOLD_ALERT_MESSAGES_SQL),
    (sensors.trailing_minute_stats, sensors.TRAILING_MINUTE_STATS_SQL),
    (actions.action_funnel, actions.ACTION_FUNNEL_SQL),
    (actions.action_pair_alerts, actions.ACTION_PAIR_ALERTS_SQL),
    (actions.assign_snowflake_ids, actions.ASSIGN_SNOWFLAKE_IDS_SQL),
    (actions.bitmap_distinct_users, actions.BITMAP_DISTINCT_USERS_SQL),
    (actions.bloom_running_distinct, actions.BLOOM_RUNNING_DISTINCT_SQL),
    (actions.concat_user_actions, actions.CONCAT_USER_ACTIONS_SQL),
    (actions.count_with_ttl, actions.COUNT_WITH_TTL_SQL),
    (actions.cumulative_daily_uv, actions.CUMULATIVE_DAILY_UV_SQL),
    (actions.exact_distinct_users, actions.EXACT_DISTINCT_USERS_SQL),
    (actions.local_day_counts, actions.LOCAL_DAY_COUNTS_SQL),
    (actions.periodic_action_flush, actions.PERIODIC_ACTION_FLUSH_SQL),
    (actions.region_hop_counts, actions.REGION_HOP_COUNTS_SQL),
    (actions.time_of_day_json, actions.TIME_OF_DAY_JSON_SQL),
    (actions.user_count_windows, actions.USER_COUNT_WINDOWS_SQL),
    (actions.user_rule_set_alerts, actions.USER_RULE_SET_ALERTS_SQL),
    (actions.user_retention, actions.USER_RETENTION_SQL),
    (actions.user_sessions, actions.USER_SESSIONS_SQL),
    (actions.weekly_active_users, actions.WEEKLY_ACTIVE_USERS_SQL),
    (payments.async_customer_lookup, payments.ASYNC_CUSTOMER_LOOKUP_SQL),
    (payments.customer_totals_changelog, payments.CUSTOMER_TOTALS_CHANGELOG_SQL),
    (payments.dedup_join_payments, payments.DEDUP_JOIN_PAYMENTS_SQL),
    (payments.first_payment_per_id, payments.FIRST_PAYMENT_PER_ID_SQL),
    (payments.known_customer_ids, payments.KNOWN_CUSTOMER_IDS_SQL),
    (payments.largest_payments_page, payments.LARGEST_PAYMENTS_PAGE_SQL),
    (payments.large_payments_with_names, payments.LARGE_PAYMENTS_WITH_NAMES_SQL),
    (payments.materialize_changelog, payments.MATERIALIZE_CHANGELOG_SQL),
    (payments.paying_shoppers, payments.PAYING_SHOPPERS_SQL),
    (payments.payment_amount_casts, payments.PAYMENT_AMOUNT_CASTS_SQL),
    (payments.rate_snapshot_as_of, payments.RATE_SNAPSHOT_AS_OF_SQL),
    (payments.repeat_rows_twice, payments.REPEAT_ROWS_TWICE_SQL),
    (payments.salary_first_match_lookup, payments.SALARY_FIRST_MATCH_LOOKUP_SQL),
    (payments.shopper_name_parts, payments.SHOPPER_NAME_PARTS_SQL),
    (payments.shopper_pages_by_key, payments.SHOPPER_PAGES_BY_KEY_SQL),
    (payments.signup_plus_999_days, payments.SIGNUP_PLUS_999_DAYS_SQL),
    (payments.upsert_latest_payment, payments.UPSERT_LATEST_PAYMENT_SQL),
    (orders.area_order_stats, orders.AREA_ORDER_STATS_SQL),
    (orders.auto_review_after_timeout, orders.AUTO_REVIEW_AFTER_TIMEOUT_SQL),
    (orders.interval_join_orders, orders.INTERVAL_JOIN_ORDERS_SQL),
    (orders.order_fulfilment, orders.ORDER_FULFILMENT_SQL),
    (orders.order_epoch_conversions, orders.ORDER_EPOCH_CONVERSIONS_SQL),
    (orders.review_word_count, orders.REVIEW_WORD_COUNT_SQL),
    (orders.running_total_per_product, orders.RUNNING_TOTAL_PER_PRODUCT_SQL),
    (orders.server_clock_zones, orders.SERVER_CLOCK_ZONES_SQL),
    (orders.status_code_labels, orders.STATUS_CODE_LABELS_SQL),
    (orders.top3_products_per_area, orders.TOP3_PRODUCTS_PER_AREA_SQL),
    (orders.warehouse_minute_counts, orders.WAREHOUSE_MINUTE_COUNTS_SQL),
    (orders.warehouse_uv_pv, orders.WAREHOUSE_UV_PV_SQL),
    (orders.window_cogroup_orders, orders.WINDOW_COGROUP_ORDERS_SQL),
    (orders.window_join_orders, orders.WINDOW_JOIN_ORDERS_SQL),
    (orders.window_left_join_orders, orders.WINDOW_LEFT_JOIN_ORDERS_SQL),
    (orders.window_right_join_orders, orders.WINDOW_RIGHT_JOIN_ORDERS_SQL),
    (calls.call_gap_since_first, calls.CALL_GAP_SINCE_FIRST_SQL),
    (calls.call_gap_since_previous, calls.CALL_GAP_SINCE_PREVIOUS_SQL),
    (calls.peak_concurrent_calls, calls.PEAK_CONCURRENT_CALLS_SQL),
    (messages.activation_counts_per_minute, messages.ACTIVATION_COUNTS_PER_MINUTE_SQL),
    (messages.log_line_regex, messages.LOG_LINE_REGEX_SQL),
    (messages.people_top2_ages, messages.PEOPLE_TOP2_AGES_SQL),
    (messages.split_alerts_by_priority, messages.SPLIT_ALERTS_BY_PRIORITY_SQL),
    (messages.tag_log_lines, messages.TAG_LOG_LINES_SQL),
    (files.compact_small_files, files.COMPACT_SMALL_FILES_SQL),
    (files.parquet_projection_read, files.PARQUET_PROJECTION_READ_SQL),
    (files.write_daily_buckets, files.WRITE_DAILY_BUCKETS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_small_tables(spark, small_dir, job, sql):
    assert_same(spark_rows(job(spark, small_dir)), duck_rows(duck(small_dir), sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd_dir, job, sql):
    assert_same(spark_rows(job(spark, odd_dir)), duck_rows(duck(odd_dir), sql))
