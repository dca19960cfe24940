"""Plan checks: filters and projections reach the scan, native operators stay in the JVM,
no job pairs every row with every other."""

from __future__ import annotations

import pytest

from eventkit.plans import actions, files, messages, orders, sensors
from eventkit.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_nested_projection_and_filter_pushed(spark, small_dir):
    plan = _plan(files.parquet_projection_read(spark, small_dir))
    assert "LessThan(source.src_partition,5)" in plan
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "src_offset" not in schema and "reading_ts" in schema


def test_topic_filter_pushed(spark, small_dir):
    plan = _plan(messages.json_path_extract(spark, small_dir))
    assert "EqualTo(topic,app_start)" in plan


def test_date_range_reaches_the_scan(spark, small_dir):
    plan = _plan(orders.warehouse_uv_pv(spark, small_dir, "20260303", "20260305"))
    assert "GreaterThanOrEqual(p_date,20260303)" in plan and "LessThanOrEqual(p_date,20260305)" in plan


def test_partition_range_pruned(spark, small_dir, tmp_path):
    table = spark.read.parquet(f"{small_dir}/goods_orders.parquet")
    table.write.partitionBy("p_date").parquet(f"{tmp_path}/goods_orders.parquet")
    plan = _plan(orders.warehouse_uv_pv(spark, str(tmp_path), "20260303", "20260305"))
    assert "PartitionFilters: [isnotnull(p_date" in plan and "20260303" in plan


@pytest.mark.parametrize("job", [sensors.hot_streak_once_alerts, sensors.device_rolling_max,
                                 sensors.trailing_minute_stats, actions.user_sessions,
                                 actions.action_pair_alerts, actions.cumulative_daily_uv,
                                 orders.window_join_orders, orders.interval_join_orders])
def test_native_and_no_pairing_of_all_rows(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for python_stage in ("MapInPandas", "FlatMapGroupsInPandas", "ArrowEvalPython",
                         "BatchEvalPython"):
        assert python_stage not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_windows_of_devices_take_more_tasks_for_more_readings(spark, small_dir, monkeypatch):
    monkeypatch.setattr(sensors, "ROWS_PER_TASK", 100)
    rows = read_table(spark, small_dir, "sensor_readings").count()
    assert sensors.device_window_summary(spark, small_dir).rdd.getNumPartitions() == -(-rows // 100) > 8
