"""Physical plan properties that keep the jobs scalable."""

from __future__ import annotations

from eventflow.plans import  table_jobs


def plan_of(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshot_broadcasts_the_file_list(spark, sf001):
    plan = plan_of(table_jobs.table_snapshot(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_of(table_jobs.unique_users(spark, sf001))
    scan = [line for line in plan.splitlines() if "event_store.parquet" in line][0]
    assert "user_id" in scan and "event_type" not in scan and "amount" not in scan
