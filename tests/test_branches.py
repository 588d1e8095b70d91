"""Tests for running job branches in parallel."""

import threading
import time

import pytest

from afterbell.plans import branches


def test_branches_inherit_job_group_and_use_separate_scheduler_pools(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(2, timeout=60)

    def get_local_properties():
        barrier.wait()
        return [
            sc.getLocalProperty(name)
            for name in ("spark.jobGroup.id", "spark.scheduler.pool")
        ]

    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        results = branches.run_in_parallel(
            spark, {"one": get_local_properties, "two": get_local_properties}
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert results == {"one": ["nightly", "one"], "two": ["nightly", "two"]}
    assert sc.getLocalProperty("spark.scheduler.pool") is None


def test_reports_all_branch_failures(spark):
    with pytest.raises(ZeroDivisionError) as exc_info:
        branches.run_in_parallel(
            spark, {"fine": list, "one": lambda: 1 / 0, "two": lambda: {}["key"]}
        )
    assert exc_info.value.__notes__ == ["in the branch one", "two failed too: 'key'"]


def test_interrupt_cancels_running_spark_jobs(spark, monkeypatch):
    original_wait = branches.wait

    def interrupt_wait(futures, timeout=None):
        if timeout is None:
            raise KeyboardInterrupt
        return original_wait(futures, timeout)

    monkeypatch.setattr(branches, "wait", interrupt_wait)
    five_minute_df = spark.range(3000, numPartitions=1).selectExpr(
        "reflect('java.lang.Thread', 'sleep', 100L)"
    )
    start_time = time.monotonic()
    with pytest.raises(KeyboardInterrupt):
        branches.run_in_parallel(spark, {"slow": five_minute_df.collect})
    assert time.monotonic() - start_time < 120
