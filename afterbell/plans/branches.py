"""Run independent parts of a job concurrently to keep the cluster busy while one of them plans or commits."""

import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor, wait

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_in_parallel[Result](
    spark: SparkSession, branches: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run each branch in its own thread and return the results by name. Branches must not write to the same table.

    Their Spark jobs inherit the caller's job group. Unless the caller set a scheduler pool, each branch gets its own,
    so that under fair scheduling a short branch does not queue behind the stages of a long one.

    If a branch fails, the others still finish, so a retry can skip them. The first exception is then raised, with
    the others attached as notes. If the caller is interrupted, the Spark jobs of all branches are cancelled.
    """
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex

    def run_branch(name: str) -> Result:
        sc.addJobTag(job_tag)
        sc.setJobDescription(name)
        sc.setLocalProperty(
            "spark.scheduler.pool", sc.getLocalProperty("spark.scheduler.pool") or name
        )
        return branches[name]()

    with ThreadPoolExecutor(max(1, len(branches))) as pool:
        # Wrap once per branch: each wrapper copies the caller's local properties, and threads must not share a copy.
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(run_branch), name)
            for name in branches
        }
        try:
            wait(futures.values())
        finally:
            while wait(futures.values(), timeout=0.1).not_done:
                sc.cancelJobsWithTag(job_tag)

    if errors := {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }:
        first_error = next(iter(errors.values()))
        for name, error in errors.items():
            first_error.add_note(
                f"in the branch {name}"
                if error is first_error
                else f"{name} failed too: {error}"
            )
        raise first_error
    return {name: future.result() for name, future in futures.items()}
