"""Intermediate results, materialized in the cluster's shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, lit, octet_length, struct, to_json

from afterbell.sources.files import HadoopFiles

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
BROADCAST_LIMIT_BYTES = 16 << 20


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without it."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = "file://" + tempfile.mkdtemp(prefix="afterbell-")
        HadoopFiles(spark).remove_at_exit(checkpoint_dir)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a unique scratch directory that is deleted when the application exits."""
    scratch_dir = (
        f"{get_checkpoint_dir(spark).rstrip('/')}/afterbell-{uuid.uuid4().hex}"
    )
    fs = HadoopFiles(spark)
    fs.make_folder(scratch_dir)
    fs.remove_at_exit(scratch_dir)
    return scratch_dir


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def snapshot(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet and read it back. Intended for large results that are read repeatedly."""
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Temporarily cache a DataFrame for reuse across writes. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _checkpoint_with_join_hint(rows: DataFrame, flag: Column) -> tuple[DataFrame, bool]:
    rows = checkpoint(rows)
    size_bytes, any_flagged = rows.agg(
        F.sum(octet_length(to_json(struct("*")))), bool_or(flag)
    ).first()
    return rows.hint(
        "broadcast" if (size_bytes or 0) <= BROADCAST_LIMIT_BYTES else "merge"
    ), bool(any_flagged)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint one side of a join, and add a broadcast hint if its measured size is within the broadcast limit.

    Deciding before the join is planned avoids shuffling the other side. A side that is too
    large gets a sort-merge join hint, where adaptive query execution handles skewed keys.
    """
    return _checkpoint_with_join_hint(rows, lit(False))[0]


def checkpoint_iteration_state(
    rows: DataFrame, is_pending: Column
) -> tuple[DataFrame, bool]:
    """Like `broadcast_if_small`, for iteration state. The same pass also reports whether any row is still pending."""
    return _checkpoint_with_join_hint(rows, is_pending)
