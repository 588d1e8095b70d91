"""Shared helpers for configuring and starting streaming jobs."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from afterbell.sources.layout import TableSpec
from afterbell.sources.warehouse import Warehouse

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_ARROW_BATCH_ROWS_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
# Each row sent to or from Python may carry a group's entire state, which does not count toward Spark's byte limit.
MAX_ARROW_BATCH_ROWS = 500


def _get_streaming_conf(spark: SparkSession) -> dict[str, int]:
    """Return config overrides that cap the Arrow batch size and, in local mode, use one state partition per core.

    An explicitly configured partition count is preserved. Every micro-batch commits every state partition,
    and adaptive query execution cannot coalesce the default 200.
    """
    settings = {}
    if not 0 < int(spark.conf.get(_ARROW_BATCH_ROWS_KEY)) <= MAX_ARROW_BATCH_ROWS:
        settings[_ARROW_BATCH_ROWS_KEY] = MAX_ARROW_BATCH_ROWS
    if spark.sparkContext.master.startswith("local") and not spark.conf.get(
        _SHUFFLE_PARTITIONS_KEY, None
    ):
        settings[_SHUFFLE_PARTITIONS_KEY] = spark.sparkContext.defaultParallelism
    return settings


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, int]) -> Iterator[None]:
    """Temporarily override session config. Streams copy the config at startup, so any started here retain it."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def start_job(
    warehouse: Warehouse,
    target: TableSpec,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a streaming query that calls `process_batch` with each micro-batch and its batch ID.

    Without a trigger `interval` such as "1 minute", the query processes all available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.queryName(warehouse.qualified(target.name))
        .option("checkpointLocation", warehouse.folder("checkpoints", target.name))
        .outputMode("update")
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    with _temporary_conf(stream.sparkSession, _get_streaming_conf(stream.sparkSession)):
        return writer.start()
