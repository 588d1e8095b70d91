"""Consolidation of downloads in different landing formats into one deduplicated set of bars."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from afterbell.operators.quotes import (
    filter_complete_quotes,
    get_latest_download,
    unpivot_frames,
    unstack,
)
from afterbell.operators.staged_lines import judge_bar_lines
from afterbell.schemas import BAR_KEY, BAR_VALUE_COLUMNS
from afterbell.sources.scratch import broadcast_if_small


def get_download_times(downloads: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each run's `fetched_at`, falling back to its request time if no download time was recorded."""
    run_times = downloads.distinct().join(
        requests.select("run_id", "requested_at"), "run_id", "full"
    )
    return run_times.select(
        "run_id", coalesce("fetched_at", "requested_at").alias("fetched_at")
    )


def consolidate_quotes(
    feed: DataFrame,
    wide_frames: DataFrame,
    stacked: DataFrame,
    csv_lines: DataFrame,
    download_times: DataFrame,
) -> DataFrame:
    """Return the latest complete quote for each bar across all four formats, with its source format in `landed_as`.

    Only the feed records its download time. The other formats look it up by run in `download_times`
    (see `get_download_times`); quotes without a timestamp rank below every quote that has one.
    """
    quotes_by_format = {
        "wide": filter_complete_quotes(unpivot_frames(wide_frames)),
        "stacked": unstack(stacked),
        "csv": judge_bar_lines(csv_lines).filter(col("reason").isNull()),
    }
    columns = ("run_id", *BAR_KEY, *BAR_VALUE_COLUMNS)
    labelled_dfs = (
        df.select(*columns, lit(source_format).alias("landed_as"))
        for source_format, df in quotes_by_format.items()
    )
    timestamped = reduce(DataFrame.unionByName, labelled_dfs).join(
        broadcast_if_small(download_times), "run_id", "left"
    )
    quotes = (
        filter_complete_quotes(feed)
        .withColumn("landed_as", lit("feed"))
        .unionByName(timestamped)
    )
    latest = get_latest_download(quotes, BAR_KEY, ["landed_as", *BAR_VALUE_COLUMNS])
    return latest.select(
        *BAR_KEY, *BAR_VALUE_COLUMNS, "run_id", "fetched_at", "landed_as"
    )
