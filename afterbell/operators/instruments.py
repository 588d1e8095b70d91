"""The instrument dimension and its name, country and region lookups.

The instrument table grows with the data, so no join here forces a broadcast. Spark broadcasts
it while it is small; beyond that the join reuses the bars' partitioning by ticker.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    struct,
    when,
    zeroifnull,
)

from afterbell.functions.text import blank_to_null, parse_json_strings
from afterbell.operators.ordered import with_sequence_columns
from afterbell.operators.quotes import get_latest_download
from afterbell.operators.requests import to_ticker_df
from afterbell.schemas import DOWNLOAD_ORDER_COLUMNS

DETAIL_COLUMNS = ("short_name", "country")


def parse_records(records: DataFrame) -> DataFrame:
    """Extract `short_name` and `country` from each provider response, flagging parseable ones as `readable`.

    Responses can be large, so parse them before any shuffle.
    """
    keys = ("ticker", *DOWNLOAD_ORDER_COLUMNS)
    # Wrapping the JSON parsing in a generator stops the optimizer from duplicating it in downstream filters.
    info = explode(array(parse_json_strings("info_json", ["shortName", "country"])))
    return records.select(*keys, info.alias("info")).select(
        *keys,
        col("info.shortName").alias("short_name"),
        col("info.country").alias("country"),
        col("info").isNotNull().alias("readable"),
    )


def _blanks_to_nulls(df: DataFrame) -> DataFrame:
    return df.withColumns({name: blank_to_null(name) for name in DETAIL_COLUMNS})


def get_latest_details(records: DataFrame) -> DataFrame:
    """Return the name and country from each ticker's latest response, even if it is empty or malformed."""
    return get_latest_download(
        parse_records(records), ["ticker"], DETAIL_COLUMNS
    ).select("ticker", *DETAIL_COLUMNS)


def with_fallback_country(
    df: DataFrame, fallback: DataFrame, how: str = "left"
) -> DataFrame:
    """Add `fallback_country` from the manually maintained mapping, joining on the exact ticker."""
    return df.join(
        fallback.select("ticker", col("country").alias("fallback_country")),
        "ticker",
        how,
    )


def fill_countries(df: DataFrame, fallback: DataFrame) -> DataFrame:
    """Fill null countries from the manually maintained mapping. Existing values take precedence."""
    filled = with_fallback_country(df, fallback).withColumn(
        "country", coalesce("country", "fallback_country")
    )
    return filled.select(*df.columns)


def build_instrument_dimension(
    tickers: DataFrame | Iterable[str], records: DataFrame, fallback: DataFrame
) -> DataFrame:
    """Build one row per requested ticker with its name and country, including tickers unknown to the provider."""
    ticker_details = to_ticker_df(records.sparkSession, tickers).join(
        get_latest_details(records), "ticker", "left"
    )
    return _blanks_to_nulls(fill_countries(ticker_details, fallback))


def instrument_changes(
    stored: DataFrame, records: DataFrame, fallback: DataFrame
) -> DataFrame:
    """Return the instrument rows to upsert from new responses. Stored values are never overwritten with nulls."""
    parsed = _blanks_to_nulls(parse_records(records).filter("readable"))
    incoming = get_latest_download(parsed, ["ticker"], DETAIL_COLUMNS).select(
        "ticker", struct(*DETAIL_COLUMNS).alias("fresh")
    )
    joined = stored.select("ticker", struct(*DETAIL_COLUMNS).alias("stored")).join(
        incoming, "ticker", "full"
    )
    merged = joined.select(
        "ticker",
        "stored",
        *(coalesce(f"fresh.{c}", f"stored.{c}").alias(c) for c in DETAIL_COLUMNS),
    )
    merge_action = when(col("stored").isNull(), "inserted").otherwise("updated")
    return (
        fill_countries(merged, fallback)
        .filter(~col("stored").eqNullSafe(struct(*DETAIL_COLUMNS)))
        .select("ticker", *DETAIL_COLUMNS, merge_action.alias("merge_action"))
    )


def build_instrument_versions(records: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each ticker's name and country, with each version's validity period.

    Popular tickers appear in a large share of all runs, so records are ordered in blocks to handle the skew.
    """
    named_records = (
        _blanks_to_nulls(parse_records(records))
        .filter(col("short_name").isNotNull())
        .distinct()
    )
    version_starts = (
        with_sequence_columns(
            named_records, ["ticker"], DOWNLOAD_ORDER_COLUMNS, carry=DETAIL_COLUMNS
        )
        .filter(~col("previous").eqNullSafe(struct(*DETAIL_COLUMNS)))
        .select(
            "ticker",
            *DETAIL_COLUMNS,
            col("fetched_at").alias("valid_from"),
            (col("group_size") - col("position") + 1).alias("records_left"),
        )
    )
    # Ordering by `records_left` sorts versions newest first, so `previous` refers to the succeeding version.
    return with_sequence_columns(
        version_starts,
        ["ticker"],
        ["records_left"],
        carry=["valid_from", "records_left"],
    ).select(
        "ticker",
        (col("group_size") - col("position") + 1).cast("int").alias("version_no"),
        *DETAIL_COLUMNS,
        "valid_from",
        col("previous.valid_from").alias("valid_to"),
        (col("records_left") - zeroifnull("previous.records_left")).alias(
            "record_count"
        ),
    )


def with_instrument(df: DataFrame, instruments: DataFrame) -> DataFrame:
    """Add `short_name` and `country`, keeping unmatched rows. Instruments are deduplicated to avoid join fan-out."""
    return df.join(
        instruments.select("ticker", *DETAIL_COLUMNS).distinct(), "ticker", "left"
    )


def with_country(
    df: DataFrame, instruments: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add `country`. By default, rows whose ticker has no country are dropped."""
    return df.join(
        instruments.select("ticker", "country").dropna().distinct(), "ticker", how
    )


def map_tickers_to_regions(instruments: DataFrame, regions: DataFrame) -> DataFrame:
    """Return the `region_name` and `market_class` of each ticker whose country appears in `regions`."""
    joined = instruments.join(regions, "country")
    return joined.select("ticker", "region_name", "market_class").distinct()


def with_region(df: DataFrame, ticker_regions: DataFrame) -> DataFrame:
    """Add the region columns from `map_tickers_to_regions`; they are null for unmapped tickers."""
    return df.join(ticker_regions, "ticker", "left")
