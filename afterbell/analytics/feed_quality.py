"""Data quality reports that reconcile the provider's feed against requests and earlier deliveries.

The feed is skewed because most runs fetch the benchmark. Every report therefore starts with an
aggregation that supports partial (map-side) aggregation before the shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    min_by,
    shiftright,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from afterbell.functions.dates import count_distinct_dates
from afterbell.functions.text import blank_to_null
from afterbell.operators.instruments import get_latest_details, with_fallback_country
from afterbell.operators.ordered import with_sequence_columns
from afterbell.operators.quotes import filter_complete_quotes, is_complete, is_missing
from afterbell.operators.requests import explode_run_tickers
from afterbell.schemas import BAR_KEY, DOWNLOAD_ORDER_COLUMNS
from afterbell.sources.scratch import broadcast_if_small

# 2 ** 14 entries give a standard error of 0.8%, and exact counts below that cardinality.
SKETCH_BITS = 14


def compute_completeness(quotes: DataFrame) -> DataFrame:
    """Report duplicates, missing values and dates with no complete row in any run, per ticker.

    Date sets are encoded as one bitmap per 64-day block, so a task holds one entry per block rather than per quote.
    """
    issue_conditions = {
        "missing_open": is_missing("open_price"),
        "missing_close": is_missing("close_price"),
        "missing_volume": is_missing("volume"),
        "incomplete_rows": ~is_complete(),
    }
    epoch_day = unix_date("trade_date")
    date_metrics = ("date_count", "lost_dates")
    date_bit = call_function(
        "shiftleft", lit(1).cast("long"), zeroifnull(epoch_day.bitwiseAND(63))
    )
    ticker_stats = (
        quotes.groupBy("ticker", shiftright(epoch_day, 6).alias("block"), "run_id")
        .agg(
            count("*").alias("landed_rows"),
            bit_or(date_bit).alias("distinct_rows"),
            *(
                bit_or(when(condition, date_bit).otherwise(0)).alias(name)
                for name, condition in issue_conditions.items()
            ),
        )
        .withColumn(
            "complete_rows", col("distinct_rows").bitwiseXOR(col("incomplete_rows"))
        )
        .groupBy("ticker", "block")
        .agg(
            F.sum("landed_rows").alias("landed_rows"),
            *(
                F.sum(bit_count(name)).alias(name)
                for name in ("distinct_rows", *issue_conditions)
            ),
            bit_count(bit_or("distinct_rows")).alias("date_count"),
            bit_count(bit_or("complete_rows")).alias("clean_dates"),
        )
        .withColumn("lost_dates", col("date_count") - col("clean_dates"))
        .groupBy("ticker")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in (
                    "landed_rows",
                    "distinct_rows",
                    *issue_conditions,
                    *date_metrics,
                )
            )
        )
    )
    run_counts = quotes.groupBy("ticker").agg(
        count_distinct("run_id").alias("run_count")
    )
    joined = ticker_stats.join(run_counts, "ticker")
    return joined.select(
        "ticker",
        "landed_rows",
        "distinct_rows",
        "run_count",
        *issue_conditions,
        *date_metrics,
    )


def find_restated_closes(quotes: DataFrame) -> DataFrame:
    """Find bars delivered with different closes and count how often the close changed.

    Only restated bars are sorted by download order. The sort runs in blocks to handle skew, as most runs
    may have fetched the same bar.
    """
    closes = quotes.filter(~is_missing("close_price")).select(
        *BAR_KEY, *DOWNLOAD_ORDER_COLUMNS, "close_price"
    )
    is_restated = F.min("close_price") < F.max("close_price")
    restated_keys = (
        closes.groupBy(*BAR_KEY)
        .agg(is_restated.alias("differs"))
        .filter("differs")
        .drop("differs")
    )
    # Spark pushes a broadcast join below `distinct`. Any other join runs after it, on deduplicated rows.
    deliveries = closes.distinct().join(
        broadcast_if_small(restated_keys), list(BAR_KEY), "left_semi"
    )
    return (
        with_sequence_columns(
            deliveries, BAR_KEY, DOWNLOAD_ORDER_COLUMNS, carry=["close_price"]
        )
        .groupBy(*BAR_KEY)
        .agg(
            count("*").alias("delivery_count"),
            count_distinct("close_price").alias("distinct_closes"),
            count_if(col("close_price") != col("previous.close_price")).alias(
                "change_count"
            ),
            min_by("close_price", "position").alias("first_close"),
            max_by("close_price", "position").alias("last_close"),
        )
    )


def compute_request_coverage(
    requests: DataFrame, quotes: DataFrame, instrument_records: DataFrame
) -> DataFrame:
    """Reconcile requested and delivered tickers for each run that delivered at least one quote."""
    join_keys = ["run_id", "ticker"]
    delivered_counts = quotes.groupBy(*join_keys).agg(
        count_distinct_dates().alias("date_count"),
        count_distinct_dates(is_complete()).alias("complete_count"),
    )
    requests_with_quotes = requests.join(
        quotes.select("run_id").distinct(), "run_id", "left_semi"
    )
    requested_tickers = explode_run_tickers(requests_with_quotes).select(
        *join_keys, lit(True).alias("asked")
    )
    tickers_with_records = instrument_records.select(
        *join_keys, lit(True).alias("has_record")
    ).distinct()
    status = (
        when(~col("asked"), "not_requested")
        .when(col("complete_count") == 0, "no_quotes")
        .otherwise("ok")
    )
    return (
        delivered_counts.join(requested_tickers, join_keys, "full")
        .join(tickers_with_records, join_keys, "left")
        .fillna(
            {"date_count": 0, "complete_count": 0, "asked": False, "has_record": False}
        )
        .select(
            *join_keys,
            "date_count",
            "complete_count",
            "has_record",
            status.alias("status"),
        )
    )


def compare_country_sources(
    instrument_records: DataFrame, fallback: DataFrame
) -> DataFrame:
    """Compare each ticker's latest provider country with the manually maintained fallback."""
    provider_country = col("provider_country")
    fallback_country = col("fallback_country")
    outcome = (
        when(provider_country == fallback_country, "agree")
        .when(provider_country != fallback_country, "conflict")
        .when(provider_country.isNotNull(), "provider_only")
        .when(fallback_country.isNotNull(), "fallback_only")
        .otherwise("unknown")
    )
    latest_countries = get_latest_details(instrument_records).select(
        "ticker", blank_to_null("country").alias("provider_country")
    )
    return with_fallback_country(latest_countries, fallback, "full").withColumn(
        "outcome", outcome
    )


def estimate_monthly_coverage(quotes: DataFrame) -> DataFrame:
    """Estimate distinct tickers and bars per month, and cumulative distinct tickers through each month.

    Theta sketch estimates are unaffected by input order and duplicates.
    Only sketches are shuffled, and the running union processes one sketch per month.
    """
    sketch_bits = lit(SKETCH_BITS)
    monthly_sketches = (
        filter_complete_quotes(quotes)
        .groupBy(trunc("trade_date", "month").alias("month_start"))
        .agg(
            count("*").alias("row_count"),
            theta_sketch_agg(xxhash64("ticker"), sketch_bits).alias("tickers"),
            theta_sketch_estimate(
                theta_sketch_agg(xxhash64(*BAR_KEY), sketch_bits)
            ).alias("bar_estimate"),
        )
    )
    cumulative_sketch = theta_union_agg("tickers", sketch_bits).over(
        Window.orderBy("month_start")
    )
    return monthly_sketches.select(
        "month_start",
        "row_count",
        theta_sketch_estimate("tickers").alias("ticker_estimate"),
        "bar_estimate",
        theta_sketch_estimate(cumulative_sketch).alias("tickers_so_far"),
    )
