"""Change detection and incremental return computation for new and corrected quotes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, struct, trunc, when

from afterbell.functions.ratios import compound, intraday_ratio, overnight_ratio
from afterbell.operators import returns
from afterbell.operators.quotes import filter_complete_quotes
from afterbell.operators.requests import explode_run_tickers, with_date_bounds
from afterbell.schemas import BAR_KEY, COMPONENTS, DOWNLOAD_ORDER_COLUMNS
from afterbell.sources.matching import bucketed_left_join
from afterbell.sources.scratch import broadcast_if_small

VERSIONS = ("old", "new")


def bar_changes(
    stored_df: DataFrame, incoming_df: DataFrame, num_buckets: int = 0
) -> DataFrame:
    """Return incoming bars that are new ('inserted') or differ from the stored bar in any column ('updated').

    Stored bars that are bucketed by ticker into `num_buckets` are compared without being shuffled.
    """
    value_cols = stored_df.drop(*BAR_KEY).columns
    existing_df = stored_df.select(*BAR_KEY, struct(*value_cols).alias("_before"))
    merge_action = when(col("_before").isNull(), "inserted").otherwise("updated")
    return (
        bucketed_left_join(incoming_df, existing_df, BAR_KEY, num_buckets)
        .filter(~col("_before").eqNullSafe(struct(*value_cols)))
        .select(*BAR_KEY, *value_cols, merge_action.alias("merge_action"))
    )


def filter_newer_bars(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Keep incoming bars that are new or from a later download than the stored bar; `is_update` flags the latter."""
    version = struct(*DOWNLOAD_ORDER_COLUMNS)
    stored_version = col("before")
    stored_versions_df = stored_df.select(*BAR_KEY, version.alias("before"))
    return (
        incoming_df.join(stored_versions_df, list(BAR_KEY), "left")
        .filter(stored_version.isNull() | (version > stored_version))
        .select(*incoming_df.columns, stored_version.isNotNull().alias("is_update"))
    )


def compute_restated_ratios(
    stored_df: DataFrame, corrections_df: DataFrame
) -> DataFrame:
    """Return the old and new ratios of bars whose ratios change when the corrections are applied.

    Only corrected tickers are recomputed. A corrected close also changes the next bar's overnight ratio.
    """
    prices = struct(*returns.RETURN_PRICE_COLUMNS)
    comparison_df = (
        stored_df.join(
            broadcast_if_small(corrections_df.select("ticker").distinct()),
            "ticker",
            "left_semi",
        )
        .select(*BAR_KEY, prices.alias("old"))
        .join(
            corrections_df.select(*BAR_KEY, prices.alias("new")), list(BAR_KEY), "left"
        )
        .withColumn("new", coalesce("new", "old"))
    )
    ratios = {
        f"{v}_intraday": intraday_ratio(f"{v}.open_price", f"{v}.close_price")
        for v in VERSIONS
    }
    for version in VERSIONS:
        previous_close = lag(f"{version}.close_price").over(
            returns.date_ordered_window()
        )
        ratios[f"{version}_overnight"] = overnight_ratio(
            f"{version}.open_price", previous_close
        )
    same_intraday, same_overnight = (
        col(f"old_{component}").eqNullSafe(col(f"new_{component}"))
        for component in COMPONENTS
    )
    return (
        comparison_df.withColumns(ratios)
        .filter(~(same_intraday & same_overnight))
        .select(*BAR_KEY, *ratios)
    )


def compute_incremental_returns(
    bars_df: DataFrame,
    month_ends_df: DataFrame | None = None,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute ratios and cumulative returns for every bar, resuming from each ticker's latest row in `month_ends_df`.

    A ticker's month ends must precede its bars. Its history then reduces to one close and two cumulative
    products, and never needs sorting.
    """
    df = bars_df.select(*BAR_KEY, *returns.RETURN_PRICE_COLUMNS, *extra_cols)
    state_cols = {
        f"{component}_cumul": lit(None).cast("double") for component in COMPONENTS
    }
    df = df.withColumns({**state_cols, "is_carried": lit(False)})
    if month_ends_df is not None:
        latest_df = month_ends_df.groupBy("ticker").agg(
            F.max(struct("trade_date", "close_price", *state_cols)).alias("last")
        )
        seed_df = latest_df.select("ticker", "last.*", lit(True).alias("is_carried"))
        df = df.unionByName(seed_df, allowMissingColumns=True)
    factors = {
        component: when(returns.is_return_row(), col(component)).otherwise(
            col(f"{component}_cumul")
        )
        for component in COMPONENTS
    }
    cumulative_cols = {
        f"{component}_cumul": compound(factor, returns.cumulative_window())
        for component, factor in factors.items()
    }
    return (
        returns.compute_daily_ratios(df)
        .withColumns(cumulative_cols)
        .filter(~col("is_carried"))
        .drop("is_carried")
    )


def month_ends(cumulative_df: DataFrame) -> DataFrame:
    """Return each ticker's last close and cumulative returns per month from `compute_incremental_returns` output."""
    last_bar = F.max(
        struct(
            "trade_date",
            "close_price",
            *(f"{component}_cumul" for component in COMPONENTS),
        )
    )
    by_month = cumulative_df.groupBy(
        "ticker", trunc("trade_date", "month").alias("month_start")
    )
    return by_month.agg(last_bar.alias("last")).select(
        "ticker", "month_start", "last.*"
    )


def run_returns(requests_df: DataFrame, quotes_df: DataFrame) -> DataFrame:
    """Compute each run's cumulative returns from its own download, limited to its requested tickers and months.

    Runs with a malformed month produce no rows. Series are keyed by run and ticker, so neither a
    very large run nor a ticker requested by every run causes skew.
    """
    series = ["run_id", "ticker"]
    requested_df = explode_run_tickers(with_date_bounds(requests_df)).select(
        *series, "requested_at", "start_date", "end_date"
    )
    bars_df = (
        returns.deduplicate_bars(filter_complete_quotes(quotes_df), series=series)
        .join(requested_df, series)
        .filter(
            (col("trade_date") >= col("start_date"))
            & (col("trade_date") < col("end_date"))
        )
    )
    return returns.with_cumulative_returns(returns.return_rows(bars_df, series), series)
