"""Published tables, exports and queries for the dashboard and for data stewards."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from afterbell.analytics.bar_quality import find_invalid_bars
from afterbell.analytics.corporate_actions import adjusted_bars
from afterbell.analytics.periods import compute_month_end_curves
from afterbell.functions.dates import MonthRange
from afterbell.models.lookalikes import group_linked_tickers
from afterbell.operators import returns
from afterbell.operators.instruments import build_instrument_versions, with_instrument
from afterbell.operators.quotes import filter_by_tickers
from afterbell.plans import specs
from afterbell.schemas import BAR_KEY, from_published
from afterbell.sources.endpoints import Endpoint
from afterbell.sources.warehouse import Warehouse


def publish_extract(
    warehouse: Warehouse, bars: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Overwrite the month-end curves that the dashboard plots. Bars must already be deduplicated."""
    curves_df = compute_month_end_curves(returns.return_rows(bars))
    return warehouse.table(specs.DASHBOARD_EXTRACT).replace(
        with_instrument(curves_df, instruments)
    )


def publish_adjusted_history(warehouse: Warehouse, bars: DataFrame) -> DataFrame:
    """Overwrite the table of adjusted price histories, linked across ticker aliases. Bars may contain duplicates."""
    return warehouse.table(specs.ADJUSTED_BARS).replace(
        adjusted_bars(bars, group_linked_tickers(bars))
    )


def export_returns(warehouse: Warehouse, target: Endpoint) -> None:
    """Export a consistent snapshot of the return table to another catalog, a connector or a new folder."""
    target.write(warehouse.table(specs.RETURNS).read())


def compute_window_returns(
    warehouse: Warehouse,
    instruments: DataFrame,
    country: str,
    start_month: str,
    end_month: str,
) -> DataFrame:
    """Compute one country's cumulative returns from the start of a month range. Other partitions are not read."""
    bars_df = from_published(
        warehouse.table(specs.BARS).read(MonthRange.parse(start_month, end_month))
    )
    country_bars_df = filter_by_tickers(
        bars_df, instruments.filter(col("country") == country)
    )
    return returns.with_cumulative_returns(returns.return_rows(country_bars_df)).select(
        *BAR_KEY, "intraday_cumul", "overnight_cumul"
    )


def publish_instrument_history(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Overwrite the table of instrument versions."""
    return warehouse.table(specs.INSTRUMENT_HISTORY).replace(
        build_instrument_versions(records)
    )


def quarantine_bars(warehouse: Warehouse, bars: DataFrame) -> DataFrame:
    """Overwrite the quarantine table with the invalid bars, and return one row per bar and violated rule."""
    quarantined_df = warehouse.table(specs.QUARANTINED_BARS).replace(
        find_invalid_bars(bars)
    )
    return quarantined_df.select(*BAR_KEY, explode("broken_rules").alias("rule_name"))
