"""Test the physical plan properties required to run at scale."""

import re

import pytest

from afterbell.operators import returns
from afterbell.queries import catalog
from afterbell.queries.inputs import QueryInputs
from tests.helpers import get_executed_plan

QUERIES = catalog()


def get_shuffle_partitionings(plan: str) -> list[str]:
    """Return the partitioning of each shuffle in the plan, from the top down."""
    return re.findall(r"Exchange (\w+(?:\(.*?, \d+\))?)", re.sub(r"#\d+L?", "", plan))


@pytest.mark.parametrize(
    "name",
    [
        "average_returns",
        "return_divergence",
        "monthly_returns",
        "rolling_returns",
        "ewma_volatility",
        "max_drawdown",
        "winning_streaks",
        "divergence_break_date",
        "overnight_outliers",
    ],
)
def test_per_ticker_reports_shuffle_once_without_python_udfs(spark, awkward_data, name):
    plan = get_executed_plan(QUERIES[name](spark, awkward_data))
    assert get_shuffle_partitionings(plan) == ["hashpartitioning(ticker, 4)"]
    assert "partial_collect_set" in plan, "copies must collapse before the shuffle"
    assert "Python" not in plan and "Pandas" not in plan


def test_return_table_prunes_columns_and_shuffles_bars_once(
    spark, awkward_data, no_broadcasts
):
    inputs = QueryInputs(spark, awkward_data)
    plan = get_executed_plan(
        returns.build_return_table(inputs.bars(), inputs.instruments())
    )
    assert (
        "ReadSchema: struct<ticker:string,trade_date:date,open_price:double,close_price:double>"
        in plan
    )
    plan_above_bar_scan = plan.split("FileScan")[0]
    assert "SortMergeJoin" in plan and get_shuffle_partitionings(
        plan_above_bar_scan
    ) == ["hashpartitioning(ticker, 4)"]


def test_ticker_filter_is_pushed_down_through_windows(spark, awkward_data):
    df = returns.with_cumulative_returns(
        QueryInputs(spark, awkward_data).return_rows()
    ).where("ticker = 'P1'")
    assert "EqualTo(ticker,P1)" in get_executed_plan(df)


def test_feed_is_partially_aggregated_before_shuffle_on_skewed_key(
    spark, awkward_data, no_broadcasts
):
    plan = get_executed_plan(QUERIES["clean_bars"](spark, awkward_data))
    assert plan.index("LeftSemi") < plan.index("partial_max") < plan.index("FileScan")
    assert "GreaterThanOrEqual(trade_date,2020-01-01)" in plan


def test_rankings_apply_window_group_limit_before_shuffle(spark, awkward_data):
    assert re.search(
        r"WindowGroupLimit.*10, Partial",
        get_executed_plan(QUERIES["top_divergence_by_region"](spark, awkward_data)),
    )
