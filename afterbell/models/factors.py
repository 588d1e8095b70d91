"""Factor models that decompose returns into common date effects and ticker-specific effects."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    col,
    count,
    date_from_unix_date,
    lit,
    size,
    sqrt,
    stddev,
)

from afterbell.operators import returns
from afterbell.operators.panel import Panel, leading_eigenvector, solve
from afterbell.schemas import BAR_KEY

MIN_DAYS = 20


def compute_overnight_loadings(daily_returns: DataFrame) -> DataFrame:
    """Compute each ticker's `loading` on the first principal component of standardised overnight log returns.

    Dates without a bar are imputed with the ticker's mean. Loadings have unit norm and a non-negative sum.
    """
    ticker_window = Window.partitionBy("ticker")
    log_overnight = col("log_overnight")
    with_stats = daily_returns.withColumns(
        {
            "size": count("*").over(ticker_window),
            "mean": avg(log_overnight).over(ticker_window),
            "spread": stddev(log_overnight).over(ticker_window),
        }
    )
    eligible = with_stats.filter((col("size") >= MIN_DAYS) & (col("spread") >= 1e-9))
    panel = Panel(
        eligible.select(
            *BAR_KEY, ((log_overnight - col("mean")) / col("spread")).alias("value")
        )
    )

    weights = np.zeros(0)
    if len(panel.days):
        gram_matvec = panel.gram()
        factor = leading_eigenvector(gram_matvec, len(panel.days))
        # The loadings are X @ factor, so their norm and sum can be derived without materialising them.
        sign = -1.0 if panel.deviations @ factor < 0 else 1.0
        weights = sign * factor / np.sqrt(factor @ gram_matvec(factor))
    return (
        panel.with_per_date(weight=weights)
        .groupBy("ticker")
        .agg(
            count("*").alias("day_count"),
            F.sum(col("value") * col("weight")).alias("loading"),
        )
    )


def fit_two_way_effects(daily_returns: DataFrame) -> DataFrame:
    """Fit ticker and date fixed effects to the overnight advantage by least squares.

    A ticker's effect is its mean minus the mean effect of its dates. Substituting this leaves one
    equation per date, regardless of the number of tickers. Date effects average to zero over all observations.
    """
    panel = Panel(daily_returns.select(*BAR_KEY, returns.advantage().alias("value")))

    effects = np.zeros(0)
    if len(panel.days):
        entry_count = size("entries")
        gram_matvec = panel.gram(array_repeat(1 / sqrt(entry_count), entry_count))
        effects = solve(
            lambda vector: panel.counts * vector - gram_matvec(vector),
            panel.deviations,
            panel.counts,
        )
        effects -= np.average(effects, weights=panel.counts)

    date_effects = panel.per_date(day_count=panel.counts, effect=effects).select(
        lit("date").alias("effect_kind"),
        date_from_unix_date("day").cast("string").alias("member"),
        "day_count",
        "effect",
    )
    ticker_effects = (
        panel.with_per_date(effect=effects)
        .groupBy(lit("ticker").alias("effect_kind"), col("ticker").alias("member"))
        .agg(
            count("*").alias("day_count"),
            avg(col("value") - col("effect")).alias("effect"),
        )
    )
    return ticker_effects.unionByName(date_effects)
