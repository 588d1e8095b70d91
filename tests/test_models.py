"""Test the models on simulated returns with known ground truth."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from afterbell.analytics import feed_quality, risk
from afterbell.models import clusters, factors, prediction, regimes, robust, variance
from afterbell.operators import panel, returns
from afterbell.queries.inputs import QueryInputs
from tests import brute_force
from tests.helpers import approx_rows, make_days_from_log_returns, collect_sorted_rows


def test_ewma_matches_pandas_on_long_history(spark):
    log_returns = np.random.default_rng(0).normal(0, 0.01, 15_000)
    log_returns[200:2000] = 0
    result = risk.ewma_volatility(
        make_days_from_log_returns(
            spark, {"A": (log_returns, log_returns[::-1])}, "1970-01-01"
        )
    ).toPandas()
    expected = np.sqrt(
        252 * pd.Series(log_returns**2).ewm(alpha=0.06, adjust=False).mean()
    )
    np.testing.assert_allclose(
        result.sort_values("trade_date")["intraday_vol"], expected, rtol=1e-9
    )


def test_rolling_volatility_is_numerically_stable_after_outlier(spark):
    intraday = np.random.default_rng(0).normal(0.01, 1e-9, 200)
    intraday[5], overnight = 12.0, np.append(9.0, np.zeros(199))
    result = (
        risk.rolling_returns(
            make_days_from_log_returns(spark, {"A": (intraday, overnight)})
        )
        .toPandas()
        .sort_values("trade_date")
    )
    windows = np.lib.stride_tricks.sliding_window_view(intraday, 63)
    np.testing.assert_allclose(
        result["intraday_vol"], windows.std(axis=1, ddof=1) * np.sqrt(252), rtol=1e-6
    )
    assert (result["overnight_vol"][1:] == 0).all() and (
        result["overnight_growth"][1:] == 1
    ).all()


def test_sketches_are_accurate_and_ignore_duplicates_at_high_cardinality(spark):
    price_exprs = (
        f"1d AS {name}"
        for name in (
            "open_price",
            "high_price",
            "low_price",
            "close_price",
            "adj_close",
            "volume",
        )
    )
    quotes = spark.range(120_000).selectExpr(
        "string(id div 2) AS ticker",
        "date'2020-01-01' + int(id % 2) AS trade_date",
        *price_exprs,
    )
    baseline, with_duplicates = (
        feed_quality.estimate_monthly_coverage(df).first()
        for df in (quotes, quotes.union(quotes).repartition(7))
    )
    assert baseline[2:] == with_duplicates[2:] and baseline[2:] == pytest.approx(
        (60_000, 120_000, 60_000), rel=0.03
    )


def test_panel_models_match_dense_solution_across_multiple_blocks(spark, monkeypatch):
    monkeypatch.setattr(panel, "_CELLS_PER_BLOCK", 60)
    rng = np.random.default_rng(0)
    common_factor = rng.normal(size=30)
    log_returns = {
        f"T{n}": (
            rng.normal(size=30 - n),
            n * common_factor[: 30 - n] + rng.normal(size=30 - n),
        )
        for n in range(6)
    }
    days = make_days_from_log_returns(spark, log_returns)

    standardised = np.zeros((6, 30))
    for row, (_, overnight) in zip(standardised, log_returns.values()):
        row[: len(overnight)] = (overnight - overnight.mean()) / overnight.std(ddof=1)
    first_component = np.linalg.svd(standardised)[0][:, 0]
    loadings = factors.compute_overnight_loadings(days).toPandas().sort_values("ticker")
    np.testing.assert_allclose(
        loadings["loading"], first_component * np.sign(first_component.sum()), atol=1e-6
    )

    observations = days.select(
        col("trade_date").cast("string"), "ticker", returns.advantage().alias("value")
    ).toPandas()
    design = pd.get_dummies(
        observations[["ticker", "trade_date"]], prefix="", prefix_sep="", dtype=float
    )
    effects = factors.fit_two_way_effects(days).toPandas().set_index("member")["effect"]
    ols_coefficients = np.linalg.lstsq(design, observations["value"])[0]
    np.testing.assert_allclose(
        design @ effects[design.columns], design @ ols_coefficients, atol=1e-8
    )


def test_two_way_effects_with_minimally_overlapping_histories(
    spark, tmp_path, monkeypatch
):
    rng = np.random.default_rng(0)
    sparse_panel = pd.DataFrame(
        [
            (
                f"T{n}",
                pd.Timestamp("2020-01-01")
                + pd.Timedelta(days=n + offset + 5 * (n > 150)),
            )
            for n in range(300)
            for offset in (0, 1)
        ],
        columns=["ticker", "trade_date"],
    ).assign(log_intraday=0.0, log_overnight=rng.normal(0, 0.02, 600))
    days = spark.createDataFrame(
        sparse_panel.assign(trade_date=sparse_panel["trade_date"].dt.date)
    )
    monkeypatch.setattr(
        brute_force,
        "usable_days",
        lambda _: sparse_panel.assign(advantage=sparse_panel["log_overnight"]),
    )
    brute_force.ticker_and_day_effects(
        factors.fit_two_way_effects(days).toPandas(), tmp_path
    )


def test_garch_recovers_simulated_parameters():
    rng = np.random.default_rng(0)
    conditional_variance = 1.0
    squared_returns = []
    for _ in range(20_000):
        squared_returns.append(conditional_variance * rng.normal() ** 2)
        conditional_variance = (
            0.05 + 0.1 * squared_returns[-1] + 0.85 * conditional_variance
        )
    alpha, beta, _ = variance.fit_garch(
        np.array(squared_returns) / np.mean(squared_returns)
    )
    assert (alpha, beta) == pytest.approx((0.1, 0.85), abs=0.02)


def test_clusters_are_ordered_by_overnight_volatility_with_fewer_than_k_distinct_points(
    spark,
):
    low_vol_returns = np.random.default_rng(0).normal(0, 0.01, (2, 60))
    days = make_days_from_log_returns(
        spark,
        {
            "wild": tuple(9 * low_vol_returns),
            "calm": tuple(low_vol_returns),
            "calm twin": tuple(low_vol_returns),
        },
    )
    cluster_by_ticker = {
        row.ticker: row.cluster_no for row in clusters.cluster_tickers(days).collect()
    }
    assert (
        cluster_by_ticker["calm"]
        == cluster_by_ticker["calm twin"]
        < cluster_by_ticker["wild"]
    )


def test_clustering_warns_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(clusters, "_MAX_PASSES", 1)
    rng = np.random.default_rng(0)
    days = make_days_from_log_returns(
        spark, {f"T{n}": tuple(rng.normal(0, 0.01, (2, 60))) for n in range(40)}
    )
    with pytest.warns(RuntimeWarning, match="still moving"):
        clusters.cluster_tickers(days)


def test_clustering_recovers_small_clusters_in_imbalanced_data(spark):
    rng = np.random.default_rng(0)
    cluster_params = {
        "usual": (0.0, 0.01, 900),
        "wild": (0.0, 0.2, 30),
        "rising": (0.1, 0.01, 12),
        "falling": (-0.1, 0.01, 3),
    }
    log_returns = {
        f"{name} {n}": (rng.normal(mean, std, 60), rng.normal(mean, std, 60))
        for name, (mean, std, count) in cluster_params.items()
        for n in range(count)
    }
    result = clusters.cluster_tickers(
        make_days_from_log_returns(spark, log_returns)
    ).toPandas()
    features = pd.DataFrame(
        {
            name: [stat(series) for series in components for stat in (np.mean, np.std)]
            for name, components in log_returns.items()
        }
    ).T
    features = (
        ((features - features.mean()) / features.std(ddof=0))
        .loc[result["ticker"]]
        .to_numpy()
    )
    true_labels = result["ticker"].str.split().str[0].to_numpy()
    assert (
        brute_force.within_cluster_sum_of_squares(
            features, result["cluster_no"].to_numpy()
        )
        <= brute_force.within_cluster_sum_of_squares(features, true_labels) + 1e-9
    )


def test_direction_model_learns_signal_without_lookahead(spark):
    rng = np.random.default_rng(0)
    intraday = rng.normal(0, 0.01, 1500)
    overnight = -np.roll(intraday, 1) + rng.normal(0, 0.005, 1500)

    def predict(log_intraday, log_overnight):
        result = prediction.predict_direction(
            make_days_from_log_returns(spark, {"A": (log_intraday, log_overnight)}),
            2023,
        ).toPandas()
        return result.sort_values("trade_date", ignore_index=True)

    baseline = predict(intraday, overnight)
    assert ((baseline["probability"] > 0.5) == baseline["label"]).mean() > 0.8
    perturbed = predict(
        np.append(intraday[:-50], -intraday[-50:]),
        np.append(overnight[:-50], -overnight[-50:]),
    )
    np.testing.assert_allclose(
        perturbed["probability"][:-49], baseline["probability"][:-49], rtol=1e-6
    )


def test_regimes_detect_stress_despite_split_without_false_positives(spark, table_of):
    rng = np.random.default_rng(0)
    is_stressed = np.repeat([False, True, False, True, False], [250, 60, 300, 90, 200])

    def simulate_country(name, scale, length=900):
        common_factor = rng.normal(0, 0.006, (2, length)) * scale
        return {
            f"{name} {n}": tuple(common_factor + rng.normal(0, 0.006, (2, length)))
            for n in range(4)
        }

    log_returns = (
        simulate_country("Stormy", np.where(is_stressed, 2.5, 1))
        | simulate_country("Steady", 1)
        | simulate_country("Young", 1, 30)
    )
    log_returns["Stormy 0"][1][100] = np.log(0.1)
    instruments = table_of(
        "instruments", [[ticker, None, ticker.split()[0]] for ticker in log_returns]
    )
    result = (
        regimes.detect_daily_regimes(
            make_days_from_log_returns(spark, log_returns), instruments
        )
        .toPandas()
        .sort_values("trade_date")
    )
    labels = dict(list(result.groupby("country")["regime"]))
    assert ((labels["Stormy"] == "stressed") == is_stressed).mean() > 0.97
    assert set(labels["Steady"]) == {"calm"} and set(labels["Young"]) == {"unknown"}


def test_randomised_methods_are_independent_of_partitioning(spark, awkward_data):
    inputs = QueryInputs(spark, awkward_data)
    days = inputs.usable_days()
    for method in (
        clusters.cluster_tickers,
        lambda df: robust.compute_bootstrap_intervals(df, inputs.places()),
    ):
        assert collect_sorted_rows(method(days)) == approx_rows(
            collect_sorted_rows(method(days.repartition(5)))
        )
