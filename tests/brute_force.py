"""Single-node reference checks for queries whose expected result cannot be expressed in SQL.

Each check takes a query result and the data directory, computes a brute-force reference solution,
and asserts that the result meets the query's accuracy guarantee.
"""

import itertools

import numpy as np
import pandas as pd

from afterbell.queries.inputs import TEST_FROM_YEAR
from afterbell.queries.shared_sql import IS_COMPLETE, WITH_STORED
from tests.comparing import run_sql


def usable_days(data_dir) -> pd.DataFrame:
    sql = f"""{WITH_STORED}
    SELECT ticker, trade_date, country, region_name, intraday, overnight, ln(intraday) AS log_intraday,
           ln(overnight) AS log_overnight, log_overnight - log_intraday AS advantage
    FROM days LEFT JOIN countries USING (ticker) LEFT JOIN places USING (ticker) ORDER BY ticker, trade_date"""
    return run_sql(data_dir, sql).to_pandas(date_as_object=False)


def filter_long_histories(days: pd.DataFrame, min_days: int) -> pd.DataFrame:
    return days[days.groupby("ticker")["ticker"].transform("size") >= min_days]


def assert_day_counts(result: pd.DataFrame, days: pd.DataFrame) -> None:
    assert sorted(zip(result["ticker"], result["day_count"])) == sorted(
        days.groupby("ticker").size().items()
    )


def approx_active_tickers(result: pd.DataFrame, data_dir) -> None:
    sql = f"""
    WITH clean AS (
        SELECT *, CAST(date_trunc('month', trade_date) AS DATE) AS month_start FROM quote_feed WHERE {IS_COMPLETE})
    SELECT month_start, count(*) AS row_count, count(DISTINCT ticker) AS ticker_estimate,
           count(DISTINCT (ticker, trade_date)) AS bar_estimate,
           (SELECT count(DISTINCT ticker) FROM clean earlier WHERE earlier.month_start <= clean.month_start)
               AS tickers_so_far
    FROM clean GROUP BY month_start ORDER BY month_start"""
    exact = run_sql(data_dir, sql).to_pandas()
    result = result.sort_values("month_start", ignore_index=True)
    pd.testing.assert_frame_equal(
        result[["month_start", "row_count"]], exact[["month_start", "row_count"]]
    )
    for column in ("ticker_estimate", "bar_estimate", "tickers_so_far"):
        np.testing.assert_allclose(result[column], exact[column], rtol=0.04)


def approx_return_quantiles(result: pd.DataFrame, data_dir) -> None:
    days = usable_days(data_dir)
    days_by_year = dict(list(days.groupby(days["trade_date"].dt.year)))
    assert (
        len(result)
        == len(result.drop_duplicates(["trade_year", "component", "percent_point"]))
        == 14 * len(days_by_year)
    )
    for row in result.itertuples():
        values = days_by_year[row.trade_year][row.component].to_numpy()
        rank = row.percent_point / 100 * len(values)
        tolerance = 0.0005 * len(values) + 1
        assert row.day_count == len(values) and row.estimate in values
        assert (values < row.estimate).sum() <= rank + tolerance and (
            values <= row.estimate
        ).sum() >= rank - tolerance


def bootstrap_divergence(result: pd.DataFrame, data_dir) -> None:
    days = usable_days(data_dir).fillna({"region_name": "?"})
    daily_means = days.groupby(["region_name", "trade_date"])["advantage"].mean()
    means_by_region = {
        name: values.to_numpy()
        for name, values in daily_means.groupby("region_name")
        if len(values) >= 20
    }
    result = result.fillna({"region_name": "?"})
    assert sorted(result["region_name"]) == sorted(means_by_region)
    rng = np.random.default_rng(7)
    for row in result.itertuples():
        values = means_by_region[row.region_name]
        assert (
            row.date_count == len(values)
            and abs(row.mean_difference - values.mean()) < 1e-12
        )
        ci_bounds = np.percentile(
            rng.choice(values, (20_000, len(values))).mean(axis=1),
            [1.2, 4.5, 95.5, 98.8],
        )
        assert ci_bounds[0] - 1e-12 <= row.ci_low <= ci_bounds[1] + 1e-12
        assert ci_bounds[2] - 1e-12 <= row.ci_high <= ci_bounds[3] + 1e-12


def huber_location(values: np.ndarray) -> float:
    threshold = 2 * np.median(np.abs(values - np.median(values)))
    if threshold == 0:
        return np.median(values)
    low, high = values.min(), values.max()
    for _ in range(80):
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if np.clip(values - mid, -threshold, threshold).sum() > 0
            else (low, mid)
        )
    return low


def robust_mean_returns(result: pd.DataFrame, data_dir) -> None:
    days_by_country = {
        name: days
        for name, days in usable_days(data_dir).groupby("country")
        if len(days) >= 20
    }
    keys = sorted(zip(result["country"], result["component"]))
    assert keys == sorted(itertools.product(days_by_country, ["intraday", "overnight"]))
    for row in result.itertuples():
        values = days_by_country[row.country][f"log_{row.component}"].to_numpy()
        assert row.day_count == len(values)
        assert abs(np.log(row.robust_ratio) - huber_location(values)) < 1e-9


def neighbour_recall(
    neighbours: pd.DataFrame, vectors: pd.DataFrame, count: int
) -> float:
    """Return nearest-neighbour recall for (id, peer, similarity) rows, asserting each cosine similarity is exact."""
    neighbours = neighbours.set_axis(["id", "peer", "similarity"], axis=1)
    unit_vectors = vectors.to_numpy() / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, -np.inf)
    query_idx = vectors.index.get_indexer(neighbours["id"])
    peer_idx = vectors.index.get_indexer(neighbours["peer"])
    assert (
        not neighbours.duplicated(["id", "peer"]).any()
        and (neighbours.groupby("id").size() <= count).all()
    )
    assert (query_idx >= 0).all() and (peer_idx >= 0).all()
    np.testing.assert_allclose(
        neighbours["similarity"], similarities[query_idx, peer_idx], atol=1e-9
    )
    k = min(count, len(vectors) - 1)
    if k < 1:
        return 1.0
    threshold = np.partition(similarities, -k, axis=1)[:, -k]
    return (neighbours["similarity"] >= threshold[query_idx] - 1e-9).sum() / (
        k * len(vectors)
    )


def similar_instruments(result: pd.DataFrame, data_dir) -> None:
    days = filter_long_histories(usable_days(data_dir), 60)
    months = days["trade_date"].dt.to_period("M")
    profiles = (
        days.groupby(["ticker", months])["log_overnight"].sum().unstack(fill_value=0.0)
    )
    assert (
        neighbour_recall(result, profiles[np.linalg.norm(profiles, axis=1) > 1e-9], 5)
        >= 0.9
    )


def ticker_and_day_effects(result: pd.DataFrame, data_dir) -> None:
    days = usable_days(data_dir).assign(
        date=lambda df: df["trade_date"].dt.strftime("%Y-%m-%d")
    )
    fitted = {
        kind: result[result["effect_kind"] == kind].set_index("member")
        for kind in ("ticker", "date")
    }
    residual = days["advantage"] - sum(
        days[kind].map(effects["effect"]) for kind, effects in fitted.items()
    )
    for kind, effects in fitted.items():
        assert sorted(effects["day_count"].items()) == sorted(
            days.groupby(kind).size().items()
        )
        assert (residual.groupby(days[kind]).mean().abs() < 1e-9).all()
    assert abs(fitted["date"]["effect"] @ fitted["date"]["day_count"]) <= 1e-9 * len(
        days
    )


def common_overnight_factor(result: pd.DataFrame, data_dir) -> None:
    days = filter_long_histories(usable_days(data_dir), 20)
    days = days[days.groupby("ticker")["log_overnight"].transform("std") >= 1e-9]
    assert_day_counts(result, days)
    if len(days):
        returns = days.pivot(
            index="trade_date", columns="ticker", values="log_overnight"
        )
        matrix = (
            ((returns - returns.mean()) / returns.std())
            .fillna(0.0)[result["ticker"]]
            .to_numpy()
        )
        loadings = result["loading"].to_numpy()
        assert abs(loadings @ loadings - 1) < 1e-9 and loadings.sum() >= 0
        assert ((matrix @ loadings) ** 2).sum() >= 0.999999 * np.linalg.eigvalsh(
            matrix @ matrix.T
        )[-1]


def log_loss(labels: pd.Series, probabilities: np.ndarray) -> float:
    return -np.mean(np.log(np.where(labels == 1, probabilities, 1 - probabilities)))


def predict_overnight_direction(result: pd.DataFrame, data_dir) -> None:
    days = usable_days(data_dir).assign(
        label=lambda df: (df["overnight"] >= 1).astype(int), one=1.0
    )
    by_ticker = days.groupby("ticker")
    days["last_day"], days["last_night"] = (
        by_ticker[f"log_{component}"].shift().clip(-0.05, 0.05)
        for component in ("intraday", "overnight")
    )
    days["share"] = by_ticker["label"].transform(
        lambda labels: labels.rolling(20).mean().shift()
    )
    examples = days.dropna(subset="share")
    is_test = examples["trade_date"].dt.year >= TEST_FROM_YEAR
    train = examples[~is_test]
    test = examples[is_test]
    features = ["one", "last_day", "last_night", "share"]

    result = result.sort_values(["ticker", "trade_date"])
    assert list(zip(result["ticker"], result["trade_date"], result["label"])) == list(
        zip(test["ticker"], test["trade_date"].dt.date, test["label"])
    )
    assert result["probability"].between(0, 1, inclusive="neither").all()
    if len(train) and len(test):
        weights = np.zeros(len(features))
        x_train = train[features].to_numpy()
        for _ in range(25):
            fitted = 1 / (1 + np.exp(-x_train @ weights))
            hessian = (x_train.T * (fitted * (1 - fitted))) @ x_train
            weights += (
                np.linalg.pinv(hessian)
                @ x_train.T
                @ (train["label"].to_numpy() - fitted)
            )
        reference_loss = log_loss(
            test["label"], 1 / (1 + np.exp(-test[features].to_numpy() @ weights))
        )
        assert (
            log_loss(test["label"], result["probability"].to_numpy())
            <= reference_loss + 1e-4
        )


def within_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def cluster_instruments(result: pd.DataFrame, data_dir) -> None:
    days = filter_long_histories(usable_days(data_dir), 60)
    assert_day_counts(result, days)
    assert result["cluster_no"].between(0, 3).all()
    if len(result) == 0:
        return
    features = (
        days.groupby("ticker")[["log_intraday", "log_overnight"]]
        .agg(["mean", "std"])
        .loc[result["ticker"]]
    )
    points = (
        ((features - features.mean()) / features.std(ddof=0)).fillna(0.0).to_numpy()
    )

    rng, best_wcss = np.random.default_rng(3), np.inf
    for _ in range(400):
        # Sample initial centroids by distance from the mean so that outliers can seed their own cluster.
        weights = 1e-9 + (points**2).sum(axis=1) ** rng.uniform(0, 1.5)
        centroids = rng.choice(
            points, min(4, len(points)), replace=False, p=weights / weights.sum()
        )
        for _ in range(25):
            labels = ((points[:, None, :] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        best_wcss = min(best_wcss, within_cluster_sum_of_squares(points, labels))
    assert (
        within_cluster_sum_of_squares(points, result["cluster_no"].to_numpy())
        <= 1.05 * best_wcss + 1e-9
    )


def garch_scores(
    residuals: np.ndarray, alphas: np.ndarray, betas: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the GARCH(1,1) mean log-likelihood and one-step variance forecast for each (alpha, beta) pair."""
    long_run_variance = np.mean(residuals**2)
    variance = np.full(len(alphas), long_run_variance)
    log_likelihood = 0.0
    for residual in residuals:
        log_likelihood = (
            log_likelihood - (np.log(variance) + residual**2 / variance) / 2
        )
        variance = (
            long_run_variance * (1 - alphas - betas)
            + alphas * residual**2
            + betas * variance
        )
    return log_likelihood / len(residuals), variance


def forecast_overnight_variance(result: pd.DataFrame, data_dir) -> None:
    days = filter_long_histories(usable_days(data_dir), 250)
    days = days[
        days.groupby("ticker")["log_overnight"].transform("var", ddof=0) > 1e-12
    ]
    assert_day_counts(result, days)
    persistence, alpha_fraction = np.meshgrid(
        1 - np.geomspace(0.001, 1, 45), np.append(0, np.geomspace(1e-4, 1, 50))
    )
    alphas = (persistence * alpha_fraction).ravel()
    betas = (persistence * (1 - alpha_fraction)).ravel()
    returns_by_ticker = days.groupby("ticker")["log_overnight"]
    likelihood_gaps = []
    for row in result.itertuples():
        returns = returns_by_ticker.get_group(row.ticker).to_numpy()
        scores, variances = garch_scores(
            returns - returns.mean(),
            np.append(alphas, row.alpha),
            np.append(betas, row.beta),
        )
        assert row.alpha >= 0 and row.beta >= 0 and row.alpha + row.beta <= 0.999
        np.testing.assert_allclose(row.next_variance, variances[-1], rtol=1e-8)
        likelihood_gaps.append(scores.max() - scores[-1])
    assert sum(gap > 0.002 for gap in likelihood_gaps) <= 0.03 * len(likelihood_gaps)


def learn_market_regimes(result: pd.DataFrame, data_dir) -> None:
    date_counts = usable_days(data_dir).groupby("country")["trade_date"].nunique()
    assert (
        result.groupby("country")["day_count"].sum().to_dict() == date_counts.to_dict()
    )
    volatility = result.pivot(index="country", columns="regime", values="annual_vol")
    assert (
        volatility.reindex(columns=["calm", "stressed"])
        .dropna()
        .eval("calm < stressed")
    ).all()


def market_regime_spells(result: pd.DataFrame, data_dir) -> None:
    date_counts = usable_days(data_dir).groupby("country")["trade_date"].nunique()
    assert (
        result.groupby("country")["day_count"].sum().to_dict() == date_counts.to_dict()
    )
    for _, spells in result.sort_values("spell_no").groupby("country"):
        assert list(spells["spell_no"]) == list(range(1, len(spells) + 1))
        assert (
            spells["start_date"].to_numpy()[1:] > spells["end_date"].to_numpy()[:-1]
        ).all()
        assert (spells["regime"] != spells["regime"].shift()).all()


CHECKS = {
    check.__name__: check
    for check in (
        approx_active_tickers,
        approx_return_quantiles,
        bootstrap_divergence,
        robust_mean_returns,
        similar_instruments,
        ticker_and_day_effects,
        common_overnight_factor,
        predict_overnight_direction,
        cluster_instruments,
        forecast_overnight_variance,
        learn_market_regimes,
        market_regime_spells,
    )
}
