"""Gradient-boosted trees for a small number of dense features, and isotonic calibration of their margins."""

from dataclasses import dataclass

import numpy as np

from afterbell.llm.training import sigmoid

NUM_BINS = 32
L2_PENALTY = 1.0
FEATURE_SAMPLE_FRACTION = 0.4


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of oblivious trees: all nodes at a level share a split, so the outcomes are the leaf index bits."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 40,
        depth: int = 3,
        learning_rate: float = 0.3,
    ):
        """Fit with Newton steps on the logistic loss, using histogram-based split finding.

        Each split considers a random subset of the features, so that predictions do not rely on a single feature.
        """
        rng = np.random.default_rng(0)
        bin_edges = np.stack([_compute_bin_edges(column) for column in samples.T])
        total_bins = samples.shape[1] * NUM_BINS
        bin_ids = (
            np.stack(
                [
                    np.searchsorted(edges, column)
                    for edges, column in zip(bin_edges, samples.T)
                ]
            )
            + np.arange(0, total_bins, NUM_BINS)[:, None]
        )
        base_margin = float(
            np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
        )
        margins = np.full(len(labels), base_margin)
        splits = np.zeros((num_trees, depth), int)
        leaves = []
        for tree in range(num_trees):
            probs = sigmoid(margins)
            node_ids = np.zeros(len(labels), int)
            residuals, hessians = labels - probs, probs * (1 - probs)
            for level in range(depth):
                hist_index, hist_size = (
                    bin_ids + node_ids * total_bins
                ).ravel(), total_bins << level
                cum_residuals, cum_hessians = (
                    np.bincount(hist_index, np.tile(values, len(bin_ids)), hist_size)
                    .reshape(1 << level, -1, NUM_BINS)
                    .cumsum(axis=2)
                    for values in (residuals, hessians)
                )
                right_gains = (cum_residuals[..., -1:] - cum_residuals) ** 2 / (
                    cum_hessians[..., -1:] - cum_hessians + L2_PENALTY
                )
                gains = (
                    cum_residuals**2 / (cum_hessians + L2_PENALTY) + right_gains
                ).sum(axis=0)
                feature_mask = rng.permutation(
                    len(bin_ids)
                ) < FEATURE_SAMPLE_FRACTION * len(bin_ids)
                splits[tree, level] = best_split = (
                    gains * feature_mask[:, None]
                ).argmax()
                node_ids = 2 * node_ids + (bin_ids[best_split // NUM_BINS] > best_split)
            leaves.append(
                learning_rate
                * np.bincount(node_ids, residuals, 1 << depth)
                / (np.bincount(node_ids, hessians, 1 << depth) + L2_PENALTY)
            )
            margins += leaves[-1][node_ids]
        return cls(
            base_margin, splits // NUM_BINS, bin_edges.ravel()[splits], np.array(leaves)
        )

    def margins(self, samples: np.ndarray) -> np.ndarray:
        split_outcomes = samples[:, self.features] > self.thresholds
        leaf_ids = split_outcomes @ (1 << np.arange(self.features.shape[1]))[::-1]
        return self.base + self.leaves[np.arange(len(self.leaves)), leaf_ids].sum(
            axis=1
        )


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return upper bin edges: midpoints between distinct values, evenly subsampled and padded with infinity."""
    values = np.unique(column)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) >= NUM_BINS:
        midpoints = midpoints[
            np.linspace(0, len(midpoints) - 1, NUM_BINS - 1).astype(int)
        ]
    return np.pad(midpoints, (0, NUM_BINS - len(midpoints)), constant_values=np.inf)


@dataclass(frozen=True)
class IsotonicCalibrator:
    """Isotonic regression using the pool adjacent violators algorithm, with linear interpolation between pools."""

    margins: np.ndarray
    rates: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray, prior_weight: float = 0):
        """Fit the calibration curve. `prior_weight` shrinks rates towards `sigmoid(margin)` to stabilise small pools."""
        unique_margins, inverse, counts = np.unique(
            margins, return_inverse=True, return_counts=True
        )
        pools = []
        for margin, positives, count in zip(
            unique_margins, np.bincount(inverse, labels), counts
        ):
            min_margin = margin
            while pools and pools[-1][2] * count >= positives * pools[-1][3]:
                min_margin, _, prev_positives, prev_count = pools.pop()
                positives = positives + prev_positives
                count = count + prev_count
            pools.append((min_margin, margin, positives, count))
        pools = np.array(pools)
        pool_bounds = pools[:, :2]
        positives = pools[:, 2:3]
        counts = pools[:, 3:]
        rates = (positives + prior_weight * sigmoid(pool_bounds)) / (
            counts + prior_weight
        )
        return cls(pool_bounds.ravel(), np.maximum.accumulate(rates.ravel()))

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.rates)
