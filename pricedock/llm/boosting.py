"""Gradient-boosted trees for binary classification, small enough to serialize with each task."""

from dataclasses import dataclass

import numpy as np

_N_BINS = 32
_L2_PENALTY = 2.0
# Per-tree feature subsampling ratio, and minimum sampling probability for well-classified rows.
_FEATURE_SHARE, _EASY_ROW_SHARE = 0.6, 0.05


@dataclass(frozen=True)
class BoostedTrees:
    """Ensemble of complete binary trees, one per row. Node ``n`` has children ``2n``, ``2n + 1``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 70,
        depth: int = 6,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Fit on an ``(n_features, n_samples)`` matrix, minimizing log loss with Newton steps."""
        bin_edges = np.quantile(
            samples, np.arange(1, _N_BINS + 1) / _N_BINS, axis=1, method="lower"
        ).T
        bins = np.array(
            [np.searchsorted(*pair) for pair in zip(bin_edges, samples)], np.uint8
        )
        shape = n_trees, 1 << depth
        model = cls(
            np.zeros(shape, np.intp), np.zeros(shape, np.float32), np.zeros(shape)
        )
        rng = np.random.default_rng(0)
        scores = np.zeros(len(labels))
        n_sampled_features = int(np.ceil(_FEATURE_SHARE * len(samples)))
        for tree in range(n_trees):
            probs = 1 / (1 + np.exp(-scores))
            gradient = probs - labels
            hessian = probs * (1 - probs)
            sampling_probs = np.clip(2 * np.abs(gradient), _EASY_ROW_SHARE, 1)
            rows = np.flatnonzero(rng.random(len(labels)) < sampling_probs)
            sampled_features = rng.permutation(len(samples))[:n_sampled_features]
            derivatives = (
                np.stack([gradient[rows], hessian[rows]]) / sampling_probs[rows]
            )
            split_feature, split_bin, leaves = _grow_tree(
                bins[sampled_features][:, rows], derivatives, depth
            )
            model.features[tree], model.leaves[tree] = (
                sampled_features[split_feature],
                learning_rate * leaves,
            )
            model.thresholds[tree] = bin_edges[
                sampled_features[split_feature], split_bin
            ]
            scores += model._output(tree, samples)
        return model

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        return sum(self._output(tree, samples) for tree in range(len(self.leaves)))

    def _output(self, tree: int, samples: np.ndarray) -> np.ndarray:
        n_leaves = self.leaves.shape[1]
        n_samples = samples.shape[1]
        feature_offsets = self.features[tree] * n_samples
        sample_indices = np.arange(n_samples)
        node = np.ones(n_samples, np.intp)
        for _ in range(n_leaves.bit_length() - 1):
            values = samples.take(feature_offsets[node] + sample_indices)
            node = 2 * node + (values > self.thresholds[tree][node])
        return self.leaves[tree][node - n_leaves]


def _grow_tree(
    bins: np.ndarray, derivatives: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Grow a tree level-wise and return its split features, split bins and leaf values.

    A node's split bin is the highest bin assigned to its left child.
    """

    def compute_gain(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + _L2_PENALTY)

    split_feature, split_bin = np.zeros((2, 1 << depth), np.intp)
    node, sample_indices = np.ones(bins.shape[1], np.intp), np.arange(bins.shape[1])
    for n_nodes in 1 << np.arange(depth):
        histogram_indices = (node - n_nodes) * _N_BINS + bins
        histograms = [
            [np.bincount(row, d, n_nodes * _N_BINS) for row in histogram_indices]
            for d in derivatives
        ]
        left_sums = np.reshape(histograms, (2, len(bins), n_nodes, _N_BINS)).cumsum(
            axis=-1
        )
        gains = (
            (compute_gain(left_sums) + compute_gain(left_sums[..., -1:] - left_sums))
            .swapaxes(0, 1)
            .reshape(n_nodes, -1)
        )
        level = slice(n_nodes, 2 * n_nodes)
        split_feature[level], split_bin[level] = divmod(gains.argmax(axis=1), _N_BINS)
        node = 2 * node + (bins[split_feature[node], sample_indices] > split_bin[node])
    gradient, hessian = (
        np.bincount(node - (1 << depth), d, 1 << depth) for d in derivatives
    )
    return split_feature, split_bin, -gradient / (hessian + _L2_PENALTY)
