"""Isolation forest (Liu, Ting and Zhou, 2008), trained on normal samples to detect anomalies."""

from dataclasses import dataclass

import numpy as np

_ROW_BATCH_SIZE = 512


@dataclass(frozen=True)
class IsolationForest:
    """An isolation forest that stores the nodes of all trees in parallel arrays.

    An internal node splits ``feature`` at the threshold ``cut``, which lies between the minimum (``low``)
    and maximum (``high``) of its samples, and adds 1 to the path length. A leaf points to itself and adds
    the average path length for its sample count.
    """

    roots: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray
    left: np.ndarray
    right: np.ndarray
    length: np.ndarray
    tree_rows: int

    @classmethod
    def grow(
        cls,
        samples: np.ndarray,
        trees: int,
        tree_rows: int,
        random: np.random.Generator,
    ) -> "IsolationForest":
        """Fit each tree with random splits on its own subsample of ``tree_rows`` rows. Requires at least two rows."""
        tree_rows, nodes = min(tree_rows, len(samples)), []

        def build_subtree(node_samples: np.ndarray, remaining_depth: int) -> int:
            candidate_features = (
                np.flatnonzero(np.ptp(node_samples, axis=0))
                if remaining_depth and len(node_samples) > 1
                else ()
            )
            if len(candidate_features):
                feature = candidate_features[random.integers(len(candidate_features))]
                values = node_samples[:, feature]
                threshold = random.uniform(values.min(), values.max())
                left = build_subtree(
                    node_samples[values <= threshold], remaining_depth - 1
                )
                right = build_subtree(
                    node_samples[values > threshold], remaining_depth - 1
                )
                nodes.append(
                    (feature, threshold, values.min(), values.max(), left, right, 1.0)
                )
            else:
                nodes.append(
                    (
                        0,
                        0.0,
                        0.0,
                        1.0,
                        len(nodes),
                        len(nodes),
                        _average_path_length(len(node_samples)),
                    )
                )
            return len(nodes) - 1

        subsamples = (
            samples[random.choice(len(samples), tree_rows, replace=False)]
            for _ in range(trees)
        )
        roots = [
            build_subtree(subsample, _max_tree_depth(tree_rows))
            for subsample in subsamples
        ]
        return cls(np.array(roots), *map(np.array, zip(*nodes)), tree_rows)

    def scores(self, samples: np.ndarray) -> np.ndarray:
        """Return anomaly scores: near 1 for samples isolated in few splits, and about 0.5 or less for inliers."""
        batches = np.split(
            samples, range(_ROW_BATCH_SIZE, len(samples), _ROW_BATCH_SIZE)
        )
        return 2 ** -(
            np.concatenate([self._mean_paths(batch) for batch in batches])
            / _average_path_length(self.tree_rows)
        )

    def _mean_paths(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's expected path length, as if it had been in the training data.

        A sample outside a node's range would have extended that range, and a split in the extension would have
        isolated it. Without this correction, an extreme outlier would score no higher than the most extreme
        training sample.
        """
        nodes = np.tile(self.roots, (len(samples), 1))
        path_lengths = np.zeros(nodes.shape)
        reach_probability = np.ones(nodes.shape)
        for _ in range(_max_tree_depth(self.tree_rows) + 1):
            path_lengths += reach_probability * self.length[nodes]
            values = np.take_along_axis(samples, self.feature[nodes], 1)
            low = self.low[nodes]
            high = self.high[nodes]
            next_nodes = np.where(
                values <= self.cut[nodes], self.left[nodes], self.right[nodes]
            )
            reach_probability *= (
                (next_nodes != nodes)
                * (high - low)
                / (np.maximum(high, values) - np.minimum(low, values))
            )
            nodes = next_nodes
        return path_lengths.mean(axis=1)


def _max_tree_depth(num_samples: int) -> int:
    return (num_samples - 1).bit_length()


def _average_path_length(num_samples: int) -> float:
    """Return the mean leaf depth of a random binary tree with ``num_samples`` leaves."""
    return 2.0 * sum(1 / i for i in range(2, num_samples + 1))
