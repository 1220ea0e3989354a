"""Simple single-machine reference implementations of the ML algorithms, used to verify results in tests."""

import numpy as np
import pandas as pd

from casemill.plans.marts_sql import REQUEST_FEATURES
from tests.support import run_sql


def load_feature_frame(data_dir):
    """Compute the feature table with DuckDB, indexed by request ID."""
    columns, rows = run_sql(data_dir, REQUEST_FEATURES)
    return (
        pd.DataFrame(rows, columns=columns)
        .set_index("request_id")
        .astype(float)
        .sort_index()
    )


def standardise(df, train_df=None):
    """Impute and scale using the medians, means and standard deviations of the training data."""
    train_df = df if train_df is None else train_df
    imputed_df = train_df.fillna(train_df.median())
    return (
        (df.fillna(train_df.median()) - imputed_df.mean())
        / imputed_df.std(ddof=0).replace(0, np.inf)
    ).fillna(0)


def add_intercept(features):
    return np.column_stack([np.ones(len(features)), features])


def sigmoid(log_odds):
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_logistic_regression(features, labels):
    """Return the intercept and weights that minimise total log-loss plus an L2 penalty of half the squared weights."""
    design = add_intercept(features)
    labels = np.asarray(labels)
    penalty = np.diag([0.0] + [1.0] * (design.shape[1] - 1))
    coefficients = np.zeros(design.shape[1])
    for _ in range(50):
        probs = sigmoid(design @ coefficients)
        hessian = design.T * probs * (1 - probs) @ design + penalty
        coefficients -= np.linalg.solve(
            hessian, design.T @ (probs - labels) + penalty @ coefficients
        )
    return coefficients


def auc(scores, labels):
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def predict_tree_probabilities(
    x_train, y_train, x_test, depth, rng=None, importances=None
):
    """Predict the probability of label 1 with a Gini decision tree that evaluates every split threshold.

    If ``rng`` is given, each split considers two random features. Each feature's impurity decrease, over the nodes
    that ``x_test`` reaches, is added to ``importances`` in place.
    """
    splittable = np.flatnonzero(np.ptp(x_train, axis=0))
    if not (depth and len(x_test) and len(splittable) and np.ptp(y_train)):
        return np.full(len(x_test), y_train.mean())
    splits = []
    for feature in rng.permutation(splittable)[:2] if rng else splittable:
        values, inverse = np.unique(x_train[:, feature], return_inverse=True)
        n_left = np.bincount(inverse).cumsum()[:-1]
        pos_left = np.bincount(inverse, y_train).cumsum()[:-1]
        gain = (
            pos_left**2 / n_left
            + (y_train.sum() - pos_left) ** 2 / (len(y_train) - n_left)
            - y_train.sum() * y_train.mean()
        )
        splits.append((gain.max(), feature, values[gain.argmax() :][:2].mean()))
    (gain, feature, threshold), probs = max(
        splits, key=lambda split: split[0]
    ), np.empty(len(x_test))
    if importances is not None:
        importances[feature] += gain
    for compare in (np.less_equal, np.greater):
        train_mask = compare(x_train[:, feature], threshold)
        test_mask = compare(x_test[:, feature], threshold)
        probs[test_mask] = predict_tree_probabilities(
            x_train[train_mask],
            y_train[train_mask],
            x_test[test_mask],
            depth - 1,
            rng,
            importances,
        )
    return probs


def predict_forest_probabilities(x_train, y_train, x_test, num_trees, importances=None):
    rng = np.random.default_rng(0)
    bootstrap_indices = rng.integers(len(y_train), size=(num_trees, len(y_train)))
    return np.mean(
        [
            predict_tree_probabilities(
                x_train[idx], y_train[idx], x_test, 99, rng, importances
            )
            for idx in bootstrap_indices
        ],
        axis=0,
    )


def pairwise_distances(points, other_points):
    return np.sqrt(
        ((np.asarray(points)[:, None] - np.asarray(other_points)) ** 2).sum(axis=2)
    )


def silhouette_scores(points, labels):
    labels = np.asarray(labels)
    is_member = labels[:, None] == np.unique(labels)
    sums = pairwise_distances(points, points) @ is_member
    sizes = is_member.sum(axis=0)
    n_others = is_member @ sizes - 1
    intra_dist = sums[is_member] / np.maximum(n_others, 1)
    inter_dist = np.where(is_member, np.inf, sums / sizes).min(axis=1)
    return np.where(
        n_others > 0, (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist), 0
    )


def within_cluster_sum_of_squares(points, labels):
    points, labels = np.asarray(points), np.asarray(labels)
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in np.unique(labels)
    )


def best_kmeans_inertia(points, k, n_init=10):
    points, rng, inertias = np.asarray(points), np.random.default_rng(0), []
    for _ in range(n_init):
        centroids = rng.choice(np.unique(points, axis=0), k, replace=False)
        for _ in range(60):
            labels = pairwise_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        inertias.append(within_cluster_sum_of_squares(points, labels))
    return min(inertias)


def ward_merge_costs(points):
    """Return the sum-of-squares increase of each exact Ward merge, ascending, using nearest-neighbour chains."""
    centroids = np.array(points, dtype=float)
    sizes = np.ones(len(points))
    chain = []
    costs = []
    while len(costs) < len(points) - 1:
        chain = chain or [int(sizes.argmax())]
        current = chain[-1]
        pair_costs = (
            sizes
            * sizes[current]
            / (sizes + sizes[current])
            * ((centroids - centroids[current]) ** 2).sum(axis=1)
        )
        pair_costs[sizes == 0] = pair_costs[current] = np.inf
        if len(chain) > 1 and pair_costs[chain[-2]] <= pair_costs.min():
            *chain, nearest, current = chain
            costs.append(pair_costs[nearest])
            centroids[current] = np.average(
                centroids[[current, nearest]], axis=0, weights=sizes[[current, nearest]]
            )
            sizes[current], sizes[nearest] = sizes[current] + sizes[nearest], 0
        else:
            chain.append(int(pair_costs.argmin()))
    return np.sort(costs)
