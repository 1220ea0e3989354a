"""Test the segmentation jobs on the edge-case dataset against exact single-machine implementations."""

import numpy as np
import pytest

from casemill.plans import segments
from casemill.plans.marts import FEATURE_COLUMNS
from tests import brute_force
from tests.support import to_pandas

COORDINATE_COLUMNS = list(segments.PCA_COLUMNS)


@pytest.fixture(scope="module")
def inputs(odd_dir):
    return brute_force.load_feature_frame(odd_dir)[list(FEATURE_COLUMNS)].dropna()


@pytest.fixture(scope="module")
def points(inputs):
    scaled = brute_force.standardise(inputs).to_numpy()
    components = np.linalg.svd(scaled, full_matrices=False)[2][:2]
    return scaled @ np.column_stack(
        [vector * np.sign(vector[abs(vector).argmax()]) for vector in components]
    )


@pytest.fixture(scope="module")
def ward_costs(points):
    return brute_force.ward_merge_costs(points)


def test_pca_components_match_svd_projection(spark, odd_dir, points):
    result = to_pandas(segments.request_components(spark, odd_dir), "request_id")
    assert result.to_numpy() == pytest.approx(points, abs=1e-7)


def test_segments_profiles_and_silhouettes_are_consistent(
    spark, odd_dir, inputs, points
):
    result = to_pandas(segments.request_segments(spark, odd_dir), "request_id")
    assert result.squared_distance.sum() <= 1.005 * brute_force.best_kmeans_inertia(
        points, 2
    )
    assert result.groupby("segment").pc1.mean().is_monotonic_increasing

    profiles = to_pandas(segments.segment_profiles(spark, odd_dir), "segment")
    assert profiles[list(FEATURE_COLUMNS)].to_numpy() == pytest.approx(
        inputs.groupby(result.segment).mean().to_numpy()
    )

    scored = to_pandas(segments.silhouette_scores(spark, odd_dir), "request_id")
    assert (scored.segment == result.segment).all()
    assert scored.silhouette.to_numpy() == pytest.approx(
        brute_force.silhouette_scores(points, result.segment), abs=0.002
    )


def test_segment_count_sweep_finds_near_optimal_clusterings(spark, odd_dir, points):
    sweep = segments.segment_count_sweep(spark, odd_dir).collect()
    assert [row.k for row in sweep if row.is_best] == [
        max(sweep, key=lambda row: row.mean_silhouette).k
    ]
    for row in sweep:
        distances = brute_force.pairwise_distances(
            points, list(zip(row.centres_pc1, row.centres_pc2))
        )
        assert row.inertia == pytest.approx((distances.min(axis=1) ** 2).sum())
        assert row.inertia <= 1.02 * brute_force.best_kmeans_inertia(points, row.k)
        exact = brute_force.silhouette_scores(points, distances.argmin(axis=1)).mean()
        assert row.mean_silhouette == pytest.approx(exact, abs=0.001)


def test_silhouette_profiles_count_every_request_for_each_k(spark, odd_dir, points):
    bins = to_pandas(segments.silhouette_profiles(spark, odd_dir, counts=(2, 3)))
    assert bins.groupby("k").requests.sum().to_dict() == {
        2: len(points),
        3: len(points),
    }
    labels = to_pandas(segments.request_segments(spark, odd_dir), "request_id").segment
    k2_bins = bins[bins.k == 2]
    exact = np.floor(brute_force.silhouette_scores(points, labels) * 10).mean() / 10
    assert np.average(k2_bins.score_from, weights=k2_bins.requests) == pytest.approx(
        exact, abs=1e-3
    )


def test_ward_clusters_are_nested_and_approximate_exact_linkage(
    spark, odd_dir, points, ward_costs, reported
):
    result = to_pandas(segments.ward_segments(spark, odd_dir), "request_id")
    assert len(result.drop(columns=COORDINATE_COLUMNS).drop_duplicates()) == 4
    for k in (2, 3, 4):
        labels = result[f"cluster_of_{k}"]
        assert list(result.groupby(labels).pc1.mean().sort_values().index) == list(
            range(k)
        )
        assert (
            brute_force.within_cluster_sum_of_squares(points, labels)
            <= 1.25 * ward_costs[: 1 - k].sum()
        )
        exact = brute_force.silhouette_scores(points, labels).mean()
        assert reported("ward_segments")["mean_silhouettes"][
            labels.name
        ] == pytest.approx(exact, abs=0.001)


def test_ward_merge_tree_has_consistent_sizes_and_heights(
    spark, odd_dir, points, ward_costs
):
    tree = to_pandas(segments.ward_merge_tree(spark, odd_dir), "node")
    sizes = tree["size"]
    centroids = tree[["centre_pc1", "centre_pc2"]]
    assert len(tree) == 59 and sizes.loc[:30].sum() == sizes[59] == len(points)
    assert (points**2).sum() - sizes.loc[:30] @ (centroids.loc[:30] ** 2).sum(
        axis=1
    ) <= 1.25 * ward_costs[:-29].sum()
    for merge in tree.loc[31:].itertuples():
        n_left = sizes[merge.left_node]
        n_right = sizes[merge.right_node]
        distance = np.linalg.norm(
            centroids.loc[merge.left_node] - centroids.loc[merge.right_node]
        )
        assert merge.height == pytest.approx(
            np.sqrt(2 * n_left * n_right / (n_left + n_right)) * distance
        )
        assert merge.above_cut == (merge.height > 0.7 * tree.height[59])
