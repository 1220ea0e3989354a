"""Tests for clustering and market basket analysis on small tables with outliers, duplicates and one huge basket."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from casemill.mining import baskets
from casemill.mining.cells import summarise_points
from casemill.mining.kmeans import _find_candidate_centres, kmeans
from casemill.mining.silhouette import _distance_sums, with_silhouettes
from casemill.mining.ward import ward_hierarchy
from casemill.plans import associations
from casemill.plans.analyst_sql import WITH_CLEANED
from tests import brute_force
from tests.support import to_pandas, assert_rows, run_sql, write_inputs

COORDINATE_COLUMNS = ["x", "y"]


@pytest.fixture(scope="module")
def blobs():
    """Return points and cluster labels: three Gaussian blobs, a third of all points at the origin, and one outlier."""
    noise = np.random.default_rng(2).normal(size=(3, 800, 2)) * [
        [[0.3]],
        [[1.0]],
        [[0.05]],
    ]
    points = np.vstack(
        [*(noise + [[[0, 0]], [[8, 1]], [[3, 9]]]), np.zeros((1200, 2)), [[400, -300]]]
    )
    return points, np.repeat([0, 2, 1, 0, 3], [800, 800, 800, 1200, 1])


@pytest.mark.parametrize("tolerance", [0.1, 0.005])
def test_summarise_points_counts_all_points_and_reports_error(
    table, blobs, reported, tolerance
):
    points, _ = blobs
    df = table("x double, y double", points)
    summary = summarise_points(df, COORDINATE_COLUMNS, tolerance)
    assert summary.sizes.sum() == len(
        points
    ) and summary.sizes @ summary.centres == pytest.approx(points.sum(axis=0))
    assigned = to_pandas(df.withColumn("cell", summary.cell.cast("string")))
    mean_error = np.linalg.norm(
        assigned[COORDINATE_COLUMNS]
        - assigned.groupby("cell")[COORDINATE_COLUMNS].transform("mean"),
        axis=1,
    ).mean()
    radius = np.linalg.norm(points - points.mean(axis=0), axis=1).mean()
    assert mean_error / radius <= reported("point_summary")["error"] <= tolerance


def test_summarise_points_raises_when_max_cells_exceeded(table, blobs, monkeypatch):
    monkeypatch.setattr("casemill.mining.cells.MAX_CELLS", 50)
    with pytest.raises(ValueError, match="cells"):
        summarise_points(
            table("x double, y double", blobs[0]), COORDINATE_COLUMNS, 0.001
        )


def test_kmeans_keeps_distinct_initialisations_and_raises_on_non_convergence(
    table, blobs, monkeypatch
):
    points = blobs[0][:2400]
    candidates = _find_candidate_centres(points, np.ones(len(points)), 2, 30, 1)
    inertias = [
        (brute_force.pairwise_distances(points, centres).min(axis=1) ** 2).sum()
        for centres in candidates
    ]
    assert max(inertias) > 1.1 * min(inertias)
    monkeypatch.setattr("casemill.mining.kmeans.MAX_ITERATIONS", 1)
    with pytest.raises(ArithmeticError):
        kmeans(table("x double, y double", points), COORDINATE_COLUMNS, 9)


def test_distance_sums_are_stable_for_large_offsets_and_zero_variance_cells(blobs):
    points = blobs[0][::40] + 1e6
    lateral_variance = np.arange(len(points)) % 2 * 0.01
    weights = np.eye(len(points))
    expected = np.sqrt(((points[:, None] - points) ** 2).sum(axis=2) + lateral_variance)
    assert _distance_sums(points, points, lateral_variance, weights) == pytest.approx(
        expected, rel=1e-9, abs=0
    )


def test_ward_approximates_exact_cost_with_many_points_per_cell(table):
    points = np.random.default_rng(5).uniform(size=(8000, 2)) * [3, 1]
    df = table("x double, y double", points)
    costs = brute_force.ward_merge_costs(points)
    hierarchy = ward_hierarchy(df, COORDINATE_COLUMNS, tolerance=0.06)
    assert len(hierarchy.cells) < len(points) / 15
    labelled = to_pandas(
        hierarchy.with_clusters(df, {f"of_{k}": k for k in (2, 4, 30)})
    )
    for k in (2, 4, 30):
        assert (
            brute_force.within_cluster_sum_of_squares(
                labelled[COORDINATE_COLUMNS], labelled[f"of_{k}"]
            )
            <= 1.25 * costs[: 1 - k].sum()
        )


def test_kmeans_recovers_ground_truth_clusters(table, blobs):
    points, labels = blobs
    df = table("x double, y double", points)
    model = kmeans(df, COORDINATE_COLUMNS, 4)
    assert [
        cluster for (cluster,) in df.select(model.nearest().cluster).collect()
    ] == labels.tolist()
    assert model.inertia == pytest.approx(
        brute_force.within_cluster_sum_of_squares(points, labels)
    )


def test_silhouettes_approximate_exact_scores(table, blobs):
    points, labels = blobs
    arbitrary_labels = np.arange(len(points)) % 2
    df = table(
        "x double, y double, a int, b int, c int",
        zip(*points.T, labels, arbitrary_labels, 0 * labels),
    )
    scored = to_pandas(
        with_silhouettes(
            df, COORDINATE_COLUMNS, {"planted": "a", "arbitrary": "b", "single": "c"}
        )
    )
    assert scored.planted.to_numpy() == pytest.approx(
        brute_force.silhouette_scores(points, labels), abs=0.01
    )
    assert scored.arbitrary.to_numpy() == pytest.approx(
        brute_force.silhouette_scores(points, arbitrary_labels), abs=0.01
    )
    assert scored.single.isna().all()


def test_silhouettes_in_dense_region_stay_accurate_with_outliers(spark):
    def random_coordinate(seed):
        return F.when(F.col("id") % 400 == 0, F.rand(seed) * 160 - 80).otherwise(
            F.randn(seed)
        )

    df = (
        spark.range(300_000)
        .withColumns({"x": random_coordinate(1), "y": random_coordinate(100)})
        .checkpoint()
    )
    df = df.withColumn("quadrant", F.expr("2 * int(x > 0) + int(y > 0)"))
    scored = to_pandas(with_silhouettes(df, COORDINATE_COLUMNS, {"score": "quadrant"}))
    for point in scored.head(40).itertuples():
        mean_distances = (
            np.hypot(scored.x - point.x, scored.y - point.y)
            .groupby(scored.quadrant)
            .mean()
        )
        cohesion = mean_distances[point.quadrant]
        separation = mean_distances.drop(point.quadrant).min()
        assert point.score == pytest.approx(
            (separation - cohesion) / max(cohesion, separation), abs=0.01
        )


def test_ward_is_exact_with_one_point_per_cell(spark, table):
    points = np.random.default_rng(3).normal(size=(60, 2))
    tree = to_pandas(
        ward_hierarchy(
            table("x double, y double", points), COORDINATE_COLUMNS
        ).merge_tree(spark, leaves=10),
        "node",
    )
    assert tree.height[10:].to_numpy() == pytest.approx(
        np.sqrt(2 * brute_force.ward_merge_costs(points)[-9:])
    )


@pytest.mark.parametrize(
    "points", [[], [(1.0, 1.0)] * 3, [(1.0, 1.0), (0.0, 2.0), (1.0, 1.0)]]
)
def test_cluster_count_is_capped_at_distinct_point_count(spark, table, points):
    df = table("x double, y double", points)
    distinct = sorted(set(points))
    assert list(map(tuple, kmeans(df, COORDINATE_COLUMNS, 3).centres)) == distinct
    hierarchy = ward_hierarchy(df, COORDINATE_COLUMNS)
    assert_rows(
        hierarchy.with_clusters(df, {"cluster": 3}),
        [(*point, distinct.index(point)) for point in points],
    )
    assert hierarchy.merge_tree(spark).count() == max(2 * len(distinct) - 1, 0)


def _count_frequent_itemsets(transactions, min_support_pct):
    """Return the support count of every frequent itemset, using level-wise (Apriori) candidate generation."""
    frequent, candidates = {}, {(item,) for basket in transactions for item in basket}
    while candidates:
        counts = Counter(
            itemset
            for itemset in candidates
            for basket in transactions
            if basket.issuperset(itemset)
        )
        level = {
            itemset: count
            for itemset, count in counts.items()
            if 100 * count >= min_support_pct * len(transactions)
        }
        frequent |= level
        candidates = {
            (*a, b[-1]) for a in level for b in level if a[:-1] == b[:-1] and a < b
        }
    return frequent


def _rules(transactions, min_support_pct):
    counts = _count_frequent_itemsets(transactions, min_support_pct)
    n = len(transactions)
    for itemset, count in counts.items():
        for antecedent in (
            subset
            for size in range(1, len(itemset))
            for subset in combinations(itemset, size)
        ):
            consequent = tuple(item for item in itemset if item not in antecedent)
            if count * n >= counts[antecedent] * counts[consequent]:
                confidence = count / counts[antecedent]
                yield list(antecedent), list(
                    consequent
                ), count, count / n, confidence, confidence * n / counts[consequent]


def test_retail_itemsets_and_rules_match_brute_force(
    spark, data_dir, tmp_path, reported
):
    rng = random.Random(4)
    transactions = [
        set(rng.sample(["a", "A", " a", "b", "c", "é"], rng.randint(1, 5)))
        for _ in range(97)
    ]
    transactions += [
        {"edge", "rare"},
        {"edge", "rare"},
        {"edge", "a", "b", *map(str, range(500))},
    ]
    rows = [
        {"basket_id": n, "item": item}
        for n, items in enumerate([*transactions, set()])
        for item in [*items, *items, None]
    ]
    input_dir = write_inputs(data_dir, tmp_path, retail_transactions=rows)

    frequent = _count_frequent_itemsets(transactions, 3)
    assert ("edge",) in frequent and ("rare",) not in frequent
    expected = [
        (list(items), ", ".join(items), len(items), count, count / 100)
        for items, count in frequent.items()
    ]
    assert_rows(associations.retail_frequent_itemsets(spark, input_dir), expected)
    assert_rows(
        associations.retail_association_rules(spark, input_dir), _rules(transactions, 3)
    )
    assert len(reported("retail_association_rules")["strongest"]) == 8


def test_service_rules_match_brute_force(spark, odd_dir, reported):
    _, rows = run_sql(
        odd_dir,
        f"""{WITH_CLEANED} SELECT list_distinct(list(service_name)) FROM cleaned JOIN services USING (service_id)
        WHERE district_id IS NOT NULL AND submitted_at IS NOT NULL GROUP BY district_id, submitted_at::DATE""",
    )
    transactions = [set(names) for (names,) in rows if len(names) > 1]
    expected = list(_rules(transactions, 1))
    assert expected
    assert_rows(
        associations.service_association_rules(spark, odd_dir, min_support=0.01),
        expected,
    )
    assert reported("service_association_rules")["baskets"] == len(transactions)


def test_frequent_itemsets_include_all_sizes(table):
    transactions = [set("abcde")] * 3 + [set("abf"), set("cf")]
    rows = [(n, item) for n, items in enumerate(transactions) for item in items]
    itemsets_df = baskets.frequent_itemsets(
        baskets.build_baskets(table("id int, item string", rows), ["id"], "item"), 0.4
    )
    assert_rows(
        itemsets_df,
        [
            (list(items), count, count / 5)
            for items, count in _count_frequent_itemsets(transactions, 40).items()
        ],
    )


@pytest.mark.parametrize("rows", [[], [(1, "a"), (2, "b"), (3, "c")]])
def test_association_rules_are_empty_without_frequent_itemsets(table, rows):
    transactions = baskets.build_baskets(
        table("id int, item string", rows), ["id"], "item"
    )
    assert baskets.association_rules(
        baskets.frequent_itemsets(transactions, 0.5), transactions.count
    ).isEmpty()
