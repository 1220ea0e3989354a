"""Check that batch scoring over sorted runs matches row-by-row traversal of each tree."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from casemill.ml import forest
from casemill.ml.comparison import with_predictions

INPUTS = ["kind", "amount", "level"]
SCHEMA = "id long, kind double, amount double, level double, label int"


def traverse_tree(tree, features):
    node = 0
    while (split_feature := tree.feature[node]) >= 0:
        node = tree.child[node] + (
            features[split_feature] is not None
            and features[split_feature] > tree.threshold[node]
        )
    num_classes = len(tree.shares) // len(tree.feature)
    return tree.shares[node * num_classes : (node + 1) * num_classes]


@pytest.mark.parametrize("classes", [2, 3])
def test_probabilities_match_row_by_row_traversal(table, classes):
    rng = np.random.default_rng(3)
    samples = rng.integers(0, [3, 80, 4, classes], size=(700, 4)).tolist()
    rows = [
        (n, float(kind), amount / 2, float(level), label)
        for n, (kind, amount, level, label) in enumerate(samples)
    ]
    model = forest.Forest(INPUTS, "label", "id", trees=4).fit(table(SCHEMA, rows[:200]))
    edge_cases = [
        (None, 1.0, amount, 2.0, 0) for amount in (None, np.nan, np.inf, -np.inf)
    ] + [(None, None, 5.0, None, 0)]

    scored = model.transform(table(SCHEMA, rows + edge_cases * 2)).collect()
    trees = model.trees.sort("tree").collect()

    assert len(scored) == len(rows) + 2 * len(edge_cases)
    for row in scored:
        assert (
            list(row.probability)
            == np.mean(
                [traverse_tree(tree, row[1:4]) for tree in trees], axis=0
            ).tolist()
        )


def test_rows_differing_in_one_feature_are_traversed_together():
    runs = forest._SortedRuns(
        np.array([np.arange(10_000) % 2, np.arange(10_000)], float), along=1
    )
    leaves, sizes = runs.leaves(
        np.array([1, -1, -1]), np.array([999.0, 0, 0]), np.array([1, 0, 0])
    )
    assert (leaves.tolist(), sizes.tolist()) == ([1, 2, 1, 2], [500, 4500, 500, 4500])


def test_duplicate_rows_do_not_cause_partition_skew(spark):
    repartitioned = forest._repartition_by_inputs(
        spark.range(0, 8000, numPartitions=8), [F.lit(1.0)]
    )
    assert (
        max(
            size
            for _, size in repartitioned.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        <= 2000
    )


def test_duplicate_rows_are_traversed_once_and_share_probabilities():
    features = np.array([np.arange(9000) % 3, np.ones(9000)], float)
    tree = (
        np.array([0, -1, -1]),
        np.array([0.5, 0, 0]),
        np.array([1, 0, 0]),
        np.float32([0.5, 0.5, 1, 0, 0.25, 0.75]),
    )
    assert forest._SortedRuns(features, along=0).leaves(*tree[:3])[1].tolist() == [1, 2]
    assert (
        forest._mean_class_probabilities(features, 0, [tree, tree]).tolist()
        == [[1, 0], [0.25, 0.75], [0.25, 0.75]] * 3000
    )


def test_positive_class_probability_is_extracted_without_vector_udf(table, capsys):
    df = table(SCHEMA, [(n, 1.0, float(n), 2.0, int(n >= 20)) for n in range(40)])
    model = forest.Forest(INPUTS, "label", "id", trees=3).fit(df)
    scored = with_predictions(model, df)
    scored.explain()
    assert "UDF(" not in capsys.readouterr().out
    expected = {row.id: row.probability[1] for row in model.transform(df).collect()}
    assert {row.id: row.chance for row in scored.collect()} == expected
