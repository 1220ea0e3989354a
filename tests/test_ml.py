"""Tests for ML algorithms on small synthetic tables with a known signal, ties and constant columns."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from casemill.ml import (
    forest,
    linear,
    logistic,
    metrics,
    neighbours,
    preparation,
    selection,
)
from tests import brute_force
from tests.support import to_pandas, assert_rows

INPUTS = ["strong", "weak", "noise", "constant"]


@pytest.fixture(scope="module")
def planted(table):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(900, 3)).round(1)
    labels = (rng.random(900) < brute_force.sigmoid(features @ [2.5, 0.8, 0])).astype(
        int
    )
    rows = [
        (n, *x, 0.1, label, "train" if n % 3 else "test")
        for n, (x, label) in enumerate(zip(features, labels))
    ]
    return table(
        "id long, strong double, weak double, noise double, constant double, label int, split string",
        rows,
    )


def test_preprocessing_pipeline_uses_training_statistics_after_reload(table, store):
    train_df = table(
        "a int, same double, empty int",
        [(1, 0.1, None), (2, 0.1, None), (None, 0.1, None)],
    )
    store.save_model(
        "m.preparation", preparation.model_pipeline(train_df.columns).fit(train_df)
    )
    test_df = table("a int, same double, empty int", [(None, 5.0, 5), (2, None, None)])
    assert_rows(
        store.load_model("m.preparation").transform(test_df),
        [(0.0, 0.0, 0.0), (1.5**0.5, 0.0, 0.0)],
    )


def test_learn_levels_raises_when_max_levels_exceeded(planted):
    with pytest.raises(ValueError):
        preparation.learn_levels(planted, "split", max_levels=1)


def test_auc_counts_ties_as_half_and_is_null_for_single_class(table):
    rows = [
        ("tied", 0.2, 0),
        ("tied", 0.5, 0),
        ("tied", 0.5, 1),
        ("tied", 0.9, 1),
        ("tied", None, 1),
        ("one", 0.3, 1),
    ]
    auc_df = metrics.roc_auc(
        table("g string, score double, label int", rows), "score", "label", ["g"], True
    )
    assert_rows(auc_df, [("tied", 2, 2, 0.875), ("one", 1, 0, None)])


def test_classification_report_excludes_absent_classes_from_macro_average(table):
    df = table("truth string, guess string", [("a", "a"), ("a", "a"), ("a", "b")])
    report = metrics.classification_report(
        metrics.confusion_matrix(df, "truth", "guess", ["a", "b", "c"])
    )
    expected = [
        ("a", 1.0, 2 / 3, 0.8, 3),
        ("b", 0.0, 0.0, 0.0, 0),
        ("c", 0.0, 0.0, 0.0, 0),
        ("macro", 0.5, 1 / 3, 0.4, 3),
        ("weighted", 1.0, 2 / 3, 0.8, 3),
    ]
    assert_rows(report, [(*row, 2 / 3) for row in expected])


def test_r2_is_null_for_constant_actuals(table):
    df = table("truth double, guess double", [(0.1, 1.1), (0.1, -0.9), (None, 5)])
    assert_rows(metrics.regression_metrics(df, "truth", "guess"), [(2, 1.0, 1.0, None)])


def test_linear_regression_handles_collinear_and_constant_features(planted):
    df = planted.withColumns(
        {"copy": F.col("weak") * 2, "target": 3 + 2 * F.col("strong") - F.col("weak")}
    )
    predictions_df = (
        linear.linear_regression([*INPUTS, "copy"], "target").fit(df).transform(df)
    )
    assert (
        predictions_df.agg(F.max(F.abs(F.col("prediction") - F.col("target")))).first()[
            0
        ]
        < 1e-5
    )


def test_fit_subsets_converges_to_optimum_for_each_subset(planted):
    leaked_df = planted.withColumn(
        "leak", (F.col("label") - 0.5) * F.exp(2 * F.col("noise"))
    )
    subsets = [INPUTS, ["weak"], ["leak", "strong"]]
    pdf = to_pandas(leaked_df)
    poor_init = logistic.LinearScore(0.0, {"weak": -9.0})
    for subset, model in zip(
        subsets, logistic.fit_subsets(leaked_df, subsets, "label", start=poor_init)
    ):
        expected = brute_force.fit_logistic_regression(pdf[subset], pdf.label)
        assert [model.intercept, *model.weights.values()] == pytest.approx(
            expected, abs=1e-8
        )


def test_learning_curves_are_empty_without_complete_rows(table):
    df = table("x double, y int", [(None, 1), (1.0, None)])
    assert linear.linear_descent_curve(df, ["x"], "y").isEmpty()
    assert logistic.logistic_descent_curve(df, ["x"], "y").isEmpty()


@pytest.mark.parametrize(
    "scorer", [selection.anova_f_scores, selection.mutual_information]
)
def test_select_k_best_preserves_input_order(planted, scorer):
    binned_df = planted.withColumns({name: F.round(name) for name in INPUTS})
    assert selection.select_k_best(
        binned_df, INPUTS[::-1], "label", [1, 2], scorer
    ) == [["strong"], ["weak", "strong"]]


def test_find_best_splits_maximises_purity_for_each_node():
    rng = np.random.default_rng(1)
    sizes = np.array([40, 3, 25, 60])
    ranks = rng.integers(12, size=(128, 1))
    class_counts = np.eye(3, dtype=int)[rng.integers(3, size=128)] * 2
    nodes = np.split(np.arange(128), np.cumsum(sizes)[:-1])
    totals = np.array([class_counts[rows].sum(axis=0) for rows in nodes])

    def max_purity(rows):
        splits = [
            (rows[ranks[rows, 0] <= rank], rows[ranks[rows, 0] > rank])
            for rank in range(12)
        ]
        valid_splits = [
            [class_counts[child].sum(axis=0) for child in split]
            for split in splits
            if min(map(len, split)) >= 4
        ]
        return max(
            sum(counts @ counts / counts.sum() for counts in split)
            for split in valid_splits
        )

    split_nodes, *_, purity = forest._find_best_splits(
        ranks, class_counts, sizes, totals, 4, rng
    )
    assert split_nodes.tolist() == [0, 2, 3] and purity == pytest.approx(
        [max_purity(nodes[node]) for node in split_nodes]
    )


def test_fit_subsets_raises_when_max_newton_steps_exceeded(planted, monkeypatch):
    monkeypatch.setattr(logistic, "MAX_NEWTON_STEPS", 1)
    with pytest.raises(ArithmeticError):
        logistic.fit_subsets(planted, [["strong"]], "label")


@pytest.mark.parametrize(
    "known_rows, rows_per_task", [(3000, 10_000), (3000, 30), (4, 30)]
)
def test_knn_matches_brute_force(table, monkeypatch, known_rows, rows_per_task):
    monkeypatch.setattr(neighbours, "ROWS_PER_TASK", rows_per_task)
    k, rng = 7, np.random.default_rng(1)
    points = np.column_stack(
        [rng.integers(0, 3, 3300), rng.normal(size=(3300, 3)).round(1)]
    )
    points[::3] = 0
    points[-1] = 500
    rows = [(n, *point, n % 3) for n, point in enumerate(points)]
    schema = "id long, a double, b double, c double, d double, label int"
    train_df = table(schema, rows[:known_rows])
    query_df = table(schema, rows[3000:])

    results = neighbours.knn_classify(
        train_df, query_df, list("abcd"), "id", "label", k
    ).collect()

    assert len(results) == 300
    for query in results:
        distances = brute_force.pairwise_distances(
            points[[query.id]], points[:known_rows]
        )[0]
        ids = [neighbour.id for neighbour in query.neighbours]
        assert len(set(ids)) == min(k, known_rows)
        assert distances[ids] == pytest.approx(np.sort(distances)[:k])
        assert query.predicted == np.bincount(np.array(ids) % 3).argmax()


def test_knn_handles_duplicate_and_null_query_ids_without_shuffling_on_array_column(
    table, capsys
):
    schema = "id long, a double, label int"
    train_df = table(schema, [(n, float(n), n % 2) for n in range(200)])
    query_df = table(
        schema, [(None, 0.0, 0), (None, 99.4, 0), (7, 99.4, 0), (7, 99.4, 0)]
    )
    result_df = neighbours.nearest_neighbours(
        train_df, query_df, ["a"], "id", "label", 2
    )
    result_counts = Counter(
        (row.id, *(neighbour.id for neighbour in row.neighbours))
        for row in result_df.collect()
    )
    assert result_counts == {(None, 0, 1): 1, (None, 99, 100): 1, (7, 99, 100): 2}
    result_df.explain()
    assert "hashpartitioning(point" not in capsys.readouterr().out
