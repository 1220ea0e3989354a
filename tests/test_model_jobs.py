"""Test the modelling jobs on the edge-case tables, using brute-force references if available, else holdout metrics."""

import numpy as np
import pytest

from casemill.operators.sampling import assign_folds
from casemill.plans import features, models
from casemill.plans.marts import FEATURE_COLUMNS
from tests import brute_force
from tests.support import to_pandas

COLUMNS = list(FEATURE_COLUMNS)
CANDIDATES = list(features.CANDIDATE_FEATURES)

# Enough boosted trees to beat the baselines on two thousand requests. Forests are tested at full size.
NUM_TREES = 20


@pytest.fixture(scope="module")
def everything(odd_dir):
    return brute_force.load_feature_frame(odd_dir)


@pytest.fixture(scope="module")
def labelled(spark, odd_dir, everything):
    split = to_pandas(features.stratified_split(spark, odd_dir), "request_id").split
    assert ((split == "unlabelled") == everything.sla_met.isna()).all()
    return everything.assign(split=split).dropna(subset="sla_met")


@pytest.fixture(scope="module")
def priority_auc(labelled):
    test = labelled[labelled.split == "test"]
    return brute_force.auc(
        test.priority_rank.fillna(labelled.priority_rank.median()), test.sla_met
    )


def _compute_reference_probabilities(labelled, columns):
    is_train = labelled.split == "train"
    scaled = brute_force.standardise(labelled[columns], labelled[columns][is_train])
    coefficients = brute_force.fit_logistic_regression(
        scaled[is_train], labelled.sla_met[is_train]
    )
    return brute_force.sigmoid(brute_force.add_intercept(scaled) @ coefficients)


def test_stratified_split_holds_out_a_quarter_of_each_class(labelled):
    for _, rows in labelled.groupby("sla_met"):
        assert abs((rows.split == "test").sum() - len(rows) / 4) < 1


def test_regression_matches_least_squares(spark, odd_dir, everything, reported):
    result = to_pandas(models.resolution_regression(spark, odd_dir), "request_id")
    resolved = everything.dropna(subset="resolution_hours")
    is_train = result.split == "train"
    design = brute_force.add_intercept(
        resolved[COLUMNS].fillna(resolved[COLUMNS][is_train].median())
    )
    expected = (
        design
        @ np.linalg.lstsq(design[is_train], resolved.resolution_hours[is_train])[0]
    )
    assert result.predicted_hours.to_numpy() == pytest.approx(expected, abs=1e-4)
    errors = abs(expected - result.actual_hours)
    assert reported("resolution_regression")["test"]["mae"] == pytest.approx(
        errors[~is_train].mean()
    )


def test_logistic_model_converges_to_optimum(spark, odd_dir, labelled, reported):
    result = to_pandas(models.sla_logistic_model(spark, odd_dir), "request_id")
    assert (result.split == labelled.split).all()
    assert result.predicted_probability.to_numpy() == pytest.approx(
        _compute_reference_probabilities(labelled, COLUMNS), abs=1e-4
    )
    test = result[result.split == "test"]
    metrics = reported("sla_logistic_model")
    assert metrics["roc_auc"] == pytest.approx(
        brute_force.auc(test.predicted_probability, test.actual_sla_met)
    )
    assert metrics["miss"]["recall"] == pytest.approx(
        1 - test.predicted_sla_met[test.actual_sla_met == 0].mean()
    )


def test_linear_descent_curve_matches_reference_gradient_descent(
    spark, odd_dir, everything
):
    scaled = brute_force.standardise(
        everything[[*COLUMNS, "resolution_hours"]].dropna()
    )
    design = brute_force.add_intercept(scaled[COLUMNS])
    coefficients = np.zeros(9)
    curve = models.linear_descent_curve(spark, odd_dir).sort("step").collect()
    assert len(curve) == 400
    for step in curve:
        errors = design @ coefficients - scaled.resolution_hours.to_numpy()
        coefficients -= 0.1 * errors @ design / len(design)
        assert [step.mse, *step.weights] == pytest.approx(
            [(errors**2).mean(), *coefficients[1:]], abs=1e-10
        )


def test_logistic_descent_curve_matches_reference_gradient_descent(
    spark, odd_dir, labelled
):
    complete_rows = labelled.dropna(subset=COLUMNS)
    design = brute_force.add_intercept(brute_force.standardise(complete_rows[COLUMNS]))
    labels = complete_rows.sla_met.to_numpy()
    coefficients = np.zeros(9)
    curve = models.logistic_descent_curve(spark, odd_dir).sort("step").collect()
    assert len(curve) == 400
    for step in curve:
        probabilities = brute_force.sigmoid(design @ coefficients)
        loss = -(
            labels * np.log(probabilities + 1e-9)
            + (1 - labels) * np.log(1 - probabilities + 1e-9)
        ).mean()
        coefficients -= 0.3 * (probabilities - labels) @ design / len(design)
        assert [step.log_loss, step.intercept, *step.weights] == pytest.approx(
            [loss, *coefficients], abs=1e-10
        )


def test_recursive_feature_elimination_matches_brute_force(spark, odd_dir, labelled):
    scaled = brute_force.standardise(labelled[CANDIDATES])
    expected = dict.fromkeys(CANDIDATES)
    for step in range(1, 7):
        weakest = scaled.columns[
            abs(
                brute_force.fit_logistic_regression(scaled, labelled.sla_met)[1:]
            ).argmin()
        ]
        scaled, expected[weakest] = scaled.drop(columns=weakest), step
    rows = [
        (name, step, step is None or step > 4, step is None)
        for name, step in expected.items()
    ]
    assert features.recursive_feature_elimination(spark, odd_dir).collect() == rows


def test_cross_validation_matches_brute_force(spark, odd_dir, labelled):
    folds_df = assign_folds(
        features.labelled_rows(spark, odd_dir), "request_id", "sla_met"
    )
    folds = to_pandas(folds_df, "request_id").fold
    results = features.cross_validate_selection(spark, odd_dir).collect()
    assert len(results) == 25
    for result in results:
        is_train = folds != result.fold
        scaled = brute_force.standardise(
            labelled[CANDIDATES], labelled[CANDIDATES][is_train]
        )
        top_features = (
            scaled[is_train].corrwith(labelled.sla_met).abs().nlargest(result.k).index
        )
        assert result.selected == [name for name in CANDIDATES if name in top_features]
        coefficients = brute_force.fit_logistic_regression(
            scaled[top_features][is_train], labelled.sla_met[is_train]
        )
        is_correct = (
            brute_force.add_intercept(scaled[top_features]) @ coefficients > 0
        ) == labelled.sla_met
        assert (result.fold_rows, result.labelled_rows) == (
            (~is_train).sum(),
            len(labelled),
        )
        assert result.accuracy == pytest.approx(is_correct[~is_train].mean())


def test_knn_returns_nearest_training_requests(spark, odd_dir, labelled):
    is_train = labelled.split == "train"
    inputs = labelled[COLUMNS]
    inputs_by_variant = {
        "unscaled": inputs.fillna(inputs[is_train].median()),
        "scaled": brute_force.standardise(inputs, inputs[is_train]),
    }
    results = models.sla_nearest_neighbours(spark, odd_dir).collect()
    assert len(results) == 2 * (~is_train).sum()
    for result in results:
        points = inputs_by_variant[result.variant]
        squared_distances = (
            (points[is_train] - points.loc[result.request_id]) ** 2
        ).sum(axis=1)
        assert squared_distances[result.neighbour_ids].to_numpy() == pytest.approx(
            np.sort(squared_distances)[:15]
        )
        assert result.votes_met == labelled.sla_met[result.neighbour_ids].sum()
        assert result.predicted_sla_met == (result.votes_met > 7)


@pytest.mark.parametrize(
    "job, size", [(models.sla_boosted_trees, NUM_TREES), (models.sla_decision_tree, 4)]
)
def test_tree_models_beat_priority_baseline(spark, odd_dir, priority_auc, job, size):
    result = to_pandas(job(spark, odd_dir, size))
    train = result[result.split == "train"]
    test = result[result.split == "test"]
    assert (
        brute_force.auc(test.predicted_probability, test.actual_sla_met) >= priority_auc
    )
    assert train.predicted_probability.mean() == pytest.approx(
        train.actual_sla_met.mean(), abs=0.03
    )


def test_speed_band_forest_beats_majority_class_baseline(spark, odd_dir, reported):
    result = to_pandas(models.speed_band_forest(spark, odd_dir))
    test = result[result.split == "test"]
    assert (
        test.actual_band == test.predicted_band
    ).mean() >= test.actual_band.value_counts(normalize=True).max()
    assert (test.actual_band == test.predicted_band).groupby(
        test.actual_band
    ).mean().mean() > 1 / 3
    assert sum(
        cell["row_count"] for cell in reported("speed_band_forest")["confusion"]
    ) == len(test)


def test_deep_trees_overfit(spark, odd_dir, labelled):
    curve = to_pandas(models.tree_depth_curve(spark, odd_dir), "max_depth")
    assert (
        list(curve.index) == list(range(1, 21))
        and (curve.labelled_rows == len(labelled)).all()
    )
    assert (
        curve.train_accuracy[20] > 0.95
        and curve.test_accuracy[20] < curve.test_accuracy.max()
    )


def test_feature_importances_match_unpruned_reference_forest(spark, odd_dir, labelled):
    train = labelled[labelled.split == "train"]
    gains = np.zeros(len(COLUMNS))
    inputs = train[COLUMNS].fillna(train[COLUMNS].median()).to_numpy()
    brute_force.predict_forest_probabilities(
        inputs, train.sla_met.to_numpy(), inputs, 60, gains
    )
    ranking = to_pandas(models.forest_feature_importances(spark, odd_dir), "position")
    assert ranking.set_index("feature").importance[COLUMNS].to_numpy() == pytest.approx(
        gains / gains.sum(), abs=0.01
    )
    assert sorted(ranking.feature) == sorted(FEATURE_COLUMNS)
    assert (
        ranking.importance.is_monotonic_decreasing
        and ranking.importance.sum() == pytest.approx(1)
    )


def test_model_with_target_leakage_ranks_first_on_leaderboard(
    spark, odd_dir, labelled, priority_auc
):
    leaderboard = to_pandas(
        models.model_leaderboard(spark, odd_dir, NUM_TREES), "model"
    )
    is_test = labelled.split == "test"
    assert (
        list(leaderboard.index[leaderboard.uses_outcome])
        == list(leaderboard.index[leaderboard.position == 1])
        == ["logistic_leaked"]
    )
    assert (
        leaderboard.roc_auc["forest"] >= priority_auc
        and (leaderboard.test_rows == is_test.sum()).all()
    )
    for name, columns in {
        "logistic": COLUMNS,
        "logistic_leaked": [*COLUMNS, "resolution_hours"],
    }.items():
        is_correct = (
            _compute_reference_probabilities(labelled, columns) > 0.5
        ) == labelled.sla_met
        assert leaderboard.accuracy[name] == pytest.approx(
            is_correct[is_test].mean(), abs=0.003
        )

    imputed = labelled[COLUMNS].fillna(labelled[COLUMNS][~is_test].median()).to_numpy()
    train_test_data = (
        imputed[~is_test],
        labelled.sla_met[~is_test].to_numpy(),
        imputed[is_test],
    )
    boosted = to_pandas(
        models.sla_boosted_trees(spark, odd_dir, NUM_TREES), "request_id"
    ).predicted_probability[is_test]
    for name, probabilities, tolerance in [
        (
            "shallow_tree",
            brute_force.predict_tree_probabilities(*train_test_data, depth=4),
            0.01,
        ),
        (
            "deep_tree",
            brute_force.predict_tree_probabilities(*train_test_data, depth=99),
            0.06,
        ),
        (
            "forest",
            brute_force.predict_forest_probabilities(*train_test_data, NUM_TREES),
            0.06,
        ),
        ("boosted", boosted, 0.01),
    ]:
        assert leaderboard.accuracy[name] == pytest.approx(
            ((probabilities > 0.5) == labelled.sla_met[is_test]).mean(), abs=tolerance
        )
