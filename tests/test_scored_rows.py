"""Test that scored rows are materialised in a format that downstream consumers can scan efficiently."""

from pyspark.sql import functions as F

from casemill.plans import scoring


def test_holdout_evaluation_reads_only_required_rows_and_columns(
    spark, store, monkeypatch, capsys
):
    original_evaluate = scoring.held_out_quality

    def explain_and_evaluate(scored):
        scored.filter("split = 'test'").select("chance").explain("formatted")
        return original_evaluate(scored)

    monkeypatch.setattr(scoring, "held_out_quality", explain_and_evaluate)
    label_expr = "if(id < 80, int(id % 2), NULL) AS sla_met"
    features = spark.range(100).selectExpr(
        "id AS request_id", label_expr, "id % 2 AS odd"
    )
    metrics = scoring.score_features(features, store)

    assert "ReadSchema: struct<split:string,chance:double>" in capsys.readouterr().out
    assert (metrics["rows"], metrics["test_rows"], metrics["accuracy"]) == (
        100,
        20,
        1.0,
    )
    assert (
        store.read(scoring.PREDICTIONS)
        .filter(F.col("predicted_sla_met") == F.col("request_id") % 2)
        .count()
        == 100
    )
