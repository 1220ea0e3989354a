"""Test that a single staging pass feeds both the model features and the incrementally upserted table."""

from casemill.plans import marts, scoring, staging
from casemill.plans.inputs import REQUEST_COLUMNS, SCHEMAS
from tests.support import assert_rows


def requests(table, *rows):
    records = [
        dict(zip(("request_id", "submitted_at", "resolved_at"), row)) for row in rows
    ]
    return table(
        SCHEMAS["service_requests"],
        [[row.get(name) for name in REQUEST_COLUMNS] for row in records],
    )


def test_seeding_returns_staged_extract_without_later_upserts(
    spark, table, store, tmp_path
):
    day1 = "2024-03-01 08:00:00"
    day2 = "2024-03-02 08:00:00"
    raw = requests(
        table,
        (1, day1),
        (1, day1, day2),
        (2, day1),
        (2, day1),
        (None, day1),
        (None, day2),
    )
    raw.write.parquet(f"{tmp_path}/service_requests.parquet")
    expected = staging.stage(raw).collect()

    assert_rows(
        staging.stage_requests_and_seed_table(spark, str(tmp_path), store), expected
    )
    staged_table = staging.get_seeded_staged_table(spark, str(tmp_path), store)
    assert (staged_table.state().version, staged_table.read().count()) == (1, 2)

    staged_table.upsert(staging.clean_rows(requests(table, (2, day1, day2), (3, day1))))
    assert_rows(
        staging.stage_requests_and_seed_table(spark, str(tmp_path), store), expected
    )


def test_prediction_outcomes_does_not_restage_requests(
    spark, data_dir, store, monkeypatch
):
    expected = marts.request_features(spark, data_dir).collect()
    original_stage = staging.stage
    restaged_counts = []
    monkeypatch.setattr(
        staging,
        "stage",
        lambda raw: restaged_counts.append(raw.count()) or original_stage(raw),
    )

    overall = (
        scoring.prediction_outcomes(spark, data_dir, store)
        .filter("scope = 'all'")
        .first()
    )

    assert sum(restaged_counts) == 0
    assert_rows(store.read(marts.FEATURES_TABLE), expected)
    assert overall.predictions == sum(row.sla_met is None for row in expected)
