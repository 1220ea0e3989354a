"""Test DataFrame operators against plain Python results on small tables with nulls, ties and skewed keys."""

import random
from collections import Counter
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from casemill.operators import (
    aggregates,
    history,
    joins,
    ordering,
    projection,
    quantiles,
    ranking,
)
from casemill.operators import reshape, sampling, series, sets
from tests.support import assert_rows


def test_star_except_and_blank_to_null(table):
    df = table("Id int, note string, secret string", [(1, "", "x"), (2, " ", "y")])
    result = projection.star_except(
        projection.blank_to_null(df), ["SECRET"], prefix="a_", suffix="_z"
    )
    assert result.columns == ["a_Id_z", "a_note_z"]
    assert_rows(result, [(1, None), (2, " ")])


def test_coerce_types_in_lenient_and_strict_modes(table):
    df = table("n string", [("4",), ("four",), (None,)])
    assert_rows(projection.coerce_types(df, {"n": "int"}), [(4,), (None,), (None,)])
    assert_rows(
        projection.coerce_types(
            df.filter("n IS DISTINCT FROM 'four'"), {"n": "int"}, True
        ),
        [(4,), (None,)],
    )
    with pytest.raises(PySparkException, match="n is not int: four"):
        projection.coerce_types(df, {"n": "int"}, strict=True).collect()


def test_union_relations_matches_columns_case_insensitively(table):
    tables = {
        "a": table("id int, size string", [(1, "7")]),
        "b": table("SIZE int, colour string", [(8, "red")]),
    }
    assert_rows(
        sets.union_relations(tables), [("a", 1, "7", None), ("b", None, "8", "red")]
    )
    assert_rows(
        sets.union_relations(
            tables, include=["Size"], types={"size": "int"}, source_column=None
        ),
        [(7,), (8,)],
    )
    assert_rows(
        sets.union_relations(tables, exclude=["id", "colour"], where=F.col("size") > 7),
        [("b", "8")],
    )
    with pytest.raises(ValueError):
        sets.union_relations(tables, include=["id"], exclude=["size"])


def test_symmetric_difference_ignores_duplicates_and_is_null_safe(table):
    left = table("n int", [(1,), (1,), (None,), (2,)])
    right = table("n int", [(None,), (2,), (2,), (3,)])
    assert_rows(sets.symmetric_difference(left, right), [("left", 1), ("right", 3)])


@pytest.fixture(scope="module")
def skewed(table):
    facts = table(
        "id int, key int",
        [(n, 1 if n % 3 == 0 else None if n % 3 == 1 else n) for n in range(300)],
    )
    return facts, table(
        "key int, name string",
        [(1, "hot"), (2, "two"), (2, "again"), (None, "none"), (-1, "spare")],
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_unsalted_join(skewed, no_broadcast, how):
    facts, lookup = skewed
    assert_rows(
        joins.lookup_join(facts, lookup, "key", how),
        facts.join(lookup, "key", how).collect(),
    )


def test_salted_lookup_join_spreads_identical_hot_key_rows_across_partitions(
    spark, no_broadcast
):
    facts = spark.range(2000, numPartitions=20).select(F.lit(1).alias("key"))
    joined = joins.lookup_join(facts, spark.range(5).toDF("key"), "key")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert (
            joined.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 1600
        )
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_anti_join_excludes_null_keys(skewed):
    facts, lookup = skewed
    assert_rows(
        joins.anti_join(facts, lookup, "key"), [(n, n) for n in range(5, 300, 3)]
    )


def test_compare_group_counts_matches_null_groups(table):
    left = table("g string", [("a",), (None,), (None,)])
    right = table("g string", [(None,), ("b",)])
    assert_rows(
        joins.compare_group_counts(left, right, ["g"]),
        [("a", 1, 0), (None, 2, 1), ("b", 0, 1)],
    )


@pytest.fixture(scope="module")
def shuffled():
    rng = random.Random(3)
    rows = [
        (rng.choice(["hot"] * 8 + ["a", None]), rng.choice([None, *range(20)]), n)
        for n in range(400)
    ]
    return rng.sample(rows, len(rows))


def _nulls_last_key(row):
    return [(value is None, value) for value in row]


def test_sort_with_row_number_assigns_global_row_numbers(table, shuffled):
    ordered = ordering.sort_with_row_number(
        table("g string, v int, id int", shuffled), ["g", "v", "id"]
    )
    assert ordered.collect() == [
        (n, *row) for n, row in enumerate(sorted(shuffled, key=_nulls_last_key), 1)
    ]


@pytest.mark.parametrize("following", [True, False])
def test_with_adjacent_row_crosses_blocks_but_not_groups(table, shuffled, following):
    rows = sorted(shuffled, key=_nulls_last_key, reverse=not following)
    expected = [
        (row[2], nxt[2] if nxt[:1] == row[:1] else None)
        for row, nxt in zip(rows, rows[1:] + [()])
    ]
    df = table("g string, v int, id int", shuffled)
    result = ordering.with_adjacent_row(
        df, ["v", "id"], ["g"], following=following, name="other"
    )
    assert_rows(result.select("id", "other.id"), expected)


def test_quantiles_match_numpy(table):
    rng = np.random.default_rng(5)
    groups = {
        "wide": rng.normal(0, 1e4, 501).round(2),
        "ties": rng.integers(-2, 3, 400).astype(float),
        "pair": np.array([1.0, 1e9]),
        None: np.array([7.0]),
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ] + [("empty", None)]
    levels = {"low": 0, "q1": 0.25, "median": 0.5, "p999": 0.999, "high": 1}
    result = quantiles.quantiles(table("g string, v double", rows), "v", levels, ["g"])
    assert_rows(
        result,
        [
            (g, *np.quantile(values, list(levels.values())).tolist())
            for g, values in groups.items()
        ],
    )


def test_group_stats_keeps_all_null_groups(table):
    df = table(
        "g string, v int",
        [("a", 1), ("a", 2), ("a", 3), ("a", 10), (None, 4), ("b", None)],
    )
    expected = [
        ("a", 4, 4.0, (50 / 3) ** 0.5, 2.5),
        (None, 1, 4.0, None, 4.0),
        ("b", 0, None, None, None),
    ]
    assert_rows(aggregates.group_stats(df, "v", ["g"]), expected)


def test_top_values_breaks_ties_by_value(table):
    df = table("v string, n int", [("b", 1), ("b", 1), ("a", 1), ("a", 1), (None, 9)])
    assert_rows(ranking.top_values(df, "v", 2), [("a", 2, 1), ("b", 2, 2)])
    assert_rows(ranking.top_values(df, "v", 1, F.sum("n")), [(None, 9, 1)])


def test_pivot_fills_missing_values_with_zero(table):
    df = table(
        "size string, colour string", [("S", "dark red"), ("S", "it's"), ("M", None)]
    )
    wide_df = df.groupBy("size").agg(
        *reshape.pivot("colour", ["dark red", "it's"], prefix="n ")
    )
    assert wide_df.columns == ["size", "n_dark_red", "n_its"]
    assert_rows(wide_df, [("S", 1, 1), ("M", 0, 0)])


def test_unpivot_keeps_nulls(table):
    long_df = reshape.unpivot(
        table("id int, a boolean, b int, c int", [(1, True, None, 3)]),
        ["id"],
        remove=["C"],
    )
    assert_rows(long_df, [(1, "a", "true"), (1, "b", None)])


def test_generate_series_and_date_spine(spark):
    assert_rows(series.generate_series(spark, 3), [(1,), (2,), (3,)])
    assert (
        series.date_spine(spark, "day", date(2024, 1, 1), date(2024, 1, 10)).count()
        == 9
    )
    months = series.date_spine(spark, "month", date(2024, 1, 31), date(2024, 4, 2))
    assert_rows(
        months,
        [
            (1, datetime(2024, 1, 31)),
            (2, datetime(2024, 2, 29)),
            (3, datetime(2024, 3, 31)),
        ],
    )
    with pytest.raises(ValueError):
        series.generate_series(spark, 0)


def test_resample_counts_keeps_empty_months(table):
    df = table(
        "at timestamp_ntz",
        [(datetime(2023, 12, 31, 23),), (datetime(2024, 2, 1),), (None,)],
    )
    expected = [(date(2023, 12, 1), 1), (date(2024, 1, 1), 0), (date(2024, 2, 1), 1)]
    assert_rows(series.resample_counts(df, "at"), expected)
    assert_rows(series.resample_counts(df.filter("at IS NULL"), "at"), [])


def test_fill_grid_ignores_activity_with_unmatched_keys(table):
    activity = table(
        "id int, week int, n bigint",
        [(1, 2, 5), (1, 9, 1), (1, None, 1), (None, 1, 1), (7, 1, 1)],
    )
    grid = series.fill_grid(
        table("id int", [(1,), (2,)]),
        table("week int", [(1,), (2,)]),
        activity,
        "id",
        "week",
    )
    assert_rows(grid, [(1, 1, 0), (1, 2, 5), (2, 1, 0), (2, 2, 0)])


SNAPSHOT_ROWS = [
    *[("steady", at, 1) for at in (1, 2, 3, 4, 5)],
    *[
        ("revised", at, target)
        for at, target in [(1, 1), (2, None), (3, None), (4, 1), (5, 1)]
    ],
    *[("returning", at, 1) for at in (2, 4, 5)],
    ("deleted", 1, 1),
]
EXPECTED_VERSIONS = [
    ("steady", 1, None, 1),
    ("revised", 1, 2, 1),
    ("revised", 2, 4, None),
    ("revised", 4, None, 1),
    ("returning", 2, 3, 1),
    ("returning", 4, None, 1),
    ("deleted", 1, 2, 1),
]


@pytest.mark.parametrize("runs", [[(1, 5)], [(1, 1), (1, 3), (3, 3), (4, 5), (5, 5)]])
def test_scd2_history_is_independent_of_snapshot_batching(table, runs):
    snapshots = table("id string, captured_at int, target int", SNAPSHOT_ROWS)
    versions = None
    for start, end in runs:
        batch = snapshots.filter(F.col("captured_at").between(start, end))
        versions = history.scd2_snapshot(versions, batch, "id", ["target"]).checkpoint()
    assert_rows(versions, EXPECTED_VERSIONS)


def test_scd2_rejects_duplicate_keys_within_a_snapshot(table):
    snapshots = table(
        "id string, captured_at int, target int", [("a", 1, 1), ("a", 1, 2)]
    )
    with pytest.raises(PySparkException, match="a capture repeats id a"):
        history.scd2_snapshot(None, snapshots, "id", ["target"]).collect()


def test_as_of_join_handles_validity_boundaries_and_gaps(table):
    versions = table(
        "id string, valid_from int, valid_to int, target int",
        [("a", 2, 3, 10), ("a", 5, None, 20)],
    )
    expected = [
        ("a", 0, 10),
        ("a", 2, 10),
        ("a", 3, None),
        ("a", 5, 20),
        ("a", None, None),
        (None, 2, None),
    ]
    facts = table("id string, at int", [row[:2] for row in expected])
    assert_rows(history.as_of_join(facts, versions, "id", "at"), expected)


@pytest.fixture(scope="module")
def labelled(spark):
    label = (
        F.when(F.col("id") < 30_001, 0)
        .when(F.col("id") < 40_003, 1)
        .when(F.col("id") == 40_003, 2)
    )
    return spark.range(41_000).withColumn("label", label)


def test_train_test_split_is_exactly_stratified_and_unbiased(labelled):
    split = sampling.train_test_split(labelled, "id", "label")
    expected = [
        (0, "test", 7501),
        (0, "train", 22_500),
        (1, "test", 2501),
        (1, "train", 7501),
        (2, "test", 1),
    ]
    assert_rows(
        split.groupBy("label", "split").count(), [*expected, (None, "unlabelled", 996)]
    )
    assert split.filter("label = 0 AND split = 'test'").agg(F.avg("id")).first()[
        0
    ] == pytest.approx(15_000, rel=0.02)


def test_folds_differ_by_at_most_one_row_per_class(labelled):
    sizes = Counter(
        sampling.assign_folds(labelled, "id", "label").select("label", "fold").collect()
    )
    assert sorted(sizes[0, fold] for fold in range(1, 6)) == [
        6000,
        6000,
        6000,
        6000,
        6001,
    ]
    assert sorted(sizes[1, fold] for fold in range(1, 6)) == [
        2000,
        2000,
        2000,
        2001,
        2001,
    ]


def test_sample_depends_on_seed_but_not_partitioning(labelled):
    def sample_ids(df, size, seed):
        return {row.id for row in sampling.sample_rows(df, "id", size, seed).collect()}

    sample = sample_ids(labelled, 100, 1)
    assert len(sample) == 100
    assert (
        sample
        == sample_ids(labelled.repartition(7), 100, 1)
        != sample_ids(labelled, 100, 2)
    )
    assert sample_ids(labelled.filter("id < 3"), 100, 1) == {0, 1, 2}
    assert sample_ids(labelled.filter("id < 0"), 100, 1) == set()
