from dataclasses import replace

import pytest

from casemill.llm.sharding import Shard, ShardTree, assign_shards, write_shards
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, make_doc_rows
from tests.support import to_pandas, assert_rows

NUM_KEYS = 40_000
EIGHT_SHARD_TREE = ShardTree.regular(8)


def compare_shard_assignments(spark, old_tree, new_tree):
    pdf = to_pandas(
        spark.range(NUM_KEYS).select(
            old_tree.shard_of("id").alias("old"), new_tree.shard_of("id").alias("new")
        )
    )
    return pdf, pdf[pdf.old != pdf.new]


def test_shard_sizes_are_proportional_to_weights(spark):
    weighted_tree = ShardTree(
        [replace(shard, weight=shard.number + 1) for shard in EIGHT_SHARD_TREE.shards]
    )
    pdf, _ = compare_shard_assignments(spark, EIGHT_SHARD_TREE, weighted_tree)
    assert pdf.old.value_counts(normalize=True).tolist() == pytest.approx(
        [1 / 8] * 8, abs=0.006
    )
    fractions = pdf.new.value_counts(normalize=True).sort_index().tolist()
    assert fractions == pytest.approx(
        [weight / 36 for weight in range(1, 9)], abs=0.006
    )


def test_adding_shard_in_new_region_only_moves_keys_to_that_shard(spark):
    _, moved = compare_shard_assignments(spark, EIGHT_SHARD_TREE, ShardTree.regular(9))
    assert set(moved.new) == {8} and len(moved) / NUM_KEYS == pytest.approx(
        1 / 9, abs=0.006
    )


def test_rebalancing_is_limited_to_reweighted_subtree(spark):
    expanded_tree = ShardTree(
        [*EIGHT_SHARD_TREE.shards, Shard(8, "region0", "rack1")],
        pinned={"region0/rack1": 2},
    )
    _, moved = compare_shard_assignments(spark, EIGHT_SHARD_TREE, expanded_tree)
    assert (set(moved.old), set(moved.new)) == ({2, 3}, {8})

    weights = {0: 1.5, 1: 1.5, 2: 0.5, 3: 0.5}
    _, moved = compare_shard_assignments(
        spark,
        EIGHT_SHARD_TREE,
        ShardTree(
            [
                replace(s, weight=weights.get(s.number, 1))
                for s in EIGHT_SHARD_TREE.shards
            ]
        ),
    )
    assert (set(moved.old), set(moved.new)) == ({2, 3}, {0, 1})


def test_slots_are_contiguous_and_independent_of_partitioning(
    spark, table, many_partitions, tmp_path
):
    rows = make_doc_rows(EDGE_CASE_TEXTS * 60) + [
        (None, "no key"),
        (None, None),
        (1, "again"),
        (1, "again"),
    ]
    docs = table(
        f"{DOCS_SCHEMA}, slot string, `order` string",
        [(*row, "old", "kept") for row in rows],
    )
    assigned = assign_shards(docs, EIGHT_SHARD_TREE, tie_break=["text"])
    pdf = to_pandas(assigned)
    assert_rows(
        assigned.select("doc_id", "text", "order"), [(*row, "kept") for row in rows]
    )
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in pdf.groupby("shard").slot
    )
    assert pdf.groupby("doc_id", dropna=False).shard.nunique().max() == 1

    write_shards(
        assign_shards(docs.repartition(7), EIGHT_SHARD_TREE, tie_break=["text"]),
        str(tmp_path / "shards"),
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "shards")).select(assigned.columns),
        assigned.collect(),
    )
    assert assign_shards(docs.limit(0), EIGHT_SHARD_TREE).count() == 0


@pytest.mark.parametrize(
    "shards", [[], [Shard(0, "a", "b")] * 2, [Shard(0, "a", "b", 0)]]
)
def test_rejects_invalid_shard_trees(shards):
    with pytest.raises(ValueError):
        ShardTree(shards)
