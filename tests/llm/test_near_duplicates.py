import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casemill.llm import superminhash
from casemill.llm.components import EDGE_SCHEMA, connected_components
from casemill.llm.hashing import hash_shingles, splitmix64
from casemill.llm.near_duplicates import (
    SimilarityConfig,
    _filter_linkable_members,
    drop_near_duplicates,
    find_similar_pairs,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    components,
    replace_words,
    near_groups,
    make_doc_rows,
    generate_words,
    runs,
    tokenize_whitespace,
)
from tests.support import assert_rows


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a", "A", "é", "É", "\0", "abcdefgh", " ", "\n", "\x1c"])
        ).map("".join)
    )
)
def test_hashes_are_equal_iff_shingles_are_equal(texts):
    hashes = hash_shingles([text.encode() for text in texts], 2)
    expected = [runs(tokenize_whitespace(text), 2) for text in texts]
    assert list(map(len, hashes.split())) == list(map(len, expected))
    all_shingles = [shingle for shingles in expected for shingle in shingles]
    assert (
        len(set(all_shingles))
        == len(set(hashes.values))
        == len(set(zip(all_shingles, hashes.values)))
    )


def test_early_termination_matches_full_permutation_signature():
    def compute_reference_signature(elements, size):
        signature = [2**64 - 1] * size
        for element in elements:
            permutation = list(range(size))
            for rank in range(size):
                random_bits = int(splitmix64(np.array([element]), rank)[0])
                swap_index = rank + ((random_bits & 0xFFFF) * (size - rank) >> 16)
                permutation[rank], permutation[swap_index] = (
                    permutation[swap_index],
                    permutation[rank],
                )
                signature[permutation[rank]] = min(
                    signature[permutation[rank]], rank << 48 | random_bits >> 16
                )
        return signature

    sets = [splitmix64(np.arange(count), count) for count in (0, 1, 2, 7, 40, 300)]
    assert superminhash.compute_signatures(sets, 24).tolist() == [
        compute_reference_signature(elements, 24) for elements in sets
    ]


def test_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = splitmix64(np.arange(2000 * 60)).reshape(2000, 60)
    left, right = (
        superminhash.compute_signatures(list(sets), 128)
        for sets in (elements[:, :45], elements[:, 15:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.004)
    assert estimates.var() < 0.6 * 0.25 / 128


def test_similar_pairs_use_exact_jaccard_on_full_sets():
    sets = [
        np.arange(start, start + size, dtype=np.uint64)
        for start, size in [(0, 9000), (1000, 9000), (1001, 9000)]
    ]
    assert np.transpose(
        find_similar_pairs([*sets, np.array([10**9], np.uint64)], 80)
    ).tolist() == [[1, 0], [2, 1]]


def test_connected_components_handles_long_chains_and_large_stars_across_partitions(
    spark, table, many_partitions
):
    chain = random.Random(1).sample(range(-150, 150), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(5000, leaf) for leaf in range(1000, 1400)],
        (9000, 9000),
    ]
    expected = components({node for edge in edges for node in edge}, edges)
    assert_rows(
        connected_components(table(EDGE_SCHEMA, edges)),
        [item for item in expected.items() if item[0] != item[1]],
    )


def test_groups_match_all_pairs_comparison(table):
    base = generate_words(1, 104)
    chain = generate_words(2, 400)
    long_doc = generate_words(3, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        base,
        base[:89],
        base[16:],
        "\n\t".join(base).replace("a", "A"),
        *[chain[start : start + 200] for start in (60, 0, 30, 10, 50, 20, 40)],
        long_doc,
        replace_words(long_doc, range(0, 60_000, 100)),
    ]
    rows = make_doc_rows(texts, first=-5)
    assert_rows(
        find_near_duplicate_groups(table(DOCS_SCHEMA, rows), SimilarityConfig(85)),
        near_groups(rows, 85),
    )


def test_oversized_buckets_do_not_lose_edges(table):
    rng = random.Random(4)
    base = generate_words(4, 150)
    variants = [
        replace_words(base, rng.sample(range(150), 5), f"v{i}") for i in range(40)
    ]
    derived_variants = [
        replace_words(variant, [rng.randrange(150)], "cousin")
        for variant in variants[:20]
    ]
    texts = (
        variants
        + derived_variants
        + [replace_words(base, [0], f"near{i}") for i in range(40)]
        + [base] * 50
    )
    rng.shuffle(texts)
    rows = make_doc_rows(texts)
    expected = near_groups(rows, 80)
    assert 20 < sum(is_kept for *_, is_kept in expected) < 45
    assert_rows(
        find_near_duplicate_groups(
            table(DOCS_SCHEMA, rows), SimilarityConfig(block_documents=4)
        ),
        expected,
    )


def test_prunes_members_sharing_only_boilerplate_before_block_comparison(table):
    boilerplate = generate_words("boilerplate", 100)
    texts = [boilerplate + generate_words(seed, 20) for seed in range(30)] + [
        boilerplate + generate_words(0, 15) + ["own"] * 5
    ]
    rows = [(doc_id, text.encode()) for doc_id, text in make_doc_rows(texts)]
    members_df = table("leader bigint, id bigint", [(1, doc_id) for doc_id, _ in rows])
    assert_rows(
        _filter_linkable_members(
            members_df, table("id bigint, text binary", rows), SimilarityConfig()
        ),
        [(1, 1), (1, 31)],
    )


def test_keeps_one_row_per_group_with_duplicate_ids_null_ids_and_extra_columns(table):
    schema = f"{DOCS_SCHEMA}, key string, `row` string, component_id string"
    rows = [
        (2, "same"),
        (2, "same"),
        (3, "Same"),
        (None, "same"),
        (None, "other"),
        (4, None),
        (5, None),
        (5, "more"),
    ]
    docs_df = table(schema, [(*row, "k", None, "c") for row in rows])
    assert_rows(
        drop_near_duplicates(docs_df),
        [(*row, "k", None, "c") for row in rows[:1] + rows[3:]],
    )


def test_empty_input_returns_no_groups(table):
    assert find_near_duplicate_groups(table(DOCS_SCHEMA, [])).count() == 0
