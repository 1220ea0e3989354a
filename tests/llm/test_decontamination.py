import random

from casemill.llm import tables
from casemill.llm.decontamination import (
    build_benchmark_windows,
    build_index,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_doc_rows,
    compute_ngram_overlap,
    get_executed_plan,
    generate_words,
)
from tests.support import assert_rows

ITEMS_SCHEMA = "item_id bigint, text string"
OVERLAP_COLUMNS = ["doc_id", "n_words", "n_hit", "item_ids"]


def test_overlap_matches_brute_force(table):
    question = generate_words(1, 25)
    items = [
        *make_doc_rows(
            [question, question[5:17], "École, ΟΔΟΣ!", "ONE", "la " * 12, "...", None]
        ),
        (None, "un-named"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        question[:9],
        question[:10],
        "-\n".join(question).replace("a", "A"),
        question[:12] + ["break"] + question[8:],
        "école ΟΔΟΣ; École_ΟΔΟΣ",
        "Un Named",
        generate_words(2, 80_000) + question[15:],
    ]
    rows = make_doc_rows(texts) + [
        (None, "one one"),
        (None, "none"),
        (4, "one"),
        (4, "two"),
    ]
    result_df = find_contamination(
        table(DOCS_SCHEMA, rows),
        build_benchmark_windows(table(ITEMS_SCHEMA, items + items[:1])),
    )
    assert_rows(
        result_df.select(OVERLAP_COLUMNS),
        [(doc_id, *compute_ngram_overlap(text, items)) for doc_id, text in rows],
    )
    assert "Python" not in get_executed_plan(
        result_df
    ) and "Arrow" not in get_executed_plan(result_df)


def test_full_index_of_common_words_matches_brute_force_without_broadcast(
    table, many_partitions, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", 0)
    rng = random.Random(1)
    rows = make_doc_rows([rng.choices("abc", k=rng.randrange(200)) for _ in range(40)])
    items = make_doc_rows([rng.choices("abc", k=size) for size in (4, 5, 6, 9, 14)])
    docs_df = table(DOCS_SCHEMA, rows)
    result_df = find_contamination(
        docs_df,
        build_benchmark_windows(table(ITEMS_SCHEMA, items), 6),
        index=tables.stored(build_index(docs_df)),
    )
    assert_rows(
        result_df.select(OVERLAP_COLUMNS),
        [(doc_id, *compute_ngram_overlap(text, items, 6)) for doc_id, text in rows],
    )


def test_proximity_matches_allow_insertions_and_swaps_within_slop(table):
    item = list("abcdefghij")
    texts = list(
        map(
            list,
            ["xabcdefghij", "abcdxyefghij", "abdcefghij", "abcdxyzefghij", "abcdefghi"],
        )
    )
    docs_df = table(DOCS_SCHEMA, make_doc_rows(texts))
    windows_df = build_benchmark_windows(table(ITEMS_SCHEMA, make_doc_rows([item])))
    results = find_contamination(docs_df, windows_df).sort("doc_id").collect()
    assert [(row.item_ids, row.near_item_ids) for row in results] == [
        ([1], []),
        ([], [1]),
        ([], [1]),
        ([], []),
        ([], []),
    ]
    assert [tuple(match) for match in results[0].matches] == [(1, 11, True, [1])]
    assert_rows(
        drop_contaminated(docs_df, windows_df, slop=2).select("doc_id"), [(4,), (5,)]
    )


def test_matches_are_independent_of_word_offset(table):
    windows_df = build_benchmark_windows(
        table(ITEMS_SCHEMA, make_doc_rows([list("abcdefghij")]))
    )
    variants = {
        "abcdefghij": ([1], []),
        "bacdefghij": ([], [1]),
        "aycdefghijb": ([], []),
    }
    # Two filler documents make the first two words the rarest, so their posting lists are the ones intersected.
    texts = [
        ["x"] * offset + list(variant) for offset in range(135) for variant in variants
    ] + [list("cdefghij")] * 2
    results = (
        find_contamination(table(DOCS_SCHEMA, make_doc_rows(texts)), windows_df)
        .sort("doc_id")
        .collect()
    )
    assert [(row.item_ids, row.near_item_ids) for row in results] == [
        *variants.values()
    ] * 135 + [([], [])] * 2


def test_heavily_duplicated_rows_do_not_cause_postings_join_explosion(spark, table):
    docs_df = spark.range(200_000).selectExpr(
        "CAST(NULL AS bigint) AS doc_id", "'see the answer' AS text"
    )
    result_df = find_contamination(
        docs_df, build_benchmark_windows(table(ITEMS_SCHEMA, [(1, "the answer")]))
    )
    assert_rows(result_df.groupBy("n_hit").count(), [(2, 200_000)])


def test_drop_contaminated_preserves_extra_columns_and_handles_empty_input(table):
    rows = [
        (1, "the answer", "k", "m"),
        (None, "an answer", "k", None),
        (2, None, None, "m"),
    ]
    docs_df = table(f"{DOCS_SCHEMA}, key string, matches string", rows)
    windows_df = build_benchmark_windows(table(ITEMS_SCHEMA, [(1, "The Answer.")]))
    assert_rows(drop_contaminated(docs_df, windows_df), rows[1:])
    assert_rows(
        drop_contaminated(docs_df, build_benchmark_windows(table(ITEMS_SCHEMA, []))),
        rows,
    )
    assert find_contamination(docs_df.limit(0), windows_df).count() == 0
