import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casemill import files, scratch
from casemill.llm import passages
from casemill.llm.compact_windows import build_compact_windows
from casemill.llm.hashing import HashSequences
from casemill.llm.passages import drop_repeated_passages, find_repeated_passages
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    replace_words,
    jaccard,
    make_doc_rows,
    generate_words,
    runs,
    tokenize_whitespace,
)
from tests.support import assert_rows


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 9), max_size=25), max_size=4), st.integers(1, 6)
)
def test_each_long_enough_span_maps_to_one_window_centred_on_its_minimum(
    texts, min_length
):
    values = np.array([value for text in texts for value in text], np.uint64) << 40
    windows = list(
        zip(
            *build_compact_windows(
                HashSequences(values, np.cumsum([0, *map(len, texts)])), min_length
            )
        )
    )
    for text_index, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                centres = [
                    c
                    for index, left, c, right in windows
                    if index == text_index and left <= start <= c < end <= right
                ]
                assert [text[centre] for centre in centres] == [min(text[start:end])]


def test_repetitive_text_produces_few_windows():
    windows = build_compact_windows(
        HashSequences(np.ones(500_000, np.uint64), np.array([0, 500_000])), 46
    )
    assert len(windows.centre) < 500_000 / 15


def test_finds_exact_passage_boundaries_and_ignores_short_passages(
    table, many_partitions
):
    rng, texts, expected = random.Random(1), [], []
    for seed, length in enumerate([49, 45, 50, 50, 50, 51, 64, 128, 700] * 6):
        passage = generate_words(seed, length)
        starts = [rng.choice([0, 1, 63, 64, 200]) for _ in range(3)]
        source_id = len(texts) + 1
        for copy_index, start in enumerate(starts):
            texts.append(
                generate_words(f"before{seed}.{copy_index}", start)
                + passage
                + generate_words(f"after{seed}.{copy_index}", 30 * copy_index)
            )
            if copy_index and length >= 50:
                expected.append(
                    (
                        source_id + copy_index,
                        start,
                        start + length,
                        source_id,
                        starts[0],
                        starts[0] + length,
                        1.0,
                    )
                )
    assert_rows(
        find_repeated_passages(table(DOCS_SCHEMA, make_doc_rows(texts))), expected
    )


def test_finds_near_duplicates_without_false_positives(table):
    texts = []
    for seed in range(150):
        passage = generate_words(seed, 60)
        variants = [
            replace_words(passage, [30]),
            passage[:25] + passage[26:],
            passage[:35] + ["extra"] + passage[35:],
        ]
        texts.append(generate_words(f"a{seed}", 40) + passage)
        texts.append(
            generate_words(f"b{seed}", 7)
            + variants[seed % 3]
            + generate_words(f"c{seed}", 9)
        )
    dissimilar_base = generate_words("distant", 300)
    rows = make_doc_rows(
        [*texts, dissimilar_base, replace_words(dissimilar_base, range(0, 300, 15))]
    )
    matches = find_repeated_passages(table(DOCS_SCHEMA, rows)).collect()
    words_by_id = {n: tokenize_whitespace(text) for n, text in rows}
    for doc_id, start, end, source_id, source_start, source_end, similarity in matches:
        assert source_id == doc_id - 1 < 300 and end - start >= 50
        exact_similarity = jaccard(
            words_by_id[doc_id][start:end],
            words_by_id[source_id][source_start:source_end],
        )
        assert 0.8 <= similarity == pytest.approx(exact_similarity)
    assert len({row.doc_id for row in matches}) >= 147


def test_long_insertion_splits_passage_only_if_no_segment_is_lost(table):
    first = generate_words(1, 90)
    second = generate_words(2, 90)
    long_passage = generate_words(3, 120)
    insertions = generate_words(4, 33)
    texts = [
        first,
        first[:45] + insertions[:11] + first[45:],
        second[:45] + insertions[11:22] + second[45:],
        second,
    ]
    texts += [long_passage, long_passage[:60] + insertions[22:] + long_passage[60:]]
    unsplit_matches = [(2, 0, 101, 1, 0, 90, 82 / 101), (4, 0, 90, 3, 0, 101, 82 / 101)]
    split_matches = [(6, 0, 60, 5, 0, 60, 1.0), (6, 71, 131, 5, 60, 120, 1.0)]
    assert_rows(
        find_repeated_passages(table(DOCS_SCHEMA, make_doc_rows(texts))),
        unsplit_matches + split_matches,
    )


def test_earlier_fragment_does_not_mask_exact_duplicates(table):
    texts, expected = [], []
    for seed, length in enumerate([50, 51, 52] * 10):
        passage = generate_words(seed, length)
        texts += [
            passage[1:50] + generate_words(f"a{seed}", 30),
            generate_words(f"b{seed}", 70) + passage,
            passage + ["end"],
        ]
        expected.append((len(texts), 0, length, len(texts) - 1, 70, 70 + length, 1.0))
    assert_rows(
        find_repeated_passages(table(DOCS_SCHEMA, make_doc_rows(texts))), expected
    )


def test_earlier_fragments_do_not_mask_near_duplicates(table):
    texts, expected = [], []
    for seed, num_fragments in enumerate([1, 1, 1, 2, 40] * 3):
        passage = generate_words(seed, 54)
        texts += [
            passage[:49] + generate_words(f"a{seed}.{i}", 30)
            for i in range(num_fragments)
        ]
        texts += [passage, replace_words(passage, [27])]
        expected.append((len(texts), 0, 54, len(texts) - 1, 0, 54, 45 / 55))
    assert_rows(
        find_repeated_passages(table(DOCS_SCHEMA, make_doc_rows(texts))), expected
    )


def test_finds_near_duplicate_when_all_source_shingles_occur_in_earlier_documents(
    table,
):
    texts, expected = [], []
    for seed, (fragment_length, num_copies) in enumerate(
        [(5, 1), (6, 1), (20, 1), (49, 40)]
    ):
        passage = generate_words(seed, 54)
        for start in list(range(55 - fragment_length)) * num_copies:
            filler = [f"filler{len(texts)}.{position}" for position in range(60)]
            texts.append(
                filler[:30] + passage[start : start + fragment_length] + filler[30:]
            )
        texts += [passage, replace_words(passage, [27])]
        expected.append((len(texts), 0, 54, len(texts) - 1, 0, 54, 45 / 55))
    assert_rows(
        find_repeated_passages(table(DOCS_SCHEMA, make_doc_rows(texts))), expected
    )


def test_finds_exact_duplicate_when_all_source_shingles_occur_in_earlier_documents(
    table,
):
    texts, expected = [], []
    for seed, fragment_length in enumerate([5, 6, 12, 20] * 2):
        passage = generate_words(seed, 50)
        for start in range(51 - fragment_length):
            filler = generate_words(f"{seed}.{start}", 60)
            texts.append(
                filler[:30] + passage[start : start + fragment_length] + filler[30:]
            )
        texts += [generate_words(f"b{seed}", 70) + passage, passage + ["end"]]
        expected.append((len(texts), 0, 50, len(texts) - 1, 70, 120, 1.0))
    assert_rows(
        find_repeated_passages(table(DOCS_SCHEMA, make_doc_rows(texts))), expected
    )


@pytest.mark.parametrize("phrases, longest", [(3, 16), (8, 30), (40, 40)])
def test_covers_all_exact_repeats_in_texts_from_small_phrase_pool(
    table, many_partitions, phrases, longest
):
    rng = random.Random(phrases)
    phrase_pool = [
        generate_words(seed, rng.randint(longest // 3, longest))
        for seed in range(phrases)
    ]
    texts = [
        [word for phrase in rng.choices(phrase_pool, k=25) for word in phrase]
        for _ in range(80)
    ]
    covered = set()
    for match in find_repeated_passages(
        table(DOCS_SCHEMA, make_doc_rows(texts))
    ).collect():
        doc_id, start, end, source_id, source_start, source_end, _ = match
        assert source_id < doc_id
        assert (
            jaccard(
                texts[doc_id - 1][start:end],
                texts[source_id - 1][source_start:source_end],
            )
            >= 0.8
        )
        covered.update((doc_id, position) for position in range(start, end - 49))
    occurrences = [
        (doc_id, *indexed_ngram)
        for doc_id, text in enumerate(texts, 1)
        for indexed_ngram in enumerate(runs(text, 50))
    ]
    first_doc_by_ngram = {ngram: doc_id for doc_id, _, ngram in reversed(occurrences)}
    repeats = {
        (doc_id, position)
        for doc_id, position, ngram in occurrences
        if first_doc_by_ngram[ngram] < doc_id
    }
    assert repeats and not repeats - covered


def test_passage_shared_by_all_documents_is_reported_once_per_later_document(table):
    shared_passage = generate_words("common", 80)
    matches_df = find_repeated_passages(
        table(
            DOCS_SCHEMA,
            make_doc_rows([generate_words(n, 20) + shared_passage for n in range(300)]),
        )
    )
    assert_rows(
        matches_df, [(doc_id, 20, 100, 1, 20, 100, 1.0) for doc_id in range(2, 301)]
    )


def test_removes_only_later_occurrences_from_edge_case_input(table):
    passage = " ".join(generate_words(1, 60))
    long_text = " ".join(generate_words(2, 50_000))
    unchanged_rows = [
        *make_doc_rows(EDGE_CASE_TEXTS),
        (20, passage),
        (21, long_text),
        (None, passage),
        (22, f"{long_text[::-1][:900]} " * 2),
    ]
    cleaned_text_by_row = {
        (30, f" Début\n{passage.replace('a', 'A')}\t fin "): " Début\nfin ",
        (31, f"{long_text} tail"): "tail",
        (32, "la " * 400): "",
    }
    rows = [*unchanged_rows, *cleaned_text_by_row, *list(cleaned_text_by_row)[:1]]
    docs_df = table(
        f"{DOCS_SCHEMA}, spans int, key int", [(*row, 1, None) for row in rows]
    )
    assert_rows(
        drop_repeated_passages(docs_df),
        [(row[0], cleaned_text_by_row.get(row, row[1]), 1, None) for row in rows],
    )
    assert drop_repeated_passages(docs_df.limit(0)).count() == 0


def test_cleans_up_intermediate_windows_and_shingle_index(spark, table):
    scratch_dir = scratch.get_scratch_dir(spark)
    passage = generate_words("freed", 60)
    existing_tables = set(files.list_names(spark, scratch_dir))
    matches_df = find_repeated_passages(
        table(DOCS_SCHEMA, make_doc_rows([passage, passage]))
    )
    new_tables = set(files.list_names(spark, scratch_dir)) - existing_tables
    columns = {
        column
        for name in new_tables
        for column in spark.read.parquet(f"{scratch_dir}/{name}").columns
    }
    assert not columns & {"is_anchor", "runs", "shingle", "shingles", "counts"}
    assert_rows(matches_df, [(2, 0, 60, 1, 0, 60, 1.0)])


def test_finds_source_among_many_below_threshold_candidates_without_materializing_pairs(
    table, monkeypatch
):
    shared_words = generate_words("crowd", 49)
    original_stored = passages.stored
    row_counts = []
    texts = [
        [*shared_words[:25], f"one{i}", f"two{i}", *shared_words[25:]]
        for i in range(300)
    ]
    texts[249] = [*shared_words, "end"]

    def store_and_count(df):
        stored_df = original_stored(df)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(passages, "stored", store_and_count)
    monkeypatch.setattr(passages, "_BLOCK_WORDS", 4096, raising=False)
    matches_df = find_repeated_passages(table(DOCS_SCHEMA, make_doc_rows(texts)))
    assert_rows(
        matches_df, [(doc_id, 0, 51, 250, 0, 49, 41 / 51) for doc_id in range(251, 301)]
    )
    assert max(row_counts) <= sum(map(len, texts))


def test_unique_text_materializes_one_row_per_document_not_per_window(
    table, monkeypatch
):
    passage = generate_words("twice", 50)
    original_stored = passages.stored
    row_counts = []
    texts = [*(generate_words(seed, 2_000) for seed in range(100)), passage, passage]

    def store_and_count(df):
        stored_df = original_stored(df)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(passages, "stored", store_and_count)
    assert_rows(
        find_repeated_passages(table(DOCS_SCHEMA, make_doc_rows(texts))),
        [(102, 0, 50, 101, 0, 50, 1.0)],
    )
    assert max(row_counts) <= len(texts)


def test_chunks_split_on_ascii_whitespace_and_never_cross_document_boundaries(table):
    rng = random.Random(3)
    separators = [" ", "\t", "\r\n", " \x0b\x0c", "\u00a0", "\x1f"]
    texts = ["", " \n", "ends", "begins", "", " é "]
    texts += [
        "".join(word + rng.choice(separators) for word in generate_words(size, size))
        for size in (90, 200, 700)
    ]
    texts += [" ".join(generate_words(size, size)) for size in (63, 64, 65, 128)] + [""]
    pattern = re.compile(rf"(?:\S+(?:\s+|$)){{1,{passages.CHUNK_WORDS}}}", re.ASCII)
    expected = [
        (doc_id, *chunk)
        for doc_id, text in enumerate(texts)
        for chunk in enumerate(pattern.findall(text))
    ]
    docs_df = table("id long, text string", enumerate(texts))
    assert_rows(passages._chunks(docs_df.coalesce(1)), expected)
    assert_rows(passages._chunks(docs_df.filter("id < 2")), [])
