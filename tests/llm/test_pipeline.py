import corpus_pipeline
from casemill.llm.byte_pairs import BytePairCodec, decode_tokens
from casemill.llm.queries import RANK_FILE
from casemill.llm.tables import SCHEMAS, stored
from tests.llm.corpus import replace_words, make_doc_rows, generate_words
from tests.support import assert_rows

QUESTION = generate_words("question", 20)


def write_corpus(table, corpus_dir, rows):
    table(SCHEMAS["benchmark"], make_doc_rows([QUESTION, None])).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    table(
        SCHEMAS["documents"], [(*row, None, None, None) for row in rows]
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    return str(corpus_dir)


def test_applies_all_stages_and_keeps_clean_documents(spark, table, tmp_path, reported):
    original = generate_words(1, 200)
    long_doc = generate_words(2, 50_000)
    # The password is a fake test value.
    doc_with_secret = generate_words(3, 30) + ["password=MadeUp0123"]
    dropped_texts = [
        None,
        "",
        "too short",
        replace_words(original, [50, 100]),
        original,
        generate_words(4, 30) + QUESTION[3:14],
    ]
    rows = (
        make_doc_rows([original, long_doc, doc_with_secret, *dropped_texts])
        + make_doc_rows([long_doc], first=2)
        + [(None, " ".join(generate_words(5, 30)))]
    )
    encoded_df = corpus_pipeline.run(spark, write_corpus(table, tmp_path, rows))
    expected = [
        (doc_id, text.replace("MadeUp0123", "[REDACTED]").encode())
        for doc_id, text in rows[:3] + rows[-1:]
    ]
    assert_rows(decode_tokens(encoded_df, BytePairCodec(RANK_FILE)), expected)
    assert reported("corpus_stage")["rows"] == 4


def test_stages_preserve_extra_columns(spark, table, tmp_path):
    corpus_dir = write_corpus(table, tmp_path, [])
    text = " ".join(generate_words(1, 30))
    conflicting_columns = [
        "key",
        "row",
        "id",
        "host",
        "kept",
        "count",
        "matches",
        "spans",
        "owner",
        "n_tokens",
        "a.b",
    ]
    row = (1, text, None, "site", len(text), *conflicting_columns)
    docs_df = table(
        ", ".join(
            [
                SCHEMAS["documents"],
                *(f"`{name}` string" for name in conflicting_columns),
            ]
        ),
        [row],
    )
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        result_df = stored(stage(spark, docs_df, corpus_dir))
        assert result_df.dtypes == docs_df.dtypes and result_df.collect() == [row]
    assert encode(spark, docs_df, corpus_dir).first().n_tokens > 30


def test_empty_corpus_returns_empty_result(spark, table, tmp_path):
    encoded_df = corpus_pipeline.run(spark, write_corpus(table, tmp_path, []))
    assert (
        encoded_df.columns == ["doc_id", "n_tokens", "token_ids"]
        and encoded_df.count() == 0
    )
