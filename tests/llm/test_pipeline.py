"""Test that each corpus pipeline stage is applied to the output of the previous stage."""

import corpus_pipeline
from hayloft.llm.byte_bpe import with_decoded_bytes
from hayloft.llm.corpus import SCHEMAS, resolve_tokenizer_path
from hayloft.llm.queries import ENCODING_VOCABULARY
from tests.llm.texts import collect_by_id, make_near_duplicate, generate_prose


def write_corpus(spark, output_dir, texts, benchmark_texts) -> str:
    doc_rows = [
        (doc_id, text, "en", None, len(text or "")) for doc_id, text in enumerate(texts)
    ]
    for table_name, rows in (
        ("documents", doc_rows),
        ("benchmark", list(enumerate(benchmark_texts))),
    ):
        df = spark.createDataFrame(rows, SCHEMAS[table_name]).coalesce(2)
        df.write.parquet(str(output_dir / f"{table_name}.parquet"))
    return str(output_dir)


def test_pipeline_drops_bad_documents_and_keeps_clean_ones(spark, tmp_path):
    clean_texts = [generate_prose(seed, 150) for seed in range(3)]
    question = generate_prose(9, 20)
    # Fake password, for testing only.
    text_with_secret = f"{generate_prose(4, 80)} password=madeup123 end"
    bad_texts = [
        None,
        "1234 ...",
        clean_texts[0],
        make_near_duplicate(clean_texts[1], 1, 1),
        f"{generate_prose(5, 90)} {question}",
    ]
    corpus_path = write_corpus(
        spark, tmp_path, [*clean_texts, text_with_secret, *bad_texts], [question]
    )
    tokens_df = corpus_pipeline.run(spark, corpus_path)
    decoded_df = with_decoded_bytes(
        tokens_df, resolve_tokenizer_path(ENCODING_VOCABULARY)
    )

    expected = [*clean_texts, f"{generate_prose(4, 80)} [REDACTED] end"]
    assert collect_by_id(decoded_df, "doc_id", "decoded") == list(
        enumerate(map(str.encode, expected))
    )


def test_redaction_preserves_schema_and_updates_length(spark):
    # Fake token, for testing only.
    rows = [(1, "token=madeup123456", None, None, 18), (2, "clean", "en", "a", None)]
    docs_df = spark.createDataFrame(rows, SCHEMAS["documents"])
    redacted_df = corpus_pipeline.redact(spark, docs_df, "")

    assert redacted_df.dtypes == docs_df.dtypes
    assert collect_by_id(redacted_df, "text", "n_chars") == [
        ("[REDACTED]", 10),
        ("clean", None),
    ]


def test_empty_corpus_returns_no_tokens(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
