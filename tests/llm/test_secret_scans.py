"""Test that strong secret matches are always reported and weak ones need a nearby complementary match."""

import re
from collections import Counter
from hashlib import sha256

from pyspark.sql import functions as F

from hayloft.llm import queries
from hayloft.llm.secret_scans import redact_secrets, with_secret_spans
from hayloft.scratch import materialize
from tests.events import recorded
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_random_texts,
)

# All credentials in this file are fake and for testing only.
ACCESS_KEY = "AKIA" + "TEST" * 4
OPAQUE_TOKEN = "MadeUp0Value" * 3
HEX_TOKEN = "0123456789abcdef" * 2

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
SECRET_PATTERNS = (
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)


def telling_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in SECRET_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_secret_spans(spark, texts, **options) -> list[list]:
    return collect_by_id(
        with_secret_spans(make_documents(spark, texts), **options), "secret_spans"
    )


def test_strong_matches_agree_with_regex_reference(spark):
    fragments = [
        "token",
        "API_KEY",
        "paſſword",
        "=",
        " : ",
        '"',
        "abc",
        "😀é",
        " ",
        "\n",
        ACCESS_KEY,
        HEX_TOKEN,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "token=token = abcdefg",
        ACCESS_KEY[:-1],
        HEX_TOKEN[:23],
        *generate_random_texts(1, 600, fragments),
    ]
    texts.append(f"é token={HEX_TOKEN} " * 2000)
    strong_kinds = [kind for kind, *_ in SECRET_PATTERNS]
    actual = [
        [span[:3] for span in spans if span.kind in strong_kinds]
        for spans in collect_secret_spans(spark, texts)
    ]
    assert actual == list(map(telling_spans, texts))


def test_weak_matches_require_nearby_complementary_match_in_same_paragraph(spark):
    cases = {
        OPAQUE_TOKEN: [],
        "user=alice host=db.example.org": [],
        f"{OPAQUE_TOKEN} pwd=word": [],
        f"{ACCESS_KEY} and {OPAQUE_TOKEN}": [("access", True), ("opaque", True)],
        "user=alice\npwd=word at https://db.example.org/x": [
            ("user", True),
            ("pass", True),
            ("url", True),
        ],
        f"{ACCESS_KEY}\n \n{OPAQUE_TOKEN}": [("access", False)],
        f"{ACCESS_KEY}{' ' * 100}{OPAQUE_TOKEN}": [("access", True), ("opaque", True)],
        f"{ACCESS_KEY}{' ' * 101}{OPAQUE_TOKEN}": [("access", False)],
        f"login: alice, token={HEX_TOKEN[:8]}": [("user", True), ("assign", True)],
    }
    actual = collect_secret_spans(spark, cases, reach=100)
    assert [[(span.kind, span.linked) for span in spans] for spans in actual] == [
        *cases.values()
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    cases = {
        None: None,
        "": "",
        "nothing: here": "nothing: here",
        f'é😀 token = "{HEX_TOKEN}" ü {ACCESS_KEY}': 'é😀 [REDACTED]" ü [REDACTED]',
        f"{HEX_TOKEN} end": "[REDACTED] end",
    }
    texts = [*cases, *cases]
    passthrough = ["kept"] * 10
    docs_df = make_documents(
        spark,
        texts,
        doc_id=[None] * 10,
        secret_spans=passthrough,
        digest=passthrough,
        row=passthrough,
    )
    redacted_df = redact_secrets(docs_df)

    assert redacted_df.columns == docs_df.columns
    expected = [(None, text, "kept", "kept", "kept") for text in [*cases.values()] * 2]
    assert sorted(map(tuple, redacted_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_redaction_without_broadcast_avoids_skew_and_shuffling_clean_rows(
    spark, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    texts = [*[f"key {ACCESS_KEY}"] * 300, *(f"note: {n}" for n in range(5000))]
    docs_df = materialize(make_documents(spark, texts))
    with recorded(spark) as metrics:
        rows = (
            redact_secrets(docs_df)
            .select("text", F.spark_partition_id().alias("task"))
            .collect()
        )
    redacted_per_partition = Counter(
        row["task"] for row in rows if row["text"] == "key [REDACTED]"
    )

    assert len(rows) == 5300 and redacted_per_partition.total() == 300
    assert max(redacted_per_partition.values()) < 300
    assert metrics.rows_shuffled < 1000


def test_redaction_preserves_columns_of_any_type_and_name(spark):
    extra_columns = {
        "salt": F.lit(None),
        "a, b": F.create_map(F.lit("k"), "doc_id"),
        "spans": F.lit(1),
    }
    docs_df = make_documents(spark, [ACCESS_KEY, "clean"]).withColumns(extra_columns)
    redacted_df = redact_secrets(docs_df)
    assert collect_by_id(redacted_df, "text") == ["[REDACTED]", "clean"]
    assert collect_by_id(redacted_df, *extra_columns) == collect_by_id(
        docs_df, *extra_columns
    )


def test_empty_input_returns_no_findings(spark):
    assert collect_secret_spans(spark, []) == []


def test_query_counts_and_hashes_strong_matches(spark, sample_dir, sample_docs):
    def build_expected_row(text: str) -> tuple:
        spans = telling_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind, *_ in SECRET_PATTERNS
        ]
        return *counts, sha256(serialized_spans.encode()).hexdigest(), serialized_spans

    findings_df = queries.secret_findings(spark, sample_dir)
    assert collect_by_id(findings_df, *findings_df.columns[1:]) == list(
        map(build_expected_row, collect_by_id(sample_docs, "text"))
    )
