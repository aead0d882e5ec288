"""All credentials in this module are synthetic test data."""

import hashlib
import re
from collections import Counter

from lodgemart.llm.queries import secret_spans
from lodgemart.llm.secret_scan import redact_secrets, scan_secrets
from lodgemart.sources.scratch import materialize
from tests.llm import corpus
from tests.support import get_physical_plan, measure_shuffle_bytes

SECRET_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
OWN_KEY = "AKIA" + "Q7ZP3MW9XK2TR5VB"
COPIED_KEY = "AKIA" + "J4HN8DC6LS1YG0UE"


def compute_baseline_summary(doc_id, text):
    text = text or ""
    matches = {
        "assign": [
            m for m in re.finditer(SECRET_ASSIGNMENT_PATTERN, text) if len(m[2]) >= 12
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16],
    }
    spans = sorted(
        ((kind, *m.span()) for kind in matches for m in matches[kind]),
        key=lambda s: s[1],
    )
    serialized = ",".join(":".join(map(str, span)) for span in spans)
    return (
        doc_id,
        *map(len, matches.values()),
        hashlib.sha256(serialized.encode()).hexdigest(),
    )


def create_documents_with_secrets(spark, *owner_text_pairs):
    rows = [
        (n, text, "en", owner, len(text))
        for n, (owner, text) in enumerate(owner_text_pairs)
    ]
    return corpus.documents(spark, rows)


def collect_verdicts(docs_df, **options):
    scan_results = scan_secrets(docs_df, **options).collect()
    return {
        row.doc_id: [
            (f.kind, f.repositories, f.owners, f.verdict) for f in row.findings
        ]
        for row in scan_results
    }


def test_sample_spans_match_baseline(spark, sample_data):
    expected = [
        compute_baseline_summary(*doc)
        for doc in corpus.read_document_texts(sample_data).items()
    ]
    assert sorted(
        row[:5] for row in secret_spans(spark, sample_data).collect()
    ) == sorted(expected)
    assert any(any(row[1:4]) for row in expected)


def test_edge_case_and_fuzzed_spans_match_baseline(spark, tmp_path):
    fragments = [
        "token",
        "SeCret",
        "api_key",
        "apikey",
        "toKen",
        "=",
        ":",
        " ",
        '"',
        "'",
        "😀",
        "é",
    ]
    fragments += ["AKIA", "ABCD1234Z", "0123abcd", "abcdef", "\n", "x.y"]
    texts = [
        *corpus.generate_fuzz_texts(1, fragments, 400, 40),
        "é token=0123456789abcdef " * 20_000,
        "f" * 10**6,
    ]
    rows = corpus.make_edge_case_rows() + corpus.make_document_rows(texts)
    docs_df = corpus.documents(spark, rows)
    expected = [compute_baseline_summary(*row[:2]) for row in rows]
    result_df = secret_spans(spark, corpus.write_table(docs_df, tmp_path, "documents"))
    assert Counter(row[:5] for row in result_df.collect()) == Counter(expected)
    assert all(any(row[col_index] for row in expected) for col_index in (1, 2, 3))
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result_df))


def test_owner_count_distinguishes_examples_from_live_credentials(spark, at_any_size):
    docs_df = create_documents_with_secrets(
        spark,
        *[("ada", f"{OWN_KEY} and again {OWN_KEY}")] * 12,
        *[(owner, f"use {COPIED_KEY}") for owner in ("ada", "ben", None)],
        ("ben", "password = your_password_here"),
    )
    verdicts = collect_verdicts(docs_df.union(docs_df.where("doc_id = 0")))
    assert verdicts[0] == [("access", 12, 1, "live")] * 2
    assert verdicts[12] == verdicts[14] == [("access", 3, 3, "example")]
    assert verdicts[15] == [("assign", 1, 1, "placeholder")]


def test_secret_with_two_owners_is_example_only_when_in_many_repositories(spark):
    docs_df = create_documents_with_secrets(
        spark, *[("ada", OWN_KEY)] * 5, *[("ben", OWN_KEY)] * 5
    )
    assert collect_verdicts(docs_df)[0] == [("access", 10, 2, "example")]
    assert collect_verdicts(docs_df, repository="source")[0] == [
        ("access", 2, 2, "live")
    ]


def test_secrets_are_counted_by_value_regardless_of_variable_name(spark):
    prefixes = {"ada": "token=", "ben": 'PASSWORD: "', "cy": "api_key = "}
    docs_df = create_documents_with_secrets(
        spark,
        *[(owner, f"{prefix}zq81-Kw.pr7mx") for owner, prefix in prefixes.items()],
    )
    assert collect_verdicts(docs_df)[1] == [("assign", 3, 3, "example")]


def test_non_baseline_secret_types_are_added_to_spans_only_when_live(spark, tmp_path):
    docs_df = create_documents_with_secrets(
        spark,
        ("ada", "db://admin:k9Zw-41pq@host"),
        *[(owner, "db://admin:hunter-42@host") for owner in ("ada", "ben", "cy")],
    )
    result_df = secret_spans(
        spark, corpus.write_table(docs_df, tmp_path, "documents")
    ).orderBy("doc_id")
    assert [(row.spans, row.example_spans) for row in result_df.take(2)] == [
        ("url:2:20", ""),
        ("", "url:2:20"),
    ]


def test_redaction_replaces_only_live_secrets(spark, at_any_size):
    filler = "😀é " * 700
    texts = [
        f"{OWN_KEY} {filler}password=9f3b7c1de5a04286bd! {filler}{COPIED_KEY} {OWN_KEY}",
        COPIED_KEY,
        COPIED_KEY,
        None,
    ]
    rows = corpus.make_document_rows(texts)
    docs_df = corpus.documents(
        spark, [*rows, rows[0], (0, "same id", None, None, None)]
    )
    redacted_df = redact_secrets(docs_df, scan_secrets(docs_df))
    expected_text = f"[SECRET] {filler}[SECRET]! {filler}{COPIED_KEY} [SECRET]"
    expected_row = (0, expected_text, "en", "site0", len(expected_text))
    assert redacted_df.dtypes == docs_df.dtypes
    assert Counter(row[:5] for row in redacted_df.collect()) == Counter(
        [expected_row, expected_row, *rows[1:], (0, "same id", None, None, None)]
    )


def test_redaction_shuffles_only_modified_texts(spark, as_if_large):
    texts = [corpus.generate_text(n, 500) for n in range(100)]
    rows = [
        *corpus.make_document_rows(texts),
        (None, f"key {OWN_KEY}", None, None, None),
    ]
    docs_df = materialize(corpus.documents(spark, rows)).withColumnRenamed(
        "a", "dotted.name"
    )
    redacted_df = redact_secrets(docs_df, scan_secrets(docs_df))
    assert 0 < measure_shuffle_bytes(redacted_df) < sum(map(len, texts)) / 10
    assert redacted_df.dtypes == docs_df.dtypes
    assert Counter(row.text for row in redacted_df.collect()) == Counter(
        [*texts, "key [SECRET]"]
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = corpus.documents(spark, [])
    assert redact_secrets(docs_df, scan_secrets(docs_df)).collect() == []
