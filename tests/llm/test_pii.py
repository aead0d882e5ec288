"""All names, addresses and numbers in this module are synthetic test data."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodgemart.llm import weak_supervision
from lodgemart.llm.pii import find_personal_data, label_candidates
from lodgemart.llm.queries import personal_data_spans
from tests.llm import corpus
from tests.support import get_physical_plan, table


def extract_digits(value):
    return [int(c) for c in value if c.isdigit()]


def passes_luhn(value):
    digits = extract_digits(value)
    return (
        sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
        % 10
        == 0
    )


BASELINE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 14 <= len(extract_digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 10 <= len(extract_digits(v)) <= 15),
}


def compute_baseline_summary(doc_id, text):
    matches = {
        kind: [m.span() for m in re.finditer(pattern, text or "") if is_valid(m[0])]
        for kind, (pattern, is_valid) in BASELINE_DETECTORS.items()
    }
    spans = sorted(
        ((kind, *span) for kind in matches for span in matches[kind]),
        key=lambda s: s[1],
    )
    serialized = ",".join(":".join(map(str, span)) for span in spans)
    return (
        doc_id,
        *map(len, matches.values()),
        hashlib.sha256(serialized.encode()).hexdigest(),
    )


def test_sample_spans_match_baseline_and_clean_documents_have_none(spark, sample_data):
    expected = [
        compute_baseline_summary(*doc)
        for doc in corpus.read_document_texts(sample_data).items()
    ]
    rows = personal_data_spans(spark, sample_data).collect()
    assert sorted(row[:6] for row in rows) == sorted(expected)
    assert all(bool(row.spans) == any(row[1:5]) for row in rows)


def test_edge_case_and_fuzzed_spans_match_baseline(spark, tmp_path):
    fragments = [*"a@._- +😀\n", "b.c", "@x.io", "+1 (", ") ", "255", "256"]
    fragments += [
        "0",
        "7",
        "0000000000000000000001.",
        "1.2.3",
        "4111 1111 1111 1111",
        "555-0100",
    ]
    rows = corpus.make_edge_case_rows() + corpus.make_document_rows(
        corpus.generate_fuzz_texts(2, fragments, 600, 30)
    )
    docs_df = corpus.documents(spark, rows)
    result_df = personal_data_spans(
        spark, corpus.write_table(docs_df, tmp_path, "documents")
    )
    expected = Counter(compute_baseline_summary(*row[:2]) for row in rows)
    assert Counter(row[:6] for row in result_df.collect()) == expected
    for df in (label_candidates(docs_df), result_df):
        assert not re.search("Python|Pandas|Arrow", get_physical_plan(df))


def test_long_repetitive_input_avoids_quadratic_time_and_stack_overflow(spark):
    size = 300_000
    texts = [
        "1" * size,
        "1 " * size,
        "a" * size + " @",
        f"a@{'b.' * size}c",
        "a@b.io " * 20_000,
    ]
    result_df = find_personal_data(
        corpus.documents(spark, corpus.make_document_rows(texts))
    )
    assert dict(result_df.select("doc_id", F.size("spans")).collect()) == dict(
        enumerate([0, 0, 0, 1, 20_000])
    )


def test_classifier_adds_spans_supported_by_labeling_functions(spark):
    cases = {
        "Ask Dr. Quill Farrow today": [("person", "Quill Farrow")],
        "it was Maria Tollen who left": [("person", "Maria Tollen")],
        "call me on 2025550143": [("local_phone", "2025550143")],
        "try (202) 555-0143": [("local_phone", "(202) 555-0143")],
        "try +1 (202) 555-0143": [("phone", "+1 (202) 555-0143")],
        "SSN: 219-09-9999": [("national_id", "219-09-9999")],
        "pay to DE89 3704 0044 0532 0130 00": [("iban", "DE89 3704 0044 0532 0130 00")],
        "born on 1984-02-29": [("birth_date", "1984-02-29")],
        "at 12 Larch Street now": [("address", "12 Larch Street")],
        "kit [at] example [dot] org": [("masked_email", "kit [at] example [dot] org")],
        "the Apache License and the Green Valley": [],
        "order 2025550143 of 1984-02-29, part no 219-09-9999": [],
        "host 300.1.1.1 and card 4111 1111 1111 1112": [],
    }
    texts = list(cases)
    rows = find_personal_data(
        corpus.documents(spark, corpus.make_document_rows(texts))
    ).collect()
    assert cases == {
        texts[row.doc_id]: [
            (s.kind, texts[row.doc_id][s.start : s.end]) for s in row.spans
        ]
        for row in rows
    }


def test_learns_true_reliabilities_and_feature_weights_without_labels(spark):
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.65, 0.8])
    size = 50_000
    true_labels = rng.choice([-1, 1], size)
    is_correct = rng.random((size, 3)) < true_reliabilities
    abstains = rng.random((size, 3)) < 0.3
    votes = (
        np.where(is_correct, true_labels[:, None], -true_labels[:, None]) * ~abstains
    )
    informative_feature = rng.random(size) < np.where(true_labels > 0, 0.9, 0.1)
    counts = Counter(zip(map(tuple, votes.tolist()), informative_feature.tolist()))
    rows = [
        (0, row_votes, [feature], count)
        for (row_votes, feature), count in counts.items()
    ]
    schema = "kind int, votes array<int>, traits array<boolean>, count long"
    patterns_df = table(spark, schema, rows).coalesce(1)

    reliabilities_df = weak_supervision.estimate_reliabilities(patterns_df, [0.7] * 3)
    assert reliabilities_df.first().reliabilities == pytest.approx(
        true_reliabilities, abs=0.03
    )
    weights = weak_supervision.train_classifier(patterns_df, reliabilities_df)
    probability_col = weak_supervision.probability(F.struct("*"), weights)
    scored_df = patterns_df.select("votes", "traits", probability_col)
    probabilities = {
        (*row_votes, *features): p for row_votes, features, p in scored_df.collect()
    }
    assert probabilities[1, -1, 0, True] > 0.5 > probabilities[-1, 1, 0, True]
    assert probabilities[0, 1, 0, True] > probabilities[0, 1, 0, False]


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(corpus.documents(spark, [])).collect() == []
