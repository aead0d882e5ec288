from collections import Counter

import corpus_pipeline
from lodgemart.sources.scratch import materialize
from tests.llm import corpus

# Synthetic credential, for testing only.
FAKE_AWS_KEY = "AKIA" + "Q7ZP3MW9XK2TR5VB"


def test_stages_filter_deduplicate_redact_and_pack_documents(spark):
    languages = sorted(corpus.SYLLABLES)
    texts = {
        n: (corpus.generate_text(n, 2000, languages[n % 4]), languages[n % 4])
        for n in range(24)
    }
    clean_texts = dict(texts)
    texts |= {
        30: (None, None),
        31: ("404 !!!", "en"),
        32: texts[0],
        33: (texts[1][0] + " thing", "en"),
        34: (f"{corpus.generate_text(34, 50)} {FAKE_AWS_KEY}", None),
    }
    rows = [
        (n, text, lang, "site", len(text or "")) for n, (text, lang) in texts.items()
    ]
    docs_df = source_df = corpus.documents(spark, [*rows, rows[5]])
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, ""))
        assert docs_df.dtypes == source_df.dtypes
        stage_outputs.append(
            sorted((row.doc_id, row.text) for row in docs_df.collect())
        )

    assert [n for n, _ in stage_outputs[0]] == sorted([*clean_texts, 5, 32, 33, 34])
    assert [n for n, _ in stage_outputs[1]] == [*clean_texts, 34]
    assert stage_outputs[2] == [
        *stage_outputs[1][:-1],
        (34, f"{corpus.generate_text(34, 50)} [SECRET]"),
    ]
    chunks = corpus_pipeline.STAGES[-1][1](spark, docs_df, "").collect()
    assert {chunk.doc_id for chunk in chunks} == {*clean_texts, 34}


def test_sample_is_packed_without_truncation_or_duplicates(spark, small_data):
    texts = corpus.read_document_texts(small_data)
    token_counts = Counter()
    for chunk in (chunks := corpus_pipeline.run(spark, small_data).collect()):
        token_counts[chunk.doc_id] += chunk.length
    assert token_counts == {chunk.doc_id: chunk.doc_tokens for chunk in chunks}
    assert (
        len({texts[doc_id] for doc_id in token_counts})
        == len(token_counts)
        > 0.9 * len(set(texts.values()))
    )


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    rows = corpus.make_edge_case_rows()
    data_dir = corpus.write_table(corpus.documents(spark, rows), tmp_path, "documents")
    first_chunks = (
        corpus_pipeline.run(spark, data_dir)
        .filter("start = 0")
        .select("doc_id")
        .collect()
    )
    doc_ids_with_letters = {row[0] for row in rows} - {0, 1, 2, 3, 4}
    assert Counter(row.doc_id for row in first_chunks) == Counter(doc_ids_with_letters)


def test_empty_input_returns_no_rows(spark, tmp_path):
    data_dir = corpus.write_table(corpus.documents(spark, []), tmp_path, "documents")
    assert corpus_pipeline.run(spark, data_dir).collect() == []
