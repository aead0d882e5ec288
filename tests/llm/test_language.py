import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from lodgemart.llm import language, ngrams
from lodgemart.llm.ftrl import Ftrl
from lodgemart.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from lodgemart.llm.queries import document_languages
from tests.llm import corpus

LANGUAGES = sorted(corpus.SYLLABLES)


def make_labelled_rows(doc_ids, words=30):
    labels = {n: LANGUAGES[n % 4] for n in doc_ids}
    return [
        (n, corpus.generate_text(n, words, lang), lang, "site", 0)
        for n, lang in labels.items()
    ]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(corpus.documents(spark, make_labelled_rows(range(200))))


def test_identifies_languages_of_held_out_sample_documents(spark, sample_data):
    labels = {
        r["doc_id"]: r["lang"]
        for r in corpus.stored(sample_data, "documents").to_pylist()
    }
    rows = document_languages(spark, sample_data).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: is_held_out(n) for n in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.95
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (*r[:2], "xx" if is_held_out(r[0]) else r[2], *r[3:])
        for r in make_labelled_rows(range(40))
    ]
    data_dir = corpus.write_table(corpus.documents(spark, rows), tmp_path, "documents")
    predictions = document_languages(spark, data_dir).collect()
    assert all(row.lang_pred == LANGUAGES[row.doc_id % 4] for row in predictions)


def test_every_edge_case_row_gets_a_prediction(spark):
    rows = corpus.make_edge_case_rows() + make_labelled_rows(range(100, 140))
    docs_df = corpus.documents(spark, rows)
    predictions = identify_languages(docs_df, train_language_model(docs_df)).collect()
    assert Counter(row.doc_id for row in predictions) == Counter(row[0] for row in rows)
    assert {row for row in predictions if row.lang_pred == "und"} == {
        (n, "und", 0) for n in range(5)
    }


def test_filter_drops_only_texts_without_a_known_language(spark, model):
    texts = [
        None,
        "",
        "1 + 1",
        "日本語のテキスト" * 9,
        corpus.generate_text(1, 8, "fr"),
        corpus.generate_text(2, 500),
    ]
    docs_df = corpus.documents(spark, corpus.make_document_rows(texts))
    filtered_df = filter_by_language_score(docs_df, model)
    assert sorted(filtered_df.collect()) == sorted(
        docs_df.filter("doc_id > 3").collect()
    )


def test_l1_penalty_makes_model_sparse(spark, model):
    docs_df = corpus.documents(spark, make_labelled_rows(range(200)))
    sparse_model = train_language_model(docs_df, ftrl=Ftrl(l1=0.5))
    assert (
        0 < np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights) / 3
    )
    assert all(
        sparse_model.predict(row[1])[0] == row[2]
        for row in make_labelled_rows(range(900, 940))
    )


def test_sharded_training_calibrates_temperature_on_noisy_labels(spark, monkeypatch):
    monkeypatch.setattr(language, "SHARD_DOCS", 1000)
    rng = random.Random(0)
    rows = [
        (*row[:2], rng.choice(LANGUAGES) if rng.random() < 0.3 else row[2], *row[3:])
        for row in make_labelled_rows(range(4000), words=12)
    ]
    low_lr_ftrl = Ftrl(alpha=0.01)
    fitted_model = train_language_model(
        corpus.documents(spark, rows[:3000]), 600, low_lr_ftrl
    )

    def compute_calibration_error(candidate_model):
        predictions = [(candidate_model.predict(row[1]), row[2]) for row in rows[3000:]]
        return abs(
            np.mean([score - (lang == label) for (lang, score), label in predictions])
        )

    assert (
        compute_calibration_error(fitted_model)
        < 0.05
        < compute_calibration_error(replace(fitted_model, temperature=1))
    )


def test_ngram_counts_are_independent_of_slice_size(monkeypatch):
    text = corpus.generate_text(3, 500)
    features, counts = ngrams.ngram_counts(text)
    monkeypatch.setattr(ngrams, "_SLICE_CHARS", 97)
    assert np.array_equal(ngrams.ngram_counts(text), (features, counts))
    assert sorted(ngrams.ngram_counts("Ab,  ab")[1]) == [1, 2, 2, 2, 2, 2, 2, 2, 3]


@pytest.mark.parametrize("rows", [[], [(1, "no label", None, None, None)]])
def test_model_without_labels_predicts_undetermined_and_keeps_all_rows(spark, rows):
    docs_df = corpus.documents(spark, rows)
    empty_model = train_language_model(docs_df)
    assert identify_languages(docs_df, empty_model).collect() == [
        (row[0], "und", 0) for row in rows
    ]
    assert filter_by_language_score(docs_df, empty_model).count() == len(rows)
