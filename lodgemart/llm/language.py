"""Language identification: calibrated logistic regression on TF-IDF character n-grams.

Document frequencies cover every labelled document. The weights are fitted on a bounded sample, and
the model has a fixed size, so prediction is one pass without a shuffle.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.llm.ftrl import Ftrl, fit_temperature, fit_weights, log_softmax
from lodgemart.llm.ngrams import FEATURES, has_letter, ngram_counts, tf_idf
from lodgemart.llm.tasks import (
    Batches,
    rebatch_by_text_size,
    map_batches,
    prepare_tasks,
)
from lodgemart.operators.dedupe import top_n_per_group
from lodgemart.sources.scratch import materialize

UNDETERMINED = "und"
# Each language adds 1 MB to the model, which is broadcast.
MAX_LANGUAGES = 256
SHARD_DOCS = 2500
CALIBRATION_EVERY = 5
_BATCH_BYTES = 4 << 20
_LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. ``weights`` has one column per language."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """Return the most likely language and its probability, breaking ties alphabetically."""
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0
        features, values = tf_idf(text, self.idf)
        logits = (values @ self.weights.take(features, axis=0)).astype(float)
        log_probs = log_softmax(logits / self.temperature)
        return self.languages[log_probs.argmax()], math.exp(log_probs.max())


def _compute_idf(texts: DataFrame, num_docs: int) -> np.ndarray:
    def count_doc_freqs(batches: Batches) -> Batches:
        doc_freqs = np.zeros(FEATURES, np.int64)
        for batch in batches:
            for text in batch["text"]:
                doc_freqs[ngram_counts(text.as_py())[0]] += 1
        features = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"feature": features, "docs": doc_freqs[features]})

    partial_counts = map_batches(texts, count_doc_freqs, "feature long, docs long")
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("docs").alias("docs")).toArrow()
    )
    doc_freqs = np.zeros(FEATURES)
    doc_freqs[totals["feature"].to_numpy()] = totals["docs"].to_numpy()
    return (1 + np.log((1 + num_docs) / (1 + doc_freqs))).astype(np.float32)


def _sample_per_language(
    labelled: DataFrame, texts: dict[str, int], size: int, num_shards: int
) -> DataFrame:
    """Hash-sample up to ``size`` distinct texts per language and assign them to shards."""
    label = (F.array_position(F.lit(list(texts)), F.col("lang")) - 1).cast("int")
    keyed = labelled.select(
        label.alias("label"), F.xxhash64("text").alias("key"), "text"
    )
    fraction = F.get(F.lit([size / max(count, 1) for count in texts.values()]), "label")
    sampled = keyed.filter(F.col("key") / 2.0**64 + 0.5 <= fraction).distinct()
    sharded = sampled.withColumn("shard", F.pmod("key", num_shards))
    return top_n_per_group(
        sharded, ["shard", "label"], ["key"], max(size // num_shards, 1), "place"
    )


def _vectorise_examples(sample: DataFrame, idf: np.ndarray) -> DataFrame:
    def vectorise(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
            features, values = zip(
                *(tf_idf(text.as_py(), idf) for text in batch["text"])
            )
            yield (
                batch.select(["label", "key", "shard", "place"])
                .append_column(
                    "features", pa.array([idx.astype(np.int32) for idx in features])
                )
                .append_column("values", pa.array(values))
            )

    schema = "label int, key long, shard long, place int, features array<int>, values array<float>"
    return map_batches(sample, vectorise, schema)


def train_language_model(
    docs: DataFrame, docs_per_language: int = 5000, ftrl: Ftrl = Ftrl()
) -> LanguageModel:
    """Train a classifier on rows with a non-null ``lang`` and at least one letter in ``text``.

    At most ``docs_per_language`` distinct full texts are sampled per language, so duplicates count
    once. 80% of the sample is used to fit the weights and the rest to calibrate the temperature.
    With no eligible rows, the model has no languages and predicts undetermined for every text.
    """
    labelled = docs.select("text", "lang").filter(F.isnotnull("lang"))
    labelled = labelled.filter(F.col("text").rlike(_LETTER))
    counts_df = labelled.groupBy("lang").agg(
        F.count("*").alias("docs"), F.approx_count_distinct("text").alias("texts")
    )
    languages = counts_df.orderBy("lang").take(MAX_LANGUAGES + 1)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not languages:
        return LanguageModel(
            (), np.ones(FEATURES, np.float32), np.zeros((FEATURES, 0)), 1.0
        )

    idf = _compute_idf(labelled.select("text"), sum(row.docs for row in languages))
    text_counts = {row.lang: row.texts for row in languages}
    num_shards = (
        1 + sum(min(n, docs_per_language) for n in text_counts.values()) // SHARD_DOCS
    )
    examples = materialize(
        _vectorise_examples(
            _sample_per_language(labelled, text_counts, docs_per_language, num_shards),
            idf,
        )
    )
    is_holdout = F.col("place") % CALIBRATION_EVERY == 0
    weights = fit_weights(
        examples.filter(~is_holdout), num_shards, (FEATURES, len(text_counts)), ftrl
    )
    temperature = fit_temperature(examples.filter(is_holdout), weights)
    return LanguageModel(tuple(text_counts), idf, weights, temperature)


def _prediction_column(spark: SparkSession, model: LanguageModel) -> Column:
    prepare_tasks(spark)
    model_bc = spark.sparkContext.broadcast(model)
    result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model_bc.value.predict(text.as_py()) for text in texts], result_type
        )

    return predict("text")


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, predicted language ``lang_pred`` and probability ``score``.

    Predictions use only the text, without truncation. Null texts and texts with no letters get
    ``und`` with score 0. Duplicate rows are preserved, other columns are ignored, and empty input
    produces empty output.
    """
    predictions = docs.select(
        "doc_id", _prediction_column(docs.sparkSession, model).alias("found")
    )
    return predictions.select("doc_id", "found.*")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Keep rows, unchanged, whose language is identified with probability at least ``min_score``.

    A model with no languages cannot score texts, so it only drops those with no letters.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(_LETTER))
    pred = _prediction_column(docs.sparkSession, model)
    return docs.filter(
        (pred["lang_pred"] != UNDETERMINED) & (pred["score"] >= min_score)
    )
