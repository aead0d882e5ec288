"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``: the session, the previous stage's output, and the source
table directory. Its output is materialized as Parquet and read back for the next stage. Every stage
except the last preserves its input columns, including any extra ones. Empty input produces empty
output.
"""

from pyspark.sql import DataFrame, SparkSession

from lodgemart.llm.language import filter_by_language_score, train_language_model
from lodgemart.llm.queries import is_held_out, read_corpus_table, build_training_pieces
from lodgemart.llm.secret_scan import redact_secrets, scan_secrets
from lodgemart.llm.simhash import group_near_duplicates, deduplicate_by_group
from lodgemart.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on labelled documents and drop texts in unknown languages.

    Null texts and texts without letters are dropped. Documents do not need a label to be kept. If
    no document is labelled, the model has no languages and every text containing a letter is kept.
    """
    return filter_by_language_score(
        docs, train_language_model(docs.filter(~is_held_out()))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return deduplicate_by_group(
        docs, group_near_duplicates(docs, shingle_words=4, max_distance=4)
    )


def mask_live_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact owner-specific credentials, leaving copied examples intact. No rows are dropped."""
    return redact_secrets(docs, scan_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return training sequence segments with their token ids. Null text is treated as empty."""
    return build_training_pieces(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", mask_live_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
