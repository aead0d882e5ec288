"""Queries that run each corpus operator on a full table with its production settings.

Each query takes the directory containing the ``documents``, ``embeddings`` and ``pages`` Parquet
tables. Large outputs such as token ids and payloads are hashed so that runs can be compared.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.llm import pii_rules, secret_scan, spans
from lodgemart.llm.approximate_search import approximate_top_k
from lodgemart.llm.exact_search import exact_top_k
from lodgemart.llm.language import identify_languages, train_language_model
from lodgemart.llm.packing import pack_documents
from lodgemart.llm.pieces import encode_pieces
from lodgemart.llm.pii import find_personal_data
from lodgemart.llm.simhash import group_near_duplicates
from lodgemart.llm.token_files import read_token_files, write_token_files
from lodgemart.llm.vector_blocks import is_finite
from lodgemart.llm.warc_reader import read_warc
from lodgemart.llm.warc_writer import write_warc, list_committed_archives
from lodgemart.llm.word_cache import ID_TYPE
from lodgemart.sources.scratch import scratch_folder

# Brute-force DuckDB reference query for exact_neighbours.
EXACT_NEIGHBOURS_SQL = """
WITH usable AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. The directory defaults to ``$TOKENIZER_DIR``."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))


def is_held_out() -> Column:
    """Flag a deterministic 20% holdout set that is excluded from language model training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: all base-kind findings, plus live findings of other kinds."""
    scan_df = secret_scan.scan_secrets(read_corpus_table(spark, data_dir, "documents"))
    reported_findings = F.filter(
        "findings",
        lambda f: f["kind"].isin(*secret_scan.BASE_KINDS)
        | (f["verdict"] == secret_scan.LIVE),
    )
    verdict_cols = [
        spans.format_spans(secret_scan.filter_by_verdict("findings", verdict)).alias(
            f"{verdict}_spans"
        )
        for verdict in (secret_scan.LIVE, secret_scan.EXAMPLE)
    ]
    return scan_df.select(
        "doc_id",
        *spans.summarize_spans(reported_findings, secret_scan.BASE_KINDS),
        *verdict_cols,
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag whether it was held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions_df = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out()))
    )
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of up to 2048 tokens, with a checksum per document chunk."""
    chunks_df = pack_documents(
        docs, get_tokenizer_path("word_bpe_49k.json", tokenizer_dir), end_id=1
    )
    return chunks_df.select(
        *("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"),
        *("sequence_id", "offset", "tier", "step", "rank", "ids"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return build_training_pieces(docs, tokenizer_dir).drop("ids")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII spans per document, with counts and a digest for the base kinds."""
    pii_df = find_personal_data(read_corpus_table(spark, data_dir, "documents"))
    base_kinds = [kind.name for kind in pii_rules.BASE_KINDS]
    return pii_df.select("doc_id", *spans.summarize_spans(F.col("spans"), base_kinds))


def stored_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    output_dir = scratch_folder(spark, "tokens")
    write_token_files(
        docs,
        output_dir,
        get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
        end_id=2,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id",
        "start",
        (F.length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 5 neighbours by inner product for every 50th vector.

    Components are quantized to integers in units of 1/256 before scoring.
    """
    finite_df = read_corpus_table(spark, data_dir, "embeddings").filter(
        is_finite("embedding")
    )
    quantized = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    vectors_df = finite_df.select("vec_id", quantized.alias("embedding"))
    return exact_top_k(vectors_df.filter(F.col("vec_id") % 50 == 0), vectors_df, k=5)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (4-word shingles) and group (Hamming distance <= 4)."""
    groups_df = group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's SentencePiece ids, decoded text and byte offsets."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model_path = get_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    return encode_pieces(docs, model_path, decode=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        (F.element_at("offsets", -1) - F.element_at("offsets", 1)).alias(
            "spanned_bytes"
        ),
        F.xxhash64("offsets").alias("offsets_hash"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, then read back each page's record metadata."""
    output_dir = scratch_folder(spark, "archives")
    write_warc(read_corpus_table(spark, data_dir, "pages"), output_dir)
    return read_warc(list_committed_archives(spark, output_dir)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use projections to approximate the top 20 inner-product neighbours of every 20th vector."""
    vectors_df = read_corpus_table(spark, data_dir, "embeddings")
    return approximate_top_k(
        vectors_df.filter(F.col("vec_id") % 20 == 0), vectors_df, k=20
    )
