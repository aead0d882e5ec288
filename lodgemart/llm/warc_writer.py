"""Write web pages to WARC archives with payload deduplication."""

from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.llm import tasks
from lodgemart.llm.tasks import Batches
from lodgemart.llm.warc_records import build_record
from lodgemart.operators.merge import join_with_bloom_filter
from lodgemart.operators.skew import skew_join
from lodgemart.sources.files import qualify_path
from lodgemart.sources.scratch import materialize

MANIFEST_SCHEMA = "file string, length long"
_ROWS_PER_BATCH = 256


def _find_revisits(pages_df: DataFrame) -> DataFrame:
    """Return pages that duplicate a lower-id page's payload, with the original's id and URL."""
    digests_df = materialize(pages_df.filter(F.isnotnull("page_id")).drop("payload"))
    first = F.min(F.struct("page_id", "url"))
    duplicate_digests_df = digests_df.groupBy("sha1", "size").agg(
        first["page_id"].alias("first_id"),
        first["url"].alias("first_url"),
        F.count("*").alias("n"),
    )
    duplicate_digests_df = materialize(duplicate_digests_df.filter("n > 1").drop("n"))
    duplicate_pages_df = skew_join(
        digests_df, duplicate_digests_df, ["sha1", "size"], "inner"
    )
    return materialize(duplicate_pages_df.filter("page_id != first_id"))


def write_warc(
    pages_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    file_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id becomes
    a response record and the rest become revisit records. The aggregation uses only digests.

    Null ``html`` is treated as empty. URLs are percent-encoded where needed, and a missing URL is
    replaced by a URN derived from the id. Rows tied for the lowest id and rows with a null id are
    all written as responses. Other columns are ignored. Empty input produces an empty manifest.
    """
    date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    suffix = ".warc.gz" if compress else ".warc"
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages_df = pages_df.select(
        F.col("page_id").cast("long"),
        "url",
        F.unhex(F.sha1(payload)).alias("sha1"),
        F.length(payload).alias("size"),
        payload.alias("payload"),
    )
    revisits_df = _find_revisits(pages_df.filter(F.col("size") >= min_revisit_bytes))
    revisit_keys_df = revisits_df.select("page_id", "sha1")

    def exclude_revisits(df: DataFrame) -> DataFrame:
        return skew_join(df, revisit_keys_df, revisit_keys_df.columns, "left_anti")

    def serialize_records(batches: Batches) -> Iterator[bytes]:
        for batch in batches:
            for offset in range(0, len(batch), _ROWS_PER_BATCH):
                for page in batch.slice(offset, _ROWS_PER_BATCH).to_pylist():
                    yield build_record(page, date, compress)

    def write_partition(batches: Batches, dir_uri: str) -> Batches:
        records = serialize_records(batches)
        for part_number, first_record in enumerate(records):
            file_name, stream = tasks.create_part(dir_uri, part_number, suffix)
            bytes_written = 0
            with stream:
                for record in chain([first_record], records):
                    bytes_written += stream.write(record)
                    if bytes_written >= file_bytes:
                        break
            yield pa.record_batch({"file": [file_name], "length": [bytes_written]})

    responses_df = join_with_bloom_filter(
        pages_df, revisit_keys_df, ["page_id"], exclude_revisits
    )
    records_df = responses_df.unionByName(revisits_df, allowMissingColumns=True)
    tasks.write_parts(records_df, output_dir, write_partition, MANIFEST_SCHEMA)


def list_committed_archives(spark: SparkSession, archive_dir: str) -> DataFrame:
    """List the ``path`` and ``length`` of each archive committed by :func:`write_warc`."""
    path = F.concat(F.lit(f"{qualify_path(spark, archive_dir)}/"), "file")
    return tasks.read_manifest(spark, archive_dir, MANIFEST_SCHEMA).select(
        path.alias("path"), "length"
    )
