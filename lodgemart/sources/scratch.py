"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from lodgemart.sources.files import create_session_folder, temporary_folder

_session_folders: dict[str, str] = {}
_temporary_folder_var: ContextVar[str | None] = ContextVar("temporary", default=None)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.startswith("local"):
        return Path(tempfile.gettempdir()).as_uri()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def session_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which is removed when it ends."""
    shared_folder = _get_shared_folder(spark)
    if shared_folder not in _session_folders:
        _session_folders[shared_folder] = create_session_folder(spark, shared_folder)
    return _session_folders[shared_folder]


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path under the application's folder."""
    return (
        f"{_temporary_folder_var.get() or session_folder(spark)}/{prefix}-{uuid4().hex}"
    )


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that this thread created inside the context."""
    with temporary_folder(spark, session_folder(spark)) as folder:
        token = _temporary_folder_var.set(folder)
        try:
            yield
        finally:
            _temporary_folder_var.reset(token)


def materialize(
    df: DataFrame, partition_by: str | None = None, compression: str | None = None
) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, for reuse or to truncate lineage.

    Unlike caching, this survives executor loss, lets each reader prune columns and gives the
    optimiser accurate size statistics.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, "table")
    df.write.parquet(path, partitionBy=partition_by, compression=compression)
    return spark.read.schema(df.schema).parquet(path)
