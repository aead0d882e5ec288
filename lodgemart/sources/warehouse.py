"""A folder of Parquet tables with atomic writes.

Spark's overwrite mode deletes a table before writing it, and its append mode duplicates rows when a
job is rerun. Here every write goes to a new folder and ends by adding a versioned commit log entry
(a "receipt") that lists the table's current folders and files::

    <root>/<table>/data-<id>/*.parquet
    <root>/<table>/receipts/<version>.json

A read scans only the paths listed in the latest commit, so readers never see the output of an
incomplete write. Earlier versions are retained because readers may still be using them.
"""

import json
import re
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from copy import copy
from dataclasses import asdict, dataclass, field, replace
from typing import Any, NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lodgemart.operators.merge import upsert_rows, with_keys_of, without_keys_of
from lodgemart.sources import files
from lodgemart.sources.scratch import scratch_folder

_COMMIT_LOG_DIR = "receipts"
# Marts consist largely of hex keys, which Zstandard compresses by half and Snappy not at all.
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}
_RELATIVE_PATH_PATTERN = re.compile(r".*/(data(?:-|=v)[0-9a-f]{32}/.*)")


class Batch(NamedTuple):
    """Idempotency key for one input to a table: a delivery or a micro-batch."""

    source: str
    number: int = 0


@dataclass(frozen=True)
class TableCommit:
    """A table's state after one write.

    ``paths`` lists its current folders and files. Each folder is partitioned by the column
    ``partition_by``, if set. ``batches`` maps each source to its last applied batch. If ``commit``
    holds a transaction id, this entry takes effect only once that transaction is committed.
    """

    version: int = 0
    paths: list[str] = field(default_factory=list)
    partition_by: str | None = None
    batches: dict[str, int] = field(default_factory=dict)
    schema: dict[str, Any] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    commit: str | None = None

    def holds(self, batch: Batch | None) -> bool:
        """Return whether the batch has already been applied."""
        return batch is not None and self.batches.get(batch.source, -1) >= batch.number


class Warehouse:
    """The tables under one root folder. Each table supports a single writer at a time."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        """Open the warehouse at ``root``, or in scratch storage deleted on application exit."""
        self.spark = spark
        self.root = root or scratch_folder(spark, "warehouse")
        self._latest: dict[str, TableCommit] = {}
        self._commit: str | None = None
        # Per table, the folders this instance created and when each was first seen unreferenced.
        self._made: dict[str, dict[str, float | None]] = {}

    def receipt(self, table: str) -> TableCommit:
        """Return the latest visible commit, or an empty commit if there is none."""
        return next(self._receipts(table), TableCommit())

    def history(self, table: str) -> list[TableCommit]:
        """Return the commit preceding the table's first batch and all later ones, oldest first."""
        commits = []
        for table_commit in self._receipts(table):
            commits.insert(0, table_commit)
            if not table_commit.batches:
                break
        return commits

    def exists(self, table: str) -> bool:
        """Return whether the table has at least one committed write."""
        return self.receipt(table).version > 0

    def tables(self) -> list[str]:
        """Return the names of all published tables."""
        return [
            name
            for name in files.list_subfolders(self.spark, self.root)
            if self.exists(name)
        ]

    def row_count(self, table: str) -> int:
        """Count the table's rows using only the Parquet footers."""
        return self.read(table).count()

    def read(self, table: str) -> DataFrame:
        """Read the current version of the table."""
        return self._scan(table, self.receipt(table))

    def current_paths(self, table: str) -> list[str]:
        """Return the table's current Parquet folders and files, for external tools to read."""
        return self._paths(table, self.receipt(table).paths)

    def superseded_paths(self, table: str) -> list[str]:
        """Return the folders left by earlier versions and incomplete writes, for cleanup."""
        folders = files.list_subfolders(self.spark, f"{self.root}/{table}")
        active_folders = {
            _COMMIT_LOG_DIR,
            *map(_top_level_folder, self.receipt(table).paths),
        }
        return self._paths(
            table, [name for name in folders if name not in active_folders]
        )

    def clear_own_superseded(self, table: str, after_seconds: float) -> None:
        """Delete table folders created by this instance once unreferenced for ``after_seconds``."""
        unreferenced_since = self._made.get(table, {})
        now = time.monotonic()
        for folder in unreferenced_since.keys() - map(
            _top_level_folder, self.receipt(table).paths
        ):
            unreferenced_since[folder] = unreferenced_since[folder] or now
            if now - unreferenced_since[folder] >= after_seconds:
                files.remove_folder(self.spark, f"{self.root}/{table}/{folder}")
                del unreferenced_since[folder]

    def replace(
        self, table: str, df: DataFrame, partition_by: str | None = None, **notes: Any
    ) -> None:
        """Overwrite the table and reset its record of applied batches."""
        self._write(table, df, TableCommit(partition_by=partition_by, notes=notes))

    def append(
        self, table: str, df: DataFrame, batch: Batch | None = None, **notes: Any
    ) -> None:
        """Append rows, unless the batch was already applied. Existing files are not modified."""
        current_commit = self.receipt(table)
        self._write(table, df, replace(current_commit, notes=notes), batch)

    def rewrite(self, table: str, df: DataFrame, batch: Batch | None = None) -> None:
        """Overwrite all rows with a batch's result, unless the batch was already applied."""
        self._write(table, df, replace(self.receipt(table), paths=[]), batch)

    def revise(
        self,
        table: str,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        batch: Batch | None = None,
    ) -> None:
        """Rewrite files containing any key in ``keys_df``, unless the batch was already applied.

        ``transform`` receives all rows of those files and returns their replacement. All other
        files are left unchanged, and only their key columns are read.
        """
        current_commit = self.receipt(table)
        affected, unaffected = self._divide(table, current_commit, keys_df)
        self._write(table, transform(self._scan(table, affected)), unaffected, batch)

    def upsert(
        self,
        table: str,
        updates_df: DataFrame,
        keys: Sequence[str],
        batch: Batch | None = None,
    ) -> None:
        """Upsert rows, replacing all rows with the same key, unless the batch was already applied.

        ``updates_df`` is read several times, so it should be materialized.
        """
        if self.exists(table):
            self.revise(
                table,
                updates_df.select(*keys),
                lambda target_df: upsert_rows(target_df, updates_df, keys),
                batch,
            )
        else:
            self.append(table, updates_df, batch)

    def start_backlog(self, table: str, keys_df: DataFrame) -> Callable[..., None]:
        """Return ``upsert(updates_df, batch, within)`` to apply a backlog to an existing table.

        ``keys_df`` must contain the keys of all batches, and nothing else may write to the table in
        the meantime. Unmatched rows in the affected files are copied once, so each batch reads and
        writes only rows matching the backlog's keys. Each batch is committed separately, or as part
        of an :meth:`all_or_nothing` transaction if its warehouse is passed as ``within``.
        """
        affected, unaffected = self._divide(table, self.receipt(table), keys_df)
        affected_df, retained_paths = self._scan(table, affected), unaffected.paths
        if affected.paths:
            unmatched_df = without_keys_of(affected_df, keys_df, keys_df.columns)
            retained_paths = [
                *retained_paths,
                self._store(table, unmatched_df, unaffected.partition_by),
            ]
        target_df = with_keys_of(affected_df, keys_df, keys_df.columns)

        def upsert(
            updates_df: DataFrame, batch: Batch | None = None, within: Warehouse = self
        ) -> None:
            nonlocal target_df
            base_commit = replace(within.receipt(table), paths=retained_paths)
            if not base_commit.holds(batch):
                within._write(
                    table,
                    upsert_rows(target_df, updates_df, keys_df.columns),
                    base_commit,
                    batch,
                )
                new_commit = within.receipt(table)
                target_df = self._scan(
                    table, replace(new_commit, paths=new_commit.paths[-1:])
                )

        return upsert

    def compact(self, table: str) -> None:
        """Compact the table into a single folder of well-sized files."""
        self.rewrite(table, self.read(table))

    @contextmanager
    def all_or_nothing(self) -> Iterator["Warehouse"]:
        """Yield a warehouse whose writes to multiple tables are committed atomically on exit."""
        transaction = copy(self)
        transaction._commit = uuid4().hex
        yield transaction
        files.create_text(self.spark, self._commit_path(transaction._commit), "")

    def publish(self, table: str, table_commit: TableCommit) -> None:
        """Write a commit log entry. This is the atomic step that makes written files visible."""
        path = self._receipt_path(table, table_commit.version)
        files.create_text(self.spark, path, json.dumps(asdict(table_commit)))
        self._latest[table] = table_commit

    def _scan(
        self, table: str, table_commit: TableCommit, *extra_columns: str
    ) -> DataFrame:
        """Read the paths listed in a commit. Columns missing from a file are null."""
        if not table_commit.version:
            raise FileNotFoundError(
                f"no table {table} has been published under {self.root}"
            )
        schema = StructType.fromJson(table_commit.schema)
        options = (
            {"basePath": f"{self.root}/{table}"} if table_commit.partition_by else {}
        )
        reader = self.spark.read.schema(schema).options(**options)
        df = reader.parquet(*self._paths(table, table_commit.paths))
        return (
            df.select(*schema.names, *extra_columns) if extra_columns or options else df
        )

    def _divide(
        self, table: str, table_commit: TableCommit, keys_df: DataFrame
    ) -> tuple[TableCommit, TableCommit]:
        """Split a commit into the files containing any key in ``keys_df`` and the other paths."""
        with_path_df = self._scan(table, table_commit, "_metadata.file_path")
        matches = (
            with_keys_of(with_path_df, keys_df, keys_df.columns)
            .select("file_path")
            .distinct()
            .collect()
        )
        affected_files = {_table_relative_path(row.file_path) for row in matches}
        affected_folders = set(map(_top_level_folder, affected_files)).intersection(
            table_commit.paths
        )
        folder_files = self._scan(
            table, replace(table_commit, paths=sorted(affected_folders))
        ).inputFiles()
        unaffected_paths = (
            {*table_commit.paths, *map(_table_relative_path, folder_files)}
            - affected_folders
            - affected_files
        )
        return replace(table_commit, paths=sorted(affected_files)), replace(
            table_commit, paths=sorted(unaffected_paths)
        )

    def _store(self, table: str, df: DataFrame, partition_by: str | None) -> str:
        """Write rows to a new folder, which is invisible to readers until a commit lists it."""
        folder = f"data-{uuid4().hex}"
        if partition_by:
            # Spark reads several partitioned folders in one scan only if they are partitions too.
            folder = f"data=v{uuid4().hex}"
            # Rebalance to write few files per partition while splitting skewed ones across tasks.
            df = df.hint("rebalance", partition_by)
        writer = df.write.options(**_COMPRESSION_OPTIONS)
        writer.parquet(f"{self.root}/{table}/{folder}", partitionBy=partition_by)
        self._made.setdefault(table, {})[folder] = None
        return folder

    def _write(
        self,
        table: str,
        df: DataFrame,
        base_commit: TableCommit,
        batch: Batch | None = None,
    ) -> None:
        if base_commit.holds(batch):
            return
        folder = self._store(table, df, base_commit.partition_by)
        existing_schema = (
            StructType.fromJson(base_commit.schema) if base_commit.paths else ()
        )
        columns = {column.name: column for column in (*existing_schema, *df.schema)}
        new_commit = replace(
            base_commit,
            version=self._last_written(table).version + 1,
            paths=[*base_commit.paths, folder],
            batches=base_commit.batches | dict([batch] if batch else []),
            schema=StructType(list(columns.values())).jsonValue(),
            commit=self._commit,
        )
        self.publish(table, new_commit)

    def _last_written(self, table: str) -> TableCommit:
        latest = self._latest.get(table, TableCommit())
        # Versions are contiguous, so an exponential search finds the latest without a full listing.
        version, step = latest.version, 1
        while step:
            if files.exists(self.spark, self._receipt_path(table, version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version > latest.version:
            latest = self._latest[table] = self._load_receipt(table, version)
        return latest

    def _receipts(self, table: str) -> Iterator[TableCommit]:
        """Yield commits, latest first, skipping those of other uncommitted transactions."""
        latest = self._last_written(table)
        for version in range(latest.version, 0, -1):
            table_commit = (
                latest
                if version == latest.version
                else self._load_receipt(table, version)
            )
            is_own_or_autocommit = table_commit.commit in (None, self._commit)
            if is_own_or_autocommit or files.exists(
                self.spark, self._commit_path(table_commit.commit)
            ):
                yield table_commit

    def _paths(self, table: str, relative_paths: Iterable[str]) -> list[str]:
        return [f"{self.root}/{table}/{path}" for path in relative_paths]

    def _load_receipt(self, table: str, version: int) -> TableCommit:
        text = files.read_text(self.spark, self._receipt_path(table, version))
        return TableCommit(**json.loads(text))

    def _receipt_path(self, table: str, version: int) -> str:
        return f"{self.root}/{table}/{_COMMIT_LOG_DIR}/{version:08d}.json"

    def _commit_path(self, transaction_id: str) -> str:
        return f"{self.root}/commits/{transaction_id}"


def _table_relative_path(file_uri: str) -> str:
    return _RELATIVE_PATH_PATTERN.fullmatch(unquote(file_uri))[1]


def _top_level_folder(path: str) -> str:
    return path.partition("/")[0]
