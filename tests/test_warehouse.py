from itertools import chain
from pathlib import Path
from types import SimpleNamespace

import pytest

from lodgemart.operators import merge
from lodgemart.operators.frames import create_local_df
from lodgemart.operators.merge import with_keys_of, without_keys_of
from lodgemart.sources.scratch import materialize, scratch_folder, temporary_scratch
from lodgemart.sources.warehouse import Batch, Warehouse
from tests.support import (
    SimulatedJobKill,
    assert_same_rows,
    get_physical_plan,
    measure_shuffle_bytes,
    stopping,
)


@pytest.fixture
def rows(spark):
    return lambda *records: create_local_df(
        spark, records, "key string, value int"
    ).coalesce(1)


def stored(warehouse):
    """Return the rows of table "t" as read by a new Warehouse instance at the same root."""
    return Warehouse(warehouse.spark, warehouse.root).read("t").collect()


def test_uncommitted_table_cannot_be_read(warehouse, rows):
    with stopping(lambda *_: True), pytest.raises(SimulatedJobKill):
        warehouse.replace("t", rows(("a", 1)))
    assert warehouse.tables() == []
    with pytest.raises(FileNotFoundError):
        warehouse.read("t")


def test_interrupted_write_preserves_previous_version(warehouse, rows):
    warehouse.replace("t", rows(("a", 1)))
    with stopping(lambda *_: True), pytest.raises(SimulatedJobKill):
        warehouse.replace("t", rows(("b", 2)))
    assert stored(warehouse) == [("a", 1)]
    (uncommitted_path,) = warehouse.superseded_paths("t")
    assert uncommitted_path not in warehouse.current_paths("t")


def test_reader_keeps_snapshot_when_table_is_replaced(warehouse, rows):
    warehouse.replace("t", rows(("a", 1)))
    snapshot_df = warehouse.read("t")
    warehouse.replace("t", rows(("b", 2)))
    assert (snapshot_df.collect(), stored(warehouse)) == ([("a", 1)], [("b", 2)])


def test_cleanup_removes_only_own_superseded_paths_after_retention_period(
    warehouse, rows
):
    Warehouse(warehouse.spark, warehouse.root).replace("t", rows(("a", 1)))
    other_writer_paths = warehouse.current_paths("t")
    for value in (2, 3):
        warehouse.replace("t", rows(("a", value)))
    warehouse.clear_own_superseded("t", after_seconds=60)
    assert len(warehouse.superseded_paths("t")) == 2
    warehouse.clear_own_superseded("t", after_seconds=0)
    assert (warehouse.superseded_paths("t"), stored(warehouse)) == (
        other_writer_paths,
        [("a", 3)],
    )


def test_md5_hex_keys_compress_to_near_binary_size(spark, warehouse):
    warehouse.replace(
        "t", spark.range(20_000, numPartitions=1).selectExpr("md5(string(id)) key")
    )
    (file,) = Path(warehouse.root).rglob("*.parquet")
    assert file.stat().st_size < 20 * 20_000


def test_version_cannot_be_published_twice(warehouse, rows):
    warehouse.replace("t", rows(("a", 1)))
    with pytest.raises(FileExistsError):
        warehouse.publish("t", warehouse.receipt("t"))


def test_batch_append_is_idempotent(warehouse, rows):
    for batch_no in (0, 0, 1, 0):
        warehouse.append("t", rows(("a", batch_no)), Batch("feed", batch_no))
    assert_same_rows(stored(warehouse), [("a", 0), ("a", 1)])


@pytest.mark.parametrize("partition_by", [None, "value"])
def test_upsert_replaces_all_matching_rows_and_preserves_others(
    warehouse, rows, partition_by, at_any_size
):
    warehouse.replace(
        "t", rows(("a", 1), ("a", 2), (None, 3), ("b", None)), partition_by
    )
    warehouse.append("t", rows(("b", 4), ("b", 4)))
    warehouse.upsert("t", rows(("a", 5), (None, 6), ("c", 7)), ["key"])
    warehouse.upsert("t", rows(("c", None)), ["key"])
    expected = [("a", 5), (None, 6), ("b", None), ("b", 4), ("b", 4), ("c", None)]
    assert_same_rows(stored(warehouse), expected)

    warehouse.compact("t")
    (compacted_path,) = warehouse.current_paths("t")
    compacted_df = warehouse.spark.read.parquet(compacted_path).select("key", "value")
    assert_same_rows(compacted_df.collect(), expected)


@pytest.mark.parametrize("partition_by", [None, "value"])
def test_upsert_keeps_untouched_files_and_avoids_merge_on_read(
    spark, tmp_path, rows, partition_by, as_if_large
):
    warehouse = Warehouse(spark, f"{tmp_path}/a b")
    records = [(f"k{n}", n % 4) for n in range(40)]
    warehouse.replace("t", rows(*records).repartition(4), partition_by)
    for batch_no, record in enumerate(records[:2]):
        files_before = set(warehouse.read("t").inputFiles())
        warehouse.upsert("t", rows((record[0], 9)), ["key"], Batch("feed", batch_no))
        assert (
            len(files_before - set(warehouse.read("t").inputFiles()))
            == 1
            < len(files_before)
        )
    warehouse.upsert("t", rows(("k0", 7)), ["key"], Batch("feed", 0))
    assert_same_rows(stored(warehouse), [("k0", 9), ("k1", 9), *records[2:]])
    plan = get_physical_plan(warehouse.read("t"))
    assert "Join" not in plan and "Exchange" not in plan


@pytest.mark.parametrize("partition_by", [None, "value"])
def test_backlog_rewrites_unchanged_rows_only_once(
    spark, at_any_size, warehouse, rows, partition_by
):
    records = [(None, 0), ("k0", 1), *((f"k{n}", n % 2) for n in range(100))]
    backlog = [[("k0", 7), ("new", 7)], [("k1", 8), (None, 8)], [], [("new", 9)]]
    warehouse.replace("t", rows(*records), partition_by)
    upsert = warehouse.start_backlog("t", rows(*chain(*backlog)).select("key"))
    for batch_no in (0, 1, 2, 3, 0):
        upsert(rows(*backlog[batch_no]), Batch("feed", batch_no))

    upserted_records = [("k0", 7), ("k1", 8), (None, 8), ("new", 9)]
    assert_same_rows(stored(warehouse), [*upserted_records, *records[4:]])
    assert warehouse.receipt("t").version == 1 + len(backlog)
    all_versions_df = spark.read.parquet(
        f"{warehouse.root}/t/data*", recursiveFileLookup=True
    )
    assert all_versions_df.count() <= 2 * len(records) + len(backlog) * len(
        upserted_records
    )


def test_insert_only_backlog_keeps_existing_files(warehouse, rows):
    warehouse.replace("t", rows(("a", 1)))
    files_before = set(warehouse.read("t").inputFiles())
    inserts_df = rows(("b", 2))
    warehouse.start_backlog("t", inserts_df.select("key"))(inserts_df)
    assert files_before < set(warehouse.read("t").inputFiles())
    assert_same_rows(stored(warehouse), [("a", 1), ("b", 2)])


def test_multi_table_transaction_is_atomic(warehouse, rows):
    warehouse.replace("t", rows(("a", 1)))
    with pytest.raises(SimulatedJobKill), warehouse.all_or_nothing() as transaction:
        transaction.append("t", rows(("lost", 2)), Batch("feed"))
        raise SimulatedJobKill
    with warehouse.all_or_nothing() as transaction:
        transaction.append("t", rows(("b", 3)), Batch("feed"))
        transaction.replace("u", transaction.read("t"))
        assert (warehouse.tables(), stored(warehouse)) == (["t"], [("a", 1)])
    assert_same_rows(stored(warehouse), [("a", 1), ("b", 3)])
    assert_same_rows(warehouse.read("u").collect(), stored(warehouse))


@pytest.mark.parametrize("words", [1, merge.SIEVE_WORDS])
def test_key_matching_is_exact_even_with_saturated_bloom_filter(
    rows, as_if_large, monkeypatch, words
):
    monkeypatch.setattr(merge, "SIEVE_WORDS", words)
    records = [(None, 0), *((f"k{n}", n) for n in range(300))]
    df = rows(*records)
    keys_df = rows(*records[:100], ("absent", 1))
    assert_same_rows(with_keys_of(df, keys_df, ["key"]).collect(), records[:100])
    assert_same_rows(without_keys_of(df, keys_df, ["key"]).collect(), records[100:])


@pytest.mark.parametrize(
    ("choose", "chosen"), [(with_keys_of, 10), (without_keys_of, 990)]
)
def test_unmatched_rows_are_not_shuffled(spark, as_if_large, choose, chosen):
    wide_df = spark.range(1000).selectExpr(
        "id", "repeat(string(id), 100) AS _word", "id AS `a.b`"
    )
    result_df = choose(wide_df, spark.range(10), ["id"])
    assert 0 < measure_shuffle_bytes(result_df) < 10_000
    assert (result_df.columns, result_df.count()) == (wide_df.columns, chosen)


def test_bloom_filter_has_far_fewer_rows_than_keys(spark, as_if_large, monkeypatch):
    row_counts = []
    original_broadcast = merge.F.broadcast
    monkeypatch.setattr(
        merge.F,
        "broadcast",
        lambda df: row_counts.append(df.count()) or original_broadcast(df),
    )
    assert (
        with_keys_of(spark.range(300_000), spark.range(120_000), ["id"]).count()
        == 120_000
    )
    assert 0 < max(row_counts) <= 20_000


def test_temporary_scratch_tables_are_deleted_on_context_exit(spark, rows):
    retained_df = materialize(rows(("a", 1)))
    with temporary_scratch(spark):
        (file,) = materialize(rows(("b", 2))).inputFiles()
    assert not Path(file.removeprefix("file://")).exists()
    assert retained_df.collect() == [("a", 1)]


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark, rows):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    (file,) = materialize(rows(("a", 1))).inputFiles()
    assert file.startswith(checkpoint_uri)


def test_scratch_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session, "table")
