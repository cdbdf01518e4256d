"""Transactions are atomic, even with concurrent writers. Scratch space uses shared storage."""

from pathlib import Path

import pytest

from starledger.sources.database import ConflictError, Database, MissingTableError
from starledger.sources.scratch import materialize, scratch_scope
from tests.builders import columns
from tests.comparing import collect_sorted_rows


@pytest.fixture
def database(spark, tmp_path):
    db = Database(spark, str(tmp_path / "a [weird] name"))
    db.publish("numbers", columns(spark, n=[1]))
    return db


def test_missing_table_error_includes_table_name(database):
    with pytest.raises(MissingTableError, match="letters"):
        database.read("letters")


def test_writes_become_visible_atomically_on_commit(spark, database):
    with database.change() as txn:
        txn.append_all(
            {"numbers": columns(spark, n=[2]), "letters": columns(spark, c=["a"])}
        )
        assert collect_sorted_rows(txn.read("numbers")) == [(1,), (2,)]
        assert collect_sorted_rows(database.read("numbers")) == [(1,)]
        assert "letters" not in database.latest().schemas
    assert collect_sorted_rows(database.read("numbers")) == [(1,), (2,)]
    assert collect_sorted_rows(database.read("letters")) == [("a",)]


def test_failed_transaction_rolls_back(spark, database):
    with pytest.raises(InterruptedError), database.change() as txn:
        txn.replace("numbers", columns(spark, n=[2]))
        raise InterruptedError
    assert collect_sorted_rows(database.read("numbers")) == [(1,)]


def test_reader_keeps_snapshot_when_table_is_overwritten(spark, database):
    snapshot_df = database.read("numbers")
    database.publish("numbers", columns(spark, n=[2]))
    assert (
        collect_sorted_rows(snapshot_df),
        collect_sorted_rows(database.read("numbers")),
    ) == ([(1,)], [(2,)])


def test_overwrite_preserves_concurrently_appended_rows(spark, database):
    with database.change() as overwrite_txn:
        overwrite_txn.replace("numbers", columns(spark, n=[10]))
        with database.change() as append_txn:
            append_txn.append("numbers", columns(spark, n=[2]))
    assert collect_sorted_rows(database.read("numbers")) == [(2,), (10,)]


def test_concurrent_overwrite_raises_conflict(spark, database):
    with pytest.raises(ConflictError), database.change() as stale_txn:
        stale_txn.replace("numbers", columns(spark, n=[2]))
        database.publish("numbers", columns(spark, n=[3]))
    assert collect_sorted_rows(database.read("numbers")) == [(3,)]


def test_concurrent_bookmark_update_raises_conflict(database):
    with pytest.raises(ConflictError), database.change() as stale_txn:
        stale_txn.bookmarks["stream"] = 1
        with database.change() as concurrent_txn:
            concurrent_txn.bookmarks["stream"] = 2


def test_latest_version_is_found_after_each_commit(database):
    for version in range(2, 20):
        with database.change() as txn:
            txn.bookmarks["count"] = version
        assert database.latest().number == version


def test_append_rejects_schema_mismatch(spark, database):
    with pytest.raises(ValueError, match="n:string"), database.change() as txn:
        txn.append("numbers", columns(spark, n=["two"]))


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    def get_local_path(df):
        return Path(df.inputFiles()[0].removeprefix("file://"))

    unscoped_path = get_local_path(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_path = get_local_path(materialize(spark.range(3)))
        assert scoped_path.exists()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scoped_path.is_relative_to(checkpoint_dir.removeprefix("file:"))
    assert unscoped_path.exists() and not scoped_path.exists()
