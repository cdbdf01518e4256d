"""Tests that directory listing is distributed across tasks and returns each file exactly once."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from starledger.sources import listing
from tests.comparing import collect_sorted_rows


@pytest.fixture(params=[3, 200])
def tree(request, tmp_path):
    """Return the root and dump paths of a tree that branches only below its single subdirectory."""
    paths = ["top.gz", "all/.hidden.gz"]
    paths += [
        f"all/_{n}:00/{name}"
        for n in range(request.param)
        for name in ("a.gz", "sub/b.gz")
    ]
    for path in [*paths, "all/other/notes.txt"]:
        file = tmp_path / "data" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.touch()
    return tmp_path / "data", sorted(paths)


def collect_file_partitions(files_df):
    return collect_sorted_rows(
        files_df.select("file_path", spark_partition_id().alias("task"))
    )


def assert_balanced_partitions(file_partitions, expected_paths):
    assert [path for path, _ in file_partitions] == expected_paths
    assert (
        max(Counter(partition_id for _, partition_id in file_partitions).values())
        <= len(expected_paths) / 2
    )


def test_directory_traversal_is_distributed_across_tasks(spark, tree, monkeypatch):
    root_dir, paths = tree
    monkeypatch.setattr(listing, "materialize", lambda df: df, raising=False)
    files_df = listing.list_files(spark, f"file:{root_dir}", ".gz")
    # This file is only found if the traversal runs lazily in the tasks.
    (root_dir / "all/_0:00/sub/late.gz").touch()
    assert_balanced_partitions(
        collect_file_partitions(files_df), sorted([*paths, "all/_0:00/sub/late.gz"])
    )


def test_listing_is_a_point_in_time_snapshot(spark, tmp_path):
    (tmp_path / "a.gz").write_bytes(b"abc")
    files_df = listing.list_files(spark, f"file:{tmp_path}", ".gz")
    (tmp_path / "b.gz").touch()
    assert collect_sorted_rows(files_df, "file_path", "size_bytes") == [("a.gz", 3)]


def test_stream_emits_listing_across_multiple_partitions(spark, tree, tmp_path):
    (root_dir, paths), file_partitions = tree, []
    writer = listing.watch_files(spark, f"file:{root_dir}", ".gz").writeStream
    writer = writer.foreachBatch(
        lambda batch_df, _: file_partitions.extend(collect_file_partitions(batch_df))
    )
    # The directory is unchanged on restart, so the second run must not emit any rows.
    for _ in range(2):
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=str(tmp_path / "state")
        )
        query.awaitTermination()
        assert_balanced_partitions(file_partitions, paths)
