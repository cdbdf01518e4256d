"""Tests for ingesting folders of gzip files. All records are synthetic; some are deliberately corrupt."""

import gzip
import hashlib
import logging
import os

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import udf

from starledger.operators.cleaning import clean_lines
from starledger.plans import ingest
from starledger.quality.store_audits import file_contributions, load_outcomes
from starledger.sources import dumps
from starledger.sources.database import Change, ConflictError
from starledger.sources.dumps import DumpFolder
from starledger.streaming.loads import watch_folder
from starledger.streaming.runner import StreamJob
from tests.builders import make_dump_line, to_epoch_millis, make_raw_image, write_dump
from tests.comparing import collect_sorted_rows

SPECIAL_CHARS_PATH = "sub folder/50% + [ü]#.jsonl.gz"
# Per file: times marked as ingested, current reviews, current images and quarantined lines.
CONTRIBUTIONS = [
    ("a.jsonl.gz", 1, 1, 0, 1),
    ("empty.jsonl.gz", 1, 0, 0, 0),
    (SPECIAL_CHARS_PATH, 1, 1, 1, 0),
]


@pytest.fixture
def data(tmp_path):
    data_dir = tmp_path / "data"
    write_dump(
        data_dir / "a.jsonl.gz",
        make_dump_line(user_id="tie", rating=1, images=[make_raw_image("early")]),
        "{cut off",
        make_dump_line(user_id="newer", rating=2),
    )
    write_dump(
        data_dir / SPECIAL_CHARS_PATH,
        make_dump_line(user_id="tie", rating=3, images=[make_raw_image("late")]),
        make_dump_line(user_id="tie", rating=4),
        make_dump_line(
            user_id="newer", rating=5, timestamp=to_epoch_millis("2020-01-01")
        ),
    )
    write_dump(data_dir / "empty.jsonl.gz")
    for ignored_name in ("notes.txt", "b.json.gz", "c.JSONL.GZ", "d.jsonl.gz.tmp"):
        write_dump(data_dir / ignored_name, make_dump_line(user_id="no dump"))
    return data_dir


@pytest.mark.parametrize("files_per_load", [10, 1])
def test_folder_is_loaded_without_duplicates(
    spark, data, store, files_per_load, caplog
):
    caplog.set_level(logging.INFO, "starledger")
    stats_df = ingest.append_total_row(
        ingest.ingest(DumpFolder(spark, str(data), files_per_load), store)
    )

    assert collect_sorted_rows(store.current("reviews"), "user_id", "rating") == [
        ("newer", 2),
        ("tie", 4),
    ]
    assert collect_sorted_rows(store.current("review_images"), "large_image_url") == [
        ("late-large",)
    ]
    assert store.read("reviews").filter("ingest_ts IS NULL").isEmpty()
    quarantined = collect_sorted_rows(
        store.read("rejected_lines"), "file_path", "line_no", "line", "reason"
    )
    assert quarantined == [("a.jsonl.gz", 2, "{cut off", "bad_json")]
    assert collect_sorted_rows(stats_df) == [
        ("(total)", 3, 6, 5, 2, 1),
        ("a.jsonl.gz", 1, 3, 2, 1, 1),
        ("empty.jsonl.gz", 1, 0, 0, 0, 0),
        (SPECIAL_CHARS_PATH, 1, 3, 3, 1, 0),
    ]
    for message in (
        "started",
        "stored: lines_read=",
        "(total): files_processed=3",
        "finished in",
    ):
        assert message in caplog.text


def test_rerun_loads_only_changed_files(spark, data, store):
    ingest.ingest_folder(spark, str(data), store.path)
    after_first_run = store.latest()
    os.utime(data / "a.jsonl.gz", (10**9, 10**9))
    ingest.ingest_folder(spark, str(data), store.path)
    assert store.latest() == after_first_run

    for rating in (1, 2):
        (data / SPECIAL_CHARS_PATH).write_bytes(
            gzip.compress(make_dump_line(user_id="tie", rating=rating).encode(), 0)
        )
        os.utime(data / SPECIAL_CHARS_PATH, (10**9, 10**9))
        ingest.ingest_folder(spark, str(data), store.path)
    assert collect_sorted_rows(store.current("reviews"), "user_id", "rating") == [
        ("newer", 2),
        ("tie", 2),
    ]
    assert store.read("ingested_files").filter("checksum IS NOT NULL").count() == 5


@pytest.mark.parametrize("failing_table", ["review_images", "ingested_files"])
def test_interrupted_run_resumes_without_data_loss_or_duplicates(
    spark, data, store, monkeypatch, failing_table
):
    def fail_on_second_load(change, table, df):
        if table == failing_table and change.base.folders["ingested_files"]:
            raise InterruptedError
        return original_append(change, table, df)

    original_append = Change.append
    folder = DumpFolder(spark, str(data), files_per_load=2)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Change, "append", fail_on_second_load)
        ingest.ingest(folder, store)
    assert store.read("ingested_files").count() == 2

    stats_df = ingest.append_total_row(ingest.due(ingest.ingest(folder, store)))
    assert collect_sorted_rows(stats_df, "file_path") == [
        ("(total)",),
        (SPECIAL_CHARS_PATH,),
    ]
    assert collect_sorted_rows(file_contributions(store)) == CONTRIBUTIONS
    assert store.read("reviews").count() == 4


def test_run_with_write_conflict_commits_nothing(spark, data, store):
    class ConcurrentlyIngestedFolder(DumpFolder):
        def portions(self, files_df):
            ingest.ingest_folder(spark, str(data), store.path)
            return super().portions(files_df)

    with pytest.raises(ConflictError):
        ingest.ingest(ConcurrentlyIngestedFolder(spark, str(data)), store)
    assert collect_sorted_rows(file_contributions(store)) == CONTRIBUTIONS


@pytest.mark.parametrize("watch_first", [True, False])
def test_streaming_and_batch_loads_do_not_reingest_files(
    spark, data, store, watch_first
):
    def run_stream():
        watch_folder(StreamJob(store, "watch"), folder).awaitTermination()

    def run_batch():
        ingest.ingest(folder, store)

    folder = DumpFolder(spark, str(data))
    for run in (run_stream, run_batch) if watch_first else (run_batch, run_stream):
        run()
    assert collect_sorted_rows(file_contributions(store)) == CONTRIBUTIONS
    assert store.read("reviews").count() == 2


def test_load_succeeds_after_task_retries(spark, data, store, monkeypatch, tmp_path):
    @udf("boolean")
    def fail_first_attempt():
        if TaskContext.get().attemptNumber() == 0:
            (tmp_path / "failed").touch()
            raise ConnectionError("made-up loss of an executor")
        return True

    def append_with_task_failure(change, table, df):
        return original_append(
            change, table, df.filter(fail_first_attempt.asNondeterministic()())
        )

    original_append = Change.append
    monkeypatch.setattr(Change, "append", append_with_task_failure)
    ingest.ingest_folder(spark, str(data), store.path)
    assert (tmp_path / "failed").exists()
    assert collect_sorted_rows(file_contributions(store)) == CONTRIBUTIONS


def test_file_that_fails_decompression_stays_pending(spark, data, store, caplog):
    valid_gzip = (data / SPECIAL_CHARS_PATH).read_bytes()
    (data / SPECIAL_CHARS_PATH).write_bytes(valid_gzip[:-20])
    for _ in range(2):
        ingest.ingest_folder(spark, str(data), store.path)
    assert caplog.text.count(f"{SPECIAL_CHARS_PATH} cannot be unpacked") == 2
    assert collect_sorted_rows(store.read("reviews").select("source").distinct()) == [
        ("a.jsonl.gz",)
    ]

    (data / SPECIAL_CHARS_PATH).write_bytes(valid_gzip)
    ingest.ingest_folder(spark, str(data), store.path)
    assert collect_sorted_rows(file_contributions(store)) == CONTRIBUTIONS


@pytest.mark.parametrize("unpack", [True, False])
def test_checksum_covers_all_bytes_even_if_decompression_fails(spark, tmp_path, unpack):
    # The second file is deliberately corrupt.
    valid_gzip = gzip.compress(os.urandom(500_000))
    contents = {"a.jsonl.gz": valid_gzip, "b.jsonl.gz": b"no gzip" + valid_gzip}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    folder = DumpFolder(spark, str(tmp_path))
    inspected_df = folder.examined(folder.listing(), unpack)
    assert collect_sorted_rows(inspected_df, "file_path", "checksum", "readable") == [
        (
            name,
            hashlib.sha256(content).hexdigest(),
            content == valid_gzip if unpack else None,
        )
        for name, content in contents.items()
    ]


def test_corrupt_replacement_of_ingested_file_is_marked_unreadable(spark, data, store):
    folder = DumpFolder(spark, str(data))
    ingest.ingest(folder, store)
    (data / SPECIAL_CHARS_PATH).write_bytes(
        (data / SPECIAL_CHARS_PATH).read_bytes()[:-20]
    )
    actions_df = ingest.ingest(folder, store).filter("action != 'skipped'")
    assert collect_sorted_rows(actions_df, "file_path", "action") == [
        (SPECIAL_CHARS_PATH, "unreadable")
    ]


def test_corrupt_files_do_not_restart_load(spark, data, store, monkeypatch, caplog):
    def clean_lines_spy(lines_df):
        calls.append(lines_df)
        return clean_lines(lines_df)

    valid_gzip = (data / SPECIAL_CHARS_PATH).read_bytes()
    bad_crc_gzip = valid_gzip[:-8] + bytes(4) + valid_gzip[-4:]
    for index, content in enumerate(
        [valid_gzip[:-20], valid_gzip[:30], bad_crc_gzip, b"plain text"]
    ):
        (data / f"damaged{index}.jsonl.gz").write_bytes(content)
    calls = []
    monkeypatch.setattr(ingest, "clean_lines", clean_lines_spy)
    ingest.ingest_folder(spark, str(data), store.path)

    assert len(calls) == 1 and caplog.text.count("cannot be unpacked") == 4
    assert collect_sorted_rows(file_contributions(store)) == CONTRIBUTIONS


def test_watch_folder_handles_special_file_names_and_retries_truncated_file(
    spark, tmp_path, store
):
    data_dir = tmp_path / "data"
    job = StreamJob(store, "watch")
    names = [
        f"{stem}.jsonl.gz" for stem in (".c", "10:00", "_2024/d", "_b", "cut", "zero")
    ]
    for name in names:
        write_dump(data_dir / name, make_dump_line(user_id=name))
    (data_dir / "zero.jsonl.gz").write_bytes(b"")
    valid_gzip = (data_dir / "cut.jsonl.gz").read_bytes()
    for content in (valid_gzip[:40], valid_gzip):
        (data_dir / "cut.jsonl.gz").write_bytes(content)
        watch_folder(job, DumpFolder(spark, str(data_dir))).awaitTermination()
    outcomes = collect_sorted_rows(
        load_outcomes(store), "file_path", "failed", "loaded", "inserted"
    )
    assert outcomes == [
        (name, "cut" in name, True, int("zero" not in name)) for name in names
    ]


def test_skips_duplicate_files_by_name_and_content(spark, tmp_path, store):
    data_dir = tmp_path / "data"
    lines = [make_dump_line(user_id="one"), make_dump_line(user_id="two")]
    write_dump(data_dir / "monday/x.jsonl.gz", *lines)
    write_dump(data_dir / "tuesday/x.jsonl.gz", *lines)
    ingest.ingest_folder(spark, str(data_dir), store.path, skip_copies=True)
    write_dump(data_dir / "again/x.jsonl.gz", *lines)
    write_dump(data_dir / "corrected/x.jsonl.gz", lines[0])
    ingest.ingest_folder(spark, str(data_dir), store.path, skip_copies=True)
    ingested_paths = collect_sorted_rows(store.read("ingested_files"), "file_path")
    assert ingested_paths == [("corrected/x.jsonl.gz",), ("monday/x.jsonl.gz",)]


def test_missing_folder_raises_and_folder_without_dumps_warns(spark, tmp_path, caplog):
    with pytest.raises(FileNotFoundError):
        ingest.ingest_folder(spark, str(tmp_path / "nowhere"))
    store = ingest.ingest_folder(spark, str(tmp_path))
    assert "no .jsonl.gz files" in caplog.text
    assert (
        store.current("reviews").isEmpty() and store.current("review_images").isEmpty()
    )


def test_line_numbers_are_preserved_when_large_file_is_split_across_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(dumps, "PACKED_BYTES_PER_TASK", 1_000)
    line_counts = {"large.jsonl.gz": 25_000, "small.jsonl.gz": 3, "tiny.jsonl.gz": 1}
    for name, count in line_counts.items():
        write_dump(
            tmp_path / name, *(f"{line_no}\r" for line_no in range(1, count + 1))
        )
    folder = DumpFolder(spark, str(tmp_path))
    assert collect_sorted_rows(folder.lines(folder.listing())) == [
        (name, line_no, f"{line_no}\r")
        for name, count in line_counts.items()
        for line_no in range(1, count + 1)
    ]
