"""End-to-end CLI tests, from ingesting synthetic dumps to generating the report."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from starledger import cli
from starledger.catalog import JOBS
from starledger.sources.database import Database
from starledger.sources.scratch import application_folder
from starledger.sources.store import ReviewStore
from tests.builders import (
    parse_utc,
    make_dump_line,
    make_review,
    write_dump,
    write_tables,
)
from tests.comparing import collect_sorted_rows, settings


def test_commands_run_end_to_end_on_shared_data_folder(spark, tmp_path, capsys):
    def run_cli(*command):
        assert cli.main([*command, "--data_folder", str(tmp_path)]) == 0

    write_dump(
        tmp_path / "first.jsonl.gz",
        make_dump_line(rating=1),
        make_dump_line(user_id="other", rating=4),
    )
    run_cli("ingest")
    write_dump(tmp_path / "second.jsonl.gz", make_dump_line(rating=2))
    run_cli("watch")
    run_cli("generate_report")
    report = Database(spark, str(tmp_path / "analysis_output"))
    assert collect_sorted_rows(report.read("rating_distribution")) == [
        (2, 1, 50.0),
        (4, 1, 50.0),
    ]

    run_cli("compact")
    assert ReviewStore(spark, str(tmp_path / "_store")).read("reviews").count() == 2
    run_cli(
        "sql",
        "SELECT sum(rating) * 111 AS stars FROM reviews",
        "--output",
        f"{tmp_path}/answer",
    )
    assert "666" in capsys.readouterr().out
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/answer")) == [(666,)]
    jobs = ["validate_dump_files", "detect_new_files", "stream_monthly_trends"]
    for job, expected in zip(jobs, ["true", "done", "3.0"]):
        run_cli("run", job)
        assert f"|{expected}" in capsys.readouterr().out
    run_cli("run", "product_stats_table", "--output", str(tmp_path / "out"))
    stats_df = Database(spark, str(tmp_path / "out")).read("product_stats")
    assert collect_sorted_rows(stats_df, "asin", "avg_rating") == [("A", 3.0)]


@pytest.mark.parametrize("kept", [True, False])
def test_sql_prints_first_rows_and_leaves_no_checkpoint(
    spark, store, tmp_path, capsys, kept
):
    scratch_dir = Path(urlparse(application_folder(spark)).path).parent
    checkpoints_before = set(scratch_dir.rglob("rdd-*"))
    output_args = ["--output", f"{tmp_path}/answer"] * kept
    query = "SELECT id FROM range(5000) ORDER BY id DESC"
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert (
            cli.main(["sql", query, "--store", store.path, "--rows", "2", *output_args])
            == 0
        )
    assert "|4999|\n|4998|" in capsys.readouterr().out
    assert set(scratch_dir.rglob("rdd-*")) == checkpoints_before
    assert not kept or spark.read.parquet(f"{tmp_path}/answer").count() == 5000


def test_ingest_fails_on_corrupt_file_but_loads_valid_files(spark, tmp_path):
    write_dump(tmp_path / "good.jsonl.gz", make_dump_line())
    (tmp_path / "bad.jsonl.gz").write_text("deliberately no gzip file")
    assert cli.main(["ingest", "--data_folder", str(tmp_path)]) == 1
    assert ReviewStore(spark, str(tmp_path / "_store")).read("reviews").count() == 1


def test_watch_fails_until_corrupt_file_is_fixed(spark, tmp_path):
    watch_command = ["watch", "--data_folder", str(tmp_path)]
    write_dump(tmp_path / "good.jsonl.gz", make_dump_line())
    (tmp_path / "bad.jsonl.gz").write_text("deliberately no gzip file")
    assert [cli.main(watch_command), cli.main(watch_command)] == [1, 1]
    write_dump(tmp_path / "bad.jsonl.gz", make_dump_line(user_id="mended"))
    assert cli.main(watch_command) == 0
    assert ReviewStore(spark, str(tmp_path / "_store")).read("reviews").count() == 2


def test_unknown_command_is_rejected(capsys):
    with pytest.raises(SystemExit):
        cli.main(["drop_everything"])
    assert "invalid choice" in capsys.readouterr().err


@pytest.mark.parametrize("command", ["ingest", "generate_report", "compact", "recover"])
def test_missing_input_is_logged_with_nonzero_exit_code(
    spark, tmp_path, command, caplog
):
    assert cli.main([command, "--data_folder", str(tmp_path / "nowhere")]) == 1
    assert "nowhere" in caplog.text


def test_job_accepts_command_line_parameters(spark, tmp_path):
    review_versions = [
        make_review(rating=rating, ingest_ts=parse_utc(f"2024-0{rating}-01"))
        for rating in (1, 2, 3)
    ]
    tables_path = write_tables(tmp_path / "tables", reviews=review_versions)
    output_path = str(tmp_path / "out")
    command = ["run", "reviews_as_of", "--tables", tables_path, "--output", output_path]
    assert cli.main([*command, "--set", "cutoff=2024-03-01"]) == 0
    assert collect_sorted_rows(
        Database(spark, output_path).read("reviews_as_of_result"), "rating"
    ) == [(2,)]


@pytest.mark.parametrize(
    ("job", "setting", "complaint"),
    [
        ("reviews_as_of", "seed=1", "no parameter 'seed'"),
        ("reviews_as_of", "cutoff=soon", "cutoff: "),
        (
            "trending_products",
            "periods=2024-07-01,2024-01-01,2025-01-01",
            "three rising times",
        ),
        ("stream_reviewer_sessions", "end=yes", "true or false"),
    ],
)
def test_invalid_parameter_is_rejected(capsys, job, setting, complaint):
    with pytest.raises(SystemExit):
        cli.main(["run", job, "--set", setting])
    assert complaint in capsys.readouterr().err


def test_every_job_is_listed_with_its_parameters(capsys):
    assert cli.main(["jobs"]) == 0
    headings = capsys.readouterr().out.splitlines()[::2]
    assert [heading.split()[0] for heading in headings] == sorted(JOBS)
    assert "export_review_changes [--set since=...] [--set until=...]" in headings
