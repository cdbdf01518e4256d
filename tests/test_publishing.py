"""Test report generation, exports and ad-hoc SQL queries."""

import logging
from datetime import date
from pathlib import Path

import pytest

from starledger.analytics.charts import compute_equal_width_histograms
from starledger.plans import jobs, report
from starledger.plans.ingest import ingest_folder
from starledger.sources.database import Database, MissingTableError
from starledger.sources.store import ReviewStore
from starledger.sources.tables import open_store_by_reference
from tests.builders import (
    parse_utc,
    columns,
    make_dump_line,
    make_review,
    write_dump,
    write_tables,
)
from tests.comparing import assert_same_rows, collect_sorted_rows, traffic


@pytest.fixture
def tables(tmp_path):
    rows = [
        make_review(rating=1),
        make_review(rating=2, timestamp=parse_utc("2024-01-01")),
        make_review(user_id="undated", rating=3, timestamp=None),
    ]
    return write_tables(tmp_path / "tables", reviews=rows)


def test_report_writes_every_analysis_and_chart(spark, awkward_tables, tmp_path):
    output_dir = str(tmp_path / "new" / "folder")
    jobs.generate_report(spark, awkward_tables, output_dir)
    output_db = Database(spark, output_dir)
    assert output_db.latest().schemas.keys() == {*report.ANALYSES, *report.CHARTS}
    assert not any(
        output_db.read(table).isEmpty() for table in output_db.latest().schemas
    )


def test_report_computes_simple_counts_in_one_scan(spark, tmp_path):
    rows_with_nulls = [
        make_review(user_id=None),
        make_review(asin=None, rating=None),
        make_review(asin="B", timestamp=None),
    ]
    imported_rows = (
        [make_review(user_id=f"u{i}") for i in range(200)]
        + rows_with_nulls
        + rows_with_nulls
    )
    store = open_store_by_reference(
        spark, write_tables(tmp_path / "tables", reviews=imported_rows), "reviews"
    )
    updated_line = make_dump_line(user_id="u0")
    stale_line = make_dump_line(user_id="u1", timestamp=0)
    write_dump(
        tmp_path / "dumps" / "new.jsonl.gz",
        updated_line,
        updated_line,
        stale_line,
        make_dump_line(user_id="new"),
    )
    ingest_folder(spark, str(tmp_path / "dumps"), store.path)
    with traffic(spark, tmp_path) as metrics:
        report_tables = report.write_store_report(store, count_loaded=True)

    # One scan each for the log, counts, overview and trends, plus two for each top-N list.
    assert metrics.read < 8.5 * len(imported_rows)
    assert collect_sorted_rows(report_tables[report.LOADED_PER_MONTH]) == [
        (date(2025, 1, 1), 2)
    ]
    for name, analyse in report.ANALYSES.items():
        expected_df = analyse(store.current("reviews"))
        assert (
            report_tables[name].dtypes,
            collect_sorted_rows(report_tables[name]),
        ) == (expected_df.dtypes, collect_sorted_rows(expected_df))


def test_report_without_store_raises_missing_table_error(spark, tmp_path):
    with pytest.raises(MissingTableError, match="reviews"):
        report.write_store_report(ReviewStore(spark, str(tmp_path)))


def test_histogram_assigns_boundary_values_to_upper_bin(spark):
    boundary_values_df = columns(
        spark,
        measure=["m"] * 21,
        bins=[20] * 21,
        numerator=list(range(21)),
        denominator=[30] * 21,
    )
    counts = collect_sorted_rows(
        compute_equal_width_histograms(boundary_values_df, "n"), "bin", "n"
    )
    assert counts == [(i, 1) for i in range(19)] + [(19, 2)]


def test_histogram_of_equal_values_is_one_unit_wide(spark):
    constant_df = columns(
        spark, measure=["m"] * 2, bins=[2] * 2, numerator=[3, 6], denominator=[1, 2]
    )
    histogram = collect_sorted_rows(compute_equal_width_histograms(constant_df, "n"))
    assert_same_rows(histogram, [("m", 0, 2.5, 3.0, 0), ("m", 1, 3.0, 3.5, 2)])


def test_export_is_partitioned_by_year_and_overwritten_on_rerun(
    spark, tables, tmp_path
):
    output_db = Database(spark, str(tmp_path / "export"))
    for _ in range(2):
        jobs.export_reviews_with_images(spark, tables, output_db.path)
    exported_df = output_db.read("reviews_with_images")
    assert collect_sorted_rows(exported_df, "review_year", "rating") == [
        (None, 3),
        (2024, 2),
    ]
    [location] = output_db.locations("reviews_with_images")
    assert Path(location.removeprefix("file:"), "review_year=2024").is_dir()


def test_adhoc_sql_reads_current_rows_and_preserves_sort_order(spark, tables, caplog):
    caplog.set_level(logging.INFO, "starledger")
    query = (
        "WITH r AS (TABLE reviews) SELECT rating, '{x}' FROM r ORDER BY rating DESC;"
    )
    assert jobs.adhoc_sql_query(spark, tables, query).collect() == [
        (3, "{x}"),
        (2, "{x}"),
    ]
    assert "returned 2 rows" in caplog.text
    assert not spark.catalog.tableExists("reviews")
