"""Validate a data folder before ingestion and expose it as tables for the dump audits."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, substring_index, when

from starledger.functions.measures import or_zero
from starledger.operators.cleaning import clean_lines
from starledger.plans.report import OUTPUT_FOLDER
from starledger.sources.database import Database
from starledger.sources.dumps import DumpFolder, is_dump
from starledger.sources.store import STORE_FOLDER, ReviewStore

logger = logging.getLogger(__name__)


def audit_folder(
    spark: SparkSession, data_folder: str, output_dir: str | None = None
) -> DataFrame:
    """Return each file's size, checksum and `status`, with line counts for readable dumps.

    The status is 'ignored' (not a dump), 'unreadable', 'malformed' (a line is not a JSON object)
    or 'passed'. Unreadable and malformed files are logged. Input tables for the other dump audits
    are written to `output_dir`. Store and report files in their default locations are excluded.
    """
    folder = DumpFolder(spark, data_folder)
    audit_db = ReviewStore(spark, output_dir)
    files = _write_dump_tables(folder, audit_db)
    reason = col("reason")
    by_file = clean_lines(audit_db.read("dump_lines")).groupBy("file_path")
    counts = by_file.agg(
        count("*").alias("line_count"),
        count(reason).alias("invalid_lines"),
        bool_or(reason == "bad_json").alias("malformed"),
    )
    status = (
        when(~is_dump(), "ignored")
        .when(~col("readable"), "unreadable")
        .when(col("malformed"), "malformed")
        .otherwise("passed")
    )
    results = files.join(counts, "file_path", "left").select(
        "file_path",
        col("size_bytes").alias("found_bytes"),
        "checksum",
        status.alias("status"),
        *(
            when(col("readable"), or_zero(name)).alias(name)
            for name in counts.columns[1:3]
        ),
    )
    results = audit_db.publish("folder_audit", results)
    for file in results.filter(
        col("status").isin("unreadable", "malformed")
    ).toLocalIterator():
        logger.error("%s is %s", file.file_path, file.status)
    return results


def build_audit_database(
    spark: SparkSession, data_folder: str, store_dir: str
) -> Database:
    """Build a scratch database of a folder's dump tables and attach a store's tables in place."""
    audit_db = ReviewStore(spark)
    store = ReviewStore(spark, store_dir)
    _write_dump_tables(DumpFolder(spark, data_folder), audit_db)
    version = store.latest()
    with audit_db.change() as change:
        for table in version.schemas:
            for location in store.locations(table, version):
                change.attach(table, location)
    return audit_db


def _write_dump_tables(folder: DumpFolder, audit_db: ReviewStore) -> DataFrame:
    """Write `dump_files` and `dump_lines`, and return the listing with `readable` set for dumps."""
    is_output = substring_index("file_path", "/", 1).isin(STORE_FOLDER, OUTPUT_FOLDER)
    files = folder.examined(
        folder.listing(suffix="").filter(is_dump() | ~is_output), is_dump()
    )
    lines = folder.lines(files.filter("readable"))
    with audit_db.create().change() as change:
        change.replace_all({"dump_files": files.drop("readable"), "dump_lines": lines})
    return files
