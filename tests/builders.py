"""Builders for synthetic test rows, tables and dump files. Omitted fields get default values."""

import gzip
import itertools
import json
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from starledger.schemas import IMAGE_FIELDS, INPUT_TABLES

_sequence = itertools.count(1)
_DEFAULT_IDS = {"asin": "A", "user_id": "U", "parent_asin": "P"}


def parse_utc(timestamp: str) -> datetime:
    """Parse an ISO date or timestamp as UTC."""
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


def to_epoch_millis(timestamp: str) -> int:
    """Convert an ISO date or timestamp to epoch milliseconds."""
    return round(parse_utc(timestamp).timestamp() * 1000)


def make_raw_image(name: str = "x") -> dict:
    """Build an image entry for a raw record."""
    return dict(
        zip(IMAGE_FIELDS, [f"{name}-small", f"{name}-medium", f"{name}-large", "IMAGE"])
    )


def make_review(**overrides) -> dict:
    """Build a review log row with the next insert sequence number."""
    defaults = {
        "insert_seq": next(_sequence),
        "title": "title",
        "text": "text",
        "rating": 5,
        "helpful_vote": 0,
        "verified_purchase": True,
        "timestamp": parse_utc("2023-06-01"),
        "ingest_ts": parse_utc("2024-03-01"),
    }
    return _DEFAULT_IDS | defaults | overrides


def make_image(**overrides) -> dict:
    """Build an image log row with the next insert sequence number."""
    defaults = {"insert_seq": next(_sequence), "ingest_ts": parse_utc("2024-03-01")}
    return _DEFAULT_IDS | make_raw_image() | defaults | overrides


def make_raw_record(**overrides) -> dict:
    """Build a raw record with valid defaults. Pass `...` to omit a field."""
    defaults = {
        "title": "title",
        "text": "text",
        "rating": 5.0,
        "helpful_vote": "0",
        "verified_purchase": True,
        "timestamp": to_epoch_millis("2025-01-01"),
        "images": [],
    }
    return {
        name: value
        for name, value in (_DEFAULT_IDS | defaults | overrides).items()
        if value is not ...
    }


def make_feed_record(**overrides) -> dict:
    """Build a feed record with the next feed sequence number."""
    return make_raw_record(
        **{
            "feed_seq": next(_sequence),
            "received_at": parse_utc("2025-01-01T00:05"),
            **overrides,
        }
    )


def make_dump_line(**overrides) -> str:
    """Build a raw record and serialise it as a JSON line for a dump file."""
    return json.dumps(make_raw_record(**overrides))


def make_input_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from rows using an input table's schema."""
    return spark.createDataFrame(_to_arrow_table(table, rows), INPUT_TABLES[table])


def columns(spark: SparkSession, **values: list) -> DataFrame:
    """Create a DataFrame from lists of column values."""
    return spark.createDataFrame(pa.table(values))


def write_tables(tables_dir: Path, **tables: list[dict]) -> str:
    """Append a Parquet file to each given table and create other missing input tables as empty."""
    for table in INPUT_TABLES:
        table_path = tables_dir / f"{table}.parquet"
        if table in tables or not table_path.exists():
            table_path.mkdir(parents=True, exist_ok=True)
            part_file = table_path / f"part-{next(_sequence):09d}.parquet"
            pq.write_table(_to_arrow_table(table, tables.get(table, [])), part_file)
    return str(tables_dir)


def write_dump(path: Path, *lines: str) -> None:
    """Write lines to a gzip file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        gzip.compress("".join(f"{line}\n" for line in lines).encode(), mtime=0)
    )


def _to_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[table]))
