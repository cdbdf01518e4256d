"""Helpers to inspect DataFrame rows, plans and task metrics, and to compare results with DuckDB."""

import io
import json
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from dataclasses import dataclass
from datetime import UTC, datetime
from pathlib import Path
from tempfile import mkdtemp

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starledger.schemas import INPUT_TABLES


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted row tuples with UTC timestamps."""
    return _sort_rows(_to_tuples(df.select(*columns or "*").toArrow()))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats to nine significant digits."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, query: str, tables_dir: str) -> None:
    """Assert that a DataFrame's schema and rows match a DuckDB query over `tables_dir`."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(tables_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        expected = pa.table(connection.sql(query))
    actual = df.toArrow()
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan. After an action, this is the final executed plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@dataclass
class TaskMetrics:
    """Metrics aggregated across Spark tasks.

    `read`, `shuffled` and `written` count input, shuffle write and output rows.
    `shuffled_bytes` is the total shuffle write size. `most_held` and `most_read` are the largest
    peak execution memory and input size of any single task, in bytes.
    """

    read: int = 0
    shuffled: int = 0
    written: int = 0
    shuffled_bytes: int = 0
    most_held: int = 0
    most_read: int = 0


@contextmanager
def traffic(spark: SparkSession, folder: Path) -> Iterator[TaskMetrics]:
    """Log Spark events under `folder` and populate the yielded task metrics on exit."""
    spark_context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_dir = Path(mkdtemp(dir=folder))
    conf = spark_context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    summary = TaskMetrics()
    listener.start()
    spark_context.listenerBus().waitUntilEmpty()
    spark_context.addSparkListener(listener)
    try:
        yield summary
    finally:
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (log_dir / "events").read_bytes().splitlines()):
        if metrics := event.get("Task Metrics"):
            summary.read += metrics["Input Metrics"]["Records Read"]
            summary.shuffled += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            summary.written += metrics["Output Metrics"]["Records Written"]
            summary.shuffled_bytes += metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            summary.most_held = max(summary.most_held, metrics["Peak Execution Memory"])
            summary.most_read = max(
                summary.most_read, metrics["Input Metrics"]["Bytes Read"]
            )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _to_tuples(table: pa.Table) -> list[tuple]:
    def to_utc(value):
        if not isinstance(value, datetime):
            return value
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)

    return list(zip(*(map(to_utc, column.to_pylist()) for column in table.columns)))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value):
        return value is not None, round(value, 6) if isinstance(value, float) else value

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
