"""Small synthetic corpora and reference helpers for validating operator results."""

import random
import re
import string
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.comparing import assert_same_rows, collect_sorted_rows

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "key row size block shard slot rank offset score words place piece window digest tokens a.b"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SPELLING = str.maketrans(string.digits, "aeioutnsrl")


def generate_text(seed: object, num_words: int, vocab_size: int = 5000) -> str:
    """Generate synthetic text in which a few words are frequent and most are rare."""
    rng = random.Random(str(seed))
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    return " ".join(str(word_id).translate(_SPELLING) for word_id in word_ids)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "two words",
    "ÄÖ äö joined too \x1c 日本語 😀 é it's \x00 ΟΔΟΣ",
    "again " * 300,
    "x" * 20_000,
    generate_text("long", 30_000),
]


def make_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Return edge-case texts with IDs, plus a duplicate row, a duplicate ID and two null-ID rows."""
    rows = list(enumerate(EDGE_CASE_TEXTS, first_id))
    return [
        *rows,
        rows[3],
        (first_id + 4, "the same id"),
        (None, "no id here"),
        (None, None),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], schema_suffix: str = ""
) -> DataFrame:
    """Create a (doc_id, text, ...) DataFrame with `CLASHING_COLUMNS`, in up to three partitions."""
    df = spark.createDataFrame(
        list(rows), f"doc_id bigint, text string{schema_suffix}"
    ).coalesce(3)
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("extra")))


def split_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").translate(_LOWER))


def read_sample_rows(tables_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    arrow_table = pq.read_table(f"{tables_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def assert_matches_sql(
    df: DataFrame, query: str, tables_dir: str, *tables: str
) -> None:
    """Assert that a DataFrame's columns and rows match a DuckDB query over the given tables."""
    with duckdb.connect() as connection:
        for table in tables:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{tables_dir}/{table}.parquet'"
            )
        expected = pa.table(connection.sql(query))
    assert df.columns == expected.column_names
    assert_same_rows(collect_sorted_rows(df), zip(*expected.to_pydict().values()))
