"""Registry of jobs that run on a folder of tables, and their reference SQL queries."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from starledger.analytics import jobs as analytics
from starledger.models import jobs as models
from starledger.plans import jobs as plans
from starledger.quality import jobs as quality
from starledger.streaming import jobs as streaming

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (plans, quality, analytics, models, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
# Jobs that inspect the `dump_files` and `dump_lines` tables without ingesting them.
DUMP_JOBS = {name for name in JOBS if "dump" in name} | {
    "detect_new_files",
    "file_fingerprints",
    "ingest_stats",
    "manifest_audit",
}

_PACKAGE = Path(__file__).parent
_SHARED_VIEWS = _PACKAGE / "operators" / "sql"


def load_reference_queries() -> dict[str, str]:
    """Map job names to DuckDB reference queries that return the same rows from the input tables."""
    sql_files = (
        file for file in sorted(_PACKAGE.glob("*/sql/*.sql")) if file.stem in JOBS
    )
    return {file.stem: with_shared_views(file.read_text()) for file in sql_files}


def with_shared_views(query: str) -> str:
    """Make a query self-contained by inlining the `operators/sql` views it references as CTEs."""
    ctes = [
        f"{file.stem} AS MATERIALIZED ({with_shared_views(file.read_text())})"
        for file in sorted(_SHARED_VIEWS.glob("*.sql"))
        if re.search(rf"(FROM|JOIN) {file.stem}\b", query)
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM ({query})" if ctes else query
