"""Erase all stored data for a set of reviewers."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, get_json_object, lit, regexp_extract

from starledger.operators.skew import lookup_join
from starledger.sources.scratch import materialize
from starledger.sources.store import ReviewStore

logger = logging.getLogger(__name__)


def erase(
    store: ReviewStore, request: DataFrame, target_dir: str | None = None
) -> ReviewStore:
    """Copy the store to a new location, excluding all rows for the `user_id`s in `request`.

    A store retains superseded files, and this library never deletes input data. The remaining
    rows of every table, including quarantine tables, are therefore written to a new folder that
    has never contained an erased row. The owner is responsible for deleting the old folder. The
    write is atomic, so an interrupted erasure can be rerun. Null and empty user IDs are ignored.
    """
    target_store = ReviewStore(store.spark, target_dir)
    version = store.latest()
    if target_store.latest().number:
        raise FileExistsError(
            f"{target_store.path} holds tables already, whose files would remain"
        )
    users = materialize(
        request.filter(col("user_id") != "").select("user_id").distinct()
    )
    with target_store.change() as change:
        for table in version.schemas:
            df = store.read(table, version)
            change.create(table, df.schema)
            if version.folders[table]:
                retained = change.append(table, _exclude_users(df, users))
                logger.info("%s: removed %d rows", table, df.count() - retained.count())
    return target_store


def _exclude_users(df: DataFrame, users: DataFrame) -> DataFrame:
    if "line" in df.columns:
        # A quarantined line may be truncated, so extract the user ID without parsing the full line.
        json_field = regexp_extract("line", r'"user_id"\s*:\s*"(?:[^"\\]++|\\.)*+"', 0)
        user_id = get_json_object(concat(lit("{"), json_field, lit("}")), "$.user_id")
        retained = lookup_join(
            df.withColumn("user_id", user_id), users, ["user_id"], "left_anti"
        )
        return retained.drop("user_id")
    return (
        lookup_join(df, users, ["user_id"], "left_anti")
        if "user_id" in df.columns
        else df
    )
