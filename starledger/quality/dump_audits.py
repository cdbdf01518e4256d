"""Data quality checks for dump files that can run before ingestion.

`files` is a listing of dumps, and `lines` holds their (file_path, line_no, line) rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    reverse,
    struct,
    transform,
    when,
)

from starledger.functions.digests import multiset_fingerprint
from starledger.functions.measures import or_zero, sums
from starledger.functions.strict_json import field_types, is_single_object
from starledger.operators.cleaning import filter_valid, clean_lines
from starledger.operators.keys import distinct_keys
from starledger.operators.parsing import RECORD_FIELDS
from starledger.operators.skew import lookup_join
from starledger.schemas import KEY
from starledger.sources.scratch import materialize

EMPTY_FINGERPRINT = "empty"


def compute_fingerprints(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute a content fingerprint for each file and identify duplicate files.

    The fingerprint depends only on the lines and how often each occurs, so it detects copies that
    were renamed, recompressed or reordered.
    """
    file_stats = lines.groupBy("file_path").agg(
        count("*").alias("line_count"),
        multiset_fingerprint("line").alias("fingerprint"),
    )
    all_files = files.select("file_path").join(file_stats, "file_path", "left")
    fingerprints = materialize(
        all_files.fillna({"line_count": 0, "fingerprint": EMPTY_FINGERPRINT})
    )
    copies = fingerprints.groupBy("fingerprint").agg(
        F.min("file_path").alias("first_copy"), count("*").alias("copies")
    )
    joined = lookup_join(fingerprints, copies, ["fingerprint"])
    return joined.select(*fingerprints.columns, "first_copy", "copies")


def syntax_check(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Count each file's malformed lines and the lines readable before the first error.

    A line is malformed unless it is exactly one strictly valid JSON object.
    """
    line_no = col("line_no")
    first_error = col("first_malformed_line")
    checked_lines = materialize(
        lines.select(
            "file_path", line_no, (~is_single_object(col("line"))).alias("malformed")
        )
    )
    error_positions = (
        checked_lines.filter("malformed")
        .groupBy("file_path")
        .agg(F.min(line_no).alias("first_malformed_line"))
    )
    counts = (
        lookup_join(checked_lines, error_positions, ["file_path"], "left")
        .groupBy("file_path")
        .agg(
            count("*").alias("line_count"),
            count_if("malformed").alias("malformed_lines"),
            F.min(first_error).alias("first_malformed_line"),
            count_if(first_error.isNull() | (line_no < first_error)).alias(
                "readable_lines"
            ),
        )
    )
    return (
        files.select("file_path")
        .join(counts, "file_path", "left")
        .fillna(0, ["line_count", "malformed_lines", "readable_lines"])
        .withColumn("passed", first_error.isNull())
    )


def field_profile(lines: DataFrame) -> DataFrame:
    """Count lines and files by top-level field and JSON type, using 'absent' for missing fields.

    Lines are pre-aggregated by schema, so only the few distinct schemas in each file need to be
    exploded.
    """
    line, schema = col("line"), col("layout")
    json_lines = lines.filter(is_single_object(line))
    schema_counts = json_lines.groupBy(
        "file_path", field_types(line).alias("layout")
    ).count()

    reversed_fields = reverse(schema)
    last_occurrences = F.filter(
        reversed_fields,
        lambda entry, i: array_position(reversed_fields["field"], entry["field"])
        == i + 1,
    )
    absent = transform(
        array_except(lit(list(RECORD_FIELDS)), schema["field"]),
        lambda field: struct(field.alias("field"), lit("absent").alias("json_type")),
    )
    fields = schema_counts.select(
        "file_path", "count", inline(concat(last_occurrences, absent))
    )
    return fields.groupBy("field", "json_type").agg(
        F.sum("count").alias("line_count"),
        count_distinct("file_path").alias("file_count"),
    )


def key_overlap(lines: DataFrame) -> DataFrame:
    """Count distinct, shared and first-seen (in path order) keys for each file with valid lines."""
    valid = filter_valid(clean_lines(lines))
    file_keys = materialize(
        valid.groupBy(*KEY, "file_path").agg(count("*").alias("valid_lines"))
    )
    per_file = file_keys.groupBy("file_path").agg(
        *sums("valid_lines"), count("*").alias("distinct_keys")
    )
    # An unshared key appears only in its first file, so no pairwise file comparison is needed.
    per_key = file_keys.groupBy(KEY).agg(
        F.min("file_path").alias("file_path"), count("*").alias("files")
    )
    first_seen_counts = per_key.groupBy("file_path").agg(
        count("*").alias("first_keys"), count_if(col("files") == 1).alias("own_keys")
    )
    return per_file.join(first_seen_counts, "file_path", "left").select(
        *per_file.columns,
        (col("distinct_keys") - or_zero("own_keys")).alias("shared_keys"),
        or_zero("first_keys").alias("first_keys"),
    )


def reconcile(lines: DataFrame, log: DataFrame) -> DataFrame:
    """Count valid lines per file that are new, newer, equal or older in time than the log."""
    valid = filter_valid(clean_lines(lines))
    incoming = materialize(valid.groupBy(*KEY, "file_path", "timestamp").count())
    # Compare as structs so that a null timestamp equals null and sorts before any other value.
    latest = log.groupBy(KEY).agg(
        struct(F.max("timestamp").alias("timestamp")).alias("stored")
    )
    stored = latest.join(distinct_keys(incoming), KEY, "left_semi")
    incoming_ts = struct("timestamp")
    stored_ts = col("stored")
    conditions = {
        "new_lines": stored_ts.isNull(),
        "newer_lines": incoming_ts > stored_ts,
        "same_lines": incoming_ts == stored_ts,
        "older_lines": incoming_ts < stored_ts,
    }
    agg_exprs = (
        F.sum(when(condition, col("count")).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    )
    return (
        lookup_join(incoming, stored, KEY, "left").groupBy("file_path").agg(*agg_exprs)
    )
