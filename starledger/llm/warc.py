"""Write web pages to WARC 1.1 files with a capture index, and fetch pages by URL.

An archive directory contains `warc/*.warc.gz`, where each record is a separate gzip member, and
`index/` (see `capture_index`). The index is committed last and only the files it references are
part of the archive, so failed or duplicate task attempts are harmless.
"""

import base64
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    length,
    lit,
    nullif,
    sha1,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starledger import __version__
from starledger.llm import capture_index
from starledger.llm.tasks import SLICE_BYTES, resolve_new_output_path, materialize_stage
from starledger.operators.ranking import top_per_group
from starledger.operators.skew import lookup_join, repartition_for_parallelism
from starledger.sources.filesystem import FileSystem
from starledger.sources.scratch import scratch_scope
from starledger.sources.workers import create_file, open_file, ship_package

# Smaller payloads are not deduplicated, since a revisit record would save almost no space.
MIN_REVISIT_BYTES = 1000
# Requested records that start in the same byte range of this size are read together.
BYTES_PER_READ = 2**20

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_url": pa.string(),
        "payload": pa.binary(),
    }
)


def page_url() -> Column:
    """Return the `url` to archive a page under, using `urn:page:<page_id>` if null or empty."""
    fallback_url = concat_ws(":", lit("urn:page"), col("page_id").cast("string"))
    return coalesce(nullif("url", lit("")), fallback_url).alias("url")


def write_archive(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    lines_per_block: int = capture_index.LINES_PER_BLOCK,
) -> None:
    """Write and index one record per (page_id, url, html) row in the new directory `path`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    id becomes a response record and the others become revisit records. Rows that share that id or
    have a null id are also written as responses. Null html is treated as empty; for missing URLs,
    see `page_url`. Other columns are ignored, and empty input produces an archive with no records.
    """
    spark = pages.sparkSession
    path = resolve_new_output_path(spark, path)
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    ship_package(spark)
    payload = coalesce("html", lit("")).cast("binary")
    hashed_pages = pages.select(
        "page_id",
        page_url(),
        payload.alias("payload"),
        unhex(sha1(payload)).alias("sha1"),
    )
    with scratch_scope(spark):
        # Materialize digests first to find duplicates without sorting or shuffling payloads.
        digests = materialize_stage(
            hashed_pages.where(length("payload") >= min_revisit_bytes).drop("payload")
        )
        originals = digests.groupBy("sha1").agg(
            F.max(struct("page_id", "url")).alias("original"), count("*").alias("pages")
        )
        duplicates = materialize_stage(originals.where("pages > 1").drop("pages"))
        original = when(col("original.page_id") != col("page_id"), col("original"))
        records = lookup_join(hashed_pages, duplicates, ["sha1"], "left").withColumn(
            "original", original
        )
        write_partition = partial(
            _write_file, f"{path}/warc", f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"
        )
        captures = materialize_stage(
            records.mapInArrow(write_partition, capture_index.CAPTURE_SCHEMA)
        )
        timestamp = f"{capture_time:%Y%m%d%H%M%S}"
        capture_index.write_index(captures, f"{path}/index", timestamp, lines_per_block)


def fetch_records(
    urls: DataFrame, path: str, match: capture_index.MatchType = "exact"
) -> DataFrame:
    """Fetch (page_id, url, record_type, refers_to, payload) for records matching any `url`.

    URLs match exactly, or by 'prefix', 'host' or 'domain' depending on `match`; see
    `capture_index.line_prefixes`. Each record is returned once, even if several URLs match it.
    Revisit records get the payload of the referenced response through a second lookup. Only the
    relevant index blocks and records are read.
    """
    path = FileSystem(urls.sparkSession, path).qualified(path)
    is_response = col("record_type") == "response"
    captures = materialize_stage(
        capture_index.find_captures(urls, f"{path}/index", match)
    )
    records = _read_records(captures.where(is_response), path)
    if not captures.where(~is_response).isEmpty():
        revisits = materialize_stage(
            _read_records(captures.where(~is_response), path).drop("payload")
        )
        target_urls = revisits.select(col("refers_to_url").alias("url"))
        responses = capture_index.find_captures(target_urls, f"{path}/index").where(
            is_response
        )
        matched = lookup_join(
            responses, revisits.select("digest").distinct(), ["digest"], "left_semi"
        )
        deduplicated = top_per_group(matched, ["digest"], ["filename", "offset"], 1)
        payloads = _read_records(deduplicated, path).select("digest", "payload")
        records = records.unionByName(
            lookup_join(revisits, payloads, ["digest"], "left")
        )
    return records.select("page_id", "url", "record_type", "refers_to", "payload")


def _write_file(
    folder: str, date: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    batches = (batch for batch in batches if batch.num_rows)
    if (first_batch := next(batches, None)) is None:
        return
    filename = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
    with create_file(f"{folder}/{filename}") as output:
        output.write(_build_warcinfo_record(filename, date))
        for batch in chain([first_batch], batches):
            captures = []
            for page in batch.to_pylist():
                fields, block = _build_page_record(page, folder, date)
                compressed = _compress_record(fields, block)
                captures.append(
                    {
                        "url": fields["WARC-Target-URI"],
                        "record_type": fields["WARC-Type"],
                        "digest": fields["WARC-Payload-Digest"],
                        "filename": filename,
                        "offset": output.tell(),
                        "length": len(compressed),
                    }
                )
                output.write(compressed)
            yield pa.RecordBatch.from_pylist(captures)


def _build_warcinfo_record(filename: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(filename),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    metadata = f"software: starledger/{__version__}\r\nformat: WARC File Format 1.1\r\n"
    return _compress_record(fields, metadata.encode())


def _build_page_record(
    page: Mapping[str, Any], folder: str, date: str
) -> tuple[dict[str, Any], bytes]:
    """Build a page's header fields and content block. Page ids are stored in extension fields."""
    digest = f"sha1:{base64.b32encode(page['sha1']).decode()}"
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(folder, page["page_id"], page["url"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": capture_index.as_uri(page["url"]),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page["page_id"],
    }
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(page['payload'])}\r\n\r\n"
    ).encode()
    if not (original := page["original"]):
        return fields, http_header + page["payload"]
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            folder, original["page_id"], original["url"], digest
        ),
        "WARC-Refers-To-Target-URI": capture_index.as_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return fields | revisit_fields, http_header


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _compress_record(fields: Mapping[str, Any], block: bytes) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(header + _BLANK_LINE + block + _BLANK_LINE, wbits=_GZIP_WBITS)


def _read_records(captures: DataFrame, path: str) -> DataFrame:
    ranges = captures.select(
        "filename",
        "offset",
        "length",
        expr(f"offset DIV {BYTES_PER_READ}").alias("stretch"),
    )
    sorted_ranges = repartition_for_parallelism(
        ranges, "filename", "stretch"
    ).sortWithinPartitions("filename", "offset")
    return sorted_ranges.mapInArrow(
        partial(_read_ranges, f"{path}/warc"), from_arrow_schema(_RECORD_SCHEMA)
    )


def _read_ranges(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    ranges = chain.from_iterable(batch.to_pylist() for batch in batches)
    records, buffered_bytes = [], 0
    for filename, file_ranges in groupby(ranges, itemgetter("filename")):
        with open_file(f"{folder}/{filename}") as file:
            for byte_range in file_ranges:
                record = zlib.decompress(
                    file.read_at(byte_range["length"], byte_range["offset"]),
                    _GZIP_WBITS,
                )
                records.append(_parse_record(record))
                buffered_bytes += len(record)
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _parse_record(record: bytes) -> dict[str, Any]:
    header, _, body = record.partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    page_id, refers_to = (fields.get(name) for name in ("Page-ID", "Refers-To-Page-ID"))
    return {
        "page_id": page_id and int(page_id),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "digest": fields["WARC-Payload-Digest"],
        "refers_to": refers_to and int(refers_to),
        "refers_to_url": fields.get("WARC-Refers-To-Target-URI"),
        "payload": body[: int(fields["Content-Length"])].partition(_BLANK_LINE)[2],
    }
