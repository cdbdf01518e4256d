"""Two-level, ZipNum-style index from URLs to WARC records.

Captures are stored as CDXJ lines sorted by SURT key (the URL with its host reversed), so a site's
pages are contiguous. Lines are compressed in blocks. Each index file has a sparse block index with
one entry per block, and a small manifest lists each file's key range. A lookup binary-searches the
manifest and a block index, then reads only the blocks that may contain its key. Path prefixes,
hosts and domains map to key ranges, so they use the same lookup as a single URL.
"""

import gzip
import re
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import batched, chain
from operator import attrgetter
from typing import Literal, NamedTuple, get_args
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    concat_ws,
    explode,
    from_json,
    inline,
    lit,
    struct,
    to_json,
)
from pyspark.sql.types import StringType

from starledger.operators.skew import repartition_for_parallelism
from starledger.sources.filesystem import literal_path
from starledger.sources.scratch import materialize
from starledger.sources.workers import create_file, open_file, ship_package

CAPTURE_SCHEMA = "url string, record_type string, digest string, filename string, offset bigint, length bigint"
LINES_PER_BLOCK = 1000

MatchType = Literal["exact", "prefix", "host", "domain"]

# Sorts after every character that can appear in a key.
_PREFIX_END_SENTINEL = "\x7f"
# Caps the reads a task plans at once, regardless of how many blocks a large site spans.
_READS_PER_BATCH = 10_000
_DEFAULT_PORTS = {"http": "80", "https": "443"}
_URL_PATTERN = re.compile(
    r"(?P<scheme>https?)://(?:[^/?#]*@)?(?:www\d*\.)?(?P<host>[^/?#]*?)\.?(?::(?P<port>\d*))?"
    r"(?P<path>/[^?#]*)?(?:\?(?P<query>[^#]*))?(?:#.*)?"
)


class _KeyRange(NamedTuple):
    """Key range and location of an index file or one of its blocks."""

    first_key: str
    last_key: str
    file: str
    offset: int = 0
    length: int = 0


def as_uri(url: str) -> str:
    """Percent-encode whitespace, control characters and non-ASCII characters in a URL."""
    return quote(url, safe="!#$%&'()*+,/:;=?@[]")


def surt_key(url: str) -> str:
    """The sort key of a URL: `https://www.Example.org/a?y=2&x=1` has `org,example)/a?x=1&y=2`.

    Case, scheme, user, default port and fragment are dropped. What is no web address is only put
    into lower case.
    """
    uri = as_uri(url).lower()
    if not (url_match := _URL_PATTERN.fullmatch(uri)):
        return uri
    scheme, host, port, path, query = url_match.groups()
    port = f":{port}" if port and port != _DEFAULT_PORTS[scheme] else ""
    query = f"?{'&'.join(sorted(query.split('&')))}" if query else ""
    return f"{','.join(reversed(host.split('.')))}{port}){path or '/'}{query}"


def line_prefixes(url: str, match: MatchType = "exact") -> list[str]:
    """Return the index line prefixes that match a URL.

    'exact' matches the URL's key, 'prefix' matches all keys starting with it, 'host' matches all
    pages of its host on any port, and 'domain' also includes subdomains. 'host' and 'domain' also
    accept a bare hostname.
    """
    if match == "exact":
        return [f"{surt_key(url)} "]
    if match == "prefix":
        return [surt_key(url)]
    authority = surt_key(url if "://" in url else f"http://{url}").partition(")")[0]
    host = re.sub(r":\d+$", "", authority)
    return [host + separator for separator in ("):" if match == "host" else "):,")]


def write_index(
    captures: DataFrame,
    folder: str,
    timestamp: str,
    lines_per_block: int = LINES_PER_BLOCK,
) -> None:
    """Write an index of materialized `CAPTURE_SCHEMA` rows that share one timestamp.

    `folder` must be a new, fully qualified path. Range partitioning uses the whole line, so the
    captures of one URL may span blocks and files.
    """
    ship_package(captures.sparkSession)
    capture_json = to_json(struct(*captures.columns))
    line = concat_ws(" ", _surt_keys("url"), lit(timestamp), capture_json).alias("line")
    lines = materialize(captures.select(line)).orderBy("line")
    write_partition = partial(_write_index_file, folder, lines_per_block)
    manifest = lines.mapInArrow(
        write_partition, "first_key string, last_key string, file string"
    )
    manifest.write.parquet(f"{folder}/files")


def find_captures(
    urls: DataFrame, folder: str, match: MatchType = "exact"
) -> DataFrame:
    """Return one `CAPTURE_SCHEMA` row for each capture that matches any `url`.

    See `line_prefixes` for the match types. Null and empty URLs match nothing.
    """
    if match not in get_args(MatchType):
        raise ValueError(f"the match must be one of {', '.join(get_args(MatchType))}")
    spark = urls.sparkSession
    ship_package(spark)

    @arrow_udf("array<string>")
    def line_prefixes_udf(url_batch: pa.Array) -> pa.Array:
        prefix_lists = [
            line_prefixes(url, match) if url else [] for url in url_batch.to_pylist()
        ]
        return pa.array(prefix_lists, pa.list_(pa.string()))

    # The manifest is small enough to collect: one index file per partition written.
    manifest_rows = spark.read.parquet(literal_path(f"{folder}/files")).collect()
    files = sorted(_KeyRange(*row) for row in manifest_rows)
    prefixes = urls.select(explode(line_prefixes_udf("url")).alias("prefix")).distinct()
    # Sorting by key lets each task load only a few block indexes, sequentially.
    sorted_prefixes = materialize(prefixes).orderBy("prefix")
    reads = sorted_prefixes.mapInArrow(
        partial(_find_blocks, folder, files),
        "file string, offset bigint, length bigint, prefixes array<string>",
    )
    matches = repartition_for_parallelism(reads, "file", "offset").mapInArrow(
        partial(_read_blocks, folder), "json string"
    )
    # Distinct exact keys never match the same line, but ranges can nest and need deduplication.
    deduplicated = matches if match == "exact" else matches.distinct()
    return deduplicated.select(inline(array(from_json("json", CAPTURE_SCHEMA))))


@arrow_udf(StringType())
def _surt_keys(urls: pa.Array) -> pa.Array:
    return pa.array([url and surt_key(url) for url in urls.to_pylist()], pa.string())


def _extract_key(line: str) -> str:
    return line.partition(" ")[0]


def _write_index_file(
    folder: str, lines_per_block: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lines = chain.from_iterable(batch["line"].to_pylist() for batch in batches)
    blocks = batched(lines, lines_per_block)
    if (first_block := next(blocks, None)) is None:
        return
    name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
    block_index = []
    with create_file(f"{folder}/{name}.cdx.gz") as output:
        for block in chain([first_block], blocks):
            compressed = gzip.compress(
                "".join(f"{line}\n" for line in block).encode(), 6, mtime=0
            )
            block_index.append(
                (
                    _extract_key(block[0]),
                    _extract_key(block[-1]),
                    output.tell(),
                    len(compressed),
                )
            )
            output.write(compressed)
    with create_file(f"{folder}/{name}.idx") as output:
        output.write(
            "".join("\t".join(map(str, entry)) + "\n" for entry in block_index).encode()
        )
    yield pa.record_batch(
        {
            "first_key": [block_index[0][0]],
            "last_key": [block_index[-1][1]],
            "file": [name],
        }
    )


def _find_blocks(
    folder: str, files: Sequence[_KeyRange], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    @lru_cache(maxsize=2)
    def load_block_index(name: str) -> list[_KeyRange]:
        with open_file(f"{folder}/{name}.idx") as file:
            entries = [line.split("\t") for line in file.read().decode().splitlines()]
        return [
            _KeyRange(first, last, name, int(offset), int(length))
            for first, last, offset, length in entries
        ]

    reads = (
        (block, prefix)
        for batch in batches
        for prefix in batch["prefix"].to_pylist()
        for index_file in _find_ranges_for_prefix(files, prefix)
        for block in _find_ranges_for_prefix(load_block_index(index_file.file), prefix)
    )
    for read_batch in batched(reads, _READS_PER_BATCH):
        prefixes_by_block = defaultdict(list)
        for block, prefix in read_batch:
            prefixes_by_block[block.file, block.offset, block.length].append(prefix)
        columns = [
            *map(list, zip(*prefixes_by_block)),
            list(prefixes_by_block.values()),
        ]
        yield pa.record_batch(columns, names=["file", "offset", "length", "prefixes"])


def _find_ranges_for_prefix(
    ranges: Sequence[_KeyRange], prefix: str
) -> Sequence[_KeyRange]:
    """Binary-search sorted key ranges for those that may contain a line starting with `prefix`."""
    start = bisect_left(ranges, _extract_key(prefix), key=attrgetter("last_key"))
    return ranges[
        start : bisect_left(
            ranges, prefix + _PREFIX_END_SENTINEL, key=attrgetter("first_key")
        )
    ]


def _find_lines_with_prefix(lines: Sequence[str], prefix: str) -> Sequence[str]:
    return lines[
        bisect_left(lines, prefix) : bisect_left(lines, prefix + _PREFIX_END_SENTINEL)
    ]


def _read_blocks(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in zip(*batch.columns):
            name, offset, length, prefixes = (value.as_py() for value in row)
            with open_file(f"{folder}/{name}.cdx.gz") as file:
                lines = (
                    gzip.decompress(file.read_at(length, offset)).decode().splitlines()
                )
            matching_lines = (
                line
                for prefix in prefixes
                for line in _find_lines_with_prefix(lines, prefix)
            )
            json_records = [line.split(" ", 2)[2] for line in matching_lines]
            yield pa.record_batch({"json": pa.array(json_records, pa.string())})
