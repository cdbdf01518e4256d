"""Archives are valid WARC, and index lookups return exactly the records for a URL or site."""

import base64
import gzip
import hashlib
import io
import re
from datetime import UTC, datetime

import pytest

from starledger.llm import capture_index, jobs, plain_sql, warc
from tests.comparing import assert_same_rows, collect_sorted_rows, settings
from tests.llm.corpus import assert_matches_sql, make_documents_df, generate_text

# The URLs and pages are synthetic.
HOT_URL = "https://example.org/hot"
SHARED, ALMOST = "é" * 500, "x" * 999
PAGES = [
    *(
        (n, f"<p>{generate_text(n, 20)}</p>", f"http://site{n % 7}.example.com/{n}")
        for n in range(40)
    ),
    *((100 + n, SHARED, HOT_URL) for n in range(30)),
    *[(200, SHARED, None), (200, SHARED, None), (None, SHARED, "http://example.net/")],
    *[
        (201, ALMOST, "http://example.net/a"),
        (202, ALMOST, ""),
        (203, None, "not a url\r\nX: ü"),
    ],
    *[
        (204, "WARC/1.1\r\n\r\n\r\n", "http://[::1]:80"),
        (205, generate_text("long", 200_000), HOT_URL),
    ],
]


def make_pages_df(spark, rows):
    df = make_documents_df(spark, rows, ", url string")
    return df.withColumnsRenamed({"doc_id": "page_id", "text": "html"})


def build_expected_records(pages):
    for page_id, html, _ in pages:
        is_revisit = html == SHARED and page_id not in (200, None)
        type_and_reference = ("revisit", 200) if is_revisit else ("response", None)
        yield page_id, *type_and_reference, (html or "").encode()


def fetch_record_rows(urls_df, path, match="exact"):
    records_df = warc.fetch_records(urls_df, str(path), match)
    return collect_sorted_rows(
        records_df, "page_id", "record_type", "refers_to", "payload"
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("crawl") / "an archive"
    capture_time = datetime(2025, 1, 2, tzinfo=UTC)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        warc.write_archive(
            make_pages_df(spark, PAGES), str(path), capture_time, lines_per_block=4
        )
    return path


@pytest.mark.parametrize(
    "url, key",
    [
        ("https://www.Example.org/a?y=2&x=1#top", "org,example)/a?x=1&y=2"),
        ("http://someone@blog.example.org:80", "org,example,blog)/"),
        ("https://example.org.:8443/a b", "org,example:8443)/a%20b"),
        ("urn:page:7", "urn:page:7"),
    ],
)
def test_surt_key_canonicalizes_url(url, key):
    assert capture_index.surt_key(url) == key


def test_all_pages_round_trip(spark, archive):
    urls_df = make_pages_df(spark, PAGES).select(warc.page_url())
    assert_same_rows(fetch_record_rows(urls_df, archive), build_expected_records(PAGES))


def test_lookup_matches_url_variants_across_blocks_and_files(spark, archive):
    query_urls = [
        "HTTP://www.example.org/hot#x",
        HOT_URL,
        "http://example.org/ho",
        "http://a.zz",
        None,
    ]
    urls_df = spark.createDataFrame(
        [(url,) for url in query_urls], "url string"
    ).coalesce(1)
    assert_same_rows(
        fetch_record_rows(urls_df, archive),
        build_expected_records(page for page in PAGES if page[2] == HOT_URL),
    )


@pytest.mark.parametrize(
    "url, matches",
    [
        ("https://www.example.org/docs", ["exact", "prefix", "host", "domain"]),
        ("http://example.org/docs/intro", ["prefix", "host", "domain"]),
        ("http://example.org:8080/docs", ["host", "domain"]),
        ("http://blog.example.org/docs", ["domain"]),
        ("http://example-shop.org/docs", []),
        ("http://example.org.example.net/docs", []),
    ],
)
def test_match_types_are_progressively_broader(url, matches):
    line = f"{capture_index.surt_key(url)} 20250102000000 {{}}"
    for match in ("exact", "prefix", "host", "domain"):
        prefixes = capture_index.line_prefixes("http://example.org/docs", match)
        assert line.startswith(tuple(prefixes)) == (match in matches)


@pytest.mark.parametrize(
    "match, asked, wanted",
    [
        (
            "prefix",
            ["http://site1.example.com/1", "http://site1.example.com/15"],
            r"site1\D+/1",
        ),
        (
            "host",
            ["example.org", "example.com", "http://site2.example.com/x"],
            r"\.org|site2",
        ),
        (
            "domain",
            ["example.com", "site3.example.com", "ample.net", "", None],
            r"\.com/",
        ),
    ],
)
def test_overlapping_ranges_return_no_duplicates(spark, archive, match, asked, wanted):
    urls_df = spark.createDataFrame([(url,) for url in asked], "url string").coalesce(2)
    pages = [page for page in PAGES if re.search(wanted, page[2] or "")]
    assert len(pages) > 1
    assert_same_rows(
        fetch_record_rows(urls_df, archive, match), build_expected_records(pages)
    )


def test_files_are_valid_warc(archive):
    records = []
    for file in (archive / "warc").iterdir():
        stream = io.BytesIO(gzip.decompress(file.read_bytes()))
        while version := stream.readline():
            lines = iter(stream.readline, b"\r\n")
            headers = dict(line.decode().rstrip().split(": ", 1) for line in lines)
            records.append((headers, stream.read(int(headers["Content-Length"]))))
            assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
            assert headers["WARC-Date"] == "2025-01-02T00:00:00Z"
    blocks = {headers["WARC-Record-ID"]: block for headers, block in records}
    page_headers = [
        headers for headers, _ in records if headers["WARC-Type"] != "warcinfo"
    ]
    assert len(page_headers) == len(PAGES)
    for headers in page_headers:
        block = blocks[headers.get("WARC-Refers-To", headers["WARC-Record-ID"])]
        digest = hashlib.sha1(block.partition(b"\r\n\r\n")[2]).digest()
        assert (
            headers["WARC-Payload-Digest"]
            == f"sha1:{base64.b32encode(digest).decode()}"
        )


def test_cdx_index_is_sorted_and_block_index_is_sparse(archive):
    files = sorted((archive / "index").glob("*.cdx.gz"))
    lines = [
        line
        for file in files
        for line in gzip.decompress(file.read_bytes()).splitlines()
    ]
    num_entries = sum(
        len(file.read_text().splitlines()) for file in (archive / "index").glob("*.idx")
    )
    assert len(files) > 1 and lines == sorted(lines) and len(lines) == len(PAGES)
    assert num_entries <= len(PAGES) / 4 + len(files)


def test_empty_archive_returns_no_records(spark, tmp_path):
    warc.write_archive(make_pages_df(spark, []), str(tmp_path / "archive"))
    assert (
        fetch_record_rows(make_pages_df(spark, PAGES[:2]), tmp_path / "archive") == []
    )


def test_sample_pages_match_reference_query(spark, sample_tables):
    pages_df = jobs.archived_pages(spark, sample_tables)
    assert_matches_sql(pages_df, plain_sql.ARCHIVED_PAGES, sample_tables, "pages")
