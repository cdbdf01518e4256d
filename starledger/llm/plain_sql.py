"""Reference DuckDB queries giving the expected output of selected jobs on the same input tables."""

_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE
worded AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 2, 1) + 1),
        lambda place: array_to_string(words[place:place + 2], ' '))) AS shingle
    FROM worded WHERE len(words) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS size
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT ours.doc_id AS one, theirs.doc_id AS other, count(*) AS shared
    FROM shingles ours JOIN shingles theirs USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other
    FROM common JOIN sizes ours ON ours.doc_id = one JOIN sizes theirs ON theirs.doc_id = other
    WHERE 100 * shared >= 90 * (ours.size + theirs.size - shared)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.one = reached.other)
SELECT doc_id, size AS n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

_WORDS_SQL = rf"coalesce(regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'), [])"

BENCHMARK_CONTAMINATION = f"""
WITH
worded AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS words FROM benchmark),
windows AS (
    SELECT item_id, unnest(list_transform(
        range(1, greatest(len(words) - 9, 1) + 1), lambda place: words[place:place + 9])) AS passage
    FROM items WHERE len(words) > 0),
passages AS (
    SELECT doc_id, unnest(range(1, len(words) + 1)) AS start, unnest(list_transform(
        range(1, len(words) + 1), lambda place: words[place:place + size - 1])) AS passage
    FROM worded, (SELECT DISTINCT len(passage) AS size FROM windows)),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + len(passage))) AS place
    FROM passages JOIN windows USING (passage)),
totals AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM documents LEFT JOIN hits USING (doc_id) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, n_hit, n_items, sha256(coalesce(listed, '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM worded JOIN totals USING (doc_id)
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS largest
    FROM pages),
judged AS (SELECT *, strlen(payload) >= 1000 AND page_id < largest AS revisits FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN revisits THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN revisits THEN largest END AS refers_to
FROM judged
"""
