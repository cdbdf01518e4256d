"""License detection by matching digests of normalized text.

Normalization roughly follows the SPDX matching guidelines. It ignores case, whitespace,
punctuation, list markers, copyright lines, spelling variants and the holder's name in a disclaimer.
Each full text, paragraph and line is then hashed and joined to the digests of known license texts
and notices. The complete wording must match, so a sentence that only mentions or negates a license
is not reported.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    unhex,
    when,
)

from starledger.operators.skew import broadcast_if_small
from starledger.sources.scratch import materialize

# Maps spelling variants found in license texts to their canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https:": "http:",
    "judgement": "judgment",
    "labelling": "labeling",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Matches the characters before a line's first word, such as indentation and comment markers.
_LINE_PREFIX = r"^[^\p{L}\p{N}\n©(]*+"
# Matches a copyright notice, but not a wrapped sentence that continues with the word "copyright".
# A symbol or year is required except at the very start of the text.
_COPYRIGHT_LINE = (
    r"(?:copyright\h*+(?:\(c\)|[©\d\[<{])|©|\(c\)\h*+\d|\Acopyright\h)[^\n]*+\n?"
    rf"(?:{_LINE_PREFIX}all rights reserved[^\p{{L}}\n]*+$\n?)?"
)
_LIST_MARKER = r"\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)]\h"
# Normalized phrases that surround the copyright holder's name in BSD- and MIT-style licenses.
_HOLDER_DELIMITERS = {
    "neitherthenameof": "maybeused",
    "softwareisprovidedby": "asis",
    "innoeventshall": "beliable",
}
_HOLDER = "|".join(
    f"(?<={left}).{{1,100}}?(?={right})" for left, right in _HOLDER_DELIMITERS.items()
)
_SCOPES = ["text", "paragraph", "line"]


def license_digests(license_texts: DataFrame) -> DataFrame:
    """Materialize a (digest, license) lookup table from (license, text) rows; see `known_licenses`.

    Texts that are null or empty after normalization are dropped. If several licenses share a
    digest, the name that sorts first is kept.
    """
    hashed = license_texts.select(
        "license", _digest(canonical_lines("text")).alias("digest")
    )
    deduplicated = materialize(
        hashed.groupBy("digest").agg(F.min("license").alias("license"))
    )
    return deduplicated.filter(col("digest") != _digest(lit("")))


def scan_licenses(documents: DataFrame, digests: DataFrame) -> DataFrame:
    """Return (doc_id, licenses, scope, digest) for each (doc_id, text) row, including duplicates.

    `licenses` holds the sorted names of the matches, and `scope` the largest unit that matched:
    'text', 'paragraph', 'line' or null. A full-text match reports only that license, ignoring any
    sample notices it quotes. `digest` is the hash of the full normalized text and can be used to
    count unknown licenses. Null text is treated as empty and matches nothing. Other columns are
    ignored, and empty input produces an empty result.
    """
    row_id = monotonically_increasing_id().alias("row")
    texts = documents.select("doc_id", row_id, canonical_lines("text").alias("lines"))
    units_by_scope = array(array("lines"), split("lines", "\n\n"), split("lines", "\n"))
    scopes = texts.select(
        "doc_id", "row", posexplode(units_by_scope).alias("scope", "units")
    )
    units = scopes.select("doc_id", "row", "scope", explode("units").alias("unit"))
    hashed = units.filter("scope = 0 OR unit != ''").withColumn(
        "digest", _digest(col("unit"))
    )

    joined = hashed.drop("unit").join(broadcast_if_small(digests), "digest", "left")
    largest_scope = F.min(when(col("license").isNotNull(), col("scope")))
    full_text_digest = F.max(when(col("scope") == 0, col("digest")))
    full_text_match = collect_set(when(col("scope") == 0, col("license")))
    names = when(largest_scope == 0, full_text_match).otherwise(
        sort_array(collect_set("license"))
    )
    grouped = joined.filter("scope = 0 OR license IS NOT NULL").groupBy("row", "doc_id")
    return grouped.agg(
        names.alias("licenses"),
        get(lit(_SCOPES), largest_scope).alias("scope"),
        lower(F.hex(full_text_digest)).alias("digest"),
    ).drop("row")


def canonical_lines(text_col: str) -> Column:
    """Normalize a text column, keeping only significant letters and digits, and line breaks."""
    lowercased = lower(coalesce(text_col, lit("")))
    content = regexp_replace(
        lowercased, rf"(?md){_LINE_PREFIX}(?:{_COPYRIGHT_LINE}|{_LIST_MARKER})", ""
    )
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        content = replace(content, lit(variant), lit(canonical))
    return regexp_replace(content, r"[^\p{L}\p{N}\n]+", "")


def _digest(lines: Column) -> Column:
    text = replace(lines, lit("\n"))
    # Few texts contain a disclaimer, so a cheap substring check lets the rest skip the regex.
    without_holder = when(
        text.contains("innoeventshall"), regexp_replace(text, _HOLDER, "")
    )
    return unhex(sha2(without_holder.otherwise(text), 256))
