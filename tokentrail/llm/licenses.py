"""Detect licences by matching digests of canonicalized text, using only Spark SQL functions.

Canonicalization removes insignificant differences between copies of a licence: case, punctuation,
line breaks, comment markers, list numbers, the copyright line, and spelling variants. A single
hash join on the digests then finds the copies. Any other change in wording prevents a match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    transform,
    when,
)

from tokentrail.functions.columns import evaluate_once
from tokentrail.llm.license_catalog import RIGHTS_RESERVED
from tokentrail.sources.scratch import materialize

# Broadcast catalogs with up to this many digests; larger ones use a shuffle join.
MAX_BROADCAST_DIGESTS = 200_000

# Equivalent spellings in licence text, mostly from the SPDX matching guidelines. These are
# stems, replaced after spaces and hyphens have been removed.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authorisation": "authorization",
    "authorised": "authorized",
    "behaviour": "behavior",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "licencing": "licensing",
    "organisation": "organization",
    "programme": "program",
    "recognise": "recognize",
    "whilst": "while",
    "wilful": "willful",
}

# Require a copyright symbol or a year, to distinguish a copyright notice from a sentence that
# wraps just before the word "copyright".
_COPYRIGHT_LINE = (
    r"(?:copyright[\s:]*+(?:©|\(c\)|\d{4}|[<\[{](?:year|yyyy))|(?:©|c\))\s*+\d{4}).*+"
)
_LIST_NUMBER = r"(?:\d{1,2}|[a-z])[.)](?=\s++\S)"
_LINE_START = rf"(?s)^[^\p{{L}}\p{{N}}©]*+(?:{_COPYRIGHT_LINE}|{_LIST_NUMBER})"
_NOT_IN_WORDS = r"[^\p{L}\p{N}]++"


def scan_licenses(documents: DataFrame, catalog: DataFrame) -> DataFrame:
    """Match each document's full ``text``, and each of its lines, against a licence catalog.

    Returns ``doc_id``, ``digest`` (hex SHA-256 of the canonical text), ``license_id`` (the
    licence matching the full text, or null), ``notices`` (the sorted licences matching individual
    lines) and ``n_rows``. Rows with the same id (including null) and the same canonical text are
    deduplicated, and ``n_rows`` counts them. Null or empty text matches nothing, and other
    columns are ignored.

    The catalog has ``license_id`` and ``text`` columns. If several entries have the same
    canonical text, the first id in sort order is reported.
    """
    entries = _canonicalize(catalog.dropna(subset="license_id"), "license_id")
    # An entry that is only "All rights reserved" has an empty ``whole``, but can still match a line.
    canonical_text = coalesce(nullif("whole", lit("")), array_join("lines", ""))
    by_digest = entries.where(canonical_text != "").groupBy(
        _digest(canonical_text).alias("wanted")
    )
    catalog_digests = materialize(by_digest.agg(F.min("id").alias("match")))
    if catalog_digests.count() <= MAX_BROADCAST_DIGESTS:
        catalog_digests = broadcast(catalog_digests)

    canonical_docs = _canonicalize(documents, "doc_id").select(
        "id", "lines", evaluate_once(_digest(col("whole"))).alias("digest")
    )
    join_keys = concat(array("digest"), transform(array_remove("lines", ""), _digest))
    lookups = canonical_docs.select(
        "id", "digest", posexplode(join_keys).alias("place", "wanted")
    )
    is_full_text = col("place") == 0
    matches = lookups.join(catalog_digests, "wanted", "left").where(
        is_full_text | col("match").isNotNull()
    )
    return matches.groupBy(col("id").alias("doc_id"), "digest").agg(
        F.min(when(is_full_text, col("match"))).alias("license_id"),
        sort_array(collect_set(when(~is_full_text, col("match")))).alias("notices"),
        count_if(is_full_text).alias("n_rows"),
    )


def _canonicalize(df: DataFrame, id_column: str) -> DataFrame:
    """Return each row's ``id``, canonical full text (``whole``) and canonical ``lines``.

    "All rights reserved" is part of the copyright notice, so it is excluded from ``whole``.
    Spellings are normalized after the lines are joined, as a variant may span a line break.
    """
    lines = split(lower(coalesce("text", lit(""))), "\n")
    normalized_df = df.select(
        col(id_column).alias("id"),
        evaluate_once(transform(lines, _normalize_line)).alias("bare"),
    )
    body = array_join(
        array_remove("bare", _normalize_line(lit(RIGHTS_RESERVED.lower()))), ""
    )
    # Concatenate the full text and its lines so the replacements run on a single string.
    normalized_text = _normalize_spelling(concat_ws("\n", body, "bare"))
    return normalized_df.select(
        "id", evaluate_once(split(normalized_text, "\n")).alias("forms")
    ).select(
        "id",
        col("forms")[0].alias("whole"),
        F.slice("forms", 2, size("forms")).alias("lines"),
    )


def _normalize_line(line: Column) -> Column:
    """Strip copyright notices, list numbers and non-alphanumeric characters from a lowercase line."""
    line = replace(regexp_replace(line, _LINE_START, ""), lit("&"), lit("and"))
    return regexp_replace(line, _NOT_IN_WORDS, "")


def _normalize_spelling(text: Column) -> Column:
    for variant, spelling in EQUIVALENT_SPELLINGS.items():
        text = replace(text, lit(variant), lit(spelling))
    return text


def _digest(canonical: Column) -> Column:
    return sha2(canonical, 256)
