"""Licence detection by canonical digest. Runs entirely in the JVM.

Documents and known licences are normalized to one canonical form, loosely following the SPDX matching guidelines,
and joined on its SHA-256. Any other change of wording prevents a match, so "not licensed under" is never mistaken
for a grant. Whole paragraphs and lines are looked up in addition to the full text, to detect notices embedded in
prose.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    when,
)

from hiremart.functions.columns import ColumnOrName
from hiremart.operators.bounded import fits_broadcast
from hiremart.scratch import materialize

# Parts of a document that can match, from widest to narrowest.
SCOPES = ("text", "paragraph", "line")

# Variant spellings in licences, mapped to their canonical form.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "calibre": "caliber",
    "cancell": "cancel",
    "capitalis": "capitaliz",
    "catalogue": "catalog",
    "categoris": "categoriz",
    "centre": "center",
    "emphasise": "emphasize",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "initialis": "initializ",
    "labell": "label",
    "labour": "labor",
    "licenc": "licens",
    "maximis": "maximiz",
    "merchantibility": "merchantability",
    "modell": "model",
    "offence": "offense",
    "optimis": "optimiz",
    "organis": "organiz",
    "practis": "practic",
    "programme": "program",
    "realis": "realiz",
    "recognis": "recogniz",
    "signall": "signal",
    "utilis": "utiliz",
    "version": "v",
    "whilst": "while",
    "willful": "wilful",
}

# Multi-word variants. They can span a line break, so they are replaced after all whitespace is removed.
EQUIVALENT_PHRASES = {
    "copyrightowner": "copyrightholder",
    "noderivs": "noderivatives",
    "underthetermsof": "under",
}

_LEADING_PUNCTUATION = r"[^\p{L}\p{N}\n(©]*+"
# A wrapped line of licence text can also start with "copyright", so require a symbol, year or placeholder after it.
_COPYRIGHT = rf"(?:copyright[ \t:]*+(?:\(c\)|[©\d<\[{{])|©|\(c\) *+\d).*+(?:(\n){_LEADING_PUNCTUATION}all rights reserved)?"
_LIST_NUMBER = r"\(?(?:\d\d?|[a-z])[.)] (?!\d)"
_IGNORED_LINE_START = rf"(?md)^{_LEADING_PUNCTUATION}(?:{_COPYRIGHT}|{_LIST_NUMBER})"
_PUNCTUATION = r"[^\p{L}\p{N}\n](?:(?<=\d\.)0\b|[^\p{L}\p{N}\n]*+)"


def canonical_digest(text: ColumnOrName) -> Column:
    """Return a text's SHA-256, ignoring case, whitespace, punctuation, list numbers, copyright lines and variant spellings.

    Returns null if the text is empty after normalization.
    """
    return _digest(_normalize_lines(text))


def catalog_digests(catalog_df: DataFrame) -> DataFrame:
    """Return the distinct `license` and `digest` pairs of a catalog whose rows have a `text` or its canonical `digest`."""
    precomputed_digest = col("digest") if "digest" in catalog_df.columns else lit(None)
    return catalog_df.select(
        "license",
        coalesce(canonical_digest("text"), precomputed_digest).alias("digest"),
    ).distinct()


def find_license_matches(
    docs_df: DataFrame, catalog_df: DataFrame, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """Return one row per key and matching `license`, with the `scope` and `digest` of its widest match.

    For `catalog_df`, see `catalog_digests` and `license_catalog.load_builtin_licenses`. The catalog is broadcast if
    its measured size is small enough, in which case only the matches are shuffled.
    """
    lookup_df = materialize(catalog_digests(catalog_df)).dropna()
    normalized = col("bare")
    paragraphs = when(normalized.contains("\n\n"), split(normalized, "\n{2,}"))
    parts_df = (
        docs_df.select(col(key).alias("key"), _normalize_lines(text).alias("bare"))
        .select(
            "key",
            posexplode(
                array(array(normalized), paragraphs, split(normalized, "\n"))
            ).alias("scope", "parts"),
        )
        .select("key", "scope", explode("parts").alias("part"))
    )
    # Wrap the digest in explode() so that the join's null check doesn't compute it a second time.
    digests_df = parts_df.select(
        "key", "scope", explode(array(_digest(col("part")))).alias("digest")
    )
    matches_df = digests_df.join(
        broadcast(lookup_df) if fits_broadcast(lookup_df) else lookup_df, "digest"
    )
    widest_matches_df = matches_df.groupBy("key", "license").agg(
        F.min(struct("scope", "digest")).alias("hit")
    )
    scope = array(*map(lit, SCOPES))[col("hit.scope")]
    return widest_matches_df.select(
        col("key").alias(key), "license", scope.alias("scope"), "hit.digest"
    )


def scan_licenses(
    docs_df: DataFrame, catalog_df: DataFrame, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """Return one row per key with `has_license`, the sorted `licenses`, and the `matches` from `find_license_matches`.

    A full-text match suppresses narrower matches, since the notices inside a licence are only templates.
    Null and empty texts match nothing. Rows with the same key, including null, are reported together. Other columns
    are ignored, and empty input returns no rows.
    """
    matches_df = find_license_matches(docs_df, catalog_df, text, key).toDF(
        "key", "license", "scope", "digest"
    )
    combined_df = matches_df.unionByName(
        docs_df.select(col(key).alias("key")), allowMissingColumns=True
    )
    match_struct = when(
        col("license").isNotNull(), struct("license", "scope", "digest")
    )
    # The collected list is bounded: a key has at most one match per licence in the catalog.
    grouped_df = combined_df.groupBy("key").agg(
        sort_array(collect_list(match_struct)).alias("matches")
    )
    full_text_matches = F.filter("matches", lambda match: match["scope"] == SCOPES[0])
    return grouped_df.withColumn(
        "matches",
        when(size(full_text_matches) > 0, full_text_matches).otherwise(col("matches")),
    ).select(
        col("key").alias(key),
        (size("matches") > 0).alias("has_license"),
        col("matches.license").alias("licenses"),
        "matches",
    )


def _normalize_lines(text: ColumnOrName) -> Column:
    """Normalize a text to the lower-case letters, digits and line breaks used for matching. Version 2.0 becomes 2."""
    stripped = regexp_replace(lower(text), _IGNORED_LINE_START, "$1")
    return regexp_replace(
        _replace_each(stripped, {" & ": " and ", **EQUIVALENT_SPELLINGS}),
        _PUNCTUATION,
        "",
    )


def _replace_each(text: Column, replacements: dict[str, str]) -> Column:
    return reduce(
        lambda acc, pair: replace(acc, *map(lit, pair)), replacements.items(), text
    )


def _digest(normalized: Column) -> Column:
    canonical = _replace_each(normalized, {"\n": "", **EQUIVALENT_PHRASES})
    return when(btrim(normalized, lit("\n")) != "", sha2(canonical, 256))
