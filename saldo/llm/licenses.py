"""Detect licences by the digest of their normalised text.

Normalisation loosely follows the SPDX matching guidelines: it ignores case, whitespace, punctuation,
list numbers, copyright lines and spelling variants. The result is hashed and joined to the digests of
known licence texts. Each paragraph and line is looked up as well as the full text, since notices are
usually embedded in other content. Matching is exact: a text with one changed word does not match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.llm.corpus import text_or_empty
from saldo.llm.known_licenses import build_license_variants
from saldo.operators.lookup import lookup_join
from saldo.operators.rows import create_local_df
from saldo.sources.scratch import Scratch

# Maps spelling variants to their canonical form. Both are stems with spaces removed.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "cancelled": "canceled",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labell": "label",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}

# Match a copyright notice (with a symbol or year) or a list number at line start, after any comment markers.
_COPYRIGHT_PATTERN = r"(?:copyright\W{0,3}(?:\(c\)|©|\d{4}|year|yyyy)|©|\(c\) *\d{4}).*(?:\n\W*all rights reserved)?"
_LIST_NUMBER_PATTERN = r"(?:\d{1,2}[.)]|[a-z]\))(?= )"
_IGNORED_PATTERN = (
    rf"(?m)^[^\p{{L}}\p{{N}}\n]{{0,40}}(?:{_COPYRIGHT_PATTERN}|{_LIST_NUMBER_PATTERN})"
)


def load_builtin_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue with `license` and `text` columns."""
    return create_local_df(
        spark, build_license_variants(), "license string, text string"
    )


def read_licenses(spark: SparkSession, directory: str) -> DataFrame:
    """Read a catalogue from a directory of `<license>.txt` files, such as the SPDX licence list."""
    license_id = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    return spark.read.text(directory, wholetext=True).select(
        license_id.alias("license"), F.col("value").alias("text")
    )


def scan_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Return each `doc_id` with the `digest` of its normalised text and a possibly empty `matches` array.

    Each match has a `license` and a `scope`, either the full `text` or a `passage`. A text listed
    under several licences in the catalogue matches all of them. Null or empty texts on either side
    never match. Rows with the same id and normalised text are deduplicated, and null ids are treated
    like any other id. Empty input gives empty output. Other columns are ignored. Texts are never shuffled.
    """
    spark = docs.sparkSession
    license_digests, digest_count = Scratch(spark).keep_and_count(
        (catalogue or load_builtin_licenses(spark))
        .select("license", _compute_digest(_normalize_lines()).alias("unit"))
        .filter(F.col("unit") != _compute_digest(F.lit("")))
        .distinct()
    )
    lines = F.col("lines")
    paragraphs = F.when(lines.contains("\n\n"), F.split(lines, "\n\n+")).otherwise(
        F.array()
    )
    segment_digests = (
        docs.select("doc_id", _normalize_lines().alias("lines"))
        .select("doc_id", _compute_digest(lines).alias("digest"), lines)
        .select(
            "doc_id",
            "digest",
            F.explode(F.concat(F.array(F.lit(None)), paragraphs, F.split(lines, "\n"))),
        )
        .select(
            "doc_id",
            "digest",
            F.coalesce(_compute_digest(F.col("col")), "digest").alias("unit"),
        )
    )
    scope = F.when(F.col("unit") == F.col("digest"), "text").otherwise("passage")
    is_matched = F.col("license").isNotNull()
    return (
        lookup_join(
            segment_digests, license_digests, "unit", dimension_rows=digest_count
        )
        .filter(is_matched | (scope == "text"))
        .groupBy("doc_id", "digest")
        .agg(
            F.collect_set(
                F.when(is_matched, F.struct("license", scope.alias("scope")))
            ).alias("matches")
        )
        .withColumn("matches", F.sort_array(F.filter("matches", _has_widest_scope)))
    )


def _has_widest_scope(match: Column) -> Column:
    """Return false for a passage match whose licence also matches the full text."""
    return (match["scope"] == "text") | ~F.array_contains(
        "matches", match.withField("scope", F.lit("text"))
    )


def _normalize_lines() -> Column:
    """Lowercase the text, strip copyright lines and list numbers, and keep only letters, digits and newlines."""
    text = F.replace(
        F.replace(F.lower(text_or_empty()), F.lit("\r")), F.lit("&"), F.lit("and")
    )
    text = F.replace(F.regexp_replace(text, _IGNORED_PATTERN, ""), F.lit(" "))
    return F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", "")


def _compute_digest(lines: Column) -> Column:
    text = F.replace(lines, F.lit("\n"))
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    return F.sha2(text, 256)
