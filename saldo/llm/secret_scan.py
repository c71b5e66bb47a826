"""Incremental secret scanning across all file versions, deduplicated by content hash.

Each text is identified by its SHA-256 hash (`blob`). A cache records which rule versions have
scanned each blob and what they found. A run scans only the (blob, rule version) pairs missing from
the cache, then joins the findings back to every path with that blob. Duplicate and unchanged files
are therefore not rescanned, and adding or changing a rule triggers a rescan with that rule only.

Only built-in Spark expressions are used. The cache stores offsets, never the secrets themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.llm.corpus import evaluate_once, text_or_empty
from saldo.operators.lookup import lookup_join
from saldo.sources import files
from saldo.sources.scratch import Scratch, temporary_scratch

REDACTED = "[REDACTED]"

# A pending blob takes about 190 bytes in a hash table, so it counts as this many rows when sizing a broadcast.
_PENDING_WEIGHT = 4

_ENTRY_SCHEMA = (
    "blob binary, rule_versions array<string>, "
    "findings array<struct<rule_version: string, start: int, end: int>>"
)


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects one kind of secret as the leftmost non-overlapping matches of a Java regex.

    The secret is capture group `group` of `pattern`, and must end where the match ends. Secrets
    shorter than `min_length` are ignored, and texts without `keyword` are skipped. A span covers
    only the secret, or the entire match if `whole_match` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    keyword: str = ""
    whole_match: bool = False

    @property
    def version(self) -> str:
        """A hash of the rule's fields, which changes whenever the rule changes."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{12,}", keyword="AKIA"),
    SecretRule("hex", "[0-9a-f]{32,}"),
)

# The base rules plus the documented formats of other common credentials.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]{0,20}PRIVATE KEY-----",
        keyword="-----BEGIN",
    ),
    SecretRule(
        "url_password",
        r"://[^\s:/@]{1,256}:([^\s/@\[]{3,256})(?=@)",
        group=1,
        keyword="://",
    ),
    SecretRule(
        "bearer", r"Bearer ([A-Za-z0-9._~+/=-]{20,})", group=1, keyword="Bearer "
    ),
    SecretRule(
        "web_token",
        r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}",
        keyword=".eyJ",
    ),
    SecretRule("github", r"\bgh[opsur]_[A-Za-z0-9]{36,}", keyword="_"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}", keyword="xox"),
)

# Reports include the variable name in an assignment's span, whereas redaction must preserve the name.
REPORT_RULES = tuple(replace(rule, whole_match=rule.kind == "assign") for rule in RULES)


class ScanCache:
    """An append-only Parquet cache of scan results.

    Each entry stores rule versions together with their findings, so a run that fails partway leaves
    only valid entries and the next run scans the rest. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: Sequence[SecretRule] = RULES
    ):
        if not rules:
            raise ValueError("a scan needs at least one rule")
        self.spark = spark
        self.folder = folder
        self.rules = tuple(dict.fromkeys(rules))
        files.make_folder(spark, folder)

    @classmethod
    def scratch(
        cls, spark: SparkSession, rules: Sequence[SecretRule] = RULES
    ) -> ScanCache:
        """Create an empty cache in the cluster's shared scratch folder for a one-off scan."""
        return cls(spark, Scratch(spark).new_path(), rules)

    def entries(self) -> DataFrame:
        return self.spark.read.schema(_ENTRY_SCHEMA).parquet(self.folder)

    def scan(self, docs: DataFrame, path: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return each row's `path` columns (e.g. file and commit) with its `blob` and secret `spans`.

        A span has a `start` and an exclusive `end`, both in code points, and a `kind`. Spans are
        sorted by start, then by rule order. Null text is treated as empty and has no spans. Duplicate
        rows and null paths are preserved, empty input gives empty output, and other columns are ignored.
        """
        blob_paths = Scratch(self.spark).keep(
            docs.select(_content_hash(), F.struct(*path).alias("path"))
        )
        self._record(docs, path, blob_paths)
        with_spans = self._with_spans(blob_paths)
        return with_spans.select(
            "path.*", "blob", F.coalesce("spans", F.array()).alias("spans")
        )

    def redact(self, docs: DataFrame, path: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Redact each secret in `text`, merging overlapping spans and preserving all rows and columns.

        If present, `n_chars` is updated to the redacted length. Rows without secrets, including
        those with null text, are unchanged.
        """
        self._record(
            docs, path, docs.select(_content_hash(), F.struct(*path).alias("path"))
        )
        with_spans = self._with_spans(
            docs.select(_content_hash(), F.struct("*").alias("doc"))
        )
        is_clean = F.col("spans").isNull()
        text = F.when(is_clean, F.col("doc.text")).otherwise(
            _redact_spans(F.col("doc.text"), F.col("spans"))
        )
        doc = F.col("doc").withField("text", F.col("text"))
        if "n_chars" in docs.columns:
            doc = doc.withField(
                "n_chars",
                F.when(is_clean, F.col("doc.n_chars")).otherwise(F.length("text")),
            )
        return (
            with_spans.withColumn("text", text).select(doc.alias("doc")).select("doc.*")
        )

    def _record(
        self, docs: DataFrame, path: Sequence[str], blob_paths: DataFrame
    ) -> None:
        """Scan and cache missing (blob, rule) pairs. Read one path per blob to avoid shuffling duplicates."""
        cached = (
            self.entries()
            .groupBy("blob")
            .agg(F.flatten(F.collect_set("rule_versions")).alias("seen"))
        )
        current_versions = F.lit([rule.version for rule in self.rules])
        missing_versions = F.array_except(
            current_versions, F.coalesce("seen", F.array())
        )
        pending = (
            blob_paths.groupBy("blob")
            .agg(F.min(F.xxhash64("path")).alias("holder"))
            .join(cached, "blob", "left")
            .filter(F.size(missing_versions) > 0)
            .select(F.struct("blob", "holder").alias("source"), "seen")
        )
        join_key = F.struct(
            _content_hash(), F.xxhash64(F.struct(*path)).alias("holder")
        )
        texts = docs.select(join_key.alias("source"), text_or_empty().alias("text"))
        with temporary_scratch(self.spark) as scratch:
            pending, pending_count = scratch.keep_and_count(pending)
            if weighted_count := pending_count * _PENDING_WEIGHT:
                scanned = (
                    lookup_join(
                        texts,
                        pending,
                        "source",
                        dimension_rows=weighted_count,
                        how="inner",
                        skewed=False,
                    )
                    .select(
                        "source.blob", "text", missing_versions.alias("rule_versions")
                    )
                    .withColumn("findings", F.concat(*map(_find_secrets, self.rules)))
                )
                scanned.drop("text").distinct().write.mode("append").parquet(
                    self.folder
                )

    def _with_spans(self, df: DataFrame) -> DataFrame:
        """Add the current rules' `spans` for each `blob`, or null if none. Skewed blobs are salted.

        A blob can contain any number of secrets, so the broadcast decision counts spans, not blobs.
        """
        rule_versions = F.lit([rule.version for rule in self.rules])
        kinds = F.lit([rule.kind for rule in self.rules])
        rank = F.array_position(rule_versions, F.col("rule_version")).cast("int")
        spans = F.transform(
            F.sort_array(F.collect_set(F.struct("start", rank.alias("rank"), "end"))),
            lambda span: span.withField(
                "kind", F.element_at(kinds, span["rank"])
            ).dropFields("rank"),
        )
        findings = self.entries().select("blob", F.inline("findings")).filter(rank > 0)
        spans_by_blob, metrics = Scratch(self.spark).keep_and_measure(
            findings.groupBy("blob").agg(spans.alias("spans")),
            size=F.sum(F.size("spans")),
        )
        return lookup_join(
            df, spans_by_blob, "blob", dimension_rows=metrics["size"] or 0
        )


def _content_hash() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("blob")


def _find_secrets(rule: SecretRule) -> Column:
    """Return a pending rule's findings in `text`. Spark exposes no match offsets, so lengths are summed."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    matches, secrets = (
        F.regexp_extract_all(text, pattern, group) for group in (0, rule.group)
    )
    gaps = F.split(text, rule.pattern)
    offset_deltas = F.zip_with(
        gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
    )
    spans = F.zip_with(
        _prefix_scan(offset_deltas, lambda acc, x: acc + F.coalesce(x, F.lit(0))),
        matches if rule.whole_match else secrets,
        lambda end, span_text: F.struct(
            F.lit(rule.version).alias("rule_version"),
            (end - F.length(span_text)).alias("start"),
            end.alias("end"),
        ),
    )
    should_scan = F.array_contains("rule_versions", rule.version) & text.contains(
        rule.keyword
    )
    nullable_spans = F.zip_with(
        spans,
        secrets,
        lambda span, secret: F.when(F.length(secret) >= rule.min_length, span),
    )
    valid_spans = F.filter(nullable_spans, lambda span: span.isNotNull())
    return F.when(should_scan & text.rlike(rule.pattern), valid_spans).otherwise(
        F.array()
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive prefix scan by stride doubling. Appending per element would be quadratic."""

    def scan_step(totals: Column, stride: Column) -> Column:
        combined = F.transform(
            totals, lambda total, index: combine(total, F.get(totals, index - stride))
        )
        return F.when(stride < F.size(totals), combined).otherwise(totals)

    return F.aggregate(
        F.expr("transform(sequence(0, 30), power -> 1 << power)"), values, scan_step
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    def build_redacted_text(max_ends: Column) -> Column:
        def redact_segment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            gap = text.substr(prev_end + 1, span["start"] - prev_end)
            return F.when(
                (index == 0) | (span["start"] > prev_end),
                F.concat(gap, F.lit(REDACTED)),
            )

        suffix = F.substr(text, F.element_at(max_ends, -1) + 1)
        return F.concat(F.array_join(F.transform(spans, redact_segment), ""), suffix)

    return evaluate_once(_prefix_scan(spans["end"], F.greatest), build_redacted_text)
