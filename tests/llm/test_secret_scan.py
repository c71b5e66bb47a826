from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256

from saldo.llm.queries import secret_findings
from saldo.llm.secret_scan import BASE_RULES, ScanCache, SecretRule
from saldo.session import settings
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import (
    assert_rows_equal,
    assert_multisets_equal,
    to_multiset,
    get_query_plan,
)

# All credentials in this module are fake.
HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "X" * 12
OTHER_SECRETS = {
    "private_key": (
        "",
        "-----BEGIN RSA PRIVATE KEY-----\nbm90IGEga2V5\n-----END RSA PRIVATE KEY-----",
        "",
    ),
    "url_password": ("ftp://nobody:", "not-real", "@example.com"),
    "bearer": ("Bearer ", "x" * 20, ""),
    "web_token": ("", f"eyJ{'x' * 9}.eyJ{'y' * 9}.{'z' * 9}", ""),
    "github": ("", "ghp_" + "x" * 36, ""),
    "slack": ("", "xoxb-" + "x" * 12, ""),
}
HISTORY_SCHEMA = "file string, commit int, text string"


def reference_spans(text: str | None, whole_match: bool = False) -> tuple:
    """Find secret spans by brute force: match without length limits, then filter by minimum length."""
    assign_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assign_pattern, 8),
        ("access", "(AKIA[A-Z0-9]+)", 16),
        ("hex", "([0-9a-f]+)", 32),
    ]
    spans = [
        (*match.span(0 if whole_match else 1), kind)
        for kind, pattern, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return tuple(sorted(spans, key=lambda span: span[0]))


def test_spans_match_brute_force(shuffling_spark):
    rng = random.Random(0)
    fragments = [
        HEX,
        HEX[:31],
        ACCESS,
        ACCESS[:15],
        "ToKen",
        "secret=",
        "api_key",
        "ſecret",
        "abcdefg",
    ]
    fragments += " :='\"😀\n"
    rows = [(n, "".join(rng.choices(fragments, k=12))) for n in range(400)]
    rows += [*EDGE_CASE_ROWS, (500, f"😀 token={HEX} " * 5000), *[(501, ACCESS)] * 200]
    findings = (
        ScanCache.scratch(shuffling_spark)
        .scan(documents(shuffling_spark, rows))
        .collect()
    )
    assert_multisets_equal(
        Counter((row.doc_id, tuple(map(tuple, row.spans))) for row in findings),
        Counter((doc_id, reference_spans(text)) for doc_id, text in rows),
    )


def test_counts_and_checksums_match_brute_force(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        HEX,
        HEX.upper(),
        ACCESS,
        ACCESS[:15],
        "PASSWD: ",
        "to\u212aen=",
        "apikey'='",
        "abcdefg",
    ]
    fragments += [*" \t\0\u2028İ😀", *map("".join, OTHER_SECRETS.values())]
    texts = [None, "", *("".join(rng.choices(fragments, k=10)) for _ in range(200))] * 2
    documents(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    def build_expected_row(doc_id: int, spans: tuple) -> tuple:
        counts = Counter(kind for _, _, kind in spans)
        serialized = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        return (
            doc_id,
            counts["assign"],
            counts["access"],
            counts["hex"],
            sha256(serialized.encode()).hexdigest(),
        )

    assert_multisets_equal(
        to_multiset(secret_findings(spark, str(tmp_path)).drop("spans")),
        Counter(
            build_expected_row(doc_id, reference_spans(text, whole_match=True))
            for doc_id, text in enumerate(texts)
        ),
    )


def test_assignment_span_includes_key_and_min_length_applies_to_value(spark, tmp_path):
    texts = [
        f'😀 Token = "{HEX}"',
        "password = 1234567",
        "secret:token:12345678 passwd=12345678",
    ]
    documents(spark, list(enumerate(texts, 1))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    findings_df = secret_findings(spark, str(tmp_path)).select(
        "doc_id", "n_assign", "spans"
    )
    assert_rows_equal(
        findings_df,
        [(1, 1, "assign:2:43,hex:11:43"), (2, 0, ""), (3, 1, "assign:22:37")],
    )


def test_scans_only_uncached_blob_rule_pairs(spark, tmp_path):
    def scan(rows: list[tuple], rules: tuple) -> tuple[dict, Counter]:
        cache = ScanCache(spark, str(tmp_path), rules)
        findings = cache.scan(
            documents(spark, rows, HISTORY_SCHEMA), path=["file", "commit"]
        ).collect()
        scan_counts = Counter(
            version
            for entry in cache.entries().collect()
            for version in entry.rule_versions
        )
        return {
            (row.file, row.commit): [span.kind for span in row.spans]
            for row in findings
        }, scan_counts

    access_rule, hex_rule = BASE_RULES[1:]
    history = [("a", 1, HEX), ("copy", 1, HEX), ("copy", 1, HEX), ("a", 2, "removed")]
    findings, scan_counts = scan(history, (access_rule, hex_rule))
    assert findings == {("a", 1): ["hex"], ("copy", 1): ["hex"], ("a", 2): []}
    assert scan_counts == {access_rule.version: 2, hex_rule.version: 2}
    assert scan(history, (access_rule, hex_rule)) == (findings, scan_counts)

    strict_hex_rule = SecretRule("hex", "[0-9a-f]{40,}")
    findings, scan_counts = scan(
        [*history, ("b", 3, ACCESS)], (access_rule, strict_hex_rule)
    )
    assert findings == {
        ("a", 1): [],
        ("copy", 1): [],
        ("a", 2): [],
        ("b", 3): ["access"],
    }
    assert scan_counts == {
        access_rule.version: 3,
        hex_rule.version: 2,
        strict_hex_rule.version: 3,
    }


def test_redacts_only_secrets(spark):
    cases = [
        (f'😀 token = "{HEX}" and {ACCESS}', '😀 token = "[REDACTED]" and [REDACTED]'),
        (f"secret:x{HEX}x{HEX}x end", "secret:[REDACTED] end"),
        (f"{HEX}{ACCESS}.", "[REDACTED]."),
    ]
    for prefix, secret, suffix in OTHER_SECRETS.values():
        cases.append(
            (f"a {prefix}{secret}{suffix} b", f"a {prefix}[REDACTED]{suffix} b")
        )
    schema = "doc_id bigint, text string, n_chars bigint"
    clean_rows = [(*row, None) for row in EDGE_CASE_ROWS]
    docs_df = documents(
        spark, [(906, before, 0) for before, _ in cases] + clean_rows, schema
    )
    expected_df = documents(
        spark, [(906, after, len(after)) for _, after in cases] + clean_rows, schema
    )
    redacted_df = ScanCache.scratch(spark).redact(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    assert_multisets_equal(to_multiset(redacted_df), to_multiset(expected_df))


def test_single_blob_with_many_secrets_is_not_broadcast(spark):
    with settings(
        spark,
        {
            "spark.saldo.broadcastRows": "10",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        findings_df = ScanCache.scratch(spark).scan(
            documents(spark, [(1, f"{HEX} " * 11)])
        )
        assert "ShuffledHashJoin" in get_query_plan(findings_df)
        assert [len(row.spans) for row in findings_df.collect()] == [11]
