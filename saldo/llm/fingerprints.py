"""Weighted MinHash document fingerprints using consistent weighted sampling.

Based on Ioffe, "Improved consistent sampling, weighted minhash and L1 sketching", ICDM 2010. For each
sample, two Gamma(2, 1) variates and one uniform variate are derived from each term's hash. They map
the term's weight to a quantisation step and a rank, and the lowest-ranked term is sampled with its
step. The probability that two texts collide in a sample equals their generalised Jaccard similarity:
the sum of the per-term minimum weights divided by the sum of the per-term maximum weights.

Only built-in Spark expressions are used. Terms are counted within each row and sampled before the
first shuffle, so neither texts nor terms are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.llm.corpus import key_by_content, text_or_empty

NUM_SAMPLES = 64
SAMPLE_HEX_DIGITS = 4

# The minimum rank times the total weight is exponentially distributed, so it exceeds this cutoff with
# probability about 2e-9. Terms whose lower bound is above the cutoff skip the logarithm computations.
_RANK_CUTOFF = 20

# Samples computed per row, chosen so that the generated code fits in the CPU cache.
_BAND = 8


def fingerprint_texts(docs: DataFrame, samples: int = NUM_SAMPLES) -> DataFrame:
    """Return each `doc_id` with a `fingerprint` of its lowercased words, weighted by term frequency.

    Null and blank texts share one fingerprint. Rows with the same id and text are deduplicated, and
    null ids are treated like any other id. Empty input gives empty output. Other columns are ignored.
    """
    text = F.lower(text_or_empty())
    for whitespace in "\t\n\v\f\r":
        text = F.replace(text, F.lit(whitespace), F.lit(" "))
    word_hashes = F.transform(
        F.array_remove(F.split(text, " "), ""), lambda word: F.xxhash64(word)
    )

    def is_run_end(index: Column) -> Column:
        return ~F.get("words", index).eqNullSafe(F.get("words", index + 1))

    def to_weighted_term(run_end: Column, run_index: Column) -> Column:
        count = run_end - F.coalesce(F.get("lasts", run_index - 1), F.lit(-1))
        return F.struct(F.get("words", run_end).alias("term"), count.alias("weight"))

    terms = (
        key_by_content(docs)
        .select("doc_id", F.sort_array(word_hashes).alias("words"))
        .withColumn(
            "lasts", F.filter(F.sequence(F.lit(0), F.size("words")), is_run_end)
        )
        .select(
            "doc_id.*",
            F.size("words").alias("total"),
            F.inline_outer(F.transform("lasts", to_weighted_term)),
        )
    )
    return _compute_weighted_minhash(terms, ["doc_id", "text_hash"], samples).drop(
        "text_hash"
    )


def fingerprint_terms(
    df: DataFrame, key: Sequence[str], samples: int = NUM_SAMPLES
) -> DataFrame:
    """Return each row's `key` with a `fingerprint` of its `terms`, using custom weights such as TF-IDF.

    `terms` is an array of (`term`, `weight`) structs with distinct terms. Terms with null or
    non-positive weights are ignored.
    """
    valid_terms = F.filter("terms", lambda term: term["weight"] > 0)
    total = F.aggregate(
        valid_terms["weight"], F.lit(0.0), lambda acc, weight: acc + weight
    )
    return _compute_weighted_minhash(
        df.select(*key, total.alias("total"), F.inline_outer(valid_terms)), key, samples
    )


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the similarity of two fingerprints as the fraction of matching samples."""
    left, right, width = (
        left.cast("binary"),
        right.cast("binary"),
        F.lit(SAMPLE_HEX_DIGITS),
    )
    starts = F.sequence(F.lit(1), F.length(left), width)
    matches = F.filter(
        starts, lambda start: left.substr(start, width) == right.substr(start, width)
    )
    return F.size(matches) / F.size(starts)


def _compute_weighted_minhash(
    terms: DataFrame, key: Sequence[str], samples: int
) -> DataFrame:
    """Build a hex fingerprint per key by hashing each sample's minimum rank, which identifies term and step."""
    if samples < 1 or samples % _BAND:
        raise ValueError(
            f"the number of samples must be a positive multiple of {_BAND}"
        )
    prepared = terms.select(
        *key,
        F.xxhash64("term").alias("term"),
        (1 / F.col("weight").cast("double")).alias("inverse_weight"),
        F.try_divide(F.lit(_RANK_CUTOFF), "total").alias("reach"),
    )
    hash_exprs = (
        f"xxhash64(band + {i}, min({_rank(f'band + {i}')}))" for i in range(_BAND)
    )
    hex_exprs = (
        f"lpad(hex({expr} >>> {64 - 4 * SAMPLE_HEX_DIGITS}), {SAMPLE_HEX_DIGITS}, '0')"
        for expr in hash_exprs
    )
    ordered_digits = F.sort_array(F.collect_list(F.struct("band", "digits")))["digits"]
    return (
        prepared.withColumn("band", F.explode(F.lit(list(range(0, samples, _BAND)))))
        .groupBy(*key, "band")
        .agg(F.expr(f"lower(concat({', '.join(hex_exprs)}))").alias("digits"))
        .groupBy(*key)
        .agg(F.array_join(ordered_digits, "").alias("fingerprint"))
    )


def _rank(sample_expr: str) -> str:
    """Build the SQL expression for a term's rank in one sample from four uniform variates, u1 to u4.

    The gamma variates are r = -ln(u1 u2) and c = -ln(u3 u4). The fraction of r contributed by u2 is
    uniform and independent of r, so it serves as the paper's beta. The step floor(ln(weight) / r + beta)
    is then 0 for weights from 1 to 1 / u1, and the rank is c u1 (u1 u2) ** step.
    """
    u1, u2, u3, u4 = (
        f"(((xxhash64(term ^ (2 * ({sample_expr}) + {hash_index})) {extract_half}) + 0.5D) * {0.5**32}D)"
        for hash_index in (0, 1)
        for extract_half in (">>> 32", f"& {2**32 - 1}")
    )
    step = f"floor(log({u1} * {u2}, {u2} * inverse_weight))"
    scale = f"if({u1} < inverse_weight AND inverse_weight <= 1, 1, pow({u1} * {u2}, {step}))"
    lower_bound = f"(1 - {u3} * {u4}) * {u1} * if({u1} < inverse_weight, 1, {u2} * inverse_weight)"
    return f"if({lower_bound} < reach, -ln({u3} * {u4}) * {u1} * {scale}, NULL)"
