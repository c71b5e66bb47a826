"""Detect benchmark items in training text, including variants with different numbers, names or units.

Both sides are normalised to templates that replace those tokens with typed placeholders (slots).
Sliding windows over the templates are hash-joined, and matches with the same offset between document
and item form an alignment. An alignment counts only if its slots are consistent: repeated values in
the item map to repeated values in the document, and distinct values map to distinct values.

Only built-in Spark expressions are used. Documents are scanned without a shuffle; only the few
windows that pass a fixed-size bit filter of the benchmark are materialised and joined.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.llm.corpus import evaluate_once, key_by_content, text_or_empty, join_results
from saldo.operators.lookup import lookup_join
from saldo.sources.scratch import Scratch, temporary_scratch

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# Units of measure, currency and time. Plurals ending in "s" are also recognised.
UNIT_NAMES = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches foot feet
    yard mile acre hectare milligram gram kilogram ton tonne ounce pound milliliter millilitre liter
    litre cup pint quart gallon second minute hour day week month year cent dollar euro ruble rupee
    yen percent degree watt volt joule calorie byte
""".split()
UNIT_SYMBOLS = "mm cm m km ft yd mi mg g kg oz lb lbs ml l sec min h hr hrs mph kph usd eur $ € £ ¥ % °".split()
UNITS = sorted({*UNIT_NAMES, *(f"{word}s" for word in UNIT_NAMES), *UNIT_SYMBOLS})

# English words that are capitalised because they start a sentence, not because they are names.
SENTENCE_OPENERS = """
    after an and at before but calculate compute each every find for given he her his how if in it
    on she so suppose that the their then there they this to we what when where which who why you
""".split()

# A token is a word, a number with its separators, a unit symbol, or a single CJK character.
_CJK_RANGES = r"\u3040-\u30ff\u4e00-\u9fff"
_TOKEN_PATTERN = rf"[\p{{L}}\p{{M}}&&[^{_CJK_RANGES}]]+|[0-9]+(?:[.,][0-9]+){{0,8}}|[%°\p{{Sc}}{_CJK_RANGES}]"

# Maximum number of 64-bit words in the bit filter, regardless of benchmark size.
_FILTER_WORDS = 1 << 21


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds for deciding that a document contains a benchmark item. Lengths are in tokens.

    Consistent alignments must cover `passage` tokens or an `item_share` fraction of the item. An
    alignment with changed slots needs `fixed_words` non-placeholder tokens, so that unrelated numeric
    tables do not match. Items shorter than `window` must appear in full and unchanged. Items shorter
    than `shortest_item` are indistinguishable from ordinary prose and never match.
    """

    window: int = 8
    passage: int = 13
    item_share: float = 0.75
    consistency: float = 0.75
    fixed_words: int = 5
    shortest_item: int = 4


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return matching (`doc_id`, `item_id`) pairs, ignoring case, whitespace and punctuation.

    Each pair includes `matched_tokens`, `item_tokens` and `reparameterised`, which is true if the item
    matches only with changed slot values. Null texts, empty texts and empty tables on either side
    produce no matches. Rows with the same id, including null, are grouped. Other columns are ignored.
    """
    return _match_benchmark_items(docs, benchmark, rules, Scratch(docs.sparkSession))


def build_contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return each row's `doc_id`, a `contaminated` flag and a summary of its `find_contamination` matches."""
    return _flag_contaminated(docs, benchmark, rules).select(
        "doc.doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        *(
            F.coalesce(name, F.lit(0)).alias(name)
            for name in ("n_items", "n_reparameterised")
        ),
        F.coalesce("matched_tokens", F.lit(0)).alias("matched_tokens"),
        "first_item_id",
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return the uncontaminated rows unchanged. Each row is checked on its own text, regardless of id."""
    return (
        _flag_contaminated(docs, benchmark, rules)
        .filter("n_items IS NULL")
        .select("doc.*")
    )


def _flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: ContaminationRules
) -> DataFrame:
    with temporary_scratch(docs.sparkSession) as scratch:
        matches = _match_benchmark_items(
            key_by_content(docs), benchmark, rules, scratch
        )
        summary = matches.groupBy("doc_id").agg(
            F.count("*").alias("n_items"),
            F.count_if("reparameterised").alias("n_reparameterised"),
            F.sum("matched_tokens").alias("matched_tokens"),
            F.min("item_id").alias("first_item_id"),
        )
        return join_results(docs, *Scratch(docs.sparkSession).keep_and_count(summary))


def _match_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, rules: ContaminationRules, scratch: Scratch
) -> DataFrame:
    item_windows, metrics = scratch.keep_and_measure(
        _build_item_windows(benchmark, rules),
        size=F.count("*"),
        widths=F.collect_set("width"),
    )
    candidates = scratch.keep(
        _find_candidate_windows(docs, item_windows, metrics["widths"] or [rules.window])
    )
    window_matches = lookup_join(
        candidates, item_windows, "window", dimension_rows=metrics["size"], how="inner"
    )

    is_variant = (
        (F.col("consistency") >= rules.consistency)
        & (F.col("fixed_words") >= rules.fixed_words)
        & (F.col("item_tokens") >= rules.window)
    )
    min_tokens = F.least(F.lit(rules.passage), F.col("item_tokens") * rules.item_share)
    return (
        _compute_alignments(window_matches)
        .filter(~F.col("changed") | is_variant)
        .select(
            "doc_id",
            "item_id",
            "item_tokens",
            "changed",
            F.explode_outer("places").alias("place"),
        )
        .groupBy("doc_id", "item_id", "item_tokens")
        .agg(
            F.size(F.collect_set("place")).alias("matched_tokens"),
            (
                F.size(F.collect_set(F.when(~F.col("changed"), F.col("place"))))
                < min_tokens
            ).alias("reparameterised"),
        )
        .filter(F.col("matched_tokens") >= min_tokens)
    )


def _tokenize() -> Column:
    return F.regexp_extract_all(text_or_empty(), F.lit(_TOKEN_PATTERN), 0)


def _lowercase_tokens(tokens: Column | str) -> Column:
    return F.transform(tokens, lambda token: F.lower(token))


def _hash_template_tokens(tokens_col: str) -> Column:
    """Hash each token or its placeholder, independently of the surrounding tokens."""

    def mask_unit(word: Column, default: Column) -> Column:
        return F.when(word.isin(UNITS), UNIT).otherwise(default)

    def normalize_token(token: Column) -> Column:
        def normalize_by_case(lowered: Column) -> Column:
            is_common_word = (
                (token == lowered)
                | lowered.isin(SENTENCE_OPENERS)
                | (token == F.upper(token))
            )
            return mask_unit(lowered, F.when(is_common_word, lowered).otherwise(NAME))

        def starts_in_range(first: str, last: str) -> Column:
            return (token >= first) & (token < chr(ord(last) + 1))

        return (
            F.when(starts_in_range("a", "z"), mask_unit(token, token))
            .when(starts_in_range("0", "9"), NUMBER)
            .otherwise(evaluate_once(F.lower(token), normalize_by_case))
        )

    return F.transform(tokens_col, lambda token: F.xxhash64(normalize_token(token)))


def _hash_windows(tokenized: DataFrame, widths: Column, max_width: int) -> DataFrame:
    """Add a `window` hash for each `start` and `width`. Windows that run past the end never match."""
    start, width = F.col("start"), F.col("width")
    token_hashes = (
        F.when(width > offset, F.get("template", start + offset))
        for offset in range(max_width)
    )
    return (
        tokenized.withColumn("template", _hash_template_tokens("tokens"))
        .select("*", F.posexplode_outer("template").alias("start", "first_token"))
        .select("*", F.explode(widths).alias("width"))
        .withColumn("window", F.xxhash64(width, *token_hashes))
    )


def _slice_window(tokens_col: str) -> Column:
    return F.slice(tokens_col, F.col("start") + 1, F.col("width"))


def _build_item_windows(benchmark: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Build windows for each item as written and for its single-case variants, where names are not masked."""
    case_folded = F.transform("tokens", lambda token: F.lower(F.upper(token)))
    case_variants = F.array_distinct(
        F.array("tokens", _lowercase_tokens("tokens"), case_folded)
    )
    items = (
        benchmark.select("item_id", _tokenize().alias("tokens"))
        .distinct()
        .select("item_id", F.explode(case_variants).alias("tokens"))
        .withColumns({"reading": F.xxhash64("tokens"), "item_tokens": F.size("tokens")})
        .filter(F.col("item_tokens") >= rules.shortest_item)
    )
    return (
        _hash_windows(
            items, F.array(F.least("item_tokens", F.lit(rules.window))), rules.window
        )
        .filter("start + width <= item_tokens")
        .select(
            "window",
            "width",
            "item_id",
            "reading",
            "item_tokens",
            F.col("start").alias("item_start"),
            _slice_window("template").alias("template"),
            _lowercase_tokens(_slice_window("tokens")).alias("expected"),
        )
    )


def _find_candidate_windows(
    docs: DataFrame, item_windows: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Prefilter document windows against `item_windows`, with few false positives and no false negatives."""
    word_index = F.pmod(F.shiftright("window", 6), F.lit(_FILTER_WORDS))
    bit_mask = F.expr("shiftleft(1L, int(window & 63))")
    bit_filter = item_windows.groupBy(word_index.alias("word")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    tokenized = docs.select("doc_id", _tokenize().alias("tokens"))
    return (
        _hash_windows(tokenized, F.lit(list(widths)), max(widths))
        .join(
            F.broadcast(bit_filter),
            (word_index == F.col("word")) & (bit_mask.bitwiseAND(F.col("bits")) != 0),
        )
        .select("doc_id", "window", "start", _slice_window("tokens").alias("found"))
    )


def _compute_alignments(window_matches: DataFrame) -> DataFrame:
    """Group window matches into alignments with matched item positions (`places`) and slot statistics.

    `consistency` is 1 when old and new slot values map one-to-one. Each group collects at most one
    entry per item token.
    """
    offset = F.col("step")
    position = F.col("item_start") + offset
    substitution = F.struct(
        F.col("expected")[offset].alias("old"),
        F.lower(F.col("found")[offset]).alias("new"),
    )
    is_slot = F.col("token").isin(
        [F.xxhash64(F.lit(placeholder)) for placeholder in (NUMBER, NAME, UNIT)]
    )
    alignments = (
        window_matches.select("*", F.posexplode("template").alias("step", "token"))
        .groupBy(
            "doc_id",
            "item_id",
            "reading",
            "item_tokens",
            F.col("start") - F.col("item_start"),
        )
        .agg(
            F.collect_set(position).alias("places"),
            F.size(F.collect_set(F.when(~is_slot, position))).alias("fixed_words"),
            F.collect_set(F.when(is_slot, substitution)).alias("fillings"),
        )
    )
    distinct_count = F.least(
        *(F.size(F.array_distinct(f"fillings.{side}")) for side in ("old", "new"))
    )
    return alignments.withColumns(
        {
            "changed": F.exists("fillings", lambda slot: slot["old"] != slot["new"]),
            "consistency": F.try_divide(distinct_count, F.size("fillings")),
        }
    )
