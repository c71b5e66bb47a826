"""Document quality classifier: an additive model over surface statistics of the full text.

The model is fitted on a bounded sample of the labelled documents. Scoring is a single pass with no shuffle.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.llm import arrays
from saldo.llm.additive_model import AdditiveModel
from saldo.llm.corpus import text_or_empty
from saldo.llm.tasks import map_batches, prepare_workers
from saldo.operators.lookup import lookup_join

QUALITY_THRESHOLD = 0.3

BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": string.whitespace,
    "punctuation": ".,;:?'\"()-",
    "symbols": "!#$%&*+/<=>@[\\]^_`{|}~",
}
FEATURES = (
    *BYTE_CLASSES,
    "log_words",
    "log_word_length",
    "log_line_words",
    "short_words",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "repeated_trigrams",
    "repeated_lines",
)

_CLASS_OF_BYTE = np.array(
    [
        [*(chr(byte) in chars for chars in BYTE_CLASSES.values()), True].index(True)
        for byte in range(256)
    ],
    np.uint8,
)
_SLICE_BYTES = 1 << 20
_VALUE_BITS = 40


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, *, sample_rows: int = 40_000
) -> AdditiveModel:
    """Fit a model that predicts `labels.quality` (0 or 1) from at most `sample_rows` labelled documents.

    Sampling is by a hash of the id, so it is deterministic. Labels that are null or have no matching
    document are dropped. Conflicting labels are averaged, and an id with several texts counts as one
    example. Without labels, every text scores 0.5.
    """
    sort_keys = F.xxhash64("doc_id"), "doc_id"
    sample = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(*sort_keys)
        .limit(sample_rows)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    labelled = lookup_join(
        texts, sample, "doc_id", dimension_rows=sample_rows, how="inner", skewed=False
    )
    features_df = map_batches(
        labelled.withColumn("doc_id", F.xxhash64("doc_id")),
        lambda batches: (
            [b["doc_id"], b["label"], *extract_text_features(b["text"]).T]
            for b in batches
        ),
        ", ".join(
            ["doc_id bigint", *(f"{name} double" for name in ("label", *FEATURES))]
        ),
    )
    examples = (
        features_df.groupBy("doc_id")
        .avg("label", *FEATURES)
        .toArrow()
        .sort_by("doc_id")
    )
    _, label, *features = (column.to_numpy() for column in examples.columns)
    return AdditiveModel.fit(np.column_stack(features), label)


def score_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return each row's `doc_id`, its `score` from 0 to 1, and `predicted` (1 if `score >= threshold`).

    The score depends only on the text, and null text is scored as empty. Duplicate rows and null ids
    are preserved.
    """
    scored = docs.select("doc_id", _predict_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that `score_quality` predicts to be high quality, with all columns unchanged."""
    return docs.filter(_predict_score(docs, model) >= threshold)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURES` per text. All but the log features are ratios, which are 0 for empty text."""
    chunks = [
        _extract_slice_features(texts[row_slice])
        for row_slice in arrays.slice_by_bytes(texts, _SLICE_BYTES)
    ]
    return np.vstack([np.empty((0, len(FEATURES))), *chunks])


def _predict_score(docs: DataFrame, model: AdditiveModel) -> Column:
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(extract_text_features(texts)))

    prepare_workers(docs.sparkSession)
    return F.arrow_udf(score, "double")(text_or_empty())


def _extract_slice_features(texts: pa.Array) -> np.ndarray:
    num_rows = len(texts)
    num_classes = len(BYTE_CLASSES) + 1
    data, offsets = arrays.to_utf8_buffer(texts)
    lengths = np.diff(offsets)
    flat_indices = np.repeat(
        np.arange(num_rows) * num_classes, lengths
    ) + _CLASS_OF_BYTE.take(data)
    class_counts = np.bincount(flat_indices, minlength=num_rows * num_classes).reshape(
        num_rows, num_classes
    )

    def count_per_row(
        rows: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(rows, weights, num_rows)

    word_rows, codes, dictionary = arrays.dictionary_encode_words(texts)
    word_lengths = pc.binary_length(dictionary).to_numpy()[codes]
    word_counts = count_per_row(word_rows)
    distinct_counts, mode_counts = _distinct_and_mode_counts(word_rows, codes, num_rows)
    is_consecutive_duplicate = (word_rows[1:] == word_rows[:-1]) & (
        codes[1:] == codes[:-1]
    )

    is_same_row = word_rows[2:] == word_rows[:-2]
    trigram_hashes = arrays.splitmix64(
        arrays.splitmix64(codes[:-2].astype(np.int64) << 32 | codes[1:-1]) + codes[2:]
    )
    trigram_rows = word_rows[2:][is_same_row]
    line_rows, line_codes, _ = arrays.dictionary_encode_parts(
        pc.split_pattern(texts, "\n")
    )

    def duplicate_ratio(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
        return _safe_ratio(
            count_per_row(rows) - _distinct_and_mode_counts(rows, values, num_rows)[0],
            count_per_row(rows),
        )

    return np.column_stack(
        [
            *(_safe_ratio(byte_counts, lengths) for byte_counts in class_counts.T[:-1]),
            np.log1p(word_counts),
            np.log1p(_safe_ratio(count_per_row(word_rows, word_lengths), word_counts)),
            np.log1p(_safe_ratio(word_counts, count_per_row(line_rows))),
            _safe_ratio(count_per_row(word_rows[word_lengths <= 3]), word_counts),
            _safe_ratio(distinct_counts, word_counts),
            _safe_ratio(mode_counts, word_counts),
            _safe_ratio(
                count_per_row(word_rows[1:][is_consecutive_duplicate]), word_counts
            ),
            duplicate_ratio(trigram_rows, trigram_hashes[is_same_row]),
            duplicate_ratio(line_rows, line_codes),
        ]
    )


def _distinct_and_mode_counts(
    rows: np.ndarray, values: np.ndarray, num_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's number of distinct values and the count of its most frequent value."""
    keys = np.sort(rows << _VALUE_BITS | values & np.int64((1 << _VALUE_BITS) - 1))
    run_starts = np.flatnonzero(arrays.run_start_mask(keys))
    run_rows = keys[run_starts] >> _VALUE_BITS
    mode_counts = np.zeros(num_rows, np.int64)
    np.maximum.at(mode_counts, run_rows, np.diff(run_starts, append=len(keys)))
    return np.bincount(run_rows, minlength=num_rows), mode_counts


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
