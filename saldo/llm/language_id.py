"""Language identification by cross-parsing.

Based on Ziv and Merhav, "A measure of relative entropy between individual sequences with application
to universal classification", 1993. A text is parsed into phrases, each consisting of the longest match
in a language's sample text plus the first mismatching byte. The phrase count times the logarithm of
the sample length estimates the cross-entropy, and the language with the lowest estimate is predicted.

Matches are found with a suffix automaton for each sample. Texts are parsed in full, as fixed-length
chunks that advance through the automaton in vectorised steps. This takes one pass and no shuffle.
"""

from __future__ import annotations

import pickle
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldo.llm import arrays
from saldo.llm.corpus import text_or_empty
from saldo.llm.tasks import iter_rows, map_batches, prepare_workers
from saldo.operators.lookup import lookup_join
from saldo.sources.scratch import temporary_scratch

UNDETERMINED = "und"
CHUNK_BYTES = 512

_LETTER_PATTERN = r"\p{L}"
_SLICE_BYTES = 5 << 20
_PADDING = 0

# Map every non-letter ASCII character to a space.
_BYTE_NORMALIZATION_TABLE = np.array(
    [
        byte if byte > 127 or chr(byte) in string.ascii_letters else ord(" ")
        for byte in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class SuffixAutomaton:
    """Minimal automaton whose paths from state 0 represent all substrings of a sample."""

    sample_bytes: int
    sources: np.ndarray
    labels: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, sample: bytes) -> SuffixAutomaton:
        """Build the automaton with the linear-time online algorithm of Blumer et al."""
        transitions = [{}]
        suffix_links = [-1]
        depths = [0]
        last = 0

        def add_state(outgoing: dict, suffix_link: int, depth: int) -> int:
            transitions.append(outgoing)
            suffix_links.append(suffix_link)
            depths.append(depth)
            return len(transitions) - 1

        for byte in sample:
            state, last = last, add_state({}, 0, depths[last] + 1)
            while state >= 0 and byte not in transitions[state]:
                transitions[state][byte] = last
                state = suffix_links[state]
            if state < 0:
                continue
            suffix_links[last] = target = transitions[state][byte]
            if depths[target] > depths[state] + 1:
                clone = add_state(
                    dict(transitions[target]), suffix_links[target], depths[state] + 1
                )
                suffix_links[last] = suffix_links[target] = clone
                while state >= 0 and transitions[state][byte] == target:
                    transitions[state][byte] = clone
                    state = suffix_links[state]
        edges = [
            (state, *edge)
            for state, outgoing in enumerate(transitions)
            for edge in outgoing.items()
        ]
        return cls(len(sample), *np.array(edges, np.int32).T.copy())

    def phrases(self, chunks: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of bytes. A missing transition resets to state 0."""
        is_label = np.bincount(self.labels, minlength=256) > 0
        symbols = (np.cumsum(is_label) * is_label).astype(np.int32)
        alphabet_size = int(is_label.sum()) + 1
        transition_table = np.zeros(
            (int(self.targets.max()) + 1) * alphabet_size, np.int32
        )
        transition_table[self.sources * alphabet_size + symbols[self.labels]] = (
            self.targets * alphabet_size
        )

        states, counts = np.zeros((2, chunks.shape[1]), np.int32)
        for current_bytes in chunks:
            counts += (states == 0) & (current_bytes != _PADDING)
            states = transition_table.take(states + symbols.take(current_bytes))
        return counts


def fit_languages(
    docs: DataFrame,
    *,
    passages: int = 256,
    passage_chars: int = 256,
    max_languages: int = 256,
) -> dict[str, SuffixAutomaton]:
    """Fit an automaton per `lang`, using one passage from each of up to `passages` sampled texts.

    Texts and passage offsets are sampled by text hash, so duplicates count once and sampling is
    deterministic. Rows with a null language or no letters are skipped. The three limits keep the
    broadcast model to a few megabytes per language; exceeding `max_languages` raises `ValueError`.
    """
    labelled = docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    ).select(F.col("lang").cast("string"), "text", F.xxhash64("text").alias("draw"))
    with temporary_scratch(docs.sparkSession) as scratch:
        languages, num_languages = scratch.keep_and_count(
            labelled.groupBy("lang").agg(F.approx_count_distinct("draw").alias("texts"))
        )
        if num_languages > max_languages:
            raise ValueError(
                f"{num_languages} languages are more than the {max_languages} allowed"
            )

        # Downsample during the scan to about twice the required candidates, regardless of corpus size.
        start = 1 + F.pmod(
            "draw", F.greatest(F.length("text") - passage_chars + 1, F.lit(1))
        )
        sample = (
            lookup_join(
                labelled, languages, "lang", dimension_rows=num_languages, how="inner"
            )
            .filter(
                (F.col("draw") / 2.0**64 + 0.5) * F.col("texts") <= 2 * passages + 32
            )
            .select(
                "lang",
                "draw",
                F.substring("text", start.cast("int"), passage_chars).alias("passage"),
            )
            .distinct()
            .withColumn(
                "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
            )
            .filter(F.col("rank") <= passages)
            .sortWithinPartitions("lang", "rank")
            .select("lang", "passage")
        )
        serialized_automata = map_batches(
            sample, _build_automata, "lang string, automaton binary"
        ).collect()
    return {
        lang: pickle.loads(automaton) for lang, automaton in sorted(serialized_automata)
    }


def identify_languages(
    docs: DataFrame, automata: dict[str, SuffixAutomaton]
) -> DataFrame:
    """Return each row's `doc_id`, predicted language `lang_pred` and a confidence `score` from 0 to 1.

    Predictions depend only on the text. Null texts and texts without letters get `und` with score 0,
    as do all texts if `automata` is empty. Ties are broken by language name in ascending order.
    Duplicate rows and null ids are preserved.
    """
    prepare_workers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        dict(sorted(automata.items()))
    )

    def identify(texts: pa.Array) -> pa.Array:
        slices = arrays.slice_by_bytes(texts, _SLICE_BYTES)
        return pa.concat_arrays(
            [
                _identify_batch(texts[batch_slice], broadcast_model.value)
                for batch_slice in slices
            ]
        )

    prediction = F.arrow_udf(identify, "lang_pred string, score double")(
        text_or_empty()
    )
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def _build_automata(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for lang, rows in groupby(iter_rows(batches), key=lambda row: row[0]):
        sample, _ = _normalize_texts(
            pa.array([" ".join(passage for _, passage in rows)])
        )
        yield [[lang], [pickle.dumps(SuffixAutomaton.of(sample.tobytes()))]]


def _identify_batch(
    texts: pa.Array, automata: dict[str, SuffixAutomaton]
) -> pa.StructArray:
    lang_indices = np.full(len(texts), len(automata))
    scores = np.zeros(len(texts))
    if automata:
        text_indices, chunks = _split_into_chunks(*_normalize_texts(texts))
        phrase_counts = [
            np.bincount(text_indices, automaton.phrases(chunks))
            for automaton in automata.values()
        ]
        phrase_costs = np.log1p(
            [[automaton.sample_bytes] for automaton in automata.values()]
        )
        costs = np.array(phrase_counts) * phrase_costs / phrase_costs.max()
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        lang_indices = np.where(has_letter, costs.argmin(axis=0), lang_indices)
        scores = has_letter / np.exp(costs.min(axis=0) - costs).sum(axis=0)
    predicted_langs = pa.array([*automata, UNDETERMINED]).take(lang_indices)
    return pa.StructArray.from_arrays(
        [predicted_langs, pa.array(scores)], ["lang_pred", "score"]
    )


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased text bytes, with one space around each word, and each text's byte length."""
    space = pa.scalar(" ", texts.type)
    data, offsets = arrays.to_utf8_buffer(
        pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, space)
    )
    data = _BYTE_NORMALIZATION_TABLE.take(data)
    keep_mask = data != ord(" ")
    keep_mask[1:] |= data[:-1] != ord(" ")
    keep_mask[offsets[:-1]] = True
    return data[keep_mask], np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int32)


def _split_into_chunks(
    data: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's text index and a matrix with one padded chunk per column."""
    chunk_counts = -(-lengths // CHUNK_BYTES)
    text_indices = np.repeat(np.arange(len(lengths)), chunk_counts)
    chunk_sizes = np.minimum(
        lengths[text_indices] - arrays.positions_in_groups(chunk_counts) * CHUNK_BYTES,
        CHUNK_BYTES,
    )
    chunks = np.full((len(text_indices), CHUNK_BYTES), _PADDING, np.uint8)
    chunks[
        np.arange(CHUNK_BYTES, dtype=np.int16) < chunk_sizes.astype(np.int16)[:, None]
    ] = data
    return text_indices, np.ascontiguousarray(chunks.T)
