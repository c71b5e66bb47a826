"""Train an interpolated n-gram model on a full corpus and score texts with it.

N-grams are not pruned, so the model grows with the corpus and no task ever loads all of it. Each
block of documents sends its distinct n-grams to their shards: with counts during training, and as
lookup requests during scoring. A shard responds with one-byte quantized probabilities, which the
block interpolates.

Text is split on ASCII whitespace, A to Z are lowercased, and an end token is appended. The end token
also serves as the context of a text's first word. The lowest order is a unigram model with add-one
smoothing, in which all out-of-vocabulary words map to a single unknown token.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.llm import arrays
from saldo.llm.ngrams import trie
from saldo.llm.ngrams.messages import (
    group_by_receiver,
    compress_matrix,
    compress_sorted_matrix,
    decompress_matrix,
    decompress_sorted_matrix,
)
from saldo.llm.ngrams.sharding import Sharding
from saldo.llm.ngrams.vocabulary import WordFrequencies, TokenizedTexts
from saldo.llm.tasks import iter_rows, map_batches, map_cogroups
from saldo.sources import files
from saldo.sources.scratch import (
    Scratch,
    shuffle_cleanup,
    materialize,
    temporary_scratch,
)

_MESSAGE_SCHEMA = "shard bigint, block bigint, content binary"
_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)

# Target number of n-grams per trie traversal, regardless of how many requests a shard receives.
_PATHS_PER_WALK = 100_000


@dataclass(frozen=True)
class NgramModel:
    """An n-gram model stored in a folder: a vocabulary, one trie file per shard, and metadata written last."""

    spark: SparkSession
    folder: str
    sharding: Sharding

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        is_training: Column,
        folder: str | None = None,
        *,
        order: int = 3,
        shard_tokens: int = 500_000,
    ) -> tuple[NgramModel, DataFrame]:
        """Train on the rows where `is_training` is true; return the model and lazy scores for all rows.

        `folder` must be new and defaults to a path in the cluster's shared folder. `shard_tokens`
        controls task memory (about 200 bytes per token) and does not affect the scores. Duplicate rows
        are counted each time. With no training data, every word is unknown and all scores are 0.
        """
        if order < 2:
            raise ValueError("the order must be at least 2")
        spark = docs.sparkSession
        folder = files.qualify_path(spark, folder or Scratch(spark).new_path())
        with shuffle_cleanup(spark):
            with temporary_scratch(spark) as scratch:
                texts = TokenizedTexts.of(docs, is_training, scratch)
                vocabulary, frequencies = texts.vocabulary(scratch)
                vocabulary.write.parquet(f"{folder}/vocabulary")
                blocks = _encode_texts(texts, folder, frequencies)
            skewed_prefixes = _find_skewed_prefixes(
                blocks, order, shard_tokens, frequencies
            )
            model = cls(
                spark,
                folder,
                Sharding(order, shard_tokens, frequencies, skewed_prefixes),
            )
            model._build_shards(blocks)
        metadata = [order, shard_tokens, frequencies.histogram, skewed_prefixes]
        trie.write_file_atomically(
            f"{folder}/model.json", json.dumps(metadata).encode()
        )
        return model, model._score_blocks(blocks)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> NgramModel:
        folder = files.qualify_path(spark, folder)
        order, shard_tokens, histogram, skewed_prefixes = json.loads(
            bytes(trie.map_file(f"{folder}/model.json"))
        )
        return cls(
            spark,
            folder,
            Sharding(order, shard_tokens, WordFrequencies(histogram), skewed_prefixes),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `n_tokens`, `n_known`, and the log10 probability of its text.

        `score` uses the full model and `base_score` uses unigrams only. Null or blank text is scored
        as just the end token. Duplicate rows and null ids are preserved, empty input gives empty
        output, and other columns are ignored.
        """
        with shuffle_cleanup(self.spark), temporary_scratch(self.spark) as scratch:
            texts = TokenizedTexts.of(docs, F.lit(False), scratch)
            return self._score_blocks(
                _encode_texts(texts, self.folder, self.sharding.frequencies)
            )

    def _build_shards(self, blocks: DataFrame) -> None:
        folder = self.folder
        sharding_bc = self.spark.sparkContext.broadcast(self.sharding)

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for block_id, documents, tokens in iter_rows(batches):
                paths, inverse = trie.deduplicate_paths(
                    _extract_training_ngrams(documents, tokens, sharding_bc.value.order)
                )
                yield _build_messages(
                    block_id,
                    sharding_bc.value.shard_of(paths),
                    np.vstack([paths, np.bincount(inverse)]),
                )

        def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for shard_id, rows in groupby(iter_rows(batches), key=lambda row: row[0]):
                partial_counts = (
                    decompress_sorted_matrix(content) for *_, content in rows if content
                )
                trie.save(
                    _build_shard_trie(shard_id, partial_counts, sharding_bc.value),
                    _shard_path(folder, shard_id),
                )
                yield [[shard_id]]

        all_shards = self.spark.range(self.sharding.shards).toDF("shard")
        messages = (
            map_batches(blocks.drop("doc_ids"), count_ngrams, _MESSAGE_SCHEMA)
            .unionByName(all_shards, allowMissingColumns=True)
            .repartition("shard")
            .sortWithinPartitions("shard")
        )
        map_batches(messages, write_shards, "shard bigint").write.format("noop").mode(
            "overwrite"
        ).save()

    def _score_blocks(self, blocks: DataFrame) -> DataFrame:
        folder = self.folder
        sharding_bc = self.spark.sparkContext.broadcast(self.sharding)

        def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for block_id, documents, tokens in iter_rows(batches):
                paths = trie.deduplicate_paths(
                    _extract_ngrams(documents, tokens, sharding_bc.value.order)
                )[0]
                yield _build_messages(
                    block_id, sharding_bc.value.shard_of(paths), paths
                )

        def handle_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for shard_id, rows in groupby(iter_rows(batches), key=lambda row: row[0]):
                yield from _answer_lookups(
                    shard_id, trie.load(_shard_path(folder, shard_id)), rows
                )

        # Any task can load any shard, so Spark may split a hot shard's requests across partitions.
        requests = map_batches(
            blocks.drop("doc_ids"), build_requests, _MESSAGE_SCHEMA
        ).hint("rebalance", "shard")
        responses = map_batches(
            requests.sortWithinPartitions("shard"), handle_requests, _MESSAGE_SCHEMA
        )
        return map_cogroups(
            blocks,
            responses,
            "block",
            lambda block, codes: _score_block(block, codes, sharding_bc.value),
            _SCORE_SCHEMA,
        )


def _shard_path(folder: str, shard_id: int) -> str:
    return f"{folder}/shard-{shard_id}.arrow"


def _encode_texts(
    texts: TokenizedTexts, folder: str, frequencies: WordFrequencies
) -> DataFrame:
    reader = texts.blocks.sparkSession.read.schema("word bigint, id bigint")
    return materialize(
        texts.encoded(reader.parquet(f"{folder}/vocabulary"), frequencies.words)
    )


def _extract_ngrams(documents: bytes, tokens: bytes, order: int) -> np.ndarray:
    """Return the n-gram starting one position before each token, zero-padded past the end of its text."""
    lengths = decompress_matrix(documents)[0]
    ids = arrays.downcast_ints(decompress_matrix(tokens)[0])
    remaining = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(ids))
    return np.array(
        [
            np.roll(ids, -offset) * (offset < remaining)
            for offset in range(-1, order - 1)
        ]
    )


def _extract_training_ngrams(documents: bytes, tokens: bytes, order: int) -> np.ndarray:
    lengths, is_training = decompress_matrix(documents)
    return _extract_ngrams(documents, tokens, order).compress(
        np.repeat(is_training > 0, lengths), axis=1
    )


def _find_skewed_prefixes(
    blocks: DataFrame, order: int, shard_tokens: int, frequencies: WordFrequencies
) -> list[tuple[list[int], int]]:
    """Return the contexts of two or more words that occur more than `shard_tokens` times, with counts.

    Every word in such a context must also exceed that threshold, which prunes the candidates.
    """
    num_skewed_words = sum(
        num_words for count, num_words in frequencies.histogram if count > shard_tokens
    )
    if order == 2 or not num_skewed_words:
        return []

    def count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for documents, tokens in iter_rows(batches):
            paths = _extract_training_ngrams(documents, tokens, order - 1)
            for length in range(2, order):
                paths = paths[:, (paths[:length] < num_skewed_words).all(axis=0)]
                prefixes, inverse = trie.deduplicate_paths(paths[:length])
                yield [prefixes.T.tolist(), np.bincount(inverse)]

    counts = map_batches(
        blocks.select("documents", "tokens"),
        count_prefixes,
        "prefix array<bigint>, count bigint",
    )
    totals = counts.groupBy("prefix").agg(F.sum("count").alias("count"))
    return [
        tuple(row) for row in totals.filter(F.col("count") > shard_tokens).collect()
    ]


def _build_messages(block_id: int, shard_ids: np.ndarray, entries: np.ndarray) -> list:
    payloads = {
        shard_id: compress_sorted_matrix(entries.take(indices, axis=1))
        for shard_id, indices in group_by_receiver(shard_ids)
    }
    return [list(payloads), [block_id] * len(payloads), list(payloads.values())]


def _build_shard_trie(
    shard_id: int, partial_counts: Iterator[np.ndarray], sharding: Sharding
) -> list[trie.TrieLevel]:
    """Sum the per-block n-gram counts and build the trie. Each matrix holds paths, with counts in its last row."""
    shared_entries = np.pad(sharding.shared_paths(shard_id), ((0, 1), (0, 0)))
    entries = np.hstack(
        [arrays.downcast_ints(part) for part in chain([shared_entries], partial_counts)]
    )
    paths, inverse = trie.deduplicate_paths(entries[:-1])
    counts = np.bincount(inverse, entries[-1])
    del entries, inverse
    return trie.build_levels(paths, counts, sharding.corpus_counts)


def _answer_lookups(
    shard_id: int, levels: list[trie.TrieLevel], requests: Iterator[tuple]
) -> Iterator[list]:
    """Serve many blocks' requests per trie traversal, since their contexts and n-grams largely overlap."""
    for block_ids, requested_paths in _batch_lookups(requests):
        paths, inverse = trie.deduplicate_paths(np.hstack(requested_paths))
        codes = trie.walk(levels, paths).take(inverse, axis=1)
        end_offsets = np.cumsum([part.shape[1] for part in requested_paths])
        yield [
            [shard_id] * len(block_ids),
            block_ids,
            [compress_matrix(part) for part in np.hsplit(codes, end_offsets[:-1])],
        ]


def _batch_lookups(
    requests: Iterator[tuple],
) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Yield block ids and their requested paths in batches of about `_PATHS_PER_WALK` paths."""
    block_ids, requested_paths, num_paths = [], [], 0
    for _, block_id, content in requests:
        block_ids.append(block_id)
        requested_paths.append(arrays.downcast_ints(decompress_sorted_matrix(content)))
        num_paths += requested_paths[-1].shape[1]
        if num_paths >= _PATHS_PER_WALK:
            yield block_ids, requested_paths
            block_ids, requested_paths, num_paths = [], [], 0
    if block_ids:
        yield block_ids, requested_paths


def _score_block(block: pa.Table, responses: pa.Table, sharding: Sharding) -> list:
    """Score a block's documents by interpolating the probabilities returned by the shards.

    Responses are in request order, so the block's requests are recomputed to align them.
    """
    _, doc_ids, documents, tokens = next(iter_rows(block.to_batches()))
    paths, inverse = trie.deduplicate_paths(
        _extract_ngrams(documents, tokens, sharding.order)
    )
    codes = np.empty((2 * (sharding.order - 1), paths.shape[1]), np.uint8)
    response_by_shard = dict(zip(responses["shard"].to_pylist(), responses["content"]))
    for shard_id, indices in group_by_receiver(sharding.shard_of(paths)):
        codes[:, indices] = decompress_matrix(response_by_shard[shard_id].as_py())

    frequencies = sharding.frequencies
    lengths = decompress_matrix(documents)[0]
    counts = np.roll(frequencies.spans(paths[0])[1][inverse], -1)
    probs = unigram_probs = (counts + 1) / (frequencies.tokens + frequencies.words + 1)
    token_positions = arrays.positions_in_groups(lengths)
    for lag, level_codes in enumerate(np.split(codes, sharding.order - 1)):
        backoffs, discounted_probs = trie.PROBABILITIES[
            level_codes.take(np.roll(inverse, lag), axis=1)
        ]
        probs = np.where(
            token_positions >= lag, discounted_probs + backoffs * probs, probs
        )

    token_metrics = np.sign(counts), np.log10(unigram_probs), np.log10(probs)
    return [
        doc_ids,
        lengths,
        *(
            np.add.reduceat(metric, np.cumsum(lengths) - lengths)
            for metric in token_metrics
        ),
    ]
