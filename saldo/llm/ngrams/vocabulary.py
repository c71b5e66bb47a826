"""Encode texts as blocks of frequency-ranked word ids, with no limit on vocabulary size.

A block is a few megabytes of documents. Only its distinct words are shuffled for the vocabulary
lookup, so frequent words do not cause skew. Words are identified by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from saldo.llm import arrays
from saldo.llm.corpus import text_or_empty
from saldo.llm.ngrams.messages import (
    group_by_receiver,
    compress_matrix,
    decompress_matrix,
)
from saldo.llm.numbering import Histogram, number_by_size_desc
from saldo.llm.tasks import iter_rows, map_batches, map_cogroups
from saldo.sources.scratch import Scratch

# `documents` is a compressed matrix of each document's token count and training flag.
BLOCK_SCHEMA = "block bigint, doc_ids array<bigint>, documents binary, tokens binary"

_REQUEST_SCHEMA = "bucket bigint, block bigint, places binary, words binary"
_RESPONSE_SCHEMA = "block bigint, places binary, ids binary"
_BLOCK_BYTES = 5 << 20
_BUCKET_WORDS = 500_000
_END_TOKEN = b""


@dataclass(frozen=True)
class WordFrequencies:
    """The training count of every word id, stored as a histogram of the number of words per count.

    N tokens have fewer than sqrt(2 * N) distinct counts, so this is small enough to broadcast. Ids are
    assigned in descending order of frequency, and the id after the last represents all unknown words.
    """

    histogram: Histogram

    @property
    def words(self) -> int:
        return int(self._classes[1][-1])

    @property
    def tokens(self) -> int:
        return int(self._classes[2][-1])

    def spans(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's start position in the training tokens sorted by id, and its count."""
        counts, first_ids, first_positions = self._classes
        bins = np.searchsorted(first_ids, ids, "right") - 1
        return (
            first_positions[bins] + (ids - first_ids[bins]) * counts[bins],
            counts[bins],
        )

    def word_at(self, position: int) -> int:
        """Return the word id at `position` in the training tokens sorted by id, or the unknown id past the end."""
        counts, first_ids, first_positions = self._classes
        bin_index = np.searchsorted(first_positions, position, "right") - 1
        return int(
            first_ids[bin_index]
            + (
                counts[bin_index]
                and (position - first_positions[bin_index]) // counts[bin_index]
            )
        )

    @cached_property
    def _classes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        counts, num_words = np.array([*self.histogram, (0, 0)], np.int64).T
        return (
            counts,
            np.cumsum(num_words) - num_words,
            np.cumsum(num_words * counts) - num_words * counts,
        )


@dataclass(frozen=True)
class TokenizedTexts:
    """Materialized blocks whose tokens index a block-local dictionary of `words`, with training `counts`."""

    blocks: DataFrame
    listed_words: int

    @classmethod
    def of(
        cls, docs: DataFrame, is_training: Column, scratch: Scratch
    ) -> TokenizedTexts:
        training_flag = is_training.eqNullSafe(True).alias("training")
        texts = docs.select("doc_id", text_or_empty().alias("text"), training_flag)
        blocks, metrics = scratch.keep_and_measure(
            map_batches(
                texts, _split, f"{BLOCK_SCHEMA}, words array<bigint>, counts array<int>"
            ),
            listed=F.sum(F.size("words")),
        )
        return cls(blocks, metrics["listed"] or 0)

    def vocabulary(self, scratch: Scratch) -> tuple[DataFrame, WordFrequencies]:
        """Return a DataFrame mapping each training `word` to its `id`, and the frequencies of the ids."""
        word_counts = (
            self.blocks.select("counts", F.posexplode("words").alias("place", "word"))
            .select("word", F.col("counts")[F.col("place")].alias("count"))
            .filter("count > 0")
            .groupBy("word")
            .agg(F.sum("count").alias("count"))
        )
        ranked, histogram = number_by_size_desc(word_counts, "count", ["word"], scratch)
        return ranked.select(
            "row.word", F.col("position").alias("id")
        ), WordFrequencies(histogram)

    def encoded(self, vocabulary: DataFrame, vocab_size: int) -> DataFrame:
        """Return `BLOCK_SCHEMA` rows with tokens mapped to vocabulary ids. Unknown words get id `vocab_size`."""
        num_buckets = 1 + (self.listed_words + vocab_size) // _BUCKET_WORDS

        def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for batch in batches:
                for block_id, block_words in zip(
                    batch["block"].to_pylist(), batch["words"]
                ):
                    words = block_words.values.to_numpy()
                    for bucket, local_ids in group_by_receiver(words % num_buckets):
                        deltas = compress_matrix(np.diff(local_ids, prepend=0))
                        yield [
                            [bucket],
                            [block_id],
                            [deltas],
                            [words[local_ids].tobytes()],
                        ]

        def lookup_ids(bucket_requests: pa.Table, bucket_vocab: pa.Table) -> list:
            bucket_vocab = bucket_vocab.sort_by("word")
            words = np.append(bucket_vocab["word"], 2**63 - 1)
            ids = np.append(bucket_vocab["id"], vocab_size)
            payloads = []
            for request in bucket_requests["words"]:
                requested_words = np.frombuffer(request.as_py(), np.int64)
                indices = np.searchsorted(words, requested_words)
                payloads.append(
                    compress_matrix(
                        np.where(
                            words[indices] == requested_words, ids[indices], vocab_size
                        )
                    )
                )
            return [bucket_requests["block"], bucket_requests["places"], payloads]

        requests = map_batches(
            self.blocks.select("block", "words"), build_requests, _REQUEST_SCHEMA
        )
        bucketed_vocab = vocabulary.withColumn(
            "bucket", F.pmod("word", F.lit(num_buckets))
        )
        responses = map_cogroups(
            requests, bucketed_vocab, "bucket", lookup_ids, _RESPONSE_SCHEMA
        )
        return map_cogroups(
            self.blocks.drop("words", "counts"),
            responses,
            "block",
            _map_to_global_ids,
            BLOCK_SCHEMA,
        )


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    block_ids = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        for row_slice in arrays.slice_by_bytes(batch["text"], _BLOCK_BYTES):
            yield [[value] for value in (next(block_ids), *_block(batch[row_slice]))]


def _block(docs: pa.RecordBatch) -> tuple:
    row_indices, codes, dictionary = arrays.dictionary_encode_words(docs["text"])
    word_bytes = [
        _END_TOKEN,
        *dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False),
    ]
    word_hashes = np.fromiter(map(xxh64_intdigest, word_bytes), np.uint64).view(
        np.int64
    )
    lengths = np.bincount(row_indices, minlength=len(docs))
    tokens = np.insert(codes + 1, np.cumsum(lengths), 0)
    is_training = docs["training"].to_numpy(zero_copy_only=False)
    counts = np.bincount(
        tokens[np.repeat(is_training, lengths + 1)], minlength=len(word_hashes)
    )
    documents = compress_matrix(np.array([lengths + 1, is_training]))
    return (
        docs["doc_id"].to_pylist(),
        documents,
        compress_matrix(tokens),
        word_hashes,
        counts.astype(np.int32),
    )


def _map_to_global_ids(block: pa.Table, responses: pa.Table) -> list:
    mappings = [
        (np.cumsum(decompress_matrix(deltas)), decompress_matrix(ids)[0])
        for _, deltas, ids in iter_rows(responses.to_batches())
    ]
    local_ids, global_ids = np.hstack(mappings)
    local_to_global = np.empty(len(local_ids), np.int64)
    local_to_global[local_ids] = global_ids
    tokens = compress_matrix(
        local_to_global[decompress_matrix(block["tokens"][0].as_py())]
    )
    return [block["block"], block["doc_ids"], block["documents"], [tokens]]
