"""One shard of the model: a trie whose levels are Elias-Fano sequences in a memory-mapped file.

The layout follows Pibiri and Venturini, "Efficient data structures for massive n-gram datasets",
SIGIR 2017. The children of a context are stored contiguously, delimited by two monotone pointers.
Their ids are offset by the last value of the previous context, so each level is a single ascending
sequence and a word is found by a successor search relative to its context.

N-grams are passed as *paths*: a matrix of word ids with one column per n-gram and one row per level.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs

from saldo.llm import arrays
from saldo.llm.ngrams.elias_fano import EliasFano

# Codebook mapping one-byte codes to probabilities. Resolution is finest near 1; the last code maps to 0.
_CODES_PER_ROOT = 64
CERTAIN, IMPOSSIBLE = 0, 255
PROBABILITIES = np.append(10.0 ** -((np.arange(IMPOSSIBLE) / _CODES_PER_ROOT) ** 2), 0)


class TrieLevel(NamedTuple):
    """One trie level: the children of each node (context) in the previous level.

    `shares` holds each word's quantized discounted probability and `backoffs` each context's quantized
    backoff weight: P(word | context) = discounted probability + backoff * P(word | shorter context).
    The first level only indexes the contexts and has no codes.
    """

    pointers: EliasFano
    words: EliasFano
    backoffs: np.ndarray
    shares: np.ndarray


def backoff_weight(context_counts: np.ndarray) -> np.ndarray:
    """Return Witten-Bell backoff weights, estimating the number of distinct successors by Heaps' law.

    A context seen c times is assumed to have 4 * c ** 0.75 distinct successors. The weight therefore
    depends only on its count, so shards that share a very frequent context exchange no other statistics.
    """
    return 4 / (4 + np.sqrt(np.sqrt(context_counts)))


def quantize(probabilities: np.ndarray) -> np.ndarray:
    codes = np.rint(
        _CODES_PER_ROOT
        * np.sqrt(-np.log10(np.maximum(probabilities, PROBABILITIES[-2])))
    )
    return np.where(probabilities > 0, codes, IMPOSSIBLE).astype(np.uint8)


def deduplicate_paths(paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct paths in ascending order and the index of each input path among them."""
    keys = np.zeros(paths.shape[1], np.int64)
    for word_ids in paths:
        radix = int(word_ids.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * radix >= 2**63:
            keys = np.unique_inverse(keys).inverse_indices
        keys = keys * radix + word_ids
    unique_keys, inverse = np.unique_inverse(keys)
    unique_indices = np.empty(len(unique_keys), np.int64)
    unique_indices[inverse] = np.arange(len(inverse))
    return paths.take(unique_indices, axis=1), inverse


def build_levels(
    paths: np.ndarray,
    counts: np.ndarray,
    get_corpus_counts: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> list[TrieLevel]:
    """Build the trie levels from sorted, distinct paths, as returned by `deduplicate_paths`.

    `get_corpus_counts` converts shard-local prefix counts to corpus-wide counts.
    """
    levels = []
    is_new_prefix = np.zeros(len(counts), bool)
    contexts, context_counts = np.array([0]), None
    for depth, word_ids in enumerate(paths):
        is_new_prefix |= arrays.run_start_mask(word_ids)
        nodes = np.flatnonzero(is_new_prefix)
        pointers = np.append(np.cumsum(is_new_prefix)[contexts] - 1, len(nodes))
        num_children = np.diff(pointers)
        words = word_ids[nodes] + 1
        base_offsets = np.cumulative_sum(
            words[pointers[1:-1] - 1], include_initial=True
        )
        node_counts = get_corpus_counts(
            paths[: depth + 1].take(nodes, axis=1), np.add.reduceat(counts, nodes)
        )
        backoffs = discounted_probs = np.empty(0)
        if depth:
            backoffs = backoff_weight(context_counts)
            discounted_probs = node_counts * np.repeat(
                (1 - backoffs) / np.maximum(context_counts, 1), num_children
            )
        encoded_words = EliasFano.of(
            np.append(0, words + np.repeat(base_offsets, num_children))
        )
        levels.append(
            TrieLevel(
                EliasFano.of(pointers),
                encoded_words,
                quantize(backoffs),
                quantize(discounted_probs),
            )
        )
        contexts, context_counts = nodes, node_counts
    return levels


def walk(levels: list[TrieLevel], paths: np.ndarray) -> np.ndarray:
    """Look up paths, returning a row of backoff codes and one of probability codes per level after the first.

    An unseen context gets a backoff weight of 1. A prefix shared by adjacent paths is searched only once.
    """
    num_paths = paths.shape[1]
    codes = []
    nodes = np.zeros(num_paths, np.int64)
    is_new_prefix = np.zeros(num_paths, bool)
    for depth, (level, word_ids) in enumerate(zip(levels, paths)):
        is_new_prefix |= arrays.run_start_mask(word_ids)
        lookup_indices = np.flatnonzero(is_new_prefix & (nodes >= 0))
        is_context_start = arrays.run_start_mask(nodes[lookup_indices])
        parents = nodes[lookup_indices[is_context_start]]
        parent_indices = np.cumsum(is_context_start) - 1
        starts = level.pointers.at(parents)
        ends = level.pointers.at(parents + 1)
        positions, is_equal = level.words.successors(
            level.words.at(starts)[parent_indices] + word_ids[lookup_indices] + 1
        )
        matched_nodes = np.full(num_paths, -1)
        matched_nodes[lookup_indices] = np.where(
            is_equal & (positions <= ends[parent_indices]), positions - 1, -1
        )
        contexts = nodes
        nodes = matched_nodes[is_new_prefix][np.cumsum(is_new_prefix) - 1]
        if depth:
            codes.append(np.where(contexts >= 0, level.backoffs[contexts], CERTAIN))
            codes.append(np.where(nodes >= 0, level.shares[nodes], IMPOSSIBLE))
    return np.array(codes)


def save(levels: list[TrieLevel], path: str) -> None:
    """Write the levels to an uncompressed Arrow file, with one column per level and one value per array."""

    def serialize_sequence(sequence: EliasFano) -> list[bytes]:
        return [
            bytes([sequence.low_bits]),
            sequence.lows.tobytes(),
            sequence.highs.tobytes(),
        ]

    table = pa.table(
        {
            f"level_{depth}": [
                *serialize_sequence(pointers),
                *serialize_sequence(words),
                backoffs.tobytes(),
                discounted_probs.tobytes(),
            ]
            for depth, (pointers, words, backoffs, discounted_probs) in enumerate(
                levels
            )
        }
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, table.schema) as writer:
        writer.write_table(table)
    write_file_atomically(path, sink.getvalue())


def load(path: str) -> list[TrieLevel]:
    """Load the levels as zero-copy views of the file, without decoding them."""

    def deserialize_sequence(
        low_bits: np.ndarray, lows: np.ndarray, highs: np.ndarray
    ) -> EliasFano:
        return EliasFano(int(low_bits[0]), lows, highs)

    levels = []
    for column in pa.ipc.open_file(map_file(path)).read_all().columns:
        buffers = [np.frombuffer(value.as_buffer(), np.uint8) for value in column]
        levels.append(
            TrieLevel(
                deserialize_sequence(*buffers[:3]),
                deserialize_sequence(*buffers[3:6]),
                *buffers[6:],
            )
        )
    return levels


def write_file_atomically(path: str, content: bytes | pa.Buffer) -> None:
    """Write to a temporary file and rename it, so failed or duplicate task attempts cannot corrupt `path`."""
    filesystem, resolved_path = _resolve_filesystem(path)
    temp_path = f"{resolved_path}.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path) as stream:
        stream.write(content)
    filesystem.move(temp_path, resolved_path)


def map_file(path: str) -> pa.Buffer:
    """Memory-map a file on a locally mounted file system, or read it into memory from a remote store."""
    filesystem, resolved_path = _resolve_filesystem(path)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    with (
        pa.memory_map(resolved_path)
        if is_local
        else filesystem.open_input_file(resolved_path)
    ) as file:
        return file.read_buffer()


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and a path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), path.removeprefix("file:")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
