"""Partition n-grams into evenly sized shards, regardless of skew in word or phrase frequency.

Conceptually, the training tokens are sorted by word id and range-partitioned into equal shards. An
n-gram is assigned to one of the positions of its first word, chosen by a hash of its first two words.
A rare word therefore stays in one shard, while a frequent one is spread over many. A prefix that
would exceed a shard's capacity on its own is *skewed*, and the next word is added to the hash as a salt.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from saldo.llm.arrays import splitmix64
from saldo.llm.ngrams.vocabulary import WordFrequencies


@dataclass(frozen=True)
class Sharding:
    """Assigns n-grams to shards.

    `crowded` lists the skewed prefixes with their counts. For each prefix length, there are fewer
    skewed prefixes than shards.
    """

    order: int
    shard_tokens: int
    frequencies: WordFrequencies
    crowded: list[tuple[list[int], int]]

    @property
    def shards(self) -> int:
        return self.frequencies.tokens // self.shard_tokens + 1

    def shard_of(self, paths: np.ndarray) -> np.ndarray:
        keys = _compute_prefix_keys(paths[:2])
        skewed_indices = np.arange(len(keys))
        for word_ids in paths[2:]:
            skewed_indices = skewed_indices[
                self._crowded_counts(keys[skewed_indices]) > 0
            ]
            keys[skewed_indices] = splitmix64(
                keys[skewed_indices] + word_ids[skewed_indices]
            )
        starts, counts = self.frequencies.spans(paths[0])
        return (starts + keys % np.maximum(counts, 1)) // self.shard_tokens

    def shared_paths(self, shard_id: int) -> np.ndarray:
        """Return the contexts that this shard may share with others, padded with the unknown word id.

        The shard needs them to serve lookups of unseen n-grams, even if none of their training n-grams
        were assigned to it.
        """
        bounds = (shard_id * self.shard_tokens, (shard_id + 1) * self.shard_tokens - 1)
        boundary_words = {self.frequencies.word_at(position) for position in bounds}
        prefixes = [[word] for word in boundary_words] + [
            prefix for prefix, _ in self.crowded if prefix[0] in boundary_words
        ]
        padding = [self.frequencies.words] * self.order
        return np.array([prefix + padding[len(prefix) :] for prefix in prefixes]).T

    def corpus_counts(
        self, prefixes: np.ndarray, shard_counts: np.ndarray
    ) -> np.ndarray:
        """Return the corpus-wide count of each prefix, given its count in one shard."""
        if len(prefixes) == 1:
            return self.frequencies.spans(prefixes[0])[1]
        if len(prefixes) == self.order:
            return shard_counts
        return np.maximum(
            shard_counts, self._crowded_counts(_compute_prefix_keys(prefixes))
        )

    def _crowded_counts(self, keys: np.ndarray) -> np.ndarray:
        skewed_keys, counts = self._crowded_by_key
        indices = np.searchsorted(skewed_keys, keys)
        return np.where(skewed_keys[indices] == keys, counts[indices], 0)

    @cached_property
    def _crowded_by_key(self) -> np.ndarray:
        entries = sorted(
            (_compute_prefix_keys(np.array([prefix]).T)[0], count)
            for prefix, count in self.crowded
        )
        return np.array([*entries, (2**63 - 1, 0)], np.int64).T.copy()


def _compute_prefix_keys(prefixes: np.ndarray) -> np.ndarray:
    keys = splitmix64(prefixes[0])
    for word_ids in prefixes[1:]:
        keys = splitmix64(keys + word_ids)
    return keys
