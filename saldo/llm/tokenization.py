"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

import codecs
import string
import struct
from collections.abc import Iterator
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from saldo.llm import arrays
from saldo.llm.corpus import text_or_empty
from saldo.llm.tasks import map_batches

TOKEN_ID_DTYPE = np.dtype("<u4")

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_SLICE_BYTES = 1 << 20
_REMEMBERED_WORDS = 250_000
_LONGEST_REMEMBERED = 32

# Byte classes that determine where a text can be split. Any byte that can start a UTF-8 whitespace
# character is treated as blank.
_OTHER, _LETTER, _STOP, _GAP, _BLANK = range(5)
_BYTE_CLASSES = np.full(256, _OTHER, np.uint8)
_BYTE_CLASSES[list(string.ascii_letters.encode())] = _LETTER
_BYTE_CLASSES[list(b".,;:!?")] = _STOP
_BYTE_CLASSES[[*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]] = _BLANK
_BYTE_CLASSES[list(b" \n")] = _GAP

# Byte-level vocabularies map non-printable Latin-1 bytes to code points starting at 256.
_BYTE_TO_CODEPOINT = dict(zip([*range(0x21), *range(0x7F, 0xA1), 0xAD], count(256)))
_BYTE_LEVEL_ALPHABET = "".join(
    chr(_BYTE_TO_CODEPOINT.get(byte, byte)) for byte in range(256)
)


def tokenize_documents(
    docs: DataFrame, tokenizer_file: str, *, piece_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split the ids into chunks of `piece_tokens`.

    Only a document's first chunk may be shorter. Returns `doc_id`, the chunk index `piece`, its
    `start` token offset in the document, its `length`, and the `ids` as little-endian 32-bit
    integers. `tokenizer_file` is a `tokenizers` definition that must be readable on the submitting
    machine. Special-token strings inside a text are encoded as ordinary text.

    Null or empty text yields only `end_id`. Duplicate rows and rows with null ids are all tokenized,
    empty input gives empty output, and other columns are ignored.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        encoder = _CachingEncoder(tokenizer_json.value)
        for batch in batches:
            for row_slice in arrays.slice_by_bytes(batch["text"], _SLICE_BYTES):
                ids, doc_ends = encoder.encode(batch["text"][row_slice])
                ids = np.insert(ids, doc_ends, end_id)
                doc_lengths = np.diff(doc_ends, prepend=0) + 1
                chunk_counts = -(-doc_lengths // piece_tokens)
                row_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
                chunk_indices = arrays.positions_in_groups(chunk_counts)
                stops = (
                    doc_lengths[row_indices]
                    - (chunk_counts[row_indices] - 1 - chunk_indices) * piece_tokens
                )
                starts = np.maximum(stops - piece_tokens, 0)
                packed_ids = _to_binary_array(
                    ids,
                    np.cumulative_sum(stops - starts, include_initial=True)
                    * TOKEN_ID_DTYPE.itemsize,
                )
                yield [
                    batch["doc_id"][row_slice].take(row_indices),
                    chunk_indices,
                    starts,
                    stops - starts,
                    packed_ids,
                ]

    return map_batches(
        docs.select("doc_id", text_or_empty().alias("text")),
        tokenize_batches,
        _PIECES_SCHEMA,
    )


class _CachingEncoder:
    """A tokenizer wrapper that caches the encoding of each distinct word.

    Byte-level BPE always starts a new token at a space or newline followed by a visible character,
    and at punctuation that follows a letter, so texts can safely be split there. Other tokenizer
    types receive unsplit texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        self._by_words = (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                token.special
                for token in self._tokenizer.get_added_tokens_decoder().values()
            )
        )
        self._merge = self._tokenizer.model.tokenize
        self._remembered: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the end offset of each text."""
        data, offsets = arrays.to_utf8_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_words:
            byte_classes = _BYTE_CLASSES.take(data)
            is_boundary[:-2] = (byte_classes[:-1] == _GAP) & (byte_classes[1:] < _GAP)
            is_boundary[1:-1] |= (byte_classes[:-1] == _LETTER) & (
                byte_classes[1:] == _STOP
            )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = _to_binary_array(data, boundaries).dictionary_encode()
        get_cached = self._remembered.get
        unique_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = pa.array(
            [get_cached(word) or self._work_out(word) for word in unique_words],
            pa.large_binary(),
        )
        id_bytes, id_offsets = arrays.to_utf8_buffer(encoded.take(words.indices))
        return (
            id_bytes.view(TOKEN_ID_DTYPE),
            id_offsets[np.searchsorted(boundaries, offsets[1:])]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _work_out(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if self._by_words and text.removeprefix(" ").isalpha():
            # The pre-tokenizer never splits a run of letters, so apply the BPE merges directly.
            ids = [
                token.id
                for token in self._merge(
                    codecs.charmap_decode(word, "strict", _BYTE_LEVEL_ALPHABET)[0]
                )
            ]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if (
            len(self._remembered) < _REMEMBERED_WORDS
            and len(word) <= _LONGEST_REMEMBERED
        ):
            self._remembered[word] = packed
        return packed


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
