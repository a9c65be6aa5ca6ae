"""Lossless tokenizers, whose tokens reproduce the text byte for byte so that each maps to a byte range.

All of them encode text with a leading space, matching SentencePiece's default behavior.
"""

from __future__ import annotations

import json
import os
import re
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tableferry.llm.arrays import lengths_to_offsets, row_sums, slice_by_size
from tableferry.llm.texts import SPACE, byte_lengths, find_vocabulary_indices

MAX_CACHE_BYTES = 2**26

# Keep calls small, since the libraries return much more data per token than just its id.
_BYTES_PER_CALL = 2**16
# Bytes that map to themselves in a byte-level vocabulary. The rest map to consecutive code points from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_PIECE_SPACE = "\u2581"


class LosslessTokenizer(ABC):
    """Base class for tokenizers that store their model file's content and load it lazily on the worker."""

    def __init__(self, content: bytes) -> None:
        self._content = content

    def __getstate__(self) -> dict[str, bytes]:
        return {"_content": self._content}

    @property
    @abstractmethod
    def spellings(self) -> pa.Array:
        """The bytes of each token, indexed by token id."""

    @property
    @abstractmethod
    def splits_at_words(self) -> bool:
        """Whether splitting a text between a visible ASCII character and a following space preserves its token ids."""

    @abstractmethod
    def _ids(self, texts: list[str]) -> list[list[int]]:
        """Return the token ids of space-prefixed texts."""

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode space-prefixed texts, given as bytes. A text that does not round-trip gets an empty id list."""
        list_type = pa.list_(
            pa.uint16() if len(self.spellings) <= 2**16 else pa.uint32()
        )
        chunks = [pa.array([], list_type)]
        for row_slice in slice_by_size(byte_lengths(texts) + 16, _BYTES_PER_CALL):
            ids = pa.array(
                self._ids(texts[row_slice].cast(pa.string()).to_pylist()), list_type
            )
            decoded = pc.binary_join(
                pa.ListArray.from_arrays(ids.offsets, self.spellings.take(ids.values)),
                b"",
            )
            chunks.append(
                pc.if_else(
                    pc.equal(decoded, texts[row_slice]), ids, pa.scalar([], list_type)
                )
            )
        return pa.concat_arrays(chunks)


class ByteLevelTokenizer(LosslessTokenizer):
    """A byte-level tokenizer loaded from the JSON format of the ``tokenizers`` library."""

    @cached_property
    def spellings(self) -> pa.Array:
        non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        byte_decoder = {256 + index: byte for index, byte in enumerate(non_printable)}
        vocab = self._tokenizer.get_vocab()
        token_bytes = [b""] * (max(vocab.values()) + 1)
        for token, token_id in vocab.items():
            token_bytes[token_id] = token.translate(byte_decoder).encode(
                "latin-1", "ignore"
            )
        return pa.array(token_bytes, pa.binary())

    @cached_property
    def splits_at_words(self) -> bool:
        config = json.loads(self._content)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        return (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not config.get("normalizer")
            and not config["model"].get("dropout")
            and all(token["special"] for token in config.get("added_tokens", []))
        )

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer


class SentencePieceTokenizer(LosslessTokenizer):
    """A SentencePiece model that prepends a space to each text."""

    @cached_property
    def spellings(self) -> pa.Array:
        def decode_token(token_id: int) -> bytes:
            piece = self._model.id_to_piece(token_id)
            is_byte = self._model.is_byte(token_id)
            return (
                bytes.fromhex(piece[3:5])
                if is_byte
                else piece.replace(_PIECE_SPACE, " ").encode()
            )

        return pa.array(
            map(decode_token, range(self._model.get_piece_size())), pa.binary()
        )

    @cached_property
    def splits_at_words(self) -> bool:
        return not any(
            re.search(rb"[!-~] ", token_bytes)
            for token_bytes in self.spellings.to_pylist()
        )

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode([text[1:] for text in texts], num_threads=1)

    @cached_property
    def _model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content)


def load_tokenizer(content: bytes) -> LosslessTokenizer:
    """Load a tokenizer from the content of a ``tokenizers`` JSON file or a SentencePiece model file."""
    return (
        ByteLevelTokenizer(content)
        if re.match(rb'\s*\{\s*"', content)
        else SentencePieceTokenizer(content)
    )


class JointEncoder:
    """Encodes texts with multiple tokenizers, producing the same ids as encoding each text in full.

    If every tokenizer splits at word boundaries, each distinct word is encoded once and cached, up to
    ``max_memo_bytes`` per worker.
    """

    def __init__(
        self,
        tokenizers: Sequence[LosslessTokenizer],
        max_memo_bytes: int = MAX_CACHE_BYTES,
    ) -> None:
        self._tokenizers = tokenizers
        self._max_memo_bytes = max_memo_bytes
        self._memo: list[pa.Array] = []

    def encode(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return a flat array of token ids and the per-text offsets into it, for each tokenizer.

        A text gets no ids if it is empty or fails to round-trip through any one of the tokenizers.
        """
        words, word_offsets = _split_words(
            texts, all(tokenizer.splits_at_words for tokenizer in self._tokenizers)
        )
        dict_encoded = words.dictionary_encode()
        codes, id_lists = dict_encoded.indices.to_numpy(), self._encode_words(
            dict_encoded.dictionary
        )
        is_lossy_word = np.any(
            [ids.value_lengths().to_numpy() == 0 for ids in id_lists], axis=0
        )
        is_lossless_text = row_sums(is_lossy_word[codes], word_offsets, np.int64) == 0
        word_counts = np.diff(word_offsets)
        codes, word_offsets = codes[
            np.repeat(is_lossless_text, word_counts)
        ], lengths_to_offsets(word_counts * is_lossless_text)
        ids_per_word = [ids.take(codes) for ids in id_lists]
        return [
            (ids.flatten().to_numpy(), ids.offsets.to_numpy()[word_offsets])
            for ids in ids_per_word
        ]

    def _encode_words(self, distinct_words: pa.Array) -> list[pa.ListArray]:
        cache = self._memo or [
            distinct_words[:0],
            *(tokenizer.encode(distinct_words[:0]) for tokenizer in self._tokenizers),
        ]
        indices = find_vocabulary_indices(cache[0], distinct_words)
        uncached_words = distinct_words.filter(indices < 0)
        indices[indices < 0] = len(cache[0]) + np.arange(len(uncached_words))
        new_entries = [
            uncached_words,
            *(tokenizer.encode(uncached_words) for tokenizer in self._tokenizers),
        ]
        cache = [
            pa.concat_arrays(chunks) for chunks in zip(cache, new_entries, strict=True)
        ]
        if sum(column.nbytes for column in cache) <= self._max_memo_bytes:
            self._memo = cache
        return [ids.take(indices) for ids in cache[1:]]


def _split_words(texts: pa.Array, should_split: bool) -> tuple[pa.Array, np.ndarray]:
    """Prepend a space to each text and optionally split it into words. Return the words and per-text offsets."""
    lengths = byte_lengths(texts)
    joined = b"".join(
        b" " + text for text in texts.cast(pa.large_binary()).to_pylist() if text
    )
    data = np.frombuffer(joined, np.uint8)
    text_offsets = lengths_to_offsets(lengths + (lengths > 0))
    is_start = np.zeros(len(data) + 1, bool)
    if should_split:
        is_start[1:-1] = (data[1:] == SPACE) & (data[:-1] > SPACE) & (data[:-1] < 0x7F)
        # Keep a trailing space attached to the last word, since on its own it would encode as an empty text.
        is_start[text_offsets - 1] = False
    is_start[text_offsets] = True
    starts = np.flatnonzero(is_start).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(joined)]
    )
    return words, np.searchsorted(starts, text_offsets)
