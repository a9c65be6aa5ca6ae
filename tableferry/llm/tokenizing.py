"""Encode texts as token ids, without truncation, using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from functools import cached_property
from itertools import batched
from typing import Any

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tableferry.llm.arrays import list_array, slice_by_size
from tableferry.llm.texts import (
    DictionaryEncodedWords,
    byte_lengths,
    find_vocabulary_indices,
)

MAX_CACHE_BYTES = 2**26

# The library returns on the order of a hundred bytes of metadata per token, so keep each call small.
_BYTES_PER_CALL = 2**16
_WORDS_PER_LINE = 64
_WORD_SEPARATOR = " \x01 "
_WORDWISE_NORMALIZERS = ("NFC", "NFD", "NFKC", "NFKD", "Lowercase", "StripAccents")
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_SPACE_SPLITTERS = ("Whitespace", "WhitespaceSplit", "BertPreTokenizer")
# The pre-tokenizer used by end-of-word BPE vocabularies. It keeps only pieces without whitespace.
_KEEP_WORD_PIECES = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


class TextEncoder:
    """Encodes each full text to the same ids as the tokenizer does with ``add_special_tokens=False``.

    If the tokenizer splits on whitespace and discards it, a text's ids are the concatenated ids of its words.
    In that case each distinct word is encoded once and cached, up to ``max_memo_bytes`` per worker.
    """

    def __init__(
        self, tokenizer_json: str, max_memo_bytes: int = MAX_CACHE_BYTES
    ) -> None:
        self.is_wordwise = _is_wordwise(json.loads(tokenizer_json))
        self._definition = tokenizer_json
        self._max_memo_bytes = max_memo_bytes
        self._memo: tuple[pa.Array, pa.ListArray] | None = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, and the offsets that delimit each text."""
        if self.is_wordwise:
            words = DictionaryEncodedWords.of(texts)
            id_lists = self._encode_words(words.distinct).take(words.codes)
            bounds = words.bounds
        else:
            id_lists = self._encode_each(texts)
            bounds = np.arange(len(texts) + 1)
        return id_lists.flatten().to_numpy().astype(
            np.uint32
        ), id_lists.offsets.to_numpy()[bounds].astype(np.int64)

    def _encode_words(self, distinct_words: pa.Array) -> pa.ListArray:
        cached_words, ids = self._memo or (
            distinct_words[:0],
            pa.array([], self._id_lists),
        )
        indices = find_vocabulary_indices(cached_words, distinct_words)
        new_words = distinct_words.filter(indices < 0)
        indices[indices < 0] = len(cached_words) + np.arange(len(new_words))
        word_slices = slice_by_size(byte_lengths(new_words), _BYTES_PER_CALL)
        ids = pa.concat_arrays(
            [
                ids,
                *[
                    self._encode_together(new_words[word_slice])
                    for word_slice in word_slices
                ],
            ]
        )
        if cached_words.nbytes + new_words.nbytes + ids.nbytes <= self._max_memo_bytes:
            self._memo = pa.concat_arrays([cached_words, new_words]), ids
        return ids.take(indices)

    def _encode_together(self, words: pa.Array) -> pa.ListArray:
        """Encode words in separator-delimited lines, since the overhead per input exceeds the cost of one word."""
        lines = [
            _WORD_SEPARATOR.join([*line, ""])
            for line in batched(words.to_pylist(), _WORDS_PER_LINE)
        ]
        encoded = self._encode_each(pa.array([_WORD_SEPARATOR, *lines]))
        separator_ids = encoded[0].as_py()
        ids = encoded[1:].flatten().to_numpy()
        if len(separator_ids) != 1 or len(
            word_ends := np.flatnonzero(ids == separator_ids[0])
        ) != len(words):
            return self._encode_each(words)
        return list_array(
            np.delete(ids, word_ends),
            np.append(0, word_ends - np.arange(len(word_ends))),
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        chunks = [pa.array([], self._id_lists)]
        for text_slice in slice_by_size(byte_lengths(texts) + 16, _BYTES_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                texts[text_slice].to_pylist(), add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], self._id_lists)
            )
        return pa.concat_arrays(chunks)

    @cached_property
    def _id_lists(self) -> pa.DataType:
        return pa.list_(
            pa.uint16()
            if max(self._tokenizer.get_vocab().values()) < 2**16
            else pa.uint32()
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _is_wordwise(config: dict[str, Any]) -> bool:
    """Return whether every pipeline step is known to process whitespace-separated words independently."""
    normalizers = _get_pipeline_steps(config.get("normalizer"), "normalizers")
    splitter, *remaining_steps = _get_pipeline_steps(
        config.get("pre_tokenizer"), "pretokenizers"
    ) or [{"type": None}]
    return (
        all(
            step["type"] in _WORDWISE_NORMALIZERS or step == _COLLAPSE_WHITESPACE
            for step in normalizers
        )
        and (splitter["type"] in _SPACE_SPLITTERS or splitter == _KEEP_WORD_PIECES)
        and all(
            step["type"] in ("ByteLevel", "Digits", "Punctuation")
            for step in remaining_steps
        )
        and all(
            token["content"].split() == [token["content"]]
            for token in config.get("added_tokens", [])
        )
        and not config["model"].get("dropout")
    )


def _get_pipeline_steps(
    component: dict[str, Any] | None, steps_key: str
) -> list[dict[str, Any]]:
    return component.get(steps_key, [component]) if component else []
