"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) and the token file format that stores them.

Token ids are assigned codes by descending frequency, and each code is split into bytes. Level 0 stores the
lowest byte of every token, level 1 the next byte of those that need one, and so on. Each level has a continuation
bitmap, and a token's rank (the number of set bits before it) is its position on the next level. A rank
directory gives that rank in constant time, so any token can be read without decoding its neighbours.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from itertools import batched

import numpy as np

from tableferry.llm.arrays import lengths_to_offsets

_MAGIC = b"TOKDAC01"
_WORDS_PER_SUPERBLOCK = 1024
_FILE_SECTIONS = ("<i8", "?", "<i8", "<u4")
_LEVEL_SECTIONS = ("u1", "<u8", "<i8", "<u2")


@dataclass(frozen=True)
class Level:
    """One byte per token, plus the continuation bitmap and its ranks per superblock and per word within each."""

    chunks: np.ndarray
    bitmap: np.ndarray
    superblock_ranks: np.ndarray
    word_ranks: np.ndarray

    @classmethod
    def of(cls, chunks: np.ndarray, continuation_mask: np.ndarray) -> Level:
        packed = np.packbits(continuation_mask, bitorder="little")
        bitmap = np.pad(packed, (0, -len(packed) % 8)).view("<u8")
        ranks = lengths_to_offsets(np.bitwise_count(bitmap))[:-1]
        superblock_ranks = ranks[::_WORDS_PER_SUPERBLOCK]
        word_ranks = (
            ranks - np.repeat(superblock_ranks, _WORDS_PER_SUPERBLOCK)[: len(ranks)]
        )
        return cls(chunks, bitmap, superblock_ranks, word_ranks.astype(np.uint16))

    def follow(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the continuation mask for ``positions`` and the next-level positions of the continuing tokens."""
        word_indices = positions >> 6
        bit_masks = np.uint64(1) << (positions & 63).astype(np.uint64)
        continuation_mask = self.bitmap[word_indices] & bit_masks != 0
        word_indices = word_indices[continuation_mask]
        bit_masks = bit_masks[continuation_mask]
        base_ranks = (
            self.superblock_ranks[word_indices // _WORDS_PER_SUPERBLOCK]
            + self.word_ranks[word_indices]
        )
        return continuation_mask, base_ranks + np.bitwise_count(
            self.bitmap[word_indices] & (bit_masks - np.uint64(1))
        )


@dataclass(frozen=True)
class AddressableCodes:
    """An encoded sequence of token ids. ``symbols`` lists the distinct ids, most frequent first."""

    symbols: np.ndarray
    levels: tuple[Level, ...]

    @classmethod
    def of(cls, ids: np.ndarray) -> AddressableCodes:
        counts = np.bincount(ids)
        symbols = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        code_by_id = np.zeros(
            len(counts), np.uint16 if len(symbols) <= 2**16 else np.uint32
        )
        code_by_id[symbols] = np.arange(len(symbols))
        remaining_bits, levels = code_by_id[ids], []
        while (continuation_mask := remaining_bits > 255).any():
            levels.append(Level.of(remaining_bits.astype(np.uint8), continuation_mask))
            remaining_bits = remaining_bits[continuation_mask] >> 8
        return cls(
            symbols.astype(np.uint32),
            (*levels, Level.of(remaining_bits.astype(np.uint8), continuation_mask[:0])),
        )

    def __len__(self) -> int:
        return len(self.levels[0].chunks)

    def take(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at ``positions``, reading only a few bytes for each."""
        level_positions = np.asarray(positions, np.int64)
        if len(
            level_positions
        ) and not 0 <= level_positions.min() <= level_positions.max() < len(self):
            raise IndexError(f"positions must be from 0 and below {len(self)}")
        codes = np.zeros(len(level_positions), np.int64)
        pending_indices = np.arange(len(level_positions))
        for depth, level in enumerate(self.levels):
            codes[pending_indices] |= (
                level.chunks[level_positions].astype(np.int64) << 8 * depth
            )
            if level is not self.levels[-1]:
                continuation_mask, level_positions = level.follow(level_positions)
                pending_indices = pending_indices[continuation_mask]
        return self.symbols[codes]

    def decode(self) -> np.ndarray:
        """Decode all token ids in order. Levels preserve token order, so no rank lookups are needed."""
        codes = self.levels[-1].chunks.astype(np.uint32)
        for level in reversed(self.levels[:-1]):
            continuation_mask = np.unpackbits(
                level.bitmap.view(np.uint8), count=len(level.chunks), bitorder="little"
            )
            high_bits = codes << 8
            codes = level.chunks.astype(np.uint32)
            codes[np.flatnonzero(continuation_mask.view(bool))] |= high_bits
        return self.symbols[codes]


@dataclass(frozen=True)
class TokenFile:
    """A file of complete documents, where document ``d`` spans tokens ``bounds[d]:bounds[d + 1]``.

    The on-disk format is little-endian and 8-byte aligned. The magic bytes are followed by the CRC-32 of
    all sections, the section count and the section sizes, as 64-bit integers. The sections are this class's
    three arrays, the symbols, and the four arrays of each level. Bytes after the last section are ignored.
    """

    doc_ids: np.ndarray
    id_is_null: np.ndarray
    bounds: np.ndarray
    tokens: AddressableCodes

    def to_bytes(self) -> bytes:
        arrays = [self.doc_ids, self.id_is_null, self.bounds, self.tokens.symbols]
        for level in self.tokens.levels:
            arrays += [
                level.chunks,
                level.bitmap,
                level.superblock_ranks,
                level.word_ranks,
            ]
        sections = [
            np.asarray(array, dtype).tobytes()
            for array, dtype in zip(
                arrays, _get_section_dtypes(len(arrays)), strict=True
            )
        ]
        body = b"".join(section + bytes(-len(section) % 8) for section in sections)
        return (
            _MAGIC
            + np.array(
                [zlib.crc32(body), len(sections), *map(len, sections)], "<i8"
            ).tobytes()
            + body
        )

    @classmethod
    def from_buffer(
        cls, buffer: bytes | memoryview | np.ndarray, *, verify: bool = False
    ) -> TokenFile:
        """Return a zero-copy view of a serialized file. Only the header is read unless ``verify`` is set."""
        raw = np.frombuffer(buffer, np.uint8)
        if raw[:8].tobytes() != _MAGIC:
            raise ValueError("not a token file")
        checksum, num_sections = raw[8:24].view("<i8")
        sizes = raw[24 : 24 + 8 * num_sections].view("<i8")
        offsets = 24 + 8 * num_sections + lengths_to_offsets(sizes + -sizes % 8)
        if offsets[-1] > len(raw) or (
            verify and zlib.crc32(raw[offsets[0] : offsets[-1]]) != checksum
        ):
            raise ValueError("the token file is damaged")
        arrays = [
            raw[start : start + size].view(dtype)
            for start, size, dtype in zip(
                offsets, sizes, _get_section_dtypes(num_sections)
            )
        ]
        (doc_ids, id_is_null, bounds, symbols), *levels = batched(arrays, 4)
        return cls(
            doc_ids,
            id_is_null,
            bounds,
            AddressableCodes(symbols, tuple(Level(*level) for level in levels)),
        )

    @classmethod
    def open(cls, path: str) -> TokenFile:
        """Memory-map a token file, as a training job would."""
        return cls.from_buffer(np.memmap(path, np.uint8, "r"))


def _get_section_dtypes(num_sections: int) -> tuple[str, ...]:
    return _FILE_SECTIONS + _LEVEL_SECTIONS * (num_sections // 4 - 1)
