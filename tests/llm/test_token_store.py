"""Tests for token files: exact round trips against the tokenizer, and random access."""

from __future__ import annotations

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tableferry.llm import jobs
from tableferry.llm.addressable_codes import AddressableCodes, TokenFile
from tableferry.llm.token_store import write_token_store
from tableferry.llm.tokenizing import TextEncoder
from tests.helpers import assert_rows_equal, row_multiset, table
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose, read_stored_rows

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"


def tokenizer_file(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def encoded(name, texts):
    encodings = Tokenizer.from_file(tokenizer_file(name)).encode_batch(
        texts, add_special_tokens=False
    )
    return [np.array([*encoding.ids, 1], "<u4").tobytes() for encoding in encodings]


@pytest.fixture(scope="module")
def encoders():
    tokenizer_json = Path(tokenizer_file(WORD_BPE)).read_text()
    return TextEncoder(tokenizer_json, max_memo_bytes=2000), Tokenizer.from_str(
        tokenizer_json
    )


@pytest.mark.parametrize(
    ("distinct", "levels"), [(1, 1), (256, 1), (257, 2), (70_000, 3)]
)
def test_addressable_codes_round_trip_with_random_access(distinct, levels):
    rng = np.random.default_rng(distinct)
    ids = rng.permutation(
        np.append(np.arange(distinct), rng.zipf(1.3, 200_000) % distinct) * 3
    ).astype(np.uint32)
    serialized = TokenFile(
        np.array([5]),
        np.array([False]),
        np.array([0, len(ids)]),
        AddressableCodes.of(ids),
    ).to_bytes()
    tokens = TokenFile.from_buffer(serialized, verify=True).tokens
    assert len(tokens.levels) == levels
    assert np.array_equal(tokens.decode(), ids)
    positions = rng.permutation(len(ids))
    assert np.array_equal(tokens.take(positions), ids[positions])
    with pytest.raises(IndexError):
        tokens.take([-1])
    for corrupted in (
        serialized[:-9],
        serialized[:-9] + b"\xff" + serialized[-8:],
        b"x" + serialized,
    ):
        with pytest.raises(ValueError, match="token file"):
            TokenFile.from_buffer(corrupted, verify=True)


EDGE_CASE_FRAGMENTS = [
    " ",
    *"\x01\n\x1c\x85\xa0",
    "\u0301",
    "Σ",
    "İ",
    "'s",
    "'",
    "s",
    "<|endoftext|>",
    "<|",
    "1",
    "é",
]


@settings(max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    assert encoder.is_wordwise
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_edge_case_rows_round_trip_across_multiple_files(
    spark, as_on_a_cluster, tmp_path, name
):
    rows = [(i * 7 % 200, prose(i)) for i in range(200)] + EDGE_CASE_ROWS
    store_dir = tmp_path / "my tokens"
    store = write_token_store(
        documents(spark, rows),
        str(store_dir),
        tokenizer_file(name),
        1,
        tokens_per_file=3000,
    )
    actual = sorted(store.documents().collect(), key=lambda row: row.start)
    doc_ids = [doc_id for doc_id, _ in rows]
    assert [row.doc_id for row in actual] == sorted(
        doc_ids, key=lambda doc_id: (doc_id is not None, doc_id or 0)
    )
    expected = zip(
        doc_ids, encoded(name, [text or "" for _, text in rows]), strict=True
    )
    assert row_multiset(
        [(row.doc_id, bytes(row.ids)) for row in actual]
    ) == row_multiset(list(expected))
    assert [row.start for row in actual] == np.cumsum(
        [0] + [row.n_tokens for row in actual[:-1]]
    ).tolist()

    stream = np.frombuffer(b"".join(row.ids for row in actual), "<u4")
    positions = [*range(0, len(stream), 997), len(stream) - 1]
    positions_df = table(
        spark,
        "position bigint",
        *[(pos,) for pos in [*positions, 0, -1, None, len(stream)]],
    )
    assert_rows_equal(
        store.tokens_at(positions_df), [(pos, stream[pos]) for pos in positions]
    )
    files = list(store_dir.rglob("part-*"))
    assert len(files) > 8
    assert sum(len(TokenFile.open(str(file)).tokens) for file in files) == len(stream)


def test_empty_table_produces_empty_store(spark, tmp_path):
    store = write_token_store(
        documents(spark, []), str(tmp_path / "store"), tokenizer_file(WORD_BPE), 1
    )
    assert store.documents().count() == 0


def test_token_ids_job_matches_tokenizer(spark, corpus_dir):
    doc_ids, texts = zip(
        *sorted(read_stored_rows(corpus_dir, "documents", "doc_id", "text")),
        strict=True,
    )
    expected, start = [], 0
    for doc_id, ids in zip(doc_ids, encoded(WORD_BPE, texts), strict=True):
        expected.append((doc_id, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert_rows_equal(jobs.token_ids(spark, str(corpus_dir)), expected)
