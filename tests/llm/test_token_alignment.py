"""Tests comparing token alignment byte by byte with the tokenizer libraries' full-text encodings."""

from __future__ import annotations

import hashlib
import json
import os
from collections import Counter
from functools import cache
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tableferry.llm import jobs
from tableferry.llm.arrays import lengths_to_offsets
from tableferry.llm.lockstep import TokenBatch, align_tokens
from tableferry.llm.spelling_tokenizers import JointEncoder, load_tokenizer
from tableferry.llm.token_alignment import align_tokenizers
from tests.helpers import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose, read_stored_rows

TOKENIZER_FILES = [
    str(Path(os.environ["TOKENIZER_DIR"], name)) for name in jobs.ALIGNED_FILES
]
EDGE_CASE_TEXTS = [
    " ",
    "a ",
    " a",
    "a  b   ",
    "a \n b\t c",
    "x\u2581y",
    "<s>a</s> <unk> <0x41>",
    "it 's\u3000 so\u0085 é",
]


@cache
def libraries():
    hf_tokenizer = Tokenizer.from_file(TOKENIZER_FILES[0])
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer, SentencePieceProcessor(model_file=TOKENIZER_FILES[1])


@cache
def tokenizers():
    return [load_tokenizer(Path(path).read_bytes()) for path in TOKENIZER_FILES]


def reference_tokens(text):
    """Return a list of (token ID, byte length) pairs for each of the two tokenizers."""
    if not text or "\u2581" in text:
        return [], []
    hf_tokenizer, sp_model = libraries()
    encoding = hf_tokenizer.encode(" " + text, add_special_tokens=False)
    piece_ids = sp_model.encode(text)
    sizes = [
        (
            1
            if sp_model.is_byte(n)
            else len(sp_model.id_to_piece(n).replace("\u2581", " ").encode())
        )
        for n in piece_ids
    ]
    return list(zip(encoding.ids, map(len, encoding.tokens))), list(
        zip(piece_ids, sizes)
    )


def reference_links(a, b):
    """Return each link's group, token indices, token IDs and byte span, based on the token pair covering each byte."""
    byte_to_token = [
        [index for index, (_, size) in enumerate(side) for _ in range(size)]
        for side in (a, b)
    ]
    links, group, start = [], 0, 0
    for (a_index, b_index), overlap in groupby(zip(*byte_to_token, strict=True)):
        group += bool(links) and links[-1][1] != a_index and links[-1][2] != b_index
        links.append(
            (
                group,
                a_index,
                b_index,
                a[a_index][0],
                b[b_index][0],
                start,
                start := start + len(list(overlap)),
            )
        )
    return links


def reference_report(rows):
    """Yield each row's ID, token/group/link counts, serialized groups, best-link count and sum of pair counts."""
    tokens = [reference_tokens(text) for _, text in rows]
    links_per_doc = [reference_links(*sides) for sides in tokens]
    counts = Counter(link[3:5] for links in links_per_doc for link in links)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    for (doc_id, _), (a, b), links in zip(rows, tokens, links_per_doc, strict=True):
        groups = [
            list(members) for _, members in groupby(links, key=lambda link: link[0])
        ]
        sides = [
            [{link[1 + side]: str(link[3 + side]) for link in group} for side in (0, 1)]
            for group in groups
        ]
        text = ";".join(
            "|".join(",".join(ids.values()) for ids in group) for group in sides
        )
        n_best = sum(counts[link[3:5]] == max_counts[link[4]] for link in links)
        yield doc_id, len(a), len(b), len(groups), len(links), text, n_best, sum(
            counts[link[3:5]] for link in links
        )


@pytest.mark.parametrize("lane_tokens", [1, 3, 1000])
def test_align_tokens_finds_all_overlaps_for_any_lane_size(lane_tokens):
    rng = np.random.default_rng(0)
    text_sizes = rng.choice([0, 1, 2, 30, 400], 40)

    def generate_token_batch(split_prob):
        ends = [
            np.flatnonzero(
                np.append(rng.random(max(size - 1, 0)) < split_prob, size > 0)
            )
            + 1
            for size in text_sizes
        ]
        sizes = np.concatenate([np.diff(token_ends, prepend=0) for token_ends in ends])
        return TokenBatch.of(
            sizes, lengths_to_offsets(list(map(len, ends))), np.arange(401)
        )

    a = generate_token_batch(0.4)
    b = generate_token_batch(0.1)
    spans = [list(enumerate(pairwise([0, *side.ends]))) for side in (a, b)]
    expected = [
        (i, j, x[1] == y[1])
        for i, x in spans[0]
        for j, y in spans[1]
        if x[0] < y[1] and y[0] < x[1]
    ]
    links = align_tokens(a, b, lane_tokens)
    assert list(zip(links.a, links.b, links.is_cut, strict=True)) == expected


@settings(max_examples=60)
@given(
    st.lists(
        st.text(" \n\t\r\u00a0\u3000\u2581\x00\x7f'sea1.;é日😀", max_size=24),
        min_size=1,
        max_size=30,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    encoder = JointEncoder(tokenizers(), max_memo_bytes=400)
    for batch in (texts[:2], texts, texts[::-1]):
        for side, (ids, offsets) in enumerate(encoder.encode(pa.array(batch))):
            expected = [
                [token_id for token_id, _ in reference_tokens(text)[side]]
                for text in batch
            ]
            assert [
                ids[start:stop].tolist() for start, stop in pairwise(offsets)
            ] == expected


def test_encodes_full_text_when_tokenizer_merges_across_spaces():
    pre_tokenizer = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": False,
        "use_regex": False,
    }
    model = {"type": "BPE", "vocab": {"Ġ": 0, "a": 1, "aĠ": 2}, "merges": ["a Ġ"]}
    tokenizer = load_tokenizer(
        json.dumps({"pre_tokenizer": pre_tokenizer, "model": model}).encode()
    )
    ((ids, offsets),) = JointEncoder([tokenizer]).encode(pa.array(["a a", "a b"]))
    assert (ids.tolist(), offsets.tolist()) == ([0, 2, 1], [0, 3, 3])


def test_links_contain_token_pair_and_overlapping_byte_span(spark):
    rows = EDGE_CASE_ROWS[:-1] + list(enumerate([*EDGE_CASE_TEXTS, prose(3, 900)]))
    expected = [
        (doc_id, *link)
        for doc_id, text in rows
        for link in reference_links(*reference_tokens(text))
    ]
    alignment = align_tokenizers(documents(spark, rows), *TOKENIZER_FILES)
    assert_rows_equal(alignment.links().drop("row"), expected)
    counts = Counter(link[4:6] for link in expected)
    assert_rows_equal(
        alignment.pairs.select("a_id", "b_id", "count"),
        [(*pair, count) for pair, count in counts.items()],
    )


def test_support_for_edge_case_rows_is_independent_of_broadcast_limit(
    spark, as_on_a_cluster
):
    rows = EDGE_CASE_ROWS + list(enumerate([*EDGE_CASE_TEXTS, *map(prose, range(60))]))
    alignment = align_tokenizers(
        documents(spark, rows).repartition(3), *TOKENIZER_FILES
    )
    expected = list(reference_report(rows))
    for max_broadcast_pairs in (0, 300, 2**20):
        joined_df = alignment.groups().join(
            alignment.support(max_broadcast_pairs).drop("doc_id"), "row"
        )
        assert_rows_equal(joined_df.drop("row"), expected)


def test_empty_table_and_invalid_utf8_yield_no_tokens(spark):
    empty_alignment = align_tokenizers(documents(spark, []), *TOKENIZER_FILES)
    assert (
        empty_alignment.groups().count()
        == empty_alignment.support().count()
        == empty_alignment.links().count()
        == 0
    )
    # Synthetic byte sequence that is not valid UTF-8.
    malformed = align_tokenizers(
        spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text"), *TOKENIZER_FILES
    )
    assert_rows_equal(
        malformed.groups().join(malformed.support(), ["row", "doc_id"]).drop("row"),
        [(1, 0, 0, 0, 0, "", 0, 0)],
    )


def test_job_reports_counts_and_groups_digest(spark, corpus_dir):
    expected = [
        (*counts, n_best, count_sum, text and hashlib.sha256(text.encode()).hexdigest())
        for *counts, text, n_best, count_sum in reference_report(
            read_stored_rows(corpus_dir, "documents", "doc_id", "text")
        )
    ]
    result_df = jobs.tokenizer_alignment(spark, str(corpus_dir))
    assert [dtype for _, dtype in result_df.dtypes] == ["bigint"] * 7 + ["string"]
    assert result_df.columns[-3:] == ["n_best", "count_sum", "groups_sha256"]
    assert_rows_equal(result_df, expected)
