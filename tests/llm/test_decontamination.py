"""Test benchmark decontamination against a brute-force search."""

from __future__ import annotations

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tableferry.llm import jobs, jobs_sql
from tableferry.llm.arrays import lengths_to_offsets
from tableferry.llm.decontamination import decontaminate, find_contamination
from tableferry.llm.wu_manber import WuManber
from tests.helpers import assert_matches_sql, assert_rows_equal, table
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose

LONG_ITEM = " ".join(f"w{i}" for i in range(30))
BENCHMARK_ITEMS = [
    (10, LONG_ITEM),
    (9, "Lead-in: " + LONG_ITEM[:60]),
    (9, "Two words"),
    (2, "x"),
    (2, "x"),
    (3, "again " * 20),
    (4, "ÄRGER"),
    (5, "?!"),
    (6, None),
    (None, "without an id"),
]
ROWS = [
    (1, f"{prose(1)} {LONG_ITEM.upper().replace(' ', ', ')}; x"),
    (2, " ".join(LONG_ITEM.split()[:12])),
    (3, " ".join(LONG_ITEM.split()[12:24])),
    (4, "x" + " filler" * 19),
    (5, "x" + " filler" * 20),
    (6, "xx two wordsmiths"),
    *EDGE_CASE_ROWS,
]


def reference_contamination(doc_id, text):
    def tokenize(value):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (value or "").encode().lower())

    words = tokenize(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        size = min(len(item := tokenize(item)), 13)
        ngrams = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} - {()}
        for i in range(len(words) - size + 1):
            if size and words[i] in item and tuple(words[i : i + size]) in ngrams:
                matched_positions.update(range(i, i + size))
                item_ids.add(item_id)
    sorted_ids = sorted(str(item_id) for item_id in item_ids - {None})
    return (
        doc_id,
        len(words),
        len(matched_positions),
        sorted_ids,
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


@pytest.mark.parametrize("max_shard_bytes", [10**6, 150])
def test_edge_cases_match_reference_with_one_or_multiple_shards(
    spark, as_on_a_cluster, max_shard_bytes
):
    docs = documents(spark, ROWS)
    items = table(spark, "item_id bigint, text string", *BENCHMARK_ITEMS)
    expected = [reference_contamination(*row) for row in ROWS]
    assert expected[0][2:] == (31, ["10", "2", "9"], True)
    assert [row[-1] for row in expected[1:6]] == [False, False, True, False, False]
    assert_rows_equal(
        find_contamination(docs, items, max_shard_bytes=max_shard_bytes).drop("spans"),
        expected,
    )
    clean_df = documents(
        spark,
        [row for row, result in zip(ROWS, expected, strict=True) if not result[-1]],
    )
    assert_rows_equal(
        decontaminate(docs, items, max_shard_bytes=max_shard_bytes), clean_df
    )


def test_spans_use_word_offsets_and_do_not_cross_documents(spark):
    docs = documents(
        spark, [(1, "z a b c d z a b"), (2, "c a b c"), (3, "b c d")]
    ).coalesce(1)
    actual = find_contamination(
        docs, table(spark, "item_id bigint, text string", (1, "a b c d")), window=3
    )
    assert_rows_equal(
        actual.select("doc_id", "spans"), [(1, [(1, 5)]), (2, [(1, 4)]), (3, [(0, 3)])]
    )


def test_empty_tables(spark):
    items = table(spark, "item_id bigint, text string", *BENCHMARK_ITEMS)
    assert find_contamination(documents(spark, []), items).count() == 0
    assert_rows_equal(
        find_contamination(documents(spark, [(1, "x y")]), items.limit(0)),
        [(1, 2, [], 0, [], False)],
    )


@settings(max_examples=200)
@given(st.data())
def test_wu_manber_finds_every_occurrence(data):
    text = "".join(
        data.draw(
            st.lists(st.sampled_from(["a", "b", "ab" * 40, "abcdefghij" * 9, "\0"]))
        )
    ).encode()
    slices = data.draw(
        st.lists(st.tuples(st.integers(0, len(text)), st.integers(1, 150)), min_size=1)
    )
    patterns = [text[start : start + length] or b"ba" for start, length in slices]
    offsets = lengths_to_offsets(np.array([len(pattern) for pattern in patterns]))
    starts, pattern_ids = WuManber(b"".join(patterns), offsets[:-1], offsets[1:]).find(
        text
    )
    expected = [
        (i, n)
        for i in range(len(text))
        for n, pattern in enumerate(patterns)
        if text.startswith(pattern, i)
    ]
    assert sorted(zip(starts.tolist(), pattern_ids.tolist(), strict=True)) == expected


def test_job_matches_reference_sql(spark, corpus_dir):
    assert_matches_sql(
        jobs.decontamination(spark, str(corpus_dir)).toArrow(),
        jobs_sql.BENCHMARK_OVERLAP,
        corpus_dir,
    )
