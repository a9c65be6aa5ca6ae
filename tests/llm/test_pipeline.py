"""Per-stage and end-to-end tests for the corpus pipeline. The low-quality documents are synthetic."""

from __future__ import annotations

import shutil
from collections import Counter

import corpus_pipeline
from tableferry.llm.staging import saved
from tests.helpers import row_multiset
from tests.llm.corpora import EDGE_CASE_ROWS, documents, read_stored_rows


def test_each_stage_handles_injected_documents(spark, corpus_dir):
    high_quality_ids = {
        doc_id
        for doc_id, quality in read_stored_rows(
            corpus_dir, "labels", "doc_id", "quality"
        )
        if quality
    }
    rows = [
        row
        for row in read_stored_rows(
            corpus_dir, "documents", "doc_id", "text", "lang", "source"
        )
        if row[0] in high_quality_ids
    ]
    longest_text = max((row[1] for row in rows), key=len)
    short_text = next(row[1] for row in rows if 900 < len(row[1]) < 1200)
    (passage,) = max(
        read_stored_rows(corpus_dir, "benchmark", "text"), key=lambda item: len(item[0])
    )
    injected_by_stage = {
        "quality_classifier": [
            (5000, short_text.replace(" ", "$$$ ")),
            (5001, "Spam " * 400),
        ],
        "simhash_dedup": [(5002, longest_text), (5003, longest_text + " more")],
        "decontamination": [
            (5004, f"{' '.join(reversed(short_text.split(' ')))} {passage}")
        ],
    }
    docs_df = documents(
        spark,
        [
            *rows,
            *EDGE_CASE_ROWS,
            *[row for stage_rows in injected_by_stage.values() for row in stage_rows],
        ],
    )
    before = row_multiset(docs_df)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs_df.columns
        docs_df = saved(stage(spark, docs_df, str(corpus_dir)), name)
        after = row_multiset(docs_df)
        assert docs_df.columns == columns
        assert set(after) <= set(before)
        if name in injected_by_stage:
            assert {doc_id for doc_id, _ in injected_by_stage[name]} <= {
                row[0] for row in before - after
            }
            assert after.total() > 0.9 * before.total()
        before = after
    assert set(before.values()) == {1, 2, 3}

    output_rows = (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, str(corpus_dir))
        .orderBy("start")
        .collect()
    )
    assert Counter(row.doc_id for row in output_rows) == Counter(
        row[0] for row in before.elements()
    )
    assert [row.start for row in output_rows] == [0] + [
        row.start + row.n_tokens for row in output_rows[:-1]
    ]


def test_pipeline_handles_empty_documents_table(spark, corpus_dir, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    for name in ("labels", "benchmark"):
        shutil.copy(corpus_dir / f"{name}.parquet", tmp_path)
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "start", "n_tokens", "ids_crc32"],
        0,
    )
