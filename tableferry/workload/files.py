"""Read workloads from delivered files: CSV, text with one query per line, and JSON question sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableferry.functions.json_text import (
    is_json,
    prepare_json_document,
    json_members,
    json_objects,
    scalar_text,
)
from tableferry.functions.parsing import parse_integer
from tableferry.functions.text import strip
from tableferry.sources.deliveries import parse_csv_records

# Maps the JSON fields of a question to output column names.
_QUESTION_FIELDS = {
    "question_id": "question_id",
    "db_id": "db_id",
    "question": "question",
    "evidence": "evidence",
    "SQL": "source_query",
    "difficulty": "difficulty",
}


def read_workloads(files_df: DataFrame) -> DataFrame:
    """Parse workload files into one row per query.

    Returns ``folder``, ``file_name``, a 0-based ``entry_no``, ``question_id`` and ``source_query``.
    For .csv files, records without a query are skipped. Other files are read as one query per
    stripped line, skipping blank lines and comments and using the line number as the ID.
    """
    is_csv = F.col("file_name").endswith(".csv")
    csv_queries_df = (
        parse_csv_records(files_df.filter(is_csv), ["question_id", "source_query"])
        .filter("source_query IS NOT NULL")
        .selectExpr(
            "folder",
            "file_name",
            "record_no - 1 AS entry_no",
            "coalesce(question_id, '') AS question_id",
            "source_query",
        )
    )
    text_queries_df = (
        files_df.filter(~is_csv)
        .select(
            "folder",
            "file_name",
            F.posexplode(F.split("file_text", r"\r\n|\r|\n")).alias("index", "line"),
        )
        .withColumn("source_query", strip(F.col("line")))
        .filter(~F.col("source_query").rlike(r"\A(?:--|#|\z)"))
        .selectExpr(
            "folder",
            "file_name",
            "bigint(index) AS entry_no",
            "string(index) AS question_id",
            "source_query",
        )
    )
    return csv_queries_df.unionByName(text_queries_df)


def read_questions(files_df: DataFrame) -> DataFrame:
    """Parse JSON array files into one row per object. Missing evidence and difficulty default to ''."""
    entries_df = files_df.select(
        "folder",
        F.explode(json_objects(prepare_json_document(F.col("file_text")))).alias(
            "entry"
        ),
    )
    parsed_fields = F.inline(
        F.array(json_members(F.col("entry"), list(_QUESTION_FIELDS)))
    )
    questions_df = entries_df.select(
        "folder", parsed_fields.alias(*_QUESTION_FIELDS.values())
    )
    return (
        questions_df.withColumns(
            {name: scalar_text(F.col(name)) for name in _QUESTION_FIELDS.values()}
        )
        .withColumn("question_id", parse_integer(F.col("question_id")))
        .fillna("", ["evidence", "difficulty"])
    )


def find_unreadable_question_files(files_df: DataFrame) -> DataFrame:
    """Return the files that :func:`read_questions` skips because they are not a single JSON array."""
    text = F.col("file_text")
    return files_df.filter(~(strip(text).startswith("[") & is_json(text))).select(
        "folder", "file_name"
    )


def extract_workload(questions_df: DataFrame, db_id: str) -> DataFrame:
    """Return the questions for the given database."""
    return questions_df.filter(F.col("db_id") == db_id).drop("db_id")


def compute_workload_stats(questions_df: DataFrame) -> DataFrame:
    """Count ``questions`` per database and difficulty. ``label_order`` ranks the labels within each database."""
    counts_df = questions_df.groupBy("db_id", "difficulty").agg(
        F.count("*").alias("questions")
    )
    return counts_df.withColumn(
        "label_order",
        F.row_number().over(Window.partitionBy("db_id").orderBy("difficulty")),
    )
