"""Load the files delivered for many small migrations into a DataFrame with one row per file.

Spark's CSV reader applies one header to all files and does not number records. Each delivered file
has its own header, and rejected records must be reported by record number. Files are therefore
parsed into records and cells with column expressions, in the task that reads them, without a shuffle.
Use a snapshot for exports too large to fit in one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.execution import create_local_df
from tableferry.functions.text import abbreviate

RECORD_KEY = ("folder", "file_name", "record_no")

# By default a file stream ignores any file that is more than a week older than the newest.
MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

# RFC 4180. Possessive quantifiers keep matching linear and non-recursive regardless of cell size.
_QUOTED_CELL_PATTERN = r'"(?:[^"]++|"")*+"'
_RECORD_PATTERN = rf'(?:(?<![^,\n]){_QUOTED_CELL_PATTERN}|[^"\r\n]++|"|\r(?!\n))++'
_CELL_PATTERN = rf"\G({_QUOTED_CELL_PATTERN}|[^,]*+),"


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read the UTF-8 files under ``path`` as ``folder``, ``file_name``, ``file_text`` and ``written_at``.

    Spark lists zero-byte files but never opens them. They get an empty ``file_text`` and a null ``written_at``.
    """
    files_df = _read_binary_files(spark, path)
    return _to_deliveries(
        files_df.unionByName(_list_empty_files(files_df), allowMissingColumns=True)
    )


def list_empty_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Return the :func:`read_deliveries` rows for zero-byte files only, without opening any file."""
    return _to_deliveries(_list_empty_files(_read_binary_files(spark, path)))


def stream_deliveries(
    spark: SparkSession, path: str, files_per_batch: int = 1000
) -> DataFrame:
    """Streaming version of :func:`read_deliveries`. Late-arriving files are included; zero-byte files are skipped."""
    options = {
        "recursiveFileLookup": True,
        "maxFilesPerTrigger": files_per_batch,
        **MAX_FILE_AGE_OPTIONS,
    }
    reader = spark.readStream.format("binaryFile").options(**options)
    return _to_deliveries(
        reader.schema(
            "path string, modificationTime timestamp, length long, content binary"
        ).load(path)
    )


def filter_files_by_name(files_df: DataFrame, *names: str) -> DataFrame:
    return files_df.filter(F.col("file_name").isin(*names))


def select_table_files(files_df: DataFrame, table: str) -> DataFrame:
    """Select each folder's ``<table>.csv``, falling back to ``<table>_cleaned.csv`` if it is missing."""
    raw_df = filter_files_by_name(files_df, f"{table}.csv")
    return raw_df.unionByName(
        filter_files_by_name(files_df, f"{table}_cleaned.csv").join(
            raw_df, "folder", "left_anti"
        )
    )


def parse_header(file_text: Column) -> Column:
    """Return the column names from a file's first record, or an empty array for an empty file."""
    header = F.regexp_extract(file_text, _RECORD_PATTERN, 0)
    return F.when(header == "", F.array()).otherwise(
        F.transform(_split_raw_cells(header), _unquote_cell)
    )


def parse_csv_records(
    files_df: DataFrame, columns: Sequence[str], keep_empty_files: bool = False
) -> DataFrame:
    """Return one row per record: ``folder``, ``file_name``, a 1-based ``record_no`` and ``columns`` as strings.

    Columns are resolved by header name. A cell is null if it is empty, missing from a short record or
    not named in the header. Cells beyond the header width are dropped. With ``keep_empty_files``,
    a file without records produces one row with a null ``record_no``.
    """
    header = parse_header(F.col("file_text")).alias("header")
    positions = F.array(
        *[F.array_position("header", name).cast("int") - 1 for name in columns]
    )
    explode = F.posexplode_outer if keep_empty_files else F.posexplode
    records_df = (
        files_df.select("folder", "file_name", "file_text", header)
        .withColumn("places", positions)
        .select(
            "folder",
            "file_name",
            "places",
            explode(_extract_data_records(F.col("file_text"))).alias("index", "record"),
        )
        .withColumn("cells", _split_raw_cells(F.col("record")))
    )
    cells = [
        F.nullif(
            _unquote_cell(F.expr(f"get(cells, places[{index}])")), F.lit("")
        ).alias(name)
        for index, name in enumerate(columns)
    ]
    return records_df.select(
        "folder", "file_name", F.expr("index + 1L AS record_no"), *cells
    )


def parse_record_cells(records_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse the leading cells of each ``record`` into string ``columns``. Empty or missing cells become null."""
    cells = [
        F.nullif(_unquote_cell(F.get("cells", index)), F.lit("")).alias(name)
        for index, name in enumerate(columns)
    ]
    return records_df.select(_split_raw_cells(F.col("record")).alias("cells")).select(
        *cells
    )


def normalize_row_width(files_df: DataFrame) -> DataFrame:
    """Null-pad or truncate each record's ``cells`` to the header width. ``cells_found`` is the original count."""
    records_df = files_df.withColumn(
        "header_width", F.size(parse_header(F.col("file_text")))
    ).select(
        "folder",
        "header_width",
        F.posexplode(_extract_data_records(F.col("file_text"))).alias(
            "index", "record"
        ),
    )
    return records_df.withColumn(
        "found", F.transform(_split_raw_cells(F.col("record")), _unquote_cell)
    ).selectExpr(
        "folder",
        "index + 1L AS record_no",
        "header_width",
        "size(found) AS cells_found",
        "slice(concat(found, array_repeat(string(NULL), header_width - size(found))), 1, header_width) AS cells",
    )


def profile_files(files_df: DataFrame) -> DataFrame:
    """Return the ``ordinal`` and ``max_length`` of each column in each file, with the file's ``total_rows``.

    Lengths are aggregated within each file's row, so no shuffle is needed.
    """

    def update_max_lengths(acc: Column, record: Column) -> Column:
        cells = F.slice(_split_raw_cells(record), 1, F.size(acc))
        return F.zip_with(
            acc,
            cells,
            lambda max_length, cell: F.greatest(
                max_length, F.length(_unquote_cell(cell))
            ),
        )

    text = F.col("file_text")
    max_lengths = F.aggregate(
        "records", F.array_repeat(F.lit(0), F.size("header")), update_max_lengths
    )
    return (
        files_df.withColumns(
            {"header": parse_header(text), "records": _extract_data_records(text)}
        )
        .withColumn("size", F.size("records"))
        .select("folder", "file_name", "header", "size", F.posexplode(max_lengths))
        .selectExpr(
            "folder",
            "file_name",
            "header[pos] AS column_name",
            "pos + 1 AS ordinal",
            "bigint(size) AS total_rows",
            "col AS max_length",
        )
    )


def sample_records(
    files_df: DataFrame, count: int = 5, cell_width: int = 200, tail_limit: int = 500
) -> DataFrame:
    """Return each file's first and last ``count`` records for display, with long cells truncated.

    The last records are included only for files with more than ``count`` and at most ``tail_limit`` records.
    """
    total_rows = F.col("total_rows")

    def build_section(name: str, start: Column) -> Column:
        return F.struct(
            F.lit(name).alias("section"),
            start.alias("start"),
            F.slice("records", start, count).alias("shown"),
        )

    tail = F.when(
        (total_rows > count) & (total_rows <= tail_limit),
        build_section("last", total_rows - count + 1),
    )
    cells = F.transform(
        _split_raw_cells(F.col("record")),
        lambda cell: abbreviate(_unquote_cell(cell), cell_width),
    )
    return (
        files_df.select(
            "folder", _extract_data_records(F.col("file_text")).alias("records")
        )
        .withColumn("total_rows", F.size("records"))
        .select(
            "folder",
            total_rows,
            F.inline(F.array(build_section("first", F.lit(1)), tail)),
        )
        .select(
            "folder",
            total_rows,
            "section",
            "start",
            F.posexplode("shown").alias("index", "record"),
        )
        .select(
            "folder",
            "section",
            F.expr("bigint(start + index) AS record_no"),
            total_rows.cast("bigint"),
            cells.alias("cells"),
        )
    )


def _read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )


def _list_empty_files(files_df: DataFrame) -> DataFrame:
    uris_df = create_local_df(
        files_df.sparkSession, [(uri,) for uri in files_df.inputFiles()], "uri string"
    )
    # inputFiles() returns percent-encoded URIs, whereas the reader returns decoded paths.
    decoded_path = F.url_decode(F.replace("uri", F.lit("+"), F.lit("%2B")))
    paths_df = uris_df.select(
        F.regexp_replace(decoded_path, "^([^:/]+):///", "$1:/").alias("path")
    )
    empty_files_df = paths_df.join(files_df.select("path"), "path", "left_anti")
    return empty_files_df.withColumns(
        {"content": F.lit(b""), "modificationTime": F.lit(None).cast("timestamp")}
    )


def _to_deliveries(files_df: DataFrame) -> DataFrame:
    return files_df.select(
        F.regexp_extract("path", "(.*)/", 1).alias("folder"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("content").cast("string").alias("file_text"),
        F.col("modificationTime").alias("written_at"),
    )


def _extract_data_records(file_text: Column) -> Column:
    return F.slice(
        F.regexp_extract_all(file_text, F.lit(_RECORD_PATTERN), 0), 2, 2**31 - 2
    )


def _split_raw_cells(record: Column) -> Column:
    quote_aware_cells = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_CELL_PATTERN), 1
    )
    return F.when(record.contains('"'), quote_aware_cells).otherwise(
        F.split(record, ",")
    )


def _unquote_cell(cell: Column) -> Column:
    unquoted = F.replace(
        F.substr(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.like('"%"'), unquoted).otherwise(cell)
