"""Jobs for pre-load constraint checks and post-load source-to-target reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.execution import (
    prepend_literal_columns,
    parallel_map,
    create_local_df,
    union_all,
)
from tableferry.functions.collations import COLLATIONS
from tableferry.functions.tolerance import ABS_1E9, TOLERANCES
from tableferry.jobs.estate import CLAIM_VALUE_COLUMNS, TABLE_SPECS, database
from tableferry.operators import constraints, reconcile
from tableferry.operators.collisions import find_key_collisions
from tableferry.operators.joins import salted_join
from tableferry.operators.preservation import check_files_preserved
from tableferry.sources.tables import read_table, read_tables
from tableferry.workload import comparison
from tableferry.workload.ties import TiedResults

_ROSTER_LENGTHS = {
    "cds_code": 16,
    "pupil_name": 40,
    "grade": 10,
    "extras": 100,
    "home_area": 255,
    "remarks": 255,
}
_INTENDED_KEYS = {
    "claims_target": ("claim_id",),
    "frpm": ("cds_code", "academic_year"),
    "lineitem": ("l_orderkey", "l_linenumber"),
}
_TEXT_KEYS = {
    "schools": "city",
    "roster_export": "pupil_name",
    "meal_claims": "meal_type",
    "staff": "full_name",
}
_LOOSE_COLLATIONS = (
    "utf8mb4_bin",
    "utf8mb4_0900_as_ci",
    "utf8mb4_0900_ai_ci",
    "utf8mb4_unicode_ci",
)
_QUESTION_LIMITS = {"all": None, "first_3": 3}


def check_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report length violations for each roster column with a declared length."""
    return constraints.check_lengths(
        read_table(spark, data_dir, "roster_export"), _ROSTER_LENGTHS, "row_no"
    )


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate values that would violate the intended primary keys of three tables."""
    violation_dfs = []
    for name, df in read_tables(spark, data_dir, *_INTENDED_KEYS).items():
        first_key, second_key = (*_INTENDED_KEYS[name], "NULL")[:2]
        violations_df = constraints.check_primary_key(df, _INTENDED_KEYS[name])
        report_df = violations_df.selectExpr(
            f"string({first_key}) AS key_1",
            f"string({second_key}) AS key_2",
            "problem",
            "row_count",
        )
        violation_dfs.append(prepend_literal_columns(report_df, table_name=name))
    return union_all(violation_dfs)


def check_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct strings in four columns that would collide as keys under each of four MySQL collations."""
    tables = read_tables(spark, data_dir, *_TEXT_KEYS)
    values_df = union_all(
        prepend_literal_columns(
            df.select(F.col(_TEXT_KEYS[name]).alias("value")),
            table_name=name,
            column_name=_TEXT_KEYS[name],
        )
        for name, df in tables.items()
    )

    def check_collation(collation: str) -> DataFrame:
        collisions_df = find_key_collisions(
            values_df, values_df.columns, COLLATIONS[collation]
        )
        report_df = collisions_df.selectExpr(
            "spelling.*", "row_count", "kept.value AS kept_value", "spellings"
        )
        return prepend_literal_columns(report_df, collation=collation)

    return union_all(parallel_map(spark, check_collation, _LOOSE_COLLATIONS))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find school codes in child tables that have no match in the schools table."""
    orphans_df = constraints.check_foreign_keys(database(spark, data_dir, *TABLE_SPECS))
    return orphans_df.select("table_name", "orphan_value", "orphan_rows")


def check_preserved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each delivery's cleaned inspections file preserves the original columns and records."""
    files_df = read_table(spark, data_dir, "inbox_files")
    return check_files_preserved(
        files_df, "inspections.csv", "inspections_cleaned.csv", "inspection_id"
    )


def diff_cells_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and extra claims in the target, and cells that differ beyond tolerance."""
    source_df, target_df = read_tables(
        spark, data_dir, "meal_claims", "claims_target"
    ).values()
    return reconcile.diff_cells_by_key(
        source_df, target_df, ["claim_id"], CLAIM_VALUE_COLUMNS, ABS_1E9
    )


def compare_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily meal totals between source and target under each tolerance."""
    source, target = _query_daily_meals(spark, data_dir)

    def compare_with_tolerance(name: str) -> tuple:
        return (
            name,
            source.row_count,
            target.row_count,
            *comparison.compare_results(source, target, TOLERANCES[name]),
        )

    schema = "tolerance string, source_rows bigint, target_rows bigint, matched boolean, reason string"
    return create_local_df(
        spark, parallel_map(spark, compare_with_tolerance, TOLERANCES), schema
    )


def compare_tied_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each school's claims sorted by meal type, in full and limited to three, allowing ties in any order."""
    columns = ["cds_code", "meal_type", "meals", "unit_rate"]
    claim_dfs = [
        df.select(columns)
        for df in read_tables(spark, data_dir, "meal_claims", "claims_target").values()
    ]
    tiebreakers = [F.desc_nulls_last("meals"), F.desc_nulls_last("unit_rate")]
    results = TiedResults.of(
        *claim_dfs, ["meal_type"], ABS_1E9, groups=["cds_code"], target_ties=tiebreakers
    )

    def compare_query(query_name: str) -> DataFrame:
        return prepend_literal_columns(
            results.compare(_QUESTION_LIMITS[query_name]), question=query_name
        )

    count_columns = ["source_rows", "target_rows", "paired_rows"]
    return union_all(parallel_map(spark, compare_query, _QUESTION_LIMITS)).select(
        "cds_code", "question", *count_columns, "matched"
    )


def diff_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and target daily meal totals by position and return the cells that differ."""
    return comparison.diff_cells(*_query_daily_meals(spark, data_dir), ABS_1E9)


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile claim counts, meals and amounts per school between source and target to locate load errors."""
    source_df, target_df = read_tables(
        spark, data_dir, "meal_claims", "claims_target"
    ).values()
    return reconcile.reconcile_totals(
        source_df, target_df, ["cds_code"], ["meals", "amount"]
    )


def reconcile_top_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each county's top five claims by amount match between source and target."""
    source_df, target_df, schools_df = read_tables(
        spark, data_dir, "meal_claims", "claims_target", "schools"
    ).values()
    columns = ["claim_id", "cds_code", "amount"]
    combined_df = reconcile.union_sides(
        source_df.select(columns), target_df.select(columns)
    ).filter("amount IS NOT NULL")
    county_claims_df = salted_join(
        combined_df, schools_df.select("cds_code", "county"), ["cds_code"]
    ).drop("cds_code")
    return reconcile.reconcile_top(
        county_claims_df, ["county"], "claim_id", "amount", 5, all_groups_large=True
    )


def _query_daily_meals(
    spark: SparkSession, data_dir: str
) -> list[comparison.QueryResult]:
    def run_query(claims_df: DataFrame) -> comparison.QueryResult:
        daily_df = claims_df.groupBy("served_on").agg(
            F.count("*").alias("claims"), F.sum("meals").alias("meals")
        )
        return comparison.QueryResult.of(daily_df.orderBy("served_on"))

    return parallel_map(
        spark,
        run_query,
        read_tables(spark, data_dir, "meal_claims", "claims_target").values(),
    )
