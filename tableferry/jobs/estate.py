"""Table metadata (keys and logical types) and shared job helpers for the school meals dataset."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tableferry.model import Database, ForeignKey, TableSpec
from tableferry.plans.plan import ColumnPlan, TablePlan
from tableferry.sinks.folder import BatchFileTarget, FolderTarget
from tableferry.sources.deliveries import RECORD_KEY, filter_files_by_name
from tableferry.sources.tables import read_table, read_tables
from tableferry.storage import Location, create_scratch_folder


def _school_foreign_keys(column: str) -> tuple[ForeignKey]:
    return (ForeignKey((column,), "schools", ("cds_code",)),)


TABLE_SPECS = {
    "schools": TableSpec(
        primary_key=("cds_code",), kinds={"charter": "boolean", "magnet": "boolean"}
    ),
    "frpm": TableSpec(
        foreign_keys=_school_foreign_keys("cds_code"), kinds={"charter_yn": "boolean"}
    ),
    "satscores": TableSpec(
        primary_key=("cds",), foreign_keys=_school_foreign_keys("cds")
    ),
    "meal_claims": TableSpec(
        primary_key=("claim_id",),
        foreign_keys=_school_foreign_keys("cds_code"),
        utc_offsets={"submitted_at": "utc_offset_min"},
    ),
    "roster_export": TableSpec(
        foreign_keys=_school_foreign_keys("cds_code"), row_number="row_no"
    ),
}

# The staff and teams tables form a separate database.
_TEAM_KEY = ("district_id", "team_no")
STAFF_SPECS = {
    "staff": TableSpec(
        primary_key=("staff_id",),
        foreign_keys=(
            ForeignKey(_TEAM_KEY, "teams", _TEAM_KEY),
            ForeignKey(("mentor_id",), "staff", ("staff_id",)),
        ),
    ),
    "teams": TableSpec(
        primary_key=_TEAM_KEY,
        foreign_keys=(ForeignKey(("lead_id",), "staff", ("staff_id",)),),
    ),
}

SCHOOL_TABLES = ("schools", "frpm", "satscores")

# Non-key columns copied from meal_claims to claims_target.
CLAIM_VALUE_COLUMNS = (
    "cds_code",
    "served_on",
    "meal_type",
    "meals",
    "amount",
    "unit_rate",
    "approved",
    "note",
)

INSPECTION_COLUMNS = (
    "inspection_id",
    "cds_code",
    "visited_on",
    "score",
    "passed",
    "findings",
)


def _inspection_column_plan(
    name: str, parser: str | None = None, *steps: str
) -> ColumnPlan:
    return ColumnPlan(name, name, ("drop_carriage_returns", *steps), parser)


INSPECTIONS = TablePlan(
    "inspections",
    "inspections",
    (
        *[ColumnPlan(name, name) for name in RECORD_KEY],
        _inspection_column_plan("inspection_id", "integer"),
        _inspection_column_plan("cds_code"),
        _inspection_column_plan("visited_on", "date"),
        _inspection_column_plan("score", "number", "null_special_float_text"),
        _inspection_column_plan("passed"),
        _inspection_column_plan("findings"),
    ),
)


def database(spark: SparkSession, data_dir: str, *table_names: str) -> Database:
    """Read the given tables into a ``Database`` with their keys and logical types."""
    return Database(read_tables(spark, data_dir, *table_names), TABLE_SPECS)


def read_delivered_files(
    spark: SparkSession, data_dir: str, *file_names: str
) -> DataFrame:
    """Read the inbox files that match any of the given file names."""
    return filter_files_by_name(read_table(spark, data_dir, "inbox_files"), *file_names)


@dataclass(frozen=True)
class Workspace:
    """A new scratch folder on shared storage that holds all output of a single job run."""

    folder: Location

    @classmethod
    def create(cls, spark: SparkSession, label: str) -> Workspace:
        return cls(create_scratch_folder(spark, label))

    def path(self, name: str = "work") -> str:
        return (self.folder / name).path

    def target(self, name: str = "target") -> FolderTarget:
        return FolderTarget(self.folder.spark, self.path(name))

    def batch_target(self) -> BatchFileTarget:
        """Return a target that enforces primary keys and writes each batch to a separate file."""
        return BatchFileTarget(self.folder.spark, self.path("target"))
