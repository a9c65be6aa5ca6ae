"""Run read-only SQL against a set of tables, isolated from the caller's session."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame

from tableferry.errors import StatementError
from tableferry.functions.columns import quoted
from tableferry.model import Database

# By default Spark parses "name" as a string literal, and outside ANSI mode it returns null instead of failing.
ANSI_SQL_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
}


class QueryEngine(Protocol):
    """Executes SQL and returns a DataFrame, e.g. a :class:`SparkDatabase`, SQLite or a JDBC connection."""

    def query(self, statement: str) -> DataFrame: ...


class SparkDatabase:
    """Registers tables as temp views in an isolated session, so a source and a target can share table names.

    Statements are parsed as ANSI SQL and cannot modify tables or settings. This is not a sandbox:
    a query can still call any Spark function.
    """

    def __init__(
        self, database: Database, settings: Mapping[str, str] | None = None
    ) -> None:
        spark = database.spark
        self.database = database
        self.session = spark.newSession()
        inherited_conf = self.session.conf.getAll
        for name, value in {
            **spark.conf.getAll,
            **ANSI_SQL_SETTINGS,
            **(settings or {}),
        }.items():
            if inherited_conf.get(name) != value and spark.conf.isModifiable(name):
                self.session.conf.set(name, value)
        global_temp_db = spark.conf.get("spark.sql.globalTempDatabase")
        for name, df in database.tables.items():
            global_view = f"handover_{uuid.uuid4().hex}"
            df.createGlobalTempView(global_view)
            self.session.table(f"{global_temp_db}.{global_view}").createTempView(
                quoted(name)
            )
            spark.catalog.dropGlobalTempView(global_view)

    def query(self, statement: str) -> DataFrame:
        """Run a query and return its result. Any other statement is rejected before it executes."""
        self.session.sql(f"DESCRIBE QUERY {statement}")
        return self.session.sql(statement)


def run_statement(engine: QueryEngine, statement: str | None) -> DataFrame:
    """Run a statement and rename the result columns by position, since names may be duplicated."""
    if statement is None:
        raise StatementError("there is no statement")
    result_df = engine.query(statement)
    return result_df.toDF(
        *[f"column_{position}" for position in range(1, len(result_df.columns) + 1)]
    )
