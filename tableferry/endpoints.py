"""Open sources and targets by URI, such as ``parquet:/data/shop`` or ``jdbc:postgresql://host/shop``."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from tableferry.errors import MigrationError
from tableferry.model import Database
from tableferry.sinks.connector import ConnectorTarget
from tableferry.sinks.folder import FolderTarget
from tableferry.sinks.jdbc import JdbcTarget
from tableferry.sinks.sqlite import SqliteFileTarget
from tableferry.sinks.target import Target
from tableferry.snapshots.snapshot import open_snapshot
from tableferry.sources.connector import Connector
from tableferry.sources.csv_folder import read_csv_folder
from tableferry.sources.jdbc import JdbcConnection
from tableferry.sources.sqlite import read_sqlite_database
from tableferry.sources.sqlite_queries import SqliteEngine
from tableferry.sources.statements import QueryEngine, SparkDatabase
from tableferry.sources.tables import list_tables, read_tables


def open_source(spark: SparkSession, uri: str, role: str = "source") -> Database:
    """Open the database at ``uri``. ``role`` selects the environment variables used for JDBC credentials."""
    match uri.split(":", 1):
        case "parquet", folder:
            return Database(read_tables(spark, folder, *list_tables(spark, folder)))
        case "csv", folder:
            return read_csv_folder(spark, folder)
        case "snapshot", folder:
            return open_snapshot(spark, folder).database()
        case "folder", folder:
            return FolderTarget(spark, folder).database()
        case "sqlite", files:
            return read_sqlite_database(spark, files.split(","))
        case "jdbc", _:
            return _create_jdbc_connection(spark, uri, role).database()
        case "connector", rest if "#" in rest:
            connector_spec, tables = rest.rsplit("#", 1)
            return Connector(spark, *connector_spec.split(":", 1)).database(
                *tables.split(",")
            )
    raise MigrationError(f"{uri.split(':')[0]}:... is not the address of a source")


def open_target(spark: SparkSession, uri: str) -> Target:
    match uri.split(":", 1):
        case "folder", folder:
            return FolderTarget(spark, folder)
        case "sqlite", file:
            return SqliteFileTarget(spark, file)
        case "jdbc", _:
            return JdbcTarget(_create_jdbc_connection(spark, uri, "target"))
        case "connector", connector_spec:
            return ConnectorTarget(Connector(spark, *connector_spec.split(":", 1)))
    raise MigrationError(f"{uri.split(':')[0]}:... is not the address of a target")


def open_engine(spark: SparkSession, uri: str, role: str) -> QueryEngine:
    """Open a query engine for ``uri``. JDBC and SQLite run queries in their native dialect; others use Spark."""
    match uri.split(":", 1):
        case "jdbc", _:
            return _create_jdbc_connection(spark, uri, role)
        case "sqlite", file:
            return SqliteEngine(spark, file)
    return SparkDatabase(open_source(spark, uri, role))


def _create_jdbc_connection(spark: SparkSession, url: str, role: str) -> JdbcConnection:
    """Create a connection with credentials from the environment, keeping them out of process lists and shell history."""
    env_vars = {
        option: f"TABLEFERRY_{role}_{option}".upper() for option in ("user", "password")
    }
    options = {
        option: os.environ[name]
        for option, name in env_vars.items()
        if name in os.environ
    }
    return JdbcConnection(spark, url, options)
