"""Migrate relational data between database engines with Spark and verify its integrity."""

import sys

from pyspark import cloudpickle

from tableferry.endpoints import open_engine, open_source, open_target
from tableferry.migration.direct_copy import copy_database
from tableferry.migration.linked import migrate_linked
from tableferry.migration.migrate import migrate, replay
from tableferry.migration.refine import refine_migration
from tableferry.migration.repair import sync_target
from tableferry.migration.root_causes import trace_rejections
from tableferry.model import Database, ForeignKey, TableSpec
from tableferry.operators.minimal_keys import minimal_keys
from tableferry.session import get_session
from tableferry.snapshots.snapshot import export_snapshot, open_snapshot
from tableferry.streaming.database_copy import stream_database
from tableferry.workload.ties import compare_tied_results
from tableferry.workload.validation import migrate_with_queries, validate_workload

__all__ = [
    "Database",
    "ForeignKey",
    "TableSpec",
    "compare_tied_results",
    "copy_database",
    "export_snapshot",
    "get_session",
    "migrate",
    "migrate_linked",
    "migrate_with_queries",
    "minimal_keys",
    "open_engine",
    "open_snapshot",
    "open_source",
    "open_target",
    "refine_migration",
    "replay",
    "stream_database",
    "sync_target",
    "trace_rejections",
    "validate_workload",
]

# Pickle the few functions that run in Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
