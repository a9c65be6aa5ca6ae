"""Exceptions that jobs raise explicitly, or catch and record in their output."""

import re

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException, PythonException


class MigrationError(RuntimeError):
    """Base class for errors that abort a job."""


class MissingInputError(MigrationError):
    """A required table, data file, plan or configuration is missing."""


class VerificationError(MigrationError):
    """The written data does not match the source data."""


class RejectedRowError(MigrationError):
    """The database rejected a row. The message includes the row number, its values and the reason."""


class ModelResponseError(MigrationError):
    """A language model call failed or returned an unusable response."""


class StatementError(ValueError):
    """A SQL statement is missing or was rejected by the engine."""


# Exceptions that an invalid statement can raise, as opposed to bugs in the calling code.
STATEMENT_ERRORS = (PySparkException, Py4JJavaError, StatementError)


def error_text(error: Exception) -> str:
    """Return a one-line error summary. JDBC URLs are redacted because they may contain passwords."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    lines = (message.strip() or type(error).__name__).splitlines()
    # Python worker errors are tracebacks, so the cause is on the last line.
    return re.sub(
        r"jdbc:\S+",
        "jdbc:...",
        lines[-1] if isinstance(error, PythonException) else lines[0],
    )
