"""Exceptions raised by the library, and those it expects from Spark."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException


class TillmarkError(Exception):
    """Base class for library errors, so callers can distinguish them from unexpected failures."""


class SchemaError(TillmarkError):
    """The data is missing a declared column or doesn't match the target table's schema."""


class SelectionError(TillmarkError):
    """The requested model or check doesn't exist."""


class MissingTableError(TillmarkError):
    """A table was read before anything had been written to it."""


class MergeError(TillmarkError):
    """The source rows of a merge don't define an unambiguous result for each key."""


class ConcurrentWriteError(TillmarkError):
    """Another writer committed first; none of this write's changes became visible."""


class WatermarkError(TillmarkError):
    """A change window is missing, invalid or inconsistent with the control table."""


class WorkflowError(TillmarkError):
    """The requested task is not allowed in the current workflow state."""


class OverlappingRunError(WorkflowError):
    """Another run of the same pipeline has not finished."""


# Exceptions that a model or check may raise without immediately aborting the run.
JOB_ERRORS = (PySparkException, Py4JJavaError, TillmarkError)


def first_line(error: BaseException) -> str:
    """Return the first line of an error message, omitting the stack trace that Spark appends."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0] or type(error).__name__
