"""Exceptions raised by orderloom jobs."""


class OrderloomError(Exception):
    """Base class for all errors raised by this library."""


class MissingInputError(OrderloomError, FileNotFoundError):
    """A required input path contains no data."""


class IncompleteInputError(OrderloomError):
    """An input directory contains partial output from an unfinished write."""


class SchemaError(OrderloomError, ValueError):
    """A required input column is missing or duplicated."""


class UnsafeOutputError(OrderloomError, ValueError):
    """Writing to a path would overwrite data other than a job's previous output."""


class ReconciliationError(OrderloomError):
    """Row counts failed to reconcile."""


class TrainingError(OrderloomError, ValueError):
    """A model cannot be trained on the given items."""


class ConfigurationError(OrderloomError):
    """The Spark session is missing a setting that the job requires."""
