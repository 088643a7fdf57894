"""Exceptions that jobs raise for invalid inputs or an invalid runtime environment."""


class SchemaError(ValueError):
    """A required column is missing from a table or has the wrong type."""


class MissingTableError(FileNotFoundError):
    """A required table does not exist or was only partially written."""


class MissingModelError(LookupError):
    """A model directory contains no classifier."""


class ConfigurationError(RuntimeError):
    """The Spark session is missing a required setting."""


class ModelSizeError(RuntimeError):
    """A model is too large to broadcast to the executors."""
