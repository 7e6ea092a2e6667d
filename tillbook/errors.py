"""Exceptions that abort a job before it publishes incorrect data."""


class TillbookError(Exception):
    """Base class of the errors raised by this library."""


class MissingInputError(TillbookError):
    """A required file or table is missing or was only partially written."""


class SchemaMismatchError(TillbookError):
    """A dataset being compared does not match the expected schema."""


class ConfigurationError(TillbookError):
    """A setting is missing, or a location is not safe to write to."""
