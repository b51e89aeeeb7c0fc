"""User-facing exceptions. The CLI prints them without a traceback."""


class StarmillError(Exception):
    """Base class for this package's exceptions."""


class MissingInputError(StarmillError, FileNotFoundError):
    """Raised when an input path does not exist."""


class EmptyInputError(StarmillError, ValueError):
    """Raised when a stage has no input rows."""


class ConfigurationError(StarmillError, ValueError):
    """Raised when a setting is missing or invalid."""
