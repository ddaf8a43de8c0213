"""Exceptions raised explicitly by the jobs, each with a user-facing message."""


class StockcastError(Exception):
    """Base class for all stockcast exceptions."""


class ConfigurationError(StockcastError, ValueError):
    """A setting or argument is missing or out of range."""


class InputError(StockcastError):
    """An input, or one of its columns, cannot be found."""


class IntegrityError(StockcastError):
    """Rows were rejected because they would violate a stored table's integrity."""


class ConcurrentWriteError(StockcastError):
    """A concurrent writer modified the stored table first."""


class NoTrainingRowsError(StockcastError):
    """No labelled rows are available for training."""


class UnknownModelError(StockcastError):
    """The requested model or version is not in the registry."""
