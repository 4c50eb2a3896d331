"""Custom exceptions raised by halfstar jobs."""


class HalfstarError(Exception):
    """Base class for all halfstar exceptions."""


class NoRatingsError(HalfstarError):
    """Raised when a job requires at least one valid rating but finds none."""


class MissingOutputError(HalfstarError):
    """Raised when a saved table, model or run is missing or incomplete."""


class DataCheckError(HalfstarError):
    """Raised when rows violate a data quality constraint that downstream steps rely on."""


class NotConvergedError(HalfstarError):
    """Raised when an iterative fit does not converge to its tolerance within the iteration limit."""
