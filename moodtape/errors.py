"""User-facing exceptions with actionable error messages."""


class MoodtapeError(Exception):
    """Base class for exceptions explicitly raised by this package."""


class UnusableInputError(MoodtapeError, ValueError):
    """Raised when the input is missing a column or has too few rows for the requested result."""


class MissingOutputError(MoodtapeError, FileNotFoundError):
    """Raised when a report, model or table expected from an upstream job does not exist."""
