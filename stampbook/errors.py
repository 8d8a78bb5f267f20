"""Custom exceptions raised by jobs."""


class RejectedRowsError(ValueError):
    """Raised in strict mode when the input has rows that would otherwise be skipped as invalid."""
