"""Exceptions that callers are expected to handle."""


class InputError(ValueError):
    """Raised when an input or parameter is missing or invalid. Retrying the job will not help."""
