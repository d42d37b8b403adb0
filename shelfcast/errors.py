"""Custom exceptions raised by the library."""


class ValidationError(ValueError):
    """Raised when data violates a validation rule enforced by a job."""


class NotStoredError(FileNotFoundError):
    """Raised when the output of an upstream job is missing or incomplete."""
