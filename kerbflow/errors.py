"""Custom exceptions raised by jobs."""


class KerbflowError(Exception):
    """Base class of every error raised by this library."""


class ConfigurationError(KerbflowError):
    """A required session setting or job argument is missing."""


class MissingTableError(KerbflowError):
    """A table was not found in any of the given folders."""


class SchemaMismatchError(KerbflowError):
    """Column names or types do not match the table schema."""


class ConstraintViolationError(KerbflowError):
    """Rows violate a constraint that the job must enforce."""


class VerificationError(KerbflowError):
    """Output tables do not reconcile with their input."""


def verify(condition: bool, message: str) -> None:
    """Raise ``VerificationError`` if a reconciliation check fails."""
    if not condition:
        raise VerificationError(message)
