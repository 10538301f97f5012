"""Exceptions raised by tasks that process web archives."""


class ArchiveError(ValueError):
    """Raised when an archive is corrupt or uses a feature that prevents reading it in place."""
