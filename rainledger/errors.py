"""User-correctable errors. The CLI reports them without a traceback."""


class UsageError(ValueError):
    """Raised when a job is called with invalid or unsupported arguments."""


class HeaderError(UsageError):
    """Raised when a required column is missing from or duplicated in a file's header."""
