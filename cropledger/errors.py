"""User-facing exceptions for invalid or missing job input."""


class InputError(ValueError):
    """Raised when a job cannot start because its input is invalid."""


class MissingInputError(InputError):
    """Raised when a table, folder or saved model does not exist."""


class MissingColumnsError(InputError):
    """Raised when a table or file is missing required columns."""
