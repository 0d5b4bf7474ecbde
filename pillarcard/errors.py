"""Exceptions raised for invalid job inputs and options."""

from collections.abc import Iterable


class InputError(ValueError):
    """Raised when a job's inputs or options are invalid."""


class MissingColumnsError(InputError):
    """Raised when an input is missing required columns."""

    def __init__(self, source: str, missing: Iterable[str], available: Iterable[str]):
        self.missing = list(missing)
        self.available = list(available)
        super().__init__(
            f"{source} lacks required columns: {', '.join(self.missing)}. "
            f"Available columns: {', '.join(self.available)}"
        )
