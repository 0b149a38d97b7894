"""Exceptions that abort a load before it modifies a table."""

from __future__ import annotations

from collections.abc import Sequence


class LoadError(Exception):
    """Base class for all errors explicitly raised by this library."""


class SpecError(LoadError):
    """A mapping spec is invalid. ``faults`` lists all validation errors."""

    def __init__(self, model: str, faults: Sequence[str]):
        super().__init__(f"model {model}: {'; '.join(faults)}")
        self.faults = list(faults)


class SchemaError(LoadError):
    """The input columns or types do not match the table's declared schema."""


class BatchKeyError(LoadError):
    """A batch has null or duplicate keys, which would make an upsert ambiguous."""


class CastError(LoadError):
    """A strict cast failed to parse a string value."""


class MissingTableError(LoadError):
    """A name does not resolve to a table, model or view."""


class ConcurrentLoadError(LoadError):
    """Another load modified the table after this load read it."""
