"""Exceptions for failures that require action from a warehouse operator."""


class TouchlineError(Exception):
    """Base class for all errors raised explicitly by this library."""


class MissingColumnsError(TouchlineError):
    """An input is missing required columns."""


class MissingTableError(TouchlineError):
    """A required table is missing from the store."""


class PartialSchemaError(TouchlineError):
    """Only some of the warehouse's tables exist, so loading could hide or destroy data."""


class UnmappedNamesError(TouchlineError):
    """Team or division names have no matching key in their dimension table."""


class IntegrityError(TouchlineError):
    """The stored tables failed a row count, unique key or foreign key check."""


class ResetNotConfirmedError(TouchlineError):
    """A reset was requested without explicit confirmation."""


class ConcurrentModificationError(TouchlineError):
    """Another job modified the store first, so this job's changes were not committed."""


class NotConvergedError(TouchlineError):
    """An iterative job reached its iteration limit without converging."""


class StaleCheckpointError(TouchlineError):
    """A stream's checkpoint is behind its committed output, so resuming could write duplicate rows."""
