"""Exceptions that abort a pipeline run."""


class MeterworksError(Exception):
    """Base class for errors raised by this library."""


class MissingInputError(MeterworksError):
    """A required directory, table or column is missing."""


class RowCountError(MeterworksError):
    """An input's row count is outside the expected bounds."""


class RejectedFilesError(MeterworksError):
    """Files were rejected in a run that requires every file to load."""


class UnreadableInputError(MeterworksError):
    """An input contains data that cannot be read in strict mode."""


class IntegrityError(MeterworksError):
    """Published tables are inconsistent with each other or with their source."""


class OutputConflictError(MeterworksError):
    """An output directory contains files that are not from a previous run."""
