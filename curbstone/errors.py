"""Exceptions that abort a job. All are raised before any output is published."""


class CurbstoneError(Exception):
    """Base class for all Curbstone exceptions."""


class ConfigurationError(CurbstoneError):
    """A setting or rule file is invalid."""


class SchemaError(CurbstoneError):
    """An input is missing a required column."""


class IntegrityError(CurbstoneError):
    """The operation would violate an integrity constraint of a stored table."""


class RefusedRequestError(CurbstoneError):
    """A stewardship request was rejected in all-or-nothing mode."""
