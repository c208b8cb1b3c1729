"""Exception types that let callers distinguish data, source and configuration errors."""

from __future__ import annotations

from collections.abc import Iterable


class LedgerhouseError(Exception):
    """Base class for all errors raised explicitly by this package.

    ``status`` is recorded in the run log, and ``exit_code`` is returned by the CLI.
    """

    status = "failed"
    exit_code = 1


class ConfigurationError(LedgerhouseError):
    """A job's configuration is invalid."""

    exit_code = 2


class SourceError(LedgerhouseError):
    """A call to the source system failed, possibly after some rows were fetched."""

    exit_code = 3

    def __init__(self, message: str, rows_fetched: int = 0):
        super().__init__(message)
        self.rows_fetched = rows_fetched


class SchemaError(LedgerhouseError):
    """Columns do not match the declared schema or are incompatible with the target schema."""

    status = "schema_error"
    exit_code = 4

    def __init__(self, subject: str, findings: Iterable[str]):
        self.findings = tuple(findings)
        super().__init__(f"{subject}: {'; '.join(self.findings)}")


class ValidationError(LedgerhouseError):
    """Data failed the listed validation checks and must not be published."""

    status = "refused"
    exit_code = 5

    def __init__(self, subject: str, failed_checks: Iterable[str]):
        self.failed_checks = tuple(failed_checks)
        super().__init__(f"{subject} failed checks: {', '.join(self.failed_checks)}")
