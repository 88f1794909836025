"""Outcome records: SUCCESS / WARNING / ERROR with a stable code.

Every ``*_safe`` entry point returns one of these instead of raising, so a
scheduler can branch on ``status`` and ``code``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

SUCCESS, WARNING, ERROR = "SUCCESS", "WARNING", "ERROR"

# Stable codes of the failures a run can report.
CODES = {
    "INVALID_CONFIG": "a configuration value is out of range or unknown",
    "SCHEMA_INVALID": "mandatory columns (component, start) were not found",
    "INSUFFICIENT_DATA": "too few labelled rows to train",
    "MODEL_NOT_FOUND": "no saved model bundle for the client",
    "UNKNOWN_DOMAIN": "the input matches neither the event nor the wear domain",
    "INTERNAL_ERROR": "an unexpected error",
}


@dataclass
class Outcome:
    status: str
    code: str | None = None
    message: str = ""
    domain: str | None = None
    warnings: list[str] = field(default_factory=list)
    result: object = None

    def as_dict(self) -> dict:
        return {"status": self.status, "code": self.code, "message": self.message, "domain": self.domain,
                "warnings": list(self.warnings)}


def success(result=None, warnings: list[str] | None = None, domain: str | None = None) -> Outcome:
    warnings = warnings or []
    return Outcome(WARNING if warnings else SUCCESS, None, "", domain, warnings, result)


def from_exception(exc: Exception, domain: str | None = None) -> Outcome:
    code = getattr(exc, "code", None)
    if code not in CODES:
        code = "INTERNAL_ERROR"
    return Outcome(ERROR, code, str(exc) or CODES[code], domain)
