"""Validated run configuration.

Unknown keys and out-of-range values are rejected together, with one message
per problem, before any Spark work starts.
"""

from __future__ import annotations

from dataclasses import dataclass, fields


class ConfigError(ValueError):
    code = "INVALID_CONFIG"

    def __init__(self, problems: list[str]):
        super().__init__("; ".join(problems))
        self.problems = problems


@dataclass(frozen=True)
class RunConfig:
    horizon_days: int = 7            # look-ahead of the failure label
    n_window: int = 10               # critical-history window (events)
    critical_threshold: int | None = None   # minutes; None: calibrate per client
    train_share: float = 0.8         # chronological training share
    min_local_rows: int = 30         # rows for a per-component model
    heuristic_below: int = 3         # fewer events: prior-based score
    top_n: int = 20                  # rows of the report's ranking table
    wear_threshold: float = 0.2      # mm, flank-wear limit
    rul_window: int = 5              # passes in the wear-rate window
    seed: int = 42

    def __post_init__(self):
        problems = []
        for name in ("horizon_days", "n_window", "min_local_rows", "heuristic_below", "top_n", "rul_window"):
            value = getattr(self, name)
            if not isinstance(value, int) or isinstance(value, bool) or value <= 0:
                problems.append(f"{name} must be a positive integer, got {value!r}")
        if self.critical_threshold is not None and (
                not isinstance(self.critical_threshold, int) or self.critical_threshold <= 0):
            problems.append(f"critical_threshold must be a positive integer or None, got {self.critical_threshold!r}")
        if not isinstance(self.train_share, (int, float)) or not 0 < self.train_share < 1:
            problems.append(f"train_share must lie strictly between 0 and 1, got {self.train_share!r}")
        if not isinstance(self.wear_threshold, (int, float)) or self.wear_threshold <= 0:
            problems.append(f"wear_threshold must be positive, got {self.wear_threshold!r}")
        if problems:
            raise ConfigError(problems)

    @classmethod
    def from_dict(cls, values: dict) -> "RunConfig":
        known = {f.name for f in fields(cls)}
        unknown = sorted(set(values) - known)
        problems = [f"unknown key '{k}'" for k in unknown]
        try:
            cfg = cls(**{k: v for k, v in values.items() if k in known})
        except ConfigError as exc:
            problems += exc.problems
            cfg = None
        if problems:
            raise ConfigError(problems)
        return cfg
