"""Row-level scalar rules shared by the event and wear domains (all JVM-side)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

US_PER_HOUR = 3_600_000_000
US_PER_DAY = 86_400_000_000

# Risk bands on a failure probability (inclusive lower limits).
RISK_HIGH = 0.6
RISK_MEDIUM = 0.3


def start_us(ts: str | Column = "start_ts") -> Column:
    """Microseconds since the epoch; the single numeric order key of windows."""
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def hour_of(ts: Column) -> Column:
    return F.hour(ts)


def weekday_mon0(ts: Column) -> Column:
    """Monday = 0 .. Sunday = 6 (``dayofweek`` is Sunday = 1)."""
    return F.weekday(ts)


def work_shift(hour: Column) -> Column:
    """Shift 0 for [6,14), 1 for [14,22), 2 for the night."""
    return F.when((hour >= 6) & (hour < 14), 0).when((hour >= 14) & (hour < 22), 1).otherwise(2)


def calendar_columns(ts: Column) -> dict[str, Column]:
    hour = F.hour(ts)
    weekday = F.weekday(ts)
    return {
        "hour": hour,
        "weekday": weekday,
        "is_weekend": (weekday >= 5).cast("int"),
        "month": F.month(ts),
        "shift": work_shift(hour),
    }


def risk_level(prob: Column) -> Column:
    """HIGH >= 0.6, MEDIUM >= 0.3, else LOW (on the unrounded score)."""
    return F.when(prob >= RISK_HIGH, "HIGH").when(prob >= RISK_MEDIUM, "MEDIUM").otherwise("LOW")


def legacy_risk_bin(prob: Column) -> Column:
    """Right-closed bins (0,0.3] LOW, (0.3,0.6] MEDIUM, (0.6,1] HIGH; 0 gives null."""
    return (F.when(prob > 0.6, "HIGH").when(prob > 0.3, "MEDIUM").when(prob > 0.0, "LOW")
            .otherwise(F.lit(None).cast("string")))


def event_confidence(uncertainty: Column, n_events: Column, min_events: int = 10) -> Column:
    """LOW when history is short or trees disagree; MEDIUM on moderate spread."""
    return (F.when((n_events < min_events) | (uncertainty > 0.25), "LOW")
            .when(uncertainty > 0.15, "MEDIUM").otherwise("HIGH"))


def spread_confidence(spread: Column) -> Column:
    """Legacy confidence from the per-tree spread only; null when unavailable."""
    return (F.when(spread.isNull(), F.lit(None).cast("string"))
            .when(spread > 0.25, "LOW").when(spread > 0.15, "MEDIUM").otherwise("HIGH"))


def wear_confidence(uncertainty: Column) -> Column:
    """Wear confidence on the rounded uncertainty (mm)."""
    return F.when(uncertainty > 0.05, "LOW").when(uncertainty > 0.02, "MEDIUM").otherwise("HIGH")


def wear_status(vb_rounded: Column, threshold: float = 0.2) -> Column:
    """FAIL at the threshold, ALERT from 80 % of it (limit rounded to 6 dp)."""
    alert = round(0.8 * threshold, 6)
    return (F.when(vb_rounded.isNull(), F.lit(None).cast("string"))
            .when(vb_rounded >= threshold, "FAIL").when(vb_rounded >= alert, "ALERT").otherwise("OK"))
