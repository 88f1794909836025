"""Report of a failure run: its tables by client and run, and one line per client."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantcast.models.events import EventRunResult
from plantcast.operators import ranking
from plantcast.operators.joins import join_small

WARNINGS = {
    "warn_rows": "few events", "warn_span": "events cover a short time", "warn_nulls": "many missing values",
    "short_span": "too short for a weekly pattern",
}


def write_report(run: EventRunResult, profile: DataFrame, horizon_days: int = 7, top: int = 20, drivers: int = 10) -> DataFrame:
    """Write the report tables of a training run and return the technical sheet.

    Tables lie in ``reports/<table>/run_id=<run>`` below the run's store, by
    client, so a later run leaves them as they are."""
    def stored(table: DataFrame, name: str) -> DataFrame:
        path = os.path.join(run.store, "reports", name, f"run_id={run.run_id}")
        table.write.partitionBy("client_id").parquet(path)
        return table.sparkSession.read.schema(table.schema).parquet(path)

    auc = run.metrics.select("client_id", "roc_auc")
    stored(ranking.top_n(run.ranking, top), "top_components")
    stored(ranking.panel_summary(run.ranking), "panels")
    stored(run.importances.where(F.col("rank") <= drivers), "drivers")
    summary = stored(ranking.executive_summary(run.ranking, auc), "summary")
    advice = stored(ranking.recommendations(run.ranking, auc), "recommendations")
    flags = join_small(run.plan, profile.select("client_id", "warn_rows", "warn_span", "warn_nulls"), ["client_id"])
    warnings = F.array_compact(F.array(*[F.when(F.col(c), text) for c, text in WARNINGS.items()]))
    stored(flags.select("client_id", F.explode(warnings).alias("warning")), "warnings")
    sheet = run.plan.join(summary, "client_id").join(advice.select("client_id", "n_low_confidence"), "client_id")
    return stored(sheet.select(
        "client_id", F.lit(run.run_id).alias("run_id"), "data_quality", "strategy", "n_rows", "n_days", "n_eligible", "threshold",
        F.lit(horizon_days).alias("horizon_days"), "n_components", "n_high", "n_medium", "n_low", "n_low_confidence", "roc_auc", "auc_band",
    ), "technical_sheet").select(
        "client_id", "run_id", "data_quality", "strategy", "n_rows", "n_days", "n_eligible", "threshold", "horizon_days",
        "n_components", "n_high", "n_medium", "n_low", "n_low_confidence", "roc_auc", "auc_band")
