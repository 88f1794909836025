"""Report jobs that span both domains: (spark, base_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantcast.jobs.common import SQL_CURRENT, SQL_KEPT, with_sql
from plantcast.jobs.events import SQL_HEURISTIC, heuristic_event_ranking
from plantcast.jobs.wear import WEAR_STATUS_LABELS_SQL, wear_status_labels
from plantcast.operators import report


def generic_report_view(spark: SparkSession, base: str) -> DataFrame:
    """Ranked components and worn tools in one table for one dashboard."""
    return report.common_view(heuristic_event_ranking(spark, base), wear_status_labels(spark, base))


GENERIC_REPORT_VIEW_SQL = with_sql(SQL_CURRENT, SQL_KEPT, SQL_HEURISTIC, f"ws AS ({WEAR_STATUS_LABELS_SQL})", """
both_domains AS (
  SELECT 'EVENTS' AS domain, client_id, component_id AS entity, panel AS group_value, failure_prob AS metric,
    risk_level AS status, confidence, NULL AS cut FROM hr
  UNION ALL
  SELECT 'WEAR', 'default', experiment, CAST(cut AS VARCHAR), round_even(vb, 5), wear_status, NULL, cut FROM ws)""") + """
SELECT domain, client_id,
  row_number() OVER (PARTITION BY domain, client_id ORDER BY metric DESC NULLS LAST, entity, cut) AS position,
  entity, group_value, metric, status,
  CAST(CASE WHEN status IN ('HIGH', 'FAIL') THEN 2 WHEN status IN ('MEDIUM', 'ALERT') THEN 1
    WHEN status IN ('LOW', 'OK') THEN 0 END AS INTEGER) AS severity, confidence
FROM both_domains
"""
