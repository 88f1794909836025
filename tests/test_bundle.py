"""A model store keeps the clients that a later run does not train, by their ids."""

import pytest

from plantcast.models import events as EM
from plantcast.models import forest


def _log(spark, client, n=40):
    """Made-up faults of one component: every third one is long."""
    rows = [(hash((client, i)) % 10**12, client, "M1", "L1", i, 90.0 if i % 3 == 0 else 5.0) for i in range(n)]
    table = spark.createDataFrame(rows, "event_id long, client_id string, component_id string, panel string, day int, duration_min double")
    start = "timestamp'2025-01-01' + make_dt_interval(day * 5)"
    return table.selectExpr("event_id", "client_id", "component_id", "panel", f"{start} AS start_ts", f"{start} AS end_ts", "duration_min",
                            "'jam' AS log_text", f"{start} AS ingest_ts")


def test_clients_of_earlier_runs_stay(spark, tmp_path):
    cat = spark.createDataFrame([("jam", "MECHANICAL", None)], "log_text string, category string, note string")
    cfg = EM.EventModelConfig(threshold=30, global_forest=forest.ForestParams(num_trees=10, max_depth=5))
    store = str(tmp_path / "store")
    scores = {}
    for client in ("001", "2", "2"):  # ids that look like numbers
        ranking = EM.run(spark, _log(spark, client), cat, store, f"r{len(scores)}{client}", cfg).ranking.collect()
        scores[client] = [r.failure_prob for r in ranking]
    assert {r.client_id for r in EM.load_bundle(spark, store)["plan"].collect()} == {"001", "2"}
    new = _log(spark, "001").unionByName(_log(spark, "2")).unionByName(_log(spark, "plantX"))
    res = EM.score(spark, new, cat, store, "again", cfg)
    assert {r.client_id: [r.failure_prob] for r in res.ranking.collect()} == {c: pytest.approx(s) for c, s in scores.items()}
    assert {r.client_id for r in res.status.where("status = 'ERROR'").collect()} == {"plantX"}


def test_store_without_a_bundle(spark, tmp_path):
    cat = spark.createDataFrame([], "log_text string, category string, note string")
    res = EM.score(spark, _log(spark, "a"), cat, str(tmp_path / "none"), "r1")
    assert res.ranking.count() == 0 and [(r.client_id, r.status, r.code) for r in res.status.collect()] == [("a", "ERROR", "MODEL_NOT_FOUND")]
