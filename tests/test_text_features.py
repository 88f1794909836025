"""Text components: those of the repeated rows, untouched by held-out events."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantcast.models import text

# Made-up comments: client, text, training events, held-out events.
COMMENTS = [("a", "Conveyor 1 jam", 40, 3), ("a", "Conveyor 2 jam", 7, 0), ("a", "Glue level low", 11, 2), ("a", "", 5, 1),
            ("a", "Belt tension low on conveyor 1", 1, 9), ("b", "Glue level low", 1, 1), ("b", "Never trained on", 0, 4),
            ("c", "Only held-out events", 0, 2)]


def _texts(spark, rows):
    return spark.createDataFrame([r[:3] for r in rows], "client_id string, log_text_norm string, n_train long")


def _embedded(spark, rows, store):
    texts = _texts(spark, rows)
    text.fit_text_model(texts, ["client_id"], store)
    return {(r.client_id, r.log_text_norm): r.embedding for r in text.embed(texts, ["client_id"], store).collect()}


def test_components_are_those_of_the_repeated_rows(spark, tmp_path):
    found = _embedded(spark, COMMENTS, str(tmp_path / "m"))
    model = spark.read.parquet(str(tmp_path / "m" / "text_encoder"))
    width = text.TfidfEncoder().width
    dense = {}
    for r in text.TfidfEncoder().encode(_texts(spark, COMMENTS), model, ["client_id"]).where("client_id = 'a'").collect():
        dense[r.log_text_norm] = np.zeros(width)
        dense[r.log_text_norm][r.dims] = r["values"]
    rows = np.array([dense[t] for c, t, n, _ in COMMENTS if c == "a" for _ in range(n)])
    centered = rows - rows.mean(axis=0)
    _u, size, axes = np.linalg.svd(centered, full_matrices=False)
    for name, vector in dense.items():
        expected = (vector - rows.mean(axis=0)) @ axes[:4].T  # five texts span four directions
        assert np.abs(found["a", name][:4]) == pytest.approx(np.abs(expected), abs=1e-6)
        assert found["a", name][4:] == [0.0] * 11
    assert size[4] < 1e-6
    assert found["b", "Glue level low"] == [0.0] * 15  # one training text: nothing varies
    assert not [key for key in found if key[0] == "c"]


def test_held_out_texts_change_nothing(spark, tmp_path):
    trained = [r for r in COMMENTS if r[2]]
    every, fewer = _embedded(spark, COMMENTS, str(tmp_path / "1")), _embedded(spark, trained, str(tmp_path / "2"))
    assert fewer == {key: every[key] for key in fewer}


def test_every_event_gets_the_features(spark, tmp_path):
    _embedded(spark, COMMENTS, str(tmp_path / "m"))
    events = spark.createDataFrame([(1, "a", " CONVEYOR  1 jam"), (2, "a", "Conveyor 1 JAM"), (3, "a", None), (4, "new", "x")],
                                   "event_id long, client_id string, log_text string").select("*", text.normalized())
    got = {r.event_id: [r[c] for c in text.TEXT_FEATURES] for r in text.with_text_features(events, ["client_id"], str(tmp_path / "m")).collect()}
    assert got[1] == got[2] != got[3] and got[4] == [0.0] * 15
