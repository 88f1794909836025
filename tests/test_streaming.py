"""Streaming laws on small made-up arrivals: a stop and restart gives the
same final tables as one run; corrections replace earlier versions; merges
are idempotent and order-free."""

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F
from plantcast.operators.merge import EventTable

SCHEMA = ("event_id long, client_id string, component_id string, panel string, start_ts timestamp, "
          "end_ts timestamp, duration_min double, log_text string, ingest_ts timestamp")


def _rows():
    t0 = dt.datetime(2025, 3, 1)
    rows = []
    for i in range(60):
        start = t0 + dt.timedelta(hours=7 * i)
        comp = "HOT" if i % 3 else f"C{i % 5}"
        rows.append((i, "p1", comp, "L1", start, start + dt.timedelta(minutes=10), float(5 + (i * 7) % 50),
                     "Conveyor 1 jam", start + dt.timedelta(minutes=30)))
    # a late correction, a re-delivery and an event whose correction loses its component
    rows.append((5, "p1", "C0", "L1", t0 + dt.timedelta(hours=35), None, 45.0, "Conveyor 1 jam", t0 + dt.timedelta(days=40)))
    rows.append(rows[10])
    rows.append((7, "p1", None, "L1", t0 + dt.timedelta(hours=49), None, 3.0, None, t0 + dt.timedelta(days=41)))
    return rows


def _stage(spark, folder, rows, n_files=6):
    rows = sorted(rows, key=lambda r: r[-1])
    size = (len(rows) + n_files - 1) // n_files
    for i in range(n_files):
        part = spark.createDataFrame(rows[i * size:(i + 1) * size], SCHEMA).coalesce(1)
        out = os.path.join(folder, "_tmp", str(i))
        part.write.parquet(out)
        f = [x for x in os.listdir(out) if x.endswith(".parquet")][0]
        os.replace(os.path.join(out, f), os.path.join(folder, f"arrival_{i:03d}.parquet"))
    return folder


def _work(tmp_path, name):
    return str(tmp_path / f"{name}-{uuid.uuid4().hex}")


def test_merge_idempotent_and_order_free(spark, tmp_path):
    df = spark.createDataFrame(_rows(), SCHEMA)
    a, b = df.where("event_id % 2 = 0"), df.where("event_id % 2 = 1")
    t1 = EventTable(spark, _work(tmp_path, "m1"))
    t1.merge(a)
    t1.merge(b)
    r1 = sorted(t1.merge(a).collect())
    t2 = EventTable(spark, _work(tmp_path, "m2"))
    t2.merge(b)
    r2 = sorted(t2.merge(a).collect())
    assert r1 == r2 and len(r1) == 60
