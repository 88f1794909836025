"""Reading files of any shape and mapping them to canonical event columns."""

import json

from pyspark.sql import functions as F

from tables import data_dir
from plantcast.sources.canonical import canonicalize, read_source, rejected_lines


def test_csv_semicolon_decimal_comma(spark, tmp_path):
    # made-up export: Spanish headers, ';' separator, decimal comma
    path = tmp_path / "log.csv"
    path.write_text("Fecha Inicio;Equipo;Descripcion;Linea;Minutos\n"
                    "2025-01-02 03:04:05;M1;Conveyor 1 jam;LINE_01;4,5\n"
                    "bad date;M2;x;LINE_02;1\n", encoding="utf-8")
    df, warnings = read_source(spark, str(path))
    res = canonicalize(df)
    assert res.valid and warnings == []
    assert res.roles["start"] == "Fecha Inicio" and res.roles["duration"] == "Minutos"
    rows = {r.component_id: r for r in res.df.collect()}
    assert rows["M1"].duration_min == 4.5 and rows["M1"].panel == "LINE_01"
    assert rows["M2"].start_ts is None


def test_json_wrapper_and_invalid(spark, tmp_path):
    path = tmp_path / "log.json"
    path.write_text(json.dumps({"records": [{"begin": "2025-01-03T01:02:03Z", "note": "x"}]}))
    df, _ = read_source(spark, str(path))
    res = canonicalize(df)
    assert not res.valid and "missing mandatory role: component" in res.warnings
    res2 = canonicalize(df, column_map={"component": "note"})
    assert res2.valid and res2.df.first().component_id == "x"


def test_canonical_table_passes_through(spark):
    raw = spark.read.parquet(data_dir("sf0.001") + "/fault_events.parquet")
    res = canonicalize(raw)
    assert res.valid and res.warnings == []
    a = raw.select("event_id", "start_ts", "duration_min", "panel")
    b = res.df.select("event_id", "start_ts", "duration_min", "panel")
    assert a.exceptAll(b).count() == 0


def test_lines_with_other_field_counts_are_kept_apart(spark, tmp_path):
    path = tmp_path / "log.csv"  # made-up lines, two of them damaged
    path.write_text("start,address,text\n2025-01-02 03:04:05,M1,x\n2025-01-02 03:04:05,M2\na,b,c,d\n2025-01-02 03:04:06,M3,\n")
    df, _ = read_source(spark, str(path))
    assert sorted(r.address for r in df.select("address").collect()) == ["M1", "M3"]
    assert {tuple(r) for r in rejected_lines(spark, str(path)).collect()} == {
        ("log.csv", "2025-01-02 03:04:05,M2", "FIELD_COUNT"), ("log.csv", "a,b,c,d", "FIELD_COUNT")}
    assert rejected_lines(spark, df) is None


def test_nested_json_gets_dotted_names(spark, tmp_path):
    path = tmp_path / "log.json"
    path.write_text(json.dumps({"data": [{"event": {"start": "2025-01-03 01:02:03", "where": {"address": "M1", "line": "L2"}}, "n.o": 1}]}))
    df, _ = read_source(spark, str(path))
    assert sorted(df.columns) == ["event.start", "event.where.address", "event.where.line", "n.o"]
    row = canonicalize(df).df.first()
    assert (row.component_id, row.panel, row.start_ts.year) == ("M1", "L2", 2025)
