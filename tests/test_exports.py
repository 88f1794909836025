"""Export parsing: header roles against the plain-Python rule, canonical rows
from small made-up files, JSON flattening, routing."""

import json

from pyspark.sql import functions as F

from tables import data_dir
from plantcast.sources import exports as X


def _lines(spark, files):
    rows = []
    for export_id, (name, lines) in enumerate(files, start=1):
        rows += [(export_id, name, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "export_id long, file_name string, line_no int, line string")


def test_roles_match_python_rule(spark):
    lines = spark.read.parquet(data_dir("sf0.01") + "/log_exports.parquet")
    got = X.header_table(lines).select("export_id", "format", "names", "r").collect()
    assert got
    for r in got:
        expect = X.assign_roles(list(r["names"]))
        assert {k: r["r"][f"ix_{k}"] for k in X.ROLES} == expect


def test_role_priority_and_single_use(spark):
    # made-up header: 'end time' contains both 'end' and 'time'
    lines = _lines(spark, [("a.csv", ["Start Time;End Time;Asset Tag;Alarm Text;Zone", "x;y;z;w;v"])])
    r = X.schema_inference(lines).collect()[0]
    assert (r.format, r.delimiter) == ("csv", ";")
    assert (r.col_start, r.col_end, r.col_component, r.col_text, r.col_panel) == (
        "Start Time", "End Time", "Asset Tag", "Alarm Text", "Zone")
    assert r.valid and r.unrecognized == []


def test_canonical_rows_and_report(spark):
    # made-up export with quotes, a decimal comma, bad lines and a comment
    csv = ["fecha inicio|equipo|descripcion|duracion",
           '2025-01-02 03:04:05|M1|"Jam | belt"|4,5',
           "02/01/2025 10:00|M2|Overheat|abc",
           "n/a|M3|Nothing|1",
           "too|few",
           "",
           "# exported by tool"]
    doc = json.dumps({"records": [{"start": "2025-01-03T01:02:03Z", "end": "2025-01-03T01:12:03", "component": "M9"}]})
    bad = ["when,reading,note", "2025-01-01 00:00:00,1,x"]
    events, report = X.canonical_events(_lines(spark, [("a.txt", csv), ("b.json", [doc]), ("c.csv", bad)]))
    got = {(r.export_id, r.line_no): r for r in events.collect()}
    assert set(got) == {(1, 2), (1, 3), (2, 1)}
    assert got[(1, 2)].log_text == "Jam | belt" and got[(1, 2)].duration_min == 4.5
    assert got[(1, 3)].duration_min == 0.0
    assert got[(2, 1)].duration_min == 10.0 and got[(2, 1)].panel is None
    rep = {r.export_id: r for r in report.collect()}
    assert rep[1].n_malformed == 3 and rep[1].n_null_start == 1
    assert rep[3].status == "ERROR" and rep[3].missing_roles == ["start", "component"]


def test_json_flatten(spark):
    docs = [("w.json", [json.dumps({"data": [{"a": 1, "b": {"c": None, "d": "x"}, "l": [1]}, {"a": 2}]})]),
            ("l.json", [json.dumps([{"k": True}])]),
            ("o.json", ['{"only": ', '"one"}']),
            ("n.csv", ["a,b", "1,2"])]
    out = X.flatten_json_exports(_lines(spark, docs))
    got = sorted((r.export_id, r.record_no, dict(r.fields)) for r in out.collect())
    assert got == [(1, 1, {"a": "1", "b.c": None, "b.d": "x"}), (1, 2, {"a": "2"}),
                   (2, 1, {"k": "true"}), (3, 1, {"only": "one"})]


def test_routing_rules(spark):
    lines = _lines(spark, [("x.csv", ["col_x,col_y", "1,a"])])
    tables = {"raw": spark.createDataFrame([], "fx double, fy double, fz double, vx double, vy double, vz double, ae double"),
              "feat": spark.createDataFrame([], "fx_rms double, VB double"),
              "ev": spark.createDataFrame([], "Fecha_Inicio string")}
    got = {r.source: r.domain for r in X.route_tables(spark, tables, lines).collect()}
    assert got == {"raw": "WEAR", "feat": "WEAR", "ev": "EVENTS", "x.csv": "UNKNOWN"}


def test_rejected_and_kept_are_the_whole_file(spark):
    # made-up files: every kind of rejected line, quotes in odd places, records that are no objects
    csv = ["start,component,text", '2025-01-02 03:04:05, "M, 1" ,x', '2025-01-02 03:04:06,M2,5" pipe', "", "#note,a,b", "  ", "a,b,c,d", ",M3,x",
           '2025-01-02 03:04:07,M4,"say ""hi"" now"']
    records = [{"start": "2025-01-03 01:02:03", "component": 7.1}, {"start": None, "component": "M"}, 12345678901234567890.5, 5, "{text}", None, {"n": {"a": [1, 2]}}]
    doc = '{"records": ' + json.dumps(records) + "}"
    bad = ["when,reading", "", "#x"]
    lines = _lines(spark, [("a.csv", csv), ("b.json", [doc[:30], doc[30:]]), ("c.csv", bad)])
    events = {(r.export_id, r.line_no): (r.component_id, r.log_text) for r in X.canonical_events(lines)[0].collect()}
    assert events == {(1, 2): ("M, 1", "x"), (1, 3): ("M2", '5" pipe'), (1, 9): ("M4", 'say "hi" now'), (2, 1): ("7.1", None)}
    rejected = {(r.export_id, r.line_no): r for r in X.rejected_lines(lines).collect()}
    assert {k[1]: r.reason for k, r in rejected.items() if k[0] == 1} == {
        4: "EMPTY", 5: "COMMENT", 6: "FIELD_COUNT", 7: "FIELD_COUNT", 8: "NO_START"}
    assert all(r.line == (csv if k[0] == 1 else bad)[k[1] - 1] and r.element is None for k, r in rejected.items() if k[0] != 2)
    assert {k[1]: json.loads(r.element) for k, r in rejected.items() if k[0] == 2} == dict(enumerate(records[1:], start=2))
    assert [rejected[3, i].reason for i in (1, 2, 3)] == ["UNKNOWN_SCHEMA"] * 3
