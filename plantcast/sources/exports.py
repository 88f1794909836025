"""Raw event-log export files stored one text line per row.

Every export has its own delimiter, header words (English or Spanish) and
timestamp format; JSON exports are one document whose ``records`` array holds
the rows.  Header analysis runs once per file (one small row each); data lines
are parsed with JVM string functions, so the work is spread over all line
rows and grows with them.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DELIMITERS = [",", ";", "\t", "|"]

# Event roles in assignment order, each with its ordered name hints.
ROLE_HINTS: list[tuple[str, list[str]]] = [
    ("start", ["start", "inicio", "begin", "timestamp", "fecha", "time"]),
    ("end", ["end", "fin", "finish", "stop"]),
    ("component", ["address", "component", "equipo", "device", "tag", "asset"]),
    ("text", ["comment", "log", "message", "descripcion", "description", "alarm", "text", "fault"]),
    ("panel", ["panel", "linea", "line", "zona", "zone", "area", "cell"]),
    ("duration", ["duracion", "duration", "minutes", "minutos"]),
]
ROLES = [r for r, _ in ROLE_HINTS]
MANDATORY_ROLES = ["start", "component"]

# Timestamp text formats accepted in exports (a trailing 'Z' is ignored).
TIMESTAMP_FORMATS = ["yyyy-MM-dd HH:mm:ss", "dd/MM/yyyy HH:mm", "yyyy-MM-dd'T'HH:mm:ss"]

WRAPPER_KEYS = ["data", "records", "rows", "items"]


def normalize_name(name: str) -> str:
    return "_".join(name.strip().lower().split(" "))


def assign_roles(names: list[str]) -> dict[str, int | None]:
    """Column index per role: for each role in order and each of its hints in
    order, the leftmost unassigned column whose normalized name contains the
    hint takes the role."""
    norm = [normalize_name(n) for n in names]
    taken: set[int] = set()
    out: dict[str, int | None] = {}
    for role, hints in ROLE_HINTS:
        out[role] = None
        for hint in hints:
            hit = next((i for i, n in enumerate(norm) if i not in taken and hint in n), None)
            if hit is not None:
                out[role] = hit
                taken.add(hit)
                break
    return out


def role_indices(names: Column) -> Column:
    """JVM-side version of :func:`assign_roles`: one ``aggregate`` fold over
    the roles whose accumulator carries the indices already taken.  Returns
    an array with one (nullable) column index per role, in role order."""
    norm = F.transform(names, lambda n: F.array_join(F.split(F.lower(F.trim(n)), " "), "_"))
    idx = F.sequence(F.lit(0), F.greatest(F.size(names) - 1, F.lit(0)))
    roles = F.array(*[F.array(*[F.lit(h) for h in hints]) for _, hints in ROLE_HINTS])
    init = F.struct(F.array().cast("array<int>").alias("taken"), F.array().cast("array<int>").alias("res"))

    def step(acc: Column, hints: Column) -> Column:
        def first_free(h: Column) -> Column:
            return F.get(F.filter(idx, lambda i: (F.coalesce(F.instr(F.get(norm, i), h), F.lit(0)) > 0)
                                  & ~F.array_contains(acc["taken"], i)), 0)
        pick = F.get(F.filter(F.transform(hints, first_free), lambda x: x.isNotNull()), 0)
        taken = F.when(pick.isNull(), acc["taken"]).otherwise(F.concat(acc["taken"], F.array(pick)))
        return F.struct(taken.alias("taken"), F.concat(acc["res"], F.array(pick)).alias("res"))

    return F.aggregate(roles, init, step, lambda acc: acc["res"])


def _split_quoted(line: Column, delim: str) -> Column:
    """Split on ``delim``; a field may be enclosed in double quotes, with blanks
    around them, and then hold the delimiter.  Other quotes are plain characters.
    Lines without quotes take a plain split; others are tokenized by a linear
    (possessive) pattern, never a backtracking one."""
    esc = "\\" + delim if delim == "|" else delim
    # every field, an empty first one too, follows a delimiter once one is put before the line
    token = f'{esc}( *+"(?:[^"]|"")*+" *+(?={esc}|$)|[^{esc}]*+)'
    quoted = F.regexp_extract_all(F.concat(F.lit(delim), line), F.lit(token), 1)
    return F.when(F.instr(line, '"') > 0, quoted).otherwise(F.split(line, esc, -1))


def split_fields(line: Column, delim: Column) -> Column:
    out = None
    for d in DELIMITERS:
        branch = _split_quoted(line, d)
        out = F.when(delim == d, branch) if out is None else out.when(delim == d, branch)
    return out


def unquote(field: Column) -> Column:
    inner = F.regexp_replace(field, r'^\s*"(.*)"\s*$', "$1")
    return F.regexp_replace(inner, '""', '"')


def json_documents(lines: DataFrame, ids: DataFrame) -> DataFrame:
    """(export_id, doc): the export's lines joined in line order, for the
    given JSON exports only.  A JSON export is a single document, so its
    lines are assembled into one value."""
    return (lines.join(ids, "export_id", "inner").groupBy("export_id")
            .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))),
                                          lambda s: s["line"]), "").alias("doc")))


def header_table(lines: DataFrame) -> DataFrame:
    """One row per export: format, delimiter, header names, role columns,
    validity and unrecognized names."""
    first = (lines.groupBy("export_id")
             .agg(F.min_by("line", "line_no").alias("header"), F.first("file_name").alias("file_name")))
    json_docs = json_documents(lines, first.where(F.col("header").startswith("{")).select("export_id"))
    first = first.join(json_docs, "export_id", "left")
    is_json = F.col("header").startswith("{")
    counts = [F.size(F.split(F.col("header"), "\\" + d if d == "|" else d)) for d in DELIMITERS]
    best = F.greatest(*counts)
    delim = None
    for d, c in zip(DELIMITERS, counts):
        delim = F.when(c == best, F.lit(d)) if delim is None else delim.when(c == best, F.lit(d))
    first_record = F.coalesce(*[F.get_json_object("doc", f"$.{k}[0]") for k in ["records"] + [k for k in WRAPPER_KEYS if k != "records"]])
    json_names = F.json_object_keys(first_record)
    csv_names = F.transform(split_fields(F.col("header"), delim), unquote)
    out = first.select(
        "export_id", "file_name", "header",
        F.when(is_json, "json").otherwise("csv").alias("format"),
        F.when(is_json, F.lit(None).cast("string")).otherwise(delim).alias("delimiter"),
        F.when(is_json, json_names).otherwise(csv_names).alias("names"))
    ix = F.col("_ix")
    out = out.withColumn("_ix", role_indices(F.col("names")))
    out = out.withColumn("r", F.struct(*[ix[k].cast("int").alias(f"ix_{r}") for k, r in enumerate(ROLES)])).drop("_ix")
    cols = {f"col_{r}": F.when(F.col(f"r.ix_{r}").isNotNull(), F.col("names")[F.col(f"r.ix_{r}")]) for r in ROLES}
    assigned = F.array(*[F.col(f"r.ix_{r}") for r in ROLES])
    assigned = F.filter(assigned, lambda x: x.isNotNull())
    unrec = F.filter(F.transform(F.col("names"), lambda n, i: F.struct(n.alias("n"), i.alias("i"))),
                     lambda s: ~F.array_contains(assigned, s["i"]))
    return out.withColumns(cols).withColumns({
        "valid": F.col("r.ix_start").isNotNull() & F.col("r.ix_component").isNotNull(),
        "unrecognized": F.transform(unrec, lambda s: s["n"]),
    })


def schema_inference(lines: DataFrame) -> DataFrame:
    h = header_table(lines)
    return h.select("export_id", "file_name", "format", "delimiter", *[f"col_{r}" for r in ROLES], "valid",
                    "unrecognized")


def parse_timestamp(text: Column) -> Column:
    t = F.regexp_replace(F.trim(text), "Z$", "")
    return F.coalesce(*[F.try_to_timestamp(t, F.lit(fmt)) for fmt in TIMESTAMP_FORMATS])


def _canonical(rows: DataFrame) -> DataFrame:
    """Add the canonical event columns to rows with ``f_<role>`` text fields."""
    def txt(role):
        return F.trim(F.col(f"f_{role}"))
    start = parse_timestamp(txt("start"))
    end = parse_timestamp(txt("end"))
    by_column = F.coalesce(F.regexp_replace(txt("duration"), ",", ".").try_cast("double"), F.lit(0.0))
    by_times = (F.unix_micros(end) - F.unix_micros(start)) / 60_000_000.0
    return rows.select(
        "export_id", "file_name", F.col("line_no").cast("int").alias("line_no"), "line", "element", "reason",
        txt("component").alias("component_id"), start.alias("start_ts"), end.alias("end_ts"),
        F.when(F.col("r.ix_duration").isNotNull(), by_column).otherwise(by_times).alias("duration_min"),
        txt("text").alias("log_text"), txt("panel").alias("panel"))


EVENT_FIELDS = ["component_id", "start_ts", "end_ts", "duration_min", "log_text", "panel"]
# Why a line is no event, besides UNKNOWN_SCHEMA (the whole file) and NO_START.
MALFORMED = ["EMPTY", "COMMENT", "FIELD_COUNT"]


def parsed_exports(lines: DataFrame) -> DataFrame:
    """Everything in the export files but the headers of valid ones, each once:
    canonical event columns, and ``reason`` where it is not an event.

    ``line`` is the text line of a csv file or of any file without the mandatory
    columns; ``element`` is the JSON text of a record of a json file, whose
    position counts as its ``line_no``."""
    h = header_table(lines).select("export_id", "format", "delimiter", "names", "r", "valid")
    no_text = F.lit(None).cast("string")
    invalid = lines.join(h.where(~F.col("valid")).select("export_id"), "export_id").select(
        "export_id", "file_name", F.col("line_no").cast("int").alias("line_no"), "line", no_text.alias("element"), F.lit("UNKNOWN_SCHEMA").alias("reason"))

    csv = lines.join(h.where((F.col("format") == "csv") & F.col("valid")), "export_id")
    csv = csv.join(lines.groupBy("export_id").agg(F.min("line_no").alias("_first")), "export_id").where(F.col("line_no") > F.col("_first"))
    csv = csv.withColumn("fields", F.transform(split_fields(F.col("line"), F.col("delimiter")), unquote))
    reason = (F.when(F.col("line") == "", "EMPTY").when(F.col("line").startswith("#"), "COMMENT")
              .when(F.size("fields") != F.size("names"), "FIELD_COUNT"))
    csv = csv.withColumns({"element": no_text, "reason": reason, **{
        f"f_{r}": F.when(reason.isNull(), F.get("fields", F.col(f"r.ix_{r}"))) for r in ROLES}})

    json_h = h.where((F.col("format") == "json") & F.col("valid"))
    docs = json_documents(lines, json_h.select("export_id")).join(json_h, "export_id").join(
        lines.groupBy("export_id").agg(F.first("file_name").alias("file_name")), "export_id")
    keys = ["records"] + [k for k in WRAPPER_KEYS if k != "records"]
    texts = F.from_json(F.coalesce(*[F.get_json_object("doc", f"$.{k}") for k in keys]), "array<string>")
    # text of a record that is a string looks like any other; its variant does not
    values = F.coalesce(*[F.try_variant_get(F.try_parse_json("doc"), f"$.{k}", "array<variant>") for k in keys])
    both = F.arrays_zip(texts.alias("text"), values.alias("value"))
    recs = docs.select("export_id", "file_name", "names", "r", F.posexplode(both).alias("pos", "rec"))
    recs = recs.withColumn("element", F.coalesce(F.to_json("rec.value"), F.col("rec.text"), F.lit("null")))
    recs = recs.withColumn("fields", F.when(F.col("element").startswith("{"), F.from_json("rec.text", "map<string,string>")))
    recs = recs.withColumns({"line_no": F.col("pos") + 1, "line": no_text, "reason": no_text, **{
        f"f_{r}": F.when(F.col(f"r.ix_{r}").isNotNull(), F.element_at("fields", F.get("names", F.col(f"r.ix_{r}")))) for r in ROLES}})

    rows = _canonical(csv).unionByName(_canonical(recs))
    no_start = F.when(F.col("start_ts").isNull(), "NO_START")
    return rows.withColumn("reason", F.coalesce("reason", no_start)).unionByName(invalid, allowMissingColumns=True)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """All that did not become an event, as it stands in the file, with the reason."""
    return parsed_exports(lines).where(F.col("reason").isNotNull()).select("export_id", "file_name", "line_no", "line", "element", "reason")


def canonical_events(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse valid exports into canonical events.

    Returns ``(events, report)``: events keyed by (export_id, line_no), and one
    report row per export with its status, missing roles, malformed-line count
    and rows dropped for an unparseable start.
    """
    parsed = parsed_exports(lines)
    events = parsed.where(F.col("reason").isNull()).select("export_id", "line_no", *EVENT_FIELDS)
    reason = F.coalesce("reason", F.lit(""))
    counts = parsed.where(reason != "UNKNOWN_SCHEMA").groupBy("export_id").agg(
        F.count_if(reason.isin(MALFORMED)).alias("n_malformed"), F.count_if(reason == "NO_START").alias("n_null_start"),
        F.count_if(~reason.isin(MALFORMED)).alias("n_parsed"))
    missing = F.filter(F.array(*[F.when(F.col(f"r.ix_{r}").isNull(), F.lit(r)) for r in MANDATORY_ROLES]), lambda x: x.isNotNull())
    report = (header_table(lines).select("export_id", "valid", missing.alias("missing_roles")).join(counts, "export_id", "left")
              .select("export_id", F.when(F.col("valid"), "SUCCESS").otherwise("ERROR").alias("status"),
                      F.when(~F.col("valid"), "SCHEMA_INVALID").alias("code"), "missing_roles",
                      *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_malformed", "n_null_start", "n_parsed")]))
    return events, report


def flatten_record(obj, prefix: str = "") -> dict[str, str | None]:
    """Scalar fields of a JSON object; nested objects give dotted names."""
    out: dict[str, str | None] = {}
    for key, value in obj.items():
        name = f"{prefix}{key}"
        if isinstance(value, dict):
            out.update(flatten_record(value, name + "."))
        elif isinstance(value, list):
            continue
        elif value is None:
            out[name] = None
        elif isinstance(value, bool):
            out[name] = "true" if value else "false"
        else:
            out[name] = str(value)
    return out


def document_records(doc: str) -> list[dict[str, str | None]]:
    """The record list of one JSON export document."""
    try:
        parsed = json.loads(doc)
    except (TypeError, ValueError):
        return []
    if isinstance(parsed, list):
        records = parsed
    elif isinstance(parsed, dict):
        records = next((parsed[k] for k in WRAPPER_KEYS if isinstance(parsed.get(k), list)), [parsed])
    else:
        return []
    return [flatten_record(r) for r in records if isinstance(r, dict)]


@F.pandas_udf(T.ArrayType(T.MapType(T.StringType(), T.StringType())))
def _records_udf(docs: pd.Series) -> pd.Series:
    return pd.Series([document_records(d) for d in docs])


def flatten_json_exports(lines: DataFrame) -> DataFrame:
    """One row per record of every JSON export: (export_id, record_no, fields)."""
    first = lines.groupBy("export_id").agg(F.min_by("line", "line_no").alias("_first"))
    is_json = F.ltrim(F.col("_first")).startswith("{") | F.ltrim(F.col("_first")).startswith("[")
    docs = json_documents(lines, first.where(is_json).select("export_id"))
    recs = docs.select("export_id", F.posexplode(_records_udf(F.col("doc"))).alias("pos", "fields"))
    return recs.select("export_id", (F.col("pos") + 1).cast("int").alias("record_no"), "fields")


# ---------------------------------------------------------------- routing

RAW_CHANNELS = ["fx", "fy", "fz", "vx", "vy", "vz", "ae"]
FEATURE_SUFFIXES = ["_rms", "_kurtosis", "_crest", "_zpf1x", "_p0_500", "_entropy"]
WEAR_TARGET_HINTS = ["vb", "wear", "desgaste"]
EVENT_HINTS = ["start", "inicio", "fail", "comment", "log", "address", "componente", "equipo", "alarm", "panel"]


def domain_of(names: Column) -> Column:
    """WEAR / EVENTS / UNKNOWN from an array of column names."""
    low = F.transform(names, lambda n: F.lower(n))
    raw = F.forall(F.array(*[F.lit(c) for c in RAW_CHANNELS]), lambda c: F.array_contains(low, c))
    def any_contains(hints):
        return F.exists(low, lambda n: F.exists(F.array(*[F.lit(h) for h in hints]), lambda h: F.instr(n, h) > 0))
    features = F.exists(low, lambda n: F.exists(F.array(*[F.lit(s) for s in FEATURE_SUFFIXES]), lambda s: n.endswith(s)))
    return (F.when(raw, "WEAR").when(features & any_contains(WEAR_TARGET_HINTS), "WEAR")
            .when(any_contains(EVENT_HINTS), "EVENTS").otherwise("UNKNOWN"))


def route_tables(spark, tables: dict[str, DataFrame], lines: DataFrame | None = None) -> DataFrame:
    """(source, domain) for whole tables (by their schema) and for every
    export file (by its header names)."""
    schema_rows = [(name, list(df.columns)) for name, df in tables.items()]
    out = spark.createDataFrame(schema_rows, "source string, names array<string>")
    if lines is not None:
        h = header_table(lines).select(F.col("file_name").alias("source"), "names")
        out = out.unionByName(h)
    return out.select("source", domain_of(F.col("names")).alias("domain"))
