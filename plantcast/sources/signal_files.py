"""Raw machining files: one headerless 7-channel CSV per pass, the wear file of
a tool run, and folder trees that hold both for many runs.

Each pass file is read whole by one task (``binaryFile`` + ``mapInPandas``):
samples keep their order, which a line-split CSV scan would not guarantee,
and only the first ``max_samples`` lines are parsed.  All files are found and
read by Spark, so a tree may lie in any store that Spark reaches.
"""

from __future__ import annotations

import io
import os
import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantcast.operators.signals import limit_arrow_batch
from plantcast.operators.wear import CHANNELS, FEATURES, WEAR_THRESHOLD, wear_from_flutes
from plantcast.session import scratch_path

MAX_SAMPLES = 50_000
SAMPLE_RATE_HZ = 50_000
WEAR_TARGET_ALIASES = ["vb", "VB", "wear", "desgaste"]

SIGNAL_SCHEMA = T.StructType(
    [T.StructField("experiment", T.StringType()), T.StructField("cut", T.IntegerType()),
     T.StructField("file_name", T.StringType()), T.StructField("sample_rate_hz", T.IntegerType())]
    + [T.StructField(ch, T.ArrayType(T.FloatType())) for ch in CHANNELS])


def pass_number(file_name: str) -> int | None:
    """Integer after the last '_' of the file stem (the whole stem if it is
    only digits); None when that part is not a number."""
    stem = os.path.splitext(os.path.basename(file_name))[0]
    part = stem.rsplit("_", 1)[-1]
    return int(part) if re.fullmatch(r"\d+", part) else None


WEAR_SUFFIX = "_wear.csv"
PROBLEMS = {"number": "no pass number after the last '_' of its name", "text": "not a table of numbers"}


def _channel(samples: np.ndarray) -> list[float | None] | None:
    """Samples up to the last one; None for a channel without any."""
    there = ~np.isnan(samples)
    if there.all():
        return samples.tolist()
    values = samples[: len(samples) - there[::-1].argmax()].tolist() if there.any() else []
    return [None if x != x else x for x in values] or None


def _parse(experiment: str | None, max_samples: int, rate: int):
    def run(batches):
        for pdf in batches:
            out = []
            for path, content in zip(pdf["path"], pdf["content"]):
                *_, folder, name = path.split("/")
                row = {"experiment": experiment or folder, "cut": pass_number(name), "file_name": name, "sample_rate_hz": rate, "n_samples": 0,
                       "problem": None, **dict.fromkeys(CHANNELS)}
                try:
                    data = pd.read_csv(io.BytesIO(content), header=None, nrows=max_samples, dtype=np.float32, skip_blank_lines=False,
                                       float_precision="round_trip")
                    row |= {ch: _channel(data.iloc[:, i].to_numpy(np.float32)) for i, ch in enumerate(CHANNELS) if i < data.shape[1]}
                    row["n_samples"] = len(data)
                except ValueError:
                    row["problem"] = "text"
                out.append(row)
            yield pd.DataFrame(out, columns=[f.name for f in PARSED.fields])
    return run


PARSED = T.StructType(SIGNAL_SCHEMA.fields + [T.StructField("n_samples", T.LongType()), T.StructField("problem", T.StringType())])


def _files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    return (spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true")
            .load(folder).select("path", "content"))


def read_signal_folder(spark: SparkSession, folder: str, experiment: str | None = None,
                       max_samples: int = MAX_SAMPLES, rate: int = SAMPLE_RATE_HZ) -> DataFrame:
    """One row per pass file below ``folder`` in the ``cut_signals`` layout.
    The experiment is ``experiment`` or the name of the file's folder."""
    files = _files(spark, folder, "*.csv").where(~F.endswith("path", F.lit(WEAR_SUFFIX)))
    parsed = files.mapInPandas(_parse(experiment, max_samples, rate), PARSED)
    return parsed.where(F.col("problem").isNull()).select(*SIGNAL_SCHEMA.fieldNames())


@dataclass
class RunTree:
    """Passes of all tool runs below one folder.

    signals: the ``cut_signals`` layout and ``n_samples``, one row per file.
    wear: ``experiment``, ``cut``, ``vb``.  skipped: ``experiment``, ``file_name``, ``reason``."""
    signals: DataFrame
    wear: DataFrame
    skipped: DataFrame
    warnings: list[str] = field(default_factory=list)


def is_run_tree(spark: SparkSession, folder: str) -> bool:
    """Whether the folder holds tool runs: at least one has a wear file."""
    if os.path.splitext(folder.rstrip("/"))[1]:
        return False
    return not _files(spark, folder, f"*{WEAR_SUFFIX}").select("path").isEmpty()


def read_run_tree(spark: SparkSession, folder: str, max_samples: int = MAX_SAMPLES, rate: int = SAMPLE_RATE_HZ) -> RunTree:
    """Reads one folder per tool run: its pass files, and ``<run>_wear.csv`` where there is one.

    A wear file names the passes that count; without one all do, unlabelled.
    Pass files that cannot be used are listed with the reason; empty ones are
    no passes and not listed.  All files are parsed once, into a table in the
    shared folder."""
    limit_arrow_batch(spark)
    path = scratch_path(spark, "signal_files")
    files = _files(spark, folder, "*.csv").where(~F.endswith("path", F.lit(WEAR_SUFFIX)))
    files.mapInPandas(_parse(None, max_samples, rate), PARSED).write.parquet(path)
    parsed = spark.read.parquet(path)
    problem = F.when(F.col("cut").isNull(), "number").otherwise(F.col("problem"))
    reasons = F.create_map(*[F.lit(x) for pair in PROBLEMS.items() for x in pair])
    skipped = parsed.where(problem.isNotNull()).select("experiment", "file_name", reasons[problem].alias("reason"))

    sheets = _files(spark, folder, f"*{WEAR_SUFFIX}").select(F.element_at(F.split("path", "/"), -2).alias("experiment"), "content")
    lines = sheets.select("experiment", F.explode(F.split(F.decode("content", "utf-8"), "\r?\n")).alias("line"))
    readings = _wear_cells(lines.select("experiment", *[F.get(F.split("line", ","), i).alias(f"c{i}") for i in range(4)]))
    path = scratch_path(spark, "wear_files")
    wear_from_flutes(readings).select("experiment", "cut", "vb").write.parquet(path)
    wear = spark.read.parquet(path)

    measured = sheets.select("experiment").distinct().withColumn("_measured", F.lit(True))
    usable = parsed.where(problem.isNull()).drop("problem").join(measured, "experiment", "left")
    listed = wear.select("experiment", "cut", F.lit(True).alias("_listed"))
    signals = usable.join(listed, ["experiment", "cut"], "left").where(F.col("_measured").isNull() | F.col("_listed")).drop("_measured", "_listed")
    warnings = [f"{r.experiment}/{r.file_name} skipped: {r.reason}" for r in skipped.orderBy("experiment", "file_name").collect()]
    unmeasured = parsed.select("experiment").distinct().join(measured, "experiment", "left_anti")
    warnings += [f"{r.experiment}: no wear file, its passes have no label" for r in unmeasured.orderBy("experiment").collect()]
    return RunTree(signals, wear, skipped, warnings)


def labelled_passes(tree: RunTree, threshold: float = WEAR_THRESHOLD) -> DataFrame:
    """Per pass file: samples, mean of each channel, measured wear and whether
    the tool was worn."""
    keys = ["experiment", "file_name", "cut", "n_samples"]
    together = F.arrays_zip(*[F.coalesce(ch, F.array().cast("array<float>")).alias(ch) for ch in CHANNELS])
    samples = tree.signals.select(*keys, F.explode_outer(together).alias("s"))
    means = samples.groupBy(*keys).agg(*[F.avg(F.col(f"s.{ch}").cast("double")).alias(f"{ch}_mean") for ch in CHANNELS])
    return means.join(tree.wear, ["experiment", "cut"], "left").select(
        "experiment", "file_name", "cut", "n_samples", *[f"{ch}_mean" for ch in CHANNELS], "vb", (F.col("vb") > threshold).cast("int").alias("label"))


def _wear_cells(raw: DataFrame) -> DataFrame:
    """Wear readings from four text columns ``c0`` .. ``c3``; header and blank lines fall out."""
    cells = [F.trim(f"c{i}") for i in range(4)]
    out = raw.select("experiment", cells[0].try_cast("int").alias("cut"), *[c.try_cast("double").alias(f"flute_{i}") for i, c in enumerate(cells[1:], start=1)])
    return out.where(F.col("cut").isNotNull())


def read_wear_file(spark: SparkSession, path: str, experiment: str) -> DataFrame:
    """``cut, flute_1, flute_2, flute_3`` with or without a header line, in
    the ``wear_readings`` layout."""
    raw = spark.read.option("header", False).schema("c0 string, c1 string, c2 string, c3 string").csv(path)
    return _wear_cells(raw.withColumn("experiment", F.lit(experiment)))


def validate_feature_table(df: DataFrame) -> tuple[DataFrame | None, list[str]]:
    """Check a pre-extracted wear feature table.  Warns when some of the 133
    features are missing, rejects it (None) below half of them; renames a
    wear-target alias to ``vb`` (no target is reported, scoring still works)."""
    warnings = []
    present = [c for c in FEATURES if c in df.columns]
    if len(present) < len(FEATURES):
        warnings.append(f"{len(FEATURES) - len(present)} of {len(FEATURES)} features missing")
    if len(present) < len(FEATURES) / 2:
        return None, warnings + ["fewer than half of the features present"]
    if "vb" not in df.columns:
        alias = next((a for a in WEAR_TARGET_ALIASES if a in df.columns), None)
        if alias:
            df = df.withColumnRenamed(alias, "vb")
        else:
            warnings.append("no wear target column: the table can be scored, not trained")
    return df, warnings
