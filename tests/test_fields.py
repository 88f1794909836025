"""Quoted and empty fields of export lines, and splits of hot groups.  All rows are made up."""

import pytest
from pyspark.sql import functions as F

from plantcast.operators.slicing import SliceSpec
from plantcast.operators.splits import random_split
from plantcast.sources.exports import DELIMITERS, split_fields


@pytest.mark.parametrize("delimiter", DELIMITERS)
def test_empty_fields_next_to_quoted_ones(spark, delimiter):
    quoted = f'"jam{delimiter} belt"'
    rows = [["", "M1", quoted], [quoted, "", "M1"], ["M1", quoted, ""], ["", quoted, ""], ["", "", quoted], ["a", "b"]]
    df = spark.createDataFrame([(i, delimiter.join(r)) for i, r in enumerate(rows)], "i int, line string")
    found = df.select("i", split_fields(F.col("line"), F.lit(delimiter)).alias("f")).orderBy("i").collect()
    assert [r.f for r in found] == rows


def test_random_split_of_a_hot_group(spark):
    df = spark.range(200).select(F.lit("e").alias("experiment"), F.col("id").cast("int").alias("cut"))
    plain = {(r.cut, r.split) for r in random_split(df).collect()}
    hot = {(r.cut, r.split) for r in random_split(df, spec=SliceSpec(hot_rows=50, rows_per_slice=20)).collect()}
    assert hot == plain and sum(s == "train" for _, s in plain) == 160
