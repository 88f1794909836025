"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"
# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return
BLANKS = " \t\n\x0b\x0c\r"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays as it is."""
    return F.translate(text, UPPER, LOWER)


def wide_hash(*cols: Column) -> tuple[Column, Column]:
    """Two 64-bit hashes that together identify a value; never null."""
    return F.xxhash64(*cols), F.xxhash64(F.lit(7), *cols)
