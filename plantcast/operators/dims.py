"""Dimension lookups and encoders: fault category, safe ordinal codes, label codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantcast.operators.joins import attach_params, join_small

DEFAULT_CATEGORY = "OTHER"


def catalog_dim(catalog: DataFrame) -> DataFrame:
    """One category per exact raw text; a text entered twice keeps the
    alphabetically first category, so the lookup never multiplies rows."""
    return catalog.groupBy("log_text").agg(F.min("category").alias("category"))


def attach_category(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Exact, case- and blank-sensitive match of the raw text; OTHER otherwise."""
    dim = catalog_dim(catalog).withColumnRenamed("log_text", "_cat_text")
    joined = join_small(events, dim, events["log_text"] == dim["_cat_text"], "left")
    return joined.withColumn("category", F.coalesce(F.col("category"), F.lit(DEFAULT_CATEGORY))).drop("_cat_text")


def known_categories(catalog: DataFrame) -> DataFrame:
    """All categories an encoder may meet: the catalog's plus the default."""
    return (catalog.select("category").union(catalog.sparkSession.range(1).select(F.lit(DEFAULT_CATEGORY).alias("category")))
            .distinct())


def category_vocabulary(train: DataFrame, catalog: DataFrame, by: list[str]) -> DataFrame:
    """Per ``by`` group: the sorted categories seen in training (``_train_cats``).

    The code of a category is its index among the training categories, then
    the remaining known categories follow in sorted order.  Both arrays are
    bounded by the size of the catalog dimension.
    """
    return train.groupBy(*by).agg(F.array_sort(F.collect_set("category")).alias("_train_cats"))


def all_categories(catalog: DataFrame) -> DataFrame:
    """One row holding the sorted list of every known category."""
    return known_categories(catalog).agg(F.array_sort(F.collect_list("category")).alias("_all_cats"))


def encode_category(category: F.Column) -> F.Column:
    """Safe code from ``_train_cats`` / ``_all_cats`` columns; -1 if unknown."""
    train = F.col("_train_cats")
    every = F.col("_all_cats")
    in_train = F.array_position(F.coalesce(train, F.array().cast("array<string>")), category)
    in_all = F.array_position(every, category)
    n_train = F.coalesce(F.size(train), F.lit(0))
    below = F.size(F.filter(F.coalesce(train, F.array().cast("array<string>")), lambda x: x < category))
    code = (F.when(in_train > 0, in_train - 1)
            .when(in_all > 0, n_train + (in_all - 1) - below)
            .otherwise(-1))
    return code.cast("double")


def panel_vocabulary(train: DataFrame, by: list[str]) -> DataFrame:
    """(by..., panel, panel_code): sorted distinct non-null training panels."""
    panels = train.where(F.col("panel").isNotNull()).select(*by, "panel").distinct()
    w = Window.partitionBy(*by).orderBy("panel")
    return panels.withColumn("panel_code", (F.row_number().over(w) - 1).cast("double"))


def safe_encode(events: DataFrame, train: DataFrame, catalog: DataFrame, by: list[str]) -> DataFrame:
    """Add ``category_code`` and ``panel_code`` (doubles, -1 for unseen)."""
    vocab = category_vocabulary(train, catalog, by)
    out = attach_params(join_small(events, vocab, by, "left"), all_categories(catalog))
    out = out.withColumn("category_code", encode_category(F.col("category"))).drop("_train_cats", "_all_cats")
    panels = panel_vocabulary(train, by)
    out = join_small(out, panels, [*by, "panel"], "left")
    return out.withColumn("panel_code", F.coalesce(F.col("panel_code"), F.lit(-1.0)))


def label_encode(events: DataFrame, by: list[str]) -> DataFrame:
    """Legacy code: index of the category among the sorted distinct categories
    of the data being encoded (rebuilt on every call)."""
    cats = events.select(*by, "category").distinct()
    w = Window.partitionBy(*by).orderBy("category")
    codes = cats.withColumn("category_code", (F.dense_rank().over(w) - 1).cast("int"))
    return join_small(events, codes, [*by, "category"], "left")
