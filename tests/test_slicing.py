"""The skew-safe sliced windows give exactly the single-partition result,
with hot groups forced by tiny thresholds."""

from pyspark.sql import functions as F

from tables import data_dir
from plantcast.jobs import common
from plantcast.operators import dims
from plantcast.operators.history import component_history
from plantcast.operators.slicing import SLICE, SliceSpec, split_hot
from plantcast.operators.splits import entity_split, random_split, time_split
from plantcast.operators.topk import top_k_per_group


def _same(a, b):
    cols = a.columns
    b = b.select(cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_history_sliced_equals_plain(spark):
    base = data_dir("odd")
    ev = dims.attach_category(common.valid(spark, base), common.catalog(spark, base))
    plain = component_history(ev, mode="plain")
    sliced = component_history(ev, mode="sliced", spec=SliceSpec(hot_rows=40, rows_per_slice=15))
    assert plain.count() == sliced.count()
    _same(plain, sliced)


def test_positions_sliced_equal_plain(spark):
    base = data_dir("sf0.01")
    ev = common.valid(spark, base)
    _same(time_split(ev, spec=SliceSpec(hot_rows=10**12)), time_split(ev, spec=SliceSpec(hot_rows=50, rows_per_slice=9)))
    _same(entity_split(ev, spec=SliceSpec(hot_rows=10**12)), entity_split(ev, spec=SliceSpec(hot_rows=30, rows_per_slice=7)))


def test_top_k_matches_full_sort(spark):
    rows = [("a", f"c{i:03d}", float(i % 7)) for i in range(200)] + [("b", "x", 1.0)]
    df = spark.createDataFrame(rows, "g string, k string, v double")
    top = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("k")], 5, salt_col="k", salt_buckets=16)
    got = [(r.g, r.rank, r.k) for r in top.orderBy("g", "rank").collect()]
    expect = []
    for g in ["a", "b"]:
        sel = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:5]
        expect += [(g, i + 1, r[1]) for i, r in enumerate(sel)]
    assert got == expect


def test_random_split_exact_and_stable(spark):
    rows = [("e1", i) for i in range(1, 101)] + [("e2", i) for i in range(1, 24)]
    df = spark.createDataFrame(rows, "experiment string, cut int")
    a = random_split(df).collect()
    b = random_split(df.repartition(5).orderBy(F.rand(3))).collect()
    assert sum(r.split == "train" for r in a) == int(0.8 * len(rows))
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_exact_percentiles_match_numpy(spark):
    import numpy as np

    from plantcast.operators.quantiles import exact_percentiles
    rng = np.random.default_rng(7)
    rows = [("big", float(v)) for v in rng.integers(0, 50, 3000)]          # many ties
    rows += [("one", 4.0), ("two", 1.0), ("two", 3.0)]
    rows += [("cont", float(v)) for v in rng.normal(size=501)]
    df = spark.createDataFrame(rows + [("big", None)], "g string, v double")
    qs = [0.25, 0.5, 0.7, 0.75]
    got = {r.g: r for r in exact_percentiles(df, ["g"], "v", qs, spec=SliceSpec(hot_rows=30, rows_per_slice=10)).collect()}
    for g in ["big", "one", "two", "cont"]:
        vals = np.array([v for k, v in rows if k == g])
        assert got[g].n == len(vals)
        for i, q in enumerate(qs):
            assert abs(got[g][f"p{i}"] - np.percentile(vals, q * 100)) < 1e-9


def test_binary_metrics_sliced_match_brute_force(spark):
    import numpy as np

    from plantcast.operators.metrics import binary_metrics
    rng = np.random.default_rng(11)
    score = np.round(rng.random(400), 2)
    label = (rng.random(400) < score).astype(int)
    df = spark.createDataFrame([("c", float(s), int(y)) for s, y in zip(score, label)], "g string, score double, label int")
    r = binary_metrics(df, ["g"], spec=SliceSpec(hot_rows=5, rows_per_slice=3)).collect()[0]
    pos, neg = score[label == 1], score[label == 0]
    auc = np.mean([(p > n) + 0.5 * (p == n) for p in pos for n in neg])
    ap = 0.0
    prev = 0.0
    for v in sorted(set(score), reverse=True):
        sel = score >= v
        rec = label[sel].sum() / label.sum()
        ap += (rec - prev) * label[sel].mean()
        prev = rec
    assert abs(r.roc_auc - auc) < 1e-9 and abs(r.average_precision - ap) < 1e-9 and r.n_test == 400


def test_windows_of_large_components_are_split_by_default(spark):
    """A component of 600,000 events is too much for the windows of one task."""
    events = spark.range(600_000).select(F.lit("c").alias("component_id"), F.col("id").alias("start_us"))
    cold, hot = split_hot(events, ["component_id"], SliceSpec())
    sizes = [r["count"] for r in hot.groupBy(SLICE).count().collect()]
    assert cold.isEmpty() and sum(sizes) == 600_000 and max(sizes) <= 250_001
