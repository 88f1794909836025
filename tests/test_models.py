"""Model laws: scores and spread are those of the trees however rows and trees
are dealt, the compact local forest learns, tiers and ranges hold."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tables import data_dir
from plantcast.models import ensembles, forest, local, trees


def _toy(spark, n=400, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    y = ((x[:, 0] + 0.5 * x[:, 1] + 0.3 * rng.normal(size=n)) > 0.4).astype(int)
    rows = [(i, float(a), float(b), float(c), int(t)) for i, ((a, b, c), t) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "id long, a double, b double, c double, target int")


@pytest.mark.parametrize("block_rows, parts", [(1000, 8), (90, 8), (10, 38)])
def test_scores_and_spread_are_those_of_the_trees(spark, block_rows, parts):
    """Two clients in one job; whatever the blocks, 25 trees or one per block learn from every row."""
    names = ["a", "b", "c"]
    rows = _toy(spark).withColumn("client", F.when(F.col("id") < 20, "x").otherwise("y"))
    params = forest.ForestParams(num_trees=25, max_depth=6, min_instances_per_node=3)
    models = ensembles.fit_forests(rows, ["client"], ["id"], names, F.col("target"), params, balanced=True, block_rows=block_rows).persist()
    found = {r.id: r for r in ensembles.score(rows, models, ["client"], ["id"], names, chunk_rows=70).collect()}
    own = {c: [trees.Trees.from_bytes(m.trees) for m in models.where(F.col("client") == c).collect()] for c in "xy"}
    assert len(own["y"]) == parts and sum(len(t.roots) for t in own["y"]) == max(25, parts)
    learned = models.where("client = 'y'").groupBy("part").agg(F.max("n_rows").alias("n")).agg(F.sum("n")).first()[0]
    assert learned >= 380  # all rows of the client
    right = 0
    for r in rows.collect():
        said = np.concatenate([t.scores(np.array([[r.a, r.b, r.c]]))[0] for t in own[r.client]])
        assert found[r.id]["_mean"] == pytest.approx(said.mean()) and found[r.id]["_std"] == pytest.approx(said.std(), abs=1e-6)
        right += (said.mean() > 0.5) == r.target
    assert right > 0.85 * 400 or block_rows == 10


def test_wide_rows_are_learned_in_smaller_blocks(spark, monkeypatch):
    """A task holds a bounded number of values, and all rows still count."""
    monkeypatch.setattr(ensembles, "BLOCK_VALUES", 300)
    params = forest.ForestParams(num_trees=10, max_depth=4)
    rows = _toy(spark).withColumn("client", F.lit("x"))
    models = ensembles.fit_forests(rows, ["client"], ["id"], ["a", "b", "c"], F.col("target"), params)
    sizes = [r.n_rows for r in models.select("n_rows").collect()]
    assert max(sizes) < 150 and sum(sizes) >= 400


def test_every_chunk_of_a_group_gets_its_models(spark):
    models = spark.createDataFrame([("x", 1), ("x", 2), ("y", 3)], "client string, model int")
    sizes = spark.createDataFrame([("x", 3), ("y", 1)], "client string, _chunks long")
    found = {tuple(r) for r in ensembles.for_chunks(models, sizes, ["client"]).collect()}
    assert found == {("x", m, c) for m in (1, 2) for c in range(3)} | {("y", 3, 0)}


def test_trees_do_not_depend_on_how_many_nodes_are_compared_at_a_time(monkeypatch):
    rng = np.random.default_rng(4)
    X = rng.normal(size=(3000, 6))
    y = (X[:, 0] + rng.normal(size=3000) > 0).astype(float)
    grown = []
    for cells in (64, 1 << 20):
        monkeypatch.setattr(trees, "SPLIT_CELLS", cells)
        grown.append(trees.fit_forest(X, y, 5, trees.Growth(8, 3, 3), balanced=True))
    assert all(np.array_equal(getattr(grown[0], f), getattr(grown[1], f)) for f in ("feature", "threshold", "child", "value"))


@pytest.mark.parametrize("n_trees, blocks", [(20, 1), (20, 3), (20, 50)])
def test_searched_forests_deal_their_trees_to_the_blocks(n_trees, blocks):
    """A row is not learned by all trees of a large client, but by those of its block."""
    from plantcast.models.tuning import trees_of_block

    dealt = [trees_of_block(n_trees, blocks, block) for block in range(blocks)]
    assert sum(dealt) == max(n_trees, blocks) and max(dealt) - min(dealt) <= 1


def test_importances_add_up(spark):
    rows = _toy(spark).withColumns({"client": F.lit("x"), "same": F.lit(1.0)})
    names = ["a", "b", "c", "same"]
    models = ensembles.fit_forests(rows, ["client"], ["id"], names, F.col("target"), forest.ForestParams(num_trees=20, max_depth=5))
    found = {r.feature: r.importance for r in ensembles.importances(models, ["client"], names).collect()}
    assert sum(found.values()) == pytest.approx(1) and found["same"] == 0 and max(found, key=found.get) == "a"


def test_local_forest_learns_and_scores():
    rng = np.random.default_rng(5)
    X = rng.normal(size=(300, 4))
    y = (X[:, 0] > 0).astype(float)
    model = local.fit_forest(X[:200], y[:200], local.LocalForestParams(num_trees=20, max_depth=6))
    scores = local.tree_scores(model, X[200:])
    assert scores.shape == (100, 20)
    acc = ((scores.mean(axis=1) > 0.5) == (y[200:] == 1)).mean()
    assert acc > 0.85 and scores.min() >= 0 and scores.max() <= 1


def test_local_forest_constant_features():
    X = np.zeros((40, 3))
    y = np.array([0.0, 1.0] * 20)
    scores = local.tree_scores(local.fit_forest(X, y, local.LocalForestParams(num_trees=5)), X)
    assert np.allclose(scores, scores[0:1, :]) and scores.min() >= 0 and scores.max() <= 1


def _boosted(rows, test, features, params, **options):
    rows, test = (t.withColumn("all", F.lit(1)) for t in (rows, test))
    models = ensembles.fit_boosting(rows, ["all"], ["id"], features, F.col("vb"), params, **options)
    return test.join(ensembles.score(test, models, ["all"], ["id"], features, boosted=True), "id")


@pytest.mark.parametrize("block_rows", [1000, 200])
def test_boosting_fits(spark, block_rows):
    rng = np.random.default_rng(8)
    x = rng.uniform(-1, 1, size=(600, 3))
    y = np.sin(3 * x[:, 0]) + x[:, 1] ** 2
    rows = [(i, *map(float, r), float(v)) for i, (r, v) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "id long, a double, b double, c double, vb double")
    params = forest.BoostingParams(max_iter=150, max_depth=4, step_size=0.1)
    scored = _boosted(df.where("id < 450"), df.where("id >= 450"), ["a", "b", "c"], params, block_rows=block_rows)
    assert scored.select(F.avg((F.col("_mean") - F.col("vb")) ** 2)).first()[0] < 0.1 * y[450:].var()


def test_boosting_learns_from_every_row(spark):
    """Large groups of equal passes all count, however many rows there are."""
    rows = spark.range(200_000).select("id", (F.col("id") % 8).cast("double").alias("a"), (F.col("id") % 8 % 3).cast("double").alias("vb"))
    params = forest.BoostingParams(max_iter=3, max_depth=4, step_size=1.0, subsampling_rate=1.0, feature_share=1.0, l2=0.0)
    found = _boosted(rows, rows.where("id < 8"), ["a"], params).collect()
    assert len(found) == 8 and all(abs(r["_mean"] - r.vb) < 1e-6 for r in found)


def test_tree_ensemble_splits_exactly():
    """A tree over few distinct values finds the split a full search finds."""
    X = np.array([[0.0, 5.0], [1.0, 5.0], [2.0, 7.0], [3.0, 7.0], [4.0, 5.0], [5.0, 5.0]])
    y = np.array([0.0, 0.0, 0.0, 1.0, 1.0, 1.0])
    data = trees.Binned(X, 16)
    one = np.ones(6)
    t = trees.grow(data, np.zeros(6, int), np.arange(6), one, y, 1, trees.Growth(1, 1, 2), np.random.default_rng(0))
    assert t.feature[0] == 0 and t.threshold[0] == 2.5
    assert t.scores(X)[:, 0].tolist() == y.tolist()
    assert trees.Trees.from_bytes(t.to_bytes()).scores(X)[:, 0].tolist() == y.tolist()


def test_wear_models_on_held_out_run(spark, tmp_path):
    """Wear of a run that training did not see is predicted, and a reloaded
    bundle gives every pass the same wear."""
    from tables import data_dir
    from plantcast.models import wear as WM

    rows = spark.read.parquet(f"{data_dir('sf0.1')}/wear_feature_sets.parquet")
    cfg = WM.WearConfig(forest_params=forest.ForestParams(num_trees=60, max_depth=8, min_instances_per_node=2),
                        boosting_params=forest.BoostingParams(max_iter=100, step_size=0.1))
    models, _held, metrics = WM.fit(spark, rows, str(tmp_path / "wear"), cfg)
    got = {r.model: r for r in metrics.collect()}
    assert set(got) == {"forest", "boosting", "ensemble"} and all(r.r2 > 0.5 for r in got.values())
    first = {(r.experiment, r.cut): r.vb_pred for r in WM.predict(spark, models, rows).collect()}
    again = WM.predict(spark, WM.load(spark, str(tmp_path / "wear")), rows).collect()
    assert first == {(r.experiment, r.cut): r.vb_pred for r in again}


def test_event_run_tiers_and_reload(spark, tmp_path):
    """A full run on a small log: every current component ranked once, large
    components fitted on part of their rows, and the reloaded bundle reproduces
    the run's scores."""
    import os

    from tables import data_dir
    from plantcast.models import events as EM

    base = data_dir("sf0.001")
    raw = spark.read.parquet(os.path.join(base, "fault_events.parquet"))
    cat = spark.read.parquet(os.path.join(base, "fault_catalog.parquet"))
    cfg = EM.EventModelConfig(global_forest=forest.ForestParams(num_trees=10, max_depth=5),
                              local_forest=local.LocalForestParams(num_trees=5, max_depth=4),
                              min_local_rows=10, max_local_rows=25)
    store = str(tmp_path / "bundle")
    res = EM.run(spark, raw, cat, store, "r1", cfg)
    rank = {(r.client_id, r.component_id): r for r in res.ranking.collect()}
    kept = raw.where("component_id IS NOT NULL AND start_ts IS NOT NULL").select("client_id", "component_id").distinct()
    assert len(rank) == kept.count()
    assert all(0 <= r.failure_prob <= 1 and r.uncertainty >= 0 for r in rank.values())
    assert all(r.model_tier == "HEURISTIC" for r in rank.values() if r.n_events < 3)
    assert "LOCAL" in {r.model_tier for r in rank.values()}
    again = {(r.client_id, r.component_id): r.failure_prob for r in EM.score(spark, raw, cat, store, "r2", cfg).ranking.collect()}
    assert again.keys() == rank.keys()
    assert all(abs(again[k] - rank[k].failure_prob) < 1e-9 for k in rank)


def test_importances_ranked_per_client(spark):
    rows = [("a", "x", 0.25), ("a", "y", 0.5), ("a", "z", 0.25), ("b", "x", 0.0), ("b", "y", 0.0)]
    table = spark.createDataFrame(rows, "client_id string, feature string, importance double")
    found = {(r.client_id, r.feature): (r.share_of_max, r["rank"]) for r in forest.rank_importances(table, "client_id").collect()}
    assert found == {("a", "y"): (1.0, 1), ("a", "x"): (0.5, 2), ("a", "z"): (0.5, 3), ("b", "x"): (0.0, 1), ("b", "y"): (0.0, 2)}


def test_legacy_models_rank_new_data(spark, tmp_path):
    """Saved models score their training data alike; a client with one event is
    ranked, one without a model is reported."""
    from tables import data_dir
    from plantcast.models import legacy

    base = data_dir("sf0.001")
    raw = spark.read.parquet(f"{base}/fault_events.parquet")
    cat = spark.read.parquet(f"{base}/fault_catalog.parquet")
    first = raw.where("end_ts > start_ts AND component_id IS NOT NULL").orderBy("event_id").limit(1)
    alone = first.withColumns({"client_id": F.lit("007"), "event_id": F.lit(-1).cast("long")})
    store = str(tmp_path / "legacy")
    rank = legacy.legacy_ranking(spark, raw.unionByName(alone), cat, store, p=forest.ForestParams(num_trees=10, max_depth=5)).collect()
    assert [r.failure_prob for r in rank if r.client_id == "007"] == [legacy.NO_HISTORY]
    assert len(rank) == legacy.legacy_events(raw).select("client_id", "component_id").distinct().count() + 1
    stranger = alone.withColumns({"client_id": F.lit("new"), "event_id": F.lit(-2).cast("long")})
    again, status = legacy.legacy_score(spark, raw.unionByName(alone).unionByName(stranger), cat, store, "r2")
    assert {tuple(r) for r in again.collect()} == {tuple(r) for r in rank}
    assert {(r.client_id, r.code) for r in status.where("status = 'ERROR'").collect()} == {("new", "MODEL_NOT_FOUND")}
    nothing, status = legacy.legacy_score(spark, raw, cat, str(tmp_path / "none"), "r3")
    assert nothing.count() == 0 and status.where("status = 'ERROR'").count() == raw.select("client_id").distinct().count()


def _histories(table, capsys):
    """How often the plan of a table works out the history of its events: a step
    for small components and one for large ones each time."""
    capsys.readouterr()
    table.explain()
    return capsys.readouterr().out.count("Generate inline(") / 2


def test_feature_table_works_out_the_history_once(spark, capsys):
    from tables import data_dir
    from plantcast.jobs.events import event_feature_table

    assert _histories(event_feature_table(spark, data_dir("sf0.001")), capsys) == 1


def test_search_finds_settings_for_each_client(spark):
    """Clients are searched in one job; the held-out score is the area under the ROC curve."""
    from plantcast.models import events as EM
    from plantcast.models import tuning

    rng = np.random.default_rng(4)
    score, label = rng.integers(0, 9, 60), rng.integers(0, 2, 60)
    pairs = [(a > b) + (a == b) / 2 for a in score[label == 1] for b in score[label == 0]]
    assert tuning.roc_auc(score, label) == pytest.approx(np.mean(pairs))

    # made-up faults: a long one follows whenever the hour is past noon
    rows = [(c * 10_000 + i, "ab"[c], f"M{i % 12}", i, int(i % 24 >= 12)) for c in range(2) for i in range(900)]
    table = spark.createDataFrame(rows, "event_id long, client_id string, component_id string, h int, target int")
    start = "timestamp'2025-01-01' + make_dt_interval(0, h * 9)"
    kept = table.selectExpr("*", f"{start} AS start_ts", "IF(target = 1, 90D, 5D) AS duration_min", "'L1' AS panel", "'jam' AS log_text", f"{start} AS end_ts")
    feats = table.select("*", F.lit("train").alias("split"), *[(F.col("h") % 24 if c == "hour" else F.lit(0)).alias(c) for c in EM.FEATURES])
    found = tuning.random_search(spark, feats, kept, n_draws=3, block_rows=500).collect()
    assert {(r.client_id, r.draw) for r in found} == {(c, d) for c in "ab" for d in (1, 2, 3)}
    assert all(r.mean_auc > 0.95 for r in found) and sum(r.best for r in found) == 2


def test_small_groups_are_learned_side_by_side(spark):
    """Groups with few rows do not all go to one task: learning takes long whatever their size in bytes."""
    rows = _toy(spark).withColumn("client", F.col("id") % 8)
    params = forest.ForestParams(num_trees=8, max_depth=3)
    models = ensembles.fit_forests(rows, ["client"], ["id"], ["a", "b", "c"], F.col("target"), params)
    assert models.select(F.spark_partition_id()).distinct().count() > 4


def test_memory_of_a_forest_is_bounded():
    """More trees over many rows grow one after the other."""
    rng = np.random.default_rng(1)
    X = rng.normal(size=(40_000, 4))
    y = (X[:, 0] + rng.normal(size=40_000) > 0).astype(float)
    tracemalloc.start()
    trees.fit_forest(X, y, 40, trees.Growth(3, 3, 2), balanced=True)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 80e6


def test_few_rows_go_down_all_trees_together(monkeypatch):
    rng = np.random.default_rng(6)
    X = rng.normal(size=(500, 3))
    forest_ = trees.fit_forest(X, (X[:, 0] > 0).astype(float), 30, trees.Growth(6, 2, 2))
    whole = forest_.scores(X)
    monkeypatch.setattr(trees, "SCORE_ROWS", 64)
    assert np.array_equal(whole, forest_.scores(X)) and np.array_equal(whole[7:8], forest_.scores(X[7:8]))


def test_component_models_score_rows_without_grouping():
    """Each row meets its own model; a batch holds many components."""
    rng = np.random.default_rng(7)
    X = rng.normal(size=(60, 3))
    models = [local.fit_forest(X, (X[:, i] > 0).astype(float), local.LocalForestParams(num_trees=9)) for i in (0, 1)]
    batch = pa.record_batch([pa.array([5, 6]), pa.array([X[3], X[4]]), pa.array(models)], ["event_id", "x", "model"])
    found = next(local.score_rows(iter([batch]))).to_pylist()
    for row, (event, x, model) in zip(found, [(5, X[3], models[0]), (6, X[4], models[1])]):
        said = local.tree_scores(model, x[None])
        assert row == {"event_id": event, "_mean": said.mean(), "_std": said.std()}


def test_component_models_are_fitted_once_when_they_replace_others(spark, tmp_path):
    from plantcast.models import events as EM

    fitted = spark.sparkContext.accumulator(0)

    def fit(batches):
        for batch in batches:
            fitted.add(batch.num_rows)
            yield batch

    schema = "client_id string, component_id string, n_rows long, n_pos long, model binary"
    old, new = (spark.createDataFrame(rows, schema) for rows in (
        [("x", "a", 9, 1, b"old"), ("x", "b", 9, 1, b"old")], [("x", "b", 9, 1, b"new"), ("x", "c", 9, 1, b"new")]))
    EM.upsert_local_models(spark, old, str(tmp_path))
    table = EM.upsert_local_models(spark, new.mapInArrow(fit, schema), str(tmp_path))
    assert {(r.component_id, bytes(r.model)) for r in table.collect()} == {("a", b"old"), ("b", b"new"), ("c", b"new")}
    assert fitted.value == 2


def test_rows_end_at_the_leaf_of_a_plain_walk():
    rng = np.random.default_rng(8)
    X = rng.normal(size=(400, 3))
    X[0], X[1, 1] = np.inf, np.nan
    grown = trees.fit_forest(np.nan_to_num(X), rng.random(400), 5, trees.Growth(11, 1, 2))

    def walk(x, at):
        while grown.feature[at] >= 0:
            at = grown.child[at] + (x[grown.feature[at]] > grown.threshold[at])
        return grown.value[at]

    assert grown.scores(X).tolist() == [[walk(x, root) for root in grown.roots] for x in np.nan_to_num(X)]


def test_held_out_events_are_scored_once(spark, monkeypatch):
    from plantcast.jobs import models as jobs

    calls = []
    score = ensembles.score
    monkeypatch.setattr(ensembles, "score", lambda *args, **options: calls.append(1) or score(*args, **options))
    assert not jobs.global_failure_classifier(spark, data_dir("sf0.001")).isEmpty()
    assert len(calls) == 1


def test_large_chunks_are_scored_in_pieces(spark):
    """One chunk of more rows than are added up at a time."""
    n = ensembles.SUM_ROWS + 1000
    rows = _toy(spark, n)
    models = ensembles.fit_forests(rows.withColumn("all", F.lit(1)).where("id < 500"), ["all"], ["id"], ["a", "b", "c"], F.col("target"),
                                   forest.ForestParams(num_trees=6, max_depth=4)).persist()
    own = trees.join_trees([trees.Trees.from_bytes(m.trees) for m in models.collect()])
    found = ensembles.score(rows.withColumn("all", F.lit(1)), models, ["all"], ["id"], ["a", "b", "c"]).orderBy("id").toPandas()
    said = own.scores(np.array([r[1:4] for r in rows.orderBy("id").collect()]))
    assert len(found) == n and np.allclose(found["_mean"], said.mean(axis=1)) and np.allclose(found["_std"], said.std(axis=1))
