"""The sequence classifier: gradients, a hand calculation, learning a planted signal, scoring invariance."""

from __future__ import annotations

import dataclasses
import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwise.config import FEATURES, ModelSettings
from tickwise.operators import lstm
from tickwise.plans import training


def test_gradients_match_finite_differences():
    shape = lstm.Shape(5, 4, 2)
    params = {k: v.astype(np.float64) for k, v in lstm.init_params(shape, 1).items()}
    rng = np.random.default_rng(0)
    x = rng.normal(size=(3, 6, 5))
    y = np.array([1.0, 0.0, 1.0])
    prob, cache = lstm.forward(params, x, shape, keep_cache=True)
    _, grads = lstm.backward(params, cache, prob, y, shape)
    for name, value in params.items():
        flat = value.reshape(-1)
        for idx in range(0, flat.size, max(1, flat.size // 5)):
            old = flat[idx]
            flat[idx] = old + 1e-6
            up = np.mean((lstm.forward(params, x, shape) - y) ** 2)
            flat[idx] = old - 1e-6
            down = np.mean((lstm.forward(params, x, shape) - y) ** 2)
            flat[idx] = old
            numeric = (up - down) / 2e-6
            assert grads[name].reshape(-1)[idx] == pytest.approx(numeric, rel=1e-4, abs=1e-8), name


def test_fixed_weights_by_hand():
    shape = lstm.Shape(1, 1, 1)
    p = {"layer0.w_ih": np.array([[0.5], [1.0], [2.0], [-1.0]]), "layer0.w_hh": np.zeros((4, 1)),
         "layer0.b_ih": np.zeros(4), "layer0.b_hh": np.zeros(4),
         "head.w": np.array([[3.0]]), "head.b": np.array([-1.0])}

    def sig(v):
        return 1 / (1 + math.exp(-v))

    x = 0.8
    i, f, g, o = sig(0.5 * x), sig(1.0 * x), math.tanh(2.0 * x), sig(-1.0 * x)
    c = i * g
    h = o * math.tanh(c)
    expected = sig(3.0 * h - 1.0)
    got = lstm.forward(p, np.array([[[x]]]), shape)[0]
    assert got == pytest.approx(expected, rel=1e-12)
    assert f > 0  # the forget gate has nothing to forget at the first step


def _planted(spark, n: int, seed: int, timestep: int = 5):
    """Made-up windows: the label is 1 exactly when feature 0 averages above 0 over the window."""
    rng = np.random.default_rng(seed)
    rows = []
    start = dt.date(2001, 1, 1)
    for i in range(n):
        x = rng.normal(size=(timestep, len(FEATURES))).astype(np.float32)
        label = int(x[:, 0].mean() > 0)
        rows.append((f"S{i % 7}", start + dt.timedelta(days=i // 7), [row.tolist() for row in x],
                     [label] * 9))
    return spark.createDataFrame(rows, "symbol string, end_date date, x array<array<float>>, labels array<int>")


@pytest.fixture(scope="module")
def planted_model(spark):
    settings = dataclasses.replace(ModelSettings(), timestep=5, num_layers=1, hidden_size=8, dropout=0.0,
                                   learning_rate=0.02, epochs=12, batch_size=60)
    train = _planted(spark, 1800, seed=1)
    return training.train_members(train, [0.0], 30, settings, "planted")[0]


def test_learns_a_planted_signal_on_held_out_windows(spark, planted_model):
    test = _planted(spark, 600, seed=2).withColumn("window_id", F.monotonically_increasing_id()).checkpoint()
    scored = training.score(test, [planted_model]).join(test.select("window_id", "labels"), "window_id")
    scored = scored.selectExpr("model_key", "probability", "labels[0] AS label")
    acc = training.exact_accuracy(scored).collect()[0]
    assert acc["n_windows"] == 600
    assert acc["accuracy"] > 0.85
    assert acc["accuracy"] == acc["correct"] / acc["n_windows"]


def test_epoch_metrics_are_exact(planted_model):
    for e in planted_model.epochs:
        assert e["windows"] == 1800
        assert e["batches"] == 30
        assert e["loss_mean"] == pytest.approx(e["loss_sum"] / 30)
        assert e["accuracy"] == e["correct"] / 1800
    assert planted_model.epochs[-1]["loss_mean"] < planted_model.epochs[0]["loss_mean"]


def test_scores_do_not_depend_on_partitioning(spark, planted_model):
    windows = _planted(spark, 200, seed=3).withColumn("window_id", F.monotonically_increasing_id()).checkpoint()
    one = {r.window_id: r.probability for r in training.score(windows.repartition(1), [planted_model]).collect()}
    many = {r.window_id: r.probability for r in training.score(windows.repartition(7), [planted_model]).collect()}
    assert one.keys() == many.keys()
    assert all(one[k] == pytest.approx(many[k], abs=1e-6) for k in one)


def test_accuracy_counts_exact_half_as_wrong(spark):
    scored = spark.createDataFrame([("m", 0.5, 1), ("m", 0.5, 0), ("m", 0.9, 1), ("m", 0.2, 0)],
                                   "model_key string, probability double, label int")
    r = training.exact_accuracy(scored).collect()[0]
    assert (r["n_windows"], r["correct"], r["accuracy"]) == (4, 2, 0.5)


def test_sixty_correct_predictions_give_accuracy_one(spark):
    scored = spark.createDataFrame([("m", 0.9, 1)] * 60, "model_key string, probability double, label int")
    assert training.exact_accuracy(scored).collect()[0]["accuracy"] == 1.0


def test_batches_follow_date_order(spark):
    windows = _planted(spark, 130, seed=4)
    rows = training.numbered_batches(windows, 60).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(130))
    keys = [(r["end_date"], r["symbol"]) for r in rows]
    assert keys == sorted(keys)
    assert [r["batch"] for r in rows] == [i // 60 for i in range(130)]


def test_more_windows_train_in_more_tasks_of_the_same_size(spark, monkeypatch):
    settings = dataclasses.replace(ModelSettings(), timestep=5, num_layers=1, hidden_size=4, batch_size=10,
                                   batches_per_copy=2)
    passes, train_pass = [], training._train_pass
    monkeypatch.setattr(training, "_train_pass", lambda laid_out, *rest: passes.append(
        laid_out.groupBy("group", "copy").agg(F.count_distinct("batch")).collect()) or train_pass(laid_out, *rest))
    for n in (80, 800):
        model, = training.train_members(_planted(spark, n, seed=5), [0.0], 30, settings, "grown")
        assert model.epochs[0]["windows"] == n
    assert [len(p) for p in passes] == [4, 40]
    assert {r[2] for p in passes for r in p} == {2}


def test_copies_are_averaged_alike_in_one_step_and_in_many(spark, monkeypatch):
    settings = dataclasses.replace(ModelSettings(), timestep=5, num_layers=1, hidden_size=4, batch_size=10,
                                   batches_per_copy=1)
    windows = _planted(spark, 90, seed=6)
    at_once, = training.train_members(windows, [0.0], 30, settings, "tree")
    monkeypatch.setattr(training, "AVERAGED_AT_ONCE", 2)
    in_steps, = training.train_members(windows, [0.0], 30, settings, "tree")
    assert np.allclose(at_once.weights, in_steps.weights, atol=1e-6)


def test_a_task_hands_on_one_sum_for_all_its_copies(spark, monkeypatch):
    settings = dataclasses.replace(ModelSettings(), timestep=5, num_layers=1, hidden_size=4, batch_size=10,
                                   batches_per_copy=1)
    windows = _planted(spark, 1500, seed=8)
    parts, train_pass = [], training._train_pass
    monkeypatch.setattr(training, "_train_pass", lambda laid_out, *rest: parts.append(
        laid_out.rdd.getNumPartitions()) or train_pass(laid_out, *rest))
    shared, = training.train_members(windows, [0.0], 30, settings, "shared")
    monkeypatch.setattr(training, "COPIES_PER_TASK", 1)
    alone, = training.train_members(windows, [0.0], 30, settings, "alone")
    assert parts == [4 * spark.sparkContext.defaultParallelism, 150]
    assert np.allclose(shared.weights, alone.weights, atol=1e-6)
    assert shared.epochs[0]["correct"] == alone.epochs[0]["correct"]
