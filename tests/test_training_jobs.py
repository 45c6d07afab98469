"""Invariants of the training, scoring and sampling jobs on the dirty table set."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwise.config import THRESHOLDS
from tickwise.plans import datasets, training
from tickwise.sources import store
from tickwise.sources.bars import load_clean_history
from tickwise.sources.listings import usable_listings
from tickwise.sources.tables import read_table


@pytest.fixture(scope="module")
def classifier(spark, odd_dir):
    return training.train_classifier(spark, odd_dir).collect()[0]


def test_classifier_counts_are_exact(spark, odd_dir, classifier):
    ds = datasets.build_dataset(spark, odd_dir)
    counts = {r["split"]: r["count"] for r in ds.groupBy("split").count().collect()}
    assert classifier["train_windows"] == counts["train"]
    assert classifier["test_windows"] == counts["test"]
    assert 0 <= classifier["train_accuracy"] <= 1 and 0 <= classifier["test_accuracy"] <= 1


def test_holdout_accuracy_is_correct_over_windows(spark, odd_dir, classifier):
    r = training.evaluate_holdout(spark, odd_dir).collect()[0]
    assert r["model_key"] == classifier["model_key"]
    assert r["n_windows"] == classifier["test_windows"]
    assert r["accuracy"] == r["correct"] / r["n_windows"]
    assert r["accuracy"] == pytest.approx(classifier["test_accuracy"])


def test_holdout_scores_no_training_window(spark, odd_dir, classifier, monkeypatch):
    scored, score = [], training.score
    monkeypatch.setattr(training, "score", lambda windows, *rest: scored.append(
        {r["split"] for r in windows.select("split").distinct().collect()}) or score(windows, *rest))
    training.evaluate_holdout(spark, odd_dir)
    assert scored == [{"test"}]


def test_run_log_rows_of_one_run(spark, odd_dir):
    rows = training.run_log(spark, odd_dir).collect()
    metrics = {(r["epoch"], r["metric"]): r["value"] for r in rows}
    assert set(metrics) == {(1, "loss_sum"), (1, "loss_mean"), (1, "correct"), (1, "accuracy"),
                            (None, "test_accuracy")}
    ds = datasets.build_dataset(spark, odd_dir).filter(F.col("split") == "train").count()
    assert metrics[(1, "accuracy")] == pytest.approx(metrics[(1, "correct")] / ds)
    batches = -(-ds // 60)
    assert metrics[(1, "loss_mean")] == pytest.approx(metrics[(1, "loss_sum")] / batches)


def test_many_runs_are_read_from_few_files(spark, monkeypatch):
    monkeypatch.setattr(training, "SINGLE_RUNS", 3)
    before = training.read_run_log(spark).count()
    runs = [training.new_run_id() for _ in range(9)]
    for i, run in enumerate(runs):
        training.append_run_log(spark, [(run, "m", None, "accuracy", i), (run, "m", 1, "loss_sum", None)])
    log = training.read_run_log(spark)
    assert log.count() == before + 18 and len(log.inputFiles()) <= 4
    found = {r["run_id"]: r["value"] for r in log.where("metric = 'accuracy' AND model_key = 'm'").collect()}
    assert found == {run: float(i) for i, run in enumerate(runs)}


def test_latest_predictions_agree_with_their_call(spark, odd_dir):
    rows = training.predict_latest(spark, odd_dir).collect()
    latest = datasets.latest_window(spark, odd_dir).count()
    assert len(rows) == latest
    assert all((r["call"] == "rise") == (r["probability"] > 0.5) for r in rows)


def test_model_store_round_trip(spark, odd_dir):
    r = training.model_store(spark, odd_dir).collect()[0]
    assert r["restored_equal"] and r["n_parameters"] > 0


def test_accuracy_matrix_is_complete_after_a_model_was_only_saved(spark, odd_dir):
    training.model_store(spark, odd_dir)
    rows = training.accuracy_matrix(spark, odd_dir, lookaheads=(30, 60)).collect()
    assert [r["threshold"] for r in rows] == [0, 1, -1, 3, -3, 5, -5, 10, -10, 15, -15, 20, -20]
    assert [r["acc_30"] is None for r in rows] == [False] * 9 + [True] * 4
    assert all(0 <= r["acc_60"] <= 1 for r in rows)


def test_votes_follow_their_models(spark, odd_dir):
    votes = training.ensemble_votes(spark, odd_dir).collect()
    latest = {r["symbol"]: r["end_date"] for r in datasets.latest_window(spark, odd_dir).collect()}
    assert {(r["symbol"], r["threshold"]) for r in votes} == {(s, k) for s in latest for k in THRESHOLDS}
    assert len(votes) == len(latest) * len(THRESHOLDS)
    assert all(r["date"] == latest[r["symbol"]] and (r["vote"] == "Affirmative") == (r["probability"] > 0.5) for r in votes)
    one = sorted(latest)[0]
    alone = {r["threshold"]: r["probability"] for r in training.ensemble_votes(spark, odd_dir, symbols=[one]).collect()}
    assert alone == pytest.approx({r["threshold"]: r["probability"] for r in votes if r["symbol"] == one}, abs=1e-5)


def test_market_forecast_and_request_agree(spark, odd_dir):
    market = {r["symbol"]: r for r in training.forecast_market(spark, odd_dir).collect()}
    assert set(market) == {r["symbol"] for r in datasets.latest_window(spark, odd_dir).collect()}
    listed = {r["symbol"] for r in usable_listings(read_table(spark, odd_dir, "listings")).collect()}
    chosen = sorted(set(market) & listed)[:2]
    rows = training.ensemble_request(spark, odd_dir, [*chosen, "NOSUCH"], lookaheads=(30, 60)).collect()
    assert sorted((r["symbol"], r["lookahead"]) for r in rows) == sorted((s, L) for s in [*chosen, "NOSUCH"] for L in (30, 60))
    for r in rows:
        if r["symbol"] == "NOSUCH":
            assert not r["known"] and all(v is None for v in r[3:])
        elif r["lookahead"] == 30:
            for c in ("date", "last_price", "bull", "lower_bound", "upper_bound", "confidence", "inconsistent"):
                assert r[c] == market[r["symbol"]][c]
            assert r["lower_price"] == pytest.approx(r["last_price"] * (1 + r["lower_bound"] / 100))


def test_epoch_metrics_follow_their_counts(spark, odd_dir):
    rows = training.epoch_metrics(spark, odd_dir, epochs=2).collect()
    n = datasets.build_dataset(spark, odd_dir).filter(F.col("split") == "train").count()
    assert [r["epoch"] for r in rows] == [1, 2]
    for r in rows:
        assert (r["windows"], r["batches"]) == (n, -(-n // 60))
        assert r["accuracy"] == r["correct"] / n and r["loss_mean"] == pytest.approx(r["loss_sum"] / r["batches"])


def test_training_takes_a_split_date(spark, odd_dir):
    counts = {r["split"]: r["count"] for r in datasets.build_dataset(spark, odd_dir, split="2010-01-01")
              .groupBy("split").count().collect()}
    r = training.train_classifier(spark, odd_dir, split="2010-01-01").collect()[0]
    assert (r["train_windows"], r["test_windows"]) == (counts["train"], counts["test"])
    tested = training.evaluate_holdout(spark, odd_dir, split="2010-01-01").collect()[0]
    assert (tested["model_key"], tested["n_windows"]) == (r["model_key"], counts["test"])


def test_loading_a_model_opens_only_its_own_files(spark, odd_dir, classifier):
    key = classifier["model_key"]
    root = training.model_root(spark, key)
    assert store.latest_version(spark, root).startswith(root)
    assert set(training.load_models(spark, [key, "never saved"])) == {key}


def test_weights_do_not_depend_on_how_members_share_tasks(spark, odd_dir):
    ds, key = training.dataset_for(spark, odd_dir, 30, training.DEFAULT_MODEL.timestep)
    train = ds.filter(F.col("split") == "train")
    alone, = training.train_members(train, [0.0], 30, training.DEFAULT_MODEL, key)
    first, *_ = training.train_members(train, [0.0, 1.0, -1.0], 30, training.DEFAULT_MODEL, key)
    assert np.allclose(alone.weights, first.weights, atol=1e-6)


def test_dataset_is_written_anew_after_an_interrupted_write(spark):
    root = f"{store.table_root(spark, 'datasets')}/dataset_key=interrupted"
    path, fs = store.hadoop_path(spark, f"{root}/v0/split=train/_temporary")
    fs.mkdirs(path)
    rows = spark.createDataFrame([(1, "train")], "x int, split string")
    assert datasets.materialize(spark, "interrupted", lambda: rows, "x int, split string").count() == 1
    assert datasets.materialize(spark, "interrupted", None, "x int, split string").count() == 1


def test_sampled_symbols_are_distinct_repeatable_candidates(spark, odd_dir):
    candidates = {r["symbol"] for r in datasets.build_dataset(spark, odd_dir)
                  .filter(F.col("split") == "test").select("symbol").distinct().collect()}
    first = [r["symbol"] for r in datasets.sample_symbols(spark, odd_dir, n=3, seed=5).collect()]
    again = [r["symbol"] for r in datasets.sample_symbols(spark, odd_dir, n=3, seed=5).collect()]
    everything = [r["symbol"] for r in datasets.sample_symbols(spark, odd_dir, n=1000, seed=5).collect()]
    assert sorted(first) == sorted(again)
    assert len(set(first)) == len(first) == min(3, len(candidates)) and set(first) <= candidates
    assert sorted(everything) == sorted(candidates)


def test_grid_ranks_every_setting(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(training, "GRID", {"timestep": (30, 120), "num_layers": (2,), "hidden_size": (8, 16)})
    rows = training.tune_grid(spark, odd_dir).collect()
    assert len({(r["timestep"], r["num_layers"], r["hidden_size"]) for r in rows}) == len(rows) == 4
    for r in rows:
        ds, _ = training.dataset_for(spark, odd_dir, 30, r["timestep"])
        assert r["test_windows"] == ds.filter(F.col("split") == "test").count()
        assert r["rank"] == 1 + sum(o["test_accuracy"] > r["test_accuracy"] for o in rows)


def test_horizons_share_one_feature_pass(spark, odd_dir, monkeypatch):
    passes = []
    scaled_feature_rows = datasets.scaled_feature_rows
    monkeypatch.setattr(datasets, "scaled_feature_rows",
                        lambda *args, **named: passes.append(args) or scaled_feature_rows(*args, **named))
    # Thresholds that no other test asks for, so none of these datasets is there yet.
    datasets.build_datasets(spark, odd_dir, (30, 60, 120), thresholds=(2.0, 4.0))
    assert len(passes) == 1
    together = datasets.build_dataset(spark, odd_dir, lookahead=60, thresholds=(2.0, 4.0))
    assert len(passes) == 1
    alone = datasets.dataset_windows(load_clean_history(spark, odd_dir), read_table(spark, odd_dir, "listings"),
                                     lookahead=60, thresholds=(2.0, 4.0))
    columns = ["symbol", "split", "start_date", "end_date", "labels"]
    assert sorted(together.select(columns).collect()) == sorted(alone.select(columns).collect())


def test_ensemble_trains_every_threshold(spark, odd_dir):
    rows = training.train_ensemble(spark, odd_dir, lookaheads=(60,)).collect()
    assert sorted(r["threshold"] for r in rows) == sorted(THRESHOLDS)
    counts = {r["split"]: r["count"] for r in datasets.build_dataset(spark, odd_dir, lookahead=60)
              .groupBy("split").count().collect()}
    assert {(r["train_windows"], r["test_windows"]) for r in rows} == {(counts["train"], counts["test"])}


def test_a_chosen_model_answers_for_chosen_symbols(spark, odd_dir):
    scored = training.score_windows(spark, odd_dir, threshold=15.0, lookahead=60).collect()
    names = sorted({r["symbol"] for r in scored if r["split"] == "test"})[:2]
    tested = training.evaluate_holdout(spark, odd_dir, threshold=15.0, lookahead=60, symbols=names).collect()[0]
    own = [r for r in scored if r["split"] == "test" and r["symbol"] in names]
    assert (tested["model_key"], tested["n_windows"]) == (own[0]["model_key"], len(own))
    assert tested["correct"] == sum(abs(r["probability"] - r["label"]) < 0.5 for r in own)
    latest = training.predict_latest(spark, odd_dir, threshold=15.0, lookahead=60, symbols=[names[0].lower()]).collect()
    assert [(r["symbol"], r["model_key"]) for r in latest] == [(names[0], tested["model_key"])]


def test_classifier_takes_any_threshold(spark, odd_dir):
    r = training.train_classifier(spark, odd_dir, threshold=15.0).collect()[0]
    assert r["threshold"] == 15.0 and 0 <= r["test_accuracy"] <= 1


def test_request_is_answered_from_its_own_symbols(spark, odd_dir):
    ds = datasets.build_dataset(spark, odd_dir, lookahead=60, thresholds=(15.0,))
    counts = {(r["symbol"], r["split"]): r["count"] for r in ds.groupBy("symbol", "split").count().collect()}
    chosen = sorted({s for s, split in counts if split == "train"})[:2]
    rows = {r["symbol"]: r for r in training.forecast_request(spark, odd_dir, [*chosen, "NOSUCH"]).collect()}
    assert set(rows) == {*chosen, "NOSUCH"}
    for s in chosen:
        assert rows[s]["known"] and 0 <= rows[s]["probability"] <= 1
        assert rows[s]["train_windows"] == counts[s, "train"]
        assert rows[s]["test_windows"] == counts.get((s, "test"), 0)
    none = training.forecast_request(spark, odd_dir, ["NOSUCH"]).collect()
    assert [(r["known"], r["model_key"], r["train_windows"], r["date"]) for r in none] == [(False, None, 0, None)]


def test_backtest_judges_every_test_window(spark, odd_dir):
    rows = training.backtest_ensemble(spark, odd_dir).collect()
    test = datasets.build_dataset(spark, odd_dir).filter(F.col("split") == "test")
    assert len({(r["symbol"], r["end_date"]) for r in rows}) == len(rows) == test.count()


def test_verdicts_are_judged_by_their_range(spark):
    cases = [  # bull, lower, upper, inconsistent, change, label; direction_hit, range_hit
        (True, 1.0, 3.0, False, 3.0, 1, True, True), (True, 1.0, None, False, 0.5, 1, True, False),
        (False, -1.0, -5.0, False, -2.0, 0, True, True), (False, -3.0, None, False, -9.0, 1, False, True),
        (True, 5.0, 1.0, True, 2.0, 1, True, None), (True, 0.0, 1.0, False, None, 1, True, None)]
    given = spark.createDataFrame(cases, "bull boolean, lower_bound double, upper_bound double, inconsistent boolean, "
                                         "realized_change double, label int, want_direction boolean, want_range boolean")
    for r in training.judge_verdicts(given).collect():
        assert (r["direction_hit"], r["range_hit"]) == (r["want_direction"], r["want_range"])
