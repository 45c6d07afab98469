"""Train, store, score and evaluate the sequence classifiers of the ensemble.

Training is data-parallel model averaging. Windows are numbered in date order,
cut into global batches of 60, and dealt out in runs of a set number of batches,
one run for each model copy. Each
epoch the current weights are broadcast and every copy runs mini-batch Adam over
its batches in date order. A task trains several copies in turn and adds up their
weights, weighted by their window counts; these sums are added in a tree, so no
task adds up many vectors and the driver receives one per model. Several members sharing a dataset (one per threshold) train in the
same pass over the windows. Scoring broadcasts the weights of every member,
takes a few windows at a time through the network and hands their other
columns on; nothing pairs windows with models through a join.

The driver only loops over epochs and grid settings and only receives weights
and metrics.
"""

from __future__ import annotations

import dataclasses
import time
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType, BooleanType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
)

from tickwise.config import (
    FEATURES, INDICATORS, LOOKAHEADS, SPLIT_DATE, THRESHOLDS, WIDE_LOOKAHEADS, WIDE_THRESHOLDS, IndicatorSettings,
    ModelSettings,
)
from tickwise.operators import lstm
from tickwise.operators import verdict
from tickwise.operators.indicators import future_average, with_row_number
from tickwise.plans.datasets import (
    build_dataset, build_datasets, dataset_key, dataset_windows, latest_feature_windows, materialize,
)
from tickwise.plans.verdicts import vote_label
from tickwise.sources import store
from tickwise.sources.bars import load_clean_history
from tickwise.sources.listings import request_symbols, resolve
from tickwise.sources.tables import read_table

DEFAULT_MODEL = ModelSettings()
# Sums of weights that one task adds up at most when copies are averaged.
AVERAGED_AT_ONCE = 32
# Copies that one task trains at most, one after another. It hands on their sum and not each copy's weights.
COPIES_PER_TASK = 32
# Windows in one forward pass when scoring; bounds a task's memory for long windows and wide layers.
SCORE_SLICE = 64


@dataclass
class TrainedModel:
    model_key: str
    threshold: float
    lookahead: int
    settings: ModelSettings
    weights: np.ndarray
    epochs: list[dict]
    train_windows: int = 0


def model_shape(settings: ModelSettings) -> lstm.Shape:
    return lstm.Shape(len(FEATURES), settings.hidden_size, settings.num_layers)


def model_key(threshold: float, lookahead: int, settings: ModelSettings, dataset_key: str) -> str:
    """Readable key encoding every parameter and the dataset (which encodes the input snapshot)."""
    s = settings
    return (f"lstm_k{threshold:g}_L{lookahead}_T{s.timestep}_n{s.num_layers}_h{s.hidden_size}"
            f"_d{s.dropout:g}_lr{s.learning_rate:g}_e{s.epochs}_b{s.batch_size}_s{s.seed}_p{s.batches_per_copy}_{dataset_key}")


def labelled_thresholds(wanted: list[float]) -> tuple[float, ...]:
    """Thresholds a dataset is labelled for: the ensemble's, then any other wanted one."""
    return THRESHOLDS + tuple(sorted({float(k) for k in wanted} - set(THRESHOLDS)))


def dataset_for(spark: SparkSession, data_dir: str, lookahead: int, timestep: int,
                split: str = SPLIT_DATE,
                thresholds: tuple[float, ...] = THRESHOLDS) -> tuple[DataFrame, str]:
    ds = build_dataset(spark, data_dir, split=split, timestep=timestep, lookahead=lookahead,
                       thresholds=thresholds)
    key = dataset_key(spark, data_dir, kind="default", split=split, timestep=timestep,
                      lookahead=lookahead, thresholds=tuple(thresholds))
    return ds, key


def numbered(rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """The key columns, with rank: each row's 0-based position in their order.

    The keys alone are sorted, in ranges over all tasks; a table with one row per
    range then tells how many rows stand before it. So no task holds them all.
    """
    placed = rows.select(*keys).repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn(
        "place", F.monotonically_increasing_id()).checkpoint()
    # The id holds the number of the range above its lowest 33 bits and the place within it below.
    placed = placed.withColumns({"range": F.shiftright("place", 33), "place": F.col("place").bitwiseAND((1 << 33) - 1)})
    ranges = placed.groupBy("range").agg(F.count("*").alias("n"))
    before = ranges.select("range", (F.sum("n").over(Window.orderBy("range")) - F.col("n")).alias("before"))
    return placed.join(F.broadcast(before), "range").select(*keys, (F.col("before") + F.col("place")).alias("rank"))


def numbered_batches(windows: DataFrame, batch_size: int) -> DataFrame:
    """Adds rank (0-based position by end date, then symbol) and batch = rank // batch_size.

    A symbol has one window per end date, and a day on which the whole market has a
    window is no burden.
    """
    keys = ("end_date", "symbol")
    return windows.join(numbered(windows, keys), list(keys)).withColumn("batch", F.floor(F.col("rank") / batch_size))


def _stack(x_col: pd.Series) -> np.ndarray:
    return np.stack([np.stack(w) for w in x_col]).astype(np.float32)


_TRAIN_SCHEMA = StructType([
    StructField("member", IntegerType()), StructField("windows", LongType()),
    StructField("batches", LongType()), StructField("loss_sum", DoubleType()),
    # The weights of the task's copies times their windows, summed as float64.
    StructField("correct", LongType()), StructField("weights", BinaryType()), StructField("task", IntegerType()),
])


def _train_pass(batched: DataFrame, start: dict[int, np.ndarray], label_index: list[int],
                settings: ModelSettings, epoch: int, groups: int) -> dict[int, dict]:
    """One epoch over every task; returns per member the averaged weights and summed metrics.

    Rows carry a member group; a task trains the members of the groups it
    holds (member m belongs to group m % groups) over its batches in order, and
    begins anew from the start weights with every copy.
    """
    spark = batched.sparkSession
    shape = model_shape(settings)
    bc = spark.sparkContext.broadcast({m: w for m, w in start.items()})
    members = list(start)

    def run(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import numpy as np
        import pandas as pd

        from tickwise.operators import lstm as net
        rngs: dict[int, np.random.Generator] = {}
        params: dict[int, dict] = {}
        opts: dict[int, object] = {}
        stats = {m: [0, 0, 0.0, 0] for m in members}
        sums: dict[int, np.ndarray] = {}
        own_copy, own_windows = {}, {}

        def finish_copy(m: int) -> None:
            weighted = net.flatten(params[m], shape).astype(np.float64) * own_windows[m]
            sums[m] = sums[m] + weighted if m in sums else weighted

        def step(group: int, batch: pd.DataFrame) -> None:
            x = _stack(batch["x"])
            labels = np.stack(batch["labels"].to_numpy())
            copy = int(batch["copy"].iloc[0])
            for m in members:
                if m % groups != group:
                    continue
                if own_copy.get(m) != copy:
                    if m in own_copy:
                        finish_copy(m)
                    params[m] = {k: v.copy() for k, v in net.unflatten(bc.value[m], shape).items()}
                    opts[m] = net.Adam(params[m], settings.learning_rate)
                    own_copy[m], own_windows[m] = copy, 0
                    rngs[m] = np.random.default_rng([settings.seed, epoch, copy, m])
                y = labels[:, label_index[m]].astype(np.float32)
                prob, cache = net.forward(params[m], x, shape, settings.dropout, rngs[m], keep_cache=True)
                loss, grads = net.backward(params[m], cache, prob, y, shape)
                opts[m].step(params[m], grads)
                own_windows[m] += len(y)
                s = stats[m]
                s[0] += len(y)
                s[1] += 1
                s[2] += loss
                s[3] += int(np.sum(np.abs(prob - y) < 0.5))

        current = None
        pending: list[pd.DataFrame] = []
        for chunk in chunks:
            for key, rows in chunk.groupby(["group", "batch"], sort=False):
                if current is not None and key != current:
                    step(current[0], pd.concat(pending))
                    pending = []
                current = key
                pending.append(rows)
        if pending:
            step(current[0], pd.concat(pending))
        for m in own_copy:
            finish_copy(m)
        task = TaskContext.get().partitionId()
        out = [{"member": m, "windows": s[0], "batches": s[1], "loss_sum": s[2], "correct": s[3],
                "weights": sums[m].tobytes(), "task": task} for m, s in stats.items() if s[0]]
        yield pd.DataFrame(out, columns=_TRAIN_SCHEMA.names)

    results = batched.select("group", "copy", "batch", "rank", "x", "labels").mapInPandas(run, _TRAIN_SCHEMA)

    def as_pair(row):
        return (row.member, row.task), (row.windows, row.batches, row.loss_sum, row.correct,
                                        np.frombuffer(row.weights, dtype=np.float64))

    def add(a, b):
        return tuple(x + y for x, y in zip(a, b))

    sums, tasks = results.rdd.map(as_pair), batched.rdd.getNumPartitions()
    while tasks > 1:
        sums = sums.map(lambda pair: ((pair[0][0], pair[0][1] // AVERAGED_AT_ONCE), pair[1])).reduceByKey(add)
        tasks = -(-tasks // AVERAGED_AT_ONCE)
    reduced = {member: total for (member, _), total in sums.collect()}
    bc.unpersist()
    out = {}
    for m in members:
        n, batches, loss_sum, correct, wsum = reduced.get(m, (0, 0, 0.0, 0, None))
        weights = (wsum / n).astype(np.float32) if n else start[m]
        out[m] = {"weights": weights, "windows": n, "batches": batches, "loss_sum": loss_sum,
                  "correct": correct}
    return out


def train_members(train: DataFrame, thresholds: list[float], lookahead: int, settings: ModelSettings,
                  dataset_key: str, labelled: tuple[float, ...] = THRESHOLDS) -> list[TrainedModel]:
    """Train one classifier per threshold on the same training windows, in shared passes.

    labelled names the thresholds that the windows' labels stand for, in order.
    """
    spark = train.sparkSession
    label_index = [labelled.index(k) for k in thresholds]
    batched = numbered_batches(train, settings.batch_size)
    n_windows = batched.count()
    n_batches = -(-n_windows // settings.batch_size)
    # Weights depend on the settings and the windows alone, never on the cluster.
    copies = max(1, -(-n_batches // settings.batches_per_copy))
    # With fewer copies than cores, members train in parallel groups; each group reads
    # the windows for itself (at most once per member). This does not change a weight.
    groups = max(1, min(len(thresholds), spark.sparkContext.defaultParallelism // copies))
    # Enough tasks to keep every core busy to the end, each with a bounded run of copies.
    tasks = max(min(copies, 4 * spark.sparkContext.defaultParallelism), -(-copies // COPIES_PER_TASK))
    grouped = batched.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))) \
        .withColumn("copy", F.floor(F.col("batch") * copies / max(n_batches, 1)).cast("int"))
    task = F.floor(F.col("copy") * tasks / copies)
    laid_out = grouped.repartitionById(tasks * groups, (F.col("group") * tasks + task).cast("int")) \
        .sortWithinPartitions("group", "batch", "rank").checkpoint()
    shape = model_shape(settings)
    start = {m: lstm.flatten(lstm.init_params(shape, settings.seed), shape) for m in range(len(thresholds))}
    history = {m: [] for m in start}
    for epoch in range(1, settings.epochs + 1):
        result = _train_pass(laid_out, start, label_index, settings, epoch, groups)
        for m, r in result.items():
            start[m] = r["weights"]
            batches = -(-r["windows"] // settings.batch_size) if r["windows"] else 0
            history[m].append({
                "epoch": epoch, "windows": r["windows"], "batches": batches,
                "loss_sum": r["loss_sum"], "loss_mean": r["loss_sum"] / batches if batches else None,
                "correct": r["correct"], "accuracy": r["correct"] / r["windows"] if r["windows"] else None,
            })
    return [TrainedModel(model_key(k, lookahead, settings, dataset_key), float(k), lookahead, settings,
                         start[m], history[m], n_windows) for m, k in enumerate(thresholds)]


def score(windows: DataFrame, models: list[TrainedModel], carry: tuple[str, ...] = ("window_id",)) -> DataFrame:
    """Probability of every window under every model: the carried columns, then
    (model_key, threshold, probability).

    The weights of all models are broadcast once (their size is fixed by the
    ensemble, not by the data); no dropout when scoring. Windows are dealt evenly
    first, as a forward pass costs far more than moving a window.
    """
    spark = windows.sparkSession
    bc = spark.sparkContext.broadcast({m.model_key: (m.threshold, m.weights, dataclasses.astuple(model_shape(m.settings)))
                                       for m in models})
    carried = windows.select(*carry).schema
    schema = StructType(carried.fields + [
        StructField("model_key", StringType()), StructField("threshold", DoubleType()),
        StructField("probability", DoubleType())])

    def run(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from tickwise.operators import lstm as net
        nets = {k: (t, net.unflatten(w, net.Shape(*s)), net.Shape(*s)) for k, (t, w, s) in bc.value.items()}
        for chunk in chunks:
            for at in range(0, len(chunk), SCORE_SLICE):
                rows = chunk.iloc[at:at + SCORE_SLICE]
                x = _stack(rows["x"])
                for key, (threshold, params, shape) in nets.items():
                    prob = net.forward(params, x, shape).astype(np.float64)
                    yield rows[list(carry)].assign(model_key=key, threshold=threshold, probability=prob)

    dealt = windows.select(*carry, "x").repartition(2 * spark.sparkContext.defaultParallelism)
    return dealt.mapInPandas(run, schema)


def exact_accuracy(scored: DataFrame, label: str = "label") -> DataFrame:
    """Per model: windows, correct (|p - label| < 0.5; exactly 0.5 is wrong), accuracy, mse."""
    err = F.col("probability") - F.col(label)
    return scored.groupBy("model_key").agg(
        F.count("*").alias("n_windows"),
        F.count_if(F.abs(err) < 0.5).alias("correct"),
        F.avg(err * err).alias("mse"),
    ).withColumn("accuracy", F.col("correct") / F.col("n_windows"))


# Model store and run log ----------------------------------------------------

_MODEL_SCHEMA = StructType([
    StructField("model_key", StringType()), StructField("threshold", DoubleType()),
    StructField("lookahead", IntegerType()),
    StructField("params", StructType([
        StructField("timestep", IntegerType()), StructField("num_layers", IntegerType()),
        StructField("hidden_size", IntegerType()), StructField("dropout", DoubleType()),
        StructField("learning_rate", DoubleType()), StructField("epochs", IntegerType()),
        StructField("batch_size", IntegerType()), StructField("seed", IntegerType()),
        StructField("compat", BooleanType()), StructField("batches_per_copy", IntegerType()),
    ])),
    # Every parameter as float32, in the order of the flat vector.
    StructField("weights", BinaryType()),
    StructField("trained_at", DoubleType()),
])


def model_root(spark: SparkSession, key: str) -> str:
    return f"{store.table_root(spark, 'models')}/model_key={key}"


def save_models(spark: SparkSession, models: list[TrainedModel]) -> None:
    """Write each model with its parameters as a new committed version in the folder of its key."""
    def save(m: TrainedModel) -> None:
        s = m.settings
        row = (m.model_key, m.threshold, m.lookahead,
               (s.timestep, s.num_layers, s.hidden_size, float(s.dropout), float(s.learning_rate),
                s.epochs, s.batch_size, s.seed, False, s.batches_per_copy),
               m.weights.astype(np.float32).tobytes(), time.time())
        store.write_version(spark.createDataFrame([row], _MODEL_SCHEMA).coalesce(1), model_root(spark, m.model_key))

    run_concurrently([lambda m=m: save(m) for m in models], len(models))


def load_models(spark: SparkSession, keys: list[str]) -> dict[str, TrainedModel]:
    """Restore the newest stored version of each requested model key; opens no other model's files."""
    paths = [path for key in keys if (path := store.latest_version(spark, model_root(spark, key)))]
    if not paths:
        return {}
    out = {}
    for row in spark.read.schema(_MODEL_SCHEMA).parquet(*paths).collect():
        p = row.params
        settings = ModelSettings(timestep=p.timestep, num_layers=p.num_layers, hidden_size=p.hidden_size,
                                 dropout=p.dropout, learning_rate=p.learning_rate, epochs=p.epochs,
                                 batch_size=p.batch_size, seed=p.seed, batches_per_copy=p.batches_per_copy)
        vec = np.frombuffer(row.weights, dtype=np.float32)
        out[row.model_key] = TrainedModel(row.model_key, row.threshold, row.lookahead, settings, vec, [])
    return out


_LOG_SCHEMA = StructType([
    StructField("model_key", StringType()), StructField("epoch", IntegerType()),
    StructField("metric", StringType()), StructField("value", DoubleType()),
    StructField("logged_at", DoubleType()),
])

_GATHERED_SCHEMA = StructType(_LOG_SCHEMA.fields + [StructField("run_id", StringType())])
# Runs whose own files are read before they are gathered into one table.
SINGLE_RUNS = 50


def new_run_id() -> str:
    return f"r{uuid.uuid4().hex}"


def append_run_log(spark: SparkSession, rows: list[tuple]) -> None:
    """Append (run_id, model_key, epoch, metric, value) rows; earlier rows are kept.

    Each run writes its own run_id=... folder, so concurrent runs never share
    an output directory and a run's rows appear only once they are committed.
    """
    now = time.time()
    by_run: dict[str, list] = {}
    for r in rows:
        by_run.setdefault(r[0], []).append((r[1], r[2], r[3], None if r[4] is None else float(r[4]), now))
    for run_id, run_rows in by_run.items():
        df = spark.createDataFrame(run_rows, _LOG_SCHEMA)
        df.coalesce(1).write.mode("errorifexists").parquet(f"{store.table_root(spark, 'run_log')}/run_id={run_id}")
    gathered, runs = _run_log_parts(spark)
    if len(runs) > SINGLE_RUNS:
        store.write_version(_run_rows(spark, gathered, runs).coalesce(1), store.table_root(spark, "run_log_gathered"))


def _run_log_parts(spark: SparkSession) -> tuple[str | None, list[str]]:
    """The newest table of gathered runs, and the folders of the committed runs that it lacks."""
    root = store.table_root(spark, "run_log")
    gathered = store.latest_version(spark, store.table_root(spark, "run_log_gathered"))
    held = {r[0] for r in spark.read.schema(_GATHERED_SCHEMA).parquet(gathered).select("run_id").distinct().collect()} \
        if gathered else set()
    folders = store.folders_in(spark, root) if store.path_exists(spark, root) else []
    runs = [f"{root}/{name}" for name in folders if name.startswith("run_id=") and name.removeprefix("run_id=") not in held]
    return gathered, [run for run in runs if store.path_exists(spark, f"{run}/_SUCCESS")]


def _run_rows(spark: SparkSession, gathered: str | None, runs: list[str]) -> DataFrame:
    rows = spark.read.schema(_GATHERED_SCHEMA).parquet(gathered) if gathered else spark.createDataFrame([], _GATHERED_SCHEMA)
    if not runs:
        return rows
    return rows.unionByName(spark.read.schema(_GATHERED_SCHEMA).option(
        "basePath", store.table_root(spark, "run_log")).parquet(*runs))


def read_run_log(spark: SparkSession) -> DataFrame:
    """Every committed run's rows, with run_id taken from its folder.

    Runs are gathered into one table whenever more than SINGLE_RUNS stand alone, so a
    read opens few files however many runs there were. A run that a table of two
    simultaneous ones missed still stands alone and is read from its own folder.
    """
    return _run_rows(spark, *_run_log_parts(spark))


def epoch_log_rows(run_id: str, model: TrainedModel) -> list[tuple]:
    rows = []
    for e in model.epochs:
        for metric in ("loss_sum", "loss_mean", "correct", "accuracy"):
            rows.append((run_id, model.model_key, e["epoch"], metric, e[metric]))
    return rows


# Jobs ------------------------------------------------------------------------

def _settings(timestep: int, num_layers: int, hidden_size: int, dropout: float, learning_rate: float,
              epochs: int) -> ModelSettings:
    return dataclasses.replace(DEFAULT_MODEL, timestep=timestep, num_layers=num_layers,
                               hidden_size=hidden_size, dropout=dropout, learning_rate=learning_rate,
                               epochs=epochs)


def label_of(labelled: tuple[float, ...] = THRESHOLDS) -> Column:
    """The window's label for the threshold in the row, taken from its labels."""
    return F.element_at("labels", F.array_position(F.array(*[F.lit(float(k)) for k in labelled]),
                                                   F.col("threshold")).cast("int"))


def fit_and_report(spark: SparkSession, data_dir: str, thresholds: list[float], lookahead: int,
                   settings: ModelSettings, scored_splits: tuple[str, ...] = ("train", "test"),
                   split: str = SPLIT_DATE, labelled: tuple[float, ...] | None = None,
                   ) -> tuple[list[TrainedModel], DataFrame, str]:
    """Train members on one dataset, save them, log them, and report exact accuracies.

    Accuracies of splits outside scored_splits are NULL. labelled names the thresholds
    of the dataset to use, by default the ensemble's and those asked for.
    """
    labelled = labelled or labelled_thresholds(thresholds)
    ds, dkey = dataset_for(spark, data_dir, lookahead, settings.timestep, split, labelled)
    train = ds.filter(F.col("split") == "train")
    models = train_members(train, thresholds, lookahead, settings, dkey, labelled)
    run_id = new_run_id()
    scored = score(ds.filter(F.col("split").isin(*scored_splits)), models, ("split", "labels"))
    correct = scored.groupBy("model_key", "split").agg(
        F.count("*").alias("n"),
        F.count_if(F.abs(F.col("probability") - label_of(labelled)) < 0.5).alias("correct")).collect()
    n_by_split = {r["split"]: r["count"] for r in ds.groupBy("split").count().collect()}
    by = {(r.model_key, r.split): r.correct / r.n for r in correct}
    log = []
    for m in models:
        log += epoch_log_rows(run_id, m)
        log.append((run_id, m.model_key, None, "test_accuracy", by.get((m.model_key, "test"))))
    append_run_log(spark, log)
    save_models(spark, models)
    report = spark.createDataFrame(
        [(m.model_key, m.threshold, m.lookahead, m.settings.timestep, int(n_by_split.get("train", 0)),
          int(n_by_split.get("test", 0)), by.get((m.model_key, "train")), by.get((m.model_key, "test")))
         for m in models],
        "model_key string, threshold double, lookahead int, timestep int, train_windows bigint, "
        "test_windows bigint, train_accuracy double, test_accuracy double")
    return models, report, run_id


def train_classifier(spark: SparkSession, data_dir: str, threshold: float = 0.0, lookahead: int = 30,
                     timestep: int = 30, num_layers: int = DEFAULT_MODEL.num_layers,
                     hidden_size: int = DEFAULT_MODEL.hidden_size, dropout: float = DEFAULT_MODEL.dropout,
                     learning_rate: float = DEFAULT_MODEL.learning_rate,
                     epochs: int = DEFAULT_MODEL.epochs, split: str = SPLIT_DATE) -> DataFrame:
    """Fit one classifier for a threshold and horizon on the days up to split; save, log and report its accuracies."""
    settings = _settings(timestep, num_layers, hidden_size, dropout, learning_rate, epochs)
    _, report, _ = fit_and_report(spark, data_dir, [threshold], lookahead, settings, split=split)
    return report


def ensure_models(spark: SparkSession, data_dir: str, thresholds: list[float], lookahead: int,
                  settings: ModelSettings, split: str = SPLIT_DATE) -> list[TrainedModel]:
    """Stored members for these settings on the current input, training whichever are missing.

    A member without a logged accuracy (saved alone, or by a run that stopped before
    logging) counts as missing.
    """
    labelled = labelled_thresholds(thresholds)
    _, dkey = dataset_for(spark, data_dir, lookahead, settings.timestep, split, labelled)
    keys = [model_key(k, lookahead, settings, dkey) for k in thresholds]
    found = load_models(spark, keys)
    reported = read_run_log(spark).filter((F.col("metric") == "test_accuracy") & F.col("model_key").isin(keys))
    logged = {r.model_key for r in reported.select("model_key").distinct().collect()}
    missing = [k for k, key in zip(thresholds, keys) if key not in found or key not in logged]
    if missing:
        # The log keeps the test accuracy alone, so the training windows need no scoring here.
        trained, _, _ = fit_and_report(spark, data_dir, missing, lookahead, settings, ("test",), split, labelled)
        found.update({m.model_key: m for m in trained})
    return [found[key] for key in keys]


def epoch_metrics(spark: SparkSession, data_dir: str, epochs: int = DEFAULT_MODEL.epochs) -> DataFrame:
    """Per-epoch loss and exact accuracy of a freshly trained direction classifier."""
    settings = dataclasses.replace(DEFAULT_MODEL, epochs=epochs)
    models, _, _ = fit_and_report(spark, data_dir, [0.0], 30, settings)
    rows = [(m.model_key, e["epoch"], int(e["batches"]), int(e["windows"]), float(e["loss_sum"]),
             e["loss_mean"], int(e["correct"]), e["accuracy"]) for m in models for e in m.epochs]
    return spark.createDataFrame(rows, "model_key string, epoch int, batches bigint, windows bigint, "
                                       "loss_sum double, loss_mean double, correct bigint, accuracy double")


def run_log(spark: SparkSession, data_dir: str, epochs: int = DEFAULT_MODEL.epochs) -> DataFrame:
    """Train a direction classifier, append its run to the log and return that run's rows."""
    settings = dataclasses.replace(DEFAULT_MODEL, epochs=epochs)
    _, _, run_id = fit_and_report(spark, data_dir, [0.0], 30, settings)
    return read_run_log(spark).filter(F.col("run_id") == run_id).select("model_key", "epoch", "metric", "value")


def model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a trained classifier, restore it, and check the restored copy scores identically."""
    settings = DEFAULT_MODEL
    ds, dkey = dataset_for(spark, data_dir, 30, settings.timestep)
    trained = train_members(ds.filter(F.col("split") == "train"), [0.0], 30, settings, dkey)
    save_models(spark, trained)
    restored = load_models(spark, [m.model_key for m in trained])
    rows = []
    for m in trained:
        r = restored[m.model_key]
        rows.append((m.model_key, m.threshold, m.lookahead, r.settings.timestep, r.settings.num_layers,
                     r.settings.hidden_size, int(r.weights.size), bool(np.array_equal(r.weights, m.weights))))
    return spark.createDataFrame(rows, "model_key string, threshold double, lookahead int, timestep int, "
                                       "num_layers int, hidden_size int, n_parameters bigint, "
                                       "restored_equal boolean")


def of_symbols(rows: DataFrame, symbols: list[str] | None) -> DataFrame:
    """Rows of the named symbols, written in any case and spacing; all rows if none are named."""
    if symbols is None:
        return rows
    return rows.filter(F.col("symbol").isin(["".join(s.split()).upper() for s in symbols]))


def score_windows(spark: SparkSession, data_dir: str, threshold: float = 0.0, lookahead: int = 30,
                  settings: ModelSettings = DEFAULT_MODEL, symbols: list[str] | None = None,
                  split: str = SPLIT_DATE, scored_splits: tuple[str, ...] = ("train", "test")) -> DataFrame:
    """Probability of every dataset window of scored_splits under the stored classifier with these settings."""
    labelled = labelled_thresholds([threshold])
    model = ensure_models(spark, data_dir, [threshold], lookahead, settings, split)[0]
    ds, _ = dataset_for(spark, data_dir, lookahead, settings.timestep, split, labelled)
    return score(of_symbols(ds, symbols).filter(F.col("split").isin(*scored_splits)), [model], ("symbol", "split", "end_date", "labels")).select(
        "symbol", "split", "end_date", "model_key", "probability", label_of(labelled).alias("label"))


def evaluate_holdout(spark: SparkSession, data_dir: str, threshold: float = 0.0, lookahead: int = 30,
                     settings: ModelSettings = DEFAULT_MODEL, symbols: list[str] | None = None,
                     split: str = SPLIT_DATE) -> DataFrame:
    """Exact accuracy and loss of the stored classifier with these settings on every test window."""
    scored = score_windows(spark, data_dir, threshold, lookahead, settings, symbols, split, ("test",))
    result = exact_accuracy(scored).select("model_key", "n_windows", "correct", "accuracy", "mse")
    rows = result.collect()
    run_id = new_run_id()
    append_run_log(spark, [(run_id, r.model_key, None, metric, r[metric])
                           for r in rows for metric in ("n_windows", "correct", "accuracy", "mse")])
    return spark.createDataFrame(rows, result.schema)


def _latest_for(spark: SparkSession, data_dir: str, timestep: int, symbols: list[str] | None = None,
                split: str = SPLIT_DATE) -> DataFrame:
    return latest_feature_windows(of_symbols(load_clean_history(spark, data_dir), symbols), timestep, split)


def predict_latest(spark: SparkSession, data_dir: str, threshold: float = 0.0, lookahead: int = 30,
                   settings: ModelSettings = DEFAULT_MODEL, symbols: list[str] | None = None,
                   split: str = SPLIT_DATE) -> DataFrame:
    """Probability of every symbol's newest window under the stored model with these settings.

    For the threshold 0 the call says whether the price is to rise or fall.
    """
    model = ensure_models(spark, data_dir, [threshold], lookahead, settings, split)[0]
    latest = _latest_for(spark, data_dir, settings.timestep, symbols, split)
    return score(latest, [model], ("symbol", "end_date")).select(
        "symbol", F.col("end_date").alias("date"), "model_key", "probability",
        F.when(F.col("probability") > 0.5, "rise").otherwise("fall").alias("call"))


def run_concurrently(tasks: list, workers: int):
    """Run independent driver-side calls as concurrent Spark jobs; results in task order."""
    with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        return list(pool.map(lambda t: t(), tasks))


def train_ensemble(spark: SparkSession, data_dir: str, lookaheads: tuple[int, ...] = LOOKAHEADS,
                   split: str = SPLIT_DATE) -> DataFrame:
    """One member per threshold and horizon; the members of a horizon train in shared passes.

    Each horizon has its own dataset; the datasets are cut from one feature table
    first, then the horizons train as concurrent jobs.
    """
    build_datasets(spark, data_dir, lookaheads, split, DEFAULT_MODEL.timestep)
    tasks = [lambda L=L: fit_and_report(spark, data_dir, list(THRESHOLDS), L, DEFAULT_MODEL, split=split)[1]
             for L in lookaheads]
    reports = [r.drop("timestep") for r in run_concurrently(tasks, len(tasks))]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


_VOTE_SCHEMA = "symbol string, date date, lookahead int, threshold double, probability double, vote string"


def ensemble_members(spark: SparkSession, data_dir: str, lookahead: int) -> list[TrainedModel]:
    return ensure_models(spark, data_dir, list(THRESHOLDS), lookahead, DEFAULT_MODEL)


def votes_for(latest: DataFrame, members: list[TrainedModel], lookahead: int) -> DataFrame:
    return score(latest, members, ("symbol", "end_date")).select(
        "symbol", F.col("end_date").alias("date"), F.lit(lookahead).alias("lookahead"), "threshold",
        "probability", vote_label(F.col("probability")).alias("vote"))


def ensemble_votes(spark: SparkSession, data_dir: str, lookahead: int = 30,
                   symbols: list[str] | None = None) -> DataFrame:
    """The newest window of every symbol, or of the named ones, scored by all nine members of one horizon."""
    members = ensemble_members(spark, data_dir, lookahead)
    latest = _latest_for(spark, data_dir, DEFAULT_MODEL.timestep, symbols)
    return votes_for(latest, members, lookahead)


def accuracy_matrix(spark: SparkSession, data_dir: str,
                    lookaheads: tuple[int, ...] = LOOKAHEADS) -> DataFrame:
    """Test accuracy by threshold (rows) and horizon (columns), rounded half to even.

    The wide thresholds have models for the longer horizons only. Members that are
    missing are trained first.
    """
    groups = [(list(THRESHOLDS), L) for L in lookaheads]
    groups += [(list(WIDE_THRESHOLDS), L) for L in lookaheads if L in WIDE_LOOKAHEADS]
    for thresholds in (THRESHOLDS, WIDE_THRESHOLDS):
        horizons = tuple(L for own, L in groups if own == list(thresholds))
        build_datasets(spark, data_dir, horizons, timestep=DEFAULT_MODEL.timestep,
                       thresholds=labelled_thresholds(list(thresholds)))
    members = run_concurrently([lambda g=g: ensure_models(spark, data_dir, *g, DEFAULT_MODEL) for g in groups],
                               len(lookaheads))
    rows = [(m.model_key, m.threshold, m.lookahead) for group in members for m in group]
    keys = spark.createDataFrame(rows, "model_key string, threshold double, lookahead int")
    log = read_run_log(spark).filter(F.col("metric") == "test_accuracy")
    newest = log.join(keys, "model_key").groupBy("threshold", "lookahead").agg(
        F.max_by("value", "logged_at").alias("value"))
    wide = newest.groupBy("threshold").pivot("lookahead", list(lookaheads)).agg(F.first("value"))
    order = spark.createDataFrame(list(enumerate(THRESHOLDS + WIDE_THRESHOLDS)), "place int, threshold double")
    return order.join(wide, "threshold", "left").orderBy("place").select(
        "threshold", *[F.bround(F.col(str(L)), 2).alias(f"acc_{L}") for L in lookaheads])


GRID = {"timestep": (30, 120, 240), "num_layers": (2, 4), "hidden_size": (100, 500)}


def tune_grid(spark: SparkSession, data_dir: str, epochs: int = DEFAULT_MODEL.epochs) -> DataFrame:
    """Train and test one direction model per grid setting on the date split; rank by test accuracy.

    The dataset of each window length is written once; the settings then train
    as concurrent Spark jobs, since each is a separate model, the costliest first.
    """
    settings = [dataclasses.replace(DEFAULT_MODEL, timestep=T, num_layers=layers, hidden_size=hidden,
                                    epochs=epochs)
                for T in GRID["timestep"] for layers in GRID["num_layers"] for hidden in GRID["hidden_size"]]
    settings.sort(key=lambda s: (s.hidden_size, s.num_layers, s.timestep), reverse=True)
    load_clean_history(spark, data_dir)
    run_concurrently([lambda T=T: dataset_for(spark, data_dir, 30, T) for T in GRID["timestep"]],
                     len(GRID["timestep"]))
    tasks = [lambda s=s: fit_and_report(spark, data_dir, [0.0], 30, s, ("test",))[1].collect()[0]
             for s in settings]
    reports = run_concurrently(tasks, len(tasks))
    rows = [(s.timestep, s.num_layers, s.hidden_size, r.test_windows, r.test_accuracy)
            for s, r in zip(settings, reports)]
    df = spark.createDataFrame(rows, "timestep int, num_layers int, hidden_size int, test_windows bigint, "
                                     "test_accuracy double")
    return df.withColumn("rank", F.rank().over(Window.orderBy(F.col("test_accuracy").desc_nulls_last())))


def forecast_request(spark: SparkSession, data_dir: str, symbols: list[str] | None = None,
                     threshold: float = 15.0, lookahead: int = 60, settings: ModelSettings = DEFAULT_MODEL,
                     indicators: IndicatorSettings = INDICATORS) -> DataFrame:
    """Train, test and forecast for chosen symbols with one model at any threshold and horizon.

    symbols defaults to the index members. The model learns from the windows of the
    requested symbols alone, is saved, and is restored by its key before it tests and
    forecasts. One row per requested symbol: whether it is known, its train and test
    windows, the test windows answered correctly, and the newest window with the
    probability that the price clears the threshold. Without train windows there is
    no model, and its columns are NULL.
    """
    listings = read_table(spark, data_dir, "listings")
    wanted = read_table(spark, data_dir, "constituents") if symbols is None else spark.createDataFrame(
        [(s,) for s in symbols], "symbol string")
    request = resolve(request_symbols(wanted), listings).select("symbol", "known").checkpoint()
    h = load_clean_history(spark, data_dir).join(request, "symbol", "left_semi")
    asked = tuple(str(v) for v in request.agg(
        F.count("symbol"), F.sum(F.xxhash64("symbol").cast("decimal(20,0)"))).first())
    key = dataset_key(spark, data_dir, kind="request", request=asked, split=SPLIT_DATE,
                      timestep=settings.timestep, lookahead=lookahead, thresholds=(threshold,),
                      indicators=dataclasses.astuple(indicators))
    ds = materialize(spark, key, lambda: dataset_windows(
        h, listings, SPLIT_DATE, settings.timestep, lookahead, (threshold,), indicators))
    train, test = ds.filter(F.col("split") == "train"), ds.filter(F.col("split") == "test")
    counts = ds.groupBy("symbol").agg(F.count_if(F.col("split") == "train").alias("train_windows"),
                                      F.count_if(F.col("split") == "test").alias("test_windows"))
    latest = latest_feature_windows(h.join(request.filter("known"), "symbol", "left_semi"), settings.timestep,
                                    settings=indicators)
    if train.isEmpty():
        tested = request.select("symbol", F.lit(None).cast("bigint").alias("correct")).limit(0)
        newest = latest.select("symbol", F.col("end_date").alias("date"), F.lit(None).cast("double").alias("probability"))
        name = None
    else:
        name = model_key(threshold, lookahead, settings, key)
        save_models(spark, train_members(train, [threshold], lookahead, settings, key, (threshold,)))
        model = load_models(spark, [name])[name]
        tested = score(test, [model], ("symbol", "labels")).groupBy("symbol").agg(
            F.count_if(F.abs(F.col("probability") - F.col("labels")[0]) < 0.5).alias("correct"))
        newest = score(latest, [model], ("symbol", "end_date")).select(
            "symbol", F.col("end_date").alias("date"), "probability")
    zero = F.lit(0).cast("bigint")
    return request.join(counts, "symbol", "left").join(tested, "symbol", "left").join(newest, "symbol", "left").select(
        "symbol", "known", F.lit(name).cast("string").alias("model_key"),
        F.coalesce("train_windows", zero).alias("train_windows"),
        F.coalesce("test_windows", zero).alias("test_windows"), "correct", "date", "probability")


def judge_verdicts(verdicts: DataFrame) -> DataFrame:
    """Adds direction_hit and range_hit to verdicts that carry label (1 is a rise) and realized_change.

    Without an upper bound the range is open in the verdict's direction. An
    inconsistent verdict or an unknown change has no range_hit.
    """
    change, low, high = F.col("realized_change"), F.col("lower_bound"), F.col("upper_bound")
    inside = F.when(high.isNotNull(), change.between(F.least(low, high), F.greatest(low, high))) \
        .when(F.col("bull"), change >= low).otherwise(change <= low)
    return verdicts.withColumns({
        "direction_hit": F.col("bull") == (F.col("label") == 1),
        "range_hit": F.when(~F.col("inconsistent") & change.isNotNull(), inside),
    })


def backtest_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the ensemble over the test period and compare each verdict with what the price then did.

    Every test window gets nine votes, which are written; their verdict is judged by
    the forward average over the next 30 closes. The share of hits for each
    confidence is written as a table of its own.
    """
    members = ensemble_members(spark, data_dir, 30)
    ds, _ = dataset_for(spark, data_dir, 30, DEFAULT_MODEL.timestep)
    test = ds.filter(F.col("split") == "test")
    votes = spark.read.parquet(store.write_version(
        votes_for(test, members, 30), store.table_root(spark, "backtest_votes")))
    h = with_row_number(load_clean_history(spark, data_dir).select("symbol", "date", "adjusted_close"))
    price = F.col("adjusted_close")
    outcome = h.select("symbol", F.col("date").alias("end_date"), F.when(
        price != 0, 100 * (future_average(30) / price - 1)).alias("realized_change"))
    found = verdict.reduce_votes(votes.withColumnRenamed("date", "end_date"), keys=("symbol", "end_date")) \
        .join(test.select("symbol", "end_date", F.col("labels")[0].alias("label")), ["symbol", "end_date"]) \
        .join(outcome, ["symbol", "end_date"], "left")
    path = store.write_version(judge_verdicts(found).select(
        "symbol", "end_date", "bull", "lower_bound", "upper_bound", "confidence", "inconsistent",
        "realized_change", "direction_hit", "range_hit"), store.table_root(spark, "backtest"))
    judged = spark.read.parquet(path)
    store.write_version(judged.groupBy("confidence").agg(
        F.count("*").alias("verdicts"), F.avg(F.col("direction_hit").cast("int")).alias("direction_hits"),
        F.avg(F.col("range_hit").cast("int")).alias("range_hits")), store.table_root(spark, "backtest_hits"))
    return judged


def ensemble_request(spark: SparkSession, data_dir: str, symbols: list[str] | None = None,
                     lookaheads: tuple[int, ...] = LOOKAHEADS) -> DataFrame:
    """Direction, expected range and price targets of chosen symbols for every horizon.

    symbols defaults to the index members. One row for each requested symbol and
    horizon. Only the requested symbols' histories are read and scored; the votes
    behind every verdict are written. An unknown symbol, or one without a complete
    newest window, has NULL in all columns after known. Without train windows there
    are no members, and the verdict and its prices are NULL.
    """
    wanted = read_table(spark, data_dir, "constituents") if symbols is None else spark.createDataFrame(
        [(s,) for s in symbols], "symbol string")
    request = resolve(request_symbols(wanted), read_table(spark, data_dir, "listings")).select("symbol", "known").checkpoint()
    h = load_clean_history(spark, data_dir).join(request.filter("known"), "symbol", "left_semi")
    latest = latest_feature_windows(h, DEFAULT_MODEL.timestep).checkpoint()
    build_datasets(spark, data_dir, lookaheads, timestep=DEFAULT_MODEL.timestep)
    root, paths = store.table_root(spark, "request_votes"), []
    for L in lookaheads:
        ds, _ = dataset_for(spark, data_dir, L, DEFAULT_MODEL.timestep)
        if not ds.filter(F.col("split") == "train").isEmpty():
            paths.append(store.write_version(votes_for(latest, ensemble_members(spark, data_dir, L), L), root))
    votes = spark.read.schema(_VOTE_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], _VOTE_SCHEMA)
    last = latest.select("symbol", F.col("end_date").alias("date"), "last_price")
    found = verdict.reduce_votes(votes, keys=("symbol", "lookahead"))
    asked = request.withColumn("lookahead", F.explode(F.array(*[F.lit(L) for L in lookaheads])))
    price = F.col("last_price")
    return asked.join(last, "symbol", "left").join(found, ["symbol", "lookahead"], "left").select(
        "symbol", "lookahead", "known", "date", "last_price", "bull", "lower_bound", "upper_bound", "confidence",
        "inconsistent", (price * (1 + F.col("lower_bound") / 100)).alias("lower_price"),
        (price * (1 + F.col("upper_bound") / 100)).alias("upper_price"))


def forecast_market(spark: SparkSession, data_dir: str, lookahead: int = 30,
                    symbols: list[str] | None = None) -> DataFrame:
    """Take in newly landed prices, score every symbol (or the named ones) and publish ranked verdicts.

    Writes the votes and verdicts as new versions and returns the verdicts with
    each symbol's last price, best forecasts first.
    """
    latest = _latest_for(spark, data_dir, DEFAULT_MODEL.timestep, symbols).checkpoint()
    members = ensemble_members(spark, data_dir, lookahead)
    votes_path = store.write_version(votes_for(latest, members, lookahead), store.table_root(spark, "votes"))
    votes = spark.read.parquet(votes_path)
    verdicts = verdict.reduce_votes(votes, keys=("symbol", "date", "lookahead"))
    out = verdicts.join(latest.select("symbol", "last_price"), "symbol").select(
        "symbol", "date", "last_price", "bull", "lower_bound", "upper_bound", "confidence", "confounding",
        "inconsistent")
    path = store.write_version(out, store.table_root(spark, "verdicts"))
    return spark.read.parquet(path).orderBy(F.col("bull").desc(), F.col("lower_bound").desc(),
                                            F.col("confidence").desc(), "symbol")
