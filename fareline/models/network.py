"""Data-parallel neural fare regression on Spark.

A small fully connected network (9 -> 64 -> 32 -> 1, ReLU, linear output)
is trained with Huber loss and Adam on standardized inputs. Training is
synchronous model averaging (Zinkevich et al. 2010; McMahan et al. 2017):

* every training row gets a dense position in ``trip_id`` order and a sync
  round ``floor(position * rounds / n)``; the standardized rows are written
  once to the shared work folder, partitioned by round;
* each round reads only its folder; every Spark partition is a shard that
  continues mini-batch Adam from the current weights over its rows in
  position order (``mapInPandas``, Arrow batches, NumPy arithmetic);
* shards emit their weights, Adam moments and error sums; a ``groupBy`` over
  parameter index averages them by row count, so only the averaged 2,753
  parameters reach the driver, however many shards there are.

The number of shards is a parameter of the training, like the batch size: rows go
to shards by position, so the result does not depend on the input's layout.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Tasks run this module's functions; ship them by value so Python workers need
# not be able to import the package from wherever the driver was started.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LAYERS = (9, 64, 32, 1)
HUBER_DELTA = 1.0
ADAM_BETA1 = 0.9
ADAM_BETA2 = 0.999
ADAM_EPSILON = 1e-7


# -- parameters ---------------------------------------------------------------


def param_shapes(layers: Sequence[int] = LAYERS) -> list[tuple[int, ...]]:
    shapes: list[tuple[int, ...]] = []
    for fan_in, fan_out in zip(layers[:-1], layers[1:]):
        shapes += [(fan_in, fan_out), (fan_out,)]
    return shapes


def param_count(layers: Sequence[int] = LAYERS) -> int:
    return sum(int(np.prod(s)) for s in param_shapes(layers))


def init_params(seed: int = 42, layers: Sequence[int] = LAYERS) -> np.ndarray:
    """Glorot-uniform weights and zero biases, flattened into one vector."""
    rng = np.random.default_rng(seed)
    parts = []
    for fan_in, fan_out in zip(layers[:-1], layers[1:]):
        limit = math.sqrt(6.0 / (fan_in + fan_out))
        parts.append(rng.uniform(-limit, limit, size=(fan_in, fan_out)).ravel())
        parts.append(np.zeros(fan_out))
    return np.concatenate(parts)


def unflatten(flat: np.ndarray, layers: Sequence[int] = LAYERS) -> list[np.ndarray]:
    out, start = [], 0
    for shape in param_shapes(layers):
        size = int(np.prod(shape))
        out.append(flat[start : start + size].reshape(shape))
        start += size
    return out


# -- forward, loss, gradient --------------------------------------------------


def forward(flat: np.ndarray, x: np.ndarray, layers: Sequence[int] = LAYERS) -> np.ndarray:
    """Network output for rows ``x`` (n x inputs), shape (n,)."""
    ps = unflatten(flat, layers)
    a = x
    n_layers = len(ps) // 2
    for i in range(n_layers):
        z = a @ ps[2 * i] + ps[2 * i + 1]
        a = np.maximum(z, 0.0) if i < n_layers - 1 else z
    return a[:, 0]


def huber(err: np.ndarray, delta: float = HUBER_DELTA) -> np.ndarray:
    a = np.abs(err)
    return np.where(a <= delta, 0.5 * err * err, delta * (a - 0.5 * delta))


def loss_and_grad(
    flat: np.ndarray, x: np.ndarray, y: np.ndarray, layers: Sequence[int] = LAYERS
) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean Huber loss over the batch, its gradient (flat) and the per-row errors."""
    ps = unflatten(flat, layers)
    n_layers = len(ps) // 2
    acts, pre = [x], []
    a = x
    for i in range(n_layers):
        z = a @ ps[2 * i] + ps[2 * i + 1]
        pre.append(z)
        a = np.maximum(z, 0.0) if i < n_layers - 1 else z
        acts.append(a)
    out = a[:, 0]
    err = out - y
    loss = float(np.mean(huber(err)))
    d = (np.clip(err, -HUBER_DELTA, HUBER_DELTA) / len(y))[:, None]
    grads: list[np.ndarray] = [None] * len(ps)  # type: ignore[list-item]
    for i in reversed(range(n_layers)):
        grads[2 * i] = acts[i].T @ d
        grads[2 * i + 1] = d.sum(axis=0)
        if i > 0:
            d = (d @ ps[2 * i].T) * (pre[i - 1] > 0)
    return loss, np.concatenate([g.ravel() for g in grads]), err


@dataclass
class AdamState:
    params: np.ndarray
    m: np.ndarray
    v: np.ndarray
    step: int = 0

    @classmethod
    def start(cls, params: np.ndarray) -> "AdamState":
        return cls(params.copy(), np.zeros_like(params), np.zeros_like(params), 0)

    def update(self, grad: np.ndarray, lr: float) -> None:
        self.step += 1
        self.m = ADAM_BETA1 * self.m + (1 - ADAM_BETA1) * grad
        self.v = ADAM_BETA2 * self.v + (1 - ADAM_BETA2) * grad * grad
        lr_t = lr * math.sqrt(1 - ADAM_BETA2**self.step) / (1 - ADAM_BETA1**self.step)
        self.params = self.params - lr_t * self.m / (np.sqrt(self.v) + ADAM_EPSILON)


# -- one shard ----------------------------------------------------------------

SHARD_SCHEMA = (
    "idx int, n long, params double, m double, v double, "
    "loss_sum double, se_sum double, ae_sum double, steps long"
)


def make_shard_trainer(state_b, feature_cols: Sequence[str], label_col: str, batch_size: int, lr: float):
    """A ``mapInPandas`` function that trains on one partition and emits its parameters."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        params, m, v, step = state_b.value
        st = AdamState(params.copy(), m.copy(), v.copy(), step)
        start_step = step
        n = 0
        loss_sum = se_sum = ae_sum = 0.0
        carry_x = np.empty((0, len(feature_cols)))
        carry_y = np.empty(0)

        def train(xb: np.ndarray, yb: np.ndarray) -> None:
            nonlocal n, loss_sum, se_sum, ae_sum
            loss, grad, err = loss_and_grad(st.params, xb, yb)
            n += len(yb)
            loss_sum += loss * len(yb)
            se_sum += float(err @ err)
            ae_sum += float(np.abs(err).sum())
            st.update(grad, lr)

        for pdf in batches:
            if pdf.empty:
                continue
            pdf = pdf.sort_values("position", kind="stable")
            x = np.concatenate([carry_x, pdf[list(feature_cols)].to_numpy(np.float64)])
            y = np.concatenate([carry_y, pdf[label_col].to_numpy(np.float64)])
            full = (len(y) // batch_size) * batch_size
            for s in range(0, full, batch_size):
                train(x[s : s + batch_size], y[s : s + batch_size])
            carry_x, carry_y = x[full:], y[full:]
        if len(carry_y):
            train(carry_x, carry_y)
        if n == 0:
            return
        size = len(st.params)
        yield pd.DataFrame(
            {
                "idx": np.arange(size, dtype=np.int32),
                "n": np.full(size, n, dtype=np.int64),
                "params": st.params,
                "m": st.m,
                "v": st.v,
                "loss_sum": np.where(np.arange(size) == 0, loss_sum, 0.0),
                "se_sum": np.where(np.arange(size) == 0, se_sum, 0.0),
                "ae_sum": np.where(np.arange(size) == 0, ae_sum, 0.0),
                "steps": np.full(size, st.step - start_step, dtype=np.int64),
            }
        )

    return run


# -- training over the cluster ------------------------------------------------


@dataclass
class NetworkModel:
    params: np.ndarray
    feature_cols: tuple[str, ...]
    history: list[dict] = field(default_factory=list)
    layers: tuple[int, ...] = LAYERS


def write_training_rows(
    train: DataFrame, path: str, rounds_per_epoch: int, n_rows: int
) -> None:
    """Store standardized training rows once, one folder per sync round, in position order."""
    rnd = F.floor(F.col("position") * F.lit(rounds_per_epoch) / F.lit(max(n_rows, 1))).cast("int")
    (
        train.withColumn("sync_round", F.least(rnd, F.lit(rounds_per_epoch - 1)))
        .sortWithinPartitions("sync_round", "position")
        .write.mode("overwrite")
        .partitionBy("sync_round")
        .parquet(path)
    )


STATE_SCHEMA = (
    "epoch int, sync_round int, params array<double>, m array<double>, v array<double>, step long, "
    "totals array<double>, history array<struct<epoch:int,loss:double,scaled_rmse:double,scaled_mae:double>>"
)


def save_state(spark: SparkSession, state_dir: str, epoch: int, rnd: int, params, m, v, step, totals, history) -> None:
    """Store the optimizer state after a sync round (one small row) in the shared folder."""
    row = (
        epoch,
        rnd,
        [float(x) for x in params],
        [float(x) for x in m],
        [float(x) for x in v],
        int(step),
        [float(x) for x in totals],
        [(h["epoch"], h["loss"], h["scaled_rmse"], h["scaled_mae"]) for h in history],
    )
    spark.createDataFrame([row], STATE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{state_dir}/epoch={epoch}/sync_round={rnd}"
    )


def load_latest_state(spark: SparkSession, state_dir: str):
    """The last stored optimizer state under ``state_dir``, or None."""
    try:
        states = spark.read.parquet(state_dir)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    latest = states.orderBy(F.col("epoch").desc(), F.col("sync_round").desc()).limit(1).collect()
    return latest[0] if latest else None


def fit_network(
    spark: SparkSession,
    rows_path: str,
    feature_cols: Sequence[str],
    label_col: str,
    n_rows: int,
    epochs: int = 1,
    batch_size: int = 32,
    learning_rate: float = 0.001,
    rounds_per_epoch: int = 4,
    shards: int = 4,
    seed: int = 42,
    state_dir: str | None = None,
) -> NetworkModel:
    """Train on rows written by :func:`write_training_rows`; returns the averaged model
    and its per-epoch history (mean Huber loss and standardized RMSE and MAE over the
    rows seen, measured before each step's update). A round's rows are dealt to
    ``shards`` tasks by position and taken in that order.

    With ``state_dir`` the optimizer state is stored after every sync round, and a
    new call with the same folder continues after the last stored round, so a
    restarted job repeats at most one round.
    """
    sc = spark.sparkContext
    params = init_params(seed)
    m = np.zeros_like(params)
    v = np.zeros_like(params)
    step = 0
    history: list[dict] = []
    start_epoch, start_round, carried = 1, 0, np.zeros(4)
    saved = load_latest_state(spark, state_dir) if state_dir else None
    if saved is not None:
        params, m, v = (np.array(saved[k], dtype=np.float64) for k in ("params", "m", "v"))
        step = int(saved["step"])
        history = [h.asDict() for h in saved["history"]]
        start_epoch, start_round = int(saved["epoch"]), int(saved["sync_round"]) + 1
        carried = np.array(saved["totals"], dtype=np.float64)
        if start_round >= rounds_per_epoch:
            start_epoch, start_round, carried = start_epoch + 1, 0, np.zeros(4)
    rows = spark.read.parquet(rows_path)
    for epoch in range(start_epoch, epochs + 1):
        totals = carried if epoch == start_epoch else np.zeros(4)
        first_round = start_round if epoch == start_epoch else 0
        for r in range(first_round, rounds_per_epoch):
            part = rows.filter(F.col("sync_round") == r).select("position", *feature_cols, label_col)
            part = part.repartitionById(shards, F.pmod(F.col("position"), F.lit(shards)).cast("int"))
            part = part.sortWithinPartitions("position")
            state_b = sc.broadcast((params, m, v, step))
            trainer = make_shard_trainer(state_b, feature_cols, label_col, batch_size, learning_rate)
            trained = part.mapInPandas(trainer, SHARD_SCHEMA)
            merged = (
                trained.groupBy("idx")
                .agg(
                    (F.sum(F.col("params") * F.col("n")) / F.sum("n")).alias("params"),
                    (F.sum(F.col("m") * F.col("n")) / F.sum("n")).alias("m"),
                    (F.sum(F.col("v") * F.col("n")) / F.sum("n")).alias("v"),
                    F.sum("n").alias("n"),
                    F.sum("loss_sum").alias("loss_sum"),
                    F.sum("se_sum").alias("se_sum"),
                    F.sum("ae_sum").alias("ae_sum"),
                    F.max("steps").alias("steps"),
                )
                .orderBy("idx")
                .toPandas()
            )
            state_b.unpersist()
            if not merged.empty:
                params = merged["params"].to_numpy()
                m = merged["m"].to_numpy()
                v = merged["v"].to_numpy()
                step += int(merged["steps"].iloc[0])
                first = merged.iloc[0]
                totals = totals + [first["n"], first["loss_sum"], first["se_sum"], first["ae_sum"]]
            last_round = r == rounds_per_epoch - 1
            if last_round:
                n_seen = max(totals[0], 1.0)
                history.append(
                    {
                        "epoch": epoch,
                        "loss": float(totals[1] / n_seen),
                        "scaled_rmse": float(math.sqrt(totals[2] / n_seen)),
                        "scaled_mae": float(totals[3] / n_seen),
                    }
                )
            if state_dir:
                save_state(spark, state_dir, epoch, r, params, m, v, step, totals, history)
    return NetworkModel(params=params, feature_cols=tuple(feature_cols), history=history)


def predict_network(
    model: NetworkModel, df: DataFrame, label_mean: float, label_std: float, output: str = "prediction"
) -> DataFrame:
    """Append the network output mapped back to label units (output x std + mean).

    Inference runs batch-wise in ``mapInPandas`` with the weights broadcast.
    """
    spark = df.sparkSession
    weights_b = spark.sparkContext.broadcast(model.params)
    cols = list(model.feature_cols)
    out_schema = T.StructType([*df.schema.fields, T.StructField(output, T.DoubleType())])

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        w = weights_b.value
        for pdf in batches:
            x = pdf[cols].to_numpy(np.float64)
            pdf[output] = forward(w, x) * label_std + label_mean if len(pdf) else np.empty(0)
            yield pdf

    return df.mapInPandas(score, out_schema)


def history_frame(spark: SparkSession, model: NetworkModel) -> DataFrame:
    rows = [(h["epoch"], float(h["loss"]), float(h["scaled_rmse"]), float(h["scaled_mae"])) for h in model.history]
    return spark.createDataFrame(rows, "epoch int, loss double, scaled_rmse double, scaled_mae double")
