"""Feed-forward networks: weight tables, scoring and data-parallel training.

A network is a list of dense layers. It can be stored as a weight table
``(layer, from, to, w)`` (``from`` 0 is the bias) and scored either by column
expressions (small networks, fully inside codegen) or by NumPy over Arrow
batches. Training is data parallel (parallel SGD with model averaging): each
round broadcasts the weights, every partition runs local minibatch epochs on
its own rows, and the driver averages the returned weights, weighted by rows.
Only weights -- never rows -- reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The 2-2-1 sigmoid network that separates XOR on the corners (-1, -1) .. (1, 1).
#: Rows are (layer, from, to, w); ``from`` 0 is the bias.
XOR_WEIGHTS = [
    (1, 0, 1, 3.35), (1, 1, 1, 2.38), (1, 2, 1, -2.66),
    (1, 0, 2, -2.73), (1, 1, 2, 2.28), (1, 2, 2, -2.90),
    (2, 0, 1, 2.54), (2, 1, 1, -5.84), (2, 2, 1, 6.30),
]


def weight_table(spark: SparkSession, rows=XOR_WEIGHTS) -> DataFrame:
    return spark.createDataFrame(rows, "layer int, from int, to int, w double")


def score_from_table(df: DataFrame, inputs: Sequence[Column], weights: DataFrame) -> Column:
    """Sigmoid network output as one column expression built from a weight table."""
    rows = weights.collect()  # one row per weight: model-sized
    layers = sorted({r["layer"] for r in rows})
    acts = list(inputs)
    for layer in layers:
        ws = [r for r in rows if r["layer"] == layer]
        outs = sorted({r["to"] for r in ws})
        nxt = []
        for o in outs:
            z = F.lit(0.0)
            for r in ws:
                if r["to"] != o:
                    continue
                z = z + (F.lit(r["w"]) if r["from"] == 0 else F.lit(r["w"]) * acts[r["from"] - 1])
            nxt.append(1 / (1 + F.exp(-z)))
        acts = nxt
    return acts[0]


@dataclass
class MLP:
    """Dense network with ``activation`` hidden layers and a softmax output."""

    weights: list[np.ndarray]
    biases: list[np.ndarray]
    activation: str = "relu"

    def hidden(self, x: np.ndarray, upto: int | None = None) -> list[np.ndarray]:
        acts = [x]
        n_hidden = len(self.weights) - 1
        for i in range(n_hidden if upto is None else upto):
            z = acts[-1] @ self.weights[i] + self.biases[i]
            acts.append(_act(z, self.activation))
        return acts

    def proba(self, x: np.ndarray) -> np.ndarray:
        h = self.hidden(x)[-1]
        return _softmax(h @ self.weights[-1] + self.biases[-1])

    def flat(self) -> np.ndarray:
        return np.concatenate([a.ravel() for a in self.weights + self.biases])

    def with_flat(self, v: np.ndarray) -> "MLP":
        ws, bs, i = [], [], 0
        for a in self.weights:
            ws.append(v[i:i + a.size].reshape(a.shape))
            i += a.size
        for b in self.biases:
            bs.append(v[i:i + b.size].reshape(b.shape))
            i += b.size
        return MLP(ws, bs, self.activation)


def init_mlp(sizes: Sequence[int], activation: str = "relu", seed: int = 42) -> MLP:
    rng = np.random.default_rng(seed)
    ws = [rng.normal(0, np.sqrt(2.0 / (a + b)), size=(a, b)) for a, b in zip(sizes[:-1], sizes[1:])]
    bs = [np.zeros(b) for b in sizes[1:]]
    return MLP(ws, bs, activation)


def _act(z, kind):
    if kind == "relu":
        return np.maximum(z, 0)
    if kind == "tanh":
        return np.tanh(z)
    return 1 / (1 + np.exp(-z))


def _dact(a, kind):
    if kind == "relu":
        return (a > 0).astype(a.dtype)
    if kind == "tanh":
        return 1 - a * a
    return a * (1 - a)


def _softmax(z):
    z = z - z.max(axis=1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=1, keepdims=True)


def sgd_epochs(net: MLP, x: np.ndarray, y: np.ndarray, epochs: int, lr: float, l2: float, dropout: float,
               batch: int, rng: np.random.Generator) -> MLP:
    """Local minibatch SGD with momentum, dropout on hidden layers and an L2 penalty."""
    ws = [w.copy() for w in net.weights]
    bs = [b.copy() for b in net.biases]
    vw = [np.zeros_like(w) for w in ws]
    vb = [np.zeros_like(b) for b in bs]
    n = len(x)
    k = ws[-1].shape[1]
    onehot = np.eye(k)[y]
    for _ in range(epochs):
        order = rng.permutation(n)
        for lo in range(0, n, batch):
            idx = order[lo:lo + batch]
            acts, masks = [x[idx]], []
            for i in range(len(ws) - 1):
                a = _act(acts[-1] @ ws[i] + bs[i], net.activation)
                m = (rng.random(a.shape) >= dropout) / (1 - dropout) if dropout > 0 else np.ones_like(a)
                masks.append(m)
                acts.append(a * m)
            p = _softmax(acts[-1] @ ws[-1] + bs[-1])
            delta = (p - onehot[idx]) / len(idx)
            for i in range(len(ws) - 1, -1, -1):
                gw = acts[i].T @ delta + l2 * ws[i]
                gb = delta.sum(axis=0)
                if i > 0:
                    delta = (delta @ ws[i].T) * masks[i - 1] * _dact(acts[i] / np.where(masks[i - 1] == 0, 1, masks[i - 1]), net.activation)
                vw[i] = 0.9 * vw[i] - lr * gw
                vb[i] = 0.9 * vb[i] - lr * gb
                ws[i] += vw[i]
                bs[i] += vb[i]
    return MLP(ws, bs, net.activation)


def _as_matrix(series) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=np.float64) for v in series.to_numpy()]) if len(series) else np.zeros((0, 0))


def train_round(train: DataFrame, net: MLP, features: str, label: str, epochs: int, lr: float, l2: float,
                dropout: float, batch: int, seed: int) -> MLP:
    """One round of parallel SGD: local epochs per partition, then a row-weighted average."""
    spark = train.sparkSession
    bc = spark.sparkContext.broadcast(net)
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("w", T.ArrayType(T.DoubleType()))])

    def local(batches):
        from pyspark import TaskContext
        pdfs = [b for b in batches if len(b)]
        if not pdfs:
            return
        pdf = pd.concat(pdfs)
        x = _as_matrix(pdf[features])
        y = pdf[label].to_numpy(dtype=np.int64)
        part = TaskContext.get().partitionId() if TaskContext.get() else 0
        rng = np.random.default_rng([seed, part])
        out = sgd_epochs(bc.value, x, y, epochs, lr, l2, dropout, batch, rng)
        yield pd.DataFrame({"n": [len(x)], "w": [out.flat().tolist()]})

    parts = train.select(features, label).mapInPandas(local, schema).collect()  # one row per partition
    total = sum(r["n"] for r in parts)
    avg = sum(np.asarray(r["w"]) * r["n"] for r in parts) / total
    return net.with_flat(avg)


def predict_proba(df: DataFrame, net: MLP, features: str, keep: Sequence[str], out: str = "probabilities",
                  hidden_layer: int | None = None) -> DataFrame:
    """Class probabilities (or the activations of one hidden layer) per row, by NumPy batches."""
    spark = df.sparkSession
    bc = spark.sparkContext.broadcast(net)
    fields = [f for f in df.schema.fields if f.name in keep]
    schema = T.StructType(fields + [T.StructField(out, T.ArrayType(T.DoubleType()))])

    def run(batches):
        for pdf in batches:
            if not len(pdf):
                continue
            x = _as_matrix(pdf[features])
            model = bc.value
            v = model.hidden(x, hidden_layer)[-1] if hidden_layer else model.proba(x)
            res = pdf[list(keep)].copy()
            res[out] = list(v)
            yield res

    return df.select(*keep, features).mapInPandas(run, schema)


def mean_logloss(df: DataFrame, net: MLP, features: str, label: str) -> float:
    p = predict_proba(df, net, features, [label])
    return p.agg(F.avg(-F.log(F.greatest(F.element_at("probabilities", F.col(label) + 1), F.lit(1e-15))))).first()[0]
