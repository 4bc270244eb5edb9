"""Multilayer perceptrons trained on Spark by mini-batch descent, all configurations together, one pass over the rows per epoch.

The configuration sets how many *shards* share each mini-batch.  In every epoch the rows are dealt to the shards anew, in a new
seeded order; each shard starts from the current weights and makes one update for its share of each mini-batch, and
the shards' weights are averaged by row count.  What a shard holds and in which order depends on seed, epoch and ids alone, so the
weights are the same for any number of tasks and rows.  Without a batch size the
shards add up their gradients for one exact full-batch step.

A pass also measures the weights it starts from, and serves all networks that are still in training.  Weights in training are a table in
the shared scratch folder: tasks read them with their rows and write the averaged ones, and the caller gets measures, and in the end the trained networks.

Options cover the study's two trainers: plain descent or bias-corrected
Adam, L2 on the weights scaled by the batch size, weight decay on all
parameters, linear / exponential / floored-linear rate schedules, early
stopping on validation loss, dropout, and restoring the best epoch.
"""

from __future__ import annotations

import math
import time
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.session import ship_package, stored

P_CLIP = 1e-12

# Abramowitz and Stegun 7.1.26 coefficients for erf (absolute error below 1.5e-7).
ERF_P = 0.3275911
ERF_A = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)
LEAKY_SLOPE = 0.01


def erf(x: np.ndarray) -> np.ndarray:
    s = np.sign(x)
    a = np.abs(x)
    t = 1.0 / (1.0 + ERF_P * a)
    poly = t * (ERF_A[0] + t * (ERF_A[1] + t * (ERF_A[2] + t * (ERF_A[3] + t * ERF_A[4]))))
    return s * (1.0 - poly * np.exp(-a * a))


def _sigmoid(x):
    return 0.5 * (1.0 + np.tanh(0.5 * x))


def activate(name: str, z: np.ndarray):
    """Activation value and derivative; an unknown name means ReLU."""
    if name == "leaky_relu":
        return np.where(z > 0, z, LEAKY_SLOPE * z), np.where(z > 0, 1.0, LEAKY_SLOPE)
    if name in ("silu", "swish"):
        s = _sigmoid(z)
        return z * s, s * (1.0 + z * (1.0 - s))
    if name == "gelu":
        cdf = 0.5 * (1.0 + erf(z / math.sqrt(2.0)))
        pdf = np.exp(-0.5 * z * z) / math.sqrt(2.0 * math.pi)
        return z * cdf, cdf + z * pdf
    return np.maximum(z, 0.0), (z > 0).astype(float)


def _mix64(x: np.ndarray) -> np.ndarray:
    """SplitMix64 finaliser on unsigned 64-bit integers."""
    with np.errstate(over="ignore"):
        x = x + np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def keyed_uniform(seed: int, epoch: int, layer: int, ids: np.ndarray, width: int) -> np.ndarray:
    """Uniforms in [0, 1) fixed by (seed, epoch, layer, row id, unit): dropout masks independent of layout."""
    with np.errstate(over="ignore"):
        base = _mix64(np.uint64(seed) * np.uint64(1000003) + np.uint64(epoch) * np.uint64(7919) + np.uint64(layer))
        rows = _mix64(ids.astype(np.uint64) ^ base)
        x = _mix64(rows[:, None] + np.arange(width, dtype=np.uint64)[None, :])
    return (x >> np.uint64(11)).astype(float) / float(2**53)


@dataclass(frozen=True)
class MLPConfig:
    """One training configuration; the defaults are the study's baseline network."""

    layers: tuple = (784, 128, 64, 47)
    activation: str = "relu"
    init: str = "he"
    epochs: int = 50
    batch_size: int | None = 128
    rate: float = 0.01
    optimizer: str = "sgd"
    l2: float = 0.0
    weight_decay: float = 0.0
    schedule: str | None = None
    min_rate_factor: float = 0.1
    decay_rate: float = 0.96
    patience: int | None = None
    dropout: float = 0.0
    restore_best: bool = False
    seed: int = 42
    shards: int = 4

    def rate_at(self, epoch: int) -> float:
        """Learning rate of an epoch (numbered from 1)."""
        e, E, f = epoch, self.epochs, self.min_rate_factor
        if self.schedule == "linear":
            return self.rate * (1.0 - (1.0 - f) * e / E)
        if self.schedule == "linear_floor":
            return self.rate * max(f, 1.0 - (e - 1) / E)
        if self.schedule == "exponential":
            return self.rate * max(f, self.decay_rate ** (e - 1))
        return self.rate


def init_params(cfg: MLPConfig) -> list:
    rng = np.random.default_rng(cfg.seed)
    params = []
    for fan_in, fan_out in zip(cfg.layers[:-1], cfg.layers[1:]):
        if cfg.init == "torch":
            bound = 1.0 / math.sqrt(fan_in)
            W = rng.uniform(-bound, bound, size=(fan_in, fan_out))
            b = rng.uniform(-bound, bound, size=fan_out)
        else:
            W = rng.normal(0.0, math.sqrt(2.0 / fan_in), size=(fan_in, fan_out))
            b = np.zeros(fan_out)
        params.append([W, b])
    return params


def forward(params, X: np.ndarray, activation: str, dropout: float = 0.0, mask_fn=None):
    """Class probabilities and, per layer, its input, activation derivative and dropout mask."""
    a = X
    ins, derivs, masks = [], [], []
    for li, (W, b) in enumerate(params):
        ins.append(a)
        z = a @ W + b
        if li == len(params) - 1:
            z = z - z.max(axis=1, keepdims=True)
            e = np.exp(z)
            return e / e.sum(axis=1, keepdims=True), (ins, derivs, masks)
        h, dh = activate(activation, z)
        mask = None
        if dropout > 0 and mask_fn is not None:
            mask = (mask_fn(li, h.shape[1]) >= dropout) / (1.0 - dropout)
            h = h * mask
        derivs.append(dh)
        masks.append(mask)
        a = h
    raise ValueError("a network needs at least one layer")


def row_losses(P: np.ndarray, y: np.ndarray) -> np.ndarray:
    return -np.log(np.clip(P[np.arange(len(y)), y], P_CLIP, 1 - P_CLIP))


def gradients(params, X, y, activation, dropout=0.0, mask_fn=None):
    """Summed (not averaged) cross-entropy gradients over the rows."""
    P, (ins, derivs, masks) = forward(params, X, activation, dropout, mask_fn)
    delta = P.copy()
    delta[np.arange(len(y)), y] -= 1.0
    grads = [None] * len(params)
    for li in reversed(range(len(params))):
        grads[li] = [ins[li].T @ delta, delta.sum(axis=0)]
        if li > 0:
            delta = delta @ params[li][0].T
            if masks[li - 1] is not None:
                delta = delta * masks[li - 1]
            delta = delta * derivs[li - 1]
    return grads


@dataclass
class TrainResult:
    """Per-epoch history and the weights kept for scoring."""

    config: MLPConfig
    params: list
    history: list = field(default_factory=list)
    stopped: bool = False
    best_epoch: int | None = None
    seconds: float = 0.0


@dataclass
class _State:
    """Weights, Adam's two running moments (no layers of them for plain descent), and the number of updates made."""

    params: list
    first: list
    second: list
    step: int = 0

    @classmethod
    def start(cls, cfg: MLPConfig) -> "_State":
        params = init_params(cfg)
        moments = [[[np.zeros_like(x) for x in p] for p in params if cfg.optimizer == "adam"] for _ in range(2)]
        return cls(params, *moments)

    def updated(self, cfg: MLPConfig, rate: float, grads, n: int, sharing: int = 1) -> "_State":
        """The state after one step on summed gradients of ``n`` rows, one of ``sharing`` equal parts of a mini-batch."""
        new = _State([], [], [], self.step + 1)
        for at, (layer, g) in enumerate(zip(self.params, grads)):
            g = [x / n for x in g]
            if cfg.l2:
                g[0] += cfg.l2 / (n * sharing) * layer[0]
            if cfg.weight_decay:
                g = [x + cfg.weight_decay * w for x, w in zip(g, layer)]
            if cfg.optimizer == "adam":
                m = [0.9 * a + 0.1 * b for a, b in zip(self.first[at], g)]
                v = [0.999 * a + 0.001 * b * b for a, b in zip(self.second[at], g)]
                c1, c2 = 1 - 0.9 ** new.step, 1 - 0.999 ** new.step
                g = [(a / c1) / (np.sqrt(b / c2) + 1e-8) for a, b in zip(m, v)]
                new.first.append(m)
                new.second.append(v)
            new.params.append([w - rate * x for w, x in zip(layer, g)])
        return new

    def vector(self) -> np.ndarray:
        return np.concatenate([x.ravel() for part in (self.params, self.first, self.second) for layer in part for x in layer])

    def like(self, vector: np.ndarray, step: int) -> "_State":
        """A state of the same shape with the values of ``vector``."""
        return _State(*_shaped(vector, [self.params, self.first, self.second]), step)


def _shaped(vector: np.ndarray, parts: list) -> list:
    """Cut a vector into lists of layers with the shapes of ``parts``."""
    out, at = [], 0
    for part in parts:
        out.append([])
        for layer in part:
            out[-1].append([])
            for x in layer:
                out[-1][-1].append(vector[at:at + x.size].reshape(x.shape))
                at += x.size
    return out


class _Learner:
    """One network in one shard during one epoch."""

    def __init__(self, cfg: MLPConfig, state: _State, epoch: int, learning: bool):
        self.cfg, self.start, self.state, self.epoch, self.learning = cfg, state, state, epoch, learning
        self.size = -(-cfg.batch_size // cfg.shards) if cfg.batch_size else None
        self.waiting: tuple | None = None
        self.total, self.n, self.measured = 0.0, 0, np.zeros((2, 3))

    def measure(self, X: np.ndarray, y: np.ndarray, held_out: np.ndarray) -> None:
        """Loss, hits and rows of the weights that the epoch starts from, for training and validation rows."""
        P, _ = forward(self.start.params, X, self.cfg.activation)
        each = np.stack([row_losses(P, y), P.argmax(axis=1) == y, np.ones(len(y))], axis=1)
        self.measured += [each[~held_out].sum(axis=0), each[held_out].sum(axis=0)]

    def _gradients(self, params, ids: np.ndarray, X: np.ndarray, y: np.ndarray):
        cfg = self.cfg
        mask = (lambda li, width: keyed_uniform(cfg.seed, self.epoch, li, ids, width)) if cfg.dropout > 0 else None
        return gradients(params, X, y, cfg.activation, cfg.dropout, mask)

    def learn(self, *rows: np.ndarray, last: bool = False) -> None:
        """Take ids, images and labels in order; what fills no share of a mini-batch waits for more, or for the end."""
        if not self.learning:
            return
        if self.size is None:
            if len(rows[0]):
                self.total = self.total + np.concatenate([x.ravel() for layer in self._gradients(self.start.params, *rows) for x in layer])
                self.n += len(rows[0])
            return
        if self.waiting:
            rows = tuple(np.concatenate(pair) for pair in zip(self.waiting, rows))
        count, at = len(rows[0]), 0
        while count - at >= self.size or last and at < count:
            part = [x[at:at + self.size] for x in rows]
            self.state = self.state.updated(self.cfg, self.cfg.rate_at(self.epoch), self._gradients(self.state.params, *part), len(part[0]), self.cfg.shards)
            self.n += len(part[0])
            at += self.size
        self.waiting = tuple(x[at:] for x in rows)

    def result(self) -> np.ndarray:
        """Weights times rows; for a full batch, the first weights and summed gradients; the first weights if nothing was learned."""
        if not self.n:
            return self.start.vector()
        return np.concatenate([self.start.vector(), self.total]) if self.size is None else self.state.vector() * self.n


def _merged(cfg: MLPConfig, epoch: int, shards: list[dict]) -> tuple[int, np.ndarray]:
    """Number of updates and weights after an epoch, from the results of all shards."""
    filled = [r for r in shards if r["n"]]
    if not filled:
        return shards[0]["step"], np.frombuffer(shards[0]["result"])
    n, step = sum(r["n"] for r in filled), max(r["step"] for r in filled)
    if cfg.batch_size:
        return step, sum(np.frombuffer(r["result"]) for r in filled) / n
    shape = _State.start(cfg)
    size = len(shape.vector())
    state = shape.like(np.frombuffer(filled[0]["result"])[:size], step)
    total = sum(np.frombuffer(r["result"])[size:] for r in filled)
    state = state.updated(cfg, cfg.rate_at(epoch), _shaped(total, [state.params])[0], n)
    return state.step, state.vector()


#: What training reads of each image, as SQL.
IMAGE_COLUMNS = ["image_id", "CAST(label AS int) AS label", "CAST(pixels AS array<float>) AS pixels"]


#: Weights in training: one row per network; no ``state`` means the configuration's first weights.
WEIGHTS = "name string, step int, state binary"


def _placed(rows: DataFrame, weights: DataFrame, names: list[str], cfg: MLPConfig, epoch: int) -> DataFrame:
    """Weights and images as tasks take them: each shard's networks are spread over the free slots, and every one of these tasks reads the shard's images."""
    lanes = max(1, min(len(names), rows.sparkSession.sparkContext.defaultParallelism // cfg.shards))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    draw = lambda purpose: F.xxhash64(F.lit(f"{cfg.seed}:{epoch}:{purpose}"), "image_id")
    dealt = rows.withColumn("shard", F.pmod(draw("shard"), F.lit(cfg.shards)).cast("int")).withColumn("lane", each(lanes))
    lane = F.pmod(F.array_position(F.array(*map(F.lit, names)), F.col("name")), F.lit(lanes)).cast("int")
    copies = weights.where(F.col("name").isin(names)).withColumn("shard", each(cfg.shards)).withColumn("lane", lane)
    both = dealt.unionByName(copies, allowMissingColumns=True)
    placed = both.repartitionById(cfg.shards * lanes, (F.col("shard") * lanes + F.col("lane")).cast("int"))
    return placed.sortWithinPartitions("shard", F.col("name").asc_nulls_last(), draw("order"), "image_id")


def _epoch(rows: DataFrame, weights: DataFrame, networks: dict[str, tuple[MLPConfig, bool, int]], epoch: int) -> tuple[DataFrame, dict[str, np.ndarray]]:
    """Measure all networks, and train those that are marked for one epoch: the table of new weights, and the measures.

    Each network comes with the ``part`` of the rows that it is validated on and doesn't learn from.  Its measures are losses, hits and rows
    of training and validation, then the sum of its squared weights.
    """
    cfg = next(iter(networks.values()))[0]
    ordered = _placed(rows, weights, list(networks), cfg, epoch)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learners: dict[str, _Learner] = {}
        own = None

        def close() -> Iterator[pa.RecordBatch]:
            for name, learner in learners.items():
                learner.learn(np.zeros(0, np.int64), np.zeros((0, cfg.layers[0])), np.zeros(0, np.int64), last=True)
                squares = sum(float((W * W).sum()) for W, _ in learner.start.params)
                arrays = [[name], [own], [learner.state.step], [learner.n], [learner.result().tobytes()], [[*learner.measured.ravel(), squares]]]
                types = [pa.string(), pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.list_(pa.float64())]
                yield pa.RecordBatch.from_arrays([pa.array(a, t) for a, t in zip(arrays, types)], names=["name", "shard", "step", "n", "result", "measured"])

        for batch in batches:
            shards = batch.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(shards)) + 1).tolist(), len(shards)]
            for low, high in zip(cuts, cuts[1:]):
                if low == high:
                    continue
                if shards[low] != own:
                    yield from close()
                    own, learners = int(shards[low]), {}
                part = batch.slice(low, high - low)
                first = part.num_rows - part.column(5).null_count  # weights come before the images of their shard
                for name, step, state in zip(*(part.column(k).slice(0, first).to_pylist() for k in (5, 6, 7))):
                    c, learning, _ = networks[name]
                    start = _State.start(c)
                    learners[name] = _Learner(c, start if state is None else start.like(np.frombuffer(state), step), epoch, learning)
                part = part.slice(first)
                if not part.num_rows:
                    continue
                ids, y, parts = (part.column(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in (1, 2, 3))
                images = part.column(4).flatten().to_numpy().reshape(len(ids), -1).astype(float)
                for name, learner in learners.items():
                    known = parts != networks[name][2]
                    learner.measure(images, y, ~known)
                    learner.learn(ids[known], images[known], y[known])
        yield from close()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list[dict]] = {}
        for batch in batches:
            for r in batch.to_pylist():
                found.setdefault(r["name"], []).append(r)  # one for each shard
        for name, shards in found.items():
            step, state = _merged(networks[name][0], epoch, shards)
            measured = [*np.sum([r["measured"][:6] for r in shards], axis=0), shards[0]["measured"][6]]
            arrays = [pa.array([name]), pa.array([step], pa.int32()), pa.array([state.tobytes()], pa.binary()), pa.array([measured], pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(arrays, names=["name", "step", "state", "measured"])

    trained = ordered.select("shard", "image_id", "label", "part", "pixels", "name", "step", "state").mapInArrow(
        run, "name string, shard int, step int, n long, result binary, measured array<double>")
    merged = stored(trained.repartition("name").sortWithinPartitions("name", "shard").mapInArrow(merge, WEIGHTS + ", measured array<double>"), "network-weights")
    return merged.drop("measured"), {r.name: np.array(r.measured) for r in merged.select("name", "measured").collect()}


def _layers(kept: dict[str, DataFrame], configs: dict[str, MLPConfig]) -> dict[str, list]:
    """Each network's layers from its own table of weights, without what only training needs; one job for all."""
    shapes = {name: init_params(cfg) for name, cfg in configs.items()}
    size = {name: 8 * sum(x.size for layer in shape for x in layer) for name, shape in shapes.items()}
    parts = [weights.where(F.col("name") == name).select("name", F.substring("state", 1, size[name]).alias("state")) for name, weights in kept.items()]
    return {r.name: _shaped(np.frombuffer(r.state).copy(), [shapes[r.name]])[0] for r in reduce(DataFrame.union, parts).collect()}


def train_networks(train: DataFrame, val: DataFrame, configs: dict[str, MLPConfig]) -> dict[str, TrainResult]:
    """Train several networks on ``train`` (image_id, pixels in [0, 1], label), tracking loss and accuracy on ``val`` per epoch.

    The passes over the rows are one more than the longest run has epochs, however many networks there are.  The result for each is that of
    training it alone.  Raises ValueError if there are no training rows, or if seeds or shards differ.
    """
    rows = train.selectExpr(*IMAGE_COLUMNS, "0 AS part").union(val.selectExpr(*IMAGE_COLUMNS, "1 AS part"))
    return _train(rows, {name: (cfg, 1) for name, cfg in configs.items()})


def train_folds(df: DataFrame, cfg: MLPConfig, k: int, fold: str = "fold") -> list[TrainResult]:
    """For each of ``k`` folds the network trained on all others and validated on this one; all train in the same passes."""
    found = _train(df.selectExpr(*IMAGE_COLUMNS, f"CAST(`{fold}` AS int) AS part"), {str(i): (cfg, i) for i in range(k)})
    return [found[str(i)] for i in range(k)]


def _train(images: DataFrame, networks: dict[str, tuple[MLPConfig, int]]) -> dict[str, TrainResult]:
    """Train networks that each leave out one ``part`` of the images."""
    configs = {name: cfg for name, (cfg, _) in networks.items()}
    if len({(c.seed, c.shards) for c in configs.values()}) > 1:
        raise ValueError("networks that train together need the same seed and number of shards")
    ship_package(images.sparkSession)
    t0 = time.time()
    rows = stored(images, "training-images")
    weights = images.sparkSession.createDataFrame([(name, 0, None) for name in configs], WEIGHTS)
    results = {name: TrainResult(c, []) for name, c in configs.items()}
    best: dict[str, tuple] = {name: (math.inf, None, 0) for name in configs}
    active, epoch, kept_weights = list(configs), 0, {}
    while active:
        epoch += 1  # the pass of an epoch measures the one before
        after, passed = _epoch(rows, weights, {name: (configs[name], epoch <= configs[name].epochs, networks[name][1]) for name in active}, epoch)
        for name in list(active):
            cfg, res, (*measured, squares) = configs[name], results[name], passed[name]
            measured = np.reshape(measured, (2, 3))
            if not measured[0, 2]:
                raise ValueError("no rows to train on")
            if epoch > 1:
                pen = float(cfg.l2 * squares / (2 * (cfg.batch_size or measured[0, 2])))
                (tr, tr_hits), (va, va_hits) = ((None, None) if not n else (loss / n, hits / n) for loss, hits, n in measured.tolist())
                res.history.append(dict(epoch=epoch - 1, train_loss=tr + pen, val_loss=None if va is None else va + pen, train_accuracy=tr_hits, val_accuracy=va_hits))
                lowest, kept, since = best[name]
                if va is not None and va + pen < lowest:
                    best[name], res.best_epoch = (va + pen, weights, 0), epoch - 1
                else:
                    best[name] = lowest, kept, since + 1
                res.stopped = cfg.patience is not None and best[name][2] >= cfg.patience and epoch <= cfg.epochs
                if res.stopped or epoch > cfg.epochs:
                    restored = best[name][1] if cfg.restore_best else None
                    kept_weights[name], res.seconds = restored or weights, time.time() - t0
                    active.remove(name)
        weights = after
    for name, params in _layers(kept_weights, configs).items():
        results[name].params = params
    return results


def train_mlp(train: DataFrame, val: DataFrame, cfg: MLPConfig) -> TrainResult:
    """Train one network; see :func:`train_networks`."""
    return train_networks(train, val, {"": cfg})[""]


NETWORK_SCHEMA = (
    "name string, layers array<struct<inputs: int, outputs: int, weights: array<double>, bias: array<double>>>, "
    "history array<struct<epoch: int, train_loss: double, val_loss: double, train_accuracy: double, val_accuracy: double>>, "
    "stopped boolean, best_epoch int, seconds double")
HISTORY_FIELDS = ("epoch", "train_loss", "val_loss", "train_accuracy", "val_accuracy")


def save_network(spark: SparkSession, res: TrainResult, path: str, name: str) -> None:
    """Add a trained network to the table of networks at ``path``; it becomes visible whole or not at all."""
    layers = [(W.shape[0], W.shape[1], W.ravel().tolist(), b.tolist()) for W, b in res.params]
    history = [tuple(h[f] for f in HISTORY_FIELDS) for h in res.history]
    row = (name, layers, history, res.stopped, res.best_epoch, float(res.seconds))
    spark.createDataFrame([row], NETWORK_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def load_network(spark: SparkSession, path: str, name: str, cfg: MLPConfig) -> TrainResult | None:
    """The network saved under ``name``, or None; ``cfg`` is the configuration it was trained with."""
    try:
        row = spark.read.schema(NETWORK_SCHEMA).parquet(path).where(F.col("name") == name).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if row is None:
        return None
    params = [[np.array(x["weights"]).reshape(x["inputs"], x["outputs"]), np.array(x["bias"])] for x in row["layers"]]
    return TrainResult(cfg, params, [h.asDict() for h in row["history"]], row["stopped"], row["best_epoch"], row["seconds"])


def score(df: DataFrame, params, activation: str, keep: list[str]) -> DataFrame:
    """Adds the predicted class and its probability ``p`` to the kept columns, in Arrow batches.

    With a column ``label`` there is also ``p_true``, the probability of the label.
    """
    ship_package(df.sparkSession)
    labelled = "label" in df.columns

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            X = np.stack(pdf["pixels"].to_numpy()).astype(float)
            P, _ = forward(params, X, activation)
            out = pdf[keep].copy()
            out["predicted"] = P.argmax(axis=1).astype("int32")
            out["p"] = P.max(axis=1)
            if labelled:
                y = pdf["label"].to_numpy().astype(int)
                ok = (y >= 0) & (y < P.shape[1])
                out["p_true"] = np.where(ok, P[np.arange(len(y)), np.clip(y, 0, P.shape[1] - 1)], 0.0)
            yield out

    added = ["predicted int", "p double"] + (["p_true double"] if labelled else [])
    schema = ", ".join([f"{k} {df.schema[k].dataType.simpleString()}" for k in keep] + added)
    cols = list(dict.fromkeys(keep + ["pixels"] + (["label"] if labelled else [])))
    return df.select(*cols).mapInPandas(run, schema)
