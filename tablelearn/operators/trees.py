"""Exact entropy decision trees and forests, grown one level at a time for all trees together.

Rows never move while trees grow.  A pass sends each row down the trees as they stand and counts classes per
node, feature and bin of values.  The end of every bin is a split whose gain is then known exactly.  The gain is
convex in the class counts of the left side, so those at the corners of what a bin could add bound every split inside it;
only bins that can still beat the best known split are counted again, in finer bins or, where few rows are left, value by value.  The result is the best of all observed
values, while what is shuffled and collected grows with nodes and bins, not with rows or distinct values.

Equal gains go to the earlier feature, then to the smaller threshold.  Bootstrap samples and folds are weights: row r of tree t
counts as often as the tree's sample holds it, so many trees grow in the same passes as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from tablelearn.functions.keys import uniform
from tablelearn.operators.curves import prefix_sums
from tablelearn.operators.ranking import add_rank
from tablelearn.session import ship_package

GAIN_DIGITS = 12
#: Bins that the values of a feature are first counted in, and bins that one of them is cut into when it is counted again.
BINS, FINER = 128, 32
#: Rows up to which, in one pass, the values of the smallest bins are counted one by one.
SINGLE_VALUES = 50_000
#: Classes up to which bounds inside a bin are worked out; with more, every bin is counted to the end.
BOUNDED_CLASSES = 8


def _entropy(counts: list[Column], total: Column) -> Column:
    """Base-2 entropy of class counts (0 log 0 = 0)."""
    h = F.lit(0.0)
    for c in counts:
        p = c / total
        h = h - F.when(c > 0, p * F.log2(p)).otherwise(F.lit(0.0))
    return F.when(total > 0, h).otherwise(F.lit(0.0))


def split_candidates(rows: DataFrame, features: list[str], classes: list[int], label: str = "label",
                     weight: str = "weight", node_keys: list[str] | None = None) -> DataFrame:
    """Every split x <= t of every node: counts per side, entropy gain, and ``is_best`` per node.

    Class totals and the best split of each node are aggregates (one row per
    node and feature, or per node) joined back by broadcast, so no task ever
    holds all the values or all the candidates of a node.
    """
    keys = list(node_keys or [])
    # Without node keys the whole table is one node; a constant key keeps the same plan.
    nodes = keys or ["_node"]
    src = rows if keys else rows.withColumn("_node", F.lit(0))
    feats = F.array(*[F.struct(F.lit(i).alias("fi"), F.col(f).cast("double").alias("value")) for i, f in enumerate(features)])
    long = src.select(*nodes, F.col(label).alias("_y"), F.col(weight).alias("_w"), F.explode(feats).alias("_f")).select(
        *nodes, "_y", "_w", F.col("_f.fi").alias("fi"), F.col("_f.value").alias("value"))
    K = len(classes)
    per_value = long.groupBy(*nodes, "fi", "value").agg(
        *[F.sum(F.when(F.col("_y") == c, F.col("_w")).otherwise(F.lit(0.0))).alias(f"c{k}") for k, c in enumerate(classes)])
    totals = per_value.groupBy(*nodes, "fi").agg(*[F.sum(f"c{k}").alias(f"t{k}") for k in range(K)])
    cum = prefix_sums(per_value, [F.col("value").asc()], {f"c{k}": F.col(f"c{k}") for k in range(K)}, by=[*nodes, "fi"])
    cum = cum.join(F.broadcast(totals), [*nodes, "fi"], "inner")
    left = [F.col(f"cum_c{k}") for k in range(K)]
    tot = [F.col(f"t{k}") for k in range(K)]
    right = [t - l for t, l in zip(tot, left)]
    n_l = sum(left[1:], left[0])
    n_t = sum(tot[1:], tot[0])
    n_r = n_t - n_l
    gain = _entropy(tot, n_t) - (n_l * _entropy(left, n_l) + n_r * _entropy(right, n_r)) / n_t
    out = cum.select(*nodes, "fi", F.col("value").alias("threshold"), n_l.alias("n_left"), n_r.alias("n_right"),
                     F.round(gain, GAIN_DIGITS).alias("gain")).where((F.col("n_left") > 0) & (F.col("n_right") > 0))
    # Best per node: highest gain, then first feature, then smallest threshold (max of the negated keys).
    top = out.groupBy(*nodes).agg(F.max(F.struct(
        F.col("gain").alias("g"), (-F.col("fi")).alias("f"), (-F.col("threshold")).alias("t"))).alias("_b"))
    top = top.select(*nodes, F.col("_b.g").alias("_bg"), (-F.col("_b.f")).alias("_bf"), (-F.col("_b.t")).alias("_bt"))
    best = (F.col("gain").eqNullSafe(F.col("_bg")) & (F.col("fi") == F.col("_bf"))
            & F.col("threshold").eqNullSafe(F.col("_bt")))
    out = out.join(F.broadcast(top), nodes, "inner").withColumn("is_best", F.coalesce(best, F.lit(False)))
    return out.drop("_bg", "_bf", "_bt", *([] if keys else ["_node"]))


@dataclass
class Node:
    tree: int
    node: int
    depth: int
    feature: int | None = None
    threshold: float | None = None
    label: int | None = None
    weight: float = 0.0
    gain: float | None = None
    majority: int | None = None


@dataclass
class Forest:
    """Grown trees as node tables: split nodes carry (feature, threshold), leaves a label."""

    features: list
    classes: list
    nodes: dict = field(default_factory=dict)

    def node_rows(self):
        return [(n.tree, n.node, None if n.feature is None else self.features[n.feature], n.threshold, n.label)
                for n in sorted(self.nodes.values(), key=lambda n: (n.tree, n.node))]

    def _expr(self, tree: int, node: int, cols: list[Column], leaf_value) -> Column:
        n = self.nodes[(tree, node)]
        if n.feature is None:
            return F.lit(leaf_value(n))
        return F.when(cols[n.feature] <= F.lit(n.threshold), self._expr(tree, 2 * node, cols, leaf_value)).otherwise(
            self._expr(tree, 2 * node + 1, cols, leaf_value))

    def predict(self, tree: int, cols: list[Column]) -> Column:
        return self._expr(tree, 1, cols, lambda n: n.label)

    def leaf_depth(self, tree: int, cols: list[Column]) -> Column:
        return self._expr(tree, 1, cols, lambda n: n.depth)

    def trees(self):
        return sorted({t for t, _ in self.nodes})

    def importance_rows(self):
        """Per (tree, feature): the split nodes' entropy gain weighted by their share of the tree's root weight."""
        roots = {t: n.weight for (t, nd), n in self.nodes.items() if nd == 1}
        out = {}
        for (t, _), n in self.nodes.items():
            if n.feature is None or not roots.get(t):
                continue
            key = (t, self.features[n.feature])
            out[key] = out.get(key, 0.0) + n.gain * n.weight / roots[t]
        return [(t, f, v) for (t, f), v in sorted(out.items())]

    def walk(self, values: np.ndarray) -> np.ndarray:
        """Most common class at every depth of each row's path: (trees, depths, rows).

        A path that ends early repeats its leaf, so depth d shows what a tree grown to depth d predicts.
        """
        trees = self.trees()
        depths = 1 + max(n.depth for n in self.nodes.values())
        size = 1 + max(n for _, n in self.nodes)
        feature, threshold, majority = np.full((len(trees), size), -1), np.zeros((len(trees), size)), np.zeros((len(trees), size), np.int64)
        for (tree, at), n in self.nodes.items():
            k = trees.index(tree)
            majority[k, at] = n.majority
            if n.feature is not None:
                feature[k, at], threshold[k, at] = n.feature, n.threshold
        out = np.zeros((len(trees), depths, len(values)), np.int64)
        for k in range(len(trees)):
            at = np.ones(len(values), np.int64)
            for depth in range(depths):
                out[k, depth] = majority[k, at]
                at = _step(at, feature[k], threshold[k], values)
        return out


def _step(at: np.ndarray, feature: np.ndarray, threshold: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Nodes one level further down; rows on a leaf stay.  A missing value goes right."""
    chosen = feature[at]
    left = values[np.arange(len(at)), np.maximum(chosen, 0)] <= threshold[at]
    return np.where(chosen < 0, at, 2 * at + ~left)


def _split_gain(left: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Entropy gain of splits with class counts ``left`` of ``total``, in the last axis."""

    def disorder(counts: np.ndarray) -> np.ndarray:
        n = counts.sum(axis=-1, keepdims=True)
        return -(counts * np.log2(np.where(counts > 0, counts / np.maximum(n, 1e-300), 1.0))).sum(axis=-1)

    return (disorder(total) - disorder(left) - disorder(total - left)) / total.sum(axis=-1)


@dataclass
class _Range:
    """Values of one feature in one node, from ``low`` to ``high``, that are counted in bins or, if ``single``, one by one."""

    tree: int
    node: int
    feature: int
    low: float
    high: float
    single: bool
    before: np.ndarray


def _last_below(lows: np.ndarray, first: np.ndarray, end: np.ndarray, x: np.ndarray) -> np.ndarray:
    """For each value the last place from ``first`` up to ``end`` whose entry in ``lows`` isn't above it, or else ``first`` - 1."""
    at = first - 1
    for power in reversed(range(int((end - first).max(initial=0)).bit_length())):
        further = at + 2**power
        at = np.where((further < end) & (lows[np.minimum(further, len(lows) - 1)] <= x), further, at)
    return at


def _count(rows: DataFrame, forest: Forest, ranges: list[_Range], edges: list[np.ndarray] | None):
    """Rows, class counts, smallest and largest value of every filled bin of the ranges, as a sorted pandas table.

    Bins end at the ``edges`` of each feature; without edges, every range is cut into FINER equal bins, and its smallest value has one of its own.
    Ranges of the same node and feature must stand side by side in ascending order.
    """
    kinds, size, width = len(forest.classes), len(forest.features), 1 + max((n for _, n in forest.nodes), default=1)
    trees = 1 + max(r.tree for r in ranges)
    feature, threshold = np.full(trees * width, -1), np.zeros(trees * width)
    for (tree, at), n in forest.nodes.items():
        if n.feature is not None and tree < trees:
            feature[tree * width + at], threshold[tree * width + at] = n.feature, n.threshold
    slot = np.array([(r.tree * width + r.node) * size + r.feature for r in ranges])
    first, end = np.zeros((2, trees * width * size), np.int64)
    np.add.at(end, slot, 1)
    first[slot[::-1]] = np.arange(len(ranges))[::-1]
    end += first
    low, high = np.array([r.low for r in ranges]), np.array([r.high for r in ranges])
    single = np.array([r.single for r in ranges])
    offset = np.cumsum([0, *(len(edges[r.feature]) + 1 if edges else FINER + 1 for r in ranges)])
    shared = rows.sparkSession.sparkContext.broadcast((feature, threshold, first, end, low, high, single, offset, edges))
    names = ["range", "bin", "value", "low", "high", "n", *(f"c{k}" for k in range(kinds))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature, threshold, first, end, low, high, single, offset, edges = shared.value
        open_nodes = (end > first).reshape(-1, size).any(axis=1)
        least, most, n, counts = np.full(offset[-1], np.inf), np.full(offset[-1], -np.inf), np.zeros(offset[-1]), np.zeros(offset[-1] * kinds)
        alone: list[np.ndarray] = []
        for batch in batches:
            tree, label, *columns = (c.to_numpy(zero_copy_only=False) for k, c in enumerate(batch.columns) if k != 2)
            row, weight = pc.list_parent_indices(batch.column(2)).to_numpy(), pc.list_flatten(batch.column(2)).to_numpy(zero_copy_only=False)
            tree = tree[row].astype(np.int64) + np.arange(len(row)) - np.searchsorted(row, np.arange(batch.num_rows))[row]
            inside = (weight > 0) & (tree < trees)
            row, tree, weight = row[inside], tree[inside], weight[inside].astype(float)
            label, values = label[row], np.stack(columns, axis=1)[row]
            node, start, begin = np.ones(len(tree), np.int64), tree * width, np.arange(len(tree)) * size
            for _ in range(width.bit_length()):
                chosen = feature[start + node]
                if chosen.max(initial=-1) < 0:
                    break
                left = values.ravel()[begin + np.maximum(chosen, 0)] <= threshold[start + node]
                node = np.where(chosen < 0, node, 2 * node + ~left)
            wanted = open_nodes[start + node]
            place, label, weight, values = (start + node)[wanted] * size, label[wanted], weight[wanted], values[wanted]
            for f in range(size):
                (own,) = np.nonzero((end[place + f] > first[place + f]) & ~np.isnan(values[:, f]))
                x, at = values[own, f], place[own] + f
                if edges:
                    found, cell = first[at], np.searchsorted(edges[f], x, "left")
                else:
                    found = _last_below(low, first[at], end[at], x)
                    fits = (found >= first[at]) & (x <= high[found])
                    own, x, found = own[fits], x[fits], found[fits]
                    apart = single[found]
                    alone.append(np.stack([found[apart], x[apart], label[own[apart]], weight[own[apart]]]))
                    own, x, found = own[~apart], x[~apart], found[~apart]
                    cell = np.ceil((x - low[found]) / (high[found] - low[found]) * FINER).astype(np.int64)
                cell = cell + offset[found]
                np.minimum.at(least, cell, x)
                np.maximum.at(most, cell, x)
                np.add.at(n, cell, 1.0)
                np.add.at(counts, cell * kinds + label[own], weight[own])
        (filled,) = np.nonzero(n)
        found = np.searchsorted(offset, filled, "right") - 1
        arrays = [found, filled - offset[found], np.full(len(filled), np.nan), least[filled], most[filled], n[filled], *counts.reshape(-1, kinds)[filled].T]
        if alone:
            found, x, label, weight = np.concatenate(alone, axis=1)
            values, own, n = np.unique(np.stack([found, x]), axis=1, return_inverse=True, return_counts=True)
            counts = np.bincount(own.ravel() * kinds + label.astype(np.int64), weight, len(n) * kinds).reshape(-1, kinds)
            arrays = [np.concatenate(pair) for pair in zip(arrays, [values[0], np.zeros(len(n)), values[1], values[1], values[1], n, *counts.T])]
        yield pa.RecordBatch.from_arrays([pa.array(a.astype(np.int32 if k < 2 else float)) for k, a in enumerate(arrays)], names=names)

    counts = rows.select("tree", "label", "weights", *forest.features).mapInArrow(run, "range int, bin int, " + ", ".join(f"{n} double" for n in names[2:]))
    sums = [F.min("low").alias("low"), F.max("high").alias("high"), *(F.sum(n).alias(n) for n in names[5:])]
    return counts.groupBy("range", "bin", "value").agg(*sums).drop("value").toPandas().sort_values(["range", "bin", "low"])  # sized by nodes and bins


def _best_splits(rows: DataFrame, forest: Forest, open_nodes: dict, edges: list[np.ndarray], considered) -> dict:
    """The best split of every open node: (gain, feature, threshold, class counts on the left).  Nodes without one are left out."""
    nothing = np.zeros(len(forest.classes))
    ranges = [_Range(t, n, f, -np.inf, np.inf, False, nothing) for t, n in open_nodes for f in considered(t, n)]
    numbers = {at: k for k, at in enumerate(open_nodes)}
    best: dict = {}
    cuts: list[np.ndarray] | None = edges
    while ranges:
        table = _count(rows, forest, ranges, cuts)
        place, size, counts = table["range"].to_numpy(), table["n"].to_numpy(), table.iloc[:, 5:].to_numpy()
        low, high = table["low"].to_numpy(), table["high"].to_numpy()
        total = np.array([open_nodes[r.tree, r.node] for r in ranges])[place]
        running = np.cumsum(counts, axis=0)
        first = np.searchsorted(place, place)
        after = running - (running - counts)[first] + np.array([r.before for r in ranges])[place]
        gain = np.round(_split_gain(after, total), GAIN_DIGITS)
        splits = np.flatnonzero((total - after).any(axis=1))
        node, feature = (np.array(x)[place] for x in ([numbers[r.tree, r.node] for r in ranges], [r.feature for r in ranges]))
        splits = splits[np.lexsort((high[splits], feature[splits], -gain[splits], node[splits]))]
        for k in splits[np.unique(node[splits], return_index=True)[1]].tolist():
            r = ranges[place[k]]
            key = (-gain[k], r.feature, high[k])
            if (r.tree, r.node) not in best or key < best[r.tree, r.node][0]:
                best[r.tree, r.node] = key, after[k]
        inner = np.flatnonzero(low < high)
        bound = np.full(len(inner), np.inf)
        if counts.shape[1] <= BOUNDED_CLASSES:
            corners = [_split_gain((after - counts)[inner] + counts[inner] * corner, total[inner]) for corner in product((0, 1), repeat=counts.shape[1])]
            bound = np.max(corners, axis=0)
        known = np.array([-best[at][0][0] if at in best else -np.inf for at in open_nodes])
        inner = inner[bound >= known[node[inner]] - 10.0**-GAIN_DIGITS * 2]
        # The smallest bins are resolved at once, as many as together hold few enough rows.
        single = np.zeros(len(place), bool)
        smallest = inner[np.argsort(size[inner], kind="stable")]
        single[smallest[np.cumsum(size[smallest]) <= SINGLE_VALUES]] = True
        single |= ~np.isfinite(high - low)
        ranges = [_Range(r.tree, r.node, r.feature, low[k], high[k], bool(single[k]), after[k] - counts[k]) for k in inner.tolist() for r in [ranges[place[k]]]]
        cuts = None
    return {node: (float(-key[0]), key[1], float(key[2]), left) for node, (key, left) in best.items()}


def grow_forest(rows: DataFrame, features: list[str], classes: list[int], label: str = "label", weight: str = "weight",
                tree_col: str = "tree", max_depth: int = 5, min_samples_split: int = 2,
                node_features: dict[int, int] | None = None, seed: int = 42) -> Forest:
    """Grow one exact entropy tree per value of ``tree_col`` (whole numbers from 0) from weighted rows.

    A node is a leaf at ``max_depth``, with fewer than ``min_samples_split``
    (weighted) rows, when pure, or when no split leaves both sides non-empty;
    a zero gain still splits.  A leaf predicts its most common class, the
    smallest on ties.  ``node_features`` says for some trees how many features each of their nodes
    considers, drawn anew for every node by a key of seed, tree and node; other trees consider all.
    ``weight`` may be an array, as :func:`bootstrap_samples` gives it: the row's weights in the tree of ``tree_col`` and those that follow it.
    """
    ship_package(rows.sparkSession)
    forest = Forest(list(features), list(classes))
    position = F.array_position(F.array(*map(F.lit, classes)), F.col(label)) - 1
    weights = F.col(weight) if isinstance(rows.schema[weight].dataType, ArrayType) else F.array(F.col(weight).cast("double"))
    d = rows.select(F.col(tree_col).cast("int").alias("tree"), position.cast("int").alias("label"), weights.alias("weights"),
                    *[F.coalesce(F.col(f).cast("double"), F.lit(float("nan"))).alias(f) for f in features]).where("tree >= 0 AND label >= 0").cache()

    def considered(tree: int, node: int) -> list[int]:
        count = (node_features or {}).get(tree, len(features))
        return sorted(np.random.default_rng((seed, tree, node)).permutation(len(features))[:count].tolist())

    single = d.select("tree", "label", F.posexplode("weights").alias("further", "weight")).where("weight > 0")
    roots = single.withColumn("tree", F.col("tree") + F.col("further")).groupBy("tree").pivot("label", list(range(len(classes)))).agg(F.sum(F.col("weight").cast("double"))).fillna(0.0).collect()
    level = {(r[0], 1): np.array(r[1:], float) for r in roots}
    shares = [k / BINS for k in range(1, BINS)]
    middle = d.agg(*[F.percentile_approx(F.nanvl(f, F.lit(None).cast("double")), shares, 10 * BINS).alias(f) for f in features]).first()
    edges = [np.unique(middle[f] or []) for f in features]
    for depth in range(max_depth + 1):
        to_split = {}
        for (tree, at), counts in level.items():
            common = int(classes[int(counts.argmax())])
            forest.nodes[tree, at] = Node(tree, at, depth, label=common, weight=float(counts.sum()), majority=common)
            if depth < max_depth and counts.sum() >= min_samples_split and np.count_nonzero(counts) > 1:
                to_split[tree, at] = counts
        if not to_split:
            break
        level = {}
        for (tree, at), (gain, feature, threshold, left) in _best_splits(d, forest, to_split, edges, considered).items():
            n = forest.nodes[tree, at]
            n.feature, n.threshold, n.label, n.gain = feature, threshold, None, gain
            level[tree, 2 * at], level[tree, 2 * at + 1] = left, to_split[tree, at] - left
    d.unpersist()
    return forest


def score_forest(rows: DataFrame, forest: Forest, label: str, part: str, settings: list[tuple[list[int], int]]) -> DataFrame:
    """How many rows several cuts of a forest predict right: ``setting``, ``part``, ``n`` and ``correct``.

    A setting names the trees that vote and the depth that they are cut at; its place in the list is ``setting``.  The smallest class wins ties.
    ``part`` is a whole number by which rows are told apart.  One pass serves all settings.
    """
    ship_package(rows.sparkSession)
    classes, places = np.array(forest.classes), {t: k for k, t in enumerate(forest.trees())}
    settings = [([places[t] for t in trees if t in places], depth) for trees, depth in settings]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            actual, own, *columns = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            paths = forest.walk(np.stack(columns, axis=1))
            for k, (trees, depth) in enumerate(settings):
                votes = paths[trees, min(depth, paths.shape[1] - 1)]
                predicted = classes[(votes[None] == classes[:, None, None]).sum(axis=1).argmax(axis=0)]
                found, place, n = np.unique(own, return_inverse=True, return_counts=True)
                correct = np.bincount(place, predicted == actual, len(found)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), k, np.int32)), pa.array(found), pa.array(n), pa.array(correct)], names=["setting", "part", "n", "correct"])

    values = [F.coalesce(F.col(f).cast("double"), F.lit(float("nan"))).alias(f) for f in forest.features]
    counts = rows.select(F.col(label).cast("long"), F.col(part).cast("int"), *values).mapInArrow(run, "setting int, part int, n long, correct long")
    return counts.groupBy("setting", "part").agg(F.sum("n").alias("n"), F.sum("correct").alias("correct"))


def add_votes(rows: DataFrame, forest: Forest, names: list[str]) -> DataFrame:
    """Add the share of trees that vote for each class, in columns ``names`` in the order of the classes; all null for a forest without trees.

    Trees are walked on arrays of rows: as column expressions they would outgrow what Spark compiles.
    """
    ship_package(rows.sparkSession)
    schema = StructType([*rows.schema.fields, *(StructField(name, DoubleType()) for name in names)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = [pa.nulls(batch.num_rows, pa.float64()) for _ in names]
            if forest.nodes:
                values = np.stack([batch.column(f).to_numpy(zero_copy_only=False).astype(float) for f in forest.features], axis=1)
                leaves = forest.walk(values)[:, -1]
                votes = [pa.array((leaves == c).sum(axis=0) / len(leaves)) for c in forest.classes]
            yield pa.RecordBatch.from_arrays([*batch.columns, *votes], names=schema.names)

    return rows.mapInArrow(run, schema)


def bootstrap_samples(train: DataFrame, key: str, n_trees: int, seed: int = 42) -> DataFrame:
    """Rows with ``weights``: how often each tree's size-n sample with replacement holds them.  Rows that no tree drew are left out.

    Draw r of tree t picks the row of rank floor(u(seed, t, r) * n); draws
    are generated from the rows themselves, so n never reaches the driver.
    """
    ranked = add_rank(train, key, seed, "bootstrap", rank_col="_rank", total_col="_n").cache()
    trees = ranked.select("_rank", "_n", F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))).alias("tree"))
    picks = trees.select("tree", F.floor(uniform(seed, F.concat(F.lit("bootstrap:"), F.col("tree").cast("string")),
                                                 F.col("_rank")) * F.col("_n")).cast("long").alias("_rank"))
    # Draws of one row lie far apart, so they are brought together before they are counted.
    counts = picks.repartition("_rank").groupBy("_rank").agg(F.array(*[F.count_if(F.col("tree") == t).cast("int") for t in range(n_trees)]).alias("weights"))
    return ranked.join(counts, "_rank", "inner").drop("_rank", "_n")


def bootstrap_weights(train: DataFrame, key: str, n_trees: int, seed: int = 42) -> DataFrame:
    """The samples of :func:`bootstrap_samples` with one row per (tree, row) and its ``weight``."""
    samples = bootstrap_samples(train, key, n_trees, seed)
    return samples.select(*train.columns, F.posexplode("weights").alias("tree", "weight")).where("weight > 0").withColumn("weight", F.col("weight").cast("double"))
