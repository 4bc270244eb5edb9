"""Glyph study: 28 x 28 images of 47 classes, a prototype classifier and perceptrons.

Images and labels arrive as two files keyed by ``image_id``; ingest pairs
them, scales pixels to [0, 1] and splits 60/20/20 by a seeded order.  A
prototype classifier built from class means gives the reference predictions
for the metric jobs; :mod:`tablelearn.operators.neural` trains perceptrons.
"""

from __future__ import annotations

import hashlib
import logging
from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.functions.keys import box_muller, fast_uniform
from tablelearn.operators import metrics
from tablelearn.operators.arrays import array_sums
from tablelearn.operators.neural import MLPConfig, TrainResult, load_network, save_network, train_folds, train_networks
from tablelearn.operators.neural import score as mlp_score
from tablelearn.operators.profile import class_shares
from tablelearn.operators.ranking import assign_folds, shuffle_batches, three_way_split
from tablelearn.session import checkpoint_root, scratch_path, ship_package, stored
from tablelearn.sources.array_files import read_array_files, write_array_files
from tablelearn.sources.tables import read_table

log = logging.getLogger(__name__)

SEED = 42
N_PIXELS = 784
N_CLASSES = 47
CLASSES = list(range(N_CLASSES))
PIXEL_MAX = 255.0
NOISE_LEVELS = [0.0, 0.05, 0.1, 0.2, 0.3]
SUBSAMPLE_FRACTION = 0.3
P_CLIP = 1e-12


def read_images(spark, data_dir):
    return read_table(spark, data_dir, "glyph_images")


def read_labels(spark, data_dir):
    return read_table(spark, data_dir, "glyph_labels")


def paired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Images joined to their (deduplicated) labels; unlabelled images are left out.

    There are as many labels as images, so both tables are merged and neither is sent to every machine.
    """
    labels = read_labels(spark, data_dir).distinct().hint("merge")
    return read_images(spark, data_dir).join(labels, "image_id", "inner")


def damaged_pixels() -> Column:
    """True unless there are exactly N_PIXELS values, all of them in 0..PIXEL_MAX."""
    return (F.col("pixels").isNull() | (F.size("pixels") != N_PIXELS)
            | F.exists("pixels", lambda x: x.isNull() | (x < 0) | (x > PIXEL_MAX)))


def scaled_pixels(c: str = "pixels") -> Column:
    return F.transform(F.col(c), lambda x: x / F.lit(PIXEL_MAX))


def ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paired images with pixels in [0, 1], split 60/20/20 (test first, then validation); keeps the train order."""
    d = three_way_split(paired(spark, data_dir), "image_id", 0.2, 0.25, seed=SEED, salt="glyph-split")
    return d.select("image_id", "split", "label", scaled_pixels().alias("pixels"), "train_rank", "n_train")


def stored_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The images of :func:`ingest`, written once for everything that a job does with them."""
    return stored(ingest(spark, data_dir), "glyph-splits")


def glyph_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair, validate, scale and split the glyphs; one folder per split is written, and a report of what is wrong with the files.

    The report has the columns of :func:`glyph_label_coverage`; faults and images without a label are also logged.
    """
    path = scratch_path(spark, "glyph-ingest")
    report = glyph_label_coverage(spark, data_dir)
    report.write.parquet(path + "/report")
    found = report.first()
    log.info("%d of %d images have no label", found.unlabeled_images, found.images)
    if found.bad_images or found.bad_labels:
        log.warning("%d images have damaged pixels, and %d labels are out of range", found.bad_images, found.bad_labels)
    ingest(spark, data_dir).select("image_id", "split", "label", "pixels").write.partitionBy("split").parquet(path + "/splits")
    return spark.read.schema("image_id long, label int, pixels array<double>, split string").parquet(path + "/splits").select("image_id", "split", "label", "pixels")


def glyph_array_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write paired glyphs as two array files, images and labels in the order of image_id, and read them back."""
    folder = scratch_path(spark, "glyph-arrays")
    files = f"{folder}/X_images.npy", f"{folder}/y_images.npy"
    write_array_files(paired(spark, data_dir), "image_id", "pixels", "label", (28, 28), *files)
    return read_array_files(spark, *files).select("position", F.col("label").cast("int"), F.col("values").alias("pixels"))


def glyph_label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes, value ranges, repeated, conflicting, missing and orphan labels of the paired files."""
    img = read_images(spark, data_dir)
    lab = read_labels(spark, data_dir)
    i = img.agg(F.count(F.lit(1)).alias("images"), F.count_if(damaged_pixels()).alias("bad_images"))
    per_id = lab.groupBy("image_id").agg(F.count(F.lit(1)).alias("_rows"), F.countDistinct("label").alias("_labels"))
    l = lab.agg(F.count(F.lit(1)).alias("label_rows"),
                F.count_if((F.col("label") < 0) | (F.col("label") > N_CLASSES - 1)).alias("bad_labels"))
    p = per_id.agg(F.sum(F.col("_rows") - 1).alias("repeated_label_rows"), F.count_if(F.col("_labels") > 1).alias("conflicting_images"))
    ids = lab.select("image_id").distinct().hint("merge")
    unl = img.join(ids, "image_id", "left_anti").agg(F.count(F.lit(1)).alias("unlabeled_images"))
    orph = ids.join(img.select("image_id"), "image_id", "left_anti").agg(F.count(F.lit(1)).alias("orphan_labels"))
    r = {}
    for part in (i, l, p, unl, orph):
        r.update(part.first().asDict())
    cols = ["images", "bad_images", "label_rows", "repeated_label_rows", "conflicting_images", "bad_labels",
            "unlabeled_images", "orphan_labels"]
    return spark.createDataFrame([tuple(int(r[c] or 0) for c in cols)], ", ".join(f"{c} bigint" for c in cols))


def glyph_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label counts and shares over all paired images."""
    return class_shares(paired(spark, data_dir), [], F.col("label"), "label").select("label", "n", "share")


def train_subsample(spark: SparkSession, data_dir: str, fraction: float = SUBSAMPLE_FRACTION) -> DataFrame:
    d = ingest(spark, data_dir)
    return d.where((F.col("split") == "train") & (F.col("train_rank") < F.floor(F.col("n_train") * F.lit(fraction))))


def glyph_train_subsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 30% of the training split in its seeded order."""
    return train_subsample(spark, data_dir).select("image_id", "label")


def glyph_shuffle_batches(spark: SparkSession, data_dir: str, epochs: int = 5, batch_size: int = 128) -> DataFrame:
    """Mini-batch numbers of the training subsample for each epoch, a fresh seeded order per epoch."""
    sub = train_subsample(spark, data_dir).select("image_id")
    return shuffle_batches(sub, "image_id", epochs, batch_size, seed=SEED, salt="epoch").select("epoch", "image_id", "batch")


def noisy(df: DataFrame, levels=NOISE_LEVELS, seed: int = SEED) -> DataFrame:
    """One copy per noise level: pixel + sigma * N(0, 1) clipped to [0, 1], fixed per (image, level, pixel)."""
    lv = F.array(*[F.struct(F.lit(i).alias("li"), F.lit(float(s)).alias("sigma")) for i, s in enumerate(levels)])
    d = df.select("image_id", "label", "pixels", F.explode(lv).alias("_l")).select(
        "image_id", "label", "pixels", "_l.li", "_l.sigma")

    def perturb(x, i):
        z = box_muller(fast_uniform(seed, F.col("image_id"), F.col("li"), i, F.lit(1)),
                       fast_uniform(seed, F.col("image_id"), F.col("li"), i, F.lit(2)))
        return F.when(F.col("sigma") == 0, x).otherwise(F.least(F.greatest(x + F.col("sigma") * z, F.lit(0.0)), F.lit(1.0)))

    return d.select("image_id", "sigma", "label", F.transform("pixels", perturb).alias("pixels"))


def glyph_add_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Noisy copies of the scaled test glyphs at five noise levels."""
    test = ingest(spark, data_dir).where(F.col("split") == "test")
    return noisy(test)


# ---------------------------------------------------------------- prototype classifier

class Prototype:
    """Class-mean prototypes: logit_k = x . m_k - 0.5 m_k . m_k over the classes seen in training."""

    def __init__(self, classes, means):
        self.classes = list(classes)
        self.M = np.asarray(means, dtype=float)

    @classmethod
    def fit(cls, df: DataFrame) -> "Prototype":
        sums = array_sums(df, "pixels", "label", N_PIXELS)
        classes = sorted(sums)
        return cls(classes, [sums[c][1] / sums[c][0] for c in classes])

    def score(self, df: DataFrame, keep: list[str]) -> DataFrame:
        """Adds predicted, p_true and p_all (probabilities over all declared classes) per image."""

        ship_package(df.sparkSession)
        M = self.M
        half = 0.5 * np.einsum("kd,kd->k", M, M)
        cls_arr = np.array(self.classes)
        pos = {c: i for i, c in enumerate(self.classes)}

        def run(batches):
            for pdf in batches:
                if pdf.empty:
                    continue
                X = np.stack(pdf["pixels"].to_numpy()).astype(float)
                Z = X @ M.T - half
                Z = Z - Z.max(axis=1, keepdims=True)
                P = np.exp(Z)
                P /= P.sum(axis=1, keepdims=True)
                pred = cls_arr[np.argmax(Z, axis=1)]
                lab = pdf["label"].to_numpy()
                pt = np.array([P[i, pos[l]] if l in pos else 0.0 for i, l in enumerate(lab)])
                out = pdf[keep].copy()
                out["predicted"] = pred.astype("int32")
                out["p_true"] = pt
                yield out

        schema = ", ".join([f"{k} {df.schema[k].dataType.simpleString()}" for k in keep] + ["predicted int", "p_true double"])
        return df.select(*set(keep + ["pixels", "label"])).mapInPandas(run, schema)


def prototype_scores(spark: SparkSession, data_dir: str, fit_on_train: bool = True) -> DataFrame:
    d = ingest(spark, data_dir).cache()
    model = Prototype.fit(d.where(F.col("split") == "train") if fit_on_train else d)
    return model.score(d, ["image_id", "split", "label"])


def glyph_prototype_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prototype-network predictions and true-label probabilities of every image (means from train)."""
    s = prototype_scores(spark, data_dir)
    return s.select("image_id", "split", "label", "predicted", "p_true", (F.col("label") == F.col("predicted")).alias("correct"))


def _all_image_scores(spark, data_dir):
    return prototype_scores(spark, data_dir, fit_on_train=False).cache()


def glyph_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 47 x 47 confusion counts and row shares of the prototype classifier (means over all images)."""
    s = _all_image_scores(spark, data_dir)
    conf = metrics.confusion_counts(s, F.col("label"), F.col("predicted"), CLASSES)
    return metrics.with_row_share(conf).select("label", "predicted", "n", "row_share")


def report(scored: DataFrame, by: list[str] | None = None) -> DataFrame:
    """total, correct, accuracy, clipped cross-entropy and two macro F1s per group."""
    by = list(by or [])
    ce = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("label") == F.col("predicted")).alias("correct"),
        F.avg(-F.log(F.least(F.greatest(F.col("p_true"), F.lit(P_CLIP)), F.lit(1 - P_CLIP)))).alias("cross_entropy"))
    conf = metrics.confusion_counts(scored, F.col("label"), F.col("predicted"), CLASSES, by=by)
    s = metrics.summary(conf, N_CLASSES, by).select(*by, "macro_f1_all", "macro_f1_supported")
    if not by:
        row = s.first()
        return ce.select(F.col("total").cast("long"), F.col("correct").cast("long"),
                         (F.col("correct") / F.col("total")).alias("accuracy"), "cross_entropy",
                         F.lit(row["macro_f1_all"]).alias("macro_f1_all"), F.lit(row["macro_f1_supported"]).alias("macro_f1_supported"))
    out = ce.join(s, by, "inner")
    return out.select(*by, F.col("total").cast("long"), F.col("correct").cast("long"),
                      (F.col("correct") / F.col("total")).alias("accuracy"), "cross_entropy", "macro_f1_all", "macro_f1_supported")


def glyph_classifier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, cross-entropy and macro F1 of the prototype classifier over all paired images."""
    return report(_all_image_scores(spark, data_dir))


def glyph_worst_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five labels with the most prototype errors (ties to the smaller label)."""
    s = _all_image_scores(spark, data_dir)
    per = s.groupBy("label").agg(F.count(F.lit(1)).alias("total"),
                                 F.count_if(F.col("label") != F.col("predicted")).alias("errors"))
    top = per.orderBy(F.col("errors").desc(), F.col("label").asc()).limit(5)
    w = Window.orderBy(F.col("errors").desc(), F.col("label").asc())
    return top.select(F.row_number().over(w).cast("int").alias("position"), "label", F.col("errors").cast("long"),
                      F.col("total").cast("long"), (1 - F.col("errors") / F.col("total")).alias("class_accuracy"))


def glyph_top_confusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent wrong (label, predicted) pairs of the prototype classifier."""
    s = _all_image_scores(spark, data_dir)
    cells = s.where(F.col("label") != F.col("predicted")).groupBy("label", "predicted").agg(F.count(F.lit(1)).alias("n"))
    top = cells.orderBy(F.col("n").desc(), "label", "predicted").limit(10)
    w = Window.orderBy(F.col("n").desc(), "label", "predicted")
    return top.select(F.row_number().over(w).cast("int").alias("position"), "label", "predicted", F.col("n").cast("long"))


def glyph_generalization_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train minus validation accuracy, cross-entropy and macro F1 of the prototype classifier."""
    s = prototype_scores(spark, data_dir).where(F.col("split").isin("train", "validation"))
    r = {row["split"]: row for row in report(s, ["split"]).collect()}
    rows = []
    for metric, col in (("accuracy", "accuracy"), ("cross_entropy", "cross_entropy"), ("macro_f1", "macro_f1_all")):
        tr = r["train"][col] if "train" in r else None
        va = r["validation"][col] if "validation" in r else None
        rows.append((metric, tr, va, None if tr is None or va is None else tr - va))
    return spark.createDataFrame(rows, "metric string, train double, validation double, gap double")


# ---------------------------------------------------------------- perceptrons

BASELINE = MLPConfig(rate=0.1)
ADAM = replace(BASELINE, rate=0.01, optimizer="adam", schedule="linear", min_rate_factor=0.1, patience=5)
EXTENDED = replace(ADAM, layers=(784, 256, 128, 64, 47), init="torch", dropout=0.2, weight_decay=1e-4,
                   schedule="linear_floor", restore_best=True)
EXTENDED_ACTIVATIONS = ["relu", "leaky_relu", "silu", "gelu"]
SEARCH = {
    "M0": BASELINE,
    "M1": replace(BASELINE, batch_size=None),
    "M2": replace(BASELINE, optimizer="adam", rate=0.001, schedule="linear", patience=5),
    "M3": replace(BASELINE, layers=(784, 256, 128, 47), optimizer="adam", rate=0.001, schedule="exponential", patience=5),
    "M4": replace(BASELINE, l2=1e-3),
}



def _training_frames(images: DataFrame):
    sub = images.where((F.col("split") == "train") & (F.col("train_rank") < F.floor(F.col("n_train") * F.lit(SUBSAMPLE_FRACTION))))
    return sub.select("image_id", "pixels", "label"), images.where(F.col("split") == "validation").select("image_id", "pixels", "label")


def trained_together(images: DataFrame, configs: dict[str, MLPConfig]) -> dict[str, TrainResult]:
    """The networks of several configurations for split images, from the saved ones or else trained together and saved.

    Networks are saved in the shared scratch folder under a digest of their configuration and of all
    images and labels, so changed data means a new network.
    """
    spark = images.sparkSession
    rows = images.agg(F.count(F.lit(1)), F.sum(F.xxhash64("image_id", "pixels", "label").cast("decimal(38,0)")))
    data, path = tuple(rows.first()), checkpoint_root(spark).rstrip("/") + "/glyph-networks"
    digests = {name: hashlib.sha256(repr((data, cfg)).encode()).hexdigest() for name, cfg in configs.items()}
    found = {name: load_network(spark, path, digests[name], cfg) for name, cfg in configs.items()}
    if missing := {name: cfg for name, cfg in configs.items() if found[name] is None}:
        for name, res in train_networks(*_training_frames(images), missing).items():
            save_network(spark, res, path, digests[name])
            found[name] = res
    return found


def trained(images: DataFrame, cfg: MLPConfig) -> TrainResult:
    """The network of one configuration; see :func:`trained_together`."""
    return trained_together(images, {"": cfg})[""]


HISTORY_SCHEMA = "epoch int, train_loss double, val_loss double, train_accuracy double, val_accuracy double"


def _history(spark, res, extra=None):
    rows = []
    for i, h in enumerate(res.history):
        rec = (h["epoch"], h["train_loss"], h["val_loss"], h["train_accuracy"], h["val_accuracy"])
        rows.append(rec + (extra(i, h) if extra else ()))
    return rows


def glyph_mlp_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """784-128-64-47 ReLU network, 50 epochs of mini-batch descent (batch 128, rate 0.1): loss per epoch."""
    res = trained(stored_splits(spark, data_dir), BASELINE)
    return spark.createDataFrame(_history(spark, res), HISTORY_SCHEMA)


def glyph_mlp_adam(spark: SparkSession, data_dir: str) -> DataFrame:
    """The baseline network with Adam, linear rate decay and early stopping (patience 5)."""
    res = trained(stored_splits(spark, data_dir), ADAM)
    last = len(res.history) - 1
    rows = _history(spark, res, lambda i, h: (bool(res.stopped and i == last),))
    return spark.createDataFrame(rows, HISTORY_SCHEMA + ", stopped boolean")


def glyph_mlp_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deeper networks per activation with dropout and weight decay; the best epoch's weights are kept."""
    rows = []
    configs = {a: replace(EXTENDED, activation=a) for a in EXTENDED_ACTIVATIONS}
    for act, res in trained_together(stored_splits(spark, data_dir), configs).items():
        rows += [(act,) + r for r in _history(spark, res, lambda i, h, res=res: (h["epoch"] == res.best_epoch,))]
    return spark.createDataFrame(rows, "activation string, " + HISTORY_SCHEMA + ", is_best boolean")


def _scored_metrics(scored: DataFrame, by: list[str]) -> DataFrame:
    conf = metrics.confusion_counts(scored, F.col("label"), F.col("predicted"), CLASSES, by=by)
    return metrics.summary(conf, N_CLASSES, by)


def search_ranking(images: DataFrame, networks: dict[str, TrainResult]) -> DataFrame:
    """The networks of all searched configurations, ranked by accuracy on validation images, with their gain over M0."""
    _, val = _training_frames(images)
    rows = []
    scored = None
    for name, cfg in SEARCH.items():
        res = networks[name]
        s = mlp_score(val, res.params, cfg.activation, ["image_id", "label"]).withColumn("config", F.lit(name))
        scored = s if scored is None else scored.unionByName(s)
        rows.append((name, len(res.history), float(res.seconds), res.history[-1]["train_accuracy"]))
    base = images.sparkSession.createDataFrame(rows, "config string, epochs_run int, seconds double, train_accuracy double")
    m = report(stored(scored, "glyph-search"), ["config"]).select(
        "config", F.col("accuracy").alias("val_accuracy"), F.col("cross_entropy").alias("val_loss"),
        F.col("macro_f1_all").alias("val_macro_f1"))
    m0 = F.max(F.when(F.col("config") == "M0", F.col("val_accuracy"))).over(Window.partitionBy())
    return base.join(m, "config").select(
        "config", "epochs_run", "seconds", "train_accuracy", "val_accuracy", "val_loss", "val_macro_f1",
        F.row_number().over(Window.orderBy(F.col("val_accuracy").desc(), "config")).cast("int").alias("rank"),
        F.when(m0 > 0, 100 * (F.col("val_accuracy") - m0) / m0).alias("gain_pct"))


def best_searched(ranking: DataFrame, networks: dict[str, TrainResult]) -> TrainResult:
    """The network that the search ranks first."""
    return networks[ranking.where("rank = 1").first()["config"]]


def glyph_network_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train each configuration on the same rows; rank by validation accuracy and report gain over M0.

    The winner is scored once on the test images; that report is written to the scratch folder.
    """
    images = stored_splits(spark, data_dir)
    networks = trained_together(images, SEARCH)
    ranking = stored(search_ranking(images, networks), "glyph-search-ranking")
    best = best_searched(ranking, networks)
    scored = mlp_score(images.where(F.col("split") == "test"), best.params, best.config.activation, ["image_id", "label"])
    report(scored).write.parquet(scratch_path(spark, "glyph-search-test"))
    return ranking


def noisy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the baseline, Adam and best searched networks for the same noisy test glyphs."""
    images = stored_splits(spark, data_dir)
    networks = trained_together(images, SEARCH | {"adam": ADAM})
    best = best_searched(search_ranking(images, networks), networks)
    rows = stored(noisy(images.where(F.col("split") == "test")), "glyph-noisy")
    scored = None
    for name, res in {"baseline": networks["M0"], "adam": networks["adam"], "search_best": best}.items():
        s = mlp_score(rows, res.params, res.config.activation, ["image_id", "sigma", "label"])
        s = s.withColumn("model", F.lit(name))
        scored = s if scored is None else scored.unionByName(s)
    return stored(scored, "glyph-noisy-scores")


def glyph_noise_robustness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and macro F1 of the baseline, Adam and best searched networks on noisy test glyphs."""
    m = _scored_metrics(noisy_scores(spark, data_dir), ["model", "sigma"]).select(
        "model", "sigma", "accuracy", F.col("macro_f1_all").alias("macro_f1"))
    a0 = F.max(F.when(F.col("sigma") == 0, F.col("accuracy"))).over(Window.partitionBy("model"))
    m = m.withColumn("drop_pct", F.when(a0 > 0, 100 * (a0 - F.col("accuracy")) / a0))
    noisiest = m.where(F.col("sigma") == max(NOISE_LEVELS)).orderBy(F.col("accuracy").desc(), "model").limit(1)
    best = noisiest.select(F.col("model").alias("_best"))
    return m.join(F.broadcast(best), F.col("model") == F.col("_best"), "left").select(
        "model", "sigma", "accuracy", "macro_f1", "drop_pct", F.col("_best").isNotNull().alias("most_robust"))


def glyph_per_class_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which glyph classes break first as noise grows: accuracy per network, noise level and class."""
    c = noisy_scores(spark, data_dir).groupBy("model", "sigma", "label").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == F.col("predicted")).alias("correct"))
    c = c.withColumn("accuracy", F.col("correct") / F.col("n"))
    clean = F.max(F.when(F.col("sigma") == 0, F.col("accuracy"))).over(Window.partitionBy("model", "label"))
    c = c.withColumn("drop", clean - F.col("accuracy"))
    rank = F.row_number().over(Window.partitionBy("model", "sigma").orderBy(F.col("drop").desc(), "label"))
    return c.select("model", "sigma", "label", "n", "correct", "accuracy", "drop", rank.cast("int").alias("drop_rank"))


def glyph_fill_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels for the images that came without one, by the best searched network; null where pixels are damaged."""
    labelled = read_labels(spark, data_dir).select("image_id").distinct().hint("merge")
    rest = read_images(spark, data_dir).join(labelled, "image_id", "left_anti")
    good = F.coalesce(~damaged_pixels(), F.lit(False))
    images = stored_splits(spark, data_dir)
    networks = trained_together(images, SEARCH)
    best = best_searched(search_ranking(images, networks), networks)
    guessed = mlp_score(rest.where(good).select("image_id", scaled_pixels().alias("pixels")), best.params, best.config.activation, ["image_id"])
    nothing = rest.where(~good).select("image_id", F.lit(None).cast("int").alias("predicted"), F.lit(None).cast("double").alias("p"))
    return guessed.unionByName(nothing)


def suspect_labels(images: DataFrame, cfg: MLPConfig = BASELINE, k: int = 5) -> DataFrame:
    """Judge the label of every image by a network that was trained on the other folds only.

    A label is suspect if the network prefers another class, and is as sure of it as networks are on average of images that carry that label.
    """
    rows = stored(assign_folds(images.select("image_id", "label", "pixels"), "image_id", k, seed=SEED, salt="label-folds"), "glyph-folds")
    scored = None
    for fold, res in enumerate(train_folds(rows, cfg, k)):
        s = mlp_score(rows.where(F.col("fold") == fold), res.params, cfg.activation, ["image_id", "fold", "label"])
        scored = s if scored is None else scored.unionByName(s)
    scored = stored(scored, "glyph-fold-scores")
    usual = scored.groupBy(F.col("label").alias("predicted")).agg(F.avg("p_true").alias("usual"))
    suspect = (F.col("predicted") != F.col("label")) & (F.col("p") >= F.col("usual"))
    return scored.join(usual, "predicted", "left").select("image_id", "fold", "label", F.col("p_true").alias("p_label"), "predicted",
                                                          F.col("p").alias("p_predicted"), F.coalesce(suspect, F.lit(False)).alias("suspect"))


def glyph_suspect_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Images whose given label is probably wrong, judged by networks that never saw them."""
    return suspect_labels(ingest(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB, tables as views)

def _order_hash(salt: str, key: str, extra: str | None = None) -> str:
    """DuckDB form of the keyed order hash (seed 42), optionally mixing a column such as the epoch."""
    mid = f"'{SEED}:{salt}:' || CAST({extra} AS VARCHAR) || ':'" if extra else f"'{SEED}:{salt}:'"
    return f"('0x' || substr(md5({mid} || CAST({key} AS VARCHAR)), 1, 13))::BIGINT"


LABEL_COVERAGE_SQL = f"""
WITH ids AS (SELECT DISTINCT image_id FROM glyph_labels),
per AS (SELECT image_id, count(*) AS r, count(DISTINCT label) AS k FROM glyph_labels GROUP BY image_id)
SELECT
  (SELECT count(*) FROM glyph_images) AS images,
  (SELECT count_if(pixels IS NULL OR len(pixels) <> {N_PIXELS}
     OR len(list_filter(pixels, lambda x: x IS NULL OR x < 0 OR x > {PIXEL_MAX})) > 0) FROM glyph_images) AS bad_images,
  (SELECT count(*) FROM glyph_labels) AS label_rows,
  (SELECT coalesce(sum(r - 1), 0) FROM per)::BIGINT AS repeated_label_rows,
  (SELECT count_if(k > 1) FROM per) AS conflicting_images,
  (SELECT count_if(label < 0 OR label > {N_CLASSES - 1}) FROM glyph_labels) AS bad_labels,
  (SELECT count(*) FROM glyph_images WHERE image_id NOT IN (SELECT image_id FROM ids)) AS unlabeled_images,
  (SELECT count(*) FROM ids WHERE image_id NOT IN (SELECT image_id FROM glyph_images)) AS orphan_labels"""

CLASS_DISTRIBUTION_SQL = """
WITH p AS (SELECT i.image_id, l.label FROM glyph_images i JOIN (SELECT DISTINCT image_id, label FROM glyph_labels) l USING (image_id))
SELECT label, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM p GROUP BY label"""

_SPLIT_CTE = f"""
p AS (SELECT i.image_id, l.label FROM glyph_images i JOIN (SELECT DISTINCT image_id, label FROM glyph_labels) l USING (image_id)),
r AS (SELECT *, row_number() OVER (ORDER BY {_order_hash('glyph-split', 'image_id')}, image_id) - 1 AS rk,
  count(*) OVER () AS n FROM p),
c AS (SELECT *, floor(n * 0.2) AS n_test, floor((n - floor(n * 0.2)) * 0.25) AS n_val FROM r),
train AS (SELECT image_id, label, rk - n_test - n_val AS train_rank, n - n_test - n_val AS n_train
          FROM c WHERE rk >= n_test + n_val)"""

TRAIN_SUBSAMPLE_SQL = f"""
WITH {_SPLIT_CTE}
SELECT image_id, label FROM train WHERE train_rank < floor(n_train * {SUBSAMPLE_FRACTION})"""

SHUFFLE_BATCHES_SQL = f"""
WITH {_SPLIT_CTE},
sub AS (SELECT image_id FROM train WHERE train_rank < floor(n_train * {SUBSAMPLE_FRACTION})),
e AS (SELECT range::INT AS epoch FROM range(1, 6)),
x AS (SELECT epoch, image_id FROM e, sub)
SELECT epoch, image_id,
  ((row_number() OVER (PARTITION BY epoch ORDER BY {_order_hash('epoch', 'image_id', 'epoch')}, image_id) - 1) // 128)::INT AS batch
FROM x"""
