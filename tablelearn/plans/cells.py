"""Cell-diagnosis study: dirty measurements, imputation, rebalancing and a penalised logistic model.

Three files share one table (``batch``): a balanced dev file, an imbalanced
dev file and an imbalanced test file.  Preparation is fitted on the dev file
and reused unchanged on test: outlier fences, category codes, per-column
imputation rules and z-scores (:class:`CellPreparer`).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.operators import metrics, rebalance
from tablelearn.operators.curves import row_curve, row_curve_areas
from tablelearn.operators.linear import linear_grid
from tablelearn.operators.masked import GapSums, PairwiseMoments, complete_moments, regression
from tablelearn.operators.profile import class_shares, correlation_pairs, gaussian_kde, missing_profile, unpivot
from tablelearn.operators.quantiles import exact_percentiles
from tablelearn.operators.ranking import holdout_split
from tablelearn.operators.softmax import SoftmaxModels, fit_softmax
from tablelearn.session import scratch_path, stored
from tablelearn.sources.tables import CELL_MEASUREMENTS, CELL_SAMPLES, read_table, table_path

SEED = 42
TRAIN_BATCH = "imbalanced_dev"
TEST_BATCH = "imbalanced_test"
MEASURES = CELL_MEASUREMENTS
CODES = ["CellType", "GeneticMutation"]
FEATURES = MEASURES + CODES

# Category codes of the study, spelled as in the data.
CELL_TYPE_CODES = {"Epthlial": 0.0, "Mesnchymal": 1.0, "???": 2.0}
MUTATION_CODES = {"Absnt": 0.0, "Presnt": 1.0}
CODE_MAPS = {"CellType": CELL_TYPE_CODES, "GeneticMutation": MUTATION_CODES}

# Columns filled with the train median; other measurements use a one-predictor regression.
MEDIAN_FILLED = ["NucleusDensity", "MitosisRate"]
IQR_FACTOR = 1.5

# The stand-in score of the diagnosis curves and its decision threshold.
SCORE_COLUMN = "NucleusDensity"
SCORE_THRESHOLD = 1.6

# Penalty grid of the softmax model: evenly spaced values.
SOFTMAX_LAMBDAS = dict(lo=1e-4, hi=10.0, k=100)
SOFTMAX_DESCENT = dict(rate=0.01, epochs=10000)
WEIGHTED_LAMBDA = 0.01


def read_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cell_samples")


def encode(c: str) -> Column:
    """Dictionary code of a category column; any other value (or NULL) becomes NULL."""
    mapping = CODE_MAPS[c]
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, F.col(c))


def with_codes(df: DataFrame) -> DataFrame:
    return df.withColumns({c: encode(c) for c in CODES})


def diagnosis() -> Column:
    return F.col("Diagnosis").cast("int")


# ---------------------------------------------------------------- profiling

def cell_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column, rows and rows with any missing value, per file."""
    df = read_cells(spark, data_dir)
    cols = [f.name for f in CELL_SAMPLES.fields if f.name not in ("sample_id", "batch")]
    return missing_profile(df, cols, "batch")


def cell_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnosis counts and shares per file."""
    return class_shares(read_cells(spark, data_dir), ["batch"], diagnosis(), "diagnosis")


def cell_split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnosis shares inside the seeded 80/20 train / validation split of the imbalanced dev file."""
    dev = read_cells(spark, data_dir).where(F.col("batch") == TRAIN_BATCH)
    split = holdout_split(dev.select("sample_id", "Diagnosis"), "sample_id", 0.2, seed=SEED, salt="split")
    counts = split.groupBy("split", diagnosis().alias("diagnosis")).agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("split")
    return counts.select("split", "diagnosis", F.sum("count").over(w).cast("long").alias("n_split"),
                         F.col("count").cast("long"), (F.col("count") / F.sum("count").over(w)).alias("share"))


def cell_binary_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and headline metrics of the threshold rule on NucleusDensity, per file."""
    df = read_cells(spark, data_dir)
    score = F.col(SCORE_COLUMN)
    y = diagnosis()
    p = (score >= SCORE_THRESHOLD).cast("int")
    agg = df.groupBy("batch").agg(
        F.count_if(score.isNotNull() & (y == 1) & (p == 1)).alias("tp"),
        F.count_if(score.isNotNull() & (y == 0) & (p == 0)).alias("tn"),
        F.count_if(score.isNotNull() & (y == 0) & (p == 1)).alias("fp"),
        F.count_if(score.isNotNull() & (y == 1) & (p == 0)).alias("fn"),
        F.count_if(score.isNull()).alias("excluded"))
    out = metrics.with_binary_rates(agg)
    return out.select("batch", "tp", "tn", "fp", "fn", F.col("excluded").cast("long"), "accuracy", "precision", "recall", "f1")


def cell_anchored_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anchored per-row ROC and PR points of the NucleusDensity score on the test file, with their areas."""
    df = read_cells(spark, data_dir).where((F.col("batch") == TEST_BATCH) & F.col(SCORE_COLUMN).isNotNull())
    return anchored_curves(df.select("sample_id", F.col(SCORE_COLUMN).alias("score"), diagnosis().alias("label")),
                           "score", "label", "sample_id")


def anchored_curves(df: DataFrame, score: str, label: str, key: str) -> DataFrame:
    """Point 0 is the anchor (fpr 0, tpr 0, precision 1); point i uses the first i rows by score desc, key asc."""
    curve = row_curve(df, score, F.col(label), key).cache()
    areas = row_curve_areas(curve, anchored=True)
    pts = curve.select("point", F.col(key).alias("sample_id"), "tpr", "fpr", "precision")
    anchor = df.sparkSession.createDataFrame([(0, None, 0.0, 0.0, 1.0)],
                                             "point bigint, sample_id bigint, tpr double, fpr double, precision double")
    allp = anchor.unionByName(pts)
    a = areas.first()
    return allp.withColumns({"roc_auc": F.lit(a["roc_auc"]), "pr_auc": F.lit(a["pr_auc"])})


def cell_correlation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of each pair among measurements, codes and the label on the imbalanced dev file."""
    dev = with_codes(read_cells(spark, data_dir).where(F.col("batch") == TRAIN_BATCH))
    pairs = correlation_pairs(dev, FEATURES + ["Diagnosis"])
    return pairs.select("x", "y", "n", "r", F.bround("r", 2).alias("r2"),
                        F.coalesce(F.abs("r") > 0.8, F.lit(False)).alias("high"))


def cell_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of each measurement per diagnosis on a 200-point grid."""
    dev = read_cells(spark, data_dir).where(F.col("batch") == TRAIN_BATCH)
    long = unpivot(dev.withColumn("diagnosis", diagnosis()), ["diagnosis"], MEASURES)
    return gaussian_kde(long, ["column_name", "diagnosis"], "v", 200).select(
        "column_name", "diagnosis", "point", "x", "density", "bandwidth")


def cell_median_fill_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate medians (rank error at most n / accuracy) and exact modes for filling gaps, with gap counts.

    The fills are applied to the dev and test files and both are written out.
    """
    df = read_cells(spark, data_dir)
    dev = df.where(F.col("batch") == TRAIN_BATCH)
    exprs = []
    for c in MEASURES:
        exprs += [F.count(c).alias(f"n_{c}"), F.percentile_approx(c, 0.5, accuracy).alias(f"f_{c}")]
    for c in CODES:
        exprs += [F.count(c).alias(f"n_{c}"), F.mode(c, True).alias(f"f_{c}")]
    fit = dev.agg(*exprs).first()
    gaps = df.where(F.col("batch").isin(TRAIN_BATCH, TEST_BATCH)).groupBy("batch").agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in FEATURES]).collect()
    gap = {r["batch"]: r for r in gaps}
    rows = []
    for c in FEATURES:
        f = fit[f"f_{c}"]
        text = None if f is None else (f if isinstance(f, str) else repr(float(f)))
        rows.append((c, int(fit[f"n_{c}"]), text,
                     int(gap[TRAIN_BATCH][c]) if TRAIN_BATCH in gap else 0,
                     int(gap[TEST_BATCH][c]) if TEST_BATCH in gap else 0))
    fills = {c: fit[f"f_{c}"] for c in FEATURES if fit[f"f_{c}"] is not None}
    filled = df.where(F.col("batch").isin(TRAIN_BATCH, TEST_BATCH)).fillna(fills)
    filled.write.partitionBy("batch").parquet(scratch_path(spark, "cell-median-fill"))
    return spark.createDataFrame(rows, "column_name string, n bigint, fill string, n_filled_dev bigint, n_filled_test bigint")


# ---------------------------------------------------------------- outlier fences

def fit_fences(train: DataFrame) -> dict:
    """Exact interpolated q1 and q3 of each measurement on ``train`` and the 1.5 IQR fences."""
    long = unpivot(train, [], MEASURES)
    q = exact_percentiles(long, ["column_name"], "v", [0.25, 0.75]).collect()
    out = {}
    for r in q:
        q1, q3 = r["q0"], r["q1"]
        if q1 is None or q3 is None:
            continue
        iqr = q3 - q1
        out[r["column_name"]] = (q1, q3, q1 - IQR_FACTOR * iqr, q3 + IQR_FACTOR * iqr)
    return out


def outside(c: str, fences: dict) -> Column:
    if c not in fences:
        return F.lit(False)
    _, _, lo, hi = fences[c]
    return F.coalesce((F.col(c) < F.lit(lo)) | (F.col(c) > F.lit(hi)), F.lit(False))


def mask_outliers(df: DataFrame, fences: dict) -> DataFrame:
    """Values strictly outside their fences become NULL; rows stay."""
    return df.withColumns({c: F.when(outside(c, fences), F.lit(None).cast("double")).otherwise(F.col(c)) for c in MEASURES})


def cell_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fences fitted on the imbalanced dev file and the values they mask in dev and test.

    The masked dev table is written for the imputation job.
    """
    df = read_cells(spark, data_dir)
    dev = df.where(F.col("batch") == TRAIN_BATCH)
    fences = fit_fences(dev)
    mask_outliers(dev, fences).write.parquet(scratch_path(spark, "cell-masked-dev"))
    counts = df.where(F.col("batch").isin(TRAIN_BATCH, TEST_BATCH)).groupBy("batch").agg(
        *[F.count_if(outside(c, fences)).alias(c) for c in MEASURES]).collect()
    by_batch = {r["batch"]: r for r in counts}
    rows = []
    for c in MEASURES:
        if c not in fences:
            continue
        q1, q3, lo, hi = fences[c]
        rows.append((c, q1, q3, lo, hi,
                     int(by_batch[TRAIN_BATCH][c]) if TRAIN_BATCH in by_batch else 0,
                     int(by_batch[TEST_BATCH][c]) if TEST_BATCH in by_batch else 0))
    return spark.createDataFrame(rows, "column_name string, q1 double, q3 double, lower double, upper double, "
                                       "masked_dev bigint, masked_test bigint")


# ---------------------------------------------------------------- preparation

OUTPUT_COLUMNS = ["sample_id", "split", *FEATURES, "diagnosis"]


def fit_medians(rows: DataFrame, columns: list[str]) -> dict[str, float]:
    """Exact medians of the columns that have values."""
    found = exact_percentiles(unpivot(rows, [], columns), ["column_name"], "v", [0.5]).collect()
    return {r["column_name"]: float(r["q0"]) for r in found if r["q0"] is not None}


class CellPreparer:
    """Fitted preparation: fences, codes, per-column fills and regressions, and z-scores.

    Fit on train rows once; :meth:`transform` applies the same state to any rows.
    """

    def __init__(self, fences, fills, scaler):
        self.fences = fences
        self.fills = fills
        self.scaler = scaler

    @classmethod
    def fit(cls, train: DataFrame) -> "CellPreparer":
        fences = fit_fences(train)
        masked = with_codes(mask_outliers(train, fences)).select(*FEATURES).cache()
        pairs, sums = PairwiseMoments.of(masked, FEATURES), GapSums(masked, FEATURES)
        modes = masked.agg(*[F.mode(c, True).alias(c) for c in CODES]).first()
        medians = fit_medians(masked, MEDIAN_FILLED)
        # Fill rules in column order; a regression uses its predictor's current train mean.
        current = {c: F.col(c) for c in FEATURES}
        fills = {}
        for c in FEATURES:
            if c in CODES:
                fills[c] = ("constant", float(modes[c] or 0.0))
            elif c in MEDIAN_FILLED:
                if c in medians:
                    fills[c] = ("constant", medians[c])
            elif partner := pairs.partners(c, 1):
                i, j = FEATURES.index(c), FEATURES.index(partner[0])
                slope = float(pairs.cross[i, j] / pairs.square[j, i])
                fills[c] = ("regression", partner[0], sums.mean(partner[0]), float(pairs.mean[i, j] - slope * pairs.mean[j, i]), slope)
            if c in fills:
                current[c] = _fill_expr(c, fills[c], current)
                if fills[c][0] == "constant":
                    sums.fill(c, fills[c][1], {}, {})
                else:
                    _, other, mean, intercept, slope = fills[c]
                    sums.fill(c, intercept, {other: slope}, {other: mean})
        prepared_train = masked.select(*[current[c].alias(c) for c in FEATURES]).na.drop()
        sexprs = []
        for c in MEASURES:
            sexprs += [F.avg(c).alias(f"m_{c}"), F.stddev_samp(c).alias(f"s_{c}")]
        srow = prepared_train.agg(*sexprs).first()
        scaler = {}
        for c in MEASURES:
            s = srow[f"s_{c}"]
            scaler[c] = (srow[f"m_{c}"] or 0.0, 1.0 if (s is None or s == 0 or s != s) else s)
        masked.unpersist()
        return cls(fences, fills, scaler)

    def fill_and_scale(self, df: DataFrame, keep: list) -> DataFrame:
        """Kept columns and prepared features of every row; a gap that no rule can fill stays NULL."""
        d = with_codes(mask_outliers(df, self.fences))
        current = {c: F.col(c) for c in FEATURES}
        for c in FEATURES:
            if c in self.fills:
                current[c] = _fill_expr(c, self.fills[c], current)
        scaled = {c: (current[c] - F.lit(self.scaler[c][0])) / F.lit(self.scaler[c][1]) for c in MEASURES}
        return d.select(*keep, *[scaled.get(c, current[c]).alias(c) for c in FEATURES])

    def transform(self, df: DataFrame, split: Column) -> DataFrame:
        """Prepared samples without gaps, tagged by split."""
        d = self.fill_and_scale(df, ["sample_id", split.alias("split"), diagnosis().alias("diagnosis")])
        return d.na.drop(subset=FEATURES).select(*OUTPUT_COLUMNS)


def _fill_expr(c: str, rule, current: dict) -> Column:
    if rule[0] == "constant":
        return F.coalesce(current[c], F.lit(rule[1]))
    _, p, mean_p, b0, b1 = rule
    pred = current[p] if mean_p is None else F.coalesce(current[p], F.lit(mean_p))
    return F.coalesce(current[c], F.lit(b0) + F.lit(b1) * pred)


def prepared_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_cells(spark, data_dir)
    train = df.where(F.col("batch") == TRAIN_BATCH)
    prep = CellPreparer.fit(train)
    both = df.where(F.col("batch").isin(TRAIN_BATCH, TEST_BATCH))
    split = F.when(F.col("batch") == TRAIN_BATCH, F.lit("train")).otherwise(F.lit("test"))
    return prep.transform(both, split)


def cell_prepared_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked, encoded, imputed and scaled samples of the imbalanced dev (train) and test files."""
    return prepared_imputed(spark, data_dir)


IMPUTATION_RULES = ["median", "one", "two"]


def cell_imputation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the median and regressions on one or two predictors recover test measurements that are known.

    Each known value is estimated as if it were missing, from the fitted rule and the other columns of its row.
    """
    df = read_cells(spark, data_dir)
    dev = df.where(F.col("batch") == TRAIN_BATCH)
    fences = fit_fences(dev)
    train, test = (with_codes(mask_outliers(d, fences)).select(*FEATURES) for d in (dev, df.where(F.col("batch") == TEST_BATCH)))
    train = train.cache()
    pairs, medians = PairwiseMoments.of(train, FEATURES), fit_medians(train, MEASURES)
    means = {c: float(pairs.mean[k, k]) for k, c in enumerate(FEATURES)}
    chosen = [(c, rule, partners) for c in MEASURES for rule, k in (("one", 1), ("two", 2)) if len(partners := pairs.partners(c, k)) == k]
    fits = complete_moments(train, [[c, *partners] for c, _, partners in chosen]) if chosen else []
    estimates = {(c, "median"): F.lit(m) for c, m in medians.items()}
    for (c, rule, partners), moments in zip(chosen, fits):
        if fit := regression(moments):
            estimates[c, rule] = sum((slope * F.coalesce(p, F.lit(means[p])) for p, slope in zip(partners, fit[1])), F.lit(fit[0]))
    train.unpersist()
    errors = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule"), (estimates.get((c, rule), F.lit(None)) - F.col(c)).alias("error"), F.col(c).isNotNull().alias("known"))
                       for c in MEASURES for rule in IMPUTATION_RULES])
    sums = test.select(F.explode(errors).alias("e")).select("e.*").groupBy("column_name", "rule").agg(
        F.count_if("known").alias("n"), F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"), F.avg(F.abs("error")).alias("mae")).collect()
    found = {(r.column_name, r.rule): r[2:] for r in sums}
    out = []
    for c in MEASURES:
        rows = [(c, rule, *found.get((c, rule), (0, None, None))) for rule in IMPUTATION_RULES]
        best = min((r for r in rows if r[3] is not None), key=lambda r: r[3], default=None)
        out += [(*r, r is best) for r in rows]
    return spark.createDataFrame(out, "column_name string, rule string, n long, rmse double, mae double, is_best boolean")


def cell_complete_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded complete rows of the imbalanced files, measurements z-scored on the remaining train rows."""
    df = read_cells(spark, data_dir).where(F.col("batch").isin(TRAIN_BATCH, TEST_BATCH))
    d = with_codes(df).select("sample_id", F.when(F.col("batch") == TRAIN_BATCH, F.lit("train")).otherwise(F.lit("test")).alias("split"),
                              *FEATURES, diagnosis().alias("diagnosis")).na.drop(subset=FEATURES)
    exprs = []
    for c in MEASURES:
        exprs += [F.avg(c).alias(f"m_{c}"), F.stddev_samp(c).alias(f"s_{c}")]
    st = d.where(F.col("split") == "train").agg(*exprs).first()

    def z(c):
        s = st[f"s_{c}"]
        s = 1.0 if (s is None or s == 0 or s != s) else s
        return ((F.col(c) - F.lit(st[f"m_{c}"] or 0.0)) / F.lit(s)).alias(c)

    return d.select("sample_id", "split", *[z(c) for c in MEASURES], *CODES, "diagnosis")


# ---------------------------------------------------------------- rebalancing

def _train_rows(spark, data_dir):
    return prepared_imputed(spark, data_dir).where(F.col("split") == "train").cache()


def cell_undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train samples balanced by cutting the majority diagnosis to the minority's size."""
    tr = _train_rows(spark, data_dir)
    return rebalance.undersample(tr.select("sample_id", "diagnosis"), "sample_id", "diagnosis", SEED)


def cell_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority train rows plus n_max minority draws with replacement."""
    tr = _train_rows(spark, data_dir)
    return rebalance.oversample(tr.select("sample_id", "diagnosis"), "sample_id", "diagnosis", SEED).select(
        "draw", "sample_id", "diagnosis")


def cell_interpolate_minority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic minority rows on segments between random pairs of minority train rows."""
    tr = _train_rows(spark, data_dir)
    return rebalance.interpolate_minority(tr, "sample_id", "diagnosis", FEATURES, SEED)


def cell_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sample weights giving the minority diagnosis the majority-to-minority prior ratio."""
    tr = _train_rows(spark, data_dir)
    return rebalance.prior_weights(tr.select("sample_id", "diagnosis"), "diagnosis")


STRATEGIES = ["none", "undersample", "oversample", "interpolate", "weights"]


def rebalanced_sets(train: DataFrame) -> DataFrame:
    """Every strategy's training rows in one table: strategy, ids, features, diagnosis, weight."""
    base = train.select("sample_id", *FEATURES, "diagnosis")
    none = base.withColumns({"strategy": F.lit("none"), "synthetic_id": F.lit(None).cast("long"), "weight": F.lit(1.0)})
    under_ids = rebalance.undersample(base.select("sample_id", "diagnosis"), "sample_id", "diagnosis", SEED)
    under = base.join(under_ids.select("sample_id"), "sample_id", "inner").withColumns(
        {"strategy": F.lit("undersample"), "synthetic_id": F.lit(None).cast("long"), "weight": F.lit(1.0)})
    over = rebalance.oversample(base, "sample_id", "diagnosis", SEED).drop("draw").withColumns(
        {"strategy": F.lit("oversample"), "synthetic_id": F.lit(None).cast("long"), "weight": F.lit(1.0)})
    synth = rebalance.interpolate_minority(base, "sample_id", "diagnosis", FEATURES, SEED).select(
        F.lit(None).cast("long").alias("sample_id"), "synthetic_id", *FEATURES, "diagnosis")
    interp = base.withColumn("synthetic_id", F.lit(None).cast("long")).unionByName(synth).withColumns(
        {"strategy": F.lit("interpolate"), "weight": F.lit(1.0)})
    weights = rebalance.prior_weights(base, "diagnosis").withColumns(
        {"strategy": F.lit("weights"), "synthetic_id": F.lit(None).cast("long")})
    cols = ["strategy", "sample_id", "synthetic_id", *FEATURES, "diagnosis", "weight"]
    out = none.select(*cols)
    for part in (under, over, interp, weights):
        out = out.unionByName(part.select(*cols))
    return out


def cell_rebalanced_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training rows of every rebalancing strategy stacked and tagged by strategy."""
    tr = _train_rows(spark, data_dir)
    return rebalanced_sets(tr).select("strategy", "sample_id", "synthetic_id", "diagnosis", "weight")


# ---------------------------------------------------------------- softmax diagnosis model

def _tuning_table(valid: DataFrame, models: SoftmaxModels) -> DataFrame:
    """Validation macro precision, recall and F1-of-macro for every group ``g`` and penalty ``m`` of the models.

    One pass scores each row by all models; only counts per (model, label, prediction) are shuffled.
    """
    groups, penalties = models.W.shape[:2]
    margins = (models.W[..., 1] - models.W[..., 0]).reshape(groups * penalties, -1).T

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, ones = np.zeros((2, 1), np.int64), np.zeros((2, margins.shape[1]), np.int64)
        for batch in batches:
            label, *columns = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            positive = np.stack(columns, axis=1) @ margins[:-1] + margins[-1] >= 0
            for k in (0, 1):
                rows[k] += np.count_nonzero(label == k)
                ones[k] += positive[label == k].sum(axis=0)
        if rows.any():
            n = np.stack([rows - ones, ones], axis=1).reshape(2, 2, groups, penalties)
            where = np.indices(n.shape, np.int32).reshape(4, -1)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*where, n.ravel())], names=["label", "predicted", "g", "m", "n"])

    counts = valid.select("diagnosis", *[F.col(c).cast("double") for c in FEATURES]).mapInArrow(count, "label int, predicted int, g int, m int, n long")
    s = metrics.summary(stored(counts.groupBy("g", "m", "label", "predicted").agg(F.sum("n").alias("n")), "cell-tuning-counts"), 2, by=["g", "m"])
    lam = F.element_at(F.array(*[F.lit(float(x)) for x in models.lambdas]), F.col("m") + 1)
    return s.select("g", "m", lam.alias("lambda"), F.col("macro_precision").alias("precision"),
                    F.col("macro_recall").alias("recall"), F.col("f1_of_macro").alias("f1"))


def _mark_best(t: DataFrame, by: list[str] | None = None) -> DataFrame:
    by = list(by or [])
    w = Window.partitionBy(*by).orderBy(F.col("f1").desc(), F.col("lambda").asc()) if by else Window.orderBy(
        F.col("f1").desc(), F.col("lambda").asc())
    return t.withColumn("is_best", F.row_number().over(w) == 1)


def cell_softmax_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation F1 of the two-class softmax model for 100 L2 penalties; the first best is marked."""
    prepared = prepared_imputed(spark, data_dir).cache()
    train = prepared.where(F.col("split") == "train")
    valid = prepared.where(F.col("split") == "test")
    lambdas = linear_grid(SOFTMAX_LAMBDAS["lo"], SOFTMAX_LAMBDAS["hi"], SOFTMAX_LAMBDAS["k"])
    models = fit_softmax(train, FEATURES, "diagnosis", 2, lambdas, **SOFTMAX_DESCENT)
    return _mark_best(_tuning_table(valid, models)).select("lambda", "precision", "recall", "f1", "is_best")


def fit_weighted_model(prepared: DataFrame) -> SoftmaxModels:
    """The softmax diagnosis model with minority reweighting (lambda 0.01), fitted on prepared train rows."""
    train = rebalance.prior_weights(prepared.where(F.col("split") == "train"), "diagnosis")
    return fit_softmax(train, FEATURES, "diagnosis", 2, [WEIGHTED_LAMBDA], weight="weight", **SOFTMAX_DESCENT)


def cell_weighted_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Softmax diagnosis model with minority reweighting (lambda 0.01), scored on test samples."""
    prepared = stored(prepared_imputed(spark, data_dir), "cell-prepared")
    _, p1 = fit_weighted_model(prepared).probabilities(0, 0, FEATURES)
    test = prepared.where(F.col("split") == "test")
    return test.select("sample_id", p1.alias("p1"), (p1 >= 0.5).cast("int").alias("predicted"), "diagnosis")


DIAGNOSIS_MODEL_SCHEMA = (
    "fences map<string, array<double>>, fills map<string, struct<predictor: string, numbers: array<double>>>, "
    "scaler map<string, array<double>>, weights array<array<double>>")


def save_diagnosis_model(spark: SparkSession, prep: CellPreparer, models: SoftmaxModels, path: str) -> None:
    """Write a fitted preparation and its (first) model, to score samples in later jobs."""
    fills = {c: (None, [rule[1]]) if rule[0] == "constant" else (rule[1], list(rule[2:])) for c, rule in prep.fills.items()}
    row = ({c: list(map(float, v)) for c, v in prep.fences.items()}, fills,
           {c: list(map(float, v)) for c, v in prep.scaler.items()}, models.W[0, 0].tolist())
    spark.createDataFrame([row], DIAGNOSIS_MODEL_SCHEMA).coalesce(1).write.parquet(path)


def load_diagnosis_model(spark: SparkSession, path: str) -> tuple[CellPreparer, SoftmaxModels]:
    """The preparation and model that :func:`save_diagnosis_model` wrote."""
    row = spark.read.schema(DIAGNOSIS_MODEL_SCHEMA).parquet(path).first()
    fills = {c: ("constant", f["numbers"][0]) if f["predictor"] is None else ("regression", f["predictor"], *f["numbers"])
             for c, f in row["fills"].items()}
    return CellPreparer(row["fences"], fills, row["scaler"]), SoftmaxModels(np.array(row["weights"])[None, None], [WEIGHTED_LAMBDA], 0)


def score_samples(samples: DataFrame, prep: CellPreparer, models: SoftmaxModels) -> DataFrame:
    """Probability and prediction of diagnosis 1 per sample; NULL where a gap can't be filled."""
    d = prep.fill_and_scale(samples, ["sample_id", "batch", "lab"])
    whole = F.lit(True)
    for c in FEATURES:
        whole = whole & F.col(c).isNotNull()
    d = d.select("sample_id", "batch", "lab", F.when(whole, models.probabilities(0, 0, FEATURES)[1]).alias("p1"))
    return d.withColumn("predicted", (F.col("p1") >= 0.5).cast("int"))


def cell_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnose every sample outside the training file as it arrives, with the saved reweighted model."""
    from tablelearn.streaming.diagnose import read_scores, start_diagnosing

    train = read_cells(spark, data_dir).where(F.col("batch") == TRAIN_BATCH)
    prep = CellPreparer.fit(train)
    base = scratch_path(spark, "cell-scores")
    save_diagnosis_model(spark, prep, fit_weighted_model(prep.transform(train, F.lit("train"))), base + "/model")
    start_diagnosing(spark, table_path(data_dir, "cell_samples"), base + "/model", base + "/scores",
                     base + "/checkpoint").awaitTermination()
    return read_scores(spark, base + "/scores")


def diagnosis_measures(scored: DataFrame, by: list[str]) -> DataFrame:
    """Counts, macro measures and curve areas per group of samples with ``p1`` and ``diagnosis``.

    An area is NULL if the group lacks one of the diagnoses.
    """
    d = scored.withColumn("_pred", (F.col("p1") >= 0.5).cast("int"))
    counts = metrics.binary_counts(d, F.col("diagnosis"), F.col("_pred"), by=by).select(*by, "tp", "tn", "fp", "fn")
    conf = metrics.confusion_counts(d, F.col("diagnosis"), F.col("_pred"), [0, 1], by=by)
    macro = metrics.summary(conf, 2, by).select(*by, F.col("n").alias("n_test"), "accuracy", F.col("macro_precision").alias("precision"),
                                                F.col("macro_recall").alias("recall"), F.col("f1_of_macro").alias("f1"))
    areas = row_curve_areas(row_curve(d, "p1", F.col("diagnosis"), "sample_id", by=by), by=by)
    both = (F.col("tp") + F.col("fn") > 0) & (F.col("tn") + F.col("fp") > 0)
    return macro.join(counts, by).join(areas, by).withColumns({c: F.when(both, F.col(c)) for c in ("roc_auc", "pr_auc")})


MEASURE_COLUMNS = ["accuracy", "precision", "recall", "f1", "roc_auc", "pr_auc"]


def cell_imputed_vs_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether filling gaps beats dropping incomplete rows: the same unpenalised model on both preparations.

    Scope 'own' measures all test samples that a preparation keeps, 'shared' those that both keep.
    """
    tables = {"complete": stored(cell_complete_case(spark, data_dir), "cell-complete"),
              "imputed": stored(prepared_imputed(spark, data_dir), "cell-imputed")}
    tests = {name: t.where(F.col("split") == "test") for name, t in tables.items()}
    shared = tests["complete"].select("sample_id").join(tests["imputed"].select("sample_id"), "sample_id")
    sizes, scored = [], []
    for name, table in tables.items():
        train = table.where(F.col("split") == "train")
        _, p1 = fit_softmax(train, FEATURES, "diagnosis", 2, [0.0], **SOFTMAX_DESCENT).probabilities(0, 0, FEATURES)
        sizes += [(name, scope, train.count()) for scope in ("own", "shared")]
        own = tests[name].select(F.lit(name).alias("preparation"), "sample_id", "diagnosis", p1.alias("p1"))
        scored += [own.withColumn("scope", F.lit("own")), own.join(shared, "sample_id", "left_semi").withColumn("scope", F.lit("shared"))]
    keys = ["preparation", "scope"]
    measures = diagnosis_measures(stored(reduce(DataFrame.unionByName, scored), "cell-comparison"), keys)
    counts = ["tp", "tn", "fp", "fn"]
    return spark.createDataFrame(sizes, "preparation string, scope string, n_train bigint").join(measures, keys, "left").fillna(
        0, ["n_test", *counts]).select(*keys, "n_train", "n_test", *MEASURE_COLUMNS, *counts)


def cell_lab_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the diagnosis model carries over to a laboratory it wasn't trained on.

    Each lab's test samples are scored by a model of all labs' training samples and by one of the other labs'.
    """
    cells = read_cells(spark, data_dir)
    dev, test = cells.where(F.col("batch") == TRAIN_BATCH), cells.where(F.col("batch") == TEST_BATCH)
    labs = sorted(r[0] for r in test.where(F.col("lab").isNotNull()).select("lab").distinct().collect())
    if not labs:
        return spark.createDataFrame([], LAB_SCHEMA)
    sets = [(dev, test)] + [(dev.where(~F.col("lab").eqNullSafe(lab)), test.where(F.col("lab") == lab)) for lab in labs]
    prepared = []
    for g, (train_rows, test_rows) in enumerate(sets):
        if train_rows.isEmpty():
            continue
        prep = CellPreparer.fit(train_rows)
        for split, rows in (("train", train_rows), ("test", test_rows)):
            keep = ["sample_id", "lab", diagnosis().alias("diagnosis"), F.lit(split).alias("split"), F.lit(g).alias("g")]
            prepared.append(prep.fill_and_scale(rows, keep).na.drop(subset=FEATURES))
    if not prepared:
        return spark.createDataFrame([(lab, s, 0, 0, *[None] * 6) for lab in labs for s in ("others", "all")], LAB_SCHEMA)
    rows = stored(reduce(DataFrame.unionByName, prepared), "cell-labs")
    train = rows.where(F.col("split") == "train")
    sizes = {r["g"]: r["count"] for r in train.groupBy("g").count().collect()}
    models = fit_softmax(train, FEATURES, "diagnosis", 2, [0.0], group="g", n_groups=len(sets), **SOFTMAX_DESCENT)
    scored = [rows.where((F.col("split") == "test") & (F.col("g") == g)).select(
        "lab", F.lit("others" if g else "all").alias("trained_on"), "sample_id", "diagnosis",
        models.probabilities(g, 0, FEATURES)[1].alias("p1")) for g in range(len(sets))]
    keys = ["lab", "trained_on"]
    n_train = [(lab, s, sizes.get(g, 0)) for i, lab in enumerate(labs, 1) for s, g in (("others", i), ("all", 0))]
    measures = diagnosis_measures(stored(reduce(DataFrame.unionByName, scored), "cell-lab-scores"), keys)
    out = spark.createDataFrame(n_train, "lab string, trained_on string, n_train bigint").join(measures, keys, "left")
    return out.fillna(0, ["n_test"]).select(*keys, "n_train", "n_test", *[
        F.when(F.col("n_train") > 0, F.col(c)).alias(c) for c in MEASURE_COLUMNS])


LAB_SCHEMA = ("lab string, trained_on string, n_train bigint, n_test bigint, accuracy double, precision double, recall double, "
              "f1 double, roc_auc double, pr_auc double")


def cell_rebalancing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation metrics of the tuned softmax model under each rebalancing strategy.

    The imbalanced dev file is split 80/20; preparation is fitted on the 80%.
    All strategies and penalties are fitted together on the stacked training sets.
    """
    dev = read_cells(spark, data_dir).where(F.col("batch") == TRAIN_BATCH)
    split = holdout_split(dev, "sample_id", 0.2, seed=SEED, salt="rebalance")
    prep = CellPreparer.fit(split.where(F.col("split") == "train"))
    prepared = prep.transform(split, F.col("split")).cache()
    train = prepared.where(F.col("split") == "train")
    valid = prepared.where(F.col("split") == "validation").cache()
    sets = rebalanced_sets(train)
    idx = F.element_at(F.create_map(*[x for i, s in enumerate(STRATEGIES) for x in (F.lit(s), F.lit(i))]), F.col("strategy"))
    sets = sets.withColumn("g", idx).cache()
    lambdas = linear_grid(SOFTMAX_LAMBDAS["lo"], SOFTMAX_LAMBDAS["hi"], SOFTMAX_LAMBDAS["k"])
    models = fit_softmax(sets, FEATURES, "diagnosis", 2, lambdas, weight="weight", group="g", n_groups=len(STRATEGIES),
                         **SOFTMAX_DESCENT)
    best = {r["g"]: r["m"] for r in _mark_best(_tuning_table(valid, models), ["g"]).where("is_best").collect()}
    scored = None
    for g, s in enumerate(STRATEGIES):
        _, p1 = models.probabilities(g, best[g], FEATURES)
        part = valid.select(F.lit(s).alias("strategy"), "sample_id", "diagnosis", p1.alias("p1"))
        scored = part if scored is None else scored.unionByName(part)
    scored = scored.withColumn("pred", (F.col("p1") >= 0.5).cast("int")).cache()
    counts = metrics.binary_counts(scored, F.col("diagnosis"), F.col("pred"), by=["strategy"])
    areas = row_curve_areas(row_curve(scored, "p1", F.col("diagnosis"), "sample_id", by=["strategy"]), by=["strategy"])
    return counts.join(areas, "strategy", "left").select(
        "strategy", "accuracy", "precision", "recall", "f1", "roc_auc", "pr_auc", "tp", "tn", "fp", "fn")


# ---------------------------------------------------------------- reference SQL (DuckDB, tables as views)

_CELL_PROFILE_COLS = [f.name for f in CELL_SAMPLES.fields if f.name not in ("sample_id", "batch")]

CELL_MISSING_PROFILE_SQL = (
    "WITH per_batch AS (SELECT batch, count(*) AS n_rows, count_if("
    + " OR ".join(f'"{c}" IS NULL' for c in _CELL_PROFILE_COLS) + ") AS rows_any_null, "
    + ", ".join(f'count_if("{c}" IS NULL) AS "n_{c}"' for c in _CELL_PROFILE_COLS)
    + " FROM cell_samples GROUP BY batch) "
    + " UNION ALL ".join(f"""SELECT batch, '{c}' AS column_name, n_rows, "n_{c}" AS n_null, rows_any_null FROM per_batch"""
                         for c in _CELL_PROFILE_COLS)
)

CELL_CLASS_DISTRIBUTION_SQL = """
SELECT batch, Diagnosis::INT AS diagnosis, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY batch) AS share
FROM cell_samples GROUP BY batch, Diagnosis::INT"""

CELL_BINARY_COUNTS_SQL = f"""
WITH c AS (
  SELECT batch,
    count_if({SCORE_COLUMN} IS NOT NULL AND Diagnosis = 1 AND {SCORE_COLUMN} >= {SCORE_THRESHOLD}) AS tp,
    count_if({SCORE_COLUMN} IS NOT NULL AND Diagnosis = 0 AND {SCORE_COLUMN} < {SCORE_THRESHOLD}) AS tn,
    count_if({SCORE_COLUMN} IS NOT NULL AND Diagnosis = 0 AND {SCORE_COLUMN} >= {SCORE_THRESHOLD}) AS fp,
    count_if({SCORE_COLUMN} IS NOT NULL AND Diagnosis = 1 AND {SCORE_COLUMN} < {SCORE_THRESHOLD}) AS fn,
    count_if({SCORE_COLUMN} IS NULL) AS excluded
  FROM cell_samples GROUP BY batch),
r AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
             CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall FROM c)
SELECT batch, tp, tn, fp, fn, excluded,
       CASE WHEN tp + tn + fp + fn = 0 THEN 0 ELSE (tp + tn) / (tp + tn + fp + fn) END AS accuracy, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM r"""

CELL_OUTLIER_FENCES_SQL = (
    "WITH q AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3 "
        f"FROM cell_samples WHERE batch = '{TRAIN_BATCH}'" for c in MEASURES)
    + "), f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q), m AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count_if(batch = '{TRAIN_BATCH}' AND ({c} < lower OR {c} > upper)) AS masked_dev, "
        f"count_if(batch = '{TEST_BATCH}' AND ({c} < lower OR {c} > upper)) AS masked_test "
        f"FROM cell_samples, f WHERE f.column_name = '{c}'" for c in MEASURES)
    + ") SELECT f.column_name, q1, q3, lower, upper, masked_dev, masked_test FROM f JOIN m USING (column_name)"
)

_CODE_SQL = {
    "CellType": "CASE CellType WHEN 'Epthlial' THEN 0.0 WHEN 'Mesnchymal' THEN 1.0 WHEN '???' THEN 2.0 END",
    "GeneticMutation": "CASE GeneticMutation WHEN 'Absnt' THEN 0.0 WHEN 'Presnt' THEN 1.0 END",
}

CELL_COMPLETE_CASE_SQL = (
    "WITH enc AS (SELECT sample_id, CASE WHEN batch = '" + TRAIN_BATCH + "' THEN 'train' ELSE 'test' END AS split, "
    + ", ".join(MEASURES) + ", " + ", ".join(f"{v} AS {k}" for k, v in _CODE_SQL.items())
    + f", Diagnosis::INT AS diagnosis FROM cell_samples WHERE batch IN ('{TRAIN_BATCH}', '{TEST_BATCH}')), "
    + "kept AS (SELECT * FROM enc WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in FEATURES) + "), "
    + "st AS (SELECT " + ", ".join(
        f"avg({c}) AS m_{c}, CASE WHEN coalesce(stddev_samp({c}), 0) = 0 THEN 1 ELSE stddev_samp({c}) END AS s_{c}"
        for c in MEASURES) + " FROM kept WHERE split = 'train') "
    + "SELECT sample_id, split, " + ", ".join(f"({c} - m_{c}) / s_{c} AS {c}" for c in MEASURES)
    + ", CellType, GeneticMutation, diagnosis FROM kept, st"
)

_CORR_COLS = FEATURES + ["Diagnosis"]
_CORR_EXPR = {c: _CODE_SQL.get(c, c) for c in _CORR_COLS}

CELL_CORRELATION_PAIRS_SQL = (
    f"WITH d AS (SELECT " + ", ".join(f"({e})::DOUBLE AS {c}" for c, e in _CORR_EXPR.items())
    + f" FROM cell_samples WHERE batch = '{TRAIN_BATCH}'), p AS ("
    + " UNION ALL ".join(
        f"SELECT '{a}' AS x, '{b}' AS y, regr_count({b}, {a}) AS n, CASE WHEN regr_count({b}, {a}) >= 2 AND "
        f"regr_sxx({b}, {a}) * regr_syy({b}, {a}) > 0 THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END AS r FROM d"
        for i, a in enumerate(_CORR_COLS) for b in _CORR_COLS[i + 1:])
    + ") SELECT x, y, n, r, round_even(r, 2) AS r2, coalesce(abs(r) > 0.8, false) AS high FROM p"
)
