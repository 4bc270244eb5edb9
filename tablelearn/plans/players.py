"""Player-class study: three WAR classes from season statistics.

Valid seasons have non-negative possessions and minutes.  Three scaled
feature sets feed linear discriminant analysis, a softmax model and an
exact entropy forest; rule-based stand-in scores exercise the study's
confusion, F1 and curve conventions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.functions.guards import safe_div
from tablelearn.operators import metrics
from tablelearn.operators.curves import row_curve, row_curve_areas, threshold_curve, threshold_curve_areas
from tablelearn.operators.discriminant import LDA, argmax_class
from tablelearn.operators.moments import collect_moments
from tablelearn.operators.profile import correlation_pairs, duplicate_rows, unpivot
from tablelearn.operators.quantiles import exact_percentiles
from tablelearn.operators.ranking import assign_folds, holdout_split
from tablelearn.operators.scaling import Standardizer
from tablelearn.operators.softmax import fit_softmax
from tablelearn.operators.trees import Forest, add_votes, bootstrap_samples, grow_forest, score_forest, split_candidates
from tablelearn.session import scratch_path, stored
from tablelearn.sources.tables import read_table

SEED = 42
CLASSES = [1, 2, 3]
STATS = ["poss", "mp", "raptor_total", "pace_impact"]
# Stand-in rule: class 1 below -1.5 raptor_total, class 3 above 1.5, class 2 between.
RULE_CUTS = (-1.5, 1.5)
SOFTMAX_LAMBDA = 0.01
SOFTMAX_DESCENT = dict(rate=0.1, epochs=2000)
FOREST_TREES = 10
TREE_DEPTH = 5
OVERALL = -(2**31)

#: Trees, depths and features per node that forests are tuned over, and the greatest depth that a single tree is tried at.
TUNED_TREES, TUNED_DEPTHS, TUNED_FEATURES = (10, 20), (3, 5), (2, 4)
DEEPEST_TREE = 10
FOLDS = 5

FEATURE_SETS = {
    "base": ["poss", "mp", "raptor_total", "pace_impact"],
    "no_poss": ["mp", "raptor_total", "pace_impact"],
    "derived": ["raptor_total", "poss_per_min", "raptor_total_impact", "raptor_per_min"],
}


def read_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "player_seasons")


def valid(df: DataFrame) -> DataFrame:
    return df.where((F.col("poss") >= 0) & (F.col("mp") >= 0))


def rule_prediction() -> Column:
    lo, hi = RULE_CUTS
    r = F.col("raptor_total")
    return F.when(r < lo, F.lit(1)).when(r > hi, F.lit(3)).otherwise(F.lit(2))


# ---------------------------------------------------------------- profiling and splits

def player_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated season rows (on the five modelling columns), missing values and invalid minutes per batch."""
    df = read_players(spark, data_dir)
    cols = ["poss", "mp", "raptor_total", "pace_impact", "war_class"]
    any_null = None
    for c in cols:
        any_null = F.col(c).isNull() if any_null is None else any_null | F.col(c).isNull()
    base = df.groupBy("batch").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"), F.count_if(any_null).cast("long").alias("rows_any_null"),
        F.count_if((F.col("poss") < 0) | (F.col("mp") < 0)).cast("long").alias("n_negative"),
        F.count_if(F.col("mp") == 0).cast("long").alias("n_zero_mp"))
    dups = duplicate_rows(df, cols, ["batch"])
    return base.join(dups, "batch", "left").select("batch", "n_rows", F.coalesce("n_duplicates", F.lit(0)).alias("n_duplicates"),
                                                    "rows_any_null", "n_negative", "n_zero_mp")


def player_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid dev seasons split 80/20 into train and validation with exact sizes."""
    dev = valid(read_players(spark, data_dir)).where(F.col("batch") == "dev")
    return holdout_split(dev, "season_row_id", 0.2, seed=SEED, salt="split").select("season_row_id", "split", "war_class")


def player_fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid dev seasons in five contiguous folds of a seeded random order."""
    dev = valid(read_players(spark, data_dir)).where(F.col("batch") == "dev")
    return assign_folds(dev, "season_row_id", 5, seed=SEED, salt="folds").select("season_row_id", "fold")


def player_standardize_self(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dev statistics z-scored on their own mean and deviation; constant columns stay as they are."""
    dev = read_players(spark, data_dir).where(F.col("batch") == "dev")
    sc = Standardizer.fit(dev, STATS, zero_std="keep")
    return dev.select("season_row_id", *[sc.column(c).alias(c) for c in STATS], "war_class")


def player_stat_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per statistic and class (and overall): moments, extremes, exact quartiles, whiskers and outliers."""
    dev = read_players(spark, data_dir).where(F.col("batch") == "dev")
    per = unpivot(dev, ["war_class"], STATS).withColumn("grp", F.col("war_class"))
    allrows = unpivot(dev, [], STATS).withColumn("grp", F.lit(OVERALL))
    long = per.select("column_name", "grp", "v").unionByName(allrows.select("column_name", "grp", "v")).cache()
    keys = ["column_name", "grp"]
    basic = long.groupBy(*keys).agg(F.count("v").alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
                                    F.min("v").alias("min"), F.max("v").alias("max"))
    q = exact_percentiles(long, keys, "v", [0.25, 0.5, 0.75]).select(*keys, F.col("q0").alias("q1"), F.col("q1").alias("median"),
                                                                      F.col("q2").alias("q3"))
    fences = q.select(*keys, (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
                      (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"))
    wh = long.join(F.broadcast(fences), keys, "inner").groupBy(*keys).agg(
        F.min(F.when(F.col("v") >= F.col("_lo"), F.col("v"))).alias("whisker_low"),
        F.max(F.when(F.col("v") <= F.col("_hi"), F.col("v"))).alias("whisker_high"),
        F.count_if((F.col("v") < F.col("_lo")) | (F.col("v") > F.col("_hi"))).cast("long").alias("n_outliers"))
    out = basic.join(q, keys, "left").join(wh, keys, "left")
    return out.select("column_name", F.when(F.col("grp") == OVERALL, F.lit(None)).otherwise(F.col("grp")).cast("int").alias("war_class"),
                      F.col("n").cast("long"), "mean", "std", "min", "max", "q1", "median", "q3", "whisker_low", "whisker_high",
                      F.coalesce("n_outliers", F.lit(0)).alias("n_outliers"))


def player_feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation matrix of the statistics and the class, ranking the statistics by |r| with the class."""
    dev = valid(read_players(spark, data_dir)).where(F.col("batch") == "dev")
    cols = STATS + ["war_class"]
    d = dev.select(*[F.col(c).cast("double").alias(c) for c in cols])
    pairs = correlation_pairs(d, cols, ordered=True).select("x", "y", "r")
    diag = spark.createDataFrame([(c, c, 1.0) for c in cols], "x string, y string, r double")
    allp = pairs.unionByName(diag)
    w = Window.partitionBy("y").orderBy(F.abs("r").desc_nulls_last(), F.col("x"))
    to_class = (F.col("y") == "war_class") & (F.col("x") != "war_class")
    ranked = allp.withColumn("_rk", F.when(to_class, F.row_number().over(w)))
    pos = F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(c), F.lit(i))])
    collinear = (F.element_at(pos, F.col("x")) < F.element_at(pos, F.col("y"))) & F.coalesce(F.abs("r") > 0.8, F.lit(False))
    # Rank among the four statistics only: the diagonal (war_class, war_class) row is excluded above.
    fixed = ranked.withColumn("rank_abs", F.when(to_class, F.row_number().over(
        Window.partitionBy(to_class).orderBy(F.abs("r").desc_nulls_last(), F.col("x")))).cast("int"))
    return fixed.select("x", "y", "r", "rank_abs", collinear.alias("collinear"))


# ---------------------------------------------------------------- feature sets

def feature_columns() -> dict:
    return {
        "poss": F.col("poss").cast("double"), "mp": F.col("mp"), "raptor_total": F.col("raptor_total"),
        "pace_impact": F.col("pace_impact"),
        "poss_per_min": safe_div(F.col("poss"), F.col("mp")),
        "raptor_total_impact": F.col("raptor_total") * F.col("poss").cast("double"),
        "raptor_per_min": safe_div(F.col("raptor_total"), F.col("mp")),
    }


def feature_sets(spark: SparkSession, data_dir: str, sets=None) -> DataFrame:
    """One row per (feature set, valid season): split, the set's scaled features as an array, class."""
    sets = sets or list(FEATURE_SETS)
    df = valid(read_players(spark, data_dir)).where(F.col("batch").isin("dev", "test"))
    base = df.select("season_row_id", F.when(F.col("batch") == "dev", F.lit("train")).otherwise(F.lit("test")).alias("split"),
                     "war_class", *[v.alias(k) for k, v in feature_columns().items()]).cache()
    parts = []
    for name in sets:
        cols = FEATURE_SETS[name]
        d = base.na.drop(subset=cols)
        sc = Standardizer.fit(d.where(F.col("split") == "train"), cols, zero_std="keep")
        parts.append(d.select(F.lit(name).alias("feature_set"), "season_row_id", "split",
                              F.array(*[sc.column(c) for c in cols]).alias("features"), "war_class"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def player_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three scaled feature sets of the valid seasons."""
    return feature_sets(spark, data_dir)


def _set_frame(fs: DataFrame, name: str) -> DataFrame:
    k = len(FEATURE_SETS[name])
    return fs.where(F.col("feature_set") == name).select(
        "season_row_id", "split", "war_class", *[F.col("features")[j].alias(f"x{j}") for j in range(k)])


# ---------------------------------------------------------------- models

def player_lda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear discriminant scores and predicted class of test seasons (base features)."""
    d = _set_frame(feature_sets(spark, data_dir, ["base"]), "base").cache()
    feats = [f"x{j}" for j in range(4)]
    model = LDA.fit(d.where(F.col("split") == "train"), feats, "war_class")
    sc = model.scores(feats)
    test = d.where(F.col("split") == "test")
    named = {c: s for c, s in zip(model.classes, sc)}
    return test.select("season_row_id", *[named.get(c, F.lit(None).cast("double")).alias(f"d_{c}") for c in CLASSES],
                       argmax_class(sc, model.classes).alias("predicted"), "war_class")


def _class_index() -> Column:
    return F.element_at(F.create_map(*[x for i, c in enumerate(CLASSES) for x in (F.lit(c), F.lit(i))]), F.col("war_class"))


def player_softmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-class softmax model (L2 0.01 on the weights) scored on test seasons."""
    d = _set_frame(feature_sets(spark, data_dir, ["base"]), "base").withColumn("_y", _class_index()).cache()
    feats = [f"x{j}" for j in range(4)]
    models = fit_softmax(d.where(F.col("split") == "train"), feats, "_y", 3, [SOFTMAX_LAMBDA], **SOFTMAX_DESCENT)
    probs = models.probabilities(0, 0, feats)
    test = d.where(F.col("split") == "test")
    return test.select("season_row_id", *[p.alias(f"p_{c}") for c, p in zip(CLASSES, probs)],
                       argmax_class(probs, CLASSES).alias("predicted"), "war_class")


FORECAST_FEATURES = ["raptor_total", "mp", "pace_impact", "career_raptor"]
#: Rows with an earlier season of their player that a forecast must have learned from.
LEAST_HISTORY = 30


def player_next_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each player's WAR class in their next season from what was known by the end of this one.

    The model of a season learns from all rows whose next season is over by then.  Moments are added up once per season and
    class, and every season's model follows from their running totals.
    """
    values = ["season_row_id", "raptor_total", "pace_impact", "war_class"]
    counted = valid(read_players(spark, data_dir)).groupBy("player_id", "season").agg(
        F.max(F.struct("mp", (-F.col("season_row_id")).alias("_first"), *values)).alias("_row")).select("player_id", "season", "_row.mp", *[f"_row.{c}" for c in values])
    career = Window.partitionBy("player_id").orderBy("season")
    rows = stored(counted.select(
        "*", F.avg("raptor_total").over(career).alias("career_raptor"), F.lead("season").over(career).alias("next_season"),
        F.lead("war_class").over(career).alias("actual"), F.lag("season").over(career).isNotNull().alias("has_history")), "counted-seasons")
    known = rows.where(F.col("next_season").isNotNull())
    moments = collect_moments(known, FORECAST_FEATURES, by=["next_season", "actual"])
    history = {r.next_season: r.n for r in known.groupBy("next_season").agg(F.count_if("has_history").alias("n")).collect()}
    models, total, learned = [], {}, 0
    for (season,) in sorted(rows.select("season").distinct().collect()):  # no next season comes before the first season
        for (over, label), m in moments.items():
            if over == season:
                total[label] = total[label].merge(m) if label in total else m
        learned += history.get(season, 0)
        if learned >= LEAST_HISTORY:
            models.append((season, LDA.of(total, len(FORECAST_FEATURES)).coefficients()))
    models = spark.createDataFrame(models, "season int, scores array<struct<class: int, const: double, slopes: array<double>>>")
    own = F.array(*[F.col(f).cast("double") for f in FORECAST_FEATURES])
    score = lambda s: F.aggregate(F.zip_with(s["slopes"], own, lambda a, x: a * x), s["const"], lambda t, x: t + x)
    best = F.array_max(F.transform("scores", lambda s: F.struct(score(s).alias("score"), (-s["class"]).alias("class"))))
    return rows.join(models, "season", "left").select("season_row_id", "player_id", "season", "war_class", (-best["class"]).alias("predicted"), "actual")


def player_best_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate split of the base training seasons with its entropy gain; the best is marked."""
    d = _set_frame(feature_sets(spark, data_dir, ["base"]), "base").where(F.col("split") == "train")
    feats = [f"x{j}" for j in range(4)]
    rows = d.select(*feats, F.col("war_class").alias("label"), F.lit(1.0).alias("weight"))
    cand = split_candidates(rows, feats, CLASSES)
    names = F.array(*[F.lit(n) for n in FEATURE_SETS["base"]])
    return cand.select(F.element_at(names, F.col("fi") + 1).alias("feature"), "threshold",
                       F.col("n_left").cast("long"), F.col("n_right").cast("long"), "gain", "is_best")


def grow_together(trains: list[DataFrame]) -> list[Forest]:
    """One forest like that of :func:`player_forest` for each training set; all grow in the same passes.

    Sets may have different numbers of features.  Those that a set lacks are missing in all its rows, so its trees never split on them.
    """
    counts = [sum(c.startswith("x") for c in train.columns) for train in trains]
    feats = [f"x{j}" for j in range(max(counts))]
    samples = None
    for k, (train, count) in enumerate(zip(trains, counts)):
        own = bootstrap_samples(train, "season_row_id", FOREST_TREES, SEED).withColumns({f: F.lit(None).cast("double") for f in feats[count:]}).select(
            *feats, F.col("war_class").alias("label"), F.col("weights").alias("weight"), F.lit(k * FOREST_TREES).alias("tree"))
        samples = own if samples is None else samples.unionByName(own)
    grown = grow_forest(samples, feats, CLASSES, max_depth=TREE_DEPTH, min_samples_split=2)
    return [Forest(feats[:count], CLASSES, {at: n for at, n in grown.nodes.items() if at[0] // FOREST_TREES == k}) for k, count in enumerate(counts)]


def _grow(train: DataFrame, feats, n_trees: int | None):
    if n_trees is None:
        rows = train.select(*feats, F.col("war_class").alias("label"), F.lit(1.0).alias("weight"), F.lit(0).alias("tree"))
    else:
        rows = bootstrap_samples(train, "season_row_id", n_trees, SEED).select(
            *feats, F.col("war_class").alias("label"), F.col("weights").alias("weight"), F.lit(0).alias("tree"))
    return grow_forest(rows, feats, CLASSES, max_depth=TREE_DEPTH, min_samples_split=2)


def write_node_table(spark: SparkSession, forest, path: str) -> DataFrame:
    nodes = spark.createDataFrame(forest.node_rows(), "tree int, node bigint, feature string, threshold double, label int")
    nodes.write.parquet(path)
    return nodes


def player_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact depth-5 entropy tree on base training seasons; predicted class and leaf depth of test seasons."""
    d = _set_frame(feature_sets(spark, data_dir, ["base"]), "base").cache()
    feats = [f"x{j}" for j in range(4)]
    forest = _grow(d.where(F.col("split") == "train"), feats, None)
    named = [FEATURE_SETS["base"][int(f[1:])] for f in feats]
    write_node_table(spark, _renamed(forest, named), scratch_path(spark, "player-tree-nodes"))
    cols = [F.col(f) for f in feats]
    test = d.where(F.col("split") == "test")
    return test.select("season_row_id", forest.predict(0, cols).cast("int").alias("predicted"),
                       forest.leaf_depth(0, cols).cast("int").alias("leaf_depth"), "war_class")


def _renamed(forest, names):
    forest.features = list(names)
    return forest


VOTES = [f"vote_{c}" for c in CLASSES]


def player_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten bootstrap entropy trees; vote shares and majority class of test seasons."""
    d = _set_frame(feature_sets(spark, data_dir, ["base"]), "base").cache()
    feats = [f"x{j}" for j in range(4)]
    forest = _grow(d.where(F.col("split") == "train"), feats, FOREST_TREES)
    test = add_votes(d.where(F.col("split") == "test"), forest, VOTES)
    return test.select("season_row_id", *VOTES, argmax_class([F.col(v) for v in VOTES], CLASSES).alias("predicted"), "war_class")


def player_forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which statistic separates the WAR classes: total entropy gain per feature of the ten-tree forest.

    Each split contributes its gain times the share of its tree's (bootstrap
    weighted) training rows that reach it; ``importance`` is the mean over
    trees and ``share`` its fraction of the total.  Every base feature gets a
    row, zero when no tree splits on it.
    """
    d = _set_frame(feature_sets(spark, data_dir, ["base"]), "base").where(F.col("split") == "train")
    feats = [f"x{j}" for j in range(len(FEATURE_SETS["base"]))]
    forest = _grow(d, feats, FOREST_TREES)
    names = dict(zip(feats, FEATURE_SETS["base"]))
    per_tree = spark.createDataFrame([(t, names[f], v) for t, f, v in forest.importance_rows()],
                                     "tree int, feature string, gain double")
    n_trees = max(len(forest.trees()), 1)
    grid = spark.createDataFrame([(i, f) for i, f in enumerate(FEATURE_SETS["base"])], "position int, feature string")
    tot = per_tree.groupBy("feature").agg((F.sum("gain") / F.lit(n_trees)).alias("importance"),
                                          F.countDistinct("tree").cast("long").alias("n_trees"))
    out = grid.join(tot, "feature", "left").fillna({"importance": 0.0, "n_trees": 0})
    share = F.col("importance") / F.sum("importance").over(Window.partitionBy())
    return out.select("position", "feature", "importance", F.coalesce(share, F.lit(0.0)).alias("share"), "n_trees")


def _sampled(rows: DataFrame, n_trees: int) -> DataFrame:
    """Rows with their weights in all trees' bootstrap samples."""
    return bootstrap_samples(rows, "season_row_id", n_trees, SEED).select(
        F.lit(0).alias("tree"), F.col("weights").alias("weight"), F.col("war_class").alias("label"), *STATS)


def player_forest_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose a forest's size, depth and features per node on validation seasons, and confirm the choice on test seasons.

    All forests share one growth: a smaller forest is the first trees of a larger one, a flatter tree the top of a
    deeper one, and trees that draw other numbers of features stand beside each other on the same samples.
    """
    seasons = valid(read_players(spark, data_dir))
    dev = holdout_split(seasons.where(F.col("batch") == "dev"), "season_row_id", 0.2, seed=SEED, salt="split").cache()
    most = max(TUNED_TREES)
    samples = _sampled(dev.where(F.col("split") == "train"), most)
    beside = F.concat(*["weight"] * len(TUNED_FEATURES))
    drawn = {k * most + t: n for k, n in enumerate(TUNED_FEATURES) for t in range(most)}
    forest = grow_forest(samples.withColumn("weight", beside), STATS, CLASSES, max_depth=max(TUNED_DEPTHS), node_features=drawn, seed=SEED)
    choices = [(n, depth, k) for n in TUNED_TREES for depth in TUNED_DEPTHS for k in range(len(TUNED_FEATURES))]
    settings = [(list(range(k * most, k * most + n)), depth) for n, depth, k in choices]
    counted = score_forest(dev.withColumn("part", (F.col("split") == "validation").cast("int")), forest, "war_class", "part", settings).collect()
    share = {(r.setting, r.part): r.correct / r.n for r in counted}
    rows = [(n, depth, TUNED_FEATURES[k], share.get((i, 0)), share.get((i, 1))) for i, (n, depth, k) in enumerate(choices)]
    best = min(rows, key=lambda r: (-(r[4] or 0.0), *r[:3]))

    final = grow_forest(_sampled(dev, best[0]), STATS, CLASSES, max_depth=best[1], node_features=dict.fromkeys(range(best[0]), best[2]), seed=SEED)
    test = score_forest(seasons.where(F.col("batch") == "test").withColumn("part", F.lit(0)), final, "war_class", "part", [(list(range(best[0])), best[1])]).first()
    dev.unpersist()
    confirmed = test.correct / test.n if test else None
    return spark.createDataFrame([(*r, r is best, confirmed if r is best else None) for r in rows],
                                 "trees int, depth int, node_features int, train_accuracy double, val_accuracy double, is_best boolean, test_accuracy double")


def player_tree_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the depth of the player-class tree by five-fold cross-validation.

    The trees of all folds grow in the same passes, each on the rows of the other folds, and only to the greatest depth: flatter ones are their tops.
    """
    dev = valid(read_players(spark, data_dir)).where(F.col("batch") == "dev")
    rows = assign_folds(dev, "season_row_id", FOLDS, seed=SEED, salt="folds").cache()
    others = F.explode(F.filter(F.array(*map(F.lit, range(FOLDS))), lambda t: t != F.col("fold")))
    forest = grow_forest(rows.select(*STATS, F.col("war_class").alias("label"), F.lit(1.0).alias("weight"), others.alias("tree")), STATS, CLASSES, max_depth=DEEPEST_TREE)
    choices = [(depth, fold) for depth in range(1, DEEPEST_TREE + 1) for fold in range(FOLDS)]
    counts = {(r.setting, r.part): (r.n, r.correct) for r in score_forest(rows, forest, "war_class", "fold", [([fold], depth) for depth, fold in choices]).collect()}
    rows.unpersist()
    out, means = [], {}
    for k, (depth, fold) in enumerate(choices):
        held, own = counts.get((k, fold), (0, 0)), [counts.get((k, part), (0, 0)) for part in range(FOLDS) if part != fold]
        n, correct = (sum(c[i] for c in own) for i in (0, 1))
        out.append((depth, fold, n, held[0], correct / n if n else None, held[1] / held[0] if held[0] else None))
        means.setdefault(depth, []).append(out[-1][5])
    means = {depth: sum(known) / len(known) for depth, shares in means.items() if (known := [s for s in shares if s is not None])}
    best = min(means, key=lambda depth: (-means[depth], depth), default=1)
    return spark.createDataFrame([(*r, r[0] == best) for r in out], "depth int, fold int, n_train long, n_val long, train_accuracy double, val_accuracy double, is_best boolean")


def player_classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """LDA, softmax and forest on each feature set: one-vs-rest metrics and curve areas per class on test."""
    fs = feature_sets(spark, data_dir).cache()
    scored = []
    frames = {name: _set_frame(fs, name).withColumn("_y", _class_index()).cache() for name in FEATURE_SETS}
    forests = grow_together([d.where(F.col("split") == "train") for d in frames.values()])
    for (name, d), forest in zip(frames.items(), forests):
        feats = forest.features
        train = d.where(F.col("split") == "train")
        lda = LDA.fit(train, feats, "war_class")
        lda_pred = argmax_class(lda.scores(feats), lda.classes)
        lda_scores = [(lda_pred == F.lit(c)).cast("double") for c in CLASSES]
        sm = fit_softmax(train, feats, "_y", 3, [SOFTMAX_LAMBDA], **SOFTMAX_DESCENT)
        sm_probs = sm.probabilities(0, 0, feats)
        test = d.where(F.col("split") == "test")
        votes = [F.col(v) for v in VOTES]
        for model, rows, sc, pred in (("lda", test, lda_scores, lda_pred), ("softmax", test, sm_probs, argmax_class(sm_probs, CLASSES)),
                                      ("forest", add_votes(test, forest, VOTES), votes, argmax_class(votes, CLASSES))):
            scored.append(rows.select(F.lit(name).alias("feature_set"), F.lit(model).alias("model"), "season_row_id",
                                      "war_class", pred.alias("predicted"), F.array(*sc).alias("scores")))
    allp = scored[0]
    for s in scored[1:]:
        allp = allp.unionByName(s)
    allp = allp.cache()
    keys = ["feature_set", "model"]
    conf = metrics.confusion_counts(allp, F.col("war_class"), F.col("predicted"), CLASSES, by=keys)
    ovr = metrics.one_vs_rest_rates(conf, keys).withColumnRenamed("c", "war_class")
    acc = metrics.summary(conf, len(CLASSES), keys).select(*keys, "accuracy")
    long = allp.select(*keys, "season_row_id", "war_class",
                       F.posexplode(F.col("scores")).alias("_k", "score")).withColumn(
        "cls", F.element_at(F.array(*[F.lit(c) for c in CLASSES]), F.col("_k") + 1))
    curve = row_curve(long, "score", F.col("war_class") == F.col("cls"), "season_row_id", by=[*keys, "cls"])
    areas = row_curve_areas(curve, [*keys, "cls"], anchored=False).withColumnRenamed("cls", "war_class")
    out = ovr.join(areas, [*keys, "war_class"], "left").join(acc, keys, "left")
    return out.select(*keys, F.col("war_class").cast("int"), F.col("precision_ovr").alias("precision"),
                      F.col("recall_ovr").alias("recall"), F.col("f1_ovr").alias("f1"), "roc_auc", "pr_auc", "accuracy")


# ---------------------------------------------------------------- rule classifier and curves

def _test_rows(spark, data_dir):
    return read_players(spark, data_dir).where(F.col("batch") == "test")


def player_rule_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 3 x 3 confusion matrix of the raptor_total rule on test seasons, with row shares."""
    conf = metrics.confusion_counts(_test_rows(spark, data_dir), F.col("war_class"), rule_prediction(), CLASSES)
    return metrics.with_row_share(conf).select(F.col("label").alias("war_class"), "predicted", "n", "row_share")


def player_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, macro precision and recall and the three macro-F1 conventions of the rule classifier."""
    conf = metrics.confusion_counts(_test_rows(spark, data_dir), F.col("war_class"), rule_prediction(), CLASSES)
    return metrics.summary(conf, len(CLASSES)).select("n", "accuracy", "macro_precision", "macro_recall", "f1_of_macro",
                                                     "macro_f1_all", "macro_f1_supported")


def rule_scores() -> list:
    """Stand-in one-vs-rest scores of classes 1, 2, 3."""
    r = F.col("raptor_total")
    return [-r, -F.abs(r), r]


def _scored_long(spark, data_dir) -> DataFrame:
    t = _test_rows(spark, data_dir)
    arr = F.array(*[F.struct(F.lit(c).alias("cls"), s.alias("score")) for c, s in zip(CLASSES, rule_scores())])
    return t.select("season_row_id", "war_class", F.explode(arr).alias("_s")).select(
        "season_row_id", "war_class", "_s.cls", "_s.score")


def player_threshold_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-vs-rest ROC and PR points per class, one per distinct stand-in score."""
    long = _scored_long(spark, data_dir)
    curve = threshold_curve(long, "score", F.col("war_class") == F.col("cls"), ["cls"])
    return curve.select(F.col("cls").cast("int").alias("war_class"), "threshold", "tp", "fp", "tpr", "fpr", "precision")


def player_curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class: ROC and PR areas per threshold and per row, and one-vs-rest precision, recall and F1."""
    long = _scored_long(spark, data_dir).cache()
    pos = F.col("war_class") == F.col("cls")
    th = threshold_curve_areas(threshold_curve(long, "score", pos, ["cls"]), ["cls"])
    rows = row_curve_areas(row_curve(long, "score", pos, "season_row_id", by=["cls"]), ["cls"], anchored=False).select(
        "cls", F.col("roc_auc").alias("roc_row"), F.col("pr_auc").alias("pr_row"))
    conf = metrics.confusion_counts(_test_rows(spark, data_dir), F.col("war_class"), rule_prediction(), CLASSES)
    ovr = metrics.one_vs_rest_rates(conf).withColumnRenamed("c", "cls")
    out = ovr.join(th, "cls", "left").join(rows, "cls", "left")
    return out.select(F.col("cls").cast("int").alias("war_class"), "roc_threshold", "pr_threshold", "roc_row", "pr_row",
                      "precision_ovr", "recall_ovr", "f1_ovr")


# ---------------------------------------------------------------- reference SQL (DuckDB, tables as views)

def _order_hash(salt: str, key: str) -> str:
    """DuckDB form of the keyed order hash used by the splits (seed 42)."""
    return f"('0x' || substr(md5('{SEED}:{salt}:' || CAST({key} AS VARCHAR)), 1, 13))::BIGINT"


_VALID_DEV = "SELECT * FROM player_seasons WHERE batch = 'dev' AND poss >= 0 AND mp >= 0"

HOLDOUT_SPLIT_SQL = f"""
WITH r AS (SELECT season_row_id, war_class,
  row_number() OVER (ORDER BY {_order_hash('split', 'season_row_id')}, season_row_id) - 1 AS rk,
  count(*) OVER () AS n FROM ({_VALID_DEV}))
SELECT season_row_id, CASE WHEN rk < floor(n * 0.2) THEN 'validation' ELSE 'train' END AS split, war_class FROM r"""

FOLD_ASSIGNMENT_SQL = f"""
WITH r AS (SELECT season_row_id,
  row_number() OVER (ORDER BY {_order_hash('folds', 'season_row_id')}, season_row_id) - 1 AS rk,
  count(*) OVER () AS n FROM ({_VALID_DEV})),
q AS (SELECT *, n // 5 AS q, n % 5 AS rem FROM r)
SELECT season_row_id, (CASE WHEN rk < rem * (q + 1) THEN rk // (q + 1) ELSE rem + (rk - rem * (q + 1)) // q END)::INT AS fold
FROM q"""

DUPLICATE_COUNT_SQL = """
WITH g AS (SELECT batch, count(*) AS c FROM player_seasons GROUP BY batch, poss, mp, raptor_total, pace_impact, war_class),
d AS (SELECT batch, sum(c - 1) AS n_duplicates FROM g GROUP BY batch)
SELECT p.batch, count(*) AS n_rows, any_value(d.n_duplicates)::BIGINT AS n_duplicates,
  count_if(poss IS NULL OR mp IS NULL OR raptor_total IS NULL OR pace_impact IS NULL OR war_class IS NULL) AS rows_any_null,
  count_if(poss < 0 OR mp < 0) AS n_negative, count_if(mp = 0) AS n_zero_mp
FROM player_seasons p JOIN d USING (batch) GROUP BY p.batch"""

STANDARDIZE_SELF_SQL = (
    "WITH dev AS (SELECT * FROM player_seasons WHERE batch = 'dev'), st AS (SELECT "
    + ", ".join(f"avg({c}::DOUBLE) AS m_{c}, stddev_samp({c}::DOUBLE) AS s_{c}" for c in STATS)
    + ") SELECT season_row_id, "
    + ", ".join(f"CASE WHEN coalesce(s_{c}, 0) = 0 THEN {c}::DOUBLE ELSE ({c} - m_{c}) / s_{c} END AS {c}" for c in STATS)
    + ", war_class FROM dev, st"
)
STANDARDIZE_SELF_SQL = STANDARDIZE_SELF_SQL.replace(") SELECT season_row_id", " FROM dev) SELECT season_row_id", 1)

_RULE_SQL = f"CASE WHEN raptor_total < {RULE_CUTS[0]} THEN 1 WHEN raptor_total > {RULE_CUTS[1]} THEN 3 ELSE 2 END"

RULE_CONFUSION_SQL = f"""
WITH t AS (SELECT war_class, {_RULE_SQL} AS predicted FROM player_seasons WHERE batch = 'test'),
grid AS (SELECT a.c AS war_class, b.c AS predicted FROM (VALUES (1), (2), (3)) a(c), (VALUES (1), (2), (3)) b(c)),
cnt AS (SELECT war_class, predicted, count(*) AS n FROM t GROUP BY ALL),
g AS (SELECT grid.war_class, grid.predicted, coalesce(cnt.n, 0) AS n FROM grid LEFT JOIN cnt USING (war_class, predicted))
SELECT war_class, predicted, n,
  CASE WHEN sum(n) OVER (PARTITION BY war_class) = 0 THEN 0 ELSE n / sum(n) OVER (PARTITION BY war_class) END AS row_share
FROM g"""

RULE_METRICS_SQL = f"""
WITH t AS (SELECT war_class AS y, {_RULE_SQL} AS p FROM player_seasons WHERE batch = 'test'),
k AS (SELECT * FROM (VALUES (1), (2), (3)) v(c)),
pc AS (SELECT c, count_if(y = c AND p = c) AS tp, count_if(y = c) AS sup, count_if(p = c) AS pt FROM k, t GROUP BY c),
m AS (SELECT *, CASE WHEN pt = 0 THEN 0 ELSE tp / pt END AS prec, CASE WHEN sup = 0 THEN 0 ELSE tp / sup END AS rec FROM pc),
f AS (SELECT *, CASE WHEN prec + rec = 0 THEN 0 ELSE 2 * prec * rec / (prec + rec) END AS f1 FROM m),
s AS (SELECT sum(sup) AS n, sum(tp) / sum(sup) AS accuracy,
  avg(prec) FILTER (WHERE sup > 0) AS mp, avg(rec) FILTER (WHERE sup > 0) AS mr,
  sum(f1) / 3 AS macro_f1_all, avg(f1) FILTER (WHERE sup > 0) AS macro_f1_supported FROM f)
SELECT n, accuracy, mp AS macro_precision, mr AS macro_recall, 2 * mp * mr / (mp + mr + 1e-10) AS f1_of_macro,
  macro_f1_all, macro_f1_supported FROM s"""

THRESHOLD_CURVES_SQL = """
WITH t AS (SELECT * FROM player_seasons WHERE batch = 'test'),
s AS (SELECT 1 AS cls, -raptor_total AS score, war_class FROM t UNION ALL
      SELECT 2, -abs(raptor_total), war_class FROM t UNION ALL
      SELECT 3, raptor_total, war_class FROM t),
g AS (SELECT cls, score AS threshold, count_if(war_class = cls) AS tp_at, count(*) AS c_at FROM s GROUP BY cls, score),
tot AS (SELECT cls, count_if(war_class = cls) AS pos, count(*) AS total FROM s GROUP BY cls),
c AS (SELECT cls, threshold,
  sum(tp_at) OVER (PARTITION BY cls ORDER BY threshold DESC) AS tp,
  sum(c_at) OVER (PARTITION BY cls ORDER BY threshold DESC) AS cnt FROM g)
SELECT c.cls::INT AS war_class, threshold, tp::BIGINT AS tp, (cnt - tp)::BIGINT AS fp,
  CASE WHEN pos = 0 THEN 0 ELSE tp / pos END AS tpr,
  CASE WHEN total - pos = 0 THEN 0 ELSE (cnt - tp) / (total - pos) END AS fpr, tp / cnt AS precision
FROM c JOIN tot USING (cls)"""

STAT_SUMMARY_SQL = (
    "WITH dev AS (SELECT * FROM player_seasons WHERE batch = 'dev'), long AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, war_class, {c}::DOUBLE AS v FROM dev" for c in STATS)
    + "), both_ AS (SELECT column_name, war_class, v FROM long UNION ALL SELECT column_name, NULL, v FROM long), "
    "q AS (SELECT column_name, war_class, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, max(v) AS max, "
    "quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3 "
    "FROM both_ GROUP BY column_name, war_class), "
    "w AS (SELECT q.column_name, q.war_class, "
    "min(b.v) FILTER (WHERE b.v >= q1 - 1.5 * (q3 - q1)) AS whisker_low, "
    "max(b.v) FILTER (WHERE b.v <= q3 + 1.5 * (q3 - q1)) AS whisker_high, "
    "count_if(b.v < q1 - 1.5 * (q3 - q1) OR b.v > q3 + 1.5 * (q3 - q1)) AS n_outliers "
    "FROM q JOIN both_ b ON b.column_name = q.column_name AND b.war_class IS NOT DISTINCT FROM q.war_class "
    "GROUP BY q.column_name, q.war_class) "
    "SELECT q.column_name, q.war_class, n, mean, std, min, max, q1, median, q3, whisker_low, whisker_high, n_outliers "
    "FROM q JOIN w ON q.column_name = w.column_name AND q.war_class IS NOT DISTINCT FROM w.war_class"
)
