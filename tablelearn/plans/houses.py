"""House-price study: listing feed, cleaning, features and linear models.

The feed holds re-sent and re-scraped listings, so every job starts from
the current row per listing (:func:`latest_listings`).  Preparation turns a
listing into fourteen numeric features; the models are least squares,
ridge and lasso fitted from one moments aggregate.
"""

from __future__ import annotations

from datetime import datetime, timezone

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from tablelearn.functions.guards import finite, is_finite, safe_div, safe_log1p, safe_sqrt
from tablelearn.operators import linear
from tablelearn.operators.curves import prefix_sums
from tablelearn.operators.discriminant import LDA
from tablelearn.operators.profile import equal_width_histogram, missing_profile, pearson
from tablelearn.operators.nearest import nearest_in_box
from tablelearn.operators.moments import Moments, collect_moments, column_means, moments_frame, moments_from_row
from tablelearn.operators.ranking import add_rank, assign_folds, holdout_split, sample_rows
from tablelearn.operators.scaling import Standardizer, align_columns
from tablelearn.session import scratch_path, ship_package, stored
from tablelearn.sources.tables import HOUSES, read_table, read_csv, write_csv

SEED = 42
SQFT_TO_M2 = 0.092903
SQFT_UNIT = "sqft"

# The fourteen model features, in model order.
FEATURES = [
    "metros_cubiertos", "area_m2", "pisos", "ambientes", "edad", "pileta", "cubiertos_ratio",
    "cubiertos_x_pisos", "log_area", "sqrt_area", "area_x_ambientes", "ambientes_x_pisos",
    "tipo_depto", "tipo_ph",
]

# Inputs of the polynomial expansion, in expansion order.
POLY_INPUTS = ["metros_cubiertos", "area_m2", "pisos", "ambientes", "edad", "pileta", "tipo_depto", "tipo_ph"]
POLY_MAX_COLS = 50

# The two city boxes of the study: name, centre latitude, centre longitude; half-width 0.05 degrees.
CITY_BOXES = [("capital", -34.738635, -58.262268), ("new_york", 40.797309, -73.996614)]
BOX_HALF_WIDTH = 0.05
#: Comparable listings that an estimate rests on.
N_COMPARABLES = 5

FEED_COLUMNS = [f.name for f in HOUSES.fields]


# ---------------------------------------------------------------- feed

def latest_listings(feed: DataFrame) -> DataFrame:
    """One current row per listing: latest ``scraped_at``, then greatest ``precio`` (NULL last).

    A single aggregate keeps the maximum of a struct ordered by
    (scraped_at, precio, other columns); exact repeats collapse, the map side
    pre-aggregates before the shuffle, and the result does not depend on row
    order or on copies of input rows.
    """
    rest = [c for c in FEED_COLUMNS if c not in ("listing_id", "scraped_at", "precio")]
    best = F.max(F.struct(F.col("scraped_at"), F.col("precio"), *[F.col(c) for c in rest])).alias("_best")
    return feed.groupBy("listing_id").agg(best).select("listing_id", *[F.col(f"_best.{c}").alias(c) for c in FEED_COLUMNS[1:]])


def merge_delivery(current: DataFrame, delivery: DataFrame) -> DataFrame:
    """Merge a later feed delivery into the current listings: the newest ``scraped_at`` wins."""
    return latest_listings(current.select(*FEED_COLUMNS).unionByName(delivery.select(*FEED_COLUMNS)))


def write_current_listings(current: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write the current listings as Parquet files sorted by ``listing_id``, in as many parts as they come in or as ``partitions`` says."""
    d = current.repartition(partitions, "listing_id") if partitions else current
    d.sortWithinPartitions("listing_id").write.mode("errorifexists").parquet(path)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "houses")


def house_feed_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current row of every listing in the feed, from the written table that later deliveries merge into."""
    path = scratch_path(spark, "house-listings")
    write_current_listings(latest_listings(read_feed(spark, data_dir)), path)
    return spark.read.schema(HOUSES).parquet(path)


def current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current row of every listing in the feed."""
    return latest_listings(read_feed(spark, data_dir))


def house_feed_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feed through the stream, file by file, fold its changes into single versions on the way, and read the last one."""
    from tablelearn.streaming.feed import compact_listings, read_compacted_listings, start_current_listings

    base = scratch_path(spark, "house-feed-compaction")
    table = base + "/table"
    start_current_listings(spark, table_path_of(data_dir, "houses"), table, base + "/checkpoint", max_files_per_trigger=1, compact_every=4, growth=4).awaitTermination()
    compact_listings(spark, table)
    return read_compacted_listings(spark, table)


def house_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feed through the streaming upsert and return the current listings it maintains."""
    from tablelearn.streaming.feed import read_current_listings, start_current_listings

    base = scratch_path(spark, "house-feed-stream")
    q = start_current_listings(spark, table_path_of(data_dir, "houses"), base + "/table", base + "/checkpoint")
    q.awaitTermination()
    return read_current_listings(spark, base + "/table")


def table_path_of(data_dir: str, name: str) -> str:
    from tablelearn.sources.tables import table_path

    return table_path(data_dir, name)


def house_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which price each listing had from when to when, and how it changed.

    Scrapes that follow each other with the same price are one period; a price of 0 states none.
    """
    scrapes = read_feed(spark, data_dir).groupBy("listing_id", "scraped_at").agg(F.nullif(F.max("precio"), F.lit(0.0)).alias("precio"))
    in_order = Window.partitionBy("listing_id").orderBy("scraped_at")
    first = F.row_number().over(in_order) == 1
    periods = scrapes.withColumn("_new", first | ~F.col("precio").eqNullSafe(F.lag("precio").over(in_order))).where("_new")
    change = 100 * (F.col("precio") - F.lag("precio").over(in_order)) / F.lag("precio").over(in_order)
    return periods.select("listing_id", F.row_number().over(in_order).alias("version"), F.col("scraped_at").alias("valid_from"),
                          F.lead("scraped_at").over(in_order).alias("valid_to"), "precio", change.alias("change_pct"))


# ---------------------------------------------------------------- preparation

def area_m2(area: Column, unit: Column) -> Column:
    """Area in square metres: converted only where the unit is exactly 'sqft'."""
    return F.when(unit.eqNullSafe(F.lit(SQFT_UNIT)), area * F.lit(SQFT_TO_M2)).otherwise(area)


# Columns of the model that tell the type of a listing, and the text each one stands for.
TYPE_COLUMNS = {"tipo_depto": "depto", "tipo_ph": "ph"}


def has_price() -> Column:
    return F.col("precio").isNotNull() & (F.col("precio") != 0)


class HousePrep:
    """Fitted preparation: the mean ``edad`` that fills gaps, and the type texts that get a 0/1 column."""

    def __init__(self, mean_edad: float | None, types: dict | None = None):
        self.mean_edad = mean_edad
        self.types = dict(TYPE_COLUMNS if types is None else types)

    @classmethod
    def fit(cls, latest: DataFrame, fit_batch: str = "dev") -> "HousePrep":
        """Mean ``edad`` of one batch's priced listings, with the study's two type columns."""
        return cls(latest.where(has_price() & (F.col("batch") == fit_batch)).agg(F.avg("edad")).first()[0])

    @classmethod
    def fit_types(cls, known: DataFrame) -> "HousePrep":
        """Mean ``edad`` of all priced rows and a column for each type text found, but the first by code point."""
        texts = sorted(r[0] for r in known.where(F.col("tipo").isNotNull()).select("tipo").distinct().collect())
        return cls(known.where(has_price()).agg(F.avg("edad")).first()[0], {f"tipo_{i}": t for i, t in enumerate(texts[1:], 1)})

    @property
    def features(self) -> list[str]:
        return [f for f in FEATURES if f not in TYPE_COLUMNS] + list(self.types)

    def derive(self, latest: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """All features of every row, priced or not, after the columns to ``keep``; values that can't be derived are NULL."""
        base = {
            "metros_cubiertos": F.col("metros_cubiertos"),
            "area_m2": area_m2(F.col("area"), F.col("unidades")),
            "pisos": F.coalesce(F.col("pisos"), F.lit(1.0)),
            "ambientes": F.col("ambientes").cast("double"),
            "edad": F.coalesce(F.col("edad"), F.lit(self.mean_edad).cast("double")),
            "pileta": F.col("pileta").cast("int").cast("double"),
            **{c: F.coalesce((F.col("tipo") == text).cast("double"), F.lit(0.0)) for c, text in self.types.items()},
        }
        d = latest.select("listing_id", "batch", "precio", *keep, *[v.alias(k) for k, v in base.items()])
        derived = {
            "cubiertos_ratio": safe_div(F.col("metros_cubiertos"), F.col("area_m2")),
            "cubiertos_x_pisos": F.col("metros_cubiertos") * F.col("pisos"),
            "log_area": safe_log1p(F.col("area_m2")),
            "sqrt_area": safe_sqrt(F.col("area_m2")),
            "area_x_ambientes": F.col("area_m2") * F.col("ambientes"),
            "ambientes_x_pisos": F.col("ambientes") * F.col("pisos"),
        }
        return d.withColumns({k: finite(v) for k, v in derived.items()}).select("listing_id", "batch", "precio", *keep, *self.features)

    def transform(self, latest: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """Features of the priced rows that have them all."""
        return self.derive(latest.where(has_price()), keep).where(all_finite(self.features))


def all_finite(columns) -> Column:
    """True if every column holds a number other than an infinity."""
    ok = F.lit(True)
    for c in columns:
        ok = ok & is_finite(F.col(c))
    return F.coalesce(ok, F.lit(False))


def prepared_features(spark: SparkSession, data_dir: str):
    # Fitting reads the current listings once and every model pass reads them again: dedupe the feed once.
    latest = current_listings(spark, data_dir).cache()
    prep = HousePrep.fit(latest)
    return prep.transform(latest), prep


def house_prepared_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fourteen price features of every current listing with a usable price."""
    return prepared_features(spark, data_dir)[0]


# ---------------------------------------------------------------- least squares

class PriceModel:
    """Least squares of ``precio`` on z-scored features, with the scaling kept for new listings."""

    def __init__(self, features, means, sds, intercept, slopes):
        self.features = tuple(features)
        self.means = np.asarray(means, dtype=float)
        self.sds = np.asarray(sds, dtype=float)
        self.intercept = float(intercept)
        self.slopes = np.asarray(slopes, dtype=float)

    @classmethod
    def fit(cls, train: DataFrame, features=FEATURES, label: str = "precio") -> "PriceModel":
        p = len(features)
        m = collect_moments(train, list(features) + [label])[()]
        mu, sd = linear.zscore_parts(m, p)
        b, w = linear.ols_scaled(m, p, sd)
        return cls(features, mu, sd, b, w)

    def scaled(self, f: str) -> Column:
        i = self.features.index(f)
        return (F.col(f).cast("double") - F.lit(float(self.means[i]))) / F.lit(float(self.sds[i]))

    def predict(self) -> Column:
        expr = F.lit(self.intercept)
        for f, w in zip(self.features, self.slopes):
            expr = expr + F.lit(float(w)) * self.scaled(f)
        return expr

    def coefficient_rows(self):
        return [(0, "intercept", self.intercept)] + [(i + 1, f, float(w)) for i, (f, w) in enumerate(zip(self.features, self.slopes))]


PRICE_MODEL_SCHEMA = ("mean_edad double, types map<string, string>, intercept double, "
                      "terms array<struct<feature: string, mean: double, deviation: double, coefficient: double>>")


def save_price_model(spark: SparkSession, prep: HousePrep, model: PriceModel, path: str) -> None:
    """Write a fitted preparation and price model, to score listings in later jobs."""
    terms = [(f, float(m), float(s), float(w)) for f, m, s, w in zip(model.features, model.means, model.sds, model.slopes)]
    spark.createDataFrame([(prep.mean_edad, prep.types, model.intercept, terms)], PRICE_MODEL_SCHEMA).coalesce(1).write.parquet(path)


def load_price_model(spark: SparkSession, path: str) -> tuple[HousePrep, PriceModel]:
    """The preparation and model that :func:`save_price_model` wrote."""
    row = spark.read.schema(PRICE_MODEL_SCHEMA).parquet(path).first()
    return HousePrep(row["mean_edad"], row["types"]), PriceModel(*zip(*[t[:3] for t in row["terms"]]), row["intercept"],
                                                                 [t["coefficient"] for t in row["terms"]])


def estimate_prices(listings: DataFrame, prep: HousePrep, model: PriceModel) -> DataFrame:
    """Listings with the price that a model predicts, NULL where a feature is missing."""
    d = align_columns(prep.derive(listings), model.features, keep=("listing_id", "batch"))
    return d.select("listing_id", "batch", F.when(all_finite(model.features), model.predict()).alias("predicted"))


COEF_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType()), T.StructField("term", T.StringType()),
    T.StructField("coefficient", T.DoubleType()),
])


def _dev_test(prepared: DataFrame):
    return prepared.where(F.col("batch") == "dev"), prepared.where(F.col("batch") == "test")


def fit_price_model(spark: SparkSession, data_dir: str):
    prepared, _ = prepared_features(spark, data_dir)
    prepared = prepared.cache()
    dev, _test = _dev_test(prepared)
    return prepared, PriceModel.fit(dev)


def house_price_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train (dev) and test errors of the fourteen-feature least-squares price model.

    The coefficient table and the model with its scaling statistics are written to the scratch folder.
    """
    prepared, prep = prepared_features(spark, data_dir)
    prepared = stored(prepared, "house-features")
    model = PriceModel.fit(_dev_test(prepared)[0])
    save_price_model(spark, prep, model, scratch_path(spark, "house-price-model"))
    spark.createDataFrame(model.coefficient_rows(), COEF_SCHEMA).write.parquet(scratch_path(spark, "house-price-coefficients"))
    d = prepared.withColumn("split", F.when(F.col("batch") == "dev", F.lit("train")).otherwise(F.lit("test")))
    d = d.where(F.col("batch").isin("dev", "test"))
    errs = linear.regression_errors(d, "precio", {"ols": model.predict()}, by=["split"])
    return errs.select("split", "n", "mse", "rmse", "mae")


def house_price_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and slopes (on z-scored features) of the final price model."""
    _, model = fit_price_model(spark, data_dir)
    return spark.createDataFrame(model.coefficient_rows(), COEF_SCHEMA)


def house_price_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted price and residual for every prepared test listing."""
    prepared, model = fit_price_model(spark, data_dir)
    test = prepared.where(F.col("batch") == "test")
    pred = model.predict()
    return test.select("listing_id", "precio", pred.alias("predicted"), (pred - F.col("precio")).alias("residual"))


def house_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price of every test listing by its nearest comparable dev listings, beside the price model that ignores location.

    Comparables have the same type and number of rooms and lie in the box around the listing; the estimate takes the
    median of their prices per square metre.  Listings without comparables have an empty list and no estimate.
    """
    latest = stored(current_listings(spark, data_dir), "current-listings")
    prepared = HousePrep.fit(latest).transform(latest, keep=("tipo", "lat", "lon"))
    model = PriceModel.fit(_dev_test(prepared)[0])
    located = prepared.where("tipo IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL").withColumn("model_price", model.predict())
    listings = located.select("listing_id", "batch", "precio", "area_m2", "ambientes", "model_price", "tipo", "lat", "lon")
    # once they are written, Spark knows how many they are, and no later step dedupes the feed again
    listings = stored(listings, "located-listings")
    dev, test = _dev_test(listings)
    near = nearest_in_box(test, dev, "listing_id", "lat", "lon", ["tipo", "ambientes"], N_COMPARABLES, BOX_HALF_WIDTH)
    rates = dev.select(F.col("listing_id").alias("near"), (F.col("precio") / F.col("area_m2")).alias("rate"))
    found = near.join(rates, "near").groupBy("listing_id").agg(F.array_sort(F.collect_list(F.struct("place", "near"))).alias("near"), F.median("rate").alias("rate"))
    return test.join(found, "listing_id", "left").select(
        "listing_id", "precio", F.coalesce(F.col("near.near"), F.array().cast("array<bigint>")).alias("comparables"),
        (F.col("rate") * F.col("area_m2")).alias("estimate"), "model_price")


def located_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared listings with their ``agency_id`` and ``region``: the nearer city centre, NULL without coordinates."""
    places = current_listings(spark, data_dir).select("listing_id", "agency_id", *[
        (F.pow(F.col("lat") - lat, F.lit(2.0)) + F.pow(F.col("lon") - lon, F.lit(2.0))).alias(f"_to_{name}") for name, lat, lon in CITY_BOXES])
    (first, *_), (second, *_) = CITY_BOXES
    nearer = F.when(F.col(f"_to_{first}") <= F.col(f"_to_{second}"), first).when(F.col(f"_to_{second}").isNotNull(), second)
    return prepared_features(spark, data_dir)[0].join(places, "listing_id").withColumn("region", nearer).drop(f"_to_{first}", f"_to_{second}")


def house_agency_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """By how much each agency asks more or less than others for the same home in the same city.

    Logarithms of prices have one set of slopes for all listings and an intercept for each agency.  Subtracting the
    agency's means from its listings removes the intercepts, so that the slopes need one moments aggregate, however many agencies there are.
    """
    rows = located_features(spark, data_dir).where((F.col("batch") == "dev") & (F.col("precio") > 0) & F.col("region").isNotNull())
    columns = [*FEATURES, "in_new_york"]
    rows = stored(rows.select("agency_id", *FEATURES, (F.col("region") == "new_york").cast("double").alias("in_new_york"), F.ln("precio").alias("y")), "agency-listings")
    mean, sd = linear.zscore_parts(collect_moments(rows, columns)[()], len(columns))
    agencies = stored(rows.groupBy("agency_id").agg(F.count("*").alias("n"), *[F.avg(c).alias(f"mean_{c}") for c in [*columns, "y"]]), "agencies")
    apart = rows.join(agencies, "agency_id").select(*[(F.col(c) - F.col(f"mean_{c}")).alias(c) for c in [*columns, "y"]])
    _, slopes = linear.ols_scaled(collect_moments(apart, [*columns, "y"])[()], len(columns), sd)
    intercept = F.col("mean_y")
    for c, slope, middle, scale in zip(columns, slopes.tolist(), mean.tolist(), sd.tolist()):
        intercept = intercept - slope * (F.col(f"mean_{c}") - middle) / scale
    found = agencies.select("agency_id", "n", intercept.alias("intercept"))
    middle = found.agg(F.sum(F.col("n") * F.col("intercept")) / F.sum("n")).first()[0]
    return found.select("agency_id", "n", (100 * (F.exp(F.col("intercept") - F.lit(middle)) - 1)).alias("premium_pct"))


def house_region_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare one shared price model with a model per city, on the test listings of each city.

    A listing belongs to the nearer city centre; one without coordinates trains the shared model only.
    """
    rows = stored(located_features(spark, data_dir), "region-listings")
    counts = {(r["batch"], r["region"]): r["count"] for r in rows.groupBy("batch", "region").count().collect()}
    n_dev = sum(n for (batch, _), n in counts.items() if batch == "dev")
    dev, test = _dev_test(rows)
    out = []
    for region, *_ in CITY_BOXES:
        trains = {"shared": (dev, n_dev), "regional": (dev.where(F.col("region") == region), counts.get(("dev", region), 0))}
        n_test, errors = counts.get(("test", region), 0), {}
        for model, (train, n_train) in trains.items():
            if n_train and n_test:
                miss = PriceModel.fit(train).predict() - F.col("precio")
                mse, mae = test.where(F.col("region") == region).agg(F.avg(miss * miss), F.avg(F.abs(miss))).first()
                errors[model] = (mse, mse**0.5, mae)
        regional_wins = len(errors) == 2 and errors["regional"][1] < errors["shared"][1]
        for model, (_, n_train) in trains.items():
            out.append((region, model, n_train, n_test, *errors.get(model, (None,) * 3), (model == "regional") == regional_wins))
    return spark.createDataFrame(out, "region string, model string, n_train bigint, n_test bigint, mse double, rmse double, mae double, is_better boolean")


def house_unpriced_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated price of every current listing that states none, scored from the saved final model."""
    latest = stored(current_listings(spark, data_dir), "current-listings")  # dedupe the feed once for all passes
    prep = HousePrep.fit(latest)
    path = scratch_path(spark, "house-price-model")
    save_price_model(spark, prep, PriceModel.fit(prep.transform(latest.where(F.col("batch") == "dev"))), path)
    return estimate_prices(latest.where(~F.coalesce(has_price(), F.lit(False))), *load_price_model(spark, path))


TYPE_FEATURES = ["metros_cubiertos", "area_m2", "pisos", "ambientes", "edad", "pileta"]


def house_type_guess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likely type of each current listing that states none, by a discriminant model of six features.

    The model learns from dev listings with a type; a listing that lacks a feature gets NULL.
    """
    latest = current_listings(spark, data_dir)
    rows = HousePrep.fit(latest).derive(latest).join(latest.select("listing_id", "tipo"), "listing_id")
    train = rows.where((F.col("batch") == "dev") & F.col("tipo").isNotNull() & all_finite(TYPE_FEATURES))
    scaler = Standardizer.fit(train, TYPE_FEATURES)
    model = LDA.fit(scaler.transform(train), TYPE_FEATURES, "tipo")
    unknown = scaler.transform(rows.where(F.col("tipo").isNull()))
    if not model.classes:
        return unknown.select("listing_id", "batch", F.lit(None).cast("string").alias("predicted"),
                              F.lit(None).cast("double").alias("confidence"))
    d = unknown.select("listing_id", "batch", all_finite(TYPE_FEATURES).alias("_ok"), F.array(*model.scores(TYPE_FEATURES)).alias("_d"))
    top = F.array_max("_d")
    others = F.aggregate("_d", F.lit(0.0), lambda total, x: total + F.exp(x - top))
    guess = F.element_at(F.array(*[F.lit(c) for c in model.classes]), F.array_position("_d", top).cast("int"))
    return d.select("listing_id", "batch", F.when(F.col("_ok"), guess).alias("predicted"), F.when(F.col("_ok"), 1 / others).alias("confidence"))


def _new_year(year: int) -> Column:
    return F.timestamp_seconds(F.lit(int(datetime(year, 1, 1, tzinfo=timezone.utc).timestamp())))


def house_price_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a model trained on the feed as known each New Year (UTC) prices listings of the year that follows."""
    feed, latest = read_feed(spark, data_dir), stored(current_listings(spark, data_dir), "current-listings")
    days = F.floor(F.unix_seconds("listed_at") / 86400).cast("int")
    years = sorted(r[0] for r in latest.select(F.year(F.date_from_unix_date(days))).distinct().collect())
    out = []
    for year in years[1:]:
        known = stored(latest_listings(feed.where(F.col("scraped_at") < _new_year(year))), f"known-{year}")
        listed = (F.col("listed_at") >= _new_year(year)) & (F.col("listed_at") < _new_year(year + 1))
        prep = HousePrep.fit_types(known)
        train = prep.transform(known)
        test = prep.transform(latest.where(listed).join(known.select("listing_id"), "listing_id", "left_anti"))
        n_train, n_test, mse, mae = train.count(), test.count(), None, None
        if n_train and n_test:
            miss = PriceModel.fit(train, prep.features).predict() - F.col("precio")
            mse, mae = test.agg(F.avg(miss * miss), F.avg(F.abs(miss))).first()
        out.append((year, n_train, n_test, mse, None if mse is None else mse**0.5, mae))
    return spark.createDataFrame(out, "year int, n_train bigint, n_test bigint, mse double, rmse double, mae double")


# ---------------------------------------------------------------- profiling

def house_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column, zero prices and row totals of the current listings, per batch."""
    latest = current_listings(spark, data_dir)
    cols = [c for c in FEED_COLUMNS if c not in ("listing_id", "batch")]
    return missing_profile(latest, cols, "batch", {"zero_price": F.count_if(F.col("precio") == 0)})


def house_floor_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Is every dev listing with unknown floors an apartment ('depto', exact text)?"""
    dev = current_listings(spark, data_dir).where(F.col("batch") == "dev")
    matching = F.col("pisos").isNull()
    violating = matching & ~F.coalesce(F.col("tipo") == F.lit("depto"), F.lit(False))
    agg = dev.agg(F.count_if(matching).alias("n_matching"), F.count_if(violating).alias("n_violating"))
    return agg.select(F.col("n_matching").cast("long"), F.col("n_violating").cast("long"),
                      (F.col("n_violating") == 0).alias("holds"))


SUMMARY_COLUMNS = ["precio", "area", "metros_cubiertos", "ambientes", "pisos", "edad"]


def in_box(lat: Column, lon: Column, clat: float, clon: float, half: float = BOX_HALF_WIDTH) -> Column:
    return (F.abs(lat - F.lit(clat)) < F.lit(half)) & (F.abs(lon - F.lit(clon)) < F.lit(half))


def region_summary(df: DataFrame, boxes=CITY_BOXES, columns=SUMMARY_COLUMNS) -> DataFrame:
    """Per (region, column): rows in the box, non-null values, mean, sample std, min and max."""
    regions = F.filter(
        F.array(*[F.when(in_box(F.col("lat"), F.col("lon"), la, lo), F.lit(name)) for name, la, lo in boxes]),
        lambda x: x.isNotNull(),
    )
    d = df.select(F.explode(regions).alias("region"), *[F.col(c).cast("double").alias(c) for c in columns])
    long = d.select("region", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in columns])).alias("_c"))
    agg = long.groupBy("region", F.col("_c.column_name").alias("column_name")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("_c.v").alias("n"), F.avg("_c.v").alias("mean"),
        F.stddev_samp("_c.v").alias("std"), F.min("_c.v").alias("min"), F.max("_c.v").alias("max"))
    spark = df.sparkSession
    grid = spark.createDataFrame([(name, c) for name, _, _ in boxes for c in columns], "region string, column_name string")
    out = grid.join(F.broadcast(agg), ["region", "column_name"], "left")
    return out.select("region", "column_name", F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
                      F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
                      F.col("mean"), F.when(F.col("n") >= 2, F.col("std")).alias("std"), F.col("min"), F.col("max"))


def house_region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of dev listings inside each city box."""
    dev = current_listings(spark, data_dir).where(F.col("batch") == "dev")
    return region_summary(dev)


def house_price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """40-bin equal-width histogram of dev listing prices (NULL and 0 excluded)."""
    dev = current_listings(spark, data_dir).where(
        (F.col("batch") == "dev") & F.col("precio").isNotNull() & (F.col("precio") != 0))
    return equal_width_histogram(dev, "precio", 40)


def house_unit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area unit values per batch, whether the exact 'sqft' rule converts them, and area ranges."""
    latest = current_listings(spark, data_dir)
    m2 = area_m2(F.col("area"), F.col("unidades"))
    return latest.groupBy("batch", "unidades").agg(
        F.count(F.lit(1)).alias("n"), F.min("area").alias("min_area"), F.max("area").alias("max_area"),
        F.min(m2).alias("min_area_m2"), F.max(m2).alias("max_area_m2"),
    ).select("batch", "unidades", F.col("n").cast("long"),
             F.coalesce(F.col("unidades") == F.lit(SQFT_UNIT), F.lit(False)).alias("converted"),
             "min_area", "max_area", "min_area_m2", "max_area_m2")


def house_sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly ten random current listings, fixed by the seed on any partitioning."""
    return sample_rows(current_listings(spark, data_dir), "listing_id", 10, seed=SEED, salt="sample")


def house_price_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate price quartiles and 1.5 IQR fences per (batch, tipo); counts are exact.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at most
    n / accuracy), so a group holding most rows never needs its values in one buffer.
    """
    latest = current_listings(spark, data_dir).where(F.col("precio").isNotNull() & (F.col("precio") != 0))
    q = F.percentile_approx("precio", [0.25, 0.5, 0.75], accuracy)
    agg = latest.groupBy("batch", "tipo").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    q1, med, q3 = F.col("_q")[0], F.col("_q")[1], F.col("_q")[2]
    return agg.select("batch", "tipo", F.col("n").cast("long"), q1.alias("q1"), med.alias("median"), q3.alias("q3"),
                      (q1 - F.lit(1.5) * (q3 - q1)).alias("lower"), (q3 + F.lit(1.5) * (q3 - q1)).alias("upper"))


# ---------------------------------------------------------------- feature engineering

def candidate_features(prepared: DataFrame) -> dict:
    """Derived candidates evaluated for their correlation with price; undefined results are NULL."""
    c = F.col
    return {
        "cubiertos_ratio": safe_div(c("metros_cubiertos"), c("area_m2")),
        "ambientes_por_m2": safe_div(c("ambientes"), c("area_m2")),
        "pisos_por_area": safe_div(c("pisos"), c("area_m2")),
        "ambientes_por_piso": safe_div(c("ambientes"), c("pisos")),
        "area_x_ambientes": c("area_m2") * c("ambientes"),
        "cubiertos_x_pisos": c("metros_cubiertos") * c("pisos"),
        "log_area": safe_log1p(c("area_m2")),
        "log_cubiertos": safe_log1p(c("metros_cubiertos")),
        "edad2": c("edad") * c("edad"),
        "sqrt_area": safe_sqrt(c("area_m2")),
    }


def house_candidate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank candidate derived features by absolute correlation with price on dev listings."""
    dev = house_prepared_features(spark, data_dir).where(F.col("batch") == "dev")
    cands = candidate_features(dev)
    y = finite(F.col("precio"))
    d = dev.select(y.alias("y"), *[finite(v).alias(k) for k, v in cands.items()])
    exprs = []
    for k in cands:
        exprs += [F.count_if(F.col(k).isNotNull() & F.col("y").isNotNull()).alias(f"n_{k}"), pearson(F.col(k), F.col("y")).alias(f"r_{k}")]
    agg = d.agg(*exprs)
    long = agg.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("feature"), F.col(f"n_{k}").cast("long").alias("n"), F.col(f"r_{k}").alias("r")) for k in cands
    ])).alias("_f")).select("_f.*")
    w = Window.orderBy(F.abs(F.col("r")).desc_nulls_last(), F.col("feature"))
    return long.withColumn("rank", F.row_number().over(w).cast("int"))


def polynomial_terms(inputs, max_cols: int = POLY_MAX_COLS):
    """Names and index pairs of the expansion: products i <= j ('a*b'), then cubes ('a^3'), first ``max_cols``."""
    terms = []
    for i in range(len(inputs)):
        for j in range(i, len(inputs)):
            terms.append((f"{inputs[i]}*{inputs[j]}", (i, j)))
    for i in range(len(inputs)):
        terms.append((f"{inputs[i]}^3", (i, i, i)))
    return terms[:max_cols]


def polynomial_columns(scaled: dict, inputs=POLY_INPUTS, max_cols: int = POLY_MAX_COLS) -> dict:
    out = {}
    for name, idx in polynomial_terms(inputs, max_cols):
        e = None
        for k in idx:
            e = scaled[inputs[k]] if e is None else e * scaled[inputs[k]]
        out[name] = e
    return out


def house_polynomial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products and cubes of eight dev-scaled inputs, one row per (listing, term)."""
    prepared = house_prepared_features(spark, data_dir).cache()
    model_scaler = _dev_scaler(prepared, POLY_INPUTS)
    scaled = {f: model_scaler(f) for f in POLY_INPUTS}
    cols = polynomial_columns(scaled)
    names = list(cols)
    d = prepared.select("listing_id", "batch", F.posexplode(F.array(*cols.values())).alias("position", "value"))
    term = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("position") + 1)
    return d.select("listing_id", "batch", F.col("position").cast("int"), term.alias("term"), "value")


def _dev_scaler(prepared: DataFrame, features):
    dev = prepared.where(F.col("batch") == "dev")
    exprs = []
    for f in features:
        exprs += [F.avg(f).alias(f"m_{f}"), F.stddev_samp(f).alias(f"s_{f}")]
    row = dev.agg(*exprs).first()

    def scaled(f: str) -> Column:
        m = row[f"m_{f}"] or 0.0
        s = row[f"s_{f}"]
        s = 1.0 if (s is None or s == 0 or s != s) else s
        return (F.col(f).cast("double") - F.lit(float(m))) / F.lit(float(s))

    return scaled


# ---------------------------------------------------------------- export

EXPORT_SCHEMA = T.StructType(
    [T.StructField("listing_id", T.LongType()), T.StructField("precio", T.DoubleType())]
    + [T.StructField(f, T.DoubleType()) for f in FEATURES]
)


def clean_export_rows(prepared: DataFrame) -> DataFrame:
    """Dev rows with an exact seeded 80/20 train / validation split."""
    dev = prepared.where(F.col("batch") == "dev")
    return holdout_split(dev, "listing_id", 0.2, seed=SEED, salt="split").select(
        "listing_id", "split", "precio", *FEATURES)


def export_splits(rows: DataFrame, path: str, scaled_path: str | None = None) -> None:
    """Write one CSV folder per split with a header; optionally a copy z-scored on the train split."""
    write_csv(rows, path, ["split"])
    if scaled_path:
        scale = _scaler_on(rows.where(F.col("split") == "train"), FEATURES)
        write_csv(rows.select("listing_id", "split", "precio", *[scale(f).alias(f) for f in FEATURES]), scaled_path, ["split"])


def _scaler_on(df: DataFrame, features):
    exprs = []
    for f in features:
        exprs += [F.avg(f).alias(f"m_{f}"), F.stddev_samp(f).alias(f"s_{f}")]
    row = df.agg(*exprs).first()

    def scaled(f: str) -> Column:
        m = row[f"m_{f}"] or 0.0
        s = row[f"s_{f}"]
        s = 1.0 if (s is None or s == 0 or s != s) else s
        return (F.col(f) - F.lit(float(m))) / F.lit(float(s))

    return scaled


def read_export(spark: SparkSession, path: str) -> DataFrame:
    df = read_csv(spark, path, T.StructType([*EXPORT_SCHEMA.fields, T.StructField("split", T.StringType())]))
    return df.select("listing_id", "split", "precio", *FEATURES)


def house_clean_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleaned dev listings as train / validation CSV folders (raw and scaled) and read them back."""
    # Both copies and the scaling read the split rows: rank them once. They stay on disk, so that they take no memory from tasks.
    rows = clean_export_rows(house_prepared_features(spark, data_dir)).persist(StorageLevel.DISK_ONLY)
    path = scratch_path(spark, "house-clean-export")
    export_splits(rows, path + "/raw", path + "/scaled")
    rows.unpersist()
    return read_export(spark, path + "/raw")


# ---------------------------------------------------------------- penalties and cross-validation

LAMBDAS = dict(lo=1e-4, hi=1e4, k=100)


def _dev_moments(spark: SparkSession, data_dir: str, features=FEATURES):
    prepared = house_prepared_features(spark, data_dir)
    dev = prepared.where(F.col("batch") == "dev")
    return collect_moments(dev, list(features) + ["precio"])[()]


def house_regularization_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge coefficients for 100 log-spaced penalties (intercept unpenalised, lambda not divided by n)."""
    p = len(FEATURES)
    m = _dev_moments(spark, data_dir)
    _, sd = linear.zscore_parts(m, p)
    lambdas = linear.log_grid(LAMBDAS["lo"], LAMBDAS["hi"], LAMBDAS["k"])
    W = linear.ridge_path(m, p, sd, lambdas)
    rows = []
    for lam, w in zip(lambdas, W):
        rows.append((lam, "intercept", float(m.mean[p])))
        rows += [(lam, f, float(x)) for f, x in zip(FEATURES, w)]
    return spark.createDataFrame(rows, "lambda double, term string, coefficient double")


def house_penalized_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared error, ridge penalty and their sum along the ridge path on the scaled dev rows."""
    p = len(FEATURES)
    m = _dev_moments(spark, data_dir)
    _, sd = linear.zscore_parts(m, p)
    lambdas = linear.log_grid(LAMBDAS["lo"], LAMBDAS["hi"], LAMBDAS["k"])
    W = linear.ridge_path(m, p, sd, lambdas)
    ZZ, Zy = linear.scaled_normal_equations(m, p, sd)
    syy = float(m.C[p, p])
    rows = []
    for lam, w in zip(lambdas, W):
        sse = syy - 2.0 * float(w @ Zy) + float(w @ ZZ @ w)
        mse = max(sse, 0.0) / m.n
        pen = lam * float(w @ w)
        rows.append((lam, mse, pen, mse + pen))
    return spark.createDataFrame(rows, "lambda double, mse double, penalty double, loss double")


def house_lasso_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso coefficients (scaled features and price) by 1000 soft-thresholded descent steps per penalty."""
    p = len(FEATURES)
    m = _dev_moments(spark, data_dir)
    G, b = _scaled_gram_with_intercept(m, p, scale_target=True)
    lambdas = linear.log_grid(LAMBDAS["lo"], LAMBDAS["hi"], LAMBDAS["k"])
    rate = 0.1
    W, _ = linear.gd_from_gram(G, b, m.n, rate, 1000, shrink=np.array(lambdas) * rate / m.n)
    rows = []
    for lam, w in zip(lambdas, W):
        rows += [(lam, t, float(x)) for t, x in zip(["intercept"] + FEATURES, w)]
    return spark.createDataFrame(rows, "lambda double, term string, coefficient double")


def _scaled_gram_with_intercept(m: Moments, p: int, scale_target: bool):
    """X'X and X'y for [1, z-scored features] and the target (optionally z-scored) from the rows' own moments."""
    _, sd = linear.zscore_parts(m, p)
    ZZ, Zy = linear.scaled_normal_equations(m, p, sd)
    q = p + 1
    G = np.zeros((q, q))
    G[0, 0] = m.n
    G[1:, 1:] = ZZ
    b = np.zeros(q)
    if scale_target:
        sy = float(m.std()[p])
        sy = 1.0 if (not np.isfinite(sy) or sy == 0) else sy
        b[1:] = Zy / sy
    else:
        b[0] = m.n * m.mean[p]
        b[1:] = Zy
    return G, b


def house_linear_gd(spark: SparkSession, data_dir: str, rate: float = 0.01, max_steps: int = 10000,
                    tol: float = 1e-6) -> DataFrame:
    """Fourteen-feature price model fitted by full-batch descent; coefficients and steps run."""
    p = len(FEATURES)
    m = _dev_moments(spark, data_dir)
    G, b = _scaled_gram_with_intercept(m, p, scale_target=False)
    w, steps = linear.gd_from_gram(G, b, m.n, rate, max_steps, tol=tol)
    rows = [(i, t, float(x), int(steps)) for i, (t, x) in enumerate(zip(["intercept"] + FEATURES, w))]
    return spark.createDataFrame(rows, "position int, term string, coefficient double, steps_run int")


def _fold_moments(spark: SparkSession, data_dir: str, k: int = 5):
    prepared = house_prepared_features(spark, data_dir)
    dev = prepared.where(F.col("batch") == "dev")
    folded = assign_folds(dev, "listing_id", k, seed=SEED, salt="folds")
    per_fold = collect_moments(folded, FEATURES + ["precio"], by=["fold"])
    p = len(FEATURES) + 1
    empty = Moments(0.0, np.zeros(p), np.zeros((p, p)))
    folds = [per_fold.get((i,), empty) for i in range(k)]
    total = empty
    for f in folds:
        total = total.merge(f)
    return folds, total


def _cv_frame(spark, rows):
    df = spark.createDataFrame(rows, "lambda double, fold int, n_train bigint, n_val bigint, mse double")
    mean_mse = df.groupBy("lambda").agg(F.avg("mse").alias("_m"))
    best = mean_mse.orderBy(F.col("_m").asc_nulls_last(), F.col("lambda")).limit(1).select(F.col("lambda").alias("_best"))
    return df.join(F.broadcast(best), F.col("lambda") == F.col("_best"), "left").select(
        "lambda", "fold", "n_train", "n_val", "mse", F.col("_best").isNotNull().alias("is_best"))


def house_ridge_cv(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five-fold cross-validated MSE of ridge for 100 penalties; one aggregate serves every fit."""
    p = len(FEATURES)
    folds, total = _fold_moments(spark, data_dir, k)
    lambdas = linear.log_grid(LAMBDAS["lo"], LAMBDAS["hi"], LAMBDAS["k"])
    rows = []
    for i, val in enumerate(folds):
        train = total.minus(val)
        mu, sd = linear.zscore_parts(train, p)
        W = linear.ridge_path(train, p, sd, lambdas)
        b = float(train.mean[p])
        for lam, w in zip(lambdas, W):
            c = w / sd
            v = np.concatenate([-c, [1.0]])
            offset = np.concatenate([mu, [b]])
            mse = val.sum_sq(v, offset) / val.n if val.n else None
            rows.append((lam, i, int(train.n), int(val.n), mse))
    return _cv_frame(spark, rows)


def house_lasso_cv(spark: SparkSession, data_dir: str, k: int = 5, rate: float = 0.05, steps: int = 2000) -> DataFrame:
    """Five-fold cross-validated MSE of lasso fitted by soft-thresholded descent on scaled price."""
    p = len(FEATURES)
    folds, total = _fold_moments(spark, data_dir, k)
    lambdas = linear.log_grid(LAMBDAS["lo"], LAMBDAS["hi"], LAMBDAS["k"])
    rows = []
    for i, val in enumerate(folds):
        train = total.minus(val)
        mu, sd = linear.zscore_parts(train, p)
        sy = float(train.std()[p])
        sy = 1.0 if (not np.isfinite(sy) or sy == 0) else sy
        my = float(train.mean[p])
        G, bvec = _scaled_gram_with_intercept(train, p, scale_target=True)
        W, _ = linear.gd_from_gram(G, bvec, train.n, rate, steps, shrink=np.array(lambdas) * rate / train.n)
        for lam, w in zip(lambdas, W):
            c = sy * w[1:] / sd
            v = np.concatenate([-c, [1.0]])
            offset = np.concatenate([mu, [my + sy * w[0]]])
            mse = val.sum_sq(v, offset) / val.n if val.n else None
            rows.append((lam, i, int(train.n), int(val.n), mse))
    return _cv_frame(spark, rows)


# ---------------------------------------------------------------- learning curve

def house_learning_curve(spark: SparkSession, data_dir: str, step: int = 50) -> DataFrame:
    """Train and validation MSE of least squares fitted on the first m, 2m, ... train rows.

    Moments are aggregated per block of ``step`` rows of a seeded order and
    accumulated with a running window over blocks; each prefix is then solved
    inside a task, so neither rows nor per-block state pass through the driver.
    """
    # Splitting passes over the features twice, and the curve over the split rows five times: both are worked out once and kept on disk.
    dev = house_prepared_features(spark, data_dir).where(F.col("batch") == "dev").persist(StorageLevel.DISK_ONLY)
    rows = clean_export_rows(dev).persist(StorageLevel.DISK_ONLY)
    cols = FEATURES + ["precio"]
    p = len(FEATURES)
    q = len(cols)
    val_m = collect_moments(rows.where(F.col("split") == "validation"), cols)[()]
    dev.unpersist()
    train = rows.where(F.col("split") == "train")
    shift = column_means(train, cols)
    ranked = add_rank(train, "listing_id", SEED, "curve", rank_col="_r", total_col="_n")
    ranked = ranked.where(F.floor(F.col("_r") / step) < F.floor(F.col("_n") / step)).withColumn("block", F.floor(F.col("_r") / step))
    # One row per block (a fiftieth of the train rows); the running sums read it twice.
    blocks = moments_frame(ranked, cols, by=["block"], shift=shift).cache()
    sums = [c for c in blocks.columns if c != "block"]
    # Running totals over blocks, range-partitioned: no task holds every block.
    cum = prefix_sums(blocks, [F.col("block").asc()], {c: F.col(c) for c in sums}).select(
        "block", *[F.col(f"cum_{c}").alias(c) for c in sums])
    rows.unpersist()  # the running sums are written
    val_n, val_mean, val_C = val_m.n, val_m.mean, val_m.C
    ship_package(spark)

    def solve(batches):
        import pandas as pd

        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                mom = moments_from_row(rec, q, shift)
                mu, sd = linear.zscore_parts(mom, p)
                b, wz = linear.ols_scaled(mom, p, sd)
                c = wz / sd
                v = np.concatenate([-c, [1.0]])
                off = np.concatenate([mu, [b]])
                tr = mom.sum_sq(v, off) / mom.n
                vm = Moments(val_n, val_mean, val_C)
                va = vm.sum_sq(v, off) / val_n if val_n else None
                out.append((int(mom.n), max(tr, 0.0), int(val_n), va))
            yield pd.DataFrame(out, columns=["m", "train_mse", "n_val", "val_mse"])

    return cum.mapInPandas(solve, "m bigint, train_mse double, n_val bigint, val_mse double")


# ---------------------------------------------------------------- solver comparison

SOLVER_MODELS = {
    "M1": ["area_m2"],
    "M2": ["area_m2", "pileta"],
    "M3": ["area_m2", "metros_cubiertos", "pileta", "ambientes", "pisos", "edad"],
    "M4": FEATURES,
}


def house_solver_comparison(spark: SparkSession, data_dir: str, rate: float = 0.001, max_steps: int = 10000,
                            tol: float = 1e-6) -> DataFrame:
    """Train and test errors for five feature subsets, each solved by pseudo-inverse and by descent."""
    prepared = house_prepared_features(spark, data_dir).cache()
    scale = _dev_scaler(prepared, FEATURES)
    scaled = {f: scale(f) for f in FEATURES}
    poly = polynomial_columns({f: scaled[f] for f in POLY_INPUTS})
    inputs = {**{f"z_{f}": e for f, e in scaled.items()}, **{f"p{i}": e for i, e in enumerate(poly.values())}}
    d = prepared.select("batch", "precio", *[e.alias(k) for k, e in inputs.items()]).cache()
    models = {k: [f"z_{f}" for f in v] for k, v in SOLVER_MODELS.items()}
    models["M5"] = [f"p{i}" for i in range(len(poly))]
    all_cols = list(inputs) + ["precio"]
    m = collect_moments(d.where(F.col("batch") == "dev"), all_cols)[()]
    preds = {}
    for name, feats in models.items():
        idx = [all_cols.index(f) for f in feats] + [len(all_cols) - 1]
        sub = Moments(m.n, m.mean[idx], m.C[np.ix_(idx, idx)])
        p = len(feats)
        w_pinv = linear.min_norm_with_intercept(sub, p)
        G, b = linear.uncentred_gram(sub, p)
        w_gd, _ = linear.gd_from_gram(G, b, sub.n, rate, max_steps, tol=tol)
        for solver, w in (("pinv", w_pinv), ("gd", w_gd)):
            expr = F.lit(float(w[0]))
            for f, c in zip(feats, w[1:]):
                expr = expr + F.lit(float(c)) * F.col(f)
            preds[f"{name}|{solver}"] = expr
    scored = d.where(F.col("batch").isin("dev", "test")).withColumn(
        "split", F.when(F.col("batch") == "dev", F.lit("train")).otherwise(F.lit("test")))
    errs = linear.regression_errors(scored, "precio", preds, by=["split"])
    parts = F.split(F.col("model"), r"\|")
    return errs.select(parts[0].alias("model"), parts[1].alias("solver"), "split", "n", "mse", "rmse", "mae")


# ---------------------------------------------------------------- reference SQL (DuckDB, tables as views)

# Current row per listing: latest scrape, then greatest price, then the remaining columns in order (NULL lowest).
_TIE_BREAK = ", ".join(f"{c} DESC NULLS LAST" for c in FEED_COLUMNS if c not in ("listing_id", "scraped_at", "precio"))
LATEST_LISTINGS_SQL = f"""
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY listing_id
    ORDER BY scraped_at DESC, precio DESC NULLS LAST, {_TIE_BREAK}) AS _rn
  FROM houses) WHERE _rn = 1"""

_PROFILE_COLS = [c for c in FEED_COLUMNS if c not in ("listing_id", "batch")]

MISSING_PROFILE_SQL = (
    f"WITH latest AS ({LATEST_LISTINGS_SQL}), per_batch AS (SELECT batch, count(*) AS n_rows, "
    + "count_if(" + " OR ".join(f"{c} IS NULL" for c in _PROFILE_COLS) + ") AS rows_any_null, "
    + "count_if(precio = 0) AS zero_price, "
    + ", ".join(f"count_if({c} IS NULL) AS n_{c}" for c in _PROFILE_COLS)
    + " FROM latest GROUP BY batch) "
    + " UNION ALL ".join(
        f"SELECT batch, '{c}' AS column_name, n_rows, n_{c} AS n_null, rows_any_null, zero_price FROM per_batch"
        for c in _PROFILE_COLS)
)

FLOOR_RULE_SQL = f"""
WITH latest AS ({LATEST_LISTINGS_SQL})
SELECT count_if(pisos IS NULL) AS n_matching,
       count_if(pisos IS NULL AND (tipo IS NULL OR tipo <> 'depto')) AS n_violating,
       count_if(pisos IS NULL AND (tipo IS NULL OR tipo <> 'depto')) = 0 AS holds
FROM latest WHERE batch = 'dev'"""

REGION_SUMMARY_SQL = (
    f"WITH latest AS ({LATEST_LISTINGS_SQL}), "
    "regions AS (SELECT * FROM (VALUES " + ", ".join(f"('{n}', {a}, {o})" for n, a, o in CITY_BOXES)
    + ") t(region, clat, clon)), inside AS (SELECT r.region, l.* FROM latest l JOIN regions r "
    f"ON abs(l.lat - r.clat) < {BOX_HALF_WIDTH} AND abs(l.lon - r.clon) < {BOX_HALF_WIDTH} WHERE l.batch = 'dev') "
    + " UNION ALL ".join(
        f"SELECT region, '{c}' AS column_name, count(*) AS n_rows, count({c}) AS n, avg({c}::DOUBLE) AS mean, "
        f"CASE WHEN count({c}) >= 2 THEN stddev_samp({c}::DOUBLE) END AS std, min({c}::DOUBLE) AS min, "
        f"max({c}::DOUBLE) AS max FROM inside GROUP BY region" for c in SUMMARY_COLUMNS)
)

PRICE_HISTORY_SQL = """
WITH s AS (SELECT listing_id, scraped_at, nullif(max(precio) FILTER (WHERE NOT isnan(precio)), 0) AS precio FROM houses GROUP BY ALL),
p AS (SELECT * FROM s WINDOW w AS (PARTITION BY listing_id ORDER BY scraped_at)
      QUALIFY row_number() OVER w = 1 OR precio IS DISTINCT FROM lag(precio) OVER w)
SELECT listing_id, row_number() OVER w AS version, scraped_at AS valid_from, lead(scraped_at) OVER w AS valid_to, precio,
       100 * (precio - lag(precio) OVER w) / lag(precio) OVER w AS change_pct
FROM p WINDOW w AS (PARTITION BY listing_id ORDER BY scraped_at)"""

UNIT_AUDIT_SQL = f"""
WITH latest AS ({LATEST_LISTINGS_SQL})
SELECT batch, unidades, count(*) AS n, coalesce(unidades = 'sqft', false) AS converted,
       min(area) AS min_area, max(area) AS max_area,
       min(CASE WHEN unidades = 'sqft' THEN area * {SQFT_TO_M2} ELSE area END) AS min_area_m2,
       max(CASE WHEN unidades = 'sqft' THEN area * {SQFT_TO_M2} ELSE area END) AS max_area_m2
FROM latest GROUP BY batch, unidades"""

PRICE_HISTOGRAM_SQL = f"""
WITH latest AS ({LATEST_LISTINGS_SQL}),
v AS (SELECT precio AS v FROM latest WHERE batch = 'dev' AND precio IS NOT NULL AND precio <> 0),
st AS (SELECT min(v) AS lo, max(v) AS hi, count(*) AS n, (max(v) - min(v)) / 40 AS w FROM v),
b AS (SELECT least(floor((v - lo) / w), 39)::INT AS bin, count(*) AS c FROM v, st GROUP BY 1),
bins AS (SELECT range::INT AS bin FROM range(40))
SELECT bins.bin, lo + bins.bin * w AS lower, lo + (bins.bin + 1) * w AS upper, coalesce(b.c, 0) AS count,
       coalesce(b.c, 0) / (n * w) AS density
FROM bins CROSS JOIN st LEFT JOIN b ON b.bin = bins.bin"""

_FEATURE_SQL = ", ".join(FEATURES)
PREPARED_FEATURES_SQL = f"""
WITH latest AS ({LATEST_LISTINGS_SQL}),
kept AS (SELECT * FROM latest WHERE precio IS NOT NULL AND precio <> 0),
m AS (SELECT avg(edad) AS mean_edad FROM kept WHERE batch = 'dev'),
base AS (
  SELECT listing_id, batch, precio, metros_cubiertos,
         CASE WHEN unidades = 'sqft' THEN area * {SQFT_TO_M2} ELSE area END AS area_m2,
         coalesce(pisos, 1.0) AS pisos, ambientes::DOUBLE AS ambientes, coalesce(edad, mean_edad) AS edad,
         pileta::INT::DOUBLE AS pileta,
         coalesce((tipo = 'depto')::INT::DOUBLE, 0.0) AS tipo_depto, coalesce((tipo = 'ph')::INT::DOUBLE, 0.0) AS tipo_ph
  FROM kept, m),
feat AS (
  SELECT *, CASE WHEN area_m2 <> 0 THEN metros_cubiertos / area_m2 END AS cubiertos_ratio,
         metros_cubiertos * pisos AS cubiertos_x_pisos,
         CASE WHEN area_m2 > -1 THEN ln(1 + area_m2) END AS log_area,
         CASE WHEN area_m2 >= 0 THEN sqrt(area_m2) END AS sqrt_area,
         area_m2 * ambientes AS area_x_ambientes, ambientes * pisos AS ambientes_x_pisos
  FROM base)
SELECT listing_id, batch, precio, {_FEATURE_SQL} FROM feat
WHERE {" AND ".join(f"{f} IS NOT NULL AND isfinite({f})" for f in FEATURES)}"""

