"""Explicit schemas for the study tables and readers that apply them.

Reading with a declared schema keeps types stable across files and lets the
Parquet scan prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelearn.functions.guards import nan_to_null

HOUSES = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("batch", T.StringType()),
    T.StructField("agency_id", T.LongType()),
    T.StructField("precio", T.DoubleType()),
    T.StructField("tipo", T.StringType()),
    T.StructField("area", T.DoubleType()),
    T.StructField("metros_cubiertos", T.DoubleType()),
    T.StructField("unidades", T.StringType()),
    T.StructField("ambientes", T.IntegerType()),
    T.StructField("pisos", T.DoubleType()),
    T.StructField("pileta", T.BooleanType()),
    T.StructField("edad", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("listed_at", T.TimestampType()),
    T.StructField("scraped_at", T.TimestampType()),
])

# The twelve cell measurements, in file order.
CELL_MEASUREMENTS = [
    "CellSize", "CellShape", "NucleusDensity", "ChromatinTexture", "CytoplasmSize", "CellAdhesion",
    "MitosisRate", "NuclearMembrane", "GrowthFactor", "OxygenSaturation", "Vascularization",
    "InflammationMarkers",
]

CELL_SAMPLES = T.StructType(
    [T.StructField("sample_id", T.LongType()), T.StructField("batch", T.StringType()),
     T.StructField("lab", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in CELL_MEASUREMENTS]
    + [T.StructField("Diagnosis", T.DoubleType()), T.StructField("CellType", T.StringType()),
       T.StructField("GeneticMutation", T.StringType())]
)

PLAYER_SEASONS = T.StructType([
    T.StructField("season_row_id", T.LongType()),
    T.StructField("batch", T.StringType()),
    T.StructField("player_id", T.LongType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("poss", T.LongType()),
    T.StructField("mp", T.DoubleType()),
    T.StructField("raptor_total", T.DoubleType()),
    T.StructField("pace_impact", T.DoubleType()),
    T.StructField("war_class", T.IntegerType()),
])

GLYPH_IMAGES = T.StructType([
    T.StructField("image_id", T.LongType()),
    T.StructField("pixels", T.ArrayType(T.DoubleType())),
])

GLYPH_LABELS = T.StructType([
    T.StructField("image_id", T.LongType()),
    T.StructField("label", T.IntegerType()),
])

SCHEMAS = {
    "houses": HOUSES,
    "cell_samples": CELL_SAMPLES,
    "player_seasons": PLAYER_SEASONS,
    "glyph_images": GLYPH_IMAGES,
    "glyph_labels": GLYPH_LABELS,
}


def table_path(base_dir: str, name: str) -> str:
    sep = "" if base_dir.endswith("/") else "/"
    return f"{base_dir}{sep}{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one study table from ``base_dir/name.parquet`` with its declared schema.

    Floating-point NaN is read as NULL so that missing values have one form.
    """
    return _without_nan(spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name)))


def _without_nan(df: DataFrame) -> DataFrame:
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]
    return df.withColumns({c: nan_to_null(F.col(c)) for c in doubles}) if doubles else df


def stream_table(spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read Parquet files of one study table as a stream, from a folder or a single ``.parquet`` table; NaN is NULL."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if source.endswith(".parquet"):
        # One Parquet file or table folder: stream it through a pattern that only its own name fits.
        folder, last = source.rstrip("/").rsplit("/", 1)
        reader = reader.option("basePath", folder)
        source = f"{folder}/{last[:-1]}[{last[-1]}]"
    return _without_nan(reader.parquet(source))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV with a header row and a declared schema; an empty field is NULL and NaN becomes NULL."""
    return _without_nan(spark.read.csv(path, header=True, schema=schema, nanValue="NaN"))


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write CSV with a header row, one folder per value of ``partition_by``."""
    w = df.write.mode("errorifexists").option("header", True)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)
