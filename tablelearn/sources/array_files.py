"""Tables as pairs of NumPy array files, written and read in parallel.

Spark's driver writes the header of a file and its full length; every task then writes the rows it holds to their
places, or reads a range of them.  No process holds a whole file.  A task that runs again writes the same bytes to the same
places.  The folder must be one that all machines have mounted.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators.curves import prefix_sums
from tablelearn.session import ship_package, stored


def mounted_path(path: str) -> str:
    """The path as the file system knows it; raises ValueError for a store that is not mounted."""
    path = path.removeprefix("file://").removeprefix("file:")
    if "://" in path:
        raise ValueError(f"array files need a mounted folder, not {path}")
    return path


def write_array_files(df: DataFrame, key: str, values: str, label: str, shape: tuple[int, ...], values_path: str, labels_path: str) -> int:
    """Write ``values`` (arrays of as many numbers as ``shape`` holds) and ``label`` (whole numbers) by ascending ``key``; returns the number of rows.

    Rows whose array has another length, or a null in it, are left out, and so are rows without a label.
    """
    spark, size = df.sparkSession, int(np.prod(shape))
    ship_package(spark)
    values_path, labels_path = mounted_path(values_path), mounted_path(labels_path)
    whole = (F.size(values) == size) & ~F.exists(values, lambda x: x.isNull()) & F.col(label).isNotNull()
    rows = df.where(whole).select(F.col(key).alias("key"), F.col(label).cast("long").alias("label"), F.col(values).cast("array<double>").alias("values"))
    places = prefix_sums(rows.select("key"), [F.col("key").asc()], {"rows": F.lit(1)})
    placed = stored(rows.join(places.select("key", (F.col("cum_rows") - 1).cast("long").alias("position")), "key"), "placed-rows")
    n = placed.count()
    for path, whole_shape, kind in ((values_path, (n, *shape), np.float64), (labels_path, (n,), np.int64)):
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as file:
            np.lib.format.write_array_header_1_0(file, {"descr": np.lib.format.dtype_to_descr(np.dtype(kind)), "fortran_order": False, "shape": whole_shape})
            file.truncate(file.tell() + 8 * int(np.prod(whole_shape)))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = 0
        for batch in batches:
            if batch.num_rows:
                position = batch.column(0).to_numpy()
                for path, rows in ((values_path, batch.column(1).flatten().to_numpy().reshape(-1, *shape)), (labels_path, batch.column(2).to_numpy())):
                    array = np.load(path, mmap_mode="r+")
                    array[position] = rows
                    array.flush()
                count += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array([count])], names=["n"])

    written = placed.select("position", "values", "label").mapInArrow(write, "n long").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    if written != n:
        raise RuntimeError(f"{written} of {n} rows were written")
    return n


def read_array_files(spark: SparkSession, values_path: str, labels_path: str) -> DataFrame:
    """``position``, ``label`` and ``values`` of a pair of array files, matched by position alone.

    Raises ValueError if the files differ in length.
    """
    ship_package(spark)
    values_path, labels_path = mounted_path(values_path), mounted_path(labels_path)
    length = {path: read_length(path) for path in (values_path, labels_path)}
    n = length[values_path]
    if n != length[labels_path]:
        raise ValueError(f"{values_path} has {n} rows and {labels_path} has {length[labels_path]}")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                first, count = batch.column(0)[0].as_py(), batch.num_rows  # positions of a batch follow each other
                values, labels = (np.load(path, mmap_mode="r")[first:first + count] for path in (values_path, labels_path))
                flat = np.ascontiguousarray(values, np.float64).reshape(count, -1)
                ends = np.arange(count + 1, dtype=np.int32) * flat.shape[1]
                arrays = [batch.column(0), pa.array(np.ascontiguousarray(labels, np.int64)), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.ravel()))]
                yield pa.RecordBatch.from_arrays(arrays, names=["position", "label", "values"])

    return spark.range(n).mapInArrow(read, "position long, label long, values array<double>")


def read_length(path: str) -> int:
    """Rows of an array file; an empty one can't be memory-mapped, so only its header is read."""
    with open(path, "rb") as file:
        version = np.lib.format.read_magic(file)
        header = np.lib.format.read_array_header_1_0 if version == (1, 0) else np.lib.format.read_array_header_2_0
        return header(file)[0][0]
