"""Array-column helpers: element-wise sums per group and batched NumPy scoring."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.session import ship_package


def array_sums(df: DataFrame, array_col: str, by: str, length: int) -> dict:
    """Per group: (row count, element-wise sum) of a fixed-length array column.

    Each task adds its rows with NumPy and emits one partial per group; a small
    aggregate merges the partials.  The result is sized by groups and length.
    """
    import pandas as pd

    ship_package(df.sparkSession)

    def partial(batches):
        acc = {}
        for pdf in batches:
            for key, sub in pdf.groupby(by, sort=False):
                X = np.stack(sub[array_col].to_numpy()).astype(float)
                n, s = acc.get(key, (0, np.zeros(length)))
                acc[key] = (n + len(X), s + X.sum(axis=0))
        recs = [(int(k), int(n), s.tolist()) for k, (n, s) in acc.items()]
        yield pd.DataFrame(recs, columns=[by, "n", "s"])

    parts = df.select(by, array_col).mapInPandas(partial, f"{by} long, n long, s array<double>")
    exploded = parts.select(by, "n", F.posexplode("s").alias("pos", "v"))
    agg = exploded.groupBy(by, "pos").agg(F.sum("v").alias("v"), F.sum("n").alias("n"))
    out = {}
    for r in agg.collect():
        n, s = out.get(r[by], (0, np.zeros(length)))
        s[r["pos"]] = r["v"]
        out[r[by]] = (int(r["n"]), s)
    return out
