"""Exact percentiles with linear interpolation, without holding a group's values in one buffer.

A bounded sketch (``percentile_approx``) brackets each target rank.  While a
bracket still holds more than ``limit`` rows, an equal-width histogram of the
bracketed values (counts, minimum and maximum per bucket) narrows it to the
buckets that contain the target ranks.  The last pass collapses the bracketed
values to (value, count) rows, so ties never number row by row, and numbers
the distinct values with a running count.  Memory per group is the sketch,
the histogram and the final bracket, whatever the group size or skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

ACCURACY = 10000
MARGIN = 10.0 / ACCURACY
# Largest bracket (rows) numbered in the final pass, and histogram buckets per narrowing pass.
LIMIT = 2_000_000
BUCKETS = 1024
MAX_PASSES = 16


def exact_percentiles(long: DataFrame, by: list[str], value: str, probs: list[float], limit: int = LIMIT) -> DataFrame:
    """Per group: ``n`` and one column ``q{i}`` per probability, interpolated like NumPy's default.

    ``long`` holds one value per row in column ``value``; NULLs are ignored.
    The groups are meant to be few (columns times classes): per-group
    brackets are held by the driver and broadcast.
    """
    if not by:
        res = exact_percentiles(long.withColumn("_all", F.lit(0)), ["_all"], value, probs, limit)
        return res.drop("_all")
    spark = long.sparkSession
    d = long.where(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias("_v"))
    edges = []
    for p in probs:
        edges += [max(0.0, p - MARGIN), min(1.0, p + MARGIN)]
    sk = d.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("_v", edges, ACCURACY).alias("_e"))
    targets = sk.select(*by, "n", F.posexplode(F.array(*[
        F.struct(F.lit(i).alias("qi"), F.col("_e")[2 * i].alias("lo"), F.col("_e")[2 * i + 1].alias("hi"),
                 F.lit(float(p)).alias("p")) for i, p in enumerate(probs)])).alias("_i", "_t")).select(
        *by, F.col("n").cast("long").alias("n"), "_t.qi", "_t.lo", "_t.hi", "_t.p")
    # Order statistics k and k2 = min(k + 1, n - 1) (0-based) bound the interpolation.
    targets = targets.withColumn("_k", F.floor((F.col("n") - 1) * F.col("p")).cast("long"))
    targets = targets.withColumn("_k2", F.least(F.col("_k") + 1, F.col("n") - 1))
    key_fields = [d.schema[b] for b in by]
    schema = T.StructType(key_fields + [
        T.StructField("n", T.LongType()), T.StructField("qi", T.IntegerType()), T.StructField("p", T.DoubleType()),
        T.StructField("_k", T.LongType()), T.StructField("_k2", T.LongType()), T.StructField("lo", T.DoubleType()),
        T.StructField("hi", T.DoubleType()), T.StructField("below", T.LongType())])
    state = {}
    for r in targets.collect():
        key = tuple(r[b] for b in by) + (r["qi"],)
        state[key] = dict(**{b: r[b] for b in by}, n=r["n"], qi=r["qi"], p=r["p"], _k=r["_k"], _k2=r["_k2"],
                          lo=r["lo"], hi=r["hi"], below=0)

    def frame():
        rows = [tuple(s[f.name] for f in schema.fields) for s in state.values()]
        return spark.createDataFrame(rows, schema)

    inf = float("inf")
    for _ in range(MAX_PASSES):
        if not state:
            break
        j = d.join(F.broadcast(frame().drop("below")), by, "inner")
        span = F.col("hi") - F.col("lo")
        bucket = F.when(span > 0, F.least(F.floor((F.col("_v") - F.col("lo")) / span * BUCKETS), F.lit(BUCKETS - 1))) \
            .otherwise(F.lit(0)).cast("int")
        tagged = j.withColumn("_b", F.when(F.col("_v") < F.col("lo"), F.lit(-1))
                              .when(F.col("_v") > F.col("hi"), F.lit(BUCKETS)).otherwise(bucket))
        hist = tagged.groupBy(*by, "qi", "_b").agg(F.count(F.lit(1)).alias("c"), F.min("_v").alias("mn"),
                                                   F.max("_v").alias("mx")).collect()
        per = {}
        for r in hist:
            per.setdefault(tuple(r[b] for b in by) + (r["qi"],), []).append((r["_b"], r["c"], r["mn"], r["mx"]))
        done = True
        for key, s in state.items():
            buckets = sorted(per.get(key, []))
            below = sum(c for b, c, _, _ in buckets if b < 0)
            inside = [(b, c, mn, mx) for b, c, mn, mx in buckets if 0 <= b < BUCKETS]
            n_in = sum(c for _, c, _, _ in inside)
            s["below"] = below
            if below > s["_k"] or below + n_in < s["_k2"] + 1:
                # The sketch missed a target rank: widen to the whole side and count again.
                if below > s["_k"]:
                    s["lo"] = -inf
                if below + n_in < s["_k2"] + 1:
                    s["hi"] = inf
                done = False
                continue
            if n_in <= limit or s["lo"] == s["hi"]:
                continue
            # Keep only the buckets holding ranks k and k2, bounded by their actual values.
            run = below
            first = last = None
            for b, c, mn, mx in inside:
                if first is None and run + c > s["_k"]:
                    first = (b, run, mn)
                if run + c > s["_k2"]:
                    last = (b, mx)
                    break
                run += c
            new_lo, new_hi = first[2], last[1]
            if (new_lo, new_hi) != (s["lo"], s["hi"]):
                s["lo"], s["hi"], s["below"] = new_lo, new_hi, first[1]
                done = False
        if done:
            break
    else:
        raise RuntimeError(f"percentile brackets still too wide after {MAX_PASSES} passes")
    # Final pass: distinct bracketed values with counts, numbered by a running count per target.
    t = frame()
    inside = d.join(F.broadcast(t), by, "inner").where((F.col("_v") >= F.col("lo")) & (F.col("_v") <= F.col("hi")))
    vals = inside.groupBy(*by, "qi", "_v").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*by, "qi").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    vals = vals.withColumn("_end", F.sum("_c").over(w))
    vals = vals.join(F.broadcast(t.select(*by, "qi", "below", "_k", "_k2")), [*by, "qi"], "inner")
    start = F.col("below") + F.col("_end") - F.col("_c")
    end = F.col("below") + F.col("_end")
    picks = vals.groupBy(*by, "qi").agg(
        F.max(F.when((start <= F.col("_k")) & (F.col("_k") < end), F.col("_v"))).alias("x0"),
        F.max(F.when((start <= F.col("_k2")) & (F.col("_k2") < end), F.col("_v"))).alias("x1"))
    res = t.join(picks, [*by, "qi"], "left").withColumn("_frac", (F.col("n") - 1) * F.col("p") - F.col("_k")).select(
        *by, "n", "qi", (F.col("x0") + F.col("_frac") * (F.coalesce(F.col("x1"), F.col("x0")) - F.col("x0"))).alias("q"))
    out = res.groupBy(*by, "n").pivot("qi", list(range(len(probs)))).agg(F.first("q"))
    return out.select(*by, F.col("n").cast("long").alias("n"), *[F.col(str(i)).alias(f"q{i}") for i in range(len(probs))])
