"""Find secrets in texts: known forms, and strings that pass a battery of randomness tests.

Only DataFrame functions are used.  Known forms are assignments to names such as
``password``, access key ids and long hexadecimal strings.  Every other long
string gets an encoding from the characters that it uses, and three tests over
that encoding's alphabet:

* the chi-squared statistic against an even use of the alphabet; ordinary strings miss evenness by an amount that grows with
  their length, which gives the chance that an ordinary string of this length comes so close to even; where
  the alphabet has both cases, the chance also counts how often neighbours change between small letters, capitals and the
  rest, which ordinary names do seldom, since evenness alone can't tell short strings apart;
* runs above and below the alphabet's middle, and the correlation of neighbours: a string that
  random data would hardly give, such as a counting or alternating one, is out.

The chances of all strings of a text that have an encoding then go through the Benjamini-Hochberg step,
so the share of ordinary strings among those reported stays bounded however many a text has.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_CHARS = 6
ACCESS = r"(AKIA[A-Z0-9]{16,})"
HEX = r"([0-9a-f]{24,})"
STRING = r"([A-Za-z0-9+/_-]{20,}={0,2})"

#: Kinds in the order in which spans that start together are listed.
KINDS = ["assign", "access", "hex", "random"]

ALPHABETS = {
    "0123456789abcdef": r"^(?=.*[0-9])(?=.*[a-fA-F])(?:[0-9a-f]+|[0-9A-F]+)$",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567": r"^(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+=*$",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/": r"^(?=.*[A-Z])(?=.*[a-z])(?=.*[0-9])[A-Za-z0-9+/_-]+=*$",
}
#: How unevenly ordinary strings use an alphabet: expected chi-squared per character beyond that of random ones.
UNEVENNESS = 1.5
#: How often neighbours in ordinary strings change between small letters, capitals and the rest.
CHANGES = 0.3
_CHANGE = r"(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[^A-Za-z])(?=[A-Za-z])"
#: Bounded share of ordinary strings among those reported, and the chance below which a test speaks against randomness.
FALSE_DISCOVERIES = 0.01
REJECTED = 0.005
#: Matches that are walked together.
BLOCK = 128


def _spans(text: Column, pattern: str) -> Column:
    """All matches from left to right: ``start`` and ``end`` in code points, and the first group as ``value``.

    Each step of a walk copies the spans before it, so matches are walked in blocks and only short arrays are copied.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(1))
    span = "struct<start: int, end: int, value: string>"
    nothing = F.expr(f"CAST(array() AS array<{span}>)")

    def step(state: Column, found: Column) -> Column:
        start = state["at"] + F.length(found["gap"])
        end = start + F.length(found["match"])
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(F.struct(start.alias("start"), end.alias("end"), found["value"].alias("value")))).alias("spans"))

    def walk(done: Column, block: Column) -> Column:
        together = lambda state: F.struct(state["at"].alias("at"), F.concat(done["blocks"], F.array(state["spans"])).alias("blocks"))
        return F.aggregate(block, F.struct(done["at"].alias("at"), nothing.alias("spans")), step, together)

    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(whole))
    rows = F.arrays_zip(gaps.alias("gap"), whole.alias("match"), values.alias("value"))
    cut = lambda x: F.transform(F.sequence(F.lit(1), F.size(x), F.lit(BLOCK)), lambda first: F.slice(x, first, F.lit(BLOCK)))
    blocks = F.flatten(F.transform(F.array(rows), cut))  # bound by a name, the matches are found once
    start = F.struct(F.lit(0).alias("at"), F.expr(f"CAST(array() AS array<array<{span}>>)").alias("blocks"))
    return F.when(text.rlike(pattern), F.aggregate(blocks, start, walk, lambda done: F.flatten(done["blocks"]))).otherwise(nothing)


def _normal_share(z: Column) -> Column:
    """Share of a normal distribution below ``z``, to about four digits."""
    return 1 / (1 + F.exp(-1.5976 * z - 0.070566 * z * z * z))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out only once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _looks_ordered(letters: Column, alphabet: str) -> Column:
    """Whether runs around the alphabet's middle or the correlation of neighbours speak against randomness."""
    k, n = len(alphabet), F.size(letters)
    places = F.transform(letters, lambda c: F.instr(F.lit(alphabet), c) - (k + 1) / 2)
    start = F.struct(F.lit(0.0).alias("product"), F.lit(0).alias("turns"), F.lit(None).cast("double").alias("last"))

    def add(s: Column, x: Column) -> Column:
        turn = F.coalesce(((x > 0) != (s["last"] > 0)).cast("int"), F.lit(0))
        return F.struct((s["product"] + F.coalesce(x * s["last"], F.lit(0.0))).alias("product"), (s["turns"] + turn).alias("turns"), x.cast("double").alias("last"))

    def judge(s: Column) -> Column:
        runs = (s["turns"] - (n - 1) / 2) / (F.sqrt(n - 1) / 2)
        serial = s["product"] / (F.sqrt(n - 1) * (k * k - 1) / 12)
        return 2 * _normal_share(-F.greatest(F.abs(runs), F.abs(serial))) < REJECTED

    return F.aggregate(places, start, add, judge)


def _chance_in(value: Column, alphabet: str) -> Column:
    """Chance that an ordinary string over the alphabet looks as random as this one; 1 if a test rejects randomness."""
    k = len(alphabet)

    def judge(plain: Column) -> Column:
        n = F.length(plain).cast("double")
        return _once(F.filter(F.split(plain, ""), lambda c: c != ""), lambda letters: _once(excess_of(plain, letters, n), lambda excess: weigh(plain, letters, n, excess)))

    def excess_of(plain: Column, letters: Column, n: Column) -> Column:
        squares = F.aggregate(F.array_distinct(letters), F.lit(0.0), lambda total, c: total + F.pow(n - F.length(F.replace(plain, c, F.lit(""))), F.lit(2.0)))
        return squares * k / n - n - (k - 1)

    def weigh(plain: Column, letters: Column, n: Column, excess: Column) -> Column:
        distance = (excess - n * UNEVENNESS) / F.sqrt(2.0 * (k - 1) + 4 * n * UNEVENNESS)
        if k == 64:
            changes = F.regexp_count(plain, F.lit(_CHANGE))
            distance = (distance + ((n - 1) * CHANGES - changes) / F.sqrt((n - 1) * CHANGES * (1 - CHANGES))) / 2**0.5
        uneven = _normal_share(-excess / F.sqrt(F.lit(2.0 * (k - 1)))) < REJECTED
        return F.when(uneven | _looks_ordered(letters, alphabet), 1.0).otherwise(_once(distance, _normal_share))

    return _once(F.rtrim(F.translate(F.lower(value) if k == 16 else value, "-_", "+/"), F.lit("=")), judge)


def _ordinary_chance(value: Column) -> Column:
    """Chance that an ordinary string looks as random as this one; 1 if it has no encoding or a test rejects randomness."""
    out = F.lit(1.0)
    for alphabet, form in reversed(ALPHABETS.items()):
        out = F.when(value.rlike(form), _chance_in(value, alphabet)).otherwise(out)
    return out


def _encoded(value: Column) -> Column:
    """Whether an encoding can be inferred for the string."""
    return value.rlike("|".join(ALPHABETS.values()))


def _by_chance(strings: Column) -> Column:
    """The strings with their chances, least ordinary first."""
    return F.array_sort(F.transform(strings, lambda x: F.struct(_ordinary_chance(x["value"]).alias("chance"), x["start"].alias("start"), x["end"].alias("end"))))


def _discoveries(tested: Column) -> Column:
    """The strings that pass the Benjamini-Hochberg step among all of their text, given in order of chance."""
    passed = F.transform(tested, lambda x, i: F.when(x["chance"] <= FALSE_DISCOVERIES * (i + 1) / F.size(tested), i + 1).otherwise(0))
    return F.slice(tested, F.lit(1), F.array_max(passed))


def _marked(spans: Column, place: int) -> Column:
    """Spans with their kind, in the order of fields that sorts them."""
    return F.transform(spans, lambda x: F.struct(x["start"].alias("start"), F.lit(place).alias("kind"), x["end"].alias("end")))


def find_secrets(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Secrets of every text: ``key`` and ``spans``, an array of ``start``, ``kind`` (its place in KINDS) and ``end``.

    Positions count code points, ends are exclusive, and spans come in order of start, then kind.
    Spans of different kinds may overlap.  A null or empty text has none; repeated rows give repeated
    results; other columns are not read.
    """
    body = F.col("text")
    rows = df.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = rows.select(
        "key",
        F.filter(_spans(body, ASSIGNED), lambda x: F.length(x["value"]) >= ASSIGNED_CHARS).alias("assign"),
        _spans(body, ACCESS).alias("access"),
        _spans(body, HEX).alias("hex"),
        F.filter(_spans(body, STRING), lambda x: _encoded(x["value"])).alias("strings"),
    )
    found = found.withColumn("tested", F.when(F.size("strings") > 0, _by_chance(F.col("strings")))).withColumn("random", _discoveries(F.col("tested")))
    marked = [_marked(F.coalesce(kind, F.array()) if kind == "random" else F.col(kind), place) for place, kind in enumerate(KINDS)]
    return found.select(F.col("key").alias(key), F.array_sort(F.concat(*marked)).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", names[x["kind"]], x["start"], x["end"])), ",")
