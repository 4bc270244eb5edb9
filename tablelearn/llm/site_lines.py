"""Drop the boilerplate lines of a site: those that too large a share of its pages have in common.

Lines that stand on many different pages are candidates.  That alone would also strip a page which a site shows in many slightly
different copies.  A page is such a copy if what it has besides candidates is worded like candidates too; the
share of a line is then taken over all other pages.

Only DataFrame functions are used.  Lines travel as 64-bit hashes, so counting them
shuffles a few bytes a line and never the pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.session import stored

#: A line on a larger share of a site's pages than this is boilerplate.
BOILERPLATE_RATIO = 0.05
#: Pages that must have a line before its share means anything.
LEAST_PAGES = 3
#: Share of phrases from which text counts as worded like other text.
ALIKE = 0.5

#: A letter that ends a phrase and the white space behind it; about every third word has one.
_PHRASE_END = r"[en]\s"

_HIDDEN = r"(?is)<!--.*?-->|<(script|style|head|template|noscript)\b.*?</\1\s*>"
_BLOCK = r"(?i)</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|footer|form|h[1-6]|header|hr|html|li|main|nav|ol|option|p|pre|section|table|td|th|tr|ul)\b[^>]*>"
_ENTITIES = {"&nbsp;": " ", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&amp;": "&"}


def url_host(url: Column) -> Column:
    """Host of a URL in lower case; null where there is none."""
    host = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.lower(F.nullif(host, F.lit("")))


def html_text(html: Column) -> Column:
    """Visible text of an HTML page, a line for each block element."""
    text = F.regexp_replace(html, _HIDDEN, " ")
    for end in "\r\n":
        text = F.replace(text, F.lit(end), F.lit(" "))
    text = F.regexp_replace(F.regexp_replace(text, _BLOCK, "\n"), r"<[^>]*>", "")
    for name, letter in _ENTITIES.items():
        text = F.replace(text, F.lit(name), F.lit(letter))
    return F.trim(F.replace(F.regexp_replace(text, r"\n\s+", "\n"), F.lit(" \n"), F.lit("\n")), F.lit(" \n"))


def phrase_hashes(lines: Column) -> Column:
    """Distinct hashes of the phrases in lines.

    A phrase ends where a word ends in one of certain letters, so an edit changes the phrase around it and no other.
    """
    return F.array_distinct(F.flatten(F.transform(lines, lambda x: F.transform(F.split(F.lower(F.trim(x)), _PHRASE_END), lambda y: F.hash(y)))))


def boilerplate_lines(df: DataFrame, site: str, text: str, ratio: float = BOILERPLATE_RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """Hashes of the boilerplate lines of every site: ``site`` and the array ``common``.

    Equal pages count once and slightly different copies of a page not at all, or else a page copied many times would look like boilerplate.
    A site has at most the mean number of lines of its pages, divided by ``ratio``, of candidates.
    """
    filled = F.filter(F.split(text, "\n"), lambda x: F.trim(x) != "")
    line_hash = lambda x: F.xxhash64(F.trim(x))
    pages = df.where(F.col(site).isNotNull() & F.col(text).isNotNull()).select(F.col(site).alias("site"), F.xxhash64(text).alias("page"), filled.alias("lines"))

    itself = F.array(F.lit(None).cast("long"))  # a line that every page has once, to count pages in the same pass
    lines = pages.select("site", "page", F.explode(F.concat(itself, F.array_distinct(F.transform("lines", line_hash)))).alias("line"))
    lines = lines.groupBy("site", "line").agg(F.count_distinct("page").alias("having"), F.min("page").alias("page"))
    # once they are written, Spark knows how few they are and can join them without a shuffle of the pages
    lines = stored(lines.where((F.col("having") >= least_pages) | F.col("line").isNull()), "line-counts")
    totals = lines.where("line IS NULL").select("site", F.col("having").alias("pages"))
    candidates = lines.where("line IS NOT NULL").join(totals, "site").where(F.col("having") > ratio * F.col("pages"))

    shown = candidates.groupBy("site", "page").agg(F.collect_list("line").alias("shown"))  # one page to read each candidate on
    phrases = phrase_hashes(F.filter("lines", lambda x: F.array_contains("shown", line_hash(x))))
    wording = pages.join(shown, ["site", "page"]).dropDuplicates(["site", "page"]).select("site", F.explode(phrases).alias("phrase"))
    wording = wording.groupBy("site").agg(F.collect_set("phrase").alias("wording"))
    known = stored(candidates.groupBy("site").agg(F.collect_list("line").alias("common")).join(wording, "site"), "candidate-wording")

    own = phrase_hashes(F.filter("lines", lambda x: ~F.array_contains("common", line_hash(x))))
    found = F.array_intersect(F.array_distinct(F.transform("lines", line_hash)), "common")
    different = F.exists(F.array(own), lambda x: F.size(F.array_intersect(x, "wording")) < ALIKE * F.size(x))  # bound by a name, the phrases are found once
    judged = pages.join(known, "site").groupBy("site", "page").agg(F.first(found).alias("found"), F.first(different).alias("different")).where("different")
    judged = stored(judged, "own-pages")
    counts = judged.groupBy("site").agg(F.count("*").alias("pages"))
    having = judged.select("site", F.explode("found").alias("line")).groupBy("site", "line").agg(F.count("*").alias("having")).where(F.col("having") >= least_pages)
    return having.join(counts, "site").where(F.col("having") > ratio * F.col("pages")).groupBy("site").agg(F.collect_list("line").alias("common"))


def drop_site_lines(df: DataFrame, site: str, text: str = "text", ratio: float = BOILERPLATE_RATIO, least_pages: int = LEAST_PAGES, dropped: str = "n_dropped_lines") -> DataFrame:
    """Take every line out of ``text`` that is boilerplate for the row's ``site``.

    All rows and columns stay, with the number of lines taken out in ``dropped``, which replaces a column of that name.  Lines are compared without the spaces around them;
    blank lines stay, and so do rows without a site.  A null text stays null with nothing dropped.  Repeated
    rows are treated alike; an empty table stays empty.
    """
    # once it is written, Spark knows its size and can join it without a shuffle of the pages
    common = stored(boilerplate_lines(df, site, text, ratio, least_pages), "site-lines")
    rows = df.select(F.col(site).alias("own_site"), F.col(text).alias("body"), F.struct("*").alias("row")).join(common, F.col("own_site") == F.col("site"), "left")
    lines = F.split("body", "\n")
    left = F.filter(lines, lambda x: ~F.array_contains("common", F.xxhash64(F.trim(x))) | (F.trim(x) == ""))
    rows = rows.select("row", "body", F.when(F.col("common").isNotNull() & F.col("body").isNotNull(), left).alias("left"))
    new = {text: F.coalesce(F.array_join("left", "\n"), "body"), dropped: F.coalesce(F.size(lines) - F.size("left"), F.lit(0))}
    kept = {name: new.get(name, F.col("row").getField(name)) for name in df.columns if name != dropped}
    return rows.select(*(value.alias(name) for name, value in (kept | new).items()))
