"""Repetition, secrets, boilerplate lines, near duplicates and leaks against brute-force versions on small tables."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablelearn.llm.components import connected_components
from tablelearn.llm.decontaminate import EDITS, WINDOW, edit_distance, find_leaks
from tablelearn.llm.near_duplicates import near_duplicates
from tablelearn.llm.repetition import repetition_coverage
from tablelearn.llm.secret_scan import KINDS, find_secrets
from tablelearn.llm.site_lines import drop_site_lines, html_text, url_host

WORD = re.compile("[^\x20\x09-\x0d]+")


def repeated_words(words, width=5):
    runs = Counter(tuple(words[i : i + width]) for i in range(len(words) - width + 1))
    return len({i + k for i in range(len(words) - width + 1) if runs[tuple(words[i : i + width])] > 1 for k in range(width)})


def test_repetition_counts(spark):
    draw = random.Random(5)
    texts = ["".join(draw.choice(["a", "b ", "\n", "é ", "c d", "$", " ", "\n\n", "\x0b"]) for _ in range(draw.randint(0, 90))) for _ in range(500)]
    texts += [None, "", "\n", "w " * 30000]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    for row in repetition_coverage(df).collect():
        text = texts[row.doc_id] or ""
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), repeated_words(words))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected, repr(text)
    assert repetition_coverage(df.limit(0)).count() == 0


def test_repetition_verdict(spark):
    plain = " ".join(f"word{i}" for i in range(200))
    line = " ".join(f"line{i}" for i in range(12))
    df = spark.createDataFrame([(1, plain), (2, plain + "\n" + plain), (3, "\n".join([plain, line, line])), (4, "\n".join([line] * 9))], "doc_id long, text string")
    assert {r.doc_id for r in repetition_coverage(df).where("repetitive").collect()} == {2, 4}


#: Made up for this test: no string here opens anything.
SECRETS = [
    ("token=abc", []),
    ('é Password : "hunter22" x', [("assign", 2, 22)]),
    ("secret:token:abcdef", []),
    ("AKIA" + "Q" * 15 + " AKIA" + "Z7" * 8, [("access", 20, 40)]),
    ("x" + "0a" * 11 + " " + "dead" * 6, [("hex", 24, 48)]),
    ("api_key=" + "f" * 24, [("assign", 0, 32), ("hex", 8, 32)]),
    ("an_ordinary_name_for_a_long_variable ThisIsAnotherOrdinaryNameNumber12", []),
    ("see R4tq9ZxLw7Kc2VbN8mYd3HgF6jPs1TeA0uQi5oXv now", [("random", 4, 44)]),
    ("see ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789 now", []),
    (None, []),
    ("", []),
]


def test_secrets(spark):
    df = spark.createDataFrame([(i, t, "x") for i, (t, _) in enumerate(SECRETS)], "doc_id long, text string, spans string")
    found = {r.doc_id: [(KINDS[s.kind], s.start, s.end) for s in r.spans] for r in find_secrets(df).collect()}
    assert found == {i: spans for i, (_, spans) in enumerate(SECRETS)}
    assert find_secrets(df.limit(0)).count() == 0


def test_texts_with_many_secrets(spark):
    draw = random.Random(8)
    # made up for this test: these strings open nothing
    makers = [lambda: "token=" + "".join(draw.choices("xyz-", k=draw.randint(3, 9))), lambda: "AKIA" + "Q7" * draw.randint(7, 9),
              lambda: "".join(draw.choices("0123456789abcdef", k=draw.randint(22, 30))), lambda: "é plain"]
    texts = [" ".join(draw.choice(makers)() for _ in range(n)) for n in (1, 127, 128, 129, 700, 20000)]
    patterns = [(r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 6), (r"(AKIA[A-Z0-9]+)", 20), (r"([0-9a-f]+)", 24)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in find_secrets(df).collect():
        expected = sorted((m.start(), kind, m.end()) for kind, (p, least) in enumerate(patterns) for m in re.finditer(p, texts[row.doc_id]) if len(m[1]) >= least)
        assert [tuple(s) for s in row.spans if s.kind < 3] == expected


@pytest.mark.parametrize("length, least", [(20, 0.8), (32, 0.95), (40, 0.95)])
def test_random_strings_are_found(spark, length, least):
    draw = random.Random(length)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    names = " ".join(f"an_ordinary_name_for_variable_{k}" for k in range(100))
    tokens = ["".join(draw.choices(letters, k=length)) for _ in range(300)]  # made up for this test: they open nothing
    for before in ("see ", names + " "):
        df = spark.createDataFrame([(k, before + t + " now") for k, t in enumerate(tokens)], "doc_id long, text string")
        found = [[(s.start, s.end) for s in r.spans if KINDS[s.kind] == "random"] for r in find_secrets(df).collect()]
        assert sum(spans == [(len(before), len(before) + length)] for spans in found) >= least * len(tokens)


def test_secret_scan_stays_native(spark):
    df = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    plan = find_secrets(df)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_boilerplate_lines(spark):
    pages = [(i, "a", f"page {i}\n menu \n\nend {i}") for i in range(30)]
    pages += [(100 + i, "a", "copied page\nwith lines") for i in range(30)]  # copies count once
    pages += [(200, "b", "menu\nalone"), (201, None, "menu"), (202, "a", None), (203, "a", "")]
    df = spark.createDataFrame(pages, "id long, site string, text string").withColumn("n_dropped_lines", F.lit("old"))
    rows = {r.id: (r.text, r.n_dropped_lines) for r in drop_site_lines(df, "site").collect()}
    assert rows[3] == ("page 3\n\nend 3", 1)
    assert rows[100] == ("copied page\nwith lines", 0)
    assert rows[200] == ("menu\nalone", 0) and rows[201] == ("menu", 0) and rows[202] == (None, 0) and rows[203] == ("", 0)
    assert len(rows) == len(pages)
    assert drop_site_lines(df.limit(0), "site").count() == 0


def test_near_copies_count_as_one_page(spark):
    draw = random.Random(4)
    line = lambda: " ".join("".join(draw.choice("etaoinshrdlu") for _ in range(draw.randint(2, 8))) for _ in range(20))
    pages = {i: ["menu", *(line() for _ in range(6))] for i in range(40)}
    base = [line() for _ in range(12)]
    for k in range(100, 200):  # slightly different copies of one page
        own = [*base]
        for _ in range(draw.randint(1, 3)):
            at = draw.randrange(12)
            own[at] = own[at].replace(draw.choice(own[at].split(" ")), f"changed{k}", 1)
        pages[k] = ["menu", *own]
    df = spark.createDataFrame([(i, "a", "\n".join(lines)) for i, lines in pages.items()], "id long, site string, text string")
    rows = {r.id: r.text for r in drop_site_lines(df, "site").collect()}
    assert rows == {i: "\n".join(lines[1:]) for i, lines in pages.items()}


def test_sites_that_are_mostly_boilerplate(spark):
    draw = random.Random(11)
    line = lambda: " ".join("".join(draw.choice("etaoinshrdlu") for _ in range(draw.randint(2, 8))) for _ in range(12))
    rows, expected = [], {}
    for site, common, own in (("a", 20, 2), ("b", 16, 4), ("c", 30, 1)):
        shared = [line() for _ in range(common)]
        for k in range(60):
            lines = [line() for _ in range(own)]
            at = draw.randint(0, common)
            expected[site, k] = "\n".join(lines)
            rows.append((site, k, "\n".join(shared[:at] + lines + shared[at:]), 1, 2))
    df = spark.createDataFrame(rows, "site string, id long, text string, common int, left int")
    found = drop_site_lines(df, "site")
    assert {(r.site, r.id): r.text for r in found.collect()} == expected
    assert found.columns == [*df.columns, "n_dropped_lines"] and found.where("common = 1 AND left = 2").count() == 180


def test_page_text(spark):
    html = "<head><title>t</title></head><!-- <p>no</p> --><div>One <b>two</b>&amp;</div>\n<script>var a='<p>';</script><p>three"
    df = spark.createDataFrame([(html, "https://user@WWW.a.example:80/x"), ("", "no url"), (None, None)], "html string, url string")
    rows = df.select(html_text(F.col("html")), url_host(F.col("url"))).collect()
    assert [tuple(r) for r in rows] == [("One two&\nthree", "www.a.example"), ("", None), (None, None)]


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups_by_brute_force(texts, similarity):
    group = {k: k for k in texts}
    sets = {k: shingles(t) for k, t in texts.items()}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]) - 1e-9 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def test_near_duplicates(spark):
    draw = random.Random(8)
    base = [f"w{draw.randint(0, 400)}" for _ in range(120)]
    texts = {}
    for k in range(250):  # a large group of copies at every distance from each other
        words = base[: draw.choice([120, 119, 100, 7, 4])]
        for _ in range(draw.choice([0, 1, 2, 3, 5])):
            words[draw.randrange(len(words))] = f"x{k}"
        texts[k * 3 - 20] = " ".join(words)
    texts |= {1001: None, 1002: "", 1003: " \n", 1004: "One Word", 1005: "one word", 1006: "one  word ."}
    df = spark.createDataFrame([(k, t, 0) for k, t in texts.items()], "doc_id long, text string, component_id int")
    rows = near_duplicates(df).collect()
    assert {r.doc_id: r.component_id for r in rows} == groups_by_brute_force(texts, 0.85)
    assert all(r.n_shingles == len(shingles(texts[r.doc_id])) and r.kept == (r.doc_id == r.component_id) for r in rows)
    assert near_duplicates(df.limit(0)).count() == 0


@pytest.mark.parametrize("edges, expected", [
    ([], {}),
    ([(i, i + 1) for i in range(40)], dict.fromkeys(range(41), 0)),
    ([(9, k) for k in range(2, 30)] + [(50, 51), (51, 50), (60, 60)], {**dict.fromkeys(range(2, 30), 2), 50: 50, 51: 50}),
])
def test_components(spark, edges, expected):
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == expected and len(found) == len(expected)


def test_edit_distance():
    draw = random.Random(2)
    for _ in range(500):
        item, text = ("".join(draw.choice("abc") for _ in range(draw.randint(low, 20))) for low in (1, 0))
        last = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            row = [i]
            for j, b in enumerate(text, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
            last = row
        assert edit_distance(item, text) == min(last)


def edited(draw, text, share):
    letters = list(text)
    for _ in range(int(share * len(letters))):
        at = draw.randrange(len(letters))
        letters[at : at + 1] = draw.choice(["", draw.choice("etaoinshr"), letters[at] + draw.choice("etaoinshr")])
    return "".join(letters)


def test_leaks_by_brute_force(spark):
    draw = random.Random(6)
    words = lambda n: " ".join("".join(draw.choice("etaoinshrdlu") for _ in range(draw.randint(2, 9))) for _ in range(n))
    items = {k: words(draw.choice([2, 4, 7, 9, 25, 40])) for k in range(60)}
    documents = []
    for k in range(240):
        item = items[draw.randrange(60)]
        own = edited(draw, item, draw.choice([0.0, 0.05, 0.1, 0.2])) if k % 4 else ""
        documents.append((k, f"{words(draw.randint(0, 40))} {own.upper() if k % 3 else own.replace(' ', ', ')} {words(draw.randint(0, 40))}"))
    plain = {k: " " + " ".join(re.findall("[a-z]+", t.lower())) + " " for k, t in documents}
    distance = {(k, i): 0 if f" {x} " in t else edit_distance(x, t) for k, t in plain.items() for i, x in items.items()}
    truth = {pair: d for pair, d in distance.items() if d <= (0 if len(items[pair[1]]) < WINDOW else int(EDITS * len(items[pair[1]])))}
    df = spark.createDataFrame([(*d, 1) for d in documents + [(500, None), (501, "")]], "doc_id long, text string, item_id int").repartition(5)
    benchmark = spark.createDataFrame([*items.items(), (90, None), (91, "?!"), (None, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.n_edits for r in find_leaks(df, benchmark).collect()}
    assert found.keys() <= truth.keys() and all(truth[pair] <= n for pair, n in found.items())
    assert {pair for pair, n in truth.items() if n == 0} <= found.keys()
    long = {pair for pair in truth if len(items[pair[1]]) > 120}  # items with few windows are met less often once they are edited
    assert len(long & found.keys()) >= 0.95 * len(long)
    assert find_leaks(df.limit(0), benchmark).count() == 0
    assert find_leaks(df, benchmark.limit(0)).count() == 0


def test_leaks_at_the_edit_limit(spark):
    draw = random.Random(9)
    items = {k: " ".join("".join(draw.choice("etaoinshrdlu") for _ in range(draw.randint(2, 9))) for _ in range(25)) for k in range(200)}
    df = spark.createDataFrame([(k, edited(draw, x, 0.19)) for k, x in items.items()], "doc_id long, text string")
    found = find_leaks(df, spark.createDataFrame([*items.items()], "item_id long, text string")).where("doc_id = item_id").count()
    assert found >= 0.9 * len(items)
