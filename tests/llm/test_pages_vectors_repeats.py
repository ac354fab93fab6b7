"""Main text of pages, exact clustering and periodic runs, on rows made up here."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokewise.llm.clustering import cluster_vectors
from spokewise.llm.main_text import extract_main_text, main_text
from spokewise.llm.repeats import Matcher, periodic_runs

# Made-up pages and the text that a reader would take from them.
ARTICLE = "<article><header><h1>Old  bridge\nreopens</h1></header><p>Short.<p>A &lt;b&gt; &amp; c&nbsp;d<br>e <b>f</b>g.</p><div class='ad box'>Buy!</div><ul><li><a href=x>One</a></ul></article>"
PAGES = [
    (f"<html><head><title>t</title><script>var a='<p>';</script></head><body class='has-sidebar'><nav>Home</nav>{ARTICLE}"
     "<section id=comments><article>First!</article></section><footer>&copy; us</footer>", "Old bridge reopens\nShort.\nA <b> & c d e fg.\nOne"),
    ("<div class=menu><ul><li><a href=1>Home</a><li><a href=2>News</a></ul></div>" + "<p>" + "word " * 40 + "</p><p>End.</p><form>Name <input></form>",
     ("word " * 40).strip() + "\nEnd."),
    ("<div class='ad'>never closed<article><p>Text</p></article>", "Text"),
    ("plain text", "plain text"),
    ("<nav>Only a menu</nav>", ""),
    ("<!-- <p>hidden</p>", ""),
    ("", ""),
    (None, ""),
]


@pytest.mark.parametrize("html, text", PAGES)
def test_main_text(html, text):
    assert main_text(html) == text


def test_long_pages_keep_all_text():
    blocks = [f"paragraph {k} of many" for k in range(20_000)]
    assert main_text("<main>" + "".join(f"<p>{b}</p>" for b in blocks) + "</main>") == "\n".join(blocks)


def test_pages_frame(spark):
    rows = [(k, "u", h, 1, "x") for k, (h, _) in enumerate(PAGES)] + [(None, None, None, None, None), (0, "u", PAGES[0][0], 1, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, n_chars long, text string")
    got = sorted((r["page_id"], r["text"], r["n_chars"]) for r in extract_main_text(pages).where("page_id is not null").collect())
    assert got == sorted([(k, t, len(t)) for k, (_, t) in enumerate(PAGES)] + [(0, PAGES[0][1], len(PAGES[0][1]))])
    assert extract_main_text(pages.limit(0)).count() == 0


def plain_clusters(rows, clusters, rounds):
    """The same clustering by comparing everything in Python integers."""
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v is not None and len(v) == 4 and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        found = assign()
        for k in range(len(centroids)):
            if own := [v for (_, v), (_, c) in zip(kept, found, strict=True) if c == k]:
                centroids[k] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    return sorted((i, c, d) for (i, _), (d, c) in zip(kept, assign(), strict=True)), centroids


@pytest.mark.parametrize("n", [0, 3, 400])
def test_clusters_equal_full_comparison(spark, n):
    rng = random.Random(n)
    rows = [(k, [rng.choice([0.0, 0.5, 1.0]) + rng.choice([0, 0, rng.gauss(0, 0.1)]) for _ in range(4)]) for k in range(n)]
    odd = [(1000, None), (1001, [1.0]), (1002, [1.0, None, 0.0, 0.0]), (1003, [float("nan"), 0.0, 0.0, 0.0]), (1004, [float("inf")] * 4)]
    rows += odd + rows[:2] + [(2000 + k, [0.25] * 4) for k in range(n // 4)]
    frame = spark.createDataFrame([(*r, 7) for r in rows], "vec_id long, embedding array<double>, cluster int")
    vectors, centroids = cluster_vectors(frame, width=4, clusters=8, rounds=5)
    expected, ends = plain_clusters(rows, 8, 5)
    assert sorted(map(tuple, vectors.collect())) == expected
    assert centroids.tolist() == ends


def plain_runs(words):
    """Every run by walking through the words once per period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at + period - start
            if length >= max(12, 2 * period):
                found.setdefault((start, length), period)
            at += 1
    return sorted((s, n, p) for (s, n), p in found.items())


def test_runs_equal_plain_search(spark):
    rng = random.Random(5)
    texts = [None, "", " \n", "a", "x " * 70, "a b " * 3, "A a " * 6 + "\x0b.", "é\x1cb " * 12]
    for _ in range(250):
        words = rng.choices("abcdefghijklmnop"[: rng.choice([1, 2, 3, 16])], k=rng.choice([11, 12, 30, 90, 250]))
        at = rng.randrange(len(words))
        period = rng.randint(1, len(words) // 2)
        texts.append(rng.choice([" ", "\n", "\t "]).join(words[:at] + [words[at + k % period] if at + period < len(words) else words[at] for k in range(len(words) - at)]))
    frame = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts + texts[:5])], "doc_id long, text string, runs int").repartition(3)
    rows = periodic_runs(frame).orderBy("doc_id").collect()
    assert len(rows) == len(texts) + 5
    for row, text in zip(rows, texts + texts[:5], strict=True):
        words = [w for w in (text or "").replace("\n", " ").replace("\t", " ").replace("\x0b", " ").split(" ") if w]
        runs = plain_runs(words)
        assert sorted((r["start"], r["length"], r["period"]) for r in row["runs"]) == runs
        again = {k for s, n, p in runs for k in range(s + p, s + n)}
        assert row["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in again)
    assert periodic_runs(frame.where(F.lit(False))).count() == 0


def test_matcher_counts_common_items():
    rng = np.random.default_rng(2)
    for alphabet in (1, 2, 5):
        items = rng.integers(0, alphabet, 400).astype(np.uint64)
        a, b = rng.integers(0, 400, (2, 3000))
        a, b = a[a != b], b[a != b]
        for x, y, n in zip(a.tolist(), b.tolist(), Matcher(items)(a, b).tolist(), strict=True):
            most = 400 - max(x, y)
            differs = np.flatnonzero(items[x : x + most] != items[y : y + most])
            assert n == (differs[0] if len(differs) else most)
