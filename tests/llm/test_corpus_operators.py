"""Corpus operators on small made-up texts, odd rows included."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokewise.llm.components import connected_components
from spokewise.llm.decontamination import find_leaks
from spokewise.llm.encoding import Encoder
from spokewise.llm.fingerprints import likeness, with_fingerprints
from spokewise.llm.language_model import score_texts
from spokewise.llm.license_scan import scan_licenses
from spokewise.llm.license_texts import TEMPLATES
from spokewise.llm.overlap_join import candidate_links, overlap_groups, sketch
from spokewise.llm.packing import pack, plan, token_pieces
from spokewise.llm.quality import score_quality
from spokewise.llm.tables import written
from spokewise.llm.token_counts import count_tokens
from spokewise.llm.token_store import read_tokens, with_checksum, write_tokens
from spokewise.llm.toxicity import score_toxicity

SCHEMA = "doc_id long, text string, lang string, score double, n_tokens long, root long"
ODD = ["a  b\n  c", "<|endoftext|> x<|endoftext|>", "a  b \x1c c", "ÀΣ ΑΣ.", "", None, " ", "don't  'S  ", "é x", "漢字 🤖!!'s ½ Ⅷ",
       "a  b", "x'll!!'t", "one two", "long " * 30_000, "same words here", "same words here"]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def frame(spark, texts):
    """Documents with further columns whose names operators use themselves."""
    return spark.createDataFrame([(k, t, None, None, None, None) for k, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(300)]
    out = [" ".join(rng.choices(vocabulary, k=rng.randint(5, 200))) for _ in range(120)]
    for text in out[:40]:  # near copies of varying distance
        changed = text.split()
        for _ in range(rng.randint(0, 4)):
            changed[rng.randrange(len(changed))] = rng.choice(vocabulary)
        out.append(" ".join(changed))
    return out + ODD


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_the_library(texts, name):
    encoder = Encoder(tokenizer(name))
    vocabulary = encoder.library.decode_batch([[k] for k in range(0, 49_000, 7)], skip_special_tokens=False)
    for text, ids in zip(texts + vocabulary, encoder.encode(texts + vocabulary), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == encoder.library.encode(text or "", add_special_tokens=False).ids


def test_counts_and_store(spark, texts, scratch):
    path = tokenizer("byte_bpe_50k.json")
    library = Encoder(path).library
    ids = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    got = sorted(count_tokens(frame(spark, texts), path, limit=50).collect())
    assert [tuple(r) for r in got] == [(k, len((t or "").encode()), len(i), len(i) > 50) for k, (t, i) in enumerate(zip(texts, ids, strict=True))]
    write_tokens(frame(spark, texts), f"{scratch}/tokens", path, end_id=2)
    at = 0
    for row, i in zip(sorted(with_checksum(read_tokens(spark, f"{scratch}/tokens")).collect()), ids, strict=True):
        assert tuple(row)[1:] == (at, len(i) + 1, zlib.crc32(np.array([*i, 2], "<u4")))
        at += len(i) + 1


def test_packing_fills_sequences(spark, texts):
    pieces = written(token_pieces(frame(spark, texts), tokenizer("word_bpe_49k.json"), 0, 64), "pieces")
    rows = sorted(pack(pieces, 64).collect(), key=lambda r: (r.sequence_id, r.offset))
    assert len(rows) == pieces.count()
    ends = {}
    for r in rows:
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64
    assert len(ends) <= -(-sum(r.length for r in rows) // 64) + 1
    assert len(set(plan({5: 2, 3: 2}, 8).sequence)) == 1  # 5 + 3, twice


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80), (1, 60)])
def test_overlap_groups_equal_brute_force(spark, texts, width, percent):
    def runs(text):
        w = (text or "").lower().replace(" ", "_").replace("\x1c", "_").split()
        return {tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()

    sets = [runs(t) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = sorted(map(tuple, overlap_groups(frame(spark, texts), width, percent).collect()))
    assert got == [(k, len(s), g) for k, (s, g) in enumerate(zip(sets, group, strict=True))]


def test_a_common_passage_makes_no_cluster(spark):
    """Unlike documents stay apart before their texts are compared, near copies come together."""
    rng = random.Random(5)
    passage = " ".join(f"common{k}" for k in range(30))
    texts = [passage + " " + " ".join(f"w{rng.randrange(10**6)}" for _ in range(60)) for _ in range(200)]
    texts += [t + " end" for t in texts[:3]]
    sketches = written(sketch(frame(spark, texts), 3, 80, "doc_id", "text"), "sketches")
    clusters = connected_components(candidate_links(sketches, 80)).join(sketches, "node").groupBy("root").agg(F.sort_array(F.collect_list("doc_id")))
    assert sorted(r[1] for r in clusters.collect()) == [[0, 200], [1, 201], [2, 202]]


def test_leaks_and_licenses(spark, texts):
    item = texts[50] if len(texts[50].split()) > 20 else texts[51]
    edited = item.split()
    edited[10] = "other"
    docs = frame(spark, [*texts[60:100], "before " + " ".join(edited) + " after", None, "", "x\nReleased under the MIT License. y"])
    bench = spark.createDataFrame([(7, item), (8, None), (9, "two words")], "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.start_word) for r in find_leaks(docs, bench).collect()] == [(40, 7, 1)]
    found = scan_licenses(docs, {"MIT": "Released under the MIT License."}).collect()
    assert [tuple(r) for r in found] == [(43, "MIT", 1.0, 2, 33)]


def test_partial_and_edited_copies_beside_a_whole_one(spark):
    """Made-up words; each item has one whole copy and one that is cut or edited, among words of the item."""
    rng = random.Random(11)
    edits = [lambda w: w[:30], lambda w: w[20:], *[lambda w, n=n: [x if k % n else f"x{k}" for k, x in enumerate(w)] for n in (5, 6, 7, 8)],
             lambda w: [y for k, x in enumerate(w) for y in ([x, "more"] if k % 3 == 2 else [x])], lambda w: [x for k, x in enumerate(w) if k % 6]]
    least = [0.6, 0.6, 0.62, 0.66, 0.7, 0.74, 0.68, 0.66]
    items = [[f"w{j}-{k}" for k in range(50)] for j in range(len(edits))]
    copies = [[*(around := rng.choices(["the", "of", w[3], w[40]], k=300)), "|", *edit(w), "|", *around] for w, edit in zip(items, edits, strict=True)]
    docs = frame(spark, [" ".join(w) for w in [*copies, *items, items[0][:24], items[0][::-1]]])
    bench = spark.createDataFrame([(j, " ".join(w)) for j, w in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.score for r in find_leaks(docs, bench).collect()}
    assert sorted(got) == sorted((k, k % len(items)) for k in range(2 * len(items)))
    assert all(got[k, k] >= s - 1e-9 for k, s in enumerate(least)), got


def test_licenses_by_version_and_variant(spark):
    notices = {
        "GPL-2.0": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                   "published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
        "CC-BY-NC-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "CC-BY-SA-3.0-notice": "Licensed under CC BY-SA 3.0.",
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
                   "with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    }
    whole = {n: t for n, t in TEMPLATES.items() if n.endswith("-text")}
    cases = [*notices.items(), *whole.items()]
    found = scan_licenses(frame(spark, [f"words before {t} words after" for _, t in cases]).repartition(4), TEMPLATES).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(k, n) for k, (n, _) in enumerate(cases)]


def test_fingerprints(spark, texts):
    docs = frame(spark, texts).withColumn("changed", F.concat("text", F.lit(" end")))
    rows = with_fingerprints(docs, {"text": "a", "changed": "b"}).select("doc_id", "a", likeness(F.col("a"), F.col("b")).alias("near")).collect()
    digest = {r.doc_id: r.a for r in rows}
    assert digest[len(texts) - 1] == digest[len(texts) - 2]
    assert all(0 <= r.near <= 1 for r in rows)
    assert np.mean([r.near for r in rows if len(texts[r.doc_id] or "") > 300]) > 0.9


def test_classifiers_on_held_out_rows(spark):
    """Invented words stand for junk and for insults."""
    rng = random.Random(5)
    rows = []
    for k in range(400):
        w = ["".join(rng.choices(["ta", "ri", "no", "el"], k=3)) for _ in range(60)]
        if k % 4 == 0:
            w = [x.upper() + "!!" for x in w]
        if k % 4 == 1:
            w[::9] = ["zugwub"] * len(w[::9])
        rows.append((k, " ".join(w)))
    docs = spark.createDataFrame([*rows, (400, None), (401, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 != 0), int(k % 4 == 1)) for k in range(400)], "doc_id long, quality int, toxic int")
    for score, right in ((score_quality, lambda k: k % 4 != 0), (score_toxicity, lambda k: k % 4 == 1)):
        got = {r.doc_id: r for r in score(docs, labels, F.col("doc_id") < 300).collect()}
        assert len(got) == 402 and all(0 <= r.score <= 1 for r in got.values())
        assert np.mean([got[k].predicted == right(k) for k in range(300, 400)]) > 0.95
        assert score(docs, labels.limit(0), F.lit(True)).count() == 402


def test_language_model_prefers_what_it_has_read(spark, texts):
    docs = frame(spark, [*texts, "read twice before", "never seen words"])
    got = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 5 != 2, frequent=50).collect()}
    assert len(got) == len(texts) + 2
    tokens = {k: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for k, t in enumerate([*texts, "read twice before", "never seen words"])}
    counts = Counter(w for k, words in tokens.items() if k % 5 != 2 for w in words)
    for k, words in tokens.items():
        assert (got[k].n_tokens, got[k].n_known, got[k].train_tokens) == (len(words), sum(w in counts for w in words), counts.total())
        assert got[k].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in words))
        assert got[k].score <= 0
    learnt = [k for k in range(120) if k % 5 != 2]
    assert sum(got[k].score for k in learnt) > sum(got[k].base_score for k in learnt)


def test_language_model_equals_plain_model(spark):
    """No word follows the same word twice here, so each pair has one table and the model can be written out."""
    learnt = ["a b c d", "c a d b", "b d a e f", "f c b a"]
    new = ["a b c", "e f", "x a", "d e y", ""]
    docs = spark.createDataFrame([*enumerate(learnt), *enumerate(new, 10)], "doc_id long, text string")
    n = Counter((u, w) for t in learnt for u, w in zip([0, *t.split()], [*t.split(), 1], strict=True))
    assert set(n.values()) == {1}
    contexts, words = Counter(), Counter()
    for (u, w), k in n.items():
        contexts[u] += k
        words[w] += 1
    followers = Counter(u for u, _ in n)
    for frequent in (0, 3, 50):  # which words are broadcast must not matter
        got = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") < 10, frequent=frequent).collect()}
        for k, text in enumerate(new, 10):
            score = 0
            for u, w in zip([0, *text.split()], [*text.split(), 1], strict=True):
                parent = (max(words[w] - 0.75, 0) + (0.5 + 0.75 * len(words)) / (len(words) + 1)) / (len(n) + 0.5)
                score += math.log10((max(n[u, w] - 0.75, 0) + (0.5 + 0.75 * followers[u]) * parent) / (contexts[u] + 0.5))
            assert got[k] == pytest.approx(score, abs=1e-6), (frequent, text)


def test_empty_tables(spark, scratch):
    none = frame(spark, ["x"]).limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    bench = spark.createDataFrame([], "item_id long, text string")
    path = tokenizer("byte_bpe_50k.json")
    write_tokens(none, f"{scratch}/none", path, 2)
    for out in (overlap_groups(none), find_leaks(none, bench), find_leaks(frame(spark, ["x y z"]), bench), score_quality(none, labels, F.lit(True)),
                score_toxicity(none, labels, F.lit(True)), score_texts(none, F.lit(True)), count_tokens(none, path), read_tokens(spark, f"{scratch}/none"),
                pack(written(token_pieces(none, tokenizer("word_bpe_49k.json"), 0), "none")), scan_licenses(none, {"MIT": "a b c d"})):
        assert out.count() == 0


def test_quality_of_large_ids_and_many_short_texts(spark):
    first = (1 << 62) + 1
    docs = spark.range(first, first + 10_000).selectExpr("id as doc_id", "if(id % 2 = 0, 'taritari elno', 'ZZ!! ZZ!!') as text")
    labels = docs.selectExpr("doc_id", "int(doc_id % 2 = 0) as quality").limit(300)
    got = score_quality(docs, labels, F.lit(True))
    assert got.where("(doc_id % 2 = 0) = (predicted = 1)").count() == 10_000


def test_one_long_benchmark_item(spark):
    """Made-up words; the long item must not widen the others."""
    words = [f"w{k}" for k in range(20_000)]
    docs = frame(spark, [" ".join(words), " ".join(words[:30])])
    bench = spark.createDataFrame([(0, " ".join(words))] + [(k, " ".join(words[k : k + 30])) for k in range(1, 2000)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in find_leaks(docs, bench).collect()}
    assert {(0, k) for k in range(2000)} <= got and (1, 1) in got and (1, 0) not in got


def test_licenses_equal_alignment_with_every_template(spark):
    """Random small texts from few words, against the plain score of every passage."""
    rng = random.Random(6)
    templates = {f"T{k}": " ".join(f"t{k}x{j}" for j in range(n)) for k, n in enumerate((3, 6, 7, 10, 14, 20, 33))}
    texts = []
    for _ in range(150):
        w = rng.choice(list(templates.values())).split()
        for _ in range(rng.randint(0, 4)):
            at = rng.randrange(len(w))
            w[at : at + 1] = rng.choice([["x"], [], [w[at], "x"]]) if len(w) > 2 else [w[at]]
        texts.append(" ".join(["a", *w, "b"]))

    def best(text, template):
        row, top = [0] * (len(text) + 1), 0
        for t in template:
            new = [0]
            for j, x in enumerate(text, 1):
                new.append(max(0, row[j - 1] + (1 if x == t else -1), row[j] - 1, new[-1] - 1))
            row, top = new, max(top, *new)
        return top / len(template)

    expected = {(k, n) for k, t in enumerate(texts) for n, template in templates.items() if best(t.split(), template.split()) >= 0.8 - 1e-9}
    assert {(r.doc_id, r.license) for r in scan_licenses(frame(spark, texts), templates).collect()} == expected
