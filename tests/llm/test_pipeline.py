"""The corpus pipeline, step by step, on made-up documents with odd rows."""

import random

import numpy as np
import pytest

import corpus_pipeline
from spokewise.llm.encoding import encoder
from spokewise.llm.queries import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good texts, junk (0 mod 4), insults (1 mod 4, invented word), near copies, one leak, null, empty and repeated rows."""
    rng, path = random.Random(2), str(tmp_path_factory.mktemp("corpus"))
    words = ["".join(rng.choices(["ta", "ri", "no", "el"], k=3)) for _ in range(400)]
    item = " ".join(rng.choices(words, k=40))
    rows = []
    for k in range(240):
        w = rng.choices(words, k=60)
        if k % 4 == 0:
            w = [x.upper() + "!!" for x in w]
        if k % 4 == 1:
            w[::9] = ["zugwub"] * len(w[::9])
        rows.append((k, " ".join(w)))
    rows += [(300, rows[2][1]), (301, rows[3][1] + " more"), (302, f"before {item} after"), (303, None), (304, ""), (305, rows[6][1]), (305, rows[6][1])]
    spark.createDataFrame([(i, t, None, "s", None) for i, t in rows], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(k, int(k % 4 != 0), int(k % 4 == 1)) for k in range(240)] + [(None, 1, 1), (5, None, None)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None), (None, "x y z")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_step_and_the_tokens(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    texts, good = {r["doc_id"]: r["text"] or "" for r in docs.collect()}, {k for k in range(240) if k % 4 > 1}
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, folder), name.replace(" ", "-"))
        assert docs.schema.simpleString() == spark.read.parquet(f"{folder}/documents.parquet").schema.simpleString()
        kept.append({r["doc_id"] for r in docs.collect()})
    junk, insults = {k for k in range(0, 240, 4)}, {k for k in range(1, 240, 4)}
    assert len(kept[0] & junk) < 4 and len(kept[1] & insults) < 4
    assert good | {300, 301, 302} <= kept[1]
    assert not {300, 301, 305} & kept[2] and good | {302} <= kept[2]
    assert kept[2] - kept[3] == {302}
    sequences = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    found = {}
    for row in sequences:
        ids, at = np.frombuffer(row["ids"], "<u4"), 0
        for piece in row["pieces"]:
            found[piece["doc_id"], piece["piece"]] = ids[at : at + piece["length"]].tolist()
            at += piece["length"]
        assert at == len(ids) <= 2048
    library = encoder(tokenizer_file("word_bpe_49k.json")).library
    assert found == {(k, 0): [*library.encode(texts[k], add_special_tokens=False).ids, 0] for k in kept[3]}


def test_steps_take_empty_tables(spark, folder):
    none = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0
