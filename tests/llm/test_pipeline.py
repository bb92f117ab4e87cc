"""All stages on a small table made up for the test, with the answer written out."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from tests.llm.test_documents import edited, words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, times int, copy string, row string, part int"


def toxic(i: int) -> str:
    """An invented text in which two invented words stand for toxic ones."""
    own = words(500 + i, 40).split()
    return " ".join([*own[:10], "zorgul", "blarkic", *own[10:20], "zorgul", *own[20:]])


def test_every_stage_keeps_what_it_should(spark, tmp_path):
    passage = words(900, 60)
    texts = {1: words(1, 60), 2: edited(words(1, 60), 30), 3: f"{words(3, 50)} {passage} {words(4, 50)}", 4: f"{words(5, 50)} {passage}",
             5: passage, 6: None, 7: "", 8: " \n ", 9: words(9, 80), 10: toxic(0)}
    rows = [(i, x, "en", "s", len(x or ""), "k", 7, "c", "r", 3) for i, x in texts.items()]
    rows += [rows[8], (None, words(11, 70), None, None, 5, None, None, None, None, None), (None, toxic(1), None, "s", 5, None, None, None, None, None),
             (None, words(9, 80), None, None, 5, None, None, None, None, None)]
    taught = [(1000 + i, toxic(9 + i) if i % 2 else words(2000 + i, 40), "en", "s", 1, "", 0, "", "", 0) for i in range(300)]
    spark.createDataFrame([(i, i % 2) for i, *_ in taught], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame(rows + taught, SCHEMA).repartition(3).cache()
    found = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, corpus_pipeline.staged(stage(spark, docs, str(tmp_path)), "stage")
        assert name == "packing" or docs.schema == before.schema
        found[name] = Counter((r.doc_id, r.text) for r in docs.collect() if r.doc_id is None or r.doc_id < 1000) if name != "packing" else docs.collect()
    clean = Counter((r[0], r[1]) for r in rows if "zorgul" not in (r[1] or ""))
    assert found["toxicity"] == clean and clean[9, texts[9]] == 2
    one = found["near duplicates"]
    assert sum(one[i, texts[i]] for i in (1, 2)) == 1 and one[9, texts[9]] + one[None, texts[9]] == 1
    assert all(one[i, texts[i]] == 1 for i in (3, 4, 5, 6, 7, 8)) and one[None, words(11, 70)] == 1
    cut = found["repeated passages"]
    left = {i: x for i, x in cut if i in (3, 4, 5)}
    assert set(left) == {3, 4} and all(passage not in x and x.startswith(texts[i][:200]) for i, x in left.items())
    assert sum(cut.values()) == sum(one.values()) - 1
    assert {i for i, _ in found["source mix"]} <= {i for i, _ in cut} and (None, words(11, 70)) in found["source mix"]
    assert max(found["source mix"].values()) == 2 and not any(i in (6, 7, 8) for i, _ in found["source mix"])
    sequences = Counter()
    for r in sorted(found["packing"], key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences[r.sequence_id] and len(r.ids) == 4 * r.length
        sequences[r.sequence_id] += r.length
    assert max(sequences.values()) <= 1024


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    none = spark.createDataFrame([], SCHEMA)
    assert all(stage(spark, none, str(tmp_path)).isEmpty() for _, stage in corpus_pipeline.STAGES)
