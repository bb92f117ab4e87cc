"""Packed token ids: exact round trips, and files against the tokenizer itself."""

from __future__ import annotations

import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tabulon.llm import token_files

ID = st.one_of(st.integers(0, 3), st.integers(0, 50_000), st.integers(0, 2**32 - 1))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(ID, max_size=200), min_size=1, max_size=5))
def test_packed_ids_come_back(blocks):
    ids = np.array([i for block in blocks for i in block], np.uint32)
    starts = np.cumsum([0, *map(len, blocks)])[:-1]
    words, n_words, escapes, n_escapes = token_files.packed(ids, starts)
    assert token_files.unpacked(words, escapes).tolist() == ids.tolist()
    for k, block in enumerate(blocks):  # each block can be read alone
        a, b = int(n_words[:k].sum()), int(n_escapes[:k].sum())
        assert token_files.unpacked(words[a:a + n_words[k]], escapes[b:b + n_escapes[k]]).tolist() == block


def test_small_ids_share_words():
    words, _, escapes, _ = token_files.packed(np.array([*[5] * 59, 70_000], np.uint32), np.array([0]))
    assert len(words) < 10 and escapes.tolist() == [70_000]


def test_files_hold_what_the_tokenizer_gives(spark, tmp_path):
    from tokenizers import Tokenizer

    texts = ["Some Words, it's 2024!", None, "", " \n\t ", "é ü — 日本 🙂 á b c", "<|endoftext|> ends <|startoftext|>here", "x" * 5000,
             "word " * 3000, "ΑΣ ΑΣ."]
    rows = [(3 * i, x, "s", "w", "o") for i, x in enumerate(texts)] + [(6, "repeated id", "s", "w", "o"), (None, "no id", "s", "w", "o")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string, words string, part string").repartition(4)
    token_files.write_tokens(docs, f"{tmp_path}/ids")
    found = sorted(token_files.read_tokens(spark, f"{tmp_path}/ids").collect(), key=lambda r: r.start)
    exact, start = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), 0
    for r, (doc_id, text, *_) in zip(found, sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1] or "")), strict=True):
        ids = exact.encode(text or "", add_special_tokens=False).ids + [2]
        assert (r.doc_id, r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (doc_id, start, len(ids), ids)
        start += len(ids)


def test_empty_table(spark, tmp_path):
    token_files.write_tokens(spark.createDataFrame([], "doc_id long, text string"), f"{tmp_path}/ids")
    assert token_files.read_tokens(spark, f"{tmp_path}/ids").isEmpty()
