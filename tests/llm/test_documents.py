"""Operators on small texts made up for the tests, compared with plain brute force."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tabulon.llm import chat, fingerprints, language, mixing, ngram_join, packing, quality_rules, suffix_dedup, token_counts, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, lang string, key string, size string, score string, grams string"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeilnorst", k=rng.randint(2, 8))) for _ in range(n))


def edited(text: str, *places: int) -> str:
    parts = text.split(" ")
    for p in places:
        parts[p] = "CHANGED"
    return " ".join(parts)


BASE = words(1, 300)
PASSAGE = words(2, 60)
TEXTS = [BASE, BASE, edited(BASE, 50), edited(BASE, 50, 150), edited(BASE, *range(0, 300, 9)), BASE.upper(),
         f"{words(3, 80)} {PASSAGE} {words(4, 70)}", f"{words(5, 90)}\n{PASSAGE}\t{words(6, 40)}", f"{PASSAGE} {PASSAGE}", None, "", " \n ",
         "one two", "One  TWO", "é ü — 日本 🙂   x", "x" * 450, "a b a b a b a b a b", "l 1\nl 1\nl 1 # |", words(7, 5000)]


@pytest.fixture(scope="module")
def docs(spark):
    """Extra columns have names that the operators use, too; one row is repeated, one has no id."""
    rows = [(10 * i, x, [None, "b", "a"][i % 3], None, "k", "s", "x", "g") for i, x in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[6], (None, "no id here", "a", "en", "", "", "", "")], SCHEMA).repartition(3)


def ids(df, *columns):
    return {r.doc_id: tuple(r[c] for c in columns) for r in df.collect() if r.doc_id is not None}


def test_near_duplicates_match_all_pairs(docs):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for i, x in enumerate(TEXTS):
        w = WORD.findall((x or "").translate(lower))
        sets[10 * i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = ngram_join.near_duplicates(docs)
    assert found.count() == docs.count()
    assert ids(found, "n_shingles", "component_id") == {i: (len(s), root[i]) for i, s in sets.items()}


def test_repeated_rows_link_like_single_ones(spark):
    a, b, c = words(20, 50), words(21, 100), words(22, 50)
    own = f"{a} {b}"
    rows = [(1, own), (1, own), (2, edited(own, 100)), (3, f"{c} {b}")]  # similarities to the first: 0.93 and 0.49
    rows += [(10 * k + i, f"{x} {i}") for k, x in ((1, a), (2, c)) for i in range(4)]  # make b's n-grams the rarest
    found = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert Counter((r.doc_id, r.component_id) for r in found.collect()) == Counter(
        [(1, 1), (1, 1), (2, 1), (3, 3), *((10 * k + i, 10 * k) for k in (1, 2) for i in range(4))])


def without_repeated_windows(bodies: list[bytes]) -> list[tuple]:
    often, found = Counter(b[i:i + 200] for b in bodies for i in range(len(b) - 199)), []
    for b in bodies:
        gone = [False] * len(b)
        for k in range(len(b) - 199):
            if often[b[k:k + 200]] > 1:
                gone[k:k + 200] = [True] * 200
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        found.append((len(b), sum(gone), spans, bytes(c for c, g in zip(b, gone) if not g)))
    return found


def test_links_that_no_hub_has(spark, monkeypatch):
    """Two documents are alike, but a third, unlike both, is the hub of all rare n-grams that they share."""
    shared, one, x, y, z = (words(40 + i, n) for i, n in enumerate((12, 40, 60, 60, 60)))
    start, two = one.split()[:4], words(46, 100).split()
    texts = [f"{shared} {' '.join(start + two)}", f"{shared} {one} this", f"{shared} {one} that"]
    # what the three hold besides occurs elsewhere, too, so that the n-grams of all three are the rarest
    texts += [f"{one} {x}", f"{one} {y}", *(" ".join([*half, w]) for half in (two[:50], two[50:]) for w in (x, y, z)), " ".join(two[46:54]), " ".join(start + two[:4])]
    texts = dict(enumerate(texts))
    docs = spark.createDataFrame([*texts.items(), (None, texts[2])], "doc_id long, text string").repartition(3)

    def component():
        found = ngram_join.near_duplicates(docs).collect()
        return {r.doc_id: r.component_id for r in found}

    assert component() == {i: i for i in texts} | {2: 1, None: 1}
    monkeypatch.setattr(ngram_join, "_between_components", lambda *_: spark.createDataFrame([], "a long, b long"))
    assert component()[2] == 2  # only members' comparison in blocks finds the link


@pytest.mark.parametrize("runs_per_shard", [4000, 2])
def test_repeated_windows_match_brute_force(docs, monkeypatch, runs_per_shard):
    monkeypatch.setattr(suffix_dedup, "RUNS_PER_SHARD", runs_per_shard)
    expected = without_repeated_windows([(x or "").encode() for x in [*TEXTS, TEXTS[6], "no id here"]])
    found = suffix_dedup.without_repeats(docs)
    assert ids(found.withColumn("kept", F.hex("kept")), "n_bytes", "n_removed", "n_spans", "kept") == {
        10 * i: (*x[:3], x[3].hex().upper()) for i, x in enumerate(expected[:len(TEXTS)])}


@pytest.mark.parametrize("longest", [4096, 100])
def test_texts_that_repeat_themselves(spark, monkeypatch, longest):
    monkeypatch.setattr(suffix_dedup, "LONGEST_RUN", longest)
    texts = ["-" * 900, "-" * 250 + words(30, 60), "=" * 200, "=" * 201 + "x", "ab" * 300, "ba" * 100, "abcdefg" * 60, words(31, 60) + "+-" * 110,
             words(32, 50), f"{words(33, 50)} {words(32, 50)}"]
    rows = spark.createDataFrame([(i // 2, x) for i, x in enumerate(texts)], "doc_id long, text string").repartition(3)  # ids occur twice
    found = suffix_dedup.without_repeats(rows).collect()
    expected = without_repeated_windows([x.encode() for x in texts])
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == Counter(
        (i // 2, *x) for i, x in enumerate(expected))


def test_runs_of_repetitive_texts_stay_short():
    body = np.full(1 << 21, ord("-"), np.uint8)
    *_, first, last, recurs = suffix_dedup.window_runs(body, np.array([0, len(body)]))
    assert recurs.all() and (last - first + suffix_dedup.WINDOW).sum() < 1.1 * len(body)


def test_runs_do_not_depend_on_a_text_s_place():
    text = np.frombuffer(BASE.encode(), np.uint8)
    alone = suffix_dedup.window_runs(text, np.array([0, len(text)]))
    for before in (1 << 20) - np.arange(0, len(text) + 50, 50):
        body = np.concatenate([np.zeros(before, np.uint8), text])
        anchor, row, first, last, recurs = suffix_dedup.window_runs(body, np.array([0, before, len(body)]))
        own = row == 1
        for found, expected in zip((anchor[own], first[own] - before, last[own] - before), (alone[0], *alone[2:4])):
            assert found.tolist() == expected.tolist()


def test_merging_ranges_grow_with_the_runs(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "RUNS_PER_SHARD", 50)
    rng = random.Random(8)
    runs = [(7, i, 0, bytearray(rng.randbytes(220))) for i in range(10_000)]  # one anchor, different text
    found = suffix_dedup._sharded(spark.createDataFrame(runs, suffix_dedup._RUNS)).where("bucket is not null")
    windows = found.groupBy("bucket").agg((F.sum(F.length("digests")) / 8).alias("n")).collect()
    assert sum(r.n for r in windows) == 21 * len(runs) and max(r.n for r in windows) < 2 * 21 * 50


def test_suffix_array_is_sorted():
    body = np.frombuffer(b"abracadabra" * 30 + b"aaaaaa", np.uint8)
    order = suffix_dedup.suffix_order(body).tolist()
    assert order == sorted(range(len(body)), key=lambda i: body[i:].tobytes())


def test_packing_keeps_every_id_once(docs):
    pieces = packing.pack(packing.token_pieces(docs, capacity=128), capacity=128).collect()
    encoder = packing.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    own: dict = {}
    for r in sorted(pieces, key=lambda r: r.start):
        assert r.length * 4 == len(r.ids)
        own.setdefault(r.doc_id, []).append(np.frombuffer(r.ids, "<u4"))
    for i, x in enumerate(TEXTS):
        if i != 6:  # the repeated row
            assert np.concatenate(own[10 * i]).tolist() == encoder.exact.encode(x or "", add_special_tokens=False).ids + [0]
    filled = Counter()
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 128


def test_special_tokens_in_texts_have_their_own_ids():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["<|endoftext|>", "a<|endoftext|>  b", "x \n<|endoftext|>y <|end <|endoftext|>", "plain words", "<| endoftext |>"]
    ids, counts = packing.Encoder(path).encode(pa.array(texts))
    exact = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == exact and exact[0] == [50256]


def test_packing_keeps_columns_of_any_name(spark):
    rows = spark.createDataFrame([(1, 0, 5, "a", "b", "c", 9)], "doc_id long, start long, length long, size string, part string, rank string, offset int")
    found = packing.pack(rows).first()
    assert (found["size"], found["part"], found["rank"], found["offset"], found["sequence_id"]) == ("a", "b", "c", 0, 0)


def test_cutting_patterns_meet_the_demand():
    demand = np.random.default_rng(0).integers(0, 50, 32)
    demand[12:] = 0  # lengths that leave no sequence half empty
    patterns = packing.cutting_patterns(demand, 32)
    lengths = np.arange(1, 33)
    assert (sum(p * n for p, n in patterns) == demand).all() and all(p @ lengths <= 32 for p, _ in patterns)
    assert sum(n for _, n in patterns) <= 1.03 * (demand @ lengths) / 32 + 2


def test_quality_counts(docs):
    found = ids(quality_rules.quality_report(docs), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    for i, x in enumerate(TEXTS):
        w = WORD.findall(x or "")
        often = Counter(zip(w, w[1:], w[2:]))
        covered = {k + j for k in range(len(w) - 2) if often[tuple(w[k:k + 3])] > 1 for j in range(3)}
        lines = [y for y in (x or "").split("\n") if WORD.search(y)]
        assert found[10 * i] == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", x or "")), len(lines) - len(set(lines)),
                                 len(covered), len(w) < 50 or 100 * len(covered) > 50 * len(w))


def test_fingerprints_and_edited_texts(docs):
    found = ids(fingerprints.edit_robustness(docs), "edited_sha256", "fingerprint", "near_edited", "near_next")
    for i, x in enumerate(TEXTS):
        x, y = x or "", TEXTS[(i + 1) % len(TEXTS)] or ""
        n = len(x) // 4
        assert found[10 * i][0] == hashlib.sha256((x[:len(x) - n] + y[:n]).encode()).hexdigest()
    assert found[0][1] == found[10][1] and found[0][3] == 1.0 and found[180][2] > found[180][3]


def test_block_tables_find_all_close_fingerprints(spark):
    rng = random.Random(5)
    prints = [rng.getrandbits(64) for _ in range(60)]
    prints += [p ^ sum(1 << b for b in rng.sample(range(64), k)) for p in prints for k in (1, 3, 4)]
    signed = sorted({p - 2**64 if p >> 63 else p for p in prints})
    near = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    rows = spark.createDataFrame([(p,) for p in [*signed, signed[0]]], "fingerprint long")
    for spare in (1, 2):
        assert {(r.a, r.b) for r in fingerprints.within_radius(rows, 3, spare).collect()} == near


def test_sources_reach_their_targets(spark):
    rows = [(i, words(i, 20 + i % 7), ["a", "b", None][i % 3]) for i in range(600)]
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    source = {i: s for i, _, s in rows}
    taken, target = Counter(), {}
    for r in found:
        assert r.taken in (0, r.size, 2 * r.size)
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert all(abs(taken[s] / target[s] - 1) < 0.01 for s in target)


def test_overlapping_sources_share_by_cost():
    given = mixing.route([([0], 100), ([0, 1], 100), ([1], 10)], [150, 60], 2)
    assert [sum(x[s] for x in given) for s in (0, 1)] == [150, 60] and max(map(sum, given)) <= 200
    assert mixing.capped_targets([10, 100], [5, 1], 60, 2) == [20, 40]


def test_empty_tables(docs):
    none = docs.where("false")
    for result in (ngram_join.near_duplicates(none), suffix_dedup.without_repeats(none), mixing.mix_sources(none),
                   packing.pack(packing.token_pieces(none)), quality_rules.quality_report(none), fingerprints.edit_robustness(none),
                   token_counts.token_counts(none), language.identify(none, language.train(none))):
        assert result.count() == 0


def test_longest_match_counts():
    starts, rest = ["a", "ab", "abcd", "b"], ["b", "c", "cd", "d", "bc"]
    counter = token_counts.PieceCounter(starts, rest)
    for word in ("".join(random.Random(i).choices("abcd", k=i % 9 + 1)) for i in range(300)):
        at, n, pieces = 0, 0, starts
        while at < len(word):
            fits = [p for p in pieces if word.startswith(p, at)]
            if not fits:
                n = -1
                break
            at, n, pieces = at + len(max(fits, key=len)), n + 1, rest
        assert counter.count(word) == n, word


def test_words_that_start_with_the_bare_mark():
    starts, rest = token_counts.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    counter, marked, rest = token_counts.PieceCounter(starts, rest), {"▁" + x for x in starts}, set(rest)
    for word in ("2024", "7", "ñandú", "ça", "ßx", "water", "(a)", "x2024y", "日本"):
        left, n, pieces = "▁" + word, 0, marked
        while left and n >= 0:
            size = next((k for k in range(len(left), 0, -1) if left[:k] in pieces), 0)
            left, n, pieces = left[size:], n + 1 if size else -1, rest
        assert counter.count(word) == n, word
    assert counter.count("2024") == 5


def test_languages_of_held_out_texts(spark):
    sets = {"xx": "abcdefg", "yy": "tuvwxyz"}  # invented languages by alphabet
    rows = [(i, " ".join("".join(random.Random(i * 99 + k).choices(sets[g], k=4)) for k in range(30)), g) for i in range(60) for g in sets]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(table.where("doc_id < 40"))
    found = language.identify(table.where("doc_id >= 40").withColumn("doc_id", F.expr("2 * doc_id + int(lang = 'xx')")), model)
    assert {r.lang_pred == ["yy", "xx"][r.doc_id % 2] for r in found.collect()} == {True}
    odd = spark.createDataFrame([(1, None), (2, "12 34 !"), (3, "")], "doc_id long, text string")
    assert ids(language.identify(odd, model), "lang_pred", "score") == {i: ("und", 0.0) for i in (1, 2, 3)}


def test_rare_languages_are_learned(spark):
    rows = [(i, "many words", "xx") for i in range(3000)] + [(5000 + i, "seldom seen", "zz") for i in range(3)]  # invented languages
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert language.train(table, max_documents=20).languages == ["xx", "zz"]


def test_toxic_words_are_learned():
    rng = random.Random(1)
    texts, labels = [], []
    for i in range(600):  # "zorgul" and "blarkic" stand for toxic words
        parts = [rng.choice(["the", "tree", "is", "green", "and", "water", "runs", "over", "stones"]) for _ in range(40)]
        labels.append(i % 2)
        if i % 2:
            parts[5], parts[20] = "zorgul", "blarkic"
        texts.append(" ".join(parts))
    model = toxicity.Classifier().fit(pa.array(texts[:400]), np.array(labels[:400])).calibrate(
        pa.array(texts[400:500]), np.array(labels[400:500]), 0.5)
    odds = toxicity.log_odds(pa.array([*texts[500:], "the zorgull tree is green", "the tree is green"]), *model.subword_scores())[0]
    assert ((odds[:100] > 0) == np.array(labels[500:], bool)).mean() > 0.98
    assert odds[100] > odds[101]  # a misspelling shares n-grams


def test_every_speaker_becomes_the_assistant(spark):
    turns = [(1, 0, "system", "s"), (1, 1, "ann", "hi"), (1, 2, "bob", None), (2, 0, None, "x"), (None, 0, "ann", "y")]
    found = chat.perspectives(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    assert Counter((r.conv_id, r.perspective) for r in found) == {(1, "ann"): 3, (1, "bob"): 3, (None, "ann"): 1}
    masked = {(r.perspective, r.turn, r.rendered[r.mask_start:r.mask_start + r.mask_length]) for r in found if r.mask_length}
    assert masked == {("ann", 1, "hi<|end|>"), ("bob", 2, "<|end|>"), ("ann", 0, "y<|end|>")}
    assert {r.rendered for r in found if r.perspective == "bob" and r.turn == 1} == {"<|user name=ann|>\nhi<|end|>\n"}
