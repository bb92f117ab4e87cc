"""Toxicity scores from subword-bag embeddings.

A word is the mean of the vectors of its character n-grams, a text the mean of its words, and a
linear softmax on top tells toxic from clean. Vectors and softmax are trained together. Unseen
misspellings of a word share most of its n-grams and so its score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.llm.text import char_ngrams, code_points, distinct_words, marked, slices

BUCKETS = 1 << 20
SIZES = (4, 5)
#: Weight of the word itself in its vector; its n-grams share the rest.
WHOLE = 0.5
_EDGES = ".,;:!?\"'()[]{}<>|*-_"


def _subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all n-grams of the words and of each word itself, the word of each, and the
    share of each in its word."""
    points, lengths = code_points(marked(pc.utf8_trim(words, _EDGES), "<", ">"))
    parts = [char_ngrams(points, lengths, size) for size in SIZES]
    whole = np.zeros(len(lengths), np.uint64)
    if len(points):
        at = np.cumsum(lengths) - lengths
        place = np.arange(len(points)) - np.repeat(at, lengths)
        whole = np.add.reduceat((points + np.uint64(7)) * np.cumprod(np.full(lengths.max(), 0x9E3779B97F4A7C15, np.uint64))[place], at)
    hashes = np.concatenate([*(h for h, _ in parts), whole >> np.uint64(20)])
    owner = np.concatenate([*(o for _, o in parts), np.arange(len(lengths))])
    grams = np.bincount(owner, minlength=len(lengths)) - 1
    share = np.concatenate([(1 - WHOLE) / grams[owner[:len(owner) - len(lengths)]], np.full(len(lengths), WHOLE)])
    return (hashes % np.uint64(BUCKETS)).astype(np.int32), owner, share


class Classifier:
    """Subword embeddings and a softmax over (clean, toxic), trained jointly by Adam.

    Words of less than the share ``min_share`` of the sample's texts (three texts at least) teach
    nothing: they could only be memorised.
    """

    def __init__(self, size: int = 8, steps: int = 200, rate: float = 0.03, contrast: float = 200.0,
                 min_share: float = 0.01, decay: float = 1.0, seed: int = 3):
        self.steps, self.rate, self.contrast, self.min_share, self.decay = steps, rate, contrast, min_share, decay
        rng = np.random.default_rng(seed)
        self.vectors = rng.normal(0, 0.01, (BUCKETS, size))
        self.softmax = rng.normal(0, 0.5, (size, 2))
        self.bias = np.zeros(2)
        self.taught = np.zeros(BUCKETS, bool)

    def fit(self, texts: pa.Array, labels: np.ndarray) -> Classifier:
        """Train on all texts at once; without both labels the classifier stays neutral."""
        if len(np.unique(labels)) < 2:
            return self
        words, codes, counts = distinct_words(texts)
        pairs, often = np.unique(np.repeat(np.arange(len(counts)), counts) * len(words) + codes, return_counts=True)
        text, word = np.divmod(pairs, len(words))
        common = np.bincount(word, minlength=len(words)) >= max(3, self.min_share * len(labels))
        kept = common[word]
        text, word = text[kept], (np.cumsum(common) - 1)[word[kept]]
        part = self.contrast * often[kept] / counts[text]
        buckets, owner, share = _subwords(words.filter(pa.array(common)))
        used, bucket = np.unique(buckets, return_inverse=True)
        self.taught[used] = True
        n_words = int(common.sum())
        weight = (0.5 / np.bincount(labels, minlength=2))[labels][:, None]  # both labels count alike

        def summed(values: np.ndarray, source, share, to, n: int) -> np.ndarray:
            return np.stack([np.bincount(to, column[source] * share, n) for column in values.T], 1)

        state = [self.vectors[used], self.softmax, self.bias]
        slow, fast = [np.zeros_like(x) for x in state], [np.zeros_like(x) for x in state]
        for step in range(1, self.steps + 1):
            vectors, softmax, bias = state
            seen = summed(summed(vectors, bucket, share, owner, n_words), word, part, text, len(labels))
            odds = seen @ softmax + bias
            p = np.exp(odds - odds.max(1, keepdims=True))
            error = (p / p.sum(1, keepdims=True) - np.eye(2)[labels]) * weight
            back = summed(summed(error @ softmax.T, text, part, word, n_words), owner, share, bucket, len(used))
            slopes = [back + self.decay / len(used) * vectors, seen.T @ error + self.decay * softmax, error.sum(0)]
            for k, slope in enumerate(slopes):
                slow[k] += 0.1 * (slope - slow[k])
                fast[k] += 0.01 * (slope**2 - fast[k])
                state[k] = state[k] - self.rate * (slow[k] / (1 - 0.9**step)) / (np.sqrt(fast[k] / (1 - 0.99**step)) + 1e-8)
        self.vectors[used], self.softmax, self.bias = state
        return self

    def calibrate(self, texts: pa.Array, labels: np.ndarray, prior: float) -> Classifier:
        """Set the bias on texts that ``fit`` has not seen, so that the fewest would be told wrongly
        where the share ``prior`` of all texts is toxic."""
        if len(np.unique(labels)) < 2:
            return self
        odds = log_odds(texts, *self.subword_scores())[0]
        by = np.argsort(odds)
        costs = np.where(labels == 1, prior, prior - 1)[by] / np.bincount(labels)[labels[by]]
        wrong = np.cumsum(np.append(0, costs))  # by the number of texts below the threshold
        best = np.flatnonzero(wrong <= wrong.min() + 1e-12)
        edges = np.concatenate([odds[by[:1]] - 1, odds[by], odds[by[-1:]] + 1])
        self.bias[1] -= (edges[best[0]] + edges[best[-1] + 1]) / 2
        return self

    def subword_scores(self) -> tuple[np.ndarray, float]:
        """What each bucket adds to the log odds of toxic, and the log odds without any."""
        scores = self.contrast * (self.vectors @ (self.softmax[:, 1] - self.softmax[:, 0]))
        return np.where(self.taught, scores, 0.0), float(self.bias[1] - self.bias[0])


def log_odds(column: pa.Array, scores: np.ndarray, start: float) -> tuple[np.ndarray, np.ndarray]:
    """Log odds that each text is toxic, and its number of words."""
    words, codes, counts = distinct_words(column)
    buckets, owner, share = _subwords(words)
    word = np.bincount(owner, scores[buckets] * share, len(words))
    total = np.bincount(np.repeat(np.arange(len(counts)), counts), word[codes], len(counts))
    return start + total / np.maximum(counts, 1), counts


def train(docs: DataFrame, labels: DataFrame, per_class: int = 3000, max_chars: int = 50_000, total_chars: int = 30_000_000) -> Classifier:
    """Fit on four fifths of a bounded sample and calibrate on the rest: about ``per_class`` texts of each
    label and ``total_chars`` characters at most, no text longer than ``max_chars``, chosen by a hash of
    their ids. Null labels, ids and texts teach nothing."""
    size = F.char_length("text")
    known = docs.select("doc_id", size.alias("chars")).where(size <= max_chars) \
        .join(labels.select("doc_id", "toxic").where("toxic in (0, 1)"), "doc_id")
    there = {r.toxic: r for r in known.groupBy("toxic").agg(F.count("*").alias("n"), F.sum("chars").alias("chars")).collect()}
    share = {k: min(per_class / r.n, total_chars / max(1, r.chars)) for k, r in there.items()}
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < 1_000_003 * F.when(F.col("toxic") == 1, share.get(1, 0))
                         .otherwise(share.get(0, 0))).select("doc_id", "toxic")
    # the sample's few ids go to the texts, so that no text is shuffled
    rows = docs.select("doc_id", "text").where(size <= max_chars).join(F.broadcast(chosen), "doc_id").toArrow()
    rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
    texts = rows["text"].combine_chunks() if rows.num_rows else pa.array([], pa.string())
    toxic, aside = rows["toxic"].to_numpy().astype(np.int64), np.arange(rows.num_rows) % 5 == 0
    return Classifier().fit(texts.filter(pa.array(~aside)), toxic[~aside]).calibrate(
        texts.filter(pa.array(aside)), toxic[aside], there[1].n / sum(r.n for r in there.values()) if 1 in there else 0.0)


def toxicity(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher: toxic is likelier) and ``predicted`` (1 from 0.5).

    Whole texts count. A null text and one without words get the score of no evidence, at most 0.49.
    """
    chance = _scorer(classifier)

    def score(batches) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            p = chance(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(p), pa.array((p >= 0.5).astype(np.int32))],
                                             ["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double, predicted int")


def without_toxic(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """The rows, with all their columns, whose text is not predicted to be toxic."""
    chance = _scorer(classifier)

    def clean(batches) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(chance(batch.column("text")) < 0.5))

    return docs.mapInArrow(clean, docs.schema)


def _scorer(classifier: Classifier) -> Callable[[pa.Array], np.ndarray]:
    scores, start = classifier.subword_scores()

    def chance(column: pa.Array) -> np.ndarray:
        odds, counts = log_odds(column, scores, start)
        return 1 / (1 + np.exp(-np.clip(np.where(counts > 0, odds, min(start, -0.04)), -50, 50)))

    return chance
