"""Language identification: known words first, then shorter and shorter character n-grams.

A known word scores each language by its log frequency there. An unseen word backs off to its
longest character n-grams that any known word has. A text's language has the best sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabulon.llm.text import char_ngrams, code_points, distinct_words, marked, slices

SIZES = (5, 4, 3, 2, 1)
UNDETERMINED = "und"


def _letter_words(column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct lower-case words with a letter, without the marks around them; the word of each
    occurrence (-1: no letter) and the occurrences per row."""
    words, codes, counts = distinct_words(column)
    bare = pc.replace_substring_regex(words, r"^[^\pL]+|[^\pL]+$", "").dictionary_encode()
    real = pc.greater(pc.binary_length(bare.dictionary), 0).to_numpy(zero_copy_only=False)
    place = np.where(real, np.cumsum(real) - 1, -1)
    return bare.dictionary.filter(pa.array(real)), place[bare.indices.to_numpy(zero_copy_only=False)][codes], counts


class LanguageModel:
    """Log frequencies of words and of their character n-grams, by language."""

    def __init__(self, languages: list[str], words: pa.Array, counts: np.ndarray):
        """``counts``: one row per word, one column per language."""
        self.languages = languages
        points, lengths = code_points(marked(words, " ", " "))
        self.tables = [self._table(_whole(points, lengths), counts)]
        for size in SIZES:
            h, owner = char_ngrams(points, lengths, size)
            self.tables.append(self._table(h, counts[owner]))

    def _table(self, keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found, at = np.unique(keys, return_inverse=True)
        sums = np.stack([np.bincount(at, counts[:, j], len(found)) for j in range(counts.shape[1])], 1) \
            if len(found) else np.zeros((0, len(self.languages)))
        return found, np.log((sums + 0.5) / (sums.sum(0) + 0.5 * max(1, len(found)))).astype(np.float32)

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """A row of scores per word: of the word itself, or of its longest known n-grams."""
        points, lengths = code_points(marked(words, " ", " "))
        scores = np.zeros((len(words), len(self.languages)), np.float32)
        open_ = np.ones(len(words), bool)
        for size, (keys, logs) in zip((0, *SIZES), self.tables):
            if not len(keys) or not open_.any():
                continue
            h, owner = (_whole(points, lengths), np.arange(len(words))) if not size else char_ngrams(points, lengths, size)
            h, owner = h[open_[owner]], owner[open_[owner]]
            at = np.minimum(np.searchsorted(keys, h), len(keys) - 1)
            known = keys[at] == h
            at, owner = at[known], owner[known]
            n = np.bincount(owner, minlength=len(words))
            for j in range(scores.shape[1]):
                scores[:, j] += np.bincount(owner, logs[at, j], len(words)) / np.maximum(n, 1)
            open_ &= n == 0
        return scores


def _whole(points: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A hash of each string; none may be empty."""
    if not len(points):
        return np.empty(0, np.uint64)
    at = np.cumsum(lengths) - lengths
    powers = np.cumprod(np.full(int(lengths.max()), 0x9E3779B97F4A7C15, np.uint64))
    return np.add.reduceat((points + np.uint64(11)) * powers[np.arange(len(points)) - np.repeat(at, lengths)], at)


def train(docs: DataFrame, max_documents: int = 20_000, max_words: int = 20_000,
          min_documents: int = 1_000) -> LanguageModel:
    """Count words on a bounded sample of about ``max_documents`` rows with ``text`` and ``lang``,
    chosen by a hash of their ids, and keep each language's ``max_words`` most frequent.

    A language of which the sample would have fewer than ``min_documents`` gets about that many,
    or all it has, so that rare languages are learned from tables of any size."""
    known = docs.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = {r.lang: r.n for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    share = max_documents / max(1, sum(sizes.values()))
    shares = docs.sparkSession.createDataFrame([(x, max(share, min_documents / n)) for x, n in sizes.items()], "lang string, share double")

    def count(batches) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            langs = batch.column("lang").dictionary_encode()
            lang = langs.indices.to_numpy()
            words, codes, counts = _letter_words(batch.column("text"))
            of = np.repeat(lang, counts)[codes >= 0]
            pairs, n = np.unique(of * np.int64(len(words) + 1) + codes[codes >= 0], return_counts=True)
            yield pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(pairs // (len(words) + 1))),
                                              words.take(pa.array(pairs % (len(words) + 1))).cast(pa.string()), pa.array(n)],
                                             ["lang", "word", "n"])

    counts = known.join(F.broadcast(shares), "lang") \
        .where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < F.col("share") * 1_000_003).select("doc_id", "text", "lang") \
        .mapInArrow(count, "lang string, word string, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    table = counts.withColumn("place", place).where(F.col("place") <= max_words).drop("place").toArrow()
    languages = sorted(set(table["lang"].to_pylist()))
    words = table["word"].combine_chunks().dictionary_encode() if table.num_rows else pa.array([], pa.string()).dictionary_encode()
    sums = np.zeros((len(words.dictionary), len(languages)))
    at = {name: i for i, name in enumerate(languages)}
    sums[words.indices.to_numpy(), [at[x] for x in table["lang"].to_pylist()]] = table["n"].to_numpy()
    return LanguageModel(languages, words.dictionary, sums)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, the share of the predicted language (0 to 1).

    Whole texts count. ``und`` with the score 0 stands for null texts and texts without a letter,
    and for all texts if the model knows no language. Ties go to the first language by name.
    """
    names = np.array([*model.languages, UNDETERMINED], object)

    def predict(batches) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, codes, counts = _letter_words(batch.column("text"))
            row = np.repeat(np.arange(len(counts)), counts)[codes >= 0]
            real = np.bincount(row, minlength=len(counts)) > 0
            best, share = np.full(len(counts), len(names) - 1), np.zeros(len(counts))
            if len(names) > 1 and len(words):
                scores = model.word_scores(words)[codes[codes >= 0]]
                sums = np.stack([np.bincount(row, scores[:, j], len(counts)) for j in range(scores.shape[1])], 1)
                p = np.exp(sums - sums.max(1, keepdims=True))
                best = np.where(real, p.argmax(1), best)
                share = np.where(real, p.max(1) / p.sum(1), 0.0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(share)],
                                             ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id bigint, lang_pred string, score double")
