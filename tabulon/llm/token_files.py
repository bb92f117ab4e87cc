"""Token ids of a corpus as files of packed 64-bit words.

Simple-8b: the top four bits of a word select how many ids share the other sixty, from sixty ids of
one bit to one id of sixty. An id too wide for its neighbours' slots need not widen them: its slot
holds an escape (all bits set) and the id itself goes to a list beside the words. Ids are packed in
blocks of ``BLOCK``, which start at a word of their own. The words' offsets by block let numpy pack
and unpack all blocks at once, and a reader start in the middle of a long document.

The files are Parquet with one row per document, in ascending order of the documents' ids.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.llm.text import distinct_words, slices, text_bytes
from tabulon.operators.relational import join_dimension

#: Ids in a block, and ids in a word by selector (0 to 13).
BLOCK = 1024
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS
#: A word may hold one escape for each so many ids.
ESCAPE_SHARE = 4
#: Words whose ids a task remembers before it starts anew.
REMEMBERED = 500_000

#: ``start`` counts the ids before a document in its part; parts follow each other.
_FILE = "doc_id bigint, part int, start bigint, n_tokens bigint, words binary, offsets binary, escapes binary"
_COLUMNS = [column.split()[0] for column in _FILE.split(", ")]


def packed(ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pack ids in blocks that begin at ``starts``: the words, their number per block, the escaped ids
    in order, and their number per block."""
    n, ends = len(ids), np.append(starts[1:], len(ids))
    room = np.repeat(ends, ends - starts) - np.arange(n)  # ids up to the end of the block
    best = np.full(n, len(COUNTS) - 1, np.int8)
    for s in range(len(COUNTS) - 2, -1, -1):
        count, limit = int(COUNTS[s]), (1 << int(WIDTHS[s])) - 1
        wide = np.zeros(n + 1, np.int32)
        np.cumsum(ids >= limit, out=wide[1:])
        fits = (wide[count:] - wide[:-count] <= count // ESCAPE_SHARE) & (room[:max(0, n + 1 - count)] >= count)
        best[:len(fits)][fits] = s
    at, block, order = starts[ends > starts], np.flatnonzero(ends > starts), []
    while len(at):  # all blocks take their next word together
        order.append((block, at))
        at = at + COUNTS[best[at]]
        more = at < ends[block]
        at, block = at[more], block[more]
    if not order:
        return np.empty(0, np.uint64), np.zeros(len(starts), np.int64), ids[:0], np.zeros(len(starts), np.int64)
    block, at = map(np.concatenate, zip(*order))
    by = np.argsort(at)
    at, selector = at[by], best[at[by]]
    words = selector.astype(np.uint64) << np.uint64(60)
    escaped = np.zeros(n, bool)
    for s in np.unique(selector).tolist():
        own, width, limit = np.flatnonzero(selector == s), int(WIDTHS[s]), np.uint64((1 << int(WIDTHS[s])) - 1)
        for k in range(int(COUNTS[s])):
            value = ids[at[own] + k].astype(np.uint64)
            escaped[at[own] + k] = value >= limit
            words[own] |= np.minimum(value, limit) << np.uint64(k * width)
    return words, np.bincount(block, minlength=len(starts)), ids[escaped], np.add.reduceat(np.append(escaped, 0), starts) * (ends > starts)


def unpacked(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """All ids of the words; ``escapes`` has those that did not fit, in order."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selector]
    first = np.cumsum(counts) - counts
    ids, escaped = np.empty(int(counts.sum()), np.uint64), np.zeros(int(counts.sum()), bool)
    for s in np.unique(selector).tolist():
        own, width, limit = np.flatnonzero(selector == s), int(WIDTHS[s]), np.uint64((1 << int(WIDTHS[s])) - 1)
        for k in range(int(COUNTS[s])):
            value = (words[own] >> np.uint64(k * width)) & limit
            ids[first[own] + k] = value
            escaped[first[own] + k] = value == limit
    ids[escaped] = escapes
    return ids


class WordEncoder:
    """Ids of a tokenizer that drops white space, so that each distinct word is encoded once.

    Words of ASCII and Latin-1 letters go through ``tiktoken`` with the same vocabulary, all in one
    text, which gives the same ids at a third of the time; the others go through the tokenizer itself.
    """

    #: Parts of a lower-case word that the tokenizer keeps apart, and the mark for the end of each.
    PARTS, END = r"('s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+)", "\x01"

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.exact = Tokenizer.from_file(path)
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in plain]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
        ranks = {bytes(byte[c] for c in token.removesuffix("</w>")) + self.END.encode() * token.endswith("</w>"): i
                 for token, i in self.exact.get_vocab(with_added_tokens=False).items() if not token.startswith("<|")}
        self.widths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.widths[list(ranks.values())] = list(map(len, ranks))
        self.fast = tiktoken.Encoding("same", pat_str=f"[^{self.END}]*{self.END}", mergeable_ranks=ranks, special_tokens={})
        self._forget()

    def _forget(self) -> None:
        self.known, self.ids, self.starts = pa.array([], pa.large_string()), np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words, and their number per word."""
        body, offsets = text_bytes(words)
        odd = (body <= 32) | (body == 0xC2) | (body >= 0xC4)
        odd[:-1] |= (body[:-1] == ord("<")) & (body[1:] == ord("|"))  # perhaps a special token
        rare = np.add.reduceat(odd, offsets[:-1], dtype=np.int64) > 0 if len(words) else np.zeros(0, bool)
        common = pc.replace_substring_regex(pc.utf8_lower(words.filter(pa.array(~rare))), self.PARTS, rf"\1{self.END}")
        ids = np.array(self.fast.encode_ordinary(text_bytes(common)[0].tobytes().decode()), np.uint32)
        ends = np.searchsorted(np.cumsum(self.widths[ids]), np.diff(text_bytes(common)[1]).cumsum()) + 1
        counts = np.zeros(len(words), np.int64)
        counts[~rare] = np.diff(ends, prepend=0)
        others = [self.exact.encode(x, add_special_tokens=False).ids for x in words.filter(pa.array(rare)).to_pylist()]
        counts[rare] = list(map(len, others))
        of_rare, found = np.repeat(rare, counts), np.empty(int(counts.sum()), np.uint32)
        found[~of_rare], found[of_rare] = ids, list(chain.from_iterable(others))
        return found, counts

    def _of_words(self, words: pa.Array) -> np.ndarray:
        """Where each word's ids are; new words are encoded and remembered."""
        if len(self.known) > REMEMBERED:
            self._forget()
        at = pc.index_in(words, self.known)
        new = words.filter(pc.is_null(at))
        ids, counts = self._encode_words(new)
        at = pc.fill_null(at, -1).to_numpy(zero_copy_only=False).astype(np.int64)
        at[at < 0] = len(self.known) + np.arange(len(new))
        self.known = pa.concat_arrays([self.known, new])
        self.ids = np.append(self.ids, ids)
        self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(counts))
        return at

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows in one array, and their number per row."""
        words, codes, n_words = distinct_words(texts, lower=False)
        word = self._of_words(words.cast(pa.large_string()))[codes]
        counts = np.diff(self.starts)[word]
        total = np.append(0, np.cumsum(counts))
        at = np.arange(total[-1]) + np.repeat(self.starts[word] - total[:-1], counts)
        return self.ids[at], np.diff(total[np.append(0, np.cumsum(n_words))])


def _binary(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Numbers as one binary value per row."""
    bounds = np.append(0, np.cumsum(counts) * values.itemsize).astype(np.int64)
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(bounds), data]).cast(pa.binary())


def write_tokens(docs: DataFrame, path: str, tokenizer: str | None = None, end: int = 2) -> None:
    """Write the ids of all documents, each followed by the id ``end``, to new files under ``path``.

    ``docs`` has ``doc_id`` and ``text``; a null or empty text has the end id only. Documents come in
    ascending order of ``doc_id``, nulls first, and repeated rows as often as they occur. ``tokenizer``
    is a file of the ``tokenizers`` library for words without white space, by default
    ``word_bpe_49k.json`` in TOKENIZER_DIR.
    """
    vocabulary = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def rows(batches) -> Iterator[pa.RecordBatch]:
        encoder, so_far = WordEncoder(vocabulary), 0
        for batch in slices(batches):
            ids, counts = encoder.encode(batch.column("text"))
            ids, counts = np.insert(ids, np.cumsum(counts), end), counts + 1
            blocks = -(-counts // BLOCK)
            row, first = np.repeat(np.arange(len(counts)), blocks), np.cumsum(blocks) - blocks
            starts = np.cumsum(counts) - counts
            words, n_words, escapes, n_escapes = packed(ids, starts[row] + (np.arange(len(row)) - first[row]) * BLOCK)
            before = np.cumsum(n_words) - n_words
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("part"), pa.array(so_far + starts), pa.array(counts),
                _binary(words.astype("<u8"), np.bincount(row, n_words, len(counts))), _binary((before - before[first][row]).astype("<u4"), blocks),
                _binary(escapes.astype("<u4"), np.bincount(row, n_escapes, len(counts)))], _COLUMNS)
            so_far += len(ids)

    parts = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text") \
        .withColumn("part", F.spark_partition_id()).mapInArrow(rows, _FILE).write.option("compression", "zstd").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``, little-endian
    unsigned 32-bit numbers, of every document in the files."""
    files = spark.read.schema(_FILE).parquet(path)
    upto = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("n")) \
        .select("part", (F.sum("n").over(upto) - F.col("n")).alias("before"))  # one row per part

    def ids(batches) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "words"):
            words, escapes = (np.frombuffer(text_bytes(batch.column(x))[0].tobytes(), kind) for x, kind in (("words", "<u8"), ("escapes", "<u4")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"), _binary(
                unpacked(words, escapes).astype("<u4"), batch.column("n_tokens").to_numpy())], ["doc_id", "start", "n_tokens", "ids"])

    return join_dimension(files, parts, "part").withColumn("start", F.col("before") + F.col("start")) \
        .select("doc_id", "start", "n_tokens", "words", "escapes") \
        .mapInArrow(ids, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
