"""Packing token sequences as a cutting-stock problem.

Documents are cut into full sequences and one rest each. The histogram of the rests' lengths is all
that the driver sees. Column generation solves its linear program: a knapsack over the current
prices finds the next pattern of lengths worth having, until none is. Rounded down, the patterns
say how many sequences of each kind to fill, and the rests of each length take their places by
rank.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabulon.llm.storage import staged
from tabulon.llm.text import slices, text_bytes
from tabulon.operators.relational import join_dimension

#: Partitions in which pieces of one length are ranked: so many at least, and one for so many pieces.
RANK_PARTS, PIECES_PER_PART = 64, 100_000


class Encoder:
    """Token ids of a byte-level BPE given as a ``tokenizers`` file.

    Texts are cut before the space of each word, where the tokenizer cuts too, and each distinct
    cut is encoded once. Cuts of common letters go through ``tiktoken`` with the same vocabulary,
    which gives the same ids faster; all others go through the tokenizer itself, and so do those
    with special tokens.
    """

    PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.exact = Tokenizer.from_file(path)
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in plain]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
        ranks = {bytes(byte[c] for c in token): i for token, i in self.exact.get_vocab(with_added_tokens=False).items()
                 if all(c in byte for c in token) and token != "<|endoftext|>"}
        self.widths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.widths[list(ranks.values())] = list(map(len, ranks))
        self.fast = tiktoken.Encoding("same", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows in one array, and their number per row."""
        body, offsets = text_bytes(column)
        cuts = np.union1d(_before_words(body), offsets[:-1][np.diff(offsets) > 0])
        ends = np.append(cuts, len(body)).astype(np.int64)
        parts = pa.Array.from_buffers(pa.large_binary(), len(cuts), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(body))])
        coded = parts.dictionary_encode()
        lengths, flat = self._encode_cuts(coded.dictionary)
        codes = coded.indices.to_numpy()
        counts = lengths[codes]
        total = np.cumsum(counts)
        at = np.arange(int(counts.sum())) + np.repeat((np.cumsum(lengths) - lengths)[codes] - (total - counts), counts)
        upto = np.append(0, total)[np.searchsorted(cuts, offsets)]
        return flat[at], np.diff(upto)


    def _encode_cuts(self, cuts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each distinct cut, and all ids. Joined cuts that start with a space are
        tokenized as they are alone; the widths of the tokens tell where each ends."""
        body, offsets = text_bytes(cuts)
        odd = body >= 0xC9  # from U+0240
        odd[:-1] |= (body[:-1] == ord("<")) & (body[1:] == ord("|"))
        wide = np.add.reduceat(odd, offsets[:-1], dtype=np.int64) > 0 if len(cuts) else np.zeros(0, bool)
        joined = ~wide & (body[offsets[:-1]] == 32)
        joined[joined] = np.diff(offsets)[joined] > 1
        order = np.concatenate([np.flatnonzero(joined), np.flatnonzero(~joined)])
        text = b"".join(cuts.filter(pa.array(joined)).to_pylist()).decode()
        ids = np.array(self.fast.encode_ordinary(text), np.uint32)
        ends = np.searchsorted(np.cumsum(self.widths[ids]), np.cumsum(np.diff(offsets)[joined])) + 1
        alone = cuts.filter(pa.array(~joined)).cast(pa.large_string()).to_pylist()
        others = [self.fast.encode_ordinary(x) if not rare else None for x, rare in zip(alone, wide[~joined])]
        rare = [i for i, x in enumerate(others) if x is None]
        for i, found in zip(rare, self.exact.encode_batch([alone[i] for i in rare], add_special_tokens=False)):
            others[i] = found.ids
        counts = np.concatenate([np.diff(ends, prepend=0), np.fromiter(map(len, others), np.int64, len(others))]).astype(np.int64)
        ids = np.concatenate([ids, np.fromiter((x for own in others for x in own), np.uint32)])
        lengths = np.empty(len(cuts), np.int64)
        lengths[order] = counts
        back = np.argsort(order)
        starts = (np.cumsum(counts) - counts)[back]
        at = np.arange(len(ids)) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
        return lengths, ids[at]


def _before_words(body: np.ndarray) -> np.ndarray:
    """Positions of spaces that follow a character other than white space."""
    at = np.flatnonzero(body[1:] == 32) + 1
    last = body[at - 1]
    solid = (last > 32) & (last < 127)
    wide = at[last >= 128]  # ends of longer characters; some of those are white space, too
    two = body[wide - 2].astype(np.int64) * 256 + body[wide - 1]
    three = body[np.maximum(wide - 3, 0)].astype(np.int64) * 65536 + two
    space = np.isin(two, [0xC285, 0xC2A0]) | np.isin(three, [
        0xE19A80, *range(0xE28080, 0xE2808B), 0xE280A8, 0xE280A9, 0xE280AF, 0xE2819F, 0xE38080])
    return np.sort(np.concatenate([at[solid], wide[~space]]))


def token_pieces(docs: DataFrame, tokenizer: str | None = None, capacity: int = 1024, end: int = 0) -> DataFrame:
    """Documents as token ids, each followed by the id ``end``, in pieces of at most ``capacity``.

    One row per piece: ``doc_id``, ``start`` (ids of the document before it), ``length``,
    ``doc_tokens`` and ``ids``, little-endian unsigned 32-bit numbers. A null or empty text is one
    piece with the end id. ``tokenizer`` is by default ``byte_bpe_50k.json`` in TOKENIZER_DIR.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def cut(batches) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(path)
        for batch in slices(batches):
            ids, counts = encoder.encode(batch.column("text"))
            ends = np.cumsum(counts)
            ids = np.insert(ids, ends, end).astype("<u4")
            counts = counts + 1
            pieces = -(-counts // capacity)
            row = np.repeat(np.arange(len(counts)), pieces)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
            length = np.minimum(counts[row] - start, capacity)
            bounds = np.append(0, np.cumsum(length) * 4).astype(np.int64)
            data = pa.Array.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(bounds), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row)), pa.array(start), pa.array(length),
                                              pa.array(counts[row]), data.cast(pa.binary())],
                                             ["doc_id", "start", "length", "doc_tokens", "ids"])

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary")


def best_pattern(prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of lengths 1, 2, ... that fits, by dynamic programming."""
    value, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        top = min(room, len(prices))
        options = value[room - top:room][::-1] + prices[:top]
        choice[room] = k = int(options.argmax())
        value[room] = options[k]
        if value[room - 1] >= value[room]:
            value[room], choice[room] = value[room - 1], -1
    pattern, room = np.zeros(len(prices), np.int64), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= int(choice[room]) + 1
    return float(value[capacity]), pattern


def cutting_patterns(demand: np.ndarray, capacity: int, slack: float = 1e-3) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, to cut ``demand[i]`` pieces of length i + 1.

    Column generation ends when no pattern is worth ``slack`` more than a sequence. What rounding
    down leaves, a few pieces per length, is packed by the longest first.
    """
    lengths = np.flatnonzero(demand) + 1
    if not len(lengths):
        return []
    columns = np.diag(capacity // lengths).astype(float)
    inverse = np.diag(1 / np.diag(columns))
    use = inverse @ demand[lengths - 1]
    prices = np.zeros(capacity)
    for _ in range(50 * len(lengths)):
        prices[:] = 0
        prices[lengths - 1] = inverse.sum(0)
        value, pattern = best_pattern(prices, capacity)
        if value <= 1 + slack:
            break
        column = pattern[lengths - 1].astype(float)
        way = inverse @ column
        ratio = np.where(way > 1e-9, use / np.where(way > 1e-9, way, 1), np.inf)
        out = int(ratio.argmin())
        columns[:, out] = column
        step = ratio[out]
        use = np.maximum(use - step * way, 0)
        use[out] = step
        pivot = inverse[out] / way[out]
        inverse -= np.outer(way, pivot)
        inverse[out] = pivot
    left = demand.copy()
    chosen = []
    for pattern, times in zip(columns.T.astype(np.int64), np.floor(use + 1e-6).astype(np.int64)):
        full = np.zeros(len(demand), np.int64)
        full[lengths - 1] = pattern
        times = min(int(times), int((left[full > 0] // full[full > 0]).min(initial=times)))
        if times > 0:
            chosen.append((full, times))
            left = left - times * full
    while left.any():
        room, full = capacity, np.zeros(len(demand), np.int64)
        while room and len(fits := np.flatnonzero(left[:room])):
            k = int(fits[-1])
            n = min(int(left[k]), room // (k + 1))
            full[k] += n
            left[k] -= n
            room -= n * (k + 1)
        chosen.append((full, 1))
    return chosen


def pack(pieces: DataFrame, capacity: int = 1024, unit: int = 8) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there.

    ``pieces`` has ``doc_id``, ``start`` and ``length`` (1 to ``capacity``); all its columns stay, but for
    others of the two new names. Sequences hold at most ``capacity`` and have no gaps. Lengths count in
    steps of ``unit``, so that the histogram has ``capacity / unit`` entries whatever the size of the
    table. An empty table gives an empty result, and repeated rows are pieces of their own.
    """
    kept = [F.col(c) for c in pieces.columns if c not in ("sequence_id", "offset")]
    pieces = staged(pieces.select(F.monotonically_increasing_id().alias("piece"), F.struct(*kept).alias("row")), "pieces")
    parts = max(RANK_PARTS, pieces.count() // PIECES_PER_PART)
    light = pieces.select("piece", F.col("row.length").alias("length"), F.ceil(F.col("row.length") / unit).cast("int").alias("size"),
                          F.pmod(F.xxhash64("row.doc_id", "row.start"), F.lit(parts)).alias("part"))
    counts = staged(light.groupBy("size", "part").count(), "counts")
    demand = np.zeros(capacity // unit, np.int64)
    for row in counts.groupBy("size").agg(F.sum("count").alias("n")).collect():
        demand[row["size"] - 1] = row["n"]
    places, sequence, taken = [], 0, np.zeros(len(demand), np.int64)
    for pattern, times in cutting_patterns(demand, capacity // unit):
        for k in np.flatnonzero(pattern).tolist():
            each = int(pattern[k])
            places.append((k + 1, int(taken[k]), int(taken[k]) + each * times, each, sequence))
            taken[k] += each * times
        sequence += times
    places = pieces.sparkSession.createDataFrame(places, "size int, from_rank bigint, to_rank bigint, each int, first_sequence bigint")
    before = F.sum("count").over(Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("count")
    rank = F.row_number().over(Window.partitionBy("size", "part").orderBy("piece")) - 1
    ranked = join_dimension(light.withColumn("rank", rank), counts.select("size", "part", before.alias("before")), ["size", "part"]) \
        .withColumn("rank", F.col("rank") + F.col("before"))
    placed = ranked.join(F.broadcast(places), "size").where("rank >= from_rank and rank < to_rank") \
        .withColumn("sequence_id", F.expr("first_sequence + (rank - from_rank) div each"))
    order = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "piece")
    offset = F.sum("length").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("length")
    # only here do the rows themselves move
    return pieces.join(placed.select("piece", "sequence_id", offset.alias("offset")), "piece").select("row.*", "sequence_id", "offset")
