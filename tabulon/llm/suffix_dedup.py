"""Removing passages that occur more than once, byte for byte, by suffix arrays.

1. Every window of ``WINDOW`` bytes names an anchor, the smallest hash among the ``GRAM``-byte
   strings in it. Equal windows name equal anchors, so windows whose anchor occurs only once leave.
2. Runs of windows with the same anchor meet in a shard by that anchor. A shard sorts its suffixes
   by Larsson-Sadakane refinement, and Kasai's common prefixes tell which neighbours agree on a
   whole window.
3. An anchor with very many runs is spread over several shards. Each sorts its own part, and the
   shards' windows are merged by binary search in the ranges of a common order.

No pair of documents is compared and no group of copies meets in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.llm import repeats
from tabulon.llm.storage import staged
from tabulon.llm.text import mix, slices, text_bytes
from tabulon.operators.relational import join_dimension

WINDOW = 200
GRAM = 64
_SPAN = WINDOW - GRAM + 1
_BASE = 0x9E3779B97F4A7C15
#: Windows in a run.
LONGEST_RUN = 4096
#: Runs of one anchor in a shard; more are spread over several.
RUNS_PER_SHARD = 4000


def window_runs(body: np.ndarray, offsets: np.ndarray, block: int = 1 << 20) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with equal anchors: the anchor's hash, the row, the first and last
    window start within ``body``, and whether the anchor recurs in the run, as in a line of dashes.

    A run has ``LONGEST_RUN`` windows at most. A row has the same runs wherever it lies in ``body``.
    """
    found = [(np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 5)]
    for begin in range(0, len(body) - WINDOW + 1, block):
        part = body[begin:begin + block + WINDOW - 1]
        h, size, power = part.astype(np.uint64) + np.uint64(1), 1, _BASE
        while size < GRAM:
            h = h[:-size] * np.uint64(power) + h[size:]
            size, power = 2 * size, power * power % 2**64
        h = mix(h)
        bits = np.uint64(block.bit_length())  # the leftmost of equal hashes wins
        least = (h >> bits << bits) | np.arange(len(h), dtype=np.uint64)
        size = 1
        while 2 * size <= _SPAN:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        n = len(part) - WINDOW + 1
        least = np.minimum(least[:n], least[_SPAN - size:][:n])
        at = (least & np.uint64(2 ** int(bits) - 1)).astype(np.int64)
        start = np.arange(begin, begin + n)
        row = np.searchsorted(offsets, start, "right") - 1
        whole = start + WINDOW <= offsets[row + 1]
        new = np.ones(n, bool)
        new[1:] = (h[at[1:]] != h[at[:-1]]) | (row[1:] != row[:-1]) | ~whole[:-1]
        first = np.flatnonzero(new & whole)
        ends = np.flatnonzero(np.append(new[1:] | ~whole[1:], True) & whole)
        found.append((h[at[first]], row[first], start[first], start[ends], begin + at[first], begin + at[ends]))
    anchor, row, first, last, from_, to = map(np.concatenate, zip(*found))
    if not len(anchor):
        return anchor, row, first, last, np.zeros(0, bool)
    # a run may go on in the next block
    head = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]) | (first[1:] != last[:-1] + 1)))
    tail = np.append(head[1:], len(anchor)) - 1
    pieces = (last[tail] - first[head]) // LONGEST_RUN + 1
    of = np.repeat(np.arange(len(head)), pieces)
    begin = first[head][of] + LONGEST_RUN * (np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    return anchor[head][of], row[head][of], begin, np.minimum(begin + LONGEST_RUN - 1, last[tail][of]), (from_[head] != to[tail])[of]


def suffix_order(body: np.ndarray) -> np.ndarray:
    """The suffix array: the starts of all suffixes in the order of their bytes.

    Larsson-Sadakane: suffixes are grouped by a prefix; the groups of the suffixes that follow it
    sort each group by a prefix twice as long. Groups of one are never touched again.
    """
    n = len(body)
    padded = np.append(body, np.zeros(5, np.uint8)).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for i in range(5):
        key = (key << np.uint64(8)) | padded[i:n + i]
    order = _sorted_by(key, 40)
    key = key[order]
    head = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if n else np.empty(0, np.int64)
    rank = np.empty(n + 1, np.int64)
    rank[order] = np.repeat(head, np.diff(head, append=n))
    rank[n] = -1
    size = np.repeat(np.diff(head, append=n), np.diff(head, append=n))
    places, length = np.flatnonzero(size > 1), 5
    bits = max(1, int(n).bit_length())
    while len(places):
        suffixes = order[places]
        group = rank[suffixes]
        following = rank[np.minimum(suffixes + length, n)] + 1
        key = (group.astype(np.uint64) << np.uint64(bits)) | following.astype(np.uint64)
        by = _sorted_by(key, 2 * bits)
        key, suffixes, group = key[by], suffixes[by], group[by]
        order[places] = suffixes
        new = np.append(True, key[1:] != key[:-1])
        head = np.flatnonzero(new)
        count = np.diff(head, append=len(key))
        rank[suffixes] = np.repeat(places[head], count)
        places = places[np.repeat(count > 1, count)]
        length *= 2
    return order


def _sorted_by(key: np.ndarray, bits: int) -> np.ndarray:
    """Argsort of keys of so many bits; keys that have room for their index sort much faster."""
    room = 64 - bits
    if room > 0 and len(key) <= 2**room:
        return (np.sort((key << np.uint64(room)) | np.arange(len(key), dtype=np.uint64)) & np.uint64(2**room - 1)).astype(np.int64)
    return np.argsort(key, kind="stable")


def equal_windows(body: np.ndarray, first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Window starts in suffix order, and for each whether it equals the one before.

    The windows form chains of ``count`` neighbours from ``first``. Kasai: the common prefix of a
    suffix with its predecessor is at most one shorter than that of the suffix before it. All chains
    advance together.
    """
    is_window = np.zeros(len(body) + 1, bool)
    starts = np.repeat(first, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    is_window[starts] = True
    order = suffix_order(body)
    order = order[is_window[order]]
    before = np.full(len(body) + 1, -1)
    before[order[1:]] = order[:-1]
    same = np.zeros(len(body) + 1, bool)
    at, last, common = first.copy(), first + count, np.zeros(len(first), np.int64)
    while len(at):
        other = before[at]
        there = np.minimum(at + common, len(body) - 1)
        more = (other >= 0) & (common < WINDOW)
        more &= body[there] == body[np.minimum(other + common, len(body) - 1)]
        common = common + more
        done = ~more
        same[at[done]] = common[done] >= WINDOW
        carried = is_window[other + 1] & (other >= 0)
        common = np.where(done, np.where(carried, np.maximum(common - 1, 0), 0), common)
        at = at + done
        left = at < last
        at, last, common = at[left], last[left], common[left]
    return order, same[order]


_RUNS = "anchor bigint, key bigint, start int, body binary"
_FOUND = "key bigint, first int, last int, bucket int, digests binary, keys binary, starts binary, known binary"
_FOUND_ARROW = pa.schema([("key", pa.int64()), ("first", pa.int32()), ("last", pa.int32()), ("bucket", pa.int32()),
                          *[(name, pa.binary()) for name in ("digests", "keys", "starts", "known")]])


def without_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the
    UTF-8 bytes that stay.

    A byte goes if a string of ``WINDOW`` bytes around it also starts anywhere else, in the same
    document or another, overlaps included. Strings are judged on the input, never across
    documents. Null and empty texts have no bytes; a repeated row is a copy like any other, and rows may
    share an id.
    """
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), "text")
    runs = staged(_shared_runs(texts), "runs")
    found = staged(_sharded(runs), "found")
    windows = found.where("first is not null").select("key", "first", "last").union(_merged(found))
    spans = staged(windows.groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("spans")), "spans")
    return texts.join(spans, "key", "left").select("doc_id", "text", "spans").mapInArrow(
        _cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def _shared_runs(texts: DataFrame) -> DataFrame:
    """The text of all runs of windows whose anchor occurs more than once."""
    bits = repeats.fragment_bits(texts.count())

    def packed(batches) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            body, offsets = text_bytes(batch.column("text"))
            anchor, row, _, _, recurs = window_runs(body, offsets)
            place = np.arange(len(row)) - np.searchsorted(row, row)
            twice = np.repeat(np.arange(len(row)), 1 + recurs)  # a run that repeats itself needs no other
            anchor, row, place = anchor[twice], row[twice], place[twice]
            yield from repeats.pack(anchor, row, batch.column("key").to_numpy(), place, bits)

    shared = repeats.repeated(texts.select("key", "text").mapInArrow(packed, repeats.PACKED), by_owner=False)
    places = staged(shared.groupBy(F.col("owner").alias("key")).agg(F.collect_list("marks").alias("marks")), "places")

    def runs(batches) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            body, offsets = text_bytes(batch.column("text"))
            anchor, row, first, last, _ = window_runs(body, offsets)
            edges = np.searchsorted(row, np.arange(batch.num_rows + 1))
            chosen = np.zeros(len(row), bool)
            for i, marks in enumerate(batch.column("marks").to_pylist()):
                own = np.frombuffer(b"".join(marks), np.int32)
                chosen[edges[i] + own[own < edges[i + 1] - edges[i]]] = True
            anchor, row, first, last = anchor[chosen], row[chosen], first[chosen], last[chosen]
            yield pa.RecordBatch.from_arrays([
                pa.array(anchor.view(np.int64)), batch.column("key").take(pa.array(row)), pa.array((first - offsets[row]).astype(np.int32)),
                pa.array([body[a:b].tobytes() for a, b in zip(first.tolist(), (last + WINDOW).tolist())], pa.binary())],
                ["anchor", "key", "start", "body"])

    return texts.select("key", "text").join(places, "key").mapInArrow(runs, _RUNS)


def _sharded(runs: DataFrame) -> DataFrame:
    """Repeated windows of each shard, and the windows of spread anchors for merging."""
    hot = staged(runs.groupBy("anchor").agg(F.count("*").alias("n_runs")).where(F.col("n_runs") > RUNS_PER_SHARD)
                 .select("anchor", "n_runs", F.ceil(F.col("n_runs") / RUNS_PER_SHARD).alias("parts")), "spread")
    # a range for merging holds about as many runs as a shard, whatever the size of the input
    bits = repeats.fragment_bits(hot.agg(F.sum("n_runs")).first()[0] or 0, RUNS_PER_SHARD)
    shards = max(1, runs.count() // RUNS_PER_SHARD)
    dealt = join_dimension(runs, hot.select("anchor", "parts"), "anchor", how="left") \
        .withColumn("part", F.pmod(F.xxhash64("key", "start"), F.coalesce("parts", F.lit(1)))) \
        .withColumn("shard", F.pmod(F.xxhash64("anchor", "part"), F.lit(shards))) \
        .select("shard", "anchor", "key", "start", "body", F.col("parts").isNotNull().alias("spread"))
    return dealt.groupBy("shard").applyInArrow(lambda table: _one_shard(table, bits), _FOUND)


def _one_shard(table: pa.Table, bits: int) -> pa.Table:
    """Sort whole anchors together, about two million bytes at a time. ``bits`` name a range for merging."""
    table = table.sort_by("anchor").combine_chunks()
    anchor = table["anchor"].to_numpy()
    sizes = np.diff(text_bytes(table["body"].combine_chunks())[1])
    batch = np.cumsum(sizes) // (1 << 21)
    cut = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1])))
    cut = cut[np.append(True, np.diff(batch[cut]) > 0)]
    parts = [_repeated_windows(table.slice(a, b - a), bits) for a, b in zip(cut, np.append(cut[1:], len(anchor)))]
    return pa.concat_tables(parts)


def _repeated_windows(table: pa.Table, bits: int) -> pa.Table:
    coded = table["body"].combine_chunks().dictionary_encode()  # equal runs are sorted once
    codes = coded.indices.to_numpy()
    holders = np.bincount(codes)
    body, offsets = text_bytes(coded.dictionary)
    first, count = offsets[:-1], np.diff(offsets) - WINDOW + 1
    order, same = equal_windows(body, first, count)
    group = np.cumsum(~same) - 1
    of = np.searchsorted(offsets, order, "right") - 1
    often = np.bincount(group, holders[of])
    twice = np.zeros(len(body) + 1, bool)
    twice[order] = often[group] > 1
    edges = np.diff(np.append(0, twice.astype(np.int8)))
    begin, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)  # the last bytes start no window
    run = np.searchsorted(offsets, begin, "right") - 1
    per_run = np.bincount(run, minlength=len(holders))
    n = per_run[codes]
    at = np.repeat((np.cumsum(per_run) - per_run)[codes] - (np.cumsum(n) - n), n) + np.arange(n.sum())
    row = np.repeat(np.arange(len(codes)), n)
    keys, starts = table["key"].to_numpy(), table["start"].to_numpy()
    shift = starts[row] - offsets[run[at]]
    found = pa.table({"key": keys[row], "first": (begin[at] + shift).astype(np.int32), "last": (end[at] - 1 + shift).astype(np.int32),
                      **{name: pa.nulls(len(row), kind) for name, kind in zip(_FOUND_ARROW.names[3:], _FOUND_ARROW.types[3:])}},
                     schema=_FOUND_ARROW)
    spread = table["spread"].to_numpy(zero_copy_only=False)
    if not spread.any():
        return found
    return pa.concat_tables([found, _for_merging(body, order, group, of, often, codes, holders, spread, keys, starts, offsets, bits)])


def _for_merging(body, order, group, of, often, codes, holders, spread, keys, starts, offsets, bits) -> pa.Table:
    """The distinct windows of spread anchors with one holder each, by range of their hashes. Those
    repeated in this shard are settled and only sent for the others' sake."""
    in_spread = np.zeros(len(holders), bool)
    in_spread[codes[spread]] = True
    one = np.append(True, group[1:] != group[:-1]) & in_spread[of]
    window, many, run = order[one], often[group[one]] > 1, of[one]
    h, size, power = body.astype(np.uint64) + np.uint64(1), 1, 0xD6E8FEB86659FD93
    while 2 * size <= WINDOW:
        h, size, power = h[:-size] * np.uint64(power) + h[size:], 2 * size, power * power % 2**64
    digest = mix(mix(h[window]) * np.uint64(_BASE) + h[window + WINDOW - size])
    by = np.argsort(digest)
    digest, window, many, run = digest[by], window[by], many[by], run[by]
    holder = np.zeros(len(holders), np.int64)
    holder[codes] = np.arange(len(codes))
    row = holder[run]
    key, start = keys[row], (starts[row] + window - offsets[run]).astype(np.int32)
    bucket = (digest >> np.uint64(64 - bits)).astype(np.int64)
    bounds = [*np.flatnonzero(np.diff(bucket, prepend=-1)).tolist(), len(digest)]
    rows = [{"bucket": bucket[a], "digests": digest[a:b].tobytes(), "keys": key[a:b].tobytes(), "starts": start[a:b].tobytes(),
             "known": many[a:b].tobytes()} for a, b in zip(bounds, bounds[1:])]
    return pa.Table.from_pylist(rows, schema=_FOUND_ARROW)


def _merged(found: DataFrame) -> DataFrame:
    """Windows that shards of a spread anchor have in common, by binary search in sorted runs."""
    def one_range(table: pa.Table) -> pa.Table:
        runs = [np.frombuffer(x, np.uint64) for x in table["digests"].to_pylist()]
        every = np.sort(np.concatenate(runs))
        keys, starts = [np.empty(0, np.int64)], [np.empty(0, np.int32)]
        for run, key, start, known in zip(runs, *(table[name].to_pylist() for name in ("keys", "starts", "known"))):
            shared = np.searchsorted(every, run, "right") - np.searchsorted(every, run) > 1
            shared &= ~np.frombuffer(known, bool)
            keys.append(np.frombuffer(key, np.int64)[shared])
            starts.append(np.frombuffer(start, np.int32)[shared])
        return pa.table({"key": np.concatenate(keys), "first": np.concatenate(starts), "last": np.concatenate(starts)})

    return found.where("bucket is not null").select("bucket", "digests", "keys", "starts", "known") \
        .groupBy("bucket").applyInArrow(one_range, "key bigint, first int, last int")


def _cut(batches) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        body, offsets = text_bytes(batch.column("text"))
        lists = batch.column("spans")
        counts = np.array([len(x) if x.is_valid else 0 for x in lists])
        spans = lists.flatten()
        row = np.repeat(np.arange(batch.num_rows), counts)
        change = np.zeros(len(body) + 1, np.int32)
        begin, end = (np.minimum(offsets[row] + spans.field(i).to_numpy() + i * WINDOW, offsets[row + 1]) for i in (0, 1))
        np.add.at(change, begin, 1)
        np.add.at(change, end, -1)
        gone = np.cumsum(change[:-1]) > 0
        new = gone.copy()
        new[1:] &= ~gone[:-1]
        heads = offsets[:-1][offsets[:-1] < len(body)]
        new[heads] = gone[heads]
        removed, n_spans = (np.diff(np.append(0, np.cumsum(x))[offsets]) for x in (gone, new))
        sizes = np.diff(offsets)
        kept = pa.Array.from_buffers(pa.large_binary(), len(sizes), [
            None, pa.py_buffer(np.append(0, np.cumsum(sizes - removed)).astype(np.int64)), pa.py_buffer(body[~gone])])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes), pa.array(removed.astype(np.int64)),
                                          pa.array(n_spans.astype(np.int64)), kept.cast(pa.binary())],
                                         ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
