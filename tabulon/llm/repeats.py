"""Which of many hashed keys occur in more than one place, without a row per key.

The order of all 64-bit keys is cut into fragments. Each task sends a fragment its keys as one
packed row (four bytes a key), so that billions of keys travel cheaply. Keys that a task already
holds twice are settled there and then and sent once, whoever holds them: a key that a third of
all documents share costs one entry per task, not one per document.

Only the leading 38 bits or more of a key are compared. Distinct keys may therefore be taken for
repeats (a few in ten thousand at a hundred million keys), never the other way round: callers
use the answer to choose what they look at closely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabulon.llm.text import mix

#: ``block`` tells one task's rows from another's, ``marks`` says which keys of an owner are
#: meant, and ``lone`` are keys without an owner.
PACKED = "fragment int, block bigint, owners array<bigint>, counts array<int>, keys binary, marks binary, lone binary"
REPEATED = "owner bigint, block bigint, n_repeated bigint, marks binary"


def fragment_bits(n_rows: int, rows_per_fragment: int = 4_000) -> int:
    """Bits that name a fragment, for a table of so many documents: 64 fragments at least."""
    return max(6, int(np.ceil(np.log2(max(1, n_rows / rows_per_fragment)))))


def pack(keys: np.ndarray, holders: np.ndarray, owners: np.ndarray, marks: np.ndarray | None,
         bits: int) -> Iterator[pa.RecordBatch]:
    """Rows of ``PACKED`` for one task's keys.

    ``holders`` indexes ``owners``, the ids, for each key. A key that this task holds more than
    once counts as repeated.
    """
    if not len(keys):
        return
    width = np.uint64(32 + bits)
    short = keys >> (np.uint64(64) - width)
    order = _argsort(short, int(width))
    ranked = short[order]
    new = np.flatnonzero(np.diff(ranked, prepend=ranked[0] + np.uint64(1)))
    length = np.diff(new, append=len(ranked))
    single = np.repeat(length == 1, length)
    lone = ranked[new[length > 1]]
    rest = order[single]
    shift = width - np.uint64(bits)
    part = (short[rest] >> shift).astype(np.int64)
    by = np.lexsort((holders[rest], part)) if len(rest) else np.empty(0, np.int64)
    rest, part = rest[by], part[by]
    lone_part = (lone >> shift).astype(np.int64)
    rows = []
    block = int(np.add.reduce(mix(owners.view(np.uint64))).view(np.int64))
    fragments = np.arange(2**bits) if 2**bits <= len(keys) else np.union1d(part, lone_part)
    a, b = np.searchsorted(part, fragments), np.searchsorted(part, fragments, "right")
    c, d = np.searchsorted(lone_part, fragments), np.searchsorted(lone_part, fragments, "right")
    for i, fragment in enumerate(fragments.tolist()):
        if a[i] < b[i] or c[i] < d[i]:
            own = rest[a[i]:b[i]]
            rows.append(_row(fragment, block, own, holders, owners, marks, short[own], lone[c[i]:d[i]]))
    settled = order[~single]
    if len(settled):  # known already: no keys, and any fragment will do
        settled = settled[np.argsort(holders[settled], kind="stable")]
        rows.append(_row(block % 2**bits, block, settled, holders, owners, marks, None, lone[:0]))
    yield pa.RecordBatch.from_pylist(rows, schema=_PACKED_ARROW)


def _argsort(short: np.ndarray, width: int) -> np.ndarray:
    """Sorting values that carry their index is several times faster than an argsort."""
    room = 64 - width
    if len(short) <= 2**room:
        packed = np.sort((short << np.uint64(room)) | np.arange(len(short), dtype=np.uint64))
        return (packed & np.uint64(2**room - 1)).astype(np.int64)
    return np.argsort(short, kind="stable")


def _row(fragment, block, items, holders, owners, marks, keys, lone) -> dict:
    own = holders[items]
    at = np.flatnonzero(np.diff(own, prepend=-1))
    return {"fragment": fragment, "block": block, "owners": owners[own[at]], "counts": np.diff(at, append=len(own)).astype(np.int32),
            "keys": None if keys is None else keys.astype(np.uint32).tobytes(),
            "marks": None if marks is None else marks[items].astype(np.int32).tobytes(),
            "lone": lone.astype(np.uint32).tobytes()}


_PACKED_ARROW = pa.schema([("fragment", pa.int32()), ("block", pa.int64()), ("owners", pa.list_(pa.int64())), ("counts", pa.list_(pa.int32())),
                           ("keys", pa.binary()), ("marks", pa.binary()), ("lone", pa.binary())])
_REPEATED_ARROW = pa.schema([("owner", pa.int64()), ("block", pa.int64()), ("n_repeated", pa.int64()), ("marks", pa.binary())])


def repeated(packed: DataFrame, by_owner: bool) -> DataFrame:
    """For each owner and fragment: how many of its keys are repeated, and their marks.

    With ``by_owner`` a key must have two different owners. An owner may appear in several rows.
    """
    def one_fragment(table: pa.Table) -> pa.Table:
        owner, block, key, mark = [], [], [], []  # of keys still to compare
        known = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int32))]
        lone = [np.empty(0, np.uint32)]
        for row in table.to_pylist():
            ids = np.repeat(np.array(row["owners"], np.int64), row["counts"])
            marks = np.frombuffer(row["marks"], np.int32) if row["marks"] is not None else np.zeros(len(ids), np.int32)
            blocks = np.full(len(ids), row["block"])
            lone.append(np.frombuffer(row["lone"], np.uint32))
            if row["keys"] is None:
                known.append((ids, blocks, marks))
                continue
            for to, values in ((owner, ids), (block, blocks), (mark, marks), (key, np.frombuffer(row["keys"], np.uint32))):
                to.append(values)
        n = sum(map(len, owner))
        values = np.concatenate([*key, *lone]).astype(np.uint64)
        holder = np.concatenate([*owner, np.full(len(values) - n, np.iinfo(np.int64).min)])
        order = np.sort((values << np.uint64(32)) | np.arange(len(values), dtype=np.uint64))
        at, ranked = (order & np.uint64(2**32 - 1)).astype(np.int64), order >> np.uint64(32)
        new = np.flatnonzero(np.diff(ranked, prepend=ranked[:1] + np.uint64(1)))
        length = np.diff(new, append=len(values))
        twice = length > 1
        if by_owner and len(new):
            twice &= np.minimum.reduceat(holder[at], new) != np.maximum.reduceat(holder[at], new)
        found = at[np.repeat(twice, length)]
        found = found[found < n]
        ids, blocks, marks = ([*x] for x in zip(*known))
        if n:
            ids, blocks, marks = [*ids, holder[found]], [*blocks, np.concatenate(block)[found]], [*marks, np.concatenate(mark)[found]]
        ids, blocks, marks = map(np.concatenate, (ids, blocks, marks))
        by = np.lexsort((marks, blocks, ids))
        ids, blocks, marks = ids[by], blocks[by], marks[by]
        edge = np.flatnonzero((np.diff(ids, prepend=ids[:1] - 1) != 0) | (np.diff(blocks, prepend=blocks[:1]) != 0))
        ends = np.append(edge, len(ids)).tolist()
        return pa.table({"owner": ids[edge], "block": blocks[edge], "n_repeated": np.diff(ends),
                         "marks": pa.array([marks[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())},
                        schema=_REPEATED_ARROW)

    return packed.groupBy("fragment").applyInArrow(one_fragment, REPEATED)
