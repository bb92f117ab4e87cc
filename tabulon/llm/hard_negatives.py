"""Hard negatives for contrastive training: near rows of another label, though not too near.

All anchors meet all rows in cells of bounded size. In a cell, scores of at least a threshold are
found with an inverted index (L2AP): a row's last dimensions stay out of it while their norm alone
cannot lift a score to the threshold. Scores add up over the indexed dimensions, pairs that the norms
of what remains cannot save are dropped, and the others are completed. The threshold starts high and
is lowered for those anchors whose windows are not full yet.

Scores are exact as long as they stay below 2**53.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulon.llm.storage import staged

#: Rows and anchors of a cell.
CELL_ROWS, CELL_ANCHORS = 8192, 32768
#: Thresholds as shares of the norms' product; the last finds every row.
SHARES = (0.5, 0.35, 0.25, 0.15, -np.inf)
#: Dimensions that are indexed and added up together, and anchors that are scored together.
STEP, CHUNK = 8, 64


class NormIndex:
    """Rows by dimension, for scores of at least ``share`` times the product of the two norms."""

    def __init__(self, rows: np.ndarray, share: float):
        self.rows, size = rows, rows.shape[1]
        self.edges = [*range(0, size, STEP), size]
        self.left = np.stack([np.sqrt((rows[:, k:]**2).sum(1)) for k in self.edges], 1)  # norms from each edge on
        indexed = (self.left > max(share, 0) * self.left[:, :1]).sum(1) if share > 0 else np.full(len(rows), len(self.edges) - 1)
        self.indexed = np.minimum(indexed, len(self.edges) - 1)
        self.order = np.argsort(-self.indexed, kind="stable")
        self.share, self.sorted = share, rows[self.order]
        self.reach = [int((self.indexed > i).sum()) for i in range(len(self.edges) - 1)]  # rows that have a step in the index

    def scores(self, queries: np.ndarray) -> np.ndarray:
        """Scores by query and row; those below the threshold are minus infinity."""
        found = np.zeros((len(queries), len(self.rows)))
        for i, n in enumerate(self.reach):
            a, b = self.edges[i], self.edges[i + 1]
            found[:, :n] += queries[:, a:b] @ self.sorted[:n, a:b].T
        norms = np.sqrt((queries**2).sum(1))
        least = self.share * norms[:, None] * self.left[self.order, 0] if self.share > 0 else np.full((1, 1), -np.inf)
        for i in np.unique(self.indexed).tolist():
            own = slice(self.reach[i] if i < len(self.reach) else 0, self.reach[i - 1] if i else len(self.rows))
            if (k := self.edges[i]) < self.rows.shape[1]:
                rest = np.sqrt((queries[:, k:]**2).sum(1))[:, None] * self.left[self.order[own], i]
                q, r = np.nonzero(found[:, own] + rest * (1 + 1e-9) >= least[:, own])
                whole = found[q, r + own.start] + np.einsum("ij,ij->i", queries[q, k:], self.sorted[r + own.start, k:])
                found[:, own] = -np.inf
                found[q, r + own.start] = whole
        found[found < least] = -np.inf
        back = np.empty_like(found)
        back[:, self.order] = found
        return back


def best_in_windows(anchors: dict[str, np.ndarray], rows: dict[str, np.ndarray], most: int, same_label: bool) -> Iterator[tuple]:
    """For each anchor's windows the ``most`` best rows: (anchor's place, window, row's place, score).

    Both sides have ``vec_id``, ``label`` and ``vector``; anchors also ``low`` and ``high``, a column per
    window. Rows are in ascending order of their ids, which settles ties.
    """
    waiting = np.arange(len(anchors["vec_id"]))
    for share in SHARES:
        index, again = NormIndex(rows["vector"], share), []
        reached = share * index.left[:, 0].max(initial=0)
        for begin in range(0, len(waiting), CHUNK):
            at = waiting[begin:begin + CHUNK]
            vectors, low, high = anchors["vector"][at], anchors["low"][at], anchors["high"][at]
            scores = index.scores(vectors)
            fitting = anchors["label"][at][:, None] == rows["label"]
            scores[(fitting != same_label) | (anchors["vec_id"][at][:, None] == rows["vec_id"])] = -np.inf
            # every row from here up has been found
            least = reached * np.sqrt((vectors**2).sum(1)) if share > 0 else np.full(len(at), -np.inf)
            full, own = np.ones(len(at), bool), []
            for w in range(low.shape[1]):
                left = np.where((scores >= low[:, [w]]) & (scores <= high[:, [w]]), scores, -np.inf)
                for _ in range(most):
                    best = left.argmax(1)
                    value = left[np.arange(len(at)), best]
                    own.append((np.arange(len(at)), np.full(len(at), w), best, value))
                    left[np.arange(len(at)), best] = -np.inf
                full &= (value >= least) & (value > -np.inf) | (least <= low[:, w])
            place, window, best, value = map(np.concatenate, zip(*own))
            ready = full[place] & (value > -np.inf)
            yield at[place[ready]], window[ready], best[ready], value[ready]
            again.append(at[~full])
        waiting = np.concatenate(again) if again else waiting[:0]


def vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``, the components of ``embedding`` in steps of 1 / ``scale``.

    Rows without an id or a label, and those whose vector is null, empty or has a null or non-finite
    component, take no part. Of several rows with one id, one counts: that of the smallest label, then
    vector.
    """
    known = rows.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("x")) \
        .where("vec_id is not null and label is not null and size(x) > 0") \
        .where(F.forall("x", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False))))
    steps = F.transform("x", lambda v: F.floor(v * scale).cast("double"))
    return known.groupBy("vec_id").agg(F.min(F.struct("label", steps.alias("vector"))).alias("of")).select("vec_id", "of.*")


def _search(anchors: DataFrame, rows: DataFrame, n_rows: int, most: int, same_label: bool) -> DataFrame:
    """The best rows of every window of all anchors: ``anchor_id``, ``window``, ``rank``, ``vec_id``, ``score``."""
    shards = -(-n_rows // CELL_ROWS) or 1
    groups = -(-anchors.count() // CELL_ANCHORS) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    side = ["shard", "group", "vec_id", "label", "vector", "low", "high"]
    no_window = F.lit(None).cast("array<double>")
    met = rows.select(dealt(shards).alias("shard"), every(groups).alias("group"), "*", no_window.alias("low"), no_window.alias("high")).select(*side) \
        .unionByName(anchors.select(every(shards).alias("shard"), dealt(groups).alias("group"), "*").select(*side))

    def cell(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        asks = table["low"].is_valid()
        both = []
        size = max((len(x) for x in table["vector"]), default=0)
        for part in (table.filter(asks), table.filter(pc.invert(asks))):
            both.append({"vec_id": part["vec_id"].to_numpy(), "label": part["label"].to_numpy(), "vector": _matrix(part["vector"], size, 0.0)})
        windows = table.filter(asks)
        width = max((len(x) for x in windows["low"]), default=0)
        both[0] |= {"low": _matrix(windows["low"], width, np.inf), "high": _matrix(windows["high"], width, -np.inf)}
        parts = list(best_in_windows(*both, most, same_label)) if len(both[0]["vec_id"]) and len(both[1]["vec_id"]) else []
        at, window, row, score = map(np.concatenate, zip(*parts)) if parts else (np.empty(0, np.int64),) * 4
        return pa.table({"anchor_id": both[0]["vec_id"][at], "window": window.astype(np.int32), "vec_id": both[1]["vec_id"][row],
                         "score": score.astype(np.int64)})

    found = met.groupBy("shard", "group").applyInArrow(cell, "anchor_id bigint, window int, vec_id bigint, score bigint")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _matrix(lists: pa.ChunkedArray, width: int, rest: float) -> np.ndarray:
    """Lists of numbers as rows of one width."""
    lists = lists.combine_chunks()
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    out = np.full((len(lists), width), rest)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def mine(rows: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 3, band: tuple[int, int] = (50, 95)) -> DataFrame:
    """Negatives for each anchor and positive: ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.

    ``rows`` comes from ``vectors``; ``is_anchor`` chooses the anchors by its columns. A score is the
    inner product with the anchor; higher ones come first, then smaller ids. Positives are the best
    rows of the anchor's label, negatives the best of other labels whose score is within ``band``
    percent of the positive's. Shorter vectors count as if they went on with zeros. An anchor without
    positives, and a positive without negatives, have no rows.
    """
    rows = staged(rows, "vectors")
    n_rows, anchors = rows.count(), rows.where(is_anchor)
    anywhere = lambda bound: F.array(F.lit(bound).cast("double"))
    positives = staged(_search(anchors.select("*", anywhere("-inf").alias("low"), anywhere("inf").alias("high")),
                               rows, n_rows, n_positives, True), "positives")
    low, high = (F.expr(f"cast({edge}(score * {share} / 100BD) as double)") for edge, share in zip(("ceil", "floor"), band))
    windows = positives.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", low.alias("low"), high.alias("high")))).alias("w")) \
        .select(F.col("anchor_id").alias("vec_id"), F.col("w.low").alias("low"), F.col("w.high").alias("high"))
    negatives = _search(anchors.join(windows, "vec_id"), rows, n_rows, n_negatives, False)
    return negatives.select("anchor_id", (F.col("window") + 1).alias("of"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")) \
        .join(positives.select("anchor_id", F.col("rank").alias("of"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")),
              ["anchor_id", "of"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
