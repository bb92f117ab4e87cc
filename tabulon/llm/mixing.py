"""Mixing sources to target weights: how often each document is taken.

Documents are summed by membership pattern, the set of sources they belong to. A minimum-cost flow
routes the patterns' words to the sources' quotas, where every further repetition of a pattern
costs more than the one before. The documents that a pattern takes once more than the others are
chosen by a seeded order. Only sums by pattern reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabulon.llm.storage import staged

#: Steps of the seeded order. Sums by step find where a selection ends, so only the documents of
#: that one step are sorted.
STEPS = 4096


def word_count(text: str = "text"):
    """Number of words, runs of other characters than space and 0x09 to 0x0D; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def capped_targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight, no source above ``most`` times its size; what a source cannot
    take is shared among the others by weight."""
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = total
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else unit * weights[i]
        left -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def route(patterns: Sequence[tuple[Sequence[int], int]], quotas: Sequence[int], repeats: int) -> list[list[int]]:
    """Words that each pattern gives to each source, by minimum-cost flow.

    ``patterns`` has the sources and the words of each. The k-th time that a pattern's words are
    taken costs k per word, so repetition is spread before it deepens. Successive cheapest paths.
    """
    n_p, sink = len(patterns), len(patterns) + len(quotas) + 1
    arcs: list[list[int]] = []  # to, capacity, cost; arc i ^ 1 is the way back
    out: list[list[int]] = [[] for _ in range(sink + 1)]

    def link(a: int, b: int, capacity: int, cost: int) -> None:
        for x, y, c, w in ((a, b, capacity, cost), (b, a, 0, -cost)):
            out[x].append(len(arcs))
            arcs.append([y, c, w])

    for p, (sources, words) in enumerate(patterns):
        for k in range(repeats):
            link(0, p + 1, words, k + 1)
        for s in sources:
            link(p + 1, n_p + 1 + s, repeats * words, 0)
    for s, quota in enumerate(quotas):
        link(n_p + 1 + s, sink, quota, 0)
    while True:
        cost, via, queue = {0: 0}, {}, [0]
        while queue:
            a = queue.pop(0)
            for i in out[a]:
                b, room, w = arcs[i]
                if room > 0 and cost[a] + w < cost.get(b, float("inf")):
                    cost[b], via[b] = cost[a] + w, i
                    if b not in queue:
                        queue.append(b)
        if sink not in cost:
            break
        path, b = [], sink
        while b:
            path.append(via[b])
            b = arcs[via[b] ^ 1][0]
        flow = min(arcs[i][1] for i in path)
        for i in path:
            arcs[i][1] -= flow
            arcs[i ^ 1][1] += flow
    given = [[0] * len(quotas) for _ in patterns]
    for p in range(n_p):
        for i in out[p + 1]:
            if arcs[i][0] > n_p and not i % 2:
                given[p][arcs[i][0] - n_p - 1] = arcs[i ^ 1][1]
    return given


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), volume: float = 1.5, repeats: int = 2,
                seed: int = 17) -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``.

    ``docs`` has ``doc_id``, ``text`` and ``source``, a name or an array of names for documents of
    several sources. Sources in code point order, null last, have the ``weights`` in turn and share
    ``volume`` times all words; none gets more than ``repeats`` times its own. ``taken`` is a whole
    number of times the document's size, ``repeats`` times at most. ``source_size`` and ``target``
    are those of the document's source, or summed over its sources. Texts without words have the
    size 0 and are taken 0 times; a repeated row is a document of its own; an empty table gives an
    empty result. Equal tables and seeds give equal mixes.
    """
    many = dict(docs.dtypes)["source"].startswith("array")
    pattern = F.array_sort(F.array_distinct("source")) if many else F.array("source")
    sized = staged(docs.select("doc_id", word_count().alias("size"), F.coalesce(pattern, F.array(F.lit(None))).alias("pattern"),
                               F.xxhash64("doc_id", "text", F.lit(seed)).alias("draw")), "sizes")
    quotas = _quotas(sized, weights, volume, repeats)
    placed = sized.join(F.broadcast(quotas), F.expr("pattern <=> of"))
    step = F.shiftrightunsigned("draw", 52)
    steps = placed.where("extra > 0").groupBy("pattern", "extra", step.alias("step")).agg(F.sum("size").alias("words"))
    upto = Window.partitionBy("pattern").orderBy("step")
    ends = steps.withColumn("upto", F.sum("words").over(upto)).where("upto > extra").groupBy("pattern").agg(
        F.min(F.struct("step", F.expr("extra - upto + words").alias("room"))).alias("end")) \
        .select(F.col("pattern").alias("ending"), F.col("end.step").alias("end_step"), F.col("end.room").alias("room"))
    marked = placed.withColumn("step", step).join(F.broadcast(ends), F.expr("pattern <=> ending"), "left")
    last = marked.where("step = end_step")
    order = Window.partitionBy("pattern").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    last = last.withColumn("more", F.sum("size").over(order) <= F.col("room"))
    rest = marked.where("end_step is null or step <> end_step").withColumn(
        "more", F.expr("extra > 0 and (end_step is null or step < end_step)"))
    chosen = staged(rest.unionByName(last), "chosen")
    return _closest(chosen, repeats).select("doc_id", "size", "source_size", "target", (
        F.col("size") * (F.col("times") + F.col("more").cast("int"))).cast("bigint").alias("taken"))


def _closest(chosen: DataFrame, repeats: int) -> DataFrame:
    """Add the one document whose size comes closest to what a pattern still lacks."""
    lacking = chosen.groupBy("pattern").agg(F.max(F.col("extra")).alias("extra"),
                                            F.sum(F.when(F.col("more"), F.col("size")).otherwise(0)).alias("got")) \
        .select(F.col("pattern").alias("lacks"), (F.col("extra") - F.col("got")).alias("gap"))
    left = chosen.where("not more and extra > 0 and size > 0").join(F.broadcast(lacking), F.expr("pattern <=> lacks"))
    best = left.groupBy("pattern").agg(
        F.min(F.struct(F.abs(F.col("gap") - F.col("size")).alias("off"), "draw", "doc_id", "gap")).alias("best")) \
        .where("best.off < best.gap").select(F.col("pattern").alias("closes"), F.col("best.draw").alias("with_draw"))
    return chosen.join(F.broadcast(best), F.expr("pattern <=> closes and draw = with_draw"), "left") \
        .withColumn("more", F.col("more") | F.col("closes").isNotNull())


def _quotas(sized: DataFrame, weights: Sequence[float], volume: float, repeats: int) -> DataFrame:
    """By pattern: whole times that it is taken, words beyond, and its sources' sizes and targets."""
    spark: SparkSession = sized.sparkSession
    rows = sized.groupBy("pattern").agg(F.sum("size").alias("words")).collect()
    rows.sort(key=lambda r: [(x is None, x or "") for x in r.pattern])
    names = sorted({x for r in rows for x in r.pattern}, key=lambda x: (x is None, x or ""))
    at = {name: i for i, name in enumerate(names)}
    sizes = [sum(r.words for r in rows if name in r.pattern) for name in names]
    shares = [weights[i % len(weights)] for i in range(len(names))]
    targets = capped_targets(sizes, shares, volume * sum(r.words for r in rows), repeats)
    given = route([([at[x] for x in r.pattern], r.words) for r in rows], [round(t) for t in targets], repeats)
    table = []
    for row, flow in zip(rows, given):
        times, extra = divmod(sum(flow), row.words) if row.words else (0, 0)
        table.append((row.pattern, times, extra, sum(sizes[at[x]] for x in row.pattern),
                      float(sum(targets[at[x]] for x in row.pattern))))
    return spark.createDataFrame(table, "of array<string>, times bigint, extra bigint, source_size bigint, target double")
