"""Near duplicates: an exact Jaccard join on sets of word n-grams by vertical partitioning.

The global order of n-grams is cut into fragments. Each fragment counts its part of an overlap on
its own, and the parts are summed per document or per pair:

1. Fragments count how many n-grams of a document occur in any other. With a similarity of at
   least t, a partner holds the share t of a document's n-grams, so documents with fewer shared
   n-grams have no partner and leave. On most corpora nearly all leave here.
2. The rarest shared n-grams of the others, just enough that two similar documents have one in
   common, form groups. Each group names its most complete document as hub, and the others are
   compared with the hub only: the partial overlaps of each fragment are summed per pair.
3. Members of a hub's group that are not yet connected are compared with each other in blocks.
   Pairs that are connected already are skipped, which is nearly all pairs of a large group of
   copies.

Every link that joins two components is therefore found, and no group's pairs are listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabulon.llm import repeats
from tabulon.llm.components import components
from tabulon.llm.storage import staged
from tabulon.llm.text import mix, slices, word_hashes
from tabulon.operators.relational import join_dimension

#: Fragments into which the n-grams of compared documents are cut.
FRAGMENTS = 4
#: N-grams in a block of documents that are compared with another block.
BLOCK_GRAMS = 200_000


def shingles(column: pa.Array, width: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's distinct word n-grams as sorted hashes in one array, their number per row, and
    a hash of the row's whole set. A row with fewer words than ``width`` is one n-gram."""
    words, n_words = word_hashes(column)
    row = np.repeat(np.arange(len(n_words)), n_words)
    grams, owner = [], []
    for size in range(1, width + 1):
        n = len(words) - size + 1
        if n <= 0:
            break
        full = row[:n] == row[size - 1:]
        full &= (n_words[row[:n]] == size) if size < width else True
        at = np.flatnonzero(full)
        h = np.full(len(at), size, np.uint64)
        for i in range(size):
            h = mix(h * np.uint64(0xD6E8FEB86659FD93) + words[at + i])
        grams.append(h)
        owner.append(row[at])
    h, owner = np.concatenate([*grams, np.empty(0, np.uint64)]), np.concatenate([*owner, np.empty(0, np.int64)])
    if len(grams) > 1:  # rows of one n-gram stand apart from the others
        by = np.argsort(owner, kind="stable")
        h, owner = h[by], owner[by]
    edges = np.searchsorted(owner, np.arange(len(n_words) + 1)).tolist()
    for a, b in zip(edges, edges[1:]):
        h[a:b].sort()
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (owner[1:] != owner[:-1])
    h, owner = h[new], owner[new]
    counts = np.bincount(owner, minlength=len(n_words))
    first = np.cumsum(counts) - counts
    within = np.arange(len(h)) - np.repeat(first, counts)
    whole = np.zeros(len(n_words), np.uint64)
    filled = counts > 0
    if len(h):
        whole[filled] = np.add.reduceat(mix(h + mix(within.astype(np.uint64))), first[filled])
    return h, counts, mix(whole + counts.astype(np.uint64)).view(np.int64)


def near_duplicates(docs: DataFrame, similarity: int = 80, width: int = 5) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Documents link when their sets of ``width``-word n-grams (A-Z in lower case) have a Jaccard
    similarity of at least ``similarity`` percent; ``component_id`` is the smallest id that links
    lead to. Null texts and texts without words have no n-grams and link with nothing. Equal sets
    always link, and repeated rows are repeated in the result. Rows without an id link like others but
    name no component: one of such rows only has none.
    """
    texts = docs.select("doc_id", F.coalesce("doc_id", F.xxhash64("text")).alias("key"), "text")
    sets = staged(texts.mapInArrow(lambda batches: _sets(batches, width),
                                   "doc_id bigint, key bigint, set_id bigint, n_shingles bigint"), "sets")
    grams, sizes = _candidates(texts, sets, similarity, width)
    stars = _stars(grams, sizes, similarity)
    links = _compared(stars, grams, sizes, similarity)
    roots = components(links)
    more = staged(_between_components(stars, roots, grams, sizes, similarity), "links")
    if not more.isEmpty():
        roots = components(roots.toDF("a", "b").union(more))
    return _labelled(sets, roots)


def _labelled(sets: DataFrame, roots: DataFrame) -> DataFrame:
    """Name each component after its smallest document."""
    classes = sets.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    classes = classes.join(roots.toDF("set_id", "root"), "set_id", "left") \
        .withColumn("root", F.coalesce("root", "set_id"))
    least = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = classes.join(least, "root").select("set_id", "component_id")
    return sets.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _sets(batches, width: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        _, counts, whole = shingles(batch.column("text"), width)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("key"), pa.array(whole, mask=counts == 0), pa.array(counts)],
                                         ["doc_id", "key", "set_id", "n_shingles"])


def _packed(batches, width: int, bits: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        h, counts, whole = shingles(batch.column("text"), width)
        once = np.zeros(len(counts), bool)  # equal sets in one task count as one
        once[np.unique(whole, return_index=True)[1]] = True
        holders = np.repeat(np.arange(len(counts)), counts)
        kept = once[holders]
        yield from repeats.pack(h[kept], holders[kept], whole, None, bits)


def _candidates(texts: DataFrame, sets: DataFrame, similarity: int, width: int) -> tuple[DataFrame, DataFrame]:
    """The n-grams, by fragment, of the sets that may have a partner, and the sets' sizes."""
    bits = repeats.fragment_bits(sets.count())
    packed = texts.mapInArrow(lambda batches: _packed(batches, width, bits), repeats.PACKED)
    shared = repeats.repeated(packed, by_owner=True).groupBy("owner", "block").agg(F.sum("n_repeated").alias("n")) \
        .groupBy("owner").agg(F.max("n").alias("n_shared")).withColumnRenamed("owner", "set_id")
    classes = sets.groupBy("set_id").agg(F.min("key").alias("key"), F.max("n_shingles").alias("n"))
    chosen = staged(shared.join(classes, "set_id").where(f"100 * n_shared >= {similarity} * n")
                    .select("key", F.col("set_id").alias("chosen_id")), "chosen")
    grams = staged(join_dimension(texts, chosen, "key").mapInArrow(
        lambda batches: _fragments(batches, width), "set_id bigint, n int, fragment int, grams array<bigint>")
                   .dropDuplicates(["set_id", "fragment"]), "grams")  # repeated rows bring their set again
    return grams, grams.select("set_id", "n").distinct()


def _fragments(batches, width: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        h, counts, whole = shingles(batch.column("text"), width)
        real = whole == batch.column("chosen_id").to_numpy()
        ends = np.cumsum(counts)
        rows = []
        for i in np.flatnonzero(real).tolist():
            own = h[ends[i] - counts[i]:ends[i]]
            cuts = np.searchsorted(own, np.arange(FRAGMENTS, dtype=np.uint64) * np.uint64(2**64 // FRAGMENTS))
            for k, (a, b) in enumerate(zip(cuts, np.append(cuts[1:], len(own)))):
                if a < b:
                    rows.append({"set_id": whole[i], "n": counts[i], "fragment": k, "grams": own[a:b].view(np.int64)})
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
            [("set_id", pa.int64()), ("n", pa.int32()), ("fragment", pa.int32()), ("grams", pa.list_(pa.int64()))]))


def _stars(grams: DataFrame, sizes: DataFrame, similarity: int) -> DataFrame:
    """(hub, set_id): two similar sets are both in the star of some hub, or one is its hub.

    A set keeps its rarest n-grams. It may lack ``n - similarity * n / 100`` of them in a partner;
    n-grams that no other set has are among those, and one n-gram more is surely common.
    """
    items = grams.select("set_id", "n", F.explode("grams").alias("gram"))
    known = items.groupBy("gram").agg(F.count("*").alias("df")).where("df > 1")
    own = Window.partitionBy("set_id")
    kept = items.join(known, "gram") \
        .withColumn("shared", F.count("*").over(own)) \
        .withColumn("place", F.row_number().over(own.orderBy("df", "gram"))) \
        .where(f"100 * shared >= {similarity} * n") \
        .where(f"place <= floor((100 - {similarity}) * n / 100) + 1 - (n - shared)") \
        .select("gram", "set_id", ((F.col("n") - F.col("shared")) / F.col("n")).alias("alone"))
    kept = staged(kept, "rarest")
    hubs = kept.groupBy("gram").agg(F.min(F.struct("alone", "set_id")).alias("hub"), F.count("*").alias("df")) \
        .where("df > 1").select("gram", F.col("hub.set_id").alias("hub"))
    return staged(kept.join(hubs, "gram").where("hub <> set_id").select("hub", "set_id").distinct(), "stars")


def _compared(stars: DataFrame, grams: DataFrame, sizes: DataFrame, similarity: int) -> DataFrame:
    """Links between hubs and members, from partial overlaps summed over the fragments."""
    pairs = stars.join(sizes.toDF("hub", "hub_n"), "hub").join(sizes, "set_id") \
        .where(f"100 * least(n, hub_n) >= {similarity} * greatest(n, hub_n)")
    left = grams.select(F.col("set_id"), "fragment", F.col("grams").alias("own"))
    right = grams.select(F.col("set_id").alias("hub"), "fragment", "grams")
    parts = pairs.join(left, "set_id").join(right, ["hub", "fragment"]).select(
        "hub", "set_id", "hub_n", "n", F.size(F.array_intersect("own", "grams")).alias("part"))
    return parts.groupBy("hub", "set_id", "hub_n", "n").agg(F.sum("part").alias("common")) \
        .where(f"100 * common >= {similarity} * (n + hub_n - common)") \
        .select(F.col("hub").alias("a"), F.col("set_id").alias("b"))


def _between_components(stars: DataFrame, roots: DataFrame, grams: DataFrame, sizes: DataFrame,
                        similarity: int) -> DataFrame:
    """Links between members of a star that the hub has not connected.

    Members are dealt into blocks, those of the star's largest component apart from the rest.
    Blocks of that component need no comparison with each other.
    """
    members = stars.join(roots.toDF("set_id", "root"), "set_id", "left") \
        .join(sizes, "set_id").select("hub", "set_id", "n", F.coalesce("root", "set_id").alias("root"))
    parts = members.groupBy("hub", "root").agg(F.count("*").alias("members"), F.sum("n").alias("total"))
    stars_left = parts.groupBy("hub").agg(F.max(F.struct("members", "root")).alias("top"), F.sum("total").alias("all_grams"),
                                          F.count("*").alias("parts"), F.max_by("total", F.struct("members", "root")).alias("top_grams")) \
        .where("parts > 1").select("hub", F.col("top.root").alias("top"), "top_grams",
                                   (F.col("all_grams") - F.col("top_grams")).alias("other_grams"))
    placed = members.join(stars_left, "hub").withColumn("main", F.col("root") == F.col("top")).withColumn(
        "block", F.pmod(F.xxhash64("set_id"), F.ceil(F.when(F.col("main"), F.col("top_grams"))
                                                     .otherwise(F.col("other_grams")) / BLOCK_GRAMS)))
    whole = grams.groupBy("set_id").agg(F.flatten(F.collect_list("grams")).alias("grams"))
    blocks = placed.join(whole, "set_id").groupBy("hub", "main", "block") \
        .agg(F.collect_list(F.struct("set_id", "root", "grams")).alias("rows"))
    blocks = staged(blocks.withColumn("place", F.struct("main", "block")), "blocks")
    pairs = blocks.select("hub", F.col("place").alias("p"), F.col("rows").alias("x")) \
        .join(blocks.select("hub", F.col("place").alias("q"), F.col("rows").alias("y")), "hub") \
        .where("p <= q and not (p.main and q.main)").select("x", "y")
    return pairs.mapInArrow(lambda batches: _links_of_blocks(batches, similarity), "a bigint, b bigint").distinct()


def _links_of_blocks(batches, similarity: int) -> Iterator[pa.RecordBatch]:
    """One link from each set to each other component of the opposite block, where there is one."""
    for batch in batches:
        for i in range(batch.num_rows):
            x, y = (_block(batch.column(name), i) for name in ("x", "y"))
            codes = np.unique(np.concatenate([x[2], y[2]]), return_inverse=True)[1]
            own, other = codes[:len(x[2])], codes[len(x[2]):]
            there = np.zeros(int(codes.max(initial=0)) + 1, np.int64)
            found = []
            for k, (a, b) in enumerate(zip(x[3], x[3][1:])):
                there[own[a:b]] = 1
                common = np.add.reduceat(there[other], y[3][:-1])
                there[own[a:b]] = 0
                near = (100 * common >= similarity * (b - a + np.diff(y[3]) - common)) & (y[1] != x[1][k])
                if near.any():
                    near = np.flatnonzero(near)[np.unique(y[1][near], return_index=True)[1]]
                    found += [(x[0][k], to) for to in y[0][near]]
            a, b = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _block(column: pa.Array, i: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, components, all n-grams, and where each set's n-grams start."""
    rows = column.slice(i, 1).flatten()
    ids, roots, lists = (rows.field(k) for k in range(3))
    sizes = np.array([len(x) for x in lists])
    return ids.to_numpy(), roots.to_numpy(), lists.flatten().to_numpy(), np.append(0, np.cumsum(sizes))
