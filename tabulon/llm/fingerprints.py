"""SimHash fingerprints: texts with much in common get fingerprints that differ in few bits.

Every distinct word votes with its hash on each bit, longer words with more weight, and the sign
of the sum is the fingerprint's bit. The votes are ordinary sums: two bits are counted in the two
halves of one 64-bit number, so 32 sums count 64 bits. Everything runs as built-in functions.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabulon.llm.storage import staged

_SPACES = r"[\x20\x09-\x0D]+"
BITS = 64


def fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and the text's ``fingerprint``, a bigint; ``keys`` must identify a text.

    A null text and one without words get the fingerprint 0.
    """
    terms = texts.select(*keys, F.explode_outer(F.array_distinct(F.split(F.lower("text"), _SPACES))).alias("term"))
    weight = F.when(F.coalesce(F.col("term"), F.lit("")) == "", 0).when(F.length("term") < 4, 1).otherwise(3).cast("bigint")
    votes = terms.select(*keys, F.xxhash64("term").alias("h"), weight.alias("w"))
    pair = F.lit((1 << 32) | 1)
    sums = votes.groupBy(*keys).agg(F.sum("w").alias("w"), *[
        F.sum(F.shiftrightunsigned("h", i).bitwiseAND(pair) * F.col("w")).alias(f"v{i}") for i in range(32)])
    low = [F.when(F.col(f"v{i}").bitwiseAND(F.lit(2**32 - 1)) * 2 > F.col("w"), F.lit(1 << i)).otherwise(F.lit(0)) for i in range(32)]
    high = [F.when(F.shiftrightunsigned(f"v{i}", 32) * 2 > F.col("w"), F.shiftleft(F.lit(1).cast("bigint"), 32 + i)).otherwise(F.lit(0))
            for i in range(32)]
    return sums.select(*keys, reduce(Column.bitwiseOR, [x.cast("bigint") for x in low + high]).alias("fingerprint"))


def likeness(a: str, b: str) -> Column:
    """Share of equal bits, stretched so that unrelated fingerprints come near 0."""
    equal = 1 - F.bit_count(F.col(a).bitwiseXOR(F.col(b))) / (BITS / 2)
    return F.when(equal > 0, equal).when(equal <= 0, 0.0)


def within_radius(prints: DataFrame, radius: int = 3, spare_blocks: int = 1) -> DataFrame:
    """All pairs (a, b, distance), a < b, of distinct fingerprints that differ in at most
    ``radius`` bits.

    The bits are cut into ``radius + spare_blocks`` blocks. Two fingerprints so close agree on
    ``spare_blocks`` of them at least, so one table per choice of that many blocks, keyed by their
    bits, brings every such pair together. More spare blocks give longer keys, hence fewer chance
    meetings in large collections, for more tables. Copies share a fingerprint and count once.
    """
    n = radius + spare_blocks
    edges = [BITS * i // n for i in range(n + 1)]
    masks = [sum(((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in chosen)
             for chosen in combinations(range(n), spare_blocks)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    distinct = staged(prints.select("fingerprint").where("fingerprint is not null").distinct(), "fingerprints")
    tables = distinct.select(F.col("fingerprint"), F.posexplode(F.array(*[
        F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])).alias("permuted", "block"))
    a, b = tables.withColumnRenamed("fingerprint", "a"), tables.withColumnRenamed("fingerprint", "b")
    return a.join(b, ["permuted", "block"]).where("a < b") \
        .select("a", "b", F.bit_count(F.col("a").bitwiseXOR(F.col("b"))).alias("distance")) \
        .where(F.col("distance") <= radius).distinct()


def successors(docs: DataFrame) -> DataFrame:
    """(doc_id, next_id): the next greater id of the table; the smallest follows the greatest.

    Ids are sorted by range, each range finds its own successors, and the first id of every range
    closes the gap to the range before.
    """
    ids = docs.select("doc_id").where("doc_id is not null").distinct()
    ranges = staged(ids.repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()), "id-ranges")
    firsts = ranges.groupBy("part").agg(F.min("doc_id").alias("first_id"))
    every = Window.orderBy("part")  # one row per range
    firsts = firsts.select("part", F.coalesce(
        F.lead("first_id").over(every),
        F.first("first_id").over(every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("after"))
    return ranges.withColumn("next_id", F.lead("doc_id").over(Window.partitionBy("part").orderBy("doc_id"))) \
        .join(F.broadcast(firsts), "part").select("doc_id", F.coalesce("next_id", "after").alias("next_id"))


def edited_texts(docs: DataFrame, share: int = 4) -> DataFrame:
    """Every document with an edited text: its last 1/``share`` is replaced by as many first
    characters of the next document. (doc_id, text, edited, next_id)

    Null texts count as empty. A row without an id has no next document: its tail goes and
    nothing comes instead. Where rows share an id, the smallest text of the id is the next one.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    known = texts.where("doc_id is not null")  # both joins below take it as it is, so one shuffle serves them
    tail = F.floor(F.char_length("text") / share)
    wanted = texts.groupBy("doc_id").agg(F.max(tail).alias("tail")).join(successors(docs), "doc_id")
    heads = known.join(wanted.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("before"), "tail"), "doc_id") \
        .select(F.col("before").alias("doc_id"), F.col("doc_id").alias("next_id"), F.expr("left(text, tail)").alias("head"))
    heads = heads.groupBy("doc_id").agg(F.min("head").alias("head"), F.first("next_id").alias("next_id"))
    joined = known.join(heads, "doc_id", "left").unionByName(texts.where("doc_id is null"), allowMissingColumns=True)
    return joined.select("doc_id", "text", "next_id", F.concat(
        F.expr(f"left(text, char_length(text) - floor(char_length(text) / {share}))"),
        F.expr(f"left(coalesce(head, ''), floor(char_length(text) / {share}))")).alias("edited"))


def edit_robustness(docs: DataFrame) -> DataFrame:
    """How fingerprints take an edit: ``doc_id``, ``n_chars``, ``edited_sha256``, the fingerprints
    of the text and of its edited text as 16 hexadecimal digits, and the likeness of the first to
    the second (``near_edited``) and to the next document's (``near_next``).

    A repeated row is one document. A row without an id has no next document and no ``near_next``.
    """
    edited = edited_texts(docs)
    keys = [F.col("doc_id"), F.col("next_id"), F.xxhash64("text").alias("row"),
            F.char_length("text").cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256")]
    both = edited.select(*keys, F.posexplode(F.array("text", "edited")).alias("version", "text"))
    names = ["doc_id", "next_id", "row", "n_chars", "edited_sha256"]
    prints = staged(fingerprints(both, [*names, "version"]).groupBy(*names).agg(
        F.max(F.when(F.col("version") == 0, F.col("fingerprint"))).alias("own"),
        F.max(F.when(F.col("version") == 1, F.col("fingerprint"))).alias("edited")), "prints")
    following = prints.groupBy(F.col("doc_id").alias("next_id")).agg(F.min_by("own", "row").alias("next"))
    return prints.join(following, "next_id", "left").select(
        "doc_id", "n_chars", "edited_sha256", _digits("own").alias("fingerprint"), _digits("edited").alias("edited_fingerprint"),
        likeness("own", "edited").alias("near_edited"), likeness("own", "next").alias("near_next"))


def _digits(name: str) -> Column:
    return F.lpad(F.lower(F.hex(name)), 16, "0")
