"""From raw documents to packed training sequences, one written table after another.

Each stage takes (spark, docs, root) and returns a table: documents with the columns they came
with, and from the last stage the packed pieces. ``root`` is the folder of the tables, of which the
first stage reads ``labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm import mixing, ngram_join, packing, suffix_dedup, toxicity
from tabulon.llm.storage import staged
from tabulon.operators.relational import join_dimension


def keyed(docs: DataFrame) -> DataFrame:
    """The rows as ``row`` with a hash of all their columns as ``doc_id``, and their text and source.
    Documents are told apart by this hash, so that they may lack an id or share one."""
    return docs.select(F.xxhash64(*docs.columns).alias("doc_id"), "text", "source", F.struct("*").alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones does not find toxic.

    Texts alone decide: equal texts stay or go together, null and empty ones stay.
    """
    return toxicity.without_toxic(docs, toxicity.train(docs, spark.read.parquet(f"{root}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates, and one of equal rows.

    Texts without words are no duplicates of each other, unless the rows are equal.
    """
    docs = keyed(docs)
    groups = staged(ngram_join.near_duplicates(docs).groupBy("doc_id").agg(F.max("component_id").alias("first"), F.count("*").alias("copies"))
                    .where("doc_id <> first or copies > 1"), "groups")
    repeated = groups.where("doc_id = first").select("doc_id")
    return docs.join(groups, "doc_id", "left_anti").select("row.*") \
        .union(join_dimension(docs, repeated, "doc_id").dropDuplicates(["doc_id"]).select("row.*"))


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages that occur elsewhere; those that are nothing else go.

    A character that loses some of its bytes goes as a whole, and so do replacement characters of
    documents that are cut. Null and empty texts stay; ``n_chars`` follows the text.
    """
    docs = keyed(docs)
    left = F.translate(F.make_valid_utf8(F.col("kept").cast("string")), "\uFFFD", "")
    cut = suffix_dedup.without_repeats(docs).where("n_removed > 0").select("doc_id", left.alias("left")).dropDuplicates(["doc_id"])
    text = F.coalesce("left", "row.text")
    row = F.col("row").withField("text", text)
    if "n_chars" in docs.schema["row"].dataType.names:
        row = F.when(F.col("left").isNull(), F.col("row")).otherwise(row.withField("n_chars", F.char_length(text).cast("bigint")))
    return docs.join(cut, "doc_id", "left").where("left is null or left <> ''").select(row.alias("row")).select("row.*")


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document as often as the weighted mix of sources takes it.

    Documents without a source are a source of their own; those without words are not taken, and equal
    rows as often as the one of them that is taken most.
    """
    docs = keyed(docs)
    taken = mixing.mix_sources(docs).where("taken > 0").groupBy("doc_id").agg(F.max(F.expr("cast(taken div size as int)")).alias("times"))
    return docs.join(taken, "doc_id").select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents as pieces of token sequences, with their ids; a null or empty text is its end id."""
    return packing.pack(packing.token_pieces(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``, each to the written result of the one before."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
