"""From raw documents to packed training sequences.

``STAGES`` run in order.  Each takes the documents that the one before it
wrote, so a failed run can go on from the last finished table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintra.llm import line_dedup, ngram_join, packing, quality_rules, source_mix
from vintra.llm.tables import read_named, stored

#: Words that the mix moves together: most documents then stay whole.
MIX_BLOCK_WORDS = 1024
#: Texts are copies if this percentage of their joint runs of so many words is in both.
COPY_WORDS, COPY_PERCENT = 5, 80


def like_documents(changed: DataFrame, columns: list[str]) -> DataFrame:
    """The ``columns`` of ``changed``, with n_chars counted again."""
    if "n_chars" in columns:
        changed = changed.withColumn("n_chars", F.length("text").cast("bigint"))
    return changed.select(*columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules learned from the labelled ones among them."""
    rules = quality_rules.learn_rules(docs, read_named(spark, sf_dir, "labels"))
    return quality_rules.apply_rules(docs, rules).where("quality_check.kept").select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that another one keeps."""
    return like_documents(line_dedup.dedup_lines(docs), docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the largest doc_id, and one row of it.

    Lines that documents share were left in the one with the largest doc_id, so it is the one to keep.
    """
    groups = stored(ngram_join.near_duplicates(docs, COPY_WORDS, COPY_PERCENT).where("doc_id IS NOT NULL"), "copy-groups")
    largest = groups.where("doc_id <> component_id").groupBy("component_id").agg(F.max("doc_id").alias("_kept"))
    copies = groups.join(largest, "component_id").where("doc_id <> _kept").select(F.col("doc_id").alias("_copy"))
    kept = docs.join(copies, F.col("doc_id") == F.col("_copy"), "left_anti")
    # Only the texts of repeated ids need to be compared.
    repeated = stored(docs.groupBy(F.col("doc_id").alias("_repeated")).count().where("count > 1")
                      .select("_repeated"), "repeated-ids")
    again = F.col("doc_id").eqNullSafe(F.col("_repeated"))
    return (kept.join(repeated, again, "left_anti")
            .union(kept.join(repeated, again, "left_semi").dropDuplicates(["doc_id", "text"])))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents, or stretches of them, drawn so that each source reaches its weight."""
    return like_documents(source_mix.mix_documents(docs, block_words=MIX_BLOCK_WORDS), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their ids, and each one's place in a training sequence."""
    return packing.pack(packing.token_pieces(docs, packing.ranks_path(), keep_ids=True))


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_shared_lines),
    ("n-gram Jaccard join", keep_one_of_each),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_named(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
