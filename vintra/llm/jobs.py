"""The text operators applied to the tables of a folder, one function of (spark, folder) each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintra.llm import (byte_bpe, interval_search, line_crf, line_dedup, ngram_join, packing, page_text, quality_rules,
                        ranked_search, repeated_text, source_mix, token_counts)
from vintra.llm.tables import read_named

#: What every check of document quality gives first; further counts follow.
QUALITY_COLUMNS = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
TOKEN_LIMIT = 4096
#: One document in this many is kept out of fitting, to measure the scores on.
HELD_OUT = 5
GOOD_SCORE = 0.3
QUERY_STEP = 50


def check_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of every document, and whether the learned quality rules keep it."""
    documents = read_named(spark, folder, "documents").select("doc_id", "text")
    rules = quality_rules.learn_rules(documents, read_named(spark, folder, "labels"))
    checked = quality_rules.apply_rules(documents, rules).select("doc_id", "quality_check.*")
    return checked.select(*QUALITY_COLUMNS, *(c for c in checked.columns if c not in QUALITY_COLUMNS))


def find_similar(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches in the corpus for every document whose id is divisible by ``QUERY_STEP``."""
    documents = read_named(spark, folder, "documents").select("doc_id", "text")
    return ranked_search.search(documents, documents.where(F.col("doc_id") % QUERY_STEP == 0))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, from a model that has not seen the held-out ones."""
    documents = read_named(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT == 0
    model = line_crf.fit_line_model(documents, read_named(spark, folder, "labels").where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), line_crf.quality_score("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int")))


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and subword tokens of every document, and whether they exceed the context length."""
    text = F.coalesce("text", F.lit(""))
    return (read_named(spark, folder, "documents")
            .select("doc_id", F.octet_length(text).cast("bigint").alias("n_bytes"),
                    token_counts.token_count("text", token_counts.model_path()).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return (read_named(spark, folder, "pages").select("page_id", "url", page_text.extract_text("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("bigint")))


def drop_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines before, lines dropped and a digest of the rest for every document."""
    documents = read_named(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.dedup_lines(documents).select(
        "doc_id", "line_check.*", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def link_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to, by shared three-word shingles."""
    return ngram_join.near_duplicates(read_named(spark, folder, "documents"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    parts, _, sources = source_mix.plan_mix(read_named(spark, folder, "documents"))
    return source_mix.taken_words(parts, sources)


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and passages removed from every document because they stand earlier in the corpus."""
    documents = read_named(spark, folder, "documents").select("doc_id", "text")
    removed = F.col("repeats.removed")
    return repeated_text.remove_repeats(documents).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        F.aggregate(removed, F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.size(removed).cast("bigint").alias("n_spans"), F.sha2("repeats.kept", 256).alias("kept_sha256"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in fixed-length training sequences."""
    pieces = packing.token_pieces(read_named(spark, folder, "documents"), packing.ranks_path())
    return packing.pack(pieces.drop("ids"))


def encode_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids, and of the bytes that they are decoded to."""
    documents = read_named(spark, folder, "documents")
    digests = byte_bpe.round_trip_digests("text", byte_bpe.multilingual_ranks())
    return documents.select("doc_id", digests.alias("digests")).select("doc_id", "digests.*")


def match_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    items = read_named(spark, folder, "benchmark").select(F.col("item_id").alias("query_id"), "text")
    found = interval_search.search(read_named(spark, folder, "documents"), items)
    return found.withColumnRenamed("query_id", "item_id")
