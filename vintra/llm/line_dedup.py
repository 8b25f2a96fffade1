"""Drop lines that many documents share, keeping each in one document.

A line's key is the line without ASCII white space at its ends and with A-Z
lower-cased.  Keys of at least ``min_chars`` code points found in at least
``min_documents`` documents lose all their lines, except those in the largest
doc_id holding the key.

Null and empty texts are one empty line.  Rows without a doc_id keep their
text.  Rows are expected to have distinct doc_ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintra.llm.tables import stored

MIN_CHARS = 20
MIN_DOCUMENTS = 3

WHITE_SPACE = " \t\n\x0b\x0c\r"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lines_of(text: str | Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_keys(documents: DataFrame, min_chars: int) -> DataFrame:
    """One row per line long enough to count: doc_id, pos, and its key as two 64-bit hashes."""
    line = F.btrim(F.col("line"), F.lit(WHITE_SPACE))
    return (documents.where("doc_id IS NOT NULL")
            .select("doc_id", F.posexplode(lines_of(F.translate("text", CAPITALS, SMALL))).alias("pos", "line"))
            .where(F.length(line) >= min_chars)
            .select("doc_id", "pos", F.xxhash64(line).alias("key"), F.xxhash64(F.lit(1), line).alias("key2")))


def dropped_lines(documents: DataFrame, min_chars: int = MIN_CHARS,
                  min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The positions of the lines to drop, as an array ``dropped`` per doc_id that has any."""
    keys = stored(line_keys(documents, min_chars), "line-keys")
    # A document counts once for a key however often it repeats the line.  Both
    # aggregations combine before their shuffle, so a line found everywhere
    # arrives as a few partial rows.
    shared = (keys.groupBy("key", "key2", "doc_id").agg(F.lit(1).alias("one"))
              .groupBy("key", "key2").agg(F.count("*").alias("n_documents"), F.max("doc_id").alias("keeper"))
              .where(F.col("n_documents") >= min_documents).drop("n_documents"))
    return (keys.join(shared, ["key", "key2"]).where("doc_id < keeper")
            .groupBy("doc_id").agg(F.collect_list("pos").alias("dropped")))


def dedup_lines(documents: DataFrame, min_chars: int = MIN_CHARS,
                min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``documents`` with shared lines gone from ``text``, and a struct ``line_check``.

    ``line_check`` holds n_lines (before) and n_dropped; a column of that name
    in the input is replaced.  A null text stays null.
    """
    found = dropped_lines(documents, min_chars, min_documents).withColumnsRenamed(
        {"doc_id": "_dropped_from", "dropped": "_dropped"})
    # The lines are a column of their own: inside transform() their text would be split for every line.
    lines = F.col("_lines")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_dropped"))
    return (documents.drop("line_check")
            .join(found, F.col("doc_id") == F.col("_dropped_from"), "left")
            .withColumn("_lines", lines_of("text"))
            .withColumn("line_check", F.struct(
                F.size(lines).cast("bigint").alias("n_lines"),
                F.coalesce(F.size("_dropped"), F.lit(0)).cast("bigint").alias("n_dropped")))
            .withColumn("text", F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(
                F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")))
            .drop("_dropped_from", "_dropped", "_lines"))
