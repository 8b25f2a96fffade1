"""Mix sources to target weights, in blocks of words.

Each source's documents form one long stream of words, cut into blocks of
``block_words``.  The output is a row of shards with ``shard_slots`` slots.
Every shard draws how many of its slots go to each source from a multinomial
over the target shares.  The slots of a source are numbered through all shards,
and a pseudorandom permutation maps those numbers to its blocks, starting over
when all blocks are used.  A source's slots beyond its target go to sources
that are still short, so each ends at its target, and none repeats a block more
than ``MOST_REPEATS`` times.

The same documents give the same mix.  Null texts have no words, and documents
without words take part in nothing; null is a source of its own.  Documents are
told apart by doc_id: rows that share one, or have none, each get the stretches
of all of them, as far as their text goes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintra.llm.tables import stored
from vintra.llm.text_arrays import mixed, texts_of

BLOCK_WORDS = 64
SHARD_SLOTS = 4096
MOST_REPEATS = 3
SEED = 57
#: Documents whose places in a stream one task works out.
BUCKET_ROWS = 20_000
#: Slots that one task gives blocks to.
TASK_SLOTS = 1_000_000

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Number of words in a whole text (bigint), 0 for null."""

    def count(column: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0, np.int64), *(
            np.diff(texts.word_offsets) for texts in texts_of(column))]), pa.int64())

    count.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(count, "bigint").asNondeterministic()(text)


def target_words(sizes: np.ndarray, weights: np.ndarray, most: int = MOST_REPEATS) -> np.ndarray:
    """Share all words by weight; what a source has over ``most`` times its size is shared again."""
    targets = np.zeros(len(sizes))
    full = sizes <= 0
    left = float(sizes.sum())
    while left > 0 and not full.all():
        share = np.where(full, 0.0, weights * left / weights[~full].sum())
        over = share > most * sizes
        if not over.any():
            return np.where(full, targets, share)
        targets[over] = most * sizes[over]
        full |= over
        left = float(sizes.sum() - targets.sum())
    return targets


@dataclass
class Sources:
    """One row per source, in code-point order, null last."""

    names: list[str | None]
    sizes: np.ndarray
    targets: np.ndarray
    blocks: np.ndarray
    slots: np.ndarray  # slots that the mix gives to each source

    @classmethod
    def of(cls, totals: pd.DataFrame, block_words: int) -> Sources:
        rows = sorted(zip(totals["source"], totals["size"]), key=lambda r: (r[0] is None, r[0] or ""))
        sizes = np.array([size for _, size in rows], dtype=np.int64)
        targets = target_words(sizes, np.arange(len(rows)) % 3 + 1.0)
        blocks = -(-sizes // block_words)
        # In whole blocks of the average size, since a source's last block may be short.
        slots = np.rint(targets / np.maximum(sizes, 1) * blocks).astype(np.int64)
        return cls([name for name, _ in rows], sizes, targets, blocks, np.minimum(slots, MOST_REPEATS * blocks))


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Pseudorandom one-to-one map of each ``index`` below its ``size``, another for each key."""
    half = np.maximum((np.ceil(np.log2(np.maximum(size, 2))).astype(np.uint64) + np.uint64(1)) // np.uint64(2), 1)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        value, low, bits, own = out[todo], mask[todo], half[todo], key[todo].astype(np.uint64)
        left, right = value >> bits, value & low
        for step in range(4):
            left, right = right, left ^ (mixed(right + mixed(own * np.uint64(4) + np.uint64(step))) & low)
        out[todo] = (left << bits) | right
        # The map covers a power of four; numbers beyond the size go round again.
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


def drawn_counts(spark, sources: Sources, shard_slots: int, seed: int) -> DataFrame:
    """Rows (shard, source_no, n): the multinomial draw of every shard."""
    total = int(sources.slots.sum())
    chances = sources.slots / max(total, 1)

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                n = min(shard_slots, total - shard * shard_slots)
                counts = np.random.default_rng([seed, shard]).multinomial(n, chances)
                yield pd.DataFrame({"shard": shard, "source_no": np.arange(len(counts)), "n": counts})

    return spark.range(-(-total // shard_slots)).mapInPandas(draw, "shard bigint, source_no int, n bigint")


def slot_blocks(spark, sources: Sources, shard_slots: int = SHARD_SLOTS, seed: int = SEED) -> DataFrame:
    """Rows (shard, source_no, block), one for every slot of the mix."""
    drawn = stored(drawn_counts(spark, sources, shard_slots, seed), "mix-draws")
    sums = {r["source_no"]: r["n"] for r in drawn.groupBy("source_no").agg(F.sum("n").alias("n")).collect()}
    got = np.array([sums.get(i, 0) for i in range(len(sources.slots))], dtype=np.int64)
    surplus, short = np.maximum(got - sources.slots, 0), np.maximum(sources.slots - got, 0)
    first_surplus, short_ends = np.cumsum(surplus) - surplus, np.cumsum(short)
    slots, blocks = sources.slots, sources.blocks

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            n = batch["n"].to_numpy()
            source = np.repeat(batch["source_no"].to_numpy(), n).astype(np.int64)
            within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            number = np.repeat(batch["first"].to_numpy(), n) + within
            over = np.flatnonzero(number >= slots[source])
            place = first_surplus[source[over]] + number[over] - slots[source[over]]
            to = np.searchsorted(short_ends, place, side="right")
            source[over], number[over] = to, got[to] + place - (short_ends[to] - short[to])
            turn, index = np.divmod(number, blocks[source])
            key = (source * (MOST_REPEATS + 1) + turn) * 1_000_003 + seed
            yield pd.DataFrame({"shard": np.repeat(batch["shard"].to_numpy(), n), "source_no": source,
                                "block": permuted(index, blocks[source], key)})

    earlier = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # A source's draws are numbered in one task, but its slots, many for each draw, are spread by shard.
    tasks = int(slots.sum()) // TASK_SLOTS + 1
    return (drawn.withColumn("first", F.coalesce(F.sum("n").over(earlier), F.lit(0))).where("n > 0")
            .repartition(tasks, "shard").mapInPandas(assign, "shard bigint, source_no int, block bigint"))


def streams(sizes: DataFrame, n_rows: int) -> DataFrame:
    """``sizes`` (row, doc_id, source_no, size) with ``begin``, each document's first word in its source's stream."""
    buckets = n_rows // BUCKET_ROWS + 1
    sizes = sizes.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)))
    earlier = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sizes.groupBy("source_no", "bucket").agg(F.sum("size").alias("words"))
              .select("source_no", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start")))
    inside = (Window.partitionBy("source_no", "bucket").orderBy("doc_id", "size", "row")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (sizes.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(starts, ["source_no", "bucket"])
            .select("row", "doc_id", "source_no", "size", (F.col("start") + F.col("before")).alias("begin")))


def plan_mix(documents: DataFrame, block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS,
             seed: int = SEED) -> tuple[DataFrame, DataFrame, Sources]:
    """How often the mix takes each part of each document.

    Returns the documents' parts (row, doc_id, source_no, size, begin,
    part_start, part_words, times), where a part is what one block holds of a
    document (null for those without words) and ``row`` tells input rows apart,
    the table of slots, and the sources, of which the driver holds one row each.
    """
    spark = documents.sparkSession
    sizes = stored(documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source",
                                    word_count("text").alias("size")), "word-counts")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).toPandas()
    totals["source"] = totals["source"].astype(object).where(totals["source"].notna(), None)
    sources = Sources.of(totals, block_words)
    numbers = spark.createDataFrame([(name, i) for i, name in enumerate(sources.names)],
                                    "source_name string, source_no int")
    numbered = (sizes.join(F.broadcast(numbers), F.col("source").eqNullSafe(F.col("source_name")))
                .select("row", "doc_id", "source_no", "size"))
    slots = slot_blocks(spark, sources, shard_slots, seed)
    times = slots.groupBy("source_no", "block").agg(F.count("*").alias("times"))
    last_word = F.col("begin") + F.col("size") - 1
    blocks = F.when(F.col("size") > 0, F.sequence(F.floor(F.col("begin") / block_words),
                                                  F.floor(last_word / block_words)))
    start = F.greatest(F.col("block") * block_words, "begin")
    parts = (streams(numbered, int(totals["n"].sum())).withColumn("block", F.explode_outer(blocks))
             # Spark takes the slots for as few as the draws that they come from, and would broadcast them.
             .join(times.hint("merge"), ["source_no", "block"], "left")
             .select("row", "doc_id", "source_no", "size", "begin", (start - F.col("begin")).alias("part_start"),
                     (F.least((F.col("block") + 1) * block_words - 1, last_word) - start + 1).alias("part_words"),
                     F.coalesce("times", F.lit(0)).alias("times")))
    return parts, slots, sources


def taken_words(parts: DataFrame, sources: Sources) -> DataFrame:
    """Per document: doc_id, size, source_size, target (of its source) and taken, repeats counted."""
    facts = parts.sparkSession.createDataFrame(
        [(i, int(size), float(target)) for i, (size, target) in enumerate(zip(sources.sizes, sources.targets))],
        "source_no int, source_size bigint, target double")
    return (parts.groupBy("row", "doc_id", "source_no", "size")
            .agg(F.coalesce(F.sum(F.col("part_words") * F.col("times")), F.lit(0)).alias("taken"))
            .join(F.broadcast(facts), "source_no")
            .select("doc_id", "size", "source_size", "target", "taken"))


def cut_text(text: str | Column, parts: str | Column) -> Column:
    """The stretches of ``text`` that the mix takes, as an array of strings.

    ``parts`` is an array of (part_start, part_words, times) structs.  Parts
    that follow each other stay one stretch, with the white space between; a
    part taken three times is in three of them.
    """

    def cut(column: pa.Array, taken: pa.Array) -> pa.Array:
        out = []
        for texts in texts_of(column):
            own = taken.slice(texts.first_row, len(texts)).to_pylist()
            begins = texts.words[0]
            for i, parts_of in enumerate(own):
                low, high = texts.offsets[i:i + 2]
                # A text's first word takes the white space before it along.
                at = np.append(begins[texts.word_offsets[i]:texts.word_offsets[i + 1]], high)
                at[0] = low
                stretches = []
                for turn in range(MOST_REPEATS):
                    end = None
                    for start, words, times in sorted((p["part_start"], p["part_words"], p["times"])
                                                      for p in parts_of or [] if p["times"] > turn):
                        if start == end:
                            stretches[-1][1] = end = start + words
                        else:
                            end = start + words
                            stretches.append([start, end])
                last = len(at) - 1
                out.append([texts.data[at[a]:at[min(b, last)]].tobytes().decode() for a, b in stretches if a < last])
        return pa.array(out, pa.list_(pa.string()))

    cut.__annotations__ = {"column": pa.Array, "taken": pa.Array, "return": pa.Array}
    return F.arrow_udf(cut, "array<string>")(text, parts)


def mix_documents(documents: DataFrame, block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS,
                  seed: int = SEED) -> DataFrame:
    """The mixed corpus: one row for each stretch of text taken, with its document's other columns."""
    parts, _, _ = plan_mix(documents, block_words, shard_slots, seed)
    taken = (parts.where("times > 0").groupBy(F.col("doc_id").alias("_taken_from"))
             .agg(F.collect_list(F.struct("part_start", "part_words", "times")).alias("_parts")))
    cut = (documents.join(taken, F.col("doc_id").eqNullSafe(F.col("_taken_from")))
           .withColumn("_stretch", F.explode(cut_text("text", "_parts"))))
    return cut.withColumn("text", F.col("_stretch")).select(*documents.columns)
