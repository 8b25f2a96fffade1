"""Group the words of a corpus with the common spelling that each is a slip of.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  Every prefix of a word is a node of the trie of all words, every
suffix one of the trie of all reversed words, and a node's number is a 64-bit
hash of the path to it, so every task numbers alike.  A pair of a prefix node
and a suffix node names a string exactly.  A word gives the pairs around each
skipped letter and the pairs at each cut between letters, where another word has
a letter more.  Words that meet at a pair are near; at most one word for each
letter of the alphabet, and one with nothing in that place, can meet there.

Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with only A-Z
lower-cased.  Null and empty texts have none.  A text counts as often as it is
there; other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintra.llm.tables import stored
from vintra.llm.text_arrays import Texts, running_sum, texts_of

#: Words with fewer letters or occurrences have no part in the search.
MIN_LETTERS, MIN_COUNT = 7, 2
#: A near word is a word's form if it is so many times as frequent.
TIMES_MORE = 10

BYTES = np.arange(256)
LETTER = np.isin(BYTES, list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"))
LOWER = np.where((BYTES >= ord("A")) & (BYTES <= ord("Z")), BYTES + 32, BYTES).astype(np.uint8)
#: First byte in UTF-8 of the letters from U+00C0 to U+00FF, and of no other characters.
ACCENTED = 0xC3

#: What a row of ``meetings`` says of its word: a letter is skipped there, a letter that equals the one before
#: is skipped (so the same string is met one place earlier), or nothing is.
SKIPPED, SKIPPED_AGAIN, WHOLE = 0, 1, 2


class LetterRuns(Texts):
    """Texts whose words are runs of letters."""

    @property
    def is_word(self) -> np.ndarray:
        accented = self.data == ACCENTED
        inside = LETTER[self.data] | accented
        inside[1:] |= accented[:-1]
        return inside


def is_first_byte(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) != 0x80


def word_counts(documents: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """Words of ``min_letters`` letters or more in ``documents`` (text), and their occurrences: word, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch.column(0)):
                runs = LetterRuns(texts.first_row, texts.data, texts.offsets)
                starts, ends = runs.words
                letters = running_sum(is_first_byte(runs.data))
                enough = letters[ends] - letters[starts] >= min_letters
                starts, ends = starts[enough], ends[enough]
                _, first, counts = np.unique(runs.hashes(starts, ends, lower=True), return_index=True, return_counts=True)
                starts, sizes = starts[first], ends[first] - starts[first]
                offsets = running_sum(sizes)
                at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
                words = pa.Array.from_buffers(pa.string(), len(first), [
                    None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(LOWER[runs.data[at]])])
                yield pa.RecordBatch.from_arrays([words, pa.array(counts.astype(np.int64))], names=["word", "n"])

    return documents.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def meetings(words: DataFrame) -> DataFrame:
    """Node pairs of ``words`` (number, word): prefix_node, suffix_node, number, part."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch.column(0).to_numpy()
            for texts in texts_of(batch.column(1)):
                letters = np.flatnonzero(is_first_byte(texts.data))
                after = np.append(letters[1:], len(texts.data))
                word = np.searchsorted(texts.offsets, letters, side="right") - 1
                begin, end = texts.offsets[word], texts.offsets[word + 1]
                own = texts.hashes(letters, after)
                again = np.zeros(len(own), dtype=np.int8)
                again[1:] = (own[1:] == own[:-1]) & (word[1:] == word[:-1])
                every = np.arange(len(texts))
                cuts = np.concatenate([letters, texts.offsets[1:]])
                cut_word = np.concatenate([word, every])
                prefix = texts.hashes(np.concatenate([begin, texts.offsets[cut_word]]), np.concatenate([letters, cuts]))
                suffix = texts.hashes(np.concatenate([after, cuts]), np.concatenate([end, texts.offsets[cut_word + 1]]))
                part = np.concatenate([np.where(again, SKIPPED_AGAIN, SKIPPED), np.full(len(cuts), WHOLE)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(prefix.view(np.int64)), pa.array(suffix.view(np.int64)),
                     pa.array(numbers[texts.first_row + np.concatenate([word, cut_word])]),
                     pa.array(part.astype(np.int8))],
                    names=["prefix_node", "suffix_node", "number", "part"])

    return words.select("number", "word").mapInArrow(
        pairs, "prefix_node bigint, suffix_node bigint, number bigint, part tinyint")


def near_words(words: DataFrame) -> DataFrame:
    """For each of ``words`` (number, word) with near ones: number, n_near, and nearest, their smallest number."""
    pair = ("prefix_node", "suffix_node")
    # Most pairs have one word; leaving them out first spares an array for each.
    met = (meetings(words).withColumn("n_met", F.count("*").over(Window.partitionBy(*pair))).where("n_met > 1")
           .groupBy(*pair).agg(F.array_sort(F.collect_list(F.struct("number", "part"))).alias("all"))
           .select("all", F.explode("all").alias("own")))

    def near(other: F.Column) -> F.Column:
        """Both have one letter there, or one has none and the other is met here first."""
        own = F.col("own")
        lowest, highest = F.least(own["part"], other["part"]), F.greatest(own["part"], other["part"])
        return (own["number"] != other["number"]) & ((highest < WHOLE) | (lowest == SKIPPED))

    return (met.select("own.number", F.filter("all", near).alias("near")).where(F.size("near") > 0)
            .groupBy("number").agg(F.sum(F.size("near")).alias("n_near"), F.min(F.col("near")[0]["number"]).alias("nearest")))


def follow(forms: DataFrame, most_steps: int) -> DataFrame:
    """Where chains of ``forms`` (number, form) of at most ``most_steps`` links end: number, root."""
    roots = forms.select("number", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(most_steps, 1)))):
        # Each time every chain gets half as long.
        further = roots.select(F.col("number").alias("_from"), F.col("root").alias("_to"))
        roots = stored(roots.join(further, F.col("root") == F.col("_from"), "left")
                       .select("number", F.coalesce("_to", "root").alias("root")), "spelling-roots")
    return roots


def spelling_variants(documents: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                      times_more: int = TIMES_MORE) -> DataFrame:
    """Each word of ``documents`` (text) that is long and frequent enough, and what it is a variant of.

    Columns: word, form (its most frequent near word, the first in code-point
    order if several are, if that is ``times_more`` times as frequent; else null),
    root (the last word when forms are followed, or the word itself), n, n_near
    and form_n.  ``times_more`` has to be above 1.
    """
    if times_more <= 1:
        raise ValueError("times_more has to be above 1")
    counted = word_counts(documents, min_letters).where(F.col("n") >= min_count)
    # Numbers rise with falling frequency, then in code-point order.
    words = stored(counted.orderBy(F.desc("n"), "word").withColumn("number", F.monotonically_increasing_id()), "words")
    near = near_words(words)
    most = words.agg(F.max("n")).first()[0] or 1

    named = words.select(F.col("number").alias("nearest"), F.col("word").alias("near_word"), F.col("n").alias("near_n"))
    linked = stored(words.join(near, "number", "left").join(named, "nearest", "left")
                    .withColumn("has_form", F.coalesce(F.col("near_n") >= times_more * F.col("n"), F.lit(False))),
                    "near-words")
    forms = linked.where("has_form").select("number", F.col("nearest").alias("form"))
    roots = follow(forms, int(math.log(most, times_more)) + 1)
    root_words = roots.join(words.select(F.col("number").alias("root"), F.col("word").alias("root_word")), "root")
    return (linked.join(root_words.select("number", "root_word"), "number", "left")
            .select("word", F.when(F.col("has_form"), F.col("near_word")).alias("form"),
                    F.coalesce("root_word", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
                    F.when(F.col("has_form"), F.col("near_n")).alias("form_n")))
