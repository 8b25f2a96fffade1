"""Pack tokenised documents into as few fixed-length training sequences as possible.

Documents become pieces of at most ``capacity`` tokens.  Only the number of
pieces of each length matters for packing, so bins are planned once per kind
on that table, which has at most ``capacity`` rows however large the corpus
is.  A bin is filled greedily, largest fitting piece first; then its smallest
piece gives way to two pieces that together use the widened gap better.  The
plan is repeated while enough pieces of its lengths are left.  Pieces then find
their place by their number among the pieces of their length.

A null text is an empty one, which is just the end token.  Rows may repeat and
may lack a doc_id; each is packed on its own.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from array import array
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintra.llm import byte_bpe
from vintra.llm.tables import stored

CAPACITY = 2048
END_ID = 0

#: How byte-level BPE vocabularies of this family split a text before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: The fast encoder gives up on runs of white space of about a million characters; texts with much shorter ones
#: already go another way.
LONG_SPACE = 100_000

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids binary, task int, nth bigint"


def load_encoder(ranks_file: str) -> Callable[[str], list[int]]:
    """Encoder for a byte-level BPE rank file; the end-of-text string is one token, as in its JSON form."""
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("ranks", pat_str=WORD_PATTERN, mergeable_ranks=ranks,
                                 special_tokens={END_OF_TEXT: len(ranks)})
    long_space = re.compile(r"\s{%d}" % LONG_SPACE)

    def encode_with_long_space(text: str) -> list[int]:
        ids: list[int] = []
        for part in text.split(END_OF_TEXT):
            ids += [*byte_bpe.load_vocabulary(ranks_file).encode([part])[0].tolist(), len(ranks)]
        return ids[:-1]

    def encode(text: str) -> list[int]:
        if len(text) > LONG_SPACE and long_space.search(text):
            return encode_with_long_space(text)
        if END_OF_TEXT in text:
            return encoding.encode(text, allowed_special="all")
        return encoding.encode_ordinary(text)

    return encode


def piece_lengths(n_tokens: int, capacity: int) -> list[int]:
    """Whole pieces after a first one that takes what is left over."""
    first = n_tokens % capacity
    return [first] * (first > 0) + [capacity] * (n_tokens // capacity)


def token_pieces(documents: DataFrame, ranks_file: str, capacity: int = CAPACITY, end_id: int = END_ID,
                 keep_ids: bool = False) -> DataFrame:
    """Token pieces of every document: doc_id, piece, start, length, ids_crc32, ids, task, nth.

    ``ids`` holds little-endian unsigned 32-bit ids, or null without
    ``keep_ids``.  ``task`` and ``nth`` number the pieces of one length.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(ranks_file)
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for begin in range(0, batch.num_rows, 1000):
                part = batch.slice(begin, 1000)
                rows = []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1)):
                    ids = array("I", encode(text.as_py() or ""))
                    ids.append(end_id)
                    data, start = memoryview(ids).cast("B"), 0
                    for number, length in enumerate(piece_lengths(len(ids), capacity)):
                        own = data[4 * start:4 * (start + length)]
                        rows.append((doc_id, number, start, length, zlib.crc32(own),
                                     bytes(own) if keep_ids else None, task, seen[length]))
                        seen[length] += 1
                        start += length
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(zip(*rows), (
                        pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()))],
                    names=["doc_id", "piece", "start", "length", "ids_crc32", "ids", "task", "nth"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(cut, PIECES)


def fill_bin(left: np.ndarray, capacity: int) -> list[int]:
    """The lengths for one bin, given how many pieces of each length are ``left``."""
    left = left.copy()
    sizes = np.arange(capacity + 1)

    def fitting() -> np.ndarray:
        """For each gap the longest piece left that fits, 0 if none does."""
        return np.maximum.accumulate(np.where(left > 0, sizes, 0))

    chosen, gap = [], capacity
    while gap and (best := int(fitting()[gap])):
        chosen.append(best)
        left[best] -= 1
        gap -= best
    if gap and len(chosen) > 1:
        smallest = chosen[-1]
        room = gap + smallest
        longest = fitting()
        first = np.flatnonzero(left[:room + 1] > 0)
        second = longest[room - first]
        # Two of one length need two pieces of it; otherwise the next shorter one pairs up.
        twin = (second == first) & (left[first] < 2)
        second = np.where(twin, longest[np.maximum(first - 1, 0)], second)
        total = np.where(second > 0, first + second, 0)
        if len(total) and total.max() > smallest:
            k = int(total.argmax())
            chosen[-1:] = sorted((int(first[k]), int(second[k])), reverse=True)
    return sorted(chosen, reverse=True)


def plan_bins(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[list[int], int]]:
    """Bins as (lengths, how many such bins), using every piece of ``counts`` once."""
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in counts.items():
        left[length] = count
    plan = []
    while left.any():
        lengths = fill_bin(left, capacity)
        need = Counter(lengths)
        times = min(int(left[length]) // n for length, n in need.items())
        for length, n in need.items():
            left[length] -= times * n
        plan.append((lengths, times))
    return plan


def places(plan: list[tuple[list[int], int]]) -> list[tuple[int, int, int, int, int, int]]:
    """Where pieces go: (length, first number, end number, pieces a bin, first sequence, offset)."""
    rows, used, sequence = [], Counter(), 0
    for lengths, times in plan:
        offset = 0
        for length, n in Counter(lengths).items():
            rows.append((length, used[length], used[length] + n * times, n, sequence, offset))
            used[length] += n * times
            offset += n * length
        sequence += times
    return rows


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the sequence_id and offset that each one gets.

    Needs the columns length (1 to ``capacity``), task and nth of
    ``token_pieces``; those two are left out of the result.
    """
    pieces = stored(pieces, "token-pieces")
    spark = pieces.sparkSession
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    slots = spark.createDataFrame(
        places(plan_bins(counts, capacity)),
        "length bigint, _from bigint, _to bigint, _each bigint, _sequence bigint, _offset bigint")
    number, slot = F.col("_before") + F.col("nth"), F.col("_before") + F.col("nth") - F.col("_from")
    # At most a few rows for each of ``capacity`` lengths, so always small enough to broadcast.
    placed = (pieces.join(starts, ["length", "task"]).join(F.broadcast(slots), "length")
              .where((number >= F.col("_from")) & (number < F.col("_to"))))
    columns = [c for c in pieces.columns if c not in ("task", "nth")]
    return placed.select(
        *columns, (F.col("_sequence") + F.floor(slot / F.col("_each"))).alias("sequence_id"),
        (F.col("_offset") + slot % F.col("_each") * F.col("length")).alias("offset"))


def ranks_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
