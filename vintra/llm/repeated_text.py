"""Remove text that already stands earlier in the corpus, wherever ``WINDOW`` bytes or more agree.

Every window of 100 bytes picks an anchor, the place in it whose 32 bytes hash
lowest.  Equal windows pick equal anchors, so only anchors that occur twice
matter.  Neighbouring windows with one anchor form a passage.  Where whole
passages are equal, all but the first are repeats.  Passages that share an
anchor but differ are compared through a run-length index:

* their text, first occurrences in corpus order, is sorted into a
  Burrows-Wheeler transform, which repetitive text leaves with few runs;
* the head of each run keeps one sample: where the run's first suffix starts,
  where the suffix sorted before it starts, and how long the two agree;
* going through the text from the left, the samples give at every byte a
  matching place and the length of the match, which shrinks by one at each byte
  until the next sample.

An anchor with too many different passages for one index, as a common phrase
has, is split: its windows are grouped by where in them the anchor lies, and by
all bytes around it that windows with it there have in common.  Equal windows
agree in both.  At the last split these bytes are the whole window.

Places that match over a window or more form chains, and all but the first
place of a chain are repeats.

Texts are treated as UTF-8 bytes, and matches never cross documents.  Null
texts are empty.  Earlier means a smaller doc_id, or an earlier start in the
same document.  Rows without a doc_id are left whole, and rows that share a
doc_id count as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintra.llm.tables import stored
from vintra.llm.text_arrays import PIECE_BYTES, Texts, mixed, texts_of

WINDOW = 100
ANCHOR = 32
#: Passages compared in one index, about 150 bytes each, and most of one anchor.
INDEX_ROWS = 8000
#: In how many stretches the places of an anchor in its windows are split, step by step.
STRETCHES = (1, 8, WINDOW - ANCHOR + 1)
#: Rows, of some 50 bytes each, that are sent to every executor at most.
BROADCAST_ROWS = 4_000_000
#: Between passages in an index; no UTF-8 text has this byte.
SEPARATOR = 255

PASSAGE = "doc_id bigint, start bigint, n_windows bigint, anchor bigint, content bigint, periodic boolean"

PLACE_BITS = np.uint64(24)  # enough for a place in the bytes handled at once
PLACES = np.uint64((1 << 24) - 1)


def short_texts(column: pa.Array) -> Iterator[tuple[Texts, int]]:
    """The texts of a column, very long ones as overlapping stretches, with where a stretch starts."""
    for texts in texts_of(column):
        step = 2 * PIECE_BYTES
        if len(texts) > 1 or len(texts.data) <= step:
            yield texts, 0
            continue
        for begin in range(0, len(texts.data) - WINDOW + 1, step):
            data = texts.data[begin:begin + step + WINDOW - 1]
            yield Texts(texts.first_row, data, np.array([0, len(data)])), begin


def lowest_in_window(values: np.ndarray) -> np.ndarray:
    """The smallest of each window's values, one per place where its anchor may begin."""
    width, places = 1, WINDOW - ANCHOR + 1
    while width < places:
        step = min(width, places - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


def passages(texts: Texts, stretches: int = 1) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor, which lies in the same of so many ``stretches`` of each window.

    Returns text number, first window, windows, anchor hash, content hash, and
    whether the anchor moves on in the passage, as it does where a window repeats there.
    """
    if len(texts.data) < WINDOW:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, bool),)
    at = np.arange(len(texts.data) - ANCHOR + 1)
    # The place in the low bits makes the first of equal hashes the lowest.
    leftmost = lowest_in_window(texts.hashes(at, at + ANCHOR) & ~PLACES | at.astype(np.uint64))
    owner = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))[:len(leftmost)]
    start = np.flatnonzero(np.arange(len(leftmost)) + WINDOW <= texts.offsets[owner + 1])
    anchor = leftmost[start] >> PLACE_BITS
    if stretches > 1:
        place, places = (leftmost[start] & PLACES).astype(np.int64), WINDOW - ANCHOR + 1
        stretch = (place - start) * stretches // places
        low, high = -(-stretch * places // stretches), -(-(stretch + 1) * places // stretches) - 1
        # What all windows have in common that begin from ``low`` to ``high`` bytes before the anchor.
        anchor = mixed(texts.hashes(place - low, place - high + WINDOW) + stretch.astype(np.uint64))
    new = np.ones(len(start), dtype=bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1)
    first = np.flatnonzero(new)
    n = np.diff(np.append(first, len(start)))
    begin = start[first]
    periodic = leftmost[begin] != leftmost[begin + n - 1]
    return owner[begin], begin, n, anchor[first], texts.hashes(begin, begin + n + WINDOW - 1), periodic


def passage_table(documents: DataFrame) -> DataFrame:
    """All passages of all documents, as ``PASSAGE``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for texts, begin in short_texts(batch.column(1)):
                owner, start, n, anchor, content, periodic = passages(texts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (ids[texts.first_row + owner].astype(np.int64),
                                           start - texts.offsets[owner] + begin, n.astype(np.int64),
                                           anchor.view(np.int64), content.view(np.int64), periodic)],
                    names=["doc_id", "start", "n_windows", "anchor", "content", "periodic"])

    return documents.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("bigint"), "text").mapInArrow(find, PASSAGE)


def split_passages(pieces: DataFrame, stretches: int) -> DataFrame:
    """The passages in ``pieces`` (doc_id, start, data) when anchors are split, as ``PASSAGE``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, starts = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            data = batch.column(2).to_pylist()
            ends = np.concatenate([[0], np.cumsum([len(piece) for piece in data])]).astype(np.int64)
            row = 0
            while row < len(data):
                last = max(row + 1, int(np.searchsorted(ends, ends[row] + PIECE_BYTES, side="right")) - 1)
                texts = Texts(row, np.frombuffer(b"".join(data[row:last]), np.uint8), ends[row:last + 1] - ends[row])
                owner, start, n, anchor, content, periodic = passages(texts, stretches)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (ids[row + owner], starts[row + owner] + start - texts.offsets[owner],
                                           n.astype(np.int64), anchor.view(np.int64), content.view(np.int64), periodic)],
                    names=["doc_id", "start", "n_windows", "anchor", "content", "periodic"])
                row = last

    return pieces.select("doc_id", "start", "data").mapInArrow(find, PASSAGE)


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``text`` (bytes) in sorted order.

    Suffixes are sorted by their first 8 bytes, then those still equal by
    twice as many, using the ranks found so far.
    """
    n = len(text)
    padded = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    key = np.zeros(n, dtype=np.uint64)
    for i in range(8):
        key = key << np.uint64(8) | padded[i:i + n]
    order = np.argsort(key)
    rows, key = np.arange(n), key[order]
    rank, group, new = np.full(n + 1, -1), np.zeros(n, np.int64), np.ones(n + 1, dtype=bool)
    depth = 8
    while len(rows):
        differs = np.ones(len(rows), dtype=bool)
        differs[1:] = (key[1:] != key[:-1])
        new[rows] = differs
        group[rows] = np.maximum.accumulate(np.where(differs, rows, 0))
        rank[order[rows]] = group[rows]
        rows = rows[~(new[rows] & new[rows + 1])]
        starts = order[rows]
        key = group[rows] * (n + 1) + rank[np.minimum(starts + depth, n)] + 1
        by_key = np.argsort(key)
        order[rows], key = starts[by_key], key[by_key]
        depth *= 2
    return order


def common_length(texts: Texts, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """How many bytes agree from ``a`` and from ``b`` on, up to ``most``."""
    length, step = np.zeros(len(a), dtype=np.int64), 1 << (most.bit_length() - 1)
    end = len(texts.data)
    while step:
        longer = length + step
        fits = np.flatnonzero((np.maximum(a, b) + longer <= end) & (longer <= most))
        u, v, own = a[fits] + length[fits], b[fits] + length[fits], fits
        same = texts.hashes(u, u + step) == texts.hashes(v, v + step)
        length[own[same]] += step
        step //= 2
    return length


def run_samples(texts: Texts, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The run-length index of a text: samples (start, match, length) at the heads of its runs, by start."""
    order = suffix_order(texts.data)
    before = texts.data[order - 1]  # the Burrows-Wheeler transform
    heads = np.flatnonzero(np.concatenate([[True], before[1:] != before[:-1]]) | (order == 0)
                           | np.concatenate([[False], order[:-1] == 0]))
    start, match = order[heads], order[np.maximum(heads - 1, 0)]
    length = np.where(heads > 0, common_length(texts, start, match, most), 0)
    by_start = np.argsort(start)
    return start[by_start], match[by_start], length[by_start]


def matching_statistics(samples: tuple[np.ndarray, np.ndarray, np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of the ``n`` bytes of the indexed text, a place that matches and how far."""
    start, match, length = samples
    passed = np.diff(np.append(start, n))
    on = np.arange(n) - np.repeat(start, passed)
    return np.repeat(match, passed) + on, np.repeat(length, passed) - on


def repeated_places(data: np.ndarray, longest: int, window: int = WINDOW) -> np.ndarray:
    """Which places of ``data`` start a window that also starts earlier in it.

    ``longest`` bounds the length of passages: no match is followed further.
    """
    texts = Texts(0, data, np.array([0, len(data)]))
    # A length cut off at ``most`` still exceeds a window wherever it shrinks to inside a passage.
    match, length = matching_statistics(run_samples(texts, 2 * (longest + 1)), len(data))
    # Each place points to its match; those at the end of a chain point to themselves.
    top = np.where(length >= window, match, np.arange(len(data)))
    while (further := top[top]).tobytes() != top.tobytes():
        top = further
    first = np.full(len(data), len(data))
    np.minimum.at(first, top, np.arange(len(data)))
    return first[top] < np.arange(len(data))


def cut_passages(documents: DataFrame, differing: DataFrame) -> DataFrame:
    """The bytes of passages: rows (doc_id, start, data, anchor)."""
    wanted = stored(differing.groupBy(F.col("doc_id").alias("_in")).agg(
        F.collect_list(F.struct("start", "n_windows", "anchor")).alias("_passages")), "passages-by-document")
    if differing.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                data = batch.column(1)[row].as_buffer().to_pybytes()
                places = batch.column(2)[row].values.flatten()
                start, n, anchor = (x.to_numpy() for x in places)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(start), batch.column(0)[row].as_py())), pa.array(start),
                     pa.array([data[a:a + k + WINDOW - 1] for a, k in zip(start.tolist(), n.tolist())], pa.binary()),
                     pa.array(anchor)], names=["doc_id", "start", "data", "anchor"])

    return (documents.select("doc_id", F.encode("text", "UTF-8").alias("text"))
            .join(wanted, F.col("doc_id") == F.col("_in"))
            .select(F.col("doc_id").cast("bigint"), "text", "_passages")
            .mapInArrow(cut, "doc_id bigint, start bigint, data binary, anchor bigint"))


def repeats_in_passages(documents: DataFrame, differing: DataFrame) -> DataFrame:
    """Spans (doc_id, start, end) of repeated text in passages that share an anchor but differ.

    ``differing`` has the first occurrence of each passage.
    """
    buckets = differing.count() // INDEX_ROWS + 1

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        pieces = table["data"].to_pylist()
        data = np.frombuffer(bytes([SEPARATOR]).join([*pieces, b""]), dtype=np.uint8)
        ends = np.cumsum([len(p) + 1 for p in pieces])
        found = np.flatnonzero(repeated_places(data, max(map(len, pieces))))
        passage = np.searchsorted(ends, found, side="right")
        inside = found + WINDOW < ends[passage]  # not over a separator
        found, passage = found[inside], passage[inside]
        start = table["start"].to_numpy()[passage] + found - np.concatenate([[0], ends])[passage]
        new = np.ones(len(found), dtype=bool)
        new[1:] = (found[1:] != found[:-1] + 1) | (passage[1:] != passage[:-1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(found))[:len(first)] - 1
        return pa.table({"doc_id": table["doc_id"].to_numpy()[passage[first]],
                         "start": start[first], "end": start[last] + WINDOW})

    return (cut_passages(documents, differing)
            .select("doc_id", "start", "data", F.pmod("anchor", F.lit(buckets)).alias("bucket"))
            .groupBy("bucket").applyInArrow(compare, "doc_id bigint, start bigint, end bigint"))


def copies_and_differing(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Spans of the passages that equal an earlier one, and the firsts of those that share an anchor but differ."""
    anchors = stored(found.groupBy("anchor").agg(F.count("*").alias("n"), F.max("periodic").alias("periodic"))
                     .where("n > 1 OR periodic").select("anchor"), "repeated-anchors")
    if anchors.count() <= BROADCAST_ROWS:
        anchors = F.broadcast(anchors)
    repeated = stored(found.join(anchors, "anchor"), "repeated-passages")

    key = ["anchor", "content", "n_windows"]
    firsts = stored(repeated.groupBy(*key).agg(
        F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n"),
        F.max("periodic").alias("periodic")), "first-passages")
    copies = (repeated.join(firsts.where("n > 1").select(*key, "first"), key)
              .where(F.struct("doc_id", "start") > F.col("first"))
              .select("doc_id", "start", (F.col("start") + F.col("n_windows") + WINDOW - 1).alias("end")))
    several = (firsts.groupBy("anchor").agg(F.count("*").alias("kinds"), F.max("periodic").alias("periodic"))
               .where("kinds > 1 OR periodic").select("anchor"))
    differing = stored(firsts.join(several, "anchor").select("first.*", "n_windows", "anchor"), "differing-passages")
    return copies, differing


def repeated_spans(documents: DataFrame) -> DataFrame:
    """Spans (doc_id, start, end) in bytes that cover all repeated text; they may overlap."""
    spans, differing = copies_and_differing(stored(passage_table(documents), "passages"))
    for stretches in STRETCHES[1:]:
        crowded = stored(differing.groupBy("anchor").count().where(F.col("count") > INDEX_ROWS).select("anchor"),
                         "crowded-anchors")
        if crowded.isEmpty():
            break
        spans = spans.union(repeats_in_passages(documents, differing.join(crowded, "anchor", "left_anti")))
        pieces = cut_passages(documents, differing.join(crowded, "anchor", "left_semi"))
        copies, differing = copies_and_differing(stored(split_passages(pieces, stretches), "passages"))
        spans = spans.union(copies)
    return spans.union(repeats_in_passages(documents, differing))


def without_spans(text: str | Column, spans: str | Column) -> Column:
    """Struct of ``kept`` (the bytes outside all spans) and ``removed`` (the spans, merged)."""

    def cut(column: pa.Array, covered: pa.Array) -> pa.Array:
        kept, removed = [], []
        for data, own in zip(column, covered):
            data = data.as_buffer() or b""
            merged: list[list[int]] = []
            if own.is_valid:
                for a, b in sorted(zip(*(x.to_pylist() for x in own.values.flatten()))):
                    if merged and a <= merged[-1][1]:
                        merged[-1][1] = max(b, merged[-1][1])
                    else:
                        merged.append([a, b])
            view, at, parts = memoryview(data), 0, []
            for a, b in merged:
                parts.append(view[at:a])
                at = b
            kept.append(b"".join([*parts, view[at:]]))
            removed.append([{"start": a, "end": b} for a, b in merged])
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.list_(span))],
                                          names=["kept", "removed"])

    cut.__annotations__ = {"column": pa.Array, "covered": pa.Array, "return": pa.Array}
    return F.arrow_udf(cut, "struct<kept:binary,removed:array<struct<start:bigint,end:bigint>>>"
                       ).asNondeterministic()(text, spans)


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` with a struct ``repeats``: ``kept`` bytes and the ``removed`` spans.

    The kept bytes may begin or end inside a character.  A column named
    ``repeats`` in the input is replaced.
    """
    spans = repeated_spans(documents).groupBy(F.col("doc_id").alias("_in")).agg(
        F.collect_list(F.struct("start", "end")).alias("_spans"))
    return (documents.join(spans, F.col("doc_id") == F.col("_in"), "left")
            .withColumn("repeats", without_spans("text", "_spans")).drop("_in", "_spans"))
