"""Exact top-k search by BM25 over an inverted index in shards.

Every shard indexes some thousand documents: for each term the documents that
have it and how often.  For common terms it also knows the largest contribution
that the term makes in each block of neighbouring documents.  A query first scores
its rarer terms, then adds these maxima for its common ones, which bounds the score
of every document.  Common terms are scored only in documents whose bound reaches
the k-th best score so far.

That score is known before most shards are searched: a few shards come first, then
always several times as many, and each round starts from the k-th best scores of
those before.  So most shards return few documents or none.  Scores use the document
counts and lengths of the whole corpus, so they can be compared between shards.

Queries are sent to the shards some at a time, so a task holds one shard and a
bounded number of queries, however large the tables are.

Terms are runs of letters, digits and non-ASCII characters, A-Z lower-cased.
Null and empty texts match nothing and find nothing.  Equal scores (to six
decimals) go to the smaller doc_id.  Rows without a doc_id are neither found
nor searched for.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintra.llm.tables import stored
from vintra.llm.text_arrays import texts_of

TOP = 10
K1, B = 1.2, 0.75
SHARD_WORDS = 4_000_000
BLOCK_DOCUMENTS = 32
#: Terms in more than one of this many documents of a shard are common: they are scored last, where it matters.
COMMON = 4
#: Queries that are answered together.
QUERY_BLOCK = 1000
#: Size of the queries that are sent to every executor at a time, about; further ones are answered after them.
BROADCAST_BYTES = 50_000_000
#: Each round searches up to so many times the shards of all rounds before.
WIDER = 8
#: Scores that differ by less count as equal.
CLOSE = 1e-6

BYTES = np.arange(256)
NO_TERM = ~((BYTES >= 128) | np.isin(BYTES, list(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")))

FOUND = "query_id bigint, doc_id bigint, score double"
#: Arrays of an index shard.
LISTS = ("doc_ids", "lengths", "terms", "starts", "documents", "counts")
INDEX = "shard bigint, n_documents bigint, n_words bigint, " + ", ".join(f"{name} binary" for name in LISTS)


def term_counts(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """First row, lengths, and for each text and term in it (number of text, term, count)."""
    for texts in texts_of(column, separators=NO_TERM):
        terms = texts.hashes(*texts.words, lower=True)
        lengths = np.diff(texts.word_offsets)
        owner = np.repeat(np.arange(len(texts)), lengths)
        order = np.lexsort((terms, owner))
        terms, owner = terms[order], owner[order]
        new = np.ones(len(terms), dtype=bool)
        new[1:] = (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1])
        first = np.flatnonzero(new)
        yield texts.first_row, lengths, owner[first], terms[first], np.diff(np.append(first, len(terms)))


def build_index(documents: DataFrame) -> DataFrame:
    """Index shards of ``documents``, one row each (``INDEX``)."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made, parts, words, documents_in = TaskContext.get().partitionId(), 0, [], 0, 0

        def shard() -> pa.RecordBatch:
            ids, lengths, owner, terms, counts = (np.concatenate(x) for x in zip(*parts))
            order = np.argsort(terms, kind="stable")
            distinct, starts = np.unique(terms[order], return_index=True)
            starts = np.append(starts, len(terms))
            return pa.RecordBatch.from_pylist([{
                "shard": task << 32 | made, "n_documents": len(ids), "n_words": int(lengths.sum()), "doc_ids": ids.tobytes(), "lengths": lengths.astype(np.int64).tobytes(),
                "terms": distinct.tobytes(), "starts": starts.astype(np.int64).tobytes(),
                "documents": owner[order].astype(np.int32).tobytes(),
                "counts": counts[order].astype(np.int32).tobytes()}],
                schema=pa.schema([*((c, pa.int64()) for c in ("shard", "n_documents", "n_words")),
                                  *((c, pa.binary()) for c in LISTS)]))

        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for row, lengths, owner, terms, counts in term_counts(batch.column(1)):
                parts.append((ids[row:row + len(lengths)], lengths, owner + documents_in, terms, counts))
                words, documents_in = words + int(lengths.sum()), documents_in + len(lengths)
                if words >= SHARD_WORDS:
                    yield shard()
                    made, parts, words, documents_in = made + 1, [], 0, 0
        if parts:
            yield shard()

    return documents.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(build, INDEX)


def document_frequencies(index: DataFrame) -> DataFrame:
    """Rows (term, n_documents) over all shards."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for terms, starts in zip(*(batch.column(i).to_pylist() for i in (0, 1))):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(terms, np.int64)), pa.array(np.diff(np.frombuffer(starts, np.int64)))],
                    names=["term", "n"])

    return (index.select("terms", "starts").mapInArrow(count, "term bigint, n bigint")
            .groupBy("term").agg(F.sum("n").alias("n_documents")))


def block_of(query_id: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(query_id), F.lit(n_blocks))


def query_blocks(queries: DataFrame, frequencies: DataFrame, n_documents: int) -> tuple[DataFrame, int]:
    """Queries with the weights of their terms, some in each row: query_block, ids, ends, terms, weights.

    Also gives the number of blocks.
    """
    n_blocks = queries.count() // QUERY_BLOCK + 1

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for row, _, owner, terms, counts in term_counts(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[row + owner]), pa.array(terms.view(np.int64)), pa.array(counts.astype(np.int64))],
                    names=["query_id", "term", "n"])

    def gather(table: pa.Table) -> pa.Table:
        table = table.sort_by([("query_id", "ascending"), ("term", "ascending")])
        ids, starts = np.unique(table["query_id"].to_numpy(), return_index=True)
        return pa.table({"query_block": table["query_block"][:1], "ids": [ids.tobytes()],
                         "ends": [np.append(starts[1:], len(table)).astype(np.int64).tobytes()],
                         "terms": [table["term"].to_numpy().tobytes()], "weights": [table["weight"].to_numpy().tobytes()]})

    rarity = F.log(1 + (n_documents - F.col("n_documents") + 0.5) / (F.col("n_documents") + 0.5))
    return (queries.where("doc_id IS NOT NULL").select("doc_id", "text")
            .mapInArrow(split, "query_id bigint, term bigint, n bigint").join(frequencies, "term")
            .select("query_id", "term", (F.col("n") * rarity).alias("weight"),
                    block_of("query_id", n_blocks).alias("query_block"))
            .groupBy("query_block").applyInArrow(
                gather, "query_block bigint, ids binary, ends binary, terms binary, weights binary")), n_blocks


class Shard:
    """One index shard, ready to be searched."""

    def __init__(self, row: dict[str, bytes], mean_length: float) -> None:
        self.doc_ids, lengths, self.starts = (
            np.frombuffer(row[c], np.int64) for c in ("doc_ids", "lengths", "starts"))
        self.terms = np.frombuffer(row["terms"], np.uint64)
        self.documents = np.frombuffer(row["documents"], np.int32).astype(np.int64)
        counts = np.frombuffer(row["counts"], np.int32)
        norm = K1 * (1 - B + B * lengths / mean_length)
        self.parts = counts * (K1 + 1) / (counts + norm[self.documents])
        common = np.flatnonzero(np.diff(self.starts) > len(self.doc_ids) // COMMON)
        #: Column of each common term in ``common_parts``; others have -1.
        self.column = np.full(len(self.terms), -1)
        self.column[common] = np.arange(len(common))
        n_blocks = -(-len(self.doc_ids) // BLOCK_DOCUMENTS)
        self.common_parts = np.zeros((n_blocks * BLOCK_DOCUMENTS, len(common)))
        postings, column = ranges(self.starts[common], self.starts[common + 1], np.arange(len(common)))
        self.common_parts[self.documents[postings], column] = self.parts[postings]
        self.block_most = self.common_parts.reshape(n_blocks, BLOCK_DOCUMENTS, len(common)).max(axis=1)

    def search(self, terms: np.ndarray, weights: np.ndarray, top: int, least: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
        """The best ``top`` documents of the shard with a score of ``least`` or more, and their scores."""
        at = np.minimum(np.searchsorted(self.terms, terms), max(len(self.terms) - 1, 0))
        have = self.terms[at] == terms if len(self.terms) else np.zeros(len(terms), dtype=bool)
        at, weights = at[have], weights[have]
        if not len(at):
            return self.doc_ids[:0], np.zeros(0)
        column = self.column[at]
        common, rare = column >= 0, at[column < 0]
        common_weights = np.bincount(column[common], weights[common], minlength=self.common_parts.shape[1])
        scores = np.zeros(len(self.common_parts))
        if len(rare):
            starts, ends = self.starts[rare], self.starts[rare + 1]
            lists = [slice(a, b) for a, b in zip(starts.tolist(), ends.tolist())]
            parts = np.concatenate([self.parts[own] for own in lists]) * np.repeat(weights[~common], ends - starts)
            scores = np.bincount(np.concatenate([self.documents[own] for own in lists]), parts, minlength=len(scores))
        bounds = (scores.reshape(-1, BLOCK_DOCUMENTS) + (self.block_most @ common_weights)[:, None]).ravel()
        if least <= 0 and len(bounds) > top:
            # Any ``top`` documents give a safe limit; those of the highest bounds give a good one.
            first = np.argpartition(bounds, -top)[-top:]
            least = float((scores[first] + self.common_parts[first] @ common_weights).min())
        found = np.flatnonzero((bounds > 0) & (bounds >= least - CLOSE))
        scores = scores[found] + self.common_parts[found] @ common_weights
        good = (scores > 0) & (scores >= least - CLOSE)
        found, scores = found[good], scores[good]
        best = np.lexsort((self.doc_ids[found], -np.round(scores, 6)))[:top]
        return self.doc_ids[found[best]], scores[best]


def ranges(starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each start up to its end, each with its range's value."""
    sizes = ends - starts
    shift = np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
    return shift + np.arange(len(shift)), np.repeat(values, sizes)


def search_shards(index: DataFrame, blocks: DataFrame, numbers: range, mean_length: float, top: int) -> DataFrame:
    """The best documents of each shard of ``index`` for the queries of ``blocks``, as ``FOUND``.

    ``numbers`` are those of the blocks.  Their ``limits`` give scores that are to be reached by query.
    """

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                if row["query_block"] < 0:
                    shard = None  # frees the last one before the next is made
                    shard = Shard(row, mean_length)
                    continue
                if row["ids"] is None:
                    continue
                ids, ends = (np.frombuffer(row[c], np.int64) for c in ("ids", "ends"))
                terms, weights = np.frombuffer(row["query_terms"], np.uint64), np.frombuffer(row["weights"])
                limits = dict(row["limits"] or ())
                found = [shard.search(terms[a:b], weights[a:b], top, limits.get(query, 0.0))
                         for query, a, b in zip(ids.tolist(), [0, *ends[:-1].tolist()], ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids, [len(d) for d, _ in found])),
                     pa.array(np.concatenate([d for d, _ in found])),
                     pa.array(np.concatenate([s for _, s in found]))], names=["query_id", "doc_id", "score"])

    # Every shard comes once, as block -1, with every block of queries after it.
    turns = F.explode(F.array(*[F.lit(n).cast("bigint") for n in (-1, *numbers)]))
    return (index.withColumn("query_block", turns)
            .select("query_block", *(F.when(F.col("query_block") < 0, F.col(c)).alias(c) for c in LISTS))
            .join(F.broadcast(blocks.withColumnRenamed("terms", "query_terms")), "query_block", "left")
            .mapInArrow(answer, FOUND))


def rounds(shards: list[int]) -> list[tuple[int, int]]:
    """First and last of the ``shards`` (in order) that are searched together: few at first, then ever more."""
    ends = [len(shards)]
    while ends[0] > WIDER:
        ends.insert(0, ends[0] // WIDER)
    return [(shards[a], shards[b - 1]) for a, b in zip([0, *ends], ends) if a < b]


def search(documents: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` best documents for each query: query_id, rank (from 1), doc_id, score.

    Both inputs have doc_id and text; a query is a whole text.
    """
    index = stored(build_index(documents), "index-shards")
    shards, n_documents, n_words = index.agg(
        F.sort_array(F.collect_list("shard")), F.sum("n_documents"), F.sum("n_words")).first()
    mean_length = max((n_words or 0) / max(n_documents or 0, 1), 1e-9)
    blocks, n_blocks = query_blocks(queries, document_frequencies(index), n_documents or 0)
    blocks = stored(blocks, "query-blocks")
    size = blocks.agg(F.sum(F.octet_length("terms") * 2)).first()[0] or 0
    n_passes = min(n_blocks, size // max(BROADCAST_BYTES, 1) + 1)
    best = Window.partitionBy("query_id").orderBy(F.round("score", 6).desc(), "doc_id")
    results = []
    for number in range(n_passes):
        own = blocks.where(F.col("query_block") % n_passes == number)
        found = documents.sparkSession.createDataFrame([], f"{FOUND}, rank int")
        for first, last in rounds(shards):
            limits = (found.where(F.col("rank") == top).groupBy(block_of("query_id", n_blocks).alias("query_block"))
                      .agg(F.map_from_entries(F.collect_list(F.struct("query_id", "score"))).alias("limits")))
            more = search_shards(index.where(F.col("shard").between(first, last)), own.join(limits, "query_block", "left"),
                                 range(number, n_blocks, n_passes), mean_length, top)
            found = stored(found.drop("rank").unionByName(more).withColumn("rank", F.row_number().over(best))
                           .where(F.col("rank") <= top), "best-matches")
        results.append(found.select("query_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionByName, results)
