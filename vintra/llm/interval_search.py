"""Exact ranked search that splits intervals of documents at their strongest matches.

The corpus is indexed in shards, which keep for each term the documents that
have it in ascending order.  A sparse table over these lists tells in constant
time where in any stretch of a list the strongest match is.  The strongest
matches of all terms of a query in an interval of documents add up to a bound on
the score of every document in it.  The search starts with one interval, the
whole shard, and always goes on with those of the highest bounds.  It scores the
document of the strongest match, which cuts the interval in two.  It ends when no
bound reaches the k-th best score.  A few shards are searched first, and their
k-th best scores are the limits that the others start from.

All scores are whole numbers.  Terms are runs of letters, digits and non-ASCII
characters, A-Z lower-cased.  A term's weight w is floor(1000 ln((2N + 2) / (2d +
1))), if d of the N documents with terms have it.  A document of n terms in which
it stands t times gains w (10^9 t div (1000 t + 8 m)), where m is 10 + 90 n N div L
and L the number of all terms; m is 100 in a document of average length.

Null and empty texts find nothing and are not found.  Equal scores go to the
smaller doc_id.  Rows without an id take no part.  Each of several rows with one
doc_id is found; queries with one query_id are one query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintra.llm.ranked_search import build_index, ranges, term_counts
from vintra.llm.tables import stored
from vintra.llm.text_arrays import running_sum

TOP = 10
#: Terms of the queries that are answered in one pass over the index, about.
PASS_TERMS = 1_000_000
#: One shard in this many is searched first.
FIRST_SHARDS = 8
#: Intervals that are split at once.
SPLITS = 256

FOUND = "query_id bigint, doc_id bigint, score bigint"


class Matches:
    """The lists of some terms in one shard, with a table of the strongest match in any stretch of them."""

    def __init__(self, shard: dict[str, bytes], terms: np.ndarray, n_documents: int, n_words: int) -> None:
        """``n_documents`` and ``n_words`` count the whole corpus; ``terms`` are sorted."""
        self.doc_ids, lengths, starts = (np.frombuffer(shard[c], np.int64) for c in ("doc_ids", "lengths", "starts"))
        there = np.frombuffer(shard["terms"], np.uint64)
        at = np.searchsorted(there, terms)
        at = at[at < len(there)]
        at = at[there[at] == terms[:len(at)]]
        self.terms = there[at]
        sizes = starts[at + 1] - starts[at]
        self.starts = running_sum(sizes)
        postings, number = ranges(starts[at], starts[at + 1], np.arange(len(at)))
        self.documents = np.frombuffer(shard["documents"], np.int32)[postings]
        #: List and document of each match as one number, in ascending order.
        self.keys = number * len(self.doc_ids) + self.documents
        times = np.frombuffer(shard["counts"], np.int32)[postings].astype(np.int64)
        relative = 10 + 90 * lengths * n_documents // max(n_words, 1)
        self.gains = 1_000_000_000 * times // (1000 * times + 8 * relative[self.documents])
        # Row k of the table tells where the strongest of 2 ** k matches from each place on is.
        n = len(self.gains)
        self.strongest = np.zeros((max(1, int(sizes.max(initial=1)).bit_length()), n), dtype=np.int32)
        self.strongest[0] = np.arange(n)
        for k in range(1, len(self.strongest)):
            count = n - (1 << k) + 1
            left, right = self.strongest[k - 1, :count], self.strongest[k - 1, 1 << k - 1:][:count]
            self.strongest[k, :count] = np.where(self.gains[left] >= self.gains[right], left, right)

    def bounds(self, begins: np.ndarray, ends: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bound of each interval, and the document of its strongest match.

        Row i of ``begins`` and ``ends`` tells where each term's matches in interval i lie.
        """
        sizes = ends - begins
        filled = sizes > 0
        level = np.frexp(np.maximum(sizes, 1).astype(np.float64))[1] - 1
        left = self.strongest[level, np.where(filled, begins, 0)]
        right = self.strongest[level, np.where(filled, ends - (1 << level), 0)]
        place = np.where(self.gains[left] >= self.gains[right], left, right)
        most = np.where(filled, weights * self.gains[place], 0)
        rows = np.arange(len(most))
        return most.sum(axis=1), self.documents[place[rows, most.argmax(axis=1)]]

    def search(self, terms: np.ndarray, weights: np.ndarray, least: int, top: int) -> tuple[np.ndarray, np.ndarray]:
        """The best ``top`` documents with a score of ``least`` or more, and their scores."""
        lists = np.searchsorted(self.terms, terms)
        have = lists < len(self.terms)
        have[have] = self.terms[lists[have]] == terms[have]
        lists, weights = lists[have], weights[have]
        found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(lists):
            return found, scores
        begins, ends = self.starts[lists][None, :], self.starts[lists + 1][None, :]
        bound, document = self.bounds(begins, ends, weights)
        while True:
            open_ = np.flatnonzero(bound >= max(least, 1))
            if not len(open_):
                return found, scores
            if len(open_) > SPLITS:
                order = np.argpartition(-bound[open_], SPLITS)
                now, later = open_[order[:SPLITS]], open_[order[SPLITS:]]
            else:
                now, later = open_, open_[:0]
            keys = lists * len(self.doc_ids) + document[now][:, None]
            cut = np.searchsorted(self.keys, keys)
            hit = self.keys[np.minimum(cut, len(self.keys) - 1)] == keys
            score = np.where(hit, weights * self.gains[np.minimum(cut, len(self.keys) - 1)], 0).sum(axis=1)
            found = np.concatenate([found, self.doc_ids[document[now]]])
            scores = np.concatenate([scores, score])
            best = np.lexsort((found, -scores))[:top]
            found, scores = found[best], scores[best]
            if len(scores) == top:
                least = max(least, int(scores[-1]))
            new_begins = np.concatenate([begins[now], cut + hit])
            new_ends = np.concatenate([cut, ends[now]])
            new_bound, new_document = self.bounds(new_begins, new_ends, weights)
            begins, ends = np.concatenate([begins[later], new_begins]), np.concatenate([ends[later], new_ends])
            bound, document = np.concatenate([bound[later], new_bound]), np.concatenate([document[later], new_document])


def corpus_size(index: DataFrame) -> tuple[int, int]:
    """Documents with terms, and terms with repeats, of all shards."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [int(np.count_nonzero(np.frombuffer(x, np.int64))) for x in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(own, pa.int64()), batch.column(1)], names=["n_documents", "n_words"])

    sizes = index.select("lengths", "n_words").mapInArrow(count, "n_documents bigint, n_words bigint")
    n_documents, n_words = sizes.agg(F.sum("n_documents"), F.sum("n_words")).first()
    return n_documents or 0, n_words or 0


def query_terms(queries: DataFrame) -> DataFrame:
    """Distinct terms of each of ``queries`` (query_id, text): query_id, term."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, _, owner, terms, _ in term_counts(batch.column(1)):
                yield pa.RecordBatch.from_arrays([pa.array(ids[row + owner], pa.int64()), pa.array(terms.view(np.int64))],
                                                 names=["query_id", "term"])

    return (queries.where("query_id IS NOT NULL").select(F.col("query_id").cast("bigint"), "text")
            .mapInArrow(split, "query_id bigint, term bigint").distinct())


def term_frequencies(index: DataFrame, terms: DataFrame) -> DataFrame:
    """Documents of ``index`` that have each of ``terms`` (term): term, n_documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                there, starts = np.frombuffer(row["terms"], np.uint64), np.frombuffer(row["starts"], np.int64)
                own = np.isin(there, np.array(row["wanted"], dtype=np.int64).view(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(there[own].view(np.int64)), pa.array(np.diff(starts)[own])],
                                                 names=["term", "n"])

    wanted = terms.agg(F.lit(0).alias("one_row"), F.collect_set("term").alias("wanted"))
    return (index.select("terms", "starts", F.lit(0).alias("one_row")).join(F.broadcast(wanted), "one_row")
            .drop("one_row").mapInArrow(count, "term bigint, n bigint")
            .groupBy("term").agg(F.sum("n").alias("n_documents")))


def in_one_row(weighted: DataFrame) -> DataFrame:
    """``weighted`` (query_id, term, weight, least) as arrays: ids, ends, query_terms, weights, least."""

    def gather(table: pa.Table) -> pa.Table:
        ids, terms = table["query_id"].to_numpy(), table["term"].to_numpy().view(np.uint64)
        order = np.lexsort((terms, ids))
        ids, starts = np.unique(ids[order], return_index=True)
        return pa.table({"one_row": pa.array([0], pa.int32()), "ids": [ids.tobytes()],
                         "ends": [np.append(starts[1:], len(table)).astype(np.int64).tobytes()],
                         "query_terms": [terms[order].tobytes()], "weights": [table["weight"].to_numpy()[order].tobytes()],
                         "least": [table["least"].to_numpy()[order][starts].tobytes()]})

    return weighted.withColumn("one_row", F.lit(0)).groupBy("one_row").applyInArrow(
        gather, "one_row int, ids binary, ends binary, query_terms binary, weights binary, least binary")


def search_shards(index: DataFrame, weighted: DataFrame, n_documents: int, n_words: int, top: int) -> DataFrame:
    """The best documents of each shard of ``index`` for each query of ``weighted``, as ``FOUND``."""

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids, ends, weights, least = (np.frombuffer(row[c], np.int64) for c in ("ids", "ends", "weights", "least"))
                terms = np.frombuffer(row["query_terms"], np.uint64)
                matches = Matches(row, np.unique(terms), n_documents, n_words)
                found = [matches.search(terms[a:b], weights[a:b], int(least[q]), top)
                         for q, (a, b) in enumerate(zip([0, *ends[:-1].tolist()], ends.tolist()))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids, [len(d) for d, _ in found])), pa.array(np.concatenate([d for d, _ in found])),
                     pa.array(np.concatenate([s for _, s in found]))], names=["query_id", "doc_id", "score"])

    return (index.withColumn("one_row", F.lit(0)).join(F.broadcast(in_one_row(weighted)), "one_row")
            .mapInArrow(answer, FOUND))


def search(documents: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` best of ``documents`` (doc_id, text) for each of ``queries`` (query_id, text).

    Columns: query_id, rank (from 1), doc_id, score.  Queries are answered some
    at a time, so that what is sent to every shard stays small.
    """
    index = stored(build_index(documents), "interval-index")
    n_documents, n_words = corpus_size(index)
    asked = stored(query_terms(queries), "query-terms")
    n_passes = asked.count() // PASS_TERMS + 1
    is_first = F.pmod(F.xxhash64("shard"), F.lit(FIRST_SHARDS)) == 0
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    results = []
    for number in range(n_passes):
        own = asked.where(F.pmod(F.xxhash64("query_id"), F.lit(n_passes)) == number)
        rarity = F.log((2 * F.lit(n_documents) + 2) / (2 * F.col("n_documents") + 1))
        weighted = stored(own.join(term_frequencies(index, own.select("term")), "term")
                          .select("query_id", "term", F.floor(1000 * rarity).cast("bigint").alias("weight"),
                                  F.lit(0).cast("bigint").alias("least")), "query-weights")
        first = stored(search_shards(index.where(is_first), weighted, n_documents, n_words, top), "first-matches")
        limits = (first.withColumn("place", F.row_number().over(best)).where(F.col("place") == top)
                  .select("query_id", F.col("score").alias("limit")))
        limited = weighted.join(limits, "query_id", "left").withColumn("least", F.coalesce("limit", "least"))
        rest = search_shards(index.where(~is_first), limited, n_documents, n_words, top)
        found = first.union(rest).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
        results.append(found.select("query_id", "rank", "doc_id", "score"))
        if n_passes > 1:
            results[-1] = stored(results[-1], "best-matches")
    out = results[0]
    for more in results[1:]:
        out = out.union(more)
    return out
