"""Link documents whose sets of word shingles overlap by a given percentage or more.

Documents with equal sets are one row of the join.  From 90 per cent on, two
linked sets differ in at most a nineteenth of their joint size, so when both are
cut into one part more than that by shingle hash, some part is equal in both.
The hashes of the parts put every two sets that may link into one cluster, and
sets that share only common phrases stay apart.

Below 90 per cent parts would be so small that common phrases fill them.  There
a set can miss only so many of its shingles in another one, so the two share one
of their rarest shingles, as many as may be missing and one more.  Sets with more
shingles of their own than may be missing link with nothing.

Inside a cluster the overlaps of all sets are one sparse matrix product, of the
sets by shingle incidence with its transpose, added up over blocks of
shingles.  Pairs that can no longer reach the overlap that their sizes demand
are discarded on the way.  Large clusters are cut into blocks of rows, and
every two blocks meet in a task of their own.  Tasks return only as many links
as it takes to connect what is linked.

Null, empty and white-space texts have no shingles and link with nothing.
Texts of fewer words than a shingle are one shingle.  Rows without a doc_id take no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintra.llm.components import connected_components
from vintra.llm.tables import stored
from vintra.llm.text_arrays import Texts, mixed, ngrams, texts_of

#: Sets that meet in one task, about.
BLOCK_ROWS = 1000
#: Shingles whose incidence is multiplied at once.
BLOCK_SHINGLES = 4096
#: Cluster members, of some 50 bytes each, that are sent to every executor at most.
BROADCAST_ROWS = 1_000_000

SHINGLE_WORDS = 3
PERCENT = 90
#: From this percentage on, sets are cut into parts.
PARTS_PERCENT = 90

#: Below it, sets are compared by one shingle in so many.
ONE_IN = 3

#: Sizes up to which sets are cut into the same number of parts.
BANDS = np.unique(np.floor(9 * 1.5 ** np.arange(60)).astype(np.int64))


def shingle_sets(texts: Texts, shingle_words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, sorted within the text, and how many each has."""
    words, offsets = texts.hashes(*texts.words, lower=True), texts.word_offsets
    n_words = np.diff(offsets)
    owner = np.repeat(np.arange(len(texts)), n_words)
    found, owners = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    if len(words) >= shingle_words:
        first = owner[:len(words) - shingle_words + 1]
        inside = first == owner[shingle_words - 1:]
        found, owners = ngrams(words, shingle_words)[inside], first[inside]
    short = np.flatnonzero((n_words > 0) & (n_words < shingle_words))
    if len(short):
        whole = mixed(n_words[short].astype(np.uint64))
        for i in range(shingle_words - 1):
            has = n_words[short] > i
            whole[has] = mixed(words[offsets[short[has]] + i] + whole[has])
        at = np.searchsorted(owners, short)
        found, owners = np.insert(found, at, whole), np.insert(owners, at, short)
    ends = np.searchsorted(owners, np.arange(len(texts) + 1))
    for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
        found[a:b].sort()
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:] != found[:-1]) | (owners[1:] != owners[:-1])
    return found[new], np.bincount(owners[new], minlength=len(texts))


def part_keys(shingles: np.ndarray, sizes: np.ndarray, band: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the parts of each set, cut as for sets of ``band``, and how many keys each has."""
    differing = 2 * BANDS[band] // 19
    spare = 2 + differing // 50
    parts = differing + 1 + spare
    owner = np.repeat(np.arange(len(sizes)), sizes)
    # Parts are ranges of the hash, so they are contiguous in a sorted set.
    part = ((shingles >> np.uint64(32)) * parts[owner].astype(np.uint64)) >> np.uint64(32)
    start = np.ones(len(shingles), dtype=bool)
    start[1:] = (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])
    start = np.flatnonzero(start)
    if not len(start):
        return np.zeros(0, np.uint64), np.zeros(len(sizes), np.int64)
    label = mixed(band[owner[start]].astype(np.uint64) << np.uint64(40) | part[start])
    keys, owners = mixed(np.add.reduceat(mixed(shingles), start) ^ label), owner[start]
    filled = np.bincount(owners, minlength=len(sizes))
    # Two linked sets agree in more than ``spare`` parts.  All of those can be empty only if
    # both sets have so many empty parts, and such sets meet under a key of their own.
    sparse = np.flatnonzero((parts - filled > spare) & (sizes > 0))
    at = np.searchsorted(owners, sparse)
    return (np.insert(keys, at, mixed(band[sparse].astype(np.uint64) + np.uint64(1 << 63))),
            filled + np.bincount(sparse, minlength=len(sizes)))


def all_part_keys(shingles: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the parts of each set in all bands where it may link, and the set that each is of."""
    band = np.searchsorted(BANDS, sizes)
    keys, counts = part_keys(shingles, sizes, band)
    # A set within 90 per cent of the next band's sizes may link with sets there.
    near = (10 * sizes // 9 > BANDS[band]) & (sizes > 0)
    more, more_counts = part_keys(shingles[np.repeat(near, sizes)], sizes[near], band[near] + 1)
    return np.concatenate([keys, more]), np.concatenate([np.repeat(np.arange(len(sizes)), counts),
                                                         np.repeat(np.flatnonzero(near), more_counts)])


def some_shingles(shingles: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of each set whose hash is divisible by ``ONE_IN``, and the set that each is of.

    Sets that may miss all of those in a set they link with give all their shingles.
    """
    owner = np.repeat(np.arange(len(sizes)), sizes)
    chosen = shingles % np.uint64(ONE_IN) == 0
    few = np.bincount(owner[chosen], minlength=len(sizes)) <= (100 - percent) * sizes // 100
    taken = chosen | few[owner]
    return shingles[taken], owner[taken]


def signatures(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Per document: doc_id, n_shingles, a 128-bit hash of its set (set1, set2) and its keys."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch.column(1)):
                shingles, sizes = shingle_sets(texts, shingle_words)
                ends = np.concatenate([[0], np.cumsum(sizes)])
                sums = [np.concatenate([[0], np.cumsum(mixed(shingles ^ np.uint64(salt)))]).astype(np.uint64)
                        for salt in (1, 2)]
                set1, set2 = (s[ends[1:]] - s[ends[:-1]] for s in sums)
                keys, owner = (all_part_keys(shingles, sizes) if percent >= PARTS_PERCENT
                               else some_shingles(shingles, sizes, percent))
                order = np.argsort(owner, kind="stable")
                offsets = np.searchsorted(owner[order], np.arange(len(texts) + 1)).astype(np.int32)
                keys = pa.ListArray.from_arrays(
                    pa.array(offsets), pa.array(keys[order].view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first_row, len(texts)), pa.array(sizes.astype(np.int64)),
                     pa.array(set1.view(np.int64)), pa.array(set2.view(np.int64)), keys],
                    names=["doc_id", "n_shingles", "set1", "set2", "keys"])

    return (documents.select(F.col("doc_id").cast("bigint"), "text")
            .mapInArrow(sign, "doc_id bigint, n_shingles bigint, set1 bigint, set2 bigint, keys array<bigint>"))


def linked_pairs(sizes: np.ndarray, owner: np.ndarray, column: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Matrix of which sets link, from their sizes and the incidence (owner, column) of shared shingles."""
    n = len(sizes)
    needed = -(-percent * (sizes[:, None] + sizes[None, :]) // (100 + percent))
    overlap = np.zeros((n, n), dtype=np.int64)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    left = np.bincount(owner, minlength=n)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, BLOCK_SHINGLES):
        a, b = np.searchsorted(column, (first, first + BLOCK_SHINGLES))
        block = np.zeros((n, min(BLOCK_SHINGLES, int(column[-1]) + 1 - first)), dtype=np.float32)
        block[owner[a:b], column[a:b] - first] = 1
        overlap += (block @ block.T).astype(np.int64)
        left = left - np.bincount(owner[a:b], minlength=n)
        if not np.triu(overlap + np.minimum(left[:, None], left[None, :]) >= needed, 1).any():
            break
    return overlap >= needed


def spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """Enough of the links to connect what they connect."""
    links, todo = [], np.ones(len(linked), dtype=bool)
    for root in range(len(linked)):
        if not todo[root]:
            continue
        todo[root], front = False, [root]
        while front:
            node = front.pop()
            new = np.flatnonzero(linked[node] & todo)
            todo[new] = False
            links += [(node, int(i)) for i in new]
            front += new.tolist()
    return links


def links_in_cluster(ids: np.ndarray, shingles: np.ndarray, sizes: np.ndarray,
                     percent: int = PERCENT) -> list[tuple[int, int]]:
    """Spanning links (u, v) among the sets of one cluster."""
    _, column, count = np.unique(shingles, return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    shared = count[column] > 1
    _, column = np.unique(column[shared], return_inverse=True)
    linked = linked_pairs(sizes, owner[shared], column, percent)
    return [(int(ids[a]), int(ids[b])) for a, b in spanning_links(linked)]


def links(members: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Links (u, v) among ``members`` (doc_id, text, cluster, block, bucket)."""

    def multiply(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cluster", "ascending"), ("block", "ascending")]).combine_chunks()
        ids = table["doc_id"].to_numpy()
        group = np.stack([table["cluster"].to_numpy(), table["block"].to_numpy()])
        parts = [shingle_sets(t, shingle_words) for t in texts_of(table["text"].combine_chunks())]
        shingles, sizes = (np.concatenate(p) for p in zip(*parts))
        ends = np.concatenate([[0], np.cumsum(sizes)])
        starts = np.flatnonzero(np.concatenate([[True], (group[:, 1:] != group[:, :-1]).any(axis=0)]))
        found = []
        for a, b in zip(starts, np.append(starts[1:], len(ids))):
            found += links_in_cluster(ids[a:b], shingles[ends[a]:ends[b]], sizes[a:b], percent)
        u, v = zip(*found) if found else ((), ())
        return pa.table({"u": pa.array(u, pa.int64()), "v": pa.array(v, pa.int64())})

    return members.groupBy("bucket").applyInArrow(multiply, "u bigint, v bigint")


def rarest(keys: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """The ``keys`` (doc_id, key) of which every two linked sets share one.

    ``sizes`` (doc_id, n_shingles, n_keys) joins late, so that the many keys stay narrow.
    """
    often = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    own = Window.partitionBy("doc_id")
    missing = F.floor((100 - percent) * F.col("n_shingles") / 100)
    placed = (keys.join(often, "key").withColumn("n_shared", F.count("*").over(own))
              .withColumn("place", F.row_number().over(own.orderBy("n", "key"))))
    return (placed.join(sizes, "doc_id")
            # A set that gives all its shingles may share any of them.
            .where((F.col("n_keys") == F.col("n_shingles"))
                   | (F.col("n_keys") - F.col("n_shared") + F.col("place") <= missing + 1))
            .select("doc_id", "key"))


def without_repeated_sets(some: DataFrame, firsts: DataFrame) -> DataFrame:
    """Documents of ``some`` that are the first with their set; their keys are not moved while few are left out."""
    same = ["doc_id", "set1", "set2"]
    repeated = stored(some.select(*same).join(firsts, ["set1", "set2"]).where("doc_id <> first_id").select(*same),
                      "repeated-sets")
    return some.join(F.broadcast(repeated) if repeated.count() <= BROADCAST_ROWS else repeated, same, "left_anti")


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Per document: doc_id, n_shingles, and component_id, the smallest doc_id reachable by links.

    Documents link if ``percent`` of their joint shingles, each of ``shingle_words`` words, are in both.
    """
    signed = stored(signatures(documents, shingle_words, percent), "shingle-signatures")
    some = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    firsts = stored(some.groupBy("set1", "set2").agg(F.min("doc_id").alias("first_id")), "distinct-sets")

    single = without_repeated_sets(some, firsts)
    keys = single.select("doc_id", F.explode("keys").alias("key"))
    if percent < PARTS_PERCENT:
        # Rows that repeat a doc_id with another text count as one set here, the larger one.
        counts = single.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"), F.max(F.size("keys")).alias("n_keys"))
        keys = stored(rarest(keys, counts, percent), "rarest-shingles")
    shared = (keys.groupBy("key").agg(F.min("doc_id").alias("hub"), F.count("*").alias("n"))
              .where("n > 1").select("key", "hub"))
    candidates = (keys.join(shared, "key").where("doc_id <> hub")
                  .select(F.col("doc_id").alias("u"), F.col("hub").alias("v")))
    clusters = connected_components(candidates)
    clusters = stored(clusters.union(clusters.select("component", "component").distinct())
                      .toDF("member", "cluster"), "clusters")

    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("n_blocks"))
    n_buckets = clusters.count() // BLOCK_ROWS + 1
    # Each member goes to every pair of row blocks that its own block is in; most clusters have one.
    own = F.pmod(F.xxhash64("member"), F.col("n_blocks"))
    placed = (clusters.join(sizes, "cluster").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n_blocks") - 1)))
              .withColumn("block", F.least("own", "other") * F.col("n_blocks") + F.greatest("own", "other"))
              .withColumn("bucket", F.when(F.col("n_blocks") == 1, F.pmod(F.xxhash64("cluster"), F.lit(n_buckets)))
                          .otherwise(F.xxhash64("cluster", "block"))))
    placed = stored(placed, "cluster-blocks")
    if placed.count() <= BROADCAST_ROWS:
        # Spares the shuffle of all texts that are in no cluster.
        placed = F.broadcast(placed)
    members = (documents.select(F.col("doc_id").cast("bigint"), "text")
               .join(placed, F.col("doc_id") == F.col("member"))
               .select("doc_id", "text", "cluster", "block", "bucket"))
    components = connected_components(links(members, shingle_words, percent))

    same = signed.select("doc_id", "n_shingles", "set1", "set2").join(
        firsts, ["set1", "set2"], "left").withColumn(
        "first_id", F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("first_id")))
    return same.join(components, F.col("first_id") == F.col("id"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id"))
