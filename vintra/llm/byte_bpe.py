"""Encode texts with a byte-level BPE vocabulary, and decode the ids again.

A text is split by the vocabulary's pattern.  The distinct pieces that a worker
has not met before are laid out as rows of numpy matrices, one matrix for each
range of lengths, padded at the right.  In each round every row merges its
leftmost pair of lowest rank and closes the gap, and rows where nothing merges
leave the matrix.  Ranks of pairs come from a hash table in two numpy arrays.
Pieces above ``WIDEST`` bytes merge by a queue instead, because their number of
rounds grows with their length.

A null text is encoded like an empty one: no ids.  Strings of special tokens
are ordinary text.  Null ids are decoded to no bytes; ids outside the
vocabulary are an error.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from vintra.llm.text_arrays import running_sum

#: How vocabularies of this family split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: No piece has white space after other characters, so a text can be cut there before it is split.
STRETCH = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")

#: Widths of the matrices.
WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256)
WIDEST = WIDTHS[-1]
#: Cells of one matrix.
CELLS = 1 << 20
#: Characters that are encoded at once, and characters of distinct stretches that a worker remembers.
PART_CHARACTERS = 1 << 20
REMEMBERED = 1 << 22
NO_RANK = np.iinfo(np.int32).max
EMPTY = -1

DIGESTS = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"


class Ragged:
    """Arrays of different sizes, end to end."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray) -> None:
        self.values, self.sizes, self.starts = values, sizes, running_sum(sizes)

    @classmethod
    def joined(cls, parts: list[Ragged]) -> Ragged:
        return cls(np.concatenate([p.values for p in parts]), np.concatenate([p.sizes for p in parts]))

    def take(self, rows: np.ndarray) -> Ragged:
        """The arrays numbered ``rows``, in that order."""
        sizes = self.sizes[rows]
        shift = self.starts[rows] - np.cumsum(sizes) + sizes
        return Ragged(self.values[np.arange(sizes.sum()) + np.repeat(shift, sizes)], sizes)


class PairTable:
    """Hash table from two neighbouring token ids to the id, which is also the rank, of their union."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        rows = [(ranks[token[:k]], ranks[token[k:]], rank) for token, rank in ranks.items()
                for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks]
        left, right, rank = np.array(rows, dtype=np.int64).reshape(-1, 3).T
        self.shift = np.uint64(64 - max(4, int(8 * len(rows) + 1).bit_length()))
        self.keys = np.full(1 << (64 - int(self.shift)), EMPTY, dtype=np.int64)
        self.ranks = np.full(len(self.keys), NO_RANK, dtype=np.int32)
        keys = left << 32 | right
        slots = self.slots(keys)
        while len(keys):
            free = self.keys[slots] == EMPTY
            # Of several keys for one free slot the last is written; the others move on.
            self.keys[slots[free]] = keys[free]
            done = self.keys[slots] == keys
            self.ranks[slots[done]] = rank[done]
            keys, rank, slots = keys[~done], rank[~done], (slots[~done] + 1) % len(self.keys)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the pairs, NO_RANK where a pair doesn't merge."""
        keys = left.astype(np.int64) << 32 | right
        slots = self.slots(keys)
        there = self.keys[slots]
        out = np.where(there == keys, self.ranks[slots], np.int32(NO_RANK))
        todo = np.flatnonzero((there != keys) & (there != EMPTY))
        while len(todo):
            slots[todo] = (slots[todo] + 1) % len(self.keys)
            there = self.keys[slots[todo]]
            hit = there == keys[todo]
            out[todo[hit]] = self.ranks[slots[todo[hit]]]
            todo = todo[~hit & (there != EMPTY)]
        return out


class Vocabulary:
    """A rank file in memory: token bytes by id, and the pairs that merge."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        import regex

        self.ranks, self.pairs = ranks, PairTable(ranks)
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.known_ids = np.array([len(t) > 0 for t in tokens])
        self.tokens = Ragged(np.frombuffer(b"".join(tokens), dtype=np.uint8), np.array([len(t) for t in tokens]))
        self.forget()

    @cached_property
    def decimals(self) -> Ragged:
        """Each id as a decimal number and a comma."""
        numbers = [b"%d," % i for i in range(len(self.known_ids))]
        return Ragged(np.frombuffer(b"".join(numbers), dtype=np.uint8), np.array([len(n) for n in numbers]))

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}  # of remembered stretches
        self.known = Ragged(np.zeros(0, np.int32), np.zeros(0, np.int64))  # their ids
        self.held = 0  # characters

    def merged_rows(self, pieces: list[bytes], width: int) -> Ragged:
        """Ids of ``pieces``, each of 2 to ``width`` bytes."""
        sizes = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        filled = np.arange(width) < sizes[:, None]
        ids = np.zeros((len(pieces), width), dtype=np.int32)
        ids[filled] = self.byte_ids[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        ranks = np.full((len(pieces), width), NO_RANK, dtype=np.int32)  # of each cell with the next
        row, column = np.nonzero(filled[:, 1:])
        ranks[row, column] = self.pairs.rank(ids[row, column], ids[row, column + 1])
        merged, merged_sizes, owner = np.zeros_like(ids), sizes.copy(), np.arange(len(pieces))
        while len(owner):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(owner)), at]
            going = best != NO_RANK
            if not going.all():
                merged[owner[~going], :ids.shape[1]] = ids[~going]
                merged_sizes[owner[~going]] = sizes[~going]
                owner, sizes, at, best = owner[going], sizes[going], at[going], best[going]
                width = int(sizes.max(initial=1))
                ids, ranks = ids[going, :width], ranks[going, :width]
            rows, sizes = np.arange(len(owner)), sizes - 1
            ids[rows, at] = best
            # Close the gap behind the merged pair; the last cell becomes padding.
            moved = np.arange(width - 1) > at[:, None]
            for cells in (ids, ranks):
                np.copyto(cells[:, :-1], cells[:, 1:].copy(), where=moved)
            ranks[:, -1] = NO_RANK
            ranks[rows, at] = NO_RANK
            for first in (at, at - 1):
                pair = np.flatnonzero((first >= 0) & (first + 1 < sizes))
                first = first[pair]
                ranks[pair, first] = self.pairs.rank(ids[pair, first], ids[pair, first + 1])
        return Ragged(merged[np.arange(merged.shape[1]) < merged_sizes[:, None]], merged_sizes)

    def merged_queue(self, piece: bytes) -> np.ndarray:
        """Ids of one long piece: the same merges in the same order, taken from a queue."""
        ids = self.byte_ids[np.frombuffer(piece, dtype=np.uint8)]
        first = self.pairs.rank(ids[:-1], ids[1:])
        at = np.flatnonzero(first != NO_RANK)
        queue = list(zip(first[at].tolist(), at.tolist()))
        heapq.heapify(queue)
        tokens: list[bytes | None] = [piece[i:i + 1] for i in range(len(piece))]
        after, ahead = list(range(1, len(piece) + 1)), list(range(-1, len(piece) - 1))
        while queue:
            rank, i = heapq.heappop(queue)
            j = after[i]
            if tokens[i] is None or j == len(tokens) or self.ranks.get(tokens[i] + tokens[j]) != rank:
                continue  # one of the two has merged with another since
            tokens[i], tokens[j], after[i] = tokens[i] + tokens[j], None, after[j]
            if after[i] < len(tokens):
                ahead[after[i]] = i
            for a, b in ((ahead[i], i), (i, after[i])):
                if a >= 0 and b < len(tokens) and (new := self.ranks.get(tokens[a] + tokens[b])) is not None:
                    heapq.heappush(queue, (new, a))
        return np.array([self.ranks[t] for t in tokens if t is not None], dtype=np.int32)

    def encode_pieces(self, pieces: list[bytes]) -> Ragged:
        """Ids of each piece of the split pattern."""
        whole = np.fromiter((self.ranks.get(p, -1) for p in pieces), dtype=np.int32, count=len(pieces))
        sizes = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        single, long = np.flatnonzero(whole >= 0), np.flatnonzero((whole < 0) & (sizes > WIDEST))
        places, parts = [single], [Ragged(whole[single], np.ones(len(single), np.int64))]
        for i in long.tolist():
            ids = self.merged_queue(pieces[i])
            places.append(np.array([i]))
            parts.append(Ragged(ids, np.array([len(ids)])))
        for narrower, width in zip((0, *WIDTHS), WIDTHS):
            rows = np.flatnonzero((whole < 0) & (sizes > narrower) & (sizes <= width))
            for begin in range(0, len(rows), CELLS // width):
                places.append(rows[begin:begin + CELLS // width])
                parts.append(self.merged_rows([pieces[i] for i in places[-1].tolist()], width))
        return Ragged.joined(parts).take(np.argsort(np.concatenate(places)))

    def learn(self, stretches: list[str]) -> None:
        """Number new stretches and keep their ids."""
        pieces = [self.pattern.findall(s) for s in stretches]
        distinct = {p: i for i, p in enumerate(dict.fromkeys(chain.from_iterable(pieces)))}
        ids = self.encode_pieces([p.encode("utf-8", "surrogatepass") for p in distinct])
        counts = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        own = np.fromiter(map(distinct.__getitem__, chain.from_iterable(pieces)), dtype=np.int64, count=counts.sum())
        taken = ids.take(own)
        sizes = np.diff(running_sum(taken.sizes)[running_sum(counts)])
        self.numbers.update(zip(stretches, range(len(self.numbers), len(self.numbers) + len(stretches))))
        self.known = Ragged.joined([self.known, Ragged(taken.values, sizes)])
        self.held += sum(map(len, stretches))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``texts`` end to end, and where each text's begin and the last one's end."""
        stretches = [STRETCH.findall(text) for text in texts]
        if self.held > REMEMBERED:
            self.forget()
        self.learn(list(set().union(*stretches).difference(self.numbers)))
        counts = np.fromiter(map(len, stretches), dtype=np.int64, count=len(stretches))
        found = self.known.take(np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(stretches)),
                                            dtype=np.int64, count=counts.sum()))
        return found.values, running_sum(found.sizes)[running_sum(counts)]

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all ``ids`` end to end, and where the bytes of each range of ids begin and end."""
        if len(ids) and not (ids.min() >= 0 and ids.max() < len(self.known_ids) and self.known_ids[ids].all()):
            raise ValueError("ids outside the vocabulary")
        found = self.tokens.take(ids)
        return found.values, running_sum(found.sizes)[ends]


@lru_cache(maxsize=2)
def load_vocabulary(ranks_file: str) -> Vocabulary:
    with open(ranks_file, "rb") as lines:
        return Vocabulary({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def encoded_parts(column: pa.Array, vocabulary: Vocabulary) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids of the texts in ``column``, some texts at a time, as ``Vocabulary.encode`` gives them."""
    column = column.fill_null("")
    sizes, row = np.cumsum(pa.compute.utf8_length(column).to_numpy(zero_copy_only=False)), 0
    while row < len(column):
        before = sizes[row - 1] if row else 0
        end = max(row + 1, int(np.searchsorted(sizes, before + PART_CHARACTERS, side="right")))
        yield vocabulary.encode(column.slice(row, end - row).to_pylist())
        row = end


def encode(text: str | Column, ranks_file: str) -> Column:
    """Token ids (array of int) of each whole text."""

    def run(column: pa.Array) -> pa.Array:
        parts = [pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))
                 for ids, ends in encoded_parts(column, load_vocabulary(ranks_file))]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    run.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "array<int>")(text)


def round_trip_digests(text: str | Column, ranks_file: str) -> Column:
    """Encode each whole text, decode its ids again, and tell both apart by digests (``DIGESTS``).

    ``ids_sha256`` is that of the ids as decimal numbers with commas between,
    ``decoded_sha256`` that of the decoded bytes.  The ids themselves stay in the
    worker, so long texts cost the JVM no memory.
    """

    def run(column: pa.Array) -> pa.Array:
        vocabulary, counts, of_ids, of_bytes = load_vocabulary(ranks_file), [], [], []
        for ids, ends in encoded_parts(column, vocabulary):
            counts.append(np.diff(ends))
            numbers = vocabulary.decimals.take(ids)
            stops = running_sum(numbers.sizes)[ends]
            # Every number has a comma after it; a text's last one is left out.
            of_ids += digests(numbers.values, stops[:-1], np.maximum(stops[1:] - 1, stops[:-1]))
            data, stops = vocabulary.decode(ids, ends)
            of_bytes += digests(data, stops[:-1], stops[1:])
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate([np.zeros(0, np.int64), *counts]), pa.int64()),
             pa.array(of_ids, pa.string()), pa.array(of_bytes, pa.string())],
            names=["n_tokens", "ids_sha256", "decoded_sha256"])

    run.__annotations__ = {"column": pa.Array, "return": pa.Array}
    # Several columns are taken from the result; without this, each would encode the text again.
    return F.arrow_udf(run, DIGESTS).asNondeterministic()(text)


def digests(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> list[str]:
    """SHA-256 in lowercase hex of each range of the bytes ``data``."""
    view = memoryview(np.ascontiguousarray(data))
    return [sha256(view[a:b]).hexdigest() for a, b in zip(begins.tolist(), ends.tolist())]


def decode(ids: str | Column, ranks_file: str) -> Column:
    """The bytes that each array of token ids stands for."""

    def run(column: pa.Array) -> pa.Array:
        column = column.cast(pa.large_list(pa.int32()))
        if column.null_count:
            column = pa.array([x or [] for x in column.to_pylist()], pa.large_list(pa.int32()))
        offsets = column.offsets.to_numpy()
        own = column.values.slice(offsets[0], offsets[-1] - offsets[0])
        if own.null_count:
            raise ValueError("a token id is null")
        data, ends = load_vocabulary(ranks_file).decode(own.to_numpy(), offsets - offsets[0])
        return pa.Array.from_buffers(pa.large_binary(), len(column), [
            None, pa.py_buffer(np.ascontiguousarray(ends, dtype=np.int64)), pa.py_buffer(data)]).cast(pa.binary())

    run.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "binary")(ids)


def multilingual_ranks(folder: str | None = None) -> str:
    """The rank file for many languages in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
