"""Count a document's subword tokens without building them.

A text is cut before each space into pre-tokens that no vocabulary entry
crosses.  The distinct pre-tokens of a batch are laid end to end in one numpy
array of symbols.  In each round every pre-token merges its lowest-ranked pair,
the leftmost one on a tie, all at the same time; what is left when nothing
merges are its tokens.  Characters outside the vocabulary count one token for
each UTF-8 byte.  Counts of pre-tokens seen before come from a bounded memory.

A null or empty text has no tokens.
"""

from __future__ import annotations

import heapq
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
#: Pre-tokens longer than this merge one at a time, by a queue: rounds over the whole array would take too long.
LONG = 400
#: Symbols held in one array.
ARRAY_SYMBOLS = 1 << 20
#: Pre-tokens whose counts are remembered by a worker.
REMEMBERED = 1 << 20
NEVER = np.iinfo(np.int64).max


@dataclass
class Merges:
    """Vocabulary as arrays: which two symbols join, into what, and how early."""

    symbols: dict[str, int]
    pairs: np.ndarray   # left * len(symbols) + right, sorted
    ranks: np.ndarray   # lower joins first; equal ranks join from the left
    joined: np.ndarray
    bytes_each: np.ndarray  # tokens of a symbol that is never merged

    @classmethod
    def load(cls, model_file: str) -> Merges:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        scores = {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
                  if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        return cls.from_scores(scores)

    @classmethod
    def from_scores(cls, scores: dict[str, float]) -> Merges:
        """``scores`` maps vocabulary entries to scores; the highest joins first."""
        characters = dict.fromkeys(c for piece in scores for c in piece)
        symbols = {s: i for i, s in enumerate(dict.fromkeys([*characters, *scores]))}
        rank_of = {score: i for i, score in enumerate(sorted(set(scores.values()), reverse=True))}
        rows = sorted((symbols[piece[:k]] * len(symbols) + symbols[piece[k:]], rank_of[score], symbols[piece])
                      for piece, score in scores.items() for k in range(1, len(piece))
                      if piece[:k] in symbols and piece[k:] in symbols)
        pairs, ranks, joined = np.array(rows, dtype=np.int64).reshape(-1, 3).T
        each = np.array([1 if s in scores else len(s.encode()) for s in symbols], dtype=np.int64)
        return cls(symbols, np.ascontiguousarray(pairs), ranks, joined, each)

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of joining each ``left`` with its ``right``; NEVER if they don't join."""
        if not len(self.pairs):
            return np.full(len(left), NEVER), np.zeros(len(left), dtype=np.int64)
        key = left * len(self.symbols) + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        found = (self.pairs[at] == key) & (left >= 0) & (right >= 0)
        return np.where(found, self.ranks[at], NEVER), self.joined[at]


def merged_counts(merges: Merges, tokens: list[str]) -> np.ndarray:
    """Tokens of each of ``tokens``, all merging in step."""
    counts = np.zeros(len(tokens), dtype=np.int64)
    lengths = np.fromiter(map(len, tokens), dtype=np.int64, count=len(tokens))
    points = np.frombuffer("".join(tokens).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    distinct, inverse = np.unique(points, return_inverse=True)
    known = np.array([merges.symbols.get(chr(c), -1) for c in distinct], dtype=np.int64)
    # Unknown characters never merge; a negative symbol keeps their number of bytes.
    sizes = np.array([len(chr(c).encode("utf-8", "surrogatepass")) for c in distinct], dtype=np.int64)
    symbol = np.where(known >= 0, known, -sizes)[inverse]
    owner = np.repeat(np.arange(len(tokens)), lengths)

    def add(symbols: np.ndarray, owners: np.ndarray) -> None:
        each = np.where(symbols < 0, -symbols, merges.bytes_each[symbols])
        counts[:] += np.bincount(owners, weights=each, minlength=len(tokens)).astype(np.int64)

    def joins(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of each symbol at ``at`` with its right neighbour."""
        right = np.minimum(at + 1, len(symbol) - 1)
        rank, result = merges.look_up(symbol[at], symbol[right])
        return np.where((owner[at] == owner[right]) & (right > at), rank, NEVER), result

    rank, result = joins(np.arange(len(symbol)))
    while len(symbol):
        first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
        lowest = np.minimum.reduceat(rank, first)
        going = lowest != NEVER
        size = np.diff(np.append(first, len(symbol)))
        if not going.all():
            live = np.repeat(going, size)
            add(symbol[~live], owner[~live])
            symbol, owner, rank, result = symbol[live], owner[live], rank[live], result[live]
            lowest, size = lowest[going], size[going]
            if not len(symbol):
                break
        hits = np.flatnonzero(rank == np.repeat(lowest, size))
        hits = hits[np.concatenate([[True], owner[hits[1:]] != owner[hits[:-1]]])]
        symbol[hits] = result[hits]
        keep = np.ones(len(symbol), dtype=bool)
        keep[hits + 1] = False
        symbol, owner, rank, result = symbol[keep], owner[keep], rank[keep], result[keep]
        at = hits - np.arange(len(hits))
        before = at[at > 0] - 1
        for changed in (at, before):
            rank[changed], result[changed] = joins(changed)
    return counts


def queued_count(merges: Merges, token: str) -> int:
    """Tokens of one long pre-token: the same merges, taken from a queue."""
    symbol = [merges.symbols.get(c, -len(c.encode("utf-8", "surrogatepass"))) for c in token]
    after, ahead = list(range(1, len(symbol) + 1)), list(range(-1, len(symbol) - 1))
    ranks, results = merges.look_up(np.array(symbol[:-1]), np.array(symbol[1:]))
    queue = [(int(r), i, symbol[i], symbol[i + 1], int(j))
             for i, (r, j) in enumerate(zip(ranks, results)) if r != NEVER]
    heapq.heapify(queue)
    table = merges.pairs
    while queue:
        _, i, left, right, joined = heapq.heappop(queue)
        j = after[i]
        if symbol[i] != left or j >= len(symbol) or symbol[j] != right:
            continue
        symbol[i], symbol[j] = joined, None
        after[i] = after[j]
        if after[i] < len(symbol):
            ahead[after[i]] = i
        for a, b in ((ahead[i], i), (i, after[i])):
            if a >= 0 and b < len(symbol) and symbol[a] >= 0 and symbol[b] >= 0:
                key = symbol[a] * len(merges.symbols) + symbol[b]
                at = int(np.searchsorted(table, key))
                if at < len(table) and table[at] == key:
                    heapq.heappush(queue, (int(merges.ranks[at]), a, symbol[a], symbol[b], int(merges.joined[at])))
    return int(sum(-s if s < 0 else merges.bytes_each[s] for s in symbol if s is not None))


def pre_tokens(text: str) -> list[str]:
    """Pieces that start with the white-space mark; runs of spaces stay with what follows."""
    if not text:
        return []
    # Every space but the last of a run leaves an empty word; put such runs back together.
    words = text.replace(SPACE, " ").split(" ")
    if "" not in words:
        return words
    out, run = [], 0
    for word in words:
        if word:
            out.append(" " * run + word)
            run = 0
        else:
            run += 1
    if run:
        out.append(" " * (run - 1) + " ")
    return out


class Counts:
    """Token counts of pre-tokens, remembered up to a bound."""

    def __init__(self, merges: Merges) -> None:
        self.merges, self.known = merges, {}

    def learn(self, words: set[str]) -> None:
        long = [w for w in words if len(w) > LONG]
        self.known.update((w, queued_count(self.merges, SPACE + w.replace(" ", SPACE))) for w in long)
        short = [w for w in words if len(w) <= LONG]
        for begin in range(0, len(short), ARRAY_SYMBOLS // 10):
            part = short[begin:begin + ARRAY_SYMBOLS // 10]
            marked = [SPACE + w.replace(" ", SPACE) for w in part]
            self.known.update(zip(part, merged_counts(self.merges, marked).tolist()))

    def of(self, texts: list[str | None]) -> list[int]:
        words = [pre_tokens(text or "") for text in texts]
        distinct = set().union(*words)
        missing = distinct.difference(self.known)
        if missing:
            if len(self.known) + len(missing) > REMEMBERED:
                missing, self.known = distinct, {}
            self.learn(missing)
        get = self.known.__getitem__
        return [sum(map(get, own)) for own in words]


_counts: dict[str, Counts] = {}


def token_count(text: str | Column, model_file: str) -> Column:
    """Number of tokens (bigint) that the BPE model in ``model_file`` gives for a whole text."""

    def count(column: pa.Array) -> pa.Array:
        if model_file not in _counts:
            _counts[model_file] = Counts(Merges.load(model_file))
        out: list[int] = []
        for begin in range(0, len(column), 500):
            out += _counts[model_file].of(column.slice(begin, 500).to_pylist())
        return pa.array(out, pa.int64())

    count.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(count, "bigint")(text)


def model_path(folder: str | None = None) -> str:
    """The model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
