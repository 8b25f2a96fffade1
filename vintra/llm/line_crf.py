"""Document quality from a conditional random field over lines.

Every line is good or bad.  How it looks, and how its neighbours look, speaks
for one or the other, and lines next to each other tend to agree.  The model is
a linear chain with two labels; its weights are learned from documents whose
lines all carry the document's label.  Forward and backward messages give each
line's probability of being good, and their mean, weighted by line length, is
the document's quality.

Null and empty texts are one empty line and get a score like any other.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintra.llm.text_arrays import Texts, in_repeated_windows, mixed, repeated, running_sum, texts_of

#: Labelled documents that the model is fitted on at most, those with the smallest hash of their id.
MAX_LABELLED = 6000
#: Lines that they have together at most.  Documents with over a tenth of that are not used for fitting.
MAX_LINES = 300_000
STEPS = 300
RATE = 0.15
SHRINKAGE = 1e-3

ALPHABET = np.arange(256)
KINDS = (
    np.isin(ALPHABET, list(b"#*$%&|<>")),
    (ALPHABET >= ord("A")) & (ALPHABET <= ord("Z")),
    (ALPHABET >= ord("0")) & (ALPHABET <= ord("9")),
    np.isin(ALPHABET, list(b"!?")),
    np.isin(ALPHABET, list(b".,;:")),
)
N_LOOKS = 2 * len(KINDS) + 6
N_FEATURES = 3 * N_LOOKS + 3


def line_features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of each line with its neighbours', its text's number, and its weight."""
    begin, end, owner = texts.lines
    size = end - begin
    first_word, last_word = (np.searchsorted(texts.words[0], x) for x in (begin, end))
    n_words = last_word - first_word
    words = texts.hashes(*texts.words)
    word_owner = np.repeat(np.arange(len(texts)), np.diff(texts.word_offsets))
    in_windows = running_sum(in_repeated_windows(words, word_owner))
    echo = np.zeros(len(words), dtype=bool)
    echo[1:] = (words[1:] == words[:-1]) & (word_owner[1:] == word_owner[:-1])
    echoes = running_sum(echo)
    order, again = repeated(texts.hashes(begin, end) ^ mixed(owner))
    seen = np.zeros(len(begin))
    seen[order[again]] = 1

    chars, some_words = np.maximum(size, 1), np.maximum(n_words, 1)
    looks = np.zeros((len(begin), N_LOOKS), dtype=np.float32)
    for i, kind in enumerate(KINDS):
        sums = running_sum(kind[texts.data])
        found = sums[end] - sums[begin]
        looks[:, 2 * i], looks[:, 2 * i + 1] = found / chars, found > 0
    looks[:, -6] = np.log1p(n_words) / 5
    looks[:, -5] = np.minimum(size / some_words, 40) / 10
    looks[:, -4] = (in_windows[last_word] - in_windows[first_word]) / some_words
    looks[:, -3] = np.sqrt((echoes[last_word] - echoes[first_word]) / some_words)
    looks[:, -2] = seen * (n_words > 0)
    looks[:, -1] = n_words == 0

    starts = np.concatenate([[True], owner[1:] != owner[:-1]])
    ends = np.append(starts[1:], True)
    before, after = np.roll(looks, 1, axis=0), np.roll(looks, -1, axis=0)
    before[starts], after[ends] = 0, 0
    edges = np.stack([starts, ends, np.ones(len(begin))], axis=1).astype(np.float32)
    return np.concatenate([looks, before, after, edges], axis=1), owner, size + 1.0


@dataclass
class Chains:
    """Lines of many documents, arranged so that the n-th lines of all documents are together."""

    place: np.ndarray   # where each line goes
    widths: np.ndarray  # how many documents have an n-th line

    @classmethod
    def of(cls, owner: np.ndarray) -> Chains:
        counts = np.bincount(owner)
        rank = np.empty(len(counts), dtype=np.int64)
        rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
        number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        widths = np.bincount(number)
        return cls((np.cumsum(widths) - widths)[number] + rank[owner], widths)


def passed_on(message: np.ndarray, agree: np.ndarray) -> np.ndarray:
    """Log-odds of good for a line, given those of its neighbour; ``agree`` is for (good, bad) pairs."""
    return np.logaddexp(message + agree[0], 0) - np.logaddexp(message, agree[1])


def messages(evidence: np.ndarray, chains: Chains, agree: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds that reach each line from the lines before it and after it (in the order of ``chains``)."""
    ends = np.cumsum(chains.widths)
    starts = ends - chains.widths
    forward, backward = np.zeros(len(evidence)), np.zeros(len(evidence))
    for n in range(1, len(ends)):
        a, b, width = starts[n - 1], starts[n], chains.widths[n]
        forward[b:b + width] = passed_on(forward[a:a + width] + evidence[a:a + width], agree)
    for n in range(len(ends) - 1, 0, -1):
        a, b, width = starts[n - 1], starts[n], chains.widths[n]
        backward[a:a + width] = passed_on(backward[b:b + width] + evidence[b:b + width], agree)
    return forward, backward


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


@dataclass
class LineModel:
    weights: np.ndarray  # of the features, for good
    agree: np.ndarray    # for two good neighbours, and for two bad ones

    def line_probabilities(self, features: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Each line's probability of being good."""
        chains = Chains.of(owner)
        evidence = np.empty(len(features))
        evidence[chains.place] = features @ self.weights
        forward, backward = messages(evidence, chains, self.agree)
        return sigmoid(forward + evidence + backward)[chains.place]

    def scores(self, texts: Texts) -> np.ndarray:
        features, owner, weight = line_features(texts)
        good = self.line_probabilities(features, owner)
        return np.bincount(owner, good * weight) / np.bincount(owner, weight)


def fit(features: np.ndarray, owner: np.ndarray, good: np.ndarray) -> LineModel:
    """Weights that make the lines' labels ``good`` (0 or 1) likeliest, by gradient steps."""
    chains = Chains.of(owner)
    x, y = np.empty_like(features, dtype=np.float64), np.empty(len(good))
    x[chains.place], y[chains.place] = features, good
    ends = np.cumsum(chains.widths)
    starts = ends - chains.widths
    second = np.arange(chains.widths[0], len(y))  # all lines but the first ones
    first = np.concatenate([np.zeros(0, np.int64), *(
        starts[n - 1] + np.arange(chains.widths[n]) for n in range(1, len(ends)))])
    # Each document counts once, however many lines it has, and good and bad ones weigh the same.
    share = np.empty(len(y))
    share[chains.place] = 1 / np.bincount(owner)[owner]
    for label in (0, 1):
        share[y == label] /= max(share[y == label].sum(), 1e-9)

    values = np.zeros(x.shape[1] + 2)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        weights, agree = values[:-2], values[-2:]
        evidence = x @ weights
        forward, backward = messages(evidence, chains, agree)
        gradient = np.zeros_like(values)
        gradient[:-2] = x.T @ (share * (y - sigmoid(forward + evidence + backward)))
        left, right = (forward + evidence)[first], (evidence + backward)[second]
        both = np.stack([left + right + agree[0], np.broadcast_to(agree[1], left.shape), left, right])
        chance = np.exp(both - both.max(axis=0, initial=0))
        chance /= chance.sum(axis=0)
        gradient[-2] = (share[second] * (y[first] * y[second] - chance[0])).sum()
        gradient[-1] = (share[second] * ((1 - y[first]) * (1 - y[second]) - chance[1])).sum()
        gradient -= SHRINKAGE * values
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        values = values + RATE * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return LineModel(values[:-2], values[-2:])


def packed_features(text: str | Column) -> Column:
    """The line features of a text as 32-bit floats in a binary value."""

    def pack(column: pa.Array) -> pa.Array:
        out = []
        for texts in texts_of(column):
            features, owner, _ = line_features(texts)
            ends = np.searchsorted(owner, np.arange(len(texts) + 1))
            out += [features[a:b].astype("<f4").tobytes() for a, b in zip(ends[:-1], ends[1:])]
        return pa.array(out, pa.binary())

    pack.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(pack, "binary")(text)


def fitting_sample(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED,
                   max_lines: int = MAX_LINES) -> DataFrame:
    """Rows of ``labels`` (doc_id, quality) to fit on, in the order of their ids' hashes until a limit is reached."""
    chosen = (labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    n_lines = F.coalesce(F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))), F.lit(0)) + 1
    sizes = (documents.join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.sum(n_lines).alias("n_lines"))
             .where(F.col("n_lines") <= max_lines // 10))
    # One task adds up the sizes, of which there are no more than labels chosen.
    so_far = F.sum("n_lines").over(Window.orderBy(F.xxhash64("doc_id"), "doc_id"))
    return chosen.join(sizes.withColumn("so_far", so_far).where(F.col("so_far") <= max_lines), "doc_id", "left_semi")


def fit_line_model(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED,
                   max_lines: int = MAX_LINES) -> LineModel:
    """Fit on the labelled documents (``labels``: doc_id and quality, 1 for good).

    At most ``max_labelled`` documents of ``max_lines`` lines together are used,
    and the driver gets numbers for their lines, some 200 bytes each, not their
    texts.  Without labels every score is 0.5.
    """
    chosen = fitting_sample(documents, labels, max_labelled, max_lines)
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "quality", packed_features("text").alias("lines")).toPandas()
            .sort_values("doc_id"))
    if rows.empty:
        return LineModel(np.zeros(N_FEATURES), np.zeros(2))
    lines = [np.frombuffer(x, dtype="<f4").reshape(-1, N_FEATURES) for x in rows["lines"]]
    owner = np.repeat(np.arange(len(lines)), [len(x) for x in lines])
    return fit(np.concatenate(lines), owner, rows["quality"].to_numpy(dtype=float)[owner])


def quality_score(text: str | Column, model: LineModel) -> Column:
    """A text's quality between 0 and 1 (double)."""

    def score(column: pa.Array) -> pa.Array:
        parts = [model.scores(texts) for texts in texts_of(column)]
        return pa.array(np.concatenate([np.zeros(0), *parts]), pa.float64())

    score.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(score, "double").asNondeterministic()(text)
