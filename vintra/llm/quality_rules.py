"""Learned quality rules: an ordered list of threshold conditions that reject documents.

Rules are learned by sequential covering.  A rule grows one condition at a
time (a text ratio above or below a threshold) until it covers no good
document, is cut back on rows it has not seen, and is kept only if it stays
precise there.  The documents it covers leave the training rows, and the next
rule is learned from the rest.  The result is a Spark conditional expression
that people can read and edit.

Null and empty texts have no words: all their counts are 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintra.llm.text_arrays import Texts, in_repeated_windows, mixed, repeated, texts_of

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_capitals", "n_exclamations", "n_echo_words")
STATISTICS = "struct<" + ",".join(f"{name}:bigint" for name in COUNTS) + ">"

#: Labelled rows that rules are learned from at most, those with the smallest hash of their id.
MAX_LABELLED = 20_000
#: Share of the unseen covered rows that must be bad for a rule to be kept.
MIN_PRECISION = 0.9
#: Bad rows among the unseen ones that a rule must cover.
MIN_SUPPORT = 3
MAX_RULES = 12
MAX_CONDITIONS = 4
THRESHOLDS_PER_RATIO = 64

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
CAPITALS = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
FIRST_BYTES = (np.arange(256) & 0xC0) != 0x80  # one in each code point


def count_statistics(texts: Texts) -> dict[str, np.ndarray]:
    """The counts of ``COUNTS`` for each text."""
    n_words = np.diff(texts.word_offsets)
    owner = np.repeat(np.arange(len(texts)), n_words)
    words = texts.hashes(*texts.words)
    in_window = in_repeated_windows(words, owner)
    echo = np.zeros(len(words), dtype=bool)
    echo[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])

    begins, ends, line_owner = texts.lines
    worded = np.searchsorted(texts.words[0], ends) > np.searchsorted(texts.words[0], begins)
    begins, ends, line_owner = begins[worded], ends[worded], line_owner[worded]
    order, again = repeated(texts.hashes(begins, ends) ^ mixed(line_owner))

    def by_text(owners: np.ndarray) -> np.ndarray:
        return np.bincount(owners, minlength=len(texts))

    data = texts.data
    return {
        "n_words": n_words,
        "word_chars": texts.per_text(texts.is_word & FIRST_BYTES[data]),
        "n_symbols": texts.per_text(SYMBOLS[data]),
        "n_dup_lines": by_text(line_owner[order[again]]),
        "n_repeat_words": by_text(owner[in_window]),
        "n_lines": by_text(line_owner),
        "n_capitals": texts.per_text(CAPITALS[data]),
        "n_exclamations": texts.per_text(data == ord("!")),
        "n_echo_words": by_text(owner[echo]),
    }


def text_statistics(text: str | Column) -> Column:
    """Struct of word, line, symbol and repetition counts of a whole text (all bigint)."""

    def count(column: pa.Array) -> pa.Array:
        parts = [count_statistics(texts) for texts in texts_of(column)]
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate([np.zeros(0, np.int64), *(p[name] for p in parts)]).astype(np.int64))
             for name in COUNTS], names=list(COUNTS))

    count.__annotations__ = {"column": pa.Array, "return": pa.Array}
    # Marked so that a filter on the counts and their output share one evaluation.
    return F.arrow_udf(count, STATISTICS).asNondeterministic()(text)


def base_failed(stats: Column) -> Column:
    """Fewer than 50 words, or more than half of them in repeated three-word windows."""
    return ((stats["n_words"] < 50)
            | (100 * stats["n_repeat_words"] > 50 * stats["n_words"]))


def ratios(stats: Column) -> dict[str, Column]:
    """The text ratios that conditions test; 0 where there is nothing to divide by."""

    def share(part: Column, whole: Column) -> Column:
        return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))

    words = stats["n_words"]
    return {
        "symbols_per_word": share(stats["n_symbols"], words),
        "exclamations_per_word": share(stats["n_exclamations"], words),
        "capitals_per_char": share(stats["n_capitals"], stats["word_chars"]),
        "chars_per_word": share(stats["word_chars"], words),
        "duplicate_lines": share(stats["n_dup_lines"], stats["n_lines"]),
        "repeated_words": share(stats["n_repeat_words"], words),
        "echoed_words": share(stats["n_echo_words"], words),
    }


@dataclass(frozen=True)
class Condition:
    ratio: str
    above: bool
    threshold: float

    def covers(self, rows: pd.DataFrame) -> np.ndarray:
        values = rows[self.ratio].to_numpy()
        return values > self.threshold if self.above else values <= self.threshold

    def column(self, values: dict[str, Column]) -> Column:
        value = values[self.ratio]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def covered(rule: Rule, rows: pd.DataFrame) -> np.ndarray:
    out = np.ones(len(rows), dtype=bool)
    for condition in rule:
        out &= condition.covers(rows)
    return out


def grown(rows: pd.DataFrame, bad: np.ndarray, names: list[str]) -> Rule:
    """Add the condition with the largest information gain until only bad rows are covered."""
    rule: list[Condition] = []
    inside = np.ones(len(rows), dtype=bool)
    while len(rule) < MAX_CONDITIONS and (inside & ~bad).any():
        n_bad, n = (inside & bad).sum(), inside.sum()
        before = np.log2(n_bad / n)
        best = (1e-9, None)
        for name in names:
            values = rows[name].to_numpy()
            distinct = np.unique(values[inside])
            cuts = (distinct[1:] + distinct[:-1]) / 2
            if len(cuts) > THRESHOLDS_PER_RATIO:
                # The lowest and highest cuts stay: rare habits of bad texts show at the ends.
                cuts = cuts[np.unique(np.linspace(0, len(cuts) - 1, THRESHOLDS_PER_RATIO).astype(int))]
            order = np.argsort(values[inside])
            ranks = np.searchsorted(values[inside][order], cuts, side="right")
            bad_below = np.concatenate([[0], np.cumsum(bad[inside][order])])[ranks]
            for above, hits, total in ((True, n_bad - bad_below, n - ranks), (False, bad_below, ranks)):
                with np.errstate(divide="ignore", invalid="ignore"):
                    gain = np.where(hits > 0, hits * (np.log2(hits / total) - before), 0)
                if len(gain) and gain.max() > best[0]:
                    k = int(gain.argmax())
                    best = (gain[k], Condition(name, above, float(cuts[k])))
        if best[1] is None:
            break
        rule.append(best[1])
        inside &= best[1].covers(rows)
    return tuple(rule)


def pruned(rule: Rule, rows: pd.DataFrame, bad: np.ndarray) -> tuple[Rule, int, int]:
    """The prefix of ``rule`` that does best on unseen rows, with its bad and all covered rows."""
    best = ((-1.0, 0), (), 0, 0)
    for length in range(1, len(rule) + 1):
        hits = covered(rule[:length], rows)
        n_bad, n = int((hits & bad).sum()), int(hits.sum())
        worth = (n_bad - (n - n_bad)) / n if n else -1.0
        best = max(best, ((worth, -length), rule[:length], n_bad, n), key=lambda x: x[0])
    return best[1:]


def cover(rows: pd.DataFrame) -> list[Rule]:
    """Learn ordered rules for the bad rows.

    ``rows`` has the ratios, ``bad`` (bool) and ``unseen`` (bool: kept back for
    pruning).  Without bad rows there are no rules.
    """
    names = [c for c in rows.columns if c not in ("bad", "unseen")]
    rules: list[Rule] = []
    while len(rules) < MAX_RULES:
        unseen = rows["unseen"].to_numpy(dtype=bool)
        grow, prune = rows[~unseen], rows[unseen]
        bad = grow["bad"].to_numpy(dtype=bool)
        if not bad.any():
            break
        rule, n_bad, n = pruned(grown(grow, bad, names), prune, prune["bad"].to_numpy(dtype=bool))
        if not rule or n_bad < MIN_SUPPORT or n_bad < MIN_PRECISION * n:
            break
        rules.append(rule)
        rows = rows[~covered(rule, rows)]
    return rules


def learn_rules(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> list[Rule]:
    """Rules that recognise documents labelled ``quality`` 0.

    ``documents`` has doc_id and text, ``labels`` doc_id and quality; rows
    without a label are not used.  At most ``max_labelled`` labelled rows are
    read into the driver, as counts, not texts.
    """
    chosen = (labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    stats = F.col("stats")
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "quality", text_statistics("text").alias("stats"))
            .select("doc_id", (F.col("quality") == 0).alias("bad"),
                    (F.pmod(F.xxhash64(F.lit(3), "doc_id"), F.lit(3)) == 0).alias("unseen"),
                    *[c.alias(name) for name, c in ratios(stats).items()]).toPandas())
    return cover(rows.sort_values("doc_id", ignore_index=True).drop(columns="doc_id"))


def rejected_by(rules: list[Rule], stats: Column) -> Column:
    """Number (from 1) of the first rule that a document meets, 0 if none."""
    values = ratios(stats)
    out = None
    for number, rule in enumerate(rules, 1):
        test = rule[0].column(values)
        for condition in rule[1:]:
            test &= condition.column(values)
        out = F.when(test, number) if out is None else out.when(test, number)
    return F.lit(0) if out is None else out.otherwise(0)


def apply_rules(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """``documents`` with a struct column ``quality_check`` after its own columns.

    The struct holds the text counts, ``base_failed``, ``rule`` (number of the
    rule that rejects the row, 0 if none) and ``kept``.  A column of that name
    in the input is replaced.
    """
    stats = F.col("quality_check")
    return (documents.withColumn("quality_check", text_statistics("text"))
            .withColumn("quality_check", F.struct(
                *[stats[name].alias(name) for name in COUNTS],
                base_failed(stats).alias("base_failed"), rejected_by(rules, stats).alias("rule"),
                (~base_failed(stats) & (rejected_by(rules, stats) == 0)).alias("kept"))))
