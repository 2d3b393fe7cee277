"""Toxicity by a weighted finite-state grammar over clauses.

A lexicon transducer reads words and marks insults, whose stems and weights
are learned from labelled texts, as well as verbs of violence, words of
intent, targets, negations and verbs of reported speech.  Four small
transducers are composed.  Three note what is negated, reported, or aimed at
someone.  The last finds threats, which take several words: intent and
violence ("will ... hurt"), or violence and its target ("hurt you").  A verb of
violence alone is none.  A text's score is a logistic function of the weights
of its matched clauses by these notes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermowire.llm import bytehash as B
from thermowire.llm.tables import read_table, stored
from thermowire.llm.text import folded, small_enough, split_words

#: Labelled texts that the lexicon and the weights are learned from, at most.
SAMPLE = 8_000
#: Letters of a stem: shortest and longest.
STEM = (3, 8)
#: A stem must stand in this many toxic texts, with at least this log odds ratio.
LEAST_TEXTS, LEAST_WEIGHT = 4, 2.5

#: Word lists in English, German, French and Spanish.
VIOLENCE = "kill murder stab hurt punish töte umbringen tuer tuerai matar mataré"
INTENTS = "will going gonna shall i'll we'll werde werden wird vais va allons voy vamos"
TARGETS = "you your yourself they them du dich dein ihr euch tu toi vous ton tú usted ustedes"
NEGATIONS = "not never isn't don't nicht kein keine niemals jamais aucun nunca tampoco"
REPORTS = "said says wrote quoted claimed sagte schrieb behauptete dit écrit déclaré dijo escribió afirmó"

#: Kinds of symbols.  The grammar writes THREAT where the words of a threat are complete; no word is one by itself.
PLAIN, INSULT, HARM, TARGET, NEGATION, REPORT, INTENT, THREAT = range(8)
#: Notes on a symbol, added to its kind.
NEGATED, REPORTED, AIMED = 8, 16, 32
_WORDS = {HARM: VIOLENCE, INTENT: INTENTS, TARGET: TARGETS, NEGATION: NEGATIONS, REPORT: REPORTS}
#: What the score adds for each figure of a text where labels do not tell otherwise.
PRIOR = np.array([1.0, 0.3, 0.3, -0.5, -0.5])

_WORD_BYTES = ~np.isin(np.arange(256), [b for b in range(128) if not chr(b).isalnum() and b != 39])
_CLAUSE_ENDS = np.isin(np.arange(256), list(b".,;:!?\n"))


@dataclass(frozen=True)
class Transducer:
    """``rules[state][kind]`` is the next state and the symbol written; kinds without a rule are copied, and notes stay."""

    rules: tuple[dict[int, tuple[int, int]], ...]

    def step(self, state: int, symbol: int) -> tuple[int, int]:
        kind = symbol & 7
        after, written = self.rules[state].get(kind, (state, kind))
        return after, written | (symbol & ~7)


def compose(first: Transducer, second: Transducer) -> Transducer:
    """One transducer that does what ``second`` does with the output of ``first``."""
    width = len(second.rules)
    rules = []
    for a in range(len(first.rules)):
        for b in range(width):
            row = {}
            for kind in range(8):
                next_a, written = first.step(a, kind)
                next_b, written = second.step(b, written)
                row[kind] = (next_a * width + next_b, written)
            rules.append(row)
    return Transducer(tuple(rules))


def _threats() -> Transducer:
    """Threats: violence up to four words after an intent, or a target up to two words after violence."""
    def onward(state: int) -> dict[int, tuple[int, int]]:
        return {kind: (state, kind) for kind in range(8)}

    harm, intent = {HARM: (2, PLAIN)}, {INTENT: (6, INTENT)}
    awaiting_target = [onward(k - 1) | {TARGET: (0, THREAT)} | harm | intent for k in (1, 2)]
    awaiting_harm = [onward(k - 1 if k > 3 else 0) | {HARM: (0, THREAT)} | intent for k in (3, 4, 5, 6)]
    return Transducer((harm | intent, *awaiting_target, *awaiting_harm))


def clause_grammar() -> Transducer:
    """Negation reaches three words on; reported speech and a target hold to the end of the clause."""
    def noted(state: int, note: int) -> dict[int, tuple[int, int]]:
        return {kind: (state, kind | note) for kind in (INSULT, HARM, TARGET)}

    negation = {NEGATION: (3, NEGATION)}
    negated = Transducer((
        negation, *({kind: (k - 1, kind) for kind in (PLAIN, REPORT, INTENT)} | noted(k - 1, NEGATED) | negation for k in (1, 2, 3))))
    reported = Transducer(({REPORT: (1, REPORT)}, noted(1, REPORTED)))
    aimed = Transducer(({TARGET: (1, TARGET | AIMED)}, noted(1, AIMED)))
    return compose(compose(compose(negated, reported), aimed), _threats())


class Lexicon:
    """Symbols and weights of words, looked up by the hashes of their first bytes."""

    def __init__(self, stems: dict[str, float]):
        by_length: dict[int, dict[int, float]] = {}
        for stem, weight in stems.items():
            data = np.frombuffer(stem.encode(), dtype=np.uint8)
            by_length.setdefault(len(data), {})[self._hash(data)] = weight
        self.stems = {n: self._sorted(found) for n, found in sorted(by_length.items())}
        words = {self._hash(np.frombuffer(w.encode(), dtype=np.uint8)): float(symbol) for symbol, text in _WORDS.items() for w in text.split()}
        self.words = self._sorted(words)

    @staticmethod
    def _hash(data: np.ndarray) -> int:
        return int(B.PrefixHash.of_bytes(data).of(np.array([0]), np.array([len(data)]))[0])

    @staticmethod
    def _sorted(found: dict[int, float]) -> tuple[np.ndarray, np.ndarray]:
        keys = np.array(sorted(found), dtype=np.uint64)
        return keys, np.array([found[int(k)] for k in keys])

    @staticmethod
    def _look_up(table: tuple[np.ndarray, np.ndarray], hashes: np.ndarray) -> np.ndarray:
        """Value of each hash, 0 where the table has none."""
        keys, values = table
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        return np.where(keys[at] == hashes, values[at], 0.0)

    def read(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbol of each word, and the weight of insults; the heaviest stem counts."""
        prefix = B.PrefixHash.of_bytes(B.LOWER[data])
        weights = np.zeros(len(starts))
        for length, table in self.stems.items():
            long = np.flatnonzero(ends - starts >= length)
            weights[long] = np.maximum(weights[long], self._look_up(table, prefix.of(starts[long], starts[long] + length)))
        symbols = self._look_up(self.words, prefix.of(starts, ends)).astype(np.int64)
        symbols[(symbols == PLAIN) & (weights > 0)] = INSULT
        return symbols, np.where(symbols == INSULT, weights, 0.0)


def clause_figures(texts: B.Texts, lexicon: Lexicon, grammar: Transducer) -> np.ndarray:
    """For each text: log weight of its matches, then of those that are threats, aimed, negated and reported."""
    starts, ends, rows = texts.spans(_WORD_BYTES)
    symbols, weights = lexicon.read(texts.data, starts, ends)
    sums = np.zeros((len(texts), 5))
    breaks = np.flatnonzero(_CLAUSE_ENDS[texts.data])
    clauses = np.searchsorted(breaks, starts) + rows
    hits = np.flatnonzero((symbols == INSULT) | (symbols == HARM))
    for clause in np.unique(clauses[hits]):
        state = 0
        for k in range(*np.searchsorted(clauses, [clause, clause + 1])):
            state, written = grammar.step(state, int(symbols[k]))
            threat = written & 7 == THREAT
            if threat or weights[k]:
                notes = (True, threat, written & AIMED, written & NEGATED, written & REPORTED)
                sums[rows[k]] += (LEAST_WEIGHT if threat else weights[k]) * np.array([bool(n) for n in notes])
    return np.log1p(sums)


def learn_stems(labelled: DataFrame) -> dict[str, float]:
    """Word beginnings that mark toxic texts, with their log odds ratios, from ``text`` (in lower case) and ``toxic``."""
    lengths = F.sequence(F.lit(STEM[0]), F.lit(STEM[1]))
    words = labelled.select("row", "toxic", F.explode(F.array_distinct(split_words(F.col("text")))).alias("word"))
    stems = words.select("row", "toxic", F.explode(F.transform(lengths, lambda n: F.left("word", n))).alias("stem")).distinct()
    totals = labelled.agg(F.count_if("toxic").alias("bad"), F.count_if(~F.col("toxic")).alias("good")).first()
    bad, good = F.count_if("toxic"), F.count_if(~F.col("toxic"))
    found = stems.where(F.length("stem") >= STEM[0]).groupBy("stem").agg(bad.alias("bad"), good.alias("good")).where(F.col("bad") >= LEAST_TEXTS)
    weight = F.log((F.col("bad") + 0.5) / (totals["bad"] + 1.0)) - F.log((F.col("good") + 0.5) / (totals["good"] + 1.0))
    heavy = found.select("stem", weight.alias("weight")).where(F.col("weight") >= LEAST_WEIGHT)
    return {r["stem"]: r["weight"] for r in heavy.collect()}  # no more than the labelled sample holds


def fit_weights(figures: np.ndarray, toxic: np.ndarray, strength: float = 1.0) -> np.ndarray:
    """Logistic regression that stays near :data:`PRIOR` where the labels say little; the last weight is the constant."""
    x = np.hstack([figures, np.ones((len(figures), 1))])
    prior = np.append(PRIOR, -3.0)
    pull = strength * np.append(np.ones(len(PRIOR)), 0.1)
    w = prior.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - toxic) + pull * (w - prior)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(pull), slope)
        w -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            break
    return w


def _figures_of(stems: dict[str, float], column: str = "figures"):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, grammar = Lexicon(stems), clause_grammar()
        for batch in batches:
            for texts in B.texts_of(batch.column("text")):
                found = clause_figures(texts, lexicon, grammar)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * 5), pa.array(found.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(texts.first, len(texts)), lists], ["id", column])

    return run


def score_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for every row of ``docs`` (``doc_id``, ``text``; more columns are ignored).

    Learns from ``labels`` (``doc_id``, ``toxic`` 0 or 1; null is no label),
    from at most ``sample`` texts, drawn by the hash of their ids.  Without
    labels, the word lists alone decide.  A null or empty text gets the score
    of a text without a match.
    """
    B.ship_to_workers(__name__)
    labels = labels.where(F.col("toxic").isNotNull()).select("doc_id", (F.col("toxic") == 1).alias("toxic"))
    drawn = stored(labels.distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample), "label-sample")
    texts = docs.select("doc_id", folded(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("text"))
    labelled = stored(texts.join(small_enough(drawn), "doc_id").withColumn("row", F.monotonically_increasing_id()), "labelled-texts")
    labelled = labelled.repartition("row")
    stems = learn_stems(labelled) or {"\n": 0.0}
    known = labelled.select(F.struct("row", "toxic").alias("id"), "text").mapInArrow(
        _figures_of(stems), "id struct<row: long, toxic: boolean>, figures array<double>").toPandas()
    figures = np.array(known["figures"].tolist()).reshape(-1, len(PRIOR))
    weights = fit_weights(figures, np.array([bool(i["toxic"]) for i in known["id"]], dtype=float))
    scored = texts.select(F.struct("doc_id").alias("id"), "text").mapInArrow(
        _figures_of(stems), f"id struct<doc_id: {dict(docs.dtypes)['doc_id']}>, figures array<double>")
    total = sum((F.col("figures")[k] * float(w) for k, w in enumerate(weights[:-1])), F.lit(float(weights[-1])))
    return scored.select("id.doc_id", (1 / (1 + F.exp(-total))).alias("score"))


def is_held_out() -> Column:
    """Whether ``doc_id`` belongs to a fixed fifth of the ids, never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from learning."""
    labels = read_table(spark, tables_dir, "labels")
    scores = score_toxicity(read_table(spark, tables_dir, "documents"), labels.where(~is_held_out()))
    return scores.select(
        "doc_id", F.coalesce(is_held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
