"""Toxicity scores from a learned lexicon that is also found when terms are misspelled.

1. Terms that mark toxic documents are learned from labelled ones: words, and stems
   (written with a star) that stand for all words that begin with them.
2. The terms form a trie. A Levenshtein automaton runs over it: a state is the set of trie
   nodes that the letters read so far can reach, each with its number of edits. Transitions
   are worked out when first needed. A word without a similar term ends after a few letters.
3. Each hit is weighed by the words around it: other hits nearby speak for abuse, quotation
   marks and reporting words for a quotation.
4. A logistic regression over the sums of a document gives the score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.common import PieceCache, class_counts, id_remainder, labelled_sample, logistic, plain, read_table, small_batches

FIT_ROWS_PER_CLASS = 10_000
HELD_OUT = (4, 2)  # ids with this remainder are never learned from
FLAG_FROM = 0.3
LEXICON_TERMS = 1_000
LEAST_DOCUMENTS = 4
LEAST_SHARE = 0.004
LEAST_LIFT = 20.0
STEM_LETTERS = (4, 5, 6)
WINDOW = 8
CACHED_WORDS = 300_000

QUOTES = "\"“”„«»‘’"
REPORTING = {"said", "says", "wrote", "called", "quote", "quoted", "word", "term", "slur"}


def allowed_edits(term: str) -> int:
    """Edits within which a word counts as a misspelling: short terms have too many neighbours,
    and stems are met by too many words."""
    return 0 if term.endswith("*") else 0 if len(term) < 5 else 1 if len(term) < 9 else 2


class FuzzyLexicon:
    """Finds the lexicon term nearest to a word, within the edits allowed for the term."""

    def __init__(self, terms: list[str]):
        self.terms = terms
        self.children: list[dict[str, int]] = [{}]
        self.term_at: dict[int, int] = {}
        self.stem_at: dict[int, int] = {}
        self.budget = [0]  # most edits that any term below a node allows
        for number, term in enumerate(terms):
            node, edits = 0, allowed_edits(term)
            self.budget[0] = max(self.budget[0], edits)
            for letter in term.rstrip("*"):
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.budget.append(0)
                node = self.children[node][letter]
                self.budget[node] = max(self.budget[node], edits)
            (self.stem_at if term.endswith("*") else self.term_at)[node] = number
        self.letters = {letter for term in terms for letter in term}
        start = self._closed({0: 0})
        self.numbers = {start: 0}
        self.states = [start]
        self.moves: list[dict[str, int]] = [{}]
        self.results: list[tuple[int, int] | None] = [self._result(start)]
        self.stems: list[tuple[int, int] | None] = [None]

    def _closed(self, reached: dict[int, int]) -> frozenset[tuple[int, int]]:
        """Adds what can be reached by leaving out letters of terms."""
        open_nodes = list(reached)
        while open_nodes:
            node = open_nodes.pop()
            for child in self.children[node].values():
                edits = reached[node] + 1
                if edits <= self.budget[child] and edits < reached.get(child, 99):
                    reached[child] = edits
                    open_nodes.append(child)
        return frozenset(reached.items())

    def _result(self, state: frozenset[tuple[int, int]]) -> tuple[int, int] | None:
        ends = [(edits, self.term_at[node]) for node, edits in state
                if node in self.term_at and edits <= allowed_edits(self.terms[self.term_at[node]])]
        return min(ends)[::-1] if ends else None

    def _move(self, number: int, letter: str) -> int:
        reached: dict[int, int] = {}
        for node, edits in self.states[number]:
            options = [(node, edits + 1), *((child, edits + (own != letter)) for own, child in self.children[node].items())]
            for target, cost in options:
                if cost <= self.budget[target] and cost < reached.get(target, 99):
                    reached[target] = cost
        state = self._closed(reached)
        found = self.numbers.get(state)
        if found is None:
            found = self.numbers[state] = len(self.states)
            self.states.append(state)
            self.moves.append({})
            self.results.append(self._result(state))
            self.stems.append(next(((self.stem_at[n], 0) for n, edits in state if not edits and n in self.stem_at), None))
        self.moves[number][letter] = found
        return found

    def find(self, word: str) -> tuple[int, int] | None:
        """(number of the term, edits) for a word near to a term or with a known stem, else None."""
        state, stem = 0, None
        for letter in word:
            letter = letter if letter in self.letters else "\0"
            following = self.moves[state].get(letter)
            state = self._move(state, letter) if following is None else following
            if not self.states[state]:
                return stem
            stem = self.stems[state] or stem
        return self.results[state] or stem


class HitFinder:
    """Sums over a document's hits, as the regression takes them."""

    FEATURES = 6

    def __init__(self, terms: list[str], weights: list[float]):
        self.lexicon, self.weights = FuzzyLexicon(terms), weights
        self.words = PieceCache(self._word, CACHED_WORDS)

    def _word(self, word: str) -> tuple[int, int] | tuple[()]:
        return self.lexicon.find(plain(word)) or ()

    def features(self, text: str | None) -> list[float]:
        words = (text or "").split()
        found = list(map(self.words.__getitem__, words))
        hits = [(i, f) for i, f in enumerate(found) if f]
        if not hits:
            return [0.0] * self.FEATURES
        exact = near = quoted = close = 0.0
        for i, (term, edits) in hits:
            around = range(max(0, i - WINDOW), min(len(words), i + WINDOW + 1))
            if self._is_quoted(words, i, around):
                quoted += self.weights[term]
            elif edits:
                near += self.weights[term] / (1 + edits)
            else:
                exact += self.weights[term]
            close += any(found[j] for j in around if j != i)
        distinct = len({f[0] for _, f in hits})
        return [*np.log1p([exact, near, quoted, close, distinct, 100 * exact / len(words)])]

    @staticmethod
    def _is_quoted(words: list[str], i: int, around: range) -> bool:
        if words[i][0] in QUOTES and words[i].rstrip(".,;:!?")[-1] in QUOTES:
            return True
        opened = any(words[j][0] in QUOTES for j in around if j <= i)
        closed = any(words[j].rstrip(".,;:!?")[-1:] in QUOTES for j in around if j >= i and words[j].rstrip(".,;:!?"))
        return opened and closed and any(plain(words[j]) in REPORTING for j in around)


def learn_terms(sample: DataFrame, size: int = LEXICON_TERMS) -> dict[str, float]:
    """Terms that are many times as frequent in toxic documents as in others, with the
    logarithm of that ratio as their weight. Equal texts count once."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[tuple[str, int]] = Counter()
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = set(map(plain, text.split()))
                stems = {w[:n] + "*" for w in words for n in STEM_LETTERS if len(w) > n}
                counts.update((w, label) for w in {"", *words, *stems})
            words, labels = zip(*counts, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.string()), pa.array(labels, pa.int32()), pa.array(counts.values(), pa.int64())],
                ["word", "label", "n"])

    counted = (sample.groupBy("text").agg(F.max("label").alias("label"))
               .mapInArrow(count, "word string, label int, n long").groupBy("word")
               .agg(F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("toxic"),
                    F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("other")))
    # The empty word stands for all documents of a class.
    total = counted.where("word = ''").first()
    if total is None or not total.toxic:
        return {}
    lift = (F.col("toxic") + 0.5) * (total.other + 1) / ((F.col("other") + 0.5) * (total.toxic + 1))
    terms = (counted.where((F.length("word") > 2) & (F.col("toxic") >= max(LEAST_DOCUMENTS, LEAST_SHARE * total.toxic))).withColumn("lift", lift)
             .where(F.col("lift") >= LEAST_LIFT).orderBy(F.desc("toxic"), "word").limit(size)).collect()
    # A stem says nothing more than a longer term that is in nearly all of its documents.
    return {r.word: float(np.log(r.lift)) for r in terms
            if not (r.word.endswith("*") and any(t.toxic >= 0.9 * r.toxic and len(t.word) >= len(r.word)
                                                 and t.word.startswith(r.word[:-1]) for t in terms if t is not r))}


@dataclass(frozen=True)
class ToxicityModel:
    terms: list[str]
    weights: list[float]
    coefficients: np.ndarray

    def finder(self) -> HitFinder:
        """The worker's own finder, kept for later tasks with the same lexicon."""
        key = tuple(self.terms)
        if key not in _FINDERS:
            _FINDERS.clear()
            _FINDERS[key] = HitFinder(self.terms, self.weights)
        return _FINDERS[key]

    def score(self, texts: list[str | None]) -> np.ndarray:
        features = np.array([self.finder().features(t) for t in texts]).reshape(len(texts), HitFinder.FEATURES)
        return 1 / (1 + np.exp(-np.clip(features @ self.coefficients[1:] + self.coefficients[0], -500, 500)))


_FINDERS: dict[tuple[str, ...], HitFinder] = {}


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = FIT_ROWS_PER_CLASS) -> ToxicityModel:
    """Learn terms and coefficients from up to `per_class` labelled documents of each class
    outside the held-out ids. Without toxic ones the lexicon is empty and every text scores
    the share of toxic labels, or zero without labels."""
    small_batches(docs.sparkSession)
    training = id_remainder(F.col("doc_id"), HELD_OUT[0]) != HELD_OUT[1]
    counts = class_counts(labels, "toxic", training)
    sample = labelled_sample(docs, labels, "toxic", training, per_class)
    terms = learn_terms(sample)
    model = ToxicityModel(list(terms), list(terms.values()), np.zeros(HitFinder.FEATURES + 1))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = model.finder()
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([finder.features(t) for t in batch.column(0).to_pylist()], pa.list_(pa.float64())), batch.column(1)],
                ["features", "label"])

    # Some numbers for each row of a sample of fixed size.
    rows = sample.mapInArrow(describe, "features array<double>, label int").toPandas() if terms else pd.DataFrame({"label": []})
    if rows["label"].nunique() < 2:
        share = (counts[1] + 1e-6) / (sum(counts) + 1)
        return ToxicityModel([], [], np.array([np.log(share / (1 - share)), *[0.0] * HitFinder.FEATURES]))
    y = rows["label"].to_numpy(float)
    weight = np.where(y == 1, counts[1] / y.sum(), counts[0] / (1 - y).sum())
    beta = logistic(np.array(rows["features"].tolist()), y, weight * len(y) / weight.sum())
    return ToxicityModel(model.terms, model.weights, beta)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score of a text column, 0 to 1, higher for toxic texts; null is read as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts.tolist()))

    return score(text)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of `docs`; `predicted` is 1 from a
    score of FLAG_FROM. Repeated rows are scored each; other columns are left out."""
    model = fit_toxicity(docs, labels)
    scored = docs.select("doc_id", (id_remainder(F.col("doc_id"), HELD_OUT[0]) == HELD_OUT[1]).alias("held_out"),
                         toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= FLAG_FROM).cast("int"))


def keep_civil(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `docs` that are not flagged as toxic, with all their columns."""
    return docs.where(toxicity_score(F.col("text"), fit_toxicity(docs, labels)) < FLAG_FROM)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of all documents of the corpus."""
    return score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
